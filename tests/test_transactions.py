"""Test multi-table commits and concurrent writers."""

import threading
from concurrent.futures import ThreadPoolExecutor
from functools import partial

import pytest
from foldersift.plans.hierarchy import rebuild_hierarchy
from foldersift.plans.subtrees import PATH_RANGES, SUBTREES
from foldersift.schemas import (
    FILES,
    FILETREE,
    NODES,
    PAGES,
    PARENTS,
    PATH_NAMES,
    Index,
    Table,
)
from foldersift.sources.filesystem import Location
from foldersift.sources.transaction import ConflictError
from foldersift.sources.warehouse import SEGMENTS_PER_TIER, Warehouse
from tests.support.tables import df_from_dicts, page, collect_sorted_rows

NUMBERS_TABLE = Table("numbers", {"id": "bigint"}, key=("id",), index=Index("id"))


def make_listing_df(spark, name, file_ids):
    records = [
        {"id": file_id, "name": name, "parents": ["top", name]} for file_id in file_ids
    ]
    return df_from_dicts(spark, PAGES, [page(1, [*records, {"id": 7}])])


@pytest.mark.parametrize("is_mounted", [True, False])
def test_exclusive_create_succeeds_only_for_first_writer(
    spark, tmp_path, monkeypatch, is_mounted
):
    monkeypatch.setattr(Location, "is_mounted", lambda self: is_mounted)
    target = Location(spark, str(tmp_path / "a folder" / "commit"))
    with ThreadPoolExecutor(16 if is_mounted else 1) as pool:
        results = list(
            pool.map(target.create_exclusively, [f"é{n}" for n in range(16)])
        )
    assert results.count(True) == 1 and target.read_text() == f"é{results.index(True)}"
    assert Location(spark, str(tmp_path / "a folder")).children() == ["commit"]


@pytest.mark.parametrize(
    "order", [slice(None), slice(None, None, -1)], ids=["first", "last"]
)
def test_concurrent_compaction_and_insert_do_not_conflict(spark, warehouse, order):
    warehouse.append(NUMBERS_TABLE, spark.range(3))
    warehouse.append(NUMBERS_TABLE, spark.range(3, 5))
    compaction_txn = warehouse.begin()
    insert_txn = warehouse.begin()
    compaction_txn.merge(NUMBERS_TABLE, compaction_txn.base.segments_of(NUMBERS_TABLE))
    insert_txn.insert_absent(NUMBERS_TABLE, spark.range(4, 7))
    for transaction in [compaction_txn, insert_txn][order]:
        transaction.commit()
    assert collect_sorted_rows(warehouse.read(NUMBERS_TABLE)) == [
        (n,) for n in range(7)
    ]


def test_concurrent_rewrites_of_same_rows_conflict(spark, warehouse):
    warehouse.append(NUMBERS_TABLE, spark.range(3))
    first_txn, second_txn, delete_txn = (warehouse.begin() for _ in range(3))
    for compaction_txn in (first_txn, second_txn):
        compaction_txn.merge(
            NUMBERS_TABLE, compaction_txn.base.segments_of(NUMBERS_TABLE)
        )
    delete_txn.delete(NUMBERS_TABLE, spark.range(1), 1)
    first_txn.commit()
    for stale_txn in (second_txn, delete_txn):
        with pytest.raises(ConflictError, match="numbers"):
            stale_txn.commit()
    assert collect_sorted_rows(warehouse.read(NUMBERS_TABLE)) == [(0,), (1,), (2,)]


def test_transaction_is_retried_after_read_conflict(spark, warehouse):
    warehouse.append(NUMBERS_TABLE, spark.range(2))
    concurrent_writes = [partial(warehouse.append, NUMBERS_TABLE, spark.range(2, 3))]

    def double_ids(transaction):
        transaction.guard(NUMBERS_TABLE)
        transaction.replace(
            NUMBERS_TABLE,
            transaction.base.read(NUMBERS_TABLE).selectExpr("2 * id AS id"),
        )
        while concurrent_writes:
            concurrent_writes.pop()()

    warehouse.transact(double_ids)
    assert collect_sorted_rows(warehouse.read(NUMBERS_TABLE)) == [(0,), (2,), (4,)]

    def insert_missing_ids(transaction):
        transaction.insert_absent(NUMBERS_TABLE, spark.range(2))
        while concurrent_writes:
            concurrent_writes.pop()()

    concurrent_writes.append(
        partial(warehouse.replace, NUMBERS_TABLE, spark.range(9, 10))
    )
    warehouse.transact(insert_missing_ids)
    assert collect_sorted_rows(warehouse.read(NUMBERS_TABLE)) == [(0,), (1,), (9,)]


def test_many_small_appends_trigger_auto_compaction(spark, warehouse):
    for n in range(SEGMENTS_PER_TIER + 2):
        warehouse.append(NUMBERS_TABLE, spark.range(n, n + 1, numPartitions=1))
    assert len(warehouse.snapshot().segments_of(NUMBERS_TABLE)) == 3
    assert collect_sorted_rows(warehouse.read(NUMBERS_TABLE)) == [
        (n,) for n in range(SEGMENTS_PER_TIER + 2)
    ]


def test_hierarchy_rebuild_is_atomic_when_interrupted(spark, warehouse, stop_once_at):
    tables = [NODES, FILETREE, PATH_NAMES, SUBTREES, PATH_RANGES]

    def get_distinct_row_counts():
        return {
            Warehouse(spark, warehouse.root).read(table).count() for table in tables
        }

    warehouse.append(FILES, df_from_dicts(spark, FILES, [{"id": "a"}]))
    rebuild_hierarchy(warehouse, indexed=True)
    warehouse.append(FILES, df_from_dicts(spark, FILES, [{"id": "b"}]))
    for table in (FILETREE, PATH_NAMES, PATH_RANGES):
        stop_once_at(table.name)
        with pytest.raises(InterruptedError):
            rebuild_hierarchy(warehouse)
        assert get_distinct_row_counts() == {1}
    rebuild_hierarchy(warehouse)
    assert get_distinct_row_counts() == {2}
