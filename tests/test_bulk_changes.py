"""Tests that bulk table changes avoid shuffling unchanged rows."""

import pytest

from foldersift.operators.joins import prefilter, ruled_out
from foldersift.plans.hierarchy import rebuild_hierarchy
from foldersift.plans.subtrees import SUBTREES, get_subtree_paths
from foldersift.schemas import FILES, PARENTS, PATH_NAMES, Index, Table
from foldersift.sources.export import Export
from foldersift.sources.layout import WriteDistribution
from foldersift.sources.snapshot import LookupKeys
from foldersift.sources.warehouse import Warehouse
from tests.support.large_store import file_id, populate_catalog
from tests.support.tables import collect_sorted_rows

PAIRS_TABLE = Table(
    "pairs", {"id": "string", "n": "bigint"}, key=("id", "n"), index=Index("id")
)
BROADCAST_LIMIT_ATTR = "foldersift.operators.joins._MAX_BROADCAST_ROWS"


def pairs(spark, *range_args):
    """Generate rows where each consecutive pair of n values shares an id, null for n = 2 and 3."""
    return spark.range(*range_args).selectExpr(
        "string(nullif(id DIV 2, 1)) AS id", "id AS n"
    )


def test_prefilter_drops_most_rows_when_keys_exceed_broadcast_limit(spark, monkeypatch):
    monkeypatch.setattr(BROADCAST_LIMIT_ATTR, 250)
    source_df = spark.range(10_000)
    keys_df = spark.range(0, 10_000, 20)
    candidates, excluded = (
        collect_sorted_rows(filter_fn(source_df, "id", keys_df, 500))
        for filter_fn in (prefilter, ruled_out)
    )
    assert (
        set(collect_sorted_rows(keys_df)) <= set(candidates) and len(candidates) < 600
    )
    assert sorted(candidates + excluded) == collect_sorted_rows(source_df)


@pytest.mark.parametrize("most_broadcast", [1000, 100])
def test_delete_keeps_remaining_rows_bucketed_without_shuffle(
    spark, tmp_path, monkeypatch, configure, write_plans, most_broadcast
):
    monkeypatch.setattr(BROADCAST_LIMIT_ATTR, most_broadcast)
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    warehouse = Warehouse(spark, tmp_path, bucket_rows=1000)
    warehouse.replace(PAIRS_TABLE, pairs(spark, 8000))
    write_plans.clear()
    warehouse.transact(
        lambda txn: txn.delete(PAIRS_TABLE, pairs(spark, 0, 8000, 20), 400)
    )

    bulk_plan = write_plans[PAIRS_TABLE.name][0]
    assert (
        "hashpartitioning(bucket" not in bulk_plan
        and "hashpartitioning(id" not in bulk_plan
    )
    assert collect_sorted_rows(warehouse.read(PAIRS_TABLE), "n") == [
        (n,) for n in range(8000) if n % 20
    ]
    result_df = warehouse.snapshot().lookup(
        PAIRS_TABLE, LookupKeys.of(spark, ["10", "11"])
    )
    assert collect_sorted_rows(result_df) == [("10", 21), ("11", 22), ("11", 23)]


def test_unsorted_table_supports_logical_delete_physical_delete_and_lookup(
    spark, warehouse, write_plans
):
    warehouse.transact(
        lambda txn: txn.replace(
            PAIRS_TABLE, pairs(spark, 800), 0, WriteDistribution.NOTHING
        )
    )
    warehouse.transact(lambda txn: txn.delete(PAIRS_TABLE, pairs(spark, 799, 800), 1))
    warehouse.transact(
        lambda txn: txn.delete(PAIRS_TABLE, pairs(spark, 0, 800, 20), 40)
    )
    assert ["Sort" in plan for plan in write_plans[PAIRS_TABLE.name]] == [False, False]
    assert collect_sorted_rows(warehouse.read(PAIRS_TABLE), "n") == [
        (n,) for n in range(799) if n % 20
    ]
    assert collect_sorted_rows(
        warehouse.snapshot().lookup(PAIRS_TABLE, LookupKeys.of(spark, ["10"]))
    ) == [("10", 21)]


def test_working_copy_is_written_once_without_shuffle_or_sort(
    spark, odd_export, write_plans
):
    export = Export(spark, odd_export)
    assert collect_sorted_rows(
        export.working_copy(FILES).read(FILES)
    ) == collect_sorted_rows(export.files)
    (plan,) = write_plans[FILES.name]
    assert "Sort" not in plan and "Exchange" not in plan


def test_labels_and_ranges_are_stored_without_shuffling_all_paths(
    spark, tmp_path, write_plans
):
    catalog = populate_catalog(
        Warehouse(spark, tmp_path, bucket_rows=30), 99, FILES, PARENTS
    )
    rebuild_hierarchy(catalog, indexed=True)
    for table in (PATH_NAMES, SUBTREES):
        (plan,) = write_plans[table.name]
        assert "Exchange" not in plan
    snapshot = catalog.snapshot()
    labels_df = snapshot.lookup(PATH_NAMES, LookupKeys.of(spark, [file_id(77)]))
    assert collect_sorted_rows(labels_df, "label") == [("missing > file 7 > file 77",)]
    assert get_subtree_paths(snapshot, file_id(7)).count() == 11
