"""Test key lookups, inserts and deletes that avoid scanning or rewriting the whole table."""

import random

import pytest
from foldersift.schemas import CATALOG, FILES, PAGES, Index, Table
from foldersift.sources.filesystem import Location
from foldersift.sources.snapshot import LookupKeys
from foldersift.sources.transaction import MAX_HIDDEN_ROWS, ConflictError
from foldersift.sources.warehouse import Warehouse
from tests.support.tables import page, collect_sorted_rows, df_from_tuples

PAIRS_TABLE = Table(
    "pairs", {"id": "string", "n": "bigint"}, key=("id", "n"), index=Index("id")
)
N_PAIRS = 300_000
EDGE_CASE_IDS = ["", " ", "7 ", "é😀", "it's", "x" * 5000]


@pytest.fixture(scope="module")
def pairs(spark, tmp_path_factory):
    """Return a warehouse with two rows per id in 32 buckets, written without a row count hint."""
    warehouse = Warehouse(
        spark, tmp_path_factory.mktemp("pairs") / "segment=a b", 10_000
    )
    warehouse.replace(
        PAIRS_TABLE,
        spark.range(N_PAIRS).selectExpr("string(id DIV 2) AS id", "id AS n"),
    )
    warehouse.append(
        PAIRS_TABLE,
        df_from_tuples(
            spark, "id string, n bigint", [(key, -1) for key in EDGE_CASE_IDS]
        ),
    )
    return warehouse


@pytest.mark.parametrize("n_keys", [0, 3, 600, 5000, 20_000])
def test_lookup_returns_exact_matches_for_any_key_count(spark, pairs, n_keys):
    lookup_ids = [str(7 * n) for n in range(n_keys)]
    lookup_ids += [*EDGE_CASE_IDS, "absent", None, "", "0"] if lookup_ids else []
    keys = LookupKeys(
        df_from_tuples(spark, "id string", zip(lookup_ids)), len(lookup_ids)
    )
    actual = pairs.snapshot().lookup(PAIRS_TABLE, keys)
    expected = [
        (str(7 * n), 14 * n + offset) for n in range(n_keys) for offset in (0, 1)
    ]
    assert collect_sorted_rows(actual) == sorted(
        expected + [(key, -1) for key in EDGE_CASE_IDS if n_keys]
    )


def test_single_key_lookup_reads_one_bucket_per_segment(spark, pairs):
    result = pairs.snapshot().lookup(
        PAIRS_TABLE, LookupKeys(spark.sql("SELECT '5'"), 1)
    )
    bucket_dirs = {path.rpartition("/")[0] for path in result.inputFiles()}
    assert len(bucket_dirs) == 2 and len(pairs.read(PAIRS_TABLE).inputFiles()) > 32


@pytest.mark.parametrize(("bound", "rewritten"), [(4, []), (MAX_HIDDEN_ROWS + 1, [2])])
def test_delete_does_not_rewrite_unaffected_buckets(spark, pairs, bound, rewritten):
    transaction = pairs.begin()
    to_delete = [("5", 10), ("9", 19), ("11", 99), ("absent", 1)]
    transaction.delete(
        PAIRS_TABLE, df_from_tuples(spark, "id string, n bigint", to_delete), bound
    )
    transaction.append(
        PAIRS_TABLE, df_from_tuples(spark, "id string, n bigint", [("new", 1)])
    )
    before, after = transaction.base, transaction.view
    assert [
        len(segment.buckets)
        for segment in before.without(after).segments_of(PAIRS_TABLE)
    ] == rewritten
    assert after.read(PAIRS_TABLE).count() == N_PAIRS + len(EDGE_CASE_IDS) - 1
    assert collect_sorted_rows(
        after.lookup(PAIRS_TABLE, LookupKeys(spark.sql("SELECT '5'"), 1))
    ) == [("5", 11)]
    changes = after.changes_since(before, PAIRS_TABLE, "id", "n")
    assert collect_sorted_rows(changes.rows) == [
        ("5", 10, False),
        ("9", 19, False),
        ("new", 1, True),
    ]


def test_scattered_rows_are_soft_deleted_without_rewriting_buckets(spark, pairs):
    to_delete = [(str(n // 2), n) for n in range(0, N_PAIRS, 101)]
    transaction = pairs.begin()
    transaction.delete(
        PAIRS_TABLE,
        df_from_tuples(spark, "id string, n bigint", to_delete),
        len(to_delete),
    )
    before, after = transaction.base, transaction.view
    assert not before.without(after).segments_of(PAIRS_TABLE) + after.without(
        before
    ).segments_of(PAIRS_TABLE)
    assert collect_sorted_rows(
        before.read(PAIRS_TABLE).exceptAll(after.read(PAIRS_TABLE))
    ) == sorted(to_delete)
    assert collect_sorted_rows(
        after.changes_since(before, PAIRS_TABLE, "id", "n").rows, "id", "n"
    ) == sorted(to_delete)
    # Row positions must stay relative to the start of each file even when a lookup skips pages.
    keys = LookupKeys(
        df_from_tuples(spark, "id string", [(key,) for key, _ in to_delete[-5:]]), 5
    )
    assert collect_sorted_rows(after.lookup(PAIRS_TABLE, keys)) == sorted(
        (key, n ^ 1) for key, n in to_delete[-5:]
    )


def test_deleting_one_row_of_hot_key_does_not_rewrite_other_rows(
    spark, warehouse, traffic
):
    key_expr = "IF(id % 3 = 0, 'hot', string(id)) AS id"
    df = spark.range(90_000, numPartitions=3).selectExpr(key_expr, "id AS n")
    warehouse.replace(PAIRS_TABLE, df)
    total_bytes = Location(spark, warehouse.root).size()
    to_delete = spark.sql("SELECT 'hot' id, 30003L n")
    _, bytes_written = traffic(
        lambda: warehouse.transact(lambda txn: txn.delete(PAIRS_TABLE, to_delete, 1))
    )
    assert bytes_written < 0.02 * total_bytes
    assert collect_sorted_rows(df.exceptAll(warehouse.read(PAIRS_TABLE))) == [
        ("hot", 30_003)
    ]


def test_soft_deleted_rows_stay_within_broadcast_limit(spark, tmp_path, monkeypatch):
    def make_range_df(*range_args):
        return spark.range(*range_args).selectExpr("string(id) AS id", "id AS n")

    monkeypatch.setattr("foldersift.sources.transaction.MAX_HIDDEN_ROWS", 10)
    warehouse = Warehouse(spark, tmp_path, bucket_rows=500)
    warehouse.append(PAIRS_TABLE, make_range_df(0, 3000))
    warehouse.append(PAIRS_TABLE, make_range_df(3000, 6000))
    for start in range(3):
        transaction = warehouse.begin()
        transaction.delete(PAIRS_TABLE, make_range_df(start, 6000, 1000), 6)
        assert (
            0
            < sum(
                segment.hidden_count
                for segment in transaction.commit().segments_of(PAIRS_TABLE)
            )
            <= 10
        )
    assert collect_sorted_rows(warehouse.read(PAIRS_TABLE), "n") == [
        (n,) for n in range(6000) if n % 1000 > 2
    ]


def test_random_deletes_and_inserts_match_reference_set(spark, tmp_path):
    rng, ddl = random.Random(0), "id string, n bigint"
    rows = {
        (key, n) for key in [*map(str, range(600)), *EDGE_CASE_IDS] for n in range(3)
    }
    warehouse = Warehouse(spark, tmp_path, bucket_rows=500)
    warehouse.replace(PAIRS_TABLE, df_from_tuples(spark, ddl, [*rows, (None, 0)]))
    history = [(warehouse.snapshot(), rows)]
    deleted = set()
    soft_delete_counts = []
    for delete_count in (0, 5, 5, 12, 1):
        to_delete = set(rng.sample(sorted(rows), delete_count)) or {
            (key, 1) for key in EDGE_CASE_IDS
        }
        to_reinsert = set(rng.sample(sorted(deleted), len(deleted) // 2))
        transaction = warehouse.begin()
        transaction.delete(
            PAIRS_TABLE, df_from_tuples(spark, ddl, to_delete), len(to_delete)
        )
        transaction.insert_absent(PAIRS_TABLE, df_from_tuples(spark, ddl, to_reinsert))
        transaction.commit()
        rows, deleted = (
            rows - to_delete | to_reinsert,
            deleted - to_reinsert | to_delete,
        )

        snapshot = Warehouse(spark, tmp_path).snapshot()
        assert collect_sorted_rows(snapshot.read(PAIRS_TABLE)) == [
            (None, 0),
            *sorted(rows),
        ]
        for old_snapshot, old_rows in (history[0], history[-1]):
            changes = snapshot.changes_since(old_snapshot, PAIRS_TABLE, "id", "n")
            assert collect_sorted_rows(changes.rows) == sorted(
                (*row, row in rows) for row in rows ^ old_rows
            )
        history.append((snapshot, rows))
        soft_delete_counts.append(
            sum(segment.hidden_count for segment in snapshot.segments_of(PAIRS_TABLE))
        )

    assert (
        soft_delete_counts[0]
        < soft_delete_counts[1]
        < soft_delete_counts[2]
        > soft_delete_counts[3]
    )
    warehouse.compact(PAIRS_TABLE)
    (compacted,) = warehouse.snapshot().segments_of(PAIRS_TABLE)
    assert not compacted.hidden and compacted.rows == len(rows) + 1


@pytest.mark.parametrize(
    "order", [slice(None), slice(None, None, -1)], ids=["first", "last"]
)
def test_concurrent_compaction_does_not_restore_soft_deleted_row(
    spark, warehouse, order
):
    warehouse.replace(
        PAIRS_TABLE, spark.range(1000).selectExpr("string(id) AS id", "id AS n")
    )
    deletion = warehouse.begin()
    compaction = warehouse.begin()
    deletion.delete(PAIRS_TABLE, spark.sql("SELECT '5' AS id"), 1)
    compaction.merge(PAIRS_TABLE, compaction.base.segments_of(PAIRS_TABLE))
    first_txn, conflicting_txn = [deletion, compaction][order]
    first_txn.commit()
    with pytest.raises(ConflictError, match="pairs"):
        conflicting_txn.commit()
    assert warehouse.read(PAIRS_TABLE).count() == 1000 - (first_txn is deletion)
