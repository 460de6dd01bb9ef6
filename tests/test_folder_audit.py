"""Tests for range joins, which make audits of selected folders efficient."""

import random

import pytest
from foldersift.operators.ranges import range_join
from foldersift.plans.folder_audit import audit_folders
from foldersift.plans.hierarchy import rebuild_hierarchy
from tests.support.tables import collect_sorted_rows, df_from_tuples


@pytest.mark.parametrize("most_broadcast", [0, 10**6], ids=["shuffled", "broadcast"])
def test_range_join_matches_nested_loop_join(
    spark, configure, monkeypatch, most_broadcast
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(
        "foldersift.operators.joins._MAX_BROADCAST_ROWS", most_broadcast
    )
    rng = random.Random(0)
    bigint_bounds = (-(2**63), 2**63 - 1)
    lower_bounds = [
        rng.randint(-(2**bits), 2**bits) for bits in range(62) for _ in range(3)
    ]
    ranges = [
        (low, low + 2 ** rng.randrange(62) - rng.randrange(3)) for low in lower_bounds
    ]
    ranges += [bigint_bounds, (5, 5), (5, 5), (9, 2)]
    points = [
        bound + offset
        for bounds in ranges[:-4]
        for bound in bounds
        for offset in (-1, 0, 1)
    ]
    points += [*bigint_bounds, 5, 5]
    joined_df = range_join(
        df_from_tuples(spark, "n bigint", zip([*points, None])),
        "n",
        df_from_tuples(
            spark, "low bigint, high bigint", [*ranges, (None, 3), (3, None)]
        ),
    )
    expected = [
        (n, low, high) for n in points for low, high in ranges if low <= n <= high
    ]
    assert collect_sorted_rows(joined_df, "n", "low", "high") == sorted(expected)


def test_range_join_handles_empty_input_on_either_side(spark):
    for n_points, n_ranges in ((0, 3), (3, 0)):
        ranges_df = spark.range(n_ranges).selectExpr("id AS low", "id + 1 AS high")
        assert range_join(spark.range(n_points), "id", ranges_df).isEmpty()
