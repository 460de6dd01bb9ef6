"""Tests that approximate queries match exact results within their stated error bounds."""

from bisect import bisect_left, bisect_right
from math import ceil

import pytest

from foldersift.activity import queries as activity
from foldersift.activity import usage
from foldersift.hierarchy.queries import approx_folder_audience
from foldersift.network.queries import collaboration_communities
from foldersift.reports.queries import approx_size_quantiles
from tests.support import graphs
from tests.support.tables import run_duckdb_query, collect_sorted_rows


@pytest.fixture(params=["odd_export", "sample_export"])
def export(request):
    return request.getfixturevalue(request.param)


def query_exact_rows(export, sql):
    return run_duckdb_query(export, sql)[1]


def test_active_reach_is_within_five_percent(spark, export):
    expected = query_exact_rows(
        export,
        """-- uses: entries
        SELECT day,
            count(DISTINCT lower(actor)) FILTER (event_time::DATE = day),
            count(DISTINCT doc_id) FILTER (event_time::DATE = day),
            count(DISTINCT lower(actor)),
            count(DISTINCT doc_id)
        FROM (SELECT DISTINCT event_time::DATE AS day FROM entries)
        JOIN entries ON event_time::DATE BETWEEN day - 6 AND day
        GROUP BY day""",
    )
    actual = collect_sorted_rows(activity.approx_active_reach(spark, export))
    assert [row[0] for row in actual] == [row[0] for row in expected]
    assert [row[1:] for row in actual] == [
        pytest.approx(row[1:], rel=0.05) for row in expected
    ]


def test_folder_audiences_are_within_five_percent(spark, export):
    expected = query_exact_rows(
        export,
        """-- uses: files, nodes, descents
        SELECT above, count(DISTINCT lower(user_email))
        FROM (SELECT above, below FROM descents UNION SELECT id, id FROM nodes)
        LEFT JOIN stored_user_files ON id = below
        WHERE above IN (SELECT id FROM files WHERE is_folder) AND below IN (SELECT id FROM nodes)
        GROUP BY above""",
    )
    actual = collect_sorted_rows(
        approx_folder_audience(spark, export), "id", "audience_estimate"
    )
    assert len(actual) == len(expected)
    assert dict(actual) == pytest.approx(dict(expected), rel=0.05)


def test_size_quantiles_are_observed_values_within_half_percent_rank_error(
    spark, export
):
    sql = """SELECT mime_type, list(size ORDER BY size)
        FROM stored_files WHERE size IS NOT NULL GROUP BY mime_type"""
    sizes_by_type = dict(query_exact_rows(export, sql))
    actual = collect_sorted_rows(approx_size_quantiles(spark, export))
    assert [row[:3] for row in actual] == [
        (t, len(s), s[-1]) for t, s in sizes_by_type.items()
    ]
    for mime_type, count, _, *estimates in actual:
        sizes = sizes_by_type[mime_type]
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            assert estimate in sizes
            assert bisect_left(sizes, estimate) <= (quantile + 0.005) * count + 1
            assert bisect_right(sizes, estimate) >= (quantile - 0.005) * count - 1


def assert_heavy_hitters(rows, exact_counts, entry_count):
    estimates = {(dimension, value): estimate for dimension, value, estimate in rows}
    assert len(estimates) == len(rows)
    assert estimates.keys() >= {
        key for key, count in exact_counts.items() if count >= 0.002 * entry_count
    }
    for key, estimate in estimates.items():
        assert exact_counts[key] >= 0.001 * entry_count
        assert abs(estimate - exact_counts[key]) <= ceil(0.001 * entry_count)


def test_finds_all_heavy_hitters(spark, export):
    exact_counts = query_exact_rows(
        export,
        """-- uses: entries
        SELECT dimension, value, count(*)
        FROM (SELECT lower(actor) AS actor, doc_id, ip_address, originating_app_id FROM entries)
        UNPIVOT (value FOR dimension IN (actor, doc_id, ip_address, originating_app_id))
        GROUP BY ALL""",
    )
    [(entry_count,)] = query_exact_rows(
        export, "SELECT count(DISTINCT entry_id) FROM activity_log"
    )
    actual = collect_sorted_rows(activity.approx_heavy_hitters(spark, export))
    assert_heavy_hitters(actual, {row[:2]: row[2] for row in exact_counts}, entry_count)


def test_sketches_stay_accurate_when_cardinality_far_exceeds_capacity(spark):
    log_df = spark.range(200_000).selectExpr(
        "id AS entry_id",
        "'2024-03-01T00:00:00Z' AS time",
        "IF(id % 3 = 0, 'Hot', string(id)) AS actor",
        "IF(id % 500 = 0, 'just', IF(id % 1100 = 1, 'not quite', string(id))) AS doc_id",
        "string(id) AS ip_address",
        "string(NULL) AS originating_app_id",
    )
    exact_counts = {("actor", "hot"): 66_667, ("doc_id", "just"): 400}
    assert_heavy_hitters(
        collect_sorted_rows(usage.approx_heavy_hitters(log_df)), exact_counts, 200_000
    )
    assert usage.approx_active_reach(log_df).first().week_actors == pytest.approx(
        133_334, rel=0.03
    )


def test_communities_are_connected_with_modularity_near_greedy_baseline(spark, export):
    edges = query_exact_rows(
        export,
        """WITH users AS (
            SELECT file_id, lower(email_address) AS account, role
            FROM stored_permissions WHERE perm_type = 'user'
        )
        SELECT a.account, b.account, count(DISTINCT file_id)
        FROM users AS a JOIN users AS b USING (file_id)
        WHERE a.account < b.account AND 'owner' IN (a.role, b.role)
        GROUP BY ALL""",
    )
    rows = collect_sorted_rows(collaboration_communities(spark, export))
    community_by_account = {account: community for account, _, community, _ in rows}
    assert [row[0] for row in rows] == sorted(
        {account for edge in edges for account in edge[:2]}
    )

    intra_community_edges = [
        (a, b)
        for a, b, _ in edges
        if community_by_account[a] == community_by_account[b]
    ]
    for account, link_weight, community, size in rows:
        members = graphs.find_connected_component(intra_community_edges, account)
        assert (community, size) == (min(members), len(members))
        assert link_weight == sum(edge[2] for edge in edges if account in edge[:2])
    assert (
        graphs.modularity(edges, community_by_account)
        >= graphs.greedy_modularity(edges) - 0.03
    )


def test_communities_do_not_depend_on_partitioning(spark, odd_export, configure):
    baseline = collect_sorted_rows(collaboration_communities(spark, odd_export))
    configure(
        {
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    assert collect_sorted_rows(collaboration_communities(spark, odd_export)) == baseline
