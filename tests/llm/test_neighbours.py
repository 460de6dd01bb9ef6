import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from foldersift.llm import neighbours
from foldersift.llm.neighbours import Forest, SearchConfig, nearest_neighbours
from foldersift.llm.queries import nearest_vectors
from foldersift.llm.routing import Router
from tests.llm.support import read_table_rows
from tests.support.tables import collect_sorted_rows


def make_vectors_df(spark, rows):
    table = {
        "vec_id": pa.array([vec_id for vec_id, _ in rows], pa.int64()),
        "embedding": pa.array([vector for _, vector in rows], pa.list_(pa.float64())),
    }
    conflicting_columns = ("7 AS shard", "7 AS id", "7 AS score", "7 AS rank")
    return spark.createDataFrame(pa.table(table)).selectExpr("*", *conflicting_columns)


def cosine_similarities(points, query_id):
    return (
        points
        @ points[query_id]
        / np.linalg.norm(points, axis=1)
        / np.linalg.norm(points[query_id])
    )


def recall(retrieved_pairs, points, query_ids):
    exact_pairs = {
        (q, n)
        for q in query_ids
        for n in np.argsort(-cosine_similarities(points, q))[1:6].tolist()
    }
    return len(exact_pairs & retrieved_pairs) / len(exact_pairs)


def test_sample_recall_is_at_least_90_percent_with_exact_scores(spark, data_root):
    data_dir = data_root / "sf0.1"
    rows = sorted(read_table_rows(data_dir, "embeddings", "vec_id", "embedding"))
    points = np.array([vector for _, vector in rows])
    query_ids = range(0, len(rows), 50)
    actual = collect_sorted_rows(nearest_vectors(spark, str(data_dir)))
    assert [row[:2] for row in actual] == [
        (q, rank) for q in query_ids for rank in range(1, 6)
    ]
    exact_scores = [
        cosine_similarities(points, query_id)[vec_id]
        for query_id, _, vec_id, _ in actual
    ]
    assert [row[3] for row in actual] == pytest.approx(exact_scores, abs=1e-14)
    assert recall({(row[0], row[2]) for row in actual}, points, query_ids) >= 0.9


@pytest.mark.parametrize(("noise", "most_compared"), [(0.3, 0.01), (100, 0.7)])
def test_forest_adapts_comparison_count_to_data(noise, most_compared):
    rng = np.random.default_rng(0)
    points = rng.normal(size=(1000, 64)).repeat(20, axis=0) + rng.normal(
        0, noise, (20_000, 64)
    )
    ids = np.arange(len(points))
    forest = Forest(ids, points, SearchConfig())
    retrieved_pairs = {row[:2] for row in forest.find(ids[::200], points[::200])}
    assert recall(retrieved_pairs, points, ids[::200].tolist()) >= 0.9
    assert forest.compared <= most_compared * len(points) * len(ids[::200])


def test_breaks_ties_between_duplicates_by_smallest_id(spark):
    vectors_df = make_vectors_df(
        spark, [(n, [0.1, 0.7, 0.3] if n % 3 else [1, n, -n]) for n in range(600)]
    )
    result_df = nearest_neighbours(
        vectors_df, vectors_df.where("vec_id = 4"), shard_rows=40
    )
    assert collect_sorted_rows(result_df, "rank", "vec_id") == list(
        enumerate([1, 2, 5, 7, 8], 1)
    )


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    invalid_vectors = [
        None,
        [],
        [0, 0],
        [1, None],
        [1, float("nan")],
        [1, float("-inf")],
        [1, 0, 0],
    ]
    valid_vector_rows = [
        (1, [1e300, 0]),
        (2, [-1e-300, 0]),
        (3, [3, 4]),
        (3, [3, 4]),
        (None, [1, 0]),
    ]
    vectors_df = make_vectors_df(
        spark, [*enumerate(invalid_vectors, 10), *valid_vector_rows]
    )
    assert collect_sorted_rows(
        nearest_neighbours(vectors_df, vectors_df.where("NOT vec_id <=> 2"))
    ) == [
        (1, 1, 3, pytest.approx(0.6)),
        (1, 2, 2, pytest.approx(-1)),
        (3, 1, 1, pytest.approx(0.6)),
        (3, 2, 2, pytest.approx(-0.6)),
    ]
    assert nearest_neighbours(make_vectors_df(spark, []), vectors_df).collect() == []
    assert nearest_neighbours(vectors_df, make_vectors_df(spark, [])).collect() == []


def test_clustered_queries_probe_few_shards_regardless_of_shard_count(
    spark, monkeypatch
):
    probe_counts = []
    original_search = neighbours._searched

    def search_spy(vectors_df, probes_df, _n_tasks, config):
        probe_counts.append(probes_df.count())
        return original_search(vectors_df, probes_df, 8, config)

    monkeypatch.setattr(neighbours, "_searched", search_spy)
    rng = np.random.default_rng(1)
    points = rng.normal(size=(1280, 32)).repeat(10, axis=0) + rng.normal(
        0, 0.1, (12_800, 32)
    )
    points[::640] = rng.normal(size=(20, 32))
    vectors_df = make_vectors_df(spark, list(enumerate(points)))
    query_ids = [0, *range(1, 12_800, 128)]
    queries_df = vectors_df.where(vectors_df.vec_id.isin(query_ids))
    result_df = nearest_neighbours(
        vectors_df, queries_df, SearchConfig(trees=8), shard_rows=50
    )
    assert (
        recall(
            set(collect_sorted_rows(result_df, "query_id", "vec_id")), points, query_ids
        )
        >= 0.9
    )
    # The first query belongs to no cluster, so it must probe all 256 shards of one tree.
    assert 256 < sum(probe_counts) < 256 + 12 * len(query_ids)


def test_heavily_duplicated_vector_does_not_skew_shards(spark):
    vectors_df = make_vectors_df(
        spark, [(n, [1, 2, 3] if n % 3 == 0 else [1, n, -n]) for n in range(3000)]
    )
    vectors_df = vectors_df.selectExpr("vec_id AS id", "embedding")
    shard_sizes_df = (
        vectors_df.select(F.explode(Router.of(vectors_df, 3000, 30, 2, 0).homes()))
        .groupBy("col")
        .count()
    )
    assert max(collect_sorted_rows(shard_sizes_df, "count"))[0] < 200
