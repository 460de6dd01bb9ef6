import math
import random
from operator import mul

import numpy as np
import pyarrow as pa
import pytest

from foldersift.llm.hard_negatives import TopKHeaps, MiningConfig, mine_hard_negatives
from foldersift.llm.queries import hard_negatives
from foldersift.llm.strassen import multiply
from tests.llm.support import read_table_rows
from tests.support.tables import collect_sorted_rows


def make_labelled_df(spark, rows):
    column_types = {
        "vec_id": pa.int64(),
        "embedding": pa.list_(pa.float64()),
        "label": pa.int32(),
    }
    table = pa.Table.from_pylist(
        [dict(zip(column_types, row)) for row in rows], pa.schema(column_types)
    )
    conflicting_columns = (
        f"1 AS {name}" for name in ("vector", "windows", "cell", "is_anchor", "rank")
    )
    return (
        spark.createDataFrame(table)
        .selectExpr("*", *conflicting_columns)
        .repartition(3)
    )


def reference_triplets(rows, is_anchor, config=MiningConfig()):
    valid_vectors = {}
    non_null_rows = (row for row in rows if None not in row and None not in row[1])
    for vec_id, embedding, label in sorted(non_null_rows, key=lambda row: row[::-1]):
        if all(abs(x) < 1e6 for x in embedding):
            valid_vectors.setdefault(
                vec_id, (label, [math.floor(config.scale * x) for x in embedding])
            )
    triplets = []
    for anchor in sorted(filter(is_anchor, valid_vectors)):
        label, vector = valid_vectors[anchor]
        scores = {
            n: sum(map(mul, vector, valid_vectors[n][1]))
            for n in valid_vectors.keys() - {anchor}
        }
        ranked = sorted(scores, key=lambda n: (-scores[n], n))
        for positive in [n for n in ranked if valid_vectors[n][0] == label][
            : config.positives
        ]:
            low, high = (
                p * scores[positive] for p in (config.low_percent, config.high_percent)
            )
            candidates = [
                n
                for n in ranked
                if valid_vectors[n][0] != label and low <= 100 * scores[n] <= high
            ]
            for rank, n in enumerate(candidates[: config.negatives], 1):
                triplets.append(
                    (anchor, positive, rank, n, scores[positive], scores[n])
                )
    return sorted(triplets)


@pytest.mark.parametrize(
    "shape", [(1, 1, 1), (8, 8, 8), (37, 65, 19), (5, 0, 3), (64, 33, 130)]
)
@pytest.mark.parametrize("leaf_size", [2, 16])
def test_strassen_matches_naive_matmul(shape, leaf_size):
    rng = np.random.default_rng(0)
    left, right = (
        rng.integers(-(2**27), 2**27, dims) for dims in (shape[:2], shape[1:])
    )
    assert (
        multiply(left, right, leaf_size) == left.astype(object) @ right.astype(object)
    ).all()


def test_strassen_is_exact_despite_intermediate_overflow():
    left = np.diag([2**31, 2**31])
    right = np.diag([2**32 - 1, 2**32 - 1])
    assert multiply(left, right, 1).tolist() == [[2**63 - 2**31, 0], [0, 2**63 - 2**31]]


def test_merged_heaps_match_global_top_k():
    rng = np.random.default_rng(1)
    candidates = np.stack(
        [rng.integers(0, 4, 300), rng.integers(0, 9, 300), rng.permutation(300)]
    )
    min_scores = np.array([0, 5, 8, 9])
    merged = TopKHeaps(min_scores, 3)
    for chunk in np.array_split(candidates, 7, axis=1):
        heaps = TopKHeaps(min_scores, 3)
        heaps.offer(*chunk)
        merged.offer(*heaps.entries())
    ranked = sorted(
        candidates.T.tolist(), key=lambda candidate: (-candidate[1], candidate[2])
    )
    top_k = [
        [c for c in ranked if c[0] == i and c[1] >= min_scores[i]][:3] for i in range(4)
    ]
    assert sorted(merged.entries().T.tolist()) == sorted(sum(top_k, []))


@pytest.mark.parametrize(
    "sizes", [{}, {"block_components": 700, "shard_rows": 37}], ids=str
)
def test_triplets_match_brute_force_with_edge_cases_and_ties(spark, sizes):
    rng = random.Random(2)
    values = [-1, -0.5, -0.001, 0, 0.25, 0.5, 0.95, 1]
    rows = [
        (n, rng.choices(values, k=rng.randrange(5)), n % 4) for n in range(-20, 200)
    ]
    rows += [(n, [1, 0.5, 0.25], n % 2) for n in range(200, 320)]
    edge_case_vectors = [
        None,
        [None, 1],
        [math.nan],
        [math.inf, 0],
        [1e30],
        [0.01] * 50_000,
    ]
    rows += [(n, vector, 1) for n, vector in zip(range(400, 500, 5), edge_case_vectors)]
    rows += [(None, [1], 1), (500, [1], None), (505, [1], 77), rows[20], (5, [9], 9)]
    vectors_df = make_labelled_df(spark, rows)
    result_df = mine_hard_negatives(
        vectors_df, vectors_df.where("vec_id % 5 = 0"), **sizes
    )
    assert (
        collect_sorted_rows(result_df)
        == reference_triplets(rows, lambda n: n % 5 == 0)
        != []
    )


def test_score_window_is_inclusive_and_empty_for_scores_below_zero(spark):
    rows = [(0, [1], 0), (1, [100], 0), (2, [-100], 0)]
    rows += [(n, [x], 1) for n, x in enumerate([96, 95, 50, 49, -60], 10)]
    vectors_df = make_labelled_df(spark, rows)
    result_df = mine_hard_negatives(
        vectors_df, vectors_df.where("vec_id = 0"), MiningConfig(scale=1)
    )
    assert collect_sorted_rows(result_df) == [
        (0, 1, 1, 11, 100, 95),
        (0, 1, 2, 12, 100, 50),
    ]
    assert [dtype for _, dtype in result_df.dtypes] == ["bigint"] * 2 + ["int"] + [
        "bigint"
    ] * 3


def test_handles_empty_vectors_or_anchors(spark):
    vectors_df = make_labelled_df(spark, [(n, [1], n % 2) for n in range(4)])
    empty_df = make_labelled_df(spark, [])
    assert mine_hard_negatives(vectors_df, empty_df).collect() == []
    assert mine_hard_negatives(empty_df, vectors_df).collect() == []


def test_sample_embedding_triplets_match_brute_force(spark, data_root):
    rows = read_table_rows(
        data_root / "sf0.1", "embeddings", "vec_id", "embedding", "label"
    )
    result_df = hard_negatives(spark, str(data_root / "sf0.1"))
    assert (
        collect_sorted_rows(result_df)
        == reference_triplets(rows, lambda n: n % 50 == 0)
        != []
    )
