"""Weighted PageRank over edges ``(src, dst, weight)``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldersift.operators.joins import skew_join
from foldersift.sources.scratch import (
    IterationCheckpointer,
    checkpoint,
    save_with_metrics,
)


def pagerank(
    edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Return ``(node, score, in_degree)`` after exactly ``iterations`` updates of uniform scores.

    Dangling nodes distribute their score evenly across all nodes, so the scores sum to 1. The
    uniform contribution is a scalar, derived from a metric collected at each checkpoint.
    """
    edges = checkpoint(edges)
    nodes, node_metrics = save_with_metrics(
        edges.selectExpr(
            "stack(2, src, double(weight), 0, dst, 0D, 1) AS (node, weight, incoming)"
        )
        .groupBy("node")
        .agg(F.sum("weight").alias("out_weight"), F.sum("incoming").alias("in_degree"))
        .withColumn("number", F.monotonically_increasing_id()),
        node_count="greatest(count(*), 1)",
    )
    transitions = checkpoint(_build_transitions(edges, nodes, damping))
    scores = nodes.selectExpr(
        "number AS src", f"1 / {node_metrics['node_count']} AS score"
    )
    checkpointer = IterationCheckpointer()
    for _ in range(iterations):
        contributions, score_metrics = checkpointer.save(
            _sum_contributions(transitions, scores), total="coalesce(sum(score), 0D)"
        )
        uniform_score = (1 - score_metrics["total"]) / node_metrics["node_count"]
        scores = contributions.withColumn("score", F.col("score") + uniform_score)
    ranked = nodes.join(scores.withColumnRenamed("src", "number"), "number")
    return ranked.select("node", "score", "in_degree")


def _sum_contributions(transitions: DataFrame, scores: DataFrame) -> DataFrame:
    by_destination = skew_join(transitions, scores, "src").groupBy(
        F.col("dst").alias("src")
    )
    return by_destination.agg(F.expr("sum(share * score) AS score"))


def _build_transitions(edges: DataFrame, nodes: DataFrame, damping: float) -> DataFrame:
    """Build ``(src, dst, share)`` on numeric ids, with zero-weight self-loops for in-degree 0."""
    src_nodes = nodes.selectExpr("node AS src", "number AS giver", "out_weight")
    dst_nodes = nodes.selectExpr("node AS dst", "number AS taker")
    transitions = skew_join(
        skew_join(edges, src_nodes, "src"), dst_nodes, "dst"
    ).selectExpr(
        "giver AS src", "taker AS dst", f"{damping}D * weight / out_weight AS share"
    )
    return transitions.union(
        nodes.where("in_degree = 0").selectExpr("number", "number", "0D")
    )
