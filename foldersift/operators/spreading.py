"""Propagate values along graph edges ``(src, dst)`` without computing the transitive closure.

Each node keeps a pointer to one ancestor, and each iteration doubles the pointer length. A chain
of n nodes therefore takes about log2(n) iterations of n rows, versus n * n / 2 rows in its closure.
"""

from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldersift.operators.joins import skew_join
from foldersift.sources.scratch import IterationCheckpointer


def nearest_sources(
    sources: DataFrame, edges: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Return the best source reaching each node as ``(node, *by, priority, distance, source)``.

    ``sources`` has columns ``(node, *by, priority)``, and each source reaches itself at distance 0.
    Sources are ranked by ascending priority, then distance, then source id. Cycles are supported.
    """
    pointer_levels = _iter_doubled_pointers(
        edges.groupBy("dst").agg(F.min("src").alias("src"))
    )
    unit_edges = edges.selectExpr("src", "dst", "1L AS length")
    candidates = sources.selectExpr(
        "node",
        *by,
        "struct(priority, 0L AS distance, node AS source, true AS is_new) AS best",
    )
    checkpointer = IterationCheckpointer()
    while True:
        state, metrics = checkpointer.save(
            candidates.groupBy("node", *by).agg(F.min("best").alias("best")),
            improved="count_if(best.is_new)",
        )
        if not metrics["improved"]:
            return state.select("node", *by, "best.*").drop("is_new")
        src_state = state.withColumnRenamed("node", "src")
        messages = skew_join(unit_edges, src_state.where("best.is_new"), "src")
        if (jumps := next(pointer_levels, None)) is not None:
            messages = messages.unionByName(
                skew_join(jumps.where("length > 1"), src_state, "src")
            )
        candidates = state.withColumn(
            "best", F.col("best").withField("is_new", F.lit(False))
        ).union(
            messages.selectExpr(
                "dst",
                *by,
                "struct(best.priority, best.distance + length, best.source, true)",
            )
        )


def aggregate_subtrees(
    values: DataFrame, edges: DataFrame, by: Sequence[str], agg_exprs: Sequence[Column]
) -> DataFrame:
    """Aggregate ``values`` over each ``node`` and its descendants in a forest (unique ``dst``).

    Each of ``agg_exprs`` must be aliased to its input column's name. Every iteration doubles the
    levels covered by a node's total by merging in the totals of the nodes that point to it.
    """
    totals = values.groupBy("node", *by).agg(*agg_exprs)
    for pointers in _iter_doubled_pointers(edges):
        joined = skew_join(
            totals, pointers.selectExpr("dst AS node", "src"), "node", "left"
        )
        contributions = joined.withColumn(
            "node", F.explode(F.array("node", "src"))
        ).dropna(subset="node")
        totals = contributions.groupBy("node", *by).agg(*agg_exprs)
    return totals


def _iter_doubled_pointers(pointers: DataFrame) -> Iterator[DataFrame]:
    """Yield ``(src, dst, length)`` for lengths 1, 2, 4, ... up to the longest possible simple path."""
    checkpointer = IterationCheckpointer()
    pointers = pointers.selectExpr("src", "dst", "1L AS length")
    length = 1
    pointers, metrics = checkpointer.save(pointers, count="count(*)")
    max_length = metrics["count"]
    while metrics["count"] and length <= max_length:
        yield pointers
        joined = skew_join(
            pointers, pointers.selectExpr("dst AS src", "src AS beyond"), "src"
        )
        doubled = joined.where("beyond != dst").selectExpr(
            "beyond src", "dst", "2 * length length"
        )
        pointers, metrics = checkpointer.save(doubled, count="count(*)")
        length *= 2
