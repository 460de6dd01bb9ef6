"""Nested interval encoding of paths, so that each subtree is a contiguous range of positions.

Paths are numbered in depth-first order, with gaps. The ``spare`` positions after each path are
reserved for descendants inserted later, so that existing paths need no renumbering.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldersift.functions.paths import path_key
from foldersift.operators.joins import skew_join
from foldersift.operators.ordered import number_rows
from foldersift.sources.layout import POSITION_BITS

# Positions from 1 to this value are reserved for new top-level nodes.
TOP_LEVEL_GAP = 2 ** (POSITION_BITS - 4)

# New paths use 1/_SHARE of their anchor's spare positions, with at least one position each.
_SHARE = 16


def assign_path_intervals(
    paths: DataFrame, counts: DataFrame, path_count: int
) -> DataFrame:
    """Add ``path_count``, ``range_start``, ``range_end`` and ``spare`` to all paths of a tree.

    ``counts`` has the ``path_count`` of each ``path_key`` with descendants. Sorting by ``ids``
    gives depth-first order, and range partitioning splits even the largest folder.
    """
    step = (2**POSITION_BITS - 1 - TOP_LEVEL_GAP) // max(path_count, 1)
    inner_paths = (
        paths.where("in_trunk")
        .withColumn("path_key", path_key("ids"))
        .join(counts, "path_key")
    )
    leaf_paths = paths.where("NOT in_trunk").withColumn("path_count", F.lit(1))
    ranked = number_rows(
        inner_paths.drop("path_key").unionByName(leaf_paths), ["ids"], "rank", start=0
    )
    return _with_ranges(ranked, f"{TOP_LEVEL_GAP + 1}L + rank * {step}L", f"{step}L")


def explode_prefixes(changes: DataFrame) -> DataFrame:
    """Explode each changed path (``own_key``, ``growth``) into its prefixes, including itself."""
    keyed_changes = changes.withColumn("own_key", path_key("ids"))
    return keyed_changes.selectExpr("*", "posexplode(ids) AS (at, file_id)").select(
        "own_key",
        "growth",
        "file_id",
        path_key("slice(ids, 1, at + 1)").alias("path_key"),
    )


def allocate_subintervals(
    new_paths: DataFrame, row_count: int
) -> tuple[DataFrame, DataFrame]:
    """Allocate a range to each new path from the ``spare`` positions of its ``anchor``.

    The anchor holds the ``range_start`` and ``spare`` of the nearest existing ancestor path.
    Returns the paths with their ranges, and each anchor's ``range_start`` and ``spare_left``.
    ``spare_left`` is negative if the paths don't fit.
    """
    ranked = number_rows(new_paths, ["anchor", "ids"], "rank", row_count=row_count)
    allocations = (
        ranked.groupBy("anchor")
        .agg(F.min("rank").alias("first_rank"), F.count("*").alias("demand"))
        .withColumn(
            "step", F.expr(f"greatest(anchor.spare DIV ({_SHARE} * demand), 1)")
        )
        .withColumn("spare_left", F.expr("anchor.spare - demand * step"))
    )
    start_sql = "anchor.range_start + spare_left + 1 + (rank - first_rank) * step"
    allocated_paths = _with_ranges(
        skew_join(ranked, allocations, "anchor"), start_sql, "step"
    )
    return allocated_paths, allocations.select("anchor.range_start", "spare_left")


def _with_ranges(paths: DataFrame, start_sql: str, step_sql: str) -> DataFrame:
    return paths.selectExpr(
        "*",
        f"{start_sql} AS range_start",
        f"{start_sql} + path_count * {step_sql} - 1 AS range_end",
        f"{step_sql} - 1 AS spare",
    )
