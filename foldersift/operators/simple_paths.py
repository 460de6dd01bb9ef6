"""Enumerate all simple paths (no repeated nodes) from the roots of a directed graph.

Paths are extended by segments that double in length each iteration, so depth d takes about
log2(d) iterations. Each path is produced exactly once, so no deduplication is needed.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldersift.sources.scratch import IterationCheckpointer

MergeFunctions = Mapping[str, Callable[[Column, Column], Column]]

# A row with no parent is a complete path from a root; any other is a segment below `parent_id`.
_IS_PATH = "parent_id IS NULL"
_IS_SEGMENT = "parent_id IS NOT NULL"

_BASE_PATH_LIMIT = 50_000_000
_PATH_LIMIT_PER_EDGE = 100


class PathLimitError(RuntimeError):
    """Raised when the graph exceeds the configured depth or path count limit."""


@dataclass(frozen=True)
class PathLimits:
    """Limits on path expansion. Exceeding one raises instead of returning partial results.

    Nested nodes with multiple parents grow the path count exponentially, so ``max_paths`` is
    checked against an estimate before each iteration. By default it scales with the graph size.
    """

    max_depth: int = 10_000
    max_paths: int | None = None

    def allowed_paths(self, edge_count: int) -> int:
        if self.max_paths is None:
            return _BASE_PATH_LIMIT + _PATH_LIMIT_PER_EDGE * edge_count
        return self.max_paths

    def allow_one_more_step(self, depth: int, fan_in: int) -> bool:
        """Return whether one more hop is guaranteed to fit, given up to ``fan_in`` paths per node."""
        within_path_limit = self.max_paths is None and fan_in <= _PATH_LIMIT_PER_EDGE
        return within_path_limit and depth < self.max_depth

    def check(self, depth: int, path_count: float, edge_count: int) -> None:
        """Raise ``PathLimitError`` if a limit is exceeded. ``edge_count`` includes root rows."""
        if depth > self.max_depth:
            raise PathLimitError(f"Nesting is deeper than {self.max_depth:,} levels")
        if path_count > (path_limit := self.allowed_paths(edge_count)):
            raise PathLimitError(f"Expansion would try more than {path_limit:,} paths")


DEFAULT_LIMITS = PathLimits()


class Expansion(NamedTuple):
    """The expanded paths and the number of nodes in the longest one."""

    paths: DataFrame
    depth: int


def simple_paths(
    edges: DataFrame, merge_funcs: MergeFunctions, limits: PathLimits = DEFAULT_LIMITS
) -> Expansion:
    """Expand ``edges`` into paths ``(id, ids, ...)``: the last node, and all nodes from the root.

    ``edges`` has one ``(parent_id, id, ...)`` row per edge, plus one with a null parent per root.
    ``merge_funcs`` maps each remaining column to an associative function that combines the values
    of a path prefix and the segment appended to it.
    """
    checkpointer = IterationCheckpointer()
    paths, segments, metrics = _checkpoint_paths_and_segments(
        checkpointer,
        edges.where("NOT parent_id <=> id").selectExpr(
            "parent_id", "id", "array(id) AS ids", *merge_funcs
        ),
    )
    path_count = metrics["paths"]
    segment_count = metrics["segments"]
    depth = metrics["depth"]
    edge_count = path_count + segment_count
    path_limit = limits.allowed_paths(edge_count)

    # Invariant: paths of up to `covered_depth` nodes are known, segments have `stride` nodes, and at
    # most `fan_in` of either end at one node. An estimate is only needed if that bound is too loose.
    stride = covered_depth = 1
    fan_in = path_count + segment_count
    while segment_count and metrics["depth"] == covered_depth:
        frontier = paths.where(F.size("ids") > covered_depth - stride)
        estimated_paths = estimated_segments = segment_count * fan_in
        if path_count + estimated_paths > path_limit:
            fan_in, estimated_paths, estimated_segments = _estimate_next_iteration(
                frontier, segments
            )
        limits.check(covered_depth, path_count + estimated_paths, edge_count)

        # Segment counts can explode in unreachable subgraphs, such as rootless cycles. Skip doubling then.
        should_double = stride == covered_depth and estimated_segments <= path_limit
        prefixes = frontier.unionByName(segments) if should_double else frontier
        new_paths, new_segments, metrics = _checkpoint_paths_and_segments(
            checkpointer, _extend_paths(prefixes, segments, merge_funcs)
        )
        paths = paths.unionByName(new_paths)
        path_count = path_count + metrics["paths"]
        depth = max(depth, metrics["depth"])
        limits.check(depth, path_count, edge_count)
        covered_depth += stride
        if should_double:
            segments = new_segments
            segment_count = metrics["segments"]
            stride = covered_depth
        fan_in = min(fan_in**2 + fan_in, path_count + segment_count)
    return Expansion(paths.drop("parent_id"), depth)


def _checkpoint_paths_and_segments(
    checkpointer: IterationCheckpointer, df: DataFrame
) -> tuple[DataFrame, DataFrame, dict[str, int]]:
    df, metrics = checkpointer.save(
        df,
        paths=f"count_if({_IS_PATH})",
        segments=f"count_if({_IS_SEGMENT})",
        depth=f"coalesce(max(IF({_IS_PATH}, size(ids), 0)), 0)",
    )
    return df.where(_IS_PATH), df.where(_IS_SEGMENT), metrics


def _extend_paths(
    prefixes: DataFrame, segments: DataFrame, merge_funcs: MergeFunctions
) -> DataFrame:
    join_condition = F.expr(
        """above.id = below.parent_id
        AND NOT arrays_overlap(above.ids, below.ids)
        AND (above.parent_id IS NULL OR NOT array_contains(below.ids, above.parent_id))"""
    )
    merged_cols = [
        merge(F.col(f"above.{name}"), F.col(f"below.{name}")).alias(name)
        for name, merge in {"ids": F.concat, **merge_funcs}.items()
    ]
    joined = prefixes.alias("above").join(segments.alias("below"), join_condition)
    return joined.select("above.parent_id", "below.id", *merged_cols)


def _estimate_next_iteration(
    frontier: DataFrame, segments: DataFrame
) -> tuple[int, float, float]:
    """Return the maximum fan-in and the next iteration's candidate path and segment counts."""
    endpoints = frontier.unionByName(segments).selectExpr(
        f"stack(2, id, IF({_IS_PATH}, 'path', 'segment'), parent_id, 'exit') AS (node, kind)"
    )
    degrees = (
        endpoints.dropna()
        .groupBy("node")
        .agg(
            *(
                F.expr(f"count_if(kind = '{k}') AS {k}s")
                for k in ("path", "segment", "exit")
            )
        )
    )
    agg_exprs = [
        "max(paths + segments)",
        "sum(1D * paths * exits)",
        "sum(1D * segments * exits)",
    ]
    return tuple(degrees.selectExpr(*agg_exprs).first())
