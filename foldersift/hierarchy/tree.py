"""Enumerate all paths from a top-level node to each file.

A file may have several parents, so it may have several paths. A path never repeats a node, so
cycles are safe to traverse; an unreachable node has no paths. A path's *label* concatenates the
non-null names of its nodes.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import count, takewhile
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldersift.functions.aggregates import total
from foldersift.functions.files import is_folder
from foldersift.functions.paths import LABEL_SEPARATOR, join_labels, path_key
from foldersift.hierarchy.nodes import (
    ROOT_PATTERN,
    distinct_parents,
    inner_nodes,
    node_edges,
    get_parentless_nodes,
    with_parent_ids,
)
from foldersift.operators.joins import skew_join, union_by_name
from foldersift.operators.simple_paths import (
    DEFAULT_LIMITS,
    Expansion,
    PathLimits,
    simple_paths,
)
from foldersift.sources.scratch import checkpoint, stage

# For each path column: its value on a single-node path, and the function that merges two segments.
_SINGLE_NODE_EXPRS = {"ids": "array(id)", "label": "name", "path": "array(db_id)"}
_MERGE_FUNCTIONS = {"ids": F.concat, "label": join_labels, "path": F.concat}

# Maximum number of prefixes that a path's count is rolled up to in one pass.
_PREFIXES = 32


@dataclass(frozen=True)
class FolderTree:
    """The paths of a folder graph.

    Only the ``trunk``, the paths to nodes that have children, is computed iteratively. Leaf paths
    are derived from it with one join, so a report can join just the files it needs. ``depth``,
    if known, is an upper bound on the length of the trunk paths.
    """

    nodes: DataFrame
    parents: DataFrame
    trunk: DataFrame
    depth: int | None = None

    @classmethod
    def of(
        cls,
        files: DataFrame,
        parents: DataFrame,
        root_pattern: str = ROOT_PATTERN,
        limits: PathLimits = DEFAULT_LIMITS,
    ) -> Self:
        """Build a tree from ``files``, adding a placeholder for each missing parent."""
        inner = checkpoint(inner_nodes(files, parents, root_pattern))
        file_nodes = files.withColumn("is_placeholder", F.lit(False))
        nodes = union_by_name([file_nodes, inner.where("is_placeholder")])
        return cls(nodes, parents, *_expand_trunk(inner, parents, ["label"], limits))

    @classmethod
    def numbered(
        cls,
        nodes: DataFrame,
        parents: DataFrame,
        limits: PathLimits = DEFAULT_LIMITS,
        inner: DataFrame | None = None,
        top_nodes: DataFrame | None = None,
    ) -> Self:
        """Build a tree whose paths include each node's ``db_id``. Every node must have one.

        If already computed, pass the nodes that have children as ``inner``, and the parentless
        subset of those as ``top_nodes``.
        """
        if inner is None:
            inner = nodes.join(distinct_parents(parents), "id", "left_semi")
        return cls(
            nodes,
            parents,
            *_expand_trunk(inner, parents, ["label", "path"], limits, top_nodes),
        )

    def paths(
        self, nodes: DataFrame | None = None, top_nodes: DataFrame | None = None
    ) -> DataFrame:
        """Return one row per path to the given nodes, or to all nodes by default.

        Adds ``ids``, ``label`` and, in a numbered tree, ``path`` to the nodes' own columns.
        If already computed, pass the parentless subset of the nodes as ``top_nodes``.
        """
        nodes = self.nodes if nodes is None else nodes
        top_nodes = (
            get_parentless_nodes(nodes, self.parents)
            if top_nodes is None
            else top_nodes
        )
        child_paths = join_children(self.trunk, self.parents, nodes)
        return _to_single_node_paths(
            top_nodes, _get_path_columns(self.trunk)
        ).unionByName(child_paths)

    def paths_of_each(self, *groups: DataFrame) -> list[DataFrame]:
        """Return :meth:`paths` for each group of nodes, joining the edges and trunk only once.

        The paths are materialized, so the groups should include only the columns that are needed.
        """
        tagged = union_by_name(
            nodes.withColumn("_group", F.lit(i)) for i, nodes in enumerate(groups)
        )
        staged_paths = stage(self.paths(checkpoint(tagged)))
        return [
            staged_paths.where(F.col("_group") == i).select(
                *nodes.columns, *_get_path_columns(self.trunk)
            )
            for i, nodes in enumerate(groups)
        ]

    def grown(self, inner: DataFrame, limits: PathLimits = DEFAULT_LIMITS) -> Self:
        """Return a copy with the trunk extended to ``inner`` nodes, none of which is on a path yet."""
        columns = _get_path_columns(self.trunk)
        edges = self.parents.withColumnRenamed("file_id", "id")
        edges = skew_join(
            edges, inner.selectExpr("id AS parent_id"), "parent_id", "left_semi"
        )
        inner_steps = _to_single_node_paths(skew_join(edges, inner, "id"), columns)
        steps = union_by_name([self.paths(inner), inner_steps]).withColumnRenamed(
            "ids", "lineage"
        )
        merge_functions = {
            "lineage" if name == "ids" else name: _MERGE_FUNCTIONS[name]
            for name in columns
        }
        new_paths = simple_paths(steps, merge_functions, limits).paths.withColumn(
            "ids", F.col("lineage")
        )
        trunk = self.trunk.unionByName(new_paths.select(*self.trunk.columns))
        return replace(self, trunk=trunk, depth=None)

    def checked(self, limits: PathLimits = DEFAULT_LIMITS) -> Self:
        """Validate this tree against ``limits`` and return it. Leaf paths are counted, not built."""
        path_stats = self.trunk.groupBy(F.col("id").alias("parent_id")).agg(
            F.count("*").alias("paths"), F.max(F.size("ids")).alias("depth")
        )
        max_stats = path_stats.agg(
            *(F.zeroifnull(F.max(name)) for name in ("depth", "paths"))
        )
        if limits.allow_one_more_step(*max_stats.first()):
            return self
        leaves = self.nodes.select("id").join(
            distinct_parents(self.parents), "id", "left_anti"
        )
        leaf_counts = with_parent_ids(leaves, self.parents).groupBy("parent_id").count()
        leaf_stats = leaf_counts.join(path_stats, "parent_id", "left").selectExpr(
            "IF(parent_id IS NULL, 0, depth) + 1 AS depth",
            "IF(parent_id IS NULL, 1D, paths) * count AS paths",
            "count AS steps",
        )
        totals = leaf_stats.union(path_stats.selectExpr("depth", "paths", "1")).agg(
            F.zeroifnull(F.max("depth")), total("paths"), total("steps")
        )
        limits.check(*totals.first())
        return self

    def folder_locations(self, located: DataFrame | None = None) -> DataFrame:
        """Return each folder path with ``children_count``, the number of paths it is a prefix of.

        An empty folder has a count of 1, and a file with two paths counts twice. Leaf nodes are
        pre-aggregated per parent, so only the trunk paths are rolled up to their prefixes.
        If already computed, pass the folders' :meth:`paths` as ``located``.
        """
        leaf_counts = (
            node_edges(self.nodes.where("NOT is_placeholder"), self.parents)
            .where("NOT is_inner")
            .groupBy(F.col("parent_id").alias("id"))
            .agg(F.count("*").alias("leaves"))
        )
        amounts = skew_join(self.trunk, leaf_counts, "id", "left").selectExpr(
            "ids", "1 + coalesce(leaves, 0) AS amount"
        )
        counts = prefix_sums(amounts, self.trunk, self.depth).toDF(
            "path_key", "children_count"
        )
        folder_paths = (
            self.paths(self.nodes.where(is_folder())) if located is None else located
        )
        with_counts = folder_paths.withColumn("path_key", path_key("ids")).join(
            counts, "path_key", "left"
        )
        return with_counts.drop("path_key").fillna(1, "children_count")


def prefix_sums(
    amounts: DataFrame, trunk: DataFrame, depth: int | None = None
) -> DataFrame:
    """Return ``(path_key, amount)`` with the sum of the amounts at or below each trunk path.

    Each ``(ids, amount)`` row of ``amounts`` is rolled up to its nearest prefixes using fixed-width
    keys. If ``depth`` exceeds what one pass covers, further passes use increasing strides.
    """
    if depth is None:
        depth = trunk.selectExpr("max(size(ids))").first()[0]
    for stride in takewhile(
        lambda length: length <= (depth or 1), (_PREFIXES**n for n in count())
    ):
        min_length_sql = f"greatest(size(ids) - {stride * (_PREFIXES - 1)}, 1)"
        totals = (
            amounts.withColumn(
                "n",
                F.expr(f"explode(sequence(size(ids), {min_length_sql}, -{stride}))"),
            )
            .groupBy(path_key("slice(ids, 1, n)").alias("path_key"))
            .agg(F.sum("amount").alias("amount"))
        )
        amounts = trunk.select("ids", path_key("ids").alias("path_key")).join(
            totals, "path_key"
        )
    return totals


def join_children(
    frontier: DataFrame, parents: DataFrame, nodes: DataFrame
) -> DataFrame:
    """Extend each path in ``frontier`` by one edge to ``nodes``, skipping nodes already on it."""
    columns = _get_path_columns(frontier)
    parent_paths = frontier.select(
        F.col("id").alias("parent_id"), F.struct(*columns).alias("above")
    )
    children = skew_join(parents.withColumnRenamed("file_id", "id"), nodes, "id")
    joined = skew_join(children, parent_paths, "parent_id").where(
        "NOT array_contains(above.ids, id)"
    )
    extended = {
        name: _MERGE_FUNCTIONS[name](F.col(f"above.{name}"), F.col(name))
        for name in columns
    }
    return (
        _to_single_node_paths(joined, columns)
        .withColumns(extended)
        .drop("parent_id", "above")
    )


def path_elements(filetree: DataFrame) -> DataFrame:
    """Explode each numbered path into one row per ``db_id``, with its 1-based position ``ord``."""
    elements = filetree.selectExpr(
        "file_id", "path", "posexplode(path) AS (ord, db_id)"
    )
    return elements.withColumn("ord", F.expr("bigint(ord + 1)"))


def containing_paths(paths: DataFrame, column: str = "path") -> DataFrame:
    """Pair each path in ``column`` with itself and its ancestor paths, along with their node ids.

    Testing for containment would require a cross join. A path's ancestors are its own prefixes,
    so exploding the prefixes turns subtree queries into equi-joins.
    """
    return paths.selectExpr(
        "id", column, "posexplode(ids) AS (place, ancestor_id)"
    ).selectExpr(
        "ancestor_id",
        f"slice({column}, 1, place + 1) AS ancestor_path",
        "id AS file_id",
        column,
    )


def path_labels(
    filetree: DataFrame, nodes: DataFrame, separator: str = LABEL_SEPARATOR
) -> DataFrame:
    """Relabel stored paths after renames or with another separator, without recomputing them."""
    elements = skew_join(
        path_elements(filetree), nodes.select("db_id", "name"), "db_id"
    )
    indexed_name = F.when(F.col("name").isNotNull(), F.struct("ord", "name"))
    ordered_names = F.sort_array(F.collect_list(indexed_name))["name"]
    label = F.when(F.count("name") > 0, F.array_join(ordered_names, separator))
    return elements.groupBy("file_id", "path").agg(label.alias("label"))


def _expand_trunk(
    inner: DataFrame,
    parents: DataFrame,
    path_columns: Sequence[str],
    limits: PathLimits,
    top_nodes: DataFrame | None = None,
) -> Expansion:
    steps = _to_single_node_paths(
        with_parent_ids(inner, parents, top_nodes), path_columns
    )
    return simple_paths(
        steps, {name: _MERGE_FUNCTIONS[name] for name in path_columns}, limits
    )


def _to_single_node_paths(nodes: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Convert each node to a single-node path."""
    return nodes.withColumns(
        {name: F.expr(_SINGLE_NODE_EXPRS[name]) for name in columns}
    )


def _get_path_columns(paths: DataFrame) -> list[str]:
    return [name for name in _SINGLE_NODE_EXPRS if name in paths.columns]
