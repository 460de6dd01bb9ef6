"""Transitive containment (ancestor-descendant relationships) in the folder graph.

Unlike path enumeration, containment counts a node once even if several paths lead to it, and it
also covers cycles that are unreachable from any top-level node.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldersift.hierarchy.nodes import distinct_parents
from foldersift.operators.components import cyclic_components
from foldersift.operators.joins import skew_join, union_by_name
from foldersift.operators.reach import distances, inner_distances
from foldersift.operators.spreading import aggregate_subtrees
from foldersift.sources.scratch import checkpoint


def to_downward_edges(parents: DataFrame) -> DataFrame:
    """Convert parent edges to the graph operators' schema: ``src`` (parent), ``dst`` (child)."""
    return parents.withColumnsRenamed({"parent_id": "src", "file_id": "dst"})


def inner_edges(parents: DataFrame) -> DataFrame:
    """Return the downward edges between non-leaf nodes, excluding self-loops."""
    inner_ids = distinct_parents(parents).toDF("dst")
    return checkpoint(
        skew_join(
            to_downward_edges(parents).where("src != dst"),
            inner_ids,
            "dst",
            "left_semi",
        )
    )


def parent_ancestors(parents: DataFrame, among: DataFrame) -> DataFrame:
    """Return ``(ancestor_id, parent_id, distance)`` for ids in ``among`` at or above each parent.

    Best suited to ids that are rarely descendants of one another, such as top-level nodes.
    """
    reachable = inner_distances(
        to_downward_edges(parents), among.selectExpr("id AS src")
    )
    return reachable.selectExpr("src AS ancestor_id", "dst AS parent_id", "distance")


def build_subgraphs(
    members: DataFrame, parents: DataFrame, scope: str
) -> tuple[DataFrame, DataFrame]:
    """Build the subgraph induced by the ids in ``members`` for each value of ``scope``.

    Returns each subgraph's downward edges and its top-level nodes (as ``src``).
    Edges are joined first on the endpoint that belongs to fewer subgraphs. Otherwise, a file that
    every user lists under a different parent would produce a cross product of users and parents.
    """
    counts = checkpoint(members.groupBy("id").count())
    edges_with_counts = skew_join(
        to_downward_edges(parents), counts.toDF("src", "src_count"), "src"
    )
    edges_with_counts = skew_join(
        edges_with_counts, counts.toDF("dst", "dst_count"), "dst"
    ).selectExpr(
        "src",
        "dst",
        "IF(src_count < dst_count, src, dst) AS rare_end",
        "IF(src_count < dst_count, dst, src) AS id",
    )
    candidate_edges = skew_join(
        edges_with_counts, members.selectExpr(scope, "id AS rare_end"), "rare_end"
    )
    edges = checkpoint(
        skew_join(candidate_edges, members, [scope, "id"], "left_semi").select(
            scope, "src", "dst"
        )
    )
    children = edges.selectExpr(scope, "dst AS src").distinct()
    return edges, members.selectExpr(scope, "id AS src").join(
        children, [scope, "src"], "left_anti"
    )


class Containment:
    """The folder graph with each cycle condensed into one node, for aggregating over descendants.

    A node with a single parent is only reachable through that parent, so single-parent subtrees
    are aggregated by pointer doubling. Only the few folders and items with multiple parents are
    expanded to all their ancestors, so that they count once per ancestor.
    """

    def __init__(self, parents: DataFrame):
        edges = inner_edges(parents)
        self_loops = to_downward_edges(parents).where("src = dst")
        self._cycles = checkpoint(
            cyclic_components(edges.unionByName(self_loops)).drop("size")
        )
        condensed_edges = self._merged(self._merged(edges, "src"), "dst")
        self._edges = checkpoint(
            _with_single_parent_flag(condensed_edges.where("src != dst"), "dst")
        )

    def totals(
        self,
        item_parents: DataFrame,
        metrics: DataFrame,
        agg_functions: Mapping[str, str],
        by: Sequence[str] = (),
    ) -> DataFrame:
        """Aggregate the distinct items in or below each node into ``(id, *by, *agg_functions)``.

        ``item_parents`` has ``(item, parent_id)`` and ``metrics`` has
        ``(item, *by, *agg_functions)``. ``agg_functions`` maps each column to a SQL aggregate
        function, which must be able to re-aggregate its own partial results.
        """
        aggregates = [
            F.expr(f"{function}({name}) AS {name}")
            for name, function in agg_functions.items()
        ]
        item_parents = self._merged(
            item_parents.selectExpr("item", "parent_id AS node"), "node"
        )
        item_parents = checkpoint(_with_single_parent_flag(item_parents, "item"))
        single_parent_metrics = skew_join(
            metrics, item_parents.where("is_sole"), "item"
        )
        subtotals = checkpoint(
            aggregate_subtrees(
                single_parent_metrics, self._edges.where("is_sole"), by, aggregates
            )
        )

        multi_parent_items = union_by_name(
            [
                item_parents.where("NOT is_sole").selectExpr(
                    "item", "false AS is_node", "node AS src"
                ),
                self._edges.where("NOT is_sole").selectExpr(
                    "dst AS item", "true is_node", "src"
                ),
            ]
        )
        upward_edges = self._edges.selectExpr("dst AS src", "src AS dst")
        ancestors = distances(upward_edges, multi_parent_items.select("src").distinct())
        item_ancestors = skew_join(multi_parent_items, ancestors, "src").selectExpr(
            "item", "is_node", "dst AS node"
        )
        item_metrics = union_by_name(
            [
                metrics.selectExpr("*", "false AS is_node"),
                subtotals.selectExpr(
                    "* EXCEPT (node)", "node AS item", "true AS is_node"
                ),
            ]
        )
        multi_parent_metrics = skew_join(
            item_ancestors.distinct(), item_metrics, ["item", "is_node"]
        )
        totals = (
            union_by_name([subtotals, multi_parent_metrics])
            .groupBy("node", *by)
            .agg(*aggregates)
        )
        cycle_members = self._cycles.where("node != component").selectExpr(
            "node id", "component node"
        )
        totals_by_id = union_by_name(
            [
                totals.selectExpr("*", "node AS id"),
                skew_join(cycle_members, totals, "node"),
            ]
        )
        return totals_by_id.select("id", *by, *agg_functions)

    def on_cycles(self) -> DataFrame:
        """Return the ``id`` of each node that is part of a cycle."""
        return self._cycles.selectExpr("node AS id")

    def _merged(self, df: DataFrame, column: str) -> DataFrame:
        joined = skew_join(df, self._cycles.toDF(column, "component"), column, "left")
        return joined.withColumn(column, F.coalesce("component", column)).drop(
            "component"
        )


def subtree_totals(
    metrics: DataFrame, parents: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Sum ``metrics`` over the distinct descendants of each node, excluding the node itself.

    ``metrics`` has ``id``, the grouping columns ``by`` and the numeric columns to sum.
    """
    metric_cols = [name for name in metrics.columns if name not in ("id", *by)]
    containment = Containment(parents)
    totals = containment.totals(
        parents.withColumnRenamed("file_id", "item"),
        metrics.withColumnRenamed("id", "item"),
        dict.fromkeys(metric_cols, "sum"),
        by,
    )
    cycle_offsets = metrics.join(containment.on_cycles(), "id").withColumns(
        {n: -F.col(n) for n in metric_cols}
    )
    return (
        union_by_name([totals, cycle_offsets])
        .groupBy("id", *by)
        .agg(*(F.sum(name).alias(name) for name in metric_cols))
    )


def _with_single_parent_flag(edges: DataFrame, child_col: str) -> DataFrame:
    """Deduplicate edges and add ``is_sole``, which is true if the child has exactly one parent."""
    edges = edges.distinct()
    return skew_join(
        edges,
        edges.groupBy(child_col).agg(F.expr("count(*) = 1 AS is_sole")),
        child_col,
    )
