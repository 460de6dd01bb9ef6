"""Connected and strongly connected components of a graph of edges ``(src, dst)``.

Both algorithms propagate the minimum node ID as a label. State is one row per node rather than per
node pair, so it stays linear in size even for a giant component or a long cycle.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldersift.operators.joins import skew_join, union_by_name
from foldersift.operators.reach import find_chain_ends
from foldersift.sources.scratch import IterationCheckpointer, checkpoint, stage

# Keep trimming while each pass retains at most this fraction of the edges.
_TRIM_THRESHOLD = 0.9


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for each node with an edge, ignoring direction.

    Each component is labelled by its lowest node ID.
    """
    symmetric_edges = checkpoint(_symmetrise_edges(edges).drop("forward").distinct())
    return _propagate_min_labels(symmetric_edges, symmetric=True).withColumnRenamed(
        "label", "component"
    )


def cyclic_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component, size)`` for each node on a cycle, including self-loops.

    Mutually reachable nodes share a component, labelled by its lowest node ID. Minimum labels are
    propagated in both directions, and a node whose two labels match belongs to that label's
    component. An edge whose endpoints differ in either label is on no cycle and is removed, which
    exposes further components. The search orders nodes by hash: otherwise, a chain of cycles with
    increasing IDs would resolve only one cycle per iteration.
    """
    self_loops = edges.where("src = dst")
    members = [
        self_loops.selectExpr(
            "src AS node", "string(NULL) AS found_by", "true AS has_loop"
        )
    ]
    remaining = _trim(edges.where("src != dst"))
    if remaining is not None:
        remaining = _trim(_drop_dangling_chains(remaining))
    if remaining is not None:
        remaining = remaining.selectExpr(
            *(
                f"struct(xxhash64({end}) AS lot, {end} AS id) AS {end}"
                for end in ("src", "dst")
            )
        )
    while remaining is not None:
        labels = _propagate_min_labels(
            _symmetrise_edges(remaining), symmetric=False, scope=["forward"]
        )
        label_pairs = stage(
            labels.groupBy("node").agg(
                F.expr("max(IF(forward, label, NULL)) AS ahead"),
                F.expr("max(IF(forward, NULL, label)) AS behind"),
            )
        )
        resolved = label_pairs.where("ahead = behind")
        members.append(resolved.selectExpr("node.id AS node", "ahead.id AS found_by"))
        unresolved = label_pairs.where("ahead != behind")
        labelled_edges = skew_join(
            remaining, unresolved.withColumnRenamed("node", "src"), "src"
        )
        same_label_edges = skew_join(
            labelled_edges,
            unresolved.withColumnRenamed("node", "dst"),
            ["dst", "ahead", "behind"],
        )
        remaining = _trim(same_label_edges.select("src", "dst"))

    nodes = (
        union_by_name(members)
        .groupBy("node")
        .agg(
            F.expr("coalesce(min(found_by), node) AS mark"),
            F.expr("any(has_loop) AS has_loop"),
        )
    )
    components = nodes.groupBy("mark").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    assignments = skew_join(nodes, components, "mark")
    return assignments.where("size > 1 OR has_loop").select("node", "component", "size")


def _symmetrise_edges(edges: DataFrame) -> DataFrame:
    directions = (
        "(true AS forward, src, dst), (false AS forward, dst AS src, src AS dst)"
    )
    return edges.selectExpr(f"inline(array({directions}))")


def _trim(edges: DataFrame) -> DataFrame | None:
    """Iteratively remove the edges of source and sink nodes. Return ``None`` if no edges remain."""
    checkpointer = IterationCheckpointer()
    previous_count = float("inf")
    while True:
        internal_nodes = (
            _symmetrise_edges(edges)
            .groupBy("src")
            .agg(F.expr("min(forward) != max(forward) AS passable"))
            .where("passable")
            .select("src")
        )
        edges = skew_join(edges, internal_nodes.toDF("dst"), "dst", "left_semi")
        edges, metrics = checkpointer.save(
            skew_join(edges, internal_nodes, "src", "left_semi"), kept="count(*)"
        )
        if not metrics["kept"]:
            return None
        if metrics["kept"] > _TRIM_THRESHOLD * previous_count:
            return edges
        previous_count = metrics["kept"]


def _drop_dangling_chains(edges: DataFrame) -> DataFrame:
    """Drop unbranched chains of any length that start at a source or end at a sink."""
    neighbours = checkpoint(
        _symmetrise_edges(edges)
        .groupBy("forward", "src")
        .agg(F.min("dst").alias("dst"), F.max("dst").alias("last"))
    )
    chain_ends = find_chain_ends(neighbours.where("dst = last"), ["forward"]).where(
        "chain_end IS NOT NULL"
    )
    non_terminal_nodes = neighbours.selectExpr("forward", "src AS chain_end")
    dangling = skew_join(
        chain_ends, non_terminal_nodes, ["forward", "chain_end"], "left_anti"
    )
    return skew_join(edges, dangling.select("src"), "src", "left_anti")


def _propagate_min_labels(
    edges: DataFrame, symmetric: bool, scope: Sequence[str] = ()
) -> DataFrame:
    """Return ``(node, label)``, where the label is the lowest reachable node, including itself.

    Each node takes the minimum label of its neighbours and of the node its own label points to.
    This pointer jumping speeds up propagation along chains. With symmetric edges, a node also sends
    an improved label to the node it previously pointed to, so regions merge as soon as they meet.
    """
    candidates = edges.selectExpr(
        *scope,
        "stack(2, src, least(src, dst), src, dst, dst, dst) AS (node, label, held)",
    )
    min_label = F.min("label").alias("label")
    previous_label = F.max("held").alias("previous")
    checkpointer = IterationCheckpointer()
    while True:
        labels, metrics = checkpointer.save(
            candidates.groupBy(*scope, "node").agg(min_label, previous_label),
            changed="count_if(label != previous)",
        )
        if not metrics["changed"]:
            return labels.drop("previous")
        shortcuts = labels.where("node != label").selectExpr(
            *scope, "node AS src", "label AS dst"
        )
        messages = edges.unionByName(shortcuts).join(
            labels.selectExpr(*scope, "node AS dst", "label"), [*scope, "dst"]
        )
        candidate_dfs = [
            labels.selectExpr(*scope, "node", "label", "label AS held"),
            messages.selectExpr(*scope, "src AS node", "label"),
        ]
        if symmetric:
            updated = labels.where("label != previous")
            candidate_dfs.append(
                updated.selectExpr(*scope, "previous AS node", "label")
            )
        candidates = union_by_name(candidate_dfs)
