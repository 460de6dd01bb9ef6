"""Reachability and shortest distances over directed edges ``(src, dst)``.

Pointer jumping doubles the jump length each iteration, so a chain of n edges needs about log2(n)
iterations. ``scope`` names columns that split the rows into separate graphs, such as one per user;
they are part of every join key, so a large graph is still distributed across all tasks.
"""

import sys
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldersift.operators.joins import skew_join, union_by_name
from foldersift.sources.scratch import IterationCheckpointer, checkpoint

# A state row is an edge ('step'), a jump pointer ('leap') or a distance from a seed: 'known', or
# newly found via a jump ('leapt') or an edge ('stepped'). Distance ties break alphabetically by kind.
_IS_FOUND = "kind IN ('known', 'leapt', 'stepped')"
_NEXT_KIND = "IF(kind = 'leap', kind, IF(move = 'leap', 'leapt', 'stepped')) AS kind"


def inner_distances(
    edges: DataFrame,
    seeds: DataFrame,
    scope: Sequence[str] = (),
    within: int = sys.maxsize,
) -> DataFrame:
    """Return shortest distances ``(src, dst, distance)`` between nodes with outgoing edges.

    Each ``src`` comes from ``seeds`` (column ``src``) and reaches itself at distance 0. Leaves make
    up most of a file store and need no iteration: callers aggregate first and add the last hop with
    one join. ``within`` caps the distance, which skips later iterations.

    Each iteration expands the frontier by one edge, which alone would give exact results. To
    converge faster on chains and trees, each node also has one incoming jump pointer. Jumps double
    in length while they make progress, then reset to one edge. The state therefore holds only the
    distances from the seeds and one row per node, never the full transitive closure.
    """
    inner_nodes = edges.select(*scope, "src").distinct()
    seeds = seeds.join(inner_nodes, [*scope, "src"], "left_semi")
    inner_edges = skew_join(
        edges, inner_nodes.withColumnRenamed("src", "dst"), [*scope, "dst"], "left_semi"
    )
    inner_edges = inner_edges.where("src != dst")
    min_parent_edges = inner_edges.groupBy(*scope, "dst").agg(F.min("src").alias("src"))
    initial_dfs = [
        seeds.selectExpr(
            *scope, "src", "src AS dst", "0L AS distance", "'stepped' AS kind"
        ),
        inner_edges.selectExpr(
            *scope, "src", "dst", "1L AS distance", "'step' AS kind"
        ),
        min_parent_edges.selectExpr(
            *scope, "src", "dst", "1L AS distance", "'leap' AS kind"
        ),
    ]
    checkpointer = IterationCheckpointer()
    state, metrics = checkpointer.save(
        union_by_name(initial_dfs), new="count_if(kind = 'step')", leapt="count(*)"
    )
    inner_edges = state.where("kind = 'step'")
    initial_jumps = state.where("kind = 'leap'")
    while metrics["new"] and checkpointer.count <= within:
        visited = state.where(_IS_FOUND)
        jumps = state.where("kind = 'leap'") if metrics["leapt"] else initial_jumps
        transitions = jumps.unionByName(inner_edges).selectExpr(
            *scope, "src AS dst", "dst AS beyond", "distance AS extra", "kind AS move"
        )
        candidates = (
            visited.unionByName(jumps)
            .join(transitions, [*scope, "dst"])
            .where("src != beyond AND (move = 'leap' OR kind IN ('leapt', 'stepped'))")
            .selectExpr(
                *scope,
                "src",
                "beyond AS dst",
                "distance + extra AS distance",
                _NEXT_KIND,
            )
            .where(F.col("distance") <= within)
        )
        state, metrics = checkpointer.save(
            candidates.unionByName(visited.withColumn("kind", F.lit("known")))
            .groupBy(*scope, "src", "dst", F.expr("kind = 'leap'"))
            .agg(F.min(F.struct("distance", "kind")).alias("best"))
            .select(*scope, "src", "dst", "best.*"),
            new="count_if(kind IN ('leapt', 'stepped'))",
            leapt="count_if(kind = 'leapt')",
        )
    return state.where(_IS_FOUND).drop("kind")


def distances(
    edges: DataFrame,
    seeds: DataFrame,
    scope: Sequence[str] = (),
    within: int = sys.maxsize,
) -> DataFrame:
    """Return shortest distances ``(src, dst, distance)`` from each seed to every reachable node.

    Each seed reaches itself at distance 0. ``within`` is the maximum number of hops.
    """
    non_leaf_distances = inner_distances(edges, seeds, scope, within - 1).selectExpr(
        *scope, "src AS seed", "dst AS src", "distance"
    )
    last_hop = skew_join(edges, non_leaf_distances, [*scope, "src"]).selectExpr(
        *scope, "seed AS src", "dst", "distance + 1 AS distance"
    )
    return (
        seeds.selectExpr(*scope, "src", "src AS dst", "0L AS distance")
        .unionByName(last_hop)
        .where(F.col("distance") <= within)
        .groupBy(*scope, "src", "dst")
        .agg(F.min("distance").alias("distance"))
    )


def find_chain_ends(pointers: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Resolve each chain to its terminal node. Each ``src`` must have one outgoing edge.

    Adds the terminal node as ``chain_end`` and the number of edges to it as ``hops``. Both are
    null if the chain enters a cycle.
    """
    edge_cols = [*scope, "src", "dst"]
    unresolved = checkpoint(
        pointers.selectExpr(
            *edge_cols, "dst AS chain_end", "1L AS hops", "false AS settled"
        )
    )
    resolved = unresolved.limit(0)
    checkpointer = IterationCheckpointer()
    while True:
        successors = resolved.unionByName(unresolved).selectExpr(
            *scope, "src AS chain_end", "struct(chain_end, hops, settled) AS ahead"
        )
        state, metrics = checkpointer.save(
            unresolved.join(successors, [*scope, "chain_end"], "left").selectExpr(
                *edge_cols,
                "coalesce(ahead.chain_end, chain_end) AS chain_end",
                "hops + coalesce(ahead.hops, 0) AS hops",
                "coalesce(ahead.settled, true) AS settled",
            ),
            arrived="count_if(settled)",
            remaining="count_if(NOT settled)",
        )
        resolved = resolved.unionByName(state.where("settled"))
        unresolved = state.where("NOT settled")
        # An acyclic chain has a node at every distance from its end, so each iteration resolves some.
        if not metrics["arrived"] or not metrics["remaining"]:
            cyclic_chains = unresolved.select(*edge_cols)
            return resolved.drop("settled").unionByName(
                cyclic_chains, allowMissingColumns=True
            )
