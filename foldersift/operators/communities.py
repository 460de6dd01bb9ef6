"""Louvain community detection (Blondel et al., 2008), implemented with DataFrame joins.

Nodes move to the neighbouring community with the highest modularity gain. Each community is then
contracted to one node and the search repeats on the smaller graph. Moving all nodes at once would
let neighbours oscillate indefinitely, so a hash selects the nodes that may move in each pass.
Results are deterministic and independent of partitioning.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldersift.operators.components import connected_components
from foldersift.operators.joins import skew_join
from foldersift.sources.scratch import IterationCheckpointer, save_with_metrics, stage

_MOVING_PERCENT = 60
_PASSES_PER_LEVEL = 8
_MAX_LEVELS = 100

# Minimum modularity gain that justifies another pass.
_TOLERANCE = 0.02

# A community is a strong fit if a node's edge weight to it exceeds the expected weight by at
# least this fraction of the node's degree.
_OBVIOUS_FIT = 0.2


def detect_communities(edges: DataFrame, trials: int = 2) -> DataFrame:
    """Return ``(node, degree, community)`` for edges ``(src, dst, weight)``, each listed once.

    Weights must be positive integers. Each community is connected and labelled by its lowest node.
    One poor pass can degrade the result, so ``trials`` searches run in parallel and the one with
    the highest modularity is kept.
    """
    symmetric_edges, metrics = save_with_metrics(
        edges.selectExpr("stack(2, src, dst, dst, src) AS (src, dst)", "weight"),
        volume="coalesce(sum(weight), 1)",
    )
    # Search on hashed node IDs. A collision would only make two nodes move together.
    hashed = symmetric_edges.selectExpr(
        "*", "xxhash64(src) AS src_hash", "xxhash64(dst) AS dst_hash"
    )
    assignments = _find_best_communities(
        hashed.selectExpr("src_hash AS src", "dst_hash AS dst", "weight"),
        metrics["volume"],
        trials,
    )

    # Splitting a community into its connected components can only increase modularity.
    internal_edges = hashed.where("src < dst")
    internal_edges = skew_join(
        internal_edges, assignments.toDF("src_hash", "community"), "src_hash"
    )
    internal_edges = skew_join(
        internal_edges,
        assignments.toDF("dst_hash", "community"),
        ["dst_hash", "community"],
    )
    components = connected_components(internal_edges).withColumnRenamed(
        "component", "community"
    )
    nodes = _degrees(symmetric_edges).join(components, "node", "left")
    return nodes.withColumn("community", F.coalesce("community", "node"))


def _degrees(edges: DataFrame) -> DataFrame:
    return edges.groupBy(F.col("src").alias("node")).agg(
        F.sum("weight").alias("degree")
    )


def _find_best_communities(edges: DataFrame, volume: int, trials: int) -> DataFrame:
    """Return each node's community from the best trial. ``volume`` is the sum of all degrees."""
    graph = _with_degrees(
        edges.selectExpr(f"explode(sequence(1, {trials})) AS trial", "*")
    )
    members = _singleton_communities(graph).selectExpr(
        "trial", "node AS member", "node"
    )
    checkpointer = IterationCheckpointer(per_table=5)
    for _ in range(_MAX_LEVELS):
        state, converged = _run_local_moves(graph, volume, trials, checkpointer)
        members = _map_to_communities(members, "node", state)
        if converged:
            break
        contracted = _map_to_communities(
            _map_to_communities(graph, "src", state), "dst", state
        )
        graph = _with_degrees(
            contracted.groupBy("trial", "src", "dst").agg(
                F.sum("weight").alias("weight")
            )
        )
    else:
        raise RuntimeError(
            f"The communities haven't settled after {_MAX_LEVELS} levels"
        )

    modularity = (
        f"round(sum(weight * (int(src = dst) - degree / {volume})) / {volume}, 9)"
    )
    scores = graph.groupBy("trial").agg(F.expr(modularity).alias("modularity"))
    best = scores.orderBy(F.desc("modularity"), "trial").first()
    best_assignments = members.where(F.col("trial") == (best.trial if best else None))
    return stage(best_assignments.select("member", "node"))


def _with_degrees(edges: DataFrame) -> DataFrame:
    """Add the source degree to each edge. A contracted node's internal weight is a self-loop."""
    degrees = edges.groupBy("trial", "src").agg(F.sum("weight").alias("degree"))
    return stage(skew_join(edges, degrees, ["trial", "src"]))


def _singleton_communities(graph: DataFrame) -> DataFrame:
    """Return the initial state, with each node in its own community."""
    return graph.selectExpr(
        "trial", "src AS node", "degree", "src AS community"
    ).distinct()


def _run_local_moves(
    graph: DataFrame, volume: int, trials: int, checkpointer: IterationCheckpointer
) -> tuple[DataFrame, bool]:
    """Run the local moving phase for one level and return ``(state, converged)``.

    In a large, dense community, many small gains can add up to a large one. The search therefore
    converges only when the total potential gain, an upper bound for any grouping, is small.
    """
    state = _singleton_communities(graph)
    min_gain = _TOLERANCE * volume * trials
    for iteration in range(_PASSES_PER_LEVEL):
        state, metrics = checkpointer.save(
            _move_nodes(state, graph, volume, salt=checkpointer.count),
            gain="coalesce(sum(CAST(2 * gain AS decimal(28, 6))), 0)",
            promise="coalesce(sum(CAST(promise AS decimal(28, 6))), 0)",
        )
        if iteration == 0 and metrics["promise"] < min_gain:
            return (
                state.withColumn("community", F.expr("coalesce(obvious_home, node)")),
                True,
            )
        if iteration > 0 and metrics["gain"] < min_gain:
            break
    return state, False


def _move_nodes(
    state: DataFrame, graph: DataFrame, volume: int, salt: int
) -> DataFrame:
    """Move a hash-sampled subset of nodes to their best community.

    ``gain`` is the improvement from moving that node alone. ``promise`` is its potential gain: the
    total edge weight to other communities in excess of the expected weight. ``obvious_home`` is a
    larger community that is a strong fit for the node, however small the overall modularity gain.
    """
    community_weights = (
        graph.where("src != dst")
        .join(state.selectExpr("trial", "node AS dst", "community"), ["trial", "dst"])
        .selectExpr(
            "trial", "src AS node", "degree", "community", "weight", "false AS is_home"
        )
        .union(state.selectExpr("trial", "node", "degree", "community", "0L", "true"))
        .groupBy("trial", "node", "degree", "community")
        .agg(F.expr("sum(weight) AS weight"), F.expr("bool_or(is_home) AS is_home"))
    )
    sizes = state.groupBy("trial", "community").agg(F.expr("sum(degree) AS size"))
    fit = f"weight - degree / {volume} * (size - IF(is_home, degree, 0))"
    may_move = f"pmod(xxhash64(trial, node, {salt}), 100) < {_MOVING_PERCENT}"
    is_larger = "best.size > degree OR (best.size = degree AND best.community > node)"
    is_strong_fit = f"best.fit >= {_OBVIOUS_FIT} * degree AND ({is_larger})"
    return (
        skew_join(community_weights, sizes, ["trial", "community"])
        .withColumn("option", F.expr(f"struct({fit} AS fit, is_home, community, size)"))
        .groupBy("trial", "node", "degree")
        .agg(
            F.expr("max(option) AS best"),
            F.expr("max(IF(is_home, option, NULL)) AS home"),
            F.expr("sum(IF(is_home, 0, greatest(option.fit, 0))) AS promise"),
        )
        .selectExpr(
            "trial",
            "node",
            "degree",
            f"IF({may_move}, best.community, home.community) AS community",
            "best.fit - home.fit AS gain",
            "promise",
            f"IF({is_strong_fit}, best.community, NULL) AS obvious_home",
        )
    )


def _map_to_communities(df: DataFrame, column: str, state: DataFrame) -> DataFrame:
    """Replace the node IDs in ``column`` with their community IDs."""
    assignments = state.selectExpr("trial", f"node AS {column}", "community")
    joined = skew_join(df, assignments, ["trial", column])
    return joined.drop(column).withColumnRenamed("community", column)
