"""Test the generic operators against brute-force results on small, multi-partition inputs."""

import random
from itertools import accumulate, combinations, pairwise

import pytest
from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from foldersift.hierarchy.containment import subtree_totals
from foldersift.operators.communities import detect_communities
from foldersift.operators.components import connected_components, cyclic_components
from foldersift.operators.dedup import keep_first, keep_last
from foldersift.operators.ordered import number_rows, running
from foldersift.operators.overlap import frequent_pairs, frequent_sets, similar_pairs
from foldersift.operators.pagerank import pagerank
from foldersift.operators.reach import find_chain_ends, distances
from foldersift.operators.simple_paths import simple_paths
from foldersift.operators.spreading import nearest_sources
from foldersift.sources.scratch import IterationCheckpointer
from tests.support import graphs
from tests.support.tables import assert_same_rows, collect_sorted_rows, df_from_tuples

EDGES_SCHEMA = "src string, dst string"
WEIGHTED_EDGES_SCHEMA = "src string, dst string, weight bigint"
MEMBERS_SCHEMA = "member string, basket string"

# Spark jobs are slow to start, so each example batches many small, disjoint graphs.
_small_graph = st.sets(
    st.tuples(st.integers(0, 7), st.integers(0, 7)), min_size=3, max_size=14
)
disconnected_graphs = st.lists(_small_graph, min_size=25, max_size=25).map(
    lambda subgraphs: [
        (f"{n}/{a}", f"{n}/{b}") for n, edges in enumerate(subgraphs) for a, b in edges
    ]
)
few_examples = settings(
    max_examples=3,
    deadline=None,
    derandomize=True,
    phases=[Phase.generate],
    suppress_health_check=list(HealthCheck),
)


def get_nodes(edges):
    return sorted({node for edge in edges for node in edge[:2]})


def make_shuffled_names(count):
    return [f"n{n:04}" for n in random.Random(count).sample(range(count), count)]


@pytest.fixture
def pass_count(monkeypatch):
    """Return a list that records one entry per checkpointed iteration of an operator."""
    calls = []
    original_save = IterationCheckpointer.save

    def count_and_save(self, df, **aggregates):
        calls.append(1)
        return original_save(self, df, **aggregates)

    monkeypatch.setattr(IterationCheckpointer, "save", count_and_save)
    return calls


def test_deduplication_keeps_entire_row_including_nulls(spark):
    rows = [("a", 2, "x"), ("a", 1, None), (None, 1, "y")]
    df = df_from_tuples(spark, "k string, n int, v string", rows)
    assert collect_sorted_rows(keep_first(df, ["k"], ["n"])) == [
        (None, "y"),
        ("a", None),
    ]
    assert collect_sorted_rows(keep_last(df, ["k"], ["n"])) == [(None, "y"), ("a", "x")]


def test_rows_are_numbered_across_partitions(spark, many_partitions):
    names = make_shuffled_names(300) * 2
    df = df_from_tuples(spark, "name string", zip(names))
    numbered_df = number_rows(df, [F.desc("name")], "place", start=10)
    assert collect_sorted_rows(numbered_df, "place", "name") == list(
        enumerate(sorted(names, reverse=True), 10)
    )


def test_running_aggregates_span_partitions_of_skewed_group(spark, many_partitions):
    rng = random.Random(1)
    values = {
        "a": [3],
        "hot": [None] * 150
        + [rng.choice([None, rng.randrange(-99, 99)]) for _ in range(400)],
        "z": [5, 1, 7],
    }
    rows = [(key, n, value) for key in values for n, value in enumerate(values[key])]
    result_df = running(
        df_from_tuples(spark, "key string, n int, value int", rows),
        by=["key"],
        order=["n"],
        sums={"sum": F.col("value")},
        maxima={"max": F.col("value")},
    )

    def max_ignoring_nulls(*candidates):
        return max((value for value in candidates if value is not None), default=None)

    sums = [
        n
        for group in values.values()
        for n in accumulate(value or 0 for value in group)
    ]
    maxima = [
        n for group in values.values() for n in accumulate(group, max_ignoring_nulls)
    ]
    assert collect_sorted_rows(result_df) == [
        (*r, s, m) for r, s, m in zip(rows, sums, maxima, strict=True)
    ]


@few_examples
@given(disconnected_graphs)
def test_simple_paths_match_brute_force(spark, edges):
    edges = edges + [(f"top{n}", f"{n}/0") for n in range(20)]
    roots = set(get_nodes(edges)) - {dst for _, dst in edges}
    edges_df = df_from_tuples(
        spark,
        "parent_id string, id string",
        [*edges, *((None, root) for root in roots)],
    )
    expected = [
        path for root in roots for path in graphs.all_simple_paths(edges, [root])
    ]
    result_df = simple_paths(
        edges_df.withColumn("text", F.col("id")), {"text": F.concat}
    ).paths
    assert collect_sorted_rows(result_df, "ids", "text") == sorted(
        (path, "".join(path)) for path in expected
    )


@few_examples
@given(disconnected_graphs)
def test_distances_match_breadth_first_search(spark, edges):
    seeds = [*get_nodes(edges)[::2], "alone"]
    result_df = distances(
        df_from_tuples(spark, EDGES_SCHEMA, edges),
        df_from_tuples(spark, "src string", zip(seeds)),
    )
    expected = [
        (s, *item)
        for s in seeds
        for item in graphs.shortest_distances(edges, s).items()
    ]
    assert_same_rows(collect_sorted_rows(result_df), expected)


@pytest.mark.parametrize("within", [0, 1, 6])
def test_bounded_distances_match_filtered_full_search(spark, within):
    edges = [
        *((str(n), str(n + 1)) for n in range(20)),
        ("1", "4"),
        ("5", "0"),
        ("2", "leaf"),
    ] * 2
    seeds_df = df_from_tuples(spark, "src string", [("0",)])
    result_df = distances(
        df_from_tuples(spark, EDGES_SCHEMA, edges), seeds_df, within=within
    )
    all_distances = graphs.shortest_distances(edges, "0").items()
    assert collect_sorted_rows(result_df, "dst", "distance") == sorted(
        item for item in all_distances if item[1] <= within
    )


@few_examples
@given(disconnected_graphs)
def test_connected_components_match_flood_fill(spark, edges):
    expected = [
        (node, min(graphs.find_connected_component(edges, node)))
        for node in get_nodes(edges)
    ]
    assert (
        collect_sorted_rows(
            connected_components(df_from_tuples(spark, EDGES_SCHEMA, edges))
        )
        == expected
    )


@few_examples
@given(disconnected_graphs)
def test_cyclic_components_match_mutual_reachability(spark, edges):
    reachable = {
        node: graphs.shortest_distances(edges, node) for node in get_nodes(edges)
    }
    components = {
        node: [other for other in reachable[node] if node in reachable[other]]
        for node in reachable
    }
    expected = [
        (node, min(component), len(component))
        for node, component in components.items()
        if len(component) > 1 or (node, node) in edges
    ]
    assert (
        collect_sorted_rows(
            cyclic_components(df_from_tuples(spark, EDGES_SCHEMA, edges))
        )
        == expected
    )


@few_examples
@given(disconnected_graphs)
def test_nearest_sources_match_per_source_search(spark, edges):
    sources = [(node, n % 2) for n, node in enumerate(get_nodes(edges)[::3])]
    candidates = [
        (node, priority, distance, source)
        for source, priority in sources
        for node, distance in graphs.shortest_distances(edges, source).items()
    ]
    expected = {
        candidate[0]: candidate for candidate in sorted(candidates, reverse=True)
    }
    seeds_df = df_from_tuples(spark, "node string, priority int", sources)
    result_df = nearest_sources(seeds_df, df_from_tuples(spark, EDGES_SCHEMA, edges))
    assert collect_sorted_rows(result_df) == sorted(expected.values())


def test_subtree_totals_count_each_descendant_once(spark):
    rng = random.Random(2)
    pairs = [
        (n, *rng.choices(range(14), k=2)) for n in range(30) for _ in range(8 + n // 2)
    ]
    edges = {(f"{n}/{a}", f"{n}/{b}") for n, a, b in pairs}
    weights = {node: rng.randrange(1, 10**6) for node in get_nodes(edges)}
    reachable = {
        node: graphs.shortest_distances(edges, node).keys() - {node} for node in weights
    }
    result_df = subtree_totals(
        df_from_tuples(spark, "id string, worth bigint", weights.items()),
        df_from_tuples(spark, "parent_id string, file_id string", edges),
    )
    expected = {
        node: sum(map(weights.get, descendants))
        for node, descendants in reachable.items()
        if descendants
    }
    assert dict(collect_sorted_rows(result_df.where("worth != 0"))) == expected


def test_connected_components_converge_quickly_on_long_chain(spark, pass_count):
    chain_df = df_from_tuples(spark, EDGES_SCHEMA, pairwise(make_shuffled_names(2000)))
    assert set(collect_sorted_rows(connected_components(chain_df), "component")) == {
        ("n0000",)
    }
    assert len(pass_count) <= 40


def test_cyclic_components_converge_quickly_on_long_cycle(spark, pass_count):
    names = make_shuffled_names(2000)
    edges_df = df_from_tuples(
        spark,
        EDGES_SCHEMA,
        [*pairwise(names), (names[-1], names[0]), (names[7], "below")],
    )
    assert collect_sorted_rows(cyclic_components(edges_df)) == [
        (name, "n0000", 2000) for name in sorted(names)
    ]
    assert len(pass_count) <= 60


def test_chained_cycles_with_ascending_ids_are_not_resolved_sequentially(
    spark, pass_count
):
    pairs = [(f"{n:02}a", f"{n:02}b") for n in range(60)]
    edges = [
        *pairs,
        *((b, a) for a, b in pairs),
        *((p[1], q[0]) for p, q in pairwise(pairs)),
    ]
    result_df = cyclic_components(df_from_tuples(spark, EDGES_SCHEMA, edges))
    assert collect_sorted_rows(result_df) == [
        (node, pair[0], 2) for pair in pairs for node in pair
    ]
    assert len(pass_count) < 2 * len(pairs)


def test_find_chain_ends_returns_terminal_node_or_null_for_cycles(spark, pass_count):
    names = make_shuffled_names(600)
    cyclic_chain = [("lead", "x"), ("x", "y"), ("y", "z"), ("z", "x")]
    result_df = find_chain_ends(
        df_from_tuples(spark, EDGES_SCHEMA, [*pairwise(names), *cyclic_chain])
    )
    expected = [(*edge, names[-1], 599 - n) for n, edge in enumerate(pairwise(names))]
    assert_same_rows(
        collect_sorted_rows(result_df),
        expected + [(*edge, None, None) for edge in cyclic_chain],
    )
    assert len(pass_count) <= 11


def test_pagerank_matches_power_iteration(spark):
    edges = [("a", "b", 3), ("a", "c", 1), ("b", "a", 2), ("d", "c", 5), ("b", "e", 1)]
    out_weights = {
        node: sum(w for src, _, w in edges if src == node) for node in get_nodes(edges)
    }
    scores = dict.fromkeys(out_weights, 1 / 5)
    for _ in range(7):
        base_score = (
            0.3
            + 0.7 * sum(scores[node] for node in out_weights if not out_weights[node])
        ) / 5
        scores = {
            node: base_score
            + 0.7
            * sum(scores[s] * w / out_weights[s] for s, d, w in edges if d == node)
            for node in out_weights
        }
    ranked_df = pagerank(
        df_from_tuples(spark, WEIGHTED_EDGES_SCHEMA, edges), iterations=7, damping=0.7
    )
    assert dict(collect_sorted_rows(ranked_df, "node", "score")) == pytest.approx(
        scores, rel=1e-12
    )


def test_pagerank_splits_skewed_partition_in_every_iteration(
    spark, configure, many_partitions, monkeypatch
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
        }
    )
    plans = []
    original_save = IterationCheckpointer.save

    def capture_plan_and_save(self, df, **aggregates):
        df.collect()
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_save(self, df, **aggregates)

    monkeypatch.setattr(IterationCheckpointer, "save", capture_plan_and_save)
    pagerank(
        spark.range(1, 20_000).selectExpr("0L AS src", "id AS dst", "1 AS weight"), 3
    )
    assert ["skew=true" in plan for plan in plans] == [True] * 3


def test_community_modularity_is_near_planted_partition_on_large_sparse_graph(spark):
    rng = random.Random(4)
    ground_truth = {f"n{n}": n % 30 for n in range(1800)}
    intra_edges = [
        (n, n + 30 * rng.randrange(1, 60)) for n in range(1800) for _ in range(3)
    ]
    noise_edges = [(n, n + rng.randrange(1, 1800)) for n in range(1800)]
    pairs = {tuple(sorted((a, b % 1800))) for a, b in intra_edges + noise_edges}
    edges = [(f"n{a}", f"n{b}", 1) for a, b in pairs]
    communities = dict(
        collect_sorted_rows(
            detect_communities(df_from_tuples(spark, WEIGHTED_EDGES_SCHEMA, edges)),
            "node",
            "community",
        )
    )
    assert len(edges) > 5000
    assert (
        graphs.modularity(edges, communities)
        >= graphs.modularity(edges, ground_truth) - 0.1
    )


def test_community_modularity_is_near_optimal(spark):
    rng = random.Random(3)
    pairs = rng.sample([*combinations("abcdefgh", 2)], 10)
    edges = [(a, b, rng.choice([1, 1, 4])) for a, b in pairs]
    communities = dict(
        collect_sorted_rows(
            detect_communities(df_from_tuples(spark, WEIGHTED_EDGES_SCHEMA, edges)),
            "node",
            "community",
        )
    )
    max_modularity = max(
        graphs.modularity(edges, partition)
        for partition in graphs.enumerate_partitions(get_nodes(edges))
    )
    assert graphs.modularity(edges, communities) >= max_modularity - 0.03


def test_large_cliques_are_detected_despite_small_modularity_gain_per_move(spark):
    cliques = [[f"{prefix}{n:03}" for n in range(120)] for prefix in "ab"]
    edges = [(*pair, 1) for clique in cliques for pair in combinations(clique, 2)] + [
        ("a000", "b000", 1)
    ]
    communities = collect_sorted_rows(
        detect_communities(df_from_tuples(spark, WEIGHTED_EDGES_SCHEMA, edges)),
        "node",
        "community",
    )
    assert communities == [(node, clique[0]) for clique in cliques for node in clique]


@pytest.fixture(scope="module")
def baskets():
    """Return random basket sets by member, with some near-duplicates and one very common basket."""
    rng = random.Random(5)
    basket_sets = [
        {f"b{rng.randrange(40)}" for _ in range(rng.randrange(15))} for _ in range(60)
    ]
    basket_sets += [
        {basket for basket in sorted(basket_set) if rng.random() < 0.7}
        for basket_set in basket_sets[:30]
    ]
    return {
        f"m{n:02}": basket_set | {"hot" if n % 9 else "cold"}
        for n, basket_set in enumerate(basket_sets)
    }


def make_memberships_df(spark, baskets):
    return df_from_tuples(
        spark,
        MEMBERS_SCHEMA,
        [(member, b) for member, basket_set in baskets.items() for b in basket_set],
    )


@pytest.mark.parametrize("support", [1, 4])
def test_frequent_pairs_match_brute_force(spark, baskets, many_partitions, support):
    intersections = {
        (a, b): baskets[a] & baskets[b] for a, b in combinations(baskets, 2)
    }
    frequent = {
        pair: shared for pair, shared in intersections.items() if len(shared) >= support
    }
    expected = [
        (*pair, basket, len(shared))
        for pair, shared in frequent.items()
        for basket in shared
    ]
    assert_same_rows(
        collect_sorted_rows(
            frequent_pairs(make_memberships_df(spark, baskets), support)
        ),
        expected,
    )


def test_frequent_sets_match_brute_force_pairs_and_triples(
    spark, baskets, many_partitions
):
    expanded_baskets = {
        m: basket_set | {f"{b}'" for b in basket_set if b < "b2"}
        for m, basket_set in baskets.items()
    }
    itemsets = [*combinations(expanded_baskets, 2), *combinations(expanded_baskets, 3)]
    support_counts = {
        itemset: len(set.intersection(*map(expanded_baskets.get, itemset)))
        for itemset in itemsets
    }
    expected = [
        (*(*itemset, None)[:3], count)
        for itemset, count in support_counts.items()
        if count >= 5
    ]
    assert_same_rows(
        collect_sorted_rows(
            frequent_sets(make_memberships_df(spark, expanded_baskets), 5)
        ),
        expected,
    )


def test_frequent_sets_overhead_is_independent_of_basket_count(spark, saved_rows):
    members_expr = (
        "transform(sequence(1, 30), n -> string(n)) || array(concat('guest', id))"
    )
    extra_row_counts = []
    for n_baskets in (100, 2000):
        saved_rows.clear()
        members_df = spark.range(n_baskets).selectExpr(
            f"explode({members_expr}) AS member", "id AS basket"
        )
        itemset_counts_df = (
            frequent_sets(members_df, 10).groupBy("shared_count").count()
        )
        assert collect_sorted_rows(itemset_counts_df) == [(n_baskets, 435 + 4060)]
        saved_rows.remove(30 * n_baskets)
        extra_row_counts.append(sum(saved_rows))
    assert extra_row_counts[0] == extra_row_counts[1] < 2 * (435 + 4060)


@pytest.mark.parametrize("threshold", [0.2, 0.5, 1.0])
def test_similar_pairs_match_brute_force_jaccard(
    spark, baskets, many_partitions, threshold
):
    pairs = [
        (a, b, len(baskets[a] & baskets[b]), len(baskets[a] | baskets[b]))
        for a, b in combinations(baskets, 2)
    ]
    similarities = [
        (a, b, n_shared, n_shared / n_union) for a, b, n_shared, n_union in pairs
    ]
    expected = [row for row in similarities if row[-1] >= threshold]
    assert expected
    assert_same_rows(
        collect_sorted_rows(
            similar_pairs(make_memberships_df(spark, baskets), threshold)
        ),
        expected,
    )


def test_basket_shared_by_all_members_is_not_expanded_into_pairs(spark):
    # Generating the five billion pairs for the "hot" basket would take hours.
    members_df = spark.range(100_000).selectExpr(
        "string(id) AS member",
        "explode(array('hot', concat('x', id DIV 2), concat('y', id DIV 2))) AS basket",
    )
    assert frequent_pairs(members_df, 3).count() == 3 * 50_000
    assert similar_pairs(members_df, 0.5).count() == 50_000
