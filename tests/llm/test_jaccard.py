import random
from fractions import Fraction
from itertools import combinations

import pytest

from foldersift.llm.jaccard import JaccardJoin
from foldersift.llm.queries import near_duplicate_groups
from foldersift.llm.signatures import prefix_signatures
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    read_table_rows,
    words,
)
from tests.support.tables import assert_same_rows, collect_sorted_rows


def shingles(text, width):
    tokens = words(text)
    return {
        tuple(tokens[i : i + width]) for i in range(max(len(tokens) - width, 0) + 1)
    } - {()}


def reference_similar_pairs(shingles_by_id, threshold):
    for (a, first), (b, second) in combinations(sorted(shingles_by_id.items()), 2):
        overlap = len(first & second)
        if (
            overlap
            and (similarity := Fraction(overlap, len(first) + len(second) - overlap))
            >= threshold
        ):
            yield a, b, float(similarity)


def reference_components(rows, width, threshold):
    shingles_by_id = {doc_id: shingles(text, width) for doc_id, text in rows}
    components = {doc_id: {doc_id} for doc_id in shingles_by_id}
    for a, b, _ in reference_similar_pairs(
        {n: {*map(hash, shingle_set)} for n, shingle_set in shingles_by_id.items()},
        threshold,
    ):
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    return [
        (doc_id, len(shingles_by_id[doc_id]), min(components[doc_id]))
        for doc_id in sorted(shingles_by_id)
    ]


@pytest.fixture(scope="module")
def drifting_copies():
    """Generate near-duplicates by successive small edits, so many pairs are near any threshold."""
    rng = random.Random(1)
    passage = generate_text("shared", 12).split()
    lengths = (rng.choice([1, 3, 9, 40, 70]) for _ in range(25))
    texts = [
        generate_text(n, length).split() + passage * (n % 2)
        for n, length in enumerate(lengths)
    ]
    while len(texts) < 300:
        variant = list(rng.choice(texts))
        for _ in range(rng.randrange(3)):
            pos = rng.randrange(len(variant) + 1)
            variant[pos : pos + rng.randrange(3)] = rng.choices(
                ["x", "Y", "y"], k=rng.randrange(3)
            )
        texts.append(variant)
    return list(
        zip(rng.sample(range(-500, 500), 300), map(" ".join, texts), strict=True)
    )


@pytest.mark.parametrize(
    "threshold", [Fraction(n, 20) for n in (6, 10, 16, 17, 20)], ids=str
)
def test_similar_sets_share_signature_with_sufficient_overlap_bound(threshold):
    rng = random.Random(2)
    for _ in range(1500):
        tokens = [
            rng.getrandbits(64) - 2**63 for _ in range(rng.choice([2, 9, 20, 70, 140]))
        ]
        choices = rng.sample([2, 2, 40, 50, 2000, 3000], rng.randint(1, 3))
        frequency = {token: rng.choice(choices) for token in tokens}
        tokens.sort(key=lambda token: (frequency[token], token))
        max_missing = int(len(tokens) * (1 - threshold))
        missing = rng.choice([tokens[:max_missing], rng.sample(tokens, max_missing)])
        missing_from_first = set(rng.sample(missing, rng.randint(0, max_missing)))
        signature_sets = []
        for excluded in (missing_from_first, set(missing) - missing_from_first):
            subset = [token for token in tokens if token not in excluded]
            counts = [frequency[token] for token in subset]
            pairs = prefix_signatures(len(subset), subset, counts, threshold)
            signature_sets.append(
                {
                    signature
                    for signature, max_overlap in pairs
                    if max_overlap >= len(tokens) - max_missing
                }
            )
        assert signature_sets[0] & signature_sets[1]


@pytest.mark.parametrize(
    ("width", "threshold", "class_limits"),
    [(4, "0.85", (32, 1024)), (2, "0.8", (2, 9))],
)
def test_links_and_components_match_brute_force(
    spark, drifting_copies, width, threshold, class_limits
):
    join = JaccardJoin(
        documents(spark, drifting_copies), width, float(threshold), class_limits
    )
    expected_components = reference_components(
        drifting_copies, width, Fraction(threshold)
    )
    assert collect_sorted_rows(join.components()) == expected_components

    shingles_by_id = {doc_id: shingles(text, width) for doc_id, text in drifting_copies}
    canonical_ids = {
        n: (
            min(m for m in shingles_by_id if shingles_by_id[m] == shingle_set)
            if shingle_set
            else n
        )
        for n, shingle_set in shingles_by_id.items()
    }
    assert dict(collect_sorted_rows(join.copies())) == canonical_ids
    expected_links = reference_similar_pairs(
        {n: shingles_by_id[n] for n in canonical_ids.values()}, Fraction(threshold)
    )
    assert_same_rows(collect_sorted_rows(join.links()), list(expected_links))


def test_handles_edge_case_rows_and_pair_exactly_at_threshold(spark):
    numbers = [str(n) for n in range(23)]
    boundary_rows = [
        (1, " ".join(numbers)),
        (2, " ".join(numbers[:20])),
        (3, " ".join(numbers[4:])),
    ]
    rows = [
        *EDGE_CASE_ROWS,
        *boundary_rows,
        (4, f"{LONG_TEXT} end"),
        (5, "ÜNï😀\tTWICE\nover"),
        (6, ""),
    ]
    components_df = JaccardJoin(documents(spark, rows), 4, 0.85).components()
    assert collect_sorted_rows(components_df) == reference_components(
        [r for r in rows if r[0]], 4, Fraction("0.85")
    )
    duplicates = collect_sorted_rows(
        components_df.where("doc_id != component_id"), "doc_id", "component_id"
    )
    assert duplicates == [(2, 1), (904, 4), (905, 5), (906, 5)]


def test_empty_input_has_no_components(spark):
    assert JaccardJoin(documents(spark, [])).components().collect() == []


def test_large_near_duplicate_cluster_needs_few_comparisons(spark, monkeypatch):
    pair_counts = []
    original_verify = JaccardJoin._verified

    def verify_spy(self, pairs):
        pair_counts.append(pairs.count())
        return original_verify(self, pairs)

    monkeypatch.setattr(JaccardJoin, "_verified", verify_spy)
    base = generate_text(0, 120).split()
    rows = [
        (n, " ".join([*base[: n % 120], f"w{n}", *base[n % 120 + 1 :]]))
        for n in range(5000)
    ]
    components_df = JaccardJoin(documents(spark, rows)).components()
    assert collect_sorted_rows(components_df.groupBy("component_id").count()) == [
        (0, 5000)
    ]
    assert sum(pair_counts) < 10 * len(rows)


def test_sample_corpus_groups_match_brute_force(spark, sample_export):
    rows = read_table_rows(sample_export, "documents", "doc_id", "text")
    expected = reference_components(rows, 4, Fraction("0.85"))
    assert collect_sorted_rows(near_duplicate_groups(spark, sample_export)) == expected


def make_near_duplicates(n_docs, deletion_counts):
    rng = random.Random(3)
    base = generate_text(0, 200).split()
    deletions = (
        rng.sample(range(200), rng.choice(deletion_counts)) for _ in range(n_docs)
    )
    texts = (
        " ".join(word for i, word in enumerate(base) if i not in deleted)
        for deleted in deletions
    )
    return list(enumerate(texts))


@pytest.mark.parametrize(("count", "removed"), [(2000, [5]), (400, [2, 3, 3, 4])])
def test_sparsely_connected_cluster_is_verified_in_tiles(
    spark, monkeypatch, count, removed
):
    candidate_dfs = []
    original_pairs = JaccardJoin._pairs

    def pairs_spy(self, postings):
        candidate_dfs.append(original_pairs(self, postings))
        return candidate_dfs[-1]

    monkeypatch.setattr(JaccardJoin, "_pairs", pairs_spy)
    rows = make_near_duplicates(count, removed)
    join = JaccardJoin(documents(spark, rows), 4, 0.85, tile_tokens=60 * count)
    assert collect_sorted_rows(join.components()) == reference_components(
        rows, 4, Fraction("0.85")
    )
    assert candidate_dfs[0].count() < count
    if count < 1000:
        id_by_shingles = {
            frozenset(shingles(text, 4)): doc_id for doc_id, text in reversed(rows)
        }
        expected = list(
            reference_similar_pairs(
                {doc_id: shingle_set for shingle_set, doc_id in id_by_shingles.items()},
                Fraction("0.85"),
            )
        )
        assert_same_rows(collect_sorted_rows(join.links()), expected)
