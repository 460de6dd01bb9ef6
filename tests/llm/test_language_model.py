import math
import random
import zlib
from collections import Counter, defaultdict
from fractions import Fraction
from functools import cache

import pyarrow as pa
import pytest

from foldersift.llm.context_tree import byte_grams
from foldersift.llm.language_model import score_texts
from foldersift.llm.queries import language_model_scores
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    lowered,
    generate_text,
    read_table_rows,
    words,
)
from tests.support.tables import assert_same_rows, collect_sorted_rows

BASELINE_COLUMNS = (
    "doc_id",
    "held_out",
    "n_tokens",
    "n_known",
    "train_tokens",
    "base_score",
)


def get_bit_contexts(text, depth):
    """Yield (tree, context, bit) for each bit of the text, most recent context byte first."""
    data = b"\xff" * depth + lowered(text).encode() + b"\xff"
    for offset in range(depth, len(data)):
        bits = f"{data[offset]:08b}"
        for bit_index in range(8):
            yield bits[:bit_index], data[offset - depth : offset][::-1], bits[bit_index]


def reference_tree_scores(train_texts, texts, depth):
    """Compute context tree weighting (CTW) scores directly from the definition.

    Each bit scores the log ratio of the root's weighted probability with and without that bit.
    """
    history = defaultdict(tuple)
    for text in train_texts:
        for tree, context, bit in get_bit_contexts(text, depth):
            history[tree] += ((context, bit),)

    @cache
    def weighted_probability(events):
        estimate, counts = Fraction(1), Counter()
        for _, bit in events:
            estimate *= Fraction(2 * counts[bit] + 1, 2 * counts.total() + 2)
            counts[bit] += 1
        if not events or not events[0][0]:
            return estimate
        children = defaultdict(tuple)
        for context, bit in events:
            children[context[0]] += ((context[1:], bit),)
        return (estimate + math.prod(map(weighted_probability, children.values()))) / 2

    return [
        sum(
            math.log10(
                weighted_probability((*history[tree], (context, bit)))
                / weighted_probability(history[tree])
            )
            for tree, context, bit in get_bit_contexts(text, depth)
        )
        for text in texts
    ]


def reference_baseline(rows, is_held_out):
    counts = Counter(
        w for n, text in rows if not is_held_out(n) for w in [*words(text), None]
    )
    total = counts.total()
    for doc_id, text in set(rows):
        token_counts = [counts[token] for token in [*words(text), None]]
        score = math.fsum(
            math.log10((n + 0.1) / (total + 0.1 * (len(counts) + 1)))
            for n in token_counts
        )
        yield doc_id, is_held_out(doc_id), len(token_counts), sum(
            map(bool, token_counts)
        ), total, score


@pytest.mark.parametrize(("depth", "max_broadcast"), [(2, 0), (4, 12), (6, 1_000_000)])
def test_scores_match_reference_for_any_broadcast_limit(spark, depth, max_broadcast):
    texts = [
        "abab ABAB abc",
        "the cat the hat",
        "",
        "é😀a\0",
        "a",
        "the abab",
        "unseen Z",
        None,
    ]
    rows = list(enumerate(texts))
    scored_df = score_texts(documents(spark, rows), "doc_id >= 5", depth, max_broadcast)
    actual = collect_sorted_rows(scored_df, *BASELINE_COLUMNS, "score")
    assert [row[-1] for row in actual] == pytest.approx(
        reference_tree_scores(texts[:5], texts, depth)
    )
    assert_same_rows(
        [row[:-1] for row in actual], reference_baseline(rows, lambda n: n >= 5)
    )


@pytest.mark.parametrize("slice_bytes", [1, 2, 3, 7, 1000])
def test_contexts_span_slices_but_not_documents(slice_bytes):
    texts = ["The cat", "", "a", "é😀 AB", ""]
    slices = list(byte_grams(pa.array(texts), 4, slice_bytes))
    for row, text in enumerate(texts):
        data = b"\xff" * 4 + lowered(text).encode() + b"\xff"
        expected = [
            int.from_bytes(data[i : i + 5], "little") for i in range(len(data) - 4)
        ]
        assert [gram for part in slices for gram in part[row]] == expected


def test_edge_case_rows_are_scored_and_scrambled_text_has_more_bits_per_byte(spark):
    fluent = generate_text("unseen", 300)
    scrambled = "".join(random.Random(0).sample(fluent, len(fluent)))
    rows = [*EDGE_CASE_ROWS, (1, fluent), (2, scrambled)]
    actual = collect_sorted_rows(
        score_texts(documents(spark, rows), "doc_id < 3"),
        *BASELINE_COLUMNS,
        "bits_per_byte",
    )
    assert_same_rows(
        [row[:-1] for row in actual], reference_baseline(rows, lambda n: n in (1, 2))
    )
    bits_per_byte = {row[0]: row[-1] for row in actual}
    assert bits_per_byte[1] < 2.2 and bits_per_byte[2] > 6


def test_empty_training_set_gives_eight_bits_per_byte(spark):
    scored_df = score_texts(documents(spark, [(1, "ab")]), held_out="true")
    assert collect_sorted_rows(
        scored_df, "n_known", "train_tokens", "bits_per_byte"
    ) == [(0, 0, pytest.approx(8))]
    assert score_texts(documents(spark, [])).collect() == []


def test_scores_sample_corpus_with_ten_percent_holdout(spark, sample_export):
    rows = read_table_rows(sample_export, "documents", "doc_id", "text")
    expected = sorted(
        reference_baseline(rows, lambda n: zlib.crc32(str(n).encode()) % 10 == 0)
    )
    actual = collect_sorted_rows(
        language_model_scores(spark, sample_export), *BASELINE_COLUMNS, "bits_per_byte"
    )
    assert [row[:5] for row in actual] == [row[:5] for row in expected]
    assert [row[5] for row in actual] == pytest.approx(
        [row[5] for row in expected], rel=1e-11
    )
    held_out_scores = [row[-1] for row in actual if row[1]]
    assert sum(held_out_scores) / len(held_out_scores) < 2.6
