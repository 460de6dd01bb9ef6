import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from foldersift.llm import packing
from foldersift.llm.queries import TOKENIZER, packed_sequences
from foldersift.llm.tasks import vocabulary_file
from foldersift.llm.token_ids import encoder
from tests.llm.support import EDGE_CASE_ROWS, documents, generate_text, read_table_rows
from tests.support.tables import collect_sorted_rows


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(vocabulary_file(TOKENIZER))


def encode_text(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def reference_packing(lengths, capacity):
    large_lengths = sorted(length for length in lengths if 3 * length > capacity)
    loads = []
    while large_lengths:
        loads.append(large_lengths.pop())
        if candidates := [
            length for length in large_lengths if length + loads[-1] <= capacity
        ]:
            large_lengths.remove(candidates[-1])
            loads[-1] += candidates[-1]
    for length in sorted(
        (length for length in lengths if 3 * length <= capacity), reverse=True
    ):
        best_fit_load = max(
            (load for load in loads if load + length <= capacity), default=0
        )
        if best_fit_load:
            loads.remove(best_fit_load)
        loads.append(best_fit_load + length)
    return sorted(loads)


def validate_sequence_loads(placements):
    """Yield each sequence's load, asserting its ``(sequence, offset, length)`` rows have no gaps."""
    by_sequence = defaultdict(list)
    for sequence, *placement in sorted(placements):
        by_sequence[sequence].append(placement)
    for pieces in by_sequence.values():
        *offsets, load = accumulate((length for _, length in pieces), initial=0)
        assert offsets == [offset for offset, _ in pieces]
        yield load


_PARTS = [
    *"  \n\t\x1c\x85\xa0 　'.1яé語😀<",
    "the",
    "s",
    "'ll",
    "\n\n",
    "<|endoftext|>",
]
_PARTS += ["\0", "×", "Ā", ",", ".\n", " the"]


@settings(max_examples=500, deadline=None)
@given(
    st.lists(st.lists(st.sampled_from(_PARTS), max_size=20).map("".join), max_size=5)
)
def test_encoding_distinct_words_matches_full_text_encoding(tokenizer, texts):
    actual = encoder(vocabulary_file(TOKENIZER)).encode(pa.array(texts, pa.string()))
    assert actual.to_lists().to_pylist() == [
        encode_text(tokenizer, text) for text in texts
    ]


def test_other_tokenizer_types_fall_back_to_full_text_encoding():
    path = vocabulary_file("word_bpe_49k.json")
    texts = ["Two  Words", ""]
    actual = encoder(path).encode(pa.array(texts)).to_lists().to_pylist()
    assert actual == [encode_text(Tokenizer.from_file(path), text) for text in texts]


@pytest.mark.parametrize("capacity", [1, 12, 100])
def test_histogram_packing_plan_matches_reference(capacity):
    rng = random.Random(capacity)
    for _ in range(200):
        sizes = [
            rng.randint(1, rng.randint(1, capacity)) for _ in range(rng.randint(1, 20))
        ]
        lengths = rng.choices(sizes, k=rng.randrange(80))
        placements = [
            (sequence + n // per_sequence, offset + n % per_sequence * length, length)
            for length, count, per_sequence, sequence, offset in packing.plan_packing(
                Counter(lengths), capacity
            )
            for n in range(count)
        ]
        assert sorted(length for *_, length in placements) == sorted(lengths)
        assert sorted(validate_sequence_loads(placements)) == reference_packing(
            lengths, capacity
        )


def test_packing_plan_stays_small_for_trillions_of_pieces():
    rng = random.Random(0)
    runs = packing.plan_packing(
        {length: rng.randrange(10**10) for length in range(1, 1025)}, 1024
    )
    assert len(runs) < 10_000


def test_edge_case_documents_round_trip_through_packing(
    spark, tokenizer, many_partitions
):
    rows = [
        *EDGE_CASE_ROWS,
        (1, " a" * 63),
        (2, " a" * 64),
        *((n, generate_text(n, n)) for n in range(3, 40)),
    ]
    pieces_df = packing.tokenize_into_pieces(
        documents(spark, rows), vocabulary_file(TOKENIZER), 64, 2
    )
    packed_df = packing.pack_pieces(
        pieces_df.selectExpr("*", "7 AS row_id", "7 AS offset"), 64
    )
    sequence_tokens = {
        row[0]: np.frombuffer(row[1], "<u4")
        for row in collect_sorted_rows(packing.build_sequences(packed_df))
    }
    assert max(map(len, sequence_tokens.values())) == 64

    restored = defaultdict(list)
    for doc_id, _, sequence, offset, length in collect_sorted_rows(
        packed_df, "doc_id", "piece", "sequence_id", "offset", "length"
    ):
        restored[doc_id] += sequence_tokens[sequence][offset : offset + length].tolist()
    assert restored == {
        n: (encode_text(tokenizer, t) + [2]) * rows.count((n, t)) for n, t in rows
    }
    piece_rows = collect_sorted_rows(
        packed_df.where("doc_id < 3"), "doc_id", "start", "length", "row_id"
    )
    assert piece_rows == [(1, 0, 64, 7), (2, 0, 1, 7), (2, 1, 64, 7)]


def test_packing_handles_empty_input_and_rejects_oversized_pieces(spark):
    empty_df = packing.tokenize_into_pieces(
        documents(spark, []), vocabulary_file(TOKENIZER), 64, 2
    )
    assert packing.pack_pieces(empty_df, 64).collect() == []
    with pytest.raises(ValueError, match="from 1 to 64"):
        packing.pack_pieces(
            spark.sql("SELECT 1 AS doc_id, 0 AS piece, 65 AS length"), 64
        )


def test_sample_corpus_packs_with_high_utilization(spark, sample_export, tokenizer):
    expected = []
    for doc_id, text in read_table_rows(sample_export, "documents", "doc_id", "text"):
        ids = np.array(encode_text(tokenizer, text) + [2], "<u4")
        for piece, end in enumerate(range(len(ids), 0, -1024)[::-1]):
            start = max(end - 1024, 0)
            expected.append(
                (
                    doc_id,
                    piece,
                    start,
                    end - start,
                    zlib.crc32(ids[start:end].tobytes()),
                )
            )
    actual = collect_sorted_rows(packed_sequences(spark, sample_export))
    assert [row[:5] for row in actual] == sorted(expected)
    loads = list(validate_sequence_loads((row[5], row[6], row[3]) for row in actual))
    assert max(loads) <= 1024 and sum(loads) >= 0.99 * 1024 * len(loads)
