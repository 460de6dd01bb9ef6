import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from foldersift.llm.arrays import iter_chunks, shingle_sets, word_hashes
from tests.llm.support import words

_PARTS = [
    "a",
    "A",
    "b",
    "É",
    "é",
    "\0",
    "x" * 7,
    "x" * 24,
    " ",
    " ",
    "\n",
    "\x0b",
    "\x1c",
    "\xa0",
]
texts = st.lists(
    st.lists(st.sampled_from(_PARTS), max_size=25).map("".join), max_size=6
)


@settings(deadline=None)
@given(texts)
def test_word_hashes_match_iff_words_match(batch):
    hashes = word_hashes(pa.array(batch, pa.string()))
    assert hashes.sizes.tolist() == [len(words(text)) for text in batch]
    tokens = [word for text in batch for word in words(text)]
    pairs = set(zip(tokens, hashes.values.tolist(), strict=True))
    assert len(pairs) == len(set(tokens)) == len(set(hashes.values.tolist()))


@settings(deadline=None)
@given(texts, st.integers(1, 4))
def test_shingle_sets_have_one_hash_per_distinct_shingle(batch, width):
    expected = [
        len(
            {
                tuple(tokens[i : i + width])
                for i in range(max(len(tokens) - width, 0) + 1)
            }
            - {()}
        )
        for tokens in map(words, batch)
    ]
    assert shingle_sets(pa.array(batch, pa.string()), width).sizes.tolist() == expected


def test_iter_chunks_preserves_order_without_splitting_texts():
    batch = pa.record_batch({"text": ["ab", "", "c" * 50, "de", "f"]})
    chunks = [
        chunk["text"].to_pylist() for chunk in iter_chunks([batch, batch[:0]], limit=10)
    ]
    assert chunks == [["ab", "", "c" * 50], ["de", "f"]]
