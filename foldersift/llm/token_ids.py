"""Tokenize batches of texts, encoding each distinct word only once."""

import os
import string
from functools import lru_cache
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import ByteLevel

from foldersift.llm.arrays import Ragged, sizes_to_bounds, concat_texts

# UTF-8 lead bytes of the non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)

# Latin letters with an optional leading space, which a byte-level pre-tokenizer doesn't split.
_PLAIN_WORD = "^ ?[A-Za-zÀ-ÖØ-öø-ɏ]+$"
_PUNCTUATION = ".,;:!?"
_IS_LETTER, _IS_MARK = (
    np.isin(np.arange(256), [*chars.encode()])
    for chars in (string.ascii_letters, _PUNCTUATION)
)

# A byte-level vocabulary maps visible bytes to themselves and the rest to code points from 256 up.
_IS_VISIBLE = np.array(
    [chr(byte).isprintable() and byte != ord(" ") for byte in range(256)]
)
_BYTE_SYMBOLS = np.where(
    _IS_VISIBLE, np.arange(256), 255 + np.cumsum(~_IS_VISIBLE)
).astype("<u2")
_NULL_SYMBOL = chr(_BYTE_SYMBOLS[0])

# The cache keeps the first words seen, since the frequent ones tend to appear early.
_WORD_CACHE_BYTES = 2 << 20
_SLICE_BYTES = 2 << 20
_WORDS_PER_STRING = 128
_STRINGS_PER_CALL = 64


class Encoder:
    """A caching encoder whose ids equal ``Tokenizer.encode(text, add_special_tokens=False)``.

    A byte-level tokenizer never merges across the boundary before a word's leading space, between
    a letter and a punctuation mark, or before a letter that starts a line. Texts are split at those
    boundaries, and only uncached pieces are tokenized. Other tokenizer types receive whole texts.
    """

    def __init__(self, tokenizer_file: str):
        self._tokenizer = Tokenizer.from_file(tokenizer_file)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._merges = Tokenizer(self._tokenizer.model)
        self._splits_at_spaces = _splits_at_spaces(self._tokenizer)
        self._leads_word = np.arange(256) > ord(" ")
        self._leads_word[list(_UNICODE_SPACE_LEAD_BYTES)] = False
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        for token_id, token in self._tokenizer.get_added_tokens_decoder().items():
            content = token.content.encode()
            self._token_bytes[token_id] = len(content)
            self._leads_word[content[0]] = False
        self.forget_words()

    def forget_words(self) -> None:
        self._known = pa.array([], pa.binary()), pa.array([], pa.list_(pa.uint32()))

    def encode(self, texts: pa.Array) -> Ragged:
        if not self._splits_at_spaces:
            return _encode_strings(self._tokenizer, texts.to_pylist())
        data, text_bounds = concat_texts(texts)
        content = np.frombuffer(data, np.uint8)
        is_boundary = self._word_starts(content)
        candidates = 1 + np.flatnonzero(
            (content[1:-1] < ord("A")) & (content[1:-1] != ord(" "))
        )
        before, current, after = (content[candidates + offset] for offset in (-1, 0, 1))
        is_boundary[candidates[_IS_LETTER[before] & _IS_MARK[current]]] = True
        is_boundary[
            1
            + candidates[_IS_MARK[before] & (current == ord("\n")) & _IS_LETTER[after]]
        ] = True
        is_boundary[text_bounds] = True
        word_bounds = np.flatnonzero(is_boundary)
        words = Ragged(content, word_bounds).to_binary()
        step = len(words) // max(len(content) // _SLICE_BYTES, 1) + 1
        slices = (
            words[start : start + step] for start in range(0, len(words) or 1, step)
        )
        ids = pa.concat_arrays([*map(self._look_up, slices)])
        bounds = ids.offsets.to_numpy()[np.searchsorted(word_bounds, text_bounds)]
        return Ragged(ids.values.to_numpy(), bounds.astype(np.int64))

    def _word_starts(self, content: np.ndarray) -> np.ndarray:
        starts = np.zeros(len(content) + 1, bool)
        spaces = np.flatnonzero(content[:-1] == ord(" "))
        starts[spaces] = self._leads_word[content[spaces + 1]]
        return starts

    def _look_up(self, words: pa.Array) -> pa.ListArray:
        cached_words, cached_ids = self._known
        dict_encoded = pa.concat_arrays([cached_words, words]).dictionary_encode()
        new_ids = self._encode_words(dict_encoded.dictionary[len(cached_words) :])
        ids = pa.concat_arrays([cached_ids, new_ids])
        cumulative_bytes = np.cumsum(
            pc.binary_length(dict_encoded.dictionary).to_numpy()
        )
        n_to_cache = np.searchsorted(cumulative_bytes, _WORD_CACHE_BYTES)
        self._known = dict_encoded.dictionary[:n_to_cache], ids[:n_to_cache]
        return ids.take(dict_encoded.indices[len(cached_words) :])

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        matches = pc.match_substring_regex(words.cast(pa.string()), _PLAIN_WORD)
        is_mixed = ~matches.to_numpy(zero_copy_only=False)
        plain_ids = self._encode_plain(words.filter(~is_mixed)).to_lists()
        mixed_ids = self._encode_mixed(words.filter(is_mixed)).to_lists()
        indices = (
            np.where(is_mixed, len(plain_ids) + is_mixed.cumsum(), (~is_mixed).cumsum())
            - 1
        )
        return pa.concat_arrays([plain_ids, mixed_ids]).take(indices)

    def _encode_plain(self, words: pa.Array) -> Ragged:
        """BPE-encode words without pre-tokenizing, delimited by a null byte, which never merges."""
        data, bounds = _concatenate_words(words, b"\0")
        symbols = (
            _BYTE_SYMBOLS[np.frombuffer(data, np.uint8)].tobytes().decode("utf-16-le")
        )
        offsets = [*bounds[:-1:_WORDS_PER_STRING].tolist(), len(data)]
        ids = _encode_strings(
            self._merges, [symbols[a:b] for a, b in pairwise(offsets)]
        ).values
        is_token = ids != self._merges.token_to_id(_NULL_SYMBOL)
        return Ragged(ids, np.append(0, np.flatnonzero(~is_token))).where(is_token)

    def _encode_mixed(self, words: pa.Array) -> Ragged:
        """Concatenate words where safe, encode them, and split the ids by byte length."""
        data, bounds = _concatenate_words(words, b"")
        can_concat = self._word_starts(np.frombuffer(data, np.uint8))[bounds]
        can_concat[:-1] &= np.diff(bounds) > 1
        can_concat[::_WORDS_PER_STRING] = False
        strings = [
            data[start:end].decode() for start, end in pairwise(bounds[~can_concat])
        ]
        ids = _encode_strings(self._tokenizer, strings).values
        return Ragged(
            ids, np.searchsorted(sizes_to_bounds(self._token_bytes[ids]), bounds)
        )


@lru_cache(maxsize=1)
def encoder(tokenizer_file: str) -> Encoder:
    # Each task has a single core, so tokenizer threads would only add contention.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(tokenizer_file)


def _encode_strings(tokenizer: Tokenizer, strings: list[str]) -> Ragged:
    sizes, parts = [], [np.empty(0, "<u4")]
    for start in range(0, len(strings), _STRINGS_PER_CALL):
        encodings = tokenizer.encode_batch_fast(
            strings[start : start + _STRINGS_PER_CALL], add_special_tokens=False
        )
        sizes += map(len, encodings)
        parts.append(
            np.fromiter(chain.from_iterable(enc.ids for enc in encodings), "<u4")
        )
    return Ragged(np.concatenate(parts), sizes_to_bounds(sizes))


def _concatenate_words(words: pa.Array, terminator: bytes) -> tuple[bytes, np.ndarray]:
    """Like :func:`concat_texts`, but optimized for many short strings."""
    data = pc.binary_join(pa.ListArray.from_arrays([0, len(words)], words), terminator)[
        0
    ].as_py()
    return data + terminator * bool(len(words)), sizes_to_bounds(
        pc.binary_length(words).to_numpy() + len(terminator)
    )


def _splits_at_spaces(tokenizer: Tokenizer) -> bool:
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    model = tokenizer.model
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and isinstance(model, BPE)
        and not (
            model.ignore_merges
            or model.continuing_subword_prefix
            or model.end_of_word_suffix
        )
        and [token for token in tokenizer.get_vocab() if _NULL_SYMBOL in token]
        == [_NULL_SYMBOL]
        and not any(
            token.lstrip or token.rstrip or token.content.isalpha()
            for token in added_tokens
        )
        and all(
            set(token.content).isdisjoint(f" \n{_PUNCTUATION}")
            for token in added_tokens
        )
    )
