"""Vectorized NumPy operations on the bytes, words and n-grams of a batch of texts."""

import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

CHUNK_BYTES = 2 << 20
_SLICE_BYTES = 256 << 10

# The base of the polynomial hashes: the odd 64-bit integer nearest to 2^64 over the golden ratio.
HASH_BASE = np.uint64(0x9E3779B97F4A7C15)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def build_fold_table(separators: str) -> bytes:
    """Build a byte translation table that lowercases A-Z and maps ASCII separators to spaces."""
    return bytes.maketrans(
        (string.ascii_uppercase + separators).encode(),
        (string.ascii_lowercase + " " * len(separators)).encode(),
    )


WHITESPACE_FOLD_TABLE = build_fold_table(string.whitespace)


@dataclass(frozen=True)
class Ragged:
    """A ragged array with flat storage: row ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.bounds[row] : self.bounds[row + 1]]

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    def rows_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the row index for each position in ``values``."""
        return np.searchsorted(self.bounds, positions, side="right") - 1

    def where(self, mask: np.ndarray) -> "Ragged":
        positions = np.flatnonzero(mask)
        return Ragged(self.values[positions], np.searchsorted(positions, self.bounds))

    def sums(self, weights: np.ndarray, dtype: type = np.int64) -> np.ndarray:
        """Return the per-row sum of ``weights``, which has one entry per value."""
        totals = np.zeros(len(self), dtype)
        non_empty = np.flatnonzero(self.sizes)
        totals[non_empty] = np.add.reduceat(
            weights, self.bounds[non_empty], dtype=dtype
        )
        return totals

    def without_runs(self) -> "Ragged":
        """Remove consecutive duplicates within each row."""
        is_run_start = np.ones(len(self.values) + 1, bool)
        is_run_start[1:-1] = self.values[1:] != self.values[:-1]
        is_run_start[self.bounds] = True
        return self.where(is_run_start[:-1])

    def distinct(self) -> "Ragged":
        """Return each row's distinct values in ascending order."""
        values = self.values.copy()
        for start, end in pairwise(self.bounds.tolist()):
            values[start:end].sort()
        return Ragged(values, self.bounds).without_runs()

    def to_lists(self) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(self.bounds, pa.int32()), self.values)

    def to_binary(self) -> pa.Array:
        """Serialize each row to raw bytes, which Spark transfers much faster than arrays."""
        offsets = pa.array(self.bounds * self.values.itemsize, pa.int32()).buffers()[1]
        data = pa.py_buffer(np.ascontiguousarray(self.values))
        return pa.Array.from_buffers(pa.binary(), len(self), [None, offsets, data])

    @classmethod
    def from_lists(cls, lists: pa.ListArray, field: str | None = None) -> "Ragged":
        """Build from lists of numbers, or from the given ``field`` of lists of structs."""
        values = lists.flatten().field(field) if field else lists.flatten()
        return cls(values.to_numpy(), sizes_to_bounds(lists.value_lengths().to_numpy()))

    @classmethod
    def from_binary(
        cls, column: pa.Array | pa.ChunkedArray, dtype: type | str
    ) -> "Ragged":
        data, bounds = concat_texts(column)
        return cls(np.frombuffer(data, dtype), bounds // np.dtype(dtype).itemsize)


def sizes_to_bounds(sizes: Iterable[int] | np.ndarray) -> np.ndarray:
    """Convert consecutive segment sizes to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def run_bounds(values: np.ndarray) -> np.ndarray:
    """Return the boundary offsets of the runs of equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def expand_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the ranges ``[start, start + size)``."""
    bounds = sizes_to_bounds(sizes)
    return np.repeat(starts - bounds[:-1], sizes) + np.arange(bounds[-1])


def iter_chunks(
    batches: Iterable[pa.RecordBatch], limit: int = CHUNK_BYTES, row_bytes: int = 0
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks of about ``limit`` bytes.

    Each row counts as the size of its ``text`` plus ``row_bytes``. Texts are never split.
    """
    for batch in batches:
        starts = sizes_to_bounds(
            pc.binary_length(batch["text"]).to_numpy() + row_bytes
        )[:-1]
        for start, end in pairwise(run_bounds(starts // limit).tolist()):
            yield batch.slice(start, end - start)


def concat_texts(
    texts: pa.Array | pa.ChunkedArray, suffix: bytes = b""
) -> tuple[bytes, np.ndarray]:
    """Concatenate the texts, each followed by ``suffix``, and return the bytes and offsets."""
    parts = texts.cast(pa.large_binary()).to_pylist()
    return suffix.join([*parts, b""]), sizes_to_bounds(
        [len(part) + len(suffix) for part in parts]
    )


def uint64_windows(data: bytes) -> np.ndarray:
    """Return the 8-byte sliding window at each offset as a little-endian integer."""
    return np.ndarray(len(data), "<u8", data + bytes(8), strides=(1,))


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer, to 64-bit values."""
    values = values ^ (values >> 30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def word_hashes(
    texts: pa.Array, fold_table: bytes = WHITESPACE_FOLD_TABLE, stem_bytes: int = 0
) -> Ragged:
    """Compute a 64-bit hash per word, splitting each text on spaces after applying ``fold_table``.

    If ``stem_bytes`` is set, each word is truncated to that length. The bytes are processed in
    slices, so a very long text needs little memory beyond itself and its hashes.
    """
    data, bounds = concat_texts(texts, b" ")
    data = data.translate(fold_table)
    parts = [np.empty(0, np.uint64)]
    word_bounds = np.zeros(len(bounds), np.int64)
    start = 0
    while start < len(data):
        end = data.find(b" ", start + _SLICE_BYTES) + 1 or len(data)
        hashes, starts = _hash_word_bytes(data[start:end], stem_bytes)
        parts.append(hashes)
        word_bounds += np.searchsorted(starts, bounds - start)
        start = end
    return Ragged(np.concatenate(parts), word_bounds)


def _hash_word_bytes(data: bytes, stem_bytes: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and start offset of each word. ``data`` must end with a space."""
    boundaries = np.flatnonzero(
        np.diff(np.frombuffer(data, np.uint8) != ord(" "), prepend=False)
    )
    starts = boundaries[::2]
    sizes = boundaries[1::2] - boundaries[::2]
    if stem_bytes:
        sizes = np.minimum(sizes, stem_bytes)
    windows = uint64_windows(data)
    hashes = mix(
        sizes.astype(np.uint64) * HASH_BASE
        ^ windows[starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)]
    )
    long_words = np.flatnonzero(sizes > 8)
    for offset in (8, 16, 24):
        remaining = sizes[long_words] - offset
        block = (
            windows[starts[long_words] + offset]
            & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
        )
        hashes[long_words] = mix(hashes[long_words] ^ block)
        long_words = long_words[remaining > 8]
    for i in long_words:
        hashes[i] = xxhash.xxh3_64_intdigest(data[starts[i] : starts[i] + sizes[i]])
    return hashes, starts


def window_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Compute the Karp-Rabin hash of each sliding window. Intended for a small ``width``."""
    count = max(len(values) - width + 1, 0)
    hashes = values[:count].copy()
    for offset in range(1, width):
        hashes *= HASH_BASE
        hashes += values[offset : offset + count]
    return hashes


def shingle_sets(texts: pa.Array, width: int) -> Ragged:
    """Return the hashes of each text's distinct ``width``-word shingles.

    A text with fewer words is padded to one shingle. A text with no words has no shingles.
    """
    words = word_hashes(texts)
    padding = np.where(words.sizes > 0, np.maximum(width - words.sizes, 0), 0)
    sizes = words.sizes + padding
    words = Ragged(
        np.insert(words.values, words.bounds[1:].repeat(padding), 0),
        sizes_to_bounds(sizes),
    )
    counts = np.maximum(sizes - width + 1, 0)
    cross_text_indices = expand_ranges(words.bounds[:-1] + counts, sizes - counts)
    hashes = window_hashes(words.values, width)
    hashes = np.delete(hashes, cross_text_indices[cross_text_indices < len(hashes)])
    return Ragged(hashes, sizes_to_bounds(counts)).distinct()
