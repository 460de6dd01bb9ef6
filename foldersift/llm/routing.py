"""Range-partitioned LSH prefix trees that route each query only to relevant shards.

Each tree sorts all rows by random hyperplane hash, then by id, and each shard is a contiguous range
of that order. Duplicate vectors can therefore span several shards, smallest ids first.
"""

import math
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldersift.llm.arrays import Ragged, expand_ranges

HASH_BITS = 64

# Bit masks that select the bits after the prefix, indexed by prefix length.
SUFFIX_MASKS = np.array(
    [(1 << HASH_BITS - depth) - 1 for depth in range(HASH_BITS + 1)], np.uint64
)

# Approximate number of rows sampled per shard to estimate the shard boundaries.
SAMPLE_PER_SHARD = 32

_KEY_DTYPE = np.dtype([("string", np.uint64), ("id", np.int64)])
_ID_LIMITS = np.iinfo(np.int64)


def miss_chance(
    cosine: float, depth: int | np.ndarray, n_trees: int
) -> float | np.ndarray:
    """Return the probability that a row at this cosine shares a ``depth``-bit prefix in no tree."""
    bit_collision_prob = 1 - math.acos(max(min(cosine, 1), -1)) / math.pi
    return (1 - bit_collision_prob**depth) ** n_trees


@dataclass(frozen=True)
class Router:
    """Assigns rows and queries to shards.

    ``cuts`` holds the boundary keys of each tree's ``n_shards``. Shard ids are unique across trees.
    """

    cuts: np.ndarray
    n_shards: int
    seed: int

    @classmethod
    def of(
        cls, rows: DataFrame, row_count: int, n_shards: int, n_trees: int, seed: int
    ) -> Self:
        @F.arrow_udf("binary")
        def hash_embeddings(embeddings: pa.Array) -> pa.Array:
            return pa.array(
                map(bytes, _strings(embeddings, n_trees, seed)), pa.binary()
            )

        sample_size = SAMPLE_PER_SHARD * n_shards
        sampled_rows = rows.where(
            F.pmod(F.xxhash64("id"), F.lit(row_count)) < sample_size
        )
        sample = (
            sampled_rows.select("id", hash_embeddings("embedding"))
            .distinct()
            .limit(2 * sample_size)
            .toArrow()
        )
        hashes = Ragged.from_binary(sample[1], np.uint64).values.reshape(-1, n_trees)
        keys = np.sort(_make_keys(hashes.T, sample["id"].to_numpy()))
        boundary_indices = (
            np.arange(1, n_shards if len(sample) else 0) * len(sample) // n_shards
        )
        return cls(keys[:, boundary_indices], n_shards, seed)

    def homes(self) -> Column:
        """Return a row's shard in each tree, based on its ``id`` and ``embedding``."""

        @F.arrow_udf("array<int>")
        def assign_shards(ids: pa.Array, embeddings: pa.Array) -> pa.Array:
            shards = self._shards(self._strings(embeddings), ids.to_numpy())
            return pa.array(shards.tolist(), pa.list_(pa.int32()))

        return assign_shards("id", "embedding")

    def descent(self) -> Column:
        """Return the shards where the longest prefix matches for a query's ``embedding`` begin."""

        @F.arrow_udf("array<int>")
        def find_initial_shards(embeddings: pa.Array) -> pa.Array:
            return pa.array(
                self._descents(self._strings(embeddings)), pa.list_(pa.int32())
            )

        return find_initial_shards("embedding")

    def ascent(self, max_miss_prob: float) -> Column:
        """Return the additional shards that may contain rows scoring above a query's ``floor``.

        If the candidates total at least ``n_shards``, fall back to all shards of the first tree,
        which together cover every row.
        """

        @F.arrow_udf("array<int>")
        def find_additional_shards(
            embeddings: pa.Array, min_scores: pa.Array
        ) -> pa.Array:
            hashes, min_scores = self._strings(embeddings), min_scores.to_pylist()
            depths = np.arange(1, HASH_BITS + 1)
            miss_probs = (
                miss_chance(min_score, depths, len(self.cuts))
                for min_score in min_scores
            )
            suffix_masks = SUFFIX_MASKS[
                [(probs <= max_miss_prob).sum() for probs in miss_probs], None
            ]
            first_shards = self._shards(hashes & ~suffix_masks, _ID_LIMITS.min)
            shard_counts = (
                self._shards(hashes | suffix_masks, _ID_LIMITS.max) + 1 - first_shards
            )
            additional_shards = []
            for min_score, starts, counts, searched_shards in zip(
                min_scores, first_shards, shard_counts, self._descents(hashes)
            ):
                if min_score > 1 - 1e-12:
                    counts = 0 * counts
                needs_full_scan = counts.sum() >= self.n_shards
                candidate_shards = (
                    np.arange(self.n_shards)
                    if needs_full_scan
                    else expand_ranges(starts, counts)
                )
                additional_shards.append(
                    np.setdiff1d(candidate_shards, searched_shards).tolist()
                )
            return pa.array(additional_shards, pa.list_(pa.int32()))

        return find_additional_shards("embedding", "floor")

    def _strings(self, embeddings: pa.Array) -> np.ndarray:
        return _strings(embeddings, len(self.cuts), self.seed)

    def _shards(self, hashes: np.ndarray, ids: np.ndarray | int) -> np.ndarray:
        shard_indices = map(np.searchsorted, self.cuts, _make_keys(hashes.T, ids))
        return np.column_stack([*shard_indices]) + self.n_shards * np.arange(
            len(self.cuts)
        )

    def _descents(self, hashes: np.ndarray) -> list[list[int]]:
        first_shards = self._shards(hashes, _ID_LIMITS.min)
        second_shards = np.minimum(
            first_shards + 1, self._shards(hashes, _ID_LIMITS.max)
        )
        return [
            sorted({*a, *b})
            for a, b in zip(first_shards.tolist(), second_shards.tolist(), strict=True)
        ]


def _make_keys(hashes: np.ndarray, ids: np.ndarray | int) -> np.ndarray:
    keys = np.empty(hashes.shape, _KEY_DTYPE)
    keys["string"], keys["id"] = hashes, ids
    return keys


def _strings(embeddings: pa.Array, n_trees: int, seed: int) -> np.ndarray:
    """Hash each vector once per tree, using hyperplanes independent of the per-shard forests."""
    vectors = Ragged.from_lists(embeddings)
    hashes = np.empty((len(vectors), n_trees), np.uint64)
    for dim in np.unique(vectors.sizes):
        rows = np.flatnonzero(vectors.sizes == dim)
        matrix = vectors.values[vectors.bounds[rows, None] + np.arange(dim)]
        matrix = matrix / np.abs(matrix).max(axis=1, keepdims=True)
        rng = np.random.default_rng([seed, dim])
        for tree in range(n_trees):
            sign_bits = matrix @ rng.standard_normal((dim, HASH_BITS)) > 0
            hashes[rows, tree] = np.packbits(sign_bits).view(">u8")
    return hashes
