"""Context-tree weighting over bytes (Willems, Shtarkov and Tjalkens, 1995).

Each byte is decomposed into eight binary decisions. Every bit prefix has its own context tree,
which branches on the preceding bytes, most recent first. Each node's weighted probability is the
average of its Krichevsky-Trofimov (KT) estimate and the product of its children's probabilities.

The model depends only on counts, not on sequence order, so the trees can be built from a table of
n-grams (a byte plus its context). Subtrees below depth two are independent and are processed in
shards. The top two levels have at most 255 x 257 nodes, regardless of corpus size.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldersift.llm.arrays import (
    CHUNK_BYTES,
    Ragged,
    concat_texts,
    build_fold_table,
    uint64_windows,
    run_bounds,
)
from foldersift.llm.tasks import add_library_to_worker_path

# This byte never occurs in UTF-8, so it serves as the end-of-text marker and as context padding.
END = b"\xff"

_LOWERCASE_TABLE = build_fold_table("")
_TOP_LEVELS = 2
_GRAMS_PER_SHARD = 250_000
_MIN_SHARDS = 256
_LOG_HALF = math.log(0.5)


class _Nodes(NamedTuple):
    """Bit counts and log weighted probabilities of tree nodes, sorted by their parents' ``keys``.

    A key packs a leading 1 bit, the current byte's bit prefix and the context (most recent first).
    """

    keys: np.ndarray
    counts: np.ndarray
    weighted: np.ndarray | None


def byte_grams(
    texts: pa.Array, depth: int, slice_bytes: int = CHUNK_BYTES
) -> Iterator[Ragged]:
    """Yield a packed n-gram for every byte and end marker of each text, lowercasing A-Z.

    The current byte occupies the high bits, followed by its ``depth`` context bytes. Each output
    slice covers at most ``slice_bytes`` of input and has one row per text.
    """
    data, bounds = concat_texts(texts, END)
    data = END * depth + data.translate(_LOWERCASE_TABLE)
    for start in range(0, bounds[-1], slice_bytes):
        size = min(slice_bytes, bounds[-1] - start)
        grams = uint64_windows(data[start : start + size + depth])[:size].astype(
            np.int64
        )
        grams &= (1 << 8 * (depth + 1)) - 1
        for position in range(depth):
            indices = bounds[:-1][np.diff(bounds) > position] + position - start
            grams[indices[(indices >= 0) & (indices < size)]] |= (
                1 << 8 * (depth - position)
            ) - 1
        yield Ragged(grams, np.clip(bounds - start, 0, size))


def score_grams(grams: DataFrame, n_grams: int, depth: int) -> DataFrame:
    """Add ``score``, the log10 probability of a byte given its context, to ``(key, seen, trained)``.

    Subtrees are never split across shards, and each has at most 256 ** (depth - 1) n-grams.
    """
    add_library_to_worker_path(grams.sparkSession)
    subtree = F.shiftright("key", 8 * (depth - _TOP_LEVELS)).bitwiseAND(0xFFFF)
    n_shards = max(n_grams // _GRAMS_PER_SHARD, _MIN_SHARDS)
    shards = grams.withColumn(
        "shard", F.pmod(F.hash(subtree), F.lit(n_shards))
    ).groupBy("shard")
    roots = (
        shards.applyInArrow(
            lambda shard: _compute_shard_roots(shard, depth),
            "key long, zeros long, ones long, weighted double",
        )
        .groupBy("key")
        .sum("zeros", "ones", "weighted")
        .toArrow()
        .sort_by("key")
    )
    keys, zeros, ones, weighted = (column.to_numpy() for column in roots.columns)
    partial_probs, residual_weights, _ = _weight_levels(
        _Nodes(keys, np.column_stack([zeros, ones]), weighted), _TOP_LEVELS
    )
    top_broadcast = grams.sparkSession.sparkContext.broadcast(
        (keys, partial_probs, residual_weights)
    )
    return shards.applyInArrow(
        lambda shard: _score_shard(shard, depth, *top_broadcast.value),
        "key long, seen long, trained long, score double",
    )


def _weight_levels(nodes: _Nodes, levels: int) -> tuple[np.ndarray, np.ndarray, _Nodes]:
    """Weight ``levels`` levels bottom-up, returning per-node mixture terms and the ancestor nodes.

    The mixture probability for an input node is ``partial_probs[bit] + residual_weights * p``,
    where ``p`` is that node's own prediction.
    """
    keys, counts, weighted = nodes
    partial_probs = np.zeros(counts.shape)
    residual_weights = np.ones(len(keys))
    ancestor = np.arange(len(keys))
    for _ in range(levels):
        bounds = run_bounds(keys)
        starts = bounds[:-1]
        ancestor = np.repeat(np.arange(len(starts)), np.diff(bounds))[ancestor]
        keys = keys[starts] >> 8
        counts = np.add.reduceat(counts, starts)
        log_kt = _log_kt(counts)
        if weighted is None:
            log_children = np.full(len(log_kt), -np.inf)
        else:
            log_kt = log_kt + _LOG_HALF
            log_children = np.add.reduceat(weighted, starts) + _LOG_HALF
        weighted = np.logaddexp(log_kt, log_children)
        kt_weight = np.exp(-np.logaddexp(0, log_children - log_kt))
        estimate = (counts + 0.5) / (counts.sum(axis=1, keepdims=True) + 1)
        child_weight = (1 - kt_weight)[ancestor]
        partial_probs = (kt_weight[:, None] * estimate)[ancestor] + child_weight[
            :, None
        ] * partial_probs
        residual_weights *= child_weight
    return partial_probs, residual_weights, _Nodes(keys, counts, weighted)


def _log_kt(counts: np.ndarray) -> np.ndarray:
    """Return the log KT probability of a sequence with the given counts of zeros and ones."""
    log_numerator = _log_gamma(counts.ravel() + 0.5).reshape(counts.shape).sum(axis=1)
    return log_numerator - _log_gamma(counts.sum(axis=1) + 1.0) - math.log(math.pi)


def _log_gamma(values: np.ndarray) -> np.ndarray:
    distinct, inverse = np.unique(values, return_inverse=True)
    return np.fromiter(map(math.lgamma, distinct.tolist()), float)[inverse]


def _iter_bit_decisions(
    shard: pa.Table, depth: int
) -> Iterator[tuple[np.ndarray, np.ndarray, _Nodes]]:
    """Yield the n-gram sort order, bit values and leaf nodes for each of the eight bit positions."""
    grams = shard["key"].to_numpy()
    counts = shard["trained"].to_numpy()
    byte, context = np.divmod(grams, 1 << 8 * depth)
    for shift in range(8):
        keys = (byte | 256) >> (shift + 1) << 8 * depth | context
        order = np.argsort(keys)
        bits = byte[order] >> shift & 1
        bit_counts = np.column_stack([1 - bits, bits]) * counts[order, None]
        yield order, bits, _Nodes(keys[order], bit_counts, None)


def _compute_shard_roots(shard: pa.Table, depth: int) -> pa.Table:
    levels = depth + 1 - _TOP_LEVELS
    roots = (
        _weight_levels(leaves, levels)[2]
        for _, _, leaves in _iter_bit_decisions(shard, depth)
    )
    keys, counts, weighted = map(np.concatenate, zip(*roots, strict=True))
    return pa.table([keys, *counts.T, weighted], ["key", "zeros", "ones", "weighted"])


def _score_shard(
    shard: pa.Table,
    depth: int,
    top_keys: np.ndarray,
    top_partial_probs: np.ndarray,
    top_residual_weights: np.ndarray,
) -> pa.Table:
    levels = depth + 1 - _TOP_LEVELS
    scores = np.zeros(len(shard))
    for order, bits, leaves in _iter_bit_decisions(shard, depth):
        subtree_probs = _weight_levels(leaves, levels)[0][np.arange(len(bits)), bits]
        parent = np.searchsorted(top_keys, leaves.keys >> 8 * levels)
        scores[order] += np.log10(
            top_partial_probs[parent, bits]
            + top_residual_weights[parent] * subtree_probs
        )
    return shard.select(["key", "seen", "trained"]).append_column(
        "score", pa.array(scores)
    )
