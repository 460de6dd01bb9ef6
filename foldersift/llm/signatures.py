"""Prefix-filter signatures from token combinations, for an exact Jaccard join on word shingles.

Shingles are sorted by ascending document frequency. Two similar sets must overlap within a short
prefix of that order. A rare shingle in the prefix is a signature by itself. Frequent shingles
would generate far too many candidates, so they are indexed in combinations of two or three, and
the prefix is extended until a match is guaranteed again (Wang et al., 2016,
"Local similarity search for unstructured text").

Document frequencies are global. Documents are shuffled in compressed blocks. Each block
pre-aggregates its counts to one per distinct shingle, and receives global frequencies only for
shingles that occur in more than one document.
"""

import math
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator, Sequence
from fractions import Fraction
from functools import partial
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from foldersift.llm.arrays import (
    CHUNK_BYTES,
    Ragged,
    iter_chunks,
    run_bounds,
    shingle_sets,
)
from foldersift.llm.tasks import Batches, map_batches, select_texts
from foldersift.sources.scratch import save_with_metrics, scoped_stage, stage

# Document frequencies above which a shingle is indexed in pairs and in triples, respectively.
CLASS_LIMITS = (32, 1024)

# Shingle counts are partitioned by hash range, with one range for about this much text.
_BYTES_PER_RANGE = 8 << 20
_MIN_RANGE_BITS = 8

_BLOCKS_SCHEMA = "turn long, size long, payload binary"
_COUNTS_SCHEMA = "block int, range int, keys binary, counts binary"
_FREQUENCIES_SCHEMA = "block int, range int, keys binary, octaves binary"
_SIGNATURES_TYPE = pa.list_(
    pa.struct([("signature", pa.int64()), ("reach", pa.int64())])
)
_SETS_SCHEMA = """row_id long, doc_id long, size long, fingerprint binary, shared array<long>,
    signatures array<struct<signature: long, reach: long>>"""


def build_signature_sets(
    docs: DataFrame,
    width: int,
    threshold: Fraction,
    class_limits: Sequence[int] = CLASS_LIMITS,
    block_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Stage one row per document with a unique ``row_id``, ``doc_id`` and shingle set ``size``.

    Documents that share enough shingles to reach the threshold also get their set's
    ``fingerprint``, the ``shared`` shingles and their ``signatures``.
    """
    texts = select_texts(
        docs.where("doc_id IS NOT NULL"), "monotonically_increasing_id() AS row_id"
    )
    with scoped_stage(docs.sparkSession) as save:
        serialized = map_batches(
            texts, partial(_serialize_blocks, block_bytes=block_bytes), _BLOCKS_SCHEMA
        )
        blocks, metrics = save_with_metrics(
            serialized.withColumn("task", F.spark_partition_id()),
            save,
            size="coalesce(sum(size), 0)",
            tasks="coalesce(max(task), 0) + 1",
        )
        blocks = blocks.selectExpr(
            f"int(turn * {metrics['tasks']} + task) AS block", "payload"
        )
        shift = 32 - max(
            (metrics["size"] // _BYTES_PER_RANGE).bit_length(), _MIN_RANGE_BITS
        )
        partial_counts = map_batches(
            blocks, partial(_count_shingles, width=width, shift=shift), _COUNTS_SCHEMA
        )
        frequencies = _group_round_robin(partial_counts, "range").applyInArrow(
            _merge_counts, _FREQUENCIES_SCHEMA
        )

        def compute_block_signatures(
            block: pa.Table, block_frequencies: pa.Table
        ) -> pa.Table:
            block_docs = _deserialize_block(block["payload"][0])
            sets = shingle_sets(block_docs["text"], width)
            counts = _look_up(sets.values >> shift, block_frequencies)
            return _compute_signatures(
                block_docs, sets, counts, threshold, class_limits
            )

        cogrouped = _group_round_robin(blocks, "block").cogroup(
            _group_round_robin(frequencies, "block")
        )
        return stage(cogrouped.applyInArrow(compute_block_signatures, _SETS_SCHEMA))


def prefix_signatures(
    size: int,
    shared_tokens: Sequence[int],
    frequencies: Sequence[int],
    threshold: Fraction,
    class_limits: Sequence[int] = CLASS_LIMITS,
) -> Iterator[tuple[int, int]]:
    """Yield ``(signature, reach)`` for a set of ``size`` tokens.

    ``shared_tokens`` must be sorted rarest first. ``reach`` is an upper bound on the overlap with
    any set that has none of the earlier signatures. Each token that completes a combination lowers
    it by one, and the prefix ends when it is too low to meet the threshold.

    Combinations are formed within groups of tokens to limit their number. The group count depends
    on the set size, in power-of-two tiers, and a set emits signatures for every tier that could
    contain a smaller matching set.
    """
    min_overlap = math.ceil(threshold * size)
    for tier in range(min_overlap.bit_length(), size.bit_length() + 1):
        # With this many groups, fewer than min_overlap tokens fail to complete a combination.
        n_groups = int(threshold * 2 ** (tier - 1)) // (
            1 + math.comb(len(class_limits) + 1, 2)
        )
        groups = defaultdict(list)
        max_overlap = len(shared_tokens)
        for token, frequency in zip(shared_tokens, frequencies, strict=True):
            if max_overlap < min_overlap:
                break
            n_others = bisect_left(class_limits, frequency) if n_groups else 0
            group = groups[n_others, token % n_groups] if n_others else []
            for others in combinations(group, n_others):
                yield (tier + token + sum(others)) % (1 << 63), max_overlap
            max_overlap -= len(group) >= n_others
            group.append(token)


def _group_round_robin(df: DataFrame, id_col: str) -> GroupedData:
    """Partition groups round-robin. They are few and large, so hashing would cause skew."""
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartitionById(n_partitions, id_col).groupBy(id_col)


def _serialize_blocks(batches: Batches, block_bytes: int) -> Batches:
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    for index, chunk in enumerate(iter_chunks(batches, block_bytes)):
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, chunk.schema, options=options) as writer:
            writer.write_batch(chunk)
        payload = sink.getvalue().to_pybytes()
        yield pa.record_batch(
            {"turn": [index], "size": [chunk.nbytes], "payload": [payload]}
        )


def _deserialize_block(payload: pa.Scalar) -> pa.RecordBatch:
    return pa.ipc.open_stream(payload.as_py()).read_next_batch()


def _count_shingles(batches: Batches, width: int, shift: int) -> Batches:
    """Count shingles by their upper hash bits. Collisions affect token order, never results."""
    for batch in batches:
        for block, payload in zip(batch["block"], batch["payload"], strict=True):
            shingles = shingle_sets(_deserialize_block(payload)["text"], width).values
            keys, counts = np.unique(shingles >> shift, return_counts=True)
            ranges = (keys >> 32).astype(np.int32)
            bounds = run_bounds(ranges)
            yield pa.record_batch(
                {
                    "block": pa.repeat(block, len(bounds) - 1),
                    "range": ranges[bounds[:-1]],
                    "keys": Ragged(keys.astype(np.uint32), bounds).to_binary(),
                    "counts": Ragged(counts.astype(np.float32), bounds).to_binary(),
                }
            )


def _merge_counts(tallies: pa.Table) -> pa.Table:
    keys = Ragged.from_binary(tallies["keys"], np.uint32)
    codes, _ = pd.factorize(keys.values)
    totals = np.bincount(
        codes, Ragged.from_binary(tallies["counts"], np.float32).values
    )[codes]
    shared_keys = keys.where(totals > 1)
    log2_counts = Ragged(
        np.ceil(np.log2(totals[totals > 1])).astype(np.uint8), shared_keys.bounds
    )
    result = tallies.select(["block", "range"]).append_column(
        "keys", shared_keys.to_binary()
    )
    return result.append_column("octaves", log2_counts.to_binary()).filter(
        shared_keys.sizes > 0
    )


def _look_up(keys: np.ndarray, frequencies: pa.Table) -> np.ndarray:
    """Return the document frequency of each key, rounded up to a power of two."""
    low_bits = Ragged.from_binary(frequencies["keys"], np.uint32)
    high_bits = np.repeat(frequencies["range"].to_numpy(), low_bits.sizes).astype(
        np.uint64
    )
    counts = 1 << np.append(
        Ragged.from_binary(frequencies["octaves"], np.uint8).values, 0
    )
    return counts[pd.Index(high_bits << 32 | low_bits.values).get_indexer(keys)]


def _compute_signatures(
    block_docs: pa.RecordBatch,
    sets: Ragged,
    counts: np.ndarray,
    threshold: Fraction,
    class_limits: Sequence[int],
) -> pa.Table:
    is_shared = counts > 1
    can_match = (
        sets.sums(is_shared) * threshold.denominator >= sets.sizes * threshold.numerator
    )
    is_shared &= np.repeat(can_match, sets.sizes)
    shared = Ragged(sets.values.view(np.int64), sets.bounds).where(is_shared)
    frequencies = Ragged(counts[is_shared], shared.bounds)
    fingerprints = [None] * len(sets)
    signatures = [None] * len(sets)
    cache = {}
    for row in np.flatnonzero(shared.sizes):
        fingerprint = fingerprints[row] = xxhash.xxh3_128_digest(sets[row].tobytes())
        if fingerprint not in cache:
            order = np.argsort(frequencies[row], kind="stable")
            tokens = shared[row][order].tolist(), frequencies[row][order].tolist()
            size = len(sets[row])
            cache[fingerprint] = list(
                prefix_signatures(size, *tokens, threshold, class_limits)
            )
        signatures[row] = cache[fingerprint]
    return pa.table(
        {
            "row_id": block_docs["row_id"],
            "doc_id": block_docs["doc_id"],
            "size": sets.sizes,
            "fingerprint": pa.array(fingerprints, pa.binary()),
            "shared": shared.to_lists(),
            "signatures": pa.array(signatures, _SIGNATURES_TYPE),
        }
    )
