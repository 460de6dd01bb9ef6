"""Count keys extracted from texts, such as words or byte contexts, and sum scores per text."""

from collections.abc import Callable, Iterable
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldersift.llm.arrays import Ragged, iter_chunks
from foldersift.llm.tasks import Batches, map_batches
from foldersift.operators.joins import skew_join
from foldersift.sources.scratch import stage

# Extracts keys from an array of texts in consecutive slices. Each slice has one row per text.
KeyExtractor = Callable[[pa.Array], Iterable[Ragged]]

MAX_BROADCAST_KEYS = 1_000_000

# A task merges its buffered counts above this size, and flushes them if still over half of it.
_MAX_BUFFERED_COUNTS = 1_000_000

_TEXT_KEY = ["doc_id", "version", "training"]


def count_keys(texts: DataFrame, keys_of: KeyExtractor) -> DataFrame:
    """Return ``(key, seen, trained)``: each key's count in all texts and in ``training`` texts."""
    count_partition = partial(_count_partition_keys, keys_of=keys_of)
    inputs = texts.select("text", "training")
    counts = map_batches(inputs, count_partition, "key long, seen long, trained long")
    return counts.groupBy("key").agg(
        F.sum("seen").alias("seen"), F.sum("trained").alias("trained")
    )


def sum_scores(
    texts: DataFrame, keys_of: KeyExtractor, key_scores: DataFrame, max_broadcast: int
) -> DataFrame:
    """Return ``(doc_id, version, training, n_keys, n_known, score)`` per distinct row of ``texts``.

    ``key_scores`` has ``(key, seen, trained, score)`` for every key in the texts. Up to
    ``max_broadcast`` of the most frequent keys are broadcast, which covers nearly all occurrences
    and every hot key. The remaining keys are looked up with a join.
    """
    is_frequent = F.col("seen") >= _frequency_cutoff(key_scores, max_broadcast)
    frequent_keys = (
        key_scores.where(is_frequent)
        .select("key", F.col("trained") > 0, "score")
        .toArrow()
    )
    keys, known, scores = (column.to_numpy() for column in frequent_keys.columns)
    lookup = pd.Index(keys), np.append(known, False), np.append(scores, 0.0)
    broadcast_lookup = texts.sparkSession.sparkContext.broadcast(lookup)
    score_partition = partial(
        _score_broadcast_keys, keys_of=keys_of, head=broadcast_lookup
    )
    schema = """doc_id long, training boolean, version long, n_keys long, n_known long,
        score double, rare array<long>"""
    inputs = texts.select(
        "doc_id", "training", F.xxhash64("text").alias("version"), "text"
    )
    partial_scores = stage(
        map_batches(inputs, score_partition, schema).dropDuplicates(_TEXT_KEY)
    )

    rare_keys = partial_scores.select(*_TEXT_KEY, F.explode("rare").alias("key"))
    rare_scores = skew_join(
        rare_keys, key_scores.where(~is_frequent), "key"
    ).selectExpr(*_TEXT_KEY, "0L AS n_keys", "bigint(trained > 0) AS n_known", "score")
    sums = (F.sum(name).alias(name) for name in ("n_keys", "n_known", "score"))
    return (
        partial_scores.drop("rare")
        .unionByName(rare_scores)
        .groupBy(*_TEXT_KEY)
        .agg(*sums)
    )


def _frequency_cutoff(counts: DataFrame, max_keys: int) -> int:
    """Return the lowest power-of-two count reached by at most ``max_keys`` keys (0 if all fit)."""
    for bits, n_keys in sorted(
        counts.groupBy(F.length(F.bin("seen"))).count().collect()
    )[::-1]:
        max_keys -= n_keys
        if max_keys < 0:
            return 1 << bits
    return 0


def _count_partition_keys(batches: Batches, keys_of: KeyExtractor) -> Batches:
    buffer: list[pa.Table] = []
    for counts in _slice_counts(batches, keys_of):
        buffer.append(counts)
        if sum(map(len, buffer)) > _MAX_BUFFERED_COUNTS:
            buffer = [_merged(buffer)]
            if 2 * len(buffer[0]) > _MAX_BUFFERED_COUNTS:
                yield from buffer.pop().to_batches(100_000)
    if buffer:
        yield from _merged(buffer).to_batches(100_000)


def _slice_counts(batches: Batches, keys_of: KeyExtractor) -> Iterable[pa.Table]:
    for chunk in iter_chunks(batches):
        for training in (False, True):
            for key_slice in keys_of(
                chunk["text"].filter(pc.equal(chunk["training"], training))
            ):
                keys, counts = np.unique(key_slice.values, return_counts=True)
                yield pa.table(
                    {"key": keys, "seen": counts, "trained": counts * training}
                )


def _merged(counts: list[pa.Table]) -> pa.Table:
    groups = pa.concat_tables(counts).group_by("key", use_threads=False)
    sums = groups.aggregate([("seen", "sum"), ("trained", "sum")])
    return sums.select(["key", "seen_sum", "trained_sum"]).rename_columns(
        counts[0].column_names
    )


def _score_broadcast_keys(
    batches: Batches, keys_of: KeyExtractor, head: Broadcast
) -> Batches:
    index, known, scores = head.value
    for chunk in iter_chunks(batches):
        n_keys, n_known, score, misses = 0, 0, 0.0, []
        for keys in keys_of(chunk["text"]):
            positions = index.get_indexer(keys.values)
            n_keys += keys.sizes
            n_known += keys.sums(known[positions])
            score += keys.sums(scores[positions], np.float64)
            misses.append(keys.where(positions < 0))
        rare_keys = Ragged(
            np.concatenate([keys.values for keys in misses]),
            sum(k.bounds for k in misses),
        )
        yield pa.record_batch(
            {name: chunk[name] for name in ("doc_id", "training", "version")}
            | {
                "n_keys": n_keys,
                "n_known": n_known,
                "score": score,
                "rare": rare_keys.to_lists(),
            }
        )
