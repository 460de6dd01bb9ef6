"""Join, prefilter and union helpers for DataFrames."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_MAX_BROADCAST_ROWS = 1_000_000

# Above this many values per word, the Bloom filter saturates and lets most rows through.
_MAX_VALUES_PER_WORD = 32


def skew_join(
    left: DataFrame, right: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join two DataFrames where ``left`` may be heavily skewed on the join key.

    Adaptive query execution splits a skewed partition across tasks, but only if both sides come
    directly from a shuffle and no downstream operator relies on the join's partitioning. A join
    adjacent to an aggregate or another join on the same key meets neither condition. An extra join
    key gives this join a different partitioning, so the split is always possible.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    key_hash = F.hash(*join_keys)
    return (
        left.withColumn("_key_hash", key_hash)
        .join(right.withColumn("_key_hash", key_hash), [*join_keys, "_key_hash"], how)
        .drop("_key_hash")
    )


def prefilter(
    rows: DataFrame, column: str, wanted: DataFrame, wanted_count: int
) -> DataFrame:
    """Drop rows whose ``column`` is definitely not in ``wanted``, without shuffling them.

    This reduces the shuffle when a large table is later joined to a smaller one. Only the value
    hashes are broadcast, or a fixed-size Bloom filter if ``wanted_count`` exceeds the broadcast
    limit. If the values would also saturate the Bloom filter, all rows are kept.
    """
    return _bloom_filter_join(rows, column, wanted, wanted_count, "left_semi")


def ruled_out(
    rows: DataFrame, column: str, wanted: DataFrame, wanted_count: int
) -> DataFrame:
    """Return exactly the rows that :func:`prefilter` drops, also without shuffling them."""
    return _bloom_filter_join(rows, column, wanted, wanted_count, "left_anti")


def can_broadcast(row_count: int) -> bool:
    """Check whether ``row_count`` narrow rows fit within the broadcast limit."""
    return row_count <= _MAX_BROADCAST_ROWS


def can_prefilter(wanted_count: int) -> bool:
    """Check whether ``wanted_count`` is small enough for :func:`prefilter` to apply a filter."""
    return wanted_count <= _MAX_BROADCAST_ROWS * _MAX_VALUES_PER_WORD


def broadcast_if_small(rows: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint to a narrow DataFrame if ``row_count`` is within the broadcast limit."""
    return F.broadcast(rows) if can_broadcast(row_count) else rows


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def _bloom_filter_join(
    rows: DataFrame, column: str, wanted: DataFrame, wanted_count: int, how: str
) -> DataFrame:
    if not can_prefilter(wanted_count):
        return rows if how == "left_semi" else rows.limit(0)
    probe_hash = F.xxhash64(column)
    build_hash = F.xxhash64(*wanted.columns)
    if can_broadcast(wanted_count):
        hashes = F.broadcast(wanted.select(build_hash.alias("_wanted")))
        return rows.join(hashes, probe_hash == F.col("_wanted"), how)
    bloom_filter = wanted.groupBy(_word(build_hash).alias("_word")).agg(
        F.bit_or(_bloom_mask(build_hash)).alias("_set")
    )
    all_bits_set = _bloom_mask(probe_hash).bitwiseAND(F.bitwise_not("_set")) == 0
    return rows.join(
        F.broadcast(bloom_filter),
        (_word(probe_hash) == F.col("_word")) & all_bits_set,
        how,
    )


def _word(key_hash: Column) -> Column:
    """Return the index of the 64-bit Bloom filter word for a hash."""
    return F.shiftrightunsigned(key_hash, 18) % _MAX_BROADCAST_ROWS


def _bloom_mask(key_hash: Column) -> Column:
    """Return the mask of the three bits that a hash sets in its Bloom filter word."""
    positions = (
        F.shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in (0, 6, 12)
    )
    bits = (
        F.call_function("shiftleft", F.lit(1).cast("bigint"), pos) for pos in positions
    )
    return reduce(lambda left, right: left.bitwiseOR(right), bits)
