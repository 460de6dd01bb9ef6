"""Parquet storage layout that supports point lookups without a full scan.

Every write creates a *segment*: a new, immutable folder. Within it, an indexed table is partitioned
into bucket folders by the leading bits of each key's *position* (its hash, or its value for an
ordered index). Every file is sorted by key and has small pages and a Bloom filter. A lookup reads
one bucket per segment; the Bloom filter skips most files that lack the key, and Parquet's page
index skips all pages but one.

Deletes can be merge-on-read: the row stays in its file, and a *tombstone* in a small table next to
the segment records its location. Readers anti-join the data with the tombstones.
"""

from collections import Counter
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace
from enum import Enum, auto
from typing import Any, Self

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from foldersift.operators.joins import broadcast_if_small, union_by_name
from foldersift.schemas import Index, Table

POSITION_BITS = 62
BUCKET_ROWS = 200_000

_MAX_BUCKET_BITS = 16
_PAGE_ROWS = 1000

# A (position, index column value) pair.
PositionedKey = tuple[int, Any]

# File name hash and row index. File names can repeat across buckets, but keys cannot.
_FILE = "xxhash64(_metadata.file_name) AS _file"
_ROW = "_metadata.row_index AS _row"

# The physical location of a scanned row.
ROW_LOCATION_EXPR = rf"""struct(
    regexp_extract(_metadata.file_path, '.*/segment=(\\w+)/') AS segment,
    int(concat('0', regexp_extract(_metadata.file_path, '/bucket=(\\d+)/[^/]+$'))) AS bucket,
    {_FILE},
    {_ROW}
) AS _place"""


class WriteDistribution(Enum):
    """How rows are distributed and sorted before a write."""

    # Shuffle rows into their buckets and sort each file.
    DEAL = auto()
    # Rows are already clustered by bucket, so only sort within partitions.
    SORT = auto()
    # Write rows in input order to a single bucket. Lookups then rely on Bloom filters alone.
    NOTHING = auto()


@dataclass(frozen=True)
class Segment:
    """Some or all ``buckets`` of a write with ``rows`` rows and ``2 ** bits`` buckets.

    ``hidden`` holds (bucket, tombstoned row count) pairs, and ``tombstones`` names the folder
    that contains the tombstones.
    """

    name: str
    rows: int
    bits: int
    buckets: frozenset[int]
    hidden: frozenset[tuple[int, int]] = frozenset()
    tombstones: str | None = None
    is_sorted: bool = True

    @property
    def hidden_count(self) -> int:
        return sum(count for _, count in self.hidden)

    def bucket_of(self, position: int) -> int:
        return position >> POSITION_BITS - self.bits

    def only(self, buckets: Iterable[int]) -> Self:
        selected = self.buckets.intersection(buckets)
        tombstone_counts = frozenset(
            (bucket, n) for bucket, n in self.hidden if bucket in selected
        )
        return replace(self, buckets=selected, hidden=tombstone_counts)

    def without(self, buckets: Iterable[int]) -> Self:
        return self.only(self.buckets.difference(buckets))

    def folders(self) -> list[str]:
        if len(self.buckets) == 2**self.bits:
            return [f"segment={self.name}"]
        return [
            f"segment={self.name}/bucket={bucket}" for bucket in sorted(self.buckets)
        ]


def position(index: Index, key: Column) -> Column:
    return (
        key
        if index.ordered
        else F.shiftrightunsigned(F.xxhash64(key), 64 - POSITION_BITS)
    )


def compute_bucket_bits(table: Table, row_count: int, rows_per_bucket: int) -> int:
    """Return the number of bits needed for buckets to average at most ``rows_per_bucket`` rows."""
    required_bits = (max(row_count - 1, 0) // rows_per_bucket).bit_length()
    return min(required_bits, _MAX_BUCKET_BITS) if table.index else 0


def write_segment(
    table: Table,
    rows: DataFrame,
    folder: str,
    name: str,
    bucket_bits: int,
    distribution: WriteDistribution,
    compression: str | None,
) -> Segment:
    """Write ``rows`` as a segment under the table's ``folder``. One bucket needs no shuffle."""
    rows = rows.selectExpr(
        *(
            f"CAST(`{column}` AS {dtype}) AS `{column}`"
            for column, dtype in table.columns.items()
        )
    )
    partition_cols = list(table.partition_by)
    sort_cols = []
    options = {}
    bucket = F.lit(0)
    if table.index:
        sort_cols = [*table.index.sections, table.index.column]
        options = _get_index_write_options(table.index)
    if bucket_bits:
        key_position = position(table.index, F.col(table.index.column))
        rows = rows.withColumn(
            "bucket", F.shiftright(key_position, POSITION_BITS - bucket_bits)
        )
        partition_cols = ["bucket"]
        bucket = F.col("bucket")
    if partition_cols and distribution is WriteDistribution.DEAL:
        # Rebalance to avoid small files while still splitting large partitions across tasks.
        rows = rows.hint("rebalance", *partition_cols)
    metrics = Observation()
    rows = rows.observe(
        metrics, F.count("*").alias("rows"), F.collect_set(bucket).alias("buckets")
    )
    is_sorted = distribution is not WriteDistribution.NOTHING
    if sort_cols and is_sorted:
        rows = rows.sortWithinPartitions(*partition_cols, *sort_cols)
    writer = rows.write.options(**options)
    writer.parquet(
        f"{folder}/segment={name}", partitionBy=partition_cols, compression=compression
    )
    buckets = frozenset(metrics.get["buckets"])
    return Segment(name, metrics.get["rows"], bucket_bits, buckets, is_sorted=is_sorted)


def read_segments(
    spark: SparkSession,
    table: Table,
    folder: str,
    segments: Sequence[Segment],
    *extra_exprs: str,
) -> DataFrame:
    """Read the live rows of ``segments`` under the table's ``folder``, plus any ``extra_exprs``."""
    without_deletes = [segment for segment in segments if not segment.hidden]
    with_deletes = [segment for segment in segments if segment.hidden]
    if not with_deletes:
        return _scan_segments(spark, table, folder, without_deletes, *extra_exprs)
    tombstone_count = sum(segment.hidden_count for segment in with_deletes)
    tombstones = broadcast_if_small(
        read_tombstones(spark, table, folder, with_deletes), tombstone_count
    )
    rows = _scan_segments(spark, table, folder, with_deletes, *extra_exprs, _FILE, _ROW)
    live_rows = rows.join(tombstones, is_tombstoned(table), "left_anti").drop(
        "_file", "_row"
    )
    return (
        live_rows.union(
            _scan_segments(spark, table, folder, without_deletes, *extra_exprs)
        )
        if without_deletes
        else live_rows
    )


def write_tombstones(
    table: Table,
    rows: DataFrame,
    folder: str,
    name: str,
    segment: Segment,
    losses: Counter[int],
) -> Segment:
    """Write tombstones for the ``rows`` whose ``_place`` is in the segment.

    ``losses`` holds the number of newly deleted rows per bucket. The segment's existing tombstones
    are merged in, so readers need only one table regardless of how many deletes have run.
    """
    new_tombstones = rows.where(F.col("_place.segment") == segment.name).select(
        "_place.bucket", table.index.column, "_place._file", "_place._row"
    )
    existing_tombstones = read_tombstones(rows.sparkSession, table, folder, [segment])
    tombstones = existing_tombstones.union(new_tombstones).hint("rebalance", "_bucket")
    writer = tombstones.sortWithinPartitions("_bucket", "_marked_key").write
    writer.option("parquet.page.row.count.limit", _PAGE_ROWS).parquet(
        f"{folder}/tombstones={name}"
    )
    tombstone_counts = Counter(dict(segment.hidden)) + losses
    return replace(segment, hidden=frozenset(tombstone_counts.items()), tombstones=name)


def read_tombstones(
    spark: SparkSession, table: Table, folder: str, segments: Iterable[Segment]
) -> DataFrame:
    """Read the tombstones for the segments' buckets, to be joined on :func:`is_tombstoned`."""
    key_type = table.columns[table.index.column]
    ddl = (
        f"_bucket int, _marked_key {key_type}, _marked_file bigint, _marked_row bigint"
    )

    def read_segment_tombstones(segment: Segment) -> DataFrame:
        buckets = ", ".join(str(bucket) for bucket, _ in sorted(segment.hidden))
        tombstones = spark.read.schema(ddl).parquet(
            f"{folder}/tombstones={segment.tombstones}"
        )
        return tombstones.where(f"_bucket IN ({buckets})")

    dfs = [read_segment_tombstones(segment) for segment in segments if segment.hidden]
    return union_by_name(dfs) if dfs else spark.read.schema(ddl).parquet().limit(0)


def is_tombstoned(table: Table) -> Column:
    """Return the join condition that matches rows to tombstones by key, ``_file`` and ``_row``."""
    key = table.index.column
    return F.expr(
        f"`{key}` = _marked_key AND _file = _marked_file AND _row = _marked_row"
    )


def _scan_segments(
    spark: SparkSession,
    table: Table,
    folder: str,
    segments: Iterable[Segment],
    *extra_exprs: str,
) -> DataFrame:
    paths = [
        f"{folder}/{subfolder}"
        for segment in segments
        for subfolder in segment.folders()
    ]
    is_partitioned = table.partition_by and paths
    options = {"basePath": folder} if is_partitioned else {"recursiveFileLookup": True}
    rows = spark.read.schema(table.ddl).options(**options).parquet(*paths)
    if extra_exprs or is_partitioned:
        rows = rows.selectExpr(
            *(f"`{column}`" for column in table.columns), *extra_exprs
        )
    return rows if paths else rows.limit(0)


def _get_index_write_options(index: Index) -> dict[str, object]:
    return {
        "parquet.block.row.count.limit": BUCKET_ROWS,
        "parquet.page.row.count.limit": _PAGE_ROWS,
        # Keep dictionaries small: reading one page also loads its column's whole dictionary.
        "parquet.dictionary.page.size": 128 << 10,
        f"parquet.enable.dictionary#{index.column}": False,
        f"parquet.bloom.filter.enabled#{index.column}": not index.ordered,
        "parquet.bloom.filter.adaptive.enabled": True,
        "parquet.bloom.filter.max.bytes": 256 << 10,
        f"parquet.bloom.filter.candidates.number#{index.column}": 8,
    }
