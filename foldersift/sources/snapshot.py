"""A snapshot of all warehouse tables at one commit, with full and pruned reads."""

import json
import threading
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import partial
from itertools import groupby
from typing import Any, NamedTuple, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldersift.operators.joins import (
    can_broadcast,
    broadcast_if_small,
    prefilter,
    union_by_name,
)
from foldersift.schemas import Index, Table
from foldersift.session import run_concurrently
from foldersift.sources.layout import (
    ROW_LOCATION_EXPR,
    POSITION_BITS,
    PositionedKey,
    Segment,
    is_tombstoned,
    position,
    read_segments,
    read_tombstones,
)
from foldersift.sources.scratch import save_with_metrics, stage

# Up to this many keys are collected to the driver for bucket pruning, unless the table has so
# few rows per key that nearly all of it would be scanned anyway.
MAX_LISTED_KEYS = 100_000
_MIN_ROWS_PER_KEY = 50

# Each key in a scan's IN filter costs one Parquet page per bucket, so buckets are split across
# up to 2 ** _SCAN_BITS scans. An IN list above the pushdown threshold would skip no pages at all.
_KEYS_PER_SCAN = 256
_SCAN_BITS = 4
_IN_FILTER_THRESHOLD_SETTING = "spark.sql.parquet.pushdown.inFilterThreshold"

# Maximum number of range predicates in a scan's filter.
MAX_RANGES = 256


class LookupKeys:
    """Keys to look up in an indexed column: a single-column DataFrame of at most ``count`` rows.

    Collected keys are cached and reused across table lookups.
    """

    def __init__(self, values: DataFrame, count: int):
        self.values = values.toDF("_key")
        self.count = count
        self._listed: dict[bool, list[PositionedKey]] = {}
        self._listing = threading.Lock()

    @classmethod
    def of(cls, spark: SparkSession, ids: Sequence[str]) -> Self:
        """Create lookup keys from a small list of IDs."""
        values = F.explode(F.lit(list(ids)).cast("array<string>"))
        return cls(spark.range(1, numPartitions=1).select(values), len(ids))

    def keep(self, df: DataFrame, column: str) -> DataFrame:
        """Return the rows of ``df`` whose ``column`` matches a lookup key."""
        if not can_broadcast(self.count):
            df = prefilter(df, column, self.values, self.count)
        return self._join(df, column, "left_semi")

    def exclude(self, df: DataFrame, column: str) -> DataFrame:
        """Return the rows of ``df`` whose ``column`` matches no lookup key."""
        return self._join(df, column, "left_anti")

    def listed(self, index: Index) -> list[PositionedKey]:
        """Collect the distinct keys as sorted ``(position, key)`` pairs."""
        with self._listing:
            if index.ordered not in self._listed:
                keys_df = self.values.dropna().select(
                    position(index, F.col("_key")), "_key"
                )
                self._listed[index.ordered] = (
                    sorted(set(keys_df.collect())) if self.count else []
                )
            return self._listed[index.ordered]

    def _join(self, df: DataFrame, column: str, how: str) -> DataFrame:
        keys_df = broadcast_if_small(self.values, self.count)
        return df.join(keys_df, F.col(column) == F.col("_key"), how)


class ChangeSet(NamedTuple):
    """At most ``count`` added or removed rows, distinguished by ``is_added``."""

    rows: DataFrame
    count: int
    removed: int


@dataclass(frozen=True)
class Snapshot:
    """The warehouse state as of commit ``number``, isolated from later commits.

    ``epochs`` counts the commits that removed rows from each table. ``notes`` holds the small
    amount of metadata that jobs commit along with their tables.
    """

    spark: SparkSession
    root: str
    number: int = 0
    segments: Mapping[str, tuple[Segment, ...]] = field(default_factory=dict)
    epochs: Mapping[str, int] = field(default_factory=dict)
    notes: Mapping[str, Any] = field(default_factory=dict)

    @classmethod
    def from_json(cls, spark: SparkSession, root: str, number: int, text: str) -> Self:
        def parse_segment(fields: dict) -> Segment:
            hidden = frozenset(map(tuple, fields.get("hidden", ())))
            return Segment(
                **fields | {"buckets": frozenset(fields["buckets"]), "hidden": hidden}
            )

        manifest = json.loads(text)
        segments = {
            name: tuple(map(parse_segment, segs))
            for name, segs in manifest["segments"].items()
        }
        return cls(spark, root, number, segments, manifest["epochs"], manifest["notes"])

    def to_json(self) -> str:
        segments = {
            name: list(map(asdict, segs)) for name, segs in self.segments.items()
        }
        manifest = {"segments": segments, "epochs": self.epochs, "notes": self.notes}
        return json.dumps(manifest, default=sorted)

    def has(self, table: Table) -> bool:
        return table.name in self.segments

    def folder_of(self, table: Table) -> str:
        return f"{self.root}/{table.name}"

    def segments_of(self, table: Table) -> tuple[Segment, ...]:
        return self.segments.get(table.name, ())

    def row_count(self, table: Table) -> int:
        """Return the row count from metadata. Exact until rows are deleted, then an upper bound."""
        return sum(segment.rows for segment in self.segments_of(table))

    def with_segments(self, table: Table, segments: Iterable[Segment]) -> Self:
        return replace(
            self,
            segments={**self.segments, table.name: _filter_nonempty_segments(segments)},
        )

    def without(self, other: Self) -> Self:
        """Return a snapshot of the files not in ``other``. They may hold rewritten existing rows."""
        other_buckets = {
            seg.name: seg.buckets for segs in other.segments.values() for seg in segs
        }

        def subtract(segments: Iterable[Segment]) -> tuple[Segment, ...]:
            return _filter_nonempty_segments(
                seg.without(other_buckets.get(seg.name, ())) for seg in segments
            )

        return replace(
            self,
            segments={name: subtract(segs) for name, segs in self.segments.items()},
        )

    def read(self, table: Table, *extra_exprs: str) -> DataFrame:
        """Read the full table plus any ``extra_exprs``. A table never written reads as empty."""
        segments = self.segments_of(table)
        return read_segments(
            self.spark, table, self.folder_of(table), segments, *extra_exprs
        )

    def lookup(self, table: Table, keys: LookupKeys) -> DataFrame:
        """Return the rows whose indexed column matches one of ``keys``."""
        return self._search(table, keys, lambda df: keys.keep(df, table.index.column))

    def near(self, table: Table, keys: LookupKeys, *extra_exprs: str) -> DataFrame:
        """Return a superset of :meth:`lookup` without a shuffle, for use in a downstream join."""

        def prefilter_by_keys(df: DataFrame) -> DataFrame:
            return prefilter(df, table.index.column, keys.values, keys.count)

        return (
            self._search(table, keys, prefilter_by_keys, *extra_exprs)
            if table.index
            else self.read(table, *extra_exprs)
        )

    def between(self, table: Table, ranges: Sequence[tuple[int, int]]) -> DataFrame:
        """Return the rows whose ordered index falls within one of a few inclusive ranges."""
        segments = (
            seg.only(
                bucket
                for low, high in ranges
                for bucket in range(seg.bucket_of(low), seg.bucket_of(high) + 1)
            )
            for seg in self.segments_of(table)
        )
        column = table.index.column
        predicate = " OR ".join(
            f"{column} BETWEEN {low}L AND {high}L" for low, high in ranges
        )
        return (
            self.with_segments(table, segments).read(table).where(predicate or "false")
        )

    def around(self, table: Table, ranges_df: DataFrame) -> DataFrame:
        """Like :meth:`between`, but for any number of ``(low, high)`` rows ahead of a join.

        If there are too many ranges for a filter, return all rows of the buckets they overlap.
        """
        if (
            len(ranges := ranges_df.select("low", "high").take(MAX_RANGES + 1))
            <= MAX_RANGES
        ):
            return self.between(table, ranges)
        shift = POSITION_BITS - max(
            (seg.bits for seg in self.segments_of(table)), default=0
        )
        spans_df = ranges_df.select(
            *(F.shiftright(bound, shift).alias(bound) for bound in ("low", "high"))
        )
        # Collects at most one row per bucket.
        buckets = (
            spans_df.distinct()
            .selectExpr("explode(sequence(low, high))")
            .distinct()
            .collect()
        )
        return self._buckets_of(
            table, [(bucket << shift, None) for (bucket,) in buckets]
        )

    def thinned_by(self, later: Self, table: Table) -> list[tuple[Segment, Segment]]:
        """Return ``(before, after)`` segments limited to buckets with new tombstones in ``later``."""
        segments_by_name = {
            segment.name: segment for segment in self.segments_of(table)
        }
        pairs = []
        for after in later.segments_of(table):
            if before := segments_by_name.get(after.name):
                buckets = before.buckets & {
                    bucket for bucket, _ in after.hidden - before.hidden
                }
                if buckets:
                    pairs.append((before.only(buckets), after.only(buckets)))
        return pairs

    def changes_since(self, earlier: Self, table: Table, *columns: str) -> ChangeSet:
        """Diff the table against ``earlier`` on ``columns``, which must include the key.

        In files shared by both snapshots, only pages with newly tombstoned rows are read.
        """
        new = self.without(earlier)
        old = earlier.without(self)
        changes_df = new.read(table).select(*columns, F.lit(True).alias("is_added"))
        deleted_dfs = [
            self._newly_hidden(table, *pair) for pair in earlier.thinned_by(self, table)
        ]
        if not (old.row_count(table) or deleted_dfs):
            return ChangeSet(changes_df, new.row_count(table), 0)
        diff_df = (
            changes_df.union(
                union_by_name([old.read(table), *deleted_dfs]).select(
                    *columns, F.lit(False)
                )
            )
            .groupBy(*columns)
            .agg(
                F.min("is_added").alias("is_added"),
                F.max("is_added").alias("is_present"),
            )
            .where("is_added = is_present")
            .drop("is_present")
        )
        changes_df, metrics = save_with_metrics(
            diff_df, stage, count="count(*)", removed="count_if(NOT is_added)"
        )
        return ChangeSet(changes_df, **metrics)

    def _newly_hidden(self, table: Table, before: Segment, after: Segment) -> DataFrame:
        """Return a segment's rows that are live in ``before`` and tombstoned in ``after``."""
        load_tombstones = partial(
            read_tombstones, self.spark, table, self.folder_of(table)
        )
        new_tombstones_df = load_tombstones([after]).subtract(load_tombstones([before]))
        count = after.hidden_count - before.hidden_count
        keys = LookupKeys(new_tombstones_df.select("_marked_key"), count)
        candidates_df = self.with_segments(table, [before]).near(
            table, keys, ROW_LOCATION_EXPR
        )
        located_df = candidates_df.select("*", "_place._file", "_place._row")
        deleted_df = located_df.join(
            broadcast_if_small(new_tombstones_df, count),
            is_tombstoned(table),
            "left_semi",
        )
        return deleted_df.select(*table.columns)

    def _search(
        self,
        table: Table,
        keys: LookupKeys,
        filter_fn: Callable[[DataFrame], DataFrame],
        *extra_exprs: str,
    ) -> DataFrame:
        """Choose page pruning, bucket pruning or a full scan. The last two apply ``filter_fn``."""
        collect_limit = min(self.row_count(table) // _MIN_ROWS_PER_KEY, MAX_LISTED_KEYS)
        if not self.row_count(table):
            return self.read(table, *extra_exprs)
        if keys.count > max(collect_limit, _KEYS_PER_SCAN):
            return filter_fn(self.read(table, *extra_exprs))
        positioned_keys = keys.listed(table.index)
        if len(positioned_keys) > _KEYS_PER_SCAN << _SCAN_BITS:
            return filter_fn(self._buckets_of(table, positioned_keys, *extra_exprs))
        # Streaming micro-batches run in their own SparkSession, which also needs the setting.
        keys.values.sparkSession.conf.set(_IN_FILTER_THRESHOLD_SETTING, _KEYS_PER_SCAN)
        return self._pages_of(table, positioned_keys, *extra_exprs)

    def _buckets_of(
        self, table: Table, keys: Sequence[PositionedKey], *extra_exprs: str
    ) -> DataFrame:
        segments = self.segments_of(table)
        pruned_segments = (
            seg.only(seg.bucket_of(pos) for pos, _ in keys) for seg in segments
        )
        return self.with_segments(table, pruned_segments).read(table, *extra_exprs)

    def _pages_of(
        self, table: Table, keys: Sequence[PositionedKey], *extra_exprs: str
    ) -> DataFrame:
        def scan(batch: Sequence[PositionedKey]) -> DataFrame:
            key_filter = F.col(table.index.column).isin([key for _, key in batch])
            return self._buckets_of(table, batch, *extra_exprs).where(key_filter)

        self.spark.conf.set(_IN_FILTER_THRESHOLD_SETTING, _KEYS_PER_SCAN)
        bits = min(max(segment.bits for segment in self.segments_of(table)), _SCAN_BITS)
        scans = [partial(scan, batch) for batch in _batch_keys(keys, bits) or [[]]]
        return union_by_name(run_concurrently(self.spark, scans))


def _batch_keys(keys: Sequence[PositionedKey], bits: int) -> list[list[PositionedKey]]:
    """Group keys by the leading ``bits`` of their positions, then split into scan-sized batches."""
    groups = (
        list(group)
        for _, group in groupby(keys, lambda key: key[0] >> POSITION_BITS - bits)
    )
    return [
        group[start : start + _KEYS_PER_SCAN]
        for group in groups
        for start in range(0, len(group), _KEYS_PER_SCAN)
    ]


def _filter_nonempty_segments(segments: Iterable[Segment]) -> tuple[Segment, ...]:
    return tuple(segment for segment in segments if segment.buckets)
