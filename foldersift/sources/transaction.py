"""Atomic multi-table transactions with optimistic concurrency control."""

import threading
import uuid
from collections import Counter, defaultdict
from collections.abc import Iterable
from dataclasses import replace
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldersift.operators.joins import (
    can_broadcast,
    broadcast_if_small,
    can_prefilter,
    prefilter,
    ruled_out,
)
from foldersift.schemas import Table
from foldersift.session import run_concurrently
from foldersift.sources.commits import Commits
from foldersift.sources.layout import (
    ROW_LOCATION_EXPR,
    WriteDistribution,
    Segment,
    compute_bucket_bits,
    write_segment,
    write_tombstones,
)
from foldersift.sources.scratch import scoped_stage
from foldersift.sources.snapshot import LookupKeys, Snapshot

# A new segment is rebucketed if its bucket size is off by more than a factor of 2 ** this value.
_TOLERATED_BITS = 2

# Tombstones are capped per table, so they can always be broadcast, and per segment, as a fraction
# of its rows. Beyond either limit, affected buckets are rewritten, which clears their tombstones.
MAX_HIDDEN_ROWS = 500_000
_ROWS_PER_TOMBSTONE = 100


class ConflictError(RuntimeError):
    """A concurrent writer changed data that the transaction depends on. Nothing was committed."""


class Transaction:
    """A set of writes against the snapshot ``base`` that commit atomically.

    ``view`` is the base plus the uncommitted writes. Different tables may be written from different
    threads. An abandoned transaction leaves only orphan folders that no commit references.
    """

    def __init__(
        self, commits: Commits, bucket_rows: int, compression: str | None = None
    ):
        self.commits = commits
        self.base = self.view = commits.latest()
        self.written: set[Table] = set()
        self._bucket_rows = bucket_rows
        self._compression = compression
        self._replaced: set[Table] = set()
        self._shrunk: set[Table] = set()
        self._guarded: set[Table] = set()
        self._unique: set[Table] = set()
        self._notes: dict[str, Any] = {}
        self._changing = threading.Lock()

    def guard(self, *tables: Table) -> None:
        """Make the commit fail if a concurrent writer has modified any of these tables."""
        self._guarded.update(tables)

    def note(self, name: str, value: Any) -> None:
        self._notes[name] = value

    def replace(
        self,
        table: Table,
        df: DataFrame,
        expected_rows: int = 0,
        distribution: WriteDistribution = WriteDistribution.DEAL,
    ) -> DataFrame:
        """Overwrite the table with ``df`` and read the result back.

        ``expected_rows`` is an estimate that can avoid a second write for an indexed table.
        ``distribution`` can avoid the shuffle. It affects lookup cost, never lookup results.
        """
        expected_rows = expected_rows or self.view.row_count(table)
        segment = self._sized_segment(table, df, expected_rows, distribution)
        self._swap(table, self.view.segments_of(table), [segment])
        self._replaced.add(table)
        return self.view.read(table)

    def append(self, table: Table, df: DataFrame, expected_rows: int = 0) -> None:
        self._swap(table, [], [self._sized_segment(table, df, expected_rows)])

    def insert_absent(
        self,
        table: Table,
        df: DataFrame,
        scan_filter: LookupKeys | Column | None = None,
    ) -> None:
        """Insert the rows of ``df`` whose keys don't exist at commit time. Expects one row per key.

        ``scan_filter`` selects the existing rows that could match, by index lookup or predicate.
        """
        use_index = isinstance(scan_filter, LookupKeys)
        existing_df = (
            self.view.near(table, scan_filter) if use_index else self.view.read(table)
        )
        if isinstance(scan_filter, Column):
            existing_df = existing_df.where(scan_filter)
        new_df = df.join(existing_df.select(*table.key), list(table.key), "left_anti")
        self.append(table, new_df, scan_filter.count if use_index else 0)
        self._unique.add(table)

    def insert_new(self, table: Table, df: DataFrame, expected_rows: int = 0) -> None:
        """Like :meth:`insert_absent`, but skip the read for keys known not to be in ``view``."""
        self.append(table, df, expected_rows)
        self._unique.add(table)

    def delete(self, table: Table, deletes_df: DataFrame, count: int) -> None:
        """Delete the rows that match ``deletes_df`` (at most ``count`` rows) on all its columns.

        These must include the indexed column. Deleting a small fraction of a table only writes
        tombstones, however scattered the rows are. Larger deletes rewrite the affected buckets.
        """
        self.guard(table)
        max_tombstones = min(
            self.view.row_count(table) // _ROWS_PER_TOMBSTONE, MAX_HIDDEN_ROWS
        )
        delete_fn = (
            self._hide if table.index and count <= max_tombstones else self._remove
        )
        if count and delete_fn(table, self.view, deletes_df, count):
            self._shrunk.add(table)

    def merge(self, table: Table, segments: Iterable[Segment]) -> None:
        """Compact segments into one with evenly sized files, without changing any rows."""
        source = self.view.with_segments(table, segments)
        df = source.read(table)
        row_count = source.row_count(table)
        if not (
            table.partition_by
            or compute_bucket_bits(table, row_count, self._bucket_rows)
        ):
            df = df.hint("rebalance")
        self._swap(
            table,
            source.segments_of(table),
            [self._sized_segment(table, df, row_count)],
        )

    def commit(self) -> Snapshot:
        """Publish the writes on top of any commits made since ``base``.

        Inserted rows are dropped if a concurrent writer committed the same keys. That check reads
        only each side's new segments, so a long load isn't starved by many short ones.
        """
        validated = self.base
        while True:
            head = self.commits.latest()
            if head.number != validated.number:
                self._refuse_conflicts(head)
                concurrent_writes, validated = head.without(validated), head
                run_concurrently(
                    head.spark,
                    [
                        partial(self._give_way, t, concurrent_writes)
                        for t in self._unique
                    ],
                )
            if published := self.commits.publish(self._applied_to(head)):
                return published

    def _refuse_conflicts(self, head: Snapshot) -> None:
        rewritten = self.base.without(self.view)
        modified = self.written - self._replaced
        removed_by_both = rewritten.without(head)
        conflicts = [
            *(
                t
                for t in self._guarded
                if head.segments_of(t) != self.base.segments_of(t)
            ),
            *(
                t
                for t in self._unique
                if head.epochs.get(t.name) != self.base.epochs.get(t.name)
            ),
            *(
                t
                for t in modified
                if removed_by_both.segments_of(t) or rewritten.thinned_by(head, t)
            ),
        ]
        if conflicts:
            raise ConflictError(
                f"Another writer has changed {conflicts[0].name} in {head.root}"
            )

    def _give_way(self, table: Table, concurrent_writes: Snapshot) -> None:
        pending = self.view.without(self.base)
        if pending.row_count(table) and concurrent_writes.row_count(table):
            pending_keys = LookupKeys(
                pending.read(table).select(table.key[0]), pending.row_count(table)
            )
            committed_keys_df = concurrent_writes.near(table, pending_keys).select(
                *table.key
            )
            self._remove(
                table, pending, committed_keys_df, concurrent_writes.row_count(table)
            )

    def _applied_to(self, head: Snapshot) -> Snapshot:
        added = self.view.without(self.base)
        retained = head.without(self.base.without(self.view))
        epochs = dict(head.epochs)
        for table in self.written:
            segments = retained.segments_of(table) + added.segments_of(table)
            # Tables with deletes are guarded, so they have no concurrent writes to preserve.
            if table in self._replaced | self._shrunk:
                segments = self.view.segments_of(table)
                if head.row_count(table):
                    epochs[table.name] = epochs.get(table.name, 0) + 1
            head = head.with_segments(table, segments)
        return replace(head, epochs=epochs, notes={**head.notes, **self._notes})

    def _remove(
        self, table: Table, snapshot: Snapshot, deletes_df: DataFrame, count: int
    ) -> bool:
        """Delete matching rows in ``snapshot`` by rewriting buckets. Return whether any matched."""
        delete_counts = _count_deletes_by_bucket(
            table, snapshot, _find_rows_to_delete(table, snapshot, deletes_df, count)
        )
        self._rewrite(
            table,
            [seg.only(buckets) for seg, buckets in delete_counts.items()],
            deletes_df,
            count,
        )
        return bool(delete_counts)

    def _hide(
        self, table: Table, snapshot: Snapshot, deletes_df: DataFrame, count: int
    ) -> bool:
        """Like :meth:`_remove`, but only write tombstones for segments within the limits."""
        table_budget = MAX_HIDDEN_ROWS - sum(
            seg.hidden_count for seg in snapshot.segments_of(table)
        )
        with scoped_stage(snapshot.spark) as save:
            matched_df = save(
                _find_rows_to_delete(table, snapshot, deletes_df, count).select(
                    table.index.column, "_place"
                )
            )
            mark_deleted = partial(
                write_tombstones, table, matched_df, snapshot.folder_of(table)
            )
            delete_counts = _count_deletes_by_bucket(table, snapshot, matched_df)
            tombstone_tasks = []
            to_rewrite = []
            for segment, bucket_counts in delete_counts.items():
                segment_budget = (
                    segment.rows // _ROWS_PER_TOMBSTONE - segment.hidden_count
                )
                if bucket_counts.total() <= min(segment_budget, table_budget):
                    tombstone_tasks.append(
                        partial(
                            mark_deleted, f"t{uuid.uuid4().hex}", segment, bucket_counts
                        )
                    )
                    table_budget -= bucket_counts.total()
                else:
                    to_rewrite.append(segment.only(bucket_counts))
            tombstoned_segments = run_concurrently(snapshot.spark, tombstone_tasks)
        if tombstoned_segments:
            self._swap(table, tombstoned_segments, tombstoned_segments)
        self._rewrite(table, to_rewrite, deletes_df, count)
        return bool(delete_counts)

    def _rewrite(
        self, table: Table, segments: list[Segment], deletes_df: DataFrame, count: int
    ) -> None:
        for layout in {(seg.bits, seg.is_sorted) for seg in segments}:
            group = [seg for seg in segments if (seg.bits, seg.is_sorted) == layout]
            self._swap(
                table, group, self._write_spared(table, group, deletes_df, count)
            )

    def _write_spared(
        self, table: Table, segments: list[Segment], deletes_df: DataFrame, count: int
    ) -> list[Segment]:
        """Copy the rows not being deleted. They keep their buckets, so no shuffle is needed.

        If ``deletes_df`` is too large to broadcast, only the rows that may match it are shuffled.
        """
        df = self.base.with_segments(table, segments).read(table)
        bits = segments[0].bits
        local_distribution = (
            WriteDistribution.SORT
            if segments[0].is_sorted
            else WriteDistribution.NOTHING
        )
        shuffle_distribution = (
            WriteDistribution.DEAL
            if segments[0].is_sorted
            else WriteDistribution.NOTHING
        )
        if can_broadcast(count):
            return [
                self._write(
                    table,
                    _exclude_deleted_rows(df, deletes_df, count),
                    bits,
                    local_distribution,
                )
            ]
        unmatched_segments = []
        if table.index and can_prefilter(count):
            filter_args = (
                table.index.column,
                deletes_df.select(table.index.column),
                count,
            )
            unmatched_segments.append(
                self._write(
                    table, ruled_out(df, *filter_args), bits, local_distribution
                )
            )
            df = prefilter(df, *filter_args)
        return [
            *unmatched_segments,
            self._write(
                table,
                _exclude_deleted_rows(df, deletes_df, count),
                bits,
                shuffle_distribution,
            ),
        ]

    def _sized_segment(
        self,
        table: Table,
        df: DataFrame,
        expected_rows: int,
        distribution: WriteDistribution = WriteDistribution.DEAL,
    ) -> Segment:
        if distribution is WriteDistribution.NOTHING:
            return self._write(table, df, 0, distribution)
        bits = compute_bucket_bits(table, expected_rows, self._bucket_rows)
        segment = self._write(table, df, bits, distribution)
        bits = compute_bucket_bits(table, segment.rows, self._bucket_rows)
        if abs(bits - segment.bits) <= _TOLERATED_BITS:
            return segment
        return self._write(
            table, self.base.with_segments(table, [segment]).read(table), bits
        )

    def _write(
        self,
        table: Table,
        df: DataFrame,
        bits: int,
        distribution: WriteDistribution = WriteDistribution.DEAL,
    ) -> Segment:
        folder = self.base.folder_of(table)
        name = f"s{uuid.uuid4().hex}"
        return write_segment(
            table, df, folder, name, bits, distribution, self._compression
        )

    def _swap(
        self, table: Table, old: Iterable[Segment], new: Iterable[Segment]
    ) -> None:
        removed = Snapshot(self.base.spark, self.base.root).with_segments(table, old)
        with self._changing:
            retained = self.view.without(removed).segments_of(table)
            self.view = self.view.with_segments(table, [*retained, *new])
            self.written.add(table)


def _find_rows_to_delete(
    table: Table, snapshot: Snapshot, deletes_df: DataFrame, count: int
) -> DataFrame:
    """Return the stored rows that match ``deletes_df``, with their row location in ``_place``."""
    keys = LookupKeys(
        deletes_df.select(table.index.column if table.index else table.key[0]), count
    )
    candidates_df = snapshot.near(table, keys, ROW_LOCATION_EXPR)
    return candidates_df.join(
        broadcast_if_small(deletes_df, count), deletes_df.columns, "left_semi"
    )


def _count_deletes_by_bucket(
    table: Table, snapshot: Snapshot, matched_df: DataFrame
) -> dict[Segment, Counter[int]]:
    """Count the rows of ``matched_df`` per bucket for each affected segment."""
    counts = defaultdict(Counter)
    # Collects at most one row per bucket folder.
    for name, bucket, count in (
        matched_df.groupBy("_place.segment", "_place.bucket").count().collect()
    ):
        counts[name][bucket] = count
    return {
        seg: counts[seg.name]
        for seg in snapshot.segments_of(table)
        if seg.name in counts
    }


def _exclude_deleted_rows(
    df: DataFrame, deletes_df: DataFrame, count: int
) -> DataFrame:
    return df.join(
        broadcast_if_small(deletes_df, count), deletes_df.columns, "left_anti"
    )
