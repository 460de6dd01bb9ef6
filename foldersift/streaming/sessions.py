"""Incremental sessionization of the audit log stream.

Spark's ``session_window`` either closes sessions at a watermark, dropping late events, or re-emits
all sessions on every micro-batch. This module merges each micro-batch into only the affected stored
sessions, so an arbitrarily late event can still extend a session or merge two. Sessions are
partitioned by end date, so those that ended before a micro-batch begins are pruned from the scan.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from foldersift.activity.entries import DOWNLOAD, SHARING_EVENTS, is_event
from foldersift.functions.times import to_micros, time_bucket, utc_date
from foldersift.schemas import Table
from foldersift.sources.scratch import save_with_metrics, scoped_stage
from foldersift.sources.warehouse import Warehouse
from foldersift.streaming.activity import deduplicate_entries
from foldersift.streaming.runner import AVAILABLE_NOW, StreamOptions, start
from foldersift.streaming.upserts import UpsertTable

# An inactivity gap longer than this ends a session.
SESSION_GAP = timedelta(minutes=30)

ACTOR_SESSIONS = Table(
    "actor_sessions",
    {
        "actor": "string",
        "started_at": "timestamp",
        "ended_at": "timestamp",
        "entry_count": "bigint",
        "download_count": "bigint",
        "share_count": "bigint",
        "last_day": "date",
    },
    key=("actor", "started_at"),
    partition_by=("last_day",),
)

_COUNT_COLUMNS = ("entry_count", "download_count", "share_count")


def actor_sessions(
    log: DataFrame, warehouse: Warehouse, options: StreamOptions = AVAILABLE_NOW
) -> StreamingQuery:
    """Start a query that maintains a table of sessions per actor, including open sessions."""
    sessions_table = UpsertTable(warehouse, ACTOR_SESSIONS)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scoped_stage(warehouse.spark) as save:
            new_df, metrics = save_with_metrics(
                _aggregate_partial_sessions(batch_df),
                save,
                first="min(unix_micros(started_at))",
            )
            cutoff = F.timestamp_micros(
                F.lit(metrics["first"]).cast("long") - to_micros(SESSION_GAP)
            )
            partition_filter = F.col("last_day") >= utc_date(cutoff)
            existing_df = sessions_table.read(
                batch_id, new_df.select("actor").distinct(), partition_filter
            )
            changes_df = compute_session_changes(existing_df.drop("last_day"), new_df)
            sessions_table.upsert(
                changes_df.withColumn("last_day", utc_date("ended_at")), batch_id
            )

    entries_df = deduplicate_entries(
        log.where("actor IS NOT NULL"),
        options,
        F.lower("actor").alias("actor"),
        "event_name",
    )
    return start(
        entries_df.writeStream.foreachBatch(upsert_batch),
        warehouse,
        ACTOR_SESSIONS.name,
        options,
    )


def compute_session_changes(existing_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return sessions created or updated by ``new_df``, plus tombstones for those merged away."""
    combined_df = existing_df.withColumn("is_fresh", F.lit(False)).unionByName(
        new_df.withColumn("is_fresh", F.lit(True))
    )
    actor_window = Window.partitionBy("actor").orderBy("started_at", "is_fresh")
    prev_max_end = F.max("ended_at").over(
        actor_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    gap_micros = F.unix_micros("started_at") - F.unix_micros(prev_max_end)
    session_window = Window.partitionBy("actor", "session_no")
    session_aggs = {
        name: F.sum(name).over(session_window) for name in _COUNT_COLUMNS
    } | {
        "ended_at": F.max("ended_at").over(session_window),
        "is_changed": F.bool_or("is_fresh").over(session_window),
    }
    return (
        combined_df.withColumn(
            "is_first", F.coalesce(gap_micros > to_micros(SESSION_GAP), F.lit(True))
        )
        .withColumn("session_no", F.count_if("is_first").over(actor_window))
        .withColumns(
            session_aggs | {"session_start": F.min("started_at").over(session_window)}
        )
        .where(
            "is_changed AND (is_first OR (NOT is_fresh AND started_at > session_start))"
        )
        .selectExpr(*new_df.columns, "NOT is_first AS is_removed")
    )


def _aggregate_partial_sessions(entries_df: DataFrame) -> DataFrame:
    """Pre-aggregate entries by actor and ``SESSION_GAP`` bucket, which cannot span two sessions.

    This limits skew by reducing each actor to at most 48 rows per day before any window function.
    """
    return (
        entries_df.groupBy("actor", time_bucket("event_time", SESSION_GAP))
        .agg(
            F.min("event_time").alias("started_at"),
            F.max("event_time").alias("ended_at"),
            F.count("*").alias("entry_count"),
            F.count_if(is_event(DOWNLOAD)).alias("download_count"),
            F.count_if(is_event(*SHARING_EVENTS)).alias("share_count"),
        )
        .select("actor", "started_at", "ended_at", *_COUNT_COLUMNS)
    )
