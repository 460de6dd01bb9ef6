"""Streaming jobs over the audit log, whose entries can be duplicated or arrive days late."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from foldersift.activity.entries import (
    DOWNLOAD,
    VISIBILITY_CHANGE,
    is_event,
    is_public,
    filter_valid_times,
)
from foldersift.functions.times import as_utc, to_micros, time_bucket, utc_date
from foldersift.schemas import Table
from foldersift.sources.scratch import save_with_metrics, scoped_stage
from foldersift.sources.warehouse import Warehouse
from foldersift.streaming.runner import AVAILABLE_NOW, StreamOptions, start
from foldersift.streaming.upserts import UpsertTable

# An entry is late if it is received more than this long after its event time.
WATERMARK_DELAY = timedelta(hours=1)

# A download raises an alert if it occurs within this window after the document is made public.
ALERT_WINDOW = timedelta(hours=1)

_DOWNLOAD_SALTS = 8

ACTIVITY_HOURLY = Table(
    "activity_hourly",
    {
        "hour_start": "timestamp",
        "event_name": "string",
        "entry_count": "bigint",
        "public_count": "bigint",
        "late_count": "bigint",
    },
    key=("hour_start", "event_name"),
)

DOWNLOAD_ALERTS = Table(
    "download_alerts",
    {
        "share_id": "bigint",
        "download_id": "bigint",
        "doc_id": "string",
        "shared_by": "string",
        "downloaded_by": "string",
        "shared_at": "timestamp",
        "downloaded_at": "timestamp",
        "day": "date",
    },
    key=("share_id", "download_id"),
    partition_by=("day",),
)

CURRENT_VISIBILITY = Table(
    "current_visibility",
    {
        "doc_id": "string",
        "doc_title": "string",
        "visibility": "string",
        "last_entry_id": "bigint",
        "last_time": "timestamp",
    },
    key=("doc_id",),
)


def deduplicate_entries(
    log: DataFrame, options: StreamOptions, *columns: Column | str
) -> DataFrame:
    """Deduplicate entries with valid times, keeping ``entry_id``, ``event_time`` and ``columns``."""
    entries_df = filter_valid_times(log).select("entry_id", "event_time", *columns)
    if options.horizon:
        entries_df = entries_df.withWatermark("event_time", options.horizon)
    return entries_df.dropDuplicates(["entry_id", "event_time"])


def activity_hourly(
    log: DataFrame, warehouse: Warehouse, options: StreamOptions = AVAILABLE_NOW
) -> StreamingQuery:
    """Count entries per UTC hour and event. A late entry updates its event-time window."""
    delay = F.unix_micros(as_utc("received_at")) - F.unix_micros("event_time")
    entries_df = deduplicate_entries(
        log,
        options,
        "event_name",
        is_public().alias("is_public"),
        (delay > to_micros(WATERMARK_DELAY)).alias("is_late"),
    )
    hourly_df = (
        entries_df.groupBy(F.window("event_time", "1 hour"), "event_name")
        .agg(
            F.count("*").alias("entry_count"),
            F.count_if("is_public").alias("public_count"),
            F.count_if("is_late").alias("late_count"),
        )
        .withColumn("hour_start", F.col("window.start"))
    )
    return _start_upsert_stream(hourly_df, warehouse, ACTIVITY_HOURLY, options)


def current_visibility(
    log: DataFrame, warehouse: Warehouse, options: StreamOptions = AVAILABLE_NOW
) -> StreamingQuery:
    """Track each document's latest title and visibility. Late data never overwrites newer data."""
    if options.horizon:
        raise ValueError(
            "This stream keeps one row per document, which no horizon can bound"
        )

    def latest_non_null(column: str) -> Column:
        return F.expr(
            f"max_by({column}, IF({column} IS NULL, NULL, (event_time, entry_id)))"
        )

    documents_df = (
        filter_valid_times(log.where("doc_id IS NOT NULL"))
        .groupBy("doc_id")
        .agg(
            latest_non_null("doc_title").alias("doc_title"),
            latest_non_null("visibility").alias("visibility"),
            latest_non_null("entry_id").alias("last_entry_id"),
            F.max("event_time").alias("last_time"),
        )
    )
    return _start_upsert_stream(documents_df, warehouse, CURRENT_VISIBILITY, options)


def share_then_download(
    log: DataFrame, warehouse: Warehouse, options: StreamOptions = AVAILABLE_NOW
) -> StreamingQuery:
    """Alert when a document is made public and someone else downloads it soon after.

    Either entry may arrive first. The join key includes a time bucket and a salt, so a hot
    document's state is spread over many keys and a share is only compared with nearby downloads.
    """
    log = log.where("doc_id IS NOT NULL")
    columns = ("doc_id", "actor", time_bucket("event_time", ALERT_WINDOW).alias("slot"))
    shares_df = (
        deduplicate_entries(
            log.where(is_event(VISIBILITY_CHANGE) & is_public()), options, *columns
        )
        .withColumn("salt", F.expr(f"explode(sequence(0, {_DOWNLOAD_SALTS - 1}))"))
        .selectExpr(
            "entry_id AS share_id",
            "doc_id AS shared_doc",
            "actor AS shared_by",
            "event_time AS shared_at",
            "explode(array(slot, slot + 1)) AS reached_slot",
            "salt",
        )
    )
    downloads_df = deduplicate_entries(
        log.where(is_event(DOWNLOAD)), options, *columns
    ).toDF("download_id", "downloaded_at", "doc_id", "downloaded_by", "slot")
    join_condition = F.expr(f"""doc_id = shared_doc AND slot = reached_slot
        AND pmod(hash(download_id), {_DOWNLOAD_SALTS}) = salt
        AND downloaded_at >= shared_at
        AND downloaded_at <= shared_at + INTERVAL {ALERT_WINDOW.total_seconds()} SECONDS
        AND (lower(shared_by) = lower(downloaded_by)) IS NOT TRUE""")

    def write_alerts(batch_df: DataFrame, _batch_id: int) -> None:
        with scoped_stage(warehouse.spark) as save:
            alerts_df = batch_df.withColumn("day", utc_date("downloaded_at"))
            alerts_df, metrics = save_with_metrics(
                alerts_df, save, first="min(day)", last="max(day)"
            )
            partition_filter = F.col("day").between(metrics["first"], metrics["last"])
            warehouse.insert_absent(DOWNLOAD_ALERTS, alerts_df, partition_filter)

    writer = shares_df.join(downloads_df, join_condition).writeStream.foreachBatch(
        write_alerts
    )
    return start(writer, warehouse, DOWNLOAD_ALERTS.name, options)


def _start_upsert_stream(
    aggregates_df: DataFrame, warehouse: Warehouse, table: Table, options: StreamOptions
) -> StreamingQuery:
    writer = aggregates_df.writeStream.outputMode("update")
    writer = writer.foreachBatch(UpsertTable(warehouse, table).upsert)
    return start(writer, warehouse, table.name, options)
