"""Named queries that replay an export through a streaming job and return its final table."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from foldersift.schemas import ACTIVITY_LOG, PAGES, PERMISSIONS
from foldersift.sources.export import Export
from foldersift.streaming import activity, listings, sessions
from foldersift.streaming.runner import replay
from foldersift.streaming.upserts import UpsertTable


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalog's grants after ingesting the pages in arrival order."""
    catalog = replay(
        Export(spark, data_dir).pages, PAGES, listings.ingest_listings, deliveries=3
    )
    return catalog.read(PERMISSIONS)


def stream_sensitive_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for new broad grants on files with sensitive names."""
    export = Export(spark, data_dir)
    job = partial(listings.sensitive_alerts, known=export.permissions)
    return replay(export.pages, PAGES, job).read(listings.SENSITIVE_ALERTS)


def stream_crawl_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing's crawl progress and restart point."""
    warehouse = replay(Export(spark, data_dir).pages, PAGES, listings.crawl_progress)
    return UpsertTable(warehouse, listings.CRAWL_PROGRESS).read()


def stream_activity_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly counts of audit events."""
    warehouse = replay(
        Export(spark, data_dir).log, ACTIVITY_LOG, activity.activity_hourly
    )
    return UpsertTable(warehouse, activity.ACTIVITY_HOURLY).read()


def stream_actor_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's activity sessions."""
    warehouse = replay(
        Export(spark, data_dir).log, ACTIVITY_LOG, sessions.actor_sessions
    )
    return UpsertTable(warehouse, sessions.ACTOR_SESSIONS).read().drop("last_day")


def stream_share_then_download(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for downloads within an hour of a document being made public."""
    warehouse = replay(
        Export(spark, data_dir).log, ACTIVITY_LOG, activity.share_then_download
    )
    return warehouse.read(activity.DOWNLOAD_ALERTS).drop("day")


def stream_current_visibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's current title and visibility."""
    warehouse = replay(
        Export(spark, data_dir).log, ACTIVITY_LOG, activity.current_visibility
    )
    return UpsertTable(warehouse, activity.CURRENT_VISIBILITY).read()
