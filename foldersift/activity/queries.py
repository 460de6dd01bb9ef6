"""Named queries on the audit log of an export."""

from pyspark.sql import DataFrame, SparkSession

from foldersift.activity import entries, incidents, usage
from foldersift.ingest.decode import decode_sightings
from foldersift.settings import ACTIVITY_END, ACTIVITY_START, EXPORTED_AT, OWN_DOMAIN
from foldersift.sources.export import Export


def scan_activity_log(
    spark: SparkSession,
    data_dir: str,
    *,
    user: str = entries.ALL_USERS,
    start: str = ACTIVITY_START,
    end: str = ACTIVITY_END,
) -> DataFrame:
    """Return the distinct raw log entries in a time range, for one user or all users."""
    user_entries = entries.filter_valid_times(
        entries.filter_by_users(Export(spark, data_dir).log, [user])
    )
    period_entries = user_entries.where(entries.is_in_period(start, end))
    return period_entries.drop("received_at", "event_time").distinct()


def public_exposure_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the intervals in which each document was public, with their download counts."""
    return incidents.public_exposure_intervals(Export(spark, data_dir).log)


def outside_download_attribution(
    spark: SparkSession, data_dir: str, *, own_domain: str = OWN_DOMAIN
) -> DataFrame:
    """Attribute each external download to the sharing change that preceded it."""
    return incidents.outside_download_attribution(
        Export(spark, data_dir).log, own_domain
    )


def mass_download_bursts(
    spark: SparkSession, data_dir: str, *, threshold: int = 20
) -> DataFrame:
    """Find accounts that reach the download threshold within ten minutes, with each day's peak."""
    return incidents.mass_download_bursts(
        Export(spark, data_dir).log, threshold=threshold
    )


def moves_into_shared_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find moves of restricted documents into widely shared folders."""
    export = Export(spark, data_dir)
    return incidents.moves_into_shared_folders(export.log, export.permissions)


def recrawl_candidates(
    spark: SparkSession, data_dir: str, *, exported_at: str = EXPORTED_AT
) -> DataFrame:
    """Find documents that have changed since they were last listed."""
    export = Export(spark, data_dir)
    return usage.recrawl_candidates(
        export.log, decode_sightings(export.pages), export.files, exported_at
    )


def folder_activity_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate weekly activity over each folder's subtree."""
    export = Export(spark, data_dir)
    return usage.folder_activity_rollup(export.log, export.files, export.parents)


def app_access_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each connected app's activity in the file store."""
    export = Export(spark, data_dir)
    return usage.app_access_summary(export.log, export.files)


def approx_active_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and weekly counts of active accounts and documents."""
    return usage.approx_active_reach(Export(spark, data_dir).log)


def approx_heavy_hitters(
    spark: SparkSession, data_dir: str, *, share: float = 0.002
) -> DataFrame:
    """Estimate the most frequent accounts, documents, IP addresses and apps in the log."""
    return usage.approx_heavy_hitters(Export(spark, data_dir).log, share)
