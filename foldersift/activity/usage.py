"""File store usage metrics by document, folder, account and app."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldersift.activity.entries import (
    CHANGING_EVENTS,
    DOWNLOAD,
    is_event,
    filter_valid_times,
    deduplicate_entries,
    with_event_time,
)
from foldersift.functions.aggregates import distinct_sketch, total
from foldersift.functions.files import has_sensitive_word
from foldersift.functions.times import as_utc, timestamp_literal, utc_date
from foldersift.hierarchy.containment import subtree_totals
from foldersift.hierarchy.nodes import with_placeholders
from foldersift.operators.joins import skew_join
from foldersift.selections import folders
from foldersift.sources.scratch import checkpoint


def recrawl_candidates(
    log: DataFrame, sightings: DataFrame, files: DataFrame, exported_at: str
) -> DataFrame:
    """Find changed documents that were last listed before the change, or never listed.

    For catalog files with no row in ``sightings``, ``last_seen`` defaults to ``exported_at``.
    """
    last_seen = (
        sightings.select(
            F.col("id").alias("doc_id"), as_utc("landed_at").alias("landed")
        )
        .unionByName(files.selectExpr("id AS doc_id"), allowMissingColumns=True)
        .groupBy("doc_id")
        .agg(
            F.coalesce(F.max("landed"), timestamp_literal(exported_at)).alias(
                "last_seen"
            )
        )
    )
    changes = deduplicate_entries(
        filter_valid_times(
            log.where("doc_id IS NOT NULL").where(is_event(*CHANGING_EVENTS))
        ),
        "doc_id",
        "event_time",
    )
    return (
        skew_join(changes, last_seen, "doc_id", "left")
        .where("last_seen IS NULL OR event_time > last_seen")
        .groupBy("doc_id", "last_seen")
        .agg(
            F.count("*").alias("change_count"), F.max("event_time").alias("last_change")
        )
    )


def folder_activity_rollup(
    log: DataFrame, files: DataFrame, parents: DataFrame
) -> DataFrame:
    """Count entries, downloads and documents per UTC week for each folder and its descendants."""
    entries = deduplicate_entries(
        filter_valid_times(log.where("doc_id IS NOT NULL")),
        F.col("doc_id").alias("id"),
        F.trunc(utc_date("event_time"), "week").alias("week_start"),
        is_event(DOWNLOAD).alias("is_download"),
    )
    node_counts = checkpoint(
        entries.groupBy("id", "week_start")
        .agg(
            F.count("*").alias("entry_count"),
            F.count_if("is_download").alias("download_count"),
            F.lit(1).alias("doc_count"),
        )
        .join(with_placeholders(files, parents).select("id"), "id", "left_semi")
    )
    sum_exprs = [
        F.sum(name).alias(name)
        for name in ("entry_count", "download_count", "doc_count")
    ]
    return (
        node_counts.unionByName(subtree_totals(node_counts, parents, by=["week_start"]))
        .join(folders(files), "id", "left_semi")
        .groupBy(F.col("id").alias("folder_id"), "week_start")
        .agg(*sum_exprs)
    )


def app_access_summary(log: DataFrame, files: DataFrame) -> DataFrame:
    """Summarize each connected app's activity: user count, file count and bytes downloaded."""
    app_col = "originating_app_id"
    entries = checkpoint(
        deduplicate_entries(
            with_event_time(log.where(F.col(app_col).isNotNull())),
            app_col,
            F.lower("actor").alias("actor"),
            "doc_id",
            "event_time",
            is_event(DOWNLOAD).alias("is_download"),
        )
    )
    usage_stats = entries.groupBy(app_col).agg(
        F.count("*").alias("entry_count"),
        F.count_distinct("actor").alias("actor_count"),
        F.min("event_time").alias("first_seen"),
        F.max("event_time").alias("last_seen"),
    )
    downloads_per_doc = entries.groupBy(app_col, F.col("doc_id").alias("id")).agg(
        F.count_if("is_download").alias("downloads")
    )
    doc_stats = (
        skew_join(downloads_per_doc, files, "id", "left")
        .groupBy(app_col)
        .agg(
            F.count("id").alias("doc_count"),
            F.count_if(has_sensitive_word()).alias("sensitive_doc_count"),
            total("downloads * size").alias("download_bytes"),
        )
    )
    return usage_stats.join(doc_stats, app_col).selectExpr(
        "* EXCEPT (first_seen, last_seen)", "first_seen", "last_seen"
    )


def approx_active_reach(log: DataFrame) -> DataFrame:
    """Estimate active accounts and documents for each day and its trailing seven-day window.

    The log is scanned once to build daily sketches, and each weekly estimate merges seven of them.
    """
    daily_sketches = (
        filter_valid_times(log)
        .withColumn("actor", F.lower("actor"))
        .groupBy(utc_date("event_time").alias("seen_on"))
        .agg(
            distinct_sketch("actor").alias("actors"),
            distinct_sketch("doc_id").alias("docs"),
        )
    )
    estimates = [
        F.expr(
            f"hll_sketch_estimate(hll_union_agg({metric}) FILTER (WHERE age < {days}))"
        ).alias(f"{period}_{metric}")
        for period, days in (("day", 1), ("week", 7))
        for metric in ("actors", "docs")
    ]
    return (
        daily_sketches.selectExpr("*", "explode(sequence(0, 6)) AS age")
        .groupBy(F.date_add("seen_on", "age").alias("day"))
        .agg(F.min("age").alias("youngest"), *estimates)
        .where("youngest = 0")
        .drop("youngest")
    )


def approx_heavy_hitters(log: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Find actors, documents, IP addresses and apps that occur in at least ``min_share`` of the log.

    Each dimension uses a frequent-items sketch with an error below 20% of ``min_share``. A cutoff
    at 75% of ``min_share`` therefore has no false negatives and reports nothing below 50% of it.
    """
    dimensions = ("actor", "doc_id", "ip_address", "originating_app_id")
    top_k = round(2 / min_share)
    max_tracked = round(20 / min_share)
    sketches = ", ".join(
        f"'{d}', approx_top_k({d}, {top_k}, {max_tracked})" for d in dimensions
    )
    return (
        deduplicate_entries(log.withColumn("actor", F.lower("actor")), *dimensions)
        .selectExpr("count(*) AS entry_count", f"map({sketches}) AS sketches")
        .selectExpr("entry_count", "explode(sketches) AS (dimension, items)")
        .selectExpr("entry_count", "dimension", "inline(items) AS (value, estimate)")
        .where(f"value IS NOT NULL AND estimate >= {0.75 * min_share} * entry_count")
        .drop("entry_count")
    )
