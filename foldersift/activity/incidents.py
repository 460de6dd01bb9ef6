"""Detect event sequences in the audit log that may indicate a data leak.

The first three queries would normally need range joins or windows over the full history of a
document or account. Each instead uses a running aggregate over a single merged timeline, which can
be partitioned freely across tasks.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldersift.activity.entries import (
    DOWNLOAD,
    SHARING_EVENTS,
    VISIBILITY_CHANGE,
    is_event,
    is_public,
    filter_valid_times,
    deduplicate_entries,
)
from foldersift.functions.aggregates import total
from foldersift.functions.files import has_sensitive_word
from foldersift.functions.times import to_micros, utc_date, valid_time
from foldersift.operators.joins import skew_join
from foldersift.operators.ordered import running
from foldersift.selections import get_file_audiences

# When timestamps tie, sharing changes sort before downloads.
_TIMELINE_ORDER = ("event_time", "is_download", "entry_id")


def public_exposure_intervals(log: DataFrame) -> DataFrame:
    """Return each interval a document was public, who made it public, and the download count."""
    is_change = is_event(VISIBILITY_CHANGE) & F.col("visibility").isNotNull()
    events = deduplicate_entries(
        filter_valid_times(
            log.where("doc_id IS NOT NULL").where(is_change | is_event(DOWNLOAD))
        ),
        "doc_id",
        "actor",
        "event_time",
        is_event(DOWNLOAD).alias("is_download"),
        (is_change & is_public()).alias("opens"),
        (is_change & ~is_public()).alias("closes"),
    )
    running_counts = running(
        events,
        by=["doc_id"],
        order=_TIMELINE_ORDER,
        sums={
            "closings": F.expr("int(closes)"),
            "downloads": F.expr("int(is_download)"),
        },
    )
    opening_event = F.expr(
        "IF(opens, struct(event_time, entry_id, actor, downloads), NULL)"
    )
    # A closing event ends its timeline segment, so each group contains at most one interval.
    return (
        running_counts.groupBy("doc_id", F.expr("closings - int(closes)"))
        .agg(
            F.min(opening_event).alias("opening"),
            F.expr("max(IF(closes, event_time, NULL)) AS closed_at"),
            F.max("downloads").alias("downloads"),
        )
        .where("opening IS NOT NULL")
        .selectExpr(
            "opening.entry_id",
            "doc_id",
            "opening.actor AS opened_by",
            "opening.event_time AS opened_at",
            "closed_at",
            "downloads - opening.downloads AS download_count",
        )
    )


def outside_download_attribution(log: DataFrame, own_domain: str) -> DataFrame:
    """Attribute each external download to the document's latest sharing change as of that time."""
    is_internal = F.lower("actor").endswith(f"@{own_domain.lower()}").eqNullSafe(True)
    is_relevant = is_event(*SHARING_EVENTS) | (is_event(DOWNLOAD) & ~is_internal)
    events = deduplicate_entries(
        filter_valid_times(log.where("doc_id IS NOT NULL").where(is_relevant)),
        "doc_id",
        "actor",
        "event_time",
        is_event(DOWNLOAD).alias("is_download"),
    )
    sharing_change = F.expr(
        "IF(is_download, NULL, struct(event_time, entry_id, actor))"
    )
    elapsed_micros = "unix_micros(event_time) - unix_micros(cause.event_time)"
    return (
        running(
            events,
            by=["doc_id"],
            order=_TIMELINE_ORDER,
            maxima={"cause": sharing_change},
        )
        .where("is_download")
        .selectExpr(
            "entry_id",
            "doc_id",
            "actor",
            "event_time AS downloaded_at",
            "cause.entry_id AS change_id",
            "cause.actor AS changed_by",
            f"({elapsed_micros}) DIV 1000000 AS seconds_after",
        )
    )


def mass_download_bursts(
    log: DataFrame, window: timedelta = timedelta(minutes=10), threshold: int = 20
) -> DataFrame:
    """Return the days an account reached ``threshold`` downloads within ``window``, with the peak.

    The sliding-window count is a running sum: +1 at each download and -1 when it leaves the window.
    """
    downloads = deduplicate_entries(
        filter_valid_times(log.where("actor IS NOT NULL").where(is_event(DOWNLOAD))),
        F.lower("actor").alias("actor"),
        F.unix_micros("event_time").alias("began"),
    )
    deltas = (
        downloads.selectExpr(
            "actor",
            f"stack(2, began, 1, began + {to_micros(window)}, -1) AS (moment, step)",
        )
        .groupBy("actor", "moment")
        .agg(F.sum("step").alias("rise"), F.expr("count_if(step > 0) AS downloads"))
    )
    return (
        running(deltas, by=["actor"], order=["moment"], sums={"load": F.col("rise")})
        .where("downloads > 0")
        .groupBy("actor", utc_date(F.timestamp_micros("moment")).alias("day"))
        .agg(
            F.max("load").alias("peak_load"),
            F.expr("timestamp_micros(min_by(moment, (-load, moment))) AS peak_at"),
            total("downloads", where=f"load >= {threshold}").alias("flagged_count"),
            F.sum("downloads").alias("download_count"),
        )
        .where("flagged_count > 0")
    )


def moves_into_shared_folders(log: DataFrame, permissions: DataFrame) -> DataFrame:
    """Find moves of restricted documents into widely shared folders, whose grants they inherit."""
    moves = deduplicate_entries(
        log.where(
            "event_name = 'move' AND visibility IN ('private', 'shared_internally')"
        ),
        "doc_id",
        "actor",
        "destination_folder_id",
        valid_time("time").alias("moved_at"),
        has_sensitive_word("doc_title").alias("is_sensitive"),
    )
    audiences = get_file_audiences(permissions).withColumnRenamed(
        "id", "destination_folder_id"
    )
    return skew_join(moves, audiences, "destination_folder_id").select(
        *moves.drop("is_sensitive").columns, "audience", "is_sensitive"
    )
