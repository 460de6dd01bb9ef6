"""Track changes between listing runs, which the catalog's first-seen rows don't capture.

Sightings are first deduplicated to one row per file and run, so each file's window partition has
at most one row per run, regardless of how many users list the file.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from foldersift.activity.entries import (
    SHARING_EVENTS,
    is_event,
    filter_valid_times,
    deduplicate_entries,
)
from foldersift.functions.strict_json import type_name_sql
from foldersift.functions.times import as_utc
from foldersift.ingest import decode
from foldersift.operators.dedup import keep_last
from foldersift.operators.joins import skew_join, union_by_name
from foldersift.schemas import Table
from foldersift.sources.scratch import checkpoint

FILE_HISTORY = Table(
    "file_history",
    {
        "id": "string",
        "version_no": "bigint",
        "name": "string",
        "trashed": "boolean",
        "from_run": "bigint",
        "until_run": "bigint",
        "run_count": "bigint",
    },
    key=("id", "version_no"),
)


def file_history(sightings: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per version of a file's name and trash state.

    ``until_run`` is the run in which the next version began. A run that missed the file doesn't
    close the current version.
    """
    run_window = Window.partitionBy("id").orderBy("run_id")
    state = F.struct("name", "trashed")
    is_change = ~state.eqNullSafe(F.lag(state).over(run_window))
    version_window = Window.partitionBy("id").orderBy("version_no")
    return (
        _latest_per_run(sightings, "name", "trashed")
        .withColumn("version_no", F.count_if(is_change).over(run_window))
        .groupBy("id", "version_no", "name", "trashed")
        .agg(F.min("run_id").alias("from_run"), F.count("*").alias("run_count"))
        .withColumn("until_run", F.lead("from_run").over(version_window))
        .select(*FILE_HISTORY.columns)
    )


def grant_changes(sightings: DataFrame) -> DataFrame:
    """Return grants ``granted``, ``revoked`` or ``role_changed`` since a file's previous run."""
    return _changes(_pair_consecutive_snapshots(sightings))


def grant_log_reconciliation(pages: DataFrame, log: DataFrame) -> DataFrame:
    """Reconcile grants with the log, returning ``unlogged`` changes and ``unlisted`` entries.

    Two consecutive snapshots of a file define an interval from the earlier run's first
    ``landed_at`` (exclusive) to the later snapshot's (inclusive). A sharing entry accounts for all
    changes in its interval. It is unlisted if it falls in intervals but none of them has a change.
    """
    run_starts = (
        pages.groupBy("run_id").agg(F.min("landed_at")).toDF("previous_run", "start")
    )
    snapshot_pairs = checkpoint(
        _pair_consecutive_snapshots(decode.decode_sightings(pages)).where(
            "previous_run IS NOT NULL"
        )
    )
    changes = checkpoint(
        _changes(snapshot_pairs).select("file_id", "run_id", "grant_id", "change")
    )
    intervals = skew_join(
        snapshot_pairs.drop("before", "after"), run_starts, "previous_run"
    )

    sharing_events = filter_valid_times(log.where(is_event(*SHARING_EVENTS)))
    entries = deduplicate_entries(
        sharing_events, F.col("doc_id").alias("id"), "actor", "event_time"
    )
    event_time = F.col("event_time")
    matched_entries = checkpoint(
        skew_join(entries, intervals, "id")
        .where((event_time > as_utc("start")) & (event_time <= as_utc("landed_at")))
        .selectExpr("id AS file_id", "run_id", "entry_id", "actor")
    )
    interval_key = ["file_id", "run_id"]
    unlogged = changes.join(
        matched_entries.select(*interval_key).distinct(), interval_key, "left_anti"
    )
    changed_intervals = (
        changes.select(*interval_key).distinct().withColumn("has_change", F.lit(True))
    )
    unlisted = (
        skew_join(matched_entries, changed_intervals, interval_key, "left")
        .groupBy("file_id", "entry_id", "actor")
        .agg(F.min("run_id").alias("run_id"), F.count("has_change").alias("explained"))
        .where("explained = 0")
    )
    findings = {"unlogged": unlogged, "unlisted": unlisted}
    return union_by_name(
        df.withColumn("finding", F.lit(name)) for name, df in findings.items()
    ).select("finding", *interval_key, "grant_id", "entry_id", "change", "actor")


def _pair_consecutive_snapshots(sightings: DataFrame) -> DataFrame:
    """Pair each file's latest grant list in each run with the list from its ``previous_run``."""
    roles = F.expr("transform(permissions, g -> struct(g.id, g.role))")
    snapshots = _latest_per_run(
        sightings.where("permissions IS NOT NULL").withColumn("after", roles),
        "after",
        "landed_at",
    )
    run_window = Window.partitionBy("id").orderBy("run_id")
    return snapshots.withColumns(
        {
            "previous_run": F.lag("run_id").over(run_window),
            "before": F.lag("after").over(run_window),
        }
    )


def _changes(snapshot_pairs: DataFrame) -> DataFrame:
    changed = snapshot_pairs.where("before != after")
    # Concatenate both arrays so that one groupBy matches old and new grants. If a grant is
    # duplicated within an array, its first occurrence is used.
    return (
        changed.selectExpr("*", "size(before) AS cut")
        .selectExpr(
            "* EXCEPT (before, after)", "posexplode(before || after) AS (place, held)"
        )
        .groupBy(
            F.expr("id AS file_id"),
            "run_id",
            F.expr("held.id AS grant_id"),
            "previous_run",
        )
        .agg(
            F.expr("min_by(held, place) FILTER (WHERE place < cut) AS old"),
            F.expr("min_by(held, place) FILTER (WHERE place >= cut) AS new"),
        )
        .where("NOT old <=> new")
        .selectExpr(
            "* EXCEPT (old, new)",
            """CASE
                WHEN old IS NULL THEN 'granted'
                WHEN new IS NULL THEN 'revoked'
                ELSE 'role_changed'
            END AS change""",
            "old.role AS old_role",
            "new.role AS new_role",
        )
    )


def schema_drift(pages: DataFrame) -> DataFrame:
    """Count records per run, JSON key and JSON type, including malformed records.

    ``first_run`` is the run in which the key first had that type. ``pages`` must be deduplicated.
    """
    objects = (
        decode.explode_records(pages)
        .selectExpr(
            "run_id",
            "explode(array(try_cast(record AS map<string, variant>))) AS object",
        )
        .where("object IS NOT NULL")
    )
    key_types_sql = (
        f"transform_values(object, (key, value) -> {type_name_sql('value')})"
    )
    # Append an entry with a null key to get the total record count in the same pass.
    entries_sql = f"array_append(map_entries({key_types_sql}), (string(NULL) AS key, string(NULL) AS value))"
    counts = checkpoint(
        objects.selectExpr("run_id", f"inline({entries_sql}) AS (json_key, json_type)")
        .groupBy("run_id", "json_key", "json_type")
        .agg(F.count("*").alias("record_count"))
    )
    run_sizes = counts.where("json_key IS NULL").selectExpr(
        "run_id", "record_count AS run_size"
    )
    return skew_join(
        counts.where("json_key IS NOT NULL"), run_sizes, "run_id"
    ).selectExpr(
        *counts.columns,
        "record_count / run_size AS share",
        "min(run_id) OVER (PARTITION BY json_key, json_type) AS first_run",
    )


def _latest_per_run(sightings: DataFrame, *columns: str) -> DataFrame:
    states = sightings.select("id", *columns, *decode.ARRIVAL_ORDER)
    return keep_last(states, ["id", "run_id"], decode.ARRIVAL_ORDER)
