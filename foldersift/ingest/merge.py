"""Merge newer sightings into stored rows, which a plain load never updates.

Each merge returns the table's new contents and is idempotent.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldersift.functions.times import valid_time, valid_time_sql
from foldersift.ingest.decode import ARRIVAL_ORDER
from foldersift.ingest.fields import FILE_FIELDS
from foldersift.ingest.normalize import get_earliest_rows
from foldersift.operators.dedup import keep_last
from foldersift.operators.joins import skew_join
from foldersift.schemas import FILES, PERMISSIONS, Table
from foldersift.sources.scratch import checkpoint

# A file is classified as updated when one of these changes. The other columns are still merged.
TRACKED_COLUMNS = ("name", "trashed", "md5_checksum", "modified_time")


def merge_files(stored: DataFrame, sightings: DataFrame) -> DataFrame:
    """Upsert each file's most recently modified state, so that a stale page never reverts an edit.

    Ties go to the later sighting. Only the columns whose keys it has are updated, so a run with a
    partial field mask doesn't null out the rest. Files keep their ``db_id`` and are never deleted.
    """
    columns = [field.column for field in FILE_FIELDS if field.column != "id"]
    modified_at = valid_time("modified_time").alias("modified_at")
    latest = keep_last(
        sightings.select("id", *columns, "sent", modified_at, *ARRIVAL_ORDER),
        ["id"],
        ["modified_at", *ARRIVAL_ORDER],
    )
    # Wrap the timestamps in structs so that null compares as older than any other value.
    old_time, new_time = (
        f"struct({valid_time_sql(f'{side}.modified_time')})" for side in ("old", "new")
    )
    return (
        _pack_values(stored, FILES.key, "old", [*columns, "db_id"])
        .join(_pack_values(latest, FILES.key, "new", [*columns, "sent"]), "id", "full")
        .selectExpr("*", f"{new_time} >= {old_time} AS is_fresh")
        .selectExpr(
            "id",
            *(
                f"IF(is_fresh AND new.sent.{c}, new.{c}, old.{c}) AS {c}"
                for c in columns
            ),
            "old.db_id",
        )
    )


def merge_permissions(stored: DataFrame, sightings: DataFrame) -> DataFrame:
    """Replace each file's grants with its latest non-null grant list; an empty list revokes all.

    Users who can't share a file can't see its grants, so their sightings are ignored.
    """
    with_permissions = sightings.where("permissions IS NOT NULL").select(
        "id", "permissions", *ARRIVAL_ORDER
    )
    latest = checkpoint(keep_last(with_permissions, ["id"], ARRIVAL_ORDER))
    current = get_earliest_rows(latest, PERMISSIONS, order=())
    return _replace_file_rows(latest.selectExpr("id AS file_id"), stored, current)


def merge_parents(stored: DataFrame, sightings: DataFrame) -> DataFrame:
    """Replace each file's parents with their union across users in the last run that listed them.

    Some parents are visible to only one user, so a single sighting may be incomplete.
    """
    last_run = F.max("run_id").alias("run_id")
    edges = checkpoint(
        sightings.where("parents IS NOT NULL")
        .selectExpr("id AS file_id", "explode_outer(parents) AS parent_id", "run_id")
        .groupBy("file_id", "parent_id")
        .agg(last_run)
    )
    last_run_per_file = edges.groupBy("file_id").agg(last_run)
    current = skew_join(edges.dropna(), last_run_per_file, ["file_id", "run_id"]).drop(
        "run_id"
    )
    return _replace_file_rows(last_run_per_file.select("file_id"), stored, current)


def join_snapshots(before: DataFrame, after: DataFrame, table: Table) -> DataFrame:
    """Full outer join two table snapshots by key into ``old`` and ``new`` structs, null if absent."""
    value_exprs = [
        f"CAST({name} AS {table.columns[name]}) AS {name}"
        for name in table.value_columns
    ]
    old = _pack_values(before, table.key, "old", value_exprs)
    new = _pack_values(after, table.key, "new", value_exprs)
    return old.join(new, list(table.key), "full")


def classify_changes(joined_snapshots: DataFrame, table: Table) -> DataFrame:
    """Return each key from :func:`join_snapshots` with its latest values and change type.

    ``action`` is ``inserted``, ``updated``, ``deleted`` or ``unchanged``.
    """
    columns = TRACKED_COLUMNS if table is FILES else table.value_columns
    is_unchanged = (
        " AND ".join(f"old.{column} <=> new.{column}" for column in columns) or "true"
    )
    return joined_snapshots.selectExpr(
        *table.key,
        *(f"coalesce(new, old).{column} AS {column}" for column in columns),
        f"""CASE
            WHEN old IS NULL THEN 'inserted'
            WHEN new IS NULL THEN 'deleted'
            WHEN {is_unchanged} THEN 'unchanged'
            ELSE 'updated'
        END AS action""",
    )


def _replace_file_rows(
    file_ids: DataFrame, stored: DataFrame, current: DataFrame
) -> DataFrame:
    """Replace the stored rows for ``file_ids`` with ``current``, leaving other rows unchanged."""
    return skew_join(stored, file_ids, "file_id", "left_anti").unionByName(current)


def _pack_values(
    df: DataFrame, key: Sequence[str], alias: str, value_exprs: Sequence[str]
) -> DataFrame:
    """Select the key and a struct of the values, null only where an outer join finds no match."""
    return df.selectExpr(
        *key, f"struct({', '.join(['true AS present', *value_exprs])}) AS {alias}"
    )
