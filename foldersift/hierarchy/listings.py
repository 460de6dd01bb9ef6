"""Path listings, rankings and comparisons."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldersift.functions.paths import path_leaf, path_to_text
from foldersift.hierarchy.tree import containing_paths
from foldersift.operators.ordered import number_rows
from foldersift.schemas import Table

PATH_LISTING = Table(
    "path_listing",
    {"line_no": "bigint", "id": "string", "label": "string"},
    key=("line_no",),
)


def ancestor_descendant_pairs(paths: DataFrame) -> DataFrame:
    """Return one row per node on each path, with its position and distance from the path's end."""
    return containing_paths(paths, "ids").select(
        "file_id",
        path_to_text("ids").alias("id_path"),
        F.expr("bigint(size(ancestor_path)) AS ancestor_pos"),
        "ancestor_id",
        path_to_text("ancestor_path").alias("ancestor_path"),
        F.expr("bigint(size(ids) - size(ancestor_path)) AS distance"),
    )


def sort_folders_by_count(locations: DataFrame) -> DataFrame:
    """Sort folder locations by ``children_count``, descending."""
    return locations.select(
        "id", path_to_text("ids").alias("id_path"), "label", "children_count"
    ).orderBy(F.desc("children_count"), "id", "id_path")


def top_folders(locations: DataFrame, limit: int = 100) -> DataFrame:
    """Rank the ``limit`` largest folder locations. Only those enter the single-partition window."""
    rank_sql = "row_number() OVER (ORDER BY children_count DESC, id, id_path)"
    largest_folders = sort_folders_by_count(locations).limit(limit)
    return largest_folders.selectExpr(f"bigint({rank_sql}) AS place", "*")


def sort_path_labels(paths: DataFrame) -> DataFrame:
    """Return ``(id, label)`` sorted by label in code point order, nulls last."""
    return paths.select("id", "label").orderBy(F.asc_nulls_last("label"), "id")


def sorted_path_listing(paths: DataFrame) -> DataFrame:
    """Return the sorted rows of :func:`sort_path_labels` with a 1-based ``line_no``."""
    sort_keys = [F.asc_nulls_last("label"), "id"]
    return number_rows(paths.select("id", "label"), sort_keys, "line_no").select(
        *PATH_LISTING.columns
    )


def ambiguous_path_labels(paths: DataFrame) -> DataFrame:
    """Find labels shared by multiple files under the same top-level node."""
    return (
        paths.where("label IS NOT NULL")
        .groupBy(F.col("ids")[0].alias("top_id"), "label", "id")
        .agg(F.count("*").alias("paths"))
        .groupBy("top_id", "label")
        .agg(
            F.count("*").alias("file_count"),
            F.sum("paths").alias("path_count"),
            F.min("id").alias("first_id"),
        )
        .where("file_count > 1")
    )


def path_changes(old_paths: DataFrame, new_paths: DataFrame) -> DataFrame:
    """Return the paths that were ``added``, ``removed`` or ``relabelled`` between two snapshots."""
    change_type_sql = """CASE
        WHEN in_old IS NULL THEN 'added'
        WHEN in_new IS NULL THEN 'removed'
        WHEN NOT old_label <=> new_label THEN 'relabelled'
    END"""
    return (
        old_paths.selectExpr("ids", "label AS old_label", "true AS in_old")
        .join(
            new_paths.selectExpr("ids", "label AS new_label", "true AS in_new"),
            "ids",
            "full",
        )
        .select(
            path_leaf("ids").alias("file_id"),
            path_to_text("ids").alias("id_path"),
            F.expr(change_type_sql).alias("change"),
            "old_label",
            "new_label",
        )
        .where("change IS NOT NULL")
    )
