"""The three standard reports published by every audit."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldersift.functions.files import SENSITIVE_WORDS, first_owner_email
from foldersift.functions.grants import BROAD_TYPES
from foldersift.hierarchy.tree import FolderTree
from foldersift.operators.joins import skew_join
from foldersift.schemas import Table
from foldersift.selections import (
    select_broad_grants,
    folders,
    select_owner_grants,
    filter_sensitive_files,
    join_grants,
)
from foldersift.sources.scratch import checkpoint

FILES_BY_OWNER = Table("files_by_owner", {"email_address": "string", "count": "bigint"})

FOLDERS_BY_SIZE = Table(
    "folders_by_size",
    {
        "name": "string",
        "id": "string",
        "file_path": "string",
        "web_view_link": "string",
        "owner": "string",
        "children_count": "bigint",
        "created_time": "string",
        "modified_time": "string",
    },
)

PUBLIC_SENSITIVE_FILES = Table(
    "public_sensitive_files",
    {
        "id": "string",
        "perm_type": "string",
        "domain": "string",
        "web_view_link": "string",
        "created_time": "string",
        "modified_time": "string",
        "owner": "string",
        "label": "string",
    },
)


def files_by_owner(permissions: DataFrame) -> DataFrame:
    """Count owner grants per email address, without normalisation. Nulls form their own group."""
    return select_owner_grants(permissions).groupBy("email_address").count()


def folders_by_size(
    tree: FolderTree, per_path: bool = False, located: DataFrame | None = None
) -> DataFrame:
    """Return every folder with the number of items at or below it, largest first.

    A folder with multiple paths has one count and one label per path. By default its counts are
    cross-joined with its labels; with ``per_path``, each count appears only with its own label.
    ``located`` optionally supplies precomputed folder paths from :func:`get_report_paths`.
    """
    folder_paths = checkpoint(
        tree.folder_locations(located)
        .withColumns({"owner": first_owner_email(), "file_path": F.col("label")})
        .select(*FOLDERS_BY_SIZE.columns)
    )
    sort_order = [F.desc("children_count"), "id", "file_path"]
    if per_path:
        return folder_paths.orderBy(*sort_order)

    # A folder's paths nearly always have equal counts. Collapsing them into one row with a
    # multiplicity keeps the join and the sort linear; duplicates are exploded after sorting.
    count_frequencies = folder_paths.groupBy("id", "children_count").agg(
        F.count("*").alias("copies")
    )
    return (
        skew_join(folder_paths.drop("children_count"), count_frequencies, "id")
        .orderBy(*sort_order)
        .withColumn("copy", F.expr("explode(sequence(1, copies))"))
        .select(*FOLDERS_BY_SIZE.columns)
    )


def public_sensitive_files(
    tree: FolderTree,
    permissions: DataFrame,
    keywords: Sequence[str] = SENSITIVE_WORDS,
    types: Sequence[str] = BROAD_TYPES,
    located: DataFrame | None = None,
) -> DataFrame:
    """Return files with sensitive names shared publicly or domain-wide, one row per grant and path.

    ``located`` optionally supplies precomputed file paths from :func:`get_report_paths`.
    """
    if located is None:
        located = tree.paths(_find_exposed_files(tree, permissions, keywords, types))
    return located.select(*PUBLIC_SENSITIVE_FILES.columns)


def get_report_paths(
    tree: FolderTree,
    permissions: DataFrame,
    keywords: Sequence[str] = SENSITIVE_WORDS,
    types: Sequence[str] = BROAD_TYPES,
) -> list[DataFrame]:
    """Resolve paths for :func:`folders_by_size` and :func:`public_sensitive_files` in one batch."""
    common_columns = ("id", "name", "web_view_link", "created_time", "modified_time")
    exposed_files = _find_exposed_files(tree, permissions, keywords, types)
    return tree.paths_of_each(
        folders(tree.nodes).select(*common_columns, "owners"),
        exposed_files.select(*common_columns, "owner", "perm_type", "domain"),
    )


def _find_exposed_files(
    tree: FolderTree,
    permissions: DataFrame,
    keywords: Sequence[str],
    types: Sequence[str],
) -> DataFrame:
    sensitive_files = filter_sensitive_files(
        tree.nodes.where("NOT is_placeholder"), keywords
    )
    exposed_files = join_grants(
        sensitive_files, select_broad_grants(permissions, types)
    )
    return exposed_files.withColumn("owner", first_owner_email())
