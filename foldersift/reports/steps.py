"""Named drill-down queries for the filters and joins behind the standard reports."""

from pyspark.sql import DataFrame, SparkSession

from foldersift import selections
from foldersift.functions import files
from foldersift.hierarchy.tree import FolderTree
from foldersift.sources.export import Export

_FILE_SUMMARY_COLUMNS = ("id", "name", "mime_type", "trashed", "web_view_link")


def filter_broad_grants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return public and domain-wide grants."""
    return selections.select_broad_grants(Export(spark, data_dir).permissions)


def filter_owner_grants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return grants with the owner role."""
    return selections.select_owner_grants(Export(spark, data_dir).permissions)


def filter_sensitive_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return files with sensitive names, regardless of how they are shared."""
    return selections.filter_sensitive_files(Export(spark, data_dir).files).select(
        *_FILE_SUMMARY_COLUMNS
    )


def filter_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all folders in the export."""
    return selections.folders(Export(spark, data_dir).files).select(
        *_FILE_SUMMARY_COLUMNS
    )


def first_owner_email(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the email address of each file's first owner."""
    return Export(spark, data_dir).files.select(
        "id", files.first_owner_email().alias("owner")
    )


def join_file_permissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join files to their grants."""
    export = Export(spark, data_dir)
    return selections.join_grants(export.files, export.permissions).select(
        "id", "name", "grant_id", "perm_type", "email_address", "domain", "role"
    )


def join_file_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join files to the users who listed them."""
    export = Export(spark, data_dir)
    return selections.join_user_views(export.files, export.user_files).select(
        "id", "name", "user_email", "viewed_by_me", "viewed_by_me_time"
    )


def join_file_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join files to their path labels."""
    export = Export(spark, data_dir)
    file_paths = FolderTree.of(export.files, export.parents).paths(export.files)
    return file_paths.select(*_FILE_SUMMARY_COLUMNS, "label")
