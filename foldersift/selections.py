"""Common catalog filters and joins that most audits start from.

None of them exclude trashed files, expired grants or grants to deleted accounts: an audit should
show everything that is still on record.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldersift.functions.files import SENSITIVE_WORDS, has_sensitive_word, is_folder
from foldersift.functions.grants import BROAD_TYPES, is_broad
from foldersift.operators.joins import skew_join


def folders(files: DataFrame) -> DataFrame:
    """Return the files that are folders."""
    return files.where(is_folder())


def filter_sensitive_files(
    files: DataFrame, keywords: Sequence[str] = SENSITIVE_WORDS
) -> DataFrame:
    """Return the files whose name contains any of the keywords."""
    return files.where(has_sensitive_word("name", keywords))


def select_broad_grants(
    permissions: DataFrame, types: Sequence[str] = BROAD_TYPES
) -> DataFrame:
    """Return public and domain-wide grants."""
    return permissions.where(is_broad(types))


def select_owner_grants(permissions: DataFrame) -> DataFrame:
    """Return the grants with the owner role."""
    return permissions.where("role = 'owner'")


def get_file_audiences(permissions: DataFrame) -> DataFrame:
    """Return ``(id, audience)`` per broadly shared file: ``anyone`` if public, else ``domain``."""
    audience = F.expr(
        "IF(bool_or(perm_type = 'anyone'), 'anyone', 'domain') AS audience"
    )
    return (
        select_broad_grants(permissions)
        .groupBy(F.col("file_id").alias("id"))
        .agg(audience)
    )


def join_grants(files: DataFrame, permissions: DataFrame) -> DataFrame:
    """Join files to their grants, one row per pair. The grant's id is renamed to ``grant_id``."""
    grants = permissions.withColumnRenamed("id", "grant_id").withColumnRenamed(
        "file_id", "id"
    )
    return skew_join(grants, files, "id")


def join_user_views(files: DataFrame, user_files: DataFrame) -> DataFrame:
    """Join files to their per-user metadata, one row per file and user who listed it."""
    return skew_join(user_files, files, "id")
