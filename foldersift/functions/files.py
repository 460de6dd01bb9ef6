"""Column expressions for file metadata: file type, ownership and sensitive name detection."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from foldersift.functions.strict_json import json_value_sql, scalar_sql
from foldersift.functions.times import timestamp_literal, valid_time

# The file store's MIME type for folders.
FOLDER_TYPE = "application/vnd.google-apps.folder"

# Keywords that mark a name as sensitive, matched as substrings.
SENSITIVE_WORDS = ("secret", "pass", "credential", "creds", "login", "key")


def is_folder() -> Column:
    """Return whether ``mime_type`` is the folder type; false if it is null."""
    return F.col("mime_type").eqNullSafe(FOLDER_TYPE)


def is_recent_document(modified_after: str) -> Column:
    """Match non-folder, non-trashed files modified after the given time. Nulls never match."""
    is_recent = valid_time("modified_time") > timestamp_literal(modified_after)
    return ~F.col("trashed") & (F.col("mime_type") != FOLDER_TYPE) & is_recent


def has_sensitive_word(
    column: str = "name", keywords: Sequence[str] = SENSITIVE_WORDS
) -> Column:
    """Return whether any keyword is a case-insensitive substring of ``column``; false for null."""
    if not keywords:
        return F.lit(False)
    pattern = "|".join(re.escape(keyword.lower()) for keyword in keywords)
    return F.col(column).isNotNull() & F.lower(column).rlike(pattern)


def first_owner_email_sql(owners_col: str) -> str:
    """Return the SQL expression for :func:`first_owner_email`."""
    return json_value_sql(owners_col, "$[0].emailAddress", "string")


def first_owner_email(owners_col: str = "owners") -> Column:
    """Extract the first owner's email address, preserving its case."""
    return F.expr(first_owner_email_sql(owners_col))


def owner_account(owners_col: str = "owners") -> Column:
    """Return the first owner's email address, lowercased for case-insensitive grouping."""
    return F.lower(first_owner_email(owners_col))


def owner_accounts(owners_col: str = "owners") -> Column:
    """Return all owners' distinct lowercased email addresses as a sorted, non-null array."""
    users = json_value_sql(owners_col, "$", "array<struct<emailAddress: variant>>")
    emails = f"transform({users}, u -> lower({scalar_sql('u.emailAddress', 'string')}))"
    return F.expr(
        f"coalesce(sort_array(array_distinct(array_compact({emails}))), array())"
    )
