"""Explicit schemas for the input and catalog tables. Schema inference is never used."""

from collections.abc import Mapping
from dataclasses import dataclass


@dataclass(frozen=True)
class Index:
    """The column used to look up a stored table's rows without a full scan.

    Rows are bucketed by the column's hash or, if ``ordered``, by its value, which must be in
    ``[0, 2 ** 62)``. Each file is sorted by any ``sections`` columns, then by the index column.
    """

    column: str
    ordered: bool = False
    sections: tuple[str, ...] = ()


@dataclass(frozen=True, eq=False)
class Table:
    """A table definition: name, columns with their SQL types, key, and partitioning or index."""

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...] = ()
    partition_by: tuple[str, ...] = ()
    index: Index | None = None

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"`{name}` {sql_type}" for name, sql_type in self.columns.items()
        )

    @property
    def value_columns(self) -> list[str]:
        return [name for name in self.columns if name not in self.key]


LISTING_KEY = ("run_id", "user_ord")

REQUESTS = Table(
    "listing_requests",
    {
        "run_id": "bigint",
        "user_ord": "bigint",
        "user_email": "string",
        "resume_token": "string",
    },
    key=LISTING_KEY,
)

PAGES = Table(
    "listing_pages",
    {
        "fetch_id": "bigint",
        "run_id": "bigint",
        "user_ord": "bigint",
        "user_email": "string",
        "page_no": "bigint",
        "page_token": "string",
        "landed_at": "timestamp_ntz",
        "body": "string",
    },
    key=("fetch_id",),
)

FILES = Table(
    "files",
    {
        "id": "string",
        "name": "string",
        "mime_type": "string",
        "description": "string",
        "trashed": "boolean",
        "starred": "boolean",
        "explicitly_trashed": "boolean",
        "trashing_user": "string",
        "trashed_time": "string",
        "properties": "string",
        "web_content_link": "string",
        "web_view_link": "string",
        "version": "int",
        "created_time": "string",
        "modified_time": "string",
        "owners": "string",
        "drive_id": "string",
        "last_modifying_user": "string",
        "shared": "boolean",
        "viewers_can_copy_content": "boolean",
        "copy_requires_writer_permission": "boolean",
        "writers_can_share": "boolean",
        "has_augmented_permissions": "boolean",
        "folder_color_rgb": "string",
        "original_filename": "string",
        "full_file_extension": "string",
        "file_extension": "string",
        "md5_checksum": "string",
        "size": "bigint",
        "quota_bytes_used": "bigint",
        "head_revision_id": "string",
        "image_media_metadata": "string",
        "video_media_metadata": "string",
        "is_app_authorized": "boolean",
        "db_id": "bigint",
    },
    key=("id",),
    index=Index("id"),
)

USER_FILES = Table(
    "user_files",
    {
        "id": "string",
        "user_email": "string",
        "viewed_by_me": "boolean",
        "viewed_by_me_time": "string",
        "modified_by_me": "boolean",
        "modified_by_me_time": "string",
        "shared_with_me_time": "string",
        "sharing_user": "string",
        "capabilities": "string",
    },
    key=("id", "user_email"),
    index=Index("id"),
)

PERMISSIONS = Table(
    "permissions",
    {
        "file_id": "string",
        "id": "string",
        "perm_type": "string",
        "email_address": "string",
        "domain": "string",
        "role": "string",
        "deleted": "boolean",
        "allow_file_discovery": "boolean",
        "display_name": "string",
        "expiration_time": "string",
    },
    key=("file_id", "id"),
    index=Index("file_id"),
)

PARENTS = Table(
    "parents",
    {"file_id": "string", "parent_id": "string"},
    key=("file_id", "parent_id"),
    index=Index("file_id"),
)

# In all four catalog tables, the first key column is the file id.
CHILD_TABLES = (USER_FILES, PERMISSIONS, PARENTS)
CATALOG = (FILES, *CHILD_TABLES)

# The stored hierarchy. ``in_trunk`` flags internal nodes (those with children) and their paths.
NODES = Table(
    "nodes",
    {
        "id": "string",
        "name": "string",
        "db_id": "bigint",
        "is_placeholder": "boolean",
        "in_trunk": "boolean",
    },
    key=("id",),
    index=Index("id"),
)

# Sorting clusters internal nodes' paths, so a filter on ``in_trunk`` skips the other Parquet pages.
FILETREE = Table(
    "filetree",
    {
        "file_id": "string",
        "path": "array<bigint>",
        "ids": "array<string>",
        "label": "string",
        "in_trunk": "boolean",
    },
    key=("path",),
    index=Index("file_id", sections=("in_trunk",)),
)

PATH_NAMES = Table("path_names", {"id": "string", "label": "string"}, index=Index("id"))

# The same edges as PARENTS, indexed by parent for top-down traversal.
CHILDREN = Table(
    "children", PARENTS.columns, PARENTS.key[::-1], index=Index("parent_id")
)

ACTIVITY_LOG = Table(
    "activity_log",
    {
        "entry_id": "bigint",
        "received_at": "timestamp_ntz",
        "ip_address": "string",
        "time": "string",
        "actor": "string",
        "actor_caller_type": "string",
        "event_name": "string",
        "destination_folder_id": "string",
        "doc_id": "string",
        "doc_title": "string",
        "owner": "string",
        "originating_app_id": "string",
        "primary_event": "boolean",
        "visibility": "string",
        "shared_drive_id": "string",
        "new_value": "string",
        "old_value": "string",
        "old_visibility": "string",
        "visibility_change": "string",
    },
    key=("entry_id",),
)

# The stored log, partitioned by UTC day. Entries without a valid time go to a separate table.
ACTIVITY = Table(
    "activity",
    {**ACTIVITY_LOG.columns, "event_time": "timestamp", "day": "date"},
    key=ACTIVITY_LOG.key,
    partition_by=("day",),
)
UNTIMED_ACTIVITY = Table("untimed_activity", ACTIVITY_LOG.columns, key=ACTIVITY_LOG.key)

VERDICTS = Table(
    "file_reviews",
    {"file_id": "string", "is_sensitive": "boolean", "reviewed_at": "timestamp_ntz"},
)

GROUP_MEMBERS = Table(
    "group_members", {"group_email": "string", "member_email": "string"}
)
LATER_GROUP_MEMBERS = Table("later_group_members", GROUP_MEMBERS.columns)

NEW_ACCESSES = Table(
    "new_accesses",
    {
        "access_id": "bigint",
        "accessed_at": "timestamp_ntz",
        "actor": "string",
        "event_name": "string",
        "doc_id": "string",
    },
    key=("access_id",),
)

# Catalog columns that hold JSON strings with no fixed schema.
JSON_COLUMNS = frozenset(
    {
        "trashing_user",
        "properties",
        "owners",
        "last_modifying_user",
        "image_media_metadata",
        "video_media_metadata",
        "sharing_user",
        "capabilities",
    }
)

# Maximum lengths of the catalog's string columns, in code points.
_DEFAULT_WIDTH = 255
_NARROW_WIDTHS = {"perm_type": 6, "role": 13}
_UNBOUNDED_COLUMNS = JSON_COLUMNS | {"name", "description", "original_filename"}


def get_column_widths(table: Table) -> dict[str, int]:
    """Return the maximum length of each bounded string column in a catalog table."""
    return {
        name: _NARROW_WIDTHS.get(name, _DEFAULT_WIDTH)
        for name, sql_type in table.columns.items()
        if sql_type == "string" and name not in _UNBOUNDED_COLUMNS
    }
