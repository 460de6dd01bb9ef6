"""Audit log helpers. The collector emits duplicate entries and unvalidated timestamp strings."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldersift.functions.evaluation import computed_once
from foldersift.functions.times import timestamp_literal, valid_time

ALL_USERS = "all"

# The file store's event names, and the visibility values that allow anonymous access.
DOWNLOAD = "download"
VISIBILITY_CHANGE = "change_document_visibility"
SHARING_EVENTS = ("change_user_access", VISIBILITY_CHANGE)
CHANGING_EVENTS = ("edit", "upload", "rename", "move", "trash", *SHARING_EVENTS)
PUBLIC_VISIBILITIES = ("people_with_link", "public_on_the_web")


def is_event(*names: str) -> Column:
    """Return whether ``event_name`` is one of ``names``."""
    return F.col("event_name").isin(*names)


def is_public() -> Column:
    """Return whether the document was publicly accessible after the event."""
    return F.col("visibility").isin(*PUBLIC_VISIBILITIES)


def with_event_time(log: DataFrame) -> DataFrame:
    """Add ``event_time``, the timestamp parsed from ``time``, or null if it is invalid."""
    return log.select("*", computed_once(valid_time("time").alias("event_time")))


def filter_valid_times(log: DataFrame) -> DataFrame:
    """Return the rows with a valid timestamp, added as ``event_time``."""
    return with_event_time(log).where("event_time IS NOT NULL")


def deduplicate_entries(log: DataFrame, *columns: Column | str) -> DataFrame:
    """Select ``entry_id`` and ``columns``, then deduplicate. Only those columns are shuffled."""
    return log.select("entry_id", *columns).distinct()


def filter_by_users(log: DataFrame, users: Sequence[str]) -> DataFrame:
    """Filter by actor, ignoring case. ``all`` keeps every row, including anonymous ones."""
    if ALL_USERS in users:
        return log
    return log.where(F.lower("actor").isin([user.lower() for user in users]))


def is_in_period(start: str | None = None, end: str | None = None) -> Column:
    """Return whether ``event_time`` is in ``[start, end)``. Either bound may be omitted."""
    event_time = F.col("event_time")
    condition = event_time.isNotNull()
    if start is not None:
        condition &= event_time >= timestamp_literal(start)
    if end is not None:
        condition &= event_time < timestamp_literal(end)
    return condition
