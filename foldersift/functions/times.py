"""Timestamp helpers. All results are in UTC, regardless of the session time zone."""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

_HOUR_MINUTE_PATTERN = r"([01]\d|2[0-3]):[0-5]\d"
_TIME_PATTERN = rf"^(?!0000)\d{{4}}-\d\d-\d\dT{_HOUR_MINUTE_PATTERN}:[0-5]\d(\.\d{{1,6}})?(Z|[+-]{_HOUR_MINUTE_PATTERN})\z"


def valid_time_sql(text: str) -> str:
    """Build the SQL expression for :func:`valid_time`."""
    # Apply the offset manually, because a cast rejects offsets beyond 18 hours.
    local_time = (
        f"try_cast(concat(left({text}, length({text}) - 6), 'Z') AS timestamp_ltz)"
    )
    offset_minutes = (
        f"CAST(try_cast(right({text}, 6) AS interval hour to minute) AS bigint)"
    )
    return f"""CASE WHEN {text} RLIKE r'{_TIME_PATTERN}' THEN IF(
        endswith({text}, 'Z'),
        try_cast({text} AS timestamp_ltz),
        timestamp_micros(unix_micros({local_time}) - {offset_minutes} * 60000000)
    ) END"""


def valid_time(column: str) -> Column:
    """Parse a timestamp like ``2024-03-01T09:30:00.250+05:30``; null for any other format.

    A plain cast would also accept bare dates, padding and timestamps without a time zone.
    """
    return F.expr(valid_time_sql(column))


def timestamp_literal(text: str) -> Column:
    """Convert an ISO 8601 string to a timestamp literal. A time zone is required."""
    timestamp = datetime.fromisoformat(text)
    if timestamp.tzinfo is None:
        raise ValueError(f"The time {text!r} needs a zone, such as Z or +01:00")
    return F.lit(timestamp)


def as_utc(column: str) -> Column:
    """Convert a ``TIMESTAMP_NTZ`` column to a timestamp, interpreting it as UTC."""
    since_epoch = f"{column} - TIMESTAMP_NTZ'1970-01-01 00:00:00'"
    return F.expr(f"timestamp_seconds(CAST({since_epoch} AS decimal(18, 6)))")


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(timestamp) / 86400).cast("int"))


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds, for use with ``unix_micros``."""
    return duration // timedelta(microseconds=1)


def time_bucket(timestamp: Column | str, duration: timedelta) -> Column:
    """Return a timestamp's bucket index, using fixed-width buckets of ``duration``."""
    return F.floor(F.unix_seconds(timestamp) / duration.total_seconds())
