"""The activity command: load audit log entries from the landing folder and store them by day."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldersift.activity.entries import (
    ALL_USERS,
    filter_by_users,
    is_in_period,
    with_event_time,
)
from foldersift.functions.times import utc_date
from foldersift.schemas import ACTIVITY, UNTIMED_ACTIVITY
from foldersift.session import run_concurrently
from foldersift.sources.landing import Landing
from foldersift.sources.scratch import save_with_metrics, stage
from foldersift.sources.warehouse import Warehouse


def list_activities(
    landing: Landing,
    catalog: Warehouse,
    users: Sequence[str] = (ALL_USERS,),
    start: str | None = None,
    end: str | None = None,
) -> DataFrame:
    """Load the users' entries from ``start`` up to ``end``, and return the activity table.

    Entries without a valid timestamp go to a separate table. The load is idempotent, and only the
    incoming date range is scanned for existing entries.
    """
    entries = with_event_time(filter_by_users(landing.read(), users))
    entries = entries.where(F.col("event_time").isNull() | is_in_period(start, end))
    entries, date_range = save_with_metrics(
        entries.withColumns(
            {"day": utc_date("event_time"), "is_dated": F.isnotnull("event_time")}
        ),
        partial(stage, split_by="is_dated"),
        first="string(min(day))",
        last="string(max(day))",
    )
    dated_entries = entries.where("is_dated").select(*ACTIVITY.columns).distinct()
    untimed_entries = (
        entries.where("NOT is_dated").select(*UNTIMED_ACTIVITY.columns).distinct()
    )
    date_filter = F.col("day").between(date_range["first"], date_range["last"])
    run_concurrently(
        catalog.spark,
        [
            partial(catalog.insert_absent, ACTIVITY, dated_entries, date_filter),
            partial(catalog.insert_absent, UNTIMED_ACTIVITY, untimed_entries),
        ],
    )
    return catalog.read(ACTIVITY)
