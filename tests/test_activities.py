"""Tests for how the activity command handles dirty log entries and how often it scans them."""

import pytest

from foldersift.plans.activities import list_activities
from foldersift.schemas import ACTIVITY, ACTIVITY_LOG, UNTIMED_ACTIVITY
from foldersift.sources.landing import Landing
from tests.support.tables import entry, df_from_dicts, collect_sorted_rows


@pytest.fixture
def landed(spark, tmp_path):
    landing = Landing(spark, str(tmp_path / "log"), ACTIVITY_LOG)
    return lambda entries: landing.deliver(df_from_dicts(spark, ACTIVITY_LOG, entries))


def test_each_table_uses_single_partition_pruned_scan(landed, warehouse, write_plans):
    # Synthetic entries: exact duplicates, distinct rows sharing an id, null ids, and null or empty strings.
    entries = [
        *[entry(1, 0, doc_title=""), entry(None, 0), entry(2, 0, time=None)] * 2,
        entry(1, 0),
        entry(1, 0, time=""),
        entry(None, 0, time="2024-02-30T00:00:00Z"),
        entry(3, 24 * 60),
    ]
    activity_df = list_activities(
        landed(entries), warehouse, end="2024-03-02T00:00:00Z"
    )
    assert collect_sorted_rows(activity_df, "entry_id", "doc_title") == [
        (None, None),
        (1, None),
        (1, ""),
    ]
    assert collect_sorted_rows(
        warehouse.read(UNTIMED_ACTIVITY), "entry_id", "time"
    ) == [
        (None, "2024-02-30T00:00:00Z"),
        (1, ""),
        (2, None),
    ]
    for table in (ACTIVITY, UNTIMED_ACTIVITY):
        (plan,) = write_plans[table.name]
        assert plan.count("FileScan") == 1 and "PartitionFilters: []" not in plan


@pytest.mark.parametrize(("dated", "untimed"), [(0, 0), (1, 0), (0, 1)])
def test_handles_missing_dated_or_untimed_entries(
    spark, landed, warehouse, dated, untimed
):
    landing = landed([entry(1, 0)] * dated + [entry(2, 0, time=None)] * untimed)
    original_conf = spark.conf.getAll
    for _ in range(2):
        assert list_activities(landing, warehouse).count() == dated
        assert warehouse.read(UNTIMED_ACTIVITY).count() == untimed
    assert spark.conf.getAll == original_conf
