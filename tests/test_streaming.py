"""Test restarts, replays and late data. Final results are compared with SQL in the cross-check."""

from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from foldersift.crosscheck import get_reference_sql
from foldersift.schemas import ACTIVITY_LOG, CATALOG, FILES, PAGES, Table
from foldersift.sources.export import Export
from foldersift.sources.landing import Landing
from foldersift.sources.scratch import get_shared_folder
from foldersift.sources.warehouse import Warehouse
from foldersift.streaming import activity, listings, queries, sessions
from foldersift.streaming.runner import AVAILABLE_NOW, StreamOptions, replay
from foldersift.streaming.upserts import UpsertTable
from tests.support.small_store import EXPECTED_ROW_COUNTS, SMALL_PAGES
from tests.support.tables import (
    BASE_TIMESTAMP,
    run_duckdb_query,
    entry,
    df_from_dicts,
    collect_sorted_rows,
    df_from_tuples,
)

MINUTES_PER_DAY = 24 * 60


@pytest.fixture
def feed(spark, warehouse, tmp_path):
    """Provide a function that lands a batch and runs a job from its checkpoint until caught up."""

    def run_job(job, table, rows, options=AVAILABLE_NOW):
        landing = Landing(spark, str(tmp_path / "landing"), table)
        if rows:
            landing.deliver(df_from_dicts(spark, table, rows))
        job(landing.stream(), warehouse, options).awaitTermination()

    return run_job


def opening(entry_id, minute):
    return entry(
        entry_id, minute, "change_document_visibility", visibility="people_with_link"
    )


def test_ingest_keeps_first_landed_page_after_crash_recovery(
    feed, warehouse, stop_once_at
):
    feed(listings.ingest_listings, PAGES, SMALL_PAGES[2:])
    stop_once_at("permissions", after_writing=True)
    with pytest.raises(StreamingQueryException, match="stopped on purpose"):
        feed(listings.ingest_listings, PAGES, SMALL_PAGES)
    feed(listings.ingest_listings, PAGES, [])

    assert {
        table.name: warehouse.read(table).count() for table in CATALOG
    } == EXPECTED_ROW_COUNTS
    assert collect_sorted_rows(warehouse.read(FILES).where("id = 'f1'"), "name") == [
        ("renamed",)
    ]


def test_late_entry_merges_sessions_exactly_once_when_replayed(
    feed, warehouse, stop_once_at
):
    def read_sessions():
        sessions_df = UpsertTable(warehouse, sessions.ACTOR_SESSIONS).read()
        rows = collect_sorted_rows(sessions_df, "started_at", "ended_at", "entry_count")
        minute = timedelta(minutes=1)
        return [
            ((start - BASE_TIMESTAMP) / minute, (end - BASE_TIMESTAMP) / minute, count)
            for start, end, count in rows
        ]

    feed(
        sessions.actor_sessions,
        ACTIVITY_LOG,
        [entry(1, 10), entry(2, 70), entry(3, 101)],
    )
    assert read_sessions() == [(10, 10, 1), (70, 70, 1), (101, 101, 1)]

    stop_once_at("actor_sessions", after_writing=True)
    with pytest.raises(StreamingQueryException, match="stopped on purpose"):
        feed(
            sessions.actor_sessions,
            ACTIVITY_LOG,
            [entry(4, 40), entry(5, 5), entry(2, 70)],
        )
    feed(sessions.actor_sessions, ACTIVITY_LOG, [])
    assert read_sessions() == [(5, 70, 4), (101, 101, 1)]


def test_sessions_are_independent_of_micro_batch_boundaries(spark, odd_export):
    warehouse = replay(
        Export(spark, odd_export).log, ACTIVITY_LOG, sessions.actor_sessions, 5
    )
    _, expected = run_duckdb_query(
        odd_export, get_reference_sql(queries.stream_actor_sessions)
    )
    sessions_df = UpsertTable(warehouse, sessions.ACTOR_SESSIONS).read()
    assert collect_sorted_rows(sessions_df.drop("last_day")) == expected


def test_staged_data_is_cleaned_up_after_micro_batch(spark, feed):
    shared_folder = Path(get_shared_folder(spark).removeprefix("file:"))
    before = set(shared_folder.glob("stage-*"))
    feed(listings.ingest_listings, PAGES, SMALL_PAGES)
    assert set(shared_folder.glob("stage-*")) == before


@pytest.mark.parametrize(
    ("job", "table", "rows_per_day"),
    [
        (sessions.actor_sessions, sessions.ACTOR_SESSIONS, 2),
        (activity.share_then_download, activity.DOWNLOAD_ALERTS, 1),
    ],
    ids=["sessions", "alerts"],
)
def test_micro_batch_does_not_read_unaffected_days(
    feed, warehouse, job, table, rows_per_day
):
    def process_day(day):
        download = entry(100 + day, day * MINUTES_PER_DAY + 5, "download", actor="eve")
        feed(job, ACTIVITY_LOG, [opening(day, day * MINUTES_PER_DAY), download])

    process_day(0)
    part_files = Path(warehouse.folder(table)).rglob("*.parquet")
    first_day_files = {part_file: part_file.read_bytes() for part_file in part_files}
    # Deliberately corrupt these files so that any attempt to read them fails.
    for part_file, content in first_day_files.items():
        part_file.write_bytes(bytes(len(content)))
    process_day(3)
    for part_file, content in first_day_files.items():
        part_file.write_bytes(content)
    assert first_day_files and warehouse.read(table).count() == 2 * rows_per_day


def test_horizon_is_rejected_when_it_has_no_effect(feed):
    with pytest.raises(ValueError, match="no horizon"):
        feed(
            activity.current_visibility,
            ACTIVITY_LOG,
            [],
            StreamOptions(horizon="2 days"),
        )


def test_only_entries_older_than_watermark_are_dropped(feed, warehouse):
    options = StreamOptions(horizon="2 days")
    feed(
        activity.activity_hourly,
        ACTIVITY_LOG,
        [entry(1, 0), entry(2, 5 * MINUTES_PER_DAY)],
        options,
    )
    late_entries = [
        entry(3, 1),
        entry(4, 4 * MINUTES_PER_DAY),
        entry(2, 5 * MINUTES_PER_DAY),
    ]
    feed(activity.activity_hourly, ACTIVITY_LOG, late_entries, options)
    hourly_df = UpsertTable(warehouse, activity.ACTIVITY_HOURLY).read()
    assert collect_sorted_rows(hourly_df, "hour_start", "entry_count") == [
        (BASE_TIMESTAMP + timedelta(days=days), 1) for days in (0, 4, 5)
    ]


def test_download_alerts_evict_state_older_than_watermark(spark, warehouse):
    def run_and_count_state_rows(batches, target_warehouse):
        landing = Landing.temporary(spark, ACTIVITY_LOG)
        options = StreamOptions(horizon="2 days")
        for batch in batches:
            landing.deliver(df_from_dicts(spark, ACTIVITY_LOG, batch))
            query = activity.share_then_download(
                landing.stream(), target_warehouse, options
            )
            query.awaitTermination()
        return [state.numRowsTotal for state in query.lastProgress.stateOperators]

    downloads = [entry(n, n, "download", actor="eve") for n in range(59, 90)]
    recent_entries = [
        opening(2, 9 * MINUTES_PER_DAY),
        entry(3, 9 * MINUTES_PER_DAY, "download"),
    ]
    counts_with_history = run_and_count_state_rows(
        [downloads, [opening(1, 0), *recent_entries]], warehouse
    )
    assert counts_with_history == run_and_count_state_rows(
        [recent_entries], Warehouse.temporary(spark)
    )
    alerts_df = warehouse.read(activity.DOWNLOAD_ALERTS)
    assert collect_sorted_rows(alerts_df, "share_id", "download_id") == [
        (1, 59),
        (1, 60),
    ]


def test_stream_with_trigger_interval_stays_active(spark, warehouse):
    landing = Landing.temporary(spark, PAGES)
    query = listings.sensitive_alerts(
        landing.stream(), warehouse, StreamOptions("1 second")
    )
    try:
        for page in SMALL_PAGES[1:]:
            landing.deliver(df_from_dicts(spark, PAGES, [page]))
            query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    alerts_df = warehouse.read(listings.SENSITIVE_ALERTS)
    assert collect_sorted_rows(alerts_df, "file_id", "grant_id") == [
        ("f1", "any"),
        ("f1", "dom"),
        ("f2", "any"),
    ]


def test_upserts_remain_correct_after_replay_and_compaction(spark, warehouse):
    table = Table("counts", {"key": "string", "n": "int"}, key=("key",))
    upsert_table = UpsertTable(warehouse, table, compact_every=2)
    batches = [
        (0, [("a", 1, False), ("b", 1, False), (None, 1, False)]),
        (1, [("a", 2, False), ("b", None, True)]),
        (2, [(None, 3, False)]),
        (2, [(None, 3, False)]),
    ]
    for batch_id, rows in batches:
        upsert_table.upsert(
            df_from_tuples(spark, "key string, n int, is_removed boolean", rows),
            batch_id,
        )
    assert collect_sorted_rows(upsert_table.read()) == [(None, 3), ("a", 2)]
    assert collect_sorted_rows(upsert_table.read(before=2)) == [(None, 1), ("a", 2)]
    assert warehouse.read(table).count() == 3
