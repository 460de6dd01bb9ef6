from pathlib import Path

import pytest
from foldersift.ingest.decode import REJECTS, decode_sightings
from foldersift.plans.activities import list_activities
from foldersift.plans.listing import (
    UNMATCHED_TOKENS,
    reset_loaded_files,
    list_files,
    unloaded,
)
from foldersift.plans.refresh import refresh_catalog, refresh_table
from foldersift.schemas import (
    ACTIVITY,
    ACTIVITY_LOG,
    CATALOG,
    FILES,
    PAGES,
    PERMISSIONS,
    UNTIMED_ACTIVITY,
)
from foldersift.sources.export import Export
from foldersift.sources.landing import Landing
from tests.support.small_store import ANN, BOB, EXPECTED_ROW_COUNTS
from tests.support.tables import entry, df_from_dicts, page, collect_sorted_rows


def get_row_counts(catalog):
    return {table.name: catalog.read(table).count() for table in CATALOG}


def test_load_keeps_first_row_per_key_and_is_idempotent(
    spark, small_landing, warehouse
):
    small_landing.deliver(df_from_dicts(spark, PAGES, [page(9, [{"id": 7}])]))
    for _ in range(2):
        list_files(small_landing, warehouse)
        assert get_row_counts(warehouse) == EXPECTED_ROW_COUNTS
        rejects = collect_sorted_rows(warehouse.read(REJECTS), "reason", "json_text")
        assert rejects == [("wrong_type", '{"id":7}')]

    deduplicated_df = warehouse.read(FILES).where("id = 'f1'")
    assert collect_sorted_rows(deduplicated_df, "name", "description") == [
        ("Passwords.txt", None)
    ]
    roles = dict(
        collect_sorted_rows(
            warehouse.read(PERMISSIONS).where("file_id = 'f1'"), "id", "role"
        )
    )
    assert roles == {"any": "reader", "dom": "reader", "pa": "owner", "pb": "writer"}


def test_incremental_load_skips_only_successfully_loaded_files(
    spark, warehouse, tmp_path
):
    landing = Landing(spark, str(tmp_path / "100% new pages"), PAGES)

    def load_and_get_fetch_ids():
        with unloaded(landing, warehouse) as new_files:
            list_files(new_files, warehouse)
            return collect_sorted_rows(new_files.read(), "fetch_id")

    landing.deliver(df_from_dicts(spark, PAGES, [page(1, [{"id": "a"}])]))
    with pytest.raises(InterruptedError), unloaded(landing, warehouse):
        raise InterruptedError
    assert load_and_get_fetch_ids() == [(1,)]
    landing.deliver(df_from_dicts(spark, PAGES, [page(2, [{"id": "b"}])]))
    assert load_and_get_fetch_ids() == [(2,)]
    assert load_and_get_fetch_ids() == []
    reset_loaded_files(warehouse)
    assert load_and_get_fetch_ids() == [(1,), (2,)]


def test_decode_allows_duplicate_json_keys_regardless_of_session_config(
    spark, configure
):
    configure({"spark.sql.variant.allowDuplicateKeys": "false"})
    body = '{"files": [{"id": "a", "properties": {"k": 1, "k": 2}}, {"id": "b"}]}'
    pages_df = df_from_dicts(spark, PAGES, [page(1, [], body=body)])
    assert collect_sorted_rows(decode_sightings(pages_df), "id") == [("a",), ("b",)]


def test_listings_resume_from_page_tokens(small_landing, warehouse):
    list_files(small_landing, warehouse, page_tokens={ANN: "t1", BOB: "expired"})
    assert collect_sorted_rows(warehouse.read(FILES), "id") == [("f1",), ("f2",)]
    unmatched_df = warehouse.read(UNMATCHED_TOKENS)
    assert collect_sorted_rows(unmatched_df, "user_email", "resume_token") == [
        (BOB, "expired")
    ]


def test_refresh_upserts_provided_fields_unless_stored_row_is_newer(spark, warehouse):
    stored_time = "2024-02-01T00:00:00Z"
    stored_row = {
        "name": "old",
        "description": "kept",
        "size": 1,
        "modified_time": stored_time,
    }
    files = [
        stored_row | {"id": "fresh", "db_id": 7},
        stored_row | {"id": "stale", "db_id": 9},
    ]
    warehouse.replace(FILES, df_from_dicts(spark, FILES, files))
    records = [
        {
            "id": "fresh",
            "name": None,
            "size": "5",
            "modifiedTime": "2024-02-01T01:00:00+01:00",
        },
        {
            "id": "stale",
            "name": "older",
            "size": "5",
            "modifiedTime": "2024-01-31T23:59:59Z",
        },
        {"id": "new"},
    ]
    changes_df = refresh_table(
        warehouse,
        FILES,
        decode_sightings(df_from_dicts(spark, PAGES, [page(1, records)])),
    )

    actions = dict(collect_sorted_rows(changes_df, "id", "action"))
    assert actions == {"fresh": "updated", "new": "inserted", "stale": "unchanged"}
    assert collect_sorted_rows(
        warehouse.read(FILES), "id", "db_id", "name", "description", "size"
    ) == [
        ("fresh", 7, None, "kept", 5),
        ("new", None, None, None, None),
        ("stale", 9, "old", "kept", 1),
    ]


def test_refresh_is_idempotent(spark, odd_export):
    export = Export(spark, odd_export)
    catalog = export.working_copy()
    refresh_catalog(export.pages, catalog)
    first_refresh_rows = [collect_sorted_rows(catalog.read(table)) for table in CATALOG]
    second_refresh_df = refresh_catalog(export.pages, catalog)
    assert set(collect_sorted_rows(second_refresh_df, "action")) == {("unchanged",)}
    assert [
        collect_sorted_rows(catalog.read(table)) for table in CATALOG
    ] == first_refresh_rows


def test_activities_are_deduplicated_and_partitioned_by_day(spark, warehouse, tmp_path):
    minutes_per_day = 24 * 60
    entries = [
        entry(1, 0),
        entry(2, minutes_per_day - 1, actor=BOB),
        entry(3, minutes_per_day),
        entry(4, 2 * minutes_per_day),
    ] * 2
    landing = Landing(spark, str(tmp_path / "log"), ACTIVITY_LOG)
    landing.deliver(
        df_from_dicts(spark, ACTIVITY_LOG, [*entries, entry(5, 0, time="unknown")])
    )

    first_load_df = list_activities(
        landing, warehouse, [ANN.upper()], end="2024-03-03T00:00:00Z"
    )
    assert collect_sorted_rows(first_load_df, "entry_id") == [(1,), (3,)]
    assert collect_sorted_rows(list_activities(landing, warehouse), "entry_id") == [
        (1,),
        (2,),
        (3,),
        (4,),
    ]
    partitions = sorted(
        {path.name for path in Path(warehouse.folder(ACTIVITY)).glob("*/day=*")}
    )
    assert partitions == ["day=2024-03-01", "day=2024-03-02", "day=2024-03-03"]
    assert collect_sorted_rows(
        warehouse.read(UNTIMED_ACTIVITY), "entry_id", "time"
    ) == [(5, "unknown")]
