"""Test that an incremental catalog refresh updates only the affected files."""

from foldersift.plans.hierarchy import rebuild_hierarchy
from foldersift.plans.hierarchy_update import update_hierarchy
from foldersift.plans.refresh import refresh_catalog
from foldersift.plans.subtrees import get_subtree_paths
from foldersift.schemas import (
    CHILDREN,
    FILES,
    FILETREE,
    NODES,
    PAGES,
    PARENTS,
    PATH_NAMES,
    PERMISSIONS,
)
from foldersift.sources.filesystem import Location
from foldersift.sources.warehouse import Warehouse
from tests.support.large_store import file_id, populate_catalog
from tests.support.tables import df_from_dicts, page, collect_sorted_rows

REFRESHED_TABLES = (FILES, PERMISSIONS, PARENTS)


def make_listing_df(spark, *records):
    return df_from_dicts(spark, PAGES, [page(1, list(records))])


def test_folder_move_io_is_small_fraction_of_catalog_and_hierarchy_size(
    spark, tmp_path, traffic
):
    n_files = 600_000
    moved_id = file_id(4321)
    new_parent_id = file_id(55)
    catalog = populate_catalog(
        Warehouse(spark, tmp_path, bucket_rows=20_000), n_files, *REFRESHED_TABLES
    )
    catalog_size = Location(spark, catalog.root).size()
    rebuild_hierarchy(catalog, indexed=True)
    hierarchy_size = Location(spark, catalog.root).size() - catalog_size
    before = catalog.snapshot()
    pages_df = make_listing_df(
        spark,
        {
            "id": moved_id,
            "name": "moved",
            "parents": [new_parent_id],
            "permissions": [],
        },
    )

    action_counts = []
    bytes_read, bytes_written = traffic(
        lambda: action_counts.append(refresh_catalog(pages_df, catalog))
    )
    assert 0 < bytes_read < 0.05 * catalog_size and bytes_written < 0.005 * catalog_size
    assert collect_sorted_rows(action_counts[0]) == [
        ("files", "unchanged", n_files - 1),
        ("files", "updated", 1),
        ("parents", "deleted", 1),
        ("parents", "inserted", 1),
        ("parents", "unchanged", n_files - 1),
        ("permissions", "deleted", 1),
        ("permissions", "unchanged", n_files - 1),
    ]

    _, bytes_written = traffic(lambda: update_hierarchy(catalog))
    after = catalog.snapshot()
    assert bytes_written < 0.005 * hierarchy_size and not any(
        before.without(after).segments.values()
    )
    assert get_subtree_paths(after, file_id(432)).count() == 1111 - 111
    moved_paths_df = get_subtree_paths(after, new_parent_id).where(
        "label LIKE 'missing > file 5 > file 55 > moved%'"
    )
    assert (
        collect_sorted_rows(moved_paths_df)
        == collect_sorted_rows(get_subtree_paths(after, moved_id))
        and moved_paths_df.count() == 111
    )


def test_many_scattered_moves_match_full_rebuild_without_rewriting_segments(
    spark, tmp_path
):
    n_files = 300_000
    catalog = populate_catalog(
        Warehouse(spark, tmp_path, bucket_rows=40_000), n_files, FILES, PARENTS
    )
    rebuild_hierarchy(catalog)
    before = catalog.snapshot()
    moved_indices = range(n_files // 2, n_files, 100)
    records = [
        {"id": file_id(n), "name": "moved", "parents": [file_id(n // 11)]}
        for n in moved_indices
    ]
    refresh_catalog(make_listing_df(spark, *records), catalog, (FILES, PARENTS))
    change_counts_df = update_hierarchy(catalog).groupBy("change").count()
    assert collect_sorted_rows(change_counts_df) == [
        ("added", len(moved_indices)),
        ("removed", len(moved_indices)),
    ]
    after = catalog.snapshot()
    assert not any(before.without(after).segments.values())
    rebuild_hierarchy(catalog)
    for table in (NODES, FILETREE, PATH_NAMES, CHILDREN):
        updated_df = after.read(table)
        rebuilt_df = catalog.read(table)
        assert (
            updated_df.count() == rebuilt_df.count()
            and updated_df.exceptAll(rebuilt_df).isEmpty()
        )


def test_refresh_writes_only_rows_with_any_changed_column(spark, warehouse):
    populate_catalog(warehouse, 1000, *REFRESHED_TABLES)
    pages_df = make_listing_df(
        spark, {"id": file_id(1), "name": "file 1"}, {"id": file_id(2), "size": "7"}
    )
    before = warehouse.snapshot()
    assert ("files", "unchanged", 1000) in collect_sorted_rows(
        refresh_catalog(pages_df, warehouse)
    )
    after_first_refresh = warehouse.snapshot()
    assert collect_sorted_rows(
        after_first_refresh.without(before).read(FILES), "name", "size", "db_id"
    ) == [("file 2", 7, 2)]
    refresh_catalog(pages_df, warehouse)
    assert warehouse.snapshot().segments == after_first_refresh.segments
