"""Tests for audit results on a dirty catalog and the number of edge table scans."""

import pytest

from foldersift.functions.files import FOLDER_TYPE
from foldersift.plans.audit import digest, publish_reports
from foldersift.plans.hierarchy import (
    BUILD_STATE_PROPERTY,
    rebuild_hierarchy,
    read_folder_tree,
)
from foldersift.reports import standard
from foldersift.schemas import FILES, FILETREE, PARENTS, PERMISSIONS
from foldersift.sources.warehouse import Warehouse
from tests.support.tables import df_from_dicts, collect_sorted_rows, df_from_tuples


@pytest.fixture
def untidy_catalog(spark, tmp_path):
    """Build a synthetic catalog with duplicates, null keys and names, and a folder in both reports."""
    files = [
        {"id": "A", "name": "keys", "mime_type": FOLDER_TYPE, "db_id": 1},
        {"id": "B", "name": None, "mime_type": FOLDER_TYPE, "db_id": 2},
        {"id": None, "name": "no id", "mime_type": FOLDER_TYPE, "db_id": 3},
        *[{"id": "twice", "name": "secret", "db_id": 4}] * 2,
        {"id": "top", "name": "login", "db_id": 5},
        {"id": "adrift", "name": "creds", "db_id": 9},
    ]
    edges = [("A", "gone"), ("B", "A"), ("twice", "A"), ("adrift", None), (None, "A")]
    public_ids = ["A", "twice", "top", "top", "adrift", None]
    grants = [
        {"file_id": file_id, "id": "any", "perm_type": "anyone"}
        for file_id in public_ids
    ]
    catalog = Warehouse(spark, tmp_path / "catalog", bucket_rows=4)
    catalog.replace(FILES, df_from_dicts(spark, FILES, files))
    catalog.replace(
        PARENTS, df_from_tuples(spark, "file_id string, parent_id string", edges)
    )
    catalog.replace(PERMISSIONS, df_from_dicts(spark, PERMISSIONS, grants))
    return catalog


def test_root_nodes_and_report_paths_are_computed_once(
    untidy_catalog, write_plans, configure
):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    rebuild_hierarchy(untidy_catalog)
    publish_reports(untidy_catalog)
    assert collect_sorted_rows(digest(untidy_catalog)) == [
        ("folders", "A", "missing > keys", 3),
        ("folders", "B", "missing > keys", 1),
        ("sensitive", "A", "missing > keys", None),
        *[("sensitive", "top", "login", None)] * 2,
        *[("sensitive", "twice", "missing > keys > secret", None)] * 2,
    ]
    snapshot = untidy_catalog.snapshot()
    tree = read_folder_tree(snapshot)
    grants_df = snapshot.read(PERMISSIONS)
    standalone_reports = {
        standard.FOLDERS_BY_SIZE: standard.folders_by_size(tree),
        standard.PUBLIC_SENSITIVE_FILES: standard.public_sensitive_files(
            tree, grants_df
        ),
    }
    for table, report_df in standalone_reports.items():
        assert collect_sorted_rows(snapshot.read(table)) == collect_sorted_rows(
            report_df
        )
    roots_df = snapshot.read(FILETREE).where("size(ids) = 1")
    expected_roots = [(None, [3]), (None, [10]), ("gone", [11]), ("top", [5])]
    assert collect_sorted_rows(roots_df, "file_id", "path") == expected_roots
    assert snapshot.notes[BUILD_STATE_PROPERTY]["highest_db_id"] == 11

    edges_path = untidy_catalog.folder(PARENTS)
    assert write_plans[FILETREE.name][0].count(edges_path) == 1
    assert edges_path not in write_plans[standard.PUBLIC_SENSITIVE_FILES.name][0]
    assert "/nodes/" not in " ".join(
        tree.nodes.where("NOT is_placeholder").inputFiles()
    )


def test_emptied_catalog_resets_highest_db_id_and_has_empty_reports(
    spark, untidy_catalog
):
    rebuild_hierarchy(untidy_catalog)
    for table in (FILES, PARENTS):
        untidy_catalog.replace(table, df_from_dicts(spark, table, []))
    rebuild_hierarchy(untidy_catalog)
    publish_reports(untidy_catalog)
    assert untidy_catalog.snapshot().notes[BUILD_STATE_PROPERTY]["highest_db_id"] == 0
    assert digest(untidy_catalog).isEmpty()
