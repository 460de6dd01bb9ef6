from itertools import pairwise, permutations
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from foldersift.functions.files import FOLDER_TYPE
from foldersift.hierarchy.contents import approx_folder_audience, folder_bytes
from foldersift.hierarchy.inheritance import exposed_under_sensitive_folders
from foldersift.hierarchy.queries import sorted_path_listing
from foldersift.hierarchy.steps import sort_path_labels
from foldersift.hierarchy.structure import user_visible_hierarchy
from foldersift.hierarchy.tree import FolderTree, path_labels
from foldersift.ingest.decode import decode_sightings
from foldersift.operators.simple_paths import PathLimitError, PathLimits
from foldersift.plans import audit
from foldersift.plans.hierarchy import (
    build_filetree,
    build_hierarchy,
    rebuild_hierarchy,
    read_folder_tree,
)
from foldersift.plans.hierarchy_update import update_hierarchy
from foldersift.plans.refresh import refresh_table
from foldersift.reports import standard
from foldersift.reports.queries import folders_by_size
from foldersift.schemas import FILES, FILETREE, NODES, PARENTS, PATH_NAMES
from foldersift.sources.export import Export
from tests.support.small_store import (
    ANN,
    BOB,
    EXPECTED_FOLDER_PATHS,
    EXPECTED_ROW_COUNTS,
)
from tests.support.tables import (
    df_from_dicts,
    collect_sorted_rows,
    df_from_tuples,
    write_export,
)


def edges(spark, pairs):
    return df_from_tuples(spark, "parent_id string, file_id string", pairs).select(
        *PARENTS.columns
    )


def test_audit_resumes_after_interruption_and_publishes_expected_reports(
    small_landing, warehouse, stop_once_at
):
    stop_once_at("path_names")
    with pytest.raises(InterruptedError):
        audit.run_audit(small_landing, warehouse, "march")
    assert audit.run_audit(small_landing, warehouse, "march") == [
        "hierarchy",
        "reports",
    ]
    assert audit.run_audit(small_landing, warehouse, "march") == []

    assert warehouse.read(FILES).count() == EXPECTED_ROW_COUNTS["files"]
    assert collect_sorted_rows(warehouse.read(PATH_NAMES)) == EXPECTED_FOLDER_PATHS
    relabelled = path_labels(warehouse.read(FILETREE), warehouse.read(NODES))
    assert collect_sorted_rows(relabelled, "file_id", "label") == EXPECTED_FOLDER_PATHS

    assert collect_sorted_rows(warehouse.read(standard.FILES_BY_OWNER)) == [
        (None, 1),
        (ANN, 2),
        (BOB, 1),
    ]
    sizes = collect_sorted_rows(
        warehouse.read(standard.FOLDERS_BY_SIZE), "id", "children_count"
    )
    assert sizes == [("A", 6), ("B", 3), *[("C", 2)] * 4, ("N", 2)]
    exposed = collect_sorted_rows(
        warehouse.read(standard.PUBLIC_SENSITIVE_FILES), "id", "owner"
    )
    assert exposed == [*[("f1", ANN)] * 6, ("f2", None)]
    per_path = standard.folders_by_size(
        read_folder_tree(warehouse.snapshot()), per_path=True
    )
    assert collect_sorted_rows(per_path, "id", "file_path") == [
        row for row in EXPECTED_FOLDER_PATHS if row[0] in "ABCN"
    ]


def test_db_ids_are_stable_when_placeholder_becomes_file(spark, warehouse):
    files = [{"id": "stored", "name": "s", "db_id": 40}, {"id": "listed", "name": "l"}]
    pairs = [("gone", "stored"), ("stored", "listed")]
    build_hierarchy(df_from_dicts(spark, FILES, files), edges(spark, pairs), warehouse)
    before = dict(collect_sorted_rows(warehouse.read(NODES), "id", "db_id"))
    assert before == {"stored": 40, "listed": 41, "gone": 42}

    files += [{"id": "gone", "name": "found"}, {"id": "another", "name": "a"}]
    changes = build_hierarchy(
        df_from_dicts(spark, FILES, files), edges(spark, pairs), warehouse
    )
    assert dict(collect_sorted_rows(warehouse.read(NODES), "id", "db_id")) == before | {
        "another": 43
    }
    assert dict(collect_sorted_rows(warehouse.read(FILETREE), "file_id", "path"))[
        "listed"
    ] == [42, 40, 41]
    assert collect_sorted_rows(changes, "change", "old_label", "new_label") == [
        ("added", None, "a"),
        ("relabelled", "missing", "found"),
        ("relabelled", "missing > s", "found > s"),
        ("relabelled", "missing > s > l", "found > s > l"),
    ]


def test_incremental_update_matches_full_rebuild(spark, odd_export):
    export = Export(spark, odd_export)
    catalog = export.working_copy(FILES, PARENTS)
    catalog.append(PARENTS, edges(spark, [("about to vanish", "new1")]))
    rebuild_hierarchy(catalog)

    decoded = decode_sightings(export.pages)
    for table in (FILES, PARENTS):
        refresh_table(catalog, table, decoded)
    changes = update_hierarchy(catalog)
    assert set(collect_sorted_rows(changes, "change")) == {
        ("added",),
        ("removed",),
        ("relabelled",),
    }
    assert ("about to vanish", "removed") in collect_sorted_rows(
        changes, "file_id", "change"
    )

    updated = [
        collect_sorted_rows(catalog.read(table)) for table in (FILETREE, PATH_NAMES)
    ]
    build_hierarchy(catalog.read(FILES), catalog.read(PARENTS), catalog)
    assert [
        collect_sorted_rows(catalog.read(table)) for table in (FILETREE, PATH_NAMES)
    ] == updated


def test_update_recomputes_in_trunk_when_nodes_gain_or_lose_children(spark, warehouse):
    warehouse.replace(
        FILES,
        df_from_dicts(spark, FILES, [{"id": name, "name": name} for name in "abf"]),
    )
    root_edges = [("top", "a"), ("top", "b")]
    warehouse.replace(PARENTS, edges(spark, [*root_edges, ("a", "f")]))
    rebuild_hierarchy(warehouse)

    warehouse.replace(PARENTS, edges(spark, [*root_edges, ("b", "f")]))
    changes = update_hierarchy(warehouse)
    assert collect_sorted_rows(changes, "id_path", "change") == [
        ("top.a.f", "removed"),
        ("top.b.f", "added"),
    ]
    trunk_flags = collect_sorted_rows(warehouse.read(FILETREE), "file_id", "in_trunk")
    assert trunk_flags == [("a", False), ("b", True), ("f", False), ("top", True)]


def test_trunk_read_pushes_down_filter_without_join_and_rejects_null_flag(
    spark, warehouse, capsys
):
    null_flag_df = spark.sql("SELECT 'a', array(1), array('a'), 'a', NULL").toDF(
        *FILETREE.columns
    )
    warehouse.replace(FILETREE, null_flag_df)
    trunk = read_folder_tree(warehouse.snapshot()).trunk
    trunk.explain("formatted")
    plan = capsys.readouterr().out
    assert "EqualTo(in_trunk,true)" in plan and "Join" not in plan
    with pytest.raises(SparkRuntimeException, match="build the hierarchy again"):
        trunk.collect()


def test_build_exceeding_max_depth_fails_and_preserves_existing_paths(spark, warehouse):
    files = df_from_dicts(spark, FILES, [{"id": "n9"}])
    chain = edges(spark, pairwise(f"n{n}" for n in range(10)))
    assert (
        build_filetree(files, chain, warehouse, limits=PathLimits(max_depth=10)).count()
        == 10
    )
    with pytest.raises(PathLimitError, match="deeper than 9"):
        build_filetree(files, chain, warehouse, limits=PathLimits(max_depth=9))
    assert warehouse.read(FILETREE).count() == 10


def test_leaf_paths_count_towards_max_paths(spark, warehouse):
    files = df_from_dicts(spark, FILES, [{"id": f"f{n}"} for n in range(1001)])
    parents = edges(
        spark, [("top", "folder"), *(("folder", f"f{n}") for n in range(1000))]
    )
    with pytest.raises(PathLimitError, match="more than 1,002 paths"):
        build_filetree(files, parents, warehouse, limits=PathLimits(max_paths=1002))
    assert warehouse.folder(FILETREE) is None
    assert (
        build_filetree(files, parents, warehouse, limits=PathLimits(3, 1003)).count()
        == 1003
    )


@pytest.mark.parametrize("is_ring", [False, True])
def test_deep_hierarchy_rollup_and_search_avoid_transitive_closure(
    spark, saved_rows, is_ring
):
    depth = 20_000
    levels = spark.range(depth)
    files = levels.selectExpr(
        "concat('d', id) AS id",
        "'keys' AS name",
        f"'{FOLDER_TYPE}' AS mime_type",
        "0 AS size",
        "false AS trashed",
    ).union(levels.selectExpr("concat('f', id)", "'file'", "NULL", "3", "id % 2 = 0"))
    folder_edges = levels.selectExpr(
        f"concat('d', (id + 1) % {depth}) AS file_id", "concat('d', id) AS parent_id"
    )
    parents = folder_edges.where(F.lit(is_ring) | (F.col("file_id") != "d0")).union(
        levels.selectExpr("concat('f', id)", "concat('d', id)")
    )
    file_counts = {f"d{n}": depth if is_ring else depth - n for n in range(depth)}
    sizes = collect_sorted_rows(
        folder_bytes(files, parents), "id", "folder_count", "file_count", "size_bytes"
    )
    assert sizes == sorted((name, n - 1, n, 3 * n) for name, n in file_counts.items())

    grants = levels.selectExpr("concat('f', id) AS file_id", "'anyone' AS perm_type")
    renamed_files = files.withColumn(
        "name", F.expr("IF(length(id) <= 5, name, 'plain')")
    )
    exposed = exposed_under_sensitive_folders(renamed_files, grants, parents)
    expected = [
        (f"f{n}", f"d{min(n, 9999)}", max(n - 9999, 0) + 1) for n in range(depth)
    ]
    assert collect_sorted_rows(exposed, "id", "folder_id", "distance") == sorted(
        expected
    )
    assert max(saved_rows) <= 4 * depth


def test_subtree_counts_are_correct_for_deep_hierarchy(spark):
    chain = [f"n{n}" for n in range(1100)]
    files = df_from_dicts(
        spark, FILES, [{"id": n, "mime_type": FOLDER_TYPE} for n in [*chain, "side"]]
    )
    tree = FolderTree.of(files, edges(spark, [*pairwise(chain), (chain[40], "side")]))
    expected = {name: 1100 - n + (n <= 40) for n, name in enumerate(chain)} | {
        "side": 1
    }
    assert (
        dict(collect_sorted_rows(tree.folder_locations(), "id", "children_count"))
        == expected
    )


def test_exponential_path_count_fails_before_materialization(spark, warehouse):
    layered_edges = [
        (f"{a}{n}", f"{b}{n + 1}") for n in range(60) for a in "xy" for b in "xy"
    ]
    with pytest.raises(PathLimitError, match="more than 100,000 paths"):
        build_filetree(
            df_from_dicts(spark, FILES, []),
            edges(spark, layered_edges),
            warehouse,
            limits=PathLimits(max_paths=100_000),
        )


def test_unreachable_clique_does_not_count_towards_max_paths(spark, warehouse):
    chain = [f"n{n}" for n in range(12)]
    clique_edges = permutations([f"t{n}" for n in range(20)], 2)
    filetree = build_filetree(
        df_from_dicts(spark, FILES, [{"id": chain[-1]}]),
        edges(spark, [*pairwise(chain), *clique_edges]),
        warehouse,
        limits=PathLimits(max_paths=100_000),
    )
    assert collect_sorted_rows(filetree, "ids") == [
        (chain[: n + 1],) for n in range(12)
    ]


def test_file_with_many_users_and_parents_avoids_join_explosion(spark):
    # Joining the file's users to its parents would produce over two billion rows.
    n_users = 50_000
    home_folders = spark.range(n_users).selectExpr("concat('home', id) AS id")
    files = home_folders.union(spark.sql("SELECT 'handbook'")).selectExpr(
        "id", "id AS name", f"IF(id = 'handbook', NULL, '{FOLDER_TYPE}') AS mime_type"
    )
    parents = home_folders.selectExpr("'handbook' AS file_id", "id AS parent_id")
    user_files = home_folders.selectExpr(
        "id AS user_email", "explode(array(id, 'handbook')) AS id"
    )

    visible_files = user_visible_hierarchy(user_files, parents).where(
        "entry_id = user_email"
    )
    assert collect_sorted_rows(visible_files.groupBy("depth").count()) == [
        (0, n_users),
        (1, n_users),
    ]
    estimates = approx_folder_audience(files, parents, user_files).select(
        "audience_estimate"
    )
    assert collect_sorted_rows(estimates.distinct()) == [
        (pytest.approx(n_users, rel=0.03),)
    ]


def test_folder_report_is_sorted_by_size_descending(spark, odd_export, many_partitions):
    counts = [
        row.children_count for row in folders_by_size(spark, odd_export).collect()
    ]
    assert counts == sorted(counts, reverse=True)


def test_labels_are_sorted_by_code_point_with_nulls_last(
    spark, tmp_path, many_partitions
):
    names = ["", "B", "a", "a", "é", "ｚ", "😀", None]
    files = [{"id": str(n), "name": name} for n, name in enumerate(names)]
    actual = sort_path_labels(
        spark, write_export(tmp_path, {FILES: files[::-1]})
    ).collect()
    assert actual == [(file["id"], file["name"]) for file in files]


def test_path_listing_is_sorted_within_and_across_part_files(
    spark, odd_export, many_partitions
):
    parts = sorted(sorted_path_listing(spark, odd_export).inputFiles())
    lines = [
        row
        for part in parts
        for row in pq.read_table(Path(urlparse(part).path)).to_pylist()
    ]
    assert len(parts) > 1
    assert [line["line_no"] for line in lines] == list(range(1, len(lines) + 1))
    sort_keys = [(line["label"] is None, line["label"], line["id"]) for line in lines]
    assert sort_keys == sorted(sort_keys)
