import pytest

from foldersift import named
from foldersift.cli import main
from foldersift.operators.simple_paths import PathLimitError
from foldersift.reports.standard import FILES_BY_OWNER, PUBLIC_SENSITIVE_FILES
from foldersift.schemas import ACTIVITY, ACTIVITY_LOG, FILES, PERMISSIONS, USER_FILES
from foldersift.sources.landing import Landing
from foldersift.streaming.activity import CURRENT_VISIBILITY
from foldersift.streaming.upserts import UpsertTable
from tests.support.small_store import ANN, BOB, EXPECTED_FOLDER_PATHS
from tests.support.tables import entry, df_from_dicts, collect_sorted_rows, write_export


@pytest.fixture
def run(spark, warehouse, tmp_path_factory):
    """Run a CLI command on the test catalog. If ``result`` is true, return its output DataFrame."""

    def run_command(*args, result=False):
        output_path = str(tmp_path_factory.mktemp("output") / "rows")
        options = [
            "--catalog",
            warehouse.root,
            *(["--output", output_path] if result else []),
        ]
        main([*args, *options])
        return spark.read.parquet(output_path) if result else None

    return run_command


def test_crawl_then_list_with_field_mask_and_search_filter(
    run, warehouse, tmp_path, capsys
):
    landing_args = ["--landing", str(tmp_path / "landing")]
    fetch_args = ["--fetch", "tests.test_crawl:healthy_service", "--connections", "2"]
    user_args = ["--users", "ann", "bob", "--page-token", "ann=t1"]
    run("crawl", *landing_args, *fetch_args, *user_args, "--run-id", "1")
    assert capsys.readouterr().out.count("complete") == 2

    search = "id NOT LIKE '%t2' AND valid_time(modified_time) IS NULL"
    run(
        "list",
        *landing_args,
        "--users",
        "ann",
        "--fields",
        "id",
        "--search",
        search,
        "--strict",
    )
    assert collect_sorted_rows(warehouse.read(FILES), "id", "name") == [
        ("ann/t1", None)
    ]

    changes_df = run(
        "list", *landing_args, "--users", "ann", "--update-hierarchy", result=True
    )
    assert collect_sorted_rows(changes_df, "file_id", "change") == [
        ("ann/t1", "added"),
        ("ann/t2", "added"),
    ]


def test_audit_and_query_imported_catalog(run, warehouse, small_landing, tmp_path):
    landing_args = ["--landing", small_landing.folder]
    run(
        "import",
        write_export(tmp_path / "export", {FILES: [{"id": "gone", "db_id": 5}]}),
    )
    run("audit", *landing_args, "--name", "first")
    run("compact")
    assert len(warehouse.read(FILES).inputFiles()) == 1
    assert collect_sorted_rows(warehouse.read(FILES_BY_OWNER)) == [
        (None, 1),
        (ANN, 2),
        (BOB, 1),
    ]

    ops_subtree_sql = """SELECT DISTINCT file_id FROM filetree
        WHERE array_contains(path, (SELECT db_id FROM files WHERE name = 'Ops'))"""
    assert collect_sorted_rows(run("sql", ops_subtree_sql, result=True)) == [
        ("B",),
        ("C",),
        ("f1",),
    ]
    top_folder_df = run("query", "top_folders", "--set", "limit=1", result=True)
    assert collect_sorted_rows(top_folder_df, "label", "children_count") == [
        ("root > Team", 6)
    ]

    refresh_df = run("refresh", *landing_args, result=True)
    assert (PERMISSIONS.name, "deleted", 2) in collect_sorted_rows(refresh_df)
    changes_df = run("hierarchy", "--root-pattern", "0Aa%", "--changes", result=True)
    assert collect_sorted_rows(changes_df, "new_label") == [
        ("missing",),
        ("missing > renamed",),
    ] + [
        (f"root > Team > {subpath} > renamed",)
        for subpath in ("Ops > Shared", "Shared")
    ]


def test_refresh_can_update_hierarchy(run, small_landing):
    landing_args = ["--landing", small_landing.folder]
    run("list", *landing_args)
    run("hierarchy")
    changes_df = run("refresh", *landing_args, "--update-hierarchy", result=True)
    assert ("root > Team > Shared > renamed",) in collect_sorted_rows(
        changes_df, "new_label"
    )
    assert run("hierarchy", "--changes", result=True).isEmpty()


def test_audit_applies_keywords_and_path_limit(run, warehouse, small_landing):
    options = [
        "--landing",
        small_landing.folder,
        "--name",
        "own",
        "--keywords",
        "WORDS.t",
    ]
    with pytest.raises(PathLimitError):
        run("audit", *options, "--max-paths", "3")
    run("audit", *options)
    assert set(collect_sorted_rows(warehouse.read(PUBLIC_SENSITIVE_FILES), "id")) == {
        ("f1",)
    }


def test_crawl_planned_accounts(spark, run, warehouse, tmp_path):
    user_files = [
        {"id": "f", "user_email": user} for user in ("Ann@a.example", "eve@c.example")
    ]
    log = [entry(1, 0, actor="bob@B.example")]
    export = write_export(
        tmp_path / "export", {USER_FILES: user_files, ACTIVITY_LOG: log}
    )
    parameters = {"domains": '["a.example", "b.example"]', "tables_to": warehouse.root}
    named.run("plan_domain_listing", spark, export, parameters)

    options = [
        "--landing",
        str(tmp_path / "pages"),
        "--fetch",
        "tests.test_crawl:healthy_service",
    ]
    outcomes_df = run("crawl", "--planned", "--run-id", "7", *options, result=True)
    assert collect_sorted_rows(
        outcomes_df, "run_id", "user_ord", "user_email", "status"
    ) == [
        (7, 0, "bob@b.example", "complete"),
        (7, 1, "ann@a.example", "complete"),
    ]


def test_store_and_stream_audit_log(spark, run, warehouse):
    log_df = df_from_dicts(
        spark,
        ACTIVITY_LOG,
        [entry(1, 0, doc_title="old"), entry(2, 60, doc_title="new")],
    )
    landing_path = Landing.temporary(spark, ACTIVITY_LOG).deliver(log_df).folder
    landing_args = ["--landing", landing_path, "--landing-format", "parquet"]
    run("activities", *landing_args, "--start", "2024-03-01T01:00:00Z")
    run("stream", "visibility", *landing_args)
    assert collect_sorted_rows(warehouse.read(ACTIVITY), "entry_id") == [(2,)]
    assert collect_sorted_rows(
        UpsertTable(warehouse, CURRENT_VISIBILITY).read(), "doc_title"
    ) == [("new",)]
    assert collect_sorted_rows(
        run("query", "approx_active_reach", result=True), "day_actors"
    ) == [(1,)]


def test_missing_catalog_raises_instead_of_reading_as_empty(run):
    with pytest.raises(FileNotFoundError, match="no files table"):
        run("sql", "SELECT * FROM permissions")


def test_rejects_unknown_query_parameter(run):
    with pytest.raises(ValueError, match="takes \\['limit'\\]"):
        run("query", "top_folders", "--set", "size=1")


def test_query_subtree_via_command_and_sql(run, small_landing):
    landing_args = ["--landing", small_landing.folder]
    run("list", *landing_args, "--users", ANN)
    run("hierarchy")
    with pytest.raises(FileNotFoundError, match="without its index"):
        run("subtree", "B")
    run("hierarchy", "--index")
    run("list", *landing_args)
    run("hierarchy", "--update")

    subtree_rows = collect_sorted_rows(
        run("subtree", "C", result=True), "file_id", "label"
    )
    assert subtree_rows == [
        row for row in EXPECTED_FOLDER_PATHS if "Shared" in (row[1] or "")
    ]
    view_df = run(
        "sql", "SELECT file_id, label FROM shared", "--subtree", "shared=C", result=True
    )
    assert collect_sorted_rows(view_df) == subtree_rows

    audit_df = run("audit-folders", "N", "gone", "--keywords", "notes", result=True)
    assert collect_sorted_rows(
        audit_df.where("report = 'sensitive'"), "folder_id", "subject"
    ) == [("N", "f3")]
