from itertools import pairwise

from foldersift.hierarchy.migration import PLANNED_SHORTCUTS, planned_tree
from foldersift.plans.queries import plan_tree_migration
from foldersift.schemas import FILES, PARENTS
from tests.support.tables import df_from_dicts, collect_sorted_rows, write_export


def make_edge_rows(edges):
    return [{"parent_id": parent, "file_id": child} for parent, child in edges]


def test_migration_plan_assigns_primary_parents_names_and_shortcuts(
    spark, tmp_path, warehouse
):
    names = {
        "": "Top",
        "b": "a/b",
        "c": "A~B",
        "d": "..",
        "e": None,
        "r1": "top",
        "r2": "a_b~2",
    }
    edges = [
        ("", "b"),
        ("", "c"),
        ("b", "c"),
        ("c", "d"),
        ("b", "d"),
        ("b", "e"),
        ("e", "e"),
    ]
    edges += [("r1", "r2"), ("r2", "r1"), ("r1", "d"), ("b", "no such file")]
    files = [{"id": file_id, "name": name} for file_id, name in names.items()]
    export = write_export(
        tmp_path / "export", {FILES: files, PARENTS: make_edge_rows(edges)}
    )
    assert collect_sorted_rows(
        plan_tree_migration(spark, export, tables_to=warehouse.root)
    ) == [
        ("", None, "Top", "Top", 1, 0),
        ("b", "", "a_b", "Top/a_b", 2, 0),
        ("c", "", "A_B~2", "Top/A_B~2", 2, 1),
        ("d", "b", "untitled", "Top/a_b/untitled", 3, 2),
        ("e", "b", "untitled~2", "Top/a_b/untitled~2", 3, 1),
        ("r1", None, "top~2", "top~2", 1, 1),
        ("r2", None, "a_b_2", "a_b_2", 1, 1),
    ]
    assert collect_sorted_rows(warehouse.read(PLANNED_SHORTCUTS)) == [
        ("c", "b", "Top/A_B~2", "Top/a_b"),
        ("d", "c", "Top/a_b/untitled", "Top/A_B~2"),
        ("d", "r1", "Top/a_b/untitled", "top~2"),
        ("e", "e", "Top/a_b/untitled~2", "Top/a_b/untitled~2"),
        ("r1", "r2", "top~2", "a_b_2"),
        ("r2", "r1", "a_b_2", "top~2"),
    ]


def test_dag_with_exponentially_many_paths_is_planned_in_few_iterations(
    spark, saved_rows
):
    levels = [(f"x{n:03}", f"y{n:03}") for n in range(200)]
    edges = [
        (a, b)
        for parents, children in pairwise(levels)
        for a in parents
        for b in children
    ]
    files_df = df_from_dicts(
        spark, FILES, [{"id": node, "name": "n"} for node in levels[-1]]
    )
    planned_df = planned_tree(
        files_df, df_from_dicts(spark, PARENTS, make_edge_rows(edges))
    )
    primary_parents = [None, *(left for left, _ in levels)]
    expected = [
        (node, primary_parents[n], n + 1)
        for n, level in enumerate(levels)
        for node in level
    ]
    assert collect_sorted_rows(planned_df, "id", "home_id", "depth") == sorted(expected)
    assert len(saved_rows) < 30
