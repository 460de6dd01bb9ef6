"""Test incremental hierarchy and subtree index updates against a pure-Python graph traversal."""

import random
from itertools import pairwise

import pytest
from foldersift.operators.simple_paths import PathLimitError, PathLimits
from foldersift.plans import hierarchy_update, subtrees
from foldersift.plans.catalog_sql import run_sql
from foldersift.plans.folder_audit import audit_folders
from foldersift.plans.hierarchy import rebuild_hierarchy
from foldersift.plans.hierarchy_update import update_hierarchy
from foldersift.plans.subtrees import (
    PATH_RANGES,
    SUBTREES,
    get_subtree_paths,
    get_subtree_paths_by_folder,
)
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
from foldersift.sources.snapshot import LookupKeys
from foldersift.sources.warehouse import Warehouse
from tests.support.graphs import all_simple_paths
from tests.support.large_store import file_id, populate_catalog
from tests.support.tables import (
    assert_same_rows,
    df_from_dicts,
    page,
    collect_sorted_rows,
)

LARGE_ROW_COUNT = 600_000


class MirroredCatalog:
    """A catalog with an in-memory copy of its ``names`` and ``(parent, child)`` ``edges``."""

    def __init__(self, catalog, names, edges):
        self.catalog = catalog
        self.names = dict(names)
        self.edges = set(edges)
        self.save()
        rebuild_hierarchy(catalog, indexed=True)
        self.known = self.labels()

    def save(self):
        files = [{"id": node_id, "name": name} for node_id, name in self.names.items()]
        edges = [
            {"parent_id": parent, "file_id": child} for parent, child in self.edges
        ]
        for table, rows in ((FILES, files), (PARENTS, edges)):
            self.catalog.replace(table, df_from_dicts(self.catalog.spark, table, rows))

    def nodes(self):
        return {parent: "missing" for parent, _ in self.edges} | self.names

    def labels(self):
        nodes, labels = self.nodes(), {}
        edges = [edge for edge in self.edges if edge[1] in nodes]
        for root in nodes.keys() - {child for _, child in edges}:
            for path in all_simple_paths(edges, [root]):
                names = [
                    nodes[node_id] for node_id in path if nodes[node_id] is not None
                ]
                labels[tuple(path)] = " > ".join(names) if names else None
        return labels

    def update(self):
        """Save the changes, update the hierarchy, and verify the change report and all tables."""
        self.save()
        old, new = self.known, self.labels()
        change_types = {
            (False, True): "added",
            (True, False): "removed",
            (True, True): "relabelled",
        }
        expected_changes = [
            (
                ids[-1],
                ".".join(ids),
                change_types[ids in old, ids in new],
                old.get(ids),
                new.get(ids),
            )
            for ids in {ids for ids, _ in old.items() ^ new.items()}
        ]
        assert_same_rows(
            collect_sorted_rows(update_hierarchy(self.catalog)), expected_changes
        )
        self.known = new
        self.check()

    def check(self):
        read = self.catalog.snapshot().read
        parent_ids = {parent for parent, _ in self.edges}
        nodes = collect_sorted_rows(read(NODES))
        db_ids = {node[0]: node[2] for node in nodes}
        assert len(set(db_ids.values()) - {None}) == len(nodes)
        assert nodes == sorted(
            (
                node_id,
                name,
                db_ids[node_id],
                node_id not in self.names,
                node_id in parent_ids,
            )
            for node_id, name in self.nodes().items()
        )
        assert collect_sorted_rows(read(FILETREE)) == sorted(
            (
                path[-1],
                [db_ids[node_id] for node_id in path],
                list(path),
                label,
                path[-1] in parent_ids,
            )
            for path, label in self.known.items()
        )
        assert_same_rows(
            collect_sorted_rows(read(PATH_NAMES)),
            [(p[-1], self.known[p]) for p in self.known],
        )
        assert collect_sorted_rows(read(CHILDREN), "parent_id", "file_id") == sorted(
            self.edges
        )

        entries = read(SUBTREES).collect()
        assert_same_rows(
            [(tuple(row.ids), row.label) for row in entries], self.known.items()
        )
        assert collect_sorted_rows(read(PATH_RANGES)) == collect_sorted_rows(
            read(SUBTREES), *PATH_RANGES.columns
        )
        assert len({row.range_start for row in entries}) == len(entries)
        intervals = [(row.ids, row.range_start, row.range_end) for row in entries]
        for (ids, start, end), entry in zip(intervals, entries, strict=True):
            nested = [interval for interval in intervals if start <= interval[1] <= end]
            assert nested == [
                interval for interval in intervals if interval[0][: len(ids)] == ids
            ]
            assert (
                len(nested) == entry.path_count
                and max(interval[2] for interval in nested) <= end
            )


@pytest.fixture
def never_rebuilt(monkeypatch):
    monkeypatch.setattr(hierarchy_update, "rebuild", None)
    monkeypatch.setattr(subtrees, "build_index", None)


@pytest.fixture(scope="module")
def large(spark, tmp_path_factory):
    catalog = Warehouse(spark, tmp_path_factory.mktemp("large"), bucket_rows=20_000)
    rebuild_hierarchy(
        populate_catalog(catalog, LARGE_ROW_COUNT, FILES, PARENTS), indexed=True
    )
    return catalog


def test_random_updates_to_small_cyclic_graphs_match_reference_traversal(
    spark, tmp_path, never_rebuilt
):
    rng = random.Random(0)
    subgraphs = [[f"{n}/{letter}" for letter in "abcdefg"] for n in range(70)]

    def sample_names(max_count):
        sampled = (
            n
            for subgraph in subgraphs
            for n in rng.sample(subgraph, rng.randint(0, max_count))
        )
        return {node: rng.choice(["x", "y", "", "missing", None]) for node in sampled}

    def sample_edges(max_count):
        draws = (
            subgraph for subgraph in subgraphs for _ in range(rng.randint(0, max_count))
        )
        return {tuple(rng.choices(subgraph, k=2)) for subgraph in draws}

    store = MirroredCatalog(
        Warehouse(spark, tmp_path, bucket_rows=100), sample_names(7), sample_edges(10)
    )
    store.check()
    for _ in range(3):
        store.edges -= set(rng.sample(sorted(store.edges), 40))
        store.edges |= sample_edges(1)
        store.names = {
            n: name for n, name in store.names.items() if rng.random() > 0.05
        }
        store.names |= sample_names(1)
        store.update()
    store.update()


def test_update_handles_deep_folder_rename_and_newly_reachable_cycle(
    warehouse, never_rebuilt
):
    chain = [f"c{n}" for n in range(60)]
    cycle = [f"r{n}" for n in range(6)]
    edges = [
        *pairwise(chain),
        *pairwise([*cycle, "r0"]),
        *((node_id, f"{node_id}.f") for node_id in chain),
    ]
    store = MirroredCatalog(warehouse, {child: child for _, child in edges}, edges)
    store.names["c1"] = "renamed"
    store.edges.add(("c50", "r2"))
    store.update()


def test_update_handles_deep_folder_rename_without_index(spark, warehouse, monkeypatch):
    chain = [f"c{n}" for n in range(40)]
    edges = [
        {"parent_id": parent, "file_id": child} for parent, child in pairwise(chain)
    ]
    warehouse.append(
        FILES, df_from_dicts(spark, FILES, [{"id": node_id} for node_id in chain[1:]])
    )
    warehouse.append(PARENTS, df_from_dicts(spark, PARENTS, edges))
    rebuild_hierarchy(warehouse)
    monkeypatch.setattr(hierarchy_update, "rebuild", None)
    warehouse.append(FILES, df_from_dicts(spark, FILES, [{"id": "c0", "name": "top"}]))
    update_hierarchy(warehouse)
    assert collect_sorted_rows(warehouse.read(PATH_NAMES)) == sorted(
        (node_id, "top") for node_id in chain
    )


def test_index_is_renumbered_when_folder_range_is_exhausted(warehouse, monkeypatch):
    monkeypatch.setattr("foldersift.hierarchy.intervals._SHARE", 2**60)
    store = MirroredCatalog(warehouse, {"a": "a"}, [])
    for parent, child in pairwise("abcd"):
        store.names[child] = child
        store.edges.add((parent, child))
        store.update()
    assert min(collect_sorted_rows(warehouse.read(SUBTREES), "spare"))[0] > 2**50


def test_failed_update_commits_nothing_and_retry_succeeds(warehouse, stop_once_at):
    store = MirroredCatalog(warehouse, {"a": "a", "b": "b"}, [])
    store.edges.add(("a", "b"))
    store.save()
    version_before = warehouse.snapshot().number
    with pytest.raises(PathLimitError, match="deeper than 1"):
        update_hierarchy(warehouse, limits=PathLimits(max_depth=1))
    stop_once_at(PATH_NAMES.name)
    with pytest.raises(InterruptedError):
        update_hierarchy(warehouse)
    assert warehouse.snapshot().number == version_before
    store.update()


def test_db_id_collision_triggers_full_rebuild(spark, warehouse):
    store = MirroredCatalog(warehouse, {"a": "a"}, [])
    warehouse.append(
        FILES, df_from_dicts(spark, FILES, [{"id": "b", "name": "b", "db_id": 1}])
    )
    assert collect_sorted_rows(update_hierarchy(warehouse), "file_id", "change") == [
        ("b", "added")
    ]
    store.names["b"] = store.known["b",] = "b"
    store.check()


def test_subtree_lookup_handles_folder_with_many_paths(warehouse):
    edges = [("shared", "f"), *((f"home{n}", "shared") for n in range(300))]
    store = MirroredCatalog(warehouse, {"shared": "s", "f": "f"}, edges)
    for folder in ("shared", "home7", "f", "home", "unknown"):
        actual = collect_sorted_rows(
            get_subtree_paths(warehouse.snapshot(), folder), "ids"
        )
        assert actual == sorted((list(path),) for path in store.known if folder in path)


def test_small_subtree_lookup_scans_small_fraction_of_index(spark, large, traffic):
    snapshot = large.snapshot()
    folder = file_id(4321)
    results = []
    bounds_sql = (
        f"SELECT range_start, range_end FROM path_ranges WHERE file_id = '{folder}'"
    )
    start, end = run_sql(bounds_sql, snapshot, snapshot).first()
    range_sql = (
        f"SELECT file_id FROM subtrees WHERE range_start BETWEEN {start} AND {end}"
    )
    index_bytes = Location(spark, large.folder(SUBTREES)).size()
    lookups = {
        0.02: lambda: get_subtree_paths(snapshot, folder),
        0.1: lambda: run_sql(range_sql, snapshot, snapshot),
    }
    for max_fraction, lookup in lookups.items():
        bytes_read, _ = traffic(
            lambda lookup=lookup: results.append(
                collect_sorted_rows(lookup(), "file_id")
            )
        )
        assert 0 < bytes_read < max_fraction * index_bytes
    expected = snapshot.read(FILETREE).where(f"array_contains(ids, '{folder}')")
    assert (
        results == [collect_sorted_rows(expected, "file_id")] * 2
        and len(results[0]) == 111
    )


def test_batch_lookup_of_nested_folders_matches_prefix_join_and_prunes_files(
    spark, large
):
    folder_ids = [file_id(n) for n in (432, *range(4320, 4350), *range(43_200, 43_500))]
    actual = get_subtree_paths_by_folder(
        large.snapshot(), LookupKeys.of(spark, folder_ids)
    )
    ancestors = large.read(FILETREE).selectExpr("explode(ids) AS folder_id", "file_id")
    assert collect_sorted_rows(actual, *ancestors.columns) == collect_sorted_rows(
        ancestors.where(ancestors.folder_id.isin(folder_ids))
    )
    index_files = set(large.read(SUBTREES).inputFiles())
    assert 0 < len(index_files.intersection(actual.inputFiles())) < len(index_files) / 8


def test_small_folder_audit_scans_small_fraction_of_catalog(
    spark, large, warehouse, traffic
):
    folder_keys = LookupKeys.of(spark, [file_id(4321)])
    results = []
    grants = spark.range(1, LARGE_ROW_COUNT + 1).selectExpr(
        "md5(string(id)) AS file_id",
        "'g' AS id",
        "'anyone' AS perm_type",
        "'owner' AS role",
    )
    transaction = large.begin()
    transaction.replace(
        PERMISSIONS, grants.unionByName(large.read(PERMISSIONS), True), LARGE_ROW_COUNT
    )
    bytes_read, _ = traffic(
        lambda: results.append(
            audit_folders(transaction.view, folder_keys, warehouse, ["file"])
        )
    )
    assert collect_sorted_rows(results[0], "report", "amount") == [
        ("owners", 111),
        *[("sensitive", None)] * 111,
    ]
    # As during a load, each key lookup reads one page plus read-ahead from each of the two tables.
    assert (
        0 < bytes_read < 111 * 2 * 200_000 < 0.15 * Location(spark, large.root).size()
    )
