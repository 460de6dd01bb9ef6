"""Update the stored hierarchy incrementally, at a cost proportional to the changes.

The hierarchy records its source commit, so the changed files and edges are those in the segments
written since. The *affected nodes* are the changed nodes and their descendants. No path to an
unaffected node passes through them, so the stored paths of their unaffected parents remain valid,
and only the affected nodes are expanded from those paths. Every table is read through its index;
new rows are appended, and old rows are logically deleted without being rewritten.
"""

import logging
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldersift.functions.paths import path_to_text
from foldersift.hierarchy.nodes import ROOT_PATTERN, placeholder_name
from foldersift.hierarchy.tree import FolderTree
from foldersift.operators.joins import skew_join, union_by_name
from foldersift.operators.ordered import number_rows
from foldersift.operators.simple_paths import DEFAULT_LIMITS, PathLimits
from foldersift.plans.hierarchy import (
    TRUNK_DEPTH_PROPERTY,
    BUILD_STATE_PROPERTY,
    BuildState,
    rebuild,
)
from foldersift.plans.subtrees import (
    SUBTREES,
    get_subtree_paths_by_folder,
    update_index,
)
from foldersift.schemas import CHILDREN, FILES, FILETREE, NODES, PARENTS, PATH_NAMES
from foldersift.session import run_concurrently
from foldersift.sources.scratch import save_with_metrics, stage
from foldersift.sources.snapshot import ChangeSet, LookupKeys, Snapshot
from foldersift.sources.transaction import Transaction
from foldersift.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

# Affected nodes are found breadth-first. Past the first threshold, all remaining levels are read
# from the stored paths at once. Only folders with no stored path can exceed the second.
_LEVELS_BEFORE_PATH_LOOKUP = 3
_MAX_LEVELS = 32


class _RebuildRequiredError(Exception):
    """Raised when the changes are better handled by a full rebuild."""


def update_hierarchy(
    catalog: Warehouse,
    root_pattern: str = ROOT_PATTERN,
    limits: PathLimits = DEFAULT_LIMITS,
) -> DataFrame:
    """Update the tables to match the result of a full rebuild, and return the changed paths.

    Applies all loads and refreshes by any writer since the last build or update. Falls back to a
    rebuild if the hierarchy is missing or was built from other tables or with another pattern.
    """
    return catalog.transact(
        partial(_update_or_rebuild, pattern=root_pattern, limits=limits)
    )


def _update_or_rebuild(
    transaction: Transaction, pattern: str, limits: PathLimits
) -> DataFrame:
    state = transaction.base.notes.get(BUILD_STATE_PROPERTY)
    if state and state["root_pattern"] == pattern:
        try:
            return _update_incrementally(transaction, BuildState(**state), limits)
        except _RebuildRequiredError as reason:
            logger.info("Rebuilding the hierarchy, because %s", reason)
    return rebuild(transaction, pattern, limits)


def _update_incrementally(
    transaction: Transaction, state: BuildState, limits: PathLimits
) -> DataFrame:
    transaction.guard(NODES, FILETREE, CHILDREN, SUBTREES)
    snapshot = transaction.base
    previous_snapshot = transaction.commits.numbered(state.commit)
    files = snapshot.changes_since(previous_snapshot, FILES, "id", "name", "db_id")
    edges = snapshot.changes_since(previous_snapshot, PARENTS, *PARENTS.key)
    transaction.delete(
        CHILDREN, edges.rows.where("NOT is_added").drop("is_added"), edges.removed
    )

    (changed_nodes, node_metrics), _ = run_concurrently(
        snapshot.spark,
        [
            partial(
                _find_changed_nodes, transaction.view, files, edges, state.root_pattern
            ),
            partial(
                transaction.append, CHILDREN, edges.rows.where("is_added"), edges.count
            ),
        ],
    )
    affected_keys, _ = run_concurrently(
        snapshot.spark,
        [
            partial(_find_affected_ids, transaction.view, changed_nodes, node_metrics),
            partial(
                _store_nodes,
                transaction,
                changed_nodes,
                node_metrics,
                state.highest_db_id,
            ),
        ],
    )
    paths, path_metrics = _diff_paths(
        transaction.view, affected_keys, bool(node_metrics["inner"]), limits
    )
    path_count = state.path_count + path_metrics["fresh"] - path_metrics["stale"]
    limits.check(
        path_metrics["depth"],
        path_count,
        snapshot.row_count(PARENTS) + snapshot.row_count(FILES),
    )
    _store_paths(transaction, paths, path_metrics)

    highest_db_id = state.highest_db_id + node_metrics["unnumbered"]
    state = state._replace(
        commit=snapshot.number, highest_db_id=highest_db_id, path_count=path_count
    )
    transaction.note(BUILD_STATE_PROPERTY, state._asdict())
    transaction.note(
        TRUNK_DEPTH_PROPERTY,
        max(snapshot.notes[TRUNK_DEPTH_PROPERTY], path_metrics["depth"]),
    )
    change_type = "IF(old IS NULL, 'added', IF(new IS NULL, 'removed', 'relabelled'))"
    return _filter_visible_changes(paths).select(
        F.col("id").alias("file_id"),
        path_to_text("ids").alias("id_path"),
        F.expr(change_type).alias("change"),
        *(F.col(f"{side}.label").alias(f"{side}_label") for side in ("old", "new")),
    )


def _find_changed_nodes(
    tables: Snapshot, files: ChangeSet, edges: ChangeSet, root_pattern: str
) -> tuple[DataFrame, dict[str, int]]:
    """Return ``(id, old, new)`` for each node whose row or parents changed, with metrics.

    ``old`` is null for added nodes, and ``new`` is null for removed nodes.
    """
    sources = [
        files.rows.select("id"),
        edges.rows.selectExpr("file_id AS id", "true AS has_moved"),
        edges.rows.selectExpr("parent_id AS id", "is_added AS has_child"),
    ]
    candidate_keys = LookupKeys(
        union_by_name(sources).select("id"), files.count + 2 * edges.count
    )
    if edges.removed:
        former_parent_keys = LookupKeys(
            edges.rows.where("NOT is_added").select("parent_id"), edges.removed
        )
        sources.append(
            tables.lookup(CHILDREN, former_parent_keys).selectExpr(
                "parent_id id", "true has_child"
            )
        )
    sources += [
        tables.lookup(FILES, candidate_keys).select(
            "id", F.struct("name", "db_id").alias("file")
        ),
        tables.lookup(NODES, candidate_keys).select(
            "id", F.struct(*NODES.value_columns).alias("old")
        ),
    ]
    candidates = union_by_name(sources)
    candidates = candidates.groupBy("id").agg(
        *(F.max(name).alias(name) for name in candidates.columns[1:])
    )

    is_stored = F.isnotnull("file")
    in_trunk = F.coalesce("has_child", "old.in_trunk", F.lit(False))
    name = F.when(is_stored, F.col("file.name")).otherwise(
        placeholder_name(root_pattern)
    )
    node = F.struct(
        name.alias("name"),
        F.coalesce("file.db_id", "old.db_id").alias("db_id"),
        (~is_stored).alias("is_placeholder"),
        in_trunk.alias("in_trunk"),
    )
    changed = candidates.withColumn("new", F.when(is_stored | in_trunk, node)).where(
        "NOT old <=> new OR has_moved AND new IS NOT NULL"
    )
    changed_nodes, metrics = save_with_metrics(
        changed.select("id", "old", "new"),
        stage,
        count="count(*)",
        inner="count_if(new.in_trunk)",
        stale="count_if(old IS NOT NULL AND NOT old <=> new)",
        unnumbered="count(new) - count(new.db_id)",
        renumbered="count_if(new.db_id IS NOT NULL AND NOT new.db_id <=> old.db_id)",
    )
    if metrics["renumbered"]:
        raise _RebuildRequiredError("files have come with numbers of their own")
    return changed_nodes, metrics


def _store_nodes(
    transaction: Transaction, seeds: DataFrame, sown: dict[str, int], highest_db_id: int
) -> None:
    changed = seeds.where("NOT old <=> new")
    transaction.delete(
        NODES, changed.where("old IS NOT NULL").select("id"), sown["stale"]
    )
    nodes = changed.where("new IS NOT NULL").select("id", "new.*")
    sort_columns = ["is_placeholder", "id"]
    unnumbered = nodes.where("db_id IS NULL")
    numbered = number_rows(
        unnumbered, sort_columns, "db_id", highest_db_id + 1, sown["unnumbered"]
    )
    transaction.append(
        NODES, nodes.where("db_id IS NOT NULL").unionByName(numbered), sown["count"]
    )


def _find_affected_ids(
    tables: Snapshot, seeds: DataFrame, sown: dict[str, int]
) -> LookupKeys:
    """Return the ids of the changed nodes and all their descendants.

    ``seeds`` and ``sown`` are the rows and metrics returned by :func:`_find_changed_nodes`.
    """
    ids, count = seeds.select("id"), sown["count"]
    frontier = LookupKeys(seeds.where("new.in_trunk").select("id"), sown["inner"])
    for level in range(_MAX_LEVELS):
        if not frontier.count:
            return LookupKeys(ids, count)
        descendants = tables.lookup(CHILDREN, frontier).selectExpr("file_id AS id")
        if level == _LEVELS_BEFORE_PATH_LOOKUP:
            descendants = descendants.union(_find_stored_descendants(tables, frontier))
        unvisited = LookupKeys(ids, count).exclude(descendants, "id").distinct()
        unvisited, metrics = save_with_metrics(unvisited, stage, count="count(*)")
        frontier = LookupKeys(unvisited, metrics["count"])
        ids = ids.union(unvisited)
        count = count + metrics["count"]
    raise _RebuildRequiredError("a long chain of folders without a path has changed")


def _find_stored_descendants(tables: Snapshot, folder_keys: LookupKeys) -> DataFrame:
    """Return the folders' descendant ids from the stored paths. Leaf nodes may be omitted."""
    if tables.has(SUBTREES):
        return get_subtree_paths_by_folder(tables, folder_keys).select("file_id")
    trunk = (
        tables.read(FILETREE)
        .where("in_trunk")
        .selectExpr("file_id", "explode(ids) AS above")
    )
    return folder_keys.keep(trunk, "above").select("file_id")


def _diff_paths(
    tables: Snapshot, affected_keys: LookupKeys, has_folders: bool, limits: PathLimits
) -> tuple[DataFrame, dict[str, int]]:
    """Return ``(id, ids, old, new)`` for the affected nodes' old and new paths, with metrics."""

    def lookup_paths(keys: LookupKeys) -> DataFrame:
        return tables.lookup(FILETREE, keys).withColumnRenamed("file_id", "id")

    def nest_values(paths: DataFrame, alias: str) -> DataFrame:
        return paths.select(
            "id", "ids", F.struct("path", "label", "in_trunk").alias(alias)
        )

    def lookup_edges_and_parent_paths() -> tuple[DataFrame, DataFrame]:
        edges, metrics = save_with_metrics(
            tables.lookup(PARENTS, affected_keys), stage, count="count(*)"
        )
        unaffected_parents = LookupKeys(
            affected_keys.exclude(edges.select("parent_id"), "parent_id"),
            metrics["count"],
        )
        return edges, stage(
            lookup_paths(unaffected_parents).where("in_trunk").drop("in_trunk")
        )

    nodes, edges_and_parent_paths, old_paths = run_concurrently(
        tables.spark,
        [
            lambda: stage(tables.lookup(NODES, affected_keys)),
            lookup_edges_and_parent_paths,
            lambda: stage(lookup_paths(affected_keys)),
        ],
    )
    tree = FolderTree(nodes, *edges_and_parent_paths)
    if has_folders:
        tree = tree.grown(tree.nodes.where("in_trunk"), limits)
    return save_with_metrics(
        nest_values(old_paths, "old").join(
            nest_values(tree.paths(), "new"), ["id", "ids"], "full"
        ),
        stage,
        stale="count_if(old IS NOT NULL AND NOT old <=> new)",
        fresh="count_if(new IS NOT NULL AND NOT old <=> new)",
        depth="coalesce(max(IF(new IS NULL, 0, size(ids))), 0)",
        longest="coalesce(max(size(ids)), 0)",
    )


def _store_paths(
    transaction: Transaction, paths: DataFrame, seen: dict[str, int]
) -> None:
    deletes = paths.where("old IS NOT NULL AND NOT old <=> new")
    inserts = paths.where("new IS NOT NULL AND NOT old <=> new")

    def store_filetree() -> None:
        transaction.delete(
            FILETREE, deletes.selectExpr("id AS file_id", "old.path"), seen["stale"]
        )
        rows = inserts.selectExpr("id AS file_id", "ids", "new.*")
        transaction.append(FILETREE, rows, seen["fresh"])

    def store_path_names() -> None:
        # Labels have no per-path key, so delete all of a file's labels and reinsert unchanged ones.
        transaction.delete(PATH_NAMES, deletes.select("id"), seen["stale"])
        label_inserts = inserts
        if seen["stale"]:
            unchanged = paths.where("old <=> new")
            label_inserts = inserts.union(
                skew_join(unchanged, deletes.select("id").distinct(), "id")
            )
        transaction.append(
            PATH_NAMES, label_inserts.select("id", "new.label"), seen["fresh"]
        )

    writes = [store_filetree, store_path_names]
    if transaction.base.has(SUBTREES):
        path_count_delta = "int(new IS NOT NULL) - int(old IS NOT NULL) AS growth"
        changes = _filter_visible_changes(paths).selectExpr(
            "ids", "new.label", path_count_delta
        )
        count = seen["stale"] + seen["fresh"]
        writes.append(
            partial(update_index, transaction, changes, count, seen["longest"])
        )
    if seen["stale"] or seen["fresh"]:
        run_concurrently(paths.sparkSession, writes)


def _filter_visible_changes(paths: DataFrame) -> DataFrame:
    return paths.where("old IS NULL OR new IS NULL OR NOT old.label <=> new.label")
