"""Build the hierarchy tables: ``nodes``, ``filetree``, ``path_names`` and the subtree index.

All tables are committed atomically, so readers never see a partial build, even after a failure.
"""

from collections.abc import Collection
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from foldersift.hierarchy.listings import path_changes
from foldersift.hierarchy.nodes import (
    ROOT_PATTERN,
    assign_db_id,
    distinct_parents,
    get_parentless_nodes,
    with_placeholders,
)
from foldersift.hierarchy.tree import FolderTree
from foldersift.operators.joins import union_by_name
from foldersift.operators.simple_paths import DEFAULT_LIMITS, PathLimits
from foldersift.plans.subtrees import SUBTREES, build_index
from foldersift.schemas import (
    CHILDREN,
    FILES,
    FILETREE,
    NODES,
    PARENTS,
    PATH_NAMES,
    Table,
)
from foldersift.session import run_concurrently
from foldersift.sources.layout import WriteDistribution
from foldersift.sources.scratch import checkpoint
from foldersift.sources.snapshot import Snapshot
from foldersift.sources.transaction import Transaction
from foldersift.sources.warehouse import Warehouse

BUILD_STATE_PROPERTY = "hierarchy.origin"
TRUNK_DEPTH_PROPERTY = "hierarchy.trunk_depth"

_NODE_COLUMNS = ("id", "name", "db_id", "is_placeholder")


class BuildState(NamedTuple):
    """State for incremental updates, including the source ``commit`` the hierarchy reflects."""

    commit: int
    root_pattern: str
    highest_db_id: int
    path_count: int


def build_filetree(
    files: DataFrame,
    parents: DataFrame,
    warehouse: Warehouse,
    root_pattern: str = ROOT_PATTERN,
    limits: PathLimits = DEFAULT_LIMITS,
) -> DataFrame:
    """Overwrite ``nodes`` and ``filetree`` and return ``filetree``. The inputs are not modified.

    Each node's ``db_id`` is stable across builds. ``path_names`` and the subtree index are also
    rebuilt if they exist. If a limit is exceeded, the build fails and no table is changed.
    """
    warehouse.transact(
        lambda txn: _replace_hierarchy(txn, files, parents, root_pattern, limits)
    )
    return warehouse.read(FILETREE)


def build_hierarchy(
    files: DataFrame,
    parents: DataFrame,
    warehouse: Warehouse,
    root_pattern: str = ROOT_PATTERN,
    limits: PathLimits = DEFAULT_LIMITS,
    indexed: bool = False,
) -> DataFrame:
    """Like :func:`build_filetree`, plus ``path_names`` and, if ``indexed``, the subtree index.

    Returns the paths that changed since the previous build. This diff is evaluated lazily.
    """
    extra_tables = [PATH_NAMES, SUBTREES] if indexed else [PATH_NAMES]
    return warehouse.transact(
        lambda txn: _replace_hierarchy(
            txn, files, parents, root_pattern, limits, extra_tables
        )
    )


def rebuild_hierarchy(
    catalog: Warehouse,
    root_pattern: str = ROOT_PATTERN,
    limits: PathLimits = DEFAULT_LIMITS,
    indexed: bool = False,
) -> DataFrame:
    """Run :func:`build_hierarchy` on the catalog's own tables, enabling incremental updates."""
    return catalog.transact(lambda txn: rebuild(txn, root_pattern, limits, indexed))


def rebuild(
    transaction: Transaction,
    root_pattern: str,
    limits: PathLimits,
    indexed: bool = False,
) -> DataFrame:
    """Perform the writes of :func:`rebuild_hierarchy` in an existing transaction."""
    snapshot = transaction.base
    extra_tables = [PATH_NAMES, SUBTREES] if indexed else [PATH_NAMES]
    files = snapshot.read(FILES)
    parents = snapshot.read(PARENTS)
    changes, _ = run_concurrently(
        snapshot.spark,
        [
            partial(
                _replace_hierarchy,
                transaction,
                files,
                parents,
                root_pattern,
                limits,
                extra_tables,
                is_own=True,
            ),
            partial(
                transaction.replace, CHILDREN, parents, snapshot.row_count(PARENTS)
            ),
        ],
    )
    return changes


def read_folder_tree(catalog: Snapshot) -> FolderTree:
    """Read the catalog's folder tree. The hierarchy must have been built after the last load."""
    if not catalog.has(FILETREE):
        raise FileNotFoundError(f"There is no {FILETREE.name} table in {catalog.root}")
    files = catalog.read(FILES).withColumn("is_placeholder", F.lit(False))
    # A literal flag lets Spark prune the nodes scan from queries that exclude placeholders.
    placeholders = _select_placeholders(catalog.read(NODES)).withColumn(
        "is_placeholder", F.lit(True)
    )
    nodes = union_by_name([files, placeholders])
    depth = catalog.notes.get(TRUNK_DEPTH_PROPERTY)
    return FolderTree(nodes, catalog.read(PARENTS), _read_trunk_paths(catalog), depth)


def attach_db_ids(files: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return files and placeholders with their ``db_id`` (null for files added since the build)."""
    db_ids = nodes.select("id", "db_id")
    backfilled = files.where("db_id IS NULL").drop("db_id").join(db_ids, "id", "left")
    parts = [files.where("db_id IS NOT NULL"), backfilled, _select_placeholders(nodes)]
    return union_by_name(parts).fillna(False, "is_placeholder")


def _replace_hierarchy(
    transaction: Transaction,
    files: DataFrame,
    parents: DataFrame,
    root_pattern: str,
    limits: PathLimits,
    wanted: Collection[Table] = (),
    is_own: bool = False,
) -> DataFrame:
    """Overwrite the hierarchy. ``is_own`` marks catalog inputs, enabling incremental updates."""
    transaction.guard(NODES, FILETREE, SUBTREES)
    nodes, highest_db_id = _assign_node_ids(transaction, files, parents, root_pattern)
    roots = checkpoint(get_parentless_nodes(nodes, parents))
    in_trunk = F.col("in_trunk")
    tree = FolderTree.numbered(
        nodes, parents, limits, nodes.where(in_trunk), roots.where(in_trunk)
    ).checked(limits)
    trunk = tree.trunk.withColumn("in_trunk", F.lit(True))
    paths = union_by_name(
        [trunk, tree.paths(nodes.where(~in_trunk), roots.where(~in_trunk))]
    )
    node_count = transaction.view.row_count(NODES)
    transaction.replace(FILETREE, paths.withColumnRenamed("id", "file_id"), node_count)

    new_paths = _read_paths(transaction.view)
    optional_writes = {
        # The stored paths are already bucketed by the same id, so sorting is enough.
        PATH_NAMES: partial(
            transaction.replace,
            PATH_NAMES,
            new_paths,
            node_count,
            WriteDistribution.SORT,
        ),
        SUBTREES: partial(build_index, transaction, tree.depth),
    }
    writes = [
        write
        for t, write in optional_writes.items()
        if t in wanted or transaction.base.has(t)
    ]
    run_concurrently(files.sparkSession, writes)
    transaction.note(TRUNK_DEPTH_PROPERTY, tree.depth)
    path_count = transaction.view.row_count(FILETREE)
    state = BuildState(transaction.base.number, root_pattern, highest_db_id, path_count)
    transaction.note(BUILD_STATE_PROPERTY, state._asdict() if is_own else None)
    return path_changes(_read_paths(transaction.base), new_paths)


def _select_placeholders(nodes: DataFrame) -> DataFrame:
    return nodes.where("is_placeholder").select(*_NODE_COLUMNS)


def _read_paths(snapshot: Snapshot) -> DataFrame:
    return snapshot.read(FILETREE).withColumnRenamed("file_id", "id")


def _read_trunk_paths(snapshot: Snapshot) -> DataFrame:
    missing_flag_error = F.raise_error(
        "This filetree doesn't mark its trunk; build the hierarchy again"
    )
    paths = _read_paths(snapshot).where("in_trunk OR in_trunk IS NULL")
    return paths.where(F.coalesce("in_trunk", missing_flag_error)).select(
        "id", "ids", "label"
    )


def _assign_node_ids(
    transaction: Transaction, files: DataFrame, parents: DataFrame, pattern: str
) -> tuple[DataFrame, int]:
    """Assign ids, overwrite the ``nodes`` table, and return it with its highest ``db_id``."""
    snapshot = transaction.base
    nodes = with_placeholders(files, parents, pattern).select(*_NODE_COLUMNS)
    if snapshot.has(NODES):
        nodes = checkpoint(_reuse_previous_db_ids(nodes, snapshot.read(NODES)))
    trunk_nodes = distinct_parents(parents).withColumn("in_trunk", F.lit(True))
    nodes = assign_db_id(nodes, order=["is_placeholder", "id"]).join(
        trunk_nodes, "id", "left"
    )
    observation = Observation()
    nodes = nodes.fillna(False, "in_trunk").observe(
        observation, F.max("db_id").alias("highest")
    )
    nodes = transaction.replace(NODES, nodes, snapshot.row_count(FILES))
    return nodes, observation.get["highest"] if transaction.view.row_count(NODES) else 0


def _reuse_previous_db_ids(nodes: DataFrame, previous_nodes: DataFrame) -> DataFrame:
    """Fill each null ``db_id`` from the previous build, unless a stored file now uses that id."""
    used_ids = nodes.where("db_id IS NOT NULL").select("db_id")
    reusable_ids = previous_nodes.join(used_ids, "db_id", "left_anti").selectExpr(
        "id", "db_id AS previous"
    )
    joined = nodes.join(reusable_ids, "id", "left")
    return joined.withColumn("db_id", F.coalesce("db_id", "previous")).drop("previous")
