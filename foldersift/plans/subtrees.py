"""Subtree index: all paths sorted by range, plus a lookup from file id to ranges."""

import logging
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldersift.functions.paths import path_key
from foldersift.hierarchy.intervals import (
    TOP_LEVEL_GAP,
    assign_path_intervals,
    allocate_subintervals,
    explode_prefixes,
)
from foldersift.hierarchy.tree import prefix_sums
from foldersift.operators.joins import skew_join
from foldersift.operators.ranges import range_join
from foldersift.schemas import FILETREE, Index, Table
from foldersift.session import run_concurrently
from foldersift.sources.layout import WriteDistribution
from foldersift.sources.scratch import checkpoint, save_with_metrics, stage
from foldersift.sources.snapshot import MAX_RANGES, LookupKeys, Snapshot
from foldersift.sources.transaction import Transaction

logger = logging.getLogger(__name__)

_RANGE_COLUMNS = {"range_start": "bigint", "range_end": "bigint"}

SUBTREES = Table(
    "subtrees",
    {
        "file_id": "string",
        "ids": "array<string>",
        "label": "string",
        "path_count": "bigint",
    }
    | _RANGE_COLUMNS
    | {"spare": "bigint"},
    key=("range_start",),
    index=Index("range_start", ordered=True),
)

PATH_RANGES = Table(
    "path_ranges",
    {"file_id": "string"} | _RANGE_COLUMNS,
    key=("file_id", "range_start"),
    index=Index("file_id"),
)

_TOP_SPARE_PROPERTY = "subtrees.top_spare"

# Deeper changes trigger a full rebuild instead of being propagated to each ancestor.
_MAX_TRACED_DEPTH = 256


def get_subtree_paths(catalog: Snapshot, folder_id: str) -> DataFrame:
    """Return every path at or below a folder, with its label. An unknown id returns no rows.

    Looks up the folder's ranges by id and reads only the pages within those ranges.
    """
    folder_keys = LookupKeys.of(catalog.spark, [folder_id])
    ranges = (
        _lookup_folder_ranges(catalog, folder_keys)
        .select("low", "high")
        .take(MAX_RANGES + 1)
    )
    if len(ranges) > MAX_RANGES:
        return get_subtree_paths_by_folder(catalog, folder_keys).drop("folder_id")
    return catalog.between(SUBTREES, ranges).drop("spare")


def get_subtree_paths_by_folder(
    catalog: Snapshot, folder_keys: LookupKeys
) -> DataFrame:
    """Batch version of :func:`get_subtree_paths` that tags each row with its ``folder_id``.

    The folders may be nested. The index is scanned once, pruned to the folders' ranges.
    """
    ranges = stage(_lookup_folder_ranges(catalog, folder_keys))
    paths = catalog.around(SUBTREES, ranges).drop("spare")
    return range_join(paths, "range_start", ranges).drop("low", "high")


def build_index(transaction: Transaction, depth: int | None = None) -> None:
    """Rebuild the index from the transaction's ``filetree``. ``depth`` is the trunk depth."""
    paths = transaction.view.read(FILETREE)
    row_count = transaction.view.row_count(FILETREE)
    trunk = paths.where("in_trunk")
    trunk_ids_sql = "IF(in_trunk, ids, slice(ids, 1, size(ids) - 1))"
    direct_counts = paths.groupBy(path_key(trunk_ids_sql).alias("path_key")).count()
    trunk_counts = trunk.select("ids", path_key("ids").alias("path_key")).join(
        direct_counts, "path_key"
    )
    subtree_counts = prefix_sums(
        trunk_counts.selectExpr("ids", "count AS amount"), trunk, depth
    )
    intervals = assign_path_intervals(
        paths.drop("path"), subtree_counts.toDF("path_key", "path_count"), row_count
    )
    writes = [
        # Interval assignment has already ordered the paths by range.
        partial(
            transaction.replace, SUBTREES, intervals, row_count, WriteDistribution.SORT
        ),
        partial(transaction.replace, PATH_RANGES, intervals, row_count),
    ]
    run_concurrently(paths.sparkSession, writes)
    transaction.note(_TOP_SPARE_PROPERTY, TOP_LEVEL_GAP)


def update_index(
    transaction: Transaction, changes: DataFrame, count: int, depth: int
) -> None:
    """Apply at most ``count`` changed paths ``(ids, label, growth)`` of up to ``depth`` nodes.

    ``growth`` is 1 for an added path, -1 for a removed one and 0 otherwise. Only these paths and
    their ancestors are updated. Falls back to a full rebuild if a folder's range has no free space
    left or ``depth`` exceeds ``_MAX_TRACED_DEPTH``.
    """
    if depth > _MAX_TRACED_DEPTH or not _try_update_index(transaction, changes, count):
        logger.info(
            "The changed paths don't fit into the subtree index; numbering all anew"
        )
        build_index(transaction)


def _lookup_folder_ranges(catalog: Snapshot, folder_keys: LookupKeys) -> DataFrame:
    if not catalog.has(SUBTREES):
        raise FileNotFoundError(
            f"The hierarchy in {catalog.root} was built without its index"
        )
    return catalog.lookup(PATH_RANGES, folder_keys).toDF("folder_id", "low", "high")


def _try_update_index(transaction: Transaction, changes: DataFrame, count: int) -> bool:
    stored = transaction.base
    top_spare = transaction.base.notes[_TOP_SPARE_PROPERTY]
    prefixes = explode_prefixes(changes)
    deltas = prefixes.groupBy("file_id", "path_key").agg(
        F.sum("growth").alias("growth")
    )
    deltas, delta_metrics = save_with_metrics(deltas, count="count(*)")
    existing_entries = _join_index_entries(stored, deltas, delta_metrics["count"])
    delta_count = delta_metrics["count"]

    root_anchor = F.expr(f"struct(0L AS range_start, {top_spare}L AS spare)")
    anchors = (
        skew_join(
            prefixes.where("growth = 1"),
            existing_entries.drop("growth", "file_id"),
            "path_key",
        )
        .groupBy(F.col("own_key").alias("path_key"))
        .agg(F.max(F.struct("range_start", "spare")).alias("anchor"))
    )
    keyed_changes = changes.withColumn("path_key", path_key("ids"))
    added_paths = (
        keyed_changes.where("growth = 1")
        .join(deltas.withColumnRenamed("growth", "path_count"), "path_key")
        .join(anchors, "path_key", "left")
        .withColumn("anchor", F.coalesce("anchor", root_anchor))
    )
    new_entries, free_space = allocate_subintervals(checkpoint(added_paths), count)
    free_space, space_metrics = save_with_metrics(
        free_space,
        lacking="count_if(spare_left < 0)",
        top=f"coalesce(min(IF(range_start = 0, spare_left, NULL)), {top_spare}L)",
    )
    if space_metrics["lacking"]:
        return False

    label_updates = keyed_changes.where("growth = 0").select(
        "path_key", F.struct("label").alias("new")
    )
    updated_entries = (
        existing_entries.where("path_count + growth > 0")
        .join(free_space, "range_start", "left")
        .join(label_updates, "path_key", "left")
        .withColumn("label", F.expr("IF(new IS NULL, label, new.label)"))
        .withColumn("path_count", F.expr("path_count + growth"))
        .withColumn("spare", F.coalesce("spare_left", "spare"))
    )

    def write_subtrees() -> None:
        transaction.delete(
            SUBTREES, existing_entries.select("range_start"), delta_count
        )
        entry_dfs = [
            df.select(*SUBTREES.columns) for df in (updated_entries, new_entries)
        ]
        transaction.append(SUBTREES, entry_dfs[0].union(entry_dfs[1]), delta_count)

    def write_path_ranges() -> None:
        deleted_keys = existing_entries.where("path_count + growth = 0").select(
            *PATH_RANGES.key
        )
        transaction.delete(PATH_RANGES, deleted_keys, count)
        transaction.append(PATH_RANGES, new_entries, count)

    run_concurrently(stored.spark, [write_subtrees, write_path_ranges])
    transaction.note(_TOP_SPARE_PROPERTY, space_metrics["top"])
    return True


def _join_index_entries(stored: Snapshot, paths: DataFrame, count: int) -> DataFrame:
    """Join paths to their index entries on ``file_id`` and ``path_key``."""
    range_starts = stored.lookup(
        PATH_RANGES, LookupKeys(paths.select("file_id"), count)
    ).select("range_start")
    range_starts, metrics = save_with_metrics(range_starts, count="count(*)")
    entries = stored.near(SUBTREES, LookupKeys(range_starts, metrics["count"]))
    keyed_entries = entries.withColumn("path_key", path_key("ids"))
    return checkpoint(keyed_entries.join(paths, ["file_id", "path_key"]))
