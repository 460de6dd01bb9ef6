"""Named queries that run a job end to end on temporary copies of an export and return results."""

from collections.abc import Sequence
from contextlib import AbstractContextManager, nullcontext
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldersift.activity.entries import ALL_USERS
from foldersift.functions.files import SENSITIVE_WORDS
from foldersift.functions.paths import path_to_text
from foldersift.hierarchy import migration
from foldersift.hierarchy.nodes import ROOT_PATTERN
from foldersift.hierarchy.tree import FolderTree
from foldersift.ingest.crawl import clear_resume_tokens
from foldersift.ingest.decode import decode_sightings
from foldersift.ingest.merge import TRACKED_COLUMNS
from foldersift.operators.joins import union_by_name
from foldersift.plans import (
    activities,
    audit,
    catalog_sql,
    crawling,
    domain_listing,
    folder_audit,
    hierarchy,
    link_removal,
    listing,
    subtrees,
)
from foldersift.plans.hierarchy_update import update_hierarchy
from foldersift.plans.refresh import refresh_catalog, refresh_table
from foldersift.schemas import (
    ACTIVITY_LOG,
    FILES,
    FILETREE,
    LISTING_KEY,
    NODES,
    PAGES,
    PARENTS,
    PATH_NAMES,
    PERMISSIONS,
    Table,
)
from foldersift.selections import folders
from foldersift.session import run_concurrently
from foldersift.settings import ACTIVITY_END, ACTIVITY_START, EXPORTED_AT, OWN_DOMAIN
from foldersift.sources.export import Export
from foldersift.sources.landing import Landing
from foldersift.sources.scratch import checkpoint, save_with_metrics, stage
from foldersift.sources.service import SavedResponses
from foldersift.sources.snapshot import LookupKeys, Snapshot
from foldersift.sources.transaction import Transaction
from foldersift.sources.warehouse import Warehouse


def concurrent_listing_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the odd and even listings concurrently and return the inserted rows."""
    landing, catalog = _create_landing_and_catalog(Export(spark, data_dir))
    pages = landing.read()
    is_even = F.col("user_ord") % 2 == 0
    pages_by_load = {"odd": pages.where(~is_even), "even": pages.where(is_even)}
    return listing.load_concurrently(pages_by_load, catalog)


def crawl_user_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crawl each listing from its first page using saved responses and return its final status."""
    export = Export(spark, data_dir)
    return crawling.crawl_users(
        clear_resume_tokens(export.requests),
        SavedResponses(export.pages),
        Landing.temporary(spark, PAGES),
        Warehouse.temporary(spark),
    )


def plan_domain_listing(
    spark: SparkSession,
    data_dir: str,
    *,
    domains: Sequence[str] = (OWN_DOMAIN,),
    exported_at: str = EXPORTED_AT,
    tables_to: str = "",
) -> DataFrame:
    """Return the domains' accounts in listing order and write their requests to ``tables_to``."""
    export = Export(spark, data_dir)
    target = Warehouse.at(spark, tables_to)
    return domain_listing.plan_domain_listing(export, target, domains, exported_at)


def plan_link_removal(
    spark: SparkSession,
    data_dir: str,
    *,
    own_domain: str = OWN_DOMAIN,
    at: str = EXPORTED_AT,
    tables_to: str = "",
) -> DataFrame:
    """Return the per-file impact of revoking broad grants and write the plan to ``tables_to``."""
    export = Export(spark, data_dir)
    target = Warehouse.at(spark, tables_to)
    return link_removal.plan_link_removal(export, target, own_domain, at)


def resume_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing's file records, starting at its resume token."""
    export = Export(spark, data_dir)
    pages = listing.resume_from_tokens(
        export.requests, export.pages, Warehouse.temporary(spark)
    )
    return (
        decode_sightings(pages)
        .selectExpr(
            "fetch_id",
            "pos",
            "run_id",
            "user_email",
            "page_no",
            "id AS file_id",
            "name",
        )
        .distinct()
    )


def build_filetree(
    spark: SparkSession, data_dir: str, *, root_pattern: str = ROOT_PATTERN
) -> DataFrame:
    """Build the hierarchy and read back every path from a root node to a file."""
    export = Export(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    filetree = hierarchy.build_filetree(
        export.files, export.parents, warehouse, root_pattern
    )
    return filetree.select(
        "file_id",
        path_to_text("ids").alias("id_path"),
        F.expr("bigint(size(ids)) AS depth"),
    )


def build_path_names(
    spark: SparkSession, data_dir: str, *, root_pattern: str = ROOT_PATTERN
) -> DataFrame:
    """Write the label of every path to ``path_names`` and return the table."""
    export = Export(spark, data_dir)
    paths = FolderTree.of(export.files, export.parents, root_pattern).checked().paths()
    return Warehouse.temporary(spark).replace(PATH_NAMES, paths)


def sink_rebuild_derived(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the hierarchy and return the row count of each of its tables."""
    export = Export(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    hierarchy.build_hierarchy(export.files, export.parents, warehouse)
    return union_by_name(
        warehouse.read(table).selectExpr(
            f"'{table.name}' AS table_name", "count(*) AS row_count"
        )
        for table in (NODES, FILETREE, PATH_NAMES)
    )


def sync_filetree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the pages' new files, renames and moves, and return every path with its subtree size.

    Refreshes the catalog, updates its hierarchy incrementally, and reads the subtree index.
    """
    export = Export(spark, data_dir)
    catalog = export.working_copy(FILES, PARENTS)
    hierarchy.rebuild_hierarchy(catalog, indexed=True)
    refresh_catalog(export.pages, catalog, (FILES, PARENTS))
    update_hierarchy(catalog)
    return _format_paths(catalog.read(subtrees.SUBTREES)).drop(
        "range_start", "range_end"
    )


def index_subtrees(
    spark: SparkSession,
    data_dir: str,
    *,
    root_pattern: str = ROOT_PATTERN,
    tables_to: str = "",
) -> DataFrame:
    """Build the subtree index and read back every path with the range that covers its subtree."""
    return _format_paths(
        _build_indexed_snapshot(spark, data_dir, root_pattern, tables_to).read(
            subtrees.SUBTREES
        )
    )


def folder_subtree(
    spark: SparkSession, data_dir: str, *, folder_id: str = ""
) -> DataFrame:
    """Return every path in a folder's subtree using the index. Defaults to the largest subtree."""
    snapshot = _build_indexed_snapshot(spark, data_dir)
    if not folder_id:
        largest_folder_expr = "coalesce(min_by(file_id, (-path_count, file_id)), '')"
        folder_id = (
            snapshot.read(subtrees.SUBTREES).selectExpr(largest_folder_expr).first()[0]
        )
    return _format_paths(subtrees.get_subtree_paths(snapshot, folder_id)).drop(
        "range_start", "range_end"
    )


def folder_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each folder with every path in its subtree, using a range join on the index."""
    folder_keys = _build_lookup_keys(
        folders(Export(spark, data_dir).files).select("id")
    )
    return subtrees.get_subtree_paths_by_folder(
        _build_indexed_snapshot(spark, data_dir), folder_keys
    ).select(
        "folder_id",
        "file_id",
        path_to_text("ids").alias("id_path"),
        F.expr("size(ids) - array_position(ids, folder_id) AS levels_below"),
    )


def audit_folders(
    spark: SparkSession,
    data_dir: str,
    *,
    folder_ids: Sequence[str] = (),
    keywords: Sequence[str] = SENSITIVE_WORDS,
    tables_to: str = "",
) -> DataFrame:
    """Return the union of the three standard reports per selected folder (default: per drive)."""
    export = Export(spark, data_dir)
    catalog = export.working_copy(FILES, PERMISSIONS, PARENTS)
    hierarchy.rebuild_hierarchy(catalog, indexed=True)
    folder_keys = (
        LookupKeys.of(spark, folder_ids)
        if folder_ids
        else _build_lookup_keys(export.files.select("drive_id"))
    )
    target = Warehouse.at(spark, tables_to)
    return folder_audit.audit_folders(catalog.snapshot(), folder_keys, target, keywords)


def plan_tree_migration(
    spark: SparkSession,
    data_dir: str,
    *,
    root_pattern: str = ROOT_PATTERN,
    tables_to: str = "",
) -> DataFrame:
    """Map each node into a single-parent tree and write the plan and shortcuts to ``tables_to``."""
    export = Export(spark, data_dir)
    planned_tree = migration.planned_tree(export.files, export.parents, root_pattern)

    def write_plan(transaction: Transaction) -> DataFrame:
        tree = transaction.replace(migration.PLANNED_TREE, planned_tree)
        transaction.replace(
            migration.PLANNED_SHORTCUTS,
            migration.planned_shortcuts(tree, export.parents),
        )
        return tree

    return Warehouse.at(spark, tables_to).transact(write_plan)


def full_audit_run(
    spark: SparkSession,
    data_dir: str,
    *,
    keywords: Sequence[str] = SENSITIVE_WORDS,
    root_pattern: str = ROOT_PATTERN,
) -> DataFrame:
    """Run a full audit and return the union of the three standard reports."""
    landing, catalog = _create_landing_and_catalog(Export(spark, data_dir))
    audit.run_audit(landing, catalog, "audit", root_pattern, keywords)
    return audit.digest(catalog)


def sql_over_catalog(
    spark: SparkSession, data_dir: str, *, statement: str = catalog_sql.TOP_NODE_SUMMARY
) -> DataFrame:
    """Run SQL against the catalog and its hierarchy. Defaults to a summary of each root node."""
    export = Export(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    hierarchy.build_hierarchy(export.files, export.parents, warehouse)
    return catalog_sql.run_sql(statement, export, warehouse.snapshot())


def list_activities(
    spark: SparkSession,
    data_dir: str,
    *,
    user: str = ALL_USERS,
    start: str = ACTIVITY_START,
    end: str = ACTIVITY_END,
) -> DataFrame:
    """Load a time range of the landed activity log and return the resulting activity table."""
    landing = Landing.temporary(spark, ACTIVITY_LOG, "json").deliver(
        Export(spark, data_dir).log
    )
    entries = activities.list_activities(
        landing, Warehouse.temporary(spark), [user], start, end
    )
    fields = entries.drop(
        "entry_id", "received_at", "time", "event_time", "day"
    ).columns
    return entries.select("entry_id", "event_time", *fields)


def upsert_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert files from the pages and return each row with its merge action."""
    return _refresh_working_copy(spark, data_dir, FILES).select(
        "id", *TRACKED_COLUMNS, "action"
    )


def upsert_permissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge grants from the pages and return each row with its merge action."""
    merged = _refresh_working_copy(spark, data_dir, PERMISSIONS)
    return merged.select(
        "file_id", "id", "perm_type", "email_address", "role", "action"
    )


def sync_parents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge parent edges from the pages and return each row with its merge action."""
    return _refresh_working_copy(spark, data_dir, PARENTS)


def _refresh_working_copy(
    spark: SparkSession, data_dir: str, table: Table
) -> DataFrame:
    export = Export(spark, data_dir)
    return refresh_table(
        export.working_copy(table), table, decode_sightings(export.pages)
    )


def _build_indexed_snapshot(
    spark: SparkSession,
    data_dir: str,
    root_pattern: str = ROOT_PATTERN,
    tables_to: str = "",
) -> Snapshot:
    export = Export(spark, data_dir)
    warehouse = Warehouse.at(spark, tables_to)
    hierarchy.build_hierarchy(
        export.files, export.parents, warehouse, root_pattern, indexed=True
    )
    return warehouse.snapshot()


def _build_lookup_keys(ids: DataFrame) -> LookupKeys:
    distinct_ids, metrics = save_with_metrics(ids.distinct(), stage, count="count(*)")
    return LookupKeys(distinct_ids, metrics["count"])


def _format_paths(paths: DataFrame) -> DataFrame:
    id_path = path_to_text("ids").alias("id_path")
    return paths.select(
        "file_id", id_path, "label", "path_count", "range_start", "range_end"
    )


def _create_landing_and_catalog(export: Export) -> tuple[Landing, Warehouse]:
    write_pages = partial(Landing.temporary(export.spark, PAGES).deliver, export.pages)
    landing, catalog = run_concurrently(
        export.spark, [write_pages, export.working_copy]
    )
    return landing, catalog
