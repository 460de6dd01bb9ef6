"""Restartable audit pipeline: load the data, rebuild the hierarchy and publish the reports."""

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from foldersift.functions.files import SENSITIVE_WORDS
from foldersift.hierarchy.nodes import ROOT_PATTERN
from foldersift.operators.joins import union_by_name
from foldersift.operators.simple_paths import DEFAULT_LIMITS, PathLimits
from foldersift.plans.hierarchy import rebuild_hierarchy, read_folder_tree
from foldersift.plans.listing import list_files, unloaded
from foldersift.reports import standard
from foldersift.schemas import PERMISSIONS, Table
from foldersift.session import run_concurrently
from foldersift.sources.filesystem import Location
from foldersift.sources.landing import Landing
from foldersift.sources.transaction import Transaction
from foldersift.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

REPORTS = (
    standard.FILES_BY_OWNER,
    standard.FOLDERS_BY_SIZE,
    standard.PUBLIC_SENSITIVE_FILES,
)


def run_audit(
    landing: Landing,
    catalog: Warehouse,
    run_name: str,
    root_pattern: str = ROOT_PATTERN,
    keywords: Sequence[str] = SENSITIVE_WORDS,
    limits: PathLimits = DEFAULT_LIMITS,
) -> list[str]:
    """Run the incomplete stages of ``run_name`` and return their names.

    An interrupted stage is safe to rerun: the load skips existing keys, and the other stages
    fully overwrite their tables.
    """

    def load_new_files() -> None:
        with unloaded(landing, catalog) as new_files:
            list_files(new_files, catalog)

    stages = {
        "load": load_new_files,
        "hierarchy": partial(rebuild_hierarchy, catalog, root_pattern, limits),
        "reports": partial(publish_reports, catalog, keywords),
    }
    executed_stages = []
    for name, run_stage in stages.items():
        marker = Location(catalog.spark, f"{catalog.root}/_runs/{run_name}/{name}.done")
        if not marker.exists():
            logger.info("Audit %s: starting stage %s", run_name, name)
            run_stage()
            marker.touch()
            executed_stages.append(name)
    return executed_stages


def publish_reports(
    catalog: Warehouse, keywords: Sequence[str] = SENSITIVE_WORDS
) -> None:
    """Write the three standard reports to separate tables in a single commit."""
    snapshot = catalog.snapshot()
    tree = read_folder_tree(snapshot)
    grants = snapshot.read(PERMISSIONS)
    folder_paths, exposed_paths = standard.get_report_paths(tree, grants, keywords)
    report_builders = {
        standard.FILES_BY_OWNER: partial(standard.files_by_owner, grants),
        standard.FOLDERS_BY_SIZE: partial(
            standard.folders_by_size, tree, located=folder_paths
        ),
        standard.PUBLIC_SENSITIVE_FILES: partial(
            standard.public_sensitive_files,
            tree,
            grants,
            keywords,
            located=exposed_paths,
        ),
    }

    def write_report(transaction: Transaction, table: Table) -> None:
        transaction.replace(table, report_builders[table]())

    def write_all_reports(transaction: Transaction) -> None:
        run_concurrently(
            catalog.spark,
            [partial(write_report, transaction, table) for table in report_builders],
        )

    catalog.transact(write_all_reports)


def digest(
    catalog: Warehouse, reports: Sequence[Table] = REPORTS, by: Sequence[str] = ()
) -> DataFrame:
    """Union the published reports from one snapshot as ``(*by, report, subject, label, amount)``."""
    owners, folders, sensitive = map(catalog.snapshot().read, reports)
    projections = [
        (owners, "'owners' AS report", "email_address AS subject", "count AS amount"),
        (
            folders,
            "'folders' AS report",
            "id AS subject",
            "file_path AS label",
            "children_count AS amount",
        ),
        (sensitive, "'sensitive' AS report", "id AS subject", "label"),
    ]
    combined = union_by_name(
        df.selectExpr(*by, *columns) for df, *columns in projections
    )
    return combined.select(*by, "report", "subject", "label", "amount")
