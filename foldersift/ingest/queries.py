"""Named queries that decode, load, validate and compare the listing pages of an export."""

from pyspark.sql import DataFrame, SparkSession

from foldersift import settings
from foldersift.functions.files import is_recent_document
from foldersift.ingest import history
from foldersift.ingest.decode import REJECTS, decode, decode_sightings
from foldersift.ingest.normalize import get_earliest_rows
from foldersift.schemas import FILES, PARENTS, PERMISSIONS, USER_FILES, Table
from foldersift.sources.export import Export
from foldersift.sources.warehouse import Warehouse


def ingest_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an initial load of the files table, keeping the earliest record per file."""
    return _run_initial_load(spark, data_dir, FILES).drop("db_id")


def ingest_user_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an initial load of the user files table, keeping the earliest row per user and file."""
    return _run_initial_load(spark, data_dir, USER_FILES)


def ingest_permissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an initial load of the permissions table with the grants from all sightings."""
    return _run_initial_load(spark, data_dir, PERMISSIONS)


def ingest_parents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an initial load of the parents table with the edges from all users' listings."""
    return _run_initial_load(spark, data_dir, PARENTS)


def file_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the history table of each file's name and trash state across listing runs."""
    versions = history.file_history(decode_sightings(Export(spark, data_dir).pages))
    return Warehouse.temporary(spark).replace(history.FILE_HISTORY, versions)


def grant_changes_between_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return added grants, revoked grants and role changes between consecutive runs."""
    return history.grant_changes(decode_sightings(Export(spark, data_dir).pages))


def grant_log_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile grant changes with the audit log and return unmatched rows from both sides."""
    export = Export(spark, data_dir)
    return history.grant_log_reconciliation(export.pages, export.log)


def listing_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the JSON keys and types that the service returned in each run."""
    return history.schema_drift(Export(spark, data_dir).unique_pages)


def _run_initial_load(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    catalog = Warehouse.temporary(spark)
    catalog.insert_absent(
        table, get_earliest_rows(decode_sightings(Export(spark, data_dir).pages), table)
    )
    return catalog.read(table)
