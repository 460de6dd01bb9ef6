"""Merge newer listings into the catalog to pick up renames, revocations and moves.

The cost of a refresh scales with the incoming batch. It looks up existing rows for the incoming
files in the key index and writes only the rows that change.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldersift.ingest import decode
from foldersift.ingest.load import quarantine
from foldersift.ingest.merge import (
    classify_changes,
    merge_files,
    merge_parents,
    merge_permissions,
    join_snapshots,
)
from foldersift.operators.joins import union_by_name
from foldersift.schemas import FILES, PARENTS, PERMISSIONS, Table
from foldersift.session import run_concurrently
from foldersift.sources.scratch import save_with_metrics, stage
from foldersift.sources.snapshot import LookupKeys
from foldersift.sources.transaction import Transaction
from foldersift.sources.warehouse import Warehouse

_MERGE_FUNCTIONS = {
    FILES: merge_files,
    PERMISSIONS: merge_permissions,
    PARENTS: merge_parents,
}


def refresh_table(catalog: Warehouse, table: Table, sightings: DataFrame) -> DataFrame:
    """Merge ``sightings`` into one table, and return every old and new row with its ``action``."""
    sightings = stage(sightings)
    return catalog.transact(
        partial(_merge_into_table, table, sightings, _get_file_keys(sightings))
    )


def refresh_catalog(
    pages: DataFrame,
    catalog: Warehouse,
    tables: tuple[Table, ...] = tuple(_MERGE_FUNCTIONS),
) -> DataFrame:
    """Refresh files, grants and edges in one commit, and return row counts by table and action.

    If a concurrent load commits first, the refresh retries so that the load's rows are not lost.
    Rows for files outside the batch are counted lazily, only when the result is read.
    """
    records = stage(decode.decode(pages))
    sightings = decode.get_valid_sightings(records)
    file_keys = _get_file_keys(sightings)

    def refresh_all(transaction: Transaction) -> DataFrame:
        merge_jobs = [
            partial(_merge_into_table, table, sightings, file_keys, transaction)
            for table in tables
        ]
        quarantine_job = partial(quarantine, records, transaction)
        *results, _ = run_concurrently(catalog.spark, [*merge_jobs, quarantine_job])
        return union_by_name(
            df.groupBy(F.lit(table.name).alias("table_name"), "action").count()
            for table, df in zip(tables, results, strict=True)
        )

    return catalog.transact(refresh_all)


def _get_file_keys(sightings: DataFrame) -> LookupKeys:
    ids, metrics = save_with_metrics(
        sightings.select("id").distinct(), stage, count="count(*)"
    )
    return LookupKeys(ids, metrics["count"])


def _merge_into_table(
    table: Table, sightings: DataFrame, sighted: LookupKeys, transaction: Transaction
) -> DataFrame:
    transaction.guard(table)
    existing = stage(transaction.base.lookup(table, sighted))
    delete_condition, insert_condition = (
        f"{side} IS NOT NULL AND NOT old <=> new" for side in ("old", "new")
    )
    diff, metrics = save_with_metrics(
        join_snapshots(existing, _MERGE_FUNCTIONS[table](existing, sightings), table),
        stage,
        stale=f"count_if({delete_condition})",
        fresh=f"count_if({insert_condition})",
    )
    transaction.delete(
        table, diff.where(delete_condition).select(*table.key), metrics["stale"]
    )
    transaction.append(
        table,
        diff.where(insert_condition).select(*table.key, "new.*"),
        metrics["fresh"],
    )

    classified = classify_changes(diff, table)
    unmatched = sighted.exclude(transaction.base.read(table), table.index.column)
    return classified.union(
        unmatched.withColumn("action", F.lit("unchanged")).select(classified.columns)
    )
