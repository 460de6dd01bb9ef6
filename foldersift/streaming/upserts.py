"""Keyed tables that support streaming upserts."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldersift.operators.dedup import keep_last
from foldersift.schemas import Table
from foldersift.sources.warehouse import Warehouse


class UpsertTable:
    """A merge-on-read table: changes are appended and reads return the latest record per key.

    Parquet does not support in-place updates. Appending makes write cost proportional to the batch
    rather than the table, and rewriting a batch after a restart is idempotent. Compaction runs
    every ``compact_every`` batches, leaving superseded rows in an older table version.
    """

    def __init__(self, warehouse: Warehouse, table: Table, compact_every: int = 50):
        self.warehouse = warehouse
        self.table = table
        self.compact_every = compact_every
        metadata_columns = {"batch_id": "bigint", "is_removed": "boolean"}
        self._changes = replace(table, columns={**table.columns, **metadata_columns})

    def read(
        self,
        before: int | None = None,
        among: DataFrame | None = None,
        where: Column | None = None,
    ) -> DataFrame:
        """Return the current snapshot, or the snapshot preceding batch ID ``before``.

        ``among`` filters rows with a semi join on a subset of the key columns. ``where`` is pushed
        down to the scan, so once it matches a key it must match all later changes to that key.
        """
        changes_df = self.warehouse.read(self._changes)
        if where is not None:
            changes_df = changes_df.where(where)
        if before is not None:
            changes_df = changes_df.where(F.col("batch_id") < before)
        if among is not None:
            changes_df = changes_df.join(among, among.columns, "left_semi")
        latest_df = keep_last(changes_df, self.table.key, ["batch_id"])
        return latest_df.where("NOT is_removed").select(*self.table.columns)

    def next_batch(self) -> int:
        """Return the next batch ID, for writers that don't track their own."""
        changes_df = self.warehouse.read(self._changes)
        return changes_df.selectExpr("coalesce(max(batch_id) + 1, 0)").first()[0]

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Upsert a batch with one row per key. Rows where ``is_removed`` is true delete the key."""
        if batch_id > 0 and batch_id % self.compact_every == 0:
            self.warehouse.replace(
                self._changes, _with_batch_id(self.read(batch_id), batch_id - 1)
            )
        self.warehouse.append(self._changes, _with_batch_id(df, batch_id))


def _with_batch_id(df: DataFrame, batch_id: int) -> DataFrame:
    if "is_removed" not in df.columns:
        df = df.withColumn("is_removed", F.lit(False))
    return df.withColumn("batch_id", F.lit(batch_id))
