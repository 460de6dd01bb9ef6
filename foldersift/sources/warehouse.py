"""A folder of Parquet tables that supports concurrent readers and writers."""

import logging
from collections import defaultdict
from collections.abc import Callable
from contextlib import suppress
from itertools import count
from typing import Self, TypeVar

from pyspark.sql import Column, DataFrame, SparkSession

from foldersift.schemas import Table
from foldersift.sources.commits import Commits
from foldersift.sources.layout import BUCKET_ROWS
from foldersift.sources.scratch import SCRATCH_COMPRESSION, create_scratch_folder
from foldersift.sources.snapshot import LookupKeys, Snapshot
from foldersift.sources.transaction import ConflictError, Transaction

logger = logging.getLogger(__name__)

T = TypeVar("T")

_MAX_ATTEMPTS = 5

# A size tier is compacted at this many segments, so segment count is logarithmic in row count.
SEGMENTS_PER_TIER = 16


class Warehouse:
    """Tables stored as ``<root>/<table>/segment=<name>/``, with a commit log of the live segments.

    Files are immutable and never deleted. A job can therefore overwrite a table that it is
    reading, and a failed or killed write leaves every table unchanged.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        bucket_rows: int = BUCKET_ROWS,
        compression: str | None = None,
    ):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self.bucket_rows = bucket_rows
        self.compression = compression
        self._commits = Commits(spark, self.root)

    @classmethod
    def temporary(cls, spark: SparkSession) -> Self:
        """Create an empty warehouse that lasts until the application ends."""
        return cls(
            spark,
            create_scratch_folder(spark, "warehouse"),
            compression=SCRATCH_COMPRESSION,
        )

    @classmethod
    def at(cls, spark: SparkSession, root: str) -> Self:
        """Open the warehouse at ``root``, or a temporary one if ``root`` is an empty string."""
        return cls(spark, root) if root else cls.temporary(spark)

    def snapshot(self) -> Snapshot:
        """Return the latest snapshot. Use it for consistent reads across multiple tables."""
        return self._commits.latest()

    def begin(self) -> Transaction:
        return Transaction(self._commits, self.bucket_rows, self.compression)

    def transact(self, operation: Callable[[Transaction], T]) -> T:
        """Run ``operation`` in a transaction, commit, and return its result. Retry on conflict."""
        for attempt in count(1):
            transaction = self.begin()
            result = operation(transaction)
            try:
                transaction.commit()
                break
            except ConflictError as conflict:
                if attempt == _MAX_ATTEMPTS:
                    raise
                logger.warning("%s; starting over", conflict)
        for table in transaction.written:
            self._merge_crowded_tier(table)
        return result

    def folder(self, table: Table) -> str | None:
        """Return the folder holding the table's segments, or ``None`` if it was never written."""
        return f"{self.root}/{table.name}" if self.snapshot().has(table) else None

    def require(self, table: Table) -> None:
        """Raise if the table is missing, so a mistyped root isn't treated as an empty warehouse."""
        if not self.folder(table):
            raise FileNotFoundError(f"There is no {table.name} table in {self.root}")

    def read(self, table: Table) -> DataFrame:
        """Read the current table, isolated from later writes. A table never written is empty."""
        return self.snapshot().read(table)

    def replace(self, table: Table, df: DataFrame) -> DataFrame:
        """Overwrite the table with ``df`` and read the result back."""
        return self.transact(lambda transaction: transaction.replace(table, df))

    def append(self, table: Table, df: DataFrame) -> None:
        self.transact(lambda transaction: transaction.append(table, df))

    def insert_absent(
        self,
        table: Table,
        df: DataFrame,
        scan_filter: LookupKeys | Column | None = None,
    ) -> None:
        """Run :meth:`Transaction.insert_absent` in its own transaction. This is idempotent."""
        self.transact(
            lambda transaction: transaction.insert_absent(table, df, scan_filter)
        )

    def compact(self, table: Table) -> None:
        """Compact a table into a single segment. Loads may run concurrently."""
        self.transact(
            lambda transaction: transaction.merge(
                table, transaction.base.segments_of(table)
            )
        )

    def _merge_crowded_tier(self, table: Table) -> None:
        transaction = self.begin()
        tiers = defaultdict(list)
        for segment in transaction.base.segments_of(table):
            tiers[segment.rows.bit_length() // 4].append(segment)
        if (
            len(fullest_tier := max(tiers.values(), key=len, default=[]))
            >= SEGMENTS_PER_TIER
        ):
            transaction.merge(table, fullest_tier)
            with suppress(ConflictError):
                transaction.commit()
