"""Reader for exports: read-only folders with one Parquet file or folder per input table."""

from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from foldersift import schemas
from foldersift.functions.strict_json import allow_duplicate_keys
from foldersift.operators.dedup import deduplicate_by_key, deduplicate_rows
from foldersift.schemas import Table
from foldersift.session import run_concurrently
from foldersift.sources.filesystem import Location
from foldersift.sources.layout import WriteDistribution
from foldersift.sources.transaction import Transaction
from foldersift.sources.warehouse import Warehouse

_SMALL_BYTES_PER_CORE = 4 * 1024 * 1024


class Export:
    """The tables of an export. Catalog tables are named ``stored_<table>.parquet``.

    The folder can also be the root of a :class:`Warehouse`, so queries can run on a live catalog.
    In that case they read all of its tables from a single snapshot.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self._live = Warehouse(spark, folder).snapshot()
        allow_duplicate_keys(spark)

    def path(self, table: Table) -> str:
        prefix = "stored_" if table in schemas.CATALOG else ""
        return f"{self.folder}/{prefix}{table.name}.parquet"

    def read(self, table: Table) -> DataFrame:
        if self._live.has(table):
            return self._live.read(table)
        df = self.spark.read.schema(table.ddl).parquet(self.path(table))
        # A duplicate edge would duplicate every path below it. A live catalog never stores one.
        return deduplicate_rows(df) if table is schemas.PARENTS else df

    @cached_property
    def files(self) -> DataFrame:
        return self.read(schemas.FILES)

    @cached_property
    def user_files(self) -> DataFrame:
        return self.read(schemas.USER_FILES)

    @cached_property
    def permissions(self) -> DataFrame:
        return self.read(schemas.PERMISSIONS)

    @cached_property
    def parents(self) -> DataFrame:
        return self.read(schemas.PARENTS)

    @cached_property
    def requests(self) -> DataFrame:
        return self.read(schemas.REQUESTS)

    @cached_property
    def log(self) -> DataFrame:
        if self._live.has(schemas.ACTIVITY):
            timed_entries = self._live.read(schemas.ACTIVITY).select(
                *schemas.ACTIVITY_LOG.columns
            )
            return timed_entries.union(self._live.read(schemas.UNTIMED_ACTIVITY))
        return self.read(schemas.ACTIVITY_LOG)

    @cached_property
    def verdicts(self) -> DataFrame:
        return self.read(schemas.VERDICTS)

    @cached_property
    def group_members(self) -> DataFrame:
        return self.read(schemas.GROUP_MEMBERS)

    @cached_property
    def later_group_members(self) -> DataFrame:
        return self.read(schemas.LATER_GROUP_MEMBERS)

    @cached_property
    def pages(self) -> DataFrame:
        """The listing pages.

        JSON compresses so well that a file too small to split can still be slow to parse.
        Small inputs are repartitioned across all cores; larger ones are read without a shuffle.
        """
        pages = self.read(schemas.PAGES)
        if self._is_small(schemas.PAGES):
            return pages.repartition(
                self.spark.sparkContext.defaultParallelism, "fetch_id"
            )
        return pages

    @cached_property
    def unique_pages(self) -> DataFrame:
        """The listing pages, deduplicated by ``fetch_id``."""
        return deduplicate_by_key(self.pages, "fetch_id")

    def copy_to(
        self,
        warehouse: Warehouse,
        *tables: Table,
        arrange: WriteDistribution = WriteDistribution.DEAL,
    ) -> Warehouse:
        """Copy the given tables, by default the whole catalog, into ``warehouse`` in one commit."""

        def copy_table(transaction: Transaction, table: Table) -> None:
            df = self.parents if table is schemas.PARENTS else self.read(table)
            needs_bucketing = (
                arrange is not WriteDistribution.NOTHING and not self._is_small(table)
            )
            transaction.replace(
                table, df, df.count() if needs_bucketing else 0, arrange
            )

        def copy_all(transaction: Transaction) -> None:
            selected = tables or schemas.CATALOG
            run_concurrently(
                self.spark, [partial(copy_table, transaction, t) for t in selected]
            )

        warehouse.transact(copy_all)
        return warehouse

    def working_copy(self, *tables: Table) -> Warehouse:
        """Copy the given tables into a temporary warehouse, for jobs that modify them.

        Rows keep the export's order: the few lookups in a single job don't justify shuffling and
        sorting every table. Use :meth:`copy_to` to build a persistent catalog.
        """
        return self.copy_to(
            Warehouse.temporary(self.spark), *tables, arrange=WriteDistribution.NOTHING
        )

    def _is_small(self, table: Table) -> bool:
        limit = self.spark.sparkContext.defaultParallelism * _SMALL_BYTES_PER_CORE
        return (
            not self._live.has(table)
            and Location(self.spark, self.path(table)).size() < limit
        )
