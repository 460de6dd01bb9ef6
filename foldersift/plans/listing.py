"""The listing command: load pages from the landing zone into the catalog."""

import logging
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import replace
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldersift.functions.registry import register_functions
from foldersift.ingest.crawl import resumed_pages, unmatched_tokens
from foldersift.ingest.fields import ALL_FIELDS
from foldersift.ingest.load import load_pages, prepare_load
from foldersift.operators.joins import union_by_name
from foldersift.schemas import (
    FILES,
    LISTING_KEY,
    PARENTS,
    PERMISSIONS,
    REQUESTS,
    USER_FILES,
    Table,
)
from foldersift.session import run_concurrently
from foldersift.sources.landing import Landing
from foldersift.sources.snapshot import Snapshot
from foldersift.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

UNMATCHED_TOKENS = Table("unmatched_tokens", REQUESTS.columns, key=LISTING_KEY)

LOADED_FILES = Table("loaded_files", {"path": "string"}, key=("path",))

# Each table's (secondary key, detail) expressions for the report of inserted rows.
_SUMMARY_COLUMNS = {
    FILES: ("NULL", "name"),
    USER_FILES: ("user_email", "viewed_by_me_time"),
    PERMISSIONS: ("id", "role"),
    PARENTS: ("parent_id", "NULL"),
}


@contextmanager
def unloaded(landing: Landing, catalog: Warehouse) -> Iterator[Landing]:
    """Yield the landed files that no full load has processed, and mark them loaded on success.

    This keeps daily loads incremental instead of reprocessing the whole folder. As with a
    streaming file source, files must be immutable once they have landed.
    """
    paths = landing.read().inputFiles()
    if catalog.folder(LOADED_FILES):
        new_files = _paths_to_df(catalog, paths).join(
            catalog.read(LOADED_FILES), "path", "left_anti"
        )
        paths = [row.path for row in new_files.collect()]
    logger.info("%d landed files are new", len(paths))
    yield replace(landing, files=tuple(paths))
    if paths:
        catalog.insert_absent(LOADED_FILES, _paths_to_df(catalog, paths).coalesce(1))


def reset_loaded_files(catalog: Warehouse) -> None:
    """Mark all landed files as unprocessed, in preparation for replacing the catalog."""
    if catalog.folder(LOADED_FILES):
        catalog.replace(LOADED_FILES, _paths_to_df(catalog, []))


def _paths_to_df(catalog: Warehouse, paths: Sequence[str]) -> DataFrame:
    return catalog.spark.createDataFrame(
        pa.table({"path": pa.array(paths, pa.string())})
    )


def resume_from_tokens(
    requests: DataFrame, pages: DataFrame, catalog: Warehouse
) -> DataFrame:
    """Return each request's pages starting at its resume token. Save and log unmatched tokens."""
    unmatched_count = catalog.replace(
        UNMATCHED_TOKENS, unmatched_tokens(requests, pages)
    ).count()
    if unmatched_count:
        logger.warning(
            "%d resume tokens match no page; see %s",
            unmatched_count,
            catalog.folder(UNMATCHED_TOKENS),
        )
    return resumed_pages(requests, pages)


def list_files(
    landing: Landing,
    catalog: Warehouse,
    *,
    users: Sequence[str] | None = None,
    fields: str = ALL_FIELDS,
    search: Column | str | None = None,
    page_tokens: Mapping[str, str] | None = None,
    strict: bool = False,
) -> DataFrame:
    """Load the landed pages for ``users`` (all users by default) into the catalog.

    ``search`` may call the library's SQL functions. ``page_tokens`` maps each user to the page
    token their listings resume from. Concurrent loads into the same catalog are supported.
    Returns the decoded records so that callers can reuse them.
    """
    pages = landing.read()
    if isinstance(search, str):
        register_functions(catalog.spark)
    if users is not None:
        pages = pages.where(F.col("user_email").isin(list(users)))
    if page_tokens:
        tokens = F.create_map(
            *(F.lit(text) for pair in page_tokens.items() for text in pair)
        )
        listings = pages.groupBy(*LISTING_KEY).agg(
            F.min("user_email").alias("user_email")
        )
        requests = listings.withColumn(
            "resume_token", F.try_element_at(tokens, "user_email")
        )
        pages = resume_from_tokens(requests, pages, catalog)
    return load_pages(pages, catalog, fields=fields, search=search, strict=strict)


def load_concurrently(pages: Mapping[str, DataFrame], catalog: Warehouse) -> DataFrame:
    """Run the named loads concurrently, commit them in order, and return the inserted rows.

    Each row has its key, the load that inserted it (``stored_by``), whether multiple loads staged
    that key (``is_contested``), and a ``detail`` value that distinguishes their versions.
    """
    transactions = {name: catalog.begin() for name in pages}

    def stage_load(name: str) -> DataFrame:
        prepare_load(pages[name])(transactions[name])
        return _union_catalog_rows(
            transactions[name].view.without(transactions[name].base)
        )

    staged = run_concurrently(
        catalog.spark, [partial(stage_load, name) for name in pages]
    )
    inserted = []
    for name, transaction in transactions.items():
        snapshot = transaction.commit()
        commit_delta = snapshot.without(
            transaction.commits.numbered(snapshot.number - 1)
        )
        inserted.append(
            _union_catalog_rows(commit_delta).withColumn("stored_by", F.lit(name))
        )
    return (
        union_by_name([*inserted, *(df.drop("detail") for df in staged)])
        .groupBy("table_name", "file_id", "sub_key")
        .agg(
            F.max("stored_by").alias("stored_by"),
            F.expr("count_if(stored_by IS NULL) > 1 AS is_contested"),
            F.max("detail").alias("detail"),
        )
        .where("stored_by IS NOT NULL")
    )


def _union_catalog_rows(snapshot: Snapshot) -> DataFrame:
    return union_by_name(
        snapshot.read(table).selectExpr(
            f"'{table.name}' AS table_name",
            f"{table.key[0]} AS file_id",
            f"string({sub_key}) AS sub_key",
            f"string({detail}) AS detail",
        )
        for table, (sub_key, detail) in _SUMMARY_COLUMNS.items()
    )
