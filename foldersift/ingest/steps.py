"""Individual load steps exposed as named queries, for tracing the lineage of a stored row."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldersift import settings
from foldersift.functions.files import is_recent_document
from foldersift.ingest.crawl import crawl, resumed_pages
from foldersift.ingest.decode import (
    ARRIVAL_ORDER,
    decode,
    get_rejects,
    decode_sightings,
)
from foldersift.ingest.normalize import get_earliest_rows, get_candidate_rows
from foldersift.operators.dedup import keep_first
from foldersift.schemas import FILES, PARENTS, PERMISSIONS, USER_FILES, Table
from foldersift.sources.export import Export
from foldersift.sources.scratch import save_with_metrics
from foldersift.sources.service import SavedResponses
from foldersift.sources.snapshot import LookupKeys

_PAGE_ID_COLUMNS = (
    "fetch_id",
    "run_id",
    "user_ord",
    "user_email",
    "page_no",
    "page_token",
)


def scan_paged_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pages fetched by a crawl that starts each listing at its resume token."""
    export = Export(spark, data_dir)
    return crawl(export.requests, SavedResponses(export.pages)).pages.select(
        *_PAGE_ID_COLUMNS
    )


def scan_resume_token(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the landed pages at or after each listing's resume token."""
    export = Export(spark, data_dir)
    return (
        resumed_pages(export.requests, export.pages)
        .select(*_PAGE_ID_COLUMNS)
        .distinct()
    )


def scan_listing_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every sighting with its user, file, page and position within the page."""
    sightings = decode_sightings(_pages(spark, data_dir))
    return sightings.select(*ARRIVAL_ORDER, "user_email", "id", "name", "mime_type")


def scan_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rejected pages and records by run and reason."""
    rejects = get_rejects(decode(Export(spark, data_dir).pages))
    return rejects.groupBy("run_id", "reason").agg(F.count("*").alias("reject_count"))


def project_field_mask(
    spark: SparkSession, data_dir: str, *, fields: str = settings.FIELD_LIST
) -> DataFrame:
    """Return the sightings decoded with the given field mask."""
    return decode_sightings(_pages(spark, data_dir), fields).selectExpr(
        "fetch_id",
        "pos",
        "id",
        "name",
        "description",
        "mime_type",
        "bigint(array_size(permissions)) AS grant_count",
        "bigint(array_size(parents)) AS parent_count",
    )


def filter_listing(
    spark: SparkSession, data_dir: str, *, modified_after: str = settings.RECENT_AFTER
) -> DataFrame:
    """Filter the sightings to recently modified documents."""
    recent = decode_sightings(
        _pages(spark, data_dir), search=is_recent_document(modified_after)
    )
    return recent.select("fetch_id", "pos", "id", "name", "modified_time")


def normalize_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all candidate file rows with their source page and position."""
    return _load_candidate_rows(spark, data_dir, FILES).drop("db_id")


def normalize_user_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all candidate user file rows with their source page and position."""
    return _load_candidate_rows(spark, data_dir, USER_FILES)


def normalize_permissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all candidate grants with their source page and position."""
    return _load_candidate_rows(spark, data_dir, PERMISSIONS)


def normalize_parents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all candidate parent edges with their source page and position."""
    return _load_candidate_rows(spark, data_dir, PARENTS)


def dedup_first_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each file's earliest sighting, which is the source of its stored row."""
    sightings = decode_sightings(Export(spark, data_dir).pages).select(
        "id", "user_email", "fetch_id", "pos", F.struct(*ARRIVAL_ORDER).alias("arrival")
    )
    return keep_first(sightings, ["id"], ["arrival"])


def sink_insert_if_absent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append listed grants with new keys to a copy of the permissions table and return it."""
    export = Export(spark, data_dir)
    catalog = export.working_copy(PERMISSIONS)
    grants, metrics = save_with_metrics(
        get_earliest_rows(decode_sightings(export.pages), PERMISSIONS), count="count(*)"
    )
    catalog.insert_absent(
        PERMISSIONS, grants, LookupKeys(grants.select("file_id"), metrics["count"])
    )
    return catalog.read(PERMISSIONS)


def _pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return Export(spark, data_dir).unique_pages


def _load_candidate_rows(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    candidates = get_candidate_rows(decode_sightings(_pages(spark, data_dir)), table)
    return candidates.select("arrival.fetch_id", "arrival.pos", *table.columns)
