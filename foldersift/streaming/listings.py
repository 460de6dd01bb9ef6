"""Streaming jobs over incoming listing pages.

Deduplication keys must never expire, so the stored tables act as the state and there is no
watermark. Each micro-batch only inserts missing rows, which also makes replays idempotent.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from foldersift.ingest import decode
from foldersift.ingest.load import load_pages
from foldersift.operators.dedup import keep_first
from foldersift.operators.joins import prefilter, skew_join
from foldersift.schemas import LISTING_KEY, PERMISSIONS, Table
from foldersift.selections import select_broad_grants, filter_sensitive_files
from foldersift.sources.scratch import save_with_metrics, scoped_stage
from foldersift.sources.warehouse import Warehouse
from foldersift.streaming.runner import AVAILABLE_NOW, StreamOptions, start
from foldersift.streaming.upserts import UpsertTable

SENSITIVE_ALERTS = Table(
    "sensitive_alerts",
    {
        "file_id": "string",
        "grant_id": "string",
        "perm_type": "string",
        "name": "string",
        "fetch_id": "bigint",
        "user_email": "string",
    },
    key=("file_id", "grant_id"),
)

FETCHES = Table(
    "fetches",
    {
        "fetch_id": "bigint",
        "user_ord": "bigint",
        "page_no": "bigint",
        "is_readable": "boolean",
        "next_token": "string",
        "run_id": "bigint",
    },
    key=("fetch_id",),
    partition_by=("run_id",),
)

CRAWL_PROGRESS = Table(
    "crawl_progress",
    {
        "run_id": "bigint",
        "user_ord": "bigint",
        "fetch_count": "bigint",
        "bad_count": "bigint",
        "page_count": "bigint",
        "next_page_no": "bigint",
        "restart_token": "string",
        "is_complete": "boolean",
    },
    key=LISTING_KEY,
)


def ingest_listings(
    pages: DataFrame, catalog: Warehouse, options: StreamOptions = AVAILABLE_NOW
) -> StreamingQuery:
    """Load pages into the catalog as they arrive, keeping the first row received for each key."""

    def load_batch(batch_df: DataFrame, _batch_id: int) -> None:
        with scoped_stage(catalog.spark) as save:
            load_pages(batch_df, catalog, order=decode.LANDING_ORDER, save=save)

    return start(pages.writeStream.foreachBatch(load_batch), catalog, "ingest", options)


def sensitive_alerts(
    pages: DataFrame,
    warehouse: Warehouse,
    options: StreamOptions = AVAILABLE_NOW,
    known: DataFrame | None = None,
) -> StreamingQuery:
    """Raise one alert per new broad grant on a file with a sensitive name.

    A grant is new if it is not in ``known``, by default the catalog's grants at stream start.
    """
    if known is None:
        known = warehouse.read(PERMISSIONS)
    sensitive_files_df = filter_sensitive_files(decode.decode_sightings(pages))
    grants_df = sensitive_files_df.selectExpr(
        "id AS file_id",
        "name",
        "fetch_id",
        "user_email",
        f"struct({', '.join(decode.LANDING_ORDER)}) AS landed",
        "posexplode(permissions) AS (place, element)",
    ).selectExpr("* EXCEPT (element)", "element.id AS grant_id", "element.perm_type")
    key_cols = list(SENSITIVE_ALERTS.key)

    def write_alerts(batch_df: DataFrame, _batch_id: int) -> None:
        with scoped_stage(warehouse.spark) as save:
            deduped_df = keep_first(batch_df, key_cols, ["landed", "place"])
            staged_df, metrics = save_with_metrics(deduped_df, save, hits="count(*)")
            existing_df = prefilter(
                known, "file_id", staged_df.select("file_id"), metrics["hits"]
            )
            new_grants_df = staged_df.join(
                existing_df.selectExpr("file_id", "id AS grant_id"),
                key_cols,
                "left_anti",
            )
            warehouse.insert_absent(SENSITIVE_ALERTS, new_grants_df)

    writer = select_broad_grants(grants_df).writeStream.foreachBatch(write_alerts)
    return start(writer, warehouse, SENSITIVE_ALERTS.name, options)


def crawl_progress(
    pages: DataFrame, warehouse: Warehouse, options: StreamOptions = AVAILABLE_NOW
) -> StreamingQuery:
    """Track each listing's progress. A micro-batch recomputes only the listings it affects."""
    progress_table = UpsertTable(warehouse, CRAWL_PROGRESS)

    def update_progress(batch_df: DataFrame, batch_id: int) -> None:
        with scoped_stage(warehouse.spark) as save:
            staged_df, metrics = save_with_metrics(
                batch_df.distinct(), save, low="min(run_id)", high="max(run_id)"
            )
            partition_filter = F.col("run_id").between(metrics["low"], metrics["high"])
            warehouse.insert_absent(FETCHES, staged_df, partition_filter)
            affected_fetches_df = skew_join(
                warehouse.read(FETCHES).where(partition_filter),
                staged_df.select(*LISTING_KEY).distinct(),
                LISTING_KEY,
                "left_semi",
            )
            progress_table.upsert(
                compute_listing_progress(affected_fetches_df), batch_id
            )

    fetches_df = decode.parse_pages(pages).withColumn(
        "is_readable", F.col("fault").isNull()
    )
    writer = fetches_df.select(*FETCHES.columns).writeStream.foreachBatch(
        update_progress
    )
    return start(writer, warehouse, CRAWL_PROGRESS.name, options)


def compute_listing_progress(fetches_df: DataFrame) -> DataFrame:
    """Compute each listing's progress up to its first missing page, and the token to resume from.

    Each response counts toward its own page number and, if readable, provides the token for the
    next. The first missing page is the lowest expected page number with no readable response.
    """
    stacked_df = fetches_df.selectExpr(
        *LISTING_KEY,
        "fetch_id",
        "is_readable",
        "next_token",
        "stack(3, 'own', page_no, 'next', page_no + 1, 'first', 0L) AS (filed_as, number)",
    )
    is_next_page = "filed_as = 'next' AND is_readable AND number > 0"
    page_stats_df = stacked_df.groupBy(*LISTING_KEY, "number").agg(
        F.expr("count_if(filed_as = 'own') AS fetches"),
        F.expr("count_if(filed_as = 'own' AND is_readable) AS good"),
        F.expr(f"bool_or(filed_as = 'first' OR {is_next_page}) AS is_due"),
        F.expr(f"min_by(next_token, fetch_id) FILTER (WHERE {is_next_page}) AS token"),
    )
    return (
        page_stats_df.groupBy(*LISTING_KEY)
        .agg(
            F.expr("sum(fetches) AS fetch_count"),
            F.expr("sum(fetches - good) AS bad_count"),
            F.expr("count_if(good > 0) AS page_count"),
            F.expr("min(number) FILTER (WHERE is_due AND good = 0) AS next_page_no"),
            F.expr(
                "min_by(token, number) FILTER (WHERE is_due AND good = 0) AS restart_token"
            ),
        )
        .withColumn("is_complete", F.expr("next_page_no > 0 AND restart_token IS NULL"))
    )
