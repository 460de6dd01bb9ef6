"""The crawl command: fetch users' pages into a landing folder in resumable steps.

Each step writes its pages and then saves every listing's next page token. A crawl interrupted
between the two writes replays those pages from the landing folder instead of fetching them again.
"""

from collections.abc import Mapping, Sequence
from itertools import count, islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldersift.ingest.crawl import (
    RUNNING,
    filter_resumed_requests,
    crawl,
    to_empty_listings,
)
from foldersift.ingest.fields import ALL_FIELDS
from foldersift.operators.dedup import keep_last
from foldersift.operators.ordered import number_rows
from foldersift.schemas import LISTING_KEY, REQUESTS, Table
from foldersift.sources.landing import Landing
from foldersift.sources.scratch import checkpoint, save_with_metrics, scoped_stage
from foldersift.sources.service import PageSource, SavedResponses
from foldersift.sources.warehouse import Warehouse
from foldersift.streaming.upserts import UpsertTable

CRAWL_OUTCOMES = Table(
    "crawl_outcomes",
    {
        "run_id": "bigint",
        "user_ord": "bigint",
        "user_email": "string",
        "page_count": "bigint",
        "record_count": "bigint",
        "status": "string",
        "stop_token": "string",
    },
    key=LISTING_KEY,
)

# Page tokens each listing has followed, with the listing's page count at the end of that step.
FOLLOWED_TOKENS = Table(
    "followed_tokens",
    {
        "user_ord": "bigint",
        "page_token": "string",
        "reached": "bigint",
        "run_id": "bigint",
    },
    partition_by=("run_id",),
)

_RESTARTABLE_STATUSES = ("failed", "unanswered")


def build_requests(
    spark: SparkSession,
    run_id: int,
    users: Sequence[str],
    tokens: Mapping[str, str] | None = None,
) -> DataFrame:
    """Build one request per user for a run, starting from the user's resume token if given."""
    rows = [
        (run_id, user_ord, user, (tokens or {}).get(user))
        for user_ord, user in enumerate(users)
    ]
    return spark.createDataFrame(rows, REQUESTS.ddl)


def get_unfinished_requests(catalog: Warehouse) -> DataFrame:
    """Return requests that resume an interrupted crawl's listings from their saved tokens."""
    return _get_resume_cursors(UpsertTable(catalog, CRAWL_OUTCOMES).read()).select(
        *REQUESTS.columns
    )


def build_restart_requests(catalog: Warehouse, run_id: int) -> DataFrame:
    """Build requests that resume each user's latest listing in a new run, if failed or unanswered."""
    outcomes = UpsertTable(catalog, CRAWL_OUTCOMES).read()
    latest = keep_last(
        outcomes.withColumn("turn", F.struct(*LISTING_KEY)), ["user_email"], ["turn"]
    )
    restartable = latest.where(F.col("status").isin(*_RESTARTABLE_STATUSES))
    run_outcomes = outcomes.where(F.col("run_id") == run_id)
    next_user_ord = run_outcomes.selectExpr("coalesce(max(user_ord) + 1, 0)").first()[0]
    numbered = number_rows(restartable, LISTING_KEY, "place", start=next_user_ord)
    return numbered.select(
        F.lit(run_id).cast("long"), "place", "user_email", "stop_token"
    ).toDF(*REQUESTS.columns)


def crawl_users(
    requests: DataFrame,
    source: PageSource,
    landing: Landing,
    catalog: Warehouse,
    fields: str = ALL_FIELDS,
    search: str | None = None,
    max_steps: int | None = None,
) -> DataFrame:
    """Crawl the requested listings into the landing folder and return each listing's progress.

    Listings already in the catalog resume from their saved progress, and finished ones are
    skipped. After ``max_steps``, unfinished listings stay ``running`` for a later call.
    """
    progress = UpsertTable(catalog, CRAWL_OUTCOMES)
    saved_progress = progress.read().selectExpr(
        *LISTING_KEY, "user_email AS saved_user", "status"
    )
    requests, metrics = save_with_metrics(
        requests.join(saved_progress, list(LISTING_KEY), "left"),
        new="count_if(status IS NULL)",
        stopped=f"count_if(status = '{RUNNING}')",
        clashing="count_if(user_email != saved_user)",
        first_run="min(run_id)",
    )
    if metrics["clashing"]:
        raise ValueError(
            "These places of the run belong to other users; give a new run id"
        )
    if metrics["new"]:
        new_listings = to_empty_listings(requests.where("status IS NULL")).fillna(
            RUNNING, "status"
        )
        progress.upsert(
            new_listings.withColumnRenamed("resume_token", "stop_token"),
            progress.next_batch(),
        )

    listing_keys = requests.select(*LISTING_KEY)
    run_filter = F.col("run_id") >= metrics["first_run"]

    def run_step(page_source: PageSource, is_replay: bool = False) -> bool:
        cursors = _get_resume_cursors(progress.read(among=listing_keys))
        if is_replay:
            cursors = filter_resumed_requests(cursors, page_source.pages)
        if page_source.listings_per_step:
            cursors = cursors.orderBy(*LISTING_KEY).limit(page_source.listings_per_step)
        cursors, cursor_metrics = save_with_metrics(cursors, count="count(*)")
        if not cursor_metrics["count"]:
            return False
        tokens = catalog.read(FOLLOWED_TOKENS).where(run_filter)
        followed_tokens = tokens.join(cursors, list(LISTING_KEY)).where(
            "reached <= page_count"
        )
        with scoped_stage(catalog.spark) as save:
            result = crawl(cursors, page_source, fields, search, followed_tokens, save)
            outcomes = checkpoint(result.outcomes)
            if is_replay:
                outcomes = outcomes.replace(
                    list(_RESTARTABLE_STATUSES), RUNNING, "status"
                )
            else:
                landing.deliver(result.pages)
            active_listings = _get_resume_cursors(outcomes).selectExpr(
                *LISTING_KEY, "page_count AS reached"
            )
            catalog.append(
                FOLLOWED_TOKENS, result.tokens.join(active_listings, list(LISTING_KEY))
            )
            progress.upsert(outcomes, progress.next_batch())
        return True

    if metrics["stopped"] and landing.exists():
        run_step(SavedResponses(landing.read().where(run_filter)), is_replay=True)
    for _ in islice(count(), max_steps):
        if not run_step(source):
            break
    return progress.read(among=listing_keys)


def _get_resume_cursors(outcomes: DataFrame) -> DataFrame:
    running = outcomes.where(F.col("status") == RUNNING)
    return running.drop("status").withColumnRenamed("stop_token", "resume_token")
