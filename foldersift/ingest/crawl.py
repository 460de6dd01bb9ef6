"""Paginate through each user's listing by page token, optionally resuming from a saved token."""

import sys
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldersift.functions.aggregates import total
from foldersift.ingest.decode import parse_pages
from foldersift.ingest.fields import ALL_FIELDS
from foldersift.operators.dedup import keep_first, deduplicate_by_key
from foldersift.operators.joins import broadcast_if_small, skew_join, union_by_name
from foldersift.operators.reach import distances
from foldersift.schemas import LISTING_KEY
from foldersift.sources.scratch import SaveFn, checkpoint, save_with_metrics, stage
from foldersift.sources.service import PageSource

RUNNING = "running"


@dataclass(frozen=True)
class Crawl:
    """The result of one crawl step: the pages it consumed and one outcome row per listing.

    ``status`` is ``complete``; ``failed`` if a token got only unreadable responses;
    ``unanswered`` if it got no response; ``loop`` if it was already visited; or ``running`` if the
    step reached its page limit first. ``stop_token`` is the token at which the listing stopped.

    ``tokens`` has the listing key and ``page_token`` of each page, and doesn't scan the responses.
    """

    pages: DataFrame
    outcomes: DataFrame
    tokens: DataFrame


def crawl(
    requests: DataFrame,
    source: PageSource,
    fields: str = ALL_FIELDS,
    search: str | None = None,
    visited_tokens: DataFrame | None = None,
    save: SaveFn = stage,
) -> Crawl:
    """Crawl each requested user's listing from its resume token, or else from the first page.

    To continue from earlier steps, include ``page_count`` and ``record_count`` in the requests
    and pass each listing's earlier ``page_token`` values as ``visited_tokens``.

    Each token resolves to its readable response with the lowest fetch id. The tokens form a
    graph that is traversed by path doubling, so no task has to walk a long listing page by page.
    """
    cursors = (
        requests if "page_count" in requests.columns else to_empty_listings(requests)
    )
    responses = source.responses(cursors, fields, search, save)
    best_responses = checkpoint(
        _select_best_responses(
            responses, responses.limit(0) if visited_tokens is None else visited_tokens
        )
    )
    start_nodes = cursors.select(*LISTING_KEY, _resume_token_join_key().alias("src"))
    edges = best_responses.where("next_token IS NOT NULL").select(
        *LISTING_KEY,
        F.col("node").alias("src"),
        _token_join_key(F.col("next_token")).alias("dst"),
    )
    max_pages = source.pages_per_step or sys.maxsize
    reached_tokens, metrics = save_with_metrics(
        distances(edges, start_nodes, LISTING_KEY, within=max_pages)
        .selectExpr(*LISTING_KEY, "dst AS node", "distance")
        .join(best_responses, [*LISTING_KEY, "node"], "left")
        .withColumn("is_taken", F.expr(f"is_readable AND distance < {max_pages}")),
        taken="count_if(is_taken)",
    )

    outcome_sql = f"""struct(
        CASE
            WHEN was_followed THEN 'loop'
            WHEN distance = {max_pages} THEN '{RUNNING}'
            WHEN is_readable IS NULL THEN 'unanswered'
            WHEN NOT is_readable THEN 'failed'
            WHEN next_token IS NULL THEN 'complete'
            ELSE 'loop'
        END AS status,
        IF(is_taken, next_token, nullif(substring(node, 2), '')) AS stop_token
    )"""
    step_summary = reached_tokens.groupBy(*LISTING_KEY).agg(
        F.count_if("is_taken").alias("pages"),
        total("record_count", "is_taken").alias("records"),
        F.expr(f"max_by({outcome_sql}, distance) AS ending"),
    )
    outcomes = cursors.join(step_summary, list(LISTING_KEY)).selectExpr(
        *LISTING_KEY,
        "user_email",
        "page_count + pages AS page_count",
        "record_count + records AS record_count",
        "ending.*",
    )
    consumed_fetches = skew_join(
        reached_tokens.where("is_taken"), cursors, LISTING_KEY
    ).select("fetch_id", "user_email")
    pages = deduplicate_by_key(responses.drop("user_email"), "fetch_id").join(
        broadcast_if_small(consumed_fetches, metrics["taken"]), "fetch_id"
    )
    tokens = reached_tokens.where("is_taken AND fetch_id IS NOT NULL").selectExpr(
        *LISTING_KEY, "substring(nullif(node, ''), 2) AS page_token"
    )
    return Crawl(pages.select(*responses.columns), outcomes, tokens)


def filter_resumed_requests(requests: DataFrame, pages: DataFrame) -> DataFrame:
    """Return the requests whose resume token matches one of ``pages``, without reading bodies."""
    page_tokens = pages.select(
        *LISTING_KEY, _token_join_key(F.col("page_token")).alias("node")
    ).distinct()
    keyed_requests = requests.withColumn("node", _resume_token_join_key())
    return keyed_requests.join(page_tokens, page_tokens.columns, "left_semi").select(
        *requests.columns
    )


def to_empty_listings(requests: DataFrame) -> DataFrame:
    """Convert requests to listings with page and record counts of zero."""
    return requests.selectExpr("*", "0L AS page_count", "0L AS record_count")


def clear_resume_tokens(requests: DataFrame) -> DataFrame:
    """Set the resume tokens to null so that each listing restarts from the first page."""
    return requests.withColumn("resume_token", F.lit(None).cast("string"))


def find_resume_points(requests: DataFrame, pages: DataFrame) -> DataFrame:
    """Add ``first_page_no`` to each request: the first page that matches its resume token."""
    first_pages = pages.groupBy(
        *LISTING_KEY, F.col("page_token").alias("resume_token")
    ).agg(F.min("page_no").alias("first_page_no"))
    normalized_requests = requests.withColumn(
        "resume_token", F.expr("nullif(resume_token, '')")
    )
    return normalized_requests.join(first_pages, [*LISTING_KEY, "resume_token"], "left")


def resumed_pages(requests: DataFrame, pages: DataFrame) -> DataFrame:
    """Return each requested listing's pages from its resume token on, or all if it has no token.

    A token that matches no page yields no rows; see :func:`unmatched_tokens`.
    """
    resume_points = find_resume_points(requests, pages).drop("user_email")
    return (
        skew_join(pages, resume_points, LISTING_KEY)
        .where("resume_token IS NULL OR page_no >= first_page_no")
        .select(*pages.columns)
    )


def unmatched_tokens(requests: DataFrame, pages: DataFrame) -> DataFrame:
    """Return the requests whose resume token matches none of their pages."""
    resume_points = find_resume_points(requests, pages)
    return resume_points.where(
        "resume_token IS NOT NULL AND first_page_no IS NULL"
    ).drop("first_page_no")


def _token_join_key(token: Column) -> Column:
    """Build a null-safe join key that distinguishes a first page's null token from an empty one."""
    return F.coalesce(F.concat(F.lit(">"), token), F.lit(""))


def _resume_token_join_key() -> Column:
    return _token_join_key(F.expr("nullif(resume_token, '')"))


def _select_best_responses(
    responses: DataFrame, visited_tokens: DataFrame
) -> DataFrame:
    """Return the best response's metadata per listing and token, or a marker if already visited."""
    node = _token_join_key(F.col("page_token")).alias("node")
    response_metadata = parse_pages(responses).select(
        *LISTING_KEY,
        node,
        "fetch_id",
        F.expr("fault IS NULL AS is_readable"),
        F.expr("IF(fault IS NULL, next_token, NULL) AS next_token"),
        F.array_size("records").alias("record_count"),
        F.expr("struct(fault IS NOT NULL, fetch_id) AS preference"),
    )
    visited_markers = visited_tokens.select(
        *LISTING_KEY, node, F.lit(True).alias("was_followed")
    )
    return keep_first(
        union_by_name([response_metadata, visited_markers]),
        [*LISTING_KEY, "node"],
        ["preference"],
    )
