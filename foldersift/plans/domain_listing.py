"""Discover the organisation's accounts and plan a listing run across all of them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldersift.functions.evaluation import computed_once
from foldersift.functions.files import owner_account
from foldersift.functions.grants import address_domain
from foldersift.functions.times import as_utc, timestamp_literal
from foldersift.ingest.decode import parse_pages
from foldersift.network.groups import all_people
from foldersift.operators.joins import union_by_name
from foldersift.operators.ordered import number_rows
from foldersift.schemas import REQUESTS, Table
from foldersift.sources.export import Export
from foldersift.sources.warehouse import Warehouse

PLANNED_REQUESTS = Table("planned_requests", REQUESTS.columns, REQUESTS.key)


def plan_domain_listing(
    export: Export, warehouse: Warehouse, domains: Sequence[str], exported_at: str
) -> DataFrame:
    """Rank the accounts in ``domains`` and write them as the requests for a new run.

    Never-listed accounts come first, then the least recently listed, with ties broken by most
    files owned. An account with ``user_files`` rows but no valid page is treated as listed at
    ``exported_at``. Accounts marked as deleted in a grant are excluded. The run id is the highest
    one in the exported pages plus one.
    """
    accounts = (
        _extract_account_references(export, exported_at)
        .where(address_domain("address").isin([domain.lower() for domain in domains]))
        .groupBy(F.lower("address").alias("user_email"))
        .agg(
            F.count("owns").alias("owned_count"),
            F.coalesce(F.max("landed"), F.max("exported")).alias("last_listed"),
            F.bool_or("deleted").alias("deleted"),
        )
        .where("deleted IS NOT TRUE")
    )
    sort_order = [F.asc_nulls_first("last_listed"), F.desc("owned_count"), "user_email"]
    numbered = number_rows(accounts, sort_order, "user_ord", start=0)
    run_id = export.pages.selectExpr("coalesce(max(run_id), 0) + 1").first()[0]
    requests = numbered.withColumns(
        {"run_id": F.lit(run_id), "resume_token": F.lit(None)}
    )
    warehouse.replace(PLANNED_REQUESTS, requests)
    return numbered.select("user_email", "user_ord", "owned_count", "last_listed")


def _extract_account_references(export: Export, exported_at: str) -> DataFrame:
    """Return one row per reference to an account ``address``, with any associated metadata."""
    address = F.col("user_email").alias("address")
    landed_at = F.when(F.col("fault").isNull(), as_utc("landed_at")).alias("landed")
    user_grants = export.permissions.where("perm_type = 'user'")
    return union_by_name(
        [
            export.files.select(
                computed_once(owner_account().alias("address")), F.expr("1 AS owns")
            ),
            user_grants.selectExpr("email_address AS address", "deleted"),
            export.user_files.select(
                address, timestamp_literal(exported_at).alias("exported")
            ),
            parse_pages(export.pages).select(address, landed_at),
            export.log.selectExpr("actor AS address"),
            all_people(export.group_members).toDF("address"),
        ]
    )
