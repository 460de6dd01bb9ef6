"""Reports on lapsed grants, missing inherited grants and access without a matching grant."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldersift.functions.files import first_owner_email
from foldersift.functions.grants import (
    ROLES,
    address_domain,
    can_write,
    inherited_role,
    role_rank,
)
from foldersift.functions.strict_json import json_value
from foldersift.functions.times import timestamp_literal, to_micros, valid_time
from foldersift.operators.joins import skew_join


def lapsed_grants(
    files: DataFrame,
    permissions: DataFrame,
    as_of: str,
    notice_period: timedelta = timedelta(days=30),
) -> DataFrame:
    """Return grants that need cleanup at the ``as_of`` timestamp.

    ``status`` is the first match among ``deleted_account``, ``bad_expiry`` (unparseable),
    ``expired`` and ``expiring`` (within ``notice_period``).
    """
    micros_to_expiry = F.unix_micros("expires_at") - F.unix_micros(
        timestamp_literal(as_of)
    )
    status = (
        F.when(F.col("deleted"), "deleted_account")
        .when(F.col("expires_at").isNull(), "bad_expiry")
        .when(micros_to_expiry <= 0, "expired")
        .when(micros_to_expiry <= to_micros(notice_period), "expiring")
    )
    flagged_grants = (
        permissions.where("deleted OR expiration_time IS NOT NULL")
        .withColumn("expires_at", valid_time("expiration_time"))
        .withColumn("status", status)
        .where("status IS NOT NULL")
        .selectExpr(
            "file_id", "id AS grant_id", "email_address", "role", "status", "expires_at"
        )
    )
    owners = files.selectExpr("id AS file_id", "owners")
    return skew_join(flagged_grants, owners, "file_id", "left").select(
        *flagged_grants.columns, first_owner_email().alias("owner")
    )


def unpropagated_grants(permissions: DataFrame, parents: DataFrame) -> DataFrame:
    """Return parent grants that are ``absent`` or ``weaker`` on a direct child.

    Children with no grants are skipped: the user who listed them could not read their grants.
    """
    edges_with_grants = skew_join(
        parents, permissions.select("file_id").distinct(), "file_id", "left_semi"
    )
    expected_grants = permissions.where(F.col("role").isin(*ROLES)).select(
        F.col("file_id").alias("parent_id"),
        F.col("id").alias("grant_id"),
        inherited_role().alias("expected_role"),
    )
    actual_grants = permissions.selectExpr(
        "file_id", "id AS grant_id", "role AS child_role", "true AS held"
    )
    return (
        skew_join(edges_with_grants, expected_grants, "parent_id")
        .join(actual_grants, ["file_id", "grant_id"], "left")
        .where(role_rank(F.col("child_role")) < role_rank(F.col("expected_role")))
        .withColumn("finding", F.expr("IF(held, 'weaker', 'absent')"))
        .select(
            "file_id", "parent_id", "grant_id", "expected_role", "child_role", "finding"
        )
    )


def unexplained_access(user_files: DataFrame, permissions: DataFrame) -> DataFrame:
    """Flag access with no grant (``no_grant``) or edit access with no write grant (``excess_edit``).

    Group grants match every user because group membership is unknown. Grants are pre-aggregated by
    grantee to avoid a many-to-many join between a popular file's views and grants.
    """
    grants = permissions.select(
        F.col("file_id").alias("id"),
        "perm_type",
        F.lower("email_address").alias("user"),
        F.lower("domain").alias("domain"),
        can_write().alias("writes"),
    )
    wildcard_counts = grants.groupBy("id").agg(
        F.expr("count_if(perm_type IN ('anyone', 'group')) AS covering_count"),
        F.expr(
            "count_if(perm_type IN ('anyone', 'group') AND writes) AS writing_count"
        ),
    )
    views = skew_join(user_files, wildcard_counts, "id").withColumns(
        {"user": F.lower("user_email"), "domain": address_domain("user_email")}
    )
    for perm_type in ("user", "domain"):
        grantee_counts = (
            grants.where(F.col("perm_type") == perm_type)
            .groupBy("id", perm_type)
            .agg(F.count("*").alias("covering"), F.count_if("writes").alias("writing"))
        )
        views = (
            skew_join(views, grantee_counts, ["id", perm_type], "left")
            .withColumn(
                "covering_count", F.expr("covering_count + zeroifnull(covering)")
            )
            .withColumn("writing_count", F.expr("writing_count + zeroifnull(writing)"))
            .drop("covering", "writing")
        )
    finding = F.when(F.col("covering_count") == 0, "no_grant").when(
        (F.col("writing_count") == 0)
        & json_value("capabilities", "$.canEdit", "boolean"),
        "excess_edit",
    )
    return views.select(
        "id", "user_email", finding.alias("finding"), "covering_count"
    ).where("finding IS NOT NULL")
