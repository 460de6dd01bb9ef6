"""Reports on file ownership, usage and ownerless shared drive files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldersift.functions.aggregates import total
from foldersift.functions.evaluation import computed_once
from foldersift.functions.files import owner_account, owner_accounts
from foldersift.functions.strict_json import json_value
from foldersift.functions.times import valid_time
from foldersift.operators.joins import skew_join
from foldersift.operators.ordered import running
from foldersift.selections import select_owner_grants, join_grants, join_user_views
from foldersift.sources.scratch import checkpoint

_INTERACTION_TIME_COLUMNS = (
    "viewed_by_me_time",
    "modified_by_me_time",
    "shared_with_me_time",
)


def file_user_views(files: DataFrame, user_files: DataFrame) -> DataFrame:
    """Rank each user's files by when that user last viewed, modified or received them."""
    file_owners = files.select("id", "name", owner_account().alias("owner"))
    views = join_user_views(file_owners, user_files).select(
        "id",
        "user_email",
        "name",
        F.expr("owner <=> lower(user_email) AS is_owner"),
        json_value("capabilities", "$.canEdit", "boolean").alias("can_edit"),
        F.greatest(*map(valid_time, _INTERACTION_TIME_COLUMNS)).alias("last_touch"),
    )
    # Range partitioning reads its input twice, first to sample it. Checkpoint so that the
    # expensive parsing runs only once.
    return running(
        checkpoint(views),
        by=["user_email"],
        order=[F.desc_nulls_last("last_touch"), "id"],
        sums={"recency_rank": F.lit(1)},
    )


def ownership_mismatches(files: DataFrame, permissions: DataFrame) -> DataFrame:
    """Return files whose ``owners`` differ from their owner grants, making reports inconsistent.

    Only owner grants are collected into an array, since a file's owners must already fit in its row.
    """
    granted_owners = (
        select_owner_grants(permissions)
        .groupBy(F.col("file_id").alias("id"))
        .agg(F.expr("sort_array(collect_set(lower(email_address))) AS granted"))
    )
    return (
        files.join(granted_owners, "id", "left")
        .withColumn("granted", F.expr("coalesce(granted, array())"))
        .select("id", computed_once(owner_accounts().alias("listed")), "granted")
        .where("NOT listed <=> granted")
        .selectExpr(
            "id",
            "IF(size(listed) > 0, array_join(listed, ','), NULL) AS listed_owners",
            "IF(size(granted) > 0, array_join(granted, ','), NULL) AS granted_owners",
            """CASE
                WHEN size(listed) = 0 THEN 'not_listed'
                WHEN size(granted) = 0 THEN 'not_granted'
                ELSE 'different'
            END AS finding""",
        )
    )


def offboarding_impact(
    files: DataFrame, user_files: DataFrame, parents: DataFrame
) -> DataFrame:
    """Measure the impact on other users of removing each owner's account and files.

    Trashed files are excluded. ``used_file_count`` counts files that another user has viewed.
    ``stranded_count`` counts other owners' files that would be orphaned because all their parents
    belong to this owner.
    """
    file_owners = checkpoint(
        files.where("trashed IS NOT TRUE").select("id", owner_account().alias("owner"))
    ).dropna()
    usage_counts = (
        join_user_views(file_owners, user_files.where("viewed_by_me"))
        .where("lower(user_email) != owner")
        .groupBy("owner")
        .agg(
            F.count_distinct("id").alias("used_file_count"),
            F.count_distinct(F.lower("user_email")).alias("user_count"),
        )
    )
    sole_parent_owners = (
        skew_join(parents, file_owners.toDF("parent_id", "holder"), "parent_id", "left")
        .groupBy(F.col("file_id").alias("id"))
        .agg(
            F.min("holder").alias("holder"),
            F.expr("count(holder) = count(*) AND min(holder) = max(holder) AS is_sole"),
        )
        .where("is_sole")
    )
    orphan_counts = (
        sole_parent_owners.join(file_owners, "id")
        .where("holder != owner")
        .groupBy(F.col("holder").alias("owner"))
        .agg(F.count("*").alias("stranded_count"))
    )
    file_counts = file_owners.groupBy("owner").agg(F.count("*").alias("file_count"))
    return (
        file_counts.join(usage_counts, "owner", "left")
        .join(orphan_counts, "owner", "left")
        .fillna(0)
    )


def shared_drive_summary(files: DataFrame, permissions: DataFrame) -> DataFrame:
    """Summarise the size, members and public files of each shared drive.

    Shared drive files are not covered by the owner reports.
    """
    drive_files = files.where("drive_id IS NOT NULL")
    file_stats = drive_files.groupBy("drive_id").agg(
        F.count("*").alias("file_count"),
        total("size").alias("size_bytes"),
        F.max(valid_time("modified_time")).alias("last_modified"),
    )
    access_stats = (
        join_grants(drive_files, permissions.where("deleted IS NOT TRUE"))
        .withColumn("member", F.lower("email_address"))
        .groupBy("drive_id")
        .agg(
            F.expr("count(DISTINCT member) AS member_count"),
            F.expr(
                "count(DISTINCT member) FILTER (WHERE role = 'organizer') AS organizer_count"
            ),
            F.expr(
                "count(DISTINCT id) FILTER (WHERE perm_type = 'anyone') AS public_count"
            ),
        )
    )
    return (
        file_stats.join(access_stats, "drive_id", "left")
        .fillna(0)
        .selectExpr("* EXCEPT (last_modified)", "last_modified")
    )
