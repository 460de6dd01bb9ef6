"""Reports on files exposed outside the organisation or beyond their intended audience."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldersift.functions.evaluation import computed_once
from foldersift.functions.files import (
    first_owner_email,
    has_sensitive_word,
    is_folder,
    owner_account,
)
from foldersift.functions.grants import can_write, grant_domain, is_broad
from foldersift.functions.strict_json import json_value, scalar_sql
from foldersift.functions.times import timestamp_literal, valid_time
from foldersift.operators.joins import skew_join
from foldersift.operators.ordered import number_rows
from foldersift.selections import get_file_audiences, select_broad_grants
from foldersift.sources.scratch import checkpoint

# Files are classified by their widest audience. Ordered from widest to narrowest.
EXPOSURE_CLASSES = ("anyone", "outside", "domain", "limited", "unknown")


def external_sharing_by_domain(
    files: DataFrame, permissions: DataFrame, own_domain: str
) -> DataFrame:
    """Aggregate grants by external domain. Subdomains and lookalike domains count as external."""
    external_grant_counts = (
        permissions.withColumn("outside_domain", grant_domain())
        .where(F.col("outside_domain") != own_domain.lower())
        .groupBy("outside_domain", F.col("file_id").alias("id"))
        .agg(F.count("*").alias("grants"), F.bool_or(can_write()).alias("is_writable"))
    )
    return (
        skew_join(external_grant_counts, files, "id")
        .groupBy("outside_domain")
        .agg(
            F.sum("grants").alias("grant_count"),
            F.count("*").alias("file_count"),
            F.count_if("is_writable").alias("writable_count"),
            F.count_if(has_sensitive_word()).alias("sensitive_count"),
            F.count_distinct(owner_account()).alias("owner_count"),
        )
    )


def owner_exposure_scorecard(
    files: DataFrame, permissions: DataFrame, own_domain: str
) -> DataFrame:
    """Count each owner's files by exposure class and rank owners by externally shared files."""
    anyone, outside, domain, limited, unknown = range(len(EXPOSURE_CLASSES))
    grant_class = (
        F.when(F.col("perm_type") == "anyone", anyone)
        .when(grant_domain() != own_domain.lower(), outside)
        .when(F.col("perm_type") == "domain", domain)
        .otherwise(limited)
    )
    file_exposure = permissions.groupBy(F.col("file_id").alias("id")).agg(
        F.min(grant_class).alias("widest")
    )
    count_exprs = [
        F.expr(f"count_if(coalesce(widest, {unknown}) = {index}) AS {name}_count")
        for index, name in enumerate(EXPOSURE_CLASSES)
    ]
    scorecards = (
        files.select("id", owner_account().alias("owner"))
        .join(file_exposure, "id", "left")
        .groupBy("owner")
        .agg(F.count("owner").alias("file_count"), *count_exprs)
        .where("file_count > 0")
        .withColumn("exposed", F.expr("anyone_count + outside_count"))
        .withColumn("exposed_share", F.expr("exposed / file_count"))
    )
    numbered_scorecards = number_rows(scorecards, [F.desc("exposed"), "owner"], "place")
    ranks = numbered_scorecards.groupBy("exposed").agg(
        F.min("place").alias("exposure_rank")
    )
    return skew_join(numbered_scorecards, ranks, "exposed").drop("exposed", "place")


def stale_shared_files(
    files: DataFrame,
    permissions: DataFrame,
    user_files: DataFrame,
    log: DataFrame,
    before: str,
) -> DataFrame:
    """Return broadly shared files with no edits, views or other activity since ``before``."""
    activity = user_files.selectExpr("id", "viewed_by_me_time AS time").union(
        log.select("doc_id", "time")
    )
    latest_activity = (
        activity.dropna().groupBy("id").agg(F.max(valid_time("time")).alias("last_use"))
    )
    last_used = F.greatest(valid_time("modified_time"), "last_use")
    return (
        files.where("trashed IS NOT TRUE")
        .where(~is_folder())
        .join(get_file_audiences(permissions), "id")
        .join(latest_activity, "id", "left")
        .withColumns({"owner": first_owner_email(), "last_used": last_used})
        .where(
            F.col("last_used").isNull()
            | (F.col("last_used") < timestamp_literal(before))
        )
        .select("id", "name", "owner", "audience", "last_used")
    )


def geotagged_public_images(files: DataFrame, permissions: DataFrame) -> DataFrame:
    """Return public files with valid GPS coordinates in their image metadata.

    Excludes (0, 0), which cameras write when no location is available.
    """
    public_files = (
        select_broad_grants(permissions, ["anyone"])
        .groupBy(F.col("file_id").alias("id"))
        .agg(F.expr("bool_or(allow_file_discovery IS TRUE) AS discoverable"))
    )
    coordinates = [
        json_value("image_media_metadata", f"$.location.{axis}", "double").alias(axis)
        for axis in ("latitude", "longitude")
    ]
    return (
        files.where("image_media_metadata IS NOT NULL")
        .join(public_files, "id")
        .select("id", "name", "owners", computed_once(*coordinates), "discoverable")
        .where("abs(latitude) <= 90 AND abs(longitude) <= 180")
        .where("latitude != 0 OR longitude != 0")
        .withColumn("owner", first_owner_email())
        .select("id", "name", "owner", "latitude", "longitude", "discoverable")
    )


def exposed_copies(files: DataFrame, permissions: DataFrame) -> DataFrame:
    """Return restricted files that have a public duplicate with the same checksum and size."""
    content_keys = ["md5_checksum", "size"]
    visibility = permissions.groupBy(F.col("file_id").alias("id")).agg(
        F.expr("count_if(perm_type = 'anyone') > 0 AS is_public"),
        (F.count_if(is_broad()) == 0).alias("is_restricted"),
    )
    classified_files = files.where("md5_checksum IS NOT NULL AND size > 0").join(
        visibility, "id"
    )
    public_copies = (
        classified_files.where("is_public")
        .groupBy(*content_keys)
        .agg(F.count("*").alias("public_count"), F.min("id").alias("public_id"))
    )
    return skew_join(
        classified_files.where("is_restricted"), public_copies, content_keys
    ).select(
        "id", "name", first_owner_email().alias("owner"), "public_count", "public_id"
    )


def custom_property_inventory(files: DataFrame, permissions: DataFrame) -> DataFrame:
    """Count all files and broadly shared files per custom property key and value.

    Non-string values are treated as null. ``key_share`` is the fraction of files with that key
    that have that value.
    """
    properties = json_value("properties", "$", "map<string, variant>")
    value_counts = checkpoint(
        files.where("properties IS NOT NULL")
        .join(get_file_audiences(permissions), "id", "left")
        .select("audience", F.explode(properties).alias("property_key", "value"))
        .groupBy(
            "property_key",
            F.expr(scalar_sql("value", "string")).alias("property_value"),
        )
        .agg(F.count("*").alias("file_count"), F.count("audience").alias("broad_count"))
    )
    key_counts = value_counts.groupBy("property_key").agg(
        F.sum("file_count").alias("key_count")
    )
    return skew_join(value_counts, key_counts, "property_key").selectExpr(
        *value_counts.columns, "file_count / key_count AS key_share"
    )
