"""Metrics on how well each audit keyword identifies sensitive files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldersift.functions.aggregates import total
from foldersift.hierarchy.nodes import ROOT_NAME
from foldersift.hierarchy.tree import FolderTree
from foldersift.operators.joins import skew_join
from foldersift.selections import select_broad_grants, filter_sensitive_files


def keyword_yield(
    tree: FolderTree,
    permissions: DataFrame,
    verdicts: DataFrame,
    keywords: Sequence[str],
) -> DataFrame:
    """Return one row per keyword with counts of matching files, review verdicts and report rows.

    ``only_count`` counts files that match no other keyword. Each file uses its latest non-null
    verdict, with ties resolved as sensitive. ``rooted_count`` counts the report rows whose path
    starts at a user's root.
    """
    keyword_array = F.lit(sorted({keyword.lower() for keyword in keywords})).cast(
        "array<string>"
    )
    matched_files = filter_sensitive_files(
        tree.nodes.where("NOT is_placeholder"), keywords
    ).select("id", "name")

    roots = tree.nodes.where(F.col("is_placeholder") & (F.col("name") == ROOT_NAME))
    path_starts = tree.paths(matched_files).selectExpr("id", "ids[0] AS top")
    path_counts = (
        skew_join(
            path_starts, roots.selectExpr("id AS top", "true AS is_root"), "top", "left"
        )
        .groupBy("id")
        .agg(F.count("*").alias("paths"), F.count("is_root").alias("rooted"))
    )
    file_key = F.col("file_id").alias("id")
    grant_counts = (
        select_broad_grants(permissions)
        .groupBy(file_key)
        .agg(F.count("*").alias("grants"))
    )
    latest_verdict = F.expr("max((reviewed_at, is_sensitive)).is_sensitive AS verdict")
    file_verdicts = (
        verdicts.where("is_sensitive IS NOT NULL").groupBy(file_key).agg(latest_verdict)
    )

    keyword_counts = (
        matched_files.withColumn(
            "found_by",
            F.filter(keyword_array, lambda word: F.lower("name").contains(word)),
        )
        .join(path_counts, "id", "left")
        .join(grant_counts, "id", "left")
        .join(file_verdicts, "id", "left")
        .withColumn("keyword", F.explode("found_by"))
        .groupBy("keyword")
        .agg(
            F.count("*").alias("file_count"),
            F.expr("count_if(size(found_by) = 1) AS only_count"),
            F.expr("count_if(verdict) AS confirmed_count"),
            F.expr("count_if(NOT verdict) AS cleared_count"),
            total("paths * grants").alias("report_count"),
            total("rooted * grants").alias("rooted_count"),
        )
    )
    all_keywords = permissions.sparkSession.range(1).select(
        F.explode(keyword_array).alias("keyword")
    )
    return all_keywords.join(keyword_counts, "keyword", "left").fillna(0)
