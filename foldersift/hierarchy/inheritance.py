"""Inheritance of access, exposure and sensitivity from folders to their descendants."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldersift.functions.files import SENSITIVE_WORDS, is_folder
from foldersift.functions.grants import (
    ROLES,
    inherited_role,
    role_name_from_rank,
    role_rank,
)
from foldersift.hierarchy.containment import inner_edges, build_subgraphs
from foldersift.hierarchy.nodes import distinct_parents
from foldersift.operators.joins import skew_join
from foldersift.operators.reach import distances
from foldersift.operators.spreading import nearest_sources
from foldersift.selections import (
    get_file_audiences,
    select_broad_grants,
    folders,
    filter_sensitive_files,
)


def exposed_under_sensitive_folders(
    files: DataFrame,
    permissions: DataFrame,
    parents: DataFrame,
    keywords: Sequence[str] = SENSITIVE_WORDS,
) -> DataFrame:
    """Return widely shared files under sensitively named folders, with the nearest such folder."""
    sensitive_folders = filter_sensitive_files(folders(files), keywords)
    sources = sensitive_folders.selectExpr("id AS node", "0 AS priority")
    nearest_by_parent = nearest_sources(sources, inner_edges(parents)).selectExpr(
        "node AS parent_id",
        "struct(distance + 1 AS distance, source AS folder_id) AS nearest",
    )
    nearest_by_file = (
        skew_join(parents, nearest_by_parent, "parent_id")
        .groupBy(F.col("file_id").alias("id"))
        .agg(F.min("nearest").alias("nearest"))
    )
    exposed_files = (
        files.where(~is_folder())
        .join(get_file_audiences(permissions), "id")
        .join(nearest_by_file, "id")
        .select("id", "name", "audience", "nearest.*")
    )
    folder_names = sensitive_folders.selectExpr(
        "id AS folder_id", "name AS folder_name"
    )
    return skew_join(exposed_files, folder_names, "folder_id").select(
        "id", "name", "audience", "folder_id", "folder_name", "distance"
    )


def exposure_origins(permissions: DataFrame, parents: DataFrame) -> DataFrame:
    """Return broad grants not present on any parent, since grants must be revoked at their origin.

    ``reach_count`` is the number of files, including the origin, reachable through a contiguous
    chain of descendants with the same grant.
    """
    grants = select_broad_grants(permissions).selectExpr(
        "file_id", "id AS grant_id", "perm_type", "role"
    )
    edges, origins = build_subgraphs(
        grants.withColumnRenamed("file_id", "id"), parents, "grant_id"
    )
    reach_counts = (
        distances(edges, origins, ["grant_id"])
        .groupBy(F.col("src").alias("file_id"), "grant_id")
        .agg(F.count("*").alias("reach_count"))
    )
    return grants.join(reach_counts, ["file_id", "grant_id"])


def inherited_access(
    files: DataFrame, permissions: DataFrame, parents: DataFrame
) -> DataFrame:
    """Return each grantee's highest role on each file, across direct and inherited grants.

    ``source_id`` is the nearest file that grants that role. Competing grants are resolved per
    parent first, so a child receives one row per grantee and parent, not one per ancestor.
    """
    grants = permissions.where("deleted IS NOT TRUE").where(F.col("role").isin(*ROLES))
    grants = grants.withColumnsRenamed({"file_id": "source_id", "id": "grant_id"})
    best_grant = F.expr(
        "min_by(struct(rank, distance, source_id), (-rank, distance, source_id)) AS best"
    )

    sources = grants.select(
        F.col("source_id").alias("node"),
        "grant_id",
        (-role_rank(inherited_role())).alias("priority"),
    )
    sources = skew_join(
        sources, distinct_parents(parents).toDF("node"), "node", "left_semi"
    )
    propagated_grants = nearest_sources(sources, inner_edges(parents), ["grant_id"])
    children = parents.withColumnRenamed("parent_id", "node")
    inherited_grants = skew_join(children, propagated_grants, "node").selectExpr(
        "file_id",
        "grant_id",
        "-priority AS rank",
        "distance + 1 AS distance",
        "source AS source_id",
    )
    direct_grants = grants.withColumn("rank", role_rank(F.col("role"))).selectExpr(
        "source_id AS file_id", "grant_id", "rank", "0L AS distance", "source_id"
    )
    effective_grants = (
        inherited_grants.unionByName(direct_grants)
        .groupBy("file_id", "grant_id")
        .agg(best_grant)
    )
    return skew_join(
        effective_grants, files.selectExpr("id AS file_id"), "file_id", "left_semi"
    ).select(
        "file_id",
        "grant_id",
        role_name_from_rank(F.col("best.rank")).alias("role"),
        "best.source_id",
        "best.distance",
    )
