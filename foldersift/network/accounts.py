"""Reshare chains, influence ranking, community detection and access similarity for accounts.

An account is identified by its lowercased email address.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldersift.functions.evaluation import computed_once
from foldersift.functions.strict_json import json_value
from foldersift.operators.communities import detect_communities
from foldersift.operators.joins import skew_join
from foldersift.operators.overlap import frequent_sets, similar_pairs
from foldersift.operators.pagerank import pagerank
from foldersift.operators.reach import find_chain_ends
from foldersift.sources.scratch import checkpoint


def reshare_chains(user_files: DataFrame) -> DataFrame:
    """Return who shared each file with each user, the chain's ``origin`` and the ``hops`` to it.

    A cyclic chain has no origin. Rows that list a user as their own sharer are ignored.
    """
    sharer = F.lower(json_value("sharing_user", "$.emailAddress")).alias("dst")
    sharers = (
        user_files.where("sharing_user IS NOT NULL")
        .select("id", F.lower("user_email").alias("src"), computed_once(sharer))
        .where("dst != src")
        .groupBy("id", "src")
        .agg(F.min("dst").alias("dst"))
    )
    return find_chain_ends(sharers, scope=["id"]).toDF(
        "id", "user_email", "shared_by", "origin", "hops"
    )


def sharing_influence_rank(permissions: DataFrame, iterations: int = 20) -> DataFrame:
    """Score accounts by PageRank over owner-to-grantee edges, weighted by shared file count."""
    edges = _shares(permissions).groupBy("src", "dst").agg(F.count("*").alias("weight"))
    return pagerank(edges, iterations).toDF("email_address", "score", "sharer_count")


def collaboration_communities(permissions: DataFrame) -> DataFrame:
    """Detect communities of users who share more with each other than with other users."""
    edges = (
        _shares(permissions.where("perm_type = 'user'"))
        .where("NOT between_owners OR src < dst")
        .groupBy(
            F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst")
        )
        .agg(F.count("*").alias("weight"))
    )
    members = checkpoint(
        detect_communities(edges).toDF("email_address", "link_weight", "community")
    )
    sizes = members.groupBy("community").agg(F.count("*").alias("community_size"))
    return skew_join(members, sizes, "community").select(
        *members.columns, "community_size"
    )


def frequent_grantee_sets(permissions: DataFrame, min_files: int = 10) -> DataFrame:
    """Find pairs and triples of users with grants on at least ``min_files`` common files."""
    user_grants = permissions.where(
        "perm_type = 'user' AND role IN ('reader', 'commenter', 'writer') AND deleted IS NOT TRUE"
    )
    itemsets = frequent_sets(_memberships(user_grants), min_files)
    return itemsets.toDF("member_1", "member_2", "member_3", "file_count")


def similar_access_users(permissions: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Find all user pairs whose file sets have a Jaccard similarity of at least ``threshold``."""
    pairs = similar_pairs(
        _memberships(permissions.where("perm_type = 'user'")), threshold
    )
    return pairs.withColumnsRenamed({"low": "user_a", "high": "user_b"})


def _memberships(grants: DataFrame) -> DataFrame:
    email_grants = grants.where("email_address IS NOT NULL")
    return email_grants.selectExpr(
        "lower(email_address) AS member", "file_id AS basket"
    ).distinct()


def _shares(grants: DataFrame) -> DataFrame:
    """Return one row per file, owner ``src`` and other account ``dst`` with a grant on the file."""
    grantees = (
        grants.where("email_address IS NOT NULL")
        .groupBy("file_id", F.lower("email_address").alias("dst"))
        .agg(F.expr("bool_or(role <=> 'owner') AS between_owners"))
    )
    owners = grantees.where("between_owners").selectExpr("file_id", "dst AS src")
    return skew_join(grantees, owners, "file_id").where("src != dst")
