"""Named queries on the sharing network of an export."""

from pyspark.sql import DataFrame, SparkSession

from foldersift.network import accounts, groups
from foldersift.settings import EXPORTED_AT
from foldersift.sources.export import Export


def reshare_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each shared file from its recipient back to the original sharer."""
    return accounts.reshare_chains(Export(spark, data_dir).user_files)


def sharing_influence_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score accounts by PageRank on the sharing graph to estimate the impact of losing each one."""
    return accounts.sharing_influence_rank(Export(spark, data_dir).permissions)


def frequent_grantee_sets(
    spark: SparkSession, data_dir: str, *, min_files: int = 10
) -> DataFrame:
    """Find users who are often granted access to the same files, as candidates for a group."""
    return accounts.frequent_grantee_sets(
        Export(spark, data_dir).permissions, min_files
    )


def similar_access_users(
    spark: SparkSession, data_dir: str, *, threshold: float = 0.5
) -> DataFrame:
    """Find pairs of accounts with similar file access, such as delegates or duplicate accounts."""
    return accounts.similar_access_users(Export(spark, data_dir).permissions, threshold)


def collaboration_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of collaborating users in the sharing graph."""
    return accounts.collaboration_communities(Export(spark, data_dir).permissions)


def effective_group_access(
    spark: SparkSession, data_dir: str, *, at: str = EXPORTED_AT
) -> DataFrame:
    """Return each principal's effective role on each file after expanding groups."""
    export = Export(spark, data_dir)
    return groups.effective_access(export.permissions, export.group_members, at)


def group_membership_changes(
    spark: SparkSession, data_dir: str, *, at: str = EXPORTED_AT
) -> DataFrame:
    """Report file access gained, lost or changed between two group membership exports."""
    export = Export(spark, data_dir)
    old_members = export.group_members
    new_members = export.later_group_members
    return groups.access_changes(export.permissions, old_members, new_members, at)
