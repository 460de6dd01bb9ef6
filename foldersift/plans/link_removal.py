"""Plan the removal of public and domain-wide grants. This is a dry run: nothing is revoked."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldersift.activity.entries import deduplicate_entries
from foldersift.functions.files import owner_account
from foldersift.functions.grants import is_in_force
from foldersift.network.groups import people
from foldersift.operators.joins import skew_join, union_by_name
from foldersift.schemas import PERMISSIONS, Table
from foldersift.selections import select_broad_grants
from foldersift.sources.export import Export
from foldersift.sources.scratch import checkpoint
from foldersift.sources.warehouse import Warehouse

GRANTS_TO_REVOKE = Table("grants_to_revoke", PERMISSIONS.columns, PERMISSIONS.key)

LOCKED_OUT_USERS = Table(
    "locked_out_users",
    {"file_id": "string", "person": "string", "is_inside": "boolean"},
    key=("file_id", "person"),
)


def plan_link_removal(
    export: Export, target: Warehouse, own_domain: str, at: str
) -> DataFrame:
    """Write the grants to revoke and the users who would lose access, and return per-file counts.

    A file's users are those who have acted on or viewed it. They retain access if they own the file
    or have a user or group grant that is active at time ``at``. ``anonymous_count`` is the number
    of log entries from unauthenticated visitors.
    """
    file_ids = export.files.selectExpr("id AS file_id")
    grants_to_revoke = skew_join(
        select_broad_grants(export.permissions), file_ids, "file_id", "left_semi"
    )
    grants_to_revoke = target.replace(GRANTS_TO_REVOKE, grants_to_revoke)
    revoke_counts = checkpoint(
        grants_to_revoke.groupBy("file_id").agg(F.count("*").alias("revoke_count"))
    )

    users = _flag_retained_access(_get_file_users(export, revoke_counts), export, at)
    is_internal = F.col("person").endswith(f"@{own_domain.lower()}")
    users = checkpoint(users.withColumn("is_inside", is_internal))
    target.replace(LOCKED_OUT_USERS, users.where("NOT is_kept"))

    user_counts = users.groupBy("file_id").agg(
        F.expr("count_if(is_kept) AS kept_count"),
        F.expr("count_if(NOT is_kept AND is_inside) AS inside_count"),
        F.expr("count_if(NOT is_kept AND NOT is_inside) AS outside_count"),
    )
    anonymous_counts = (
        deduplicate_entries(export.log.where("actor IS NULL"), "doc_id")
        .groupBy(F.col("doc_id").alias("file_id"))
        .agg(F.count("*").alias("anonymous_count"))
    )
    counts = revoke_counts.join(user_counts, "file_id", "left").join(
        anonymous_counts, "file_id", "left"
    )
    return counts.withColumnRenamed("file_id", "id").fillna(0)


def _get_file_users(export: Export, files: DataFrame) -> DataFrame:
    actors = export.log.selectExpr(
        "doc_id AS file_id", "lower(actor) AS person"
    ).dropna()
    viewers = export.user_files.where("viewed_by_me").selectExpr(
        "id", "lower(user_email)"
    )
    return checkpoint(
        skew_join(actors.union(viewers).distinct(), files, "file_id", "left_semi")
    )


def _flag_retained_access(users: DataFrame, export: Export, at: str) -> DataFrame:
    """Add ``is_kept``, which is true for users who retain access.

    Membership is checked only for each file's users, to avoid expanding grants to all members.
    """
    grants = export.permissions.where(is_in_force(at)).withColumn(
        "address", F.lower("email_address")
    )
    group_grants = (
        grants.where("perm_type = 'group'").select("file_id", "address").dropna()
    )
    candidates = skew_join(users, group_grants, "file_id")
    members = people(export.group_members, group_grants)
    authorized_users = union_by_name(
        [
            export.files.select(
                F.col("id").alias("file_id"), owner_account().alias("person")
            ),
            grants.where("perm_type = 'user'").selectExpr(
                "file_id", "address AS person"
            ),
            skew_join(candidates, members, ["address", "person"], "left_semi").drop(
                "address"
            ),
        ]
    )
    retained_access = authorized_users.distinct().withColumn("is_kept", F.lit(True))
    return users.join(retained_access, ["file_id", "person"], "left").fillna(
        False, "is_kept"
    )
