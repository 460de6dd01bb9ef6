"""Resolve grants to individual users by expanding nested groups.

A *group* is an address that appears as ``group_email``. Its *people* are its direct and transitive
members that are not groups themselves. All addresses are lowercased before comparison.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldersift.functions.grants import (
    ROLES,
    is_in_force,
    role_name_from_rank,
    role_rank,
)
from foldersift.operators.joins import skew_join, union_by_name
from foldersift.operators.reach import distances
from foldersift.session import run_concurrently
from foldersift.sources.scratch import checkpoint, stage

_FILE_PERSON_KEY = ["file_id", "person"]


def all_people(group_members: DataFrame) -> DataFrame:
    """Return one ``person`` row per membership, excluding members that are groups."""
    return _exclude_groups(
        _memberships(group_members).selectExpr("dst AS person"), group_members
    )


def people(group_members: DataFrame, addresses: DataFrame) -> DataFrame:
    """Expand group addresses to ``(address, person, hops)`` using the shortest membership path."""
    seeds = addresses.selectExpr("address AS src").distinct()
    reachable = distances(checkpoint(_memberships(group_members).distinct()), seeds)
    members = reachable.where("distance > 0").toDF("address", "person", "hops")
    return _exclude_groups(members, group_members)


def effective_access(
    permissions: DataFrame, group_members: DataFrame, as_of: str
) -> DataFrame:
    """Return each principal's highest role per file at ``as_of``, and the grant that provides it.

    A group grant expands to one ``user`` principal per person in the group. If there are none, the
    address is kept as a ``group`` principal. Ties between grants are broken by fewest ``hops``,
    then by lowest ID. ``grant_count`` counts all grants that apply to the principal on the file.
    """
    grants = _active_grants(permissions, as_of)
    group_grants = grants.where("kind = 'group'")
    expanded = skew_join(
        group_grants, people(group_members, group_grants), "address", "left"
    )
    access_paths = union_by_name(
        [grants.where("kind != 'group'"), expanded]
    ).selectExpr(
        "file_id",
        "IF(person IS NULL, kind, 'user') AS kind",
        "coalesce(person, address) AS principal",
        "struct(-rank AS weakness, coalesce(hops, 0) AS hops, grant_id) AS way",
    )
    return (
        access_paths.groupBy("file_id", "kind", "principal")
        .agg(F.min("way").alias("best"), F.count("*").alias("grant_count"))
        .withColumn("role", role_name_from_rank(-F.col("best.weakness")))
        .select(
            "file_id",
            "kind",
            "principal",
            "role",
            "best.grant_id",
            "best.hops",
            "grant_count",
        )
    )


def access_changes(
    permissions: DataFrame, old_members: DataFrame, new_members: DataFrame, as_of: str
) -> DataFrame:
    """Return the file-person pairs whose highest role differs between two membership exports.

    ``via_group`` is the lowest group address that grants the higher of the two roles. ``is_open``
    is true if a public or domain grant gives the person access regardless. An address that is a
    group in either export is not treated as a person.

    Only people who joined or left a group are joined to its files. All other grants are looked up
    for just those pairs, so replacing one member of a large group produces two rows per file.
    """
    grants = _active_grants(permissions, as_of)
    group_grants = stage(
        grants.where("kind = 'group'").select("file_id", "address", "rank")
    )
    memberships = _compare_memberships(old_members, new_members, group_grants)

    def get_highest_grant(side: str) -> Column:
        return F.expr(
            f"min(IF(in_{side}, struct(-rank AS weakness, address), NULL)) AS {side}"
        )

    candidates = stage(
        skew_join(group_grants, memberships.where("in_old != in_new"), "address")
        .groupBy(*_FILE_PERSON_KEY)
        .agg(get_highest_grant("old"), get_highest_grant("new"))
    )
    user_grants = grants.where("kind = 'user'").selectExpr(
        "file_id", "address AS person", "rank"
    )
    unchanged_grants = [
        user_grants.join(candidates, _FILE_PERSON_KEY, "left_semi"),
        _match_group_grants(
            candidates.select(*_FILE_PERSON_KEY),
            group_grants,
            memberships.where("in_old AND in_new"),
        ),
    ]
    baseline_ranks = (
        union_by_name(unchanged_grants)
        .groupBy(*_FILE_PERSON_KEY)
        .agg(F.max("rank").alias("floor"))
    )
    ranks = {
        f"{s}_rank": F.expr(f"greatest(-{s}.weakness, floor, 0)")
        for s in ("old", "new")
    }
    changed = (
        candidates.join(baseline_ranks, _FILE_PERSON_KEY, "left")
        .withColumns(ranks)
        .where("old_rank != new_rank")
    )
    change_sql = """CASE
        WHEN old_rank = 0 THEN 'gained' WHEN new_rank = 0 THEN 'lost'
        WHEN new_rank > old_rank THEN 'raised' ELSE 'lowered'
    END AS change"""
    return _with_open_access(changed, grants).select(
        *_FILE_PERSON_KEY,
        F.expr(change_sql),
        role_name_from_rank(F.col("old_rank")).alias("old_role"),
        role_name_from_rank(F.col("new_rank")).alias("new_role"),
        F.expr("IF(new_rank > old_rank, new.address, old.address) AS via_group"),
        "is_open",
    )


def _active_grants(permissions: DataFrame, as_of: str) -> DataFrame:
    address_sql = """lower(CASE perm_type
        WHEN 'anyone' THEN 'anyone' WHEN 'domain' THEN domain
        WHEN 'user' THEN email_address WHEN 'group' THEN email_address
    END) AS address"""
    return (
        permissions.where(F.col("role").isin(*ROLES) & is_in_force(as_of))
        .withColumn("rank", role_rank(F.col("role")))
        .selectExpr(
            "file_id", "id AS grant_id", "rank", "perm_type AS kind", address_sql
        )
        .where("address IS NOT NULL")
    )


def _compare_memberships(
    old_members: DataFrame, new_members: DataFrame, addresses: DataFrame
) -> DataFrame:
    """Expand the addresses in both exports and return ``(address, person, in_old, in_new)``."""
    tasks = [
        partial(people, members, addresses) for members in (old_members, new_members)
    ]
    old, new = run_concurrently(addresses.sparkSession, tasks)
    combined = union_by_name(
        [old.withColumn("is_new", F.lit(False)), new.withColumn("is_new", F.lit(True))]
    )
    memberships = combined.groupBy("address", "person").agg(
        F.expr("any(NOT is_new) AS in_old"), F.expr("any(is_new) AS in_new")
    )
    return stage(_exclude_groups(memberships, old_members.unionByName(new_members)))


def _match_group_grants(
    pairs: DataFrame, group_grants: DataFrame, members: DataFrame
) -> DataFrame:
    """Return ``(file_id, person, rank)`` for each group grant that applies to a given pair.

    Each pair is expanded from the side with fewer groups, then filtered against the other side.
    """
    for join_key, edges in (("file_id", group_grants), ("person", members)):
        pairs = skew_join(
            pairs,
            edges.groupBy(join_key).agg(F.count("*").alias(f"at_{join_key}")),
            join_key,
        )
    pairs = stage(
        pairs.selectExpr(*_FILE_PERSON_KEY, "at_file_id <= at_person AS from_file")
    )
    members = members.select("address", "person")
    expanded_by_file = skew_join(pairs.where("from_file"), group_grants, "file_id")
    expanded_by_person = skew_join(pairs.where("NOT from_file"), members, "person")
    matches = [
        skew_join(expanded_by_file, members, ["address", "person"], "left_semi"),
        skew_join(expanded_by_person, group_grants, ["file_id", "address"]),
    ]
    return union_by_name(matches).select(*_FILE_PERSON_KEY, "rank")


def _with_open_access(pairs: DataFrame, grants: DataFrame) -> DataFrame:
    """Add ``is_open``. Domains join on the text after the last ``@``, then are compared in full."""
    public_files = (
        grants.where("kind = 'anyone'")
        .selectExpr("file_id", "true AS is_public")
        .distinct()
    )
    domains = (
        grants.where("kind = 'domain'")
        .groupBy("file_id", F.substring_index("address", "@", -1).alias("ending"))
        .agg(F.collect_set(F.expr("concat('@', address)")).alias("domains"))
    )
    pairs_with_domain = pairs.withColumn("ending", F.substring_index("person", "@", -1))
    joined = skew_join(pairs_with_domain, public_files, "file_id", "left")
    is_open = F.expr(
        "(is_public OR exists(domains, each -> endswith(person, each))) IS TRUE"
    )
    return skew_join(joined, domains, ["file_id", "ending"], "left").withColumn(
        "is_open", is_open
    )


def _memberships(group_members: DataFrame) -> DataFrame:
    valid_members = group_members.where("member_email IS NOT NULL")
    return valid_members.selectExpr(
        "lower(group_email) AS src", "lower(member_email) AS dst"
    )


def _exclude_groups(df: DataFrame, group_members: DataFrame) -> DataFrame:
    groups = group_members.selectExpr("lower(group_email) AS person").distinct()
    return skew_join(df, groups, "person", "left_anti")
