"""Structural analysis of the folder graph: cycles, connected components and unreachable files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldersift.functions.aggregates import total
from foldersift.functions.files import first_owner_email, owner_account
from foldersift.hierarchy.containment import (
    to_downward_edges,
    parent_ancestors,
    build_subgraphs,
)
from foldersift.hierarchy.nodes import (
    ROOT_NAME,
    ROOT_PATTERN,
    distinct_parents,
    node_edges,
    get_parentless_nodes,
    build_placeholders,
    with_parent_ids,
    with_placeholders,
)
from foldersift.operators.components import connected_components, cyclic_components
from foldersift.operators.joins import skew_join
from foldersift.operators.reach import distances
from foldersift.sources.scratch import checkpoint


def folder_cycles(parents: DataFrame) -> DataFrame:
    """Return the ids that are their own ancestors, grouped by strongly connected component.

    If ``has_outside_parent`` is false, no path enters the component, so users can't browse to it.
    """
    members = checkpoint(
        cyclic_components(to_downward_edges(parents)).toDF(
            "file_id", "cycle_id", "cycle_size"
        )
    )
    cycle_parents = members.selectExpr("file_id AS parent_id", "cycle_id")
    cycles_with_outside_parent = (
        skew_join(
            skew_join(parents, members, "file_id"),
            cycle_parents,
            cycle_parents.columns,
            "left_anti",
        )
        .selectExpr("cycle_id", "true AS has_outside_parent")
        .distinct()
    )
    return skew_join(
        members, cycles_with_outside_parent, "cycle_id", "left"
    ).selectExpr(
        "file_id AS id",
        "cycle_id",
        "cycle_size",
        "has_outside_parent IS TRUE AS has_outside_parent",
    )


def stranded_files(
    files: DataFrame, parents: DataFrame, root_pattern: str = ROOT_PATTERN
) -> DataFrame:
    """Return the files unreachable from a user's root or their own shared drive, with a reason."""
    top_nodes = checkpoint(
        get_parentless_nodes(distinct_parents(parents), parents).join(
            build_placeholders(files, parents, root_pattern), "id", "left"
        )
    )
    top_ancestors = skew_join(
        parent_ancestors(parents, among=top_nodes),
        top_nodes.selectExpr("id AS ancestor_id", "name AS placeholder"),
        "ancestor_id",
    )
    parent_summary = top_ancestors.groupBy("parent_id").agg(
        F.min("ancestor_id").alias("top_id"),
        F.bool_or(F.col("placeholder") == ROOT_NAME).alias("under_root"),
        F.expr("count(placeholder) > 0 AS under_placeholder"),
    )
    drives = top_ancestors.where("placeholder IS NOT NULL").selectExpr(
        "parent_id", "ancestor_id AS drive_id", "true AS under_own_drive"
    )

    file_parents = with_parent_ids(files.select("id", "drive_id"), parents)
    file_parents = skew_join(file_parents, parent_summary, "parent_id", "left")
    file_parents = skew_join(file_parents, drives, ["parent_id", "drive_id"], "left")
    reason_sql = """CASE
        WHEN count(parent_id) = 0 THEN 'parentless'
        WHEN count(top_id) = 0 THEN 'no_path'
        WHEN bool_or(under_placeholder) THEN 'under_missing'
        ELSE 'under_parentless'
    END AS reason"""
    unreachable = (
        file_parents.groupBy("id")
        .agg(
            F.expr(reason_sql),
            F.expr("min(IF(parent_id IS NULL, id, top_id)) AS top_id"),
            F.expr("count_if(under_root OR under_own_drive) AS anchors"),
        )
        .where("anchors = 0")
    )
    return files.join(unreachable, "id").select(
        "id", "name", first_owner_email().alias("owner"), "reason", "top_id"
    )


def hierarchy_components(files: DataFrame, parents: DataFrame) -> DataFrame:
    """Return totals for each connected component, identified by its lowest node id.

    Each leaf node is collapsed into one of its parents, and its other parents are linked to that
    representative, so the connected components search only processes nodes with children.
    """
    edges = node_edges(files, parents)
    representatives = checkpoint(
        edges.groupBy("file_id").agg(
            F.expr("min(IF(is_inner, file_id, parent_id)) AS node")
        )
    )
    contracted_edges = skew_join(parents, representatives, "file_id").selectExpr(
        "node AS src", "parent_id AS dst"
    )
    components = connected_components(contracted_edges.where("src != dst"))
    nodes = (
        with_placeholders(
            files.select("id", "size", owner_account().alias("owner")), parents
        )
        .join(representatives.withColumnRenamed("file_id", "id"), "id", "left")
        .withColumn("node", F.coalesce("node", "id"))
    )
    return (
        skew_join(nodes, components, "node", "left")
        .groupBy(F.coalesce("component", "node").alias("component"))
        .agg(
            F.min("id").alias("component_id"),
            F.expr("count_if(NOT is_placeholder) AS file_count"),
            F.count_if("is_placeholder").alias("placeholder_count"),
            F.count_distinct("owner").alias("owner_count"),
            total("size").alias("size_bytes"),
        )
        .drop("component")
    )


def user_visible_hierarchy(user_files: DataFrame, parents: DataFrame) -> DataFrame:
    """Return each file's position in the hierarchy visible to each user.

    A user sees only the edges between files that they can list. A file with no visible parent is
    an entry point. Each row has the file's nearest entry point, its ``depth`` below that entry
    point, and the number of entry points it is reachable from.
    """
    visible_files = checkpoint(
        user_files.selectExpr("lower(user_email) AS user_email", "id").distinct()
    )
    edges, entry_points = build_subgraphs(visible_files, parents, "user_email")
    positions = (
        distances(edges, entry_points, ["user_email"])
        .groupBy("user_email", F.col("dst").alias("id"))
        .agg(
            F.expr("min_by(src, (distance, src)) AS entry_id"),
            F.min("distance").alias("depth"),
            F.count("*").alias("entry_count"),
        )
    )
    return visible_files.join(positions, ["user_email", "id"], "left").fillna(
        0, "entry_count"
    )
