"""Folder graph nodes: the stored files, plus a placeholder for each dangling parent.

Placeholders are never written to the files table, so they can't block the real folder from being
inserted by a later load.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldersift.functions.files import owner_account
from foldersift.ingest.decode import ARRIVAL_ORDER
from foldersift.operators.joins import skew_join, union_by_name
from foldersift.operators.ordered import number_rows
from foldersift.sources.scratch import checkpoint

# LIKE pattern for the source system's user root ids, and the placeholder names.
ROOT_PATTERN = "0A%Uk9PVA"
ROOT_NAME = "root"
MISSING_NAME = "missing"


def distinct_parents(parents: DataFrame) -> DataFrame:
    """Return the distinct parent ids as ``id``."""
    return parents.select(F.col("parent_id").alias("id")).distinct()


def dangling_parents(files: DataFrame, parents: DataFrame) -> DataFrame:
    """Return parent ids missing from ``files``: user roots, shared drives and unlisted folders."""
    return distinct_parents(parents).join(files.select("id"), "id", "left_anti")


def build_placeholders(
    files: DataFrame, parents: DataFrame, root_pattern: str = ROOT_PATTERN
) -> DataFrame:
    """Build ``(id, name)`` per dangling parent: ``root`` on a pattern match, else ``missing``."""
    return dangling_parents(files, parents).withColumn(
        "name", placeholder_name(root_pattern)
    )


def inner_nodes(
    files: DataFrame, parents: DataFrame, root_pattern: str = ROOT_PATTERN
) -> DataFrame:
    """Return ``(id, name, is_placeholder)`` for non-leaf nodes, including all placeholders."""
    stored_files = files.selectExpr("id", "name", "true AS is_stored")
    name = F.when(F.col("is_stored"), F.col("name")).otherwise(
        placeholder_name(root_pattern)
    )
    return (
        distinct_parents(parents)
        .join(stored_files, "id", "left")
        .select("id", name.alias("name"), F.isnull("is_stored").alias("is_placeholder"))
    )


def with_placeholders(
    files: DataFrame, parents: DataFrame, root_pattern: str = ROOT_PATTERN
) -> DataFrame:
    """Return the union of files and placeholders, with an ``is_placeholder`` flag."""
    return union_by_name(
        [
            files.withColumn("is_placeholder", F.lit(False)),
            build_placeholders(files, parents, root_pattern).withColumn(
                "is_placeholder", F.lit(True)
            ),
        ]
    )


def get_parentless_nodes(nodes: DataFrame, parents: DataFrame) -> DataFrame:
    """Return the top-level nodes, where paths start: files and folders with no parent edge."""
    return nodes.join(parents.selectExpr("file_id AS id").distinct(), "id", "left_anti")


def with_parent_ids(
    nodes: DataFrame, parents: DataFrame, top_nodes: DataFrame | None = None
) -> DataFrame:
    """Return one row per node and parent, with a null ``parent_id`` for top-level nodes.

    Equivalent to a left join, but handles skew from files with very many parents.
    Pass ``top_nodes`` to reuse a precomputed result of :func:`get_parentless_nodes`.
    """
    child_nodes = skew_join(parents.withColumnRenamed("file_id", "id"), nodes, "id")
    return union_by_name(
        [
            child_nodes,
            get_parentless_nodes(nodes, parents) if top_nodes is None else top_nodes,
        ]
    )


def node_edges(files: DataFrame, parents: DataFrame) -> DataFrame:
    """Return edges whose child is a known node, flagging non-leaf children with ``is_inner``."""
    nodes = (
        files.selectExpr("id AS file_id", "false AS is_inner")
        .union(parents.selectExpr("parent_id", "true"))
        .groupBy("file_id")
        .agg(F.bool_or("is_inner").alias("is_inner"))
    )
    return skew_join(parents, nodes, "file_id")


def assign_db_id(nodes: DataFrame, order: Sequence[str] = ("id",)) -> DataFrame:
    """Assign the next sequential surrogate keys to nodes with no ``db_id``, in the given order."""
    existing_nodes = nodes.where("db_id IS NOT NULL")
    max_db_id = existing_nodes.selectExpr("coalesce(max(db_id), 0)").first()[0]
    new_nodes = number_rows(
        nodes.where("db_id IS NULL"), order, "db_id", start=max_db_id + 1
    )
    return existing_nodes.unionByName(new_nodes)


def assign_serial_numbers(
    files: DataFrame,
    parents: DataFrame,
    sightings: DataFrame,
    root_pattern: str = ROOT_PATTERN,
) -> DataFrame:
    """Return ``(id, origin, db_id)`` for all nodes after loading ``sightings``.

    Stored files keep their ``db_id``. Newly listed files are numbered next in arrival order,
    followed by roots and then missing parents, each ordered by id.
    """
    arrivals = checkpoint(
        sightings.select("id", "parents", F.struct(*ARRIVAL_ORDER).alias("arrival"))
    )
    stored_files = files.selectExpr("id", "'stored' AS origin", "db_id")
    new_files = (
        arrivals.groupBy("id")
        .agg(F.min("arrival").alias("arrival"), F.lit("listed").alias("origin"))
        .join(stored_files, "id", "left_anti")
    )
    placeholders = build_placeholders(
        files.select("id").union(arrivals.select("id").distinct()),
        parents.select("parent_id").union(arrivals.select(F.explode("parents"))),
        root_pattern,
    ).withColumnRenamed("name", "origin")
    origin_rank = F.array_position(
        F.lit(["listed", ROOT_NAME, MISSING_NAME]), F.col("origin")
    )
    nodes = union_by_name([stored_files, new_files, placeholders]).withColumn(
        "turn", origin_rank
    )
    return assign_db_id(nodes, ["turn", "arrival", "id"]).select(
        "id", "origin", "db_id"
    )


def placeholder_parents(
    files: DataFrame, parents: DataFrame, root_pattern: str = ROOT_PATTERN
) -> DataFrame:
    """Count each placeholder's children and their owners. ``contact`` owns the most children."""
    placeholders = build_placeholders(files, parents, root_pattern)
    children = skew_join(
        parents.withColumnRenamed("parent_id", "id"), placeholders, "id"
    )
    owners = files.select(F.col("id").alias("file_id"), "owners")
    return (
        skew_join(children, owners, "file_id", "left")
        .groupBy("id", "name", owner_account().alias("owner"))
        .agg(F.count("*").alias("children"))
        .groupBy("id", "name")
        .agg(
            F.sum("children").alias("child_count"),
            F.count("owner").alias("owner_count"),
            F.expr(
                "min_by(owner, (-children, owner)) FILTER (WHERE owner IS NOT NULL) AS contact"
            ),
        )
    )


def placeholder_name(root_pattern: str) -> Column:
    """Return the placeholder name for the ``id`` column."""
    return F.when(F.col("id").like(root_pattern), ROOT_NAME).otherwise(MISSING_NAME)
