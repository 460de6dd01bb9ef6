"""Recursive folder aggregates: size, duplicate content and audience."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldersift.functions.aggregates import distinct_sketch
from foldersift.functions.files import is_folder
from foldersift.hierarchy.containment import Containment, subtree_totals
from foldersift.hierarchy.nodes import node_edges
from foldersift.operators.joins import skew_join
from foldersift.selections import folders
from foldersift.sources.scratch import checkpoint


def folder_bytes(files: DataFrame, parents: DataFrame) -> DataFrame:
    """Return subfolder, file and byte totals per folder, counting each descendant once."""
    metrics = files.select(
        "id",
        is_folder().cast("long").alias("folder_count"),
        (~is_folder()).cast("long").alias("file_count"),
        F.col("size").alias("size_bytes"),
        F.expr("IF(trashed, size, 0) AS trashed_bytes"),
    )
    totals = subtree_totals(metrics, parents)
    return folders(files).select("id", "name").join(totals, "id", "left").fillna(0)


def duplicate_folders(
    files: DataFrame, parents: DataFrame, min_checksums: int = 2
) -> DataFrame:
    """Find folders whose descendants have the same set of checksums, ignoring names and layout.

    The sets are never collected. They are compared by size and by an order-independent 192-bit
    digest that supports partial aggregation.
    """
    checksums = files.selectExpr("id AS file_id", "md5_checksum AS item").dropna()
    hash_cols = {f"lane_{lane}": F.xxhash64(F.lit(lane), "item") for lane in range(3)}
    totals = Containment(parents).totals(
        skew_join(parents, checksums, "file_id"),
        checksums.select("item")
        .distinct()
        .withColumns(hash_cols | {"checksum_count": F.lit(1)}),
        dict.fromkeys(hash_cols, "bit_xor") | {"checksum_count": "sum"},
    )
    folder_digests = checkpoint(
        totals.where(F.col("checksum_count") >= min_checksums)
        .join(folders(files), "id", "left_semi")
        .select("id", "checksum_count", F.array(*hash_cols).alias("digest"))
    )
    duplicate_groups = (
        folder_digests.groupBy("checksum_count", "digest")
        .agg(F.min("id").alias("group_id"), F.count("*").alias("folder_count"))
        .where("folder_count > 1")
    )
    duplicates = skew_join(
        folder_digests, duplicate_groups, ["checksum_count", "digest"]
    ).drop("digest")
    return folders(files).select("id", "name").join(duplicates, "id")


def approx_folder_audience(
    files: DataFrame, parents: DataFrame, user_files: DataFrame
) -> DataFrame:
    """Estimate the number of distinct users who can list each folder or any of its descendants.

    Builds one HyperLogLog sketch per file, pre-aggregates by parent and rolls up the sketches
    instead of individual users. Sketch union is idempotent, so multiple paths don't double-count.
    """
    folder_names = folders(files).select("id", "name")
    file_sketches = checkpoint(
        user_files.withColumn("viewer", F.lower("user_email"))
        .groupBy(F.col("id").alias("file_id"))
        .agg(distinct_sketch("viewer").alias("sketch"))
    )
    sketch_union = F.hll_union_agg("sketch")
    child_sketches = checkpoint(
        skew_join(node_edges(files, parents), file_sketches, "file_id")
        .groupBy("parent_id")
        .agg(sketch_union.alias("sketch"))
    )
    descendant_sketches = Containment(parents).totals(
        child_sketches.selectExpr("parent_id AS item", "parent_id"),
        child_sketches.toDF("item", "sketch"),
        {"sketch": "hll_union_agg"},
    )
    estimates = (
        file_sketches.toDF("id", "sketch")
        .join(folder_names, "id", "left_semi")
        .union(descendant_sketches)
        .groupBy("id")
        .agg(F.hll_sketch_estimate(sketch_union).alias("audience_estimate"))
    )
    return folder_names.join(estimates, "id", "left").fillna(0)
