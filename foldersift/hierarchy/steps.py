"""Individual steps of the hierarchy build as named queries, for debugging path construction."""

from pyspark.sql import DataFrame, SparkSession

from foldersift.functions import paths
from foldersift.hierarchy import listings, nodes, tree
from foldersift.hierarchy.nodes import MISSING_NAME, ROOT_NAME
from foldersift.hierarchy.tree import FolderTree
from foldersift.sources.export import Export


def distinct_parents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct parent ids."""
    return nodes.distinct_parents(Export(spark, data_dir).parents).toDF("parent_id")


def join_dangling_parents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parent ids missing from the files table."""
    export = Export(spark, data_dir)
    return nodes.dangling_parents(export.files, export.parents).toDF("parent_id")


def add_root_placeholders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the files plus a placeholder for each user's root."""
    return _files_with_placeholders(ROOT_NAME, Export(spark, data_dir))


def add_missing_placeholders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the files plus a placeholder for each non-root dangling parent."""
    return _files_with_placeholders(MISSING_NAME, Export(spark, data_dir))


def assign_db_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the surrogate key that identifies each node in numeric paths."""
    return nodes.assign_db_id(_nodes(Export(spark, data_dir))).select("id", "db_id")


def join_parentless_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top-level nodes, where paths start."""
    export = Export(spark, data_dir)
    return nodes.get_parentless_nodes(_nodes(export), export.parents).select(
        "id", "name", "is_placeholder"
    )


def join_children(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the paths of the direct children of top-level nodes."""
    export = Export(spark, data_dir)
    all_nodes = _nodes(export)
    top_nodes = nodes.get_parentless_nodes(all_nodes, export.parents)
    frontier = top_nodes.selectExpr("id", "array(id) AS ids", "name AS label")
    child_paths = tree.join_children(frontier, export.parents, all_nodes)
    return child_paths.select("id", paths.path_to_text("ids").alias("id_path"), "label")


def path_to_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each numeric path as a dot-separated string."""
    return _with_path_text(_to_filetree(_load_numbered_tree(spark, data_dir)))


def path_leaf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each numeric path with its last ``db_id``, the join key back to the nodes."""
    filetree = _to_filetree(_load_numbered_tree(spark, data_dir))
    return _with_path_text(filetree.withColumn("db_id", paths.path_leaf("path")))


def path_elements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each numeric path into its elements."""
    return _with_path_text(
        tree.path_elements(_to_filetree(_load_numbered_tree(spark, data_dir)))
    )


def path_labels(
    spark: SparkSession, data_dir: str, *, separator: str = paths.LABEL_SEPARATOR
) -> DataFrame:
    """Label each numeric path by looking up and concatenating its node names."""
    numbered_tree = _load_numbered_tree(spark, data_dir)
    return _with_path_text(
        tree.path_labels(_to_filetree(numbered_tree), numbered_tree.nodes, separator)
    )


def join_ancestor_descendant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each numeric path with itself and each of its ancestor paths."""
    pairs = tree.containing_paths(_load_numbered_tree(spark, data_dir).paths())
    return _with_path_text(pairs).withColumn(
        "ancestor_path", paths.path_to_text("ancestor_path")
    )


def subtree_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the paths in the subtree of each numeric folder path, including the path itself."""
    locations = _load_numbered_tree(spark, data_dir).folder_locations()
    return _with_path_text(
        locations.selectExpr("id AS file_id", "path", "children_count")
    )


def sort_folders_by_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all folder locations sorted by ``children_count``, descending."""
    export = Export(spark, data_dir)
    locations = FolderTree.of(export.files, export.parents).folder_locations()
    return listings.sort_folders_by_count(locations)


def sort_path_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all path labels in lexicographic order."""
    export = Export(spark, data_dir)
    return listings.sort_path_labels(
        FolderTree.of(export.files, export.parents).paths()
    )


def _nodes(export: Export) -> DataFrame:
    return nodes.with_placeholders(export.files, export.parents)


def _files_with_placeholders(placeholder_name: str, export: Export) -> DataFrame:
    filtered_nodes = _nodes(export).where(
        f"NOT is_placeholder OR name = '{placeholder_name}'"
    )
    return filtered_nodes.select("id", "name", "mime_type", "is_placeholder")


def _load_numbered_tree(spark: SparkSession, data_dir: str) -> FolderTree:
    export = Export(spark, data_dir)
    return FolderTree.numbered(nodes.assign_db_id(_nodes(export)), export.parents)


def _to_filetree(numbered_tree: FolderTree) -> DataFrame:
    return numbered_tree.paths().selectExpr("id AS file_id", "path")


def _with_path_text(df: DataFrame) -> DataFrame:
    return df.withColumn("path", paths.path_to_text("path"))
