"""Named queries on the folder graph of an export."""

from pyspark.sql import DataFrame, SparkSession

from foldersift.hierarchy import contents, inheritance, listings, nodes, structure
from foldersift.hierarchy.nodes import ROOT_PATTERN
from foldersift.hierarchy.tree import FolderTree
from foldersift.ingest.decode import decode_sightings
from foldersift.sources.export import Export
from foldersift.sources.warehouse import Warehouse


def assign_db_ids(
    spark: SparkSession, data_dir: str, *, root_pattern: str = ROOT_PATTERN
) -> DataFrame:
    """Return the surrogate key of every stored file, newly listed file and placeholder."""
    export = Export(spark, data_dir)
    return nodes.assign_serial_numbers(
        export.files, export.parents, decode_sightings(export.pages), root_pattern
    )


def placeholder_parents(
    spark: SparkSession, data_dir: str, *, root_pattern: str = ROOT_PATTERN
) -> DataFrame:
    """Return the parents missing from the catalog, with a contact for each."""
    export = Export(spark, data_dir)
    return nodes.placeholder_parents(export.files, export.parents, root_pattern)


def ancestor_descendant_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the closure table, pairing each path with every node on it."""
    return listings.ancestor_descendant_pairs(_load_tree(spark, data_dir).paths())


def top_folders(spark: SparkSession, data_dir: str, *, limit: int = 100) -> DataFrame:
    """Return the folder locations with the largest subtrees by item count."""
    return listings.top_folders(_load_tree(spark, data_dir).folder_locations(), limit)


def sorted_path_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a numbered listing of all path labels, globally sorted across output files."""
    listing = listings.sorted_path_listing(_load_tree(spark, data_dir).paths())
    return Warehouse.temporary(spark).replace(listings.PATH_LISTING, listing)


def ambiguous_path_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find path labels shared by more than one file."""
    return listings.ambiguous_path_labels(_load_tree(spark, data_dir).paths())


def folder_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return file counts and byte totals over each folder's distinct descendants."""
    export = Export(spark, data_dir)
    return contents.folder_bytes(export.files, export.parents)


def duplicate_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find folders with identical content."""
    export = Export(spark, data_dir)
    return contents.duplicate_folders(export.files, export.parents)


def approx_folder_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of users who can list each folder or any of its descendants."""
    export = Export(spark, data_dir)
    return contents.approx_folder_audience(
        export.files, export.parents, export.user_files
    )


def exposed_under_sensitive_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find widely shared files under sensitively named folders."""
    export = Export(spark, data_dir)
    return inheritance.exposed_under_sensitive_folders(
        export.files, export.permissions, export.parents
    )


def exposure_origins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the origin of each public or domain-wide grant and the number of files it reaches."""
    export = Export(spark, data_dir)
    return inheritance.exposure_origins(export.permissions, export.parents)


def inherited_access(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each grantee's effective role on each file after propagating all grants."""
    export = Export(spark, data_dir)
    return inheritance.inherited_access(
        export.files, export.permissions, export.parents
    )


def folder_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find folders that are part of a cycle."""
    return structure.folder_cycles(Export(spark, data_dir).parents)


def stranded_files(
    spark: SparkSession, data_dir: str, *, root_pattern: str = ROOT_PATTERN
) -> DataFrame:
    """Find files that are unreachable by browsing the folder hierarchy."""
    export = Export(spark, data_dir)
    return structure.stranded_files(export.files, export.parents, root_pattern)


def hierarchy_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the graph's connected components, which can be migrated or audited independently."""
    export = Export(spark, data_dir)
    return structure.hierarchy_components(export.files, export.parents)


def user_visible_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hierarchy visible to each user."""
    export = Export(spark, data_dir)
    return structure.user_visible_hierarchy(export.user_files, export.parents)


def _load_tree(spark: SparkSession, data_dir: str) -> FolderTree:
    export = Export(spark, data_dir)
    return FolderTree.of(export.files, export.parents)
