"""Named queries that run the audit reports on an export."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from foldersift.functions.files import SENSITIVE_WORDS
from foldersift.hierarchy.nodes import ROOT_PATTERN
from foldersift.hierarchy.tree import FolderTree
from foldersift.reports import exposure, grants, ownership, standard, storage
from foldersift.reports.keywords import keyword_yield
from foldersift.settings import (
    AUDITOR_KEYWORDS,
    AUDITOR_ROOT_PATTERN,
    EXPORTED_AT,
    OWN_DOMAIN,
    STALE_BEFORE,
)
from foldersift.sources.export import Export
from foldersift.sources.warehouse import Warehouse


def files_by_owner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the files owned by each email address."""
    return standard.files_by_owner(Export(spark, data_dir).permissions)


def folders_by_size(
    spark: SparkSession,
    data_dir: str,
    *,
    per_path: bool = False,
    root_pattern: str = ROOT_PATTERN,
) -> DataFrame:
    """Return every folder with its item count, path and owner, largest first."""
    export = Export(spark, data_dir)
    tree = FolderTree.of(export.files, export.parents, root_pattern)
    return standard.folders_by_size(tree, per_path)


def public_sensitive_files(
    spark: SparkSession,
    data_dir: str,
    *,
    keywords: Sequence[str] = SENSITIVE_WORDS,
    root_pattern: str = ROOT_PATTERN,
) -> DataFrame:
    """Return files with sensitive names that are shared publicly or domain-wide."""
    export = Export(spark, data_dir)
    tree = FolderTree.of(export.files, export.parents, root_pattern)
    return standard.public_sensitive_files(tree, export.permissions, keywords)


def custom_keyword_audit(
    spark: SparkSession,
    data_dir: str,
    *,
    keywords: Sequence[str] = AUDITOR_KEYWORDS,
    root_pattern: str = AUDITOR_ROOT_PATTERN,
    tables_to: str = "",
) -> DataFrame:
    """Write the sensitive files report to ``tables_to`` and return metrics per custom keyword."""
    export = Export(spark, data_dir)
    tree = FolderTree.of(export.files, export.parents, root_pattern)
    report = standard.public_sensitive_files(tree, export.permissions, keywords)
    Warehouse.at(spark, tables_to).replace(standard.PUBLIC_SENSITIVE_FILES, report)
    return keyword_yield(tree, export.permissions, export.verdicts, keywords)


def file_user_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each user's files by most recent interaction."""
    export = Export(spark, data_dir)
    return ownership.file_user_views(export.files, export.user_files)


def ownership_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return files whose listed owners differ from their owner grants."""
    export = Export(spark, data_dir)
    return ownership.ownership_mismatches(export.files, export.permissions)


def offboarding_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the impact on other users of removing each owner's account."""
    export = Export(spark, data_dir)
    return ownership.offboarding_impact(export.files, export.user_files, export.parents)


def shared_drive_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the size, members, organizers and public files of each shared drive."""
    export = Export(spark, data_dir)
    return ownership.shared_drive_summary(export.files, export.permissions)


def external_sharing_by_domain(
    spark: SparkSession, data_dir: str, *, own_domain: str = OWN_DOMAIN
) -> DataFrame:
    """Count grants, shared files and distinct owners per external domain."""
    export = Export(spark, data_dir)
    return exposure.external_sharing_by_domain(
        export.files, export.permissions, own_domain
    )


def owner_exposure_scorecard(
    spark: SparkSession, data_dir: str, *, own_domain: str = OWN_DOMAIN
) -> DataFrame:
    """Rank owners by how many of their files are shared outside the organisation."""
    export = Export(spark, data_dir)
    return exposure.owner_exposure_scorecard(
        export.files, export.permissions, own_domain
    )


def stale_shared_files(
    spark: SparkSession, data_dir: str, *, before: str = STALE_BEFORE
) -> DataFrame:
    """Return broadly shared files with no activity since ``before``."""
    export = Export(spark, data_dir)
    return exposure.stale_shared_files(
        export.files, export.permissions, export.user_files, export.log, before
    )


def geotagged_public_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return public images with GPS coordinates in their metadata."""
    export = Export(spark, data_dir)
    return exposure.geotagged_public_images(export.files, export.permissions)


def exposed_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return restricted files that have a public duplicate."""
    export = Export(spark, data_dir)
    return exposure.exposed_copies(export.files, export.permissions)


def custom_property_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all files and broadly shared files per custom property key and value."""
    export = Export(spark, data_dir)
    return exposure.custom_property_inventory(export.files, export.permissions)


def lapsed_grants(
    spark: SparkSession, data_dir: str, *, at: str = EXPORTED_AT
) -> DataFrame:
    """Return grants to deleted accounts and grants with a past, upcoming or unparseable expiry."""
    export = Export(spark, data_dir)
    return grants.lapsed_grants(export.files, export.permissions, at)


def unpropagated_grants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return folder grants that are missing or weaker on a direct child."""
    export = Export(spark, data_dir)
    return grants.unpropagated_grants(export.permissions, export.parents)


def unexplained_access(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return users who can list or edit a file although no stored grant allows it."""
    export = Export(spark, data_dir)
    return grants.unexplained_access(export.user_files, export.permissions)


def storage_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate file counts and quota usage by owner and type, with subtotals and a grand total."""
    return storage.storage_rollup(Export(spark, data_dir).files)


def catalog_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly growth in file count and size for each file type."""
    return storage.catalog_growth(Export(spark, data_dir).files)


def duplicate_content(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return groups of duplicate files and their wasted bytes."""
    return storage.duplicate_content(Export(spark, data_dir).files)


def approx_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate file size percentiles for each file type."""
    return storage.approx_size_quantiles(Export(spark, data_dir).files)
