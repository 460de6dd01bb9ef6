"""Standard audit reports for selected folders, such as a team folder or each shared drive.

Paths are read from the subtree index, and their files and grants from the key index, so the cost
of an audit scales with the folders' contents rather than with the size of the catalog.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from foldersift.functions.files import SENSITIVE_WORDS, first_owner_email
from foldersift.operators.joins import skew_join
from foldersift.plans.audit import REPORTS, digest
from foldersift.plans.subtrees import get_subtree_paths_by_folder
from foldersift.schemas import FILES, PERMISSIONS, Table
from foldersift.selections import (
    select_broad_grants,
    folders,
    select_owner_grants,
    filter_sensitive_files,
    join_grants,
)
from foldersift.session import run_concurrently
from foldersift.sources.scratch import save_with_metrics, stage
from foldersift.sources.snapshot import LookupKeys, Snapshot
from foldersift.sources.transaction import Transaction
from foldersift.sources.warehouse import Warehouse

FOLDER_REPORTS = tuple(
    Table(f"{report.name}_per_folder", {"folder_id": "string", **report.columns})
    for report in REPORTS
)

_FILE_COLUMNS = (
    "id",
    "name",
    "mime_type",
    "web_view_link",
    "created_time",
    "modified_time",
)
_GRANT_COLUMNS = ("file_id", "id", "perm_type", "role", "email_address", "domain")


def audit_folders(
    catalog: Snapshot,
    folder_keys: LookupKeys,
    target: Warehouse,
    keywords: Sequence[str] = SENSITIVE_WORDS,
) -> DataFrame:
    """Write the reports for ``folder_keys`` to ``target`` in one commit and return their digest.

    Each folder's reports cover the folder and its descendants as of the last hierarchy build or
    update, and include only paths through that folder. A file is counted for its owner once per
    selected ancestor folder, regardless of how many paths it has. Unknown ids produce no rows.
    """
    subtree_paths = get_subtree_paths_by_folder(catalog, folder_keys)
    paths, metrics = save_with_metrics(
        subtree_paths.selectExpr(
            "folder_id", "file_id AS id", "label", "path_count AS children_count"
        ),
        stage,
        count="count(*)",
    )
    file_keys = LookupKeys(paths.select("id"), metrics["count"])
    lookups = [
        catalog.near(FILES, file_keys).select(
            *_FILE_COLUMNS, first_owner_email().alias("owner")
        ),
        catalog.near(PERMISSIONS, file_keys).select(*_GRANT_COLUMNS),
    ]
    files, grants = run_concurrently(
        catalog.spark, [partial(stage, df) for df in lookups]
    )

    owners = select_owner_grants(grants).selectExpr("file_id AS id", "email_address")
    owned_files = skew_join(paths.select("folder_id", "id").distinct(), owners, "id")
    exposed_files = join_grants(
        filter_sensitive_files(files, keywords), select_broad_grants(grants)
    )
    reports = (
        owned_files.groupBy("folder_id", "email_address").count(),
        skew_join(paths, folders(files), "id").withColumnRenamed("label", "file_path"),
        skew_join(paths, exposed_files, "id"),
    )

    def write_reports(transaction: Transaction) -> None:
        pairs = zip(FOLDER_REPORTS, reports, strict=True)
        run_concurrently(
            target.spark, [partial(transaction.replace, *pair) for pair in pairs]
        )

    target.transact(write_reports)
    return digest(target, FOLDER_REPORTS, by=["folder_id"])
