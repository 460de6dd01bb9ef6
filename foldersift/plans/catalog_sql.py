"""Run ad hoc SQL queries against the catalog and its hierarchy."""

import threading
from collections.abc import Mapping

from pyspark.sql import DataFrame

from foldersift.functions.registry import register_functions
from foldersift.plans.hierarchy import attach_db_ids
from foldersift.plans.subtrees import PATH_RANGES, SUBTREES, get_subtree_paths
from foldersift.schemas import CHILD_TABLES, FILES, FILETREE, NODES, PATH_NAMES
from foldersift.sources.export import Export
from foldersift.sources.snapshot import Snapshot

# Temp views are session-scoped, so view registration and query analysis must be serialized.
_TEMP_VIEW_LOCK = threading.Lock()

# Example query: path, node, user and public file counts for each root node.
TOP_NODE_SUMMARY = """
WITH reached AS (
    SELECT path[0] AS db_id, file_id, count(*) AS paths FROM filetree GROUP BY ALL
),
public_files AS (
    SELECT DISTINCT file_id, true AS is_public FROM permissions WHERE perm_type = 'anyone'
),
contents AS (
    SELECT db_id, sum(paths) AS path_count, count(*) AS node_count, count(is_public) AS public_count
    FROM reached LEFT JOIN public_files USING (file_id)
    GROUP BY db_id
),
audience AS (
    SELECT db_id, count(DISTINCT user_email) AS user_count
    FROM reached JOIN user_files ON user_files.id = reached.file_id
    GROUP BY db_id
)
SELECT id AS top_id, label AS top_label, path_count, node_count,
       coalesce(user_count, 0) AS user_count, public_count
FROM contents
LEFT JOIN audience USING (db_id)
JOIN files USING (db_id)
JOIN path_names USING (id)
"""


def run_sql(
    statement: str,
    catalog: Snapshot | Export,
    hierarchy: Snapshot,
    subtrees: Mapping[str, str] | None = None,
) -> DataFrame:
    """Run Spark SQL over temporary views of the tables, with the library's functions registered.

    ``files``, ``user_files``, ``permissions`` and ``parents`` come from the catalog. ``filetree``,
    ``path_names`` and the placeholder rows in ``files`` reflect the last hierarchy build.

    An indexed hierarchy adds ``path_ranges`` and ``subtrees``, where filtering ``range_start`` on
    numeric literals skips non-matching pages. The ``subtrees`` argument maps extra view names to
    folder ids; each view holds the paths at or below its folder and prunes unrelated data files.
    """
    indexes = [table for table in (SUBTREES, PATH_RANGES) if hierarchy.has(table)]
    views = {table.name: catalog.read(table) for table in CHILD_TABLES}
    views |= {
        table.name: hierarchy.read(table) for table in (FILETREE, PATH_NAMES, *indexes)
    }
    views[FILES.name] = attach_db_ids(catalog.read(FILES), hierarchy.read(NODES))
    views |= {
        name: get_subtree_paths(hierarchy, folder_id)
        for name, folder_id in (subtrees or {}).items()
    }
    with _TEMP_VIEW_LOCK:
        for name, df in views.items():
            df.createOrReplaceTempView(name)
        register_functions(hierarchy.spark)
        return hierarchy.spark.sql(statement)
