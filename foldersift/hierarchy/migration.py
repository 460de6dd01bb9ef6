"""Migration planning for a conventional file tree: one parent and a unique path per item."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldersift.hierarchy.nodes import ROOT_PATTERN, with_parent_ids, with_placeholders
from foldersift.operators.joins import skew_join, union_by_name
from foldersift.operators.ordered import running
from foldersift.operators.reach import inner_distances
from foldersift.operators.simple_paths import DEFAULT_LIMITS, PathLimits, simple_paths
from foldersift.schemas import Table
from foldersift.sources.scratch import checkpoint, stage

PLANNED_TREE = Table(
    "planned_tree",
    {
        "id": "string",
        "home_id": "string",
        "new_name": "string",
        "tree_path": "string",
        "depth": "bigint",
        "shortcut_count": "bigint",
    },
    key=("id",),
)

PLANNED_SHORTCUTS = Table(
    "planned_shortcuts",
    {
        "id": "string",
        "parent_id": "string",
        "tree_path": "string",
        "parent_tree_path": "string",
    },
    key=("id", "parent_id"),
)

# Names must not be empty, "." or "..", or contain the path separator (/) or suffix delimiter (~).
_SANITIZED_NAME_SQL = (
    "IF(coalesce(name, '') IN ('', '.', '..'), 'untitled', translate(name, '/~', '__'))"
)


def planned_tree(
    files: DataFrame,
    parents: DataFrame,
    root_pattern: str = ROOT_PATTERN,
    limits: PathLimits = DEFAULT_LIMITS,
) -> DataFrame:
    """Assign each node a primary parent, a name and a case-insensitively unique path.

    The primary parent (``home_id``) is the one nearest a top-level node, with ties broken by
    lowest id. Unreachable nodes become top-level. Siblings with duplicate names get the suffixes
    ``~2``, ``~3`` and so on, in id order. Parents are chosen by distance without enumerating all
    paths, so nested multi-parent folders add no extra cost.
    """
    nodes = with_placeholders(files.select("id", "name"), parents, root_pattern)
    named_nodes = stage(
        _with_unique_names(_with_primary_parents(nodes.select("id", "name"), parents))
    )

    primary_parents = named_nodes.join(
        named_nodes.selectExpr("home_id AS id").distinct(), "id"
    )
    edges = primary_parents.selectExpr(
        "home_id AS parent_id", "id", "new_name AS tree_path"
    )
    combiners = {"tree_path": lambda prefix, suffix: F.concat_ws("/", prefix, suffix)}
    parent_paths = simple_paths(edges, combiners, limits).paths.selectExpr(
        "id AS home_id", "tree_path", "size(ids) AS depth"
    )
    child_nodes = skew_join(
        named_nodes.where("home_id IS NOT NULL"), parent_paths, "home_id"
    )
    return union_by_name(
        [child_nodes, named_nodes.where("home_id IS NULL")]
    ).selectExpr(
        "id",
        "home_id",
        "new_name",
        "concat_ws('/', tree_path, new_name) AS tree_path",
        "coalesce(depth, 0) + 1L AS depth",
        "shortcut_count",
    )


def planned_shortcuts(tree: DataFrame, parents: DataFrame) -> DataFrame:
    """Return a shortcut per non-primary parent, with the planned paths of the node and parent."""
    targets = tree.where("shortcut_count > 0").select("id", "home_id", "tree_path")
    edges = skew_join(parents.withColumnRenamed("file_id", "id"), targets, "id")
    parent_paths = tree.selectExpr("id AS parent_id", "tree_path AS parent_tree_path")
    shortcut_edges = edges.where("NOT parent_id <=> home_id")
    return skew_join(shortcut_edges, parent_paths, "parent_id").select(
        *PLANNED_SHORTCUTS.columns
    )


def _with_primary_parents(nodes: DataFrame, parents: DataFrame) -> DataFrame:
    """Choose primary parents with a single search from a virtual root above all top-level nodes.

    The virtual root's id is the empty string; real ids get a slash prefix to avoid collisions.
    """
    parent_links = checkpoint(
        with_parent_ids(nodes.select("id"), parents).selectExpr(
            "*", "coalesce(concat('/', parent_id), '') AS src"
        )
    )
    edges = parent_links.selectExpr("src", "concat('/', id) AS dst")
    depths = inner_distances(
        edges, parent_links.where("src = ''").select("src").distinct()
    )
    primary_parent_sql = "min(IF(distance IS NULL, NULL, struct(distance, parent_id))).parent_id AS home_id"
    primary_parents = (
        skew_join(
            parent_links, depths.selectExpr("dst AS src", "distance"), "src", "left"
        )
        .groupBy("id")
        .agg(F.expr(primary_parent_sql), F.count("parent_id").alias("parent_count"))
        .selectExpr(
            "id", "home_id", "parent_count - int(home_id IS NOT NULL) AS shortcut_count"
        )
    )
    return nodes.join(primary_parents, "id")


def _with_unique_names(nodes: DataFrame) -> DataFrame:
    sanitized = nodes.selectExpr(
        "id", "home_id", "shortcut_count", f"{_SANITIZED_NAME_SQL} AS new_name"
    )
    parent_key_sql = "coalesce(concat('/', home_id), '') AS home"
    normalized = sanitized.selectExpr("*", parent_key_sql, "lower(new_name) AS folded")
    numbered = running(normalized, ["home", "folded"], ["id"], {"turn": F.lit(1)})
    unique_name_sql = "IF(turn = 1, new_name, concat(new_name, '~', turn)) AS new_name"
    return numbered.selectExpr("id", "home_id", unique_name_sql, "shortcut_count")
