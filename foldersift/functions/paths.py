"""Column expressions for paths (root-first arrays of node ids or numbers) and their labels."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Separators between the nodes of a path string and between the names in a label.
PATH_SEPARATOR = "."
LABEL_SEPARATOR = " > "


def path_to_text_sql(path: str) -> str:
    """Return the SQL expression for :func:`path_to_text`."""
    return f"array_join(CAST({path} AS array<string>), '{PATH_SEPARATOR}')"


def path_to_text(path: str) -> Column:
    """Format a path as a dot-separated string, such as ``1.3.5``."""
    return F.expr(path_to_text_sql(path))


def path_leaf(path: str) -> Column:
    """Return the last node of a path."""
    return F.try_element_at(path, F.lit(-1))


def path_key(path_expr: str) -> Column:
    """Compute a 128-bit hash key for a path given as a SQL expression."""
    return F.expr(
        f"named_struct('high', xxhash64({path_expr}), 'low', xxhash64(1, {path_expr}))"
    )


def join_labels(upper: Column, lower: Column) -> Column:
    """Concatenate the labels of two path segments, skipping a null label and its separator."""
    return F.coalesce(F.concat(upper, F.lit(LABEL_SEPARATOR), lower), upper, lower)
