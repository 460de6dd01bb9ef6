"""Aggregate expressions shared by several reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2^14 registers give a standard error of 0.8% in at most 16 KiB.
_SKETCH_BITS = 14


def total(value_expr: str, where: str = "true") -> Column:
    """Sum a SQL expression over the rows matching ``where``, returning 0 if there are none."""
    return F.expr(f"coalesce(sum(IF({where}, {value_expr}, NULL)), 0)")


def distinct_sketch(column: str) -> Column:
    """Build a mergeable HyperLogLog sketch of a column's non-null values.

    The values are hashed first because the sketch would otherwise skip empty strings.
    """
    return F.hll_sketch_agg(
        F.when(F.col(column).isNotNull(), F.xxhash64(column)), _SKETCH_BITS
    )
