"""Skew-resistant row numbering and running aggregates.

A window function sends each group to a single task. These operators range-partition the rows
evenly instead, so a hot group spans many partitions. Each partition is scanned independently and
then adjusted by the results of the preceding ones. The partitions are checkpointed because range
boundaries are sampled and would differ between evaluations.

The sort key should be unique: tied rows all go to the same partition.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from foldersift.sources.scratch import checkpoint

Order = Sequence[Column | str]

_MAX_SINGLE_SLICE_ROWS = 100_000


def number_rows(
    df: DataFrame,
    order: Order,
    output_column: str,
    start: int = 1,
    row_count: int | None = None,
) -> DataFrame:
    """Number all rows consecutively from ``start``. The result is sorted across partitions.

    ``row_count`` is an optional upper bound. If it is small, a single partition is used, which
    saves several Spark jobs.
    """
    if row_count is not None and row_count <= _MAX_SINGLE_SLICE_ROWS:
        sorted_df = df.coalesce(1).sortWithinPartitions(*order)
        return sorted_df.withColumn(
            output_column, F.monotonically_increasing_id() + start
        )
    partitioned = checkpoint(
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .selectExpr(
            "*",
            "spark_partition_id() AS _slice",
            "monotonically_increasing_id() AS _id",
        )
    )
    # Collects only one row per shuffle partition, regardless of data size.
    partition_stats = (
        partitioned.groupBy("_slice").agg(F.min("_id"), F.count("*")).collect()
    )
    offsets = [0] * (1 + max((stats[0] for stats in partition_stats), default=0))
    for partition_id, first_id, row_count in sorted(partition_stats):
        offsets[partition_id] = start - first_id
        start += row_count
    row_number = F.expr(
        "_id + array({})[_slice]".format(", ".join(f"{n}L" for n in offsets))
    )
    return partitioned.withColumn(output_column, row_number).drop("_slice", "_id")


def running(
    df: DataFrame,
    by: Sequence[str],
    order: Order,
    sums: Mapping[str, Column] | None = None,
    maxima: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add running sums and maxima, including the current row, within each ``by`` group.

    ``sums`` and ``maxima`` map output column names to input expressions. Null values are skipped,
    and the grouping columns must not be null.
    """
    aggregations = {
        name: (F.sum, _null_safe_add, value) for name, value in (sums or {}).items()
    }
    aggregations |= {
        name: (F.max, F.greatest, value) for name, value in (maxima or {}).items()
    }
    partitioned = checkpoint(
        df.repartitionByRange(*by, *order).withColumn("_slice", F.spark_partition_id())
    )

    prefix_window = (
        Window.partitionBy(*by)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_columns = [
        agg_func(name).over(prefix_window).alias(name)
        for name, (agg_func, _, _) in aggregations.items()
    ]
    prefix_aggregates = (
        partitioned.groupBy("_slice", *by)
        .agg(
            *(
                agg_func(value).alias(name)
                for name, (agg_func, _, value) in aggregations.items()
            )
        )
        .withColumns(
            {
                "_before": F.struct(*prefix_columns),
                "_continues": F.count("*").over(prefix_window) > 0,
            }
        )
        .where("_continues")
        .select("_slice", *by, "_before")
    )

    running_window = (
        Window.partitionBy("_slice", *by)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    output_columns = {
        name: combine(F.col(f"_before.{name}"), agg_func(value).over(running_window))
        for name, (agg_func, combine, value) in aggregations.items()
    }
    # Only a partition's first group can start earlier, so at most one row each is broadcast.
    joined = partitioned.join(F.broadcast(prefix_aggregates), ["_slice", *by], "left")
    return joined.withColumns(output_columns).select(*df.columns, *output_columns)


def _null_safe_add(left: Column, right: Column) -> Column:
    return F.zeroifnull(left) + F.zeroifnull(right)
