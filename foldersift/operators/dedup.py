"""Deduplication that keeps one complete row per key using an explicit ordering.

``dropDuplicates`` keeps an arbitrary row. The ordered operators here use aggregates, so each task
reduces a hot key to one row before the shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldersift.operators.joins import broadcast_if_small
from foldersift.sources.scratch import save_with_metrics


def keep_first(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row per key (nulls sort first), dropping columns used only for ordering."""
    return _pick_row_per_key("min_by", df, keys, order_by)


def keep_last(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Return the last row per key (nulls sort first), dropping columns used only for ordering."""
    return _pick_row_per_key("max_by", df, keys, order_by)


def deduplicate_rows(df: DataFrame) -> DataFrame:
    """Deduplicate a DataFrame that is read several times and rarely contains duplicates.

    Checking row hashes once usually avoids the shuffle that ``distinct`` adds to every read.
    """
    duplicate_hashes = df.groupBy(F.xxhash64(*df.columns)).count().where("count > 1")
    return df if duplicate_hashes.isEmpty() else df.distinct()


def deduplicate_by_key(df: DataFrame, key: str) -> DataFrame:
    """Deduplicate a wide DataFrame by ``key``, assuming rows with the same key are identical.

    Duplicate keys are found from the key column alone, and only their rows are shuffled.
    """
    duplicate_keys = df.groupBy(key).count().where("count > 1").select(key)
    duplicate_keys, metrics = save_with_metrics(duplicate_keys, count="count(*)")
    if not metrics["count"]:
        return df
    duplicate_keys = broadcast_if_small(duplicate_keys, metrics["count"])
    deduplicated = df.join(duplicate_keys, key, "left_semi").dropDuplicates([key])
    return df.join(duplicate_keys, key, "left_anti").unionByName(deduplicated)


def _pick_row_per_key(
    agg_func: str, df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    value_columns = [
        name for name in df.columns if name not in keys and name not in order_by
    ]
    if not value_columns:
        return df.select(*keys).distinct()
    selected_row = F.expr(
        f"{agg_func}({_struct_sql(value_columns)}, {_struct_sql(order_by)}) AS winner"
    )
    return df.groupBy(*keys).agg(selected_row).select(*keys, "winner.*")


def _struct_sql(columns: Sequence[str]) -> str:
    return "struct({})".format(", ".join(f"`{name}`" for name in columns))
