"""Reports on storage usage, growth and duplicate content."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from foldersift.functions.aggregates import total
from foldersift.functions.files import owner_account
from foldersift.functions.times import utc_date, valid_time
from foldersift.operators.joins import union_by_name

# The relative rank error of a quantile estimate is at most 1 / accuracy within each group.
_QUANTILE_ACCURACY = 2000


def storage_rollup(files: DataFrame) -> DataFrame:
    """Aggregate file counts and quota usage by owner and type, by owner, and overall.

    ``level`` identifies the aggregation level. Subtotals are summed from the finest grain because
    ``rollup`` would triple the input rows and return no grand total for an empty catalog.
    """
    by_type = files.groupBy(owner_account().alias("owner"), "mime_type").agg(
        F.count("*").alias("file_count"),
        total("quota_bytes_used").alias("quota_bytes"),
        total("quota_bytes_used", where="trashed").alias("trashed_bytes"),
        F.expr("count_if(quota_bytes_used IS NULL) AS unsized_count"),
    )
    sum_exprs = [
        total(name).alias(name) for name in by_type.drop("owner", "mime_type").columns
    ]
    levels = {
        "type": by_type,
        "owner": by_type.groupBy("owner").agg(*sum_exprs),
        "total": by_type.agg(*sum_exprs),
    }
    return union_by_name(
        df.select(F.lit(level).alias("level"), "*") for level, df in levels.items()
    )


def catalog_growth(files: DataFrame) -> DataFrame:
    """Aggregate file counts and bytes by MIME type and UTC creation month, with running totals."""
    running_window = Window.partitionBy("mime_type").orderBy("month_start")
    month_start = F.trunc(utc_date(valid_time("created_time")), "month")
    return (
        files.groupBy("mime_type", month_start.alias("month_start"))
        .agg(F.count("*").alias("file_count"), total("size").alias("size_bytes"))
        .where("month_start IS NOT NULL")
        .withColumn("total_files", F.sum("file_count").over(running_window))
        .withColumn("total_bytes", F.sum("size_bytes").over(running_window))
    )


def duplicate_content(files: DataFrame) -> DataFrame:
    """Return groups of untrashed duplicate files, with wasted bytes and the oldest file to keep."""
    return (
        files.where("md5_checksum IS NOT NULL AND size > 0 AND trashed IS NOT TRUE")
        .withColumn("created_at", valid_time("created_time"))
        .groupBy("md5_checksum", "size", owner_account().alias("owner"))
        .agg(
            F.count("*").alias("copies"),
            F.expr("min(struct(created_at IS NULL, created_at, id)) AS oldest"),
        )
        .groupBy("md5_checksum", "size")
        .agg(
            F.sum("copies").alias("file_count"),
            F.count("owner").alias("owner_count"),
            F.expr("size * (sum(copies) - 1) AS wasted_bytes"),
            F.min("oldest")["id"].alias("keep_id"),
        )
        .where("file_count > 1")
    )


def approx_size_quantiles(files: DataFrame) -> DataFrame:
    """Estimate p50, p90 and p99 file size per MIME type using mergeable quantile sketches."""
    quantiles = F.percentile_approx("size", [0.5, 0.9, 0.99], _QUANTILE_ACCURACY).alias(
        "q"
    )
    return (
        files.where("size IS NOT NULL")
        .groupBy("mime_type")
        .agg(
            F.expr("count(*) AS file_count"), F.expr("max(size) AS max_size"), quantiles
        )
        .selectExpr("* EXCEPT (q)", "q[0] AS p50", "q[1] AS p90", "q[2] AS p99")
    )
