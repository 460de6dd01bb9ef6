"""Checkpoint and stage intermediate results on shared storage so they survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from foldersift.session import is_local
from foldersift.sources.filesystem import Location

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# The data is mostly ids, checksums and links, which Spark's default codec compresses poorly.
# Persistent tables keep the session's codec, since their readers may depend on it.
SCRATCH_COMPRESSION = "zstd"

_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"

SaveFn = Callable[[DataFrame], DataFrame]


def get_shared_folder(spark: SparkSession) -> str:
    """This application's folder below ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        folder = spark.conf.get(CHECKPOINT_SETTING, None)
        if not folder and not is_local(spark):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(folder or tempfile.mkdtemp(prefix="foldersift-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create a uniquely named folder that is deleted on application exit."""
    folder = f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"
    Location(spark, folder).make_temporary_folder()
    return folder


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` and truncate the lineage."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def stage(rows: DataFrame, split_by: str | None = None) -> DataFrame:
    """Materialize ``rows`` as Parquet: slower than :func:`checkpoint`, but allows column pruning.

    ``split_by`` names a boolean column to partition by, so filters on it read only one partition.
    """
    folder = create_scratch_folder(rows.sparkSession, "stage")
    return (
        _materialize_partitioned(rows, folder, split_by)
        if split_by
        else _materialize(rows, folder)
    )


@contextmanager
def scoped_stage(spark: SparkSession) -> Iterator[SaveFn]:
    """Yield a function like :func:`stage` whose tables are deleted when the context exits."""
    folder = create_scratch_folder(spark, "stage")
    try:
        yield lambda rows: _materialize(rows, folder)
    finally:
        Location(spark, folder).remove_temporary_folder()


def _materialize(rows: DataFrame, folder: str) -> DataFrame:
    path = f"{folder}/{uuid.uuid4().hex}"
    rows.write.parquet(path, compression=SCRATCH_COMPRESSION)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _materialize_partitioned(
    rows: DataFrame, folder: str, partition_col: str
) -> DataFrame:
    spark = rows.sparkSession
    path = f"{folder}/{uuid.uuid4().hex}"
    previous_max_writers = spark.conf.get(_OPEN_FILES_SETTING, None)
    # Each task sorts its rows unless the writer limit exceeds the two partitions it writes.
    spark.conf.set(_OPEN_FILES_SETTING, 3)
    try:
        rows.write.parquet(
            path, partitionBy=partition_col, compression=SCRATCH_COMPRESSION
        )
    finally:
        if previous_max_writers is None:
            spark.conf.unset(_OPEN_FILES_SETTING)
        else:
            spark.conf.set(_OPEN_FILES_SETTING, previous_max_writers)
    return spark.read.schema(rows.schema).parquet(path)


def save_with_metrics(
    rows: DataFrame, save: SaveFn = checkpoint, **aggregates: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Save ``rows`` and evaluate SQL aggregates over them in the same scan."""
    observation = Observation()
    metric_cols = [F.expr(f"{sql} AS {name}") for name, sql in aggregates.items()]
    saved = save(rows.observe(observation, *metric_cols))
    return saved, observation.get


class IterationCheckpointer:
    """Checkpoints the state of an iterative job after each iteration.

    A checkpoint inherits Catalyst's size estimate, which every self-join squares until query
    planning stalls on big-integer arithmetic. To reset the estimate, the state is staged as a
    Parquet table of known size every ``per_table`` iterations.
    """

    def __init__(self, per_table: int = 8):
        self.per_table = per_table
        self.count = 0

    def save(
        self, rows: DataFrame, **aggregates: str
    ) -> tuple[DataFrame, dict[str, Any]]:
        should_stage = self.count > 0 and self.count % self.per_table == 0
        self.count += 1
        return save_with_metrics(
            rows, stage if should_stage else checkpoint, **aggregates
        )
