"""Utilities for starting restartable streaming queries and replaying a table as a stream."""

import threading
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from foldersift.functions.times import as_utc
from foldersift.schemas import ACTIVITY_LOG, PAGES, Table
from foldersift.session import is_local
from foldersift.sources.filesystem import Location
from foldersift.sources.landing import Landing
from foldersift.sources.warehouse import Warehouse

_STREAMING_PACKAGE = "org.apache.spark.sql.execution.streaming"
_STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"

# State can exceed executor memory, so store it in RocksDB, backed by the checkpoint.
_ROCKSDB_SETTINGS = {
    _STATE_STORE_SETTING: f"{_STREAMING_PACKAGE}.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.join.stateFormatVersion": "3",
}

# Plain renames are atomic on a mounted filesystem; the default manager spawns a process per rename.
_MOUNTED_FOLDER_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        f"{_STREAMING_PACKAGE}.checkpointing.FileSystemBasedCheckpointFileManager"
    )
}

_ARRIVAL_TIME_COLUMNS = {PAGES: "landed_at", ACTIVITY_LOG: "received_at"}

# Starting a query temporarily changes the session config, so queries must start one at a time.
_STREAM_START_LOCK = threading.Lock()


@dataclass(frozen=True)
class StreamOptions:
    """Trigger and watermark options for a streaming query.

    ``interval`` is the processing-time trigger, e.g. ``"1 minute"``. If unset, the query processes
    the available data and stops. ``horizon`` is the watermark delay for audit log streams, e.g.
    ``"7 days"``: state older than the watermark is evicted and events behind it are dropped. If
    unset, all late events are processed and state grows without bound.
    """

    interval: str | None = None
    horizon: str | None = None


AVAILABLE_NOW = StreamOptions()

StreamJob = Callable[[DataFrame, Warehouse], StreamingQuery]


def start(
    writer: DataStreamWriter, warehouse: Warehouse, name: str, options: StreamOptions
) -> StreamingQuery:
    """Start a streaming query, storing its checkpoint next to its tables to keep them in sync."""
    if options.interval:
        writer = writer.trigger(processingTime=options.interval)
    else:
        writer = writer.trigger(availableNow=True)
    with _STREAM_START_LOCK, _apply_default_settings(
        warehouse.spark, _get_stream_settings(warehouse)
    ):
        return writer.option(
            "checkpointLocation", f"{warehouse.root}/_progress/{name}"
        ).start()


def replay(
    df: DataFrame, table: Table, job: StreamJob, deliveries: int = 2
) -> Warehouse:
    """Replay recorded pages or log entries through a streaming job and return its warehouse.

    Rows are split by arrival time into ``deliveries`` batches of roughly equal size. The job stops
    after each batch and restarts from its checkpoint, as it would under a scheduler.
    """
    spark = df.sparkSession
    landing = Landing.temporary(spark, table)
    warehouse = Warehouse.temporary(spark)
    arrival_micros = F.unix_micros(as_utc(_ARRIVAL_TIME_COLUMNS[table]))
    percentiles = [(i + 1) / deliveries for i in range(deliveries)]
    boundaries = (
        df.agg(F.percentile_approx(arrival_micros, percentiles)).first()[0] or []
    )
    for lower, upper in pairwise([-(2**62), *sorted(set(boundaries[:-1])), 2**62]):
        landing.deliver(df.where((arrival_micros > lower) & (arrival_micros <= upper)))
        job(landing.stream(), warehouse).awaitTermination()
    return warehouse


def _get_stream_settings(warehouse: Warehouse) -> dict[str, str]:
    spark = warehouse.spark
    settings = (
        {} if spark.conf.get(_STATE_STORE_SETTING, None) else dict(_ROCKSDB_SETTINGS)
    )
    if Location(spark, warehouse.root).is_mounted():
        settings |= _MOUNTED_FOLDER_SETTINGS
    if is_local(spark):
        # Each shuffle partition has its own state store, and these partitions are never coalesced.
        settings["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    return settings


@contextmanager
def _apply_default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply settings not already set on the session. Queries copy them at startup."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
