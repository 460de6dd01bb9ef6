import os
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from foldersift.schemas import PAGES
from foldersift.session import build_session
from foldersift.sources.landing import Landing
from foldersift.sources.transaction import Transaction
from foldersift.sources.warehouse import Warehouse
from tests.support.odd_export import write_edge_case_export
from tests.support.small_store import SMALL_PAGES
from tests.support.tables import df_from_dicts


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local SparkSession in an unusual time zone to catch results that depend on it."""
    repo_root = str(Path(__file__).parent.parent)
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("tables")),
            "spark.driver.memory": "6g",
            "spark.executorEnv.PYTHONPATH": repo_root,
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_export(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def odd_export(tmp_path_factory):
    return write_edge_case_export(tmp_path_factory.mktemp("odd"))


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, tmp_path / "warehouse")


@pytest.fixture
def small_landing(spark, tmp_path):
    landing = Landing(spark, str(tmp_path / "landing"), PAGES)
    return landing.deliver(df_from_dicts(spark, PAGES, SMALL_PAGES))


@pytest.fixture
def stop_once_at(monkeypatch):
    """Make the next write to a table fail, before or after it takes effect."""

    def inject_failure(table_name, after_writing=False):
        pending = [table_name]
        original_write = Transaction._write
        original_commit = Transaction.commit

        def fail_if_targeted(tables):
            if any(table.name in pending for table in tables):
                pending.clear()
                raise InterruptedError("stopped on purpose")

        def failing_write(self, table, *args):
            fail_if_targeted([table])
            return original_write(self, table, *args)

        def failing_commit(self):
            result = original_commit(self)
            fail_if_targeted(self.written)
            return result

        patch = (
            ("commit", failing_commit) if after_writing else ("_write", failing_write)
        )
        monkeypatch.setattr(Transaction, *patch)

    return inject_failure


@pytest.fixture
def saved_rows(spark, monkeypatch):
    """Return a list that records the row count of each DataFrame checkpoint."""
    row_counts, df_class = [], type(spark.range(0))
    original_checkpoint = df_class.checkpoint

    def checkpoint_spy(df):
        checkpointed_df = original_checkpoint(df)
        row_counts.append(checkpointed_df.count())
        return checkpointed_df

    monkeypatch.setattr(df_class, "checkpoint", checkpoint_spy)
    return row_counts


@pytest.fixture
def write_plans(monkeypatch):
    """Return a dict that records the physical plans of segment writes, keyed by table name."""
    plans = {}
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(writer, path, *args, **kwargs):
        if Path(path).name.startswith("segment="):
            plan = writer._df._jdf.queryExecution().executedPlan().toString()
            plans.setdefault(Path(path).parent.name, []).append(plan)
        original_parquet(writer, path, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    return plans


@pytest.fixture
def traffic(spark):
    """Yield a helper that runs a function and returns the file bytes Spark read and wrote."""
    statistics = spark._jvm.org.apache.hadoop.fs.FileSystem.getGlobalStorageStatistics()

    def get_io_counters():
        return [
            statistics.get("file").getLong(name)
            for name in ("bytesRead", "bytesWritten")
        ]

    def measure_io(func):
        # Vectored reads bypass the counters.
        spark.conf.set("parquet.hadoop.vectored.io.enabled", "false")
        baseline = get_io_counters()
        func()
        return [
            after - before
            for after, before in zip(get_io_counters(), baseline, strict=True)
        ]

    yield measure_io
    spark.conf.unset("parquet.hadoop.vectored.io.enabled")


@pytest.fixture
def configure(spark):
    """Override session settings for the duration of a test."""
    original_settings = {}

    def override_settings(settings):
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield override_settings
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def many_partitions(configure):
    """Disable AQE coalescing so small inputs span multiple partitions, as large inputs would."""
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
