"""Shared helpers for operators that process Arrow batches in Python workers."""

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

Batches = Iterator[pa.RecordBatch]

_LIBRARY_ROOT = str(Path(__file__).resolve().parents[2])


def add_library_to_worker_path(spark: SparkSession) -> None:
    """Add the driver's library location to the Python workers' ``PYTHONPATH``.

    This works for a checkout on a single machine or a shared filesystem. Otherwise, install the
    library on the executors or pass it with ``--py-files``.
    """
    environment = spark.sparkContext.environment
    # Arrow's default allocator retains several times a task's peak memory usage.
    environment.setdefault("ARROW_DEFAULT_MEMORY_POOL", "system")
    paths = [
        path for path in environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    if _LIBRARY_ROOT not in paths:
        environment["PYTHONPATH"] = os.pathsep.join([*paths, _LIBRARY_ROOT])


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    add_library_to_worker_path(df.sparkSession)

    def apply_with_cleanup(batches: Batches) -> Batches:
        yield from func(batches)
        release_memory()

    return df.mapInArrow(apply_with_cleanup, schema)


def release_memory() -> None:
    """Return unused Arrow memory to the OS, so reused workers don't retain their peak usage."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def select_texts(docs: DataFrame, *extra_exprs: str) -> DataFrame:
    """Select ``doc_id``, ``text`` with nulls as empty strings, and any extra SQL expressions."""
    text_expr = "make_valid_utf8(coalesce(string(text), '')) AS text"
    return docs.selectExpr("bigint(doc_id) AS doc_id", text_expr, *extra_exprs)


def vocabulary_file(name: str) -> str:
    """Return the path of a tokenizer file in the ``TOKENIZER_DIR`` directory."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
