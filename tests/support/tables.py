"""Helpers for building small test tables and comparing results."""

import json
from collections import Counter
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from foldersift import schemas
from foldersift.crosscheck import prepend_relations

INPUT_TABLES = (
    *schemas.CATALOG,
    schemas.REQUESTS,
    schemas.PAGES,
    schemas.ACTIVITY_LOG,
    schemas.VERDICTS,
    schemas.GROUP_MEMBERS,
    schemas.LATER_GROUP_MEMBERS,
)

BASE_TIMESTAMP = datetime(2024, 3, 1)

_ARROW_TYPES = {
    "string": pa.string(),
    "boolean": pa.bool_(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "timestamp_ntz": pa.timestamp("us"),
}


def make_arrow_table(table, rows):
    schema = pa.schema(
        {name: _ARROW_TYPES[dtype] for name, dtype in table.columns.items()}
    )
    return pa.Table.from_pylist(list(rows), schema)


def df_from_dicts(spark, table, rows):
    """Create a DataFrame from dicts using the schema of ``table``. Missing keys become null."""
    return spark.createDataFrame(make_arrow_table(table, rows), table.ddl)


def df_from_tuples(spark, ddl, rows):
    """Create a DataFrame from tuples using a DDL schema such as ``"id string, n int"``."""
    table = schemas.Table("rows", dict(column.split() for column in ddl.split(",")))
    return df_from_dicts(
        spark, table, (dict(zip(table.columns, row, strict=True)) for row in rows)
    )


def export_name(table):
    return f"stored_{table.name}" if table in schemas.CATALOG else table.name


def write_export(output_dir, rows_by_table):
    """Write a Parquet export. Tables missing from ``rows_by_table`` are written empty."""
    Path(output_dir).mkdir(exist_ok=True)
    for table in INPUT_TABLES:
        arrow_table = make_arrow_table(table, rows_by_table.get(table, []))
        pq.write_table(arrow_table, f"{output_dir}/{export_name(table)}.parquet")
    return str(output_dir)


def page(fetch_id, records, next_token=None, **fields):
    """Build a listing page containing ``records``. Pass ``body`` to simulate a malformed page."""
    response = {"files": records} | (
        {"nextPageToken": next_token} if next_token else {}
    )
    return {
        "fetch_id": fetch_id,
        "run_id": 1,
        "user_ord": 0,
        "user_email": "ann@corp.example",
        "page_no": 0,
        "landed_at": BASE_TIMESTAMP + timedelta(seconds=fetch_id),
        "body": json.dumps(response),
    } | fields


def entry(entry_id, minute, event_name="view", **fields):
    """Build an audit entry with event and arrival time ``minute`` minutes after BASE_TIMESTAMP."""
    event_time = BASE_TIMESTAMP + timedelta(minutes=minute)
    return {
        "entry_id": entry_id,
        "received_at": event_time,
        "time": f"{event_time.isoformat()}Z",
        "actor": "ann@corp.example",
        "event_name": event_name,
        "doc_id": "doc",
    } | fields


def collect_sorted_rows(df, *columns):
    """Collect a DataFrame, or the given columns of it, as a sorted list of tuples."""
    rows = df.select(*columns).collect() if columns else df.collect()
    return sorted((_normalize_timestamps(row) for row in rows), key=_sort_key)


def run_duckdb_query(export_dir, query):
    """Run a DuckDB query against an export and return the column names and sorted rows."""
    with duckdb.connect(
        config={"memory_limit": "2GB", "temp_directory": ""}
    ) as connection:
        for name in map(export_name, INPUT_TABLES):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{export_dir}/{name}.parquet'"
            )
        rows = connection.execute(prepend_relations(query)).fetchall()
        return [column[0] for column in connection.description], sorted(
            rows, key=_sort_key
        )


def assert_same_rows(actual, expected):
    """Assert that the rows are equal as multisets, rounding floats to ten significant digits."""
    actual_counts, expected_counts = (
        Counter(map(_round_floats, rows)) for rows in (actual, expected)
    )
    extra = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert not extra and not missing, f"surplus: {extra[:3]}\nmissing: {missing[:3]}"


def _normalize_timestamps(row):
    """Convert timestamps to naive UTC, as Spark returns local time and the DuckDB queries UTC."""
    return tuple(
        (
            value.astimezone(UTC).replace(tzinfo=None)
            if isinstance(value, datetime)
            else value
        )
        for value in row
    )


def _round_floats(row):
    return tuple(
        float(f"{value:.10g}") if isinstance(value, float) else value for value in row
    )


def _sort_key(row):
    return [(value is not None, value) for value in row]
