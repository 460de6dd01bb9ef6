"""Register the library's expressions as SQL functions for user queries."""

from pyspark.sql import SparkSession

from foldersift.functions.files import first_owner_email_sql
from foldersift.functions.paths import path_to_text_sql
from foldersift.functions.times import valid_time_sql

_SQL_FUNCTIONS = {
    "valid_time(written string)": valid_time_sql("written"),
    "first_owner_email(owners string)": first_owner_email_sql("owners"),
    "path_to_text(path array<bigint>)": path_to_text_sql("path"),
    "path_leaf(path array<bigint>)": "try_element_at(path, -1)",
    "path_prefixes(path array<bigint>)": "transform(path, (node, i) -> slice(path, 1, i + 1))",
}


def register_functions(spark: SparkSession) -> None:
    """Register temporary SQL functions. Catalyst inlines them, so they add no runtime overhead."""
    for signature, body in _SQL_FUNCTIONS.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {signature} RETURN {body}")
