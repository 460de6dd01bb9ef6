"""Decode raw listing pages into typed records, each either accepted or rejected with a reason.

A page is *readable* if its body is a JSON object with a ``files`` array. A *sighting* is a
well-formed record on a readable page: one file as listed by one user. Decoding parses each body
once, requires no shuffle and supports both batch and streaming DataFrames.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldersift.functions.evaluation import computed_once
from foldersift.functions.strict_json import (
    allow_duplicate_keys,
    get_sql,
    has_type_sql,
    is_json_sql,
    is_missing_sql,
    parse_sql,
    scalar_sql,
)
from foldersift.ingest.fields import (
    ALL_FIELDS,
    FILE_FIELDS,
    GRANT_FIELDS,
    RECORD_COLUMNS,
    RECORD_FIELDS,
    Field,
    parse_field_mask,
)
from foldersift.schemas import Index, Table

# Sort keys for the order in which records were requested and received, respectively.
ARRIVAL_ORDER = ("run_id", "user_ord", "page_no", "fetch_id", "pos")
LANDING_ORDER = ("landed_at", "fetch_id", "pos")

# Sentinel position for a row that refers to an entire page.
PAGE_LEVEL_POS = -1

REJECTS = Table(
    "rejects",
    {
        "fetch_id": "bigint",
        "pos": "bigint",
        "run_id": "bigint",
        "user_email": "string",
        "page_no": "bigint",
        "reason": "string",
        "json_text": "string",
    },
    key=("fetch_id", "pos"),
    index=Index("fetch_id"),
)

_ENVELOPE_COLUMNS = (
    "fetch_id",
    "run_id",
    "user_ord",
    "user_email",
    "page_no",
    "landed_at",
)


def parse_pages(pages: DataFrame) -> DataFrame:
    """Add each page's ``records`` and ``next_token``, or the ``fault`` that makes it unreadable."""
    allow_duplicate_keys(pages.sparkSession)
    token_sql = scalar_sql(get_sql("response", "$.nextPageToken"), "string")
    fault_sql = f"""CASE
        WHEN records IS NOT NULL THEN NULL
        WHEN NOT {is_json_sql("response")} THEN 'invalid_json'
        WHEN {get_sql("response", "$.error")} IS NOT NULL THEN 'api_error'
        ELSE 'missing_files'
    END"""
    return (
        pages.select("*", computed_once(F.expr(parse_sql("body")).alias("response")))
        .selectExpr(
            "*", f"{get_sql('response', '$.files', 'array<variant>')} AS records"
        )
        .selectExpr(
            "*", f"nullif({token_sql}, '') AS next_token", f"{fault_sql} AS fault"
        )
        .drop("response")
    )


def explode_records(pages: DataFrame) -> DataFrame:
    """Return one row per ``record`` with its ``pos``, and one ``fault`` row per unreadable page."""
    return (
        parse_pages(pages)
        .selectExpr(
            *_ENVELOPE_COLUMNS,
            "fault",
            "IF(fault IS NULL, NULL, body) AS bad_body",
            "records",
        )
        .selectExpr(
            *_ENVELOPE_COLUMNS,
            "fault",
            "bad_body",
            "posexplode(coalesce(records, array(CAST(NULL AS variant)))) AS (pos, record)",
        )
        .withColumn("pos", F.expr(f"bigint(IF(fault IS NULL, pos, {PAGE_LEVEL_POS}))"))
    )


def decode(pages: DataFrame, fields: str = ALL_FIELDS) -> DataFrame:
    """Cast and validate every record. ``reason`` is null for valid records.

    Only the keys in the field mask are validated. ``sent`` indicates, for each file column, whether
    its key was present in the record, and ``json_text`` holds the payload of rejected rows.
    """
    grant_sql = ", ".join(
        f"{f.value_sql(f'g.{f.key}')} AS {f.column}" for f in GRANT_FIELDS
    )
    presence_sql = ", ".join(
        f"value.{f.key} IS NOT NULL AS {f.column}" for f in FILE_FIELDS
    )
    nested_ddl = f"permissions: array<struct<{_variant_fields_ddl(GRANT_FIELDS)}>>, parents: array<variant>"
    value_sql = f"try_cast(record AS struct<{_variant_fields_ddl(RECORD_FIELDS)}, {nested_ddl}>)"
    reason_sql = f"coalesce(fault, {_record_error_sql(parse_field_mask(fields))})"
    return (
        explode_records(pages)
        .select("*", computed_once(F.expr(value_sql).alias("value")))
        .selectExpr("*", f"{reason_sql} AS reason")
        .selectExpr(
            *_ENVELOPE_COLUMNS,
            "pos",
            "reason",
            "IF(reason IS NULL, NULL, coalesce(bad_body, to_json(record))) AS json_text",
            *(f"{f.value_sql(f'value.{f.key}')} AS {f.column}" for f in RECORD_FIELDS),
            f"transform(value.permissions, g -> struct({grant_sql})) AS permissions",
            "try_cast(value.parents AS array<string>) AS parents",
            f"struct({presence_sql}) AS sent",
        )
    )


def get_valid_sightings(records: DataFrame) -> DataFrame:
    """Return the decoded records that passed validation."""
    return records.where("reason IS NULL").drop("reason", "json_text")


def get_rejects(records: DataFrame) -> DataFrame:
    """Return the unreadable pages and malformed records, deduplicated."""
    return records.where("reason IS NOT NULL").select(*REJECTS.columns).distinct()


def apply_search_and_field_mask(
    sightings: DataFrame, fields: str = ALL_FIELDS, search: Column | str | None = None
) -> DataFrame:
    """Filter sightings by ``search``, then set the columns outside the field mask to null.

    ``search`` is a Spark predicate on the record's columns, including those outside the mask.
    """
    if search is not None:
        sightings = sightings.where(search)
    keys = parse_field_mask(fields)
    excluded_columns = [
        column for key, column in RECORD_COLUMNS.items() if key not in keys
    ]
    return sightings.withColumns(
        {column: F.expr(f"IF(false, {column}, NULL)") for column in excluded_columns}
    )


def decode_sightings(
    pages: DataFrame, fields: str = ALL_FIELDS, search: Column | str | None = None
) -> DataFrame:
    """Decode ``pages`` into sightings. Duplicate page rows produce duplicate sightings.

    Also accepts records that a load has already decoded, which aren't parsed again.
    """
    records = decode(pages, fields) if "body" in pages.columns else pages
    return apply_search_and_field_mask(get_valid_sightings(records), fields, search)


def _record_error_sql(keys: set[str]) -> str:
    """Build SQL that returns a record's first validation error, checking only ``keys``."""
    error_conditions = {
        "missing_id": is_missing_sql("value.id"),
        "wrong_type": _type_mismatch_sql(
            "value", (f for f in RECORD_FIELDS if f.key in keys)
        ),
    }
    if "permissions" in keys:
        invalid_grant_sql = f"NOT {has_type_sql('g.id', 'string')} OR {_type_mismatch_sql('g', GRANT_FIELDS)}"
        error_conditions["bad_permissions"] = f"""IF(
            value.permissions IS NULL,
            try_variant_get(record, '$.permissions') IS NOT NULL,
            exists(value.permissions, g -> {invalid_grant_sql})
        )"""
    if "parents" in keys:
        error_conditions["bad_parents"] = (
            f"exists(value.parents, p -> NOT {has_type_sql('p', 'string')})"
        )
    branches = " ".join(
        f"WHEN {condition} THEN '{reason}'"
        for reason, condition in error_conditions.items()
    )
    return f"CASE {branches} END"


def _type_mismatch_sql(struct: str, fields: Iterable[Field]) -> str:
    return " OR ".join(
        f.mistyped_sql(f"{struct}.{f.key}") for f in fields if f.is_checked
    )


def _variant_fields_ddl(fields: Iterable[Field]) -> str:
    return ", ".join(f"{field.key}: variant" for field in fields)
