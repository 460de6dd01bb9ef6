"""Tests for page and record validation. The malformed inputs are synthetic."""

import json

import pytest

from foldersift.ingest.decode import (
    PAGE_LEVEL_POS,
    decode,
    get_rejects,
    decode_sightings,
)
from foldersift.ingest.fields import RECORD_FIELDS, parse_field_mask
from foldersift.schemas import JSON_COLUMNS, PAGES
from tests.support.tables import df_from_dicts, page, collect_sorted_rows


def make_single_page_df(spark, *records):
    return df_from_dicts(spark, PAGES, [page(1, records)])


def test_invalid_page_is_rejected_at_page_level_with_raw_body(spark):
    reasons_by_body = {
        None: "invalid_json",
        "": "invalid_json",
        '{"files": [{"id": "a"}': "invalid_json",
        '{"files": []} <html>': "invalid_json",
        '{"error": {"code": 403}}': "api_error",
        '{"error": null}': "api_error",
        "{}": "missing_files",
        '{"files": "[]"}': "missing_files",
        "[]": "missing_files",
    }
    pages_df = df_from_dicts(
        spark,
        PAGES,
        [page(n, [], body=body) for n, body in enumerate(reasons_by_body)] * 2,
    )
    assert collect_sorted_rows(
        get_rejects(decode(pages_df)), "fetch_id", "pos", "json_text", "reason"
    ) == [(n, PAGE_LEVEL_POS, *case) for n, case in enumerate(reasons_by_body.items())]


def test_record_gets_first_matching_reject_reason(spark):
    cases = [
        (
            {"id": "a", "parents": None, "size": [], "owners": 5, "modifiedByMe": "x"},
            None,
        ),
        ({"id": "", "parents": "p", "permissions": [], "NAME": 7}, None),
        (None, "missing_id"),
        ("a", "missing_id"),
        ({"id": None, "name": 7}, "missing_id"),
        ({"id": 7}, "wrong_type"),
        ({"id": "a", "trashed": "true", "permissions": None}, "wrong_type"),
        ({"id": "a", "permissions": None, "parents": [1]}, "bad_permissions"),
        ({"id": "a", "permissions": [{"role": "reader"}]}, "bad_permissions"),
        ({"id": "a", "permissions": [{"id": "g", "type": 1}]}, "bad_permissions"),
        ({"id": "a", "parents": ["p", None]}, "bad_parents"),
    ]
    decoded_df = decode(make_single_page_df(spark, *(record for record, _ in cases)))
    rows = collect_sorted_rows(decoded_df, "pos", "reason", "json_text")
    assert [reason for _, reason, _ in rows] == [reason for _, reason in cases]
    assert [json.loads(text) for _, reason, text in rows if reason] == [
        record for record, reason in cases if reason
    ]


def test_maps_every_json_key_to_its_column(spark):
    samples_by_type = {"boolean": True, "int": 7, "bigint": 2**40}
    input_values = {
        field: (
            {"of": field.key}
            if field.column in JSON_COLUMNS
            else samples_by_type.get(field.sql_type, f" {field.key} ")
        )
        for field in RECORD_FIELDS
    }
    row = decode_sightings(
        make_single_page_df(
            spark, {field.key: value for field, value in input_values.items()}
        )
    ).first()
    for field, value in input_values.items():
        actual = row[field.column]
        assert (json.loads(actual) if field.column in JSON_COLUMNS else actual) == value


def test_numeric_fields_parse_only_in_range_integers_and_digit_strings(spark):
    values = ["007", -3, "3000000000", "-3", "1.0", 1.0, " 1", "", True, "9" * 19]
    decoded_df = decode_sightings(
        make_single_page_df(
            spark, *({"id": "a", "version": v, "size": v} for v in values)
        )
    )
    actual = [
        row[1:] for row in collect_sorted_rows(decoded_df, "pos", "version", "size")
    ]
    assert actual == [(7, 7), (-3, -3), (None, 3_000_000_000)] + [(None, None)] * 7


def test_ignores_invalid_values_outside_field_mask(spark):
    pages_df = make_single_page_df(
        spark, {"id": "a", "name": "n", "mimeType": 7, "permissions": None}
    )
    assert collect_sorted_rows(
        decode_sightings(pages_df, "id, name"), "id", "name", "mime_type"
    ) == [("a", "n", None)]


def test_search_filter_can_reference_fields_outside_field_mask(spark):
    records = [{"id": "a", "trashed": True}, {"id": "b", "trashed": False}, {"id": "c"}]
    pages_df = make_single_page_df(spark, *records)
    assert collect_sorted_rows(
        decode_sightings(pages_df, "id", "NOT trashed"), "id", "trashed"
    ) == [("b", None)]


@pytest.mark.parametrize("fields", ["name,parents", "", "id,owners(emailAddress)"])
def test_rejects_invalid_field_mask(fields):
    with pytest.raises(ValueError, match="field list"):
        parse_field_mask(fields)
