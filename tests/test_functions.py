from datetime import date, datetime

import pytest

from foldersift.functions.files import first_owner_email, has_sensitive_word
from foldersift.functions.registry import register_functions
from foldersift.functions.times import as_utc, timestamp_literal, utc_date, valid_time
from tests.support.odd_export import BAD_TIMES
from tests.support.tables import collect_sorted_rows, df_from_tuples


def evaluate(spark, column, inputs, sql_type="string"):
    input_df = df_from_tuples(spark, f"n int, given {sql_type}", enumerate(inputs))
    return [value for _, value in collect_sorted_rows(input_df, "n", column)]


def test_parses_valid_timestamps(spark):
    cases = {
        "2024-03-01T09:30:00Z": datetime(2024, 3, 1, 9, 30),
        "2024-03-01T09:30:00.000001Z": datetime(2024, 3, 1, 9, 30, 0, 1),
        "2024-03-01T01:00:00.25+05:30": datetime(2024, 2, 29, 19, 30, 0, 250000),
        "2024-02-29T23:45:00-00:30": datetime(2024, 3, 1, 0, 15),
        "2024-03-01T23:59:00+23:59": datetime(2024, 3, 1),
    }
    assert evaluate(spark, valid_time("given"), cases) == list(cases.values())


def test_invalid_timestamps_parse_to_null(spark):
    assert set(evaluate(spark, valid_time("given"), BAD_TIMES)) == {None}


def test_timestamp_in_session_time_zone_dst_gap_is_read_as_utc(spark):
    dst_gap_time = datetime(2024, 3, 10, 2, 30, 0, 123456)
    assert evaluate(spark, as_utc("given"), [dst_gap_time], "timestamp_ntz") == [
        dst_gap_time
    ]


def test_days_change_at_midnight_utc(spark):
    times = [
        "2024-03-01T23:59:59.999999Z",
        "2024-03-02T00:00:00Z",
        "1969-12-31T23:59:59.5Z",
    ]
    days = evaluate(spark, utc_date(valid_time("given")), times)
    assert days == [date(2024, 3, 1), date(2024, 3, 2), date(1969, 12, 31)]


def test_timestamp_literal_requires_time_zone():
    with pytest.raises(ValueError, match="needs a zone"):
        timestamp_literal("2024-03-01T00:00:00")


def test_extracts_first_owner_email_only_if_valid_json_string(spark):
    # The malformed JSON inputs are synthetic.
    cases = {
        '[{"emailAddress": "A@x"}, {"emailAddress": "b@x"}]': "A@x",
        '[{}, {"emailAddress": "b@x"}]': None,
        '[{"emailAddress": 7}]': None,
        '{"emailAddress": "a@x"}': None,
        '[{"emailAddress": "a@x"}] junk': None,
        '[{"emailAddress": "a@x"}]]': None,
        '[{"emailAddress": "a@x"}], 1': None,
        "[{'emailAddress': 'a@x'}]": None,
        "[]": None,
        None: None,
    }
    assert evaluate(spark, first_owner_email("given"), cases) == list(cases.values())


def test_keywords_match_substrings_case_insensitively(spark):
    names = ["MONKEY", "two\nlines passed", "report", "", None]
    assert evaluate(spark, has_sensitive_word("given"), names) == [
        True,
        True,
        False,
        False,
        False,
    ]


def test_keywords_match_literally(spark):
    has_env_keyword = has_sensitive_word("given", [".ENV"])
    assert evaluate(spark, has_env_keyword, ["a.env", "venv"]) == [True, False]
    assert evaluate(spark, has_sensitive_word("given", []), ["secret"]) == [False]


def test_registered_functions_are_callable_from_sql(spark):
    register_functions(spark)
    result_df = spark.sql("""SELECT valid_time('2024-03-01T01:00:00+01:00'),
            first_owner_email('[{"emailAddress": "a@x"}]'),
            path_to_text(path), path_leaf(path), path_prefixes(path)
        FROM VALUES (array(1L, 3L)) AS paths(path)""")
    assert collect_sorted_rows(result_df) == [
        (datetime(2024, 3, 1), "a@x", "1.3", 3, [[1], [1, 3]])
    ]
