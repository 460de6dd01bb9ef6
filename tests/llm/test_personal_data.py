"""All addresses and numbers here are synthetic test data or published examples."""

import hashlib
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from foldersift.llm.personal_data import BASE_KINDS, find_personal_data, personal_spans
from foldersift.llm.queries import personal_data_report
from foldersift.llm.spans import redacted_text
from tests.llm.support import LONG_TEXT, EDGE_CASE_ROWS, documents, read_table_rows
from tests.support.tables import collect_sorted_rows

CARD_NUMBER = "4111 1111 1111 1111"


def reference_base_spans(text):
    def extract_digits(match):
        return [int(digit) for digit in re.findall("[0-9]", match)]

    def is_luhn_valid(match):
        reversed_digits = enumerate(extract_digits(match)[::-1])
        return (
            sum(sum(map(int, str(n * (1 + i % 2)))) for i, n in reversed_digits) % 10
            == 0
        )

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (r"[0-9]+(\.[0-9]+){3}", lambda m: max(map(int, m.split("."))) <= 255),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda m: 13 <= len(extract_digits(m)) <= 19 and is_luhn_valid(m),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda m: 9 <= len(extract_digits(m)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def found(text):
    return [(span.kind, text[span.start : span.end]) for span in personal_spans(text)]


_PARTS = [
    *"a@._-+ ()1😀٣",
    "255",
    "256",
    "007",
    ".1.2",
    "b@c.d",
    "+44 20",
    "5550100",
    CARD_NUMBER,
]


@settings(max_examples=1500, deadline=None)
@given(st.lists(st.sampled_from(_PARTS), max_size=14).map("".join))
def test_base_spans_match_reference_regexes(text):
    spans = [
        (span.kind, span.start, span.end) for span in personal_spans(text) if span.base
    ]
    assert spans == reference_base_spans(text)


@pytest.mark.parametrize(
    ("text", "wanted"),
    [
        (f"pay {CARD_NUMBER}.", [("card", CARD_NUMBER)]),
        ("pay 4111 1111 1111 1112.", []),
        (
            "to GB82 WEST 1234 5698 7654 32 now",
            [("iban", "GB82 WEST 1234 5698 7654 32")],
        ),
        ("to DE89370400440532013000", [("iban", "DE89370400440532013000")]),
        ("to DE88370400440532013000", []),
        ("my SSN is 219-09-9999", [("ssn", "219-09-9999")]),
        ("shelf 219-09-9999", []),
        ("my SSN is 666-09-9999", []),
        ("call (202) 555-0143", [("local_phone", "(202) 555-0143")]),
        ("call about order 202-555-0143", []),
        ("call +1 (202) 555-0143", [("phone", "+1 (202) 555-0143")]),
        ("routing 123456780", [("routing", "123456780")]),
        ("from 2001:db8::7 at 10:30:15", [("ipv6", "2001:db8::7")]),
    ],
)
def test_matches_are_validated_by_checksum_and_context(text, wanted):
    assert found(text) == wanted


def test_context_adjusts_base_span_score_without_dropping_span():
    texts = ("version 192.0.2.1", "see 192.0.2.1", "server 192.0.2.1")
    low, neutral, high = (span.score for text in texts for span in personal_spans(text))
    assert low < 0.5 < neutral < high


@pytest.mark.parametrize("run", ["a", "1", "1 ", "1.", "a@", "+1 ", "0:", "AB12 "])
def test_long_repetitive_input_is_scanned_in_linear_time(run):
    assert found(f"{run * 100_000}; x@y.example")[0] == ("email", "x@y.example")


def test_preserves_edge_case_rows_and_other_columns(spark):
    text_with_pii = f"{LONG_TEXT} 😀 ann@mail.example +1 202 555 0143"
    docs_df = documents(spark, [*EDGE_CASE_ROWS, (1, text_with_pii)])
    scanned_df = find_personal_data(docs_df.selectExpr("*", "7 AS spans"))
    assert collect_sorted_rows(scanned_df.drop("spans")) == collect_sorted_rows(docs_df)
    assert collect_sorted_rows(
        scanned_df.where("size(spans) != 0"), redacted_text()
    ) == [(f"{LONG_TEXT} 😀 [EMAIL] [PHONE]",)]
    assert scanned_df.where("size(spans) = 0").count() == len(EDGE_CASE_ROWS)
    assert find_personal_data(documents(spark, [])).collect() == []


def test_report_matches_reference_scan(spark, sample_export):
    expected = []
    for doc_id, text in read_table_rows(sample_export, "documents", "doc_id", "text"):
        spans = reference_base_spans(text)
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        counts = [sum(span[0] == kind for span in spans) for kind in BASE_KINDS]
        expected.append(
            (
                doc_id,
                *counts,
                hashlib.sha256(serialized.encode()).hexdigest(),
                serialized,
            )
        )
    assert collect_sorted_rows(personal_data_report(spark, sample_export)) == sorted(
        expected
    )
