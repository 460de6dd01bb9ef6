"""All keys and passwords here are synthetic test data."""

import hashlib
import random
import re
import string

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from foldersift.llm.queries import TOKEN_RANKS, secrets_report
from foldersift.llm.secret_scan import BASE_KINDS, find_secrets, secret_spans
from foldersift.llm.spans import redacted_text
from foldersift.llm.tasks import vocabulary_file
from tests.llm.support import LONG_TEXT, EDGE_CASE_ROWS, documents, read_table_rows
from tests.support.tables import collect_sorted_rows

_SECRET_NAME_PATTERN = "(?ai:password|passwd|secret|token|api_?key)"
_RULES = {
    "assign": (
        rf"""{_SECRET_NAME_PATTERN}["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        12,
    ),
    "access": ("(AKIA[A-Z0-9]+)", 18),
    "hex": ("([0-9a-f]+)", 16),
}


def reference_base_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, min_length) in _RULES.items()
        for match in re.finditer(pattern, text)
        if len(match[1]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def scan_secrets(text):
    return sorted(secret_spans(text, vocabulary_file(TOKEN_RANKS)))


def find_random_strings(text):
    return [
        text[span.start : span.end]
        for span in scan_secrets(text)
        if span.kind == "random"
    ]


_PARTS = [
    *"=: \"'😀",
    "ToKen",
    "toKen",
    "API_KEY",
    "passwd=",
    "AKIA",
    "ZZ99ZZ9",
    "0123abcd",
]


@settings(max_examples=1000, deadline=None)
@given(st.lists(st.sampled_from(_PARTS), max_size=14).map("".join))
def test_base_spans_match_reference_regexes(text):
    assert [
        (s.kind, s.start, s.end) for s in scan_secrets(text) if s.base
    ] == reference_base_spans(text)


@pytest.mark.parametrize("length", [24, 40, 3000])
@pytest.mark.parametrize("symbols", ["", "+/", "-_"])
def test_detects_random_keys_with_high_recall(length, symbols):
    rng = random.Random(length)
    alphabet = string.ascii_letters + string.digits + symbols
    keys = ["".join(rng.choices(alphabet, k=length)) for _ in range(200)]
    detected = find_random_strings(" and ".join(keys))
    assert set(detected) <= set(keys) and len(detected) >= 194


@pytest.mark.parametrize(
    "text",
    [
        hashlib.sha1(b"x").hexdigest().upper(),
        "sha256-47DEQpj8HBSa+/TImW+5JCeuQeRkm5NMpJWZG3hSuFU=",
        "checksum: 47DEQpj8HBSaxTImWy5JCeuQeRkm5NMp",
        "123e4567-e89b-12d3-a456-426614174000",
        "01ARZ3NDEKTSV4RRFFQ69G5FAV",
        "AbstractSingletonProxyFactoryBean parseXMLHttpRequestV2Body",
        "gcc_x86_64_pc_lnx_gnu_v3 usr/lib/x86_64/libxyz MAX_TCP_RX_BUF_SZ_KB_V2",
        "Donaudampfschifffahrtsgesellschaft 2024-03-01T10-00-00Z-0001",
        "-" * 100_000,
        "a_" * 50_000 + "aBc",
    ],
    ids=lambda text: text[:20],
)
def test_digests_and_identifiers_are_not_flagged_as_random(text):
    assert find_random_strings(text) == []


def test_preserves_edge_case_rows_and_other_columns(spark):
    text_with_secrets = (
        f"{LONG_TEXT} 😀 token = '0123456789abcdef01' q7Zp2LxV9mKd4Rw8TnB3yHc6"
    )
    docs_df = documents(spark, [*EDGE_CASE_ROWS, (1, text_with_secrets)])
    scanned_df = find_secrets(
        docs_df.selectExpr("*", "7 AS spans"), vocabulary_file(TOKEN_RANKS)
    )
    assert collect_sorted_rows(scanned_df.drop("spans")) == collect_sorted_rows(docs_df)
    assert collect_sorted_rows(
        scanned_df.where("size(spans) != 0"), redacted_text()
    ) == [(f"{LONG_TEXT} 😀 [ASSIGN]' [RANDOM]",)]
    assert scanned_df.where("size(spans) = 0").count() == len(EDGE_CASE_ROWS)
    assert (
        find_secrets(documents(spark, []), vocabulary_file(TOKEN_RANKS)).collect() == []
    )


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
    assert collect_sorted_rows(secrets_report(spark, sample_export)) == sorted(expected)
