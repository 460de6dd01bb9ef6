import pytest

from foldersift.llm.license_terms import TEMPLATES, TERMS, classify_license_terms
from foldersift.llm.queries import license_terms
from tests.llm.support import EDGE_CASE_ROWS, documents, generate_text, read_table_rows
from tests.llm.test_license_scan import reference_scan
from tests.support.tables import collect_sorted_rows

HEADERS = dict(TEMPLATES)


def best_matches(text):
    matches = sorted(reference_scan(text, TEMPLATES)[2], key=lambda match: match[4])
    return {template_id: containment for _, _, template_id, _, containment in matches}


def plain_terms(text):
    best_scores = best_matches(text)
    suppressed_ids = {
        template_id
        for other_id in best_scores
        for template_id in best_scores.keys() & best_matches(TEMPLATES[other_id][1])
        if best_scores[other_id] > best_scores[template_id]
    }
    labels = {
        TEMPLATES[template_id][0] for template_id in best_scores.keys() - suppressed_ids
    }
    categories = [
        category for category, members in TERMS.items() if labels.intersection(members)
    ]
    return sorted(labels), categories[-1] if categories else None


def test_distinguishes_similar_headers_and_applies_strictest_terms(spark):
    # The altered and combined notices are synthetic test data.
    cases = {
        HEADERS["gpl"]: (["gpl"], "copyleft"),
        HEADERS["lgpl"]: (["lgpl"], "weak-copyleft"),
        HEADERS["lgpl"].replace("program", "library"): (["lgpl"], "weak-copyleft"),
        HEADERS["agpl"]: (["agpl"], "copyleft"),
        f"{HEADERS['lgpl']} {generate_text(1, 700)} {HEADERS['gpl']}": (
            ["gpl", "lgpl"],
            "copyleft",
        ),
        "All rights reserved.": (["all-rights-reserved"], "reserved"),
        f"All rights reserved. {HEADERS['bsd']}": (
            ["all-rights-reserved", "bsd"],
            "permissive",
        ),
        f"{HEADERS['mit']} Pictures: CC BY-NC.": (["cc-by-nc", "mit"], "restricted"),
    }
    result_df = classify_license_terms(documents(spark, enumerate(cases)))
    assert collect_sorted_rows(result_df) == [
        (n, *expected) for n, expected in enumerate(cases.values())
    ]
    assert list(map(plain_terms, cases)) == list(cases.values())


def test_edge_case_rows_get_one_classification_per_id(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (1, "CC0 1.0 Universal"),
        (1, HEADERS["zlib"]),
        (None, HEADERS["mit"]),
    ]
    unlicensed = [(doc_id, [], None) for doc_id in range(901, 907)]
    result_df = classify_license_terms(documents(spark, rows))
    assert collect_sorted_rows(result_df) == [
        (1, ["cc0", "zlib"], "permissive"),
        *unlicensed,
    ]
    assert classify_license_terms(documents(spark, [])).collect() == []


def test_rejects_label_without_terms(spark):
    with pytest.raises(ValueError, match="own"):
        classify_license_terms(documents(spark, []), [("own", "our own licence")])


def test_sample_corpus_terms_match_reference(spark, data_root):
    rows = sorted(read_table_rows(data_root / "sf0.001", "documents", "doc_id", "text"))
    expected = [(doc_id, *plain_terms(text)) for doc_id, text in rows]
    assert (
        collect_sorted_rows(license_terms(spark, str(data_root / "sf0.001")))
        == expected
    )
    assert any(category for _, _, category in expected)
