import random
import re
from fractions import Fraction

import pytest

from foldersift.llm.license_scan import candidates, scan_licenses
from foldersift.llm.license_texts import NAMES, NOTICES, STATEMENTS, FULL_NOTICES
from foldersift.llm.queries import license_report
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    lowered,
    generate_text,
    read_table_rows,
)
from tests.support.tables import collect_sorted_rows


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered(text))


def reference_scan(text, templates=NOTICES, names=NAMES, threshold="0.8", stride=64):
    """Scan by brute force: check each name at each position and each block against each template."""
    tokens = words(text)
    names = [(label, words(name)) for label, name in names]
    templates = [(label, words(template)) for label, template in templates]
    mentions = [
        (pos, label)
        for pos in range(len(tokens))
        for label, name in names
        if tokens[pos : pos + len(name)] == name
    ]
    matches = []
    for template_id, (label, template) in enumerate(templates):
        template_bigrams = set(zip(template, template[1:]))
        step = stride
        while step < len(template):
            step *= 2
        for start in range(0, len(tokens), step):
            block = tokens[start : start + 2 * step]
            block_bigrams = set(zip(block, block[1:]))
            if (
                containment := Fraction(
                    len(block_bigrams & template_bigrams), len(template_bigrams)
                )
            ) >= Fraction(threshold):
                matches.append(
                    (start, start + len(block), template_id, label, float(containment))
                )
    return len(tokens), mentions, sorted(matches)


@pytest.mark.parametrize("threshold", ["0.3", "0.8", "1"])
def test_filtered_scan_matches_brute_force(spark, threshold):
    rng = random.Random(0)

    def make_random_text(n_words):
        return " ".join(rng.choices("aaaabbbccdeÉ", k=n_words))

    templates = [(f"t{n % 5}", make_random_text(rng.randint(2, 9))) for n in range(14)]
    names = [("twice", "a a"), ("lone", "É"), ("long", "a, b; c")]
    rows = [(n, make_random_text(rng.randrange(70))) for n in range(150)]
    result_df = scan_licenses(
        documents(spark, rows), templates, names, float(threshold), stride=5
    )
    assert collect_sorted_rows(result_df) == [
        (n, *reference_scan(t, templates, names, threshold, 5)) for n, t in rows
    ]


def test_prefix_length_and_position_filters_prune_candidates(spark):
    templates = spark.sql(
        "SELECT 0 template, array(10, 20, 30, 40, 50) wanted, 4 needed"
    )
    blocks = spark.sql("""SELECT * FROM VALUES
            ('passes', array(20, 30, 41, 51)), ('no prefix token', array(30, 40, 50, 60)),
            ('too short', array(10, 20, 30)), ('too late', array(1, 2, 20, 30, 40))
        AS blocks(name, held)""")
    assert collect_sorted_rows(candidates(blocks, templates), "name") == [("passes",)]


def test_detects_notices_despite_comment_markers_and_changed_words(spark):
    header = """/*
     * REDISTRIBUTION and use in source and binary forms, with or
     * without changes, are permitted provided that the following
     * conditions are met: */"""
    texts = {
        "bsd": f"{generate_text(1, 120)}\n{header}\n{generate_text(2, 300)}",
        "cc-by-nc": "Licensed under CC BY-NC 4.0.",
        "lgpl": "under the terms of the GNU Lesser General Public License",
        "": "The rights of all are reserved for the public, in general, by license.",
    }
    result_df = scan_licenses(documents(spark, enumerate(texts.values())))
    labels_df = result_df.selectExpr(
        "doc_id", "array_join(array_distinct(matches.label), ',')"
    )
    assert collect_sorted_rows(labels_df) == list(enumerate(texts))


def test_detects_full_notice_at_any_offset_without_name_or_opening(spark):
    rows, labels = [], []
    for label, notice in FULL_NOTICES:
        # Deliberately strip the opening words and license name from the notice.
        remaining_words = [
            word for word in words(notice)[8:] if word not in ("apache", "gnu")
        ]
        for offset in (0, 100, 250, 500):
            rows.append(
                (
                    len(rows),
                    "\n# ".join(
                        [
                            generate_text(offset, offset),
                            *remaining_words,
                            generate_text(1, 40),
                        ]
                    ),
                )
            )
            labels.append([label])
    docs = documents(spark, rows)
    select_exprs = ("doc_id", "array_distinct(matches.label)")
    assert collect_sorted_rows(scan_licenses(docs).selectExpr(*select_exprs)) == list(
        enumerate(labels)
    )
    assert scan_licenses(docs, STATEMENTS).where("size(matches) > 0").isEmpty()


def test_long_template_does_not_increase_block_size_of_short_template(spark):
    templates = [
        ("short", "all rights reserved"),
        ("long", generate_text("long", 3000)),
    ]
    split_notice = f"all rights {generate_text(1, 200)} rights reserved"
    rows = [(1, split_notice), (2, f"{split_notice} {templates[1][1]}")]
    result_df = scan_licenses(documents(spark, rows), templates)
    assert collect_sorted_rows(result_df, "doc_id", "matches.label") == [
        (1, []),
        (2, ["long"]),
    ]


def test_edge_case_rows_get_one_result_each_and_mentions_do_not_span_rows(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (1, "the MIT"),
        (2, "License: all rights"),
        (3, "reserved_MIT_license"),
    ]
    single_partition_df = (
        documents(spark, rows).coalesce(1).sortWithinPartitions("doc_id")
    )
    actual = collect_sorted_rows(scan_licenses(single_partition_df))
    sorted_rows = sorted(rows, key=lambda row: row[0] or 0)
    assert actual == [(doc_id, *reference_scan(text)) for doc_id, text in sorted_rows]
    assert scan_licenses(documents(spark, [])).collect() == []


def test_detects_notice_at_end_of_huge_text(spark):
    text = f"{LONG_TEXT} " * 56 + "Released under the MIT License."
    result = scan_licenses(documents(spark, [(1, text)])).first()
    assert len(text) > 20_000_000 and result.mentions == [(56 * 60_000 + 3, "mit")]
    assert {(match.label, match.containment) for match in result.matches} == {
        ("mit", 1.0)
    }


@pytest.mark.parametrize("options", [{"templates": []}, {"templates": [("x", "one")]}])
def test_rejects_templates_without_bigrams(spark, options):
    with pytest.raises(ValueError, match="two words"):
        scan_licenses(documents(spark, []), **options)


def test_sample_corpus_report_matches_reference(spark, sample_export):
    expected = []
    for doc_id, text in sorted(
        read_table_rows(sample_export, "documents", "doc_id", "text")
    ):
        n_words, mentions, matches = reference_scan(text)
        positions, mentioned = [pos for pos, _ in mentions], {
            label for _, label in mentions
        }
        labels = [
            ",".join(sorted(label_set))
            for label_set in (mentioned, mentioned | {m[3] for m in matches})
        ]
        bounds = min(positions, default=None), max(positions, default=None)
        score = max((match[4] for match in matches), default=0)
        expected.append((doc_id, n_words, len(positions), *bounds, *labels, score))
    assert collect_sorted_rows(license_report(spark, sample_export)) == expected
    assert any(row[5] != row[6] for row in expected)
