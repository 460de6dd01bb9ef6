import random
import re

import duckdb
import pytest

from foldersift.crosscheck import get_reference_sql
from foldersift.llm.line_dedup import remove_repeated_lines
from foldersift.llm.queries import deduplicated_lines
from tests.llm.support import EDGE_CASE_ROWS, documents, read_table_rows
from tests.support.tables import collect_sorted_rows


def reference_line_dedup(rows, window=3):
    seen = set()
    for doc_id, text in sorted(rows):
        lines = text.split("\n")
        nonblank_positions = [i for i, line in enumerate(lines) if line.strip(" \t\r")]
        removed = set()
        for start in range(len(nonblank_positions) - window + 1):
            positions = nonblank_positions[start : start + window]
            passage = tuple(lines[i].strip(" \t\r") for i in positions)
            if passage in seen:
                removed.update(range(positions[0], positions[-1] + 1))
            seen.add(passage)
        remaining_lines = [line for i, line in enumerate(lines) if i not in removed]
        yield doc_id, "\n".join(remaining_lines), sorted(removed)


@pytest.mark.parametrize("window", [1, 3])
def test_dedup_matches_sequential_reference(spark, many_partitions, window):
    rng = random.Random(window)
    lines = ["a", " a\r", "b", "ab", "c", "d", "é", "", " "]
    rows = [(n, "\n".join(rng.choices(lines, k=rng.randrange(14)))) for n in range(120)]
    deduped_df = remove_repeated_lines(documents(spark, rows), window)
    assert collect_sorted_rows(deduped_df, "doc_id", "text", "removed_lines") == list(
        reference_line_dedup(rows, window)
    )


def test_preserves_edge_case_rows_and_other_columns(spark):
    docs = documents(
        spark, [*EDGE_CASE_ROWS, (None, "a\nb\nc"), (1, "a\nb\nc"), (1, "a\nb\nc")]
    )
    deduped_df = remove_repeated_lines(docs.selectExpr("*", "7 AS removed_lines"))
    assert collect_sorted_rows(deduped_df) == [
        (*row, []) for row in collect_sorted_rows(docs)
    ]
    assert remove_repeated_lines(documents(spark, [])).collect() == []


def test_removals_apply_per_text_when_ids_are_duplicated(spark):
    rows = [
        (1, "a\nb\nc"),
        (2, "a\nb\nc\nd"),
        (2, "w\nx\ny\nz"),
        (3, "a\nb\nc"),
        (3, "a\nb\nc"),
    ]
    assert collect_sorted_rows(
        remove_repeated_lines(documents(spark, rows)), "doc_id", "text"
    ) == [
        *[(1, "a\nb\nc"), (2, "d"), (2, "w\nx\ny\nz")],
        *[(3, "")] * 2,
    ]


def test_keeps_first_occurrence_within_long_document(spark):
    half = "\n".join(map(str, range(100_000)))
    deduped_df = remove_repeated_lines(documents(spark, [(1, f"{half}\n{half}\nend")]))
    assert deduped_df.first().text == f"{half}\nend"


def test_hot_key_triggers_skew_join(spark, configure, capsys):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
            "spark.sql.shuffle.partitions": "64",
        }
    )
    docs = spark.range(30_000, numPartitions=8).selectExpr(
        "IF(id % 3 = 0, 3, id) AS doc_id",
        r"'a\nb\nc' AS text",
        "sha2(string(id), 256) AS fetch",
    )
    deduped_df = remove_repeated_lines(docs)
    rows = deduped_df.collect()
    assert len(rows) == 30_000 and [row.doc_id for row in rows if row.text] == [1]
    deduped_df.explain()
    assert re.search(r"Join\(skew=true\) \[doc_id", capsys.readouterr().out)


def test_deduplicates_sample_corpus_without_python_udfs(spark, sample_export, capsys):
    deduped_df = deduplicated_lines(spark, sample_export)
    expected = list(
        reference_line_dedup(
            read_table_rows(sample_export, "documents", "doc_id", "text")
        )
    )
    assert any(removed for _, _, removed in expected)
    assert collect_sorted_rows(deduped_df) == [
        (doc_id, text, len(removed)) for doc_id, text, removed in expected
    ]
    deduped_df.explain()
    plan = capsys.readouterr().out
    assert "Python" not in plan and "Arrow" not in plan


def test_query_matches_reference_sql(spark, sample_export):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{sample_export}/documents.parquet'"
        )
        expected = connection.execute(get_reference_sql(deduplicated_lines)).fetchall()
    assert collect_sorted_rows(deduplicated_lines(spark, sample_export)) == sorted(
        expected
    )
