"""Tests that pipeline stages and task-level functions handle a single document over 20 MB."""

import tracemalloc

import pandas as pd
import pyarrow as pa
import pytest

import corpus_pipeline
from foldersift.llm.arrays import shingle_sets
from foldersift.llm.context_tree import byte_grams
from foldersift.llm.document_model import features
from foldersift.llm.language_model import score_texts
from foldersift.llm.main_text import extract_article_text
from foldersift.llm.personal_data import find_personal_data
from foldersift.llm.queries import TOKEN_RANKS
from foldersift.llm.secret_scan import find_secrets
from foldersift.llm.seeds import words_of
from foldersift.llm.tasks import vocabulary_file
from foldersift.sources.scratch import stage
from tests.llm.support import LONG_TEXT, documents, generate_text
from tests.support.tables import collect_sorted_rows, df_from_tuples

BENCHMARK_ITEM = generate_text("item", 30)


@pytest.fixture(scope="module")
def huge_text():
    return "\n".join(f"{n} {LONG_TEXT}" for n in range(56))


@pytest.mark.parametrize(
    "work",
    [
        lambda texts: features(
            texts, pd.Series(index=pd.Index([], "int64"), dtype=float)
        ),
        lambda texts: shingle_sets(texts, 5),
        words_of,
        lambda texts: sum(grams.sizes for grams in byte_grams(texts, 4)),
    ],
    ids=["features", "shingles", "seed words", "byte grams"],
)
def test_peak_task_memory_is_small_multiple_of_text_size(huge_text, work):
    texts = pa.array([huge_text])
    tracemalloc.start()
    try:
        work(texts)
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert len(huge_text) > 20_000_000 and peak < 6 * len(huge_text)


def test_extraction_preserves_all_text_of_huge_page(huge_text):
    assert (
        extract_article_text("<nav>menu</nav><p>" + huge_text.replace("\n", "<p>"))
        == huge_text
    )


def test_pii_and_secret_offsets_are_exact_at_end_of_huge_text(spark, huge_text):
    # The email address and access key are fake test values.
    docs = documents(spark, [(1, f"{huge_text} a@b.example AKIA{'Q7' * 8}")])
    end = len(huge_text)
    scan_dfs = find_personal_data(docs), find_secrets(
        docs, vocabulary_file(TOKEN_RANKS)
    )
    actual = [
        collect_sorted_rows(df.selectExpr("inline(spans)"), "kind", "start", "end")
        for df in scan_dfs
    ]
    assert actual == [[("email", end + 1, end + 12)], [("access", end + 13, end + 33)]]


def test_scores_scale_linearly_with_passage_repetitions(spark):
    rows = [(n, f"{LONG_TEXT} " * n) for n in (1, 2, 56)]
    scored_df = score_texts(documents(spark, rows), max_broadcast=20_000)
    once, twice, huge = collect_sorted_rows(
        scored_df, "n_tokens", "n_known", "base_score", "score"
    )
    assert huge == pytest.approx(
        [a + 55 * (b - a) for a, b in zip(once, twice)], rel=1e-9
    )


def test_all_stages_process_huge_text_without_truncation(spark, tmp_path, huge_text):
    tables = {
        "labels": df_from_tuples(spark, "doc_id bigint, quality int, toxic int", []),
        "benchmark": df_from_tuples(
            spark, "item_id bigint, text string", [(0, BENCHMARK_ITEM)]
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{tmp_path}/{name}.parquet")
    *filters, (_, pack) = corpus_pipeline.STAGES
    docs = stage(documents(spark, [(1, huge_text)]))
    for _, apply_filter in filters:
        docs = stage(apply_filter(spark, docs, str(tmp_path)))
    assert collect_sorted_rows(docs.selectExpr("length(text)")) == [(len(huge_text),)]
    n_tokens, end = (
        pack(spark, docs, "").selectExpr("sum(length)", "max(start + length)").first()
    )
    assert n_tokens == end > 56 * 60_000

    contaminated_df = docs.selectExpr(
        "doc_id", f"concat(text, ' {BENCHMARK_ITEM}') AS text"
    )
    assert corpus_pipeline.drop_benchmark_leaks(
        spark, contaminated_df, str(tmp_path)
    ).isEmpty()
