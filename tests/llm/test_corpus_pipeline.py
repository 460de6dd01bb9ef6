"""Tests for the corpus pipeline. All junk text, toxic text and benchmark items are synthetic."""

import pytest

import corpus_pipeline
from foldersift.sources.scratch import stage
from tests.llm.support import EDGE_CASE_ROWS, documents, generate_text
from tests.support.tables import collect_sorted_rows, df_from_tuples

SHARED_PASSAGE = "\n".join(generate_text(f"line {n}", 20) for n in range(3))
BENCHMARK_ITEM = generate_text("item", 30)

CLEAN_DOCS = [
    (n, f"{generate_text(n, 10 + 5 * n)}\n{generate_text(-n - 1, 20)}")
    for n in range(60)
]
JUNK_DOCS = [(n, f"{generate_text(n, 1)}### " * (n - 80)) for n in range(100, 120)]
TOXIC_DOCS = [
    (n, f"{generate_text(n, 40)} nincompoop\n{generate_text(-n, 40)}")
    for n in range(200, 220)
]
INJECTED_DOCS = [
    (300, f"{generate_text(300, 90)}\n{SHARED_PASSAGE}"),
    (301, f"{SHARED_PASSAGE}\n{generate_text(301, 90)}"),
    (302, SHARED_PASSAGE),
    (303, CLEAN_DOCS[30][1]),
    (304, f"{CLEAN_DOCS[30][1]} with an end"),
    (305, f"{generate_text(305, 50)} {BENCHMARK_ITEM}\n{generate_text(306, 50)}"),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    labels = [
        (n, 1, 0)
        for n, _ in [
            *CLEAN_DOCS[:50],
            INJECTED_DOCS[0],
            EDGE_CASE_ROWS[3],
            EDGE_CASE_ROWS[4],
        ]
    ]
    labels += [(n, 0, 0) for n, _ in JUNK_DOCS[:15]] + [
        (n, 1, 1) for n, _ in TOXIC_DOCS[:15]
    ]
    tables = {
        "documents": documents(
            spark, CLEAN_DOCS + JUNK_DOCS + TOXIC_DOCS + INJECTED_DOCS + EDGE_CASE_ROWS
        ),
        "labels": df_from_tuples(
            spark, "doc_id bigint, quality int, toxic int", labels
        ),
        "benchmark": df_from_tuples(
            spark, "item_id bigint, text string", [(0, BENCHMARK_ITEM)]
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{path}/{name}.parquet")
    return str(path)


def test_each_stage_drops_only_expected_documents(spark, folder):
    docs_df = spark.read.parquet(f"{folder}/documents.parquet")
    dropped_ids = []
    for _, stage_fn in corpus_pipeline.STAGES[:-1]:
        filtered_df = stage(stage_fn(spark, docs_df, folder))
        assert filtered_df.dtypes == docs_df.dtypes
        dropped_df = docs_df.select("doc_id").exceptAll(filtered_df.select("doc_id"))
        dropped_ids.append([doc_id for (doc_id,) in collect_sorted_rows(dropped_df)])
        docs_df = filtered_df
    rejected_ids = [None, *dict(JUNK_DOCS + TOXIC_DOCS), 901, 902, 903]
    assert dropped_ids == [rejected_ids, [302], [303, 304, 905, 906], [305]]
    deduped_text = generate_text(301, 90)
    assert collect_sorted_rows(docs_df.where("doc_id = 301"), "text", "n_chars") == [
        (deduped_text, len(deduped_text))
    ]
    assert (
        collect_sorted_rows(docs_df.where("doc_id < 100"), "doc_id", "text")
        == CLEAN_DOCS
    )

    packed_df = corpus_pipeline.run(spark, folder)
    assert collect_sorted_rows(
        packed_df.where("piece = 0"), "doc_id"
    ) == collect_sorted_rows(docs_df, "doc_id")


@pytest.mark.parametrize(
    ("name", "n_rows"),
    [
        ("quality_classifier", 4),
        ("line_dedup", 8),
        ("near_duplicates", 5),
        ("decontamination", 8),
    ],
)
def test_filter_stage_handles_edge_case_rows(spark, folder, name, n_rows):
    stage_fn = dict(corpus_pipeline.STAGES)[name]
    assert (
        len(stage_fn(spark, documents(spark, EDGE_CASE_ROWS), folder).collect())
        == n_rows
    )


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_stage_handles_empty_input(spark, folder, name):
    assert (
        dict(corpus_pipeline.STAGES)[name](
            spark, documents(spark, []), folder
        ).collect()
        == []
    )


def test_line_dedup_handles_long_document_in_linear_time(spark, folder):
    unique_text = "\n".join(map(str, range(100_000)))
    docs_df = documents(spark, [(1, f"{unique_text}\n{unique_text}")])
    assert (
        corpus_pipeline.drop_repeated_lines(spark, docs_df, folder).first().text
        == unique_text
    )


def test_line_dedup_works_without_n_chars_column(spark, folder):
    docs_df = df_from_tuples(
        spark,
        "doc_id bigint, text string",
        [(1, SHARED_PASSAGE), (2, f"{SHARED_PASSAGE}\nmore")],
    )
    deduped_df = corpus_pipeline.drop_repeated_lines(spark, docs_df, folder)
    assert collect_sorted_rows(deduped_df) == [(1, SHARED_PASSAGE), (2, "more")]


def test_near_dedup_keeps_unique_text_sharing_id_with_duplicate(spark, folder):
    rows = [
        (1, BENCHMARK_ITEM),
        (2, BENCHMARK_ITEM),
        (2, SHARED_PASSAGE),
        (3, "a"),
        (3, "b"),
    ]
    deduped_df = corpus_pipeline.drop_near_duplicates(
        spark, documents(spark, rows), folder
    )
    assert collect_sorted_rows(deduped_df, "doc_id", "text") == [rows[0], *rows[2:]]


def test_packing_assigns_unique_positions_to_edge_case_rows(spark, folder):
    packed_df = corpus_pipeline.pack_sequences(
        spark, documents(spark, EDGE_CASE_ROWS), folder
    )
    positions = collect_sorted_rows(packed_df, "sequence_id", "offset")
    first_piece_ids = collect_sorted_rows(packed_df.where("piece = 0"), "doc_id")
    assert first_piece_ids == collect_sorted_rows(
        documents(spark, EDGE_CASE_ROWS), "doc_id"
    )
    assert len(set(positions)) == len(positions)
