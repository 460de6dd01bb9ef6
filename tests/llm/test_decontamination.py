import random
from itertools import product

import pyarrow as pa
import pytest

from foldersift.llm.decontamination import _SeedIndex, find_leaks
from foldersift.llm.queries import benchmark_leaks
from foldersift.llm.seeds import find_candidate_pairs, select_index_seeds, words_of
from foldersift.llm.tiling import tile
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    read_table_rows,
)
from tests.support.tables import collect_sorted_rows, df_from_tuples

ITEMS_SCHEMA = "item_id bigint, text string"


def reference_tiles(item, doc, min_match):
    item = [*item, "end of item"]
    doc = [*doc, "end of document"]
    tiles = []
    while True:
        longest_match = (0, 0, 0)
        for doc_start, item_start in product(range(len(doc)), range(len(item))):
            length = 0
            while item[item_start + length] == doc[doc_start + length]:
                length += 1
            if length > longest_match[2]:
                longest_match = (item_start, doc_start, length)
        item_start, doc_start, length = longest_match
        if length < min_match:
            return tiles
        item[item_start : item_start + length] = ["marked in item"] * length
        doc[doc_start : doc_start + length] = ["marked in document"] * length
        tiles.append(longest_match)


@pytest.mark.parametrize("min_match", [1, 3])
def test_tiling_matches_brute_force(min_match):
    rng = random.Random(min_match)
    for _ in range(400):
        item, doc = (rng.choices(range(3), k=rng.randrange(25)) for _ in range(2))
        assert tile(item, doc, min_match) == reference_tiles(item, doc, min_match)


@pytest.mark.parametrize("shard_bytes", [150, 1 << 20])
def test_find_leaks_matches_all_pairs_tiling(spark, shard_bytes):
    rng = random.Random(7)
    items, docs = (
        [rng.choices("abcd", k=rng.randrange(n)) for _ in range(n)] for n in (20, 45)
    )
    expected = []
    for (doc_id, doc), (item_id, item) in product(enumerate(docs), enumerate(items)):
        tiles = sorted(reference_tiles(item, doc, 3))
        if (
            tiles
            and (coverage := sum(length for *_, length in tiles) / len(item)) >= 0.6
        ):
            expected.append((doc_id, item_id, coverage, tiles))
    result_df = find_leaks(
        documents(spark, enumerate(map(" ".join, docs))),
        df_from_tuples(spark, ITEMS_SCHEMA, enumerate(map(" ".join, items))),
        *(3, 0.6, shard_bytes),
    )
    assert len(expected) > 20
    assert (
        collect_sorted_rows(result_df.selectExpr("doc_id", "inline(leaks)")) == expected
    )


@pytest.mark.parametrize("shard_bytes", [5, 1 << 20])
def test_detects_reordered_and_reformatted_passages_among_edge_case_rows(
    spark, shard_bytes
):
    first, second, third = (f"é{generate_text(n, 8)}" for n in range(3))
    rows = [
        (1, f"{third}. {LONG_TEXT}\n“{first.upper()}”, and then {second}!"),
        (2, f"{generate_text(8, 50)} {second} {generate_text(9, 50)}"),
    ]
    items = [(5, f"{first} {second} {third}")] * 2 + [
        (6, None),
        (7, ""),
        (None, "twice over"),
    ]
    docs_df = documents(spark, [*EDGE_CASE_ROWS, *rows])
    benchmark_df = df_from_tuples(spark, ITEMS_SCHEMA, items)
    result_df = find_leaks(
        docs_df.selectExpr("*", "7 AS leaks"), benchmark_df, shard_bytes=shard_bytes
    )
    assert collect_sorted_rows(result_df.drop("leaks")) == collect_sorted_rows(docs_df)
    leaks = collect_sorted_rows(result_df.selectExpr("doc_id", "inline(leaks)"))
    assert leaks == [(1, 5, 1.0, [(0, 60_008, 8), (8, 60_018, 8), (16, 0, 8)])]


def test_multi_shard_benchmark_is_not_collected_to_driver(spark, monkeypatch):
    items_df = df_from_tuples(
        spark, ITEMS_SCHEMA, [(n, generate_text(n, 20)) for n in range(30)]
    )
    docs_df = documents(
        spark,
        [
            (1, " ".join(generate_text(n, 20) for n in range(30))),
            (2, generate_text(7, 20)),
        ],
    )
    monkeypatch.setattr(type(docs_df), "toArrow", lambda df: pytest.fail("collected"))
    result_df = find_leaks(docs_df, items_df, shard_bytes=500)
    assert collect_sorted_rows(result_df.select("doc_id", "leaks.item_id")) == [
        (1, [*range(30)]),
        (2, [7]),
    ]
    assert find_leaks(documents(spark, []), items_df, shard_bytes=500).collect() == []


def test_shared_instruction_is_excluded_from_join_but_counts_toward_coverage(spark):
    instruction = generate_text("instruction", 12)
    rows = [(n, f"{instruction} q{n} {generate_text(n, 19)}") for n in range(50)]
    items_df = df_from_tuples(spark, "item_key bigint, text string", rows)
    seed_counts_df = (
        select_index_seeds(items_df, 5, 0.5).groupBy("seed", "granted").count()
    )
    assert set(collect_sorted_rows(seed_counts_df, "granted", "count")) == {(12, 1)}

    rows = [(1, instruction), (2, f"{generate_text(7, 5)} and {instruction}")]
    texts_df = df_from_tuples(spark, "text_key bigint, text string", rows)
    assert collect_sorted_rows(find_candidate_pairs(texts_df, items_df, 5, 0.5)) == [
        (2, 7)
    ]


def test_shared_instruction_is_excluded_from_index_but_counts_toward_coverage():
    instruction = generate_text("instruction", 12)
    texts = [f"{instruction} q{n} {generate_text(n, 19)}" for n in range(5000)]
    index = _SeedIndex.of(pa.table({"item_id": range(5000), "text": texts}), 5, 0.5)
    assert index.places.sizes.max() == 1
    docs = words_of(pa.array([instruction, f"{generate_text(7, 5)} and {instruction}"]))
    assert [(row, *leak[:2]) for row, leak in index.leaks(docs)] == [(1, 7, 17 / 32)]


def test_handles_empty_documents_or_benchmark(spark):
    result_df = find_leaks(
        documents(spark, [(1, "a b c d e")]), df_from_tuples(spark, ITEMS_SCHEMA, [])
    )
    assert collect_sorted_rows(result_df, "leaks") == [([],)]
    items_df = df_from_tuples(spark, ITEMS_SCHEMA, [(1, "a b c d e")])
    assert find_leaks(documents(spark, []), items_df).collect() == []


def test_flags_only_sample_documents_containing_benchmark_items(spark, sample_export):
    items = [
        " ".join(text.split())
        for (text,) in read_table_rows(sample_export, "benchmark", "text")
    ]
    docs = read_table_rows(sample_export, "documents", "doc_id", "text")
    normalized_texts = {doc_id: " ".join(text.split()) for doc_id, text in docs}
    expected = {
        doc_id: any(item in text for item in items)
        for doc_id, text in normalized_texts.items()
    }
    assert any(expected.values())
    assert (
        dict(
            collect_sorted_rows(
                benchmark_leaks(spark, sample_export), "doc_id", "contaminated"
            )
        )
        == expected
    )
