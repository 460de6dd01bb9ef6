"""Convert raw documents into packed training sequences.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA_DIR OUTPUT

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory that also holds
the ``labels`` and ``benchmark`` tables. All stages but the last return the retained rows with the
input schema, regardless of column names. Every stage handles empty input and texts of any length.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldersift.llm import packing
from foldersift.llm.decontamination import find_leaks
from foldersift.llm.jaccard import JaccardJoin
from foldersift.llm.line_dedup import remove_repeated_lines
from foldersift.llm.queries import (
    SEQUENCE_TOKENS,
    score_document_quality,
    read_table,
    tokenize_documents,
)
from foldersift.operators.ordered import number_rows
from foldersift.session import build_session
from foldersift.sources.scratch import stage


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality and toxic documents, null and blank texts, and rows with a null id.

    If any row is rejected, all rows with the same id are dropped.
    """
    quality_scores = score_document_quality(docs, read_table(spark, sf_dir, "labels"))
    return _exclude_rejected(docs, quality_scores.where("NOT keep"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate three-line spans, keeping the first, and drop documents that become blank.

    ``n_chars``, if present, is recomputed for modified texts. Null and short texts, and rows with a
    null id, are unchanged. Duplicate rows are preserved.
    """
    cleaned = remove_repeated_lines(_to_operator_input(docs)).withColumn(
        "changed", F.size("removed_lines") > 0
    )
    row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        row = row.withField(
            "n_chars", F.when(F.col("changed"), length).otherwise(row.n_chars)
        )
    retained_docs = cleaned.where(r"NOT changed OR text RLIKE '\\S'")
    return retained_docs.select(row.alias("row")).select("row.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each cluster linked by 80% Jaccard similarity of five-word shingles.

    Texts without words form singleton clusters, and rows with a null id are dropped. Rows that
    share an id are deduplicated by text, and each distinct text is treated as a separate document.
    """
    docs_with_id = docs.where("doc_id IS NOT NULL")
    if docs_with_id.groupBy("doc_id").count().where("count > 1").isEmpty():
        components = JaccardJoin(docs_with_id, width=5, threshold=0.8).components()
        return _exclude_rejected(
            docs_with_id, components.where("doc_id != component_id")
        )
    versions = (
        _to_operator_input(docs_with_id)
        .groupBy("doc_id", F.sha2("text", 256).alias("digest"))
        .agg(F.min_by("row", F.to_json("row")).alias("row"))
    )
    numbered = number_rows(versions, ["doc_id", "digest"], "number")
    rekeyed = numbered.selectExpr("number AS doc_id", "row.text", "row")
    return drop_near_duplicates(spark, rekeyed, sf_dir).select("row.*")


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing at least half of a benchmark item, checking each row separately."""
    checked_docs = find_leaks(
        _to_operator_input(docs), read_table(spark, sf_dir, "benchmark")
    )
    return checked_docs.where(F.size("leaks") == 0).select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents, returning each row's pieces with their token ids and positions.

    A null or empty text yields only the end token. Pieces of equal length are ordered by
    ``doc_id``. Duplicate rows and rows with a null id each get their own position. Other columns
    are dropped.
    """
    return packing.pack_pieces(tokenize_documents(docs), SEQUENCE_TOKENS).withColumn(
        "ids_crc32", F.crc32("ids")
    )


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", drop_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, materializing intermediate results in shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    *filter_stages, (_, final_stage) = STAGES
    for _, apply_filter in filter_stages:
        docs = stage(apply_filter(spark, docs, sf_dir))
    return final_stage(spark, docs, sf_dir)


def _to_operator_input(docs: DataFrame) -> DataFrame:
    """Select the operator inputs, nesting the full row in a struct to avoid name collisions."""
    return docs.select("doc_id", "text", F.struct("*").alias("row"))


def _exclude_rejected(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Drop rows whose id is null or rejected.

    The rejected ids are materialized first so Spark knows whether they are small enough to
    broadcast, which avoids a shuffle.
    """
    rejected_ids = stage(rejected.select("doc_id"))
    docs_with_id = _to_operator_input(docs).where("doc_id IS NOT NULL")
    return docs_with_id.join(rejected_ids, "doc_id", "left_anti").select("row.*")


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="the folder with documents, labels and benchmark"
    )
    parser.add_argument("output", help="a new folder for the sequences, as Parquet")
    arguments = parser.parse_args()
    packing.build_sequences(run(build_session(), arguments.data_dir)).write.parquet(
        arguments.output
    )
