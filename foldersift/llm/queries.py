"""Queries that run the corpus operators on a data directory with production parameters.

The directory contains the Parquet tables ``documents``, ``labels``, ``benchmark``, ``embeddings``,
``pages`` and ``conversations``.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foldersift.llm import packing, personal_data, secret_scan
from foldersift.llm.conversation_repair import ConversationRepair
from foldersift.llm.decontamination import find_leaks
from foldersift.llm.hard_negatives import mine_hard_negatives
from foldersift.llm.jaccard import JaccardJoin
from foldersift.llm.language_model import score_texts
from foldersift.llm.license_scan import scan_licenses
from foldersift.llm.license_terms import classify_license_terms
from foldersift.llm.line_dedup import remove_repeated_lines
from foldersift.llm.main_text import extract_main_text
from foldersift.llm.neighbours import SearchConfig, nearest_neighbours
from foldersift.llm.quality import score_quality
from foldersift.llm.spans import listed
from foldersift.llm.tasks import vocabulary_file

TOKENIZER = "byte_bpe_50k.json"
TOKEN_RANKS = "byte_bpe_50k.tiktoken"
SEQUENCE_TOKENS = 1024
END_ID = 2


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def score_document_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score quality with source as the host and language as the path, as documents have no URL."""
    return score_quality(docs, labels, host="source", path="lang", faults=["toxic"])


def tokenize_documents(docs: DataFrame) -> DataFrame:
    return packing.tokenize_into_pieces(
        docs, vocabulary_file(TOKENIZER), SEQUENCE_TOKENS, END_ID
    )


def mine_triplets(vectors: DataFrame) -> DataFrame:
    return mine_hard_negatives(vectors, anchors=vectors.where("vec_id % 50 = 0"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality probability, toxicity flag and keep flag."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return score_document_quality(docs, labels)


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report personal data per document: counts by kind, and spans sorted by kind, then start."""
    docs_with_spans = personal_data.find_personal_data(
        read_table(spark, data_dir, "documents")
    )
    kinds = personal_data.KINDS, personal_data.BASE_KINDS
    return _build_span_report(
        docs_with_spans, *kinds, order=lambda kind, start: (kind, start)
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the five nearest neighbours of each id divisible by 50."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        vectors, vectors.where("vec_id % 50 = 0"), SearchConfig(k=5)
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove three-line passages that occur earlier in the corpus from each document."""
    cleaned = remove_repeated_lines(
        read_table(spark, data_dir, "documents")["doc_id", "text"]
    )
    return cleaned.select(
        "doc_id", "text", F.size("removed_lines").cast("long").alias("n_removed")
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents into connected components at 85% Jaccard similarity of four-word shingles."""
    docs = read_table(spark, data_dir, "documents")
    return JaccardJoin(docs, width=4, threshold=0.85).components()


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text and add its character count."""
    articles = extract_main_text(read_table(spark, data_dir, "pages"))
    return articles.withColumn("n_chars", F.length("text").cast("long"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with language models trained on 90% of the corpus."""
    docs = read_table(spark, data_dir, "documents")
    return score_texts(docs, held_out="crc32(binary(string(doc_id))) % 10 = 0")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag benchmark contamination per document and report the item with the highest coverage."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    top_leak_sql = (
        "get(filter(leaks, leak -> leak.coverage = array_max(leaks.coverage)), 0)"
    )
    return find_leaks(docs, benchmark).selectExpr(
        "doc_id",
        "size(leaks) > 0 AS contaminated",
        "bigint(size(leaks)) AS n_items",
        f"{top_leak_sql}.item_id AS item_id",
        "coalesce(array_max(leaks.coverage), 0) AS coverage",
    )


def secrets_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report secrets per document: counts by kind, and spans sorted by start, then kind."""
    docs = read_table(spark, data_dir, "documents")
    docs_with_spans = secret_scan.find_secrets(docs, vocabulary_file(TOKEN_RANKS))
    kinds = secret_scan.KINDS, secret_scan.BASE_KINDS
    return _build_span_report(
        docs_with_spans, *kinds, order=lambda kind, start: (start, kind)
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the training sequences and its token checksum."""
    pieces = tokenize_documents(read_table(spark, data_dir, "documents"))
    return packing.pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def conversation_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each conversation's faults and the minimum-cost edits to make its roles alternate."""
    return ConversationRepair(read_table(spark, data_dir, "conversations")).report()


def repaired_turns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the turns of all conversations after repair."""
    return ConversationRepair(read_table(spark, data_dir, "conversations")).turns()


def hard_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine three hard negatives for five positives of each embedding with an id divisible by 50."""
    return mine_triplets(read_table(spark, data_dir, "embeddings"))


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's licence mention positions, licence labels and best notice score."""

    def join_labels_sql(labels: str) -> str:
        return f"array_join(array_sort(array_distinct({labels})), ',')"

    return scan_licenses(read_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(mentions)) AS n_base",
        "array_min(mentions.word) AS first_word",
        "array_max(mentions.word) AS last_word",
        f"{join_labels_sql('mentions.label')} AS base_labels",
        f"{join_labels_sql('concat(mentions.label, matches.label)')} AS labels",
        "coalesce(array_max(matches.containment), 0) AS score",
    )


def license_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licences and their strictest terms, disambiguating similar notices."""
    return classify_license_terms(read_table(spark, data_dir, "documents"))


def _build_span_report(
    docs_with_spans: DataFrame,
    kinds: Sequence[str],
    base_kinds: Sequence[str],
    order: Callable[[Column, Column], tuple[Column, Column]],
) -> DataFrame:
    def add_sort_key(span: Column) -> Column:
        sort_key = F.array(
            *order(F.array_position(F.lit(list(kinds)), span.kind), span.start)
        )
        return F.struct(sort_key.alias("key"), span.alias("span"))

    sorted_spans = F.sort_array(F.transform("spans", add_sort_key)).getField("span")
    return docs_with_spans.select("doc_id", sorted_spans.alias("found")).select(
        "doc_id",
        *(
            F.expr(
                f"bigint(size(filter(found, span -> span.kind = '{kind}'))) AS n_{kind}"
            )
            for kind in base_kinds
        ),
        F.sha2(listed(F.filter("found", lambda span: span.base)), 256).alias(
            "base_sha256"
        ),
        listed(F.col("found")).alias("spans"),
    )
