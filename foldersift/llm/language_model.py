"""Score texts with a context-tree model of the corpus and a word unigram baseline."""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldersift.llm.arrays import Ragged, sizes_to_bounds, word_hashes
from foldersift.llm.context_tree import byte_grams, score_grams
from foldersift.llm.key_tables import MAX_BROADCAST_KEYS, count_keys, sum_scores
from foldersift.llm.tasks import select_texts
from foldersift.sources.scratch import save_with_metrics, stage

SMOOTHING = 0.1

_END_TOKEN = 0


def score_texts(
    docs: DataFrame,
    held_out: str = "false",
    depth: int = 4,
    max_broadcast: int = MAX_BROADCAST_KEYS,
) -> DataFrame:
    """Score every text, training on the rows where the SQL predicate ``held_out`` is not true.

    ``score`` is the log10 probability of the text's bytes and end token, with A-Z lower-cased,
    under context trees of ``depth`` bytes. ``bits_per_byte`` is the corresponding code length per
    byte, including the end token. ``base_score`` is the log10 probability of the text's
    ``n_tokens`` tokens (words and end token) under a unigram model with additive smoothing;
    ``n_known`` of them occur among the ``train_tokens`` training tokens. Counts are never pruned,
    and ``max_broadcast`` affects only the query plan.

    A null or empty text consists of just the end token. Duplicate rows all count in training but
    are deduplicated in the output. Rows with a null id are also scored. With no training data,
    every byte costs eight bits. Very long texts are scored in full, one slice of bytes at a time.
    Other columns are ignored, and an empty input gives an empty result.
    """
    if not 2 <= depth <= 6:
        raise ValueError("The context must be from 2 to 6 bytes deep")
    texts = select_texts(docs, f"({held_out}) IS NOT TRUE AS training")

    words, word_metrics = save_with_metrics(
        count_keys(texts, _tokenize),
        stage,
        tokens="coalesce(sum(trained), 0)",
        types="count_if(trained > 0)",
    )
    smoothed_total = word_metrics["tokens"] + SMOOTHING * (word_metrics["types"] + 1)
    words = words.withColumn(
        "score", F.log10((F.col("trained") + SMOOTHING) / smoothed_total)
    )
    word_scores = sum_scores(texts, _tokenize, words, max_broadcast)

    extract_ngrams = partial(byte_grams, depth=depth)
    ngrams, ngram_metrics = save_with_metrics(
        count_keys(texts, extract_ngrams), stage, count="count(*)"
    )
    ngrams = stage(score_grams(ngrams, ngram_metrics["count"], depth))
    byte_scores = sum_scores(texts, extract_ngrams, ngrams, max_broadcast)

    join_key = F.struct("doc_id", "version", "training").alias("row")
    baseline = word_scores.select(join_key, "n_keys", "n_known", "score")
    return (
        baseline.toDF("row", "n_tokens", "n_known", "base_score")
        .join(byte_scores.select(join_key, "n_keys", "score"), "row")
        .select(
            "row.doc_id",
            (~F.col("row.training")).alias("held_out"),
            "n_tokens",
            "n_known",
            F.lit(word_metrics["tokens"]).cast("long").alias("train_tokens"),
            "base_score",
            "score",
            (-F.col("score") * math.log2(10) / F.col("n_keys")).alias("bits_per_byte"),
        )
    )


def _tokenize(texts: pa.Array) -> list[Ragged]:
    words = word_hashes(texts)
    tokens = np.insert(words.values.view(np.int64), words.bounds[1:], _END_TOKEN)
    return [Ragged(tokens, sizes_to_bounds(words.sizes + 1))]
