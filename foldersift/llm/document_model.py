"""Logistic regression document classifier using text shape, word and stem features."""

import string
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldersift.llm.arrays import (
    Ragged,
    sizes_to_bounds,
    iter_chunks,
    expand_ranges,
    window_hashes,
    word_hashes,
)
from foldersift.llm.tasks import Batches, map_batches
from foldersift.operators.dedup import keep_first
from foldersift.sources.scratch import save_with_metrics, stage

# Shape features include the fraction of a text's bytes in each of these classes.
_BYTE_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    " \t",
    "\n",
    ".,;:!?'\"()-",
    "#$%&*+/<=>@[\\]^_`{|}~",
)
_BYTE_CLASS_MASK = np.array(
    [[chr(byte) in members for members in _BYTE_CLASSES] for byte in range(256)]
)

# The most informative words get dedicated features; the rest use feature hashing.
WORDS_PER_LABEL = 128
HASHED_FEATURES = 512
STEM_BYTES = 4

# Per-row feature overhead counted when chunking a batch, regardless of text length.
ROW_BYTES = 2048
_SLICE_SIZE = 1 << 18

# Critical value of the G statistic for p = 1e-6.
_SIGNIFICANCE_THRESHOLD = 24.0
# A word is evidence for the minority class only above this multiple of its majority-class rate.
_CHANCE_MARGIN = 10
_L2_PENALTY = 0.1
_TOLERANCE = 1e-8


@dataclass(frozen=True)
class DocumentModel:
    """Fitted classifier with one ``weights`` column per label and priors in ``base_log_odds``."""

    words: pd.Series
    weights: np.ndarray
    base_log_odds: np.ndarray

    def log_odds(self, texts: pa.Array) -> np.ndarray:
        return features(texts, self.words) @ self.weights


def fit_model(
    texts: DataFrame, labels: DataFrame, defaults: dict[str, float], max_labelled: int
) -> DocumentModel:
    """Fit a classifier for each binary column of ``labels`` listed in ``defaults``.

    Trains on the ``max_labelled`` labelled documents with the lowest id hashes, deduplicated by
    text. Null labels are ignored and conflicting labels are averaged. ``defaults`` gives the
    probability to predict for a label that has no values in the sample.
    """
    label_names = list(defaults)
    sampled_labels = (
        labels.join(texts.select("doc_id"), "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(
            F.array(*(F.avg(F.col(name).cast("double")) for name in label_names)).alias(
                "targets"
            )
        )
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_labelled)
    )
    labelled = texts.join(F.broadcast(sampled_labels), "doc_id").withColumn(
        "digest", F.md5("text")
    )
    unique_docs = keep_first(labelled, ["doc_id"], ["digest"]).selectExpr(
        "*", "doc_id AS turn"
    )
    sample, metrics = save_with_metrics(
        keep_first(unique_docs, ["text"], ["turn"]),
        stage,
        mean_bytes="coalesce(avg(octet_length(text)), 0)",
        **_label_total_exprs(len(label_names)),
    )
    words = _select_informative_words(sample, len(label_names), metrics)
    featurize = partial(_extract_features, words=words)
    features_df = map_batches(
        sample, featurize, "doc_id long, targets array<double>, features binary"
    )
    table = features_df.toArrow().sort_by("doc_id")
    n_features = features(pa.array([""]), words).shape[1]
    inputs = Ragged.from_binary(table["features"], np.float32).values.reshape(
        -1, n_features
    )
    targets = np.array(table["targets"].to_pylist(), float).reshape(
        -1, len(label_names)
    )
    fits = [
        _fit_logistic_regression(inputs, targets[:, i], defaults[name])
        for i, name in enumerate(label_names)
    ]
    return DocumentModel(
        words, *(np.array(params).T for params in zip(*fits, strict=True))
    )


def features(texts: pa.Array, vocabulary: pd.Series) -> np.ndarray:
    """Build one feature row per text: intercept, shape, vocabulary terms and hashed terms.

    ``vocabulary`` maps each word to a baseline rate (chance occurrences per byte) that is discounted
    from its count. Otherwise a very long text, which contains nearly every word, would be flagged
    for every fault.
    """
    n_bytes = np.maximum(pc.binary_length(texts).to_numpy(), 1)
    vocab_features = np.zeros((len(texts), len(vocabulary)))
    hashed_features = np.zeros((len(texts), HASHED_FEATURES))
    words = word_hashes(texts)
    shape_features = _shape_features(texts, n_bytes, words)
    _count_terms(
        Ragged(words.values.view(np.int64), words.bounds),
        vocabulary,
        vocab_features,
        hashed_features,
    )
    words = word_hashes(texts, stem_bytes=STEM_BYTES)
    _count_terms(
        Ragged(~words.values.view(np.int64), words.bounds),
        vocabulary,
        vocab_features,
        hashed_features,
    )
    vocab_features = np.clip(vocab_features - np.outer(n_bytes, vocabulary), 0, 1)
    # L2-normalize to remove the effect of text length.
    hashed_features /= np.maximum(
        np.linalg.norm(hashed_features, axis=1, keepdims=True), 1
    )
    return np.column_stack([*shape_features, vocab_features, hashed_features])


def _count_byte_classes(texts: pa.Array) -> np.ndarray:
    byte_counts = np.zeros((len(texts), 256), np.int64)
    content = Ragged.from_binary(texts, np.uint8)
    for row in range(len(texts)):
        for start in range(0, len(content[row]), _SLICE_SIZE):
            byte_counts[row] += np.bincount(
                content[row][start : start + _SLICE_SIZE], minlength=256
            )
    return byte_counts @ _BYTE_CLASS_MASK


def _shape_features(
    texts: pa.Array, n_bytes: np.ndarray, words: Ragged
) -> list[np.ndarray]:
    n_trigrams = np.maximum(words.sizes - 2, 0)
    cross_boundary = expand_ranges(
        words.bounds[:-1] + n_trigrams, words.sizes - n_trigrams
    )
    trigrams = np.delete(window_hashes(np.pad(words.values, (0, 2)), 3), cross_boundary)
    repeat_counts = [
        words.sizes - words.distinct().sizes,
        words.sizes - words.without_runs().sizes,
        n_trigrams - Ragged(trigrams, sizes_to_bounds(n_trigrams)).distinct().sizes,
    ]
    n_words = np.maximum(words.sizes, 1)
    ratios = np.hstack(
        [_count_byte_classes(texts) / n_bytes[:, None], (repeat_counts / n_words).T]
    )
    lengths = [np.log(n_words) / 5, n_words**-0.5, np.log(n_bytes / n_words)]
    return [np.ones(len(texts)), 4 * ratios, 4 * np.sqrt(ratios), *lengths]


def _count_terms(
    terms: Ragged,
    known: pd.Series,
    vocab_features: np.ndarray,
    hashed_features: np.ndarray,
) -> None:
    """Count ``known`` terms and apply signed feature hashing to other distinct terms, in place."""

    def iter_slices(
        ragged: Ragged,
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        for start in range(0, len(ragged.values), _SLICE_SIZE):
            values = ragged.values[start : start + _SLICE_SIZE]
            rows = np.arange(len(ragged)).repeat(
                np.diff(ragged.bounds.clip(start, start + _SLICE_SIZE))
            )
            yield rows, values, known.index.get_indexer(values)

    for rows, _, columns in iter_slices(terms):
        np.add.at(vocab_features, (rows[columns >= 0], columns[columns >= 0]), 1)
    for rows, values, columns in iter_slices(terms.distinct()):
        signs = np.where(values < 0, -1.0, 1.0) * (columns < 0)
        flat_indices = rows * HASHED_FEATURES + values % HASHED_FEATURES
        hashed_features += np.bincount(
            flat_indices, signs, hashed_features.size
        ).reshape(hashed_features.shape)


def _with_stems(texts: pa.Array, words: Ragged) -> Ragged:
    stems = word_hashes(texts, stem_bytes=STEM_BYTES)
    terms = np.column_stack([words.values, ~stems.values]).ravel()
    return Ragged(terms.view(np.int64), 2 * words.bounds)


def _label_total_exprs(n_labels: int) -> dict[str, str]:
    return {
        f"{outcome}_{label}": f"coalesce(sum({value}), 0)"
        for label in range(n_labels)
        for outcome, value in (
            ("yes", f"targets[{label}]"),
            ("no", f"1 - targets[{label}]"),
        )
    }


def _select_informative_words(
    sample: DataFrame, n_labels: int, totals: dict[str, float]
) -> pd.Series:
    """Select the words most strongly associated with each label, using the G-test.

    Returns each word's baseline rate, which is zero unless the word indicates a minority class.
    """
    doc_words = map_batches(
        sample, _extract_distinct_words, "targets array<double>, words array<long>"
    )
    counts = stage(
        doc_words.select("targets", F.explode("words").alias("word"))
        .groupBy("word")
        .agg(
            *(
                F.expr(sql).alias(name)
                for name, sql in _label_total_exprs(n_labels).items()
            )
        )
    )
    baseline_rates = defaultdict(float)
    for label in range(n_labels):
        minority, majority = class_cols = sorted(
            [f"yes_{label}", f"no_{label}"], key=totals.get
        )
        scored = counts.withColumn("g", _g_statistic(class_cols, totals))
        significant = scored.where(F.col("g") >= _SIGNIFICANCE_THRESHOLD).orderBy(
            F.desc("g"), "word"
        )
        for row in significant.take(WORDS_PER_LABEL):
            indicates_minority = (
                row[minority] / totals[minority] > row[majority] / totals[majority]
            )
            rate = (row[majority] + 0.5) / (totals[majority] * totals["mean_bytes"])
            baseline_rates[row.word] = max(
                baseline_rates[row.word], indicates_minority * _CHANCE_MARGIN * rate
            )
    return pd.Series(baseline_rates, pd.Index(sorted(baseline_rates), np.int64), float)


def _g_statistic(class_cols: Sequence[str], totals: dict[str, float]) -> Column:
    def entropy(yes: Column, no: Column) -> Column:
        total_term, *class_terms = (
            F.when(n > 0, n * F.log(n)).otherwise(0) for n in (yes + no, yes, no)
        )
        return total_term - sum(class_terms)

    entropy_present = entropy(*(F.col(name) for name in class_cols))
    entropy_absent = entropy(*(totals[name] - F.col(name) for name in class_cols))
    return 2 * (
        entropy(*(F.lit(totals[name]) for name in class_cols))
        - entropy_present
        - entropy_absent
    )


def _fit_logistic_regression(
    inputs: np.ndarray, targets: np.ndarray, default: float
) -> tuple[np.ndarray, float]:
    """Return L2-regularized logistic weights, fitted by damped Newton steps, and the prior log odds."""
    is_labelled, targets = ~np.isnan(targets), np.nan_to_num(targets)
    base_rate = (targets.sum() + default) / (is_labelled.sum() + 1)
    base_log_odds = np.log(base_rate / (1 - base_rate))

    def log_odds(weights: np.ndarray) -> np.ndarray:
        return base_log_odds + np.einsum("ij,j->i", inputs, weights)

    def loss(weights: np.ndarray) -> float:
        logits = log_odds(weights)
        return (
            is_labelled @ np.logaddexp(0, logits)
            - targets @ logits
            + _L2_PENALTY / 2 * weights @ weights
        )

    # Keep the inputs in float32 and upcast only one chunk of rows at a time.
    chunks = [slice(start, start + 1000) for start in range(0, len(inputs), 1000)]
    weights = np.zeros(inputs.shape[1])
    while True:
        predicted = is_labelled * (0.5 + 0.5 * np.tanh(log_odds(weights) / 2))
        gradient = (
            np.einsum("ij,i->j", inputs, predicted - targets) + _L2_PENALTY * weights
        )
        variance = predicted * (1 - predicted)
        hessian = _L2_PENALTY * np.eye(len(weights))
        hessian += sum(
            (inputs[chunk].T * variance[chunk]) @ inputs[chunk] for chunk in chunks
        )
        step = np.linalg.solve(hessian, gradient)
        if not gradient @ step > _TOLERANCE * (1 + len(targets)):
            weights[0] += base_log_odds
            return weights, base_log_odds
        current_loss = loss(weights)
        while loss(weights - step) > current_loss:
            step /= 2
        weights -= step


def _extract_distinct_words(batches: Batches) -> Batches:
    for chunk in iter_chunks(batches):
        terms = _with_stems(chunk["text"], word_hashes(chunk["text"]))
        yield pa.record_batch(
            {"targets": chunk["targets"], "words": terms.distinct().to_lists()}
        )


def _extract_features(batches: Batches, words: pd.Series) -> Batches:
    for chunk in iter_chunks(batches, row_bytes=ROW_BYTES):
        rows = features(chunk["text"], words).astype(np.float32)
        packed = pa.array([row.tobytes() for row in rows], pa.binary())
        yield chunk.select(["doc_id", "targets"]).append_column("features", packed)
