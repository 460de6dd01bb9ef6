"""Score document quality from text, host and path using hierarchical empirical Bayes.

A classifier gives each document a likelihood ratio. Its prior is the quality rate of its path,
shrunk toward the host rate, which is in turn shrunk toward the corpus rate. The shrinkage strength
at each level is estimated from the between-group variance.
"""

from collections.abc import Sequence
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldersift.llm.arrays import iter_chunks
from foldersift.llm.document_model import ROW_BYTES, DocumentModel, fit_model
from foldersift.llm.tasks import Batches, map_batches, select_texts
from foldersift.operators.joins import skew_join
from foldersift.sources.scratch import save_with_metrics, stage

# Grouping levels for pages with a ``url``: the host and the first path segment.
URL_HOST = "lower(try_parse_url(url, 'HOST'))"
URL_PATH = "split_part(try_parse_url(url, 'PATH'), '/', 2)"

# Prior strength is a document pseudo-count, from 1 up to this cap when groups don't differ at all.
_MAX_PRIOR_STRENGTH = 1e6


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    host: str = URL_HOST,
    path: str = URL_PATH,
    faults: Sequence[str] = (),
    threshold: float = 0.5,
    max_labelled: int = 20_000,
) -> DataFrame:
    """Return ``(doc_id, evidence, host_prior, path_prior, probability, *faults, keep)`` per row.

    ``host`` and ``path`` are SQL expressions over ``docs``. ``labels`` has ``doc_id``, a 0/1
    ``quality`` and a 0/1 column for each of the ``faults``, which are predicted from text only.
    The classifier is trained on at most ``max_labelled`` documents; the priors are leave-one-out
    estimates over all documents. A document is kept if its quality ``probability`` reaches
    ``threshold`` and no fault is flagged.

    Null, empty or blank text has probability 0; without labels, all other documents are kept. Very
    long text is processed in slices and scored as a whole. Null hosts and paths form ordinary
    groups. Duplicates and rows with a null id are each scored and counted. Other columns are
    ignored, and empty input gives an empty result.
    """
    texts = select_texts(docs, f"xxhash64({host}) AS host", f"xxhash64({path}) AS path")
    default_rates = {"quality": 0.9} | dict.fromkeys(faults, 0.1)
    model = fit_model(
        texts.select("doc_id", "text"), labels, default_rates, max_labelled
    )
    scored = map_batches(
        texts,
        partial(_score_batches, model=model),
        "doc_id long, host long, path long, blank boolean, log_odds array<double>",
    )
    scored, corpus_metrics = save_with_metrics(
        scored.withColumn("own", _probability(F.col("log_odds")[0])),
        stage,
        rate="(coalesce(sum(own), 0) + 0.5) / (count(*) + 1)",
    )
    log_likelihood_ratio = F.col("log_odds")[0] - float(model.base_log_odds[0])
    probability = _probability(
        log_likelihood_ratio + F.expr("ln(path_prior / (1 - path_prior))")
    )
    fault_flags = {
        name: F.col("log_odds")[index] > 0 for index, name in enumerate(faults, 1)
    }
    has_no_faults = ~F.array_contains(
        F.array(F.lit(False), *fault_flags.values()), True
    )
    return with_priors(scored, corpus_metrics["rate"]).select(
        "doc_id",
        log_likelihood_ratio.alias("evidence"),
        "host_prior",
        "path_prior",
        probability.alias("probability"),
        *(flag.alias(name) for name, flag in fault_flags.items()),
        ((probability >= threshold) & has_no_faults).alias("keep"),
    )


def with_priors(scored: DataFrame, corpus_rate: float) -> DataFrame:
    """Add the leave-one-out posterior means of ``own`` for each row's ``host`` and ``path``."""
    path_stats = stage(
        scored.groupBy("host", "path").agg(
            F.count("*").alias("n"),
            F.sum("own").alias("good"),
            F.expr("sum(own * own) AS squares"),
        )
    )
    host_stats = path_stats.groupBy("host").agg(
        *(F.sum(c).alias(c) for c in ("n", "good", "squares"))
    )
    host_strength = _estimate_prior_strength(
        host_stats.withColumn("centre", F.lit(corpus_rate))
    )

    def estimate_host_mean(quality_sum: Column, n: Column) -> Column:
        return (quality_sum + host_strength * corpus_rate) / (n + host_strength)

    host_totals = host_stats.selectExpr("host", "n AS host_n", "good AS host_good")
    path_stats = stage(skew_join(path_stats, host_totals, "host"))
    path_strength = _estimate_prior_strength(
        path_stats.withColumn(
            "centre", estimate_host_mean(path_stats.host_good, path_stats.host_n)
        )
    )

    doc_probability = F.col("own")
    host_prior = estimate_host_mean(
        F.col("host_good") - doc_probability, F.col("host_n") - 1
    )
    smoothed_path_sum = F.col("good") - doc_probability + path_strength * host_prior
    path_prior = smoothed_path_sum / (F.col("n") - 1 + path_strength)
    clipped_path_prior = F.least(F.greatest(path_prior, F.lit(1e-9)), F.lit(1 - 1e-9))
    joined = skew_join(scored, path_stats, ["host", "path"])
    priors = host_prior.alias("host_prior"), clipped_path_prior.alias("path_prior")
    return joined.select(*scored.columns, *priors)


def _estimate_prior_strength(group_stats: DataFrame) -> float:
    """Estimate the strength, in documents, of the beta prior around each group's ``centre``.

    Uses the method of moments: under this prior, two documents in the same group have covariance
    ``centre * (1 - centre) / (strength + 1)``.
    """
    cross_products_sql = "pow(good - n * centre, 2) - (squares - 2 * centre * good + n * centre * centre)"
    correlation_sql = f"try_divide(sum(({cross_products_sql}) / (n - 1)), sum(n * centre * (1 - centre)))"
    correlation = (
        group_stats.where("n > 1").selectExpr(correlation_sql).first()[0] or 0.0
    )
    return max(1 / max(correlation, 1 / _MAX_PRIOR_STRENGTH) - 1, 1.0)


def _probability(log_odds: Column) -> Column:
    return F.when(F.col("blank"), 0.0).otherwise(1 / (1 + F.exp(-log_odds)))


def _score_batches(batches: Batches, model: DocumentModel) -> Batches:
    for chunk in iter_chunks(batches, row_bytes=ROW_BYTES):
        is_blank = pc.equal(pc.ascii_trim_whitespace(chunk["text"]), "")
        log_odds = pa.array(
            model.log_odds(chunk["text"]).tolist(), pa.list_(pa.float64())
        )
        rows = chunk.drop_columns("text").append_column("blank", is_blank)
        yield rows.append_column("log_odds", log_odds)
