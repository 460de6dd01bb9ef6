import math
import random
import string
from itertools import permutations

import pyarrow as pa
import pytest

from foldersift.llm.document_model import fit_model
from foldersift.llm.quality import score_quality, with_priors
from foldersift.llm.queries import score_document_quality, read_table
from tests.llm.support import EDGE_CASE_ROWS, documents, generate_text
from tests.support.tables import collect_sorted_rows, df_from_tuples

LABELS_SCHEMA = "doc_id bigint, quality int"


def make_classified_docs(spark, sites):
    """Build documents scored exactly 0 or 1 from ``(host, path, good, bad)`` counts."""
    rows = [
        (h, p, score) for h, p, good, bad in sites for score in [1] * good + [0] * bad
    ]
    return df_from_tuples(spark, "host int, path int, own int", rows)


def test_holdout_predictions_match_labels(spark, data_root):
    docs_df, labels_df = (
        read_table(spark, data_root / "sf0.1", n) for n in ("documents", "labels")
    )
    scored_df = score_document_quality(docs_df, labels_df.where("doc_id % 4 != 0"))
    holdout_df = labels_df.where("doc_id % 4 = 0").withColumnRenamed(
        "toxic", "is_toxic"
    )
    accuracy, toxic_recall, retention_rate = (
        scored_df.join(holdout_df, "doc_id")
        .selectExpr(
            "avg(int(int(probability >= 0.5) = quality))",
            "avg(int(toxic AND NOT keep)) FILTER (WHERE is_toxic = 1)",
            "avg(int(keep)) FILTER (WHERE is_toxic = 0 AND quality = 1)",
        )
        .first()
    )
    assert accuracy >= 0.99 and toxic_recall >= 0.8 and retention_rate >= 0.99


def test_toxicity_prediction_is_robust_to_text_length(spark, data_root):
    docs_df, labels_df = (
        read_table(spark, data_root / "sf0.1", n) for n in ("documents", "labels")
    )
    model = fit_model(docs_df["doc_id", "text"], labels_df, {"toxic": 0.1}, 20_000)
    labeled_texts = collect_sorted_rows(
        docs_df.join(labels_df.where("quality = 1"), "doc_id"), "text", "toxic"
    )
    rng = random.Random(0)
    for toxic in (0, 1):
        class_texts = [text for text, label in labeled_texts if label == toxic]
        long_texts = pa.array(
            ["\n".join(rng.choices(class_texts, k=400)) for _ in range(5)]
        )
        assert (model.log_odds(long_texts)[:, 0] > 0).tolist() == [bool(toxic)] * 5


def test_rare_words_are_predictive_in_aggregate(spark):
    # Use synthetic words of equal length so that shape features carry no signal.
    rng = random.Random(0)
    words = ["".join(rng.choices(string.ascii_lowercase, k=6)) for _ in range(80)]
    texts = [" ".join(rng.sample(words[n % 2 :: 2], 4)) for n in range(160)]
    docs_df = df_from_tuples(
        spark, "doc_id bigint, text string", list(enumerate(texts[:120]))
    )
    labels_df = df_from_tuples(
        spark, "doc_id bigint, toxic int", [(n, n % 2) for n in range(120)]
    )
    model = fit_model(docs_df, labels_df, {"toxic": 0.1}, 20_000)
    assert model.words.empty
    assert (model.log_odds(pa.array(texts[120:]))[:, 0] > 0).tolist() == [
        False,
        True,
    ] * 20


def test_sparse_host_priors_shrink_toward_corpus_and_path_priors_toward_host(spark):
    sites = [(1, 0, 20, 180), (1, 1, 1, 0), (1, 2, 30, 10), (2, 0, 0, 3), (3, 0, 0, 1)]
    sites += [(host, 0, 90 + host % 10, 10 - host % 10) for host in range(10, 30)]
    grouped = with_priors(make_classified_docs(spark, sites), 0.85).groupBy(
        "host", "path"
    )
    priors = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(grouped.avg("host_prior", "path_prior"))
    }
    assert priors[1, 0][0] == pytest.approx(51 / 241, abs=0.02)
    assert priors[1, 0][0] < priors[2, 0][0] < priors[3, 0][0] == pytest.approx(0.85)
    assert priors[1, 0][1] < priors[1, 1][1] == pytest.approx(priors[1, 1][0])
    assert priors[1, 1][1] < priors[1, 2][1] < 0.75


def test_prior_strength_is_estimated_from_data(spark):
    rng = random.Random(0)
    good_counts = [rng.binomialvariate(30, rng.betavariate(8, 2)) for _ in range(1000)]
    sites = [(host, 0, good, 30 - good) for host, good in enumerate(good_counts)] + [
        (-1, 0, 0, 11)
    ]
    prior = (
        with_priors(make_classified_docs(spark, sites), 0.8)
        .where("host = -1")
        .first()
        .host_prior
    )
    assert prior == pytest.approx(8 / (10 + 10), abs=0.04)


def test_site_prior_determines_outcome_for_ambiguous_text(spark):
    ambiguous_text = "maybe | so " * 5
    rows = [(n, generate_text(n, 40)) for n in range(40)] + [
        (n, "$$$ " * n) for n in range(40, 80)
    ]
    rows += [(n, ambiguous_text) for n in range(80, 102)]
    hosts = (
        ["good"] * 40
        + ["spam"] * 40
        + [f"site{n}" for n in range(20)]
        + ["GOOD", "spam"]
    )
    labels = [(n, int(n < 40 or 80 <= n < 90)) for n in range(100)]
    docs_df = documents(
        spark, rows, url=[f"https://{host}.example/a/b" for host in hosts]
    )
    scored_df = score_quality(
        docs_df, df_from_tuples(spark, LABELS_SCHEMA, labels)
    ).where("doc_id >= 100")
    assert collect_sorted_rows(scored_df, "doc_id", "keep") == [
        (100, True),
        (101, False),
    ]


@pytest.mark.parametrize(
    "labels", [[], [(904, 1), (904, 1), (905, None), (None, 0), (777, 0), (906, 1)]]
)
def test_scores_all_edge_case_rows_and_rejects_only_blank_text(spark, labels):
    docs_df = documents(spark, EDGE_CASE_ROWS)
    scored_df = score_quality(
        docs_df, df_from_tuples(spark, LABELS_SCHEMA, labels), "source", "lang"
    )
    assert scored_df.where("probability BETWEEN 0 AND 1").count() == len(EDGE_CASE_ROWS)
    assert collect_sorted_rows(scored_df.where("NOT keep"), "doc_id") == [
        (901,),
        (902,),
        (903,),
    ]


def test_empty_input_returns_no_rows(spark):
    labels_df = df_from_tuples(spark, LABELS_SCHEMA, [(1, 1)])
    assert (
        score_quality(documents(spark, []), labels_df, "source", "lang").collect() == []
    )


def test_priors_and_probabilities_match_reference(spark):
    rng = random.Random(5)
    sites = [(rng.randrange(8), rng.randrange(3)) for _ in range(240)] + [(99, 0)]
    site_rates = {site: rng.betavariate(1 + site[0] % 8, 3) for site in sites}
    labels = [rng.random() < site_rates[site] for site in sites]
    texts = [
        generate_text(n, 12) + " $$$" * rng.randrange(5 - 3 * label)
        for n, label in enumerate(labels)
    ]
    urls = [f"https://h{host}.example/p{path}/x" for host, path in sites]
    docs_df = documents(spark, enumerate(texts), url=urls)
    labels_df = df_from_tuples(
        spark, LABELS_SCHEMA, [(n, int(label)) for n, label in enumerate(labels)]
    )
    model = fit_model(docs_df["doc_id", "text"], labels_df, {"quality": 0.9}, 20_000)
    odds = [math.exp(x) for x in model.log_odds(pa.array(texts))[:, 0]]
    text_probs = [x / (1 + x) for x in odds]
    corpus_rate = (sum(text_probs) + 0.5) / (len(text_probs) + 1)

    def get_group_probs(prefix, exclude=None):
        return [
            text_probs[n]
            for n, key in enumerate(sites)
            if key[: len(prefix)] == prefix and n != exclude
        ]

    def shrink_mean(values, prior_mean, weight):
        return (sum(values) + weight * prior_mean) / (len(values) + weight)

    def estimate_prior_strength(prior_means):
        groups = [
            (get_group_probs(prefix), mean) for prefix, mean in prior_means.items()
        ]
        covariance = sum(
            (a - mean) * (b - mean) / (len(values) - 1)
            for values, mean in groups
            for a, b in permutations(values, 2)
        )
        variance = sum(len(v) * mean * (1 - mean) for v, mean in groups if len(v) > 1)
        return max(variance / covariance - 1, 1)

    host_strength = estimate_prior_strength({site[:1]: corpus_rate for site in sites})
    path_strength = estimate_prior_strength(
        {
            site: shrink_mean(get_group_probs(site[:1]), corpus_rate, host_strength)
            for site in sites
        }
    )
    scored_df = score_quality(docs_df, labels_df)
    actual = collect_sorted_rows(
        scored_df, "doc_id", "host_prior", "path_prior", "probability"
    )
    for n, site in enumerate(sites):
        host_prior = shrink_mean(
            get_group_probs(site[:1], exclude=n), corpus_rate, host_strength
        )
        path_prior = shrink_mean(
            get_group_probs(site, exclude=n), host_prior, path_strength
        )
        ratio = odds[n] / math.exp(model.base_log_odds[0])
        probability = ratio * path_prior / (ratio * path_prior + 1 - path_prior)
        assert actual[n] == pytest.approx(
            (n, host_prior, path_prior, probability), rel=1e-6
        )
