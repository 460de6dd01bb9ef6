"""Test model quality on held-out data, and check scores for leakage and determinism."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from foldersift.learning import queries
from foldersift.learning.classifier import score_examples
from foldersift.learning.file_models import (
    broad_sharing_scores,
    sensitive_file_scores,
    sensitive_model_quality,
)
from foldersift.learning.peer_groups import peer_groups
from foldersift.learning.unusual_access import unusual_access_scores
from foldersift.schemas import (
    ACTIVITY_LOG,
    FILES,
    NEW_ACCESSES,
    PARENTS,
    USER_FILES,
    VERDICTS,
)
from foldersift.settings import HOLDOUT_FROM, NEW_FILES_FROM
from foldersift.sources.export import Export
from tests.support.tables import (
    BASE_TIMESTAMP,
    run_duckdb_query,
    entry,
    df_from_dicts,
    collect_sorted_rows,
)


def compute_auc(labelled_scores):
    """Return the ROC AUC of ``(label, score)`` pairs, counting ties as half."""
    pos_scores = np.array([score for label, score in labelled_scores if label])[:, None]
    neg_scores = np.array([score for label, score in labelled_scores if not label])
    return ((pos_scores > neg_scores) + (pos_scores == neg_scores) / 2).mean()


def held_out(scored):
    return collect_sorted_rows(scored.where("split = 'test'"), "label", "score")


def test_sensitive_file_model_outperforms_keyword_baseline(spark, sample_export):
    export = Export(spark, sample_export)
    scored = sensitive_file_scores(export.files, export.verdicts, HOLDOUT_FROM)
    metrics = sensitive_model_quality(scored, export.files)
    assert metrics["score"] == pytest.approx(compute_auc(held_out(scored)))
    assert metrics["score"] > metrics["keyword_rule"] + 0.05


def test_labels_use_latest_verdict_and_test_labels_do_not_leak(spark, odd_export):
    _, expected = run_duckdb_query(
        odd_export,
        """SELECT id, last(is_sensitive ORDER BY reviewed_at, is_sensitive),
            CASE WHEN max(reviewed_at) < '2024-03-22' THEN 'train'
                 WHEN count(file_id) > 0 THEN 'test' ELSE 'unreviewed' END
        FROM stored_files LEFT JOIN file_reviews ON file_id = id AND is_sensitive IS NOT NULL
        GROUP BY id""",
    )
    scored = collect_sorted_rows(queries.learn_sensitive_files(spark, odd_export))
    assert [row[:3] for row in scored] == expected
    assert all(0 <= row[3] <= 1 for row in scored)

    export = Export(spark, odd_export)
    is_test = F.expr("reviewed_at >= TIMESTAMP_NTZ'2024-03-22'")
    flipped = export.verdicts.withColumn(
        "is_sensitive", F.col("is_sensitive") != is_test
    )
    rescored = collect_sorted_rows(
        sensitive_file_scores(export.files, flipped, HOLDOUT_FROM)
    )
    assert [row[3] for row in rescored] == pytest.approx(
        [row[3] for row in scored], abs=2e-6
    )


@pytest.mark.parametrize("verdicts", [[], [True], [False, None]])
def test_training_without_both_classes_still_scores_every_file(spark, verdicts):
    files = df_from_dicts(spark, FILES, [{"id": "0"}, {"id": "1"}])
    rows = [
        {"file_id": str(n), "is_sensitive": verdict, "reviewed_at": BASE_TIMESTAMP}
        for n, verdict in enumerate(verdicts)
    ]
    scored = sensitive_file_scores(
        files, df_from_dicts(spark, VERDICTS, rows), HOLDOUT_FROM
    )
    assert [0 < score < 1 for (score,) in collect_sorted_rows(scored, "score")] == [
        True,
        True,
    ]
    assert sensitive_model_quality(scored, files) == {
        "score": None,
        "keyword_rule": None,
    }


def test_sharing_model_ranks_new_files_without_target_leakage(spark, sample_export):
    export = Export(spark, sample_export)
    scored = queries.learn_broad_sharing(spark, sample_export)
    assert compute_auc(held_out(scored)) >= 0.7

    leaf_files = scored.join(
        export.parents.selectExpr("parent_id AS id"), "id", "left_anti"
    )
    held_out_ids = [row.id for row in leaf_files.where("split = 'test'").collect()]
    rescored = broad_sharing_scores(
        export.files.drop("shared", "has_augmented_permissions"),
        export.permissions.where(~F.col("file_id").isin(held_out_ids)),
        export.parents,
        NEW_FILES_FROM,
    )
    scores = dict(collect_sorted_rows(scored, "id", "score"))
    assert dict(collect_sorted_rows(rescored, "id", "score")) == pytest.approx(
        scores, abs=2e-6
    )


def test_peer_groups_converge_and_are_deterministic(spark, sample_export):
    log = Export(spark, sample_export).log
    rows = collect_sorted_rows(queries.cluster_actor_behaviour(spark, sample_export))
    _, profiles = run_duckdb_query(
        sample_export,
        """-- uses: entries
        SELECT lower(actor), count(*) AS n,
            count(*) FILTER (event_name = 'view') / n,
            count(*) FILTER (event_name = 'edit') / n,
            count(*) FILTER (event_name = 'download') / n,
            count(*) FILTER (event_name IN ('change_user_access', 'change_document_visibility')) / n
        FROM entries WHERE actor IS NOT NULL GROUP BY lower(actor)""",
    )
    assert [row[:-1] for row in rows] == profiles

    points = np.array([row[2:6] for row in rows])
    clusters = np.array([row[6] for row in rows])
    assert set(clusters) == {0, 1, 2, 3}
    centroids = np.array(
        [points[clusters == cluster].mean(axis=0) for cluster in range(4)]
    )
    nearest = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    assert (nearest == clusters).mean() >= 0.98
    assert collect_sorted_rows(peer_groups(log.repartition(5))) == rows


@pytest.mark.parametrize("kinds", [1, 3, 4])
def test_rare_behaviours_form_separate_clusters(spark, kinds):
    events = ["view"] * 200 + ["edit", "download", None][: kinds - 1]
    log = [entry(n, 0, event, actor=f"user{n}") for n, event in enumerate(events)]
    groups = set(
        collect_sorted_rows(
            peer_groups(df_from_dicts(spark, ACTIVITY_LOG, log)).drop("actor")
        )
    )
    assert len(groups) == len({group[-1] for group in groups}) == kinds


def test_access_score_increases_as_familiarity_decreases(spark):
    parent_by_file = {
        "mine": "desk",
        "beside": "desk",
        "nearby": "shelf",
        "theirs": "vault",
    }
    parent_by_file |= {"desk": "home", "shelf": "home", "vault": "elsewhere"}
    past_events = [entry(n, n, doc_id="mine") for n in range(20)]
    past_events += [entry(100 + n, n, doc_id="theirs", actor="bob") for n in range(20)]
    new_events = [
        entry(200 + n, 3000, doc_id=doc)
        for n, doc in enumerate(list(parent_by_file)[:4])
    ]
    edge_cases = [
        new_events[0],
        entry(300, 3000, actor="newcomer"),
        entry(301, 3000, actor=None),
    ]
    scored = unusual_access_scores(
        df_from_dicts(spark, ACTIVITY_LOG, past_events + new_events + edge_cases),
        df_from_dicts(spark, USER_FILES, []),
        df_from_dicts(
            spark,
            PARENTS,
            [
                {"file_id": child, "parent_id": parent}
                for child, parent in parent_by_file.items()
            ],
        ),
        since="2024-03-02T00:00:00Z",
    )
    rows = collect_sorted_rows(scored, "entry_id", "familiarity", "score")
    _, familiarities, scores = zip(*rows, strict=True)
    assert familiarities == ("document", "folder", "area", "none", "none")
    assert 0 < scores[0] < scores[1] < scores[2] < scores[3] < 1
    assert scores[4] == 0.5


def test_familiarity_considers_all_parent_folders(spark):
    parent_edges = [
        ("both", "a"),
        ("both", "b"),
        ("in a", "a"),
        ("in b", "b"),
        ("in c", "c"),
    ]
    parent_edges += [("b", "top1"), ("b", "top2"), ("c", "top2")]
    past_events = [
        entry(n, 0, actor=name, doc_id=f"in {name}") for n, name in enumerate("abc")
    ]
    new_events = [
        entry(10 + n, 3000, actor=name, doc_id="both") for n, name in enumerate("abc")
    ]
    scored = unusual_access_scores(
        df_from_dicts(spark, ACTIVITY_LOG, past_events + new_events),
        df_from_dicts(spark, USER_FILES, []),
        df_from_dicts(
            spark,
            PARENTS,
            [{"file_id": child, "parent_id": parent} for child, parent in parent_edges],
        ),
        since="2024-03-02T00:00:00Z",
    )
    familiarities = dict(collect_sorted_rows(scored, "actor", "familiarity"))
    assert familiarities == {"a": "folder", "b": "folder", "c": "area"}


def test_session_scores_rank_confirmed_intrusions_higher(spark, sample_export):
    scored = queries.intrusion_scores(spark, sample_export)
    accesses = Export(spark, sample_export).read(NEW_ACCESSES)
    assert collect_sorted_rows(scored, "access_id") == collect_sorted_rows(
        accesses.select("access_id").distinct()
    )
    verdicts = spark.read.parquet(f"{sample_export}/access_reviews.parquet").dropna()
    reviewed = scored.join(verdicts, "access_id")
    access_auc = compute_auc(collect_sorted_rows(reviewed, "is_compromised", "score"))
    session_auc = compute_auc(
        collect_sorted_rows(reviewed, "is_compromised", "session_score")
    )
    assert session_auc >= max(access_auc, 0.8)


def test_scoring_raises_when_model_does_not_converge(spark):
    examples = spark.range(50).selectExpr(
        "id",
        "id % 3 = 0 AS label",
        "'train' AS split",
        "array(string(id % 7)) AS tokens",
    )
    with pytest.raises(RuntimeError, match="converged"):
        score_examples(examples, max_iterations=1)


def test_impostor_accesses_score_higher_than_genuine_held_out_accesses(
    spark, sample_export
):
    export = Export(spark, sample_export)
    recent = export.log.where("time LIKE '2024-03-25%' AND actor IS NOT NULL")
    genuine = [row.asDict() for row in recent.orderBy(F.hash("entry_id")).collect()]
    impostors = [
        row | {"entry_id": -1 - n, "actor": genuine[n - 1]["actor"]}
        for n, row in enumerate(genuine)
        if row["actor"] != genuine[n - 1]["actor"]
    ]
    log = export.log.unionByName(df_from_dicts(spark, ACTIVITY_LOG, impostors))
    scored = unusual_access_scores(log, export.user_files, export.parents, HOLDOUT_FROM)
    assert (
        compute_auc(collect_sorted_rows(scored, F.col("entry_id") < 0, "score")) >= 0.8
    )
