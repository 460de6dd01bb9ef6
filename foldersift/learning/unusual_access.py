"""Anomaly scoring of accesses against each account's history.

A document has locations (``place``) at three levels: itself, its folders and its areas, which are
the roots of its hierarchy. An account's *lift* for a location is that location's share of the
account's activity divided by its share of all activity. The maximum lift at each level is combined
using per-account mixture weights, which reflect how often the account revisits documents, stays
within known folders or areas, or accesses unseen locations.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from foldersift.activity.entries import filter_valid_times, deduplicate_entries
from foldersift.functions.aggregates import total
from foldersift.functions.times import as_utc, timestamp_literal, to_micros, time_bucket
from foldersift.hierarchy.containment import parent_ancestors
from foldersift.hierarchy.nodes import distinct_parents, get_parentless_nodes
from foldersift.operators.joins import skew_join, union_by_name
from foldersift.sources.scratch import checkpoint, save_with_metrics

LEVELS = ("document", "folder", "area")
_UNSEEN_LEVEL = len(LEVELS)

SESSION_GAP = timedelta(minutes=30)


def unusual_access_scores(
    log: DataFrame, user_files: DataFrame, parents: DataFrame, since: str
) -> DataFrame:
    """Score authenticated accesses from ``since`` on against earlier accesses and file listings.

    ``score`` ranges from 0 to 1. At 0.5 the account is as likely to open the document as the
    overall population; accounts with no history also get 0.5. Predictable accounts accessing unseen
    locations score highest. ``familiarity`` is the most specific level found in the account's
    history, or ``none``.
    """
    accesses = checkpoint(
        deduplicate_entries(
            filter_valid_times(log.where("actor IS NOT NULL AND doc_id IS NOT NULL")),
            F.lower("actor").alias("actor"),
            "doc_id",
            "event_name",
            "event_time",
        )
    )
    is_new = F.col("event_time") >= timestamp_literal(since)
    return score_accesses(
        accesses.where(is_new), accesses.where(~is_new), user_files, parents
    )


def intrusion_scores(
    accesses: DataFrame, log: DataFrame, user_files: DataFrame, parents: DataFrame
) -> DataFrame:
    """Score accesses after the end of the log, both individually and per session.

    An intruder's accesses are anomalous throughout a session, the account owner's only
    occasionally. ``session_score`` is therefore the mean score per session, using a 30-minute
    inactivity gap. An access with a null actor or document gets the neutral score of 0.5.
    """
    actor = F.lower("actor").alias("actor")
    new_df = checkpoint(
        accesses.select("access_id", "accessed_at", actor, "doc_id").distinct()
    )
    history_df = deduplicate_entries(log, actor, "doc_id").dropna()
    scored_df = checkpoint(
        score_accesses(new_df.dropna(), history_df, user_files, parents)
    )

    bucket = time_bucket(as_utc("accessed_at"), SESSION_GAP).alias("slot")
    bucket_stats = scored_df.groupBy("actor", bucket).agg(
        F.min(as_utc("accessed_at")).alias("first"),
        F.max(as_utc("accessed_at")).alias("last"),
        F.sum("score").alias("scores"),
        F.count("*").alias("accesses"),
    )
    actor_window = Window.partitionBy("actor").orderBy("slot")
    gap_micros = F.unix_micros("first") - F.unix_micros(
        F.lag("last").over(actor_window)
    )
    session_window = Window.partitionBy("actor", "session_no")
    sessions = (
        bucket_stats.withColumn("is_break", gap_micros > to_micros(SESSION_GAP))
        .withColumn("session_no", F.count_if("is_break").over(actor_window))
        .withColumns(
            {name: F.sum(name).over(session_window) for name in ("scores", "accesses")}
        )
        .withColumn("session_score", F.col("scores") / F.col("accesses"))
    )
    scores = skew_join(
        scored_df.select("*", bucket), sessions, ["actor", "slot"]
    ).select("access_id", "familiarity", "score", "session_score")
    return new_df.join(scores, "access_id", "left").fillna(
        0.5, ["score", "session_score"]
    )


def score_accesses(
    new_df: DataFrame, history_df: DataFrame, user_files: DataFrame, parents: DataFrame
) -> DataFrame:
    """Add ``familiarity`` and ``score`` columns to ``new_df``.

    Both ``new_df`` and ``history_df`` must have ``actor`` and ``doc_id`` columns.
    """
    locations = checkpoint(_get_document_locations(parents))
    interactions, metrics = save_with_metrics(
        _aggregate_interactions(history_df, user_files),
        weight="coalesce(sum(weight), 1)",
    )
    level_history = checkpoint(_expand_by_level(interactions, locations))
    lifts = checkpoint(_compute_lifts(level_history, metrics["weight"]))

    max_lift_template = "coalesce(max(IF(level = {}, lift, NULL)), 0) AS {}"
    max_lifts = (
        _join_lifts(
            _expand_by_level(new_df.select("actor", "doc_id").distinct(), locations),
            lifts,
        )
        .groupBy("actor", "doc_id")
        .agg(*(F.expr(max_lift_template.format(*level)) for level in enumerate(LEVELS)))
    )
    weighted_lift_sql = " + ".join(
        f"mix[{n}] * {name}" for n, name in enumerate(LEVELS)
    )
    familiarity_cases = " ".join(f"WHEN {name} > 0 THEN '{name}'" for name in LEVELS)
    scores = skew_join(
        max_lifts, _estimate_mixture_weights(level_history, lifts), "actor", "left"
    ).selectExpr(
        "actor",
        "doc_id",
        f"CASE {familiarity_cases} ELSE 'none' END AS familiarity",
        f"1 / (1 + coalesce({weighted_lift_sql} + mix[{_UNSEEN_LEVEL}], 1)) AS score",
    )
    return skew_join(new_df, scores, ["actor", "doc_id"]).select(
        *new_df.columns, "familiarity", "score"
    )


def _aggregate_interactions(accesses: DataFrame, user_files: DataFrame) -> DataFrame:
    """Count accesses (``uses``) and accesses plus listings (``weight``) by account and document."""
    listings = user_files.selectExpr("lower(user_email) AS actor", "id AS doc_id")
    return (
        accesses.selectExpr("actor", "doc_id", "true AS is_use")
        .unionByName(listings, allowMissingColumns=True)
        .groupBy("actor", "doc_id")
        .agg(F.count("is_use").alias("uses"), F.count("*").alias("weight"))
    )


def _get_document_locations(parents: DataFrame) -> DataFrame:
    """Return ``(doc_id, level, place)`` for each document's folders and areas.

    A folder with no root ancestor is its own area.
    """
    roots = get_parentless_nodes(distinct_parents(parents), parents)
    parents_with_roots = skew_join(
        parents, parent_ancestors(parents, among=roots), "parent_id", "left"
    )
    return parents_with_roots.selectExpr(
        "file_id AS doc_id",
        "stack(2, 1, parent_id, 2, coalesce(ancestor_id, parent_id)) AS (level, place)",
    ).distinct()


def _expand_by_level(df: DataFrame, locations: DataFrame) -> DataFrame:
    """Emit each row once per location. A parentless document is its own location at every level."""
    parentless_df = skew_join(df, locations.select("doc_id"), "doc_id", "left_anti")
    return union_by_name(
        [
            df.selectExpr("*", "0 AS level", "doc_id AS place"),
            skew_join(df, locations, "doc_id"),
            parentless_df.selectExpr(
                "*", "explode(array(1, 2)) AS level", "doc_id AS place"
            ),
        ]
    )


def _compute_lifts(level_history: DataFrame, total_weight: float) -> DataFrame:
    pair_totals = level_history.groupBy("actor", "level", "place").agg(
        F.sum("weight").alias("habit")
    )
    actor_totals = (
        level_history.where("level = 0")
        .groupBy("actor")
        .agg(F.sum("weight").alias("activity"))
    )
    location_totals = level_history.groupBy("level", "place").agg(
        F.sum("weight").alias("popularity")
    )
    lift = F.expr("habit / activity / popularity") * total_weight
    return skew_join(
        skew_join(pair_totals, actor_totals, "actor"),
        location_totals,
        ["level", "place"],
    ).select(*pair_totals.columns, lift.alias("lift"))


def _join_lifts(df: DataFrame, lifts: DataFrame) -> DataFrame:
    return skew_join(df, lifts, ["actor", "level", "place"], "left")


def _estimate_mixture_weights(level_history: DataFrame, lifts: DataFrame) -> DataFrame:
    """Estimate each account's leave-one-out weights for the levels and for unseen locations.

    Each past access is attributed to the most specific level still in the account's history when
    that access is held out. Laplace smoothing keeps every weight above 0.
    """
    outcomes = range(_UNSEEN_LEVEL + 1)
    weights = [
        (total("uses", f"outcome = {n}") + 1) / (F.sum("uses") + len(outcomes))
        for n in outcomes
    ]
    return (
        _join_lifts(level_history, lifts)
        .groupBy("actor", "doc_id", "uses")
        .agg(F.expr(f"min(IF(habit > 1, level, {_UNSEEN_LEVEL})) AS outcome"))
        .groupBy("actor")
        .agg(F.array(*weights).alias("mix"))
    )
