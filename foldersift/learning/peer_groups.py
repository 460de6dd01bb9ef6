"""Cluster accounts by behaviour so that each can be compared with its peers."""

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldersift.activity.entries import (
    DOWNLOAD,
    SHARING_EVENTS,
    is_event,
    deduplicate_entries,
)
from foldersift.learning.classifier import repartition_deterministically
from foldersift.session import run_concurrently
from foldersift.sources.scratch import save_with_metrics

_EVENTS_BY_SHARE = {
    "view_share": ("view",),
    "edit_share": ("edit",),
    "download_share": (DOWNLOAD,),
    "sharing_share": SHARING_EVENTS,
}


def behaviour_profiles(log: DataFrame) -> DataFrame:
    """Compute each account's entry count and its view, edit, download and sharing proportions."""
    entries = deduplicate_entries(
        log.where("actor IS NOT NULL"), F.lower("actor").alias("actor"), "event_name"
    )
    count = F.count("*")
    proportions = [
        (F.count_if(is_event(*events)) / count).alias(name)
        for name, events in _EVENTS_BY_SHARE.items()
    ]
    return entries.groupBy("actor").agg(count.alias("entry_count"), *proportions)


def peer_groups(log: DataFrame, k: int = 4, n_init: int = 4) -> DataFrame:
    """Assign each behaviour profile a k-means ``cluster``, using the best of ``n_init`` seeds."""
    profiles, metrics = save_with_metrics(behaviour_profiles(log), accounts="count(*)")
    if not metrics["accounts"]:
        return profiles.withColumn("cluster", F.lit(0))
    features_df = repartition_deterministically(
        profiles.withColumn("features", array_to_vector(F.array(*_EVENTS_BY_SHARE))),
        key="actor",
        row_count=metrics["accounts"],
    )

    def fit(seed: int) -> KMeansModel:
        kmeans = KMeans(
            k=k, seed=seed, initSteps=k, maxIter=100, tol=1e-5, predictionCol="cluster"
        )
        return kmeans.fit(features_df)

    def selection_key(model: KMeansModel) -> tuple[int, float]:
        n_non_empty = sum(size > 0 for size in model.summary.clusterSizes)
        return k - n_non_empty, round(model.summary.trainingCost, 9)

    models = run_concurrently(
        log.sparkSession, [partial(fit, seed) for seed in range(n_init)]
    )
    return min(models, key=selection_key).transform(features_df).drop("features")
