"""A binary classifier over token features, shared by the file models."""

from functools import partial

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldersift.session import run_concurrently
from foldersift.sources.scratch import (
    checkpoint,
    save_with_metrics,
    create_scratch_folder,
)

TRAIN = "train"
TEST = "test"

_ROWS_PER_TASK = 250_000
_MIN_TASKS = 4

# L2 regularization strength, expressed as an equivalent number of training examples.
_PRIOR_STRENGTH = 3.0


def repartition_deterministically(df: DataFrame, key: str, row_count: int) -> DataFrame:
    """Repartition and sort by ``key`` so that input partitioning can't affect training."""
    num_partitions = max(_MIN_TASKS, row_count // _ROWS_PER_TASK)
    return checkpoint(df.repartition(num_partitions, key).sortWithinPartitions(key))


def score_examples(
    examples: DataFrame,
    num_features: int = 2**18,
    tolerance: float = 1e-5,
    max_iterations: int = 1000,
) -> DataFrame:
    """Fit a logistic regression to the ``train`` split and score every row with it.

    Takes ``(id, label, split, tokens)`` and returns ``(id, label, split, score)``. If the training
    split is missing either class, all rows get the Laplace-smoothed positive rate.

    Tokens are hashed into ``num_features`` features, regardless of the row count. Raises
    ``RuntimeError`` if the fit reaches ``max_iterations`` before converging to ``tolerance``.
    """
    examples, metrics = save_with_metrics(
        examples,
        trained=f"count_if(split = '{TRAIN}')",
        positive=f"count_if(split = '{TRAIN}' AND label)",
    )
    n_train = metrics["trained"]
    n_positive = metrics["positive"]
    if n_positive in (0, n_train):
        return examples.drop("tokens").withColumn(
            "score", F.lit((n_positive + 1) / (n_train + 2))
        )

    hasher = HashingTF(
        inputCol="tokens", outputCol="features", numFeatures=num_features, binary=True
    )
    features_df = hasher.transform(examples)
    train_df = features_df.where(F.col("split") == TRAIN).selectExpr(
        "id", "features", "double(label) AS target"
    )
    fitted_model = LogisticRegression(
        labelCol="target",
        regParam=_PRIOR_STRENGTH / n_train,
        standardization=False,
        maxIter=max_iterations,
        tol=tolerance,
    ).fit(repartition_deterministically(train_df, "id", n_train))
    if fitted_model.summary.totalIterations >= max_iterations:
        raise RuntimeError(
            f"The model hasn't converged after {max_iterations} iterations"
        )
    # Save and reload to drop the model's session reference, which isn't always serializable.
    path = f"{create_scratch_folder(examples.sparkSession, 'model')}/classifier"
    fitted_model.save(path)
    model = LogisticRegressionModel.load(path)
    # Round because the least significant digits depend on task completion order.
    score = F.round(vector_to_array(F.col("probability"))[1], 6)
    return model.transform(features_df).select(
        "id", "label", "split", score.alias("score")
    )


def held_out_auc(scored_df: DataFrame, *score_cols: str) -> dict[str, float | None]:
    """Return each score column's exact test ROC AUC, or ``None`` if the split lacks a class."""
    test_df, metrics = save_with_metrics(
        scored_df.where(F.col("split") == TEST),
        has_both="bool_or(label) AND bool_or(NOT label)",
    )
    if not metrics["has_both"]:
        return dict.fromkeys(score_cols)

    def compute_auc(column: str) -> float:
        predictions = test_df.selectExpr(
            f"double({column}) AS rawPrediction", "double(label) AS label"
        )
        return BinaryClassificationEvaluator(numBins=0).evaluate(predictions)

    aucs = run_concurrently(
        scored_df.sparkSession, [partial(compute_auc, column) for column in score_cols]
    )
    return dict(zip(score_cols, aucs, strict=True))
