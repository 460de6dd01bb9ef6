"""Models that predict whether a file contains secrets and whether it is broadly shared."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldersift.functions.files import has_sensitive_word, owner_account
from foldersift.functions.grants import is_broad
from foldersift.functions.times import as_utc, timestamp_literal, valid_time
from foldersift.learning.classifier import TEST, TRAIN, held_out_auc, score_examples
from foldersift.operators.joins import skew_join
from foldersift.sources.scratch import checkpoint

_FEATURE_COLUMNS = (
    "mime_type",
    "file_extension",
    "trashed",
    "viewers_can_copy_content",
    "copy_requires_writer_permission",
    "writers_can_share",
)


def sensitive_file_scores(
    files: DataFrame, verdicts: DataFrame, test_from: str
) -> DataFrame:
    """Predict the probability that each file contains secrets.

    Trains on verdicts from before ``test_from``. A file's label is its latest non-null verdict,
    with ties broken in favour of sensitive.
    """
    latest_verdicts = (
        verdicts.where("is_sensitive IS NOT NULL")
        .groupBy(F.col("file_id").alias("id"))
        .agg(
            F.max(F.struct(as_utc("reviewed_at").alias("at"), "is_sensitive")).alias(
                "verdict"
            )
        )
    )
    split = (
        F.when(F.col("verdict").isNull(), "unreviewed")
        .when(F.col("verdict.at") < timestamp_literal(test_from), TRAIN)
        .otherwise(TEST)
    )
    tokens = F.concat(
        _metadata_tokens(), _word_tokens("description"), _word_tokens("properties")
    )
    return score_examples(
        files.join(latest_verdicts, "id", "left").select(
            "id",
            F.col("verdict.is_sensitive").alias("label"),
            split.alias("split"),
            tokens.alias("tokens"),
        )
    )


def sensitive_model_quality(
    scored_df: DataFrame, files: DataFrame
) -> dict[str, float | None]:
    """Return the test ROC AUC of the model's ``score`` and of the ``keyword_rule`` baseline."""
    with_baseline = scored_df.join(
        files.select("id", has_sensitive_word().alias("keyword_rule")), "id"
    )
    return held_out_auc(with_baseline, "score", "keyword_rule")


def broad_sharing_scores(
    files: DataFrame, permissions: DataFrame, parents: DataFrame, test_from: str
) -> DataFrame:
    """Predict the probability that each file is broadly shared.

    Trains on files created before ``test_from``. Features cover a file's metadata and how its
    parents are shared, but nothing derived from the file's own grants. The model can therefore
    also score files whose grants couldn't be read.
    """
    labels = checkpoint(
        permissions.groupBy(F.col("file_id").alias("id")).agg(
            (F.count_if(is_broad()) > 0).alias("label")
        )
    )
    parent_features = (
        skew_join(
            parents.where("file_id != parent_id"),
            labels.toDF("parent_id", "broad"),
            "parent_id",
        )
        .groupBy(F.col("file_id").alias("id"))
        .agg(
            F.bool_or("broad").alias("any_broad"),
            F.bool_and("broad").alias("all_broad"),
        )
    )
    split = (
        F.when(F.col("label").isNull(), "unknown")
        .when(valid_time("created_time") >= timestamp_literal(test_from), TEST)
        .otherwise(TRAIN)
    )
    context_tokens = _key_value_tokens(
        any_parent_broad=F.col("any_broad"),
        all_parents_broad=F.col("all_broad"),
        owner=owner_account(),
        drive=F.col("drive_id"),
    )
    tokens = F.concat(_metadata_tokens(), context_tokens)
    return score_examples(
        files.join(labels, "id", "left")
        .join(parent_features, "id", "left")
        .select("id", "label", split.alias("split"), tokens.alias("tokens"))
    )


def _metadata_tokens() -> Column:
    attribute_tokens = _key_value_tokens(
        keyword=has_sensitive_word(),
        magnitude=F.expr("floor(log2(size) / 2)"),
        **{name: F.col(name) for name in _FEATURE_COLUMNS},
    )
    return F.concat(attribute_tokens, _word_tokens("name"))


def _key_value_tokens(**values: Column) -> Column:
    """Build a ``name=value`` token per argument. A null value produces just the name."""
    return F.array(
        *(F.concat_ws("=", F.lit(name), value) for name, value in values.items())
    )


def _word_tokens(column: str) -> Column:
    """Tokenize a text column into ``column:word`` tokens, supporting any Unicode script."""
    words = rf"regexp_extract_all(lower(coalesce({column}, '')), r'\p{{L}}+', 0)"
    return F.expr(f"transform({words}, word -> concat('{column}:', word))")
