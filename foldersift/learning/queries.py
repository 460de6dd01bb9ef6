"""Named queries that train a model on an export and return its scores."""

import json
import logging

from pyspark.sql import DataFrame, SparkSession

from foldersift.learning import file_models, peer_groups, unusual_access
from foldersift.schemas import NEW_ACCESSES
from foldersift.settings import HOLDOUT_FROM, NEW_FILES_FROM
from foldersift.sources.export import Export

logger = logging.getLogger(__name__)


def learn_sensitive_files(
    spark: SparkSession, data_dir: str, *, test_from: str = HOLDOUT_FROM
) -> DataFrame:
    """Predict the probability that each file contains secrets.

    The test ROC AUCs of the model and the keyword baseline are logged and attached to the result
    as metadata on the ``score`` column.
    """
    export = Export(spark, data_dir)
    scored_df = file_models.sensitive_file_scores(
        export.files, export.verdicts, test_from
    )
    aucs = file_models.sensitive_model_quality(scored_df, export.files)
    logger.info("Test ROC AUC: model %(score)s, keyword rule %(keyword_rule)s", aucs)
    return scored_df.withMetadata("score", {"test_roc_auc": json.dumps(aucs)})


def learn_broad_sharing(
    spark: SparkSession, data_dir: str, *, test_from: str = NEW_FILES_FROM
) -> DataFrame:
    """Predict the probability that each file is broadly shared."""
    export = Export(spark, data_dir)
    return file_models.broad_sharing_scores(
        export.files, export.permissions, export.parents, test_from
    )


def cluster_actor_behaviour(
    spark: SparkSession, data_dir: str, *, groups: int = 4
) -> DataFrame:
    """Cluster accounts into peer groups by behaviour."""
    return peer_groups.peer_groups(Export(spark, data_dir).log, groups)


def unusual_access_scores(
    spark: SparkSession, data_dir: str, *, since: str = HOLDOUT_FROM
) -> DataFrame:
    """Score recent accesses by how anomalous they are for the account."""
    export = Export(spark, data_dir)
    return unusual_access.unusual_access_scores(
        export.log, export.user_files, export.parents, since
    )


def intrusion_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the accesses after the end of the audit log for intrusion risk."""
    export = Export(spark, data_dir)
    return unusual_access.intrusion_scores(
        export.read(NEW_ACCESSES), export.log, export.user_files, export.parents
    )
