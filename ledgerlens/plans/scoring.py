"""Jobs that score uploaded purchase lists with a saved model, explain the scores and monitor feature drift."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_list, size, sort_array, when

from ledgerlens.models import releases, trees
from ledgerlens.operators import drift, thresholds, uploads
from ledgerlens.operators.features import LEAN_FEATURES
from ledgerlens.runtime import materialize
from ledgerlens.sources.tables import read_category_dictionary, read_table
from ledgerlens.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

QUARANTINE_TABLE = "unusable_uploads"


def load_deployed_model(spark: SparkSession, data_dir: str) -> trees.TreeEnsemble:
    """Load the deployed tree ensemble, validating that it only uses features available from uploads."""
    return trees.TreeEnsemble(
        read_table(spark, data_dir, "deployed_trees"), LEAN_FEATURES
    )


def _load_upload_features(spark: SparkSession, data_dir: str) -> DataFrame:
    uploads_df = read_table(spark, data_dir, "scoring_uploads")
    return uploads.upload_features(
        uploads.compute_upload_measures(
            uploads_df, read_category_dictionary(spark, data_dir)
        )
    )


def _quarantine_invalid_uploads(
    spark: SparkSession, data_dir: str, warehouse: Warehouse
) -> None:
    uploads_df = read_table(spark, data_dir, "scoring_uploads", check=True)
    warehouse.store(QUARANTINE_TABLE, uploads.unusable_uploads(uploads_df))


def upload_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the released model's six features per uploaded customer and date, and quarantine invalid rows."""
    _quarantine_invalid_uploads(
        spark, data_dir, Warehouse.for_job(spark, output_dir, "upload_features")
    )
    return _load_upload_features(spark, data_dir)


def score_uploads(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    release_dir: str | None = None,
) -> DataFrame:
    """Score each uploaded customer and date with the deployed model, flag the top 5% and write the scores.

    If ``release_dir`` (the output directory of `lean_churn_release`) is set, that release is used instead,
    and every row that reaches its ``threshold`` is flagged.
    """
    warehouse = Warehouse.for_job(spark, output_dir, "score_uploads")
    _quarantine_invalid_uploads(spark, data_dir, warehouse)
    features = _load_upload_features(spark, data_dir)
    if release_dir:
        flagged_df = releases.load_release(
            Warehouse(spark, release_dir), LEAN_FEATURES
        ).flag(features)
    else:
        scored_df = (
            load_deployed_model(spark, data_dir).score(features).drop(*LEAN_FEATURES)
        )
        flagged_df = thresholds.flag_top_fraction(materialize(scored_df))
    return warehouse.store("scored_uploads", flagged_df)


def feature_drift(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Measure upload feature drift against the deployed model's training data, and report if retraining is due."""
    warehouse = Warehouse.for_job(spark, output_dir, "feature_drift")
    train_df = read_table(spark, data_dir, "deployed_training_rows")
    drift_df = drift.compute_feature_drift(
        train_df, _load_upload_features(spark, data_dir), LEAN_FEATURES
    )
    stored_df = warehouse.store("feature_drift", drift_df)
    drifted_features = sort_array(
        collect_list(when(col("drifted"), col("feature_name")))
    )
    retraining_status = stored_df.agg(
        (size(drifted_features) > 0).alias("retraining_due"),
        drifted_features.alias("drifted_features"),
    )
    if (
        drifted_names := warehouse.store("retraining", retraining_status)
        .first()
        .drifted_features
    ):
        log.warning(
            "Retraining is due, as these features have drifted: %s",
            ", ".join(drifted_names),
        )
    return stored_df


def feature_attributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's exact Shapley contribution to every upload's score."""
    return (
        load_deployed_model(spark, data_dir)
        .explain(_load_upload_features(spark, data_dir))
        .drop("feature_value")
    )


def attribution_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the deployed model's features by attribution magnitude across all uploads."""
    return trees.attribution_summary(feature_attributions(spark, data_dir))
