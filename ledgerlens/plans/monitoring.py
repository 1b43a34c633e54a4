"""Jobs that evaluate the models in the score log against observed outcomes and select their thresholds.

Entries whose score is not a valid probability are ignored, as are unlabelled entries when a label is required.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg

from ledgerlens.functions.dates import period_start
from ledgerlens.models import calibration
from ledgerlens.operators import evaluation, thresholds
from ledgerlens.runtime import materialize
from ledgerlens.sources.tables import split_into_batches, read_table
from ledgerlens.sources.warehouse import Warehouse

RISK_TABLE = "customer_risk"

_MODEL_KEY = ("model_name",)
_RISK_KEY = ("model_name", "customer_id")


def _read_valid_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.valid_scores(read_table(spark, data_dir, "score_log"))


def _read_labelled_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.filter_labelled_scores(read_table(spark, data_dir, "score_log"))


def _load_threshold_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.compute_threshold_curve(
        _read_labelled_scores(spark, data_dir), by=_MODEL_KEY
    )


def score_confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's confusion matrix at 0.5 and at the at-risk threshold of 0.6."""
    return evaluation.compute_confusion_counts(
        _read_labelled_scores(spark, data_dir),
        [0.5, thresholds.AT_RISK_THRESHOLD],
        by=_MODEL_KEY,
    )


def score_class_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's precision, recall, F1 and accuracy at 0.5, per class and averaged."""
    return evaluation.compute_class_metrics(
        _read_labelled_scores(spark, data_dir), by=_MODEL_KEY
    )


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's calibration curve against observed churn, to check if a fixed threshold suits it."""
    return evaluation.compute_calibration_curve(
        _read_labelled_scores(spark, data_dir), by=_MODEL_KEY
    )


def calibrated_churn_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrate scores to observed churn rates with isotonic regression, making them comparable across models."""
    scores = _read_valid_scores(spark, data_dir)
    isotonic_steps = materialize(calibration.fit_isotonic_steps(scores, _MODEL_KEY))
    return calibration.calibrate(
        scores.select("score_id", *_RISK_KEY, evaluation.SCORE_COL),
        isotonic_steps,
        _MODEL_KEY,
    )


def score_roc_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute every point of each model's ROC curve."""
    return evaluation.compute_roc_curve(
        _load_threshold_curves(spark, data_dir), by=_MODEL_KEY
    )


def score_roc_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's exact ROC AUC: the probability that a churner scores higher than a non-churner."""
    return evaluation.compute_roc_auc(
        _load_threshold_curves(spark, data_dir), by=_MODEL_KEY
    )


def score_precision_recall_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's precision and recall at every threshold where they change."""
    return evaluation.compute_precision_recall_curve(
        _load_threshold_curves(spark, data_dir), by=_MODEL_KEY
    )


def threshold_at_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the threshold at which each model's recall is closest to 0.5."""
    return thresholds.find_threshold_at_recall(
        _load_threshold_curves(spark, data_dir), by=_MODEL_KEY
    )


def threshold_first_feasible(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each model's lowest threshold with precision >= 0.2 and recall >= 0.5."""
    return thresholds.find_lowest_feasible_threshold(
        _load_threshold_curves(spark, data_dir), by=_MODEL_KEY
    )


def threshold_best_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the threshold that maximizes each model's F1, subject to precision >= 0.2 and recall >= 0.4."""
    return thresholds.find_best_f1_threshold(
        _load_threshold_curves(spark, data_dir), by=_MODEL_KEY
    )


def at_risk_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of scores each model flags at 0.6, which determines the retention team's workload."""
    return thresholds.compute_at_risk_share(
        thresholds.flag_at_risk(_read_valid_scores(spark, data_dir)), by=_MODEL_KEY
    )


def top_risk_flags(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flag the top 5% of each model's scores, and report the cutoff and the flagged share including ties."""
    warehouse = Warehouse.for_job(spark, output_dir, "top_risk_flags")
    scores = _read_valid_scores(spark, data_dir).select(
        "score_id", "model_name", "customer_id", evaluation.SCORE_COL
    )
    flagged_df = thresholds.flag_top_fraction(scores, by=_MODEL_KEY)
    warehouse.report(
        "risk_cutoffs",
        flagged_df.groupBy(*_MODEL_KEY, "cutoff").agg(
            avg("at_risk").alias("flagged_share")
        ),
    )
    return flagged_df


def approx_risk_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each model's top-5% cutoff from a quantile sketch, with an exact count of the rows it would flag."""
    return thresholds.estimate_top_fraction_cutoff(
        _read_valid_scores(spark, data_dir), by=_MODEL_KEY
    )


def approx_roc_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each model's monthly ROC AUC, to detect degradation in ranking performance."""
    labelled_scores = _read_labelled_scores(spark, data_dir).withColumn(
        "month_start", period_start("scored_at", "month")
    )
    return evaluation.estimate_roc_auc(labelled_scores, by=[*_MODEL_KEY, "month_start"])


def upsert_risk_scores(log_entries: DataFrame, warehouse: Warehouse) -> None:
    """Idempotently upsert score log entries into the risk table, regardless of arrival order."""
    get_latest_scores = partial(thresholds.current_scores, by=_RISK_KEY)
    table = warehouse.table(RISK_TABLE, bucket_by="customer_id")
    latest_scores = get_latest_scores(
        table.with_stored(get_latest_scores(log_entries), _RISK_KEY)
    )
    table.upsert(thresholds.flag_at_risk(latest_scores), _RISK_KEY)


def upsert_customer_risk(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    batches: int = 3
) -> DataFrame:
    """Upsert the score log in batches into a table of the latest score per model and customer."""
    warehouse = Warehouse.for_job(spark, output_dir, "upsert_customer_risk")
    for log_entries in split_into_batches(
        read_table(spark, data_dir, "score_log"), ["score_id"], batches
    ):
        upsert_risk_scores(log_entries, warehouse)
    return warehouse.read(RISK_TABLE)
