"""Churn model evaluation: confusion matrices, per-class metrics, exact ROC and precision-recall curves, and AUC.

Inputs have a ``churn_risk_score`` and a 0/1 ``churn_label``. Each group defined by the ``by`` columns,
such as each model, is evaluated separately. A row is predicted positive (flagged) if its score is at or
above the threshold. Curves remain DataFrames with one row per distinct score, without binning.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    concat,
    count,
    count_if,
    desc,
    floor,
    from_json,
    inline,
    inline_outer,
    least,
    lit,
    percentile_approx,
    struct,
    transform,
    when,
    zeroifnull,
)

from ledgerlens.functions.numbers import safe_divide
from ledgerlens.operators.ranking import with_running_totals

SCORE_COL = "churn_risk_score"
LABEL_COL = "churn_label"


def valid_scores(df: DataFrame) -> DataFrame:
    """Keep rows with a score in [0, 1]. Spark orders NaN above every number, so NaN is also excluded."""
    return df.filter(col(SCORE_COL).between(0, 1))


def filter_labelled_scores(df: DataFrame) -> DataFrame:
    """Keep rows with a valid score and a 0/1 label."""
    return valid_scores(df).filter(col(LABEL_COL).isin(0, 1))


def _class_count_aggs() -> list[Column]:
    return [
        count_if(col(LABEL_COL) == 1).alias("positives"),
        count_if(col(LABEL_COL) == 0).alias("negatives"),
    ]


def compute_confusion_counts(
    predictions: DataFrame, thresholds: Sequence[float] = (0.5,), by: Sequence[str] = ()
) -> DataFrame:
    """Compute the confusion matrix at each threshold in a single pass."""
    is_positive = col(LABEL_COL) == 1

    def build_matrix(threshold: float) -> Column:
        is_flagged = col(SCORE_COL) >= threshold
        return struct(
            lit(float(threshold)).alias("threshold"),
            count_if(~is_flagged & ~is_positive).alias("true_negatives"),
            count_if(is_flagged & ~is_positive).alias("false_positives"),
            count_if(~is_flagged & is_positive).alias("false_negatives"),
            count_if(is_flagged & is_positive).alias("true_positives"),
        )

    matrices = array(*(build_matrix(threshold) for threshold in thresholds))
    return (
        predictions.groupBy(*by)
        .agg(matrices.alias("matrices"))
        .select(*by, inline("matrices"))
    )


def compute_class_metrics(
    predictions: DataFrame, threshold: float = 0.5, by: Sequence[str] = ()
) -> DataFrame:
    """Compute per-class precision, recall and F1, their macro and weighted averages, and overall accuracy.

    Precision, recall and F1 are 0 when their denominator is zero.
    """
    tn, fp, fn, tp = map(
        col, ("true_negatives", "false_positives", "false_negatives", "true_positives")
    )
    negatives, positives = tn + fp, tp + fn
    total = negatives + positives

    def compute_metrics(
        correct: Column, predicted: Column, support: Column
    ) -> list[Column]:
        ratios = (
            safe_divide(correct, predicted),
            safe_divide(correct, support),
            safe_divide(2 * correct, predicted + support),
        )
        return [zeroifnull(ratio) for ratio in ratios]

    def build_row(class_name: str, values: Sequence[Column], support: Column) -> Column:
        metric_names = ("precision_value", "recall_value", "f1_value")
        metric_cols = [
            value.alias(metric_name)
            for value, metric_name in zip(values, metric_names, strict=True)
        ]
        return struct(
            lit(class_name).alias("class_name"), *metric_cols, support.alias("support")
        )

    retained_metrics = compute_metrics(tn, tn + fn, negatives)
    churned_metrics = compute_metrics(tp, tp + fp, positives)
    metric_pairs = list(zip(retained_metrics, churned_metrics, strict=True))
    report_rows = array(
        build_row("0", retained_metrics, negatives),
        build_row("1", churned_metrics, positives),
        build_row("macro avg", [(a + b) / 2 for a, b in metric_pairs], total),
        build_row(
            "weighted avg",
            [
                zeroifnull(safe_divide(a * negatives + b * positives, total))
                for a, b in metric_pairs
            ],
            total,
        ),
    )
    counts = compute_confusion_counts(predictions, [threshold], by)
    return counts.select(
        *by, inline(report_rows), safe_divide(tn + tp, total).alias("accuracy")
    )


def compute_calibration_curve(
    predictions: DataFrame, num_bins: int = 10, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the mean score and observed churn rate per equal-width bin (``score_band``, numbered from 1)."""
    bin_number = least(floor(col(SCORE_COL) * num_bins) + 1, lit(num_bins)).cast("int")
    return predictions.groupBy(*by, bin_number.alias("score_band")).agg(
        count("*").alias("row_count"),
        avg(SCORE_COL).alias("mean_score"),
        avg(LABEL_COL).alias("churn_rate"),
    )


def compute_threshold_curve(
    predictions: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Compute class counts using each distinct score as the ``threshold``.

    ``positives`` and ``negatives`` count rows with exactly that score, ``true_positives`` and ``false_positives``
    count rows at or above it, and ``total_positives`` and ``total_negatives`` count all rows.
    """
    counts_by_score = predictions.groupBy(*by, col(SCORE_COL).alias("threshold")).agg(
        *_class_count_aggs()
    )
    return with_running_totals(
        counts_by_score, by, [desc("threshold")], ["positives", "negatives"]
    ).withColumnsRenamed(
        {"running_positives": "true_positives", "running_negatives": "false_positives"}
    )


def flagged_rows() -> Column:
    """Return the number of predicted positives for a row of `compute_threshold_curve` output."""
    return col("true_positives") + col("false_positives")


def precision_recall_columns() -> list[Column]:
    """Return the ``precision_value`` and ``recall_value`` columns for `compute_threshold_curve` output."""
    true_positives = col("true_positives")
    return [
        safe_divide(true_positives, flagged_rows()).alias("precision_value"),
        safe_divide(true_positives, col("total_positives")).alias("recall_value"),
    ]


def compute_precision_recall_curve(
    curve: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Compute precision and recall at every threshold in `compute_threshold_curve` output."""
    return curve.select(
        *by,
        "threshold",
        flagged_rows().alias("flagged_rows"),
        *precision_recall_columns()
    )


def compute_roc_curve(curve: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the ROC curve from `compute_threshold_curve` output, adding the origin with a null threshold."""

    def build_point(
        threshold: Column, false_positives: Column, true_positives: Column
    ) -> Column:
        return struct(
            threshold.alias("threshold"),
            safe_divide(false_positives, col("total_negatives")).alias(
                "false_positive_rate"
            ),
            safe_divide(true_positives, col("total_positives")).alias(
                "true_positive_rate"
            ),
        )

    point = build_point(col("threshold"), col("false_positives"), col("true_positives"))
    origin = build_point(lit(None).cast("double"), lit(0), lit(0))
    is_max_threshold = flagged_rows() == col("positives") + col("negatives")
    return curve.select(
        *by,
        inline(when(is_max_threshold, array(origin, point)).otherwise(array(point)))
    )


def _roc_auc_agg() -> Column:
    """Aggregate a curve into ROC AUC: the fraction of positive-negative pairs ranked correctly, ties counting half."""
    # Use decimals because pair counts overflow 64-bit integers at a few billion rows.
    negatives = col("negatives").cast("decimal(18,0)")
    doubled_u_statistic = F.sum(
        negatives * (2 * col("true_positives") - col("positives"))
    )
    return safe_divide(doubled_u_statistic, 2 * F.sum(negatives) * F.sum("positives"))


def compute_roc_auc(curve: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the exact ROC AUC from `compute_threshold_curve` output; null if either class is absent."""
    return curve.groupBy(*by).agg(
        zeroifnull(F.sum("positives")).alias("positives"),
        zeroifnull(F.sum("negatives")).alias("negatives"),
        _roc_auc_agg().alias("roc_auc"),
    )


def estimate_roc_auc(
    predictions: DataFrame, by: Sequence[str] = (), num_quantiles: int = 400
) -> DataFrame:
    """Estimate ROC AUC to within ``1.5 / num_quantiles`` in a single pass, without sorting the scores.

    Each class is approximated by ``num_quantiles`` evenly spaced quantiles of its scores. This shifts its
    CDF by at most half a quantile step, plus a quarter step of sketch error, even for clustered or tied
    scores. The AUC error is bounded by the sum of the two classes' errors.
    """
    probabilities = from_json(
        lit(str([(i + 0.5) / num_quantiles for i in range(num_quantiles)])),
        "array<double>",
    )

    def estimate_quantiles(label: int) -> Column:
        sketch = percentile_approx(
            when(col(LABEL_COL) == label, col(SCORE_COL)),
            probabilities,
            4 * num_quantiles,
        )
        return transform(
            sketch,
            lambda score: struct(score.alias(SCORE_COL), lit(label).alias(LABEL_COL)),
        )

    sketches = predictions.groupBy(*by).agg(
        struct(*_class_count_aggs()).alias("exact"),
        concat(estimate_quantiles(0), estimate_quantiles(1)).alias("stand_ins"),
    )
    score_desc_window = Window.partitionBy(*by).orderBy(desc(SCORE_COL))
    return (
        sketches.select(*by, "exact", inline_outer("stand_ins"))
        .groupBy(*by, "exact", SCORE_COL)
        .agg(*_class_count_aggs())
        .withColumn("true_positives", F.sum("positives").over(score_desc_window))
        .groupBy(*by, "exact")
        .agg(_roc_auc_agg().alias("roc_auc_estimate"))
        .select(*by, "exact.*", "roc_auc_estimate")
    )
