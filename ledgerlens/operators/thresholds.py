"""Choosing the score from which a customer counts as at risk, and applying it.

The pickers take a `threshold_curve`. They compare precision, recall and F1 as exact fractions, and
give a tie to the lowest threshold, which flags the most customers.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    max_by,
    min_by,
    percentile_approx,
    struct,
    when,
)

from ledgerlens.functions.numbers import as_fraction, safe_divide, ratio_sort_key
from ledgerlens.operators.evaluation import (
    SCORE_COL,
    flagged_rows,
    precision_recall_columns,
    valid_scores,
)
from ledgerlens.operators.ranking import compute_exact_quantile
from ledgerlens.runtime import broadcast_if_small, materialize

AT_RISK_THRESHOLD = 0.6
FALLBACK_THRESHOLD = 0.5
TOP_RISK_RATE = 0.05


def _meets_min_precision_recall(precision: float, recall: float) -> Column:
    def hits_reach(share: float, of: Column) -> Column:
        numerator, denominator = as_fraction(share).as_integer_ratio()
        return col("true_positives") * denominator >= of * numerator

    positives = col("total_positives")
    return (
        (positives > 0)
        & hits_reach(precision, flagged_rows())
        & hits_reach(recall, positives)
    )


def _select_best_point(
    curve: DataFrame, by: Sequence[str], *order: Column
) -> DataFrame:
    """Per group, the point that comes first in ``order``, then by threshold."""
    point = struct(*(name for name in curve.columns if name not in by))
    firsts = curve.groupBy(*by).agg(
        min_by(point, struct(*order, "threshold")).alias("point")
    )
    return firsts.dropna(subset="point").select(*by, "point.*")


def find_threshold_at_recall(
    curve: DataFrame, target: float = 0.5, by: Sequence[str] = ()
) -> DataFrame:
    """The threshold whose recall is nearest ``target``. Groups without a positive have none."""
    numerator, denominator = as_fraction(target).as_integer_ratio()
    distance = F.abs(
        col("true_positives") * denominator - col("total_positives") * numerator
    )
    best = _select_best_point(curve.filter(col("total_positives") > 0), by, distance)
    return best.select(*by, "threshold", *precision_recall_columns())


def find_lowest_feasible_threshold(
    curve: DataFrame,
    precision: float = 0.2,
    recall: float = 0.5,
    by: Sequence[str] = (),
) -> DataFrame:
    """The lowest threshold that meets both floors, or the lowest of all with ``feasible`` false."""
    points = curve.filter(col("total_positives") > 0).withColumn(
        "feasible", _meets_min_precision_recall(precision, recall)
    )
    best = _select_best_point(points, by, ~col("feasible"))
    return best.select(*by, "threshold", "feasible", *precision_recall_columns())


def find_best_f1_threshold(
    curve: DataFrame,
    precision: float = 0.2,
    recall: float = 0.4,
    by: Sequence[str] = (),
) -> DataFrame:
    """The threshold with the best F1 among those that meet both floors.

    If none does, it is `FALLBACK_THRESHOLD`, with ``feasible`` false and without measures.
    """
    feasible = col("feasible")
    doubled_hits = 2 * col("true_positives")
    base = flagged_rows() + col("total_positives")
    points = curve.withColumn(
        "feasible", _meets_min_precision_recall(precision, recall)
    )
    best = _select_best_point(
        points, by, ~feasible, when(feasible, ratio_sort_key(-doubled_hits, base))
    )
    measures = struct(
        *precision_recall_columns(), safe_divide(doubled_hits, base).alias("f1_value")
    )
    return best.select(
        *by,
        when(feasible, col("threshold"))
        .otherwise(FALLBACK_THRESHOLD)
        .alias("threshold"),
        "feasible",
        when(feasible, measures).alias("measures"),
    ).select(*by, "threshold", "feasible", "measures.*")


def compute_top_fraction_cutoff(
    scored: DataFrame, rate: float = TOP_RISK_RATE, by: Sequence[str] = ()
) -> DataFrame:
    """``cutoff``, the exact quantile from which scores belong to the riskiest ``rate``."""
    return compute_exact_quantile(scored, SCORE_COL, 1 - rate, by).withColumnRenamed(
        "quantile", "cutoff"
    )


def with_cutoff(
    scored: DataFrame, cutoffs: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Put each group's ``cutoff`` on its rows."""
    if not by:
        return scored.withColumn("cutoff", cutoffs.scalar())
    return scored.join(broadcast_if_small(materialize(cutoffs)), list(by)).select(
        *scored.columns, "cutoff"
    )


def flag_at_risk(
    scored: DataFrame, threshold: Column | float = AT_RISK_THRESHOLD
) -> DataFrame:
    """Add ``at_risk``: 1 if the score is at least ``threshold``, else 0."""
    return scored.withColumn("at_risk", (col(SCORE_COL) >= threshold).cast("int"))


def flag_top_fraction(
    scored: DataFrame, rate: float = TOP_RISK_RATE, by: Sequence[str] = ()
) -> DataFrame:
    """Add the exact ``cutoff`` of the riskiest ``rate``, and ``at_risk``. Ties at the cutoff are all flagged."""
    return flag_at_risk(
        with_cutoff(scored, compute_top_fraction_cutoff(scored, rate, by), by),
        col("cutoff"),
    )


def estimate_top_fraction_cutoff(
    scored: DataFrame,
    rate: float = TOP_RISK_RATE,
    by: Sequence[str] = (),
    accuracy: int = 10_000,
) -> DataFrame:
    """A score within ``1 / accuracy`` in rank of the exact cutoff, with the exact number of rows it flags."""
    cutoffs = scored.groupBy(*by).agg(
        percentile_approx(SCORE_COL, 1 - rate, accuracy).alias("cutoff")
    )
    return (
        with_cutoff(scored, cutoffs, by)
        .groupBy(*by, "cutoff")
        .agg(
            count("*").alias("row_count"),
            count_if(col(SCORE_COL) >= col("cutoff")).alias("flagged_rows"),
        )
        .select(*by, "row_count", "cutoff", "flagged_rows")
    )


def compute_at_risk_share(flagged: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """The number and proportion of rows with each value of ``at_risk``."""
    counts = flagged.groupBy(*by, "at_risk").agg(count("*").alias("row_count"))
    total = F.sum("row_count").over(Window.partitionBy(*by))
    return counts.withColumn("proportion", safe_divide(col("row_count"), total))


def current_scores(score_log: DataFrame, by: Sequence[str]) -> DataFrame:
    """Per group, the valid score of a known customer that was made last; ties go to the later log entry.

    Applied to its own result together with more of the log, it gives the same as on the whole log.
    """
    details = [
        name
        for name in ("model_name", "score_id", "scored_at", SCORE_COL)
        if name not in by
    ]
    latest = max_by(struct(*details), struct("scored_at", "score_id"))
    usable = valid_scores(score_log).dropna(subset="customer_id")
    return usable.groupBy(*by).agg(latest.alias("latest")).select(*by, "latest.*")


def build_win_back_list(
    score_log: DataFrame, customers: DataFrame, threshold: float = AT_RISK_THRESHOLD
) -> DataFrame:
    """The customers whose current score, from any model, reaches ``threshold``, with their RFM figures."""
    at_risk = current_scores(score_log, ["customer_id"]).filter(
        col(SCORE_COL) >= threshold
    )
    return at_risk.drop("score_id").join(customers.drop("churn"), "customer_id")
