"""Isotonic calibration: map each model score to the churn rate observed for similar scores.

Fitting uses the pool adjacent violators (PAV) algorithm. Pools can be merged in any order, so each sorted
score range is first pooled in its own task. The final task for each model sees only those pools. Their rates
are distinct fractions, so ``n`` rows produce at most about ``n ** (2 / 3)`` pools.
"""

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, struct

from ledgerlens.functions.numbers import as_fraction, safe_divide
from ledgerlens.operators.evaluation import LABEL_COL, SCORE_COL, filter_labelled_scores
from ledgerlens.operators.ranking import (
    RANGE_ID_COL,
    repartition_by_range_id,
    with_range_id,
    asof_join,
)
from ledgerlens.operators.thresholds import AT_RISK_THRESHOLD


def _make_pav_function(columns: list[str]) -> Callable[[pa.Table], pa.Table]:
    def pool_adjacent_violators(points: pa.Table) -> pa.Table:
        points, pools = points.sort_by(SCORE_COL), []
        for start, (n_positives, n_rows) in enumerate(
            zip(points["positives"].to_pylist(), points["rows"].to_pylist())
        ):
            while pools and pools[-1][1] * n_rows >= n_positives * pools[-1][2]:
                start, prev_positives, prev_rows = pools.pop()
                n_positives = n_positives + prev_positives
                n_rows = n_rows + prev_rows
            pools.append((start, n_positives, n_rows))
        starts, n_positives, n_rows = map(pa.array, zip(*pools))
        return (
            points.select(columns)
            .take(starts)
            .append_column("positives", n_positives)
            .append_column("rows", n_rows)
        )

    return pool_adjacent_violators


def fit_isotonic_steps(scored_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Fit a step function per group. Each step starts at ``churn_risk_score`` and has rate ``positives / rows``."""
    count_exprs = count_if(col(LABEL_COL) == 1).alias("positives"), count("*").alias(
        "rows"
    )
    points_df = (
        filter_labelled_scores(scored_df).groupBy(*by, SCORE_COL).agg(*count_exprs)
    )
    ranges_df = with_range_id(points_df, [*by, SCORE_COL])
    pav_fn = _make_pav_function([*by, SCORE_COL])
    pooled_df = (
        repartition_by_range_id(ranges_df, ranges_df)
        .groupBy(*by, RANGE_ID_COL)
        .applyInArrow(pav_fn, points_df.schema)
    )
    return pooled_df.groupBy(*by).applyInArrow(pav_fn, points_df.schema)


def calibrate(
    scored_df: DataFrame,
    steps_df: DataFrame,
    by: Sequence[str],
    threshold: float = AT_RISK_THRESHOLD,
) -> DataFrame:
    """Add ``calibrated_score`` and ``at_risk`` using the persisted output of `fit_isotonic_steps`.

    ``at_risk`` is 1 when the calibrated score is at least ``threshold``, compared using exact arithmetic.
    Scores below the first step use that step's rate. Both columns are null for groups with no steps.
    """
    breakpoints = steps_df.select(
        *by, SCORE_COL, struct(SCORE_COL, "positives", "rows").alias("step")
    )
    lower_bounds = breakpoints.groupBy(*by).agg(
        lit(float("-inf")).alias(SCORE_COL), F.min("step").alias("step")
    )
    n_positives = col("step.positives")
    n_rows = col("step.rows")
    numerator, denominator = as_fraction(threshold).as_integer_ratio()
    return asof_join(
        scored_df, breakpoints.unionByName(lower_bounds), by, SCORE_COL, "step"
    ).select(
        *scored_df.columns,
        safe_divide(n_positives, n_rows).alias("calibrated_score"),
        (n_positives * denominator >= n_rows * numerator).cast("int").alias("at_risk"),
    )
