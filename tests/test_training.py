"""Tests for model training: holdout performance, threshold selection and persisted outputs."""

from dataclasses import replace
from fractions import Fraction
from math import sqrt

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, lit, when

from ledgerlens.errors import ModelError
from ledgerlens.models import training
from ledgerlens.operators import splits
from ledgerlens.operators.customers import RFM_FEATURES
from ledgerlens.operators.features import FEATURES
from ledgerlens.operators.visits import LINE_KEY
from ledgerlens.plans import training as jobs
from tests.comparing import (
    compute_pairwise_auc,
    assert_rows_equal,
    run_reference_sql,
    to_sorted_rows,
    run_sql,
)


def compute_holdout_auc(
    scored_pdf: pd.DataFrame, label_col: str = "churn_label"
) -> float:
    holdout_pdf = scored_pdf[scored_pdf.is_test]
    return compute_pairwise_auc(holdout_pdf.churn_risk_score, holdout_pdf[label_col])


def compute_holdout_pr_curve(
    scored_pdf: pd.DataFrame,
) -> list[tuple[float, Fraction, Fraction]]:
    """Return (threshold, precision, recall) for each distinct holdout score, in ascending order."""
    holdout_pdf = scored_pdf[scored_pdf.is_test]
    scores = holdout_pdf.churn_risk_score.to_numpy()
    labels = holdout_pdf.churn_label.to_numpy()
    flagged_by_threshold = {
        threshold: labels[scores >= threshold] for threshold in np.unique(scores)
    }
    return [
        (
            threshold,
            Fraction(int(flagged_labels.sum()), len(flagged_labels)),
            Fraction(int(flagged_labels.sum()), int(labels.sum())),
        )
        for threshold, flagged_labels in flagged_by_threshold.items()
    ]


def assert_scores_every_line(result_df, data_dir) -> pd.DataFrame:
    columns = [*LINE_KEY, "churn_label"]
    assert_rows_equal(
        result_df.select(columns),
        to_sorted_rows(
            run_reference_sql("churn_feature_table", data_dir).select(columns)
        ),
    )
    scored_pdf = result_df.toPandas()
    per_label = scored_pdf.groupby("churn_label").is_test
    assert list(per_label.sum()) == [round(size / 5) for size in per_label.size()]
    assert scored_pdf.churn_risk_score.between(0, 1).all()
    return scored_pdf


def assert_flags_match_threshold(scored_pdf: pd.DataFrame, threshold: float) -> None:
    assert list(scored_pdf.threshold.unique()) == [pytest.approx(threshold, rel=1e-12)]
    assert (
        scored_pdf.at_risk == (scored_pdf.churn_risk_score >= scored_pdf.threshold)
    ).all()


def test_backtest_predicts_churn_without_temporal_leakage(spark, medium_data):
    result_df = jobs.churn_forecast_backtest(spark, medium_data)
    rfm_at_cutoff_sql = """
        SELECT customer_id, count(DISTINCT invoice) FILTER (purchase), sum(quantity * price) FILTER (purchase),
               date_sub('day', max(invoice_date) FILTER (invoice_date <= cutoff), cutoff),
               (max(invoice_date) <= cutoff)::INTEGER
        FROM (SELECT *, max(invoice_date) OVER () - INTERVAL 180 DAYS AS cutoff,
                     invoice_date <= cutoff AND is_return = 'f' AND is_zero_price = 'f'
                         AND has_suspicious_description = 'f' AS purchase
              FROM ledger_export)
        WHERE customer_id <> 'Guest' GROUP BY customer_id, cutoff HAVING bool_or(purchase)
    """
    assert_rows_equal(
        result_df.select(result_df.columns[:5]),
        to_sorted_rows(run_sql(rfm_at_cutoff_sql, medium_data)),
    )
    assert compute_holdout_auc(result_df.toPandas(), "churn") >= 0.65


def test_logistic_baseline_converges_to_minimum_loss(spark, medium_data, warehouse):
    scored_pdf = assert_scores_every_line(
        jobs.logistic_churn_baseline(spark, medium_data, warehouse.root), medium_data
    )
    assert compute_holdout_auc(scored_pdf) >= 0.75

    features_pdf = warehouse.read("churn_features").drop("churn_label").toPandas()
    train_pdf = scored_pdf[~scored_pdf.is_test].merge(features_pdf, on=list(LINE_KEY))
    x = np.column_stack(
        [train_pdf[list(FEATURES)].to_numpy(float), np.ones(len(train_pdf))]
    )
    y = train_pdf.churn_label.to_numpy()
    penalty_mask = np.array([1.0] * len(FEATURES) + [0.0])
    feature_scale = np.abs(x).max(axis=0)
    assert feature_scale.max() > 1e9

    def loss(weights):
        return (np.logaddexp(0, x @ weights) - y * (x @ weights)).sum() + (
            penalty_mask * weights**2
        ).sum() / 2

    best_weights = np.zeros(x.shape[1])
    for _ in range(100):
        probabilities = np.exp(-np.logaddexp(0, -x @ best_weights))
        hessian = (x.T * (probabilities * (1 - probabilities))) @ x + np.diag(
            penalty_mask
        )
        newton_step = np.linalg.solve(
            hessian, x.T @ (probabilities - y) + penalty_mask * best_weights
        )
        best_weights = min(
            (
                best_weights - newton_step * step_size
                for step_size in (0, 1 / 64, 1 / 8, 1 / 2, 1)
            ),
            key=loss,
        )

    fitted_model = training.load_model(warehouse.output("model")).stages[-1]
    assert loss(
        np.append(fitted_model.coefficients.toArray(), fitted_model.intercept)
    ) <= 1.05 * loss(best_weights)


def test_visit_model_generalizes_to_unseen_customers(spark, medium_data):
    result_df = jobs.visit_churn_model(spark, medium_data)
    columns = result_df.columns[:3]
    assert_rows_equal(
        result_df.select(columns),
        to_sorted_rows(
            run_reference_sql("point_in_time_features", medium_data).select(columns)
        ),
    )
    scored_pdf = result_df.toPandas()
    assert (scored_pdf.groupby("customer_id").is_test.nunique() == 1).all()
    assert scored_pdf.churn_label.isna().any()
    assert scored_pdf.churn_risk_score.between(0, 1).all()
    assert compute_holdout_auc(scored_pdf) > 0.65


@pytest.mark.parametrize(
    ("train", "settings"),
    [
        (training.train_logistic, {}),
        (training.train_boosted, {"trees": 3}),
        (training.train_random_forest, {"trees": 5}),
    ],
)
def test_model_scores_are_unchanged_by_reload_or_row_order(
    spark, warehouse, train, settings
):
    train_df = spark.range(400).selectExpr(
        "id", "id % 13 AS a", "sin(id) AS b", "int(id % 13 + 4 * cos(id) > 8) AS y"
    )
    model = train(train_df, ["a", "b"], "y", **settings)
    expected = to_sorted_rows(training.score(model, train_df))
    assert_rows_equal(
        training.score(training.save_model(model, warehouse.output("model")), train_df),
        expected,
        tolerance=0,
    )
    assert_rows_equal(
        training.score(
            train(train_df.repartition(3), ["a", "b"], "y", **settings), train_df
        ),
        expected,
    )

    single_class_model = train(
        train_df.withColumn("y", lit(0)), ["a", "b"], "y", **settings
    )
    assert (
        training.score(single_class_model, train_df)
        .where("churn_risk_score < 0.5")
        .count()
        == 400
    )
    with pytest.raises(ModelError):
        train(train_df.where("id < 0"), ["a", "b"], "y", **settings)


def make_imbalanced_training_df(spark):
    """Build 900 feature rows, about one ninth of them in the positive class."""
    feature_exprs = [
        f"float(sin(id * {n})) AS {name}" for n, name in enumerate(FEATURES, start=1)
    ]
    return spark.range(900).selectExpr(
        "id",
        *feature_exprs,
        "int(sin(id) > 0.94) AS churn_label",
        "id % 5 = 0 AS is_test",
    )


def flip_holdout_labels(split_df, label_col: str):
    return split_df.withColumn(
        label_col, when(col("is_test"), 1 - col(label_col)).otherwise(col(label_col))
    )


def test_holdout_labels_do_not_affect_random_forest(spark, warehouse):
    def train_and_score(rfm_df):
        return jobs.train_and_store_forest(rfm_df.drop("is_test"), warehouse).select(
            "customer_id", "churn_risk_score"
        )

    rfm_exprs = (
        "id % 7 AS frequency",
        "id % 11 AS monetary_value",
        "id AS recency",
        "int(id > 180) AS churn",
    )
    split_df = splits.random_split(
        spark.range(300).selectExpr("string(id) AS customer_id", *rfm_exprs),
        ["customer_id"],
    )
    assert_rows_equal(
        train_and_score(flip_holdout_labels(split_df, "churn")),
        to_sorted_rows(train_and_score(split_df)),
    )


def assert_segments_converged(result_df) -> pd.DataFrame:
    segmented_pdf = result_df.toPandas().astype({"monetary_value": float})
    log_features = np.log1p(segmented_pdf[list(RFM_FEATURES)].clip(lower=0))
    scaled_features = (
        (log_features - log_features.mean())
        / log_features.std(ddof=0).where(log_features.nunique() > 1)
    ).fillna(0)
    centroids = scaled_features.groupby(segmented_pdf.segment).mean()
    distances = np.linalg.norm(
        scaled_features.to_numpy()[:, np.newaxis] - centroids.to_numpy(), axis=2
    )
    assert list(centroids.index) == list(
        range(1, min(4, len(scaled_features.drop_duplicates())) + 1)
    )
    assert np.allclose(
        segmented_pdf.distance,
        distances[np.arange(len(scaled_features)), segmented_pdf.segment - 1],
    )
    assert (segmented_pdf.distance <= distances.min(axis=1) + 1e-9).mean() >= 0.99
    assert (
        segmented_pdf.groupby("segment").monetary_value.mean().is_monotonic_decreasing
    )
    return segmented_pdf
