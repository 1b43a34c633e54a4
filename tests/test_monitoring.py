"""Tests for isotonic score calibration and the feature drift report."""

from bisect import bisect_right
from fractions import Fraction
from itertools import accumulate
from math import log

import pytest

from ledgerlens.operators import drift
from ledgerlens.plans import monitoring, scoring
from tests.comparing import assert_rows_equal, run_reference_sql
from tests.made_up import make_df


def isotonic_fit(labelled_scores: list[tuple[float, int]]) -> dict[float, Fraction]:
    """Fit an isotonic regression by repeatedly pooling the prefix of sorted scores with the lowest mean label."""
    scores, fit = sorted({score for score, _ in labelled_scores}), {}
    while scores:
        label_groups = [
            [label for score, label in labelled_scores if score == distinct_score]
            for distinct_score in scores
        ]
        prefix_means = list(
            map(
                Fraction,
                accumulate(map(sum, label_groups)),
                accumulate(map(len, label_groups)),
            )
        )
        block_size = prefix_means.index(min(prefix_means)) + 1
        fit, scores = (
            fit | dict.fromkeys(scores[:block_size], min(prefix_means)),
            scores[block_size:],
        )
    return fit


@pytest.mark.usefixtures("many_ranges")
def test_calibrated_scores_match_isotonic_fit(spark, odd_data):
    score_rows = run_reference_sql("valid_scores", odd_data).to_pylist()
    expected = []
    for model_name in {row["model_name"] for row in score_rows}:
        model_rows = [
            tuple(row.values()) for row in score_rows if row["model_name"] == model_name
        ]
        fit = isotonic_fit(
            [(score, label) for *_, score, label in model_rows if label in (0, 1)]
        )
        boundaries = sorted(fit)
        for score_id, _, customer_id, _, score, _ in model_rows:
            churn_rate = fit[boundaries[max(bisect_right(boundaries, score) - 1, 0)]]
            expected.append(
                (
                    score_id,
                    model_name,
                    customer_id,
                    score,
                    float(churn_rate),
                    int(churn_rate >= Fraction(3, 5)),
                )
            )
    assert_rows_equal(monitoring.calibrated_churn_scores(spark, odd_data), expected)


def test_empty_score_log_yields_no_calibrated_scores(spark, empty_data):
    assert_rows_equal(monitoring.calibrated_churn_scores(spark, empty_data), [])


def test_feature_drift_matches_hand_computed_values(spark):
    schema = "same double, moved double, missing double"
    training_df = make_df(spark, [(1.0, 1.0, 1.0), (2.0, 2.0, float("inf"))], schema)
    uploads_df = make_df(spark, [(1.0, 2.0, None), (2.0, 2.0, float("nan"))], schema)
    expected_psi = (0.0001 - 0.5) * log(0.0001 / 0.5) + 0.5 * log(2)
    assert_rows_equal(
        drift.compute_feature_drift(training_df, uploads_df, training_df.columns),
        [
            ("same", 2, 2, 1.5, 1.5, 0.0, False),
            ("moved", 2, 2, 1.5, 2.0, expected_psi, True),
            ("missing", 1, 0, 1.0, None, None, None),
        ],
    )


def test_feature_drift_marks_retraining_as_due(spark, odd_data, warehouse, caplog):
    drift_df = scoring.feature_drift(spark, odd_data, warehouse.root)
    drifted_features = sorted(
        row.feature_name for row in drift_df.collect() if row.drifted
    )
    assert tuple(warehouse.read("retraining").first()) == (True, drifted_features)
    assert "Retraining is due" in caplog.text
