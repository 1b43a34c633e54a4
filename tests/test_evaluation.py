"""Test precision-recall curves, ROC AUC and threshold selection on eight scores with hand-computed results."""

import pytest

from ledgerlens.operators import evaluation, thresholds
from tests.comparing import assert_rows_equal
from tests.made_up import make_df

SCORE_LABEL_PAIRS = [
    (0.9, 1),
    (0.8, 0),
    (0.6, 1),
    (0.6, 0),
    (0.4, 1),
    (0.3, 0),
    (0.2, 1),
    (0.1, 0),
]


@pytest.fixture(scope="module")
def scored(spark):
    return make_df(spark, SCORE_LABEL_PAIRS, "churn_risk_score double, churn_label int")


@pytest.fixture(scope="module")
def curve(scored):
    return evaluation.compute_threshold_curve(scored)


def test_tied_scores_produce_one_curve_point(curve):
    assert_rows_equal(
        evaluation.compute_precision_recall_curve(curve),
        [
            (0.1, 8, 1 / 2, 1.0),
            (0.2, 7, 4 / 7, 1.0),
            (0.3, 6, 1 / 2, 3 / 4),
            (0.4, 5, 3 / 5, 3 / 4),
            (0.6, 4, 1 / 2, 1 / 2),
            (0.8, 2, 1 / 2, 1 / 4),
            (0.9, 1, 1.0, 1 / 4),
        ],
    )


def test_roc_auc_counts_tied_pairs_as_half(curve):
    assert_rows_equal(evaluation.compute_roc_auc(curve), [(4, 4, 9.5 / 16)])


def test_roc_auc_does_not_overflow_when_pair_count_exceeds_int64(spark):
    n = 10**12
    points = [(3 * n, n, 3 * n), (n, 3 * n, 4 * n)]
    curve_df = make_df(
        spark, points, "positives long, negatives long, true_positives long"
    )
    assert_rows_equal(evaluation.compute_roc_auc(curve_df), [(4 * n, 4 * n, 0.75)])


def test_score_equal_to_threshold_is_predicted_positive(scored):
    assert_rows_equal(
        evaluation.compute_confusion_counts(scored, [0.6, 1]),
        [(0.6, 2, 2, 2, 2), (1.0, 4, 0, 4, 0)],
    )


def test_threshold_selection_returns_lowest_optimal_threshold(curve):
    assert_rows_equal(thresholds.find_threshold_at_recall(curve), [(0.6, 0.5, 0.5)])
    assert_rows_equal(
        thresholds.find_threshold_at_recall(curve, target=0.625), [(0.3, 0.5, 0.75)]
    )
    assert_rows_equal(
        thresholds.find_lowest_feasible_threshold(curve, precision=0.6),
        [(0.4, True, 0.6, 0.75)],
    )
    assert_rows_equal(
        thresholds.find_best_f1_threshold(curve), [(0.2, True, 4 / 7, 1.0, 8 / 11)]
    )


def test_threshold_selection_reports_infeasible_constraints(curve):
    assert_rows_equal(
        thresholds.find_lowest_feasible_threshold(curve, precision=0.9),
        [(0.1, False, 0.5, 1.0)],
    )
    assert_rows_equal(
        thresholds.find_best_f1_threshold(curve, precision=0.9),
        [(0.5, False, None, None, None)],
    )


def test_top_fraction_cutoff_uses_interpolated_quantile(scored):
    flagged_df = thresholds.flag_top_fraction(scored)
    assert_rows_equal(
        flagged_df,
        [
            (score, label, 0.865, int(score == 0.9))
            for score, label in SCORE_LABEL_PAIRS
        ],
    )
    assert_rows_equal(
        thresholds.compute_at_risk_share(flagged_df), [(0, 7, 7 / 8), (1, 1, 1 / 8)]
    )
