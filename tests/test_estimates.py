"""Test that approximate results match exact values within their documented error bounds."""

from math import ceil, floor

import numpy as np
import pytest

from ledgerlens.operators import evaluation
from ledgerlens.plans import audits, monitoring, sales
from tests.comparing import (
    compute_pairwise_auc,
    run_reference_sql,
    to_sorted_rows,
    run_sql,
)
from tests.made_up import make_df


@pytest.fixture(params=["medium_data", "odd_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_distinct_counts_within_error_bounds(spark, data_dir):
    exact_counts = run_sql(
        """
        SELECT date_trunc('month', invoice_date)::DATE AS month_start, country,
               count(*), count(DISTINCT customer_id), count(DISTINCT invoice)
        FROM ledger_export WHERE customer_id <> 'Guest' GROUP BY CUBE (month_start, country)
        """,
        data_dir,
    )
    for actual, expected in zip(
        to_sorted_rows(sales.approx_customers_and_orders(spark, data_dir)),
        to_sorted_rows(exact_counts),
        strict=True,
    ):
        assert actual[:3] == expected[:3]
        assert actual[3:] == pytest.approx(expected[3:], rel=0.05, abs=2)


def test_approx_outlier_thresholds_within_error_bounds(spark, data_dir):
    sales_by_product = (
        run_reference_sql("sale_lines", data_dir)
        .to_pandas()
        .groupby("stockcode")[["price", "quantity"]]
        .agg(list)
    )
    thresholds = audits.approx_outlier_limits(spark, data_dir).collect()
    assert sorted(row.stockcode for row in thresholds) == sorted(sales_by_product.index)
    for row in thresholds:
        for measure, values in sales_by_product.loc[row.stockcode].items():
            assert row.line_count == len(values)
            for estimate, quantile in [
                (row[f"median_{measure}"], 0.5),
                (row[f"p99_{measure}"], 0.99),
            ]:
                assert estimate in values
                assert sum(value < estimate for value in values) <= ceil(
                    (quantile + 0.005) * len(values)
                )
                assert sum(value <= estimate for value in values) >= floor(
                    (quantile - 0.005) * len(values)
                )


def test_approx_risk_cutoff_within_error_bounds(spark, data_dir):
    scores_by_model = (
        run_reference_sql("valid_scores", data_dir)
        .to_pandas()
        .groupby("model_name")
        .churn_risk_score
    )
    cutoffs = monitoring.approx_risk_cutoff(spark, data_dir).collect()
    assert len(cutoffs) == scores_by_model.ngroups
    for row in cutoffs:
        scores = scores_by_model.get_group(row.model_name)
        assert (row.row_count, row.flagged_rows) == (
            len(scores),
            (scores >= row.cutoff).sum(),
        )
        assert row.cutoff in set(scores)
        assert (scores < row.cutoff).sum() <= 0.951 * len(scores) + 1
        assert (scores <= row.cutoff).sum() >= 0.949 * len(scores) - 1


def test_approx_monthly_roc_auc_within_error_bounds(spark, data_dir):
    score_log = (
        run_reference_sql("valid_scores", data_dir)
        .to_pandas()
        .query("churn_label in (0, 1)")
    )
    monthly_groups = score_log.groupby(
        ["model_name", score_log.scored_at.map(lambda ts: ts.date().replace(day=1))]
    )
    auc_rows = monitoring.approx_roc_area(spark, data_dir).collect()
    assert len(auc_rows) == monthly_groups.ngroups
    for row in auc_rows:
        group = monthly_groups.get_group((row.model_name, row.month_start))
        assert (row.positives, row.positives + row.negatives) == (
            group.churn_label.sum(),
            len(group),
        )
        exact_auc = compute_pairwise_auc(group.churn_risk_score, group.churn_label)
        assert row.roc_auc_estimate == pytest.approx(exact_auc, abs=0.005)


def test_approx_roc_auc_handles_scores_too_close_for_fixed_bins(spark):
    rng = np.random.default_rng(5)
    labels = (rng.random(12_000) < 0.2).astype(int)
    scores = 0.5 + 1e-10 * np.maximum(rng.normal(labels), 0)
    scored_df = make_df(
        spark,
        zip(scores, labels, strict=True),
        "churn_risk_score double, churn_label int",
    )
    estimate = (
        evaluation.estimate_roc_auc(scored_df.repartition(6)).first().roc_auc_estimate
    )
    assert estimate == pytest.approx(
        compute_pairwise_auc(scores, labels), abs=1.5 / 400
    )
