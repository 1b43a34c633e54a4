"""Test tree scores and Shapley values against brute-force reference implementations."""

from functools import cache
from itertools import combinations
from math import comb

import numpy as np
import pytest
from ledgerlens.operators.features import LEAN_FEATURES
from ledgerlens.plans import scoring
from ledgerlens.sources.tables import read_table
from tests.comparing import assert_rows_equal, run_reference_sql, run_sql


def compute_brute_force_shapley(
    forest: list[dict], row: dict, features: tuple[str, ...]
) -> tuple[dict, float]:
    """Return each feature's Shapley value and the base value by enumerating all feature subsets."""
    indexed_trees = [{node["node"]: node for node in tree["nodes"]} for tree in forest]

    def evaluate_subtree(nodes: dict, node_id: int, coalition: frozenset) -> float:
        node = nodes[node_id]
        if node["feature"] is None:
            return node["leaf_value"]
        children = node["left_node"], node["right_node"]
        if node["feature"] in coalition:
            return evaluate_subtree(
                nodes, children[row[node["feature"]] > node["threshold"]], coalition
            )
        return (
            sum(
                nodes[child]["cover"] * evaluate_subtree(nodes, child, coalition)
                for child in children
            )
            / node["cover"]
        )

    @cache
    def evaluate_coalition(coalition: frozenset) -> float:
        return sum(evaluate_subtree(nodes, 0, coalition) for nodes in indexed_trees)

    contributions = {
        feature: sum(
            (
                evaluate_coalition(frozenset([*subset, feature]))
                - evaluate_coalition(frozenset(subset))
            )
            / comb(len(features) - 1, size)
            for size in range(len(features))
            for subset in combinations(set(features) - {feature}, size)
        )
        / len(features)
        for feature in features
    }
    return contributions, evaluate_coalition(frozenset())


def test_attributions_match_exact_shapley_values(spark, odd_data):
    forest = run_sql("SELECT * FROM deployed_trees", odd_data).to_pylist()
    expected = []
    for row in run_reference_sql("upload_features", odd_data).to_pylist():
        contributions, base_value = compute_brute_force_shapley(
            forest, row, LEAN_FEATURES
        )
        expected += [
            (row["customer_id"], row["invoice_date"], *attribution, base_value)
            for attribution in contributions.items()
        ]
    assert_rows_equal(scoring.feature_attributions(spark, odd_data), expected)


def test_attributions_sum_to_deployed_model_margin(spark, small_data):
    per_visit = (
        scoring.feature_attributions(spark, small_data)
        .toPandas()
        .groupby(["customer_id", "invoice_date"])
    )
    margins = per_visit.contribution.sum() + per_visit.base_value.first()
    reference_scores = run_reference_sql("score_uploads", small_data).select(
        ["customer_id", "invoice_date", "churn_risk_score"]
    )
    assert_rows_equal(
        reference_scores,
        [
            (*visit_key, 1 / (1 + np.exp(-margin)))
            for visit_key, margin in margins.items()
        ],
    )


def test_attribution_summary_ranks_unused_feature_last(spark, odd_data):
    per_feature = (
        scoring.feature_attributions(spark, odd_data)
        .toPandas()
        .groupby("feature_name")
        .contribution
    )
    ranked_features = sorted(per_feature, key=lambda group: -group[1].abs().mean())
    expected = [
        (name, len(values), values.abs().mean(), values.min(), values.max(), rank)
        for rank, (name, values) in enumerate(ranked_features, start=1)
    ]
    assert_rows_equal(scoring.attribution_summary(spark, odd_data), expected)
    assert (expected[-1][0], *expected[-1][2:5]) == (LEAN_FEATURES[-1], 0, 0, 0)
