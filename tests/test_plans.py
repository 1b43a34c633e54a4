"""Test the physical plan properties that jobs need to scale, such as pushdown, pruning and shuffle counts."""

import re

import pytest

from ledgerlens.catalog import all_jobs
from ledgerlens.operators import uploads, visits
from ledgerlens.runtime import materialize
from ledgerlens.sources.tables import read_category_dictionary, read_ledger, read_table
from tests.comparing import get_physical_plan

ALL_JOBS = all_jobs()


@pytest.fixture
def plan(spark, small_data):
    return lambda job_name: get_physical_plan(ALL_JOBS[job_name](spark, small_data))


def count_shuffles(plan_text: str) -> int:
    return len(re.findall(r"^\(\d+\) Exchange", plan_text, re.MULTILINE))


def test_decoded_flag_filters_are_pushed_down_to_scan(plan):
    plan_text = plan("revenue_by_country")
    for flag in (
        "is_return",
        "is_adjustment",
        "is_zero_price",
        "has_suspicious_description",
    ):
        assert f"EqualTo({flag},f)" in plan_text
    assert not re.search(
        r"ReadSchema:.*\b(description|invoice|customer_id):", plan_text
    )
    assert "EqualTo(is_adjustment,t)" in plan("bad_debt_summary")


def test_top_n_limits_are_applied_before_shuffle(plan):
    assert "TakeOrderedAndProject" in plan("high_price_lines")
    assert "row_number(), 10, Partial" in plan("top_products_by_quarter")
    assert re.search(r"rank\(.*\), 1, Partial", plan("top_product_by_month"))


@pytest.mark.parametrize(
    ("name", "aggregations", "window_levels"),
    [
        ("visit_labels", 1, 2),
        ("rolling_returns", 1, 3),
        ("rolling_purchases", 2, 3),
        ("feature_profile", 3, 4),
    ],
)
def test_features_use_single_scan_without_joins_or_python_udfs(
    plan, name, aggregations, window_levels
):
    plan_text = plan(name)
    assert plan_text.count("ReadSchema") == 1
    assert not re.search("Join|Python|Pandas", plan_text)
    assert count_shuffles(plan_text) == aggregations + window_levels
    # An explicit repartition would send a high-volume customer's rows to one task without partial aggregation.
    assert "REPARTITION" not in plan_text


def test_unused_feature_columns_are_pruned_from_scan(plan):
    assert not re.search(
        r"ReadSchema:.*\b(description|price):", plan("rolling_returns")
    )


@pytest.mark.parametrize("name", ["zero_price_descriptions"])
def test_global_aggregates_use_no_join_or_window(plan, name):
    assert not re.search("Join|Cartesian|Window", plan(name))


def test_exploding_visits_shuffles_only_large_visits(spark, small_data):
    visits_df = materialize(visits.build_visit_timeline(read_ledger(spark, small_data)))
    plan_text = get_physical_plan(
        visits.explode_visits_to_lines(visits_df, lines_per_chunk=500)
    )
    assert count_shuffles(plan_text) == 1
    assert re.search(
        r"line_count#\d+L <= 500.*line_count#\d+L > 500.*\) Exchange",
        plan_text,
        re.DOTALL,
    )


def test_latest_upload_features_use_no_range_frame(spark, small_data):
    uploads_df = read_table(spark, small_data, "scoring_uploads")
    category_dictionary = read_category_dictionary(spark, small_data)
    plan_text = get_physical_plan(
        uploads.compute_latest_features(
            uploads.compute_upload_measures(
                uploads_df, category_dictionary, max_columns=0
            )
        )
    )
    assert count_shuffles(plan_text) == 5
    assert "RangeFrame" not in plan_text
