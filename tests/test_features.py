"""Test categories, labels and features on inputs small enough to verify by hand."""

from datetime import datetime, timedelta
from itertools import product
from statistics import stdev
from string import ascii_lowercase

import pytest
from pyspark.sql.functions import col, lit

from ledgerlens.operators import cleaning, customers, features, timeline, visits
from ledgerlens.operators.categories import CategoryDictionary
from ledgerlens.schemas import CATEGORY_KEYWORDS_SCHEMA, INVOICE_LINES_SCHEMA
from ledgerlens.sources.tables import read_ledger, read_table
from tests.comparing import (
    assert_matches_reference_sql,
    assert_rows_equal,
    to_sorted_rows,
)
from tests.made_up import KEYWORDS, START, make_df

# The third visit comes exactly 90 days after the first, and the fourth 90 days and 23 hours after the third.
JAN_1, JAN_31, APR_1, JUL_1 = (
    datetime(2011, *parts) for parts in [(1, 1, 10), (1, 31, 10), (4, 1, 10), (7, 1, 9)]
)
INVOICE_LINE_ROWS = [
    ("I1", "10", "Red Mug", 2, JAN_1, 10, "c1", "France"),
    ("I1", "20", "White Lantern", 1, JAN_1, 20, "c1", "France"),
    ("C2", "10", "Red Mug", -1, JAN_31, 10, "c1", "France"),
    ("I3", "30", "Blue Pencil", 4, APR_1, 5, "c1", "France"),
    ("I4", "10", "Red Mug", 1, JUL_1, 8, "c1", "France"),
    ("I4", "40", "Xmas Mug", 3, JUL_1, 2, "c1", "France"),
]


@pytest.fixture(scope="module")
def ledger(spark):
    return cleaning.clean(make_df(spark, INVOICE_LINE_ROWS, INVOICE_LINES_SCHEMA))


@pytest.fixture(scope="module")
def dictionary(spark):
    return CategoryDictionary(make_df(spark, KEYWORDS, CATEGORY_KEYWORDS_SCHEMA))


@pytest.mark.parametrize("max_inline", [100, 3], ids=["inline", "joined"])
def test_categorizes_by_leftmost_whole_word_match(spark, max_inline):
    expected = [
        ("Red T-Light", "Light", "Home"),
        ("Xmas Mug", "Xmas", "Holiday"),
        ("Xmas Mug", "Xmas", "Holiday"),
        ("Heart Mirror", "Mirror", "Fashion"),
        ("Postage Mug", "Postage", "Others"),
        ("Dog Leash", "Leash", "Pet's Corner"),
        ("Unknown", "Unknown", "Others"),
        ("Unknown Thing", "Unknown", "Toys"),
        *(
            (text, None, "Others")
            for text in ["Two Mugs", "Mug_Xl", "éMug", "MUG", "YOYO", "", None]
        ),
    ]
    dictionary = CategoryDictionary(
        make_df(spark, KEYWORDS, CATEGORY_KEYWORDS_SCHEMA), max_inline
    )
    assert_rows_equal(
        dictionary.categorize(
            make_df(spark, [row[:1] for row in expected], "description string")
        ),
        expected,
    )
    assert dictionary.categories(8) == sorted({category for _, category, _ in KEYWORDS})
    assert dictionary.categories(7) is None


def test_category_defaults_to_others_without_keywords(spark):
    dictionary = CategoryDictionary(make_df(spark, [], CATEGORY_KEYWORDS_SCHEMA))
    assert_rows_equal(
        dictionary.categorize(make_df(spark, [("Mug",)], "description string")),
        [("Mug", None, "Others")],
    )


def test_only_last_line_churns_and_only_visit_churn_label_reflects_it(ledger):
    labels = (
        timeline.build_next_purchase_labels(ledger)
        .orderBy("invoice_date", "visit_line")
        .collect()
    )
    assert [line.days_to_next for line in labels] == [0, 30, 60, 90, 0, None]
    assert [line.churn_label for line in labels] == [0, 0, 0, 0, 0, 1]
    assert_rows_equal(
        visits.visit_labels(ledger).select(
            "invoice_date", "churn_label", "visit_churn_label"
        ),
        [(JAN_1, 0, 0), (JAN_31, 0, 0), (APR_1, 0, 0), (JUL_1, 0, 1)],
    )


def test_line_features_match_hand_computed_values(ledger, dictionary):
    interval_stats = (36.0, stdev([0, 30, 60, 90, 0]))
    empty_window_features = (0, 0, 0, 0, None, None, None, None, *interval_stats)
    line_features_df = features.explode_features_to_lines(
        features.build_labelled_visit_features(ledger, dictionary)
    )
    assert_rows_equal(
        line_features_df.select("invoice_date", "visit_line", *features.FEATURES),
        [
            (JAN_1, 1, *empty_window_features),
            (JAN_1, 2, *empty_window_features),
            (JAN_31, 1, 2, 2 / 3, 3, 40, None, None, 0, 0, *interval_stats),
            (APR_1, 1, 2, 2 / 3, 1.5, 20, 0, 1, 1 / 3, 1 / 3, *interval_stats),
            (JUL_1, 1, *empty_window_features),
            (JUL_1, 2, *empty_window_features),
        ],
        tolerance=1e-8,
    )


def test_category_features_with_250_categories(spark):
    words = ["K" + "".join(pair) for pair in product(ascii_lowercase, repeat=2)][:250]
    keywords = [(n, f"category {n}", word) for n, word in enumerate(words)]
    large_dictionary = CategoryDictionary(
        make_df(spark, keywords, CATEGORY_KEYWORDS_SCHEMA)
    )
    lines = [("I1", "10", word, 1, JAN_1, 1, "c1", "France") for word in words]
    lines += [
        ("I2", "10", words[0], 50, timestamp, 1, "c1", "France")
        for timestamp in (JAN_31, APR_1, JUL_1)
    ]
    rolling_df = features.compute_rolling_features(
        visits.compute_line_measures(
            cleaning.clean(make_df(spark, lines, INVOICE_LINES_SCHEMA)),
            large_dictionary,
        )
    )
    assert_rows_equal(
        rolling_df.select("invoice_date", *features.CATEGORY_FEATURES),
        [(JAN_1, 0, 0), (JAN_31, 250, 1 / 250), (APR_1, 250, 51 / 300), (JUL_1, 0, 0)],
    )


def test_long_format_category_features_match_reference_sql(spark, odd_data, dictionary):
    measures = visits.compute_line_measures(
        cleaning.exclude_guests(read_ledger(spark, odd_data)), dictionary, max_columns=0
    )
    category_mix_df = features.compute_rolling_features(measures).select(
        *visits.VISIT_KEY, *features.CATEGORY_FEATURES
    )
    assert_matches_reference_sql(category_mix_df, "rolling_category_mix", odd_data)


def test_cleaning_deduplicates_georgian_case_variants(spark):
    case_variants = [
        ("I1", "10", text, 1, JAN_1, 1, "c1", "France") for text in ("ვარდი", "ᲕᲐᲠᲓᲘ")
    ]
    assert_rows_equal(
        cleaning.clean(make_df(spark, case_variants, INVOICE_LINES_SCHEMA)).select(
            "description"
        ),
        [("Ვარდი",)],
    )


def test_rfm_counts_returns_as_activity_but_not_purchases(ledger):
    assert_rows_equal(customers.rfm(ledger), [("c1", 3, 74, 0, 0)])
    assert_rows_equal(
        customers.rfm(ledger.filter(col("invoice").isin("I1", "C2"))),
        [("c1", 1, 40, 0, 0)],
    )
    assert_rows_equal(customers.rfm(ledger.filter("is_return")), [])


def test_point_in_time_features_do_not_leak_future_data(spark, odd_data, dictionary):
    ledger_df = read_ledger(spark, odd_data)
    cutoff_filter = col("invoice_date") <= lit(str(START + timedelta(days=181))).cast(
        "timestamp_ntz"
    )
    as_of_features_df = features.point_in_time_features(
        ledger_df.filter(cutoff_filter), dictionary
    ).drop("churn_label")
    full_features_df = features.point_in_time_features(ledger_df, dictionary).drop(
        "churn_label"
    )
    assert_rows_equal(
        full_features_df.filter(cutoff_filter),
        to_sorted_rows(as_of_features_df),
        tolerance=0,
    )


def test_cleaning_is_idempotent(spark, odd_data):
    cleaned_df = cleaning.clean(read_table(spark, odd_data, "invoice_lines"))
    assert_rows_equal(cleaning.clean(cleaned_df), to_sorted_rows(cleaned_df))


def test_sanitize_zeroes_null_and_non_finite_values_and_keeps_large_values(spark):
    df = make_df(
        spark,
        [(v,) for v in (None, float("nan"), float("inf"), float("-inf"), -1e300)],
        "x double",
    )
    assert_rows_equal(features.sanitize_features(df, ["x"]), [(0.0,)] * 4 + [(-1e300,)])


def test_downcasts_numeric_columns_to_smallest_type_that_fits(spark):
    rows = [(-128, 128, -(2**31), -(2**63), 0.5, 1), (127, None, 0, 0, 1.5, 2)]
    df = make_df(spark, rows, "a long, b long, c long, d long, e double, kept long")
    downcast_df = features.downcast_numeric_columns(df, list("abcde"))
    assert [dtype for _, dtype in downcast_df.dtypes] == [
        "tinyint",
        "smallint",
        "int",
        "bigint",
        "float",
        "bigint",
    ]
    assert_rows_equal(downcast_df, rows)


def test_dropping_missing_feature_is_a_no_op():
    assert (
        features.select_features(features.LEAN_FEATURES, drop=features.NOISY_FEATURES)
        == features.LEAN_FEATURES
    )
    assert len(features.LEAN_FEATURES) == 6
