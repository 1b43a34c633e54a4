"""Test reports against hand-computed results on small synthetic ledgers."""

from datetime import date, datetime
from decimal import Decimal

from ledgerlens.operators import baskets, cleaning, customers, evaluation, quality
from ledgerlens.schemas import INVOICE_LINES_SCHEMA
from ledgerlens.sources.tables import read_ledger
from tests.comparing import assert_matches_reference_sql, assert_rows_equal
from tests.made_up import make_df


def make_invoice_line(
    invoice,
    customer_id="c1",
    invoice_date="2024-01-10 10:00",
    quantity=1,
    price=1,
    code="10",
    description="Mug",
    country="Peru",
):
    return (
        invoice,
        code,
        description,
        quantity,
        datetime.fromisoformat(invoice_date),
        Decimal(price),
        customer_id,
        country,
    )


def make_ledger_df(spark, *lines):
    return cleaning.flag_transactions(make_df(spark, lines, INVOICE_LINES_SCHEMA))


def test_top_clv_bracket_includes_ties_at_cutoff(spark):
    spend_by_customer = {"a": 90, "b": 60, "c": 60, "Guest": 900} | {
        f"small{n}": 30 for n in range(17)
    }
    clv_df = customers.customer_lifetime_value(
        make_ledger_df(
            spark,
            *(make_invoice_line(c, c, price=p) for c, p in spend_by_customer.items()),
        )
    )
    assert_rows_equal(
        customers.top_clv_bracket(clv_df),
        [("a", 1, 90, 90), ("b", 2, 60, 60), ("c", 2, 60, 60)],
    )
    top_customers_df = customers.top_clv_customers(clv_df, k=3).select(
        "list_position", "customer_id", "clv"
    )
    assert_rows_equal(top_customers_df, [(1, "Guest", 900), (2, "a", 90), (3, "b", 60)])


def test_usual_price_is_lower_median_for_even_sale_count(spark):
    prices = ["0.2", 2, 2, 2, 2, 3, 3, 3, 19, 20]
    ledger_df = make_ledger_df(
        spark,
        *(make_invoice_line(f"I{n}", price=price) for n, price in enumerate(prices)),
    )
    assert_rows_equal(
        quality.find_price_outliers(ledger_df).select("usual_price", "price_ratio"),
        [(2, 0.1), (2, 10.0)],
    )


def test_cohort_retention_starts_at_first_purchase_month(spark):
    purchases = [
        ("a", "2023-12-31"),
        ("b", "2023-12-01"),
        ("a", "2024-02-01"),
        ("a", "2024-02-29"),
        ("c", "2024-02-10"),
    ]
    ledger_df = make_ledger_df(
        spark,
        *(make_invoice_line(day, customer_id, day) for customer_id, day in purchases),
    )
    expected = [
        (date(2023, 12, 1), 0, 2, 2, 1.0),
        (date(2023, 12, 1), 2, 1, 2, 0.5),
        (date(2024, 2, 1), 0, 1, 1, 1.0),
    ]
    assert_rows_equal(customers.compute_cohort_retention(ledger_df), expected)


def test_tied_customers_share_rfm_score(spark):
    rows = [
        ("a", 1, 10, 200, 1),
        ("b", 1, 10, 200, 1),
        ("c", 1, 20, 50, 0),
        ("d", 2, 20, 10, 0),
        ("e", 9, 40, 0, 0),
    ]
    schema = "customer_id string, frequency long, monetary_value decimal(38,3), recency long, churn int"
    expected = [
        (1, 1, 1, 2, 2, 20, 0.2),
        (3, 1, 3, 1, 0, 20, 0.2),
        (4, 4, 3, 1, 0, 20, 0.2),
        (5, 5, 5, 1, 0, 40, 0.4),
    ]
    assert_rows_equal(
        customers.aggregate_revenue_by_rfm_segment(make_df(spark, rows, schema)),
        expected,
    )


def test_co_purchases_and_resulting_recommendations(spark):
    orders = {
        ("I1", "x"): "aab",
        ("I2", "y"): "abc",
        ("I3", "z"): "a",
        ("I4", "Guest"): "d",
    }
    ledger_df = make_ledger_df(
        spark,
        *(
            make_invoice_line(*order, code=code)
            for order, codes in orders.items()
            for code in codes
        ),
    )
    co_purchases_df = baskets.find_bought_together(ledger_df)
    assert_rows_equal(
        co_purchases_df.filter("stockcode = 'a'"),
        [("a", 1, "b", 2, 2 / 3, 4 / 3), ("a", 2, "c", 1, 1 / 3, 4 / 3)],
    )
    recommendations_df = baskets.recommend_products(
        make_df(spark, ["x", "y", "z"], "customer_id string"),
        ledger_df,
        co_purchases_df,
    )
    assert_rows_equal(
        recommendations_df,
        [("x", 1, "c", 2), ("y", 1, None, None), ("z", 1, "b", 2), ("z", 2, "c", 1)],
    )


def test_co_purchases_are_exact_when_orders_span_multiple_chunks(spark, small_data):
    co_purchases_df = baskets.find_bought_together(
        read_ledger(spark, small_data), chunk_codes=6
    )
    assert_matches_reference_sql(
        co_purchases_df, "products_bought_together", small_data
    )


def test_calibration_curve_matches_hand_computed_bins(spark):
    rows = [(0.0, 0), (0.05, 1), (0.95, 0), (1.0, 1), (0.9, 1)]
    bins_df = evaluation.compute_calibration_curve(
        make_df(spark, rows, "churn_risk_score double, churn_label int")
    )
    assert_rows_equal(
        bins_df.select("row_count", "mean_score", "churn_rate"),
        [(2, 0.025, 0.5), (3, 0.95, 2 / 3)],
    )
