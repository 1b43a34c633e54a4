"""Test that product pairs and recommendations are aggregated within partitions instead of shuffled row by row."""

import re
from collections import Counter
from itertools import product

from ledgerlens.operators import baskets
from ledgerlens.schemas import FLAG_COLUMNS
from tests.comparing import assert_rows_equal, get_physical_plan
from tests.made_up import make_df


def make_sales_df(spark, rows):
    lines_df = make_df(
        spark, rows, "invoice string, customer_id string, stockcode string"
    )
    return lines_df.selectExpr(
        "*", "1 AS quantity", *(f"false AS {flag}" for flag in FLAG_COLUMNS)
    )


def test_pair_counts_are_preaggregated_and_correct_with_small_batches(spark):
    orders = [[1, 2, 3], [], [2, 3], [3], [1, 2, 3, 2**31 - 1]] * 20
    baskets_df = make_df(
        spark,
        [(codes, codes) for codes in orders],
        "visitors array<int>, codes array<int>",
    ).coalesce(1)
    expected = Counter(
        pair for codes in orders for pair in product(codes, codes) if pair[0] != pair[1]
    )
    assert baskets._count_pairs(baskets_df).count() == 4
    pair_counts_df = baskets._top_partner_candidates(
        baskets._count_pairs(baskets_df, pairs_at_once=7), k=10
    )
    assert_rows_equal(
        pair_counts_df, [(*pair, count) for pair, count in expected.items()]
    )


def test_large_order_promotes_runner_up_to_top_partner(spark):
    orders = {"I1": "az", "I2": "az", "I3": "ay", "I4": "abcdefy", None: "az"}
    ledger_df = make_sales_df(
        spark,
        [
            (invoice, "x", code)
            for invoice, codes in orders.items()
            for code in [*codes, None]
        ],
    )
    partners_df = baskets.find_bought_together(ledger_df, k=1, chunk_codes=3)
    assert_rows_equal(
        partners_df.filter("stockcode = 'a'"), [("a", 1, "y", 2, 2 / 5, 4 / 5)]
    )


def test_recommendations_are_aggregated_and_ranked_without_shuffling_by_stockcode(
    spark,
):
    ledger_df = make_sales_df(
        spark, [("I1", "x", "a"), ("I1", "x", "b"), ("I2", "x", "d")]
    )
    partner_rows = [("a", "b", 5), ("a", "c", 2), ("b", "c", 1), ("b", "d", 9)]
    partners_df = make_df(
        spark,
        partner_rows,
        "stockcode string, partner_stockcode string, shared_orders long",
    )
    recommendations_df = baskets.recommend_products(
        make_df(spark, ["x"], "customer_id string"), ledger_df, partners_df
    )
    assert not re.search(
        r"hashpartitioning\([^)]*stockcode", get_physical_plan(recommendations_df)
    )
    assert_rows_equal(recommendations_df, [("x", 1, "c", 3)])
