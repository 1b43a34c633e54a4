"""Test column expressions against plain Python reference results."""

from datetime import date, datetime
from decimal import Decimal
from fractions import Fraction
from itertools import product

import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql.functions import col, dense_rank

from ledgerlens.functions.dates import full_days_between
from ledgerlens.functions.flags import decode_flag, encode_flag
from ledgerlens.functions.numbers import ratio_sort_key
from ledgerlens.functions.text import has_word, title_case
from tests.comparing import assert_rows_equal
from tests.made_up import make_df


def assert_expression_results(spark, expression, expected: dict):
    input_df = make_df(spark, [(text,) for text in expected], "text string")
    assert_rows_equal(
        input_df.select("text", expression.alias("result")), expected.items()
    )


def test_title_case_capitalizes_after_any_separator(spark):
    expected = {
        "RED T-LIGHT": "Red T-Light",
        "baker's two-TONE 3D": "Baker'S Two-Tone 3d",
        "???missing": "???Missing",
        "  tab\tand\nbreak_x ": "  Tab\tAnd\nBreak_X ",
        "a| b|c |  d": "A| B|C |  D",
        "ÉCRU ЛЕСНОЙ 小mug": "Écru Лесной 小mug",
        "$1 \\n": "$1 \\N",
        "écru CAFÉS лесной": "Écru Cafés Лесной",
        "ǆem AⒷ": "Ǆem AⒷ",
        "": "",
        None: None,
    }
    assert_expression_results(spark, title_case("text"), expected)


@settings(max_examples=8, deadline=None, database=None)
@given(st.lists(st.text("aBzვᲕაᲐǆǅǄⒷⓑÉéжЖ𐐀𐐨小19² |-'_\t\n\r ́😀$\\"), min_size=50))
def test_title_case_matches_regex_reference_and_is_idempotent(spark, texts):
    def capitalize_match(match):
        return match[0][0].upper() + match[0][1:].lower()

    expected = {
        text: regex.sub(r"[\p{L}\p{N}]+", capitalize_match, text) for text in texts
    }
    assert_expression_results(spark, title_case("text"), expected)
    assert_expression_results(spark, title_case(title_case("text")), expected)


def test_has_word_requires_case_sensitive_whole_word_match(spark):
    matches = ["Wet", "Very Wet", "Wet\n", "Box_Wet", "😀Wet", "Wetland Wet"]
    non_matches = ["Wetland", "wet", "WET", "ÉWet", "𐐀Wet", "Wet2", ""]
    assert_expression_results(
        spark,
        has_word("text", ["Wet", "Found"]),
        dict.fromkeys(matches, True) | dict.fromkeys(non_matches, False),
    )


def test_decode_flag_requires_exact_match(spark):
    invalid_flags = dict.fromkeys(["T", "true", "No", " t", "", None])
    assert_expression_results(
        spark, decode_flag(col("text")), {"t": True, "f": False} | invalid_flags
    )
    assert_expression_results(
        spark,
        encode_flag(decode_flag(col("text"))),
        {"t": "t", "f": "f"} | invalid_flags,
    )


def test_full_days_between_counts_elapsed_days_and_ignores_dst(spark):
    cases = [
        (datetime(2023, 1, 1, 23), datetime(2023, 1, 2, 1), 0),
        (datetime(2023, 3, 12, 2, 30), datetime(2023, 3, 13, 2, 30), 1),
        (datetime(2023, 11, 4, 12), datetime(2023, 11, 5, 11, 59, 59, 999999), 0),
        (datetime(1, 1, 1), datetime(9999, 12, 31), 3652058),
    ]
    timestamps_df = make_df(
        spark, [case[:2] for case in cases], "a timestamp_ntz, b timestamp_ntz"
    )
    assert_rows_equal(
        timestamps_df.withColumn("days", full_days_between(col("a"), col("b"))), cases
    )


def test_ratio_sort_key_matches_exact_fraction_ordering(spark):
    numerators = [
        Decimal(text)
        for text in (
            "0",
            "0.1",
            "0.3",
            "-0.1",
            "-0.3",
            "7",
            "1e15",
            "999999999999999",
            "1e24",
        )
    ]
    pairs = list(product(numerators, [1, 3, 30, 90, 10**15, 10**15 + 1]))
    ratios = sorted({Fraction(a) / b for a, b in pairs})
    rank = dense_rank().over(Window.orderBy(ratio_sort_key(col("a"), col("b"))))
    ranked_df = make_df(spark, pairs, "a decimal(38,3), b long").withColumn(
        "rank", rank
    )
    assert_rows_equal(
        ranked_df, [(a, b, ratios.index(Fraction(a) / b) + 1) for a, b in pairs]
    )
