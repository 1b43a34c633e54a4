"""Sessionization of customer lines into spells: periods of activity separated by long inactivity gaps."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, floor, lit

from ledgerlens.functions.dates import epoch_day, full_days_between
from ledgerlens.functions.numbers import line_value, sum_money
from ledgerlens.operators.visits import LABEL_DAYS


def _spell_merge_aggs() -> list[Column]:
    return [
        F.min("spell_start").alias("spell_start"),
        F.max("spell_end").alias("spell_end"),
        F.sum("line_count").alias("line_count"),
        sum_money("net_value").alias("net_value"),
    ]


def build_partial_spells(lines: DataFrame, max_gap_days: int = LABEL_DAYS) -> DataFrame:
    """Pre-aggregate lines into one partial spell per customer and bucket of ``max_gap_days + 1`` calendar days.

    A bucket is too short to contain a gap that ends a spell, so its lines can be aggregated without sorting.
    By default, even the most active customer has only about four partial spells per year.
    """
    event_time = col("invoice_date")
    partial_spells = lines.select(
        "customer_id",
        floor(epoch_day(event_time) / (max_gap_days + 1)).alias("block"),
        event_time.alias("spell_start"),
        event_time.alias("spell_end"),
        lit(1).alias("line_count"),
        line_value().alias("net_value"),
    )
    return (
        partial_spells.groupBy("customer_id", "block")
        .agg(*_spell_merge_aggs())
        .drop("block")
    )


def merge_spells(spells: DataFrame, max_gap_days: int = LABEL_DAYS) -> DataFrame:
    """Merge partial or previously merged spells that overlap or are at most ``max_gap_days`` full days apart."""
    customer_window = Window.partitionBy("customer_id").orderBy(
        "spell_start", "spell_end"
    )
    prev_max_end = F.max("spell_end").over(
        customer_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spells.withColumn(
            "after_silence",
            full_days_between(prev_max_end, col("spell_start")) > max_gap_days,
        )
        .withColumn("spell", count_if("after_silence").over(customer_window))
        .groupBy("customer_id", "spell")
        .agg(*_spell_merge_aggs())
        .drop("spell")
    )


def with_churn_flag(
    spells: DataFrame, as_of: Column, max_gap_days: int = LABEL_DAYS
) -> DataFrame:
    """Add ``churned``, true if the spell ended more than ``max_gap_days`` full days before ``as_of``."""
    return spells.withColumn(
        "churned", full_days_between(col("spell_end"), as_of) > max_gap_days
    )
