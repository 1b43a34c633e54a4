"""Sketch-based approximations for ledgers where exact distinct counts and quantiles are too expensive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
    xxhash64,
)

from ledgerlens.functions.dates import period_start
from ledgerlens.operators.cleaning import exclude_guests, filter_valid_transactions


def estimate_distinct_customers_and_orders(
    ledger: DataFrame, lg_config_k: int = 14
) -> DataFrame:
    """Distinct registered customers and invoices per month, per country, per both and overall.

    Each line enters one HyperLogLog sketch per measure, and the subtotals merge those sketches. The
    standard error is about ``1.04 / sqrt(2 ** sketch_bits)``, which is 0.8% by default.
    """
    source_cols = {"customer_estimate": "customer_id", "order_estimate": "invoice"}
    base_sketches = (
        exclude_guests(ledger)
        .groupBy(period_start("invoice_date", "month").alias("month_start"), "country")
        .agg(
            count("*").alias("line_count"),
            # Hash first so that empty strings are counted; the sketch would otherwise skip them.
            *(
                hll_sketch_agg(xxhash64(col), lg_config_k).alias(name)
                for name, col in source_cols.items()
            ),
        )
    )
    return base_sketches.cube("month_start", "country").agg(
        F.sum("line_count").alias("line_count"),
        *(hll_sketch_estimate(hll_union_agg(name)).alias(name) for name in source_cols),
    )


def estimate_outlier_thresholds(ledger: DataFrame, accuracy: int = 1_000) -> DataFrame:
    """Estimate median and p99 price and quantity per stock code, with relative rank error ``1 / accuracy``."""
    percentile_aggs = [
        percentile_approx(measure, [0.5, 0.99], accuracy)[index].alias(
            f"{stat}_{measure}"
        )
        for measure in ("price", "quantity")
        for index, stat in enumerate(("median", "p99"))
    ]
    return (
        filter_valid_transactions(ledger)
        .groupBy("stockcode")
        .agg(count("*").alias("line_count"), *percentile_aggs)
    )
