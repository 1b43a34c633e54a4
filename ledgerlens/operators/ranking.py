"""Exact running totals, quantiles and top-k rankings over groups of any size.

A window sorts each group in one task, which fails on skewed data, such as when most scores belong to one
model or all customers form a single group. Instead, rows are range-partitioned into roughly equal parts.
Each range is accumulated in its own task, starting from the totals of the preceding ranges.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    count,
    desc,
    first,
    lit,
    row_number,
    spark_partition_id,
    struct,
    xxhash64,
)

from ledgerlens.functions.numbers import as_fraction
from ledgerlens.runtime import materialize, get_rows_per_task, estimate_num_partitions

RANGE_ID_COL = "_range"


def with_range_id(
    df: DataFrame, order_by: Sequence[Column | str], row_count: int = 0
) -> DataFrame:
    """Range-partition on ``order_by`` and add each row's partition ID as `RANGE_ID_COL`.

    Spark samples the range boundaries, so they differ on every evaluation. The result is
    materialized so that all consumers and retried tasks see the same ranges. If ``row_count``
    is given, the number of partitions scales with it to keep their size bounded.
    """
    spark = df.sparkSession
    partition_args = (
        [estimate_num_partitions(spark, row_count)]
        if row_count > get_rows_per_task(spark)
        else []
    )
    return materialize(
        df.repartitionByRange(*partition_args, *order_by).withColumn(
            RANGE_ID_COL, spark_partition_id()
        )
    )


def repartition_by_range_id(df: DataFrame, partitioned_df: DataFrame) -> DataFrame:
    """Repartition ``df`` by `RANGE_ID_COL` to match ``partitioned_df``, avoiding skew from hash collisions."""
    return df.repartitionById(
        max(1, partitioned_df.rdd.getNumPartitions()), RANGE_ID_COL
    )


def with_running_totals(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[Column | str],
    measures: Sequence[str],
    agg_func: Callable[[str], Column] = F.sum,
) -> DataFrame:
    """Add ``running_<m>``, the sum up to and including the row, and ``total_<m>`` per group and measure.

    Rows should be unique on ``by`` and ``order_by``. Aggregate ties first, as they cannot be split across
    partitions. ``agg_func`` defaults to sum and may also be min or max.
    """
    partitioned_df = with_range_id(df, [*by, *order_by])

    # Seed each range with an offset row holding the total of the preceding ranges, which avoids a join.
    group_window = Window.partitionBy(*by)
    preceding_window = group_window.orderBy(RANGE_ID_COL).rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = (
        partitioned_df.groupBy(*by, RANGE_ID_COL)
        .agg(*(agg_func(m).alias(m) for m in measures))
        .select(
            *by,
            RANGE_ID_COL,
            lit(True).alias("_opening"),
            *(agg_func(m).over(group_window).alias(f"total_{m}") for m in measures),
            *(agg_func(m).over(preceding_window).alias(m) for m in measures),
        )
    )

    running_window = (
        Window.partitionBy(*by, RANGE_ID_COL)
        .orderBy(desc("_opening"), *order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        repartition_by_range_id(
            partitioned_df.unionByName(offsets, allowMissingColumns=True),
            partitioned_df,
        )
        .withColumns(
            {f"running_{m}": agg_func(m).over(running_window) for m in measures}
            | {f"total_{m}": first(f"total_{m}").over(running_window) for m in measures}
        )
        .filter(col("_opening").isNull())
        .drop("_opening", RANGE_ID_COL)
    )


def asof_join(
    left_df: DataFrame,
    right_df: DataFrame,
    by: Sequence[str],
    time_col: str,
    value_col: str,
) -> DataFrame:
    """Add ``value_col`` from the group's latest ``right_df`` row at or before each row's ``time_col``, or null.

    Timestamp ties resolve to the greatest value. Both sides are unioned and sorted instead of joined, and
    left rows are salted, so neither a large group nor a shared timestamp becomes a hot key.
    """
    salted_df = left_df.withColumn("_spread", xxhash64(*left_df.columns))
    events = salted_df.unionByName(
        right_df.select(*by, time_col, struct(time_col, value_col).alias("mark")),
        allowMissingColumns=True,
    )
    forward_filled_df = with_running_totals(
        events, by, [time_col, asc_nulls_first("_spread"), "mark"], ["mark"], F.max
    )
    return forward_filled_df.dropna(subset="_spread").select(
        *left_df.columns, col("running_mark")[value_col].alias(value_col)
    )


def compute_value_ranks(
    df: DataFrame, value_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``rows_below``, ``rows_up_to`` and ``total_rows`` for each distinct value in each group."""
    counts = df.groupBy(*by, value_col).agg(count("*").alias("rows"))
    return with_running_totals(counts, by, [value_col], ["rows"]).select(
        *by,
        value_col,
        (col("running_rows") - col("rows")).alias("rows_below"),
        col("running_rows").alias("rows_up_to"),
        "total_rows",
    )


def compute_exact_quantile(
    df: DataFrame, value_col: str, fraction: float, by: Sequence[str] = ()
) -> DataFrame:
    """Compute each group's ``quantile`` by linear interpolation at position ``fraction * (n - 1)``.

    Spark's ``percentile`` gives the same result, but holds all values of a group in one task.
    """
    numerator, denominator = as_fraction(fraction).as_integer_ratio()
    scaled_position = (col("total_rows") - 1) * numerator
    bounding_values = compute_value_ranks(
        df.dropna(subset=value_col), value_col, by
    ).filter(
        ((col("rows_below") - 1) * denominator < scaled_position)
        & (scaled_position < col("rows_up_to") * denominator)
    )
    low, high = F.min(value_col), F.max(value_col)
    weight = F.max(scaled_position % denominator) / denominator
    return bounding_values.groupBy(*by).agg(
        (low + (high - low) * weight).alias("quantile")
    )


def get_top_k(
    df: DataFrame, order_by: Sequence[Column | str], k: int, by: Sequence[str] = ()
) -> DataFrame:
    """Return the top ``k`` rows of each group, numbered in ``list_position``.

    Each task keeps only its local top ``k`` rows per group, so only those rows are shuffled.
    """
    if not by:
        df = df.orderBy(*order_by).limit(k)
    position = row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    non_key_cols = [name for name in df.columns if name not in by]
    return df.select(*by, position.alias("list_position"), *non_key_cols).filter(
        col("list_position") <= k
    )
