"""Per-customer line timelines, with sequence numbers and previous and next timestamps.

Every line must have a non-null customer and timestamp, which the ledger guarantees.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    first,
    lag,
    lead,
    max_by,
    row_number,
    when,
    zeroifnull,
)

from ledgerlens.functions.dates import full_days_between
from ledgerlens.operators.history import CUSTOMER_COL, TIME_COL
from ledgerlens.operators.ranking import (
    RANGE_ID_COL,
    repartition_by_range_id,
    with_range_id,
)
from ledgerlens.operators.visits import LABEL_DAYS, LINE_KEY, churned
from ledgerlens.runtime import broadcast_if_small

# Secondary sort columns for lines with the same timestamp.
TIE_BREAKERS = ("invoice", "stockcode", "description", "quantity", "price", "country")


def _compute_range_boundary_context(ranges: DataFrame) -> DataFrame:
    """Compute row offsets and boundary timestamps for customers whose lines span multiple ranges.

    Only a range's first and last customer can cross a boundary, so there are at most two rows per range.
    """
    max_rows = 2 * ranges.rdd.getNumPartitions()
    boundary_customers = ranges.groupBy(RANGE_ID_COL).agg(
        explode(array(F.min(CUSTOMER_COL), F.max(CUSTOMER_COL))).alias(CUSTOMER_COL)
    )
    range_stats = (
        ranges.join(
            broadcast_if_small(boundary_customers, at_most=max_rows),
            [CUSTOMER_COL, RANGE_ID_COL],
            "left_semi",
        )
        .groupBy(CUSTOMER_COL, RANGE_ID_COL, TIME_COL)
        .count()
        .groupBy(CUSTOMER_COL, RANGE_ID_COL)
        .agg(
            F.sum("count").alias("lines"),
            F.min(TIME_COL).alias("first_time"),
            F.max(TIME_COL).alias("last_time"),
            max_by("count", TIME_COL).alias("last_visit_lines"),
        )
        .repartition(CUSTOMER_COL)
    )
    customer_window = Window.partitionBy(CUSTOMER_COL).orderBy(RANGE_ID_COL)
    open_visit_lines = F.sum("last_visit_lines").over(
        Window.partitionBy(CUSTOMER_COL, "last_time").orderBy(RANGE_ID_COL)
    )
    boundary_context = (
        range_stats.withColumn("open_visit_lines", open_visit_lines)
        .select(
            CUSTOMER_COL,
            RANGE_ID_COL,
            (F.sum("lines").over(customer_window) - col("lines")).alias(
                "_lines_before"
            ),
            lag("open_visit_lines")
            .over(customer_window)
            .alias("_lines_at_time_before"),
            F.min("first_time").over(customer_window).alias("_first_time"),
            lag("last_time").over(customer_window).alias("_time_before"),
            lead("first_time").over(customer_window).alias("_time_after"),
        )
        .dropna(how="all", subset=["_time_before", "_time_after"])
    )
    return broadcast_if_small(boundary_context, at_most=max_rows)


def with_line_sequence(
    lines: DataFrame, detail_cols: Sequence[str] = TIE_BREAKERS[:2]
) -> DataFrame:
    """Number the lines per customer (``line_seq``) and per visit (``visit_line``).

    Also adds ``first_purchase_date``, ``prev_purchase_date`` and ``next_purchase_date``. ``detail_cols`` is
    the prefix of `TIE_BREAKERS` to keep; lines that tie on these columns are interchangeable in the result.

    To avoid skew, lines are split into equally sized sorted ranges, even within a large customer, visit or
    invoice. Each range is numbered in its own task, then offset by the row counts of the preceding ranges.
    """
    output_cols = [CUSTOMER_COL, TIME_COL, *detail_cols]
    # The hash lets a range boundary fall between tied lines without shuffling their string columns.
    projected = lines.select(*output_cols, F.hash(*TIE_BREAKERS).alias("_rest"))
    ranges = with_range_id(projected, projected.columns, lines.count()).drop("_rest")
    range_window = Window.partitionBy(CUSTOMER_COL, RANGE_ID_COL).orderBy(
        TIME_COL, *detail_cols
    )
    visit_window = Window.partitionBy(CUSTOMER_COL, RANGE_ID_COL, TIME_COL).orderBy(
        "line_seq"
    )
    with_context = repartition_by_range_id(ranges, ranges).join(
        _compute_range_boundary_context(ranges), [CUSTOMER_COL, RANGE_ID_COL], "left"
    )
    sequenced = with_context.withColumns(
        {
            "line_seq": zeroifnull("_lines_before") + row_number().over(range_window),
            "first_purchase_date": coalesce(
                "_first_time", first(TIME_COL).over(range_window)
            ),
            "prev_purchase_date": coalesce(
                lag(TIME_COL).over(range_window), "_time_before"
            ),
            "next_purchase_date": coalesce(
                lead(TIME_COL).over(range_window), "_time_after"
            ),
        }
    )
    visit_spans_ranges = col(TIME_COL) == col("_time_before")
    visit_line = when(visit_spans_ranges, col("_lines_at_time_before")).otherwise(
        0
    ) + row_number().over(visit_window)
    return sequenced.select(
        *output_cols,
        "line_seq",
        visit_line.cast("int").alias("visit_line"),
        "first_purchase_date",
        "prev_purchase_date",
        "next_purchase_date",
    )


def build_customer_timeline(lines: DataFrame) -> DataFrame:
    """Return each line with the customer's tenure and the days since their previous line."""
    return with_line_sequence(lines).select(
        CUSTOMER_COL,
        "line_seq",
        TIME_COL,
        "invoice",
        "stockcode",
        full_days_between(col("first_purchase_date"), col(TIME_COL)).alias(
            "tenure_days"
        ),
        "prev_purchase_date",
        full_days_between(col("prev_purchase_date"), col(TIME_COL)).alias(
            "days_since_prev"
        ),
    )


def build_next_purchase_labels(
    lines: DataFrame, label_days: int = LABEL_DAYS
) -> DataFrame:
    """Assign each line a churn label based on the days until the customer's next line."""
    days_to_next = full_days_between(col(TIME_COL), col("next_purchase_date"))
    return with_line_sequence(lines).select(
        *LINE_KEY,
        "invoice",
        "stockcode",
        "next_purchase_date",
        days_to_next.alias("days_to_next"),
        churned(days_to_next, label_days).alias("churn_label"),
    )
