"""Visit-level aggregations and churn labels. A visit is all lines with the same customer and timestamp.

Lines in a visit share the same history, so features are computed once per visit and then exploded back
to line level. This reduces the input to the window functions by a factor of the typical basket size.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    count,
    explode,
    expr,
    least,
    lit,
    sequence,
    when,
    zeroifnull,
)

from ledgerlens.functions.dates import full_days_between
from ledgerlens.functions.numbers import safe_divide, sample_stddev
from ledgerlens.operators.categories import (
    OTHERS,
    STANDARD_CATEGORIES,
    CategoryDictionary,
)
from ledgerlens.operators.cleaning import split_line_amounts
from ledgerlens.operators.history import (
    CUSTOMER_COL,
    NEXT_TIME_COL,
    TIME_COL,
    previous_visit_column,
    with_adjacent_visits,
)

VISIT_KEY = (CUSTOMER_COL, TIME_COL)
LINE_KEY = (*VISIT_KEY, "visit_line")
LABEL_DAYS = 90
CATEGORY_COL = "broad_category"
MAX_CATEGORY_COLUMNS = 32

_INVOICE_KEY = (*VISIT_KEY, "invoice")
_CATEGORY_UNITS_PREFIX = "category_units_"
_LINES_PER_CHUNK = 100_000


def compute_line_measures(
    lines: DataFrame,
    dictionary: CategoryDictionary | None = None,
    max_columns: int = MAX_CATEGORY_COLUMNS,
) -> DataFrame:
    """Project each line to its customer, timestamp, invoice and additive measures.

    If ``dictionary`` has at most ``max_columns`` categories, purchased units are also pivoted into one column
    per category (see `get_category_columns`), which needs no extra shuffle. With more categories, each row
    stores its category in `CATEGORY_COL`. The wide and long formats produce the same features.
    """
    lines = split_line_amounts(lines)
    measure_exprs = {
        "line_count": "1",
        "return_lines": "if(is_return, 1, 0)",
        "units": "purchase_quantity",
        "spend": "purchase_value",
        "returned_units": "return_qty",
    }
    if dictionary:
        lines = dictionary.categorize(lines)
        if categories := dictionary.categories(max_columns):
            lines = lines.withColumn(
                "category_number", array_position(lit(categories), col(CATEGORY_COL))
            )
            for n in range(1, len(categories) + 1):
                measure_exprs[f"{_CATEGORY_UNITS_PREFIX}{n}"] = (
                    f"if(category_number = {n}, purchase_quantity, 0)"
                )
        else:
            measure_exprs[CATEGORY_COL] = CATEGORY_COL
    return lines.selectExpr(
        *_INVOICE_KEY, *(f"{sql} AS {name}" for name, sql in measure_exprs.items())
    )


def get_category_columns(measures: DataFrame) -> list[str]:
    """Return the names of the columns that hold purchased units per category."""
    return [
        name for name in measures.columns if name.startswith(_CATEGORY_UNITS_PREFIX)
    ]


def _sum_aggs(measures: DataFrame) -> list[Column]:
    return [
        expr(f"sum({name}) AS {name}")
        for name in measures.columns
        if name not in (*_INVOICE_KEY, CATEGORY_COL)
    ]


def aggregate_by_invoice(measures: DataFrame) -> DataFrame:
    """Sum measures by customer, timestamp, invoice and, if present, `CATEGORY_COL`.

    Accepts the output of `compute_line_measures` or previous results of this function.
    """
    return measures.groupBy(
        *_INVOICE_KEY, *{CATEGORY_COL}.intersection(measures.columns)
    ).agg(*_sum_aggs(measures))


def aggregate_by_visit(measures: DataFrame) -> DataFrame:
    """Sum `compute_line_measures` output per visit, with the invoice count and the first and last invoice.

    Both stages use map-side partial aggregation, so a visit with many lines or invoices does not become a
    hot key. If order metrics are not needed, drop ``invoice`` first to skip the invoice-level stage.
    """
    aggs = _sum_aggs(measures)
    if "invoice" in measures.columns:
        measures = aggregate_by_invoice(measures.drop(CATEGORY_COL))
        aggs += [
            count("*").alias("invoice_count"),
            F.min("invoice").alias("first_invoice"),
            F.max("invoice").alias("last_invoice"),
        ]
    return measures.groupBy(*VISIT_KEY).agg(*aggs)


def build_visit_timeline(lines: DataFrame) -> DataFrame:
    """Return each visit's ``line_count`` and the timestamps of the customer's previous and next visits."""
    return with_adjacent_visits(
        lines.groupBy(*VISIT_KEY).agg(count("*").alias("line_count"))
    )


def explode_visits_to_lines(
    visits: DataFrame, lines_per_chunk: int = _LINES_PER_CHUNK
) -> DataFrame:
    """Explode each visit into ``line_count`` rows, numbered by ``visit_line``.

    Only visits larger than ``lines_per_chunk`` are shuffled: they are repartitioned in chunks to avoid task skew.
    """
    chunk_start = col("_first_line")
    line_count = col("line_count")
    chunks = visits.withColumn(
        "_first_line", explode(sequence(lit(1), line_count, lit(lines_per_chunk)))
    )
    return (
        chunks.filter(line_count <= lines_per_chunk)
        .union(
            chunks.filter(line_count > lines_per_chunk).repartition(
                *VISIT_KEY, chunk_start
            )
        )
        .withColumn(
            "visit_line",
            explode(
                sequence(
                    chunk_start, least(chunk_start + lines_per_chunk - 1, line_count)
                )
            ),
        )
        .withColumn("visit_line", col("visit_line").cast("int"))
        .drop("_first_line")
    )


def churned(days_to_next: Column, label_days: int = LABEL_DAYS) -> Column:
    """Return 1 if ``days_to_next`` is null (no later activity) or exceeds ``label_days``, else 0."""
    return when(days_to_next <= label_days, 0).otherwise(1)


def with_churn_labels(visits: DataFrame, label_days: int = LABEL_DAYS) -> DataFrame:
    """Add visit-level and line-level churn labels to visits that have `NEXT_TIME_COL`.

    ``visit_churn_label`` is based on the next visit. ``churn_label`` labels the visit's first line based on
    the next line. In a multi-line visit that line has the same timestamp, so ``churn_label`` is always 0.
    """
    return (
        visits.withColumn(
            "days_to_next_visit", full_days_between(col(TIME_COL), col(NEXT_TIME_COL))
        )
        .withColumn("visit_churn_label", churned(col("days_to_next_visit"), label_days))
        .withColumn(
            "churn_label",
            when(col("line_count") == 1, col("visit_churn_label")).otherwise(0),
        )
    )


def visit_labels(lines: DataFrame, label_days: int = LABEL_DAYS) -> DataFrame:
    """Return one row per visit with both labels from `with_churn_labels`."""
    return with_churn_labels(build_visit_timeline(lines), label_days).select(
        *VISIT_KEY,
        "line_count",
        "days_to_next_visit",
        "churn_label",
        "visit_churn_label",
    )


def build_line_labels(lines: DataFrame, label_days: int = LABEL_DAYS) -> DataFrame:
    """Return each line's key with the ``churn_label`` of its visit."""
    return explode_visits_to_lines(visit_labels(lines, label_days)).select(
        *LINE_KEY, "churn_label"
    )


def compute_purchase_interval_stats(lines: DataFrame) -> DataFrame:
    """Compute the mean and sample standard deviation of each customer's line and visit intervals.

    Both interval types have the same sum, because intervals between lines in the same visit are zero.
    """
    gap_days = zeroifnull(
        full_days_between(previous_visit_column(TIME_COL), col(TIME_COL))
    )
    total_days = F.sum(gap_days)
    sum_squares = F.sum(gap_days * gap_days)
    aggs = []
    for prefix, gap_count in {
        "purchase": F.sum("line_count") - 1,
        "visit": count("*") - 1,
    }.items():
        aggs.append(safe_divide(total_days, gap_count).alias(f"{prefix}_interval_mean"))
        aggs.append(
            sample_stddev(gap_count, total_days, sum_squares).alias(
                f"{prefix}_interval_std"
            )
        )
    return build_visit_timeline(lines).groupBy(CUSTOMER_COL).agg(*aggs)


def aggregate_visit_category_quantities(
    lines: DataFrame, dictionary: CategoryDictionary
) -> DataFrame:
    """Sum purchased units per visit for each standard category. Non-standard categories map to ``Others``."""
    category = col("broad_category")
    standard_category = when(category.isin(*STANDARD_CATEGORIES), category).otherwise(
        OTHERS
    )
    unit_aggs = [
        F.sum(when(category == name, col("purchase_quantity")).otherwise(0)).alias(
            f"{name.lower()}_units"
        )
        for name in STANDARD_CATEGORIES
    ]
    categorized = dictionary.categorize(split_line_amounts(lines)).withColumn(
        "broad_category", standard_category
    )
    return categorized.groupBy(*VISIT_KEY).agg(*unit_aggs)
