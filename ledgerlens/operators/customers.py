"""Customer metrics: recency, frequency and monetary value (RFM), lifetime value and rankings based on them.

All of them start with a per-customer aggregation. Map-side partial aggregation prevents the guest
account and wholesale buyers from becoming hot keys.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    call_function,
    col,
    count,
    count_distinct,
    desc,
    greatest,
    lit,
    months_between,
    size,
    struct,
    when,
)

from ledgerlens.functions.dates import days, period_start, full_days_between
from ledgerlens.functions.flags import is_unflagged
from ledgerlens.functions.numbers import (
    as_fraction,
    to_money,
    safe_divide,
    ratio_sort_key,
    sum_money,
    row_value,
)
from ledgerlens.operators.cleaning import exclude_guests, filter_valid_transactions
from ledgerlens.operators.ranking import get_top_k, compute_value_ranks
from ledgerlens.operators.sales import aggregate_orders, aggregate_sales
from ledgerlens.runtime import broadcast_if_small, materialize

CHURN_DAYS = 180
MIN_LIFESPAN_DAYS = 30
RFM_FEATURES = ("frequency", "monetary_value", "recency")


def is_rfm_purchase() -> Column:
    """Return whether a line counts toward frequency and monetary value. Other lines still count as activity."""
    return is_unflagged(["is_return", "is_zero_price", "has_suspicious_description"])


def latest_time(df: DataFrame, time_col: str = "invoice_date") -> Column:
    """Return the latest timestamp as a scalar subquery, used instead of the current date for reproducibility."""
    return df.agg(F.max(time_col)).scalar()


def with_recency(
    customers: DataFrame, as_of: Column, churn_days: int = CHURN_DAYS
) -> DataFrame:
    """Add ``recency``, the days from ``last_purchase_date`` to ``as_of``, and the derived ``churn`` label."""
    return customers.withColumn(
        "recency", full_days_between(col("last_purchase_date"), as_of)
    ).withColumn("churn", (col("recency") > churn_days).cast("int"))


def recency_churn(ledger: DataFrame, churn_days: int = CHURN_DAYS) -> DataFrame:
    """Each registered customer's last activity of any kind, and whether it is too long ago."""
    last_activity = (
        exclude_guests(ledger)
        .groupBy("customer_id")
        .agg(F.max("invoice_date").alias("last_purchase_date"))
    )
    labelled = with_recency(last_activity, latest_time(ledger), churn_days)
    return labelled.withColumnRenamed("recency", "days_since_last_purchase")


def _summarize_purchases(
    ledger: DataFrame, known: Column, *extra_aggs: Column
) -> DataFrame:
    """Aggregate frequency, monetary value and last activity over ``known`` lines, for customers with a purchase."""
    is_purchase = known & is_rfm_purchase()
    lines = ledger.select(
        "customer_id",
        "invoice_date",
        is_purchase.alias("purchase"),
        when(is_purchase, col("invoice")).alias("invoice"),
        when(is_purchase, row_value(ledger)).alias("value"),
        when(known, col("invoice_date")).alias("known_date"),
    )
    summary = lines.groupBy("customer_id").agg(
        count_distinct("invoice").alias("frequency"),
        sum_money("value").alias("monetary_value"),
        F.max("known_date").alias("last_purchase_date"),
        bool_or("purchase").alias("has_purchase"),
        *extra_aggs,
    )
    return summary.filter("has_purchase")


def rfm(
    ledger: DataFrame, churn_days: int = CHURN_DAYS, *, with_guests: bool = False
) -> DataFrame:
    """Compute recency, frequency, monetary value and the churn label for every customer with a purchase.

    ``with_guests`` includes all unregistered buyers as a single customer.
    """
    summary = _summarize_purchases(
        ledger if with_guests else exclude_guests(ledger), known=lit(True)
    )
    return with_recency(summary, latest_time(ledger), churn_days).select(
        "customer_id", *RFM_FEATURES, "churn"
    )


def rfm_before_cutoff(ledger: DataFrame, horizon_days: int = CHURN_DAYS) -> DataFrame:
    """Compute `rfm` as of ``horizon_days`` before the latest timestamp; ``churn`` means no activity after that cutoff.

    Unlike in `rfm`, the label is not derived from recency, which avoids target leakage.
    """
    cutoff = latest_time(ledger) - days(horizon_days)
    summary = _summarize_purchases(
        exclude_guests(ledger),
        col("invoice_date") <= cutoff,
        F.max("invoice_date").alias("last_seen"),
    )
    churn = (col("last_seen") == col("last_purchase_date")).cast("int")
    return with_recency(summary, cutoff).select(
        "customer_id", *RFM_FEATURES, churn.alias("churn")
    )


def activity_totals(ledger: DataFrame) -> DataFrame:
    """Compute each customer's frequency, monetary value and last purchase date; guest frequency is 0.

    Unlike `rfm`, this works on streaming DataFrames, which support deduplication but not distinct counts.
    """
    orders = (
        exclude_guests(ledger)
        .filter(is_rfm_purchase())
        .select("customer_id", "invoice")
        .distinct()
    )
    lines = ledger.select(
        "customer_id",
        "invoice_date",
        when(is_rfm_purchase(), row_value(ledger)).alias("value"),
    )
    return (
        lines.unionByName(orders, allowMissingColumns=True)
        .groupBy("customer_id")
        .agg(
            count("invoice").alias("frequency"),
            sum_money("value").alias("monetary_value"),
            F.max("invoice_date").alias("last_purchase_date"),
        )
    )


def top_rfm_customers(ledger: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` customers by monetary value, treating all guests as one customer."""
    return get_top_k(
        rfm(ledger, with_guests=True).drop("churn"),
        [desc("monetary_value"), "customer_id"],
        k,
    )


def top_customers_by_orders(ledger: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` registered customers who placed the most orders."""
    customers = aggregate_orders(exclude_guests(ledger), ["customer_id"])
    return get_top_k(customers, [desc("order_count"), "customer_id"], k)


def customer_lifetime_value(
    ledger: DataFrame, min_lifespan_days: int = MIN_LIFESPAN_DAYS
) -> DataFrame:
    """Each customer's revenue per day, carried over the mean lifespan of registered customers.

    The floor on the lifespan keeps a single order from looking like a daily habit.
    """
    sales = filter_valid_transactions(ledger)
    lifespan = greatest(
        full_days_between(F.min("invoice_date"), F.max("invoice_date")),
        lit(min_lifespan_days),
    )
    customers = materialize(
        sales.groupBy("customer_id").agg(
            sum_money(row_value(sales)).alias("revenue"),
            count_distinct("invoice").alias("order_count"),
            lifespan.alias("lifespan_days"),
        )
    )
    avg_lifespan = exclude_guests(customers).agg(avg("lifespan_days")).scalar()
    return customers.select(
        "customer_id",
        "revenue",
        "order_count",
        safe_divide(col("revenue"), col("order_count")).alias("avg_order_value"),
        "lifespan_days",
        (safe_divide(col("revenue"), col("lifespan_days")) * avg_lifespan).alias("clv"),
    )


def top_clv_customers(lifetime_values: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` customers by lifetime value, treating all guests as one customer."""
    return get_top_k(lifetime_values, [desc("clv"), "customer_id"], k)


def top_clv_bracket(lifetime_values: DataFrame, fraction: float = 0.1) -> DataFrame:
    """The registered customers ranked within the top ``fraction`` by lifetime value, with all ties."""
    customers = materialize(
        exclude_guests(lifetime_values).select(
            "customer_id",
            "clv",
            "revenue",
            ratio_sort_key(-col("revenue"), col("lifespan_days")).alias("best_first"),
        )
    )
    numerator, denominator = as_fraction(fraction).as_integer_ratio()
    top_ranks = compute_value_ranks(customers, "best_first").filter(
        col("rows_below") * denominator < col("total_rows") * numerator
    )
    return customers.join(
        broadcast_if_small(materialize(top_ranks)), "best_first"
    ).select("customer_id", (col("rows_below") + 1).alias("clv_rank"), "clv", "revenue")


def with_rfm_scores(customers: DataFrame, num_levels: int = 5) -> DataFrame:
    """Add a score from 1 to ``num_levels`` per RFM metric, based on the fraction of customers ranked strictly lower.

    Ranking produces a small set of score boundaries. Comparing customers against these boundaries
    avoids joining them back to their ranks.
    """
    customers = materialize(customers)
    metrics = {
        "recency_score": to_money(-col("recency")),
        "frequency_score": to_money(col("frequency")),
        "monetary_score": col("monetary_value"),
    }
    metric_values = customers.withColumns(metrics).unpivot(
        [], list(metrics), "measure", "merit"
    )
    level = call_function("div", col("rows_below") * num_levels, col("total_rows"))
    bound_aggs = {
        name: [
            F.min(when((col("measure") == name) & (level >= i), col("merit")))
            for i in range(1, num_levels)
        ]
        for name in metrics
    }
    bounds = (
        compute_value_ranks(metric_values, "merit", by=["measure"])
        .agg(
            struct(
                *(
                    array(*lower_bounds).alias(name)
                    for name, lower_bounds in bound_aggs.items()
                )
            )
        )
        .scalar()
    )

    def compute_score(name: str) -> Column:
        return (
            size(F.filter(f"_bounds.{name}", lambda bound: metrics[name] >= bound)) + 1
        )

    return (
        customers.withColumn("_bounds", bounds)
        .withColumns({n: compute_score(n) for n in metrics})
        .drop("_bounds")
    )


def aggregate_revenue_by_rfm_segment(customers: DataFrame) -> DataFrame:
    """Aggregate customer count, churned customers and revenue per `with_rfm_scores` segment (at most 125)."""
    return (
        with_rfm_scores(customers)
        .groupBy("recency_score", "frequency_score", "monetary_score")
        .agg(
            count("*").alias("customer_count"),
            F.sum("churn").alias("churned_customers"),
            sum_money("monetary_value").alias("revenue"),
        )
        .withColumn(
            "revenue_share",
            safe_divide(col("revenue"), F.sum("revenue").over(Window.partitionBy())),
        )
    )


def compute_cohort_retention(ledger: DataFrame) -> DataFrame:
    """Of the registered customers who first bought in a month, the share that buys in each month after.

    Sales are reduced to one row per customer and month first, which bounds both windows by the calendar.
    """
    month = period_start("invoice_date", "month").alias("month")
    monthly_sales = aggregate_sales(
        exclude_guests(ledger), ["customer_id", month]
    ).withColumn("cohort_month", F.min("month").over(Window.partitionBy("customer_id")))
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return (
        monthly_sales.groupBy(
            "cohort_month",
            months_between("month", "cohort_month").cast("int").alias("months_later"),
        )
        .agg(
            count("*").alias("active_customers"), sum_money("revenue").alias("revenue")
        )
        .withColumn("retention_rate", safe_divide(col("active_customers"), cohort_size))
    )
