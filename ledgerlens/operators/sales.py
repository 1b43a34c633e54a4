"""Revenue, unit and order aggregations by period, country and customer type.

A sale is a ledger line with all four flags false, revenue is the sum of ``quantity * price`` and an order
is a distinct invoice. Shares and ranks can safely use unpartitioned windows because they run after
aggregation, on at most one row per hour, weekday, month or country.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    desc,
    hour,
    inline,
    lit,
    rank,
    row_number,
    struct,
    to_date,
    when,
    year,
)

from ledgerlens.functions.dates import (
    month_name,
    period_start,
    weekday_name,
    weekday_number,
)
from ledgerlens.functions.flags import is_guest, is_unflagged
from ledgerlens.functions.numbers import (
    line_value,
    safe_divide,
    sum_money,
    sum_units,
    row_value,
)
from ledgerlens.operators.categories import CategoryDictionary
from ledgerlens.operators.cleaning import exclude_guests, filter_valid_transactions
from ledgerlens.schemas import FLAG_COLUMNS, GUEST, HOME_MARKET


def customer_type_column() -> Column:
    """Return a ``customer_type`` column with the value ``Guest`` or ``Registered``."""
    return when(is_guest(), GUEST).otherwise("Registered").alias("customer_type")


def aggregate_invoice_lines(ledger: DataFrame) -> DataFrame:
    """Sum ``quantity`` and ``value`` by invoice, timestamp, customer, country and flags.

    Revenue, order and customer reports accept the result in place of the ledger. It is smaller by a factor
    of the average basket size, so it is worth materializing when several reports share it.
    """
    return ledger.groupBy(
        "invoice", "invoice_date", "customer_id", "country", *FLAG_COLUMNS
    ).agg(F.sum("quantity").alias("quantity"), F.sum(line_value()).alias("value"))


def aggregate_sales(ledger: DataFrame, by: Sequence[Column | str] = ()) -> DataFrame:
    """Aggregate sales into ``revenue`` and ``units_sold`` per group."""
    return (
        filter_valid_transactions(ledger)
        .groupBy(*by)
        .agg(
            sum_money(row_value(ledger)).alias("revenue"),
            sum_units("quantity").alias("units_sold"),
        )
    )


def aggregate_orders(ledger: DataFrame, by: Sequence[Column | str] = ()) -> DataFrame:
    """Aggregate sales into ``revenue`` and ``order_count`` per group."""
    return (
        filter_valid_transactions(ledger)
        .groupBy(*by)
        .agg(
            sum_money(row_value(ledger)).alias("revenue"),
            count_distinct("invoice").alias("order_count"),
        )
    )


def _revenue_share(*partition_cols: str) -> Column:
    return safe_divide(
        col("revenue"), F.sum("revenue").over(Window.partitionBy(*partition_cols))
    )


def _revenue_rank() -> Column:
    return rank().over(Window.orderBy(desc("revenue")))


def _build_base_aggregates(
    ledger: DataFrame, dimensions: Mapping[str, Column]
) -> DataFrame:
    """Pre-aggregate sales by ``dimensions`` so that `_rollup_aggs` can roll them up exactly.

    Order counts are additive except for the rare invoices that span multiple groups. Only those keep their
    invoice number for a distinct count, so the higher-level groupings shuffle very little data.
    """
    invoices = aggregate_sales(
        ledger.withColumns(dict(dimensions)), [*dimensions, "invoice"]
    )
    spans_multiple_groups = count("*").over(Window.partitionBy("invoice")) > 1
    return (
        invoices.withColumn(
            "split_invoice", when(spans_multiple_groups, col("invoice"))
        )
        .groupBy(*dimensions, "split_invoice")
        .agg(
            sum_money("revenue").alias("revenue"),
            F.sum("units_sold").alias("units_sold"),
            (count("invoice") - count("split_invoice")).alias("whole_invoices"),
        )
    )


def _rollup_aggs() -> list[Column]:
    return [
        sum_money("revenue").alias("revenue"),
        F.sum("units_sold").alias("units_sold"),
        (F.sum("whole_invoices") + count_distinct("split_invoice")).alias(
            "order_count"
        ),
    ]


def build_revenue_cube(ledger: DataFrame) -> DataFrame:
    """Build a cube of revenue, units and orders by year, country and customer type. Nulls mark subtotals."""
    dimensions = {
        "sales_year": year("invoice_date"),
        "country": col("country"),
        "customer_type": customer_type_column(),
    }
    return (
        _build_base_aggregates(ledger, dimensions)
        .cube(*dimensions)
        .agg(*_rollup_aggs())
    )


def compute_revenue_trend(
    ledger: DataFrame, grains: Sequence[str] = ("year", "quarter", "month")
) -> DataFrame:
    """Aggregate revenue, units and orders per calendar period, at year, quarter, month or week grain."""
    daily_sales = _build_base_aggregates(ledger, {"day": to_date("invoice_date")})
    periods = [
        struct(
            lit(grain).alias("grain"), period_start("day", grain).alias("period_start")
        )
        for grain in grains
    ]
    return (
        daily_sales.select("*", inline(array(*periods)))
        .groupBy("grain", "period_start")
        .agg(*_rollup_aggs())
    )


def daily_revenue(ledger: DataFrame) -> DataFrame:
    """Aggregate line count, revenue, units sold and returned value by day and country. Supports streaming."""
    is_sale = is_unflagged()
    return ledger.groupBy(to_date("invoice_date").alias("sales_date"), "country").agg(
        count("*").alias("line_count"),
        sum_money(when(is_sale, line_value())).alias("revenue"),
        sum_units(when(is_sale, col("quantity"))).alias("units_sold"),
        F.abs(sum_money(when(col("is_return"), line_value()))).alias("returned_value"),
    )


def aggregate_revenue_by_customer_type(ledger: DataFrame) -> DataFrame:
    """Revenue, orders and revenue share of guests and of registered customers."""
    return aggregate_orders(ledger, [customer_type_column()]).withColumn(
        "revenue_share", _revenue_share()
    )


def revenue_by_country(
    ledger: DataFrame, home_market: str = HOME_MARKET, num_targets: int = 5
) -> DataFrame:
    """Rank countries by revenue and flag the top ``num_targets`` foreign markets as ``expansion_target``."""
    is_foreign = col("country") != home_market
    foreign_rank = row_number().over(
        Window.orderBy(is_foreign.desc(), desc("revenue"), "country")
    )
    return aggregate_sales(ledger, ["country"]).select(
        "country",
        "revenue",
        _revenue_share().alias("revenue_share"),
        _revenue_rank().alias("revenue_rank"),
        (is_foreign & (foreign_rank <= num_targets)).alias("expansion_target"),
    )


def compute_revenue_seasonality(ledger: DataFrame) -> DataFrame:
    """Rank calendar months by revenue across years, with the number of years contributing to each."""
    monthly_sales = aggregate_sales(
        ledger, [year("invoice_date"), F.month("invoice_date").alias("month_number")]
    )
    return (
        monthly_sales.groupBy("month_number")
        .agg(
            sum_money("revenue").alias("revenue"),
            count("*").cast("int").alias("year_count"),
        )
        .select(
            "month_number",
            month_name("month_number").alias("month_name"),
            "revenue",
            "year_count",
            _revenue_share().alias("revenue_share"),
            _revenue_rank().alias("revenue_rank"),
        )
    )


def aggregate_revenue_by_category(
    ledger: DataFrame, dictionary: CategoryDictionary
) -> DataFrame:
    """Aggregate revenue and units by month and category, with each category's share of monthly revenue."""
    # Aggregate first so keyword matching runs once per description and month instead of once per line.
    month = period_start("invoice_date", "month").alias("month_start")
    return (
        dictionary.categorize(aggregate_sales(ledger, [month, "description"]))
        .groupBy("month_start", "broad_category")
        .agg(
            sum_money("revenue").alias("revenue"),
            F.sum("units_sold").alias("units_sold"),
        )
        .withColumn("revenue_share", _revenue_share("month_start"))
    )


def aggregate_sales_by_hour(ledger: DataFrame) -> DataFrame:
    """Aggregate revenue and order count by hour of day, ranked by revenue."""
    hourly_sales = aggregate_orders(ledger, [hour("invoice_date").alias("hour_of_day")])
    return hourly_sales.withColumn("revenue_rank", _revenue_rank())


def aggregate_sales_by_weekday(ledger: DataFrame) -> DataFrame:
    """Aggregate revenue and order count by day of week, ranked by revenue."""
    return aggregate_orders(
        ledger, [weekday_number("invoice_date").alias("weekday_number")]
    ).select(
        "weekday_number",
        weekday_name("weekday_number").alias("weekday_name"),
        "revenue",
        "order_count",
        _revenue_rank().alias("revenue_rank"),
    )


def customers_by_country(ledger: DataFrame) -> DataFrame:
    """Distinct registered customers per country, over lines of every kind."""
    by_country = exclude_guests(ledger).groupBy("country")
    return by_country.agg(count_distinct("customer_id").alias("customer_count"))


def guest_orders_by_country(ledger: DataFrame) -> DataFrame:
    """Count guest invoices per country, including flagged ones. The grand total row has a null country."""
    invoices = ledger.filter(is_guest()).select("country", "invoice")
    order_count = count_distinct("invoice").alias("guest_orders")
    # A rollup would omit the grand total row when there are no guests.
    return (
        invoices.groupBy("country")
        .agg(order_count)
        .unionByName(invoices.agg(order_count), allowMissingColumns=True)
    )
