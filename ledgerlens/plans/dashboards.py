"""Jobs that write the tables behind the sales reports and dashboard pages.

Each page builder maps a ledger to a dict of named tables. A refresh overwrites every table of the page.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from ledgerlens.functions.numbers import to_money
from ledgerlens.operators import (
    cleaning,
    customers,
    dashboards,
    products,
    quality,
    sales,
)
from ledgerlens.operators.categories import CategoryDictionary
from ledgerlens.plans.ingest import store_clean_table
from ledgerlens.runtime import bounded_scans, materialize
from ledgerlens.sources.tables import read_ledger, read_raw_lines
from ledgerlens.sources.warehouse import Warehouse

# Report name -> (builder, subject column, amount column). The two columns feed the overview.
_SALES_REPORTS = {
    "top_product_by_month": (
        products.top_product_by_month,
        "stockcode",
        "total_revenue",
    ),
    "most_returned_products": (
        products.most_returned_products,
        "stockcode",
        "total_return_quantity",
    ),
    "customers_by_country": (sales.customers_by_country, "country", "customer_count"),
    "guest_orders_by_country": (
        sales.guest_orders_by_country,
        "country",
        "guest_orders",
    ),
    "high_price_lines": (quality.high_price_lines, "invoice", "total_value"),
    "bulk_quantity_lines": (quality.bulk_quantity_lines, "invoice", "total_value"),
}


def build_sales_reports(ledger: DataFrame) -> dict[str, DataFrame]:
    """Build the six reports on best sellers, returns, countries and outlier orders."""
    return {
        name: build_report(ledger)
        for name, (build_report, _, _) in _SALES_REPORTS.items()
    }


def materialize_invoice_aggregates(ledger: DataFrame) -> DataFrame:
    """Materialize `aggregate_invoice_lines`, so pages refreshed together can share it as ``invoices``."""
    return materialize(sales.aggregate_invoice_lines(ledger))


def build_executive_page(
    ledger: DataFrame, invoices: DataFrame | None = None
) -> dict[str, DataFrame]:
    """Build the executive summary tables from a single scan of the ledger."""
    invoices = materialize_invoice_aggregates(ledger) if invoices is None else invoices
    return {
        "executive_summary": dashboards.executive_summary(invoices),
        "revenue_seasonality": sales.compute_revenue_seasonality(invoices),
        "revenue_by_country": sales.revenue_by_country(invoices),
        "customer_lifetime_value": customers.customer_lifetime_value(invoices),
    }


def build_sales_performance_page(
    ledger: DataFrame, invoices: DataFrame | None = None
) -> dict[str, DataFrame]:
    """Build the sales performance tables, using one scan for invoices and one for products."""
    invoices = materialize_invoice_aggregates(ledger) if invoices is None else invoices
    return {
        "sales_performance": dashboards.sales_performance(invoices),
        "sales_by_hour": sales.aggregate_sales_by_hour(invoices),
        "revenue_by_customer_type": sales.aggregate_revenue_by_customer_type(invoices),
        "top_rfm_customers": customers.top_rfm_customers(invoices),
        "top_products_by_quarter": products.top_products_by_quarter(ledger),
    }


def build_losses_page(ledger: DataFrame) -> dict[str, DataFrame]:
    """Build the tables for the returns and bad debt page."""
    return {
        "returns_and_bad_debt": dashboards.returns_and_bad_debt(ledger),
        "most_returned_products": products.most_returned_products(ledger),
        "bad_debt_summary": quality.bad_debt_summary(ledger),
    }


def build_trends_page(
    ledger: DataFrame, dictionary: CategoryDictionary, invoices: DataFrame | None = None
) -> dict[str, DataFrame]:
    """Build the tables for revenue by period and category, and for top customers by lifetime value."""
    invoices = materialize_invoice_aggregates(ledger) if invoices is None else invoices
    lifetime_values = customers.customer_lifetime_value(invoices)
    return {
        "revenue_trend": sales.compute_revenue_trend(invoices),
        "sales_by_weekday": sales.aggregate_sales_by_weekday(invoices),
        "revenue_by_category": sales.aggregate_revenue_by_category(ledger, dictionary),
        "top_clv_customers": customers.top_clv_customers(lifetime_values),
        "top_clv_bracket": customers.top_clv_bracket(lifetime_values),
    }


def sales_analysis_reports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean the raw invoice lines, write the six sales reports and return an overview of their rows.

    Lines that still contain a null after cleaning are excluded, and their count is reported.
    """
    warehouse = Warehouse.for_job(spark, output_dir, "sales_analysis_reports")
    clean_lines = store_clean_table(read_raw_lines(spark, data_dir), warehouse)
    warehouse.report("lines_left_out", quality.count_incomplete_lines(clean_lines))
    # Limit rows per scan task, as each keeps the distinct customers, invoices and products it reads in memory.
    with bounded_scans(clean_lines):
        reports = warehouse.store_all(
            build_sales_reports(cleaning.complete_lines(clean_lines))
        )
    overview_dfs = [
        reports[name].select(
            lit(name).alias("report_name"),
            col(subject_col).alias("subject"),
            to_money(col(amount_col)).alias("amount"),
        )
        for name, (_, subject_col, amount_col) in _SALES_REPORTS.items()
    ]
    return reduce(DataFrame.unionByName, overview_dfs)


def executive_dashboard(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh the executive summary and return revenue, guest sales, best month and top country."""
    warehouse = Warehouse.for_job(spark, output_dir, "executive_dashboard")
    return warehouse.store_all(
        build_executive_page(read_ledger(spark, data_dir, check=True))
    )["executive_summary"]


def sales_performance_dashboard(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh the sales page and return units sold, peak hour, weekly orders and the most active customer."""
    warehouse = Warehouse.for_job(spark, output_dir, "sales_performance_dashboard")
    tables = build_sales_performance_page(read_ledger(spark, data_dir, check=True))
    return warehouse.store_all(tables)["sales_performance"]


def returns_bad_debt_dashboard(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh the losses page and return the summary of returns and bad debt write-offs."""
    warehouse = Warehouse.for_job(spark, output_dir, "returns_bad_debt_dashboard")
    return warehouse.store_all(
        build_losses_page(read_ledger(spark, data_dir, check=True))
    )["returns_and_bad_debt"]
