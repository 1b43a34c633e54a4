"""Jobs that report on revenue, markets, products and returns in the exported ledger."""

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators import baskets, products, sales, sketches
from ledgerlens.sources.tables import read_category_dictionary, read_ledger


def revenue_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cube of revenue, units and orders over year, country and customer type."""
    return sales.build_revenue_cube(read_ledger(spark, data_dir))


def revenue_by_customer_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how much of the business comes from guests, and how much from registered customers."""
    return sales.aggregate_revenue_by_customer_type(read_ledger(spark, data_dir))


def revenue_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank countries by revenue and flag the top five foreign markets as campaign targets."""
    return sales.revenue_by_country(read_ledger(spark, data_dir))


def revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue, units and orders by year, quarter and month."""
    return sales.compute_revenue_trend(read_ledger(spark, data_dir))


def revenue_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank calendar months by revenue across all years, for inventory and campaign planning."""
    return sales.compute_revenue_seasonality(read_ledger(spark, data_dir))


def revenue_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly revenue by broad product category."""
    return sales.aggregate_revenue_by_category(
        read_ledger(spark, data_dir), read_category_dictionary(spark, data_dir)
    )


def sales_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the hours of the day by revenue, to schedule maintenance outside peak hours."""
    return sales.aggregate_sales_by_hour(read_ledger(spark, data_dir))


def sales_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the days of the week by revenue, to target promotions at low-revenue days."""
    return sales.aggregate_sales_by_weekday(read_ledger(spark, data_dir))


def customers_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the registered customers seen in each country."""
    return sales.customers_by_country(read_ledger(spark, data_dir))


def guest_orders_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count guest invoices per country and overall."""
    return sales.guest_orders_by_country(read_ledger(spark, data_dir))


def approx_customers_and_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customers and orders by month and country, without shuffling their IDs."""
    return sketches.estimate_distinct_customers_and_orders(read_ledger(spark, data_dir))


def product_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each description to the category of its first matching keyword, for reviewing the dictionary."""
    return products.product_categories(
        read_ledger(spark, data_dir), read_category_dictionary(spark, data_dir)
    )


def top_product_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top product by revenue for each month of the year."""
    return products.top_product_by_month(read_ledger(spark, data_dir))


def top_products_by_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by revenue for each calendar quarter."""
    return products.top_products_by_quarter(read_ledger(spark, data_dir))


def most_returned_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by units returned."""
    return products.most_returned_products(read_ledger(spark, data_dir))


def product_return_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's unit return rate, to reveal quality problems independently of sales volume."""
    return products.product_return_rates(read_ledger(spark, data_dir))


def returns_matched_to_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each return to its original purchase, and compute net revenue and days to return."""
    return products.returns_matched_to_sales(read_ledger(spark, data_dir))


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten products most often bought with each stock code, as bundle candidates."""
    return baskets.find_bought_together(read_ledger(spark, data_dir))
