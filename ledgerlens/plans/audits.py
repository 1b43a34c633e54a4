"""Data quality audit jobs for the raw invoice lines and the ledger."""

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators import quality, sketches
from ledgerlens.sources.tables import read_ledger, read_raw_lines, read_table


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the non-null and null values in each column of the raw invoice lines."""
    return quality.profile_nulls(read_table(spark, data_dir, "invoice_lines"))


def duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the raw lines that cleaning treats as duplicates, with their occurrence counts."""
    return quality.build_duplicate_report(read_raw_lines(spark, data_dir))


def data_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a one-row summary of the data that cleaning fills, drops and flags."""
    return quality.build_cleaning_summary(read_raw_lines(spark, data_dir))


def sign_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count negative and zero quantities and prices to distinguish returns and write-offs from invalid entries."""
    return quality.count_non_positive_values(read_ledger(spark, data_dir))


def bad_debt_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum written-off debt by customer and stock code to help identify recoverable amounts."""
    return quality.bad_debt_summary(read_ledger(spark, data_dir))


def zero_price_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the descriptions on zero-price lines to find inventory notes that need reconciliation."""
    return quality.zero_price_descriptions(read_ledger(spark, data_dir))


def suspicious_description_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the quantity and value of lines with suspicious or unknown descriptions."""
    return quality.audit_suspicious_descriptions(read_ledger(spark, data_dir))


def high_price_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the 20 highest-priced lines with a unit price over 1,000, which suggest decimal errors or fraud."""
    return quality.high_price_lines(read_ledger(spark, data_dir))


def bulk_quantity_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the 20 largest lines with over 1,000 units, which suggest resellers or data entry errors."""
    return quality.bulk_quantity_lines(read_ledger(spark, data_dir))


def stockcode_price_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stock codes sold at multiple prices. A wide spread indicates that several products share one code."""
    return quality.compute_stockcode_price_spread(read_ledger(spark, data_dir))


def mistyped_price_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """List price outliers at ten times or a tenth of the product's typical price, which a fixed threshold misses."""
    return quality.find_price_outliers(read_ledger(spark, data_dir))


def approx_outlier_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and p99 price and quantity per stock code, for use as outlier thresholds on new lines."""
    return sketches.estimate_outlier_thresholds(read_ledger(spark, data_dir))
