"""Validation and feature computation for purchase lists uploaded for scoring.

Uploaded rows are unvalidated and have a date, but no time of day or flag columns.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnull, when
from pyspark.sql.types import DateType

from ledgerlens.functions.flags import is_guest
from ledgerlens.functions.parsing import try_parse
from ledgerlens.operators.categories import CategoryDictionary
from ledgerlens.operators.features import (
    LEAN_FEATURES,
    compute_last_visit_features,
    compute_rolling_features,
    sanitize_features,
)
from ledgerlens.operators.visits import MAX_CATEGORY_COLUMNS, compute_line_measures

_REQUIRED_COLUMNS = ("customer_id", "invoice_date", "invoice", "quantity", "price")


def _parse_invoice_date() -> Column:
    return try_parse(col("invoice_date"), DateType())


def _rejection_reason() -> Column:
    """Return a row's first validation error, or null if the row is valid."""
    reason = when(is_guest(), "not a registered customer")
    for name in _REQUIRED_COLUMNS:
        reason = reason.when(isnull(name), f"missing {name}")
    return reason.when(_parse_invoice_date().isNull(), "bad invoice_date")


def unusable_uploads(uploads: DataFrame) -> DataFrame:
    """Return the original rows that fail validation, with the rejection reason in ``problem``."""
    return uploads.withColumn("problem", _rejection_reason()).dropna(subset="problem")


def compute_upload_measures(
    uploads: DataFrame,
    dictionary: CategoryDictionary,
    max_columns: int = MAX_CATEGORY_COLUMNS,
) -> DataFrame:
    """Apply `compute_line_measures` to the valid rows. Negative quantities are returns, and duplicates are kept."""
    lines = uploads.filter(_rejection_reason().isNull()).withColumns(
        {
            "invoice_date": _parse_invoice_date().cast("timestamp_ntz"),
            "is_return": col("quantity") < 0,
        }
    )
    return compute_line_measures(lines, dictionary, max_columns)


def upload_features(measures: DataFrame) -> DataFrame:
    """Compute the released model's six features per customer and date from `compute_upload_measures` output.

    Uses the same feature code as the training table to prevent training-serving skew.
    """
    return sanitize_features(compute_rolling_features(measures), LEAN_FEATURES).select(
        "customer_id", col("invoice_date").cast("date"), *LEAN_FEATURES
    )


def compute_latest_features(measures: DataFrame) -> DataFrame:
    """Return each customer's valid ``row_count``, ``last_purchase_date`` and features as of that date.

    ``measures`` must come from `compute_upload_measures` with ``max_columns=0``.
    """
    return sanitize_features(
        compute_last_visit_features(measures), LEAN_FEATURES
    ).select(
        "customer_id",
        col("line_count").alias("row_count"),
        col("invoice_date").cast("date").alias("last_purchase_date"),
        *LEAN_FEATURES,
    )
