"""Expressions for money, ratios and basic statistics. Money is summed as decimals, so totals and ties are exact."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    sqrt,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from ledgerlens.schemas import MONEY_TYPE

# Added to a denominator that may be zero, where a large finite feature value is preferable to null.
EPSILON = 1e-9

_DIGIT_BLOCK = 10**18


def line_value() -> Column:
    """Return the signed ``quantity * price`` of an invoice line."""
    return col("quantity") * col("price")


def row_value(df: DataFrame) -> Column:
    """Return `line_value`, or the ``value`` column if ``df`` is pre-aggregated and has no ``price`` column."""
    return line_value() if "price" in df.columns else col("value")


def to_money(amount: Column) -> Column:
    """Cast the amount to the standard decimal type for monetary values."""
    return amount.cast(MONEY_TYPE)


def sum_money(amount: Column | str) -> Column:
    """Sum the amounts as `MONEY_TYPE`, returning 0 if there are no values."""
    return to_money(zeroifnull(F.sum(amount)))


def sum_units(quantity: Column | str) -> Column:
    """Sum the quantities as a 64-bit integer, returning 0 if there are no values."""
    return zeroifnull(F.sum(quantity))


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide in double precision, returning null if the denominator is 0."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))


def relative_change(current: Column, previous: Column) -> Column:
    """Return the change as a fraction of ``previous``. A change from 0 gives a large but finite value."""
    return (current - previous).cast("double") / (previous.cast("double") + EPSILON)


def sample_stddev(count: Column, total: Column, sum_squares: Column) -> Column:
    """Compute the sample standard deviation from a count, sum and sum of squares; null for fewer than two values."""
    n = count.cast("double")
    total = total.cast("double")
    return when(n > 1, sqrt((n * sum_squares - total * total) / (n * (n - 1))))


def as_fraction(value: float) -> Fraction:
    """Convert a config value such as 0.2 to a fraction, removing floating-point representation error."""
    return Fraction(value).limit_denominator(10**6)


def ratio_sort_key(numerator: Column, denominator: Column) -> Column:
    """Build a struct that sorts and ties exactly like ``numerator / denominator``, for a positive integer divisor.

    In double precision, distinct ratios of large numbers can compare equal, and equal ratios of decimals can differ.
    The key uses long division to 36 decimal places, which distinguishes ratios with denominators below 10**16.
    """
    remainder = numerator % denominator
    fields = [((numerator - remainder) / denominator).alias("whole")]
    for name in ("high", "low"):
        scaled = remainder.cast("decimal(19,3)") * _DIGIT_BLOCK
        fields.append(call_function("div", scaled, denominator).alias(name))
        remainder = scaled % denominator
    return struct(*fields)
