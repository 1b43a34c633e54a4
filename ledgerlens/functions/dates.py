"""Date expressions for timezone-naive timestamps. All are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_format,
    extract,
    lit,
    make_date,
    make_dt_interval,
    to_date,
    trunc,
    unix_date,
    weekday,
)


def days(n_days: int) -> Column:
    """Return an interval of ``n_days`` 24-hour days."""
    return make_dt_interval(lit(n_days))


def full_days_between(start: Column, end: Column) -> Column:
    """Count the full 24-hour periods from ``start`` to a later ``end``: 23:00 to 01:00 the next day is 0."""
    return extract(lit("DAY"), end - start).cast("long")


def epoch_day(timestamp: Column | str) -> Column:
    """Return the number of calendar days since 1970-01-01."""
    return unix_date(to_date(timestamp))


def period_start(timestamp: Column | str, period: str) -> Column:
    """Truncate ``timestamp`` to the first day of its ``year``, ``quarter``, ``month`` or Monday-based ``week``."""
    return trunc(to_date(timestamp), period)


def month_name(month_number: Column | str) -> Column:
    """Return the full English name for a month number from 1 to 12."""
    return date_format(make_date(lit(2001), month_number, lit(15)), "MMMM")


def weekday_number(timestamp: Column | str) -> Column:
    """Return the ISO day of the week, from 1 for Monday to 7 for Sunday."""
    return weekday(timestamp) + 1


def weekday_name(iso_weekday: Column | str) -> Column:
    """Return the full English name for a `weekday_number`. Relies on 2001-01-01 being a Monday."""
    return date_format(make_date(lit(2001), lit(1), iso_weekday), "EEEE")
