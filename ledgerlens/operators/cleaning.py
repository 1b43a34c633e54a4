"""Standardization, deduplication and flagging of raw invoice lines, plus common filters for reports."""

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from ledgerlens.functions.flags import (
    STOCK_NOTE_WORDS,
    decode_flag,
    build_flag_rules,
    is_guest,
    is_unflagged,
)
from ledgerlens.functions.numbers import line_value, to_money
from ledgerlens.functions.text import title_case
from ledgerlens.runtime import deduplicate_with_counts
from ledgerlens.schemas import FLAG_COLUMNS, GUEST, LINE_COLUMNS, UNKNOWN_DESCRIPTION

DEFAULTS = {"description": UNKNOWN_DESCRIPTION, "customer_id": GUEST}

# This sort order clusters lines by month and invoice, which also greatly improves compression.
LINE_ORDER = ("invoice_date", "invoice", "stockcode", "quantity", "price")


def fill_defaults(lines: DataFrame) -> DataFrame:
    """Fill null descriptions with ``Unknown`` and null customer IDs with ``Guest``."""
    return lines.fillna(DEFAULTS)


def standardize(lines: DataFrame) -> DataFrame:
    """Fill in defaults and title-case descriptions so that duplicate lines compare equal."""
    return fill_defaults(lines).withColumn("description", title_case("description"))


def drop_duplicate_rows(
    lines: DataFrame,
    preprocess: Callable[[DataFrame], DataFrame] | None = None,
    marker_cols: Sequence[str] = (),
) -> DataFrame:
    """Deduplicate on the eight line columns after applying ``preprocess``, treating nulls as equal.

    The result is range-partitioned by `LINE_ORDER`. Heavily duplicated lines do not cause skew.
    """
    return deduplicate_with_counts(
        lines.select(*LINE_COLUMNS, *marker_cols), LINE_ORDER, preprocess, marker_cols
    ).drop("copies")


def flag_transactions(
    lines: DataFrame, stock_note_words: Iterable[str] = STOCK_NOTE_WORDS
) -> DataFrame:
    """Flag returns, bad debts, zero prices and stock notes on standardized lines."""
    return lines.withColumns(build_flag_rules(stock_note_words))


def clean(raw_lines: DataFrame, marker_cols: Sequence[str] = ()) -> DataFrame:
    """Standardize, deduplicate and flag, in that order, so descriptions are deduplicated case-insensitively.

    The boolean ``marker_cols`` are preserved; each is true if it was true on any of a line's duplicates.
    """
    return flag_transactions(drop_duplicate_rows(raw_lines, standardize, marker_cols))


def decode_flags(export: DataFrame, flags: Iterable[str] = FLAG_COLUMNS) -> DataFrame:
    """Convert flags exported as ``t`` and ``f`` to booleans; any other value becomes null."""
    return export.withColumns({name: decode_flag(col(name)) for name in flags})


def complete_lines(lines: DataFrame) -> DataFrame:
    """Drop rows with a null in any line column, since reports and models expect a ledger without nulls."""
    return lines.dropna(subset=LINE_COLUMNS)


def exclude_guests(df: DataFrame) -> DataFrame:
    """Filter out the shared guest account, which does not represent an individual customer."""
    return df.filter(~is_guest())


def filter_valid_transactions(
    lines: DataFrame, exclude_flags: Iterable[str] = FLAG_COLUMNS
) -> DataFrame:
    """Keep lines where all ``exclude_flags`` are false; by default, only regular sales."""
    return lines.filter(is_unflagged(exclude_flags))


def filter_goods_sold(lines: DataFrame) -> DataFrame:
    """Keep regular sales with a positive quantity; exports can contain unflagged zero or negative quantities."""
    return filter_valid_transactions(lines).filter(col("quantity") > 0)


def split_line_amounts(lines: DataFrame) -> DataFrame:
    """Split each line's amounts into purchase and return columns.

    Returns are identified only by the ``is_return`` flag, not by the sign of the quantity.
    """
    is_return = col("is_return")
    quantity = col("quantity").cast("long")
    return lines.withColumns(
        {
            "purchase_quantity": when(is_return, 0).otherwise(quantity),
            "purchase_value": to_money(when(is_return, 0).otherwise(line_value())),
            "total_price": to_money(line_value()),
            "return_qty": when(is_return, F.abs(quantity)).otherwise(0),
        }
    )
