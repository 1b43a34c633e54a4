"""Rules, export encoding and filters for the four invoice line anomaly flags."""

from collections.abc import Iterable
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, when

from ledgerlens.functions.text import has_word
from ledgerlens.schemas import BAD_DEBT_DESCRIPTION, FLAG_COLUMNS, GUEST

# Words that mark a description as a warehouse note rather than a product.
STOCK_NOTE_WORDS = (
    "Damage",
    "Damages",
    "Damaged",
    "Wet",
    "Rotting",
    "Missing",
    "Found",
)


def build_flag_rules(
    stock_note_words: Iterable[str] = STOCK_NOTE_WORDS,
) -> dict[str, Column]:
    """Build the expression for each flag. Expects title-cased descriptions; null inputs evaluate to false."""
    description = col("description")
    rules = {
        "is_return": col("quantity") < 0,
        "is_adjustment": description == BAD_DEBT_DESCRIPTION,
        "is_zero_price": col("price") == 0,
        "has_suspicious_description": description.startswith("?")
        | has_word(description, stock_note_words),
    }
    return {name: coalesce(rule, lit(False)) for name, rule in rules.items()}


def decode_flag(text: Column) -> Column:
    """Decode exactly ``t`` as true, exactly ``f`` as false and anything else as null.

    Uses three-valued logic instead of ``when`` so that a filter on the result simplifies to a string
    comparison that can be pushed down to the Parquet scan.
    """
    return (text == "t") | ((text != "f") & lit(None).cast("boolean"))


def encode_flag(flag: Column) -> Column:
    """Encode a boolean as ``t`` or ``f``, preserving nulls. Inverse of `decode_flag`."""
    return when(flag, "t").when(~flag, "f")


def is_unflagged(flag_columns: Iterable[str] = FLAG_COLUMNS) -> Column:
    """Return true if all given flags are false and non-null. The default flags select regular sales."""
    return reduce(and_, (~col(name) for name in flag_columns), lit(True))


def is_guest() -> Column:
    """Return whether the row belongs to the account shared by all unregistered customers. Never null."""
    return col("customer_id").eqNullSafe(GUEST)
