"""Helpers for building small text tables that cover edge cases. All test data is synthetic."""

import random
from collections.abc import Iterable, Sequence

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from ledgerlens.llm.definitions import load_sql_definitions
from tests.comparing import to_sorted_rows
from tests.made_up import make_df

DOCUMENTS_SCHEMA = "doc_id long, text string"
PAGES_SCHEMA = "page_id long, url string, html string"

# Column names that the operators use for intermediate results.
INTERNAL_COLUMN_NAMES = (
    "block",
    "bucket",
    "doc",
    "docs",
    "hits",
    "items",
    "digest",
    "key",
    "node",
    "root",
    "draw",
    "positive",
    "toxic",
    "size",
    "words",
    "rows",
    "text_hash",
    "target",
    "document",
    "turns",
    "payload",
    "original",
    "listed",
    "a.b",
)


def make_random_text(seed: object, num_words: int, vocabulary: int = 5000) -> str:
    """Generate ``num_words`` random words, deterministically for a given ``seed``."""
    rng = random.Random(repr(seed))
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def make_edge_case_documents() -> list[tuple]:
    """Return rows with null, empty, blank, long, duplicate and non-ASCII texts, and null, negative and duplicate IDs."""
    return [
        (9000, None),
        (9001, ""),
        (9002, " \t\r\n\x0b\x0c"),
        (None, None),
        (None, make_random_text("no id", 90)),
        (-9003, "ÉCRU\xa0Écru 小 😀 Ünï\x00code_İ end"),
        (9004, make_random_text("long", 30_000)),
        (9005, "x" * 20_000),
        (9006, make_random_text("twice", 120)),
        (9006, make_random_text("twice", 120)),
        (9006, make_random_text("same id", 120)),
    ]


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text)`` rows."""
    return make_df(spark, rows, DOCUMENTS_SCHEMA)


def with_conflicting_columns(df: DataFrame, *extra_names: str) -> DataFrame:
    """Add a column for each name in `INTERNAL_COLUMN_NAMES` and ``extra_names``, plus an all-null column."""
    conflicting_columns = [
        lit("own").alias(name) for name in (*INTERNAL_COLUMN_NAMES, *extra_names)
    ]
    return df.select("*", *conflicting_columns, lit(None).cast("int").alias("gap"))


def run_reference_sql_on_tables(
    job: str, **tables: pa.Table | DataFrame
) -> list[tuple]:
    """Run the reference SQL for ``job`` on ``tables`` in DuckDB and return the sorted rows."""
    with duckdb.connect() as connection:
        for name, table in tables.items():
            connection.register(
                name, table.toArrow() if isinstance(table, DataFrame) else table
            )
        return to_sorted_rows(
            connection.sql(load_sql_definitions()[job]).to_arrow_table()
        )
