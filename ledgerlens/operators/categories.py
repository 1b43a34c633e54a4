"""Assign broad product categories based on the first dictionary keyword in each description."""

import json

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    from_json,
    lit,
    max_by,
    min_by,
    posexplode,
    try_element_at,
    when,
)

from ledgerlens.functions.text import matches, tokens
from ledgerlens.schemas import UNKNOWN_DESCRIPTION

OTHERS = "Others"
STANDARD_CATEGORIES = (
    "Home",
    "Kitchen",
    "Stationery",
    "Holiday",
    "Fashion",
    "Toys",
    "Garden",
    "Bath",
    "Jewelry",
    OTHERS,
)

MAX_INLINE_KEYWORDS = 2_000


class CategoryDictionary:
    """A lookup table of ``entry_no``, ``keyword`` and ``category`` for categorizing descriptions.

    Only keywords that are a single capitalized word can match. For duplicate keywords, the latest entry
    takes precedence. Dictionaries with up to ``max_inline`` entries are inlined into the expression to avoid
    a shuffle; larger ones are joined to the distinct descriptions instead.
    """

    def __init__(self, keywords: DataFrame, max_inline: int = MAX_INLINE_KEYWORDS):
        self._entries = keywords.filter(matches("keyword", "[A-Z][a-z]+"))
        first_entries = self._entries.take(max_inline + 1)
        self._inline = None
        if len(first_entries) <= max_inline:
            sorted_entries = sorted(first_entries, key=lambda entry: entry.entry_no)
            self._inline = {entry.keyword: entry.category for entry in sorted_entries}

    def categories(self, limit: int) -> list[str] | None:
        """Return all assignable categories in sorted order, or None if there are more than ``limit``."""
        if self._inline is not None:
            names = {OTHERS, *self._inline.values()}
        else:
            names = {
                OTHERS,
                *(
                    row.category
                    for row in self._entries.select("category")
                    .distinct()
                    .take(limit + 1)
                ),
            }
        return sorted(names) if len(names) <= limit else None

    def categorize(self, df: DataFrame) -> DataFrame:
        """Add ``matched_keyword``, the leftmost keyword in ``description``, and its ``broad_category``."""
        matched = (
            self._match_by_join(df) if self._inline is None else self._match_inline(df)
        )
        category = when(
            col("description") != UNKNOWN_DESCRIPTION, col("broad_category")
        )
        return matched.withColumn("broad_category", coalesce(category, lit(OTHERS)))

    def _match_inline(self, df: DataFrame) -> DataFrame:
        # Keywords contain only letters, so they need no escaping; NULL keeps an empty IN list valid SQL.
        keywords_sql = ", ".join(f"'{keyword}'" for keyword in self._inline) or "NULL"
        category_map = from_json(lit(json.dumps(self._inline)), "map<string,string>")
        return (
            df.withColumn("_tokens", tokens("description"))
            .withColumn(
                "matched_keyword",
                expr(f"get(filter(_tokens, token -> token IN ({keywords_sql})), 0)"),
            )
            .withColumn(
                "broad_category", try_element_at(category_map, "matched_keyword")
            )
            .drop("_tokens")
        )

    def _match_by_join(self, df: DataFrame) -> DataFrame:
        latest_entries = self._entries.groupBy("keyword").agg(
            max_by("category", "entry_no").alias("category")
        )
        first_matches = (
            df.select("description")
            .distinct()
            .select(
                "description",
                posexplode(tokens("description")).alias("position", "keyword"),
            )
            .join(latest_entries, "keyword")
            .groupBy("description")
            .agg(
                min_by("keyword", "position").alias("matched_keyword"),
                min_by("category", "position").alias("broad_category"),
            )
        )
        return df.join(first_matches, "description", "left").select(
            *df.columns, "matched_keyword", "broad_category"
        )
