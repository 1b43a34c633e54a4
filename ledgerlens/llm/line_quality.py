"""Line-level quality filtering: remove lines that violate a rule, and reject documents that lose too much text.

All logic uses per-row Spark SQL expressions, so it needs no shuffle and no Python worker.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    btrim,
    coalesce,
    col,
    concat_ws,
    get,
    greatest,
    inline,
    least,
    lit,
    lower,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from ledgerlens.llm.words import WORD_PATTERN

SYMBOLS = r"[#*$%&|<>]"
NOISE_MARKS = r"[#*$%&<>!~^=_{}]"
SENTENCE_MARKS = ".!?…。！？؟।"
CLOSING_MARKS = "\"'”’»)"
MENU_SEPARATORS = r"[|•·›]|\s[>»/]\s"

# Menu entries and page controls, matched against the whole line.
MENU_ENTRIES = (
    "home",
    "menu",
    "about us",
    "contact us",
    "log in",
    "sign in",
    "sign up",
    "search",
    "next",
    "previous",
    "read more",
    "share this",
    "back to top",
    "skip to content",
)

# Phrases found in legal notices, consent banners and other site boilerplate.
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "copyright ©",
    "copyright (c)",
    "licensed under",
    "spdx-license-identifier",
    "general public license",
    "terms of use",
    "terms of service",
    "privacy policy",
    "cookie policy",
    "use cookies",
    "uses cookies",
    "enable javascript",
    "subscribe to our newsletter",
    "lorem ipsum",
)

RESULT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
    "kept",
    "n_navigation_lines",
    "n_boilerplate_lines",
    "n_punctuation_lines",
    "removed_share",
    "clean_text",
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the line-level and document-level rules.

    A line of at most `short_line` characters must end in terminal punctuation; a longer one must
    contain it somewhere. The boilerplate rule applies only to lines of at most `notice_line`
    characters, so a paragraph that discusses a privacy policy is not removed.
    """

    short_line: int = 60
    notice_line: int = 200
    max_noise_share: float = 0.1
    max_chars_per_menu_entry: int = 30
    max_removed_share: float = 0.4
    min_words: int = 20
    repeat_window: int = 8
    max_repeat_percent: int = 30


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)`` with ``value`` evaluated once; Spark would otherwise recompute it for every use."""
    return transform(array(value), lambda x: body(x))[0]


def _count_matches(text: Column, pattern: str) -> Column:
    return regexp_count(text, lit(pattern)).cast("long")


def first_line_violation(line: Column, rules: QualityRules = QualityRules()) -> Column:
    """Return the first rule ``line`` violates (``navigation``, ``boilerplate`` or ``punctuation``), or null."""
    length = F.length(line)
    n_separators = _count_matches(line, MENU_SEPARATORS)
    is_short = length <= rules.short_line
    boilerplate_pattern = "|".join(rf"\Q{phrase}\E" for phrase in BOILERPLATE_PHRASES)
    is_sentence = when(
        is_short, line.rlike(rf"[{SENTENCE_MARKS}:][{CLOSING_MARKS}]*\s*$")
    ).otherwise(line.rlike(f"[{SENTENCE_MARKS}]"))
    return (
        when(~line.rlike(WORD_PATTERN), lit(None))
        .when(
            n_separators >= greatest(lit(2), length / rules.max_chars_per_menu_entry),
            "navigation",
        )
        .when(
            is_short & lower(btrim(line, lit(" \t\r.:»›…"))).isin(*MENU_ENTRIES),
            "navigation",
        )
        .when(
            (length <= rules.notice_line) & line.rlike(f"(?i){boilerplate_pattern}"),
            "boilerplate",
        )
        .when(
            ~is_sentence
            | (_count_matches(line, NOISE_MARKS) > length * rules.max_noise_share),
            "punctuation",
        )
    )


def count_repeated_words(words: Column, n: int) -> Column:
    """Count the words covered by n-grams that occur more than once in ``words``.

    Most texts short-circuit because all n-gram hashes are distinct. Otherwise n-grams are sorted and compared exactly.
    """
    n_ngrams = size(words) - (n - 1)

    def map_ngrams(func: Callable[[Column, Column], Column]) -> Column:
        return transform(
            sequence(lit(1), n_ngrams),
            lambda start: func(F.slice(words, start, n), start),
        )

    def find_duplicate_starts(ordered: Column) -> Column:
        def is_duplicate(ngram: Column, index: Column) -> Column:
            return (ngram.text == get(ordered, index - 1).text) | (
                ngram.text == get(ordered, index + 1).text
            )

        return sort_array(F.filter(ordered, is_duplicate).start)

    def count_covered_words(starts: Column) -> Column:
        increments = transform(
            starts, lambda start, index: least(start - get(starts, index - 1), lit(n))
        )
        return aggregate(increments, lit(0), lambda acc, x: acc + x)

    hashes = map_ngrams(lambda ngram, _: xxhash64(ngram))
    ordered = sort_array(
        map_ngrams(
            lambda ngram, start: struct(
                concat_ws(" ", ngram).alias("text"), start.alias("start")
            )
        )
    )
    return (
        when(n_ngrams < 2, 0)
        .when(size(array_distinct(hashes)) == n_ngrams, 0)
        .otherwise(_let(_let(ordered, find_duplicate_starts), count_covered_words))
        .cast("long")
    )


def _word_metrics(words: Column, rules: QualityRules) -> Column:
    return struct(
        size(words).cast("long").alias("n_words"),
        F.length(concat_ws("", words)).cast("long").alias("word_chars"),
        count_repeated_words(words, rules.repeat_window).alias("n_repeat_words"),
    )


def _line_metrics(lines: Column) -> Column:
    def count_violations(rule: str) -> Column:
        return (
            size(F.filter(lines.fault, lambda violation: violation == rule))
            .cast("long")
            .alias(f"n_{rule}_lines")
        )

    word_lines = F.filter(lines.text, lambda line: line.rlike(WORD_PATTERN))
    return struct(
        _let(word_lines, lambda arr: size(arr) - size(array_distinct(arr)))
        .cast("long")
        .alias("n_dup_lines"),
        *map(count_violations, ("navigation", "boilerplate", "punctuation")),
        concat_ws("\n", F.filter(lines, lambda line: line.fault.isNull()).text).alias(
            "clean_text"
        ),
    )


def _assess_text(text: Column, rules: QualityRules) -> Column:
    """Compute the `RESULT_COLUMNS` as a struct. ``text`` must not be null."""
    labelled_lines = transform(
        split(text, "\n"),
        lambda line: struct(
            line.alias("text"), first_line_violation(line, rules).alias("fault")
        ),
    )
    all_words = regexp_extract_all(text, lit(WORD_PATTERN), 0)
    all_metrics = struct(
        _let(all_words, lambda words: _word_metrics(words, rules)).alias("words"),
        _let(labelled_lines, _line_metrics).alias("lines"),
    )

    def build_result(metrics: Column) -> Column:
        words, lines = metrics.words, metrics.lines
        base_failed = (words.n_words < rules.min_words) | (
            100 * words.n_repeat_words > rules.max_repeat_percent * words.n_words
        )
        removed_share = (F.length(text) - F.length(lines.clean_text)) / greatest(
            F.length(text), lit(1)
        )
        columns = {
            "n_words": words.n_words,
            "word_chars": words.word_chars,
            "n_repeat_words": words.n_repeat_words,
            "n_symbols": _count_matches(text, SYMBOLS),
            "base_failed": base_failed,
            "kept": ~base_failed & (removed_share <= rules.max_removed_share),
            "removed_share": removed_share,
        }
        return struct(
            *(columns.get(name, lines[name]).alias(name) for name in RESULT_COLUMNS)
        )

    return _let(all_metrics, build_result)


def assess_lines(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Add the `RESULT_COLUMNS` to every row, computed from its ``text`` alone.

    ``clean_text`` is the text without the lines that violate a rule, and ``removed_share`` is the fraction of
    characters removed. ``base_failed`` flags texts with too few words or too many words in repeated n-grams.
    ``kept`` requires passing those checks and the removal threshold. The other metrics describe the raw text.

    Null text is treated as empty: all its metrics are 0 and it is not kept. Texts are never truncated,
    duplicate rows get identical results, and empty input gives empty output. Input columns that share a
    name with a result column are replaced; all others pass through, including nulls.
    """
    assessment = _assess_text(coalesce(col("text"), lit("")), rules)
    return docs.drop(*RESULT_COLUMNS).select("*", inline(array(assessment)))
