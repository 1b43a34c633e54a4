"""Word-level expressions. A word is a maximal sequence of Unicode letters and digits."""

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    concat,
    initcap,
    left,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    replace,
    substr,
    transform,
    upper,
    when,
)

_WORD_CHAR = r"[\p{L}\p{N}]"
_SEPARATOR = r"[^\p{L}\p{N}]"
_SEPARATOR_EXCEPT_SPACE = r"[^\p{L}\p{N} ]"
_WORD_BREAK = "| "
_BEYOND_LATIN_AND_CYRILLIC = r"[^\x00-\x{1C3}\x{400}-\x{52F}]"


def _capitalize_words(text: Column | str) -> Column:
    """Capitalise each word. ``initcap`` only splits on spaces and would turn "TWO-TONE" into "Two-tone",
    so a temporary marker is inserted after each non-space separator. A literal pipe gets its own marker
    like any other separator, so removing the markers cannot corrupt the original text.
    """
    marked_text = regexp_replace(text, _SEPARATOR_EXCEPT_SPACE, "$0" + _WORD_BREAK)
    return replace(initcap(marked_text), lit(_WORD_BREAK), lit(""))


def title_case(text: Column | str) -> Column:
    """Uppercase the first character of each word and lowercase the rest, leaving separators unchanged.

    ``initcap`` is faster, but safe only for plain Latin and Cyrillic text: it applies Unicode title case,
    which differs from upper case for some other letters, and it also lowercases non-word symbols.
    """

    def capitalize_segment(segment: Column) -> Column:
        capitalized = concat(
            upper(left(segment, lit(1))), lower(substr(segment, lit(2)))
        )
        return when(segment.rlike(_WORD_CHAR), capitalized).otherwise(segment)

    segments = regexp_extract_all(text, lit(f"{_WORD_CHAR}+|{_SEPARATOR}+"), 0)
    use_initcap = (octet_length(text) == length(text)) | ~regexp_like(
        text, lit(_BEYOND_LATIN_AND_CYRILLIC)
    )
    return when(use_initcap, _capitalize_words(text)).otherwise(
        array_join(transform(segments, capitalize_segment), "")
    )


def has_word(text: Column | str, words: Iterable[str]) -> Column:
    """Return whether the text contains any of ``words`` as a case-sensitive, whole-word match."""
    pattern = "|".join(re.escape(word) for word in words)
    if not pattern:
        return lit(False)
    # Prefilter with a substring match: it is several times cheaper and lets most rows skip the word-boundary regex.
    return regexp_like(text, lit(pattern)) & regexp_like(
        text, lit(rf"(?:\A|{_SEPARATOR})(?:{pattern})(?:{_SEPARATOR}|\z)")
    )


def tokens(text: Column | str) -> Column:
    """Tokenise the text into maximal sequences of Unicode letters, digits and underscores, in order."""
    return regexp_extract_all(text, lit(r"[\p{L}\p{N}_]+"), 0)


def matches(text: Column | str, pattern: str) -> Column:
    """Return whether the entire text, including any trailing newline, matches ``pattern``."""
    return regexp_like(text, lit(rf"\A(?:{pattern})\z"))
