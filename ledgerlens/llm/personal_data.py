"""Detect and mask PII (email addresses, IP addresses, card and phone numbers), including obfuscated forms.

Detectors run on the original text and again after `deobfuscate`. Matches found only in the second
pass are mapped back to their original offsets. Rows are processed independently, in time linear in
the text length, with no shuffle.
"""

import re
import string
from bisect import bisect_right
from collections.abc import Callable, Iterator
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from ledgerlens.llm.batches import map_text_batches
from ledgerlens.llm.deobfuscation import deobfuscate

SPANS_SCHEMA = "array<struct<kind: string, start: long, end: long, disguised: boolean>>"

_MAILBOX_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+")
# Starting only at a number's first digit finds the same matches without rescanning long numbers.
_IP_PATTERN = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9]++)+")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


class Span(NamedTuple):
    """A PII match covering the code points from `start` (inclusive) to `end` (exclusive)."""

    kind: str
    start: int
    end: int
    disguised: bool


def _extract_digits(text: str) -> list[int]:
    return [int(character) for character in text if character.isdigit()]


def _is_ip(text: str) -> bool:
    octets = [octet.lstrip("0") for octet in text.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(text: str) -> bool:
    digits = _extract_digits(text)[::-1]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 12 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_phone(text: str) -> bool:
    return 9 <= len(_extract_digits(text)) <= 15


def _find_emails(text: str) -> Iterator[tuple[int, int]]:
    """Yield email spans by expanding from each ``@``; matching the local part first would rescan long words."""
    min_start = 0
    for domain in _DOMAIN_PATTERN.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_MAILBOX_CHARACTERS)
        )
        if start < domain.start():
            yield start, domain.end()
            min_start = domain.end()
        else:
            min_start = domain.start() + 1


def _make_detector(
    pattern: re.Pattern, is_valid: Callable[[str], bool]
) -> Callable[[str], Iterator[tuple[int, int]]]:
    return lambda text: (
        match.span() for match in pattern.finditer(text) if is_valid(match[0])
    )


DETECTORS = {
    "email": _find_emails,
    "ip": _make_detector(_IP_PATTERN, _is_ip),
    "card": _make_detector(_CARD_PATTERN, _is_card),
    "phone": _make_detector(_PHONE_PATTERN, _is_phone),
}


def find_spans(text: str) -> list[Span]:
    """Return the PII spans in ``text``, sorted by start offset and then by kind in `DETECTORS` order."""
    deobfuscated, spans = deobfuscate(text), []
    for kind, detect in DETECTORS.items():
        literal_spans = list(detect(text))
        spans += [Span(kind, start, end, False) for start, end in literal_spans]
        if deobfuscated.text == text:
            continue
        for match_span in detect(deobfuscated.text):
            # "Meet (at) 10.30" looks like an email address but has no top-level domain.
            if (
                kind == "email"
                and not deobfuscated.text[match_span[1] - 2 : match_span[1]].isalpha()
            ):
                continue
            start, end = deobfuscated.source_span(*match_span)
            insertion_index = bisect_right(literal_spans, (start, len(text)))
            if not insertion_index or literal_spans[insertion_index - 1][1] < end:
                spans.append(Span(kind, start, end, True))
    return sorted(spans, key=lambda span: span.start)


def mask(text: str) -> str:
    """Replace PII with ``[EMAIL]``, ``[IP]``, ``[CARD]`` or ``[PHONE]``, merging overlaps into the first placeholder."""
    parts, cursor = [], 0
    for span in find_spans(text):
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"[{span.kind.upper()}]"]
        cursor = max(cursor, span.end)
    return "".join(parts) + text[cursor:]


def _make_batch_function(
    function: Callable[[str], object],
) -> Callable[[list[bytes]], list]:
    return lambda texts: [function(text.decode(errors="replace")) for text in texts]


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Add a ``spans`` column of type `SPANS_SCHEMA` listing all PII matches in ``text``.

    For each kind, unobfuscated spans are the leftmost non-overlapping matches; a match that fails validation
    is dropped without trying a shorter one. Spans of different kinds may overlap, with ties in `DETECTORS` order.
    Null and empty texts have no spans, long texts are not truncated, and duplicate rows get identical spans.
    Empty input produces empty output. An existing ``spans`` column is overwritten; all others are preserved.
    """
    return docs.withColumn(
        "spans",
        map_text_batches(_make_batch_function(find_spans), "text", SPANS_SCHEMA),
    )


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """Apply `mask` to the ``text`` column, preserving nulls, all rows and all other columns."""
    return docs.withColumn(
        "text",
        when(
            col("text").isNotNull(),
            map_text_batches(_make_batch_function(mask), "text", "string"),
        ),
    )
