"""Normalise obfuscated identifiers while tracking each character's offset in the source text."""

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Callable
from dataclasses import dataclass
from operator import itemgetter

DIGIT_NAMES = (
    "zero",
    "one",
    "two",
    "three",
    "four",
    "five",
    "six",
    "seven",
    "eight",
    "nine",
)

# Non-ASCII letters and punctuation, each paired by position with the ASCII character it resembles.
CONFUSABLES = (
    ("аеіјорѕсухһԁԛԝАВЕІЈКМНОРЅСТУХ", "aeijopscyxhdqwABEIJKMHOPSCTYX"),
    ("αικνορυΑΒΕΖΗΙΚΜΝΟΡΤΥΧ", "aikvopuABEZHIKMNOPTYX"),
    ("‐‑‒–−。｡", "-----.."),
)

# Unicode blocks containing digits of other scripts, or full-width, circled and mathematical forms of ASCII.
VARIANT_BLOCKS = (
    range(0x00A0, 0x00A1),
    range(0x0660, 0x1050),
    range(0x2000, 0x2060),
    range(0x2460, 0x2500),
    range(0x3000, 0x3001),
    range(0xFE50, 0xFF60),
    range(0x1D400, 0x1D800),
)


def _build_homoglyph_map() -> dict[int, str]:
    """Build a translation table from homoglyph code points to single ASCII characters."""
    table = {
        ord(glyph): ascii_char
        for glyphs, ascii_chars in CONFUSABLES
        for glyph, ascii_char in zip(glyphs, ascii_chars, strict=True)
    }
    for block in VARIANT_BLOCKS:
        for character in map(chr, block):
            normalised = (
                str(int(character))
                if character.isdecimal()
                else unicodedata.normalize("NFKC", character)
            )
            if len(normalised) == 1 and normalised.isascii():
                table[ord(character)] = normalised
    return table


HOMOGLYPHS = _build_homoglyph_map()

Edit = tuple[int, int, int, int]
"""A length-changing replacement: (output start, output end, input start, input end)."""


@dataclass(frozen=True)
class Transducer:
    """Replaces every match of `pattern` with the result of calling `output` on it."""

    pattern: re.Pattern
    output: Callable[[re.Match], str]

    def run(self, text: str) -> tuple[str, list[Edit]]:
        """Return the rewritten text and the edits that align it with ``text``."""
        edits: list[Edit] = []

        def replace_match(match: re.Match) -> str:
            replacement = self.output(match)
            if len(replacement) != len(match[0]):
                start = match.start() + (edits[-1][1] - edits[-1][3] if edits else 0)
                edits.append((start, start + len(replacement), *match.span()))
            return replacement

        return self.pattern.sub(replace_match, text), edits


def _bracketed_pattern(word: str) -> str:
    return rf"(?: [\[({{<]|[\[({{<]) ?(?:{word}) ?[\])}}>] ?"


_DIGIT_PATTERN = "(?i:" + "|".join(DIGIT_NAMES) + ")"
_DOT_PATTERN = (
    _bracketed_pattern(r"(?i:dot)|\.") + r"|[ _-](?i:dot)[ _-](?=[A-Za-z0-9])"
)
_BRACKETED_AT = _bracketed_pattern("(?i:at)|@")
_BARE_AT = "[ _-](?i:at)[ _-]"
_EMAIL_PATTERN = (
    rf"(?>{_DOT_PATTERN}|[A-Za-z0-9._%+-]){{1,64}}?(?:{_BRACKETED_AT}|{_BARE_AT}| ?@ ?)"
    rf"[A-Za-z0-9-]{{1,63}}(?:{_DOT_PATTERN}|\.[A-Za-z])"
)
# A bare "at" is common in prose, so match it only in upper case or before an obfuscated domain, and
# never when it introduces an address, as in "write to me at ann dot lee at example dot org".
_AT_PATTERN = rf"{_BRACKETED_AT}|(?: @ | AT |{_BARE_AT}(?=[A-Za-z0-9.-]{{1,255}}(?:{_DOT_PATTERN})))(?!{_EMAIL_PATTERN})"
_LETTER_RANGES = r"A-Za-z\xc0-\u024f"

TRANSDUCERS = (
    Transducer(re.compile(r"[\xad\u200b-\u200f\u2060\ufeff]"), lambda _: ""),
    Transducer(
        re.compile(r"[\xa0\u0370-\U0001d7ff]+"),
        lambda match: match[0].translate(HOMOGLYPHS),
    ),
    Transducer(
        re.compile(
            rf"(?<![{_LETTER_RANGES}])({_DIGIT_PATTERN})(?![{_LETTER_RANGES}])(?:[ -](?={_DIGIT_PATTERN}(?![{_LETTER_RANGES}])))?",
            re.ASCII,
        ),
        lambda match: str(DIGIT_NAMES.index(match[1].lower())),
    ),
    Transducer(
        re.compile(rf"[Pp](?<![{_LETTER_RANGES}].)(?i:lus) ?(?=[0-9])"), lambda _: "+"
    ),
    Transducer(re.compile(rf"(?=[ _\[({{<-])(?:{_AT_PATTERN})"), lambda _: "@"),
    Transducer(re.compile(rf"(?=[ _\[({{<-])(?:{_DOT_PATTERN})"), lambda _: "."),
)


def _source_span(edits: list[Edit], position: int) -> tuple[int, int]:
    """Map the character at ``position`` in a transducer's output back to its input span."""
    index = bisect_right(edits, position, key=itemgetter(0))
    _, end, source_start, source_end = edits[index - 1] if index else (0, 0, 0, 0)
    if position < end:
        return source_start, source_end
    source_position = position - end + source_end
    return source_position, source_position + 1


@dataclass(frozen=True)
class DeobfuscatedText:
    """The text after applying all `TRANSDUCERS`, with the edits made by each."""

    text: str
    alignments: list[list[Edit]]

    def source_span(self, start: int, end: int) -> tuple[int, int]:
        """Map ``text[start:end]``, which must be non-empty, back to its span in the original text."""
        for edits in reversed(self.alignments):
            start = _source_span(edits, start)[0]
            end = _source_span(edits, end - 1)[1]
        return start, end


def deobfuscate(text: str) -> DeobfuscatedText:
    """Strip invisible characters, then map homoglyphs, spelt-out digits, "plus", "at" and "dot" to ASCII symbols."""
    alignments = []
    for transducer in TRANSDUCERS:
        text, edits = transducer.run(text)
        alignments.append(edits)
    return DeobfuscatedText(text, alignments)
