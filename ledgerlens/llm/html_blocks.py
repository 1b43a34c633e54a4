"""Linear-time parsing of possibly malformed HTML into leaf blocks of visible text."""

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape

# Block-level elements delimit text blocks. All others, such as ``b`` and ``span``, are treated as inline.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre section summary table "
    "tbody td tfoot th thead tr ul".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements whose content is not parsed as markup, and elements that render no body text.
RAW_TAGS = frozenset(
    "script style title textarea noscript iframe noembed noframes".split()
)
NON_TEXT_TAGS = frozenset(
    "template svg select button object canvas audio video datalist".split()
)
# Maps a start tag to the open elements it implicitly closes.
CLOSED_BY = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

_MARKUP_PATTERN = re.compile(
    r"""<(?:(/?)([A-Za-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?|!--.*?(?:-->|\Z)|[!?/][^>]*+>?)""",
    re.DOTALL,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_RAW_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*>?|\Z", re.IGNORECASE) for tag in RAW_TAGS
}


@dataclass(slots=True)
class Element:
    """An HTML element with its parent index and its ``class``, ``id`` and ``role`` values."""

    tag: str
    parent: int
    names: str = ""
    unseen: bool = False


@dataclass(slots=True)
class Block:
    """A text block with the index of its enclosing element and its number of link characters."""

    text: str
    element: int
    link_chars: int


class Page:
    """A parsed page, with `blocks` in document order and `elements` ordered parents before children.

    Character references are decoded, and consecutive whitespace in a block is collapsed to one space.
    """

    def __init__(self, html: str):
        self.elements, self.blocks = [Element("", 0)], []
        self._open, self._open_tags = 0, Counter()
        self._pieces = []
        self._link_chars = 0
        self._in_link = False
        pos = 0
        while match := _MARKUP_PATTERN.search(html, pos):
            self._add_text(html[pos : match.start()])
            pos, (closing, tag, attributes) = match.end(), match.groups("")
            tag = tag.lower()
            if closing:
                self._end(tag)
            elif tag in RAW_TAGS and not attributes.endswith("/"):
                pos = _RAW_END_PATTERNS[tag].search(html, pos).end()
            elif tag:
                self._start(tag, attributes)
        self._add_text(html[pos:])
        self._finish_block()

    def _add_text(self, text: str) -> None:
        if text and not self.elements[self._open].unseen:
            # Truncate numeric references: code points have at most seven digits, and Python rejects huge integers.
            text = unescape(
                re.sub(r"&#0*([0-9]{1,8})[0-9]*", r"&#\1", text)
                if "&#" in text
                else text
            )
            self._pieces.append(text)
            self._link_chars += self._in_link * len(text)

    def _finish_block(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                self.blocks.append(
                    Block(text, self._open, min(self._link_chars, len(text)))
                )
            self._pieces, self._link_chars = [], 0

    def _close_innermost(self) -> str:
        element = self.elements[self._open]
        if not element.unseen:
            self._finish_block()
        self._open = element.parent
        self._open_tags[element.tag] -= 1
        return element.tag

    def _start(self, tag: str, attributes: str) -> None:
        is_block = tag in BLOCK_TAGS
        if is_block:
            while self.elements[self._open].tag in ("p", *CLOSED_BY.get(tag, ())):
                self._close_innermost()
        elif tag == "br":
            self._add_text(" ")
        attr_values = {
            name.lower(): "".join(value)
            for name, *value in _ATTRIBUTE_PATTERN.findall(attributes)
        }
        if tag == "a":
            self._in_link = "href" in attr_values
        is_hidden = (
            self.elements[self._open].unseen
            or tag in NON_TEXT_TAGS
            or "hidden" in attr_values
        )
        is_hidden = is_hidden or bool(
            _HIDDEN_STYLE_PATTERN.search(attr_values.get("style", ""))
        )
        if is_block and not is_hidden:
            self._finish_block()
        if (
            is_block or is_hidden and not attributes.endswith("/")
        ) and tag not in VOID_TAGS:
            names = " ".join(
                attr_values[name]
                for name in ("class", "id", "role")
                if name in attr_values
            )
            self.elements.append(Element(tag, self._open, names, is_hidden))
            self._open = len(self.elements) - 1
            self._open_tags[tag] += 1

    def _end(self, tag: str) -> None:
        if tag in ("a", "li", "td", "nav"):
            self._in_link = False
        while self._open_tags[tag] and self._close_innermost() != tag:
            pass
        if tag == "p" and not self.elements[self._open].unseen:
            self._finish_block()
