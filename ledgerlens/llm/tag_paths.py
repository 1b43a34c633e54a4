"""Encode each block's tag path as a bitmask of its enclosing tags and the page regions they indicate."""

import re
from collections.abc import Iterator

from ledgerlens.llm.html_blocks import BLOCK_TAGS, Element, Page

# Page regions and the tags and keywords (in class names, ids and ARIA roles) that identify them.
REGION_TAGS = {
    "main": ("article", "main"),
    "menu": ("nav", "menu"),
    "header": ("header",),
    "footer": ("footer",),
    "sidebar": ("aside",),
    "notice": ("dialog",),
    "form": ("form",),
}
REGION_KEYWORDS = {
    "main": ("article", "main", "content", "post", "entry", "story", "prose"),
    "menu": (
        "nav",
        "navbar",
        "navigation",
        "menu",
        "breadcrumb",
        "breadcrumbs",
        "pagination",
        "topbar",
        "toolbar",
    ),
    "header": ("header", "masthead", "banner", "logo"),
    "footer": ("footer", "foot", "contentinfo", "copyright", "legal", "colophon"),
    "sidebar": (
        "sidebar",
        "side",
        "aside",
        "complementary",
        "widget",
        "related",
        "recommended",
        "trending",
    ),
    "notice": (
        "cookie",
        "cookies",
        "consent",
        "gdpr",
        "notice",
        "alert",
        "popup",
        "modal",
        "dialog",
        "disclaimer",
    ),
    "advert": (
        "ad",
        "ads",
        "advert",
        "adverts",
        "advertisement",
        "promo",
        "sponsor",
        "sponsored",
    ),
    "form": (
        "form",
        "newsletter",
        "subscribe",
        "signup",
        "login",
        "search",
        "share",
        "social",
    ),
    "comments": ("comment", "comments", "reply", "replies", "responses", "discussion"),
}

TAG_TO_REGION = {tag: region for region, tags in REGION_TAGS.items() for tag in tags}
PATH_BITS = {
    name: 1 << bit
    for bit, name in enumerate(
        [*(f"<{tag}>" for tag in sorted(BLOCK_TAGS)), *REGION_KEYWORDS]
    )
}
BOILERPLATE_MASK = sum(
    PATH_BITS[region] for region in REGION_KEYWORDS if region not in ("main", "header")
)

_MAIN_MASK = PATH_BITS["main"] | PATH_BITS["<main>"] | PATH_BITS["<article>"]
_FORM_MASK = PATH_BITS["form"] | PATH_BITS["<form>"]
_NON_MAIN_MASK = BOILERPLATE_MASK | PATH_BITS["header"]
_ANY_REGION_MASK = (
    _MAIN_MASK | _NON_MAIN_MASK | sum(PATH_BITS[f"<{tag}>"] for tag in TAG_TO_REGION)
)
_KEYWORD_TO_REGION = {
    keyword: region
    for region, keywords in REGION_KEYWORDS.items()
    for keyword in keywords
}
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Tokens after these qualifiers describe an element's neighbours or topic, as in "has-sidebar" and "tag-social".
_QUALIFIERS = frozenset({"has", "with", "without", "no", "and", "tag", "category"})


def _element_bits(element: Element) -> int:
    bits = PATH_BITS.get(f"<{element.tag}>", 0) | PATH_BITS.get(
        TAG_TO_REGION.get(element.tag), 0
    )
    for name in element.names.split() if element.tag not in ("html", "body") else ():
        for token in map(str.lower, _NAME_TOKEN_PATTERN.findall(name)):
            if token in _QUALIFIERS:
                break
            bits |= PATH_BITS.get(_KEYWORD_TO_REGION.get(token), 0)
    return bits


def _propagate_bits(page: Page, element_bits: list[int]) -> list[int]:
    """Combine each element's bits with those of its ancestors.

    An ``article`` does not inherit form bits. Main-content bits set inside a non-main region are ignored,
    since the "content" of a header or notice is not the page's main content.
    """
    paths = [0]
    for index, element in enumerate(page.elements[1:], 1):
        inherited = paths[element.parent] & (
            ~_FORM_MASK if element.tag == "article" else -1
        )
        paths.append(
            inherited
            | element_bits[index] & (~_MAIN_MASK if inherited & _NON_MAIN_MASK else -1)
        )
    return paths


def _iter_ancestors(page: Page, index: int) -> Iterator[int]:
    while index := page.elements[index].parent:
        yield index


def _compute_content_stats(
    page: Page, element_bits: list[int]
) -> tuple[list[int], list[bool]]:
    """Return each element's prose length and whether it has a title, excluding nested boilerplate regions."""
    prose_chars = [0] * len(element_bits)
    has_title = [False] * len(element_bits)
    for block in page.blocks:
        if page.elements[block.element].tag == "h1":
            has_title[block.element] = True
        else:
            prose_chars[block.element] += len(block.text) - block.link_chars
    for index in range(len(element_bits) - 1, 0, -1):
        parent = page.elements[index].parent
        prose_chars[parent] += (
            0 if element_bits[index] & _NON_MAIN_MASK else prose_chars[index]
        )
        has_title[parent] |= (
            has_title[index] and not element_bits[index] & BOILERPLATE_MASK
        )
    return prose_chars, has_title


def _find_teasers(page: Page) -> set[int]:
    """Return the indices of ``article`` elements whose first heading is entirely link text."""
    nearest_article = [0]
    for index, element in enumerate(page.elements[1:], 1):
        nearest_article.append(
            index if element.tag == "article" else nearest_article[element.parent]
        )
    headings = [
        block
        for block in page.blocks
        if page.elements[block.element].tag in ("h1", "h2", "h3", "h4")
    ]
    first_headings = {
        nearest_article[block.element]: block for block in reversed(headings)
    }
    return {
        index
        for index, block in first_headings.items()
        if index and block.link_chars == len(block.text)
    }


def _correct_region_bits(page: Page, element_bits: list[int]) -> list[int]:
    """Return ``element_bits`` with the region bits that contradict the page structure cleared.

    A content candidate is a main region or form with a title and prose. Inside a non-main region, it must
    also contain more prose than the page has outside all such regions. Ancestors of the longest candidate
    or ``main`` element are treated as page wrappers, e.g. a page-wide form or an unclosed header.
    If there are candidates, teasers outside them lose their main-content bits. If any candidates are
    ``article`` elements, everything outside those articles does.
    """
    (prose_chars, has_title), paths, corrected = (
        _compute_content_stats(page, element_bits),
        _propagate_bits(page, element_bits),
        list(element_bits),
    )
    candidates = [
        index
        for index, bits in enumerate(element_bits)
        if bits & (_MAIN_MASK | PATH_BITS["<form>"])
        and has_title[index]
        and prose_chars[index]
        > (prose_chars[0] if paths[index] & _NON_MAIN_MASK else 0)
    ]
    main_indices = [
        index for index, element in enumerate(page.elements) if element.tag == "main"
    ]
    for indices in filter(None, (candidates, main_indices)):
        longest = max(indices, key=prose_chars.__getitem__)
        for index in (longest, *_iter_ancestors(page, longest)):
            corrected[index] &= _MAIN_MASK | ~_ANY_REGION_MASK
    if not candidates:
        return corrected

    articles = {index for index in candidates if page.elements[index].tag == "article"}
    content_roots = articles or set(candidates)
    teasers = _find_teasers(page)
    in_content = _propagate_bits(
        page, [index in content_roots for index in range(len(element_bits))]
    )
    exclusions = (
        not in_content[index] and (articles or index in teasers)
        for index in range(len(element_bits))
    )
    return [
        bits & ~_MAIN_MASK if is_excluded else bits
        for bits, is_excluded in zip(corrected, exclusions, strict=True)
    ]


def encode_tag_paths(page: Page) -> list[int]:
    """Return one bitmask per block, combining the `PATH_BITS` of its enclosing elements."""
    paths = _propagate_bits(
        page, _correct_region_bits(page, list(map(_element_bits, page.elements)))
    )
    return [paths[block.element] for block in page.blocks]
