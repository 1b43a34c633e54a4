"""Generate training data for the block classifier using weak supervision and synthetic layouts.

When a page's markup identifies its article, labels are derived from the markup. However, a crawl may contain
few distinct layouts, and the pages that most need a model lack such markup. Each sampled page's text is therefore
also rendered in random layouts, from fully semantic HTML to plain ``div`` elements, with labels known by construction.
"""

from html import escape
from random import Random

from ledgerlens.llm.html_blocks import Page
from ledgerlens.llm.tag_paths import (
    BOILERPLATE_MASK,
    REGION_TAGS,
    REGION_KEYWORDS,
    PATH_BITS,
    encode_tag_paths,
)

_ARTICLE_MARKER = "\x02"
_PARAGRAPH_STYLES = (
    ("<div>", "</div>"),
    ("<div><p>", "</div>"),
    ("<section><p>", "</section>"),
    ("", "<br><br>"),
)


def label_blocks_from_markup(page: Page) -> list[bool]:
    """Label blocks as content if the markup places them only in the main region, excluding link-only list items.

    A title also counts as content if it is in the main region's header or stands alone just before the content.
    """
    labels = [False]
    for block, path in zip(
        page.blocks[::-1], encode_tag_paths(page)[::-1], strict=True
    ):
        in_main, in_header, is_title, is_item = (
            path & PATH_BITS[name] for name in ("main", "header", "<h1>", "<li>")
        )
        is_boilerplate = (
            path & BOILERPLATE_MASK or is_item and block.link_chars == len(block.text)
        )
        in_article = (
            (is_title or not in_header)
            if in_main
            else is_title and not in_header and labels[-1]
        )
        labels.append(bool(in_article and not is_boilerplate))
    return labels[:0:-1]


class _LayoutGenerator:
    """Generates a random HTML page from tokenised ``texts``. Article blocks are prefixed with `_ARTICLE_MARKER`."""

    def __init__(self, texts: list[list[str]], rng: Random):
        self.texts, self.random = texts, rng
        self.semantic = rng.choice([0, 0.5, 1])
        self.announced = rng.choice([0, 0, 0, 0.5, 0.9, 1, 1])
        self.flat = 0 if self.announced else rng.choice([0, 0.5, 1])
        self.bare = rng.choice(
            ["<div>{}</div>"] * 4
            + ["<section>{}</section>", "<table><tr><td>{}</table>"]
        )

    def chance(self, probability: float) -> bool:
        return self.random.random() < probability

    def some(self, min_count: int, max_count: int) -> range:
        return range(self.random.randint(min_count, max_count))

    def words(self, max_words: int) -> str:
        words = self.random.choice(self.texts)
        count = self.random.randint(1 + max_words // 4, max_words)
        return escape(" ".join(words[-count:] if self.chance(0.7) else words[:count]))

    def part(self, region: str, content: str, announce: bool = False) -> str:
        if not announce and not self.chance(self.announced):
            is_flat = region in ("main", "menu", "footer") and self.chance(self.flat)
            return f"{content}<hr>" if is_flat else self.bare.format(content)
        if region in REGION_TAGS and self.chance(self.semantic):
            tag = self.random.choice(REGION_TAGS[region])
            return f"<{tag}>{content}</{tag}>"
        tag = self.random.choice(["div", "div", "section"])
        return f'<{tag} class="{REGION_KEYWORDS[region][0]}">{content}</{tag}>'

    def links(self) -> str:
        links = [
            f'<a href="/">{self.words(self.random.choice([2, 8]))}</a>'
            for _ in self.some(2, 7)
        ]
        return (
            f"<ul><li>{'<li>'.join(links)}</ul>"
            if self.chance(0.7)
            else " | ".join(links)
        )

    def text(self, max_words: int) -> str:
        return self.random.choice(
            ["{}", "<p>{}</p>", "<p>{}</p>", "<div>{}</div>"]
        ).format(self.words(max_words))

    def heading(self) -> str:
        level = self.random.randint(2, 4)
        return f"<h{level}>{self.words(3)}</h{level}>" * self.chance(0.5)

    def comment(self, has_author: bool) -> str:
        tag = (
            self.random.choice(["div", "li", "article"])
            if self.announced == 1
            else "div"
        )
        return f"<{tag}>{f'<p>{self.words(2)}</p>' * has_author}{self.text(60)}</{tag}>"

    def furniture(self, region: str, announce: bool = False) -> str:
        if region == "menu":
            content = self.links()
        elif region == "header":
            site_name = (
                f"<h1>{self.words(3)}</h1>" if self.chance(0.3) else self.text(6)
            )
            content = site_name + self.links() * self.chance(0.5)
        elif region == "footer" and self.chance(max(0.5, self.flat)):
            content = (
                f"<p>&copy; {self.words(15)} {self.links() * self.chance(0.4)}</p>"
            )
        elif region == "comments":
            has_author = self.chance(0.6)
            content = self.heading() + "".join(
                self.comment(has_author) for _ in self.some(1, 6)
            )
        else:
            word_limits = 8, 20, 25 + int(50 * self.announced)
            texts = "".join(
                self.text(self.random.choice(word_limits)) for _ in self.some(1, 2)
            )
            content = (
                self.heading() * (region == "sidebar")
                + texts
                + self.links() * self.chance(0.35)
            )
        return self.part(region, content, announce)

    def passage(self) -> str:
        def sample_article_text(max_words: int) -> str:
            return _ARTICLE_MARKER + self.words(max_words)

        if self.chance(0.8):
            return (
                f"<p>{sample_article_text(self.random.choice([4, 40, 200, 200]))}</p>"
            )
        templates = (
            "<h2>{0}</h2>",
            "<h3>{0}</h3>",
            "<h4>{0}</h4>",
            "<ul><li>{0}<li>{1}</ul>",
            "<ol><li>{1}<li>{0}</ol>",
            "<blockquote><p>{1}</blockquote>",
            "<pre>{1}</pre>",
            "<div>{1}</div>",
            "<dl><dt>{0}<dd>{1}</dl>",
            "<table><tr><th>{0}<td>{0}<tr><td>{0}<td>{1}</table>",
            "<section><h2>{0}</h2><p>{1}</section>",
            "<figure><figcaption>{0}</figure>",
            '<p>{1} <a href="/">{0}</a></p>',
        )
        return self.random.choice(templates).format(
            sample_article_text(6), sample_article_text(40)
        )

    def article(self) -> str:
        if self.chance(0.12):
            return self.part(
                "main",
                _ARTICLE_MARKER
                + "<br><br>".join(self.words(200) for _ in self.some(3, 12)),
            )
        passages = [
            self.passage() for _ in self.some(1, self.random.choice([3, 10, 10, 30]))
        ]
        open_tag, close_tag = self.random.choice(
            [("<p>", "</p>")] * 5 + list(_PARAGRAPH_STYLES)
        )
        passages = [
            open_tag + text[3:-4] + close_tag if text.startswith("<p>") else text
            for text in passages
        ]
        for region in ("advert", "sidebar", "form", "notice", "menu"):
            if self.chance(0.15 * max(self.announced, region == "menu")):
                passages.insert(
                    self.random.randint(0, len(passages)),
                    self.furniture(region, announce=region != "menu"),
                )
        tag = self.random.choice(["h1", "h1", "h1", "h2", "div"])
        title = f"<{tag}>{_ARTICLE_MARKER}{self.words(12)}</{tag}>" * self.chance(0.8)
        body = "".join(passages)
        if tag == "h1" and self.chance(0.25 * self.announced):
            title = self.part(
                "header", title + self.text(5) * self.chance(0.5), announce=True
            )
        elif tag == "h1" and self.chance(0.15):
            return self.bare.format(title + self.part("main", body))
        if self.chance(0.2):
            body = self.part("main", body)
        tail = [
            region
            for region in ("footer", "comments")
            if self.chance(0.15 * self.announced)
        ]
        return self.part(
            "main",
            title
            + body
            + "".join(self.furniture(region, announce=True) for region in tail),
        )

    def page(self) -> str:
        def sample_boilerplate(*regions: str) -> str:
            return "".join(
                self.furniture(region)
                for region in self.random.sample(regions, len(regions))
                if self.chance(0.5)
            )

        content = (
            sample_boilerplate("advert", "sidebar") * self.chance(0.5) + self.article()
        )
        content += sample_boilerplate(
            "comments", "sidebar", "advert", "form"
        ) * self.chance(1 - 0.8 * self.flat)
        if self.chance(0.4):
            content = (
                self.part("main", content)
                if self.announced == 1
                else f"<div>{content}</div>"
            )
        body = (
            sample_boilerplate("header", "menu", "menu", "notice")
            + content
            + sample_boilerplate("footer", "footer", "notice")
        )
        return (
            self.random.choice(
                ["<html><body>", "<html><body><div>", "<body><table><tr><td>", ""]
            )
            + body
        )


def generate_labelled_pages(
    page: Page, n_layouts: int, seed: int
) -> list[tuple[Page, list[bool]]]:
    """Return (page, block labels) pairs: ``page`` if its markup identifies content, plus ``n_layouts`` variants."""
    labels = label_blocks_from_markup(page)
    rng = Random(seed)
    examples = [(page, labels)] if any(labels) else []
    prose_mask = labels if examples else [not block.link_chars for block in page.blocks]
    texts = [
        block.text.split()
        for block, is_prose in zip(page.blocks, prose_mask, strict=True)
        if is_prose
    ]
    for _ in range(n_layouts if texts else 0):
        synthetic_page = Page(_LayoutGenerator(texts, rng).page())
        examples.append(
            (
                synthetic_page,
                [
                    block.text.startswith(_ARTICLE_MARKER)
                    for block in synthetic_page.blocks
                ],
            )
        )
    return examples
