"""Test HTML block parsing, labeller gradients and extraction from unseen layouts. All pages are synthetic."""

from itertools import compress

import numpy as np
import pytest

from ledgerlens.llm import lstm
from ledgerlens.llm.block_labels import label_blocks_from_markup
from ledgerlens.llm.html_blocks import Page
from ledgerlens.llm.main_text import (
    extract_main_text,
    fit_block_labeller,
    extract_batch_main_text,
)
from tests.comparing import assert_rows_equal
from tests.llm.gradients import assert_gradients, perturb_weights
from tests.llm.made_up import PAGES_SCHEMA, make_random_text, with_conflicting_columns
from tests.made_up import make_df

MENU = "<ul><li><a href=/>Home</a><li><a href=/shop>Shop</a><li><a href=/help>Help</a></ul>"
TRAINING_LAYOUT = (
    f"<nav>{MENU}</nav><article>{{}}</article><footer>&copy; Example</footer>"
)
UNSEEN_LAYOUTS = {
    "semantic": f"""<header><h1>Daily</h1><nav>{MENU}</nav></header><main><article>{{}}<aside>{make_random_text(1, 30)}.</aside>
        </article><section id=comments><h2>Comments</h2><article><p>{make_random_text(2, 70)}.</article></section></main>
        <form><p>Get our letter.</p><input></form><footer><p>{make_random_text(3, 25)}.</footer>""",
    "named": f"""<body class="page sidebar-left"><div class=cookieBanner>We use cookies.</div>
        <div id=top-menu>{MENU}</div>
        <div class="row has-sidebar"><div class="post-body">{{}}<div class="ad-slot">{make_random_text(4, 20)}.</div></div>
        <div class=widget><p>{make_random_text(5, 60)}.</div></div><div role=contentinfo>{make_random_text(6, 9)}.</div>""",
    "bare": f"""<div>{MENU}</div><div><div>{{}}</div><div><h3>More</h3>{MENU}</div></div>
        <div>&copy; {make_random_text(7, 6)}</div>""",
    "table": f"<table><tr><td>{MENU}<td>{{}}<td>{MENU}</table>",
    "flat": f"{MENU}{{}}<p>&copy; {make_random_text(8, 6)}</p>",
}
MISLEADING_LAYOUTS = {
    "page-wide form": f"<form>{MENU}<div id=content>{{}}</div><div class=footer>{make_random_text(9, 9)}</div></form>",
    "unclosed header": f"<div class=header>{MENU}<div class=content>{{}}</div><footer>{make_random_text(10, 9)}</footer>",
    "named wrapper": f"<div class=sidebar-right><article>{{}}</article><div class=sidebar>{make_random_text(11, 40)}</div></div>",
    "teasers": "<div class=post>{}</div>"
    + f"<article><h3><a href=/>Next</a></h3><p>{make_random_text(12, 40)}.</article>"
    * 3,
    "nameless comments": f"<main><article>{{}}</article><div><h3>Said</h3><p>{make_random_text(13, 50)}.</div></main>",
    "site title": "<header><div class=content><h1>Daily</h1><p>All the news</div></header><article>{}</article>",
    "titled dialog": f"<dialog><div class=content><h1>Join</h1><p>{make_random_text(14, 9)}.</div></dialog><main>{{}}</main>",
}
UNSEEN_LAYOUTS |= MISLEADING_LAYOUTS


def article(seed: int, num_paragraphs: int) -> tuple[str, str]:
    texts = [
        make_random_text((seed, "title"), 6),
        *(
            make_random_text((seed, n), 2 + (seed + 37 * n) % 90) + "."
            for n in range(num_paragraphs)
        ),
    ]
    return f"<h1>{texts[0]}</h1><p>" + "<p>".join(texts[1:]) + "</p>", " ".join(texts)


@pytest.fixture(scope="module")
def labeller(spark):
    rows = [
        (n, None, TRAINING_LAYOUT.format(article(n, 1 + n % 9)[0])) for n in range(60)
    ]
    return fit_block_labeller(make_df(spark, rows, PAGES_SCHEMA))


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        ("<P>a<B>b</b> <i>c<br>d\n\t e<p>f", ["ab c d e", "f"]),
        (
            "<title>t</title><script>if (a<b) x='</p>'</script ><style>p{}</style><!-- <p>no -->yes",
            ["yes"],
        ),
        (
            "<p title='a>b'>&lt;p&gt; &amp;amp; &#x1F600;&eacute; 1 < 2",
            ["<p> &amp; 😀é 1 < 2"],
        ),
        (
            "<div>a<div hidden>b</div><span style='display: none'>c</span>d<button>e</button></div>f",
            ["ad", "f"],
        ),
        (
            "<ul><li>a<ul><li>b</ul>c<li>d</ul></div></p>e<hr>f<a href='",
            ["a", "b", "c", "d", "e", "f"],
        ),
        ("<div>" * 20_000 + "deep&#" + "9" * 5000, ["deep\ufffd"]),
    ],
    ids=["inline", "raw", "references", "unseen", "unclosed", "deep"],
)
def test_parses_blocks_from_malformed_html(html, blocks):
    assert [block.text for block in Page(html).blocks] == blocks


def test_bilstm_gradients_match_finite_differences_and_context_is_bidirectional():
    rng = np.random.default_rng(2)
    lengths = [3, 0, 6, 1]
    features = rng.integers(256, size=(10, 7))
    labels = rng.integers(2, size=10)
    weights = perturb_weights(lstm.init_weights(7, width=5, hidden=3, seed=1))

    def compute_loss(params):
        logits = lstm.BiLstmForwardPass(params, features, lengths).logits
        return (np.logaddexp(0, logits) - labels * logits).mean()

    forward_pass = lstm.BiLstmForwardPass(weights, features, lengths)
    assert_gradients(forward_pass.gradients(labels), compute_loss, weights)
    features[5] = 0
    changed_mask = ~np.isclose(
        lstm.BiLstmForwardPass(weights, features, lengths).logits,
        forward_pass.logits,
        rtol=1e-12,
        atol=0,
    )
    assert np.flatnonzero(changed_mask).tolist() == [3, 4, 5, 6, 7, 8]


@pytest.mark.parametrize("layout", MISLEADING_LAYOUTS)
def test_labels_are_correct_despite_misleading_markup(layout):
    html, text = article(1, 5)
    page = Page(MISLEADING_LAYOUTS[layout].format(html))
    assert (
        " ".join(
            block.text
            for block in compress(page.blocks, label_blocks_from_markup(page))
        )
        == text
    )


@pytest.mark.parametrize("layout", UNSEEN_LAYOUTS)
def test_extracts_articles_from_unseen_layouts(labeller, layout):
    articles = [article(1000 + n, 3 + n % 12) for n in range(40)]
    extracted_texts = extract_batch_main_text(
        [UNSEEN_LAYOUTS[layout].format(html).encode() for html, _ in articles], labeller
    )
    assert (
        sum(
            text == expected
            for text, (_, expected) in zip(extracted_texts, articles, strict=True)
        )
        >= 38
    )


def test_handles_edge_case_rows_and_very_long_article(spark, labeller):
    html, text = article(5, 3000)
    rows = [(1, None, None), (2, "u", ""), (3, "u", f"<nav>{MENU}</nav>")]
    rows += [(None, "u", TRAINING_LAYOUT.format(html))] * 2
    result_df = extract_main_text(
        with_conflicting_columns(make_df(spark, rows, PAGES_SCHEMA), "text", "n_chars"),
        labeller,
    )
    expected = [
        (1, None, "", 0),
        (2, "u", "", 0),
        (3, "u", "", 0),
        *[(None, "u", text, len(text))] * 2,
    ]
    assert_rows_equal(result_df.select("page_id", "url", "text", "n_chars"), expected)


def test_trains_on_pages_with_many_blocks_without_layout_augmentation(spark):
    comments = "".join(f"<p>{make_random_text(n, 20)}." for n in range(120))
    layout = f"<nav>{MENU * 50}</nav><article>{{}}</article><section id=comments>{comments}</section>"
    rows = [(n, None, layout.format(article(n, 1 + n % 9)[0])) for n in range(20)]
    labeller = fit_block_labeller(
        make_df(spark, rows, PAGES_SCHEMA), layouts=0, updates=100
    )
    html, text = article(1000, 6)
    assert extract_batch_main_text([layout.format(html).encode()], labeller) == [text]


def test_handles_input_without_training_data(spark):
    assert_rows_equal(extract_main_text(make_df(spark, [], PAGES_SCHEMA)), [])
    assert_rows_equal(
        extract_main_text(make_df(spark, [(1, None, None)], PAGES_SCHEMA)),
        [(1, None, None, "", 0)],
    )
