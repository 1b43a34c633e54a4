"""Extracting the article of a web page with a recurrent block labeller.

A page is a sequence of leaf blocks. A bidirectional LSTM reads their tag paths and hashed words, and
labels each block in the light of the whole page. The network is fitted to a bounded sample of the pages
and then applied in every task, without a shuffle.
"""

import zlib

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, length

from ledgerlens.llm import lstm
from ledgerlens.llm.adam import Weights
from ledgerlens.llm.batches import map_text_batches
from ledgerlens.llm.block_features import N_FEATURES, extract_block_features
from ledgerlens.llm.block_labels import generate_labelled_pages
from ledgerlens.llm.html_blocks import Page
from ledgerlens.llm.tables import sample_texts

_BATCH_BYTES = 1 << 20


def _parse_html(html: bytes) -> Page:
    return Page(html.decode("utf-8-sig", errors="replace"))


def fit_block_labeller(
    pages: DataFrame,
    max_pages: int = 300,
    layouts: int = 8,
    max_blocks: int = 100,
    updates: int = 600,
    seed: int = 42,
) -> Weights:
    """Train the labeller on at most ``max_pages`` distinct pages, each also set in ``layouts`` random layouts.

    A version of more than ``max_blocks`` blocks is described whole, and learnt from in consecutive windows of
    at most that many. If no sampled page has any text, the labeller keeps every block.
    """

    def examples_of(html: bytes) -> list[bytes]:
        versions = generate_labelled_pages(
            _parse_html(html), layouts, zlib.crc32(html, seed)
        )
        return [
            np.column_stack([extract_block_features([page]), labels]).tobytes()
            for page, labels in versions
        ]

    examples = map_text_batches(
        lambda batch: list(map(examples_of, batch)), "html", "array<binary>"
    )
    rows = (
        sample_texts(pages, "html", max_pages, seed)
        .select(explode(examples).alias("example"))
        .toArrow()
    )
    tables = [
        np.frombuffer(row, np.uint8).reshape(-1, N_FEATURES + 1)
        for row in sorted(rows["example"].to_pylist())
    ]
    weights = lstm.init_weights(N_FEATURES, width=32, hidden=16, seed=seed)
    if not tables:
        return {name: np.zeros_like(values) for name, values in weights.items()}
    lstm.train(
        weights,
        [(table[:, :-1], table[:, -1]) for table in tables],
        max_blocks,
        updates,
        seed,
    )
    return weights


def extract_batch_main_text(batch: list[bytes], labeller: Weights) -> list[str]:
    """For each page, the blocks that ``labeller`` takes for the article, in order and joined by a space."""
    pages = [_parse_html(html) for html in batch]
    labelling = lstm.BiLstmForwardPass(
        labeller, extract_block_features(pages), [len(page.blocks) for page in pages]
    )
    is_article = iter((labelling.logits >= 0).tolist())
    return [
        " ".join([block.text for block in page.blocks if next(is_article)])
        for page in pages
    ]


def extract_main_text(pages: DataFrame, labeller: Weights | None = None) -> DataFrame:
    """Add ``text``, the article in each row's ``html``, and its length ``n_chars`` in code points.

    Without a ``labeller``, one is fitted to ``pages``. Null or empty html, and a page without an article,
    give the empty text. Long and deeply nested pages are read whole, and a block on which the labeller is
    undecided stays. Repeated rows get the same text, and no rows give no rows. Input columns named like
    the two new ones are replaced; all others pass through, nulls included.
    """
    labeller = labeller or fit_block_labeller(pages)
    text = map_text_batches(
        lambda batch: extract_batch_main_text(batch, labeller),
        "html",
        "string",
        _BATCH_BYTES,
    )
    return pages.withColumn("text", text).withColumn(
        "n_chars", length("text").cast("long")
    )
