"""Test induced sorting against a naive suffix sort, and repeated passage removal against brute-force window counts."""

import random
from collections import Counter
from itertools import compress, groupby
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from ledgerlens.llm.anchors import split_by_anchors
from ledgerlens.llm.arrays import lengths_to_offsets
from ledgerlens.llm.induced_sorting import build_permuted_lcp, build_suffix_array
from ledgerlens.llm.repeated_passages import remove_repeated_passages
from tests.comparing import assert_rows_equal
from tests.llm.made_up import (
    documents,
    make_edge_case_documents,
    make_random_text,
    with_conflicting_columns,
)


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from([b"a", b"b", b"ab", b"aab", b"\x00", b"\xff"]), max_size=80
    ).map(b"".join)
)
@example(make_random_text(1, 300, vocabulary=3).encode() * 3)
def test_suffix_array_and_lcp_match_naive_sort(data):
    suffix_array = build_suffix_array(data)
    sorted_suffixes = sorted(data[start:] for start in range(len(data)))
    assert [data[start:] for start in suffix_array] == sorted_suffixes
    expected_lcp = [
        len(commonprefix(pair))
        for pair in zip([b"", *sorted_suffixes], sorted_suffixes)
    ]
    assert build_permuted_lcp(data, suffix_array)[suffix_array].tolist() == expected_lcp


def test_each_window_is_in_one_chunk_and_identical_windows_share_an_anchor():
    texts = [
        make_random_text(n, size, vocabulary=2).encode()
        for n, size in enumerate([9000, 0, 3, 4000])
    ]
    data = b"".join(texts)
    offsets = lengths_to_offsets([len(text) for text in texts])
    chunks = split_by_anchors(data, offsets, 24, 6)
    anchor_by_window = {}
    window_starts = []
    for start, end, anchor in zip(
        chunks.starts, chunks.ends, chunks.anchors, strict=True
    ):
        window_starts += range(start, end - 23)
        assert all(
            anchor_by_window.setdefault(data[pos : pos + 24], anchor) == anchor
            for pos in range(start, end - 23)
        )
    assert (
        window_starts
        == np.concatenate(
            [np.arange(a, b - 23) for a, b in zip(offsets, offsets[1:])]
        ).tolist()
    )


def compute_expected_passages(rows: list[tuple], window: int) -> list[tuple]:
    texts = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        text[start : start + window]
        for text in texts
        for start in range(len(text) - window + 1)
    )
    results = []
    for (doc_id, _), text in zip(rows, texts, strict=True):
        keep_mask = np.ones(len(text), bool)
        for start in range(len(text) - window + 1):
            if window_counts[text[start : start + window]] > 1:
                keep_mask[start : start + window] = False
        results.append(
            (
                doc_id,
                len(text),
                sum(not is_kept for is_kept, _ in groupby(keep_mask)),
                bytes(compress(text, keep_mask)),
            )
        )
    return results


def select_summary(result_df):
    return result_df.selectExpr("doc_id", "n_bytes", "size(spans)", "kept")


def test_removes_repeats_within_and_between_documents_without_crossing_boundaries(
    spark,
):
    shared = make_random_text("shared", 200)[:400]
    too_short = make_random_text("almost", 200)[:399]
    split = make_random_text("split", 200)[:600]
    rows = [
        (1, f"é{shared}é"),
        (2, f"<{shared}>{make_random_text(2, 30)}[{shared}]"),
        (3, f"({too_short})"),
        (4, f"[{too_short}]"),
    ]
    rows += [
        (5, split[:300]),
        (6, split[300:]),
        (7, split),
        (8, "ab" * 201),
        (9, "小" * 134),
        (10, "é" * 201),
    ]
    rows += [(11, make_random_text("long", 30_000)[-450:]), *make_edge_case_documents()]
    result_df = remove_repeated_passages(
        with_conflicting_columns(documents(spark, rows), "spans", "kept")
    )
    assert_rows_equal(select_summary(result_df), compute_expected_passages(rows, 400))


@pytest.mark.usefixtures("many_ranges")
def test_removes_frequent_passage_whose_contexts_exceed_shard_size(spark):
    rng = random.Random(7)
    rows = [
        (
            n,
            f"{make_random_text(n, 9, 3)} {make_random_text('hot', rng.choice([4, 5, 12]))} {make_random_text(-n, 9, 3)}",
        )
        for n in range(300)
    ]
    rows += rows[:20]
    result_df = remove_repeated_passages(
        documents(spark, rows), window=40, shard_bytes=2000
    )
    assert_rows_equal(select_summary(result_df), compute_expected_passages(rows, 40))


def test_empty_input_returns_no_rows(spark):
    assert_rows_equal(remove_repeated_passages(documents(spark, [])), [])
