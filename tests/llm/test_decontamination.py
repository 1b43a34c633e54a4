"""Test suffix array search and contamination detection against brute-force references."""

import random
from os.path import commonprefix

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array_join, expr, sha2, size, zeroifnull

from ledgerlens.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    find_longest_matches,
)
from ledgerlens.llm.suffix_search import SuffixIndex
from tests.comparing import assert_rows_equal, get_physical_plan, to_sorted_rows
from tests.llm.made_up import (
    run_reference_sql_on_tables,
    documents,
    make_edge_case_documents,
    make_random_text,
    with_conflicting_columns,
)
from tests.made_up import make_df

BENCHMARK_ITEM = make_random_text("item", 40)
BENCHMARK_NGRAM = " ".join(BENCHMARK_ITEM.split()[5:18])


def items(spark, rows):
    return make_df(spark, rows, "item_id long, text string")


def digest_columns(contamination_df):
    digest = sha2(array_join("item_ids", ","), 256).alias("digest")
    longest_match = expr(
        "array_max(transform(matches, m -> array(m.end - m.start, m.start)))"
    )
    match_columns = zeroifnull(longest_match[0]), longest_match[1]
    return contamination_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids"),
        digest,
        "contaminated",
        *match_columns,
    )


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(st.integers(0, 2), max_size=90),
    st.lists(st.integers(-1, 2), max_size=30),
    st.integers(1, 4),
)
def test_search_finds_all_windows_and_longest_match(text, pattern, window):
    text, pattern = [*text, 3], [*pattern, -1]
    index = SuffixIndex(np.array(text))
    assert index.suffixes.tolist() == sorted(
        range(len(text)), key=lambda start: text[start:]
    )
    result = index.search(np.array(pattern), np.full(len(pattern), window))
    match_lengths = [
        [len(commonprefix([pattern[i:], text[j:]])) for j in range(len(text))]
        for i in range(len(pattern))
    ]
    assert result.longest.max() == max(map(max, match_lengths))
    for (low, high), row in zip(result.window_range, match_lengths, strict=True):
        assert sorted(index.suffixes[low:high]) == [
            start for start, length in enumerate(row) if length >= window
        ]


def test_contamination_matches_reference_sql_regardless_of_sharding(spark):
    rng = random.Random(1)
    benchmark = [
        (n, make_random_text(n, rng.choice([5, 13, 14, 30]), vocabulary=2))
        for n in range(12)
    ]
    benchmark += [
        (20, BENCHMARK_ITEM),
        (20, BENCHMARK_ITEM),
        (100, BENCHMARK_NGRAM.upper()),
        (21, None),
        (22, "?!"),
        (None, "小 😀"),
    ]
    rows = [
        (n, make_random_text(-n, rng.randrange(150), vocabulary=2)) for n in range(40)
    ] + make_edge_case_documents()
    rows += [
        (50, make_random_text("tail", 9000) + " " + BENCHMARK_ITEM.replace(" ", ", ")),
        (51, BENCHMARK_NGRAM[:30]),
        (52, BENCHMARK_NGRAM[30:]),
    ]
    docs_df = documents(spark, rows)
    benchmark = items(spark, benchmark)
    expected = run_reference_sql_on_tables(
        "benchmark_contamination", documents=docs_df, benchmark=benchmark
    )
    conflicting_df = with_conflicting_columns(docs_df, "n_hit", "spans", "n_words")
    assert_rows_equal(
        digest_columns(find_contamination(conflicting_df.coalesce(1), benchmark)),
        expected,
    )
    assert_rows_equal(
        digest_columns(
            find_contamination(
                conflicting_df, benchmark, shard_bytes=900, part_bytes=800
            )
        ),
        expected,
    )


def test_drops_documents_at_five_percent_overlap_and_preserves_other_rows(spark):
    rows = [
        (1, f"{BENCHMARK_NGRAM} {make_random_text(1, 247)}"),
        (2, f"{BENCHMARK_NGRAM} {make_random_text(2, 248)}"),
        (3, None),
        (4, ""),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows), "n_words", "spans")
    clean_df = drop_contaminated(docs_df, items(spark, [(7, BENCHMARK_ITEM)]))
    assert_rows_equal(clean_df, to_sorted_rows(docs_df.filter("doc_id > 1")))
    assert "Exchange" not in get_physical_plan(clean_df)


def test_finds_longest_match_per_item_across_shards(spark):
    longer_match = " ".join(BENCHMARK_ITEM.split()[10:35])
    docs_df = documents(
        spark,
        [
            (1, BENCHMARK_NGRAM),
            (5, longer_match),
            (3, f"one two {longer_match} three"),
            (4, None),
        ],
    )
    benchmark_df = items(
        spark, [(7, BENCHMARK_ITEM), (8, "zero two"), (9, "absent"), (10, None)]
    )
    assert_rows_equal(
        find_longest_matches(docs_df, benchmark_df, shard_bytes=50),
        [("7", 25, 10, 3, 2), ("8", 1, 1, 3, 1)],
    )


def test_handles_empty_documents_or_benchmark(spark):
    assert_rows_equal(
        find_contamination(documents(spark, []), items(spark, [(1, BENCHMARK_ITEM)])),
        [],
    )
    assert_rows_equal(
        find_contamination(documents(spark, [(1, "a b")]), items(spark, [])),
        [(1, "a b", 2, [], 0, [], False)],
    )
