"""Test the Jaccard similarity join against a brute-force pairwise comparison."""

import random
from fractions import Fraction
from itertools import combinations, pairwise

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerlens.llm.components import connected_components
from ledgerlens.llm.near_duplicates import (
    JaccardJoinConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from ledgerlens.llm.shingle_sets import ShingleSets, find_similar_sets
from tests.comparing import assert_rows_equal, to_sorted_rows
from tests.llm.made_up import (
    run_reference_sql_on_tables,
    documents,
    make_edge_case_documents,
    make_random_text,
    with_conflicting_columns,
)
from tests.made_up import make_df


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(st.sets(st.sampled_from("abcdefghijkl")), min_size=2, max_size=14),
    st.sampled_from([Fraction(1, 3), Fraction(3, 5), Fraction(4, 5), Fraction(1)]),
    st.sampled_from([None, 1, 2]),
)
def test_finds_every_similar_pair_exactly_once(sets, threshold, split):
    shingle_sets = ShingleSets.of([" ".join(members).encode() for members in sets], 1)
    actual = [
        (match, probe)
        for probe, matches in find_similar_sets(shingle_sets, threshold, split)
        for match in matches
    ]
    candidate_pairs = [
        (a, b)
        for a, b in combinations(range(len(sets)), 2)
        if split is None or a < split <= b
    ]
    expected = [
        (a, b)
        for a, b in candidate_pairs
        if len(sets[a] & sets[b]) >= threshold * len(sets[a] | sets[b]) > 0
    ]
    assert sorted(actual) == expected


def apply_random_edits(text: str, rng: random.Random, num_edits: int) -> str:
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = rng.choice("xy")
    return " ".join(words)


@pytest.mark.usefixtures("many_ranges")
def test_groups_and_edge_counts_match_reference_sql_when_group_spans_many_tiles(spark):
    rng = random.Random(4)
    chain_words = make_random_text("chain", 200).split()
    boundary_text = make_random_text("tie", 11)
    rows = [
        (
            100 - n,
            apply_random_edits(make_random_text("crowd", 130), rng, rng.randrange(4)),
        )
        for n in range(60)
    ]
    rows += [
        (200 + n * 7 % 20, " ".join(chain_words[4 * n : 4 * n + 100]))
        for n in range(20)
    ]
    rows += [
        (300, boundary_text),
        (301, f"{boundary_text} more"),
        (302, "Two Words"),
        (303, "two\twords"),
        (304, "words two"),
    ]
    rows += [
        (305, make_random_text("no id", 90)),
        (1, make_random_text("twice", 120)),
        (306, make_random_text("long", 29_000)),
        *make_edge_case_documents(),
    ]
    docs_df = documents(spark, rows)
    groups_df = find_near_duplicate_groups(
        with_conflicting_columns(docs_df, "n_shingles"),
        JaccardJoinConfig(3, Fraction(9, 10), cell_shingles=900),
    )
    assert_rows_equal(
        groups_df,
        run_reference_sql_on_tables("near_duplicate_components", documents=docs_df),
    )
    assert {(301, 10, 300, 1), (303, 1, 302, 1), (9000, 0, 9000, 0)} <= set(
        to_sorted_rows(groups_df)
    )


def test_deduplication_keeps_one_unchanged_row_per_group(spark):
    original_text = make_random_text("original", 200)
    unique_rows = [
        (1, original_text),
        (4, make_random_text("other", 200)),
        *dict.fromkeys(make_edge_case_documents()),
    ]
    duplicate_rows = [
        (2, original_text),
        (3, apply_random_edits(original_text, random.Random(5), 3)),
        (None, original_text),
        (9006, make_random_text("twice", 120)),
    ]
    deduplicated_df = drop_near_duplicates(
        with_conflicting_columns(documents(spark, duplicate_rows + unique_rows))
    )
    assert_rows_equal(
        deduplicated_df,
        to_sorted_rows(with_conflicting_columns(documents(spark, unique_rows))),
    )


def test_handles_empty_input(spark):
    assert_rows_equal(find_near_duplicate_groups(documents(spark, [])), [])


def test_finds_connected_components_of_shuffled_chain_and_star(spark):
    chain = random.Random(6).sample(range(40), 40)
    edges = [*pairwise(chain), *((99, leaf) for leaf in range(50, 60)), (70, 70)]
    expected = [(node, 0) for node in range(1, 40)] + [
        (node, 50) for node in (*range(51, 60), 99)
    ]
    assert_rows_equal(
        connected_components(make_df(spark, edges, "a long, b long")), expected
    )
