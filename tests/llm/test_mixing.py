"""Test source targets against iterative budget redistribution, and that sources are interleaved proportionally."""

import random
from collections import Counter
from itertools import cycle

import pytest

from ledgerlens.llm.mixing import (
    MixConfig,
    mix_sources,
    plan_mix,
    compute_source_targets,
)
from tests.comparing import assert_rows_equal, to_sorted_rows
from tests.llm.made_up import (
    make_edge_case_documents,
    make_random_text,
    with_conflicting_columns,
)
from tests.made_up import make_df

pytestmark = pytest.mark.usefixtures("many_ranges")

SCHEMA = "doc_id long, text string, source string"
RECIPE = MixConfig(weights=(3, 1, 2), budget_share=1.5)


def compute_expected_targets(source_sizes: Counter) -> dict:
    weights = dict(
        zip(
            sorted(source_sizes, key=lambda source: (source is None, source)),
            cycle(RECIPE.weights),
        )
    )
    targets = {}
    while True:
        budget = 1.5 * sum(source_sizes.values()) - sum(targets.values())
        shares = {
            source: budget * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        capped_targets = {
            source: 2.0 * source_sizes[source]
            for source, share in shares.items()
            if share > 2 * source_sizes[source]
        }
        if not capped_targets:
            return targets | shares
        targets, weights = targets | capped_targets, {
            source: weight
            for source, weight in weights.items()
            if source not in capped_targets
        }


def make_corpus() -> list[tuple]:
    rng = random.Random(8)
    sources = rng.choices(
        ["hot", "Zed", "", "😀", "～", None], [35, 20, 3, 15, 12, 15], k=900
    )
    return [
        (n, make_random_text(n, rng.randrange(20)), source)
        for n, source in enumerate(sources)
    ]


def test_sampled_sizes_are_within_one_document_of_targets_regardless_of_row_order(
    spark,
):
    docs_df = make_df(spark, make_corpus(), SCHEMA)
    plan_df = plan_mix(docs_df, RECIPE)
    source_sizes, sampled_sizes = Counter(), Counter()
    for row in (rows := plan_df.collect()):
        source_sizes[row.source] += row.size
        sampled_sizes[row.source] += row.taken
        assert row.taken in (0, row.size, 2 * row.size)
    targets = compute_expected_targets(source_sizes)
    assert all(
        (row.source_size, row.target)
        == (source_sizes[row.source], pytest.approx(targets[row.source]))
        for row in rows
    )
    assert all(
        abs(sampled_sizes[source] - target) < 20 for source, target in targets.items()
    )
    assert 0 <= 1.5 * source_sizes.total() - sampled_sizes.total() < 20
    assert_rows_equal(plan_mix(docs_df.repartition(3), RECIPE), rows)


def test_long_document_at_cutoff_does_not_undersample_source(spark):
    rows = [
        (n, make_random_text(n, 10 if n % 20 else 700), "ab"[n // 400])
        for n in range(800)
    ]
    plan_df = plan_mix(
        make_df(spark, rows, SCHEMA), MixConfig(weights=(2, 1), budget_share=0.3)
    )
    assert all(
        abs(sampled_size - target) <= 20
        for target, sampled_size in plan_df.groupBy("target").sum("taken").collect()
    )


def test_every_prefix_of_mix_preserves_source_proportions(spark):
    docs_df = with_conflicting_columns(
        make_df(spark, make_corpus(), SCHEMA), "mix_pass"
    )
    mixed_rows = mix_sources(docs_df, RECIPE).orderBy("mix_position").collect()
    assert set(mixed_rows[0].asDict()) == {*docs_df.columns, "mix_position"}
    assert len({(row.doc_id, row.mix_pass) for row in mixed_rows}) == len(mixed_rows)
    total_counts = Counter()
    running_counts = Counter()
    for row in mixed_rows:
        total_counts[row.source] += len(row.text.split())
    for row in mixed_rows:
        running_counts[row.source] += len(row.text.split())
        assert all(
            abs(
                running_counts[source]
                - running_counts.total() * num_words / total_counts.total()
            )
            < 40
            for source, num_words in total_counts.items()
        )


def test_plan_includes_all_edge_case_rows(spark):
    rows = [
        (*row, "busy" if row[1] and row[1].strip() else "silent")
        for row in make_edge_case_documents()
    ]
    plan_df = plan_mix(
        with_conflicting_columns(make_df(spark, rows, SCHEMA)),
        MixConfig(budget_share=2),
    )
    doc_sizes = [
        (doc_id, len((text or "").encode().split())) for doc_id, text, _ in rows
    ]
    assert_rows_equal(
        plan_df.select("doc_id", "size", "taken"),
        [(doc_id, size, 2 * size) for doc_id, size in doc_sizes],
    )
    assert to_sorted_rows(plan_mix(make_df(spark, [], SCHEMA), RECIPE)) == []


def test_accepts_weights_by_source_name(spark):
    sources_df = make_df(
        spark, [("a", 10), ("b", 100), (None, 90)], "source string, source_size long"
    )
    targets_df = compute_source_targets(
        sources_df, MixConfig(weights={"a": 6, None: 3})
    )
    assert_rows_equal(
        targets_df, [("a", 10, 20.0), ("b", 100, 45.0), (None, 90, 135.0)]
    )
    with pytest.raises(ValueError, match="positive"):
        MixConfig(weights=(1, 0))
