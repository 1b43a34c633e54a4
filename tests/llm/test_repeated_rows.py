"""Test skewed input where exact duplicates of one row, including its ID, make up most of the table."""

from collections import Counter

import pytest
from pyspark.sql.functions import lit

from ledgerlens.llm import copies
from ledgerlens.llm.batches import encode_utf8
from ledgerlens.llm.blocks import Blocks
from ledgerlens.llm.language_model import LanguageModelConfig, score_documents
from ledgerlens.llm.mixing import plan_mix
from ledgerlens.llm.near_duplicates import JaccardJoinConfig, find_near_duplicate_groups
from ledgerlens.llm.repeated_passages import remove_repeated_passages
from tests.comparing import assert_rows_equal, get_physical_plan, to_sorted_rows
from tests.llm.made_up import documents, make_random_text
from tests.made_up import make_df

BLOCK_BYTES = 8_000
REPEATS = 600
OTHERS = range(300)


@pytest.fixture
def docs(spark, monkeypatch):
    monkeypatch.setattr(copies, "MAX_GROWTH", 30)
    return documents(
        spark,
        [(None, make_random_text("hot", 20))] * REPEATS
        + [(n, make_random_text(n, 20)) for n in OTHERS],
    )


@pytest.mark.parametrize(("growth", "shuffles"), [(28, 0), (27, 1), (3, 3)])
def test_replicate_rows_assigns_each_copy_a_unique_index(
    spark, monkeypatch, growth, shuffles
):
    monkeypatch.setattr(copies, "MAX_GROWTH", growth)
    copy_counts = [("a", 1), (None, 3), ("b", 9), ("c", 28)]
    replicated_df = copies.replicate_rows(
        make_df(spark, copy_counts, "name string, times long"), "times", 28
    )
    assert get_physical_plan(replicated_df).count("hashpartitioning") == shuffles
    assert_rows_equal(
        replicated_df,
        [(name, index) for name, count in copy_counts for index in range(count)],
    )


def test_block_assignment_balances_duplicates_and_ignores_input_order(docs):
    encoded_df = docs.withColumn("text", encode_utf8("text"))
    assignments = to_sorted_rows(
        Blocks.deal(encoded_df, BLOCK_BYTES).rows.select("doc_id", "text", "block")
    )
    assert_rows_equal(
        Blocks.deal(encoded_df.repartition(5), BLOCK_BYTES).rows.select(
            "doc_id", "text", "block"
        ),
        assignments,
    )
    assert_rows_equal(encoded_df, [row[:2] for row in assignments])
    block_sizes = Counter(block for *_, block in assignments)
    assert max(block_sizes.values()) < 3 * len(assignments) / len(block_sizes)


def test_near_duplicate_grouping_links_all_duplicate_rows(docs):
    groups_df = find_near_duplicate_groups(
        docs, JaccardJoinConfig(block_bytes=BLOCK_BYTES)
    )
    assert_rows_equal(
        groups_df,
        [(None, 16, None, REPEATS - 1)] * REPEATS + [(n, 16, n, 0) for n in OTHERS],
    )


def test_duplicate_row_text_is_removed_as_repeated_passage(docs):
    result_df = remove_repeated_passages(
        docs, window=40, block_bytes=BLOCK_BYTES
    ).select("doc_id", "kept")
    assert_rows_equal(
        result_df,
        [(None, b"")] * REPEATS
        + [(n, make_random_text(n, 20).encode()) for n in OTHERS],
    )


def test_language_model_counts_all_duplicate_rows(docs):
    scored_df = score_documents(
        docs, plan=LanguageModelConfig(stages=1, block_bytes=BLOCK_BYTES)
    )
    doc_ids = [None] * REPEATS + list(OTHERS)
    assert_rows_equal(
        scored_df.select("doc_id", "n_known", "train_tokens"),
        [(n, 21, 21 * len(doc_ids)) for n in doc_ids],
    )


def test_mix_plan_includes_all_duplicate_rows(docs):
    plan_df = plan_mix(docs.withColumn("source", lit("web"))).select("doc_id", "taken")
    assert_rows_equal(plan_df, [(None, 20)] * REPEATS + [(n, 20) for n in OTHERS])
