"""Test the GRU language model and unigram counts against naive reference implementations."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, pmod

from ledgerlens.llm import gru
from ledgerlens.llm.adam import sigmoid
from ledgerlens.llm.arrays import lengths_to_offsets
from ledgerlens.llm.language_model import LanguageModelConfig, score_documents
from tests.comparing import assert_rows_equal
from tests.llm.gradients import assert_gradients, perturb_weights
from tests.llm.made_up import (
    documents,
    make_edge_case_documents,
    make_random_text,
    with_conflicting_columns,
)

END_TOKEN_ID = 0
WEIGHTS = perturb_weights(gru.init_weights(np.ones((3, 4)), hidden=5, seed=1))


def log_likelihood(weights, token_ids: list[int]) -> float:
    def log_softmax(logits):
        return logits - np.logaddexp.reduce(logits)

    state, total = np.zeros(5), 0.0
    for prev_token_id, token_id in zip([END_TOKEN_ID, *token_ids], token_ids):
        input_proj = weights["input"][:, prev_token_id]
        hidden_proj = state @ weights["recurrent"]
        update_gate, reset_gate = sigmoid(2 * (input_proj[:2] + hidden_proj[:2]))
        state = (1 - update_gate) * state + update_gate * np.tanh(
            input_proj[2] + reset_gate * hidden_proj[2]
        )
        class_id, member_id = divmod(token_id, 4)
        total += log_softmax(state @ weights["class"] + weights["class_bias"])[class_id]
        total += log_softmax(
            state @ weights["member"][class_id] + weights["member_bias"][class_id]
        )[member_id]
    return total


def test_hidden_state_carries_across_windows_until_end_of_sequence(monkeypatch):
    monkeypatch.setattr(gru, "_UNITS_PER_STEP", 16)
    rng = random.Random(9)
    sequences = [
        [*rng.choices(range(1, 12), k=length), END_TOKEN_ID]
        for length in (3, 0, 150, 40, 40)
    ]
    actual = gru.log_likelihoods(
        WEIGHTS,
        np.concatenate(sequences),
        lengths_to_offsets([len(seq) for seq in sequences]),
        END_TOKEN_ID,
    )
    assert actual == pytest.approx([log_likelihood(WEIGHTS, seq) for seq in sequences])


def test_gru_gradients_match_finite_differences():
    sequences = [
        [5, 9, END_TOKEN_ID],
        [2, 2, 11, END_TOKEN_ID],
        [7, 1, 4, 4, 3, 8, END_TOKEN_ID],
    ]
    targets = np.array([sequences[0] + sequences[1], sequences[2]]).T
    gradients, _ = gru.window_gradients(
        WEIGHTS, np.roll(targets, 1, axis=0), targets, np.zeros((2, 5)), END_TOKEN_ID
    )
    assert_gradients(
        gradients,
        lambda weights: -sum(log_likelihood(weights, seq) for seq in sequences),
        WEIGHTS,
    )


def test_counts_and_base_scores_match_reference_on_edge_cases(spark):
    rows = [
        (n, make_random_text(n, n, vocabulary=900).replace("w1", "W1"))
        for n in range(90)
    ] + make_edge_case_documents()
    tokenised_docs = [
        (n, bool(n and n % 3 == 1), [*(text or "").encode().lower().split(), None])
        for n, text in rows
    ]
    counts = Counter(
        token
        for _, held_out, tokens in tokenised_docs
        if not held_out
        for token in tokens
    )
    total = counts.total()
    expected = [
        (
            doc_id,
            held_out,
            len(tokens),
            sum(token in counts for token in tokens),
            total,
            sum(
                math.log10((counts[token] + 1) / (total + len(counts) + 1))
                for token in tokens
            ),
        )
        for doc_id, held_out, tokens in tokenised_docs
    ]
    docs_df = with_conflicting_columns(documents(spark, rows), "score", "held_out")
    scores = score_documents(
        docs_df, pmod("doc_id", lit(3)) == 1, LanguageModelConfig(stages=1, rate=0.0)
    ).toArrow()
    assert_rows_equal(scores.drop_columns("score"), expected)
    # With a zero learning rate, the network reduces to the unigram model with a few extra unseen words.
    assert scores["score"].to_pylist() == pytest.approx(
        scores["base_score"].to_pylist(), rel=0.02
    )


def test_model_learns_word_order_without_held_out_leakage(spark):
    def make_cyclic_sequence(start: int) -> list[str]:
        return [f"n{(start + step) % 20}" for step in range(60)]

    def train_and_score(*held_out: list[str]) -> dict:
        rows = [(n, " ".join(make_cyclic_sequence(n))) for n in range(600)]
        rows += [(-1 - n, " ".join(tokens)) for n, tokens in enumerate(held_out)]
        scores_df = score_documents(
            documents(spark, rows).coalesce(1),
            col("doc_id") < 0,
            LanguageModelConfig(stages=2),
        )
        return {row.doc_id: row for row in scores_df.collect()}

    rows_by_id = train_and_score(
        make_cyclic_sequence(3), random.Random(1).sample(make_cyclic_sequence(3), 60)
    )
    assert rows_by_id[-1].base_score == pytest.approx(rows_by_id[-2].base_score)
    assert (
        rows_by_id[-2].score < rows_by_id[-1].base_score < 3 * rows_by_id[-1].score < 0
    )
    assert train_and_score(["other"] * 500)[3].score == pytest.approx(
        rows_by_id[3].score, rel=1e-5
    )


def test_handles_empty_input_or_empty_training_set(spark):
    assert_rows_equal(
        score_documents(documents(spark, []), plan=LanguageModelConfig(stages=1)), []
    )
    (row,) = score_documents(
        documents(spark, [(1, "a b")]), lit(True), LanguageModelConfig(stages=1)
    ).collect()
    assert row[:6] == (1, True, 3, 0, 0, 0.0)
    assert -math.inf < row.score < 0
