"""Test the positive-unlabelled toxicity classifier on held-out documents. All insults are synthetic."""

import random

import numpy as np
import pytest

from ledgerlens.llm.adam import sigmoid
from ledgerlens.llm.positive_unlabelled import risk_gradients
from ledgerlens.llm.tables import sample_texts
from ledgerlens.llm.toxicity import (
    TrainingLimits,
    drop_toxic,
    fit_to_labels,
    score_toxicity,
)
from tests.comparing import assert_rows_equal, to_sorted_rows
from tests.llm.gradients import assert_gradients
from tests.llm.made_up import (
    documents,
    make_edge_case_documents,
    make_random_text,
    with_conflicting_columns,
)
from tests.made_up import make_df

LABELS_SCHEMA = "doc_id long, toxic int"


def make_document_text(doc_id: int) -> str:
    """Generate random text, appending toxic terms to every fifth document."""
    rng = random.Random(doc_id)
    insults = rng.choices(
        ["Grunk", "blarg!", "snorfling", "snorfled", f"snorfl{doc_id}"],
        k=4 * (doc_id % 5 == 0),
    )
    return " ".join(
        [make_random_text(doc_id, rng.randrange(10, 120), vocabulary=300), *insults]
    )


@pytest.fixture(scope="module")
def model(spark):
    docs_df = documents(
        spark,
        [(n, make_document_text(n)) for n in range(900)] + make_edge_case_documents(),
    )
    labels = [(n, int(n % 5 == 0)) for n in range(300)] + [
        (0, 0),
        (5, 1),
        (7, None),
        (None, 1),
        (123_456, 1),
    ]
    return fit_to_labels(
        with_conflicting_columns(docs_df), make_df(spark, labels, LABELS_SCHEMA)
    )


@pytest.mark.parametrize("overfitted", [False, True])
def test_risk_gradients_apply_non_negative_correction_only_when_overfitted(overfitted):
    is_positive = np.arange(12) < 4
    margins = {
        "all": np.linspace(-1, 1, 12) + overfitted * np.where(is_positive, 4, -4)
    }

    def objective(params):
        losses = sigmoid(params["all"])
        negative_risk = losses[~is_positive].mean() - 0.3 * losses[is_positive].mean()
        assert (negative_risk < 0) == overfitted
        return (
            -negative_risk
            if overfitted
            else negative_risk + 0.3 * (1 - losses[is_positive]).mean()
        )

    assert_gradients(
        {"all": risk_gradients(margins["all"], is_positive, 0.3)}, objective, margins
    )


def test_classifies_unlabelled_and_unseen_documents(spark, model):
    scored_df = score_toxicity(
        documents(spark, [(n, make_document_text(n)) for n in range(700, 1100)]), model
    )
    assert_rows_equal(
        scored_df.select("doc_id", "predicted"),
        [(n, int(n % 5 == 0)) for n in range(700, 1100)],
    )


def test_scores_edge_cases_without_truncation_and_preserves_non_toxic_rows(
    spark, model
):
    toxic_suffix_row = (1, make_random_text("long", 20_000) + " grunk blarg" * 5)
    docs_df = with_conflicting_columns(
        documents(spark, [*make_edge_case_documents(), toxic_suffix_row]),
        "score",
        "predicted",
    )
    assert (
        score_toxicity(docs_df, model).filter("score BETWEEN 0 AND 1").count()
        == docs_df.count()
    )
    assert_rows_equal(
        drop_toxic(docs_df, model), to_sorted_rows(docs_df.filter("NOT doc_id <=> 1"))
    )


@pytest.mark.parametrize(
    "limits",
    [TrainingLimits(), TrainingLimits(61, 901)],
    ids=["roomy", "one place per group"],
)
def test_near_duplicates_of_long_toxic_document_count_once(spark, limits):
    words = f"{make_random_text('copied', 3500, vocabulary=50_000)} {make_random_text('common', 200, vocabulary=300)} grunk blarg".split()
    near_duplicates = [
        (2000 + n, " ".join([*words[:n], f"edit{n}", *words[n + 1 :]]))
        for n in range(450)
    ]
    docs_df = documents(
        spark, [(n, make_document_text(n)) for n in range(900)] + near_duplicates
    )
    labels = [(n, int(n % 5 == 0)) for n in range(300)] + [
        (doc_id, 1) for doc_id, _ in near_duplicates
    ]
    model = fit_to_labels(docs_df, make_df(spark, labels, LABELS_SCHEMA), limits)
    scored_df = score_toxicity(
        documents(spark, [(n, make_document_text(n)) for n in range(700, 1100)]), model
    )
    assert_rows_equal(
        scored_df.select("doc_id", "predicted"),
        [(n, int(n % 5 == 0)) for n in range(700, 1100)],
    )


def test_keeps_all_terms_with_sufficient_support(spark):
    # Each of the 4,000 words appears in five of the 100 positive documents, with word order shuffled per document.
    words_per_doc = [
        [f"x{word_id}" for word_id in range(n % 20, 4000, 20)] for n in range(100)
    ]
    toxic_rows = [
        (n, " ".join(random.Random(n).sample(words, len(words))))
        for n, words in enumerate(words_per_doc)
    ]
    docs_df = documents(
        spark, toxic_rows + [(n, make_random_text(n, 50)) for n in range(100, 2000)]
    )
    model = fit_to_labels(
        docs_df, make_df(spark, [(n, int(n < 100)) for n in range(2000)], LABELS_SCHEMA)
    )
    assert len(model.terms) == 4000
    assert_rows_equal(
        drop_toxic(docs_df, model).select("doc_id"), [(n,) for n in range(100, 2000)]
    )


@pytest.mark.parametrize(
    "labels", [[], [(1, 1)]], ids=["no positives", "no telling terms"]
)
def test_drops_no_documents_without_training_signal(spark, labels):
    docs_df = documents(spark, [(1, "a"), (2, "b"), (3, None)])
    model = fit_to_labels(docs_df, make_df(spark, labels, LABELS_SCHEMA))
    assert drop_toxic(docs_df, model).count() == 3
    assert_rows_equal(score_toxicity(documents(spark, []), model), [])


def test_sample_is_bounded_distinct_and_order_independent(spark):
    docs_df = documents(spark, [(n, f"text {n % 50}") for n in range(500)])
    sample = to_sorted_rows(sample_texts(docs_df, "text", 20, seed=1))
    assert len(set(sample)) == len(sample) == 20
    assert_rows_equal(sample_texts(docs_df.repartition(3), "text", 20, seed=1), sample)
