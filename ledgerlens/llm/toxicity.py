"""A toxicity classifier trained with positive-unlabelled (PU) learning.

Moderation yields confirmed positives but rarely a representative sample of negatives, so no document is
assumed to be clean. Instead, `positive_unlabelled.fit` corrects for the toxic fraction of the unlabelled data.
Features are words and their stems. Spark selects the terms that are over-represented among the positives,
the weights are fitted on a bounded sample with one text per duplicate cluster, and scoring needs no shuffle.
"""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    count_if,
    explode,
    lit,
    ln,
    posexplode_outer,
    xxhash64,
    zeroifnull,
)

from ledgerlens.llm import positive_unlabelled
from ledgerlens.llm.adam import sigmoid
from ledgerlens.llm.arrays import lengths_to_sequence_ids
from ledgerlens.llm.batches import BATCH_BYTES, map_text_batches, persist_as_table
from ledgerlens.llm.copy_groups import cluster_duplicates, sample_groups
from ledgerlens.llm.positive_unlabelled import SparseMatrix
from ledgerlens.llm.words import PUNCTUATION_AND_SPACE, TokenizedTexts, split_words
from ledgerlens.runtime import broadcast_if_small

STEM_BYTES = (5, 7)
PASSAGE_WORDS = 300
THRESHOLD = 0.5


@dataclass(frozen=True)
class TrainingLimits:
    """Training settings, including the maximum sample sizes, which count one text per duplicate cluster.

    A term is selected if it is over-represented among the positives with a log-likelihood ratio of at least
    `min_evidence`. Its regularization strength is `penalty` at that threshold and decreases as the ratio grows.
    """

    max_positives: int = 4_000
    max_unlabelled: int = 12_000
    min_evidence: float = 4.0
    penalty: float = 2e-4
    seed: int = 42


def _term_hashes(tokens: TokenizedTexts) -> np.ndarray:
    """Return one row of hashes for whole words and one per stem length, with 0 for words too short to stem."""
    lengths = np.diff(tokens.spellings()[1])
    return np.stack(
        [
            tokens.hashes(),
            *(tokens.hashes(size) * (lengths > size) for size in STEM_BYTES),
        ]
    ).view(np.int64)


def _term_counts(tokens: TokenizedTexts, term_indices: np.ndarray) -> SparseMatrix:
    """Build the document-term count matrix. ``term_indices`` maps `_term_hashes` to columns, with -1 for no term."""
    columns = term_indices[:, tokens.ids]
    rows = np.broadcast_to(
        lengths_to_sequence_ids(tokens.lengths), (len(term_indices), len(tokens.ids))
    )
    packed_indices, counts = np.unique(
        rows[columns >= 0] << 32 | columns[columns >= 0], return_counts=True
    )
    return SparseMatrix(
        len(tokens.lengths), packed_indices >> 32, packed_indices & 0xFFFFFFFF, counts
    )


def _split_by_row(matrix: SparseMatrix, entry_values: np.ndarray) -> list[np.ndarray]:
    return np.split(
        entry_values, np.searchsorted(matrix.rows, np.arange(1, matrix.n_rows))
    )


def _extract_terms(texts: list[bytes]) -> list[list[np.ndarray]]:
    """Return each text's distinct terms, and its repeated terms with a `_term_frequency` of at least 2."""
    tokens = split_words(texts, PUNCTUATION_AND_SPACE)
    hashes = _term_hashes(tokens)
    terms, term_indices = np.unique(hashes, return_inverse=True)
    counts = _term_counts(
        tokens, np.where(hashes != 0, term_indices.reshape(hashes.shape), -1)
    )
    is_frequent = (counts.values > 1) & (
        _term_frequency(counts.values, tokens.lengths[counts.rows]) >= 2
    )
    terms_by_text = zip(
        _split_by_row(counts, terms[counts.columns]),
        _split_by_row(counts, is_frequent),
        strict=True,
    )
    return [
        [text_terms, text_terms[frequent_mask]]
        for text_terms, frequent_mask in terms_by_text
    ]


def _term_indices(tokens: TokenizedTexts, terms: np.ndarray) -> np.ndarray:
    hashes = _term_hashes(tokens)
    return (
        pc.index_in(hashes.ravel(), pa.array(terms))
        .fill_null(-1)
        .to_numpy()
        .reshape(hashes.shape)
    )


def _term_frequency(counts: np.ndarray, n_words: np.ndarray) -> np.ndarray:
    """Return occurrences per 400 words, adding 100 to each text's length to smooth short texts."""
    return counts * 400 / (n_words + 100)


def _extract_features(texts: list[bytes], terms: np.ndarray) -> SparseMatrix:
    tokens = split_words(texts, PUNCTUATION_AND_SPACE)
    counts = _term_counts(tokens, _term_indices(tokens, terms))
    return replace(
        counts, values=_term_frequency(counts.values, tokens.lengths[counts.rows])
    )


@dataclass(frozen=True)
class ToxicityModel:
    """A linear model over the frequencies of the hashed `terms`."""

    terms: np.ndarray
    weights: np.ndarray
    bias: float

    def margins(self, texts: list[bytes]) -> np.ndarray:
        """Return each text's maximum margin over windows of `PASSAGE_WORDS` words, so benign text cannot dilute it."""
        tokens = split_words(texts, PUNCTUATION_AND_SPACE)
        token_weights = np.append(self.weights, 0.0)[
            _term_indices(tokens, self.terms)
        ].sum(0)[tokens.ids]
        hits = np.flatnonzero(token_weights)
        text_ids = np.searchsorted(tokens.bounds, hits, "right") - 1
        prefix_sums = np.append(0.0, np.cumsum(token_weights[hits]))
        window_ends = np.searchsorted(
            hits, np.minimum(hits + PASSAGE_WORDS, tokens.bounds[text_ids + 1])
        )
        max_window_sums = np.zeros(len(texts))
        # Rounding removes floating-point error that other texts in the batch introduce into the prefix sums.
        np.maximum.at(
            max_window_sums,
            text_ids,
            (prefix_sums[window_ends] - prefix_sums[:-1]).round(4),
        )
        return (
            _term_frequency(max_window_sums, tokens.lengths.clip(max=PASSAGE_WORDS))
            + self.bias
        )

    def score(self) -> Column:
        """Return an expression that scores the ``text`` column from 0 to 1."""
        return map_text_batches(
            lambda texts: sigmoid(self.margins(texts)), "text", "double"
        )


def _select_discriminative_terms(
    sample_df: DataFrame, positive_fraction: float, limits: TrainingLimits
) -> pa.Table:
    """Return ``term`` and ``evidence`` for terms that occur and repeat significantly more often in positives."""
    term_lists = map_text_batches(
        _extract_terms, "text", "array<array<long>>", BATCH_BYTES // 4
    )
    term_lists_df = sample_df.select("positive", posexplode_outer(term_lists))
    terms_df = term_lists_df.select(
        "positive", col("pos").alias("how"), explode("col").alias("term")
    )
    counts_df = terms_df.groupBy("term", "how").agg(
        count_if("positive").alias("positives"), count("*").alias("texts")
    )
    n_positives = col("positives")
    n_texts = col("texts")

    def log_likelihood_term(observed: Column, expected_fraction: float) -> Column:
        return zeroifnull(observed * ln(observed / (n_texts * expected_fraction)))

    log_likelihood_ratio = F.sum(
        log_likelihood_term(n_positives, positive_fraction)
        + log_likelihood_term(n_texts - n_positives, 1 - positive_fraction)
    )
    return (
        counts_df.filter(
            (n_positives > 1) & (n_positives > n_texts * positive_fraction)
        )
        .groupBy("term")
        .agg(log_likelihood_ratio.alias("evidence"))
        .filter(col("evidence") >= limits.min_evidence)
        .toArrow()
        .sort_by("term")
    )


def _fit_to_samples(
    positive_sample: DataFrame,
    unlabelled_sample: DataFrame,
    prior: float,
    limits: TrainingLimits,
) -> ToxicityModel:
    combined_df = positive_sample.withColumn("positive", lit(True)).union(
        unlabelled_sample.withColumn("positive", lit(False))
    )
    sample_df = persist_as_table(combined_df, "toxicity-sample")
    n_positives, n_texts = sample_df.agg(count_if("positive"), count("*")).first()
    if not 0 < n_positives < n_texts or not (
        selected := _select_discriminative_terms(
            sample_df, n_positives / n_texts, limits
        )
    ):
        return ToxicityModel(np.empty(0, np.int64), np.empty(0), -np.inf)
    terms = selected["term"].to_numpy()
    evidence = selected["evidence"].to_numpy()

    def vectorize(texts: list[bytes]) -> list[tuple]:
        matrix = _extract_features(texts, terms)
        columns = matrix.columns.astype(np.int32)
        values = matrix.values.astype(np.float32)
        return list(
            zip(
                _split_by_row(matrix, columns),
                _split_by_row(matrix, values),
                strict=True,
            )
        )

    features = map_text_batches(
        vectorize, "text", "struct<columns: array<int>, values: array<float>>"
    )
    table = (
        sample_df.select(
            "positive", xxhash64("text").alias("order"), features.alias("found")
        )
        .toArrow()
        .flatten()
    )
    table = table.sort_by([("positive", "ascending"), ("order", "ascending")])
    columns, values = (
        pc.list_flatten(table[name]).to_numpy()
        for name in ("found.columns", "found.values")
    )
    feature_matrix = SparseMatrix(
        n_texts,
        lengths_to_sequence_ids(
            pc.list_value_length(table["found.columns"]).to_numpy()
        ),
        columns,
        values,
    )
    penalties = limits.penalty * (limits.min_evidence / evidence) ** 2
    weights, bias = positive_unlabelled.fit(
        feature_matrix, table["positive"].to_numpy(), prior, penalties
    )
    return ToxicityModel(terms, weights.round(4), bias)


def fit_toxicity(
    positives: DataFrame,
    unlabelled: DataFrame,
    prior: float,
    limits: TrainingLimits = TrainingLimits(),
) -> ToxicityModel:
    """Fit a model on the ``text`` column of confirmed ``positives`` and ``unlabelled`` rows.

    ``prior`` is the toxic fraction of the unlabelled rows, strictly between 0 and 1. Exact and near
    duplicates count once, and should also count once in the prior. If either input is empty or there are no
    discriminative terms, the model scores every text 0.
    """
    positive_sample = sample_groups(
        positives, cluster_duplicates(positives), limits.max_positives, limits.seed
    )
    unlabelled_sample = sample_groups(
        unlabelled,
        cluster_duplicates(unlabelled),
        limits.max_unlabelled,
        limits.seed + 1,
    )
    return _fit_to_samples(positive_sample, unlabelled_sample, prior, limits)


def fit_to_labels(
    docs: DataFrame, labels: DataFrame, limits: TrainingLimits = TrainingLimits()
) -> ToxicityModel:
    """Fit a model using all ``docs`` as unlabelled data and those labelled ``toxic`` = 1 as positives.

    Other labels are used only to estimate the prior. Null labels, null ids and ids missing from ``docs`` are
    ignored. A document with multiple labels is positive if any of them is. Each cluster of exact or near
    duplicates contributes at most one text to each sample, and its mean label counts once towards the prior.
    """
    is_toxic = bool_or(col("toxic") == 1).alias("toxic")
    doc_labels = (
        labels.dropna(subset=["doc_id", "toxic"]).groupBy("doc_id").agg(is_toxic)
    )
    clusters_df = cluster_duplicates(docs, "doc_id")
    labelled_df = persist_as_table(
        clusters_df.join(broadcast_if_small(doc_labels), "doc_id"), "toxicity-labels"
    )
    cluster_means = labelled_df.groupBy("group").agg(
        avg(col("toxic").cast("int")).cast("decimal(10,9)").alias("share")
    )
    toxic_sum, n_labelled_clusters = cluster_means.agg(
        zeroifnull(F.sum("share")).cast("double"), count("*")
    ).first()
    positive_sample = sample_groups(
        docs, labelled_df.filter("toxic"), limits.max_positives, limits.seed
    )
    unlabelled_sample = sample_groups(
        docs, clusters_df, limits.max_unlabelled, limits.seed + 1
    )
    return _fit_to_samples(
        positive_sample,
        unlabelled_sample,
        (toxic_sum + 0.5) / (n_labelled_clusters + 1),
        limits,
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, from 0 to 1, and ``predicted``, which is 1 when the score is at least `THRESHOLD`.

    The score depends only on the full ``text``, so duplicate rows get the same score. Null and empty texts
    get the lowest score, and empty input yields empty output. Existing ``score`` and ``predicted`` columns
    are overwritten; all other columns pass through unchanged, including nulls.
    """
    return docs.withColumn("score", model.score()).withColumn(
        "predicted", (col("score") >= THRESHOLD).cast("int")
    )


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return the rows for which `score_toxicity` predicts 0, unchanged."""
    return docs.filter(model.score() < THRESHOLD)
