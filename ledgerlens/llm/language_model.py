"""Document scoring with a GRU language model trained on the corpus itself.

All tokens in the training documents are counted. The most frequent get their own network units. The rest
are hashed to a suffix unit by their last two bytes, and share its probability in proportion to their
add-one smoothed counts. This keeps the network small while still distinguishing every word in the corpus.
The full counts are never collected: each block of documents receives only the counts for its own words.

Training runs for one epoch, in stages that double in size. In each stage, every task starts from the
same weights and trains on its own partition, and the resulting weights are averaged.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, lit, pmod, xxhash64

from ledgerlens.llm import gru
from ledgerlens.llm.adam import Adam, Weights
from ledgerlens.llm.arrays import mix64
from ledgerlens.llm.batches import batch_by_size, persist_as_table, encode_utf8
from ledgerlens.llm.blocks import REQUEST_SCHEMA, Blocks, Tally, get_block_id
from ledgerlens.llm.words import split_words

_N_ENDING_UNITS = 256
_END_KEY = np.uint64(0)
_SCORE_SCHEMA = "held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"


@dataclass(frozen=True)
class LanguageModelConfig:
    """Network dimensions and training hyperparameters.

    There are `classes` times `class_size` units, of which 256 are reserved for word suffixes. Backpropagation
    is truncated to `window` tokens. The learning rate decays from `rate` over the `stages`.
    """

    hidden: int = 16
    classes: int = 32
    class_size: int = 32
    window: int = 16
    stages: int = 4
    rate: float = 0.02
    seed: int = 42
    block_bytes: int = 8 << 20

    def __post_init__(self) -> None:
        if not _N_ENDING_UNITS < self.classes * self.class_size <= 1 << 15:
            raise ValueError(
                "The network needs more than 256 and at most 32,768 units."
            )


@dataclass(frozen=True)
class _Tokens:
    """Each text's words and end token, as indices into the sorted `keys`. A key's low byte is its suffix hash."""

    keys: np.ndarray
    ids: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "_Tokens":
        words = split_words(texts.to_pylist())
        data, offsets = words.spellings()
        suffixes = (
            data[np.maximum(offsets[1:] - 2, offsets[:-1])].astype(np.uint64) << 8
            | data[offsets[1:] - 1]
        )
        keys = np.append(
            words.hashes() << 8 | mix64(suffixes) % _N_ENDING_UNITS, _END_KEY
        )
        keys, ranks = np.unique(keys, return_inverse=True)
        ids = np.insert(ranks[words.ids], words.bounds[1:], ranks[-1])
        return cls(keys, ids, words.bounds + np.arange(len(words.bounds)))


@dataclass(frozen=True)
class _Vocabulary:
    """Collected token statistics. Units are ordered: suffixes, the end token, then common words by frequency."""

    n_tokens: int
    n_distinct: int
    common_keys: np.ndarray
    unit_counts: np.ndarray

    END_UNIT = _N_ENDING_UNITS

    def units(self, keys: np.ndarray) -> np.ndarray:
        """Map ``keys``, which must be sorted in ascending order, to unit indices."""
        units = (keys % _N_ENDING_UNITS).astype(np.int16)
        positions = np.searchsorted(keys, self.common_keys).clip(max=len(keys) - 1)
        matched = np.flatnonzero(keys[positions] == self.common_keys)
        units[positions[matched]] = _N_ENDING_UNITS + matched
        return units


def _build_vocabulary(
    requests_df: DataFrame, counter: Tally, n_units: int
) -> _Vocabulary:
    n_common = n_units - _N_ENDING_UNITS

    def summarise_counts(keys: np.ndarray, totals: np.ndarray) -> pa.Table:
        suffixes = (keys % _N_ENDING_UNITS).astype(np.int64)
        common = np.union1d(
            np.argsort(-totals, kind="stable")[:n_common],
            np.flatnonzero(keys == _END_KEY),
        )
        sums = (
            np.bincount(suffixes, values, _N_ENDING_UNITS).astype(np.int64)
            for values in (totals, totals > 0)
        )
        by_suffix = pa.table(
            [np.arange(_N_ENDING_UNITS), *sums], names=["ending", "tokens", "words"]
        )
        # Hex keys sort in Spark the way unsigned keys do in NumPy, so tie-breaking is consistent.
        by_key = pa.table(
            {
                "key": [f"{key:016x}" for key in keys[common].tolist()],
                "tokens": totals[common],
            }
        )
        return pa.concat_tables([by_suffix, by_key], promote_options="default")

    schema = "ending long, tokens long, words long, key string"
    summary_df = persist_as_table(
        counter.summarise(requests_df, summarise_counts, schema).filter("tokens > 0"),
        "token-totals",
    )
    suffix_rows = (
        summary_df.dropna(subset="ending")
        .groupBy("ending")
        .agg(F.sum("tokens"), F.sum("words"))
        .collect()
    )
    ranked_df = summary_df.dropna(subset="key").orderBy(
        col("key") != f"{_END_KEY:016x}", desc("tokens"), "key"
    )
    common_counts = {int(_END_KEY): 0} | {
        int(row.key, 16): row.tokens for row in ranked_df.take(n_common)
    }

    # Apply add-one smoothing, reserving one out-of-vocabulary word per suffix unit.
    unit_counts = np.zeros(n_units)
    unit_counts[:_N_ENDING_UNITS] = 1
    for suffix, token_count, word_count in suffix_rows:
        unit_counts[suffix] += token_count + word_count
    for unit, (key, token_count) in enumerate(common_counts.items(), _N_ENDING_UNITS):
        unit_counts[unit] = token_count + 1
        unit_counts[key % _N_ENDING_UNITS] -= token_count + (token_count > 0)
    n_tokens, n_distinct = (
        sum(row[column] for row in suffix_rows) for column in (1, 2)
    )
    return _Vocabulary(
        n_tokens, n_distinct, np.array(list(common_counts), np.uint64), unit_counts
    )


def _train_stage(
    texts_df: DataFrame,
    weights: Weights,
    vocabulary: _Vocabulary,
    window: int,
    lr: float,
) -> Weights:
    """Train on each partition of ``texts_df`` and average the resulting weights, weighted by token count."""

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        optimiser = Adam({name: values.copy() for name, values in weights.items()})
        n_tokens = 0
        for batch in batches:
            for row_slice in batch_by_size(batch["text"]):
                tokens = _Tokens.of(batch["text"][row_slice])
                gru.train(
                    optimiser,
                    vocabulary.units(tokens.keys)[tokens.ids],
                    vocabulary.END_UNIT,
                    window,
                    lr,
                )
                n_tokens += len(tokens.ids)
        if n_tokens:
            weighted = n_tokens * np.concatenate(
                [[1.0], *(values.ravel() for values in optimiser.weights.values())]
            )
            yield pa.record_batch({"weighted": [weighted.tobytes()]})

    weighted_rdd = texts_df.mapInArrow(train_partition, "weighted binary").rdd.map(
        lambda row: np.frombuffer(row.weighted)
    )
    total = weighted_rdd.treeAggregate(np.zeros(1), np.add, np.add, depth=3)
    if not total[0]:
        return weights
    parts = np.split(
        total[1:] / total[0],
        np.cumsum([values.size for values in weights.values()])[:-1],
    )
    return {
        name: part.reshape(weights[name].shape).astype(np.float32)
        for name, part in zip(weights, parts)
    }


def _train(
    train_df: DataFrame, vocabulary: _Vocabulary, plan: LanguageModelConfig
) -> Weights:
    weights = gru.init_weights(
        vocabulary.unit_counts.reshape(plan.classes, -1), plan.hidden, plan.seed
    )
    bucket = pmod(xxhash64(lit(plan.seed), "doc_id"), lit(2**plan.stages - 1)) + 1
    for stage in range(plan.stages):
        stage_df = train_df.filter(
            bucket.between(2**stage, 2 ** (stage + 1) - 1)
        ).select("text")
        weights = _train_stage(
            stage_df,
            weights,
            vocabulary,
            plan.window,
            plan.rate * (1 - stage / plan.stages),
        )
    return weights


def score_documents(
    docs: DataFrame,
    held_out: Column | None = None,
    plan: LanguageModelConfig = LanguageModelConfig(),
) -> DataFrame:
    """Train on the rows that are not ``held_out``, then score the full ``text`` of every row.

    Each text is tokenized into words, with A-Z lowercased, plus an end token. The output columns are ``doc_id``;
    ``held_out``; ``n_tokens``; ``n_known``, the tokens seen in training; ``train_tokens``; ``base_score``, the
    log10 probability under an add-one smoothed unigram model; and ``score``, the same under the GRU model.

    A null or empty text has only the end token. Long texts are scored in full without resetting the hidden state.
    A null ``held_out`` is treated as false, and IDs may be null. Duplicate rows all count, and frequency ties are
    broken by hash. With no training rows, all base scores are 0 and the untrained model is used. Other columns
    are ignored, and empty input gives empty output. The weights depend on the input partitioning.
    """
    held_out = lit(False) if held_out is None else coalesce(held_out, lit(False))
    texts_df = docs.select(
        "doc_id", encode_utf8("text").alias("text"), held_out.alias("held_out")
    )
    blocks = Blocks.deal(texts_df, plan.block_bytes)
    counter = Tally(math.ceil(blocks.count / 2))

    def build_requests(block: pa.Table) -> pa.Table:
        tokens = _Tokens.of(block["text"])
        train_ids = tokens.ids[
            np.repeat(~block["held_out"].to_numpy(), np.diff(tokens.bounds))
        ]
        return counter.request(
            get_block_id(block),
            tokens.keys,
            np.bincount(train_ids, minlength=len(tokens.keys)),
        )

    requests_df = persist_as_table(
        blocks.apply(build_requests, REQUEST_SCHEMA), "token-counts"
    )
    vocabulary = _build_vocabulary(requests_df, counter, plan.classes * plan.class_size)
    weights = _train(texts_df.filter(~col("held_out")), vocabulary, plan)

    def score_block(block: pa.Table, responses: pa.Table) -> pa.Table:
        tokens = _Tokens.of(block["text"])
        counts = counter.totals(responses)
        units = vocabulary.units(tokens.keys)

        def sum_per_doc(values_by_key: np.ndarray) -> np.ndarray:
            return np.add.reduceat(values_by_key[tokens.ids], tokens.bounds[:-1])

        unit_scores = gru.log_likelihoods(
            weights, units[tokens.ids], tokens.bounds, vocabulary.END_UNIT
        ) / math.log(10)
        return pa.table(
            {
                "doc_id": block["doc_id"],
                "held_out": block["held_out"],
                "n_tokens": np.diff(tokens.bounds),
                "n_known": sum_per_doc(np.sign(counts)),
                "train_tokens": np.full(len(block), vocabulary.n_tokens),
                "base_score": sum_per_doc(
                    np.log10(
                        (counts + 1) / (vocabulary.n_tokens + vocabulary.n_distinct + 1)
                    )
                ),
                "score": unit_scores
                + sum_per_doc(np.log10((counts + 1) / vocabulary.unit_counts[units])),
            }
        )

    id_type = texts_df.schema["doc_id"].dataType.simpleString()
    return blocks.apply_with(
        counter.answer(requests_df), score_block, f"doc_id {id_type}, {_SCORE_SCHEMA}"
    )
