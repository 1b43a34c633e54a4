"""Detect benchmark contamination in training documents using suffix arrays.

Each task splits its documents into shards of a few megabytes, builds a suffix array over each shard's
words, and binary-searches it for every suffix of every benchmark item. Words are compared exactly, not
by hash, after lower-casing A-Z and dropping ASCII punctuation. The documents are never shuffled.

The benchmark is broadcast in parts of about `PART_BYTES`. Most benchmarks fit in one part; each
additional part costs another pass over the documents.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from fractions import Fraction
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    col,
    concat,
    greatest,
    lit,
    octet_length,
    pmod,
    sort_array,
    struct,
    xxhash64,
    zeroifnull,
)

from ledgerlens.llm.arrays import (
    lengths_to_offsets,
    distinct,
    is_run_start,
    lengths_to_sequence_ids,
)
from ledgerlens.llm.batches import (
    BATCH_BYTES,
    batch_by_size,
    map_text_batches,
    persist_as_table,
    encode_utf8,
)
from ledgerlens.llm.suffix_search import SuffixIndex
from ledgerlens.llm.words import PUNCTUATION_AND_SPACE, split_words

WINDOW_WORDS = 13
MIN_CONTAMINATION_RATIO = Fraction(1, 20)
PART_BYTES = 4 << 20

_HITS_SCHEMA = "struct<n_words: long, spans: array<struct<start: long, end: long>>, items: array<string>>"
_MATCH_SCHEMA = (
    "item_id string, match_words long, item_start long, doc_id long, doc_start long"
)


class _ShardSearcher:
    """Searches one document shard for one benchmark part. Each text is terminated by a sentinel token."""

    def __init__(self, texts: list[bytes], items: list[bytes], window: int):
        words = split_words(texts, PUNCTUATION_AND_SPACE)
        item_words = split_words(items, PUNCTUATION_AND_SPACE)
        self.doc_words = words.lengths
        self.doc_starts = lengths_to_offsets(words.lengths + 1)
        self.doc_at = lengths_to_sequence_ids(words.lengths + 1)
        self.item_starts = lengths_to_offsets(item_words.lengths + 1)
        self.item_at = lengths_to_sequence_ids(item_words.lengths + 1)

        sentinels = len(words.vocabulary) + np.arange(len(texts))
        index = SuffixIndex(np.insert(words.ids, words.bounds[1:], sentinels))
        shard_to_item_vocab = (
            pc.index_in(words.vocabulary, item_words.vocabulary)
            .fill_null(-1)
            .to_numpy()
        )
        item_to_shard_vocab = np.full(len(item_words.vocabulary), -1)
        item_to_shard_vocab[shard_to_item_vocab[shard_to_item_vocab >= 0]] = (
            np.flatnonzero(shard_to_item_vocab >= 0)
        )
        patterns = np.insert(
            item_to_shard_vocab[item_words.ids], item_words.bounds[1:], -1
        )

        self.windows = np.minimum(item_words.lengths, window)[self.item_at]
        self.suffixes, self.matches = index.suffixes, index.search(
            patterns, self.windows
        )

    def hits(self, item_ids: list[str | None]) -> list[tuple]:
        """Return a `_HITS_SCHEMA` tuple per document. Windows shared by several items are processed only once."""
        low, high = self.matches.window_range.T
        items_by_window = defaultdict(set)
        for suffix in np.flatnonzero(low < high):
            items_by_window[low[suffix], high[suffix]].add(
                item_ids[self.item_at[suffix]]
            )
        items_by_doc = defaultdict(set)
        spans_by_doc = defaultdict(list)
        for (first, end), window_item_ids in items_by_window.items():
            for doc in distinct(self.doc_at[self.suffixes[first:end]]).tolist():
                items_by_doc[doc] |= window_item_ids - {None}

        matched_ranks = np.flatnonzero(self.matches.reach)
        matched_ranks = matched_ranks[np.argsort(self.suffixes[matched_ranks])]
        starts = self.suffixes[matched_ranks]
        ends = np.maximum.accumulate(starts + self.matches.reach[matched_ranks])
        for start, end in zip(
            starts[is_run_start(ends)], ends[is_run_start(ends)], strict=True
        ):
            doc = self.doc_at[start]
            spans_by_doc[doc].append(
                (start - self.doc_starts[doc], end - self.doc_starts[doc])
            )
        return [
            (n_words, spans_by_doc[doc], list(items_by_doc[doc]))
            for doc, n_words in enumerate(self.doc_words.tolist())
        ]

    def longest(self) -> Iterator[tuple[int, int, int, int, int]]:
        """Yield (item index, length, item offset, doc index, doc offset) for each item's first longest match."""
        for item, lengths in enumerate(
            np.split(self.matches.longest, self.item_starts[1:-1])
        ):
            if lengths.any():
                offset = lengths.argmax()
                start = self.suffixes[
                    slice(*self.matches.longest_range[self.item_starts[item] + offset])
                ].min()
                yield item, lengths[offset], offset, self.doc_at[
                    start
                ], start - self.doc_starts[self.doc_at[start]]


def _broadcast_benchmark_parts(
    benchmark: DataFrame, part_bytes: int
) -> Iterator[Broadcast]:
    """Yield the benchmark as one or more broadcasts of ``item_id`` and ``text`` lists, collected one at a time."""
    items = benchmark.select(
        col("item_id").cast("string"), encode_utf8("text").alias("text")
    ).distinct()
    total_bytes = items.agg(
        zeroifnull(F.sum(octet_length("text").cast("long") + 32))
    ).first()[0]
    num_parts = max(1, math.ceil(total_bytes / part_bytes))
    for part_id in range(num_parts):
        part = items.filter(
            pmod(xxhash64("item_id", "text"), lit(num_parts)) == part_id
        )
        yield benchmark.sparkSession.sparkContext.broadcast(part.toArrow().to_pydict())


def _find_benchmark_hits(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int,
    shard_bytes: int,
    part_bytes: int,
) -> DataFrame:
    """Return each row as a ``doc`` struct, with its `_HITS_SCHEMA` fields across all benchmark parts."""

    def build_hits_column(part: Broadcast) -> Column:
        def search_shard(texts: list[bytes]) -> list[tuple]:
            return _ShardSearcher(texts, part.value["text"], window).hits(
                part.value["item_id"]
            )

        return map_text_batches(search_shard, "doc.text", _HITS_SCHEMA, shard_bytes)

    parts = _broadcast_benchmark_parts(benchmark, part_bytes)
    doc_hits = (
        docs.select(struct("*").alias("doc"))
        .withColumn("hits", build_hits_column(next(parts)))
        .select("doc", "hits.*")
    )
    for part in parts:
        hits = build_hits_column(part)
        doc_hits = persist_as_table(doc_hits, "benchmark-hits").withColumns(
            {key: concat(key, hits[key]) for key in ("spans", "items")}
        )
    return doc_hits


def _count_covered_words(spans: Column) -> Column:
    """Count the words covered by the union of ``spans``."""

    def merge_span(acc: Column, span: Column) -> Column:
        max_end = greatest(acc.reach, span.end)
        word_count = acc.words + max_end - greatest(acc.reach, span.start)
        return struct(word_count.alias("words"), max_end.alias("reach"))

    initial = struct(*(lit(0).cast("long").alias(name) for name in ("words", "reach")))
    return aggregate(sort_array(spans), initial, merge_span).words


def _is_contaminated(min_ratio: Fraction) -> Column:
    n_hit = _count_covered_words(col("spans"))
    return (n_hit > 0) & (
        n_hit * min_ratio.denominator >= col("n_words") * min_ratio.numerator
    )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    min_ratio: Fraction = MIN_CONTAMINATION_RATIO,
    shard_bytes: int = BATCH_BYTES,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Annotate each document with the overlap between its ``text`` and ``benchmark`` (``item_id``, ``text``).

    A window is ``window`` consecutive words of an item, or all words of a shorter item. The added columns
    are ``n_words``; ``matches``, the half-open word ranges of the maximal exact matches containing a window;
    ``n_hit``, the number of words they cover; ``item_ids``, the matched items' IDs as sorted strings; and
    ``contaminated``, true if there are hits and they cover at least ``min_ratio`` of the words.

    Null and empty texts in either input have no words, and long texts are not truncated. An item with a
    null ID produces hits but is not listed, and a duplicate ID is listed once. Duplicate documents get
    identical results. An empty benchmark produces no hits, and empty ``docs`` produces no rows. Input
    columns with the same name as an added column are overwritten; all others pass through.
    """
    result_cols = {
        "n_words": col("n_words"),
        "matches": sort_array("spans"),
        "n_hit": _count_covered_words(col("spans")),
        "item_ids": sort_array(array_distinct("items")),
        "contaminated": _is_contaminated(min_ratio),
    }
    doc_hits = _find_benchmark_hits(
        docs.drop(*result_cols), benchmark, window, shard_bytes, part_bytes
    )
    return doc_hits.select(
        "doc.*", *(column.alias(name) for name, column in result_cols.items())
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    min_ratio: Fraction = MIN_CONTAMINATION_RATIO,
) -> DataFrame:
    """Drop the rows that `find_contamination` would flag and return the rest unchanged."""
    doc_hits = _find_benchmark_hits(docs, benchmark, window, BATCH_BYTES, PART_BYTES)
    return doc_hits.filter(~_is_contaminated(min_ratio)).select("doc.*")


def find_longest_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    shard_bytes: int = BATCH_BYTES,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Find the longest exact match across all shards for each item that shares a word with any document.

    The columns are ``item_id`` as a string, ``match_words``, and the match position: ``item_start``,
    ``doc_id`` and ``doc_start``, with zero-based word offsets. Ties are broken by the smallest position.
    Null and empty texts match nothing, and items that share an ID are treated as one.
    """
    texts = docs.select(col("doc_id").cast("long"), encode_utf8("text").alias("text"))

    def find_part_matches(part: Broadcast) -> DataFrame:
        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            item_ids = pa.array(part.value["item_id"], pa.string())
            for batch in batches:
                for shard_slice in batch_by_size(batch["text"], shard_bytes):
                    shard = batch[shard_slice].sort_by(
                        "doc_id", null_placement="at_start"
                    )
                    matches = list(
                        _ShardSearcher(
                            shard["text"].to_pylist(), part.value["text"], 1
                        ).longest()
                    )
                    item, length, item_start, doc, doc_start = (
                        np.array(matches, np.int64).reshape(-1, 5).T
                    )
                    columns = [
                        item_ids.take(item),
                        length,
                        item_start,
                        shard["doc_id"].take(doc),
                        doc_start,
                    ]
                    yield pa.record_batch(
                        columns,
                        names=[field.split()[0] for field in _MATCH_SCHEMA.split(",")],
                    )

        return texts.mapInArrow(search_partition, _MATCH_SCHEMA)

    shard_matches = reduce(
        DataFrame.union,
        map(find_part_matches, _broadcast_benchmark_parts(benchmark, part_bytes)),
    )
    best_match = F.min(
        struct((-col("match_words")).alias("rank"), *shard_matches.columns[1:])
    )
    return (
        shard_matches.groupBy("item_id")
        .agg(best_match.alias("best"))
        .select("item_id", "best.*")
        .drop("rank")
    )
