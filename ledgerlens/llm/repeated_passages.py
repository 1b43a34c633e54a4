"""Remove all long byte strings that occur more than once in a corpus, using sharded suffix arrays.

A suffix array only finds repeats within its own shard, so data is sharded by content:

1. Split texts into segments such that identical windows fall in segments with the same anchor.
2. Filter out segments whose anchor occurs only once in the corpus, since they cannot contain a repeat.
3. Deduplicate the remaining segments, keeping a count of copies, and shard them by anchor.
4. Build each shard's suffix array by induced sorting. Adjacent suffixes with a common prefix of at least
   one window are repeats, which are mapped back to their documents and removed.

Hashes only determine where bytes are compared, never whether they are equal. If a skewed anchor has
more distinct segments than fit in a shard, those segments are reprocessed with whole windows as
anchors, which distributes them across all shards.
"""

import math
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    lit,
    octet_length,
    sha2,
    size,
    struct,
    unhex,
    zeroifnull,
)

from ledgerlens.llm.anchors import Segments, split_by_anchors
from ledgerlens.llm.arrays import (
    lengths_to_offsets,
    merge_spans,
    lengths_to_sequence_ids,
    concat_ranges,
)
from ledgerlens.llm.batches import BATCH_BYTES, persist_as_table, encode_utf8
from ledgerlens.llm.blocks import (
    REQUEST_SCHEMA,
    Blocks,
    Tally,
    group_by_bucket,
    get_block_id,
    hash_to_bucket,
)
from ledgerlens.llm.induced_sorting import build_permuted_lcp, build_suffix_array
from ledgerlens.runtime import broadcast_if_small

WINDOW_BYTES = 400
SHARD_BYTES = 1 << 20

_SPANS_SCHEMA = "array<struct<start: long, end: long>>"


def _group_spans_by_text(
    bounds: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.ListArray:
    """Convert spans over concatenated texts into one merged list per text, with text-relative offsets."""
    # Pad between texts so that spans from adjacent texts are not merged.
    text_ids = np.searchsorted(bounds, starts, "right") - 1
    padded_bounds = bounds + np.arange(len(bounds))
    starts, ends = merge_spans(starts + text_ids, ends + text_ids)
    list_offsets = np.searchsorted(starts, padded_bounds)
    text_starts = np.repeat(padded_bounds[:-1], np.diff(list_offsets))
    spans = pa.StructArray.from_arrays(
        [starts - text_starts, ends - text_starts], ["start", "end"]
    )
    return pa.ListArray.from_arrays(list_offsets.astype(np.int32), spans)


def find_shard_repeats(
    texts: list[bytes], copies: np.ndarray, window: int
) -> pa.ListArray:
    """Return each text's spans covered by repeated windows, given each text's occurrence count in ``copies``."""
    data = b"".join(texts)
    lengths = np.array([len(text) for text in texts], np.int64)
    bounds = lengths_to_offsets(lengths)
    window_counts = np.maximum(lengths - window + 1, 0)
    # Suffixes too close to the end of their text for a full window are still sorted, but get zero weight.
    weights = np.zeros(len(data), np.uint8)
    weights[concat_ranges(bounds[:-1], window_counts)] = np.repeat(
        np.minimum(copies, 2), window_counts
    )

    suffixes = build_suffix_array(data)
    group_ids = np.cumsum((build_permuted_lcp(data, suffixes) < window)[suffixes])
    valid_ranks = np.flatnonzero(weights[suffixes])
    starts = suffixes[valid_ranks]
    group_ids = group_ids[valid_ranks]
    starts = np.sort(starts[np.bincount(group_ids, weights[starts])[group_ids] > 1])
    return _group_spans_by_text(bounds, starts, starts + window)


def _find_candidate_segments(
    blocks: Blocks, window: int, anchor_bytes: int
) -> DataFrame:
    """Return each block's distinct segments whose anchor repeats in the corpus, with block offsets in ``places``."""
    tally = Tally(
        math.ceil(blocks.count * min(2, 64 / (window - anchor_bytes + 1))),
        count_type=np.uint32,
    )

    def split_block(block: pa.Table) -> tuple[bytes, Segments]:
        texts = block["text"].to_pylist()
        data = b"".join(texts)
        return data, split_by_anchors(
            data,
            lengths_to_offsets([len(text) for text in texts]),
            window,
            anchor_bytes,
        )

    def request_frequencies(block: pa.Table) -> pa.Table:
        return tally.request(
            get_block_id(block),
            *np.unique(split_block(block)[1].anchors, return_counts=True),
        )

    def select_candidates(block: pa.Table, responses: pa.Table) -> pa.Table:
        data, segments = split_block(block)
        is_candidate = (
            tally.totals(responses)[np.unique(segments.anchors, return_inverse=True)[1]]
            > 1
        )
        segment_offsets = defaultdict(list)
        for key, start, end in zip(
            segments.anchors.view(np.int64)[is_candidate],
            segments.starts[is_candidate],
            segments.ends[is_candidate],
        ):
            segment_offsets[key, data[start:end]].append(start)
        return pa.table(
            {
                "block": np.full(len(segment_offsets), get_block_id(block), np.int32),
                "anchor": pa.array([key for key, _ in segment_offsets], pa.int64()),
                "text": pa.array([text for _, text in segment_offsets], pa.binary()),
                "places": pa.array(segment_offsets.values(), pa.list_(pa.int64())),
            }
        )

    responses = tally.answer(blocks.apply(request_frequencies, REQUEST_SCHEMA))
    return blocks.apply_with(
        responses,
        select_candidates,
        "block int, anchor long, text binary, places array<long>",
    )


def _text_digest() -> Column:
    return unhex(sha2("text", 256))


def _search_shards(segments: DataFrame, n_shards: int, window: int) -> DataFrame:
    """Return each distinct segment's ``digest`` and repeated ``spans``. Assumes no anchor is heavily skewed."""

    def search_shard(shard: pa.Table) -> pa.Table:
        spans = find_shard_repeats(
            shard["text"].to_pylist(), shard["copies"].to_numpy(), window
        )
        return pa.table({"digest": shard["digest"], "spans": spans})

    sharded = segments.select(
        hash_to_bucket(col("anchor"), n_shards).alias("shard"),
        _text_digest().alias("digest"),
        "text",
        "copies",
    )
    return group_by_bucket(sharded, "shard").applyInArrow(
        search_shard, f"digest binary, spans {_SPANS_SCHEMA}"
    )


def _find_segment_repeats(
    segments: DataFrame, window: int, anchor_bytes: int, shard_bytes: int
) -> DataFrame:
    """Return the ``digest`` and repeated ``spans`` of each candidate segment, possibly across multiple rows."""
    distinct_segments = persist_as_table(
        segments.groupBy("anchor", "text").agg(F.sum(size("places")).alias("copies")),
        "distinct-pieces",
    )
    anchor_loads = distinct_segments.groupBy("anchor").agg(
        F.sum(octet_length("text")).alias("bytes")
    )
    total_bytes, max_bytes = anchor_loads.agg(
        zeroifnull(F.sum("bytes")), zeroifnull(F.max("bytes"))
    ).first()
    n_shards = total_bytes // shard_bytes + 1
    if max_bytes <= shard_bytes or anchor_bytes == window:
        return _search_shards(distinct_segments, n_shards, window)

    skewed_anchors = broadcast_if_small(
        persist_as_table(
            anchor_loads.filter(col("bytes") > shard_bytes), "crowded-anchors"
        )
    )
    skewed_segments = distinct_segments.join(skewed_anchors, "anchor", "semi").select(
        _text_digest().alias("doc_id"), "text", "copies"
    )
    skewed_repeats = _remove_repeats(
        skewed_segments.drop("copies"), window, window, shard_bytes // 2, shard_bytes
    )
    full_span = array(struct(lit(0), octet_length("text"))).cast(_SPANS_SCHEMA)
    return (
        _search_shards(
            distinct_segments.join(skewed_anchors, "anchor", "anti"), n_shards, window
        )
        .union(skewed_repeats.select("doc_id", "spans"))
        .union(skewed_segments.filter(col("copies") > 1).select("doc_id", full_span))
    )


def _remove_spans(block: pa.Table, repeats: pa.Table) -> pa.Table:
    """Remove each segment's ``spans`` from the block at every offset listed in its ``places``."""
    texts = block["text"].to_pylist()
    bounds = lengths_to_offsets([len(text) for text in texts])
    segment_offsets = repeats["places"].combine_chunks()
    spans = repeats["spans"].combine_chunks()
    segment_ids = lengths_to_sequence_ids(segment_offsets.value_lengths().to_numpy())
    span_counts = spans.value_lengths().to_numpy()
    span_indices = concat_ranges(
        lengths_to_offsets(span_counts)[segment_ids], span_counts[segment_ids]
    )
    base_offsets = np.repeat(
        segment_offsets.flatten().to_numpy(), span_counts[segment_ids]
    )
    starts, ends = (
        base_offsets + endpoint.to_numpy()[span_indices]
        for endpoint in spans.flatten().flatten()
    )
    removed_spans = _group_spans_by_text(bounds, starts, ends)

    def strip_spans(text: bytes, text_spans: list[dict]) -> bytes:
        endpoints = [
            0,
            *(endpoint for span in text_spans for endpoint in span.values()),
            len(text),
        ]
        return b"".join(
            text[start:end]
            for start, end in zip(endpoints[::2], endpoints[1::2], strict=True)
        )

    cleaned_texts = pa.array(
        map(strip_spans, texts, removed_spans.to_pylist()), pa.binary()
    )
    return pa.table(
        {
            "doc_id": block["doc_id"],
            "n_bytes": np.diff(bounds),
            "spans": removed_spans,
            "kept": cleaned_texts,
        }
    )


def _remove_repeats(
    texts: DataFrame, window: int, anchor_bytes: int, block_bytes: int, shard_bytes: int
) -> DataFrame:
    blocks = Blocks.deal(texts, block_bytes)
    segments = persist_as_table(
        _find_candidate_segments(blocks, window, anchor_bytes).withColumn(
            "digest", _text_digest()
        ),
        "pieces",
    )
    segment_repeats = _find_segment_repeats(
        segments, window, anchor_bytes, shard_bytes
    ).filter(size("spans") > 0)
    repeats = segments.join(segment_repeats, "digest").select(
        "block", "places", "spans"
    )
    id_type = texts.schema["doc_id"].dataType.simpleString()
    return blocks.apply_with(
        repeats,
        _remove_spans,
        f"doc_id {id_type}, n_bytes long, spans {_SPANS_SCHEMA}, kept binary",
    )


def remove_repeated_passages(
    docs: DataFrame,
    window: int = WINDOW_BYTES,
    block_bytes: int = BATCH_BYTES,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Remove every byte covered by a ``window``-byte substring that occurs more than once in the corpus.

    Returns one row per input row: ``doc_id``; ``n_bytes``, the UTF-8 length of ``text``; ``spans``, the
    maximal half-open byte ranges removed; and ``kept``, the remaining bytes. A span may split a multi-byte
    character, so ``kept`` is binary. Matches never cross document boundaries, but may repeat within one
    document and may overlap. All occurrences are removed, including the first, so no tie-breaking is needed.

    Null texts are treated as empty, texts shorter than the window are unchanged, and long texts are not
    truncated. Duplicate rows count as repeats; IDs may be null or duplicated. Other columns are ignored, and
    empty input produces empty output. Block and shard sizes control task size and do not affect the result.
    """
    texts = docs.select("doc_id", encode_utf8("text").alias("text"))
    return _remove_repeats(
        texts, window, math.ceil(window / 4), block_bytes, shard_bytes
    )
