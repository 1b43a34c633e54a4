"""Find near-duplicate groups using an exact Jaccard join on word shingles with prefix filtering.

1. Sort shingles by document frequency. Similar documents must share one of their rarest shingles (the
   prefix). Most documents have no prefix shingle that occurs elsewhere and skip the remaining steps.
2. Deduplicate identical shingle sets, keeping a count of copies.
3. Partition sets into bounded-size cells that co-locate likely matches. A length-filtered join on prefix
   shingles finds each set's candidate cells. It joins sets to cells, never to other sets.
4. Form a tile from each candidate cell pair. One task per tile applies the length, positional and suffix
   filters and verifies the remaining candidates. Each pair of sets belongs to exactly one tile.
5. Emit link counts and a spanning forest per tile instead of pairs; the connected components are the groups.

Counting the links in a group of distinct near-duplicates is quadratic in the group size. That work is
distributed across tiles, and pairs are never shuffled.
"""

import hashlib
import math
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    least,
    pmod,
    struct,
    xxhash64,
    zeroifnull,
)

from ledgerlens.llm.arrays import lengths_to_offsets
from ledgerlens.llm.batches import BATCH_BYTES, persist_as_table, encode_utf8
from ledgerlens.llm.blocks import REQUEST_SCHEMA, Blocks, Tally, get_block_id
from ledgerlens.llm.components import connected_components
from ledgerlens.llm.shingle_sets import ShingleSets, prefix_lengths, find_similar_sets
from ledgerlens.runtime import broadcast_if_small, aggregate_for_skew_join


@dataclass(frozen=True)
class JaccardJoinConfig:
    """Configuration for linking documents whose `shingle_words`-word shingle sets meet the Jaccard `threshold`.

    `block_bytes` and `cell_shingles` control task size and do not affect the result.
    """

    shingle_words: int = 5
    threshold: Fraction = Fraction(4, 5)
    block_bytes: int = BATCH_BYTES
    cell_shingles: int = 100_000

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "A shingle needs a word, and the threshold must be above 0 and at most 1."
            )


def _build_shingle_profiles(docs: DataFrame, config: JaccardJoinConfig) -> DataFrame:
    """Return each row's shingle count, plus the set digest, shared prefix and text for candidate rows."""
    texts = docs.select(
        col("doc_id").cast("long"),
        encode_utf8("text").alias("text"),
        xxhash64("text").alias("text_hash"),
    )
    blocks = Blocks.deal(texts, config.block_bytes)
    # Overestimating a frequency is safe: it changes the shingle order consistently for all documents.
    tally = Tally(math.ceil(blocks.count / 2), np.uint32, np.uint32)

    def request_frequencies(block: pa.Table) -> pa.Table:
        sets = ShingleSets.of(block["text"].to_pylist(), config.shingle_words)
        return tally.request(get_block_id(block), sets.hashes, sets.frequencies())

    def build_profiles(block: pa.Table, responses: pa.Table) -> pa.Table:
        block_texts = block["text"].to_pylist()
        sets = ShingleSets.of(block_texts, config.shingle_words)
        frequencies = tally.totals(responses)[sets.members]
        singleton_counts = np.diff(lengths_to_offsets(frequencies == 1)[sets.bounds])
        prefix_sizes = prefix_lengths(sets.sizes, config.threshold)
        digest, prefix, text = ([None] * len(block) for _ in range(3))
        for doc in np.flatnonzero(singleton_counts < prefix_sizes):
            doc_slice = slice(sets.bounds[doc], sets.bounds[doc + 1])
            hashes = sets.hashes[sets.members[doc_slice]]
            frequency_order = np.argsort(frequencies[doc_slice], kind="stable")
            digest[doc] = hashlib.blake2b(hashes, digest_size=16).digest()
            prefix[doc] = hashes[
                frequency_order[singleton_counts[doc] : prefix_sizes[doc]]
            ].view(np.int64)
            text[doc] = block_texts[doc]
        return pa.table(
            {
                "doc_id": block["doc_id"],
                "text_hash": block["text_hash"],
                "n_shingles": sets.sizes,
                "digest": pa.array(digest, pa.binary()),
                "prefix": pa.array(prefix, pa.list_(pa.int64())),
                "text": pa.array(text, pa.binary()),
            }
        )

    schema = "doc_id long, text_hash long, n_shingles long, digest binary, prefix array<long>, text binary"
    return persist_as_table(
        blocks.apply_with(
            tally.answer(blocks.apply(request_frequencies, REQUEST_SCHEMA)),
            build_profiles,
            schema,
        ),
        "shingle-profiles",
    )


def _distinct_sets(profiles: DataFrame) -> DataFrame:
    """Deduplicate shingle sets. ``node`` sorts by minimum document ID; the short ``key`` is only used for routing."""
    min_doc_id = F.min("doc_id")
    sets = (
        profiles.dropna(subset="digest")
        .groupBy("digest")
        .agg(
            struct(
                min_doc_id.isNull().alias("unnamed"),
                min_doc_id.alias("doc_id"),
                "digest",
            ).alias("node"),
            count("*").alias("copies"),
            *(any_value(name).alias(name) for name in ("n_shingles", "prefix", "text")),
        )
    )
    return persist_as_table(sets.withColumn("key", xxhash64("digest")), "shingle-sets")


def _assign_cells(sets: DataFrame, config: JaccardJoinConfig) -> DataFrame:
    """Return ``key``, ``n_shingles``, ``cell`` and the prefix ``shingles`` shared with another set's prefix.

    Sets are grouped by the minimum key they share a prefix shingle with. Oversized groups are split by hash.
    """
    postings = sets.select("key", "n_shingles", explode("prefix").alias("shingle"))
    shingle_stats = aggregate_for_skew_join(
        postings, ["shingle"], F.min("key").alias("leader"), count("*").alias("holders")
    )
    shared_prefixes = persist_as_table(
        postings.join(shingle_stats.filter(col("holders") > 1), "shingle")
        .groupBy("key", "n_shingles")
        .agg(
            F.min("leader").alias("leader"), collect_list("shingle").alias("shingles")
        ),
        "shared-prefixes",
    )
    cell_counts = aggregate_for_skew_join(
        shared_prefixes,
        ["leader"],
        ceil(F.sum("n_shingles") / config.cell_shingles).alias("cells"),
    )
    cell = xxhash64("leader", pmod("key", "cells")).alias("cell")
    return persist_as_table(
        shared_prefixes.join(cell_counts, "leader").select(
            "key", "n_shingles", cell, "shingles"
        ),
        "cells",
    )


def _assign_tiles(cells: DataFrame, threshold: Fraction) -> DataFrame:
    """Pair each set's cell with every cell that shares one of its prefix shingles and passes the length filter."""
    postings = cells.select(
        "key", "n_shingles", "cell", explode("shingles").alias("shingle")
    )
    size_aggs = F.min("n_shingles").alias("smallest"), F.max("n_shingles").alias(
        "largest"
    )
    size_bounds = aggregate_for_skew_join(
        postings, ["shingle", col("cell").alias("host")], *size_aggs
    )
    size, (numerator, denominator) = col("n_shingles"), threshold.as_integer_ratio()
    length_filter = (size * denominator >= col("smallest") * numerator) & (
        col("largest") * denominator >= size * numerator
    )
    tile_columns = {
        "first_cell": least("cell", "host"),
        "second_cell": greatest("cell", "host"),
    }
    assignments = (
        postings.join(size_bounds, "shingle")
        .filter(length_filter)
        .withColumns(tile_columns)
    )
    return assignments.select("key", "n_shingles", "cell", *tile_columns).distinct()


def _find_tile_edges(sets: DataFrame, config: JaccardJoinConfig) -> DataFrame:
    """Return each linked set's ``node``, local component representative (``peer``) and ``links`` count per tile."""

    def verify_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("cell")
        first_cell = tile["first_cell"][0].as_py()
        second_cell = tile["second_cell"][0].as_py()
        split_index = (
            None
            if first_cell == second_cell
            else int(np.searchsorted(tile["cell"].to_numpy(), second_cell))
        )
        tile_sets = ShingleSets.of(tile["text"].to_pylist(), config.shingle_words)
        copies = tile["copies"].to_numpy()
        nodes = tile["node"].to_pylist()
        node_order = np.array(
            sorted(range(len(nodes)), key=lambda row: tuple(nodes[row].values()))
        )
        link_counts = np.zeros(len(tile), np.int64)
        labels = np.argsort(node_order)
        for probe, matches in find_similar_sets(
            tile_sets, config.threshold, split_index
        ):
            link_counts[probe] += copies[matches].sum()
            link_counts[matches] += copies[probe]
            labels_to_merge = labels[np.append(matches, probe)]
            labels[np.isin(labels, labels_to_merge, kind="table")] = (
                labels_to_merge.min()
            )
        edges = {
            "node": tile["node"],
            "peer": tile["node"].take(node_order[labels]),
            "links": link_counts,
        }
        return pa.table(edges).filter(link_counts > 0)

    node_type = sets.schema["node"].dataType.simpleString()
    members = sets.drop("prefix", "digest").join(
        _assign_tiles(_assign_cells(sets, config), config.threshold),
        ["key", "n_shingles"],
    )
    tiles = members.groupBy("first_cell", "second_cell")
    return persist_as_table(
        tiles.applyInArrow(
            verify_tile, f"node {node_type}, peer {node_type}, links long"
        ),
        "tile-links",
    )


def _assign_components(docs: DataFrame, config: JaccardJoinConfig) -> DataFrame:
    """Return the `find_near_duplicate_groups` result plus each row's ``text_hash`` and component ``root`` node."""
    profiles = _build_shingle_profiles(docs, config)
    sets = _distinct_sets(profiles)
    edges = _find_tile_edges(sets, config)
    roots = connected_components(edges.select("node", "peer"))
    partial_stats = (
        sets.select(
            "node", col("node").alias("root"), (col("copies") - 1).alias("links")
        )
        .unionByName(edges.drop("peer"), allowMissingColumns=True)
        .unionByName(roots, allowMissingColumns=True)
    )
    set_stats = aggregate_for_skew_join(
        partial_stats,
        ["node.digest"],
        F.min("root").alias("root"),
        F.sum("links").alias("n_links"),
    )
    rows = profiles.select("doc_id", "text_hash", "n_shingles", "digest")
    non_candidates = rows.filter(col("digest").isNull())
    return non_candidates.unionByName(
        rows.join(set_stats, "digest"), allowMissingColumns=True
    ).withColumns(
        {
            "component_id": coalesce("root.doc_id", "doc_id"),
            "n_links": zeroifnull("n_links"),
        }
    )


def find_near_duplicate_groups(
    docs: DataFrame, config: JaccardJoinConfig = JaccardJoinConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles``, ``component_id`` and number of other linked rows (``n_links``).

    ``component_id`` is the minimum ID in the connected component. Text is split on whitespace with A-Z
    lowercased, and shingles are compared by 64-bit hash. The similarity threshold is inclusive.

    Null and empty texts have no shingles or links. A text shorter than the shingle width forms one shingle,
    and long texts are not truncated. Each row is a separate document, so duplicate rows link to each other,
    but a shared ID alone creates no link. ``component_id`` is null only if all IDs in the component are
    null. Other columns are ignored, and empty input produces empty output.
    """
    return _assign_components(docs, config).select(
        "doc_id", "n_shingles", "component_id", "n_links"
    )


def drop_near_duplicates(
    docs: DataFrame, config: JaccardJoinConfig = JaccardJoinConfig()
) -> DataFrame:
    """Keep exactly one unchanged row per group from `find_near_duplicate_groups`, choosing the minimum ID."""
    row_key = struct(col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash")
    linked = _assign_components(docs, config).filter(col("n_links") > 0)
    linked = persist_as_table(
        linked.groupBy("root", row_key.alias("row")).agg(count("*").alias("repeats")),
        "linked-rows",
    )
    canonical = linked.groupBy("root").agg(
        F.min(struct("row", "repeats")).alias("first")
    )
    duplicated_canonical = persist_as_table(
        canonical.filter(col("first.repeats") > 1).select("first.row.*"),
        "repeated-keepers",
    )

    def filter_docs(keys: DataFrame, how: str) -> DataFrame:
        join_condition = expr(
            "docs.doc_id <=> listed.doc_id AND xxhash64(docs.text) = listed.text_hash"
        )
        return docs.alias("docs").join(
            broadcast_if_small(keys).alias("listed"), join_condition, how
        )

    unique_canonical = canonical.filter(col("first.repeats") == 1).select("first.row")
    retained_docs = filter_docs(
        persist_as_table(
            linked.join(unique_canonical, "row", "anti").select("row.*"), "dropped-rows"
        ),
        "anti",
    )
    if duplicated_canonical.isEmpty():
        return retained_docs
    return retained_docs.union(
        filter_docs(duplicated_canonical, "semi").dropDuplicates(["doc_id", "text"])
    )
