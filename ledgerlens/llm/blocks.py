"""Corpus-wide counts of hashed keys, returned to the documents that contain them.

Joining every word or shingle to a count table would shuffle one row per occurrence and send all
occurrences of a hot key to one task. Instead, documents are partitioned into blocks of a few megabytes.
Each block sends its distinct keys and their local counts, as packed arrays, to the buckets that own
them. Each bucket sums the counts and returns the totals to every block in request order.

The numbers of blocks and buckets grow with the corpus. With millions of each, a request would hold a
single key, and a hot key's bucket would receive requests from every block. Above `MAX_FAN_OUT` buckets,
requests therefore pass through relays, each of which pre-aggregates one key range for a subset of the
blocks. This caps each task's fan-in at about twice `MAX_FAN_OUT`, regardless of corpus size or key skew.
"""

import itertools
import math
from collections.abc import Callable
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    octet_length,
    pmod,
    when,
    xxhash64,
    zeroifnull,
)

from ledgerlens.llm.arrays import lengths_to_offsets, is_run_start
from ledgerlens.llm.batches import BATCH_BYTES, persist_as_table
from ledgerlens.llm.copies import replicate_rows
from ledgerlens.runtime import broadcast_if_small

REQUEST_SCHEMA = "block int, bucket int, keys binary, counts binary"
RESPONSE_SCHEMA = "block int, bucket int, totals binary"
MAX_FAN_OUT = 1 << 15


def hash_to_bucket(hash_col: Column, num_buckets: int) -> Column:
    """Map a 64-bit hash to a bucket ID in ``[0, num_buckets)``."""
    return pmod(hash_col, lit(num_buckets)).cast("int")


def group_by_bucket(df: DataFrame, bucket_col: str) -> GroupedData:
    """Group by a `hash_to_bucket` column, assigning groups to partitions round-robin.

    Hash partitioning would give some partitions twice as many groups.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartitionById(num_partitions, bucket_col).groupBy(bucket_col)


@dataclass(frozen=True)
class Blocks:
    """Documents with a ``block`` ID below `count`. The ID is a hash of the row, so it is stable across retries."""

    rows: DataFrame
    count: int

    @classmethod
    def deal(cls, docs: DataFrame, block_bytes: int = BATCH_BYTES) -> "Blocks":
        """Partition rows with ``doc_id`` and binary ``text`` into blocks of about ``block_bytes``.

        Rows with enough duplicates to fill a block are salted with a copy index to spread them across blocks.
        """
        hashed = docs.withColumn("block", xxhash64("doc_id", "text"))
        row_bytes = octet_length("text").cast("long") + 32
        copy_count = F.count("*").alias("copies")
        hash_stats = hashed.groupBy("block").agg(
            F.sum(row_bytes).alias("bytes"), copy_count
        )
        is_skewed = (col("copies") > 1) & (col("bytes") > block_bytes)
        total_bytes, max_copies = hash_stats.agg(
            zeroifnull(F.sum("bytes")), F.max(when(is_skewed, col("copies")))
        ).first()
        if max_copies:
            hot_keys = broadcast_if_small(
                persist_as_table(
                    hash_stats.filter(is_skewed).select("block"), "repeated-rows"
                )
            )
            row_counts = (
                hashed.join(hot_keys, "block", "semi")
                .groupBy(hashed.columns)
                .agg(copy_count)
            )
            salted = replicate_rows(row_counts, "copies", max_copies).withColumn(
                "block", xxhash64("block", "copy")
            )
            hashed = hashed.join(hot_keys, "block", "anti").unionByName(
                salted.drop("copy")
            )
        num_blocks = max(
            math.ceil(total_bytes / block_bytes),
            2 * docs.sparkSession.sparkContext.defaultParallelism,
        )
        return cls(
            hashed.withColumn("block", hash_to_bucket(col("block"), num_blocks)),
            num_blocks,
        )

    def apply(self, func: Callable[[pa.Table], pa.Table], schema: str) -> DataFrame:
        """Apply ``func`` to each block, with its rows in a deterministic order."""
        return group_by_bucket(self.rows, "block").applyInArrow(
            lambda block: func(_sort_block(block)), schema
        )

    def apply_with(
        self,
        other: DataFrame,
        func: Callable[[pa.Table, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Like `apply`, but cogroup with ``other`` so ``func`` also receives its rows with the same block ID."""
        cogrouped = group_by_bucket(self.rows, "block").cogroup(
            group_by_bucket(other, "block")
        )
        return cogrouped.applyInArrow(
            lambda block, other_rows: func(_sort_block(block), other_rows), schema
        )


def _sort_block(block: pa.Table) -> pa.Table:
    return block.sort_by([("doc_id", "ascending"), ("text", "ascending")])


def pack_arrays(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary column whose row ``i`` holds ``values[offsets[i]:offsets[i + 1]]``."""
    buffers = [
        None,
        pa.py_buffer(offsets * values.itemsize),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def unpack_arrays(
    column: pa.ChunkedArray, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    """Decode a column built by `pack_arrays` into its values and offsets."""
    values = np.frombuffer(b"".join(column.to_pylist()), dtype)
    return (
        values,
        lengths_to_offsets(pc.binary_length(column).to_numpy()) // values.itemsize,
    )


@dataclass(frozen=True)
class Tally:
    """Step `hop` of a distributed count aggregation between blocks and at least `buckets` buckets.

    The high 32 bits of a key select its bucket. With `key_type` ``uint32``, only the low 32 bits are sent
    there, so collisions can overcount but never undercount. Totals saturate at the maximum of `count_type`.
    A relay acts as a bucket for the previous hop and as a block for the next.
    """

    buckets: int
    key_type: type = np.uint64
    count_type: type = np.int64
    max_fan_out: int = MAX_FAN_OUT
    hop: int = 1

    @property
    def hops(self) -> int:
        """The number of hops from a block to a bucket; 1 if no relays are needed."""
        return next(
            hops
            for hops in itertools.count(1)
            if self.max_fan_out**hops >= self.buckets
        )

    @property
    def _sent_keys(self) -> type:
        return self.key_type if self.hop == self.hops else np.uint64

    def request(self, block_id: int, keys: np.ndarray, counts: np.ndarray) -> pa.Table:
        """Build a block's `REQUEST_SCHEMA` rows from ascending, uniformly distributed ``keys`` and their ``counts``."""
        fan_out = math.ceil(self.buckets ** (1 / self.hops))
        key_range = (keys >> np.uint64(32)) * np.uint64(
            fan_out**self.hop
        ) >> np.uint64(32)
        buckets_per_range = fan_out ** (self.hops - self.hop)
        range_starts = np.flatnonzero(is_run_start(key_range))
        offsets = np.append(range_starts, len(keys))
        return pa.table(
            {
                "block": np.full(len(range_starts), block_id, np.int32),
                "bucket": key_range[range_starts].astype(np.int32) * buckets_per_range
                + block_id % buckets_per_range,
                "keys": pack_arrays(keys.astype(self._sent_keys), offsets),
                "counts": pack_arrays(counts.astype(self.count_type), offsets),
            }
        )

    def add_up(self, requests: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Aggregate one bucket's requests into distinct keys, their totals, and each entry's index into the keys."""
        keys, inverse = np.unique(
            unpack_arrays(requests["keys"], self._sent_keys)[0], return_inverse=True
        )
        totals = np.bincount(
            inverse, unpack_arrays(requests["counts"], self.count_type)[0]
        ).astype(np.int64)
        return (
            keys,
            np.minimum(totals, np.iinfo(self.count_type).max).astype(self.count_type),
            inverse,
        )

    def _relayed(self, requests: DataFrame) -> tuple["Tally", DataFrame]:
        """Return the next hop and the pre-aggregated requests that the relays forward to it."""
        next_hop = replace(self, hop=self.hop + 1)

        def forward_requests(relay: pa.Table) -> pa.Table:
            return next_hop.request(relay["bucket"][0].as_py(), *self.add_up(relay)[:2])

        return next_hop, group_by_bucket(requests, "bucket").applyInArrow(
            forward_requests, REQUEST_SCHEMA
        )

    def summarise(
        self,
        requests: DataFrame,
        func: Callable[[np.ndarray, np.ndarray], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Apply ``func`` to each bucket's ascending keys and their corpus-wide totals."""
        if self.hop < self.hops:
            next_hop, forwarded = self._relayed(requests)
            return next_hop.summarise(forwarded, func, schema)
        return group_by_bucket(requests, "bucket").applyInArrow(
            lambda bucket: func(*self.add_up(bucket)[:2]), schema
        )

    def answer(self, requests: DataFrame) -> DataFrame:
        """Return the corpus-wide totals for every block's requests as `RESPONSE_SCHEMA` rows."""

        def build_responses(bucket: pa.Table, responses: pa.Table | None) -> pa.Table:
            _, local_totals, inverse = self.add_up(bucket)
            totals = local_totals if responses is None else self.totals(responses)
            offsets = (
                lengths_to_offsets(pc.binary_length(bucket["counts"]).to_numpy())
                // totals.itemsize
            )
            return bucket.select(["block", "bucket"]).append_column(
                "totals", pack_arrays(totals[inverse], offsets)
            )

        if self.hop == self.hops:
            return group_by_bucket(requests, "bucket").applyInArrow(
                lambda bucket: build_responses(bucket, None), RESPONSE_SCHEMA
            )
        # Persist because relays read their requests twice: to forward them and to route the responses back.
        requests = persist_as_table(requests, "relay-requests")
        next_hop, forwarded = self._relayed(requests)
        cogrouped = group_by_bucket(requests, "bucket").cogroup(
            group_by_bucket(next_hop.answer(forwarded), "block")
        )
        return cogrouped.applyInArrow(build_responses, RESPONSE_SCHEMA)

    def totals(self, responses: pa.Table) -> np.ndarray:
        """Extract the corpus-wide count of each requested key from one block's responses."""
        return unpack_arrays(responses.sort_by("bucket")["totals"], self.count_type)[0]


def get_block_id(block: pa.Table) -> int:
    """Return the block ID shared by these rows."""
    return block["block"][0].as_py()
