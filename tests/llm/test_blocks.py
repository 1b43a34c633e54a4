"""Test corpus-wide key counts against an in-memory reference, with and without relay hops."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from ledgerlens.llm.arrays import mix64
from ledgerlens.llm.blocks import REQUEST_SCHEMA, Tally
from tests.comparing import assert_rows_equal

BLOCKS, BUCKETS = 50, 25


def make_block_key_counts(block: int) -> tuple[np.ndarray, np.ndarray]:
    """Generate skewed keys and counts. Block 0 is empty; one hot key makes up a third of each remaining block."""
    samples = np.random.default_rng(block).zipf(1.4, 200 * (block > 0))
    return np.unique(mix64(samples.astype(np.uint64)), return_counts=True)


def build_block_requests(tally: Tally) -> pa.Table:
    return pa.concat_tables(
        tally.request(block, *make_block_key_counts(block)) for block in range(BLOCKS)
    )


def compute_expected_counts() -> Counter:
    return Counter(
        key
        for block in range(BLOCKS)
        for key in np.repeat(*make_block_key_counts(block)).tolist()
    )


@pytest.mark.parametrize(
    ("max_fan_out", "hops", "key_type"),
    [(25, 1, np.uint32), (6, 2, np.uint32), (3, 3, np.uint64)],
)
def test_each_block_receives_global_counts_for_its_keys(
    spark, max_fan_out, hops, key_type
):
    tally = Tally(BUCKETS, key_type, max_fan_out=max_fan_out)
    expected = compute_expected_counts()
    assert tally.hops == hops
    responses = tally.answer(
        spark.createDataFrame(
            build_block_requests(tally).combine_chunks(), REQUEST_SCHEMA
        )
    ).toArrow()
    for block in range(BLOCKS):
        totals = tally.totals(responses.filter(pc.field("block") == block))
        assert totals.tolist() == [
            expected[key] for key in make_block_key_counts(block)[0].tolist()
        ]


@pytest.mark.parametrize("max_fan_out", [25, 3])
def test_summarise_emits_each_key_once_with_its_total(spark, max_fan_out):
    def build_totals_table(keys: np.ndarray, totals: np.ndarray) -> pa.Table:
        return pa.table({"key": keys.astype(str), "total": totals})

    tally = Tally(BUCKETS, max_fan_out=max_fan_out)
    requests_df = spark.createDataFrame(
        build_block_requests(tally).combine_chunks(), REQUEST_SCHEMA
    )
    expected = [(str(key), total) for key, total in compute_expected_counts().items()]
    assert_rows_equal(
        tally.summarise(requests_df, build_totals_table, "key string, total long"),
        expected,
    )


def test_relays_reduce_hot_key_bucket_skew():
    def get_max_fan_in(max_fan_out: int) -> int:
        return np.bincount(
            build_block_requests(Tally(BUCKETS, max_fan_out=max_fan_out))["bucket"]
        ).max()

    assert (get_max_fan_in(25), get_max_fan_in(5)) == (BLOCKS - 1, 10)


def test_requests_stay_batched_with_millions_of_buckets():
    keys = np.sort(mix64(np.arange(600_000, dtype=np.uint64)))
    assert (
        len(Tally(12_500_000).request(24_999_999, keys, np.ones(len(keys))))
        < len(keys) / 100
    )
