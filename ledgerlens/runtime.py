"""Spark session utilities for shared storage, checkpointing, configuration and concurrent jobs."""

import math
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import bool_or, broadcast, col, count, struct, xxhash64

T = TypeVar("T")

MAX_BROADCAST_ROWS = 100_000
ROWS_PER_TASK_CONF = "spark.ledgerlens.rowsPerTask"

_SAMPLES_PER_TASK = 100
_MIN_SCAN_PARTITIONS_CONF = "spark.sql.files.minPartitionNum"

# Per (session, config key): the original value under None, then each active override, oldest first.
_active_conf_overrides: dict[
    tuple[SparkSession, str], dict[object, str | int | bool | None]
] = {}
_conf_lock = threading.Lock()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named in ``spark.checkpoint.dir``.

    Only a session on a single machine may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors can reach."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="ledgerlens-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/ledgerlens/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage, so the result survives executor loss."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def broadcast_if_small(
    df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS, *, at_most: int | None = None
) -> DataFrame:
    """Add a broadcast hint to a narrow, stored or materialized DataFrame if it has at most ``max_rows`` rows.

    A larger DataFrame is returned unchanged and uses a shuffle join, where Spark splits skewed keys at run time.
    Triggers a count unless the caller passes an upper bound on the row count as ``at_most``.
    """
    return (
        broadcast(df)
        if (df.count() if at_most is None else at_most) <= max_rows
        else df
    )


def aggregate_for_skew_join(
    rows: DataFrame, key: Sequence[Column | str], *aggregates: Column
) -> DataFrame:
    """Compute ``rows.groupBy(*key).agg(*aggregates)`` for joining back on a potentially skewed key.

    Spark's skew join optimization applies only if both sides are shuffled for the join, and a plain aggregate
    is already partitioned by the join key. Grouping by a struct hides that partitioning from the optimizer,
    at the cost of an extra shuffle of the aggregated rows.
    """
    aggregated_df = rows.groupBy(struct(*key).alias("_group")).agg(*aggregates)
    return aggregated_df.select("_group.*", *aggregated_df.columns[1:])


def get_rows_per_task(spark: SparkSession) -> int:
    """Return the target rows per aggregation or sort task. Tuning `ROWS_PER_TASK_CONF` does not affect results."""
    return int(spark.conf.get(ROWS_PER_TASK_CONF, "400000"))


def estimate_num_partitions(spark: SparkSession, row_count: int) -> int:
    """Return a partition count that uses all cores and keeps each task within `get_rows_per_task` rows.

    Spark sizes partitions by compressed bytes, but rows take many times that space when grouped or sorted.
    """
    return max(
        spark.sparkContext.defaultParallelism,
        math.ceil(row_count / get_rows_per_task(spark)),
    )


def deduplicate_with_counts(
    rows: DataFrame,
    range_cols: Sequence[str],
    transform: Callable[[DataFrame], DataFrame] | None = None,
    flag_cols: Sequence[str] = (),
) -> DataFrame:
    """Return the distinct rows with their counts in ``copies``, range-partitioned by ``range_cols``.

    Map-side aggregation keeps a task's entire input in memory, with little benefit when duplicates are rare,
    so rows are first shuffled into range partitions of bounded size. Only hot keys, which sampling shows could
    overflow a partition, are aggregated before the shuffle. Counts are exact on both paths.

    ``transform`` rewrites columns other than ``range_cols`` before deduplication. It runs after the shuffle,
    so that sampling the range bounds does not evaluate it a second time. The boolean ``flag_cols`` are excluded
    from the deduplication key, and are true in the output if true on any duplicate.
    """
    spark, row_count = rows.sparkSession, rows.count()
    rows_per_task = get_rows_per_task(spark)
    key_hash = xxhash64(*range_cols)
    hot_keys = []
    if row_count > 2 * rows_per_task:
        sample_counts = (
            rows.select(*range_cols)
            .sample(min(1.0, _SAMPLES_PER_TASK / rows_per_task), seed=0)
            .groupBy(key_hash)
            .count()
        )
        hot_keys = [
            row[0]
            for row in sample_counts.filter(
                col("count") > _SAMPLES_PER_TASK / 2
            ).collect()
        ]

    def count_duplicates(df: DataFrame) -> DataFrame:
        grouped = (transform(df) if transform else df).groupBy(
            *(name for name in rows.columns if name not in flag_cols)
        )
        return grouped.agg(
            count("*").alias("copies"),
            *(bool_or(name).alias(name) for name in flag_cols),
        )

    non_skewed_counts = count_duplicates(
        rows.filter(~key_hash.isin(hot_keys)).repartitionByRange(
            estimate_num_partitions(spark, row_count), *range_cols
        )
    )
    return (
        non_skewed_counts.unionByName(
            count_duplicates(rows.filter(key_hash.isin(hot_keys)))
        )
        if hot_keys
        else non_skewed_counts
    )


@contextmanager
def setting(spark: SparkSession, key: str, value: str | int | bool) -> Iterator[None]:
    """Override a session config value for the duration of a ``with`` block.

    Concurrent jobs may exit their blocks in any order. The most recent active override takes precedence, and
    the last block to exit restores the original value.
    """
    token = object()
    with _conf_lock:
        previous_value = spark.conf.get(key, None)
        spark.conf.set(key, value)
        overrides = _active_conf_overrides.setdefault(
            (spark, key), {None: previous_value}
        )
        overrides[token] = value
    try:
        yield
    finally:
        with _conf_lock:
            del overrides[token]
            if len(overrides) == 1:
                del _active_conf_overrides[spark, key]
            effective_value = next(reversed(overrides.values()))
            if effective_value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, effective_value)


@contextmanager
def bounded_scans(rows: DataFrame) -> Iterator[None]:
    """Temporarily raise file scan parallelism so each task reads about `get_rows_per_task` rows of ``rows``.

    A scan task buffers its entire input when it shuffles to more than 200 partitions, and Spark's default
    128 MB split holds over ten million lines. A Parquet row group is still read by a single task.
    """
    spark = rows.sparkSession
    num_partitions = max(
        estimate_num_partitions(spark, rows.count()),
        int(spark.conf.get(_MIN_SCAN_PARTITIONS_CONF, "1")),
    )
    with setting(spark, _MIN_SCAN_PARTITIONS_CONF, num_partitions):
        yield


def run_concurrently(spark: SparkSession, steps: Iterable[Callable[[], T]]) -> list[T]:
    """Run independent steps in a thread pool, so their Spark jobs can use otherwise idle task slots.

    Returns results in input order. If a step fails, the others finish before its exception is raised.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]
