"""Helpers for reading, repartitioning and sampling the text tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, coalesce, col, crc32, lit, xxhash64

from ledgerlens.sources.tables import table_path


def read_text_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``pages``, ``benchmark`` or ``labels`` table without transforming it."""
    return spark.read.parquet(table_path(data_dir, name))


def repartition_if_small(df: DataFrame, key: str) -> DataFrame:
    """Repartition by ``key`` if only one or two tasks would scan the table. Return larger tables unchanged."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    is_small = (
        df.rdd.getNumPartitions() <= parallelism
        and 2 * len(df.inputFiles()) <= parallelism
    )
    return df.repartition(parallelism, key) if is_small else df


def assign_fold(key: str, num_folds: int) -> Column:
    """Hash ``key`` to a deterministic fold in ``[0, num_folds)``. A null key is treated as an empty string."""
    return crc32(coalesce(col(key).cast("string"), lit("")).cast("binary")) % num_folds


def sample_texts(df: DataFrame, column: str, sample_size: int, seed: int) -> DataFrame:
    """Sample up to ``sample_size`` distinct values of ``column`` by hash, independently of row order.

    Only the hashes are sorted. The sampled hashes are then broadcast in a semi join to retrieve their texts.
    """
    hashed_df = df.select(column, xxhash64(lit(seed), column).alias("draw"))
    sampled_hashes = (
        hashed_df.select("draw").distinct().orderBy("draw").limit(sample_size)
    )
    return (
        hashed_df.join(broadcast(sampled_hashes), "draw", "semi")
        .select(column)
        .distinct()
    )
