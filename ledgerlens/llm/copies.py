"""Skew-safe row replication from counts, even when one row accounts for a third of the table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, least, lit, sequence

MAX_GROWTH = 4096


def replicate_rows(df: DataFrame, count_col: str, at_most: int) -> DataFrame:
    """Repeat each row ``count_col`` times (1 to ``at_most``), adding a zero-based ``copy`` index.

    A task explodes a row by a factor of at most `MAX_GROWTH`, with a repartition before any further expansion.
    Unlike row numbers, the indices do not depend on row order, so they are stable across task retries.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def explode_copies(stride: int) -> DataFrame:
        chunk_size = stride * MAX_GROWTH
        if chunk_size >= at_most:
            chunk_starts = df.withColumn("copy", lit(0).cast("long"))
        else:
            chunk_starts = explode_copies(chunk_size).repartition(
                num_partitions, *df.columns, "copy"
            )
        last_index = least(col("copy") + chunk_size, col(count_col)) - 1
        return chunk_starts.withColumn(
            "copy", explode(sequence("copy", last_index, lit(stride)))
        )

    return explode_copies(1).drop(count_col)
