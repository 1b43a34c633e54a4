"""Streaming sources for the input tables."""

import math
from collections.abc import Mapping
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import zeroifnull
from pyspark.sql.streaming import DataStreamWriter

from ledgerlens.errors import DataQualityError
from ledgerlens.runtime import setting
from ledgerlens.schemas import INPUT_TABLE_SCHEMAS
from ledgerlens.sources.files import Location
from ledgerlens.sources.tables import (
    fingerprint_tables,
    list_files,
    read_table,
    table_path,
)
from ledgerlens.sources.warehouse import Warehouse

MIN_BATCHES = 3
MAX_BATCH_BYTES = 16 << 30


def _stage_stream_source(
    source_df: DataFrame, data_dir: str, name: str, warehouse: Warehouse
) -> str:
    """Idempotently append a single-file table's new rows to a staging directory and return its path."""
    spark = warehouse.spark
    staging_dir = warehouse.path(f"arrivals/{name}/rows")
    commit_log = warehouse.output(f"arrivals/{name}/copied")
    fingerprint = fingerprint_tables(spark, data_dir, [name])

    def stage_new_rows(_: str) -> None:
        new_df = source_df
        if Location(spark, staging_dir).names():
            staged_df = spark.read.schema(source_df.schema).parquet(staging_dir)
            if not staged_df.exceptAll(source_df).isEmpty():
                raise DataQualityError(
                    f"{name} has lost rows that were streamed already; use a new output folder."
                )
            new_df = source_df.exceptAll(staged_df)
        new_df.write.option(
            "maxRecordsPerFile", math.ceil(source_df.count() / MIN_BATCHES)
        ).parquet(staging_dir, "append")

    if not commit_log.is_at(fingerprint):
        commit_log.publish(stage_new_rows, label=fingerprint)
    return staging_dir


def read_table_stream(
    spark: SparkSession,
    data_dir: str,
    name: str,
    warehouse: Warehouse,
    max_batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Stream an input table with its declared schema, in micro-batches of at most ``max_batch_bytes`` or one file.

    Even a small table is split into about `MIN_BATCHES` batches. A directory is read in place, and files
    added later become further batches. Spark cannot stream from a single file, so its rows are copied to
    a staging directory in ``warehouse``. Rows added to that file are picked up on the next run; if rows
    are removed, `DataQualityError` is raised.
    """
    path = table_path(data_dir, name)
    source_df = read_table(spark, data_dir, name, check=True)
    if Location(spark, path).is_file():
        path = _stage_stream_source(source_df, data_dir, name, warehouse)
    total_bytes = list_files(spark, [path]).agg(zeroifnull(F.sum("length"))).first()[0]
    batch_bytes = (
        min(math.ceil(total_bytes / MIN_BATCHES), max_batch_bytes) or max_batch_bytes
    )
    return (
        spark.readStream.schema(INPUT_TABLE_SCHEMAS[name])
        .option("maxBytesPerTrigger", batch_bytes)
        .parquet(path)
    )


def run_available_now(
    spark: SparkSession,
    writer: DataStreamWriter,
    conf: Mapping[str, str | int] | None = None,
) -> None:
    """Process all new data with the ``availableNow`` trigger and wait for the query to finish.

    A streaming query clones the session at startup, so ``conf`` is applied to ``spark`` only while it starts.
    """
    with ExitStack() as stack:
        for key, value in (conf or {}).items():
            stack.enter_context(setting(spark, key, value))
        query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
