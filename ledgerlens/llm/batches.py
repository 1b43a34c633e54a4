"""Pass text from Spark to NumPy code in size-bounded Arrow batches, and persist intermediate results."""

import sys
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, lit
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from ledgerlens.llm.arrays import lengths_to_offsets, is_run_start
from ledgerlens.runtime import new_scratch_path, setting

BATCH_BYTES = 4 << 20


def encode_utf8(column: str) -> Column:
    """Encode a text column as UTF-8 bytes, treating null as the empty string."""
    return coalesce(col(column), lit("")).cast("binary")


def batch_by_size(texts: pa.Array, batch_bytes: int = BATCH_BYTES) -> Iterator[slice]:
    """Return batch slices over ``texts``. A batch exceeds ``batch_bytes`` by at most the size of its last text."""
    offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())[:-1]
    batch_starts = np.flatnonzero(is_run_start(offsets // batch_bytes)).tolist()
    return map(slice, batch_starts, [*batch_starts[1:], len(texts)])


def map_text_batches(
    func: Callable[[list[bytes]], list | np.ndarray],
    column: str,
    return_type: str,
    batch_bytes: int = BATCH_BYTES,
) -> Column:
    """Apply ``func`` as an Arrow UDF that maps a batch of complete texts to one ``return_type`` value per text.

    Only ``column`` is sent to the Python workers, and no shuffle is needed.
    """
    data_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(data_type)

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for batch_slice in batch_by_size(texts, batch_bytes):
                yield pa.array(func(texts[batch_slice].to_pylist()), arrow_type)

    return arrow_udf(apply, data_type)(encode_utf8(column))


def map_records(
    df: DataFrame, func: Callable[[Iterator[dict]], Iterable[dict]], schema: str
) -> DataFrame:
    """Stream each partition through ``func`` for per-record processing, such as file I/O."""
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch[start : start + 256]
            for batch in batches
            for start in range(0, len(batch), 256)
        )
        buffer, buffer_bytes = [], 0
        for record in func(record for chunk in chunks for record in chunk.to_pylist()):
            buffer.append(record)
            buffer_bytes += sum(map(sys.getsizeof, record.values()))
            if buffer_bytes >= BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                buffer, buffer_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    return df.mapInArrow(apply, schema)


def persist_as_table(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to the shared scratch directory and read it back.

    The table survives executor loss, and its readers benefit from column pruning. The upstream shuffle
    files are no longer needed once it is written, so Spark is configured to clean them up immediately.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, name)
    with setting(
        spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", True
    ):
        df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)
