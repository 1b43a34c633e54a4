"""Readers for the input tables, each stored as a Parquet file or directory at ``<data_dir>/<name>.parquet``."""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, lit, xxhash64, zeroifnull
from pyspark.sql.types import StructType

from ledgerlens.errors import SchemaError
from ledgerlens.operators.categories import CategoryDictionary
from ledgerlens.operators.cleaning import decode_flags
from ledgerlens.schemas import INPUT_TABLE_SCHEMAS

_KEY_SAMPLE_SIZE = 1000


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the input table ``name``."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def require_schema(df: DataFrame, expected_schema: StructType, name: str) -> None:
    """Raise `SchemaError` if an expected column is missing or has the wrong type. Extra columns are allowed."""
    actual_types = dict(df.dtypes)
    mismatches = [
        f"{field.name} should be {field.dataType.simpleString()} but is {actual_types.get(field.name, 'missing')}"
        for field in expected_schema
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if mismatches:
        raise SchemaError(f"{name}: {'; '.join(mismatches)}")


def read_table(
    spark: SparkSession, data_dir: str, name: str, *, check: bool = False
) -> DataFrame:
    """Read an input table with its declared schema.

    If ``check`` is set, validate the stored schema first, so that a missing column fails fast
    instead of being read as nulls.
    """
    path = table_path(data_dir, name)
    if check:
        require_schema(spark.read.parquet(path), INPUT_TABLE_SCHEMAS[name], name)
    return spark.read.schema(INPUT_TABLE_SCHEMAS[name]).parquet(path)


def _repartition_if_small(df: DataFrame, *key_cols: str) -> DataFrame:
    """Repartition ``df`` to the default parallelism if it has at most half that many partitions."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism, *key_cols)
        if 2 * df.rdd.getNumPartitions() <= parallelism
        else df
    )


def read_raw_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw invoice lines. Repartitioning is left to the cleaning step."""
    return read_table(spark, data_dir, "invoice_lines")


def read_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the text lines of the delivered files, repartitioning small inputs for parallel parsing."""
    return _repartition_if_small(
        read_table(spark, data_dir, "invoice_files"), "file_id", "line_no"
    )


def read_ledger(
    spark: SparkSession, data_dir: str, *, check: bool = False
) -> DataFrame:
    """Read the ledger export and decode its flags to booleans. Values other than ``t`` and ``f`` become null."""
    return decode_flags(read_table(spark, data_dir, "ledger_export", check=check))


def read_category_dictionary(spark: SparkSession, data_dir: str) -> CategoryDictionary:
    """Read the keyword dictionary used to categorize products."""
    return CategoryDictionary(read_table(spark, data_dir, "category_keywords"))


def list_files(spark: SparkSession, paths: list[str]) -> DataFrame:
    """List ``path``, ``length`` and ``modificationTime`` of the data files under ``paths`` without opening them."""
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(paths)
    )
    return files_df.select("path", "length", "modificationTime")


def fingerprint_tables(spark: SparkSession, data_dir: str, names: Sequence[str]) -> str:
    """Return a hash of the tables' file metadata that changes when a file is added, removed or rewritten."""
    files_df = list_files(spark, [table_path(data_dir, name) for name in names])
    return files_df.agg(
        F.hex(zeroifnull(bit_xor(xxhash64(*files_df.columns))))
    ).first()[0]


def split_into_batches(
    df: DataFrame, order_cols: Sequence[str], num_batches: int
) -> list[DataFrame]:
    """Split ``df`` into ``num_batches`` consecutive ranges of the non-null numeric or time ``order_cols``.

    Boundaries are quantiles of a sample of the distinct keys, so ties and outliers cannot produce empty
    batches. Fewer batches are returned only if there are too few distinct keys. Each batch is a range
    filter, so it skips files outside its range.
    """
    sample_df = (
        df.select(*order_cols)
        .distinct()
        .orderBy(xxhash64(*order_cols))
        .limit(max(num_batches, _KEY_SAMPLE_SIZE))
    )
    # Collect as strings, since a datetime literal would be converted from the local to the session time zone.
    keys = (
        sample_df.orderBy(*order_cols)
        .select(*(col(name).cast("string") for name in order_cols))
        .collect()
    )
    num_batches = min(num_batches, len(keys))

    def build_upper_bound_filter(key: Sequence[str]) -> Column:
        condition = lit(True)
        for name, text in reversed(list(zip(order_cols, key, strict=True))):
            value = lit(text).cast(df.schema[name].dataType)
            condition = (col(name) < value) | ((col(name) == value) & condition)
        return condition

    filters = [
        build_upper_bound_filter(keys[len(keys) * batch // num_batches - 1])
        for batch in range(1, num_batches)
    ]
    return [
        df.filter(~previous & current)
        for previous, current in pairwise([lit(False), *filters, lit(True)])
    ]
