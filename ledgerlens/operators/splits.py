"""Deterministic train/test splits and samples based on a seeded hash of each row's key.

``randomSplit`` and ``sampleBy`` sample per partition, so their results can change with the input
partitioning and even across task retries. Hashing the key avoids this.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count_if,
    lit,
    row_number,
    shiftright,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from ledgerlens.functions.numbers import as_fraction, safe_divide
from ledgerlens.runtime import broadcast_if_small, materialize

SEED = 42
TEST_FRACTION = 0.2

_HASH_BITS = 63
_BUCKET_BITS = 16


def _uniform_hash(key_cols: Sequence[str], seed: int) -> Column:
    """Return a seeded hash of ``key_cols``, uniformly distributed from 0 to 2**63 - 1."""
    return shiftrightunsigned(xxhash64(lit(seed), *key_cols), 64 - _HASH_BITS)


def random_split(
    df: DataFrame,
    key_cols: Sequence[str],
    test_fraction: float = TEST_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Add ``is_test``, true with probability ``test_fraction``. Rows with the same key get the same value."""
    return df.withColumn(
        "is_test", _uniform_hash(key_cols, seed) / 2.0**_HASH_BITS < test_fraction
    )


def stratified_split(
    df: DataFrame,
    key_cols: Sequence[str],
    label_col: str,
    test_fraction: float = TEST_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Add ``is_test``, true for exactly ``test_fraction`` of each class, rounded to the nearest row.

    ``key_cols`` must uniquely identify a row, and ``label_col`` must not contain nulls. The rows with the
    smallest hashes form the test set. A histogram of 65,536 equal-width hash buckets locates each class's
    cutoff, so only that bucket is sorted and the full table is never shuffled. The input is scanned three
    times, so materialize it first.
    """
    key_hash = _uniform_hash(key_cols, seed)
    hashed = df.withColumns(
        {
            "_bucket": shiftright(key_hash, _HASH_BITS - _BUCKET_BITS),
            "_ticket": struct(key_hash.alias("draw"), *key_cols),
        }
    )

    numerator, denominator = as_fraction(test_fraction).as_integer_ratio()
    label_window = Window.partitionBy(label_col)
    scaled_test_count = F.sum("count").over(label_window) * 2 * numerator
    test_count = call_function(
        "div", scaled_test_count + denominator, lit(2 * denominator)
    )
    preceding_count = F.sum("count").over(label_window.orderBy("_bucket")) - col(
        "count"
    )
    cutoff_buckets = (
        hashed.groupBy(label_col, "_bucket")
        .count()
        .withColumn("_places_left", test_count - preceding_count)
        .filter(col("_places_left").between(1, col("count")))
        .drop("count")
    )

    cutoff_keys = (
        hashed.join(
            broadcast_if_small(materialize(cutoff_buckets)), [label_col, "_bucket"]
        )
        .withColumn(
            "_place",
            row_number().over(
                Window.partitionBy(label_col, "_bucket").orderBy("_ticket")
            ),
        )
        .filter(col("_place") == col("_places_left"))
        .select(label_col, col("_ticket").alias("_last_ticket"))
    )
    is_test = coalesce(col("_ticket") <= col("_last_ticket"), lit(False))
    joined = hashed.join(
        broadcast_if_small(materialize(cutoff_keys)), label_col, "left"
    )
    return joined.select(*df.columns, is_test.alias("is_test"))


def filter_train_rows(split_df: DataFrame) -> DataFrame:
    """Return the training rows of a split."""
    return split_df.filter(~col("is_test"))


def filter_test_rows(split_df: DataFrame) -> DataFrame:
    """Return the test rows of a split."""
    return split_df.filter("is_test")


def compute_positive_class_weight(train_df: DataFrame, label_col: str) -> DataFrame:
    """Return one row with ``class_weight``, the ratio of negative (0) to positive (1) rows."""
    negatives = count_if(col(label_col) == 0)
    positives = count_if(col(label_col) == 1)
    return train_df.agg(safe_divide(negatives, positives).alias("class_weight"))


def with_class_weights(split_df: DataFrame, label_col: str) -> DataFrame:
    """Add ``class_weight``: 1 for label 0, and `compute_positive_class_weight` of the training set for label 1."""
    positive_weight = compute_positive_class_weight(
        filter_train_rows(split_df), label_col
    ).scalar()
    return split_df.withColumn(
        "class_weight", when(col(label_col) == 1, positive_weight).otherwise(1.0)
    )


def sample_rows(
    df: DataFrame, key_cols: Sequence[str], n: int, seed: int = SEED
) -> DataFrame:
    """Sample exactly ``n`` rows (all, if fewer) without replacement, independently of splits with the same seed."""
    return df.orderBy(xxhash64(lit("sample"), lit(seed), *key_cols), *key_cols).limit(n)


def sample_and_reweight(
    df: DataFrame,
    key_cols: Sequence[str],
    label_col: str,
    weight_col: str,
    n: int,
    seed: int = SEED,
) -> DataFrame:
    """Sample about ``n`` rows and rescale ``weight_col`` to preserve the total weight of each class (0 and 1).

    The minority class makes up at most about half of the sample. Materialize the input first.
    """
    is_positive = col(label_col) == 1
    counts = df.agg(count_if(is_positive), count_if(~is_positive)).first()
    fractions = [
        max(n / 2, n - other_count) / max(class_count, 1)
        for class_count, other_count in (counts, counts[::-1])
    ]
    is_sampled = _uniform_hash([label_col, *key_cols], seed) / 2.0**_HASH_BITS < when(
        is_positive, fractions[0]
    ).otherwise(fractions[1])

    def compute_scale(in_class: Column) -> Column:
        return safe_divide(
            F.sum(when(in_class, col(weight_col))),
            F.sum(when(in_class & is_sampled, col(weight_col))),
        )

    scales = df.agg(compute_scale(is_positive), compute_scale(~is_positive)).first()
    return df.filter(is_sampled).withColumn(
        weight_col, col(weight_col) * when(is_positive, scales[0]).otherwise(scales[1])
    )
