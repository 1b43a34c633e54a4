"""Versioned Parquet storage for job outputs, with atomic writes.

Spark's overwrite mode clears a directory before writing, and its append mode is not idempotent. Each write
therefore goes to a new directory ``<table>/version=<number>-<kind>-<label>-<attempt>`` and is then published
with an empty marker file. Readers ignore directories without the marker, so an interrupted write leaves
the table unchanged. Nothing is deleted or overwritten, so concurrent reads are also safe during a refresh.
Each table supports one writer at a time.
"""

import logging
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    isnull,
    lit,
    pmod,
    rank,
    xxhash64,
)
from pyspark.sql.types import StringType, StructField, StructType

from ledgerlens.runtime import (
    broadcast_if_small,
    run_concurrently,
    materialize,
    new_scratch_path,
    estimate_num_partitions,
)
from ledgerlens.sources.files import Location

log = logging.getLogger(__name__)

_VERSION = "version"
_PUBLISH_MARKER = "_PUBLISHED"
_FOLDER = "folder"
_FULL = "full"
_DELTA = "delta"
_KEYED = "by."
_MAX_LOGGED_ROWS = 20
_BUCKET_COL = "key_bucket"
_NUM_BUCKETS = 16

MERGE_WIDTH = 16
MAX_LISTED_KEYS = 1_000
MAX_BROADCAST_HASHES = 2_000_000


class Version(NamedTuple):
    """Metadata for one published write.

    For tables, ``kind`` is ``full`` (replaces all earlier rows), ``delta`` (appends rows), or a keyed kind
    such as ``by.customer_id`` (upserts on the named columns). Other outputs have the kind ``folder`` and
    are replaced as a whole. A compacted version covers all writes from `first` through `number`.
    """

    number: int
    first: int
    kind: str
    label: str
    path: str


class Output:
    """A versioned output directory holding a table, a CSV export or a model."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._folder = Location(spark, path)
        self._published: set[str] = set()

    def _is_published(self, name: str) -> bool:
        """Check for the publish marker. Markers are never removed, so positive results are cached."""
        if name not in self._published and self._folder.has(
            f"{name}/{_PUBLISH_MARKER}"
        ):
            self._published.add(name)
        return name in self._published

    def _attempts(self) -> Iterator[tuple[str, Version]]:
        """Yield the name and metadata of every version directory, published or not, newest first."""
        for name in reversed(self._folder.names()):
            if name.startswith(f"{_VERSION}="):
                version_range, kind, label = (
                    name.removeprefix(f"{_VERSION}=").rpartition("-")[0].split("-", 2)
                )
                number, _, first = version_range.partition(".")
                yield name, Version(
                    int(number),
                    int(first or number),
                    kind,
                    label,
                    f"{self.path}/{name}",
                )

    def versions(self) -> list[Version]:
        """Return the published versions that make up the current snapshot, oldest first."""
        active = []
        for name, version in self._attempts():
            if (not active or version.number < active[-1].first) and self._is_published(
                name
            ):
                active.append(version)
                if version.kind in (_FOLDER, _FULL):
                    break
        return active[::-1]

    def outdated_folders(self) -> list[str]:
        """Return the paths of superseded and failed writes, which can be deleted once no job is reading them."""
        active = self.versions()
        return [
            version.path
            for _, version in self._attempts()
            if active and version.number <= active[-1].number and version not in active
        ]

    def exists(self) -> bool:
        """Return whether any version has been published."""
        return bool(self.versions())

    def folders(self) -> list[str]:
        """Return the paths of `versions`. Raise `FileNotFoundError` if nothing has been published."""
        versions = self.versions()
        if not versions:
            raise FileNotFoundError(f"Nothing has been published under {self.path}.")
        return [version.path for version in versions]

    def is_at(self, label: str) -> bool:
        """Return whether the latest version has ``label``, so that retries can skip a completed write."""
        return any(version.label == label for version in self.versions()[-1:])

    def publish(
        self,
        write_fn: Callable[[str], None],
        *,
        kind: str = _FOLDER,
        label: str = "run",
        first: int | None = None,
    ) -> str:
        """Call ``write_fn`` to write a new version directory, publish it and return its path."""
        number = max((version.number for version in self.versions()), default=0) + 1
        version_range = f"{number:09d}" if first is None else f"{number:09d}.{first}"
        name = f"{_VERSION}={version_range}-{kind}-{label}-{uuid.uuid4().hex[:8]}"
        write_fn(f"{self.path}/{name}")
        self._folder.touch(f"{name}/{_PUBLISH_MARKER}")
        return f"{self.path}/{name}"


def _range_partitioned_anti_join(
    df: DataFrame, existing_df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Perform a null-safe anti join, partitioning by range rather than hash to keep adjacent keys together."""
    combined_df = df.unionByName(
        existing_df.select(*key_cols, lit(True).alias("_stored")),
        allowMissingColumns=True,
    )
    partitioned_df = combined_df.repartitionByRange(
        estimate_num_partitions(df.sparkSession, combined_df.count()), *key_cols
    )
    flagged_df = partitioned_df.withColumn(
        "_stored", F.max("_stored").over(Window.partitionBy(*key_cols))
    )
    return flagged_df.filter(isnull("_stored")).drop("_stored")


class Table(Output):
    """A versioned Parquet table that supports full overwrites, with either appends or upserts in between.

    ``partition_by`` maps partition column names to expressions. These columns are used only for partition
    pruning and are dropped on read. With ``bucket_by``, rows are hash-bucketed and sorted by that column,
    so that `read_matching` can skip data for other keys.

    Compaction is tiered: every `MERGE_WIDTH` writes are merged into one, as are every `MERGE_WIDTH` merged
    versions. Both the number of directories to scan and the write amplification therefore grow
    logarithmically with the number of writes.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | None = None,
        partition_by: Mapping[str, Column] | None = None,
        bucket_by: str | None = None,
    ):
        super().__init__(spark, path)
        self.schema = schema
        self.partition_by = dict(partition_by or {})
        self.bucket_by = bucket_by
        if bucket_by:
            self.partition_by[_BUCKET_COL] = pmod(
                xxhash64(bucket_by), lit(_NUM_BUCKETS)
            ).cast("string")

    def read(self, partitions: Column | None = None) -> DataFrame:
        """Read the current snapshot, optionally restricted by the partition filter ``partitions``."""
        df = self._scan(self.folders())
        return self._current(df if partitions is None else df.filter(partitions))

    def read_matching(self, keys_df: DataFrame) -> DataFrame:
        """Read the current rows that match the materialized ``keys_df`` on all of its columns.

        For a bucketed table and at most `MAX_LISTED_KEYS` keys, other buckets are pruned and the key
        filter is pushed down to skip Parquet pages.
        """
        df = self._scan(self.folders())
        if self.bucket_by:
            key_buckets = (
                keys_df.select(self.bucket_by, self.partition_by[_BUCKET_COL])
                .distinct()
                .take(MAX_LISTED_KEYS + 1)
            )
            if len(key_buckets) <= MAX_LISTED_KEYS:
                df = df.filter(
                    col(_BUCKET_COL)
                    .cast("string")
                    .isin({bucket for _, bucket in key_buckets})
                )
                df = df.filter(
                    col(self.bucket_by).isin([key for key, _ in key_buckets])
                )
        return self._current(
            df.join(broadcast_if_small(keys_df), keys_df.columns, "left_semi").select(
                df.columns
            )
        )

    def replace(
        self,
        df: DataFrame,
        *,
        label: str = "run",
        check: Callable[[DataFrame], None] | None = None,
        clustered: bool = False,
    ) -> DataFrame:
        """Overwrite the table with ``df`` and return the written rows.

        ``check`` validates the written rows before they are published; if it raises, the table is unchanged.
        Set ``clustered`` to skip the shuffle when each task already holds rows for only a few table partitions.
        """
        return self._write(df, _FULL, label, check, clustered=clustered)

    def append(
        self, df: DataFrame, *, label: str = "run", clustered: bool = False
    ) -> DataFrame:
        """Append ``df`` to the table and return the written rows."""
        return self._write(df, _DELTA, label, clustered=clustered)

    def append_missing(
        self,
        df: DataFrame,
        key_cols: Sequence[str],
        *,
        label: str = "run",
        partitions: Column | None = None,
        in_ranges: bool = False,
    ) -> DataFrame:
        """Idempotently append the rows whose key is not in the table yet, using null-safe comparison.

        ``df`` is evaluated more than once, so materialize it first. ``partitions`` restricts the partitions
        searched for existing keys. Set ``in_ranges`` if ``df`` is range-partitioned on a key that sorts in the
        same order as the table partitions, so that the anti join and the write share one shuffle.
        """
        if self.exists():
            existing_df = self.read(partitions)
            if df.count() <= MAX_BROADCAST_HASHES:
                # Broadcast a small batch's key hashes to prefilter the table before the anti join shuffles it.
                hashes_df = broadcast(df.select(xxhash64(*key_cols).alias("_hash")))
                existing_df = existing_df.join(
                    hashes_df, xxhash64(*key_cols) == col("_hash"), "left_semi"
                )
            if in_ranges:
                df = _range_partitioned_anti_join(df, existing_df, key_cols)
            else:
                join_condition = [
                    col(f"new.{name}").eqNullSafe(col(f"stored.{name}"))
                    for name in key_cols
                ]
                df = df.alias("new").join(
                    existing_df.alias("stored"), join_condition, "left_anti"
                )
        return self.append(df, label=label, clustered=in_ranges)

    def with_stored(self, changes_df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
        """Union ``changes_df`` with the existing rows for the same keys, ready to be aggregated and upserted."""
        if not self.exists():
            return changes_df
        changes_df = materialize(changes_df)
        return changes_df.unionByName(
            self.read_matching(changes_df.select(*key_cols)).select(changes_df.columns)
        )

    def upsert(
        self, df: DataFrame, key_cols: Sequence[str], *, label: str = "run"
    ) -> None:
        """Insert rows for new keys and replace all rows for existing keys. Keys must be non-null.

        Uses merge-on-read: only ``df`` is written, and readers filter out superseded rows.
        """
        self._write(df, _KEYED + ".".join(key_cols), label)

    def compact(self) -> None:
        """Rewrite the current snapshot as one version with the same partitioning. Safe after an interrupted run."""
        df = self._newest(self._scan(self.folders()))
        partition_cols = df.columns[df.columns.index(_VERSION) + 1 :]
        writer = (
            df.drop(_VERSION)
            .hint("rebalance", *partition_cols)
            .write.partitionBy(*partition_cols)
        )
        self.publish(writer.parquet, kind=_FULL, label=self.versions()[-1].label)

    def _merge_recent_writes(self) -> None:
        recent_versions = [
            version for version in self.versions() if version.kind != _FULL
        ][-MERGE_WIDTH:]
        if len(recent_versions) == MERGE_WIDTH:
            oldest = recent_versions[0]
            newest = recent_versions[-1]
            if oldest.number - oldest.first <= newest.number - newest.first:
                df = self._current(
                    self._scan([version.path for version in recent_versions])
                )
                self._write(df, newest.kind, newest.label, first=oldest.first)

    def _write(
        self,
        df: DataFrame,
        kind: str,
        label: str,
        check: Callable[[DataFrame], None] | None = None,
        first: int | None = None,
        clustered: bool = False,
    ) -> DataFrame:
        self.schema, output_df = df.schema, df.withColumns(self.partition_by)
        if self.partition_by and not clustered:
            # Rebalance to avoid small files while still splitting large partitions across tasks.
            output_df = output_df.hint("rebalance", *self.partition_by)
        if self.bucket_by:
            output_df = output_df.sortWithinPartitions(
                *self.partition_by, self.bucket_by
            )

        def write_version(path: str) -> None:
            output_df.write.partitionBy(*self.partition_by).parquet(path)
            if self.partition_by and not any(
                "=" in name for name in Location(self.spark, path).names()
            ):
                # An empty partitioned write produces no data files, so add one for schema inference.
                df.limit(0).write.parquet(
                    "/".join([path, *(f"{name}=0" for name in self.partition_by)])
                )
            if check:
                check(self._visible(self._scan([path])))

        written_df = self._visible(
            self._scan(
                [self.publish(write_version, kind=kind, label=label, first=first)]
            )
        )
        if kind != _FULL:
            self._merge_recent_writes()
        return written_df

    def _scan(self, paths: list[str]) -> DataFrame:
        reader = self.spark.read.option("basePath", self.path)
        if self.schema:
            partition_fields = [
                StructField(name, StringType())
                for name in (_VERSION, *self.partition_by)
            ]
            reader = reader.schema(StructType(self.schema.fields + partition_fields))
        return reader.parquet(*paths)

    def _visible(self, df: DataFrame) -> DataFrame:
        """Drop the partition columns: the version column and all columns after it."""
        return df.drop(*df.columns[df.columns.index(_VERSION) :])

    def _current(self, df: DataFrame) -> DataFrame:
        return self._visible(self._newest(df))

    def _newest(self, df: DataFrame) -> DataFrame:
        kind = self.versions()[-1].kind
        if kind.startswith(_KEYED):
            version_window = Window.partitionBy(*kind.split(".")[1:]).orderBy(
                desc(_VERSION)
            )
            df = (
                df.withColumn("_age", rank().over(version_window))
                .filter(col("_age") == 1)
                .drop("_age")
            )
        return df


class Warehouse:
    """A directory of named outputs."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")

    @classmethod
    def for_job(
        cls, spark: SparkSession, output_dir: str | None, job_name: str
    ) -> "Warehouse":
        """Return the warehouse at ``output_dir``, defaulting to a new one in the shared scratch directory."""
        warehouse = cls(spark, output_dir or new_scratch_path(spark, job_name))
        log.info("%s stores its outputs under %s", job_name, warehouse.root)
        return warehouse

    def path(self, name: str) -> str:
        """Return the path of the output ``name``."""
        return f"{self.root}/{name}"

    def names(self) -> list[str]:
        """Return the names of the published tables, excluding exports, models and nested warehouses."""
        entries = Location(self.spark, self.root).names()
        return [
            name
            for name in entries
            if any(version.kind != _FOLDER for version in self.output(name).versions())
        ]

    def register_views(self) -> None:
        """Register each table's current snapshot as a temporary view with the same name."""
        for name in self.names():
            self.read(name).createOrReplaceTempView(name)

    def section(self, name: str) -> "Warehouse":
        """Return a nested warehouse for grouping related outputs."""
        return Warehouse(self.spark, self.path(name))

    def output(self, name: str) -> Output:
        """Return a handle to an output that is not a Parquet table."""
        return Output(self.spark, self.path(name))

    def table(
        self,
        name: str,
        schema: StructType | None = None,
        partition_by: Mapping[str, Column] | None = None,
        bucket_by: str | None = None,
    ) -> Table:
        """Return a handle to the table ``name``, which may not exist yet."""
        return Table(self.spark, self.path(name), schema, partition_by, bucket_by)

    def read(self, name: str) -> DataFrame:
        """Read the current snapshot of the table ``name``."""
        return self.table(name).read()

    def store(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the table ``name`` and return the written rows."""
        return self.table(name).replace(df)

    def store_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """`store` several independent tables concurrently."""
        steps = [partial(self.store, name, df) for name, df in tables.items()]
        return dict(zip(tables, run_concurrently(self.spark, steps), strict=True))

    def report(self, name: str, metrics_df: DataFrame) -> DataFrame:
        """`store` a small metrics table and log its first rows."""
        written_df = self.store(name, metrics_df)
        if log.isEnabledFor(logging.INFO):
            for row in written_df.take(_MAX_LOGGED_ROWS):
                log.info("%s: %s", name, row.asDict())
        return written_df
