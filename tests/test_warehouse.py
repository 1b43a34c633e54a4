"""Tests for atomic table writes and input schema validation."""

from pathlib import Path
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from ledgerlens.errors import DataQualityError, SchemaError
from ledgerlens.operators import quality
from ledgerlens.runtime import broadcast_if_small, setting, get_checkpoint_dir
from ledgerlens.sources.tables import split_into_batches, read_ledger, read_table
from ledgerlens.sources.warehouse import Warehouse
from tests.comparing import assert_rows_equal, get_physical_plan, to_sorted_rows
from tests.made_up import make_df


def make_key_value_df(spark, *rows):
    return make_df(spark, rows, "key string, value int")


def test_replace_overwrites_rows_without_affecting_existing_readers(spark, warehouse):
    snapshot_df = warehouse.store(
        "figures", make_key_value_df(spark, ("a", 1), ("b", 2))
    )
    warehouse.store("figures", make_key_value_df(spark, ("a", 3)))
    assert_rows_equal(warehouse.read("figures"), [("a", 3)])
    assert_rows_equal(snapshot_df, [("a", 1), ("b", 2)])


def test_rows_failing_validation_are_not_published(spark, warehouse):
    table = warehouse.table("figures")
    table.replace(make_key_value_df(spark, ("a", 1)))
    with pytest.raises(DataQualityError, match="'value': 1"):
        table.replace(
            make_key_value_df(spark, ("b", None)),
            check=lambda df: quality.require_not_null(df, df.columns),
        )
    assert len(list(Path(table.path).iterdir())) == 2
    assert_rows_equal(table.read(), [("a", 1)])
    table.append(make_key_value_df(spark, ("c", 2)))
    assert_rows_equal(table.read(), [("a", 1), ("c", 2)])


def test_unpublished_table_cannot_be_read(warehouse):
    assert warehouse.names() == []
    with pytest.raises(FileNotFoundError):
        warehouse.read("figures")


@pytest.mark.parametrize("max_hashes", [100, 1], ids=["broadcast", "shuffled"])
def test_append_missing_uses_null_safe_equality(
    spark, warehouse, monkeypatch, max_hashes
):
    monkeypatch.setattr("ledgerlens.sources.warehouse.MAX_BROADCAST_HASHES", max_hashes)
    table = warehouse.table("figures")
    table.append_missing(
        make_key_value_df(spark, ("a", 1), (None, None)), ["key", "value"]
    )
    appended_df = table.append_missing(
        make_key_value_df(spark, ("a", 1), (None, None), ("", 0), ("a", None)),
        ["key", "value"],
    )
    assert_rows_equal(appended_df, [("", 0), ("a", None)])
    assert table.read().count() == 4


def test_upsert_replaces_all_rows_for_key_and_survives_compaction(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr("ledgerlens.sources.warehouse.MERGE_WIDTH", 3)
    table = warehouse.table("figures")
    table.upsert(
        make_key_value_df(spark, ("a", 1), ("a", 2), ("b", 3)), ["key"], label="one"
    )
    table.upsert(make_key_value_df(spark, ("a", 4), ("c", 5)), ["key"], label="two")
    assert_rows_equal(warehouse.read("figures"), [("a", 4), ("b", 3), ("c", 5)])
    assert_rows_equal(
        table.with_stored(make_key_value_df(spark, ("a", 9)), ["key"]),
        [("a", 4), ("a", 9)],
    )
    table.upsert(make_key_value_df(spark, ("c", 6), ("c", 7)), ["key"], label="three")
    assert_rows_equal(table.read(), [("a", 4), ("b", 3), ("c", 6), ("c", 7)])
    assert len(table.versions()) == 1
    assert table.is_at("three")


def test_tiered_compaction_merges_appends_without_rewriting_base(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr("ledgerlens.sources.warehouse.MERGE_WIDTH", 2)
    table = warehouse.table("figures")
    table.replace(make_key_value_df(spark, ("a", 0)))
    base_folders, folder_counts = table.folders(), []
    for batch_id in range(1, 6):
        table.append(
            make_key_value_df(spark, ("a", batch_id)), label=f"batch{batch_id}"
        )
        folder_counts.append(len(table.folders()))
        assert table.is_at(f"batch{batch_id}")
    assert folder_counts == [2, 2, 3, 2, 3]
    assert table.folders()[:1] == base_folders
    assert_rows_equal(
        warehouse.read("figures"), [("a", batch_id) for batch_id in range(6)]
    )


def test_key_lookup_prunes_other_buckets(spark, warehouse):
    table = warehouse.table("figures", bucket_by="key")
    table.upsert(make_key_value_df(spark), ["key"])
    assert warehouse.read("figures").columns == ["key", "value"]
    table.upsert(make_key_value_df(spark, *((f"c{n}", n) for n in range(500))), ["key"])
    warehouse.table("figures").compact()

    files = list(Path(table.folders()[0]).rglob("*.parquet"))
    files_without_key = [
        file
        for file in files
        if "c7" not in pq.ParquetFile(file).read()["key"].to_pylist()
    ]
    assert len(files_without_key) >= 0.9 * len(files)
    for file in files_without_key:
        file.write_bytes(b"Made unreadable, so that opening it would fail the test.")
    assert_rows_equal(
        table.with_stored(make_key_value_df(spark, ("c7", -1)), ["key"]),
        [("c7", -1), ("c7", 7)],
    )


@pytest.mark.parametrize(
    "keys",
    [[(0, n) for n in range(9)], [(n, 0) for n in (*range(8), 10**15)]],
    ids=["tie", "outlier"],
)
def test_batches_are_equally_sized_and_ordered(spark, keys):
    batches = split_into_batches(
        make_df(spark, keys, "time long, file long"), ["time", "file"], 3
    )
    assert [to_sorted_rows(batch_df) for batch_df in batches] == [
        keys[:3],
        keys[3:6],
        keys[6:],
    ]


def test_uniqueness_check_handles_hash_collisions(spark):
    # Spark's hash functions skip nulls, so these two rows collide.
    colliding_df = make_df(spark, [("x", None), (None, "x")], "a string, b string")
    quality.require_unique(colliding_df, colliding_df.columns)
    with pytest.raises(DataQualityError):
        quality.require_unique(colliding_df.union(colliding_df), colliding_df.columns)


def test_job_warehouse_defaults_to_unique_path_under_checkpoint_dir(spark):
    first_root, second_root = (
        Warehouse.for_job(spark, None, "job").root for _ in range(2)
    )
    assert first_root != second_root
    assert first_root.startswith(get_checkpoint_dir(spark))


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_does_not_fall_back_to_local_checkpoint_dir(master):
    unconfigured_spark = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    unconfigured_spark.sparkContext.master = master
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(unconfigured_spark)


def test_broadcast_if_small_respects_row_limit(spark):
    large_df = spark.range(100)
    small_df = spark.range(10)
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1):
        assert "Broadcast" in get_physical_plan(
            large_df.join(broadcast_if_small(small_df, max_rows=10), "id")
        )
        assert "Broadcast" not in get_physical_plan(
            large_df.join(broadcast_if_small(small_df, max_rows=9), "id")
        )


def test_read_ledger_rejects_missing_columns_and_type_mismatches(
    spark, odd_data, tmp_path
):
    export_df = read_table(spark, odd_data, "ledger_export")
    invalid_df = export_df.drop("is_return").withColumn(
        "price", col("price").cast("double")
    )
    invalid_df.write.parquet(str(tmp_path / "ledger_export.parquet"))
    with pytest.raises(
        SchemaError,
        match=r"price should be decimal\(12,3\) but is double; is_return .* missing",
    ):
        read_ledger(spark, str(tmp_path), check=True)
