"""Test that restarted, repeated and incremental runs produce the same tables as a single uninterrupted run."""

from datetime import timedelta
from itertools import count
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from ledgerlens.errors import DataQualityError
from ledgerlens.plans import dashboards, monitoring
from ledgerlens.sources.files import Location
from ledgerlens.sources.tables import split_into_batches, read_table
from ledgerlens.streaming import jobs, sinks
from tests.comparing import (
    assert_matches_reference_sql,
    assert_rows_equal,
    to_sorted_rows,
)
from tests.made_up import START, add_part_file, generate_edge_case_tables, write_tables


@pytest.fixture
def stop_once(monkeypatch):
    """Return a function that makes the nth write to a table fail just before or just after it is published."""
    original_touch = Location.touch

    def inject_failure(table: str, nth: int = 1, *, published: bool = False) -> None:
        write_counter = count(1)

        def touch_or_fail(location, name):
            should_fail = (
                location.path.endswith(f"/{table}") and next(write_counter) == nth
            )
            if published or not should_fail:
                original_touch(location, name)
            if should_fail:
                raise InterruptedError

        monkeypatch.setattr(Location, "touch", touch_or_fail)

    return inject_failure


def count_table_writes(warehouse, table_name: str) -> int:
    return len(list(Path(warehouse.path(table_name)).iterdir()))


@pytest.mark.parametrize(
    "job",
    [dashboards.executive_dashboard],
)
def test_rerun_is_idempotent(spark, odd_data, warehouse, job):
    job(spark, odd_data, warehouse.root)
    assert_matches_reference_sql(
        job(spark, odd_data, warehouse.root), job.__name__, odd_data
    )


def test_risk_upsert_handles_out_of_order_and_replayed_batches(
    spark, odd_data, warehouse
):
    batches = split_into_batches(
        read_table(spark, odd_data, "score_log"), ["score_id"], 3
    )
    for batch_df in [*reversed(batches), batches[1]]:
        monitoring.upsert_risk_scores(batch_df, warehouse)
    assert_matches_reference_sql(
        warehouse.read(monitoring.RISK_TABLE), "upsert_customer_risk", odd_data
    )


def test_interrupted_upsert_leaves_risk_table_consistent(
    spark, odd_data, warehouse, stop_once
):
    stop_once(monitoring.RISK_TABLE, nth=2)
    with pytest.raises(InterruptedError):
        monitoring.upsert_customer_risk(spark, odd_data, warehouse.root)
    baseline_warehouse = warehouse.section("first_batch")
    monitoring.upsert_risk_scores(
        split_into_batches(read_table(spark, odd_data, "score_log"), ["score_id"], 3)[
            0
        ],
        baseline_warehouse,
    )
    assert_rows_equal(
        warehouse.read(monitoring.RISK_TABLE),
        to_sorted_rows(baseline_warehouse.read(monitoring.RISK_TABLE)),
    )
    rerun_df = monitoring.upsert_customer_risk(spark, odd_data, warehouse.root)
    assert_matches_reference_sql(rerun_df, "upsert_customer_risk", odd_data)


@pytest.mark.parametrize(
    ("job", "table", "published"),
    [
        (jobs.stream_daily_revenue, "daily_revenue", True),
        (jobs.stream_customer_rfm, "customer_activity", False),
        (jobs.stream_customer_rfm, "customer_activity", True),
        (jobs.stream_activity_spells, "activity_spells", True),
        (jobs.stream_activity_spells, "activity_spells", False),
        (jobs.stream_churn_scoring, "upload_history", True),
    ],
)
def test_stream_counts_rows_exactly_once_after_second_batch_fails(
    spark, odd_data, warehouse, stop_once, job, table, published
):
    stop_once(table, nth=2, published=published)
    with pytest.raises(StreamingQueryException):
        job(spark, odd_data, warehouse.root)
    for table_name in warehouse.names():
        warehouse.table(table_name).compact()
    assert_matches_reference_sql(
        job(spark, odd_data, warehouse.root), job.__name__, odd_data
    )


def test_alerts_are_emitted_exactly_once_after_partial_batch_failure(
    spark, tmp_path, warehouse
):
    ledger_rows = generate_edge_case_tables()["ledger_export"]
    for offset in range(9):
        add_part_file(tmp_path, "ledger_export", ledger_rows[offset::9])
    data_dir = write_tables(tmp_path, {})
    corrupt_file = tmp_path / "ledger_export.parquet" / "part4.parquet"
    original_bytes = corrupt_file.read_bytes()
    # Corrupt the file so that one task in its batch fails while others write their alerts.
    corrupt_file.write_bytes(bytes(len(original_bytes)))
    with pytest.raises(StreamingQueryException):
        jobs.stream_irregular_order_alerts(spark, data_dir, warehouse.root)
    assert sinks.read_alerts(warehouse).count() > 0
    corrupt_file.write_bytes(original_bytes)
    alerts_df = jobs.stream_irregular_order_alerts(spark, data_dir, warehouse.root)
    assert_matches_reference_sql(alerts_df, "stream_irregular_order_alerts", data_dir)


def test_stream_counts_extended_file_in_full_and_rejects_truncated_file(
    spark, tmp_path, warehouse
):
    ledger_rows = generate_edge_case_tables()["ledger_export"]
    for lines in (ledger_rows[:300], ledger_rows):
        data_dir = write_tables(tmp_path, {"ledger_export": lines})
        revenue_df = jobs.stream_daily_revenue(spark, data_dir, warehouse.root)
        assert_matches_reference_sql(revenue_df, "stream_daily_revenue", data_dir)
    with pytest.raises(DataQualityError):
        jobs.stream_daily_revenue(
            spark,
            write_tables(tmp_path, {"ledger_export": ledger_rows[1:]}),
            warehouse.root,
        )


def test_stream_respects_max_batch_bytes_and_preserves_session_config(
    spark, tmp_path, warehouse, monkeypatch
):
    ledger_rows = generate_edge_case_tables()["ledger_export"]
    session = spark.newSession()
    observed_settings = []
    for offset in range(7):
        add_part_file(tmp_path, "ledger_export", ledger_rows[offset::7])
    session.conf.set("spark.sql.shuffle.partitions", 3)
    original_touch = Location.touch

    def record_setting_and_touch(location, name):
        observed_settings.append(session.conf.get("spark.sql.shuffle.partitions"))
        original_touch(location, name)

    monkeypatch.setattr(Location, "touch", record_setting_and_touch)
    jobs.stream_daily_revenue(session, str(tmp_path), warehouse.root, max_batch_bytes=1)
    assert observed_settings == ["3"] * 7


def test_alerts_from_processed_files_are_not_duplicated(spark, tmp_path, warehouse):
    ledger_rows = generate_edge_case_tables()["ledger_export"]
    for lines in (ledger_rows[:500], ledger_rows[500:]):
        add_part_file(tmp_path, "ledger_export", lines)
        data_dir = write_tables(tmp_path, {})
        alerts_df = jobs.stream_irregular_order_alerts(spark, data_dir, warehouse.root)
        assert_matches_reference_sql(
            alerts_df, "stream_irregular_order_alerts", data_dir
        )


def test_late_arriving_line_merges_two_activity_spells(spark, tmp_path, warehouse):
    def ingest_and_get_spells(*events: tuple[str, int]):
        lines = [
            (
                "I1",
                "10",
                "Mug",
                1,
                START + timedelta(day),
                2,
                customer_id,
                "Peru",
                *"ffff",
            )
            for customer_id, day in events
        ]
        add_part_file(tmp_path, "ledger_export", lines)
        spells = jobs.stream_activity_spells(
            spark, str(tmp_path), warehouse.root
        ).collect()
        return sorted(
            (
                (spell.spell_start - START).days,
                (spell.spell_end - START).days,
                spell.net_value,
                spell.churned,
            )
            for spell in spells
        )

    assert ingest_and_get_spells(("c1", 0), ("c1", 91)) == [
        (0, 0, 2, True),
        (91, 91, 2, False),
    ]
    assert ingest_and_get_spells(("c1", 1)) == [(0, 91, 6, False)]
    assert ingest_and_get_spells(("Guest", 182)) == [(0, 91, 6, True)]
