"""Test that larger inputs increase task count rather than task size, without unnecessary shuffles."""

from pathlib import Path

import pytest

from ledgerlens.operators import cleaning, quality, timeline
from ledgerlens.plans import dashboards
from ledgerlens.runtime import ROWS_PER_TASK_CONF, materialize, setting
from tests.comparing import assert_rows_equal, get_physical_plan

MAX_ROWS_PER_TASK = 200


@pytest.fixture(autouse=True)
def small_tasks(spark):
    with setting(spark, ROWS_PER_TASK_CONF, MAX_ROWS_PER_TASK):
        yield


@pytest.fixture
def no_rebalancing(spark, monkeypatch):
    monkeypatch.setattr(
        type(spark.range(0)),
        "hint",
        lambda *_: pytest.fail("The lines were shuffled again."),
    )


def make_raw_lines_df(spark, num_rows: int, line_number_expr: str = "id"):
    """Build synthetic raw lines, with ten line numbers per invoice and one invoice per day.

    Rows with the same value of ``line_number_expr`` differ only in letter case.
    """
    numbered_df = spark.range(num_rows, numPartitions=2).selectExpr(
        "id", f"int({line_number_expr}) AS n"
    )
    lines_df = numbered_df.selectExpr(
        "string(n div 10) AS invoice",
        "string(nullif(n % 10, 0)) AS stockcode",
        "if(id % 2 = 0, 'RED MUG', 'red mug') AS description",
        "1 AS quantity",
        "timestampadd(DAY, n div 10, timestamp_ntz'2024-01-01') AS invoice_date",
        "cast(2 AS decimal(12,3)) AS price",
        "'busy' AS customer_id",
        "string(NULL) AS country",
    )
    # Materialize to mimic real input; otherwise Spark folds the constant columns out of the grouping and reshuffles.
    return materialize(lines_df)


def get_max_partition_size(df) -> int:
    return max(df.rdd.glom().map(len).collect())


def test_cleaning_keeps_partition_size_bounded(spark):
    clean_df = cleaning.clean(make_raw_lines_df(spark, 3000))
    assert clean_df.count() == 3000
    assert get_max_partition_size(clean_df) < 2 * MAX_ROWS_PER_TASK


def test_hot_key_is_counted_exactly_outside_range_partitions(spark):
    report_df = quality.build_duplicate_report(
        make_raw_lines_df(spark, 4000, "if(id < 2000, id div 2, 0)")
    )
    assert_rows_equal(report_df.groupBy("copies").count(), [(2, 999), (2002, 1)])
    assert "Union" in get_physical_plan(report_df)
    assert get_max_partition_size(report_df) < MAX_ROWS_PER_TASK


def test_labelling_keeps_partition_size_bounded(spark):
    labels_df = timeline.build_next_purchase_labels(make_raw_lines_df(spark, 3000))
    assert_rows_equal(
        labels_df.groupBy("days_to_next").count(), [(None, 1), (0, 2700), (1, 299)]
    )
    assert get_max_partition_size(labels_df) < 2 * MAX_ROWS_PER_TASK


def test_uniqueness_check_groups_hashes_in_bounded_partitions(spark, monkeypatch):
    partition_counts = []
    monkeypatch.setattr(
        type(spark.range(0)),
        "isEmpty",
        lambda df: partition_counts.append(df.rdd.getNumPartitions()) or True,
    )
    quality.require_unique(spark.range(3000), ["id"])
    assert partition_counts[0] >= 3000 // MAX_ROWS_PER_TASK


@pytest.fixture
def many_lines(spark, tmp_path):
    """Yield a data directory with enough lines for three tasks per core, and let Spark split its small files."""
    lines_df = make_raw_lines_df(
        spark, 3 * MAX_ROWS_PER_TASK * spark.sparkContext.defaultParallelism
    )
    lines_df.write.parquet(f"{tmp_path}/invoice_lines.parquet")
    with setting(spark, "spark.sql.files.openCostInBytes", 1):
        yield str(tmp_path)


def record_scan_tasks_per_core(monkeypatch, operator_name: str) -> list[float]:
    """Spy on a cleaning operator and return a list that records the scan tasks per core of each call's input."""
    tasks_per_core = []
    original_operator = getattr(cleaning, operator_name)

    def spy(lines_df, *args):
        tasks_per_core.append(
            lines_df.select("*").rdd.getNumPartitions()
            / lines_df.sparkSession.sparkContext.defaultParallelism
        )
        return original_operator(lines_df, *args)

    monkeypatch.setattr(cleaning, operator_name, spy)
    return tasks_per_core


def test_sales_reports_scale_scan_tasks_for_raw_and_clean_lines(
    spark, many_lines, monkeypatch
):
    raw_tasks_per_core = record_scan_tasks_per_core(monkeypatch, "clean")
    clean_tasks_per_core = record_scan_tasks_per_core(monkeypatch, "complete_lines")
    dashboards.sales_analysis_reports(spark, many_lines)
    assert min(raw_tasks_per_core) >= 3
    assert min(clean_tasks_per_core) >= 3
