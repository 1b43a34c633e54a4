"""Streaming jobs that process all available data in an input table and return the stored result.

When restarted with the same ``output_dir``, a job resumes from its checkpoint. Each micro-batch reads at
most ``max_batch_bytes`` of input, which also limits how much must be reprocessed after a failure.
"""

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.models.releases import load_release
from ledgerlens.operators.cleaning import decode_flags
from ledgerlens.operators.features import LEAN_FEATURES
from ledgerlens.operators.thresholds import AT_RISK_THRESHOLD
from ledgerlens.plans.scoring import load_deployed_model
from ledgerlens.sources.clean_table import clean_table
from ledgerlens.sources.tables import read_category_dictionary
from ledgerlens.sources.warehouse import Warehouse
from ledgerlens.streaming import sinks
from ledgerlens.streaming.arrivals import (
    MAX_BATCH_BYTES,
    run_available_now,
    read_table_stream,
)


def _read_ledger_stream(
    data_dir: str, warehouse: Warehouse, max_batch_bytes: int
) -> DataFrame:
    return decode_flags(
        read_table_stream(
            warehouse.spark, data_dir, "ledger_export", warehouse, max_batch_bytes
        )
    )


def stream_clean_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    max_batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Clean, deduplicate and flag incoming invoice lines, append them to the clean table and return it."""
    warehouse = Warehouse.for_job(spark, output_dir, "stream_clean_ingest")
    raw_lines_df = read_table_stream(
        spark, data_dir, "invoice_lines", warehouse, max_batch_bytes
    )
    run_available_now(spark, sinks.build_clean_ingest_writer(raw_lines_df, warehouse))
    return clean_table(warehouse).read()


def stream_irregular_order_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    max_batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Emit an alert for every extreme price, bulk quantity, bad debt and stock note in the ledger stream."""
    warehouse = Warehouse.for_job(spark, output_dir, "stream_irregular_order_alerts")
    run_available_now(
        spark,
        sinks.build_alerts_writer(
            _read_ledger_stream(data_dir, warehouse, max_batch_bytes), warehouse
        ),
    )
    return sinks.read_alerts(warehouse)


def stream_daily_revenue(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    max_batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Aggregate revenue and returns by day and country. Late-arriving lines update their original sales date."""
    warehouse = Warehouse.for_job(spark, output_dir, "stream_daily_revenue")
    writer = sinks.daily_revenue(
        _read_ledger_stream(data_dir, warehouse, max_batch_bytes), warehouse
    )
    run_available_now(spark, writer, sinks.SMALL_STATE_CONF)
    return warehouse.read(sinks.DAILY_REVENUE_TABLE)


def stream_customer_rfm(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    max_batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Keep each registered customer's recency, frequency, monetary value and churn label current."""
    warehouse = Warehouse.for_job(spark, output_dir, "stream_customer_rfm")
    writer = sinks.build_customer_rfm_writer(
        _read_ledger_stream(data_dir, warehouse, max_batch_bytes), warehouse
    )
    run_available_now(spark, writer, sinks.ROCKSDB_STATE_CONF)
    return sinks.read_current_rfm(warehouse)


def stream_activity_spells(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    max_batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Sessionize activity into spells separated by over 90 inactive days. Late-arriving lines can merge spells."""
    warehouse = Warehouse.for_job(spark, output_dir, "stream_activity_spells")
    run_available_now(
        spark,
        sinks.activity_spells(
            _read_ledger_stream(data_dir, warehouse, max_batch_bytes), warehouse
        ),
    )
    return sinks.read_current_spells(warehouse)


def stream_churn_scoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    release_dir: str | None = None,
    max_batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Update customer churn scores with the deployed model as purchases are uploaded.

    If ``release_dir`` is given, use that release's model and its threshold instead of the default 0.6.
    """
    warehouse = Warehouse.for_job(spark, output_dir, "stream_churn_scoring")
    uploads_df = read_table_stream(
        spark, data_dir, "scoring_uploads", warehouse, max_batch_bytes
    )
    if release_dir:
        model = load_release(Warehouse(spark, release_dir), LEAN_FEATURES)
        threshold = model.threshold
    else:
        model = load_deployed_model(spark, data_dir)
        threshold = AT_RISK_THRESHOLD
    run_available_now(
        spark,
        sinks.build_churn_scoring_writer(
            uploads_df,
            read_category_dictionary(spark, data_dir),
            model,
            warehouse,
            threshold,
        ),
    )
    return warehouse.read(sinks.CUSTOMER_SCORES_TABLE)
