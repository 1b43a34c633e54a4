"""Stream writers that update warehouse tables, and readers for results that need more than a table read.

After an interruption, Spark replays the last micro-batch with the same batch ID. Each write is labeled with
that ID, and a batch is skipped if the table's latest version already has its label, so replays are idempotent.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from ledgerlens.models.releases import Release
from ledgerlens.models.trees import TreeEnsemble
from ledgerlens.operators import (
    cleaning,
    customers,
    quality,
    sales,
    spells,
    thresholds,
    uploads,
    visits,
)
from ledgerlens.operators.categories import CategoryDictionary
from ledgerlens.operators.features import LEAN_FEATURES
from ledgerlens.runtime import run_concurrently, materialize
from ledgerlens.sources.clean_table import CLEAN_TABLE, add_new_lines, clean_table
from ledgerlens.sources.warehouse import Warehouse

ALERTS_TABLE = "irregular_order_alerts"
DAILY_REVENUE_TABLE = "daily_revenue"
CUSTOMER_ACTIVITY_TABLE = "customer_activity"
ACTIVITY_SPELLS_TABLE = "activity_spells"
CUSTOMER_SCORES_TABLE = "customer_scores"

# Config for `daily_revenue`. Partial aggregation reduces each task to one row per day and country
# at any scale. Spark never coalesces state partitions, and each one writes files in every micro-batch.
SMALL_STATE_CONF = {"spark.sql.shuffle.partitions": 8}
# Config for `build_customer_rfm_writer`. State is kept on disk, and each micro-batch checkpoints only its changes.
ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_CUSTOMER_KEY = ["customer_id"]


def _build_checkpointed_writer(
    stream_df: DataFrame, warehouse: Warehouse, name: str
) -> DataStreamWriter:
    return stream_df.writeStream.option(
        "checkpointLocation", warehouse.path(f"stream_progress/{name}")
    )


def _build_foreach_batch_writer(
    stream_df: DataFrame,
    warehouse: Warehouse,
    name: str,
    process_batch: Callable[[DataFrame, str], None],
) -> DataStreamWriter:
    return _build_checkpointed_writer(stream_df, warehouse, name).foreachBatch(
        lambda batch_df, batch_id: process_batch(batch_df, f"batch{batch_id}")
    )


def build_clean_ingest_writer(
    raw_lines_df: DataFrame, warehouse: Warehouse
) -> DataStreamWriter:
    """Build a writer that appends cleaned lines to the clean table, dropping duplicates however late they arrive."""
    table = clean_table(warehouse)

    def process_batch(batch_df: DataFrame, label: str) -> None:
        if not table.is_at(label):
            add_new_lines(table, cleaning.clean(batch_df), label)

    return _build_foreach_batch_writer(
        raw_lines_df, warehouse, CLEAN_TABLE, process_batch
    )


def build_alerts_writer(ledger_df: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Build a writer that appends alerts to a Parquet file sink, whose metadata log excludes failed batches."""
    writer = _build_checkpointed_writer(
        quality.build_irregular_order_alerts(ledger_df), warehouse, ALERTS_TABLE
    )
    return writer.format("parquet").option("path", warehouse.path(ALERTS_TABLE))


def read_alerts(warehouse: Warehouse) -> DataFrame:
    """Read all alerts written by `build_alerts_writer`."""
    return warehouse.spark.read.parquet(warehouse.path(ALERTS_TABLE))


def daily_revenue(ledger_df: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Build a writer that upserts totals per day and country into `DAILY_REVENUE_TABLE`.

    Key cardinality is low enough to retain state indefinitely. Each micro-batch holds the updated totals
    for the affected days, so writing it is idempotent.
    """

    def process_batch(totals_df: DataFrame, label: str) -> None:
        warehouse.table(DAILY_REVENUE_TABLE).upsert(
            totals_df, ["sales_date", "country"], label=label
        )

    return _build_foreach_batch_writer(
        sales.daily_revenue(ledger_df), warehouse, DAILY_REVENUE_TABLE, process_batch
    ).outputMode("update")


def build_customer_rfm_writer(
    ledger_df: DataFrame, warehouse: Warehouse
) -> DataStreamWriter:
    """Build a writer that upserts customer totals into `CUSTOMER_ACTIVITY_TABLE`.

    The state store holds the totals and previously seen orders, so an invoice split across batches is
    counted once. Each micro-batch writes updated totals for its customers without reading the table.
    """
    table = warehouse.table(CUSTOMER_ACTIVITY_TABLE)

    def process_batch(totals_df: DataFrame, label: str) -> None:
        table.upsert(totals_df, _CUSTOMER_KEY, label=label)

    return _build_foreach_batch_writer(
        customers.activity_totals(ledger_df),
        warehouse,
        CUSTOMER_ACTIVITY_TABLE,
        process_batch,
    ).outputMode("update")


def read_current_rfm(warehouse: Warehouse) -> DataFrame:
    """Read the customers written by `build_customer_rfm_writer`, with recency and churn as of the latest line.

    Both can change for every customer in every micro-batch, so they are computed on read rather than stored.
    """
    activity_df = warehouse.read(CUSTOMER_ACTIVITY_TABLE)
    buyers_df = cleaning.exclude_guests(activity_df).filter(col("frequency") > 0)
    return customers.with_recency(
        buyers_df, as_of=customers.latest_time(activity_df, "last_purchase_date")
    )


def activity_spells(ledger_df: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Build a writer that merges new activity into each affected customer's spells and replaces all their rows."""
    table = warehouse.table(ACTIVITY_SPELLS_TABLE, bucket_by="customer_id")

    def process_batch(batch_df: DataFrame, label: str) -> None:
        if not table.is_at(label):
            merged_df = spells.merge_spells(
                table.with_stored(spells.build_partial_spells(batch_df), _CUSTOMER_KEY)
            )
            table.upsert(merged_df, _CUSTOMER_KEY, label=label)

    return _build_foreach_batch_writer(
        ledger_df, warehouse, ACTIVITY_SPELLS_TABLE, process_batch
    )


def read_current_spells(warehouse: Warehouse) -> DataFrame:
    """The registered customers' spells that `activity_spells` keeps. Guests only move the clock on."""
    spells_df = warehouse.read(ACTIVITY_SPELLS_TABLE)
    return spells.with_churn_flag(
        cleaning.exclude_guests(spells_df),
        as_of=customers.latest_time(spells_df, "spell_end"),
    )


def build_churn_scoring_writer(
    uploads_df: DataFrame,
    dictionary: CategoryDictionary,
    model: TreeEnsemble | Release,
    warehouse: Warehouse,
    threshold: float = thresholds.AT_RISK_THRESHOLD,
) -> DataStreamWriter:
    """Build a writer for `CUSTOMER_SCORES_TABLE` that rescores each batch's customers from stored invoice totals."""
    quarantine_table = warehouse.table("unusable_uploads")
    scores_table = warehouse.table(CUSTOMER_SCORES_TABLE)
    history_table = warehouse.table("upload_history", bucket_by="customer_id")

    def quarantine_invalid_rows(batch_df: DataFrame, label: str) -> None:
        if not quarantine_table.is_at(label):
            quarantine_table.append(uploads.unusable_uploads(batch_df), label=label)

    def rescore(batch_df: DataFrame, label: str) -> None:
        totals_df = materialize(
            visits.aggregate_by_invoice(
                uploads.compute_upload_measures(batch_df, dictionary, max_columns=0)
            )
        )
        if not history_table.is_at(label):
            history_table.append(totals_df, label=label)
        if not scores_table.is_at(label):
            features_df = uploads.compute_latest_features(
                history_table.read_matching(totals_df.select(_CUSTOMER_KEY).distinct())
            )
            scored_df = model.score(features_df).drop(*LEAN_FEATURES)
            scores_table.upsert(
                thresholds.flag_at_risk(scored_df, threshold),
                _CUSTOMER_KEY,
                label=label,
            )

    def process_batch(batch_df: DataFrame, label: str) -> None:
        run_concurrently(
            warehouse.spark,
            [
                partial(step, batch_df, label)
                for step in (quarantine_invalid_rows, rescore)
            ],
        )

    return _build_foreach_batch_writer(
        uploads_df, warehouse, CUSTOMER_SCORES_TABLE, process_batch
    )
