"""Spark session defaults tuned for these jobs. They do not affect results, so any session can be used."""

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    # Text cleaning and feature windows are CPU-intensive, so even small inputs benefit from more tasks.
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # Clean up checkpoints: they hold entire tables, and streams create new ones in every micro-batch.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing the Python call site of every column takes longer than building the columns.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def session_builder(app_name: str = "ledgerlens") -> SparkSession.Builder:
    """Return a builder with `DEFAULT_SPARK_CONF`. Master, memory and shuffle partitions are left to the cluster."""
    return SparkSession.builder.appName(app_name).config(map=DEFAULT_SPARK_CONF)
