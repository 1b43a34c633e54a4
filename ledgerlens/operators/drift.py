"""Feature drift detection between a model's training data and its current inputs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    ln,
    size,
    when,
    zeroifnull,
)

from ledgerlens.functions.numbers import safe_divide
from ledgerlens.operators.ranking import compute_value_ranks

PSI_DRIFT_THRESHOLD = 0.25
MIN_BIN_SHARE = 0.0001

_FEATURE_COL = "feature_name"
_DATASETS = ("training", "upload")


def _unpivot_finite_values(
    df: DataFrame, features: Sequence[str], dataset: str
) -> DataFrame:
    values = df.unpivot([], list(features), _FEATURE_COL, "value").withColumn(
        "side", lit(dataset)
    )
    return values.filter(F.abs("value") < float("inf"))


def _compute_bin_edges(values: DataFrame, num_bins: int) -> DataFrame:
    """Return each feature's bin edges: the distinct values at ranks ``ceil(k * n / num_bins)``, ``0 < k < num_bins``."""

    def count_cut_points(rank_col: str) -> Column:
        return least(
            call_function("div", col(rank_col) * num_bins, col("total_rows")),
            lit(num_bins - 1),
        )

    edges = compute_value_ranks(values, "value", [_FEATURE_COL]).filter(
        count_cut_points("rows_up_to") > count_cut_points("rows_below")
    )
    return edges.groupBy(_FEATURE_COL).agg(collect_list("value").alias("edges"))


def compute_feature_drift(
    training: DataFrame,
    uploads: DataFrame,
    features: Sequence[str],
    num_bins: int = 10,
    threshold: float = PSI_DRIFT_THRESHOLD,
) -> DataFrame:
    """Compute each feature's count and mean per dataset, population stability index ``psi`` and ``drifted`` flag.

    Bin edges are quantiles of the training values. Non-finite values are ignored, and ``psi`` is null if either
    dataset has no values for a feature. The broadcast and window hold at most ``num_bins`` entries per feature.
    """
    training_values = _unpivot_finite_values(training, features, "training")
    all_values = training_values.union(
        _unpivot_finite_values(uploads, features, "upload")
    )
    bin_number = size(F.filter("edges", lambda edge: edge < col("value")))
    value_by_dataset = {
        dataset: when(col("side") == dataset, col("value")) for dataset in _DATASETS
    }
    binned = (
        all_values.join(
            broadcast(_compute_bin_edges(training_values, num_bins)),
            _FEATURE_COL,
            "left",
        )
        .groupBy(_FEATURE_COL, bin_number.alias("bin"))
        .agg(
            *(
                count(value).alias(dataset)
                for dataset, value in value_by_dataset.items()
            ),
            *(
                F.sum(value).alias(f"{dataset}_sum")
                for dataset, value in value_by_dataset.items()
            ),
        )
    )
    expected_share, actual_share = (
        greatest(
            safe_divide(
                col(dataset), F.sum(dataset).over(Window.partitionBy(_FEATURE_COL))
            ),
            lit(MIN_BIN_SHARE),
        )
        for dataset in _DATASETS
    )
    all_features = training.sparkSession.range(1).select(
        explode(lit(list(features))).alias(_FEATURE_COL)
    )
    return (
        binned.withColumn(
            "psi", (actual_share - expected_share) * ln(actual_share / expected_share)
        )
        .unionByName(all_features, allowMissingColumns=True)
        .groupBy(_FEATURE_COL)
        .agg(
            *(
                zeroifnull(F.sum(dataset)).alias(f"{dataset}_count")
                for dataset in _DATASETS
            ),
            *(
                safe_divide(F.sum(f"{dataset}_sum"), F.sum(dataset)).alias(
                    f"{dataset}_mean"
                )
                for dataset in _DATASETS
            ),
            when((F.sum("training") > 0) & (F.sum("upload") > 0), F.sum("psi")).alias(
                "psi"
            ),
        )
        .withColumn("drifted", col("psi") > threshold)
    )
