"""Jobs that turn the registered customers' lines into labels, features and training splits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, count

from ledgerlens.errors import DataQualityError
from ledgerlens.operators import cleaning, features, splits, timeline, visits
from ledgerlens.operators.categories import CategoryDictionary
from ledgerlens.operators.evaluation import LABEL_COL
from ledgerlens.operators.visits import LINE_KEY, VISIT_KEY
from ledgerlens.runtime import materialize
from ledgerlens.sources.tables import read_category_dictionary, read_ledger
from ledgerlens.sources.warehouse import Warehouse

FEATURE_TABLE = "churn_features"


def _read_registered_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.exclude_guests(read_ledger(spark, data_dir))


def _load_line_measures(
    spark: SparkSession, data_dir: str, dictionary: CategoryDictionary | None = None
) -> DataFrame:
    return visits.compute_line_measures(
        _read_registered_lines(spark, data_dir), dictionary
    )


def store_feature_table(
    ledger: DataFrame, dictionary: CategoryDictionary, warehouse: Warehouse
) -> DataFrame:
    """Overwrite the feature table, validating labels and reporting missing values before imputation."""
    visit_features = materialize(
        features.build_labelled_visit_features(ledger, dictionary)
    )
    profile = features.feature_profile(
        visit_features, [LABEL_COL, *features.FEATURES]
    ).toArrow()
    if unlabelled_count := profile["missing_rows"][0].as_py():
        raise DataQualityError(f"{unlabelled_count} lines have no label.")
    warehouse.report(
        "feature_profile", ledger.sparkSession.createDataFrame(profile[1:]).coalesce(1)
    )
    return warehouse.store(FEATURE_TABLE, features.churn_feature_table(visit_features))


def registered_line_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each registered line into the purchase and return amounts used to build features."""
    lines = _read_registered_lines(spark, data_dir).drop(
        "is_adjustment", "is_zero_price", "has_suspicious_description"
    )
    return cleaning.split_line_amounts(lines)


def customer_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number each registered customer's lines in time order, with tenure and the gap to the line before."""
    return timeline.build_customer_timeline(_read_registered_lines(spark, data_dir))


def next_purchase_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each registered line as churn unless the customer's next line follows within 90 days."""
    return timeline.build_next_purchase_labels(_read_registered_lines(spark, data_dir))


def visit_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each visit by its first line and by the next visit, exposing churn the first-line label misses."""
    return visits.visit_labels(_read_registered_lines(spark, data_dir))


def purchase_interval_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how regularly each registered customer buys, from line to line and from visit to visit."""
    return visits.compute_purchase_interval_stats(
        _read_registered_lines(spark, data_dir)
    )


def visit_category_quantities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the units purchased per visit into one column per category."""
    return visits.aggregate_visit_category_quantities(
        _read_registered_lines(spark, data_dir),
        read_category_dictionary(spark, data_dir),
    )


def rolling_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute orders, units, spend and per-order averages over the 90 days before each visit."""
    rolling_features = features.compute_rolling_features(
        _load_line_measures(spark, data_dir)
    )
    return rolling_features.select(
        *VISIT_KEY, "orders_90d", "units_90d", "spend_90d", *features.ORDER_FEATURES
    )


def rolling_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute line and unit return rates over the 90 days before each visit."""
    rolling_features = features.compute_rolling_features(
        _load_line_measures(spark, data_dir).drop("invoice")
    )
    return rolling_features.select(*VISIT_KEY, *features.RETURN_FEATURES)


def rolling_category_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the purchased category count and top category share over the 90 days before each visit."""
    rolling_features = features.compute_rolling_features(
        _load_line_measures(
            spark, data_dir, read_category_dictionary(spark, data_dir)
        ).drop("invoice")
    )
    return rolling_features.select(*VISIT_KEY, *features.CATEGORY_FEATURES)


def rolling_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the relative change in 90-day spend and orders between consecutive lines."""
    rolling_features = features.compute_rolling_features(
        _load_line_measures(spark, data_dir)
    )
    return features.explode_features_to_lines(
        features.with_trends(rolling_features)
    ).select(*LINE_KEY, *features.TREND_FEATURES)


def feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each feature's line-level missing count and value range, to guide feature selection."""
    visit_features = features.build_labelled_visit_features(
        read_ledger(spark, data_dir), read_category_dictionary(spark, data_dir)
    )
    return features.feature_profile(visit_features).drop("infinite_rows")


def churn_feature_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build, validate and write the feature table: ten features and the 90-day label per registered line."""
    warehouse = Warehouse.for_job(spark, output_dir, "churn_feature_table")
    return store_feature_table(
        read_ledger(spark, data_dir),
        read_category_dictionary(spark, data_dir),
        warehouse,
    )


def point_in_time_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build and write a leakage-free, visit-level feature table, leaving right-censored visits unlabelled."""
    warehouse = Warehouse.for_job(spark, output_dir, "point_in_time_features")
    feature_table = features.point_in_time_features(
        read_ledger(spark, data_dir), read_category_dictionary(spark, data_dir)
    )
    return warehouse.store("point_in_time_features", feature_table)


def customer_holdout_split(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Hold out all lines of a random 20% of customers, so that models are tested on unseen customers.

    Writes the train and test lines, and returns each customer's split assignment and line count.
    """
    warehouse = Warehouse.for_job(spark, output_dir, "customer_holdout_split")
    lines = splits.random_split(
        _read_registered_lines(spark, data_dir), ["customer_id"]
    )
    warehouse.store_all(
        {
            "training_lines": splits.filter_train_rows(lines),
            "test_lines": splits.filter_test_rows(lines),
        }
    )
    return lines.groupBy("customer_id").agg(
        count("*").alias("line_count"), bool_or("is_test").alias("is_test")
    )


def stratified_weighted_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out exactly 20% of the lines per label, and add class weights to balance the minority churn class."""
    lines = materialize(
        visits.build_line_labels(_read_registered_lines(spark, data_dir))
    )
    return splits.with_class_weights(
        splits.stratified_split(lines, LINE_KEY, LABEL_COL), LABEL_COL
    )
