"""Test that splits and samples are correctly sized, unbiased, and independent of partitioning and row order."""

from math import sqrt

import pytest
from pyspark.sql.functions import col, count_if, desc, explode, lit, sequence

from ledgerlens.operators import splits
from ledgerlens.plans import features
from tests.comparing import (
    assert_rows_equal,
    run_reference_sql,
    to_sorted_rows,
    run_sql,
)
from tests.made_up import make_df


@pytest.mark.parametrize("partitions", [1, 7])
def test_stratified_split_holds_out_rounded_20_percent_per_label(spark, partitions):
    expected_test_counts = {1: 0, 2: 0, 3: 1, 7: 1, 8: 2, 200_003: 40_001}
    labels_df = make_df(spark, [(size,) for size in expected_test_counts], "size int")
    input_df = labels_df.withColumn("n", explode(sequence(lit(1), "size"))).repartition(
        partitions
    )
    split_df = splits.stratified_split(input_df, ["size", "n"], "size")
    assert_rows_equal(
        split_df.groupBy("size").agg(count_if("is_test")), expected_test_counts.items()
    )


def test_splits_and_samples_depend_on_seed_but_not_partitioning(spark):
    input_df = spark.range(3000).withColumn("label", col("id") % 2)
    shuffled_df = input_df.repartition(5).sortWithinPartitions(desc("id"))
    samplers = [
        lambda df, seed: splits.random_split(df, ["id"], seed=seed),
        lambda df, seed: splits.stratified_split(df, ["id"], "label", seed=seed),
        lambda df, seed: splits.sample_rows(df, ["id"], 50, seed=seed),
    ]
    for sampler in samplers:
        assert (
            to_sorted_rows(sampler(input_df, 42))
            == to_sorted_rows(sampler(shuffled_df, 42))
            != to_sorted_rows(sampler(input_df, 43))
        )


def test_sample_draws_from_both_train_and_test_sets(spark):
    split_df = splits.random_split(spark.range(20_000), ["id"])
    sample_pdf = splits.sample_rows(split_df, ["id"], 1000).toPandas()
    assert sample_pdf.id.nunique() == 1000
    assert abs(sample_pdf.is_test.sum() - 200) < 2 * sqrt(1000)
    assert splits.sample_rows(split_df.where("id < 9"), ["id"], 1000).count() == 9


def test_holdout_split_is_grouped_by_customer_and_unbiased(
    spark, medium_data, warehouse
):
    result_df = features.customer_holdout_split(spark, medium_data, warehouse.root)
    line_counts_sql = "SELECT customer_id, count(*) FROM ledger_export WHERE customer_id <> 'Guest' GROUP BY ALL"
    assert_rows_equal(
        result_df.drop("is_test"), to_sorted_rows(run_sql(line_counts_sql, medium_data))
    )
    for table_name, predicate in [
        ("training_lines", "NOT is_test"),
        ("test_lines", "is_test"),
    ]:
        assert_rows_equal(
            warehouse.read(table_name).groupBy("customer_id").count(),
            to_sorted_rows(result_df.where(predicate).drop("is_test")),
        )

    customers_pdf = result_df.toPandas()
    for sort_col in ("customer_id", "line_count"):
        is_test = customers_pdf.sort_values(sort_col).is_test
        for subset in (
            is_test,
            is_test[: len(is_test) // 2],
            is_test[len(is_test) // 2 :],
        ):
            assert abs(subset.sum() - len(subset) / 5) <= 2 * sqrt(len(subset))


def test_class_weights_balance_training_set(spark, odd_data):
    result_df = features.stratified_weighted_split(spark, odd_data)
    labelled_df = result_df.drop("is_test", "class_weight")
    assert_rows_equal(
        labelled_df,
        to_sorted_rows(
            run_reference_sql("churn_feature_table", odd_data).select(
                labelled_df.columns
            )
        ),
    )

    lines_pdf = result_df.toPandas()
    per_label = lines_pdf.groupby("churn_label")
    assert list(per_label.is_test.sum()) == [
        round(size / 5) for size in per_label.size()
    ]
    assert set(lines_pdf[lines_pdf.churn_label == 0].class_weight) == {1.0}
    retained_weight, churned_weight = (
        lines_pdf[~lines_pdf.is_test].groupby("churn_label").class_weight.sum()
    )
    assert churned_weight == pytest.approx(retained_weight)
