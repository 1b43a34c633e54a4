"""Test that boosting uses few partitions, since it incurs per-task overhead ten times per tree."""

from pyspark.ml.classification import GBTClassifier

from ledgerlens.models import training


def test_boosting_trains_on_all_rows_in_few_partitions(spark, monkeypatch):
    monkeypatch.setattr(
        GBTClassifier, "fit", lambda _, df: (df.count(), df.rdd.getNumPartitions())
    )
    train_df = spark.range(200_000).selectExpr("id AS a", "int(id % 2) AS y")
    assert training.train_boosted(train_df, ["a"], "y").stages[-1] == (200_000, 6)


def test_boosting_task_count_scales_with_row_count():
    row_counts = 1, 50_000, 5_000_000, 20_000_000, 400_000_000
    assert [training.boosting_tasks(row_count) for row_count in row_counts] == [
        1,
        5,
        12,
        23,
        200,
    ]
