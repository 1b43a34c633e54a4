"""Test that binned gradient boosting, used for large training sets, produces the same model as MLlib."""

import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql.functions import lit, nullif

from ledgerlens.models import training
from ledgerlens.runtime import setting
from tests.comparing import assert_rows_equal, to_sorted_rows

FEATURES = ["few", "many", "sparse", "constant"]


def make_training_df(spark, num_rows: int):
    """Build synthetic training data in which a third of the distinct examples appear twice."""
    return (
        spark.range(num_rows)
        .selectExpr("id", "int(id * 0.75) AS n")
        .selectExpr(
            "id",
            "n % 13 AS few",
            "sin(n) AS many",
            "if(n % 3 = 0, tan(n), 0) AS sparse",
            "0 AS constant",
            "int(n % 13 + 4 * sin(n) + 6 * cos(7 * n) > 11) AS y",
        )
    )


def train_binned(spark, monkeypatch, train_df, **train_params):
    monkeypatch.setattr(
        GBTClassifier, "fit", lambda *_: pytest.fail("The rows were not binned.")
    )
    with setting(spark, training.BINNED_BOOSTING_ROWS, 1):
        return training.train_boosted(train_df, FEATURES, "y", **train_params)


def test_binned_boosting_on_single_class_builds_root_only_trees(spark, monkeypatch):
    train_df = make_training_df(spark, 100).withColumn("y", lit(0))
    expected = to_sorted_rows(
        training.score(
            training.train_boosted(train_df, FEATURES, "y", trees=3), train_df
        )
    )
    model = train_binned(spark, monkeypatch, train_df, trees=3)
    assert model.stages[-1].totalNumNodes == 3
    assert_rows_equal(training.score(model, train_df), expected)


def test_binned_boosting_rejects_null_features_without_assembling_vectors(
    spark, monkeypatch
):
    monkeypatch.setattr(
        VectorAssembler,
        "transform",
        lambda *_: pytest.fail("The features were packed."),
    )
    train_df = make_training_df(spark, 100).withColumn("many", nullif("id", lit(7)))
    with pytest.raises(Exception, match="Features must be finite"):
        train_binned(spark, monkeypatch, train_df, trees=1)
