"""Jobs that train churn models, evaluate them on a test set and save the models and metrics."""

from collections.abc import Sequence
from functools import partial, reduce
from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count_if, lit

from ledgerlens.models import recipes, releases, training, trees
from ledgerlens.models.recipes import Recipe
from ledgerlens.operators import customers, evaluation, features, splits, thresholds
from ledgerlens.operators.evaluation import LABEL_COL, SCORE_COL
from ledgerlens.operators.visits import LINE_KEY
from ledgerlens.plans.features import point_in_time_features, store_feature_table
from ledgerlens.plans.stages import Run
from ledgerlens.runtime import run_concurrently, materialize
from ledgerlens.sources.tables import read_category_dictionary, read_ledger
from ledgerlens.sources.warehouse import Warehouse


class TrainingResult(NamedTuple):
    """A saved model with its stored scores, test-set `compute_threshold_curve` output and decision threshold."""

    model: PipelineModel
    scored: DataFrame
    curve: DataFrame
    threshold: float


def split_feature_table(feature_table: DataFrame) -> DataFrame:
    """Build the stratified train/test split shared by all line-level models."""
    return splits.stratified_split(
        feature_table.withColumn(LABEL_COL, col(LABEL_COL).cast("int")),
        LINE_KEY,
        LABEL_COL,
    )


def _build_model_card(recipe: Recipe, result: TrainingResult) -> DataFrame:
    is_test = col("is_test")
    is_positive = col(LABEL_COL) == 1
    is_flagged = col("at_risk") == 1
    is_labelled = col(LABEL_COL).isNotNull()
    return result.scored.agg(
        lit(recipe.name).alias("model_name"),
        lit(len(recipe.features)).alias("feature_count"),
        count_if(~is_test & is_labelled).alias("train_rows"),
        count_if(is_test & is_labelled).alias("test_rows"),
        count_if(is_test & is_positive).alias("test_positives"),
        evaluation.compute_roc_auc(result.curve)
        .select("roc_auc")
        .scalar()
        .alias("roc_auc"),
        lit(result.threshold).alias("threshold"),
        count_if(is_test & is_flagged & is_positive).alias("true_positives"),
        count_if(is_test & is_flagged & ~is_positive).alias("false_positives"),
        avg("at_risk").alias("flagged_share"),
    )


def train_and_store(
    recipe: Recipe, split: DataFrame, warehouse: Warehouse
) -> TrainingResult:
    """Train on the labelled training rows, then score and flag all rows with the saved model.

    Writes ``model``, ``scores`` and ``model_card``, which holds the threshold and the test metrics.
    """
    fitted_model = recipe.train(
        splits.filter_train_rows(split).dropna(subset=LABEL_COL)
    )
    model = training.save_model(fitted_model, warehouse.output("model"))
    scored_df = materialize(recipe.score(model, split).drop(*features.FEATURES))
    curve = evaluation.compute_threshold_curve(
        evaluation.filter_labelled_scores(splits.filter_test_rows(scored_df))
    )
    threshold = recipe.pick_threshold(scored_df, curve)

    flagged_df = thresholds.flag_at_risk(
        scored_df.withColumn("threshold", lit(threshold)), threshold
    )
    result = TrainingResult(
        model, warehouse.store("scores", flagged_df), curve, threshold
    )
    warehouse.report("model_card", _build_model_card(recipe, result))
    return result


def release_model(recipe: Recipe, split: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Run `train_and_store`, write the class metrics and exported trees, and publish the release for scoring."""
    result = train_and_store(recipe, split, warehouse)
    warehouse.report(
        "class_metrics",
        evaluation.compute_class_metrics(splits.filter_test_rows(result.scored), 0.5),
    )
    warehouse.store("deployed_trees", trees.export_trees(warehouse.spark, result.model))
    releases.publish_release(
        releases.Release(result.model, result.threshold), warehouse
    )
    return result.scored


def train_and_store_forest(rfm: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Train a random forest on 80% of customers, and save the model, all scores and the test metrics."""
    split = warehouse.store("customers", splits.random_split(rfm, ["customer_id"]))
    fitted_model = training.train_random_forest(
        splits.filter_train_rows(split), customers.RFM_FEATURES, "churn"
    )
    model = training.save_model(fitted_model, warehouse.output("model"))
    predicted_label = (col(SCORE_COL) > 0.5).cast("int")
    scored_df = warehouse.store(
        "scores", training.score(model, split).withColumn("predicted", predicted_label)
    )

    test_df = splits.filter_test_rows(scored_df).withColumnRenamed("churn", LABEL_COL)
    predictions = test_df.withColumn(SCORE_COL, col("predicted"))
    curve = evaluation.compute_threshold_curve(test_df)
    run_concurrently(
        warehouse.spark,
        [
            partial(
                warehouse.report,
                "confusion_counts",
                evaluation.compute_confusion_counts(predictions),
            ),
            partial(
                warehouse.report,
                "class_metrics",
                evaluation.compute_class_metrics(predictions),
            ),
            partial(warehouse.report, "roc_area", evaluation.compute_roc_auc(curve)),
            partial(warehouse.store, "roc_points", evaluation.compute_roc_curve(curve)),
        ],
    )
    return scored_df


def _store_and_split_feature_table(
    spark: SparkSession, data_dir: str, warehouse: Warehouse
) -> DataFrame:
    return split_feature_table(
        store_feature_table(
            read_ledger(spark, data_dir),
            read_category_dictionary(spark, data_dir),
            warehouse,
        )
    )


def rfm_churn_forest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a random forest that classifies customers as churned or active from their RFM features.

    The label is a threshold on recency (target leakage), so near-perfect metrics only validate the
    pipeline. For forecasting performance, see `churn_forecast_backtest`.
    """
    warehouse = Warehouse.for_job(spark, output_dir, "rfm_churn_forest")
    return train_and_store_forest(
        customers.rfm(read_ledger(spark, data_dir)), warehouse
    )


def churn_forecast_backtest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backtest whether RFM features as of 180 days before the end of the data predict subsequent churn."""
    warehouse = Warehouse.for_job(spark, output_dir, "churn_forecast_backtest")
    rfm_at_cutoff = customers.rfm_before_cutoff(read_ledger(spark, data_dir))
    return train_and_store_forest(rfm_at_cutoff, warehouse).drop("predicted")


def logistic_churn_baseline(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score every line with a logistic regression, the baseline for the boosted models."""
    warehouse = Warehouse.for_job(spark, output_dir, "logistic_churn_baseline")
    result = train_and_store(
        recipes.LOGISTIC,
        _store_and_split_feature_table(spark, data_dir, warehouse),
        warehouse,
    )
    return result.scored.drop("threshold", "at_risk")


def boosted_churn_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    recipe: Recipe = recipes.BOOSTED,
) -> DataFrame:
    """Score every line with 100 boosted trees, and flag scores of at least 0.6."""
    warehouse = Warehouse.for_job(spark, output_dir, "boosted_churn_scores")
    result = train_and_store(
        recipe, _store_and_split_feature_table(spark, data_dir, warehouse), warehouse
    )
    return result.scored.drop("threshold")


def weighted_boosted_churn(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    recipe: Recipe = recipes.WEIGHTED,
) -> DataFrame:
    """Train class-weighted boosted trees, and flag lines at a threshold targeting a test recall of 0.5.

    Also reports the class weight, the class metrics at 0.6 and the lowest threshold that meets the minimum
    precision and recall.
    """
    warehouse = Warehouse.for_job(spark, output_dir, "weighted_boosted_churn")
    result = train_and_store(
        recipe, _store_and_split_feature_table(spark, data_dir, warehouse), warehouse
    )
    test_df = splits.filter_test_rows(result.scored)
    reports = {
        "class_weight": splits.compute_positive_class_weight(
            splits.filter_train_rows(result.scored), LABEL_COL
        ),
        "class_metrics": evaluation.compute_class_metrics(
            test_df, thresholds.AT_RISK_THRESHOLD
        ),
        "first_feasible_threshold": thresholds.find_lowest_feasible_threshold(
            result.curve
        ),
    }
    run_concurrently(
        spark,
        [
            partial(warehouse.report, name, report_df)
            for name, report_df in reports.items()
        ],
    )
    return result.scored


def tuned_boosted_churn(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    recipe: Recipe = recipes.TUNED,
) -> DataFrame:
    """Train 500 boosted trees with a low learning rate, and flag lines at the best-F1 threshold.

    The threshold is subject to the minimum precision and recall. Also writes the test-set precision-recall
    curve, for selecting a different threshold manually.
    """
    warehouse = Warehouse.for_job(spark, output_dir, "tuned_boosted_churn")
    result = train_and_store(
        recipe, _store_and_split_feature_table(spark, data_dir, warehouse), warehouse
    )
    warehouse.store(
        "precision_recall_points",
        evaluation.compute_precision_recall_curve(result.curve),
    )
    return result.scored


def lean_churn_release(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    recipe: Recipe = recipes.LEAN,
) -> DataFrame:
    """Train and release a model on the six reliable features, and flag the top 5% of lines by risk."""
    warehouse = Warehouse.for_job(spark, output_dir, "lean_churn_release")
    return release_model(
        recipe, _store_and_split_feature_table(spark, data_dir, warehouse), warehouse
    )


def boosted_model_explanation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    recipe: Recipe = recipes.BOOSTED,
    sample_size: int = 1000,
) -> DataFrame:
    """Train the boosted model and compute feature attributions for ``sample_size`` random lines."""
    warehouse = Warehouse.for_job(spark, output_dir, "boosted_model_explanation")
    split = _store_and_split_feature_table(spark, data_dir, warehouse)
    model = recipe.train(splits.filter_train_rows(split))
    sample = splits.sample_rows(
        split.select(*LINE_KEY, *recipe.features), LINE_KEY, sample_size
    )
    ensemble = trees.TreeEnsemble(trees.export_trees(spark, model), recipe.features)
    attributions = ensemble.explain(training.score(model, sample)).select(
        *LINE_KEY,
        "feature_name",
        "feature_value",
        "contribution",
        "base_value",
        SCORE_COL,
    )
    stored_df = warehouse.store("attributions", attributions)
    warehouse.report("feature_ranking", trees.attribution_summary(stored_df))
    return stored_df


def visit_churn_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    recipe: Recipe = recipes.PER_VISIT,
) -> DataFrame:
    """Train on point-in-time visit features, test on unseen customers, and also score unlabelled visits."""
    warehouse = Warehouse.for_job(spark, output_dir, "visit_churn_model")
    split = splits.random_split(
        point_in_time_features(spark, data_dir, warehouse.root), ["customer_id"]
    )
    return train_and_store(recipe, split, warehouse).scored.drop("threshold")


def churn_model_comparison(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    study: Sequence[Recipe] = recipes.STUDY,
) -> DataFrame:
    """Train the five line-level models on a shared split and compare them on the same test set.

    Each model's scores and threshold are written to its own directory. Models are trained concurrently because
    a single fit mostly idles between short Spark jobs. A restart trains only the models that had not finished.
    """
    warehouse = Warehouse.for_job(spark, output_dir, "churn_model_comparison")
    run = Run(spark, data_dir, ["ledger_export", "category_keywords"], warehouse)
    run.stage(
        "split",
        lambda: warehouse.store(
            "split", _store_and_split_feature_table(spark, data_dir, warehouse)
        ),
    )
    split = warehouse.read("split")

    def train_and_read_model_card(recipe: Recipe) -> DataFrame:
        model_warehouse = warehouse.section(recipe.name)
        run.stage(
            recipe.name,
            partial(train_and_store, recipe, split, model_warehouse),
            settings=recipe.settings(),
        )
        return model_warehouse.read("model_card").drop("flagged_share")

    return reduce(
        DataFrame.unionByName,
        run_concurrently(
            spark, [partial(train_and_read_model_card, recipe) for recipe in study]
        ),
    )
