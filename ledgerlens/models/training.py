"""Train, save and apply MLlib churn classifiers.

Training functions take an explicit feature list to prevent keys, labels or previous scores from leaking
into a model. Each returns a pipeline that accepts the unassembled feature columns.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.ml import Estimator, PipelineModel
from pyspark.ml.classification import (
    GBTClassifier,
    LogisticRegression,
    RandomForestClassifier,
)
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, when, xxhash64

from ledgerlens.errors import ModelError
from ledgerlens.models import boosting
from ledgerlens.operators.evaluation import LABEL_COL, SCORE_COL
from ledgerlens.operators.splits import (
    SEED,
    compute_positive_class_weight,
    sample_and_reweight,
)
from ledgerlens.runtime import broadcast_if_small, materialize
from ledgerlens.sources.warehouse import Output

WEIGHT_COLUMN = "weight"
BINNED_BOOSTING_ROWS = "spark.ledgerlens.binnedBoostingRows"

_MAX_ROWS_PER_TASK = 2_000_000
_BASE_TASK_COUNT = 6
# Declare both classes so that a random forest trained on only one still outputs a churn probability.
_BINARY_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": 2}}


def build_assembler(features: Sequence[str]) -> VectorAssembler:
    """Build the pipeline stage that assembles feature columns into an MLlib feature vector."""
    return VectorAssembler(inputCols=list(features), outputCol="features")


def deduplicate_with_weights(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Deduplicate on ``columns``, storing each row's occurrence count in `WEIGHT_COLUMN`.

    Line items from the same visit usually share features, so training scans far fewer rows for the same loss.
    """
    return df.groupBy(*columns).agg(count("*").cast("double").alias(WEIGHT_COLUMN))


def fitting_tasks(row_count: int) -> int:
    """Return a task count that balances scheduling overhead and rows per task, as training runs many short jobs."""
    return math.ceil(max(math.sqrt(row_count) / 50, row_count / _MAX_ROWS_PER_TASK))


def boosting_tasks(row_count: int) -> int:
    """Return the task count for boosting: about a quarter of `fitting_tasks` beyond a small base count.

    Boosting uses fewer tasks because each one caches new residuals and sends its histograms for every tree.
    """
    reduced_task_count = math.ceil(
        max(math.sqrt(row_count) / 200, row_count / _MAX_ROWS_PER_TASK)
    )
    return max(min(fitting_tasks(row_count), _BASE_TASK_COUNT), reduced_task_count)


def _partition_deterministically(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    max_rows: int | None,
    num_partitions_fn: Callable[[int], int],
) -> tuple[DataFrame, int]:
    """Return the rows of `prepare_training_data` before vector assembly, along with the row count."""
    df = materialize(df)
    row_count = df.count()
    if max_rows and row_count > max_rows:
        df = materialize(
            sample_and_reweight(df, features, label, WEIGHT_COLUMN, max_rows)
        )
        row_count = df.count()
    if not row_count:
        raise ModelError("There are no rows to learn from.")
    return (
        df.repartition(num_partitions_fn(row_count), *df.columns).sortWithinPartitions(
            *df.columns
        ),
        row_count,
    )


def _with_feature_vectors(df: DataFrame, features: Sequence[str]) -> DataFrame:
    return materialize(build_assembler(features).transform(df).drop(*features))


def prepare_training_data(
    df: DataFrame,
    features: Sequence[str],
    label: str = LABEL_COL,
    max_rows: int | None = None,
    num_partitions_fn: Callable[[int], int] = fitting_tasks,
) -> DataFrame:
    """Assemble feature vectors and materialize ``df`` with deterministic partitioning and row order.

    MLlib samples per partition, so this makes seeded training reproducible. ``num_partitions_fn`` maps a row
    count to a partition count. Weighted input exceeding ``max_rows`` is downsampled with `sample_and_reweight`.
    """
    return _with_feature_vectors(
        _partition_deterministically(df, features, label, max_rows, num_partitions_fn)[
            0
        ],
        features,
    )


def _fit(
    estimator: Estimator,
    df: DataFrame,
    features: Sequence[str],
    label: str,
    max_rows: int | None = None,
) -> PipelineModel:
    is_gbt = isinstance(estimator, GBTClassifier)
    partitioned_df, row_count = _partition_deterministically(
        df, features, label, max_rows, boosting_tasks if is_gbt else fitting_tasks
    )
    estimator.setLabelCol(label)
    # Both paths produce the same trees. Binned training has more overhead per job but is much cheaper per row.
    if is_gbt and row_count >= int(
        partitioned_df.sparkSession.conf.get(BINNED_BOOSTING_ROWS, "1500000")
    ):
        classifier = boosting.fit_binned(
            estimator, materialize(partitioned_df), features
        )
    else:
        classifier = estimator.fit(_with_feature_vectors(partitioned_df, features))
    return PipelineModel([build_assembler(features), classifier])


def train_logistic(
    train: DataFrame,
    features: Sequence[str],
    label: str = LABEL_COL,
    *,
    max_iterations: int = 1000,
) -> PipelineModel:
    """Train a logistic regression that minimises total log loss plus half the squared L2 norm of the coefficients."""
    # MLlib averages the loss, so the penalty is divided by the row count to match.
    estimator = LogisticRegression(
        maxIter=max_iterations,
        regParam=1 / max(train.count(), 1),
        standardization=False,
        weightCol=WEIGHT_COLUMN,
    )
    return _fit(
        estimator, deduplicate_with_weights(train, [*features, label]), features, label
    )


def train_boosted(
    train: DataFrame,
    features: Sequence[str],
    label: str = LABEL_COL,
    *,
    trees: int = 100,
    learning_rate: float = 0.1,
    depth: int = 5,
    min_leaf_rows: int = 20,
    balanced: bool = False,
    max_fit_rows: int | None = None,
    seed: int = SEED,
) -> PipelineModel:
    """Train gradient-boosted trees. If ``balanced`` is set, both classes get the same total weight.

    Each leaf requires ``min_leaf_rows`` distinct rows to avoid overfitting to individual, heavily weighted
    churners. Every level of every tree scans all distinct rows. If ``max_fit_rows`` is set and exceeded,
    the data is downsampled to about that many rows, preserving the total weight of each class.
    """
    weighted_df = deduplicate_with_weights(train, [*features, label])
    if balanced:
        positive_weight = (
            compute_positive_class_weight(train, label).first().class_weight or 1.0
        )
        class_weight = when(col(label) == 1, positive_weight).otherwise(1.0)
        weighted_df = weighted_df.withColumn(
            WEIGHT_COLUMN, col(WEIGHT_COLUMN) * class_weight
        )
    estimator = GBTClassifier(
        maxIter=trees,
        stepSize=learning_rate,
        maxDepth=depth,
        maxBins=128,
        minInstancesPerNode=min_leaf_rows,
        weightCol=WEIGHT_COLUMN,
        seed=seed,
    )
    return _fit(estimator, weighted_df, features, label, max_fit_rows)


def train_random_forest(
    train: DataFrame,
    features: Sequence[str],
    label: str = LABEL_COL,
    *,
    trees: int = 100,
    depth: int = 8,
    seed: int = SEED,
) -> PipelineModel:
    """Train a random forest. Rows are not deduplicated because each tree draws its own bootstrap sample."""
    estimator = RandomForestClassifier(
        numTrees=trees,
        maxDepth=depth,
        maxBins=128,
        featureSubsetStrategy="sqrt",
        seed=seed,
    )
    # Salt with a hash of the full row to spread customers with identical features across partitions.
    salted_df = train.select(xxhash64(*train.columns).alias("_row"), *features, label)
    return _fit(
        estimator,
        salted_df.withMetadata(label, _BINARY_LABEL_METADATA),
        features,
        label,
    )


def get_feature_columns(model: PipelineModel) -> list[str]:
    """Return the model's input columns in feature vector order."""
    return model.stages[0].getInputCols()


def score(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Add ``churn_risk_score``, the predicted probability of label 1."""
    return model.transform(df).select(
        *df.columns, vector_to_array("probability")[1].alias(SCORE_COL)
    )


def score_distinct(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Run `score` once per distinct feature combination and join the scores back to ``df``.

    Intended for expensive models and persisted input in which most rows share their features.
    """
    features = get_feature_columns(model)
    scores_df = materialize(score(model, df.select(features).distinct()))
    return df.join(broadcast_if_small(scores_df), features).select(
        *df.columns, SCORE_COL
    )


def save_model(model: PipelineModel, output: Output) -> PipelineModel:
    """Publish the model and return a reloaded copy, so callers use exactly what was saved."""
    output.publish(model.save)
    return load_model(output)


def load_model(output: Output) -> PipelineModel:
    """Load the latest model published to ``output``."""
    return PipelineModel.load(output.folders()[-1])
