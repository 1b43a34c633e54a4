"""Training corpus pipeline: filter toxic text, deduplicate, decontaminate, mask PII and mix sources.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` contains the ``documents``, ``labels`` and
``benchmark`` tables. All stages process the full text, return empty output for empty input, and preserve
extra columns and their nulls, even if their names collide with an operator's output columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from ledgerlens.llm.batches import persist_as_table
from ledgerlens.llm.decontamination import drop_contaminated
from ledgerlens.llm.jobs import TRAINING_MIX, toxicity_model
from ledgerlens.llm.mixing import mix_sources
from ledgerlens.llm.near_duplicates import drop_near_duplicates
from ledgerlens.llm.personal_data import mask_personal_data
from ledgerlens.llm.tables import read_text_table
from ledgerlens.llm.toxicity import drop_toxic


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on ``docs`` and the labels. Null, empty and duplicate
    texts are scored normally. If there are no toxic labels, all rows are kept.
    """
    return drop_toxic(docs, toxicity_model(spark, docs, sf_dir))


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (five-word shingles, similarity threshold 0.8).

    Duplicate rows are reduced to one. Null and empty texts are never clustered and are all kept.
    """
    return drop_near_duplicates(docs)


def without_benchmark_text(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with at least 5% benchmark overlap. Null and empty texts are kept."""
    return drop_contaminated(docs, read_text_table(spark, sf_dir, "benchmark"))


def with_personal_data_masked(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars``. All rows are kept, and null text stays null."""
    return mask_personal_data(docs).withColumn("n_chars", length("text").cast("long"))


def training_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the sampled rows once per pass, adding or overwriting ``mix_pass`` and ``mix_position``.

    Texts with no words are excluded, null counts as a separate source, and duplicate rows are sampled together.
    """
    return mix_sources(docs, TRAINING_MIX)


STAGES = [
    ("toxicity", without_toxic),
    ("near_duplicates", without_near_duplicates),
    ("decontamination", without_benchmark_text),
    ("personal_data", with_personal_data_masked),
    ("mixing", training_mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run `STAGES` on ``documents``, materialising each stage's output as Parquet for the next to read."""
    docs = read_text_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = persist_as_table(stage(spark, docs, sf_dir), name)
    return docs
