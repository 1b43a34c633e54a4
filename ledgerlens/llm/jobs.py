"""Jobs that run each text operator on the full tables in a data directory, returning one row per document or page."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    col,
    concat_ws,
    expr,
    octet_length,
    sha2,
    size,
    transform,
    zeroifnull,
)

from ledgerlens.llm.decontamination import find_contamination
from ledgerlens.llm.language_model import score_documents
from ledgerlens.llm.line_quality import assess_lines
from ledgerlens.llm.main_text import extract_main_text
from ledgerlens.llm.mixing import MixConfig, plan_mix
from ledgerlens.llm.near_duplicates import JaccardJoinConfig, find_near_duplicate_groups
from ledgerlens.llm.personal_data import DETECTORS, find_personal_data
from ledgerlens.llm.repeated_passages import remove_repeated_passages
from ledgerlens.llm.tables import assign_fold, repartition_if_small, read_text_table
from ledgerlens.llm.toxicity import ToxicityModel, fit_to_labels, score_toxicity
from ledgerlens.llm.web_archive import WebArchive
from ledgerlens.runtime import new_scratch_path

TRAINING_MIX = MixConfig(weights=(3, 1, 2), budget_share=1.5, max_passes=2)


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_text_table(spark, data_dir, "documents").select("doc_id", "text")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's 13-gram benchmark overlap: matched words, matched items and the longest match."""
    docs = repartition_if_small(_read_documents(spark, data_dir), "doc_id")
    match_spans = expr(
        "transform(matches, m -> named_struct('words', m.end - m.start, 'start', m.start))"
    )
    return find_contamination(
        docs, read_text_table(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
        zeroifnull(array_max(match_spans).words).alias("longest_match"),
        array_max(match_spans).start.alias("longest_match_start"),
    )


def _is_toxicity_holdout() -> Column:
    return assign_fold("doc_id", 5) == 0


def toxicity_model(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> ToxicityModel:
    """Train a toxicity model on 80% of ``docs`` and the labels in ``data_dir``, holding out the rest for testing."""
    is_train = ~_is_toxicity_holdout()
    return fit_to_labels(
        docs.filter(is_train),
        read_text_table(spark, data_dir, "labels").filter(is_train),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with `toxicity_model` and flag those held out from training."""
    docs = _read_documents(spark, data_dir)
    scored_df = score_toxicity(
        repartition_if_small(docs, "doc_id"), toxicity_model(spark, docs, data_dir)
    )
    return scored_df.select(
        "doc_id", _is_toxicity_holdout().alias("held_out"), "score", "predicted"
    )


def line_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, removed line counts per rule, and whether it passes the filter."""
    return assess_lines(
        repartition_if_small(_read_documents(spark, data_dir), "doc_id")
    ).drop("text", "clean_text")


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and edge count (Jaccard threshold 0.9, three-word shingles)."""
    return find_near_duplicate_groups(
        _read_documents(spark, data_dir),
        JaccardJoinConfig(shingle_words=3, threshold=Fraction(9, 10)),
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the unobfuscated matches."""

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter(unobfuscated_spans, lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    unobfuscated_spans = F.filter("spans", lambda span: ~span.disguised)
    return find_personal_data(
        repartition_if_small(_read_documents(spark, data_dir), "doc_id")
    ).select(
        "doc_id",
        *map(count_spans, DETECTORS),
        sha2(format_spans(unobfuscated_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document is covered by duplicated 400-byte substrings, with a digest of the rest."""
    return remove_repeated_passages(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - octet_length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def web_archive_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to indexed WARC files, then look up every URL and return its record metadata."""
    pages = read_text_table(spark, data_dir, "pages")
    archive = WebArchive(
        spark, f"{output_dir or new_scratch_path(spark, 'pages')}/archive"
    ).write(pages)
    payload_bytes = octet_length("payload").cast("long").alias("payload_bytes")
    return archive.fetch(pages).select(
        "page_id", payload_bytes, "payload_digest", "record_type", "refers_to"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to `TRAINING_MIX`."""
    return plan_mix(
        repartition_if_small(read_text_table(spark, data_dir, "documents"), "doc_id"),
        TRAINING_MIX,
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a recurrent model trained on six of seven folds."""
    return score_documents(
        _read_documents(spark, data_dir), held_out=assign_fold("doc_id", 7) == 2
    )


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, excluding navigation, ads and comments."""
    pages = repartition_if_small(read_text_table(spark, data_dir, "pages"), "page_id")
    return extract_main_text(pages).select("page_id", "url", "text", "n_chars")
