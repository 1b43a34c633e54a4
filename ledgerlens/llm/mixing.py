"""Mix data sources to target weights using weighted fair queueing.

Each source is a queue of documents, reshuffled on every pass. A document's virtual finish time is the
queue's cumulative word count through that document, divided by the source's target. Merging the queues
by finish time keeps every section of the mix close to the target proportions; the merged order is then
truncated at the budget. Running totals are computed over sorted ranges, so no task holds a whole source.

Documents are never split, so a long one at the cutoff would leave its source well below target. To avoid
this, each queue switches to shortest-first order from the first document that would exceed the target.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    get,
    inline,
    least,
    lit,
    regexp_count,
    sequence,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from ledgerlens.llm.batches import persist_as_table
from ledgerlens.llm.copies import replicate_rows
from ledgerlens.llm.words import WORD_PATTERN
from ledgerlens.operators.ranking import with_running_totals
from ledgerlens.runtime import broadcast_if_small

_DOCUMENT_KEY = ("source", "doc_id", "text_hash")


@dataclass(frozen=True)
class MixConfig:
    """Configuration for source mixing.

    `weights` must be positive. A mapping is keyed by source, and missing sources default to 1. A
    sequence is assigned cyclically to the sources in code point order, nulls last. The word budget is
    `budget_share` times the corpus word count, and each document is sampled at most `max_passes` times.
    """

    weights: Sequence[float] | Mapping[str | None, float] = (1,)
    budget_share: float = 1.0
    max_passes: int = 2
    seed: int = 42

    def __post_init__(self) -> None:
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(weights) <= 0 or self.max_passes < 1:
            raise ValueError("A recipe needs positive weights and at least one pass.")


def _with_source_weights(
    sources: DataFrame, weights: Sequence[float] | Mapping[str | None, float]
) -> DataFrame:
    if isinstance(weights, Mapping):
        weight_exprs = (
            when(col("source").eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        )
        return sources.withColumn("weight", coalesce(*weight_exprs, lit(1.0)))
    ranked = with_running_totals(
        sources.withColumn("rank", lit(1)), [], [asc_nulls_last("source")], ["rank"]
    )
    weight_index = ((col("running_rank") - 1) % len(weights)).cast("int")
    return ranked.select(
        *sources.columns,
        get(lit([float(weight) for weight in weights]), weight_index).alias("weight")
    )


def compute_source_targets(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Add a ``target`` word count to a DataFrame with one row per ``source`` and its ``source_size``.

    The budget is allocated by weight, and any source's shortfall is redistributed to the others. Sources
    are exhausted in order of supply per unit weight. Treating each prefix of that order as exhausted gives
    a candidate number of words per unit weight for the remaining sources; the maximum is the correct one.
    """
    supplies = _with_source_weights(sources, config.weights).withColumn(
        "supply", col("source_size") * config.max_passes
    )
    supply, weight = col("supply"), col("weight")
    ordered = persist_as_table(
        with_running_totals(
            supplies, [], [supply / weight, "source"], ["supply", "weight"]
        ),
        "mix-sources",
    )
    budget = col("total_supply") / config.max_passes * config.budget_share
    remaining_weight = col("total_weight") - col("running_weight") + weight
    words_per_weight = ordered.agg(
        F.max((budget - col("running_supply") + supply) / remaining_weight)
    ).first()[0]
    return ordered.select(
        "source",
        "source_size",
        least(supply, weight * (words_per_weight or 0.0)).alias("target"),
    )


def _text_hash() -> Column:
    return xxhash64("text")


def _compute_document_sizes(docs: DataFrame) -> DataFrame:
    """Return each distinct document's word count (``size``), row count (``rows``) and their product (``words``)."""
    size = coalesce(regexp_count("text", lit(WORD_PATTERN)), lit(0)).cast("long")
    row_sizes = docs.select(
        "source", "doc_id", _text_hash().alias("text_hash"), size.alias("size")
    )
    doc_sizes = row_sizes.groupBy(*row_sizes.columns).agg(count("*").alias("rows"))
    return persist_as_table(
        doc_sizes.withColumn("words", col("size") * col("rows")), "mix-sizes"
    )


def _build_sampling_order(doc_sizes: DataFrame, config: MixConfig) -> DataFrame:
    """Return one row per distinct document and pass, with its ``position`` and whether it is sampled (``served``)."""
    targets = compute_source_targets(
        doc_sizes.groupBy("source").agg(F.sum("words").alias("source_size")), config
    )
    targets = broadcast_if_small(targets.withColumnRenamed("source", "target_source"))
    doc_passes = doc_sizes.join(
        targets, col("source").eqNullSafe(col("target_source"))
    ).withColumn("mix_pass", explode(sequence(lit(1), lit(config.max_passes))))
    randomised = doc_passes.withColumn(
        "draw", xxhash64(lit(config.seed), "mix_pass", "doc_id", "text_hash")
    )
    random_order = ["draw", "doc_id", "text_hash"]
    queued = with_running_totals(
        randomised.drop("target_source"),
        ["source"],
        ["mix_pass", *random_order],
        ["words"],
    )
    queued = queued.withColumn(
        "surplus", when(col("running_words") > col("target"), col("words")).otherwise(0)
    )
    queue_order = ["mix_pass", "surplus", *random_order]
    scheduled = with_running_totals(
        queued.drop("running_words", "total_words"), ["source"], queue_order, ["words"]
    ).withColumns({"finish": try_divide("running_words", "target"), "entries": lit(1)})

    mix_order = [asc_nulls_last("finish"), "source", *queue_order]
    merged = with_running_totals(
        scheduled.drop("running_words", "total_words"),
        [],
        mix_order,
        ["words", "entries"],
    )
    budget = col("total_words") / config.max_passes * config.budget_share
    return merged.withColumns(
        {
            "position": col("running_entries"),
            "served": (col("running_words") <= budget) & (col("size") > 0),
        }
    )


def plan_mix(docs: DataFrame, config: MixConfig = MixConfig()) -> DataFrame:
    """Return ``doc_id``, ``size``, ``source_size``, ``target``, ``taken`` and ``source`` for each input row.

    Sizes are word counts, and ``taken`` is the size times the number of passes that sample the document.
    Documents are never split, so a source misses its target by about one of its shorter documents.

    Null and empty texts have size 0 and are never sampled. Null sources and null IDs are treated as
    ordinary values. Duplicate rows are all counted and sampled together. Ties in finish time are broken
    by source, so the plan is deterministic for given rows and seed. Other columns are ignored, and empty
    input produces empty output.
    """
    sampled_words = F.sum(when(col("served"), col("size")).otherwise(0)).alias("taken")
    doc_sizes = _compute_document_sizes(docs)
    doc_plan = (
        _build_sampling_order(doc_sizes, config)
        .groupBy(*_DOCUMENT_KEY, "size", "source_size", "target", "rows")
        .agg(sampled_words)
    )
    row_plan = replicate_rows(
        doc_plan, "rows", doc_sizes.agg(zeroifnull(F.max("rows"))).first()[0]
    )
    return row_plan.select("doc_id", "size", "source_size", "target", "taken", "source")


def mix_sources(docs: DataFrame, config: MixConfig = MixConfig()) -> DataFrame:
    """Return the rows sampled by `plan_mix`, once per pass, with their ``mix_pass`` and ``mix_position``.

    Existing columns with those names are overwritten; all others are preserved.
    """
    sampled_by_doc = (
        _build_sampling_order(_compute_document_sizes(docs), config)
        .filter("served")
        .groupBy(struct(*_DOCUMENT_KEY).alias("document"))
    )
    mix_positions = sampled_by_doc.agg(
        collect_list(struct("mix_pass", col("position").alias("mix_position"))).alias(
            "turns"
        )
    )
    rows = docs.drop("mix_pass", "mix_position").alias("docs")
    join_key = struct("source", "doc_id", _text_hash().alias("text_hash"))
    return rows.join(
        mix_positions.alias("mix"), join_key == col("mix.document")
    ).select("docs.*", inline("mix.turns"))
