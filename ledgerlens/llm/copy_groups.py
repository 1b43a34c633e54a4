"""MinHash clustering (Broder, 1997) of exact and near duplicates, so a model trains on each cluster once.

Two texts are linked if the Jaccard similarity of their three-word shingles is about 0.5 or more. This is
approximate and looser than `near_duplicates`, but the cost is linear in cluster size and no text is shuffled.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    lit,
    size,
    xxhash64,
    zip_with,
)

from ledgerlens.llm.arrays import mix64
from ledgerlens.llm.batches import BATCH_BYTES, map_text_batches, persist_as_table
from ledgerlens.llm.components import connected_components
from ledgerlens.llm.shingle_sets import ShingleSets
from ledgerlens.operators.splits import sample_rows
from ledgerlens.runtime import broadcast_if_small, aggregate_for_skew_join

SHINGLE_WORDS = 3
MIN_SIMILARITY = 0.5
_BANDS, _BAND_WIDTH = 16, 4
_MINHASH_MULTIPLIERS = mix64(
    np.arange(1, _BANDS * _BAND_WIDTH + 1, dtype=np.uint64)
) | np.uint64(1)


def _minhash_signatures(texts: list[bytes]) -> list[np.ndarray]:
    """Compute each text's signature: a 16-bit MinHash per `_MINHASH_MULTIPLIERS` entry, or zeros if it has no words."""
    shingle_sets = ShingleSets.of(texts, SHINGLE_WORDS)
    shingles = shingle_sets.hashes[shingle_sets.members]
    non_empty = np.flatnonzero(shingle_sets.sizes)
    min_hashes = np.zeros((len(texts), len(_MINHASH_MULTIPLIERS)), np.uint64)
    for i, multiplier in enumerate(_MINHASH_MULTIPLIERS):
        min_hashes[non_empty, i] = np.minimum.reduceat(
            shingles * multiplier, shingle_sets.bounds[non_empty]
        )
    return list(mix64(min_hashes).astype(np.int16))


def _find_lsh_edges(signatures: DataFrame) -> DataFrame:
    """Link each ``text_hash`` to the smallest hash in each of its LSH buckets, if their signatures meet `MIN_SIMILARITY`."""
    bands = [
        xxhash64(lit(n), F.slice("signature", n * _BAND_WIDTH + 1, _BAND_WIDTH))
        for n in range(_BANDS)
    ]
    deduped = persist_as_table(
        signatures.select("text_hash", "signature").distinct(), "distinct-signatures"
    )
    band_rows = deduped.select("text_hash", explode(array(*bands)).alias("band"))
    band_stats = aggregate_for_skew_join(
        band_rows,
        ["band"],
        F.min("text_hash").alias("leader"),
        count("*").alias("holders"),
    )
    shared_bands = persist_as_table(
        band_stats.filter(col("holders") > 1).drop("holders"), "shared-bands"
    )
    candidates = band_rows.join(broadcast_if_small(shared_bands), "band").filter(
        col("text_hash") != col("leader")
    )
    signature_pairs = (
        candidates.drop("band")
        .distinct()
        .join(deduped, "text_hash")
        .join(deduped.toDF("leader", "other"), "leader")
    )
    num_matches = size(
        array_remove(
            zip_with("signature", "other", lambda left, right: left == right), False
        )
    )
    return signature_pairs.filter(
        num_matches >= MIN_SIMILARITY * len(_MINHASH_MULTIPLIERS)
    ).select("text_hash", "leader")


def cluster_duplicates(docs: DataFrame, *keep_cols: str) -> DataFrame:
    """Return each row's ``keep_cols``, ``text_hash`` and ``group``, the smallest hash in its duplicate cluster.

    Texts are not truncated, and all texts without words form a single cluster.
    """
    signature_col = map_text_batches(
        _minhash_signatures, "text", "array<short>", BATCH_BYTES // 4
    ).alias("signature")
    signatures = persist_as_table(
        docs.select(*keep_cols, xxhash64("text").alias("text_hash"), signature_col),
        "signatures",
    )
    roots = connected_components(_find_lsh_edges(signatures)).withColumnRenamed(
        "node", "text_hash"
    )
    with_roots = signatures.join(broadcast_if_small(roots), "text_hash", "left")
    return with_roots.select(
        *keep_cols, "text_hash", coalesce("root", "text_hash").alias("group")
    )


def sample_groups(
    docs: DataFrame, members: DataFrame, sample_size: int, seed: int
) -> DataFrame:
    """Sample up to ``sample_size`` clusters from ``members`` and return one representative ``text`` for each.

    ``members`` holds rows of the `cluster_duplicates` output for ``docs``. Clusters are sampled by hash,
    so the sample is independent of cluster size and row order.
    """
    representatives = members.groupBy("group").agg(
        F.min("text_hash").alias("text_hash")
    )
    sampled = broadcast(sample_rows(representatives, ["group"], sample_size, seed))
    return (
        docs.select("text")
        .join(sampled, xxhash64("text") == col("text_hash"), "semi")
        .distinct()
    )
