"""Market basket analysis: frequently bought together products and the recommendations based on them."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    count_distinct,
    desc,
    explode,
    inline,
    isnotnull,
    lit,
    pmod,
    size,
    struct,
    xxhash64,
    zeroifnull,
)

from ledgerlens.functions.numbers import safe_divide
from ledgerlens.operators.cleaning import filter_goods_sold
from ledgerlens.operators.ranking import with_running_totals, get_top_k
from ledgerlens.runtime import broadcast_if_small, materialize, estimate_num_partitions

CHUNK_CODES = 200
PAIRS_PER_BATCH = 6_000_000

_PARTNER_COLUMN = "partner_stockcode"
# Number of packed pairs, or recommendation candidates, that use about as much memory as one invoice line.
_PAIRS_PER_ROW = 50
_CANDIDATES_PER_ROW = 3


def _index_stock_codes(lines: DataFrame) -> DataFrame:
    """Map each stock code to an integer ``code`` that preserves sort order and is much cheaper to pair."""
    distinct_codes = materialize(
        lines.select("stockcode").dropna().distinct().withColumn("code", lit(1))
    )
    code_index = with_running_totals(distinct_codes, [], ["stockcode"], ["code"])
    return materialize(
        code_index.select("stockcode", col("running_code").cast("int").alias("code"))
    )


def _chunk_orders(
    lines: DataFrame, code_index: DataFrame, chunk_codes: int
) -> DataFrame:
    """Collect each order's distinct ``codes`` into one row per chunk. ``is_large`` marks multi-chunk orders."""
    chunk_counts = lines.groupBy("invoice").agg(
        ceil(count("*") / chunk_codes).alias("chunks")
    )
    large_orders = broadcast_if_small(
        materialize(chunk_counts.filter(col("chunks") > 1))
    )
    indexed_lines = lines.join(
        broadcast_if_small(code_index), "stockcode", "left"
    ).join(large_orders, "invoice", "left")
    chunk_id = pmod(xxhash64("code"), "chunks").alias("chunk")
    chunks = indexed_lines.groupBy("invoice", chunk_id).agg(
        collect_set("code").alias("codes")
    )
    return materialize(
        chunks.select("invoice", isnotnull("chunk").alias("is_large"), "codes")
    )


def _count_pairs(
    pair_inputs: DataFrame, pairs_at_once: int = PAIRS_PER_BATCH
) -> DataFrame:
    """Count the pairs in each row's ``visitors`` x ``codes`` cross product, in batches of about ``pairs_at_once``.

    Each batch yields one row per ``code`` in ``visitors``, with its ``partners`` and their partial counts in ``orders``.
    """

    def pack_pairs(batch: pa.RecordBatch) -> np.ndarray:
        left_codes = batch["visitors"]
        right_codes = batch["codes"].take(
            np.repeat(np.arange(len(batch)), left_codes.value_lengths())
        )
        high_bits = left_codes.flatten().to_numpy().astype(np.int64) << 32
        return (
            np.repeat(high_bits, right_codes.value_lengths())
            | right_codes.flatten().to_numpy()
        )

    def aggregate_pairs(pairs: np.ndarray) -> pa.RecordBatch:
        pairs, order_counts = np.unique(pairs, return_counts=True)
        codes = (pairs >> 32).astype(np.int32)
        offsets = np.flatnonzero(np.r_[True, codes[1:] != codes[:-1], True])
        list_arrays = (
            pa.ListArray.from_arrays(offsets, values.astype(np.int32))
            for values in (pairs, order_counts)
        )
        return pa.record_batch(
            [codes[offsets[:-1]], *list_arrays], ["code", "partners", "orders"]
        )

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, remaining_capacity = [], pairs_at_once
        for batch in batches:
            while len(batch):
                cumulative_pairs = np.cumsum(
                    np.multiply(
                        batch["visitors"].value_lengths(),
                        batch["codes"].value_lengths(),
                    )
                )
                num_rows = (
                    int(np.searchsorted(cumulative_pairs, remaining_capacity)) + 1
                )
                buffer.append(pack_pairs(batch[:num_rows]))
                batch = batch[num_rows:]
                remaining_capacity = remaining_capacity - len(buffer[-1])
                if remaining_capacity <= 0:
                    pairs = np.concatenate(buffer)
                    buffer = []
                    remaining_capacity = pairs_at_once
                    yield aggregate_pairs(pairs)
        if remaining_capacity < pairs_at_once:
            yield aggregate_pairs(np.concatenate(buffer))

    return pair_inputs.mapInArrow(
        count_pairs, "code int, partners array<int>, orders array<int>"
    )


def _top_partner_candidates(partial_counts: DataFrame, k: int) -> DataFrame:
    """Sum `_count_pairs` output into ``elsewhere``, keeping partners that could reach the top ``k`` with one more order."""

    def select_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partners = np.empty(0, np.int32)
        order_counts = np.empty(0, np.int64)
        for batch in batches:
            code = batch["code"][0]
            partners, inverse_indices = np.unique(
                np.append(partners, batch["partners"].flatten()), return_inverse=True
            )
            order_counts = np.bincount(
                inverse_indices, np.append(order_counts, batch["orders"].flatten())
            ).astype(np.int64)
        is_other_code = partners != code.as_py()
        mask = is_other_code & (
            order_counts + 1
            >= min(np.sort(order_counts[is_other_code])[-k:], default=0)
        )
        yield pa.record_batch(
            {
                "code": pa.repeat(code, int(mask.sum())),
                "partner": partners[mask],
                "elsewhere": order_counts[mask],
            }
        )

    return partial_counts.groupBy("code").applyInArrow(
        select_candidates, "code int, partner int, elsewhere long"
    )


def _count_shared_orders(chunks: DataFrame, k: int) -> DataFrame:
    """Compute the exact ``shared_orders`` for every pair that could be in a code's top ``k``.

    Each code is paired with the chunks of its orders, and pairs are counted in the task that generates them.
    Pair generation skips a code's largest order (``home``) if it spans several chunks: partners from other
    orders are looked up in it instead. Partners found only there all tie at one shared order, so the order's
    smallest ``k + 1`` codes are enough to represent them. This keeps the cost of a single huge order linear.
    """
    large_order_chunks = materialize(chunks.filter("is_large"))
    order_sizes = large_order_chunks.groupBy("invoice").agg(
        F.sum(size("codes")).alias("size")
    )
    large_order_codes = large_order_chunks.join(order_sizes, "invoice").select(
        "invoice", "size", explode("codes").alias("code")
    )
    largest_orders = materialize(
        large_order_codes.groupBy("code").agg(
            F.max(struct("size", "invoice")).invoice.alias("home")
        )
    )
    largest_orders = broadcast_if_small(largest_orders)
    partner_lookup = large_order_chunks.select(
        col("invoice").alias("home"), explode("codes").alias("partner")
    )

    codes_to_pair = (
        large_order_chunks.select(
            "invoice", array_min("codes").alias("chunk"), explode("codes").alias("code")
        )
        .join(largest_orders, "code")
        .filter(col("invoice") != col("home"))
        .groupBy("invoice", "chunk")
        .agg(collect_list("code").alias("visitors"))
    )
    # Size partitions by the potential number of output pairs, which the small input size does not reflect.
    pair_count = (
        chunks.agg(F.sum(size("codes").cast("long") * size("codes"))).first()[0] or 0
    )
    pair_count += (
        codes_to_pair.join(order_sizes, "invoice")
        .agg(F.sum(size("visitors") * col("size")))
        .first()[0]
        or 0
    )
    num_partitions = estimate_num_partitions(
        chunks.sparkSession, pair_count // _PAIRS_PER_ROW
    )
    small_order_inputs = chunks.filter(~col("is_large")).select(
        "invoice", col("codes").alias("visitors"), "codes"
    )
    large_order_inputs = codes_to_pair.join(large_order_chunks, "invoice").select(
        small_order_inputs.columns
    )
    pair_inputs = (
        small_order_inputs.union(large_order_inputs)
        .repartition(num_partitions, *small_order_inputs.columns)
        .drop("invoice")
    )
    fallback_pairs = largest_orders.join(
        get_top_k(partner_lookup, ["partner"], k + 1, by=["home"]), "home"
    )
    partial_counts = _count_pairs(pair_inputs).union(
        fallback_pairs.select("code", array("partner"), array(lit(0)))
    )
    return (
        _top_partner_candidates(partial_counts.repartition(num_partitions, "code"), k)
        .join(largest_orders, "code", "left")
        .join(
            broadcast_if_small(partner_lookup.withColumn("at_home", lit(1))),
            ["home", "partner"],
            "left",
        )
        .select(
            "code",
            "partner",
            (col("elsewhere") + zeroifnull("at_home")).alias("shared_orders"),
        )
    )


def find_bought_together(
    ledger: DataFrame, k: int = 10, chunk_codes: int = CHUNK_CODES
) -> DataFrame:
    """Return each stock code's top ``k`` partners by shared orders, breaking ties by the smaller code.

    ``confidence`` is the fraction of the code's orders that contain the partner, and ``lift`` is the confidence
    divided by the partner's support (the fraction of all orders that contain it).
    """
    lines = filter_goods_sold(ledger).select("invoice", "stockcode")
    code_index = _index_stock_codes(lines)
    chunks = _chunk_orders(lines, code_index, chunk_codes)
    orders_per_code = (
        chunks.select(explode("codes").alias("code"))
        .groupBy("code")
        .agg(count("*").alias("orders"))
    )
    product_stats = broadcast_if_small(
        materialize(code_index.join(orders_per_code, "code"))
    )
    total_orders = chunks.agg(count_distinct("invoice")).scalar()
    pair_counts = _count_shared_orders(chunks.dropna(subset="invoice"), k)
    top_partners = get_top_k(
        pair_counts, [desc("shared_orders"), "partner"], k, by=["code"]
    )
    confidence = safe_divide(col("shared_orders"), col("orders"))
    lift = confidence / safe_divide(col("partner_orders"), total_orders)
    output_cols = "stockcode", "list_position", _PARTNER_COLUMN, "shared_orders"
    return (
        top_partners.join(product_stats, "code")
        .join(
            product_stats.toDF("partner", _PARTNER_COLUMN, "partner_orders"), "partner"
        )
        .select(*output_cols, confidence.alias("confidence"), lift.alias("lift"))
    )


def recommend_products(
    customers: DataFrame, ledger: DataFrame, partners: DataFrame, k: int = 10
) -> DataFrame:
    """Recommend the top ``k`` unpurchased products by affinity for each of the materialized ``customers``.

    ``partners`` is the output of `find_bought_together`, and ``affinity`` sums its shared orders over the products
    a customer bought. A customer with no recommendations gets one row with a null product.
    """
    customer_ids = broadcast_if_small(customers.select("customer_id"))
    purchases = (
        filter_goods_sold(ledger)
        .join(customer_ids, "customer_id", "semi")
        .select("customer_id", "stockcode")
        .distinct()
    )
    purchases = materialize(purchases)
    partner_entry = struct(
        col(_PARTNER_COLUMN).alias("stockcode"),
        "shared_orders",
        lit(False).alias("is_bought"),
    )
    partner_lists = broadcast_if_small(
        materialize(
            partners.groupBy("stockcode").agg(
                collect_list(partner_entry).alias("offers")
            )
        )
    )
    purchase_marker = array(
        struct(
            "stockcode",
            lit(0).cast("long").alias("shared_orders"),
            lit(True).alias("is_bought"),
        )
    )
    # A customer has at most one row per product, so one task can generate, aggregate and rank their candidates.
    candidates = (
        purchases.repartition(
            estimate_num_partitions(
                ledger.sparkSession, purchases.count() * k // _CANDIDATES_PER_ROW
            ),
            "customer_id",
        )
        .join(partner_lists, "stockcode", "left")
        .select(
            "customer_id",
            inline(coalesce(concat("offers", purchase_marker), purchase_marker)),
        )
        .groupBy("customer_id", "stockcode")
        .agg(
            F.sum("shared_orders").alias("affinity"),
            bool_or("is_bought").alias("is_bought"),
        )
        .filter(~col("is_bought"))
        .drop("is_bought")
    )
    recommendations = get_top_k(
        candidates, [desc("affinity"), "stockcode"], k, by=["customer_id"]
    )
    return customers.join(recommendations, "customer_id", "left").fillna(
        {"list_position": 1}
    )
