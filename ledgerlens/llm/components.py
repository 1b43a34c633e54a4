"""Connected components of a graph stored as an edge list."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least, when

from ledgerlens.llm.batches import persist_as_table
from ledgerlens.runtime import aggregate_for_skew_join


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.toDF("node", "neighbour").union(edges.select("low", "high"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of that node and its neighbours."""
    min_neighbours = aggregate_for_skew_join(
        edges, [col("high").alias("low")], F.min("low").alias("smallest")
    )
    return edges.join(min_neighbours, "low", "left").select(
        "high", coalesce("smallest", "low").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = aggregate_for_skew_join(
        edges, ["high"], F.min("low").alias("smallest")
    )
    new_high = when(col("low") == col("smallest"), col("high")).otherwise(col("low"))
    return (
        edges.join(min_neighbours, "high")
        .select(new_high.alias("high"), col("smallest").alias("low"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    nodes = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(count("*").alias("degree"), F.min("neighbour").alias("smallest"))
    )
    return (
        nodes.filter((col("smallest") < col("node")) & (col("degree") > 1)).count() == 0
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its connected component.

    ``edges`` must have two columns of the same orderable type. Alternating large-star and small-star steps
    (Kiveris et al., 2014) never increase the edge count and converge in few iterations, even on long chains.
    Each step aggregates a minimum and joins it back, so no task collects a node's adjacency list.
    """
    oriented_edges = edges.select(
        greatest(*edges.columns).alias("high"), least(*edges.columns).alias("low")
    )
    edges = persist_as_table(
        oriented_edges.filter(col("high") != col("low")).distinct(), "edges"
    )
    while not _is_star_forest(edges):
        edges = persist_as_table(_small_star(_large_star(edges)), "edges")
    return edges.toDF("node", "root")
