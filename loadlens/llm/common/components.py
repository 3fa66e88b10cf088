"""Connected components using the alternating large-star/small-star algorithm (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    greatest,
    least,
    posexplode,
    when,
)

from loadlens.llm.common.frames import stored


def connected_components(
    input_edges: DataFrame, folder: str | None = None
) -> DataFrame:
    """Map each ``node`` to its ``component``, the smallest node reachable over ``(left, right)`` edges.

    The smallest node of each component is omitted from the output. The iteration count grows with the
    logarithm of the component size, and each iteration is written to ``folder``. Adjacency lists are
    never collected: minima are aggregated and joined back, so Spark can split skewed partitions.
    """
    edges = input_edges.filter(col("left") != col("right")).select(
        greatest("left", "right").alias("high"), least("left", "right").alias("low")
    )
    edges = stored(edges, folder)
    while not _is_star_forest(edges):
        edges = stored(_small_star(_large_star(edges)).distinct(), folder)
    return edges.select(col("high").alias("node"), col("low").alias("component"))


def _min_neighbours(edges: DataFrame, join_key: str) -> DataFrame:
    # Rebalance to separate the aggregation from the downstream join so Spark can split skewed partitions.
    min_neighbours = edges.groupBy(col("high").alias(join_key)).agg(
        F.min("low").alias("lowest")
    )
    return min_neighbours.hint("rebalance")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of its neighbourhood."""
    joined = edges.join(_min_neighbours(edges, "low"), "low", "left")
    return joined.select("high", coalesce("lowest", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined = edges.join(_min_neighbours(edges, "high"), "high")
    source_node = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    return joined.select(source_node.alias("high"), col("lowest").alias("low"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node is a leaf (just one outgoing edge) or a root (only incoming edges)."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("points", "node"))
    role_count = F.sum("points") + F.max(1 - col("points"))
    return (
        endpoints.groupBy("node")
        .agg(role_count.alias("roles"))
        .filter("roles > 1")
        .count()
        == 0
    )
