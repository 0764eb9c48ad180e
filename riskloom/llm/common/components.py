"""Connected components by alternating star contractions (Kiveris et al., SoCC 2014).

Each step is a partial aggregation and a salted join, so no task collects a node's adjacency list.
The number of iterations is logarithmic in practice, even for long chains.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, greatest, least, when

from riskloom.llm.common.tasks import materialize
from riskloom.operators.joins import Lookup, attach


def connected_components(pairs: DataFrame) -> DataFrame:
    """Return each non-root ``node`` and its ``root``, given ``left`` and ``right`` node pairs.

    A node's root is the smallest node in its connected component.
    """
    edges = _materialize_edges(pairs, col("left"), col("right"))
    while not _is_star_forest(edges):
        edges = _small_star(_large_star(edges))
    return edges.select(col("high").alias("node"), col("low").alias("root"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with the minimum of that endpoint and its neighbours."""
    joined = attach(edges, _min_neighbour_lookup(edges, "low"))
    return _materialize_edges(joined, col("high"), coalesce("lowest", "low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined = attach(edges, _min_neighbour_lookup(edges, "high"))
    src = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    return _materialize_edges(joined, src, col("lowest"))


def _min_neighbour_lookup(edges: DataFrame, join_key: str) -> Lookup:
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("lowest"))
    return Lookup.compute(
        min_neighbours.withColumnRenamed("high", join_key), [join_key]
    )


def _materialize_edges(frame: DataFrame, src: Column, dst: Column) -> DataFrame:
    edges = frame.select(greatest(src, dst).alias("high"), least(src, dst).alias("low"))
    return materialize(edges.where("high != low").distinct())


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    nodes = endpoints.groupBy("node").agg(
        (bool_or("is_high") & (count("*") > 1)).alias("inner")
    )
    return nodes.where(col("inner")).count() == 0
