"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from pennytrail.functions.relational import skew_aware_join
from pennytrail.llm.frames import checkpoint
from pennytrail.sources.scratch import release


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` of a two-column edge list to its `root`, the smallest node in its component.
    Roots do not get a row of their own.

    Each step computes a minimum per node and joins it back, so high-degree nodes are spread across
    tasks. The number of steps is logarithmic in the size of a component.
    """
    high = greatest(*edges.columns).alias("node")
    low = least(*edges.columns).alias("root")
    edges = checkpoint(edges.select(high, low).where("node > root").distinct(), "edges")
    while not _is_star_forest(edges):
        previous = edges
        edges = checkpoint(_small_star(_large_star(edges)), "edges")
        release(previous)
    return edges


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of its neighbourhood."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("node", "root")
    joined = skew_aware_join(edges, min_neighbours, ["root"], "left")
    return joined.select("node", coalesce("lowest", "root").alias("root")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined = skew_aware_join(edges, _min_neighbours(edges), ["node"], "inner")
    node = when(col("root") == col("lowest"), col("node")).otherwise(col("root"))
    return joined.select(node.alias("node"), col("lowest").alias("root")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every non-root node has exactly one edge."""
    endpoints = edges.select(posexplode(array("node", "root")).alias("side", "end"))
    degrees = endpoints.groupBy("end").agg(
        F.min("side").alias("side"), count("*").alias("degree")
    )
    return degrees.where("side = 0 AND degree > 1").count() == 0
