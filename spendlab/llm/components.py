"""Distributed connected components using the alternating large-star/small-star algorithm.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Each step is a
partial aggregation and a join, so a node's neighbours are never collected into a list.
"""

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

from spendlab.sources.workspace import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column edge list to ``root``, its component's smallest node.

    Root nodes have no output row. Self-loops, duplicate edges and edges with a null are ignored.
    """
    pairs = edges.toDF("a", "b").filter(col("a") != col("b"))
    oriented = pairs.select(
        greatest("a", "b").alias("node"), least("a", "b").alias("root")
    )
    graph = materialize(oriented.distinct())
    while not _is_star_forest(graph):
        graph = materialize(_small_star(materialize(_large_star(graph))).distinct())
    return graph


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with the minimum of it and its neighbours."""
    min_roots = edges.groupBy("node").agg(F.min("root")).toDF("root", "lowest")
    joined = edges.join(min_roots, "root", "left")
    return joined.select("node", coalesce("lowest", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to the smallest of them."""
    min_roots = edges.groupBy("node").agg(F.min("root").alias("lowest"))
    source_node = when(col("root") == col("lowest"), col("node")).otherwise(col("root"))
    return (
        edges.join(min_roots, "node").select(source_node, "lowest").toDF("node", "root")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Check for convergence: every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.select(posexplode(array("root", "node")).alias("is_upper", "end"))
    degrees = endpoints.groupBy("end").agg(
        F.max("is_upper").alias("is_upper"), count("*").alias("n")
    )
    return degrees.filter("is_upper = 1 AND n > 1").isEmpty()
