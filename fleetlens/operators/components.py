"""Connected components of a graph represented as an edge list."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, greatest, least, when

from fleetlens.operators.joins import prepare_for_skew_join
from fleetlens.session import materialize


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    ``edges`` has two columns, the endpoints of an undirected edge. This alternates the large-star
    and small-star steps of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014).
    The edge count never grows, and a path of length n converges in about log(n) iterations.
    """
    endpoints = edges.columns
    edges = edges.select(
        greatest(*endpoints).alias("high"), least(*endpoints).alias("low")
    )
    edges = materialize(edges.filter(col("high") != col("low")).distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges.toDF("node", "root")


def _find_min_neighbours(edges: DataFrame, node_col: str) -> DataFrame:
    return prepare_for_skew_join(
        edges.groupBy("high").agg(F.min("low")).toDF(node_col, "lowest")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's low endpoint with that node's minimum neighbour, if it is smaller."""
    return edges.join(_find_min_neighbours(edges, "low"), "low", "left").select(
        "high", coalesce("lowest", "low").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to its minimum neighbour."""
    new_high = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    return (
        edges.join(_find_min_neighbours(edges, "high"), "high")
        .select(new_high.alias("high"), col("lowest").alias("low"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    endpoints = edges.unpivot([], ["high", "low"], "end", "node")
    degrees = endpoints.groupBy("node").agg(
        bool_or(col("end") == "high").alias("leads_down"), count("*").alias("links")
    )
    return degrees.filter(col("leads_down") & (col("links") > 1)).isEmpty()
