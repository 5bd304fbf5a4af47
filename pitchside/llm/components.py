"""Connected components using alternating large-star and small-star steps (Kiveris et al., 2014).

Both steps preserve connectivity and never increase the edge count. After a logarithmic number of iterations, each
component is a star centred on its smallest node. No task collects a full adjacency list: the minimum neighbour is
computed by aggregation and joined back, and that join is split for high-degree nodes to handle skew.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchside.operators.joins import lookup
from pitchside.workspace import materialize


def _with_min_neighbour(edges: DataFrame, endpoint_col: str) -> DataFrame:
    """Add a ``smallest`` column with the minimum of the node in ``endpoint_col`` and all its neighbours."""
    min_neighbours = edges.groupBy(F.col("high").alias("node")).agg(
        F.min("low").alias("smallest")
    )
    joined = lookup(
        edges, min_neighbours.withColumnRenamed("node", endpoint_col), [endpoint_col]
    )
    return joined.withColumn("smallest", F.coalesce("smallest", endpoint_col))


def _large_star(edges: DataFrame) -> DataFrame:
    return _with_min_neighbour(edges, "low").select(
        "high", F.col("smallest").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    new_high = F.when(F.col("low") == F.col("smallest"), F.col("high")).otherwise(
        F.col("low")
    )
    return _with_min_neighbour(edges, "high").select(
        new_high.alias("high"), F.col("smallest").alias("low")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Check for convergence: every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.unpivot([], ["high", "low"], "end", "node")
    nodes = endpoints.groupBy("node").agg(
        (F.bool_or(F.col("end") == "high") & (F.count("*") > 1)).alias("unsettled")
    )
    return nodes.filter("unsettled").count() == 0


def connected_components(pairs: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to its ``root``, the smallest node in its component.

    Root nodes have no row in the output. Duplicate edges, edges with a null endpoint and self-loops are ignored.
    """
    oriented_edges = pairs.select(
        F.greatest(*pairs.columns).alias("high"), F.least(*pairs.columns).alias("low")
    )
    edges = materialize(oriented_edges.filter(F.col("high") > F.col("low")).distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)).distinct())
    return edges.toDF("node", "root")
