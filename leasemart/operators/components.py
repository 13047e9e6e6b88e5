"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of edges never grows, and a chain
of any length converges in a logarithmic number of iterations.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, greatest, least, when

from leasemart.operators.hot_keys import salted_join
from leasemart.storage.scratch import ScratchFolder


def find_component_roots(edge_list: DataFrame, scratch: ScratchFolder) -> DataFrame:
    """Given a two-column edge list, return each non-root `node` with its `root`, the minimum id in its component."""
    src, dst = edge_list.columns
    oriented = edge_list.select(
        greatest(src, dst).alias("high"), least(src, dst).alias("low")
    )
    edges = scratch.keep(oriented.filter(col("high") > col("low")).distinct())
    while not _is_star_forest(edges):
        edges = scratch.replace(edges, _large_star(edges))
        edges = scratch.replace(edges, _small_star(edges))
    return edges.select(col("high").alias("node"), col("low").alias("root"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = edges.groupBy("high").agg(F.min("low")).toDF("low", "lowest")
    joined = salted_join(min_neighbours, edges, "low", "right", child_id="high")
    return joined.select("high", coalesce("lowest", "low").alias("low")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("lowest"))
    new_high = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    joined = salted_join(min_neighbours, edges, "high", child_id="low")
    return joined.select(new_high.alias("high"), col("lowest").alias("low")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.unpivot([], ["high", "low"], "side", "node")
    is_unconverged = bool_or(col("side") == "high") & (count("*") > 1)
    return (
        endpoints.groupBy("node")
        .agg(is_unconverged.alias("is_unsettled"))
        .filter("is_unsettled")
        .isEmpty()
    )
