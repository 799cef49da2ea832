"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of iterations is
logarithmic in the longest path, the edge count never grows, and adjacency lists are never collected.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caregauge.operators.joins import join_group_aggregates
from caregauge.sources.folders import materialize


def connected_components(
    edges: DataFrame, src_column: str, dst_column: str
) -> DataFrame:
    """Map each ``node`` to its ``component``, the smallest node connected to it. These root nodes are omitted."""
    graph = edges.select(
        F.greatest(src_column, dst_column).alias("high"),
        F.least(src_column, dst_column).alias("low"),
    )
    graph = materialize(graph.filter(F.col("high") != F.col("low")).distinct())
    while not _is_star_forest(graph):
        graph = materialize(_small_star(_large_star(graph)))
    return graph.toDF("node", "component")


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    high_to_low = F.struct(F.col("high").alias("node"), F.col("low").alias("neighbour"))
    low_to_high = F.struct(F.col("low").alias("node"), F.col("high").alias("neighbour"))
    return edges.select(F.inline(F.array(high_to_low, low_to_high)))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    adjacency = _symmetrize_edges(edges)
    minima = adjacency.groupBy("node").agg(
        F.least("node", F.min("neighbour")).alias("low")
    )
    larger = adjacency.filter(F.col("neighbour") > F.col("node"))
    return (
        join_group_aggregates(larger, minima, ["node"])
        .select(F.col("neighbour").alias("high"), "low")
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node, and its other smaller neighbours, to its smallest neighbour."""
    minima = edges.groupBy("high").agg(F.min("low").alias("lowest"))
    new_high = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    return (
        join_group_aggregates(edges, minima, ["high"])
        .select(new_high, "lowest")
        .toDF("high", "low")
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    adjacency = _symmetrize_edges(edges)
    nodes = adjacency.groupBy("node").agg(
        F.min("neighbour").alias("lowest"), F.count("*").alias("degree")
    )
    return nodes.filter(
        (F.col("lowest") < F.col("node")) & (F.col("degree") > 1)
    ).isEmpty()
