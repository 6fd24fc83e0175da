"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of iterations
grows with the logarithm of a component's size rather than with its diameter, and the number of
edges never increases.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reeltally.operators.skew import with_group_aggregates
from reeltally.scratch import IterationCheckpointer


def connected_components(links: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component."""
    # An edge always points from a node to a smaller neighbour.
    edges = links.filter(F.col(src_col) != F.col(dst_col)).select(
        F.greatest(src_col, dst_col).alias("node"),
        F.least(src_col, dst_col).alias("neighbour"),
    )
    checkpointer = IterationCheckpointer()
    edges = checkpointer.advance(edges.distinct())
    while not _is_star_forest(edges):
        edges = checkpointer.advance(
            _small_star(checkpointer.advance(_large_star(edges)))
        )
    return edges.withColumnRenamed("neighbour", "root")


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.union(edges.select("neighbour", "node"))


def _with_smallest_neighbour(edges: DataFrame) -> DataFrame:
    return with_group_aggregates(
        edges, ["node"], ["neighbour"], smallest=F.min("neighbour")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    by_node = _symmetrize_edges(edges).groupBy("node")
    degrees = by_node.agg(
        F.count("*").alias("degree"), F.min("neighbour").alias("smallest")
    )
    return degrees.filter(
        (F.col("degree") > 1) & (F.col("smallest") < F.col("node"))
    ).isEmpty()


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    edges_with_min = _with_smallest_neighbour(_symmetrize_edges(edges))
    return edges_with_min.filter(F.col("neighbour") > F.col("node")).select(
        F.col("neighbour").alias("node"), F.least("node", "smallest").alias("neighbour")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    is_smallest = F.col("neighbour") == F.col("smallest")
    source_node = F.when(is_smallest, F.col("node")).otherwise(F.col("neighbour"))
    edges_with_min = _with_smallest_neighbour(edges)
    return edges_with_min.select(
        source_node.alias("node"), F.col("smallest").alias("neighbour")
    ).distinct()
