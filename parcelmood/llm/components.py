"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelmood.operators.joins import lookup_join
from parcelmood.scratch import materialize


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each non-root `node` in a two-column edge list to its `root`, the smallest node in its component.

    The edge count never increases, and the number of iterations is logarithmic in the component size.
    Neighbours are only aggregated to their minimum, so no task collects a high-degree node's adjacency list.
    """
    src, dst = edge_list.columns
    directed_edges = edge_list.select(
        F.greatest(src, dst).alias("node"), F.least(src, dst).alias("root")
    )
    edges = materialize(directed_edges.filter("node > root").distinct())
    while not _is_star_forest(edges):
        edges = _small_star(_large_star(edges))
    return edges


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("smallest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = lookup_join(
        edges, _min_neighbours(edges).withColumnRenamed("node", "root"), "root"
    )
    return materialize(
        joined.select("node", F.coalesce("smallest", "root").alias("root"))
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined = lookup_join(edges, _min_neighbours(edges), "node")
    node = F.when(F.col("root") == F.col("smallest"), F.col("node")).otherwise(
        F.col("root")
    )
    return materialize(
        joined.select(node.alias("node"), F.col("smallest").alias("root")).distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every non-root node has degree 1."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, root, false) AS (vertex, has_root)"
    )
    degrees = endpoints.groupBy("vertex").agg(
        F.count("*").alias("links"), F.max("has_root").alias("has_root")
    )
    return degrees.filter("has_root AND links > 1").isEmpty()
