"""Connected components using the alternating large-star/small-star algorithm (Kiveris et al., 2014)."""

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

from gridcrest.llm.execution import ScratchSpace


def connected_components(edges: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Map each non-root `node` of a two-column edge list to its `root`, the smallest node in its component.

    The number of iterations is logarithmic in the longest path length. Neighbours are only aggregated to their
    minimum and joined, so there is no limit on node degree.
    """
    edges = edges.select(
        greatest(*edges.columns).alias("node"), least(*edges.columns).alias("root")
    )
    edges = scratch.store(edges.filter("node != root").distinct())
    while not _is_star_forest(edges):
        edges = _small_star_step(_large_star_step(edges, scratch), scratch)
    return edges


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node with an edge to a smaller node has degree 1."""
    endpoints = edges.select(posexplode(array("root", "node")).alias("points", "id"))
    degrees = endpoints.groupBy("id").agg(
        F.max("points").alias("points"), count("*").alias("degree")
    )
    return degrees.filter("points = 1 AND degree > 1").count() == 0


def _min_neighbours(edges: DataFrame, scratch: ScratchSpace) -> DataFrame:
    return scratch.store(edges.groupBy("node").agg(F.min("root").alias("smallest")))


def _large_star_step(edges: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _min_neighbours(edges, scratch).withColumnRenamed("node", "root")
    new_edges = edges.join(min_neighbours, "root", "left").select(
        "node", coalesce("smallest", "root").alias("root")
    )
    return scratch.store(new_edges)


def _small_star_step(edges: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    source_node = when(col("root") == col("smallest"), col("node")).otherwise(
        col("root")
    )
    joined = edges.join(_min_neighbours(edges, scratch), "node")
    return scratch.store(
        joined.select(
            source_node.alias("node"), col("smallest").alias("root")
        ).distinct()
    )
