"""Compute the connected components of a graph of any size by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge count never
increases, and the number of iterations grows only logarithmically with the size of the graph.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, create_map, explode, greatest, least, when

from cohortkit.llm.groups import with_group_totals
from cohortkit.runtime import ScratchTables


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Label each ``node`` in a two-column edge list with its ``component``, the smallest reachable node.

    Isolated nodes and the smallest node of each component are omitted, as they are their own component
    ID. Edge direction, duplicate edges, self-loops and edges with a null endpoint are ignored.
    """
    src, dst = col("one"), col("other")
    edges_df = edges_df.toDF("one", "other").filter(src != dst)
    with ScratchTables() as scratch:
        current_df = scratch.store(
            edges_df.select(
                greatest(src, dst).alias("high"), least(src, dst).alias("low")
            ).distinct()
        )
        while not _is_star_forest(current_df):
            previous_df, current_df = current_df, scratch.store(
                _small_star(_large_star(current_df)).distinct()
            )
            scratch.release(previous_df)
        return scratch.keep(current_df).toDF("node", "component")


def _symmetrize_edges(edges_df: DataFrame) -> DataFrame:
    return edges_df.select(
        explode(create_map("high", "low", "low", "high")).alias("node", "neighbour")
    )


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    node = col("node")
    neighbour = col("neighbour")
    neighbours_df = with_group_totals(
        _symmetrize_edges(edges_df), "node", neighbour, F.min(neighbour).alias("least")
    )
    return neighbours_df.filter(neighbour > node).select(
        neighbour.alias("high"), least(node, "least").alias("low")
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    high = col("high")
    low = col("low")
    min_neighbour = col("least")
    neighbours_df = with_group_totals(edges_df, "high", low, F.min(low).alias("least"))
    return neighbours_df.select(
        when(low == min_neighbour, high).otherwise(low).alias("high"),
        min_neighbour.alias("low"),
    )


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Check whether every node with a smaller neighbour has degree 1."""
    nodes_df = (
        _symmetrize_edges(edges_df)
        .groupBy("node")
        .agg(count("*").alias("degree"), F.min("neighbour").alias("least"))
    )
    return nodes_df.filter((col("degree") > 1) & (col("least") < col("node"))).isEmpty()
