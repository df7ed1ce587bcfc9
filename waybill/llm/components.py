"""Connected components in a number of iterations logarithmic in the size of the largest component.

This alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce
and Beyond" (2014). Neighbours are only aggregated with ``min``, so no task collects those of a high-degree node.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, least

from waybill.llm.storage import materialize
from waybill.operators.salted_join import salted_join


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Return ``node, component`` for a two-column edge list; ``component`` is the smallest reachable id.

    The smallest node of each component is omitted.
    """
    id_cols = edge_list.columns
    edges = edge_list.select(
        greatest(*id_cols).alias("high"), least(*id_cols).alias("low")
    )
    edges = materialize(edges.filter("high > low").distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(materialize(_large_star(edges))))
    return edges.toDF("node", "component")


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, high, low, low, high) AS (node, neighbour)")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    node_stats = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(F.min("neighbour").alias("least"), count("*").alias("degree"))
    )
    return node_stats.filter("least < node AND degree > 1").isEmpty()


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = materialize(
        edges.groupBy(col("high").alias("low")).agg(F.min("low").alias("least"))
    )
    new_edges = salted_join(edges, min_neighbours, "low", "high", "left").selectExpr(
        "high", "coalesce(least, low) AS low"
    )
    return new_edges.distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    min_neighbours = materialize(edges.groupBy("high").agg(F.min("low").alias("least")))
    new_edges = salted_join(edges, min_neighbours, "high", "low").selectExpr(
        "IF(low = least, high, low) AS high", "least AS low"
    )
    return new_edges.distinct()
