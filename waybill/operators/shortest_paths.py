"""All-pairs shortest paths in a weighted directed graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from waybill.operators.sizing import broadcast_if_few_rows
from waybill.session import reliable_checkpoint


def find_cheapest_routes(edges: DataFrame) -> DataFrame:
    """Return the minimum ``cost`` from each ``origin`` to every other reachable ``destination``.

    ``edges`` has one row per origin and destination, with a non-negative cost. ``hops`` is the
    minimum edge count among the cheapest routes. Each iteration extends only the routes improved by
    the previous one, and the search runs until convergence, so there is no limit on route length.
    """
    edges = reliable_checkpoint(
        edges.filter("origin != destination").select("origin", "destination", "cost")
    )
    outgoing_edges = broadcast_if_few_rows(
        edges.toDF("destination", "next_stop", "link_cost"), edges.count()
    )
    routes = frontier = edges.withColumn("hops", lit(1))
    hops = 1
    while not frontier.isEmpty():
        hops += 1
        extended = (
            frontier.join(outgoing_edges, "destination")
            .filter("next_stop != origin")
            .selectExpr(
                "origin",
                "next_stop AS destination",
                "cost + link_cost AS cost",
                "hops + 1 AS hops",
            )
        )
        candidates = routes.unionByName(extended).groupBy("origin", "destination")
        best = candidates.agg(F.min(struct("cost", "hops")).alias("best"))
        routes = reliable_checkpoint(best.select("origin", "destination", "best.*"))
        frontier = routes.filter(col("hops") == hops)
    return routes
