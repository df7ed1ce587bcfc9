"""Reconcile the scorecard with the journeys that it summarises."""

from __future__ import annotations

from pyspark.sql import DataFrame

from waybill.functions.columns import aliased_exprs
from waybill.models.scorecard import SERVICE_COUNTS


def reconcile_scorecard(journeys: DataFrame, scorecard: DataFrame) -> DataFrame:
    """Compare daily delivery counts. The scorecard drops deliveries whose destination is not in ``dim_location``."""
    journey_totals = (
        journeys.filter("is_delivered")
        .groupBy("delivered_date")
        .agg(
            *aliased_exprs(
                journey_delivered=SERVICE_COUNTS["parcels_delivered"],
                journey_on_time=SERVICE_COUNTS["parcels_on_time"],
            )
        )
    )
    scorecard_totals = scorecard.groupBy("delivered_date").agg(
        *aliased_exprs(
            scorecard_delivered="sum(parcels_delivered)",
            scorecard_on_time="sum(parcels_on_time)",
        )
    )
    return (
        journey_totals.join(scorecard_totals, "delivered_date", "full")
        .fillna(0)
        .selectExpr(
            "*",
            "journey_delivered - scorecard_delivered AS missing_parcels",
            "journey_delivered = scorecard_delivered AND journey_on_time = scorecard_on_time AS agrees",
        )
    )
