"""The daily service scorecard, and the counts and rates shared by all service reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame

from waybill.functions.columns import aliased_exprs
from waybill.functions.keys import surrogate_key
from waybill.operators.sizing import broadcast_if_small

SCORECARD_GRAIN = ("delivered_date", "destination_location__fk", "service_level")

# Journey counts. Unlike rates, these are additive and can be rolled up to any grain.
SERVICE_COUNTS = {
    "parcels_delivered": "count_if(is_delivered)",
    "parcels_on_time": "count_if(is_on_time)",
    "parcels_first_attempt": "count_if(is_first_attempt_success)",
    "parcels_with_exception": "count_if(is_delivered AND has_exception)",
}
# Rates derived from those counts; null when no parcels were delivered.
SERVICE_RATES = {
    "on_time_rate": "try_divide(parcels_on_time, parcels_delivered)",
    "first_attempt_rate": "try_divide(parcels_first_attempt, parcels_delivered)",
    "exception_rate": "try_divide(parcels_with_exception, parcels_delivered)",
}


def sum_service_counts() -> list[Column]:
    """Return the aggregate expressions that roll :data:`SERVICE_COUNTS` up to a coarser grain."""
    return aliased_exprs(
        **{name: f"coalesce(sum({name}), 0)" for name in SERVICE_COUNTS}
    )


def build_daily_scorecard(
    journeys: DataFrame, dim_location: DataFrame, salt: str
) -> DataFrame:
    """Aggregate delivered journeys by delivery date, destination and service level, dropping unknown destinations."""
    avg_exprs = {
        "avg_transit_hours": "avg(total_transit_hours)",
        "avg_hub_dwell_hours": "avg(hub_dwell_hours)",
        "avg_last_mile_hours": "avg(last_mile_hours)",
    }
    daily_metrics = (
        journeys.filter("is_delivered")
        .groupBy(*SCORECARD_GRAIN)
        .agg(
            *aliased_exprs(
                **SERVICE_COUNTS,
                delivery_attempts="sum(delivery_attempts)",
                **avg_exprs,
            )
        )
    )
    destinations = dim_location.selectExpr(
        "location__sk AS destination_location__fk",
        "location_name AS destination_location_name",
        "country AS destination_country",
    )
    return daily_metrics.join(
        broadcast_if_small(destinations), "destination_location__fk"
    ).select(
        surrogate_key(salt, *SCORECARD_GRAIN).alias("service_performance__sk"),
        surrogate_key(salt, "delivered_date").alias("delivered_date__fk"),
        "destination_location__fk",
        "delivered_date",
        "destination_location_name",
        "destination_country",
        "service_level",
        *SERVICE_COUNTS,
        "delivery_attempts",
        *aliased_exprs(**SERVICE_RATES),
        *avg_exprs,
    )


def with_destination_gln(df: DataFrame, dim_location: DataFrame) -> DataFrame:
    """Look up ``destination_gln`` by ``destination_location__fk``, dropping rows with no matching location."""
    gln_lookup = dim_location.selectExpr(
        "location__sk AS destination_location__fk", "location_gln AS destination_gln"
    )
    return df.join(broadcast_if_small(gln_lookup), "destination_location__fk")
