"""The accumulating snapshot fact: each parcel's milestones, durations and outcome."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import isnotnull, when

from waybill.functions.clock import hours_between, utc_date
from waybill.functions.columns import aliased_exprs
from waybill.functions.keys import surrogate_key
from waybill.operators.sizing import broadcast_if_small

# Each milestone is the time of the earliest scan that meets its condition.
MILESTONES = {
    "label_created_ts": "biz_step = 'commissioning'",
    "collected_ts": "biz_step = 'receiving'",
    "hub_arrival_ts": "biz_step = 'arriving' AND is_hub",
    "hub_departure_ts": "biz_step = 'departing' AND is_hub",
    "out_for_delivery_ts": "biz_step = 'shipping'",
    "delivered_ts": "biz_step = 'delivering'",
    "returned_ts": "disposition = 'returned'",
}
# Start and end milestones of each duration. The duration is negative if they are out of order.
DURATIONS = {
    "total_transit_hours": ("collected_ts", "delivered_ts"),
    "hub_dwell_hours": ("hub_arrival_ts", "hub_departure_ts"),
    "first_mile_hours": ("collected_ts", "hub_arrival_ts"),
    "last_mile_hours": ("out_for_delivery_ts", "delivered_ts"),
}
# Outcome flags; never null.
OUTCOMES = {
    "is_delivered": "delivered_ts IS NOT NULL",
    "is_returned": "returned_ts IS NOT NULL",
    "is_on_time": "(delivered_ts <= promised_delivery_ts) IS TRUE",
    "is_first_attempt_success": "delivered_ts IS NOT NULL AND delivery_attempts = 1",
    "has_exception": "exception_events > 0",
}

_STEP_ATTRIBUTES = ("biz_step", "disposition", "step_category")


def classify_staged_scans(
    scans: DataFrame, dim_biz_step: DataFrame, dim_location: DataFrame
) -> DataFrame:
    """Enrich staged scans with the step category and hub flag, dropping those with an unknown step or location."""
    steps = broadcast_if_small(dim_biz_step.select(*_STEP_ATTRIBUTES))
    locations = broadcast_if_small(dim_location.select("location_gln", "is_hub"))
    return scans.join(steps, ["biz_step", "disposition"]).join(
        locations, "location_gln"
    )


def classify_fact_scans(
    scan_fact: DataFrame, dim_biz_step: DataFrame, dim_location: DataFrame
) -> DataFrame:
    """Enrich the scan fact like :func:`classify_staged_scans`, joining steps and locations on surrogate keys."""
    steps = broadcast_if_small(
        dim_biz_step.selectExpr("biz_step__sk AS biz_step__fk", *_STEP_ATTRIBUTES)
    )
    locations = broadcast_if_small(
        dim_location.selectExpr("location__sk AS location__fk", "is_hub")
    )
    return scan_fact.join(steps, "biz_step__fk").join(locations, "location__fk")


def aggregate_milestones(classified_scans: DataFrame) -> DataFrame:
    """Aggregate classified scans, batch or streaming, to one row per parcel.

    Only min, max and count are used, so the result is independent of arrival order, and a parcel
    with many scans is partially aggregated before the shuffle.
    """
    milestone_exprs = {
        name: f"min(event_ts) FILTER (WHERE {condition})"
        for name, condition in MILESTONES.items()
    }
    return classified_scans.groupBy("parcel_id").agg(
        *aliased_exprs(
            **milestone_exprs,
            delivery_attempts="count_if(biz_step = 'shipping')",
            exception_events="count_if(step_category = 'exception')",
            scan_count="count(*)",
            last_scan_ts="max(event_ts)",
        )
    )


def build_journey_fact(
    dim_parcel: DataFrame, parcel_milestones: DataFrame, salt: str
) -> DataFrame:
    """Return one journey per parcel in ``dim_parcel`` that has milestones."""
    return derive_journey_metrics(dim_parcel.join(parcel_milestones, "parcel_id"), salt)


def derived_journey_columns(salt: str) -> dict[str, Column]:
    """Return expressions for the keys and durations that can be derived from the journey fact's own columns."""
    return {
        **dict.fromkeys(
            ("journey__sk", "parcel__fk"), surrogate_key(salt, "parcel_id")
        ),
        "delivered_date__fk": when(
            isnotnull("delivered_ts"), surrogate_key(salt, "delivered_date")
        ),
        **{name: hours_between(start, end) for name, (start, end) in DURATIONS.items()},
    }


def derive_journey_metrics(parcels_with_milestones: DataFrame, salt: str) -> DataFrame:
    """Derive the journey's durations and outcome from a parcel's dimension row and its milestones."""
    derived_columns = {
        name: column.alias(name)
        for name, column in derived_journey_columns(salt).items()
    }
    return parcels_with_milestones.withColumn(
        "delivered_date", utc_date("delivered_ts")
    ).select(
        *aliased_exprs(journey__sk="parcel__sk", parcel__fk="parcel__sk"),
        "merchant__fk",
        "origin_location__fk",
        "destination_location__fk",
        derived_columns["delivered_date__fk"],
        "parcel_id",
        "service_level",
        "weight_band",
        *MILESTONES,
        "promised_delivery_ts",
        "last_scan_ts",
        "delivered_date",
        *[derived_columns[name] for name in DURATIONS],
        "weight_kg",
        "delivery_attempts",
        "exception_events",
        "scan_count",
        *aliased_exprs(**OUTCOMES),
    )
