"""Staging views that select and cast an explicit set of columns from each landing table.

New source columns land in the raw layer, but do not reach any model until they are declared here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from waybill.functions.clock import utc_date
from waybill.functions.columns import aliased_exprs


def stage_scans(scan_events: DataFrame) -> DataFrame:
    """Return landed scans with their UTC event date."""
    return scan_events.select(
        "event_id",
        "parcel_id",
        *aliased_exprs(event_ts="cast(event_time AS timestamp)"),
        utc_date("event_time").alias("event_date"),
        *aliased_exprs(record_ts="cast(record_time AS timestamp)"),
        "biz_step",
        "disposition",
        "location_gln",
        "read_point",
        "load_id",
    )


def stage_quarantine(scan_quarantine: DataFrame) -> DataFrame:
    """Return quarantined records with their rejection reason and payload."""
    return scan_quarantine.selectExpr(
        "quarantine_key",
        "event_id",
        "cast(event_time AS timestamp) AS event_ts",
        "violation",
        "payload",
        "load_id",
    )


def stage_parcels(parcels: DataFrame) -> DataFrame:
    """Return the staged parcel master data."""
    return parcels.selectExpr(
        "parcel_id",
        "merchant_id",
        "merchant_name",
        "merchant_segment",
        "merchant_tier",
        "service_level",
        "cast(weight_kg AS double) AS weight_kg",
        "origin_gln",
        "destination_gln",
        "cast(promised_delivery_at AS timestamp) AS promised_delivery_ts",
        "load_id",
    )


def stage_locations(locations: DataFrame) -> DataFrame:
    """Return the staged location master data."""
    return locations.selectExpr(
        "gln AS location_gln",
        "name AS location_name",
        "location_type",
        "city",
        "country",
        "load_id",
    )
