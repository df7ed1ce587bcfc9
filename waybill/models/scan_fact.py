"""Transaction fact table with one row per scan."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame

from waybill.functions.clock import hours_between
from waybill.functions.keys import surrogate_key

# Stored with the fact because a foreign key cannot be resolved if its step or location is missing from the dimension.
NATURAL_KEYS = ("biz_step", "disposition", "location_gln")


def own_column_keys(salt: str) -> dict[str, Column]:
    """Return the surrogate and foreign keys derived from the fact's own columns."""
    source_columns = {
        "scan__sk": "event_id",
        "parcel__fk": "parcel_id",
        "date__fk": "event_date",
    }
    return {key: surrogate_key(salt, source) for key, source in source_columns.items()}


def derived_scan_columns(salt: str) -> dict[str, Column]:
    """Return the columns derived from a scan's natural keys and timestamps."""
    return {
        "location__fk": surrogate_key(salt, "location_gln"),
        "biz_step__fk": surrogate_key(salt, "biz_step", "disposition"),
        "capture_lag_hours": hours_between("event_ts", "record_ts"),
    }


def scan_fact(scans: DataFrame, salt: str) -> DataFrame:
    """Build the scan fact from staged scans, with :data:`NATURAL_KEYS` as the last columns.

    Every value depends only on its own row, so each event date can be rebuilt independently.
    """
    return scans.withColumns(own_column_keys(salt) | derived_scan_columns(salt)).select(
        "scan__sk",
        "parcel__fk",
        "location__fk",
        "biz_step__fk",
        "date__fk",
        "event_id",
        "parcel_id",
        "event_ts",
        "event_date",
        "record_ts",
        "read_point",
        "capture_lag_hours",
        *NATURAL_KEYS,
    )
