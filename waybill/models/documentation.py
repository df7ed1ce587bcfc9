"""Column descriptions and PII tags, stored in each model's schema metadata."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType

DESCRIPTION_KEY = "comment"
MASKING_TAG_KEY = "masking_tag"

PII_COLUMNS = ("parcel_id",)

# A column name has the same meaning in every model, so each is described once.
COLUMN_DESCRIPTIONS = {
    "date__sk": "Salted key of the calendar day.",
    "date_day": "The calendar day.",
    "calendar_year": "Year of the day.",
    "calendar_quarter": "Quarter of the day, 1 to 4.",
    "calendar_month": "Month of the day, 1 to 12.",
    "calendar_week": "ISO week number of the day.",
    "day_of_week": "0 on Monday to 6 on Sunday.",
    "is_weekend": "True on Saturday and Sunday.",
    "location__sk": "Salted key of the site.",
    "location_gln": "The site's 13-digit location number.",
    "location_name": "The site's name, which need not be unique.",
    "location_type": "Depot or hub.",
    "city": "City of the site.",
    "country": "Country of the site.",
    "is_hub": "True for sorting hubs, the only sites at which dwell is measured.",
    "biz_step__sk": "Salted key of the step and disposition together.",
    "biz_step": "What was done to the parcel.",
    "disposition": "The state that the step left the parcel in.",
    "step_label": "Display name of the step.",
    "step_category": "Origin, linehaul, delivery or exception.",
    "is_terminal": "True if the step ends a journey.",
    "step_sequence": "The step's usual place in a journey.",
    "merchant__sk": "Salted key of the merchant; it survives a change of name or tier.",
    "merchant_id": "The shipper's identifier.",
    "merchant_name": "The shipper's name.",
    "merchant_segment": "The shipper's line of business.",
    "merchant_tier": "The shipper's commercial tier.",
    "version_no": "Place of this version in the merchant's history, from 1.",
    "valid_from": "First promise instant at which this version held.",
    "valid_to": "Start of the next version; null for the current one.",
    "is_current": "True for the merchant's last version.",
    "parcel_count": "Parcels promised while this version held.",
    "parcel__sk": "Salted key of the parcel.",
    "parcel_id": "Tracking number. Personal data: analysts see null.",
    "service_level": "The service that the merchant booked.",
    "weight_kg": "Declared weight.",
    "weight_band": "Light, medium or heavy; an unknown weight is heavy.",
    "origin_gln": "Location number of the first depot.",
    "destination_gln": "Location number of the last depot.",
    "promised_delivery_ts": "The instant by which delivery was promised.",
    "parcel__fk": "Key of the parcel; join and group on it instead of the tracking number.",
    "merchant__fk": "Key of the shipper.",
    "origin_location__fk": "Key of the first depot.",
    "destination_location__fk": "Key of the last depot.",
    "location__fk": "Key of the site of the scan.",
    "biz_step__fk": "Key of the scan's step.",
    "date__fk": "Key of the event day.",
    "delivered_date__fk": "Key of the delivery day; null until delivered.",
    "scan__sk": "Salted key of the scan.",
    "event_id": "The carrier's identifier of the scan.",
    "event_ts": "When the scan happened, by the device's clock.",
    "event_date": "UTC day on which the scan happened.",
    "record_ts": "When the source accepted the scan.",
    "read_point": "The scanner's position at the site.",
    "capture_lag_hours": "From the scan to its acceptance; negative if the device's clock ran ahead.",
    "journey__sk": "Salted key of the journey, equal to the parcel's.",
    "label_created_ts": "First scan of the label being created.",
    "collected_ts": "First scan of collection from the merchant.",
    "hub_arrival_ts": "First arrival at any hub.",
    "hub_departure_ts": "First departure from any hub.",
    "out_for_delivery_ts": "Start of the first delivery attempt.",
    "delivered_ts": "First delivery scan.",
    "returned_ts": "First scan of a return to the sender.",
    "last_scan_ts": "The journey's latest scan.",
    "delivered_date": "UTC day of the delivery.",
    "promised_week": "Monday of the UTC week of the promise; journeys are stored by it.",
    "total_transit_hours": "From collection to delivery.",
    "hub_dwell_hours": "From the first hub arrival to the first hub departure.",
    "first_mile_hours": "From collection to the first hub arrival.",
    "last_mile_hours": "From the start of the first attempt to delivery.",
    "delivery_attempts": "Number of scans onto a delivery van.",
    "exception_events": "Number of failed attempts and returns.",
    "scan_count": "Number of the journey's scans with a listed step and site.",
    "is_delivered": "True once the parcel has a delivery scan.",
    "is_returned": "True once the parcel has a return scan.",
    "is_on_time": "True if delivered at or before the promise.",
    "is_first_attempt_success": "True if delivered with exactly one attempt.",
    "has_exception": "True after any failed attempt or return.",
    "service_performance__sk": "Salted key of the day, destination and service level together.",
    "destination_location_name": "Name of the last depot.",
    "destination_country": "Country of the last depot.",
    "parcels_delivered": "Delivered parcels; the denominator of every rate.",
    "parcels_on_time": "Parcels delivered at or before their promise.",
    "parcels_first_attempt": "Parcels delivered with exactly one attempt.",
    "parcels_with_exception": "Delivered parcels that had a failed attempt or a return.",
    "on_time_rate": "Share on time in this row. Across rows, divide the summed counts instead.",
    "first_attempt_rate": "Share delivered at once in this row. Across rows, divide the summed counts instead.",
    "exception_rate": "Share with an exception in this row. Across rows, divide the summed counts instead.",
    "avg_transit_hours": "Mean time from collection to delivery.",
    "avg_hub_dwell_hours": "Mean hub dwell.",
    "avg_last_mile_hours": "Mean time from the first attempt's start to delivery.",
    "delivered_week": "Monday of the week of delivery, by which the rows are stored.",
    "refreshed_month": "Month in which the row was last made from raw data, by which the rows are stored.",
    "loaded_at": "Time of the run that stored the row.",
    "updated_by": "Team that owns the model.",
    "model_path": "Layer and name of the model.",
    "invocation_id": "Identifier of the run that stored the row.",
}


def with_column_metadata(df: DataFrame, masking_tag: str) -> DataFrame:
    """Attach column descriptions, and add the masking tag to PII columns."""

    def annotate_field(field: StructField) -> StructField:
        metadata = (
            {DESCRIPTION_KEY: COLUMN_DESCRIPTIONS[field.name]}
            if field.name in COLUMN_DESCRIPTIONS
            else {}
        )
        if field.name in PII_COLUMNS:
            metadata[MASKING_TAG_KEY] = masking_tag
        return StructField(field.name, field.dataType, metadata=metadata)

    return df.to(StructType([annotate_field(field) for field in df.schema]))


def list_tagged_columns(df: DataFrame) -> list[str]:
    """List the columns whose metadata contains a masking tag."""
    return [field.name for field in df.schema if field.metadata.get(MASKING_TAG_KEY)]
