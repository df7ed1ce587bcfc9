"""Explicit schemas for the feeds and landing tables. Schema inference is never used."""

_LOAD_METADATA_FIELDS = "landed_at timestamp, load_id string"
_PARCEL_FIELDS = (
    "parcel_id string, merchant_id string, merchant_name string, merchant_segment string, "
    "merchant_tier string, service_level string, weight_kg double, origin_gln string, destination_gln string"
)
_LOCATION_FIELDS = (
    "gln string, name string, location_type string, city string, country string"
)

SCAN_FEED = "feed_offset bigint, payload string"
PARCEL_FEED = f"record_no bigint, {_PARCEL_FIELDS}, promised_delivery_at string"
LOCATION_FEED = f"record_no bigint, {_LOCATION_FIELDS}"
PRODUCT_FEED = "event_id bigint, ts timestamp, user_id bigint, event_type string, value double, props string"

SCAN_EVENTS = (
    "event_id string, feed_offset bigint, parcel_id string, event_time timestamp, record_time timestamp, "
    f"biz_step string, disposition string, location_gln string, read_point string, extras string, {_LOAD_METADATA_FIELDS}"
)
SCAN_QUARANTINE = (
    "quarantine_key string, violation string, feed_offset bigint, event_id string, "
    f"event_time timestamp, record_time timestamp, payload string, {_LOAD_METADATA_FIELDS}"
)
PARCELS = f"{_PARCEL_FIELDS}, promised_delivery_at timestamp, {_LOAD_METADATA_FIELDS}"
LOCATIONS = f"{_LOCATION_FIELDS}, {_LOAD_METADATA_FIELDS}"
PRODUCT_EVENTS = (
    "event_id string, event_time timestamp, user_id bigint, event_type string, value double, "
    f"extras string, {_LOAD_METADATA_FIELDS}"
)
PRODUCT_QUARANTINE = f"quarantine_key string, violation string, event_id string, event_time timestamp, payload string, {_LOAD_METADATA_FIELDS}"

BIZ_STEPS = (
    "biz_step string, disposition string, step_label string, step_category string, "
    "is_terminal boolean, step_sequence int"
)
