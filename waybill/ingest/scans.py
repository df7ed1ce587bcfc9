"""Parsing and ingestion of scan records: GS1 EPCIS object events, sent as JSON payloads with a feed offset."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, get, isnull, when

from waybill.functions.clock import iso_instant
from waybill.functions.columns import non_empty
from waybill.functions.payload import (
    is_valid_payload,
    json_string,
    parse_enveloped,
    parse_strict,
    urn_tail,
)
from waybill.ingest.contract import (
    Contract,
    LandingCounts,
    land_or_quarantine,
    latest_records,
)
from waybill.operators.frames import with_pushdown_barrier
from waybill.sources.lake import Lake
from waybill.sources.loads import LoadBatch

# Required scan columns, the EPCIS keys they are mapped from, and the columns reserved for the loader.
SCAN_CONTRACT = Contract(
    required=(
        "feed_offset",
        "event_id",
        "parcel_id",
        "event_time",
        "record_time",
        "biz_step",
        "disposition",
        "location_gln",
    ),
    mapped_keys=(
        "eventID",
        "eventTime",
        "recordTime",
        "feedOffset",
        "epcList",
        "bizStep",
        "disposition",
        "bizLocation",
        "readPoint",
    ),
    owned_columns=(
        "landed_at",
        "event_id",
        "event_time",
        "record_time",
        "feed_offset",
        "parcel_id",
        "biz_step",
        "disposition",
        "location_gln",
        "read_point",
    ),
)

# Record schema template, parameterized by the data type of the leaf fields.
_RECORD_TYPE = """struct<
    eventID {leaf}, eventTime {leaf}, recordTime {leaf}, epcList array<{leaf}>, bizStep {leaf},
    disposition {leaf}, bizLocation struct<id {leaf}>, readPoint struct<id {leaf}>
>"""
# Maps each column to its field path in the record and the function that parses the string value.
_COLUMN_PARSERS: dict[str, tuple[str, Callable[[Column], Column]]] = {
    "event_id": ("{record}.eventID", non_empty),
    "parcel_id": ("get({record}.epcList, 0)", urn_tail),
    "event_time": ("{record}.eventTime", iso_instant),
    "record_time": ("{record}.recordTime", iso_instant),
    "biz_step": ("{record}.bizStep", urn_tail),
    "disposition": ("{record}.disposition", urn_tail),
    "location_gln": ("{record}.bizLocation.id", urn_tail),
    "read_point": ("{record}.readPoint.id", urn_tail),
}


def with_scan_columns(feed: DataFrame, column_names: Sequence[str]) -> DataFrame:
    """Add the requested scan columns, parsed from each row's ``payload``.

    Missing, non-string, empty or unparseable values become null, as do all values of a payload
    that is not a complete JSON object. Malformed records never fail the job.
    """
    parsed = col("_parsed")
    variant_record_sql = f"from_json(payload, '{_RECORD_TYPE.format(leaf='variant')}')"
    # A parse error may be just a type mismatch in one field, in which case the other fields are still usable.
    is_object = (
        is_valid_payload(parsed)
        | parse_strict("payload", "map<string, string>").isNotNull()
    )

    def extract_string(path: str) -> Column:
        return json_string(
            expr(path.format(record="_record")),
            expr(path.format(record=variant_record_sql)),
        )

    parsers = {name: _COLUMN_PARSERS[name] for name in column_names}
    flattened_df = (
        feed.withColumn(
            "_parsed", parse_enveloped("payload", _RECORD_TYPE.format(leaf="string"))
        )
        .withColumn("_record", when(is_object, get(parsed["bodies"], 0)))
        .withColumns(
            {name: extract_string(path) for name, (path, _) in parsers.items()}
        )
        .withColumns(
            {name: convert(col(name)) for name, (_, convert) in parsers.items()}
        )
    )
    return with_pushdown_barrier(flattened_df.drop("_parsed", "_record"), column_names)


def parse_scans(feed: DataFrame) -> DataFrame:
    """Add all scan columns and ``violation`` to a batch or streaming DataFrame of ``feed_offset, payload``."""
    violation = SCAN_CONTRACT.first_violation(
        feed_offset=expr("nullif(feed_offset, 0)")
    )
    return with_scan_columns(feed, list(_COLUMN_PARSERS)).withColumn(
        "violation", violation
    )


def land_scans(lake: Lake, feed: DataFrame, load: LoadBatch) -> LandingCounts:
    """Upsert feed records into the scan and quarantine tables, keeping the highest offset per key.

    The result does not depend on arrival time or call order. The cursor is not updated.
    """
    is_valid = isnull("violation")
    payload = col("payload")
    records = SCAN_CONTRACT.with_extras(parse_scans(feed), when(is_valid, payload))
    # Only the quarantine table stores payloads, so null out valid ones before the sort, shuffle and checkpoint.
    latest_df = latest_records(
        records.withColumn("payload", when(~is_valid, payload)), ["feed_offset"]
    )
    return land_or_quarantine(latest_df, lake.scan_events, lake.scan_quarantine, load)
