"""Ingestion of product and application events, using the same validation and quarantine rules as scans."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, struct, to_json, when

from waybill.functions.columns import non_empty
from waybill.ingest.contract import (
    Contract,
    LandingCounts,
    land_or_quarantine,
    latest_records,
)
from waybill.operators.sizing import repartition_if_small
from waybill.sources.lake import Lake
from waybill.sources.loads import LoadBatch

PRODUCT_CONTRACT = Contract(
    required=("event_id", "event_time", "user_id", "event_type"),
    mapped_keys=(),
    owned_columns=(
        "landed_at",
        "load_id",
        "event_id",
        "event_time",
        "user_id",
        "event_type",
        "value",
    ),
)

_PAYLOAD_JSON_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "ignoreNullFields": "false",
}


def parse_product_events(feed: DataFrame) -> DataFrame:
    """Parse events into typed columns, collect free-form properties in ``extras`` and add ``violation``.

    Properties that are not a JSON object are preserved as is under ``props``. For invalid events,
    ``payload`` holds the original record so that it can be repaired from quarantine.
    """
    fallback_extras = when(isnotnull("props"), to_json(struct("props")))
    parsed_df = PRODUCT_CONTRACT.with_extras(feed, "props").select(
        col("event_id").cast("string"),
        col("ts").alias("event_time"),
        "user_id",
        non_empty(col("event_type")).alias("event_type"),
        "value",
        coalesce("extras", fallback_extras).alias("extras"),
        struct(*feed.columns).alias("payload"),
    )
    validated_df = parsed_df.withColumn("violation", PRODUCT_CONTRACT.first_violation())
    return validated_df.withColumn(
        "payload",
        when(isnotnull("violation"), to_json("payload", _PAYLOAD_JSON_OPTIONS)),
    )


def land_product_events(lake: Lake, feed: DataFrame, load: LoadBatch) -> LandingCounts:
    """Upsert events into the product landing and quarantine tables.

    This source has no sequence number, so the record with the latest event time is kept per key. Within
    a load, ties are broken by the remaining columns, so the result does not depend on input order.
    """
    order_by = ["event_time", "user_id", "event_type", "value", "extras", "payload"]
    records = parse_product_events(repartition_if_small(feed))
    return land_or_quarantine(
        latest_records(records, order_by),
        lake.product_events,
        lake.product_quarantine,
        load,
    )
