"""Parcel and location master data, which the source sends as full snapshots and may correct at any time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, struct

from waybill.functions.clock import iso_instant
from waybill.ingest.contract import LandingCounts
from waybill.operators.latest import latest_per_key
from waybill.session import reliable_checkpoint, run_concurrently
from waybill.sources.lake import Lake
from waybill.sources.landing import LandingTable
from waybill.sources.loads import LoadBatch
from waybill.sources.table import ParquetTable

PARCEL_ATTRIBUTES = (
    "merchant_id",
    "merchant_name",
    "merchant_segment",
    "merchant_tier",
    "service_level",
    "weight_kg",
    "origin_gln",
    "destination_gln",
    "promised_delivery_at",
)


def validate_parcels(feed: DataFrame) -> DataFrame:
    """Parse ``promised_delivery_at`` as a timestamp and flag records with all required values as ``is_valid``."""
    is_valid = "parcel_id != '' AND merchant_id != '' AND service_level != '' AND promised_delivery_at IS NOT NULL"
    parsed_df = feed.withColumn(
        "promised_delivery_at", iso_instant(col("promised_delivery_at"))
    )
    return parsed_df.withColumn("is_valid", expr(f"({is_valid}) IS TRUE"))


def validate_locations(feed: DataFrame) -> DataFrame:
    """Flag records with all required values as ``is_valid``. An unknown location type is still valid."""
    return feed.withColumn(
        "is_valid", expr("(gln != '' AND name != '' AND location_type != '') IS TRUE")
    )


def get_latest_valid_records(validated: DataFrame, key: str) -> DataFrame:
    """Return the latest valid record for each key."""
    return latest_per_key(
        validated.filter("is_valid").drop("is_valid"), [key], ["record_no"]
    )


def get_rejected_table(lake: Lake, table: LandingTable) -> ParquetTable:
    """Return the audit table of records rejected by the latest load of a master feed."""
    return ParquetTable(lake.folder / "audit" / f"rejected_{table.name}")


def land_master(
    lake: Lake, table: LandingTable, validated: DataFrame, load: LoadBatch
) -> LandingCounts:
    """Upsert the latest valid record per key and write invalid records to the audit table.

    Unchanged rows also get new load metadata, so a record does not expire while it is still in the feed.
    """

    def merge_valid() -> int:
        return table.merge(
            reliable_checkpoint(get_latest_valid_records(validated, table.key)), load
        )

    def write_rejected() -> int:
        rejected_table = get_rejected_table(lake, table)
        rejected_table.overwrite(
            validated.filter("NOT is_valid")
            .drop("is_valid")
            .withColumn("load_id", lit(load.load_id))
        )
        return rejected_table.read().count()

    return LandingCounts(*run_concurrently(lake.spark, merge_valid, write_rejected))


def detect_parcel_changes(source_df: DataFrame, target_df: DataFrame) -> DataFrame:
    """Return the source parcels that are new or differ from their target row.

    Adds ``change`` ('new' or 'changed') and ``changed_columns``, which is null for a new parcel.
    """
    before_df = target_df.select(
        "parcel_id", struct(*PARCEL_ATTRIBUTES).alias("before")
    )
    diff_sql = ", ".join(
        f"if({name} <=> before.{name}, NULL, '{name}')" for name in PARCEL_ATTRIBUTES
    )
    diff_df = source_df.join(before_df, "parcel_id", "left").selectExpr(
        *source_df.columns,
        "if(before IS NULL, 'new', 'changed') AS change",
        f"if(before IS NULL, NULL, concat_ws(',', {diff_sql})) AS changed_columns",
    )
    return diff_df.filter("changed_columns IS DISTINCT FROM ''")
