"""Read-only input tables, stored as one ``<name>.parquet`` file or directory per table."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from waybill.sources import schemas


def _input_table_property(table_name: str, schema: str) -> cached_property[DataFrame]:
    return cached_property(
        lambda self: self.spark.read.schema(schema).parquet(self.path(table_name))
    )


class InputTables:
    """The feeds, landing tables and business step lookup in a directory, each loaded on first access."""

    scan_feed = _input_table_property("scan_feed", schemas.SCAN_FEED)
    parcel_feed = _input_table_property("parcel_feed", schemas.PARCEL_FEED)
    location_feed = _input_table_property("location_feed", schemas.LOCATION_FEED)
    product_feed = _input_table_property("events", schemas.PRODUCT_FEED)
    scan_events = _input_table_property("scan_events", schemas.SCAN_EVENTS)
    scan_quarantine = _input_table_property("scan_quarantine", schemas.SCAN_QUARANTINE)
    parcels = _input_table_property("parcels", schemas.PARCELS)
    locations = _input_table_property("locations", schemas.LOCATIONS)
    biz_steps = _input_table_property("biz_steps", schemas.BIZ_STEPS)

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def path(self, table_name: str) -> str:
        """Return the path to a table."""
        return f"{self.folder}/{table_name}.parquet"
