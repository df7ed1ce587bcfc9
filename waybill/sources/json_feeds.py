"""Readers for feeds delivered as JSON files instead of Parquet tables.

A feed is a file or directory named ``<feed>.jsonl`` or ``<feed>.json``. JSON Lines files contain
one record per line and have no size limit. Each ``.json`` file contains an array of records or a
tracking API response page that wraps one. These files are read whole by a single task, so
oversized files are rejected before any data is loaded.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    from_json,
    get_json_object,
    monotonically_increasing_id,
    struct,
    transform,
)
from pyspark.sql.types import StructType

from waybill.functions.payload import parse_strict, plain_text, tag_json_tokens
from waybill.sources import schemas
from waybill.sources.folder import Folder

# Parsing a JSON array requires several times its size in memory on a single task.
MAX_LIST_BYTES = 128 * 2**20


class JsonFeeds:
    """The scan, parcel and location feeds in a directory, with the columns the loader expects."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = Folder(spark, str(folder))

    @cached_property
    def scan_feed(self) -> DataFrame:
        """Raw scan payloads and their offsets. Records with unparseable offsets get null and are quarantined later."""
        offset = get_json_object("payload", "$.feedOffset").try_cast("bigint")
        return self._records("scan_feed", page_key="events").select(
            offset.alias("feed_offset"), "payload"
        )

    @cached_property
    def parcel_feed(self) -> DataFrame:
        """The parcel master records."""
        return _parse_master_records(
            self._records("parcel_feed", page_key="parcels"), schemas.PARCEL_FEED
        )

    @cached_property
    def location_feed(self) -> DataFrame:
        """The location master records."""
        return _parse_master_records(
            self._records("location_feed", page_key="locations"), schemas.LOCATION_FEED
        )

    def _records(self, feed_name: str, page_key: str) -> DataFrame:
        """Return each record's ``payload`` and source position (``place``). A malformed file yields one record."""
        jsonl_path = self.folder / f"{feed_name}.jsonl"
        if jsonl_path.exists():
            records = (
                self.spark.read.text(jsonl_path.path)
                .filter("trim(value) != ''")
                .withColumn("payload", col("value"))
            )
        else:
            files_df = self._whole_files(self.folder / f"{feed_name}.json")
            page = parse_strict(
                tag_json_tokens("value"), f"struct<`:{page_key}` array<string>>"
            )
            payloads = coalesce(
                parse_strict(tag_json_tokens("value"), "array<string>"),
                page[f":{page_key}"],
            )
            payloads = coalesce(transform(payloads, plain_text), array("value"))
            records = files_df.withColumn("payload", explode(payloads))
        position = struct(
            "_metadata.file_path",
            "_metadata.file_block_start",
            monotonically_increasing_id(),
        )
        return records.select("payload", position.alias("place"))

    def _whole_files(self, source: Folder) -> DataFrame:
        """Read each file as one row, after checking in the file listing that none exceeds ``MAX_LIST_BYTES``."""
        file_sizes_df = (
            self.spark.read.format("binaryFile")
            .load(source.path)
            .select("path", "length")
        )
        if oversized := file_sizes_df.filter(col("length") > MAX_LIST_BYTES).first():
            raise ValueError(
                f"{oversized.path} is over {MAX_LIST_BYTES} bytes; deliver it in pages or as JSON Lines"
            )
        return self.spark.read.text(source.path, wholetext=True)


def _parse_master_records(records: DataFrame, schema: str) -> DataFrame:
    """Parse master records into typed columns. If ``record_no`` is missing, later source positions count as newer."""
    parsed_df = records.select("place", from_json("payload", schema).alias("record"))
    attribute_cols = [
        f"record.{name}"
        for name in StructType.fromDDL(schema).names
        if name != "record_no"
    ]
    return parsed_df.select(
        struct("record.record_no", "place").alias("record_no"), *attribute_cols
    )
