"""Scan feed utilities: incremental reads, pagination, sequencing and schema drift detection."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_distinct, arrays_zip, col, inline

from waybill.functions.columns import aliased_exprs
from waybill.functions.payload import (
    json_type,
    last_value_per_key,
    plain_text,
    parse_tagged_fields,
)
from waybill.ingest.scans import SCAN_CONTRACT
from waybill.operators.frames import labels, union_all
from waybill.operators.ordered import with_sequence
from waybill.session import reliable_checkpoint

PAGE_SIZE = 1000


def filter_unread(feed: DataFrame, cursor: int) -> DataFrame:
    """Return the records whose offset is strictly greater than the cursor."""
    return feed.filter(col("feed_offset") > cursor)


def deduplicate_records(feed: DataFrame) -> DataFrame:
    """Drop duplicates caused by page retries, which is much cheaper than parsing them."""
    return feed.select("feed_offset", "payload").distinct()


def _numbered_offsets(feed: DataFrame, cursor: int) -> DataFrame:
    return with_sequence(
        reliable_checkpoint(
            filter_unread(feed, cursor).select("feed_offset").distinct()
        ),
        ["feed_offset"],
    )


def middle_offset(feed: DataFrame, cursor: int) -> int:
    """Return the lower median of the distinct unread offsets, or the cursor if there are none."""
    median_row = (
        _numbered_offsets(feed, cursor)
        .filter("sequence_no = (sequence_length + 1) DIV 2")
        .first()
    )
    return median_row.feed_offset if median_row else cursor


def _paged_offsets(feed: DataFrame, cursor: int, page_size: int) -> DataFrame:
    if page_size < 1:
        raise ValueError("a page holds at least one record")
    return _numbered_offsets(feed, cursor).selectExpr(
        "feed_offset",
        f"(sequence_no - 1) DIV {page_size} + 1 AS page_no",
        "sequence_length",
    )


def page_index(feed: DataFrame, cursor: int, page_size: int = PAGE_SIZE) -> DataFrame:
    """Return pagination metadata for the unread feed, so any page can be fetched by offset range.

    Returns a single empty page if there are no unread records.
    """
    first_page = labels(feed.sparkSession, "page_no", [1])
    pages = union_all([_paged_offsets(feed, cursor, page_size), first_page]).groupBy(
        "page_no"
    )
    return pages.agg(
        *aliased_exprs(
            records="count(feed_offset)",
            first_offset="min(feed_offset)",
            last_offset="max(feed_offset)",
            total_count="coalesce(max(sequence_length), 0)",
            total_pages=f"coalesce((max(sequence_length) - 1) DIV {page_size}, 0) + 1",
        )
    )


def paged_records(
    feed: DataFrame, cursor: int, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Return the deduplicated unread records with their ``page_no``."""
    pages = _paged_offsets(feed, cursor, page_size)
    records = deduplicate_records(filter_unread(feed, cursor))
    return pages.join(records, "feed_offset").select(
        "page_no", "feed_offset", "payload"
    )


def read_page(
    feed: DataFrame, cursor: int, page_no: int, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Return one page in offset order, reading only its offset range. Out-of-range pages are empty."""
    page = page_index(feed, cursor, page_size).filter(col("page_no") == page_no).first()
    if page is None or not page.records:
        return feed.limit(0)
    page_records = feed.filter(
        col("feed_offset").between(page.first_offset, page.last_offset)
    )
    return deduplicate_records(page_records).orderBy("feed_offset")


def acceptance_sequence(
    scan_events: DataFrame, scan_quarantine: DataFrame
) -> DataFrame:
    """Assign gapless sequence numbers to all retained records, ordered by source acceptance time.

    Records with a null ``record_time`` sort first.
    """
    order_by = ["record_time", "event_id", "origin", "row_key"]
    landed_df = scan_events.selectExpr(
        "record_time", "event_id", "'landed'", "event_id"
    )
    quarantined_df = scan_quarantine.selectExpr(
        "record_time", "event_id", "'quarantined'", "quarantine_key"
    )
    retained_df = reliable_checkpoint(
        landed_df.toDF(*order_by).union(quarantined_df.toDF(*order_by))
    )
    return with_sequence(retained_df, order_by).select(
        "origin", "row_key", "sequence_no"
    )


def extra_fields(feed: DataFrame) -> DataFrame:
    """Explode each record's unmapped fields into rows with normalized names. Nested values remain JSON strings."""
    unmapped_df = SCAN_CONTRACT.with_unknown_fields(
        deduplicate_records(feed), "payload"
    )
    fields = unmapped_df.select(
        "feed_offset", inline(arrays_zip("field_name", "field_value"))
    )
    return fields.withColumn("field_value", plain_text(col("field_value")))


def schema_drift(feed: DataFrame) -> DataFrame:
    """Return the record count and offset range for each top-level key and JSON type."""
    keys = col("fields.key")
    values = col("fields.value")
    last_per_key = inline(
        arrays_zip(array_distinct(keys), last_value_per_key(keys, values))
    )
    return (
        deduplicate_records(feed)
        .withColumn("fields", parse_tagged_fields("payload"))
        .select("feed_offset", last_per_key.alias("json_key", "value"))
        .groupBy("json_key", json_type(col("value")).alias("json_type"))
        .agg(
            *aliased_exprs(
                records="count(*)",
                first_offset="min(feed_offset)",
                last_offset="max(feed_offset)",
            )
        )
        .withColumn("is_mapped", col("json_key").isin(*SCAN_CONTRACT.mapped_keys))
    )
