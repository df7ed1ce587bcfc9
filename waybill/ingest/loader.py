"""Incremental loading: write the data first, then commit the cursor.

The cursor tracks the feed offset. An event-time cursor would skip late-arriving scans that an
offline handheld uploads days later. A load interrupted before the cursor commit is retried with
the same load id and offset range, so data quality checks treat it as one uninterrupted load.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from waybill.functions.columns import aliased_exprs
from waybill.ingest.contract import LandingCounts
from waybill.ingest.masters import land_master, validate_locations, validate_parcels
from waybill.ingest.scans import land_scans
from waybill.operators.sizing import repartition_if_few_rows
from waybill.session import run_concurrently
from waybill.sources.inputs import InputTables
from waybill.sources.json_feeds import JsonFeeds
from waybill.sources.lake import Lake
from waybill.sources.loads import LoadBatch

log = logging.getLogger(__name__)

_MAX_OFFSET = 2**63 - 1


@dataclass(frozen=True)
class Feeds:
    """The current source feeds. Omitted feeds are not loaded."""

    scans: DataFrame | None = None
    parcels: DataFrame | None = None
    locations: DataFrame | None = None

    @classmethod
    def of(cls, inputs: InputTables | JsonFeeds) -> Feeds:
        """Return all three feeds of an input folder."""
        return cls(inputs.scan_feed, inputs.parcel_feed, inputs.location_feed)


@dataclass(frozen=True)
class LoadReport:
    """Offset range and record counts for one load; ``landed`` has an entry for each feed that had records."""

    load: LoadBatch
    read_from: int
    read_through: int
    records_read: int
    landed: dict[str, LandingCounts]


def land_feeds(
    lake: Lake, feeds: Feeds, landed_at: datetime | None = None
) -> LoadReport:
    """Upsert unread scan records and master data without committing the cursor."""
    interrupted_load = None if feeds.scans is None else lake.open_load()
    resumed_load, end_offset = interrupted_load or (None, _MAX_OFFSET)
    load = lake.begin_load(landed_at, resumed_load)
    cursor = lake.cursor()
    records_read, max_offset_read = 0, cursor
    merge_jobs = {}
    if feeds.scans is not None:
        # The cursor cannot track records with a null offset. They are read on every load but quarantined only once.
        records = feeds.scans.filter(
            f"feed_offset > {cursor} AND feed_offset <= {end_offset} OR feed_offset IS NULL"
        )
        agg_exprs = aliased_exprs(
            records="count(DISTINCT feed_offset) + count_if(feed_offset IS NULL)",
            highest=f"coalesce(max(feed_offset), {cursor})",
            tasks="approx_count_distinct(task)",
        )
        records_read, max_offset_read, num_partitions = (
            records.withColumn("task", spark_partition_id()).agg(*agg_exprs).first()
        )
        if 2 * num_partitions <= lake.spark.sparkContext.defaultParallelism:
            records = repartition_if_few_rows(records, records_read)
        if not resumed_load:
            lake.hold_open(load, max_offset_read)
        if records_read:
            merge_jobs["scans"] = partial(land_scans, lake, records, load)
    if feeds.parcels is not None:
        merge_jobs["parcels"] = partial(
            land_master, lake, lake.parcels, validate_parcels(feeds.parcels), load
        )
    if feeds.locations is not None:
        merge_jobs["locations"] = partial(
            land_master, lake, lake.locations, validate_locations(feeds.locations), load
        )
    counts_by_feed = dict(
        zip(merge_jobs, run_concurrently(lake.spark, *merge_jobs.values()), strict=True)
    )
    return LoadReport(load, cursor, max_offset_read, records_read, counts_by_feed)


def load_feeds(
    lake: Lake, feeds: Feeds, landed_at: datetime | None = None
) -> LoadReport:
    """Land the feeds, then commit the cursor at the highest offset read, including quarantined records."""
    report = land_feeds(lake, feeds, landed_at)
    if feeds.scans is not None:
        lake.commit_cursor(report.read_through)
    for feed_name, counts in report.landed.items():
        log.info(
            "%s: %s loaded %d, rejected %d",
            report.load.load_id,
            feed_name,
            counts.loaded,
            counts.rejected,
        )
    return report
