"""Ingestion jobs over a folder of input tables. Jobs that write data use a scratch lake."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from waybill.ingest import feed, lineage, quarantine
from waybill.ingest.loader import Feeds, land_feeds, load_feeds
from waybill.ingest.masters import (
    get_latest_valid_records,
    detect_parcel_changes,
    validate_parcels,
)
from waybill.ingest.product_events import land_product_events
from waybill.ingest.scans import parse_scans
from waybill.operators.frames import create_literal_df, union_all
from waybill.sources.folder import Folder
from waybill.sources.inputs import InputTables
from waybill.sources.lake import Lake, get_max_offset
from waybill.sources.landing import LANDING_DATE, LandingTable
from waybill.sources.loads import LoadBatch, LoadRange


def _read_with_load_flag(
    table: LandingTable, load: LoadBatch, flag_col: str
) -> DataFrame:
    """Read a landing table, replacing its load metadata with ``flag_col``, which is true for rows written by ``load``."""
    flagged_df = table.read().withColumn(flag_col, col("load_id") == load.load_id)
    return flagged_df.drop("landed_at", "load_id", "row_id", LANDING_DATE)


def parse_scan_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each scan record as typed columns, with its first contract violation."""
    return parse_scans(
        feed.deduplicate_records(InputTables(spark, data_dir).scan_feed)
    ).drop("payload")


def scan_feed_extras(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unmapped fields of each scan record."""
    return feed.extra_fields(InputTables(spark, data_dir).scan_feed)


def feed_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keys and JSON types seen in the scan feed, with their offset ranges."""
    return feed.schema_drift(InputTables(spark, data_dir).scan_feed)


def feed_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the offset range and size of each page of the unread feed."""
    inputs = InputTables(spark, data_dir)
    return feed.page_index(
        inputs.scan_feed, get_max_offset(inputs.scan_events, inputs.scan_quarantine)
    )


def feed_page_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unread records with their page numbers."""
    inputs = InputTables(spark, data_dir)
    return feed.paged_records(
        inputs.scan_feed, get_max_offset(inputs.scan_events, inputs.scan_quarantine)
    )


def feed_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a gapless sequence number for every landed and quarantined record."""
    inputs = InputTables(spark, data_dir)
    return feed.acceptance_sequence(inputs.scan_events, inputs.scan_quarantine)


def ingest_scan_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scan landing table after one load, with each row marked 'inserted', 'updated' or 'kept'."""
    inputs = InputTables(spark, data_dir)
    lake = Lake.scratch_copy(inputs, ["scan_events", "scan_quarantine"])
    load = load_feeds(lake, Feeds(scans=inputs.scan_feed)).load
    updated_df = lake.scan_events.superseded_by(LoadRange.of(load)).selectExpr(
        "event_id", "'updated' AS change"
    )
    return (
        _read_with_load_flag(lake.scan_events, load, "is_fresh")
        .join(updated_df, "event_id", "left")
        .withColumn(
            "change", expr("coalesce(change, if(is_fresh, 'inserted', 'kept'))")
        )
        .drop("extras", "is_fresh")
    )


def ingest_scan_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quarantine table after one load."""
    inputs = InputTables(spark, data_dir)
    lake = Lake.scratch_copy(inputs, ["scan_quarantine"])
    load = load_feeds(lake, Feeds(scans=inputs.scan_feed)).load
    return _read_with_load_flag(lake.scan_quarantine, load, "from_this_load")


def ingest_parcel_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parcel landing table after one load of its feed."""
    inputs = InputTables(spark, data_dir)
    lake = Lake.scratch_copy(inputs, ["parcels"])
    return _read_with_load_flag(
        lake.parcels,
        load_feeds(lake, Feeds(parcels=inputs.parcel_feed)).load,
        "restamped",
    )


def ingest_location_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the location landing table after one load of its feed."""
    inputs = InputTables(spark, data_dir)
    lake = Lake.scratch_copy(inputs, ["locations"])
    return _read_with_load_flag(
        lake.locations,
        load_feeds(lake, Feeds(locations=inputs.location_feed)).load,
        "restamped",
    )


def ingest_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a crash between the data commit and the cursor commit, returning one row per run.

    Run 1 loads the first half of the feed. Run 2 writes the rest but does not commit the cursor.
    Run 3 retries it from persisted state, and run 4 is a no-op.
    """
    full_feed = InputTables(spark, data_dir).scan_feed
    first_half = full_feed.filter(
        col("feed_offset") <= feed.middle_offset(full_feed, cursor=0)
    )
    runs = [
        (load_feeds, first_half),
        (land_feeds, full_feed),
        (load_feeds, full_feed),
        (load_feeds, full_feed),
    ]

    root = Folder.scratch(spark)
    results = []
    for run_no, (load_fn, scan_feed) in enumerate(runs, start=1):
        lake = Lake(root)
        report = load_fn(lake, Feeds(scans=scan_feed))
        row_counts = (
            lake.scan_events.read().count(),
            lake.scan_quarantine.read().count(),
        )
        results.append(
            (run_no, report.read_from, lake.cursor(), report.records_read, *row_counts)
        )
    return create_literal_df(
        spark,
        results,
        "run_no int, cursor_before bigint, cursor_after bigint, records_read bigint, "
        "scan_rows bigint, quarantine_rows bigint",
    )


class _FailingTable(LandingTable):
    def merge(self, batch: DataFrame, load: LoadBatch) -> int:
        raise InterruptedError(f"the load stopped before {self.name} was merged")


def landed_row_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each landed row's id and load after retrying a load that failed between its two scan merges."""
    inputs = InputTables(spark, data_dir)
    failing_lake = Lake.scratch_copy(inputs)
    before_df = lineage.snapshot_row_ids(failing_lake)
    failing_lake.scan_quarantine = _FailingTable(**vars(failing_lake.scan_quarantine))
    try:
        load = load_feeds(failing_lake, Feeds.of(inputs)).load
    except InterruptedError:
        load = load_feeds(Lake(failing_lake.root), Feeds.of(inputs)).load
    return lineage.trace_row_lineage(
        lineage.row_ids(Lake(failing_lake.root)), before_df, load
    )


def quarantine_triage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rejected and resolved record counts per landing date and violation."""
    inputs = InputTables(spark, data_dir)
    return quarantine.triage(inputs.scan_quarantine, inputs.scan_events)


def quarantine_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay quarantined records into the scan table and return the outcome of each."""
    inputs = InputTables(spark, data_dir)
    lake = Lake.scratch_copy(inputs, ["scan_events"])
    return quarantine.replay(lake, inputs.scan_quarantine, lake.begin_load())


def parcel_master_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parcels whose source master data is new or changed."""
    inputs = InputTables(spark, data_dir)
    source_df = get_latest_valid_records(
        validate_parcels(inputs.parcel_feed), "parcel_id"
    )
    return detect_parcel_changes(source_df, inputs.parcels).select(
        "parcel_id", "change", "changed_columns", "record_no"
    )


def product_events_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product landing and quarantine tables after one load, one row per ``target`` and key."""
    lake = Lake.scratch(spark)
    land_product_events(
        lake, InputTables(spark, data_dir).product_feed, lake.begin_load()
    )
    landed_df = lake.product_events.read().selectExpr(
        "'landed' AS target",
        "event_id AS row_key",
        "event_time",
        "user_id",
        "event_type",
        "value",
        "extras",
    )
    quarantined_df = lake.product_quarantine.read().selectExpr(
        "'quarantined' AS target",
        "quarantine_key AS row_key",
        "event_time",
        "violation",
    )
    return union_all([landed_df, quarantined_df])
