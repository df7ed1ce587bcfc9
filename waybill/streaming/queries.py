"""Queries that replay input tables through a streaming job into a scratch lake and return its output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from waybill.models.journeys import MILESTONES
from waybill.models.star import StarSchema
from waybill.sources.inputs import InputTables
from waybill.sources.lake import Lake
from waybill.streaming.journeys import (
    JOURNEY_INPUT_COLUMNS,
    JourneyStreamJob,
    ScorecardStreamJob,
)
from waybill.streaming.landing import LandingStreamJob
from waybill.streaming.monitors import (
    HourlyVolumeMonitor,
    QuarantineRateMonitor,
    SiteFreshnessMonitor,
)
from waybill.streaming.runner import StreamRunner, replay_table
from waybill.streaming.scan_fact import ScanFactStreamJob
from waybill.streaming.silence import INACTIVITY_INPUT_COLUMNS, ParcelInactivityMonitor


def _create_inputs_and_runner(
    spark: SparkSession, data_dir: str
) -> tuple[InputTables, StreamRunner]:
    return InputTables(spark, data_dir), StreamRunner(Lake.scratch(spark))


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the full feed and return the landed and quarantined records, one row per ``target`` and key."""
    inputs, runner = _create_inputs_and_runner(spark, data_dir)
    job = LandingStreamJob(runner)
    job.start(replay_table(inputs, "scan_feed")).awaitTermination()
    return job.read()


def stream_scan_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the full feed and return the scan fact table."""
    inputs, runner = _create_inputs_and_runner(spark, data_dir)
    job = ScanFactStreamJob(runner)
    job.start(replay_table(inputs, "scan_feed")).awaitTermination()
    return job.read().select(
        "scan__sk",
        "parcel__fk",
        "event_id",
        "event_ts",
        "event_date",
        "record_ts",
        "capture_lag_hours",
    )


def stream_journeys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all landed scans and return the parcel journeys."""
    inputs, runner = _create_inputs_and_runner(spark, data_dir)
    job = JourneyStreamJob(runner, StarSchema(inputs))
    job.start(
        replay_table(inputs, "scan_events", JOURNEY_INPUT_COLUMNS)
    ).awaitTermination()
    return job.read().select(
        "parcel_id",
        *MILESTONES,
        "last_scan_ts",
        "delivery_attempts",
        "exception_events",
        "scan_count",
        "is_on_time",
        "is_first_attempt_success",
    )


def stream_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all landed scans and return the scorecard."""
    inputs, runner = _create_inputs_and_runner(spark, data_dir)
    job = ScorecardStreamJob(runner, StarSchema(inputs))
    job.start(
        replay_table(inputs, "scan_events", JOURNEY_INPUT_COLUMNS)
    ).awaitTermination()
    return job.read().select(
        "delivered_date",
        "destination_gln",
        "service_level",
        "parcels_delivered",
        "parcels_on_time",
        "parcels_first_attempt",
        "on_time_rate",
    )


def stream_hourly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the full feed and return scan and delivery counts per site and hour."""
    inputs, runner = _create_inputs_and_runner(spark, data_dir)
    monitor = HourlyVolumeMonitor(runner)
    monitor.start(replay_table(inputs, "scan_feed")).awaitTermination()
    return monitor.read()


def stream_quarantine_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream both landing tables and return the quarantine metrics for each sliding window."""
    inputs, runner = _create_inputs_and_runner(spark, data_dir)
    monitor = QuarantineRateMonitor(runner)
    streams = [
        replay_table(inputs, table, ["landed_at"])
        for table in ("scan_events", "scan_quarantine")
    ]
    monitor.start(*streams).awaitTermination()
    return monitor.read()


def stream_silent_parcels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all landed scans and return the inactivity alerts for in-transit parcels."""
    inputs, runner = _create_inputs_and_runner(spark, data_dir)
    monitor = ParcelInactivityMonitor(runner, StarSchema(inputs).dim_biz_step)
    monitor.start(
        replay_table(inputs, "scan_events", INACTIVITY_INPUT_COLUMNS)
    ).awaitTermination()
    return monitor.read()


def stream_site_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all landed scans and return each site's freshness status."""
    inputs, runner = _create_inputs_and_runner(spark, data_dir)
    monitor = SiteFreshnessMonitor(runner, StarSchema(inputs).dim_location)
    monitor.start(
        replay_table(inputs, "scan_events", ["location_gln", "record_time"])
    ).awaitTermination()
    return monitor.read()
