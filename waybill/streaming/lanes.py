"""Registry of named streaming jobs and their input tables."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from waybill.models.star import StarSchema
from waybill.sources.inputs import InputTables
from waybill.streaming.journeys import JourneyStreamJob, ScorecardStreamJob
from waybill.streaming.landing import LandingStreamJob
from waybill.streaming.monitors import (
    HourlyVolumeMonitor,
    QuarantineRateMonitor,
    SiteFreshnessMonitor,
)
from waybill.streaming.runner import StreamRunner, read_parquet_stream
from waybill.streaming.scan_fact import ScanFactStreamJob
from waybill.streaming.silence import ParcelInactivityMonitor


class StreamJob(Protocol):
    """Interface for a streaming job that maintains an output table."""

    def start(self, *streams: DataFrame) -> StreamingQuery:
        """Start or resume the stream."""

    def read(self) -> DataFrame:
        """Return the table as of the last batch."""


@dataclass(frozen=True)
class StreamJobSpec:
    """A job's streaming input tables and the factory that builds it from a runner and the static models."""

    tables: tuple[str, ...]
    make: Callable[[StreamRunner, StarSchema], StreamJob]

    def job(self, runner: StreamRunner, inputs: InputTables) -> StreamJob:
        """Build the job using the static tables from ``inputs``."""
        return self.make(runner, StarSchema(inputs, runner.lake.settings))

    def start(
        self, runner: StreamRunner, inputs: InputTables, files_per_batch: int
    ) -> StreamingQuery:
        """Start the job, streaming each input table from a directory that a producer appends files to."""
        streams = (
            read_parquet_stream(
                inputs.spark,
                inputs.path(table),
                getattr(inputs, table).schema,
                files_per_batch,
            )
            for table in self.tables
        )
        return self.job(runner, inputs).start(*streams)


STREAM_JOB_SPECS = {
    "ingest": StreamJobSpec(("scan_feed",), lambda runner, _: LandingStreamJob(runner)),
    "scan-fact": StreamJobSpec(
        ("scan_feed",), lambda runner, _: ScanFactStreamJob(runner)
    ),
    "hourly-volume": StreamJobSpec(
        ("scan_feed",), lambda runner, _: HourlyVolumeMonitor(runner)
    ),
    "journeys": StreamJobSpec(("scan_events",), JourneyStreamJob),
    "scorecard": StreamJobSpec(("scan_events",), ScorecardStreamJob),
    "quarantine-alerts": StreamJobSpec(
        ("scan_events", "scan_quarantine"),
        lambda runner, _: QuarantineRateMonitor(runner),
    ),
    "silent-parcels": StreamJobSpec(
        ("scan_events",),
        lambda runner, star: ParcelInactivityMonitor(runner, star.dim_biz_step),
    ),
    "site-freshness": StreamJobSpec(
        ("scan_events",),
        lambda runner, star: SiteFreshnessMonitor(runner, star.dim_location),
    ),
}
