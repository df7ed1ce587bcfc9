"""Streaming monitors for the scan feed: volume per site, quarantine rate and site freshness."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import trunc, window
from pyspark.sql.streaming import StreamingQuery

from waybill.functions.clock import exact_hours_between, utc_date, utc_hour
from waybill.functions.columns import aliased_exprs
from waybill.ingest.scans import parse_scans
from waybill.operators.latest import deduplicate_within_batches
from waybill.operators.sizing import broadcast_if_small
from waybill.quality.business_checks import (
    QUARANTINE_COUNTS,
    exceeds_quarantine_threshold,
    union_with_quarantine_flag,
)
from waybill.quality.freshness import freshness_status
from waybill.sources.table import ParquetTable
from waybill.streaming.live_table import StreamingUpsertTable
from waybill.streaming.runner import StreamRunner

ALERT_WINDOW, ALERT_SLIDE = "6 hours", "1 hour"

_WEEK_COLUMN = "week"


def _with_week(df: DataFrame, timestamp_column: str) -> DataFrame:
    return df.withColumn(_WEEK_COLUMN, trunc(utc_date(timestamp_column), "week"))


@dataclass(frozen=True)
class HourlyVolumeMonitor:
    """Counts distinct scans and deliveries per site and hour, directly from the feed."""

    runner: StreamRunner

    @property
    def _table(self) -> StreamingUpsertTable:
        return self.runner.live_table(
            "hourly_volume", ["location_gln", "hour_start"], _WEEK_COLUMN
        )

    def start(self, feed: DataFrame) -> StreamingQuery:
        """Start or resume the stream."""
        # Deduplicate deliveries separately from scans, since an event may become a delivery only in a later version.
        events = (
            parse_scans(feed)
            .filter("violation IS NULL")
            .select(
                "location_gln",
                utc_hour("event_time").alias("hour_start"),
                "event_id",
                *aliased_exprs(
                    as_delivery="explode(array_distinct(array(false, biz_step = 'delivering')))"
                ),
            )
        )
        hourly_counts = (
            deduplicate_within_batches(events)
            .dropDuplicates()
            .groupBy("location_gln", "hour_start")
            .agg(
                *aliased_exprs(
                    scans="count_if(NOT as_delivery)",
                    deliveries="count_if(as_delivery)",
                )
            )
        )
        return self.runner.start("hourly_volume", hourly_counts, self._store, "update")

    def read(self) -> DataFrame:
        """Return the hourly counts as of the last batch."""
        return self._table.read().drop(_WEEK_COLUMN)

    def _store(self, hourly_counts: DataFrame, batch_id: int) -> None:
        self._table.upsert(_with_week(hourly_counts, "hour_start"), batch_id)


@dataclass(frozen=True)
class QuarantineRateMonitor:
    """Monitors the quarantine rate in sliding windows over landing time."""

    runner: StreamRunner

    @property
    def _table(self) -> StreamingUpsertTable:
        return self.runner.live_table(
            "quarantine_alerts", ["window_start"], _WEEK_COLUMN
        )

    def start(
        self, scan_events: DataFrame, scan_quarantine: DataFrame
    ) -> StreamingQuery:
        """Start or resume the stream."""
        window_counts = (
            union_with_quarantine_flag(scan_events, scan_quarantine, "landed_at")
            .groupBy(window("landed_at", ALERT_WINDOW, ALERT_SLIDE))
            .agg(*aliased_exprs(**QUARANTINE_COUNTS))
        )
        is_alert = exceeds_quarantine_threshold(
            self.runner.lake.settings.max_quarantine_percent
        ).alias("is_alert")
        window_metrics = window_counts.select(
            *aliased_exprs(window_start="window.start"), *QUARANTINE_COUNTS, is_alert
        )
        return self.runner.start(
            "quarantine_alerts", window_metrics, self._store, "update"
        )

    def read(self) -> DataFrame:
        """Return each window's counts and alert flag as of the last batch."""
        return self._table.read().drop(_WEEK_COLUMN)

    def _store(self, window_metrics: DataFrame, batch_id: int) -> None:
        self._table.upsert(_with_week(window_metrics, "window_start"), batch_id)


@dataclass(frozen=True)
class SiteFreshnessMonitor:
    """Assigns each known site a freshness status based on how far its latest scan lags the feed's latest."""

    runner: StreamRunner
    dim_location: DataFrame

    @property
    def _table(self) -> ParquetTable:
        return self.runner.snapshot_table("site_freshness")

    def start(self, scan_events: DataFrame) -> StreamingQuery:
        """Start or resume the stream. Unknown sites share a null key, so state is bounded by the known site count."""
        known_sites = broadcast_if_small(
            self.dim_location.selectExpr("location_gln", "location_gln AS site")
        )
        site_activity = (
            scan_events.join(known_sites, "location_gln", "left")
            .groupBy(*aliased_exprs(location_gln="site"))
            .agg(
                *aliased_exprs(scans="count(*)", newest_record_time="max(record_time)")
            )
        )
        return self.runner.start(
            "site_freshness", site_activity, self._store, "complete"
        )

    def read(self) -> DataFrame:
        """Return each site's freshness status as of the last batch."""
        return self._table.read()

    def _store(self, site_activity: DataFrame, _batch_id: int) -> None:
        lag_hours = exact_hours_between(
            "newest_record_time",
            site_activity.agg(F.max("newest_record_time")).scalar(),
        )
        sites = (
            self.dim_location.select("location_gln")
            .join(site_activity, "location_gln", "left")
            .fillna({"scans": 0})
        )
        self._table.overwrite(
            sites.withColumn(
                "status", freshness_status(lag_hours, self.runner.lake.settings)
            )
        )
