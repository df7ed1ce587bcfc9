"""Streaming job that maintains a copy of the scan fact table directly from the feed.

Spark's state store tracks each event's latest version and the event dates of all its versions, so a
batch searches only those partitions for the existing row. It rewrites only the partitions in which a
row is inserted, deleted or updated; a redelivered record or a replayed batch writes nothing.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, explode, max_by, struct
from pyspark.sql.streaming import StreamingQuery

from waybill.functions.clock import utc_date
from waybill.ingest.scans import parse_scans
from waybill.models.scan_fact import scan_fact
from waybill.models.warehouse import Warehouse
from waybill.operators.selective_join import selective_join
from waybill.sources.table import ParquetTable, collect_distinct_dates
from waybill.streaming.runner import StreamRunner

_MODEL_NAME = "fct_parcel_scan"
_VERSION_COLUMNS = (
    "parcel_id",
    "event_ts",
    "event_date",
    "record_ts",
    "biz_step",
    "disposition",
    "location_gln",
    "read_point",
)


@dataclass(frozen=True)
class ScanFactStreamJob:
    """Maintains a scan fact table with the warehouse's schema and layout, however late the scans arrive."""

    runner: StreamRunner

    @property
    def table(self) -> ParquetTable:
        """The output fact table."""
        return replace(
            Warehouse(self.runner.lake).table(_MODEL_NAME),
            folder=self.runner.folder / _MODEL_NAME,
        )

    def start(self, feed: DataFrame) -> StreamingQuery:
        """Start or resume the stream."""
        latest_version = max_by(struct(*_VERSION_COLUMNS), "feed_offset").alias(
            "newest"
        )
        events = (
            parse_scans(feed)
            .filter("violation IS NULL")
            .withColumnsRenamed({"event_time": "event_ts", "record_time": "record_ts"})
            .withColumn("event_date", utc_date("event_ts"))
            .groupBy("event_id")
            .agg(latest_version, collect_set("event_date").alias("days"))
        )
        return self.runner.start("scan_fact", events, self._store, "update")

    def read(self) -> DataFrame:
        """Return the fact table as of the last batch."""
        return self.table.read()

    def _store(self, changed_events: DataFrame, _batch_id: int) -> None:
        lake = self.runner.lake
        is_in_scope = col("event_date") >= lake.settings.history_floor
        latest_events = changed_events.select("event_id", "newest.*").filter(
            is_in_scope
        )
        fact_rows = Warehouse(lake).prepared(
            _MODEL_NAME, scan_fact(latest_events, lake.settings.salt)
        )
        if not self.table.exists():
            self.table.overwrite(fact_rows)
            return

        event_ids = changed_events.select("event_id")
        candidate_dates = collect_distinct_dates(
            changed_events.select(explode("days").alias("day")), "day"
        )
        existing_rows = selective_join(
            self.table.read_days(candidate_dates), event_ids, ["event_id"], "left_semi"
        )
        version_counts = (
            latest_events.union(existing_rows.select(*latest_events.columns))
            .groupBy(*latest_events.columns)
            .count()
        )
        self.table.replace_keys(
            fact_rows,
            event_ids,
            collect_distinct_dates(version_counts.filter("count = 1"), "event_date"),
        )
