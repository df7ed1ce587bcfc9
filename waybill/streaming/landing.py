"""Streaming ingestion of the scan feed into the same landing tables that batch runs use."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from waybill.ingest.scans import land_scans, parse_scans
from waybill.operators.sizing import repartition_if_small
from waybill.sources.loads import LoadBatch
from waybill.streaming.runner import StreamRunner

_LAST_BATCH_FILE = "stream_ingest_load.json"


@dataclass(frozen=True)
class LandingStreamJob:
    """Upserts feed records into the scan and quarantine tables.

    A row is replaced only by one with a higher offset, so out-of-order and replayed batches are safe.
    Each batch is one load and reuses its load ID on replay.
    """

    runner: StreamRunner

    def start(self, feed: DataFrame) -> StreamingQuery:
        """Start or resume the stream."""
        return self.runner.start("ingest", feed, self._store)

    def read(self) -> DataFrame:
        """Return an overview of both tables, with one row per ``target`` and key."""
        lake = self.runner.lake
        common_columns = ["feed_offset", "parcel_id", "event_time"]
        landed = lake.scan_events.read().selectExpr(
            "'landed' AS target",
            "event_id AS row_key",
            *common_columns,
            "string(NULL) AS violation",
        )
        quarantined = parse_scans(
            lake.scan_quarantine.read().select(
                "quarantine_key", "feed_offset", "payload"
            )
        )
        return landed.union(
            quarantined.selectExpr(
                "'quarantined'", "quarantine_key", *common_columns, "violation"
            )
        )

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        lake = self.runner.lake
        last_load = lake.state.read_json(_LAST_BATCH_FILE, {})
        load = lake.begin_load(
            resumed=(
                LoadBatch.from_json(last_load)
                if last_load.get("batch_id") == batch_id
                else None
            )
        )
        lake.state.write_json(
            _LAST_BATCH_FILE, {"batch_id": batch_id, **load.to_json()}
        )
        land_scans(lake, repartition_if_small(batch_df), load)
