"""Inactivity alerts for in-transit parcels that go too long without a recorded scan.

Record time is bucketed into spans the length of the inactivity threshold. A gap within one span
cannot exceed the threshold, so only a parcel's first and last scan in each span need to be stored,
regardless of scan count or arrival order. A batch re-evaluates only the parcels it contains and
those that time out as it advances the watermark.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    greatest,
    isnull,
    lead,
    lit,
    pmod,
    timestamp_micros,
    unix_date,
    unix_micros,
)
from pyspark.sql.streaming import StreamingQuery

from waybill.functions.clock import add_duration, utc_date
from waybill.functions.columns import aliased_exprs
from waybill.operators.sizing import broadcast_if_small
from waybill.session import reliable_checkpoint, run_concurrently
from waybill.streaming.live_table import StreamingUpsertTable
from waybill.streaming.runner import StreamRunner

# Columns of scan_events required to detect parcel inactivity.
INACTIVITY_INPUT_COLUMNS = (
    "parcel_id",
    "event_id",
    "record_time",
    "biz_step",
    "disposition",
)

_SPAN_START_COLUMN = "span_start"
_KEY_COLUMNS = ("parcel_id", _SPAN_START_COLUMN)
_ALERT_COLUMNS = ("event_id", "silent_since", "resumed_at")
_WATERMARKS_FILE = "silent_parcels_clocks.json"


def _aggregate_activity(activity: DataFrame) -> DataFrame:
    """Aggregate to one row per parcel and span, taking ``event_id`` and ``silent_since`` from its last scan."""
    return activity.groupBy(*_KEY_COLUMNS).agg(
        *aliased_exprs(
            first_heard="min(first_heard)",
            event_id="max_by(event_id, struct(silent_since, event_id))",
            silent_since="max(silent_since)",
            finishes="bool_or(finishes)",
            is_silence="bool_or(is_silence)",
        )
    )


@dataclass(frozen=True)
class ParcelInactivityMonitor:
    """Opens an alert per inactivity gap, closes it when scans resume, and retracts it if late data invalidates it."""

    runner: StreamRunner
    dim_biz_step: DataFrame

    @property
    def _spans(self) -> StreamingUpsertTable:
        return self.runner.live_table(
            "parcel_activity", _KEY_COLUMNS, _SPAN_START_COLUMN
        )

    @property
    def _alerts(self) -> StreamingUpsertTable:
        return self.runner.live_table(
            "silent_parcels", _KEY_COLUMNS, _SPAN_START_COLUMN
        )

    @property
    def _tolerated(self) -> timedelta:
        return timedelta(days=self.runner.lake.settings.silence_days)

    def start(self, scan_events: DataFrame) -> StreamingQuery:
        """Start or resume the stream."""
        return self.runner.start("silent_parcels", scan_events, self._store)

    def read(self) -> DataFrame:
        """Return the open and closed alerts as of the last batch, excluding retracted ones."""
        return (
            self._alerts.read()
            .filter("is_silence")
            .select("parcel_id", *_ALERT_COLUMNS)
        )

    def _store(self, scan_events: DataFrame, batch_id: int) -> None:
        affected_spans = batch_activity = reliable_checkpoint(
            self._activity_in(scan_events)
        )
        previous_micros, current_micros = self._advance_clock(batch_activity, batch_id)
        previous_watermark, watermark = (
            timestamp_micros(lit(micros).cast("bigint"))
            for micros in (previous_micros, current_micros)
        )
        stored_spans = (
            None
            if previous_micros is None
            else self._spans.versions_before(
                batch_id, self._spans_still_open(previous_micros)
            )
        )
        if stored_spans is not None:
            expires_in_batch = col("silent_since").between(
                *(
                    add_duration(ts, -self._tolerated)
                    for ts in (previous_watermark, watermark)
                )
            )
            timed_out = stored_spans.filter(
                expires_in_batch & isnull("resumed_at") & ~col("has_finished")
            )
            affected_spans = batch_activity.union(
                reliable_checkpoint(timed_out.select(*batch_activity.columns))
            )

        history = affected_spans.union(
            self._spans.before(batch_id, affected_spans, ["parcel_id"])
        )
        evaluated_spans = reliable_checkpoint(
            self._judged(_aggregate_activity(history), watermark)
        )
        alerts = evaluated_spans.filter("is_silence OR was_silence").select(
            *_KEY_COLUMNS, *_ALERT_COLUMNS, "is_silence"
        )
        run_concurrently(
            batch_activity.sparkSession,
            lambda: self._spans.upsert(evaluated_spans.drop("was_silence"), batch_id),
            lambda: self._alerts.upsert(alerts, batch_id),
        )

    def _activity_in(self, scan_events: DataFrame) -> DataFrame:
        record_date = utc_date("record_time")
        steps = broadcast_if_small(
            self.dim_biz_step.select("biz_step", "disposition", "is_terminal")
        )
        scans = scan_events.join(
            steps, ["biz_step", "disposition"], "left"
        ).withColumns(
            {
                _SPAN_START_COLUMN: record_date
                - pmod(unix_date(record_date), self._tolerated.days),
                "first_heard": col("record_time"),
                "silent_since": col("record_time"),
                "finishes": coalesce("is_terminal", lit(False)),
                "is_silence": lit(False),
            }
        )
        return _aggregate_activity(scans)

    def _spans_still_open(self, watermark_micros: int) -> list[date]:
        """List the span partitions recent enough to contain a scan that had not timed out at the watermark."""
        watermark_date = date(1970, 1, 1) + timedelta(microseconds=watermark_micros)
        return [
            span_start
            for span_start in self._spans.days()
            if watermark_date - span_start <= 2 * self._tolerated
        ]

    def _advance_clock(
        self, batch_activity: DataFrame, batch_id: int
    ) -> tuple[int | None, int | None]:
        """Return the watermark (max record time, in microseconds) before and after a batch, persisting both for replay."""
        state = self.runner.lake.state
        previous_micros = state.read_json(_WATERMARKS_FILE, {}).get(str(batch_id - 1))
        watermark_expr = greatest(
            unix_micros(F.max("silent_since")), lit(previous_micros)
        )
        current_micros = batch_activity.agg(watermark_expr).first()[0]
        state.write_json(
            _WATERMARKS_FILE, {batch_id - 1: previous_micros, batch_id: current_micros}
        )
        return previous_micros, current_micros

    def _judged(self, spans: DataFrame, watermark: Column) -> DataFrame:
        """Flag the spans followed by an inactivity gap. ``spans`` must contain each parcel's full history."""
        # There is one row per span, so each parcel's window size is bounded by the date range.
        parcel_window = Window.partitionBy("parcel_id").orderBy(_SPAN_START_COLUMN)
        exceeds_threshold = coalesce("resumed_at", watermark) > add_duration(
            "silent_since", self._tolerated
        )
        return (
            spans.withColumnRenamed("is_silence", "was_silence")
            .withColumn("resumed_at", lead("first_heard").over(parcel_window))
            .withColumn("has_finished", bool_or("finishes").over(parcel_window))
            .withColumn("is_silence", ~col("has_finished") & exceeds_threshold)
        )
