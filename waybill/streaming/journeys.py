"""Streaming jobs that maintain parcel journeys and the scorecard from landed scans.

Milestones are kept in Spark's state store using the same aggregation as batch builds. Each
micro-batch emits the complete, current milestones for only the parcels it affects.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count
from pyspark.sql.streaming import StreamingQuery

from waybill.functions.clock import utc_midnight
from waybill.functions.columns import aliased_exprs
from waybill.models.documentation import with_column_metadata
from waybill.models.journeys import (
    classify_staged_scans,
    derive_journey_metrics,
    aggregate_milestones,
)
from waybill.models.scorecard import (
    SCORECARD_GRAIN,
    SERVICE_COUNTS,
    SERVICE_RATES,
    sum_service_counts,
    with_destination_gln,
)
from waybill.models.star import StarSchema
from waybill.models.warehouse import PROMISED_WEEK, with_promised_week
from waybill.operators.selective_join import selective_join
from waybill.session import reliable_checkpoint, run_concurrently
from waybill.streaming.live_table import StreamingUpsertTable
from waybill.streaming.runner import StreamRunner

# Columns of scan_events required to build journeys.
JOURNEY_INPUT_COLUMNS = (
    "parcel_id",
    "event_time",
    "biz_step",
    "disposition",
    "location_gln",
)


def _aggregate_milestones(scan_events: DataFrame, star: StarSchema) -> DataFrame:
    scans = scan_events.withColumnRenamed("event_time", "event_ts")
    in_scope_scans = scans.filter(
        col("event_ts") >= utc_midnight(star.settings.history_floor)
    )
    return aggregate_milestones(
        classify_staged_scans(in_scope_scans, star.dim_biz_step, star.dim_location)
    )


def _build_journeys(changed_milestones: DataFrame, star: StarSchema) -> DataFrame:
    row_count, min_id, max_id = changed_milestones.agg(
        count("*"), F.min("parcel_id"), F.max("parcel_id")
    ).first()
    # If tracking numbers are issued sequentially, the range filter lets Spark skip files of long-completed parcels.
    parcels_in_range = star.dim_parcel.filter(col("parcel_id").between(min_id, max_id))
    parcel_milestones = selective_join(
        parcels_in_range, changed_milestones, ["parcel_id"], picked_rows=row_count
    )
    return with_promised_week(
        derive_journey_metrics(parcel_milestones, star.settings.salt)
    )


@dataclass(frozen=True)
class JourneyStreamJob:
    """Maintains one journey row per parcel. ``star`` provides the static parcel, location and step dimensions."""

    runner: StreamRunner
    star: StarSchema

    @property
    def _journeys(self) -> StreamingUpsertTable:
        return self.runner.live_table("journeys", ["journey__sk"], PROMISED_WEEK)

    def start(self, scan_events: DataFrame) -> StreamingQuery:
        """Start or resume the stream."""
        return self.runner.start(
            "journeys",
            _aggregate_milestones(scan_events, self.star),
            self._store,
            "update",
        )

    def read(self) -> DataFrame:
        """Return the journeys as of the last batch."""
        return with_column_metadata(
            self._journeys.read().drop(PROMISED_WEEK), self.star.settings.masking_tag
        )

    def _store(self, changed_milestones: DataFrame, batch_id: int) -> None:
        self._journeys.upsert(_build_journeys(changed_milestones, self.star), batch_id)


@dataclass(frozen=True)
class ScorecardStreamJob:
    """Incrementally maintains the scorecard's counts and rates.

    Each delivery's contribution to its scorecard row is stored. When a late scan changes the delivery,
    the old contribution is retracted and the new one is added, so no day needs a full recomputation.
    """

    runner: StreamRunner
    star: StarSchema

    @property
    def _deliveries(self) -> StreamingUpsertTable:
        return self.runner.live_table(
            "scorecard_deliveries", ["journey__sk"], PROMISED_WEEK
        )

    @property
    def _cells(self) -> StreamingUpsertTable:
        return self.runner.live_table("scorecard", SCORECARD_GRAIN, "delivered_date")

    def start(self, scan_events: DataFrame) -> StreamingQuery:
        """Start or resume the stream."""
        return self.runner.start(
            "scorecard",
            _aggregate_milestones(scan_events, self.star),
            self._store,
            "update",
        )

    def read(self) -> DataFrame:
        """Return the scorecard rows that have deliveries and a known destination, as of the last batch."""
        scorecard = self._cells.read().filter("parcels_delivered > 0")
        return with_destination_gln(scorecard, self.star.dim_location).select(
            "*", *aliased_exprs(**SERVICE_RATES)
        )

    def _store(self, changed_milestones: DataFrame, batch_id: int) -> None:
        outcome_columns = [
            "is_delivered",
            "is_on_time",
            "is_first_attempt_success",
            "has_exception",
        ]
        # A later scan cannot undo a delivery, so undelivered parcels have no earlier contribution to retract.
        delivered = _build_journeys(
            changed_milestones.filter("delivered_ts IS NOT NULL"), self.star
        )
        current = reliable_checkpoint(
            delivered.select(
                "journey__sk", PROMISED_WEEK, *SCORECARD_GRAIN, *outcome_columns
            )
        )
        previous = self._deliveries.before(
            batch_id, current, ["journey__sk", PROMISED_WEEK]
        )

        negated_counts = {name: f"-{expr}" for name, expr in SERVICE_COUNTS.items()}
        additions = current.groupBy(*SCORECARD_GRAIN).agg(
            *aliased_exprs(**SERVICE_COUNTS)
        )
        deltas = reliable_checkpoint(
            additions.union(
                previous.groupBy(*SCORECARD_GRAIN).agg(*aliased_exprs(**negated_counts))
            )
        )
        totals = (
            deltas.union(self._cells.before(batch_id, deltas, SCORECARD_GRAIN))
            .groupBy(*SCORECARD_GRAIN)
            .agg(*sum_service_counts())
        )
        run_concurrently(
            self.star.spark,
            lambda: self._deliveries.upsert(current, batch_id),
            lambda: self._cells.upsert(totals, batch_id),
        )
