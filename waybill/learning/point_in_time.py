"""Point-in-time features that prevent data leakage by using only records the source had accepted at the time."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame

from waybill.functions.clock import add_duration
from waybill.functions.columns import aliased_exprs
from waybill.functions.keys import surrogate_key
from waybill.models.star import StarSchema
from waybill.operators.frames import union_all
from waybill.operators.ordered import with_running_totals
from waybill.operators.salted_join import salted_join
from waybill.session import reliable_checkpoint

OBSERVATION_DELAY = timedelta(hours=12)
LOOKBACK_WINDOW = timedelta(days=7)


def _parcel_timeline(star: StarSchema) -> DataFrame:
    """Return the observation time, delivery record time and late flag for parcels in ``dim_parcel``."""
    milestones = (
        star.scans.filter("biz_step IN ('commissioning', 'delivering')")
        .groupBy("parcel_id")
        .agg(
            *aliased_exprs(
                label_recorded="min(record_ts) FILTER (WHERE biz_step = 'commissioning')",
                delivery="min(struct(record_ts, event_ts)) FILTER (WHERE biz_step = 'delivering')",
            )
        )
    )
    return milestones.join(star.dim_parcel, "parcel_id").select(
        "parcel_id",
        "destination_gln",
        add_duration("label_recorded", OBSERVATION_DELAY).alias("as_of_ts"),
        *aliased_exprs(
            delivery_recorded="delivery.record_ts",
            was_late="int(delivery.event_ts > promised_delivery_ts)",
        ),
    )


def _recent_deliveries(timeline: DataFrame) -> DataFrame:
    """Count deliveries to each observation's destination over the preceding week.

    Joining observations to deliveries would be quadratic in a depot's volume. Instead, each delivery
    emits +1 when it is recorded and -1 a week later, and each observation takes the running total
    as of its timestamp.
    """
    deliveries = timeline.filter(
        "delivery_recorded IS NOT NULL AND destination_gln IS NOT NULL"
    )
    deltas = deliveries.withColumn(
        "forgotten", add_duration("delivery_recorded", LOOKBACK_WINDOW)
    ).selectExpr(
        "destination_gln",
        "stack(2, delivery_recorded, 1, was_late, forgotten, -1, -was_late) AS (at, delivered, late)",
    )
    observations = timeline.filter("as_of_ts IS NOT NULL").selectExpr(
        "destination_gln", "as_of_ts AS at", "0 AS delivered", "0 AS late", "parcel_id"
    )
    # Deltas have a null parcel_id, so they sort before an observation with the same timestamp.
    running_totals = with_running_totals(
        union_all([deltas, observations]),
        ["destination_gln"],
        ["at", "parcel_id"],
        ["delivered", "late"],
    )
    return running_totals.filter("parcel_id IS NOT NULL").selectExpr(
        "parcel_id",
        "at AS as_of_ts",
        "delivered_running AS recent_deliveries",
        "late_running AS recent_late",
    )


def features_after_labelling(star: StarSchema) -> DataFrame:
    """Return parcel and destination features as of 12 hours after each shipping label was recorded."""
    timeline = reliable_checkpoint(_parcel_timeline(star))
    observations = timeline.select("parcel_id", "as_of_ts").dropna()
    scan_features = (
        salted_join(star.scans, observations, "parcel_id", spread_by="event_id")
        .filter("record_ts <= as_of_ts")
        .groupBy("parcel_id")
        .agg(
            *aliased_exprs(
                scans_known="count(*)",
                last_step="max_by(biz_step, struct(event_ts, event_id))",
            )
        )
    )
    return scan_features.join(_recent_deliveries(timeline), "parcel_id").select(
        surrogate_key(star.settings.salt, "parcel_id").alias("parcel__fk"),
        "as_of_ts",
        "scans_known",
        "last_step",
        "recent_deliveries",
        "recent_late",
    )
