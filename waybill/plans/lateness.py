"""Late-arriving data analysis: the scans and dates a fixed lookback window misses, and how to size it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    datediff,
    explode,
    expr,
    lit,
    sequence,
    unix_date,
)

from waybill.functions.clock import utc_date, utc_midnight
from waybill.functions.columns import aliased_exprs
from waybill.models.staging import stage_scans
from waybill.models.star import StarSchema
from waybill.operators.frames import labels, union_all
from waybill.operators.ordered import with_sequence
from waybill.session import reliable_checkpoint


def _get_scans_with_lateness(star: StarSchema) -> DataFrame:
    """Return the landed scans from the history floor onward, with ``event_date`` and ``days_late``."""
    scans = star.landing.scan_events.filter(
        col("event_time") >= utc_midnight(star.settings.history_floor)
    )
    event_date = utc_date("event_time")
    return scans.withColumns(
        {
            "event_date": event_date,
            "days_late": datediff(utc_date("landed_at"), event_date),
        }
    )


def _is_covered_by_lookback(star: StarSchema) -> Column:
    """Return a predicate for scans within the lookback window of any run on or after their landing date."""
    return (col("days_late") <= star.settings.lookback_days) & (
        col("event_date") <= star.run_day.scalar()
    )


def simulate_routine_runs(star: StarSchema) -> StarSchema:
    """Return the star schema that daily routine runs would have built so far without backfills."""
    return StarSchema(
        star.landing,
        star.settings,
        scans=stage_scans(
            _get_scans_with_lateness(star).filter(_is_covered_by_lookback(star))
        ),
    )


def missed_days(star: StarSchema) -> DataFrame:
    """Return each event date with scans that routine runs missed, and the backfill range that covers it."""
    missed_by_day = (
        _get_scans_with_lateness(star)
        .filter(~_is_covered_by_lookback(star))
        .groupBy("event_date")
        .agg(
            *aliased_exprs(
                missing_scans="count(*)",
                parcels_affected="count(DISTINCT parcel_id)",
                max_days_late="max(days_late)",
            )
        )
    )
    # Gaps and islands: the date minus its row number is constant across consecutive dates.
    island_window = Window.partitionBy(unix_date("event_date") - col("sequence_no"))
    return with_sequence(reliable_checkpoint(missed_by_day), ["event_date"]).select(
        *missed_by_day.columns,
        F.min("event_date").over(island_window).alias("backfill_start"),
        date_add(F.max("event_date").over(island_window), 1).alias("backfill_end"),
    )


def lookback_options(star: StarSchema, longest: int = 30) -> DataFrame:
    """Count missed scans and affected parcels and dates for each lookback from 0 to ``longest`` days.

    A parcel or date is affected if its most delayed scan is missed. All three are pre-aggregated into
    a delay histogram, so evaluating more lookback values adds no work on the scan data.
    """
    scans = _get_scans_with_lateness(star).withColumn(
        "delay", expr(f"least(greatest(days_late, 0), {longest + 1})")
    )
    daily_counts = reliable_checkpoint(
        scans.groupBy("event_date", "delay").agg(*aliased_exprs(scans="count(*)"))
    )
    max_delay = aliased_exprs(delay="max(delay)")
    histogram = (
        union_all(
            [
                daily_counts.select("delay", "scans"),
                daily_counts.groupBy("event_date")
                .agg(*max_delay)
                .selectExpr("delay", "1 AS days"),
                scans.filter("delay > 0")
                .groupBy("parcel_id")
                .agg(*max_delay)
                .selectExpr("delay", "1 AS parcels"),
                labels(star.spark, "delay", [0]),
            ]
        )
        .groupBy("delay")
        .agg(
            *aliased_exprs(
                scans="coalesce(sum(scans), 0)",
                parcels="count(parcels)",
                days="count(days)",
            )
        )
    )
    options = histogram.withColumn(
        "lookback_days", explode(sequence(lit(0), lit(longest)))
    )
    return options.groupBy("lookback_days").agg(
        *aliased_exprs(
            scans_missed="sum(if(delay > lookback_days, scans, 0))",
            parcels_affected="sum(if(delay > lookback_days, parcels, 0))",
            days_to_backfill="sum(if(delay > lookback_days, days, 0))",
            covered_share="try_divide(sum(if(delay > lookback_days, 0, scans)), sum(scans))",
        )
    )
