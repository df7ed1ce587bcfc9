"""Operational views of the network: volume, capture lag, hub dwell, backlog and parcel status."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    expr,
    greatest,
    lead,
    least,
    when,
)

from waybill.analytics.service import LONG_DWELL_HOURS
from waybill.functions.clock import SECONDS_PER_HOUR, seconds_between, utc_date
from waybill.functions.columns import aliased_exprs
from waybill.models.journeys import MILESTONES
from waybill.models.star import StarSchema
from waybill.operators.ordered import with_previous_row
from waybill.operators.percentiles import percentile, build_ranked_histogram
from waybill.operators.sizing import broadcast_if_small
from waybill.session import reliable_checkpoint

OFFLINE_LAG_HOURS = 6


def _site_name_lookup(dim_location: DataFrame) -> DataFrame:
    return broadcast_if_small(dim_location.select("location_gln", "location_name"))


def step_volume(scans: DataFrame, dim_biz_step: DataFrame) -> DataFrame:
    """Count scans, parcels and sites per day and step; steps missing from the dimension get a null label."""
    step_keys = ["biz_step", "disposition"]
    volumes = scans.groupBy("event_date", *step_keys).agg(
        count("*").alias("scans"),
        count_distinct("parcel_id").alias("parcel_count"),
        count_distinct("location_gln").alias("location_count"),
    )
    step_lookup = broadcast_if_small(
        dim_biz_step.select(*step_keys, "step_label", "step_category")
    )
    return volumes.join(step_lookup, step_keys, "left").select(
        "event_date",
        *step_keys,
        "step_label",
        "step_category",
        "scans",
        "parcel_count",
        "location_count",
    )


def capture_lag(scans: DataFrame, dim_location: DataFrame) -> DataFrame:
    """Return exact per-site statistics for the lag between a scan's event time and record time."""
    lags = scans.select(
        "location_gln", seconds_between("event_ts", "record_ts").alias("lag")
    )
    lag_stats = (
        build_ranked_histogram(
            lags, ["location_gln"], "lag", band_width=SECONDS_PER_HOUR
        )
        .groupBy("location_gln")
        .agg(
            *aliased_exprs(
                scans="sum(occurrences)",
                negative_lags="sum(if(lag < 0, occurrences, 0))",
                over_6_hours=f"sum(if(lag > {OFFLINE_LAG_HOURS * SECONDS_PER_HOUR}, occurrences, 0))",
            ),
            *[
                (percentile("lag", pct / 100) / SECONDS_PER_HOUR).alias(
                    f"p{pct}_lag_hours"
                )
                for pct in (50, 95, 99)
            ],
            *aliased_exprs(max_lag_hours=f"max(lag) / {SECONDS_PER_HOUR}"),
        )
    )
    enriched_stats = lag_stats.join(
        _site_name_lookup(dim_location), "location_gln", "left"
    )
    return enriched_stats.select(
        "location_gln", "location_name", *lag_stats.columns[1:]
    )


def get_hub_visits(scans: DataFrame, dim_location: DataFrame) -> DataFrame:
    """Return one row per hub visit: a parcel's arrival whose next movement scan at that hub is a departure."""
    hubs = broadcast_if_small(dim_location.filter("is_hub").select("location_gln"))
    movements = (
        scans.filter("biz_step IN ('arriving', 'departing')")
        .join(hubs, "location_gln", "left_semi")
        .selectExpr(
            "parcel_id",
            "location_gln AS hub_gln",
            "event_ts",
            "biz_step = 'departing' AS departs",
            "event_id",
        )
    )
    movement_pairs = with_previous_row(
        reliable_checkpoint(movements),
        ["parcel_id", "hub_gln"],
        ["event_ts", "departs", "event_id"],
    )
    return movement_pairs.filter("departs AND NOT previous.departs").select(
        "hub_gln",
        utc_date("previous.event_ts").alias("arrival_date"),
        seconds_between("previous.event_ts", "event_ts").alias("dwell_seconds"),
    )


def daily_hub_dwell(visits: DataFrame) -> DataFrame:
    """Aggregate the output of :func:`get_hub_visits` by hub and arrival date."""
    group_keys = ["hub_gln", "arrival_date"]
    return (
        build_ranked_histogram(
            visits, group_keys, "dwell_seconds", band_width=SECONDS_PER_HOUR
        )
        .groupBy(*group_keys)
        .agg(
            *aliased_exprs(
                visits="sum(occurrences)",
                long_visits=f"sum(if(dwell_seconds > {LONG_DWELL_HOURS * SECONDS_PER_HOUR}, occurrences, 0))",
                avg_dwell_hours=f"sum(dwell_seconds * occurrences) / sum(occurrences) / {SECONDS_PER_HOUR}",
            ),
            (percentile("dwell_seconds", 0.5) / SECONDS_PER_HOUR).alias(
                "median_dwell_hours"
            ),
        )
    )


def daily_backlog(star: StarSchema) -> DataFrame:
    """Count open and overdue parcels at the end of each day.

    Each journey emits deltas on the dates it opens, becomes overdue and closes. The counts are running
    totals of the daily deltas, so a parcel that stays open for months adds no extra rows.
    """
    is_terminal_scan = expr(
        f"{MILESTONES['delivered_ts']} OR {MILESTONES['returned_ts']}"
    )
    open_intervals = star.classified_scans.groupBy("parcel_id").agg(
        utc_date(F.min("event_ts")).alias("opened"),
        utc_date(F.min(when(is_terminal_scan, col("event_ts")))).alias("closed"),
    )
    # Cap the overdue date at the close date, so the +1 and -1 deltas cancel for parcels that close on time.
    overdue_date = least(greatest("opened", utc_date("promised_delivery_ts")), "closed")
    daily_deltas = (
        open_intervals.join(star.dim_parcel, "parcel_id")
        .withColumn("overdue", overdue_date)
        .selectExpr(
            "service_level",
            "stack(3, opened, 1, 0, overdue, 0, 1, closed, -1, -1) AS (day, opens, overdues)",
        )
        .filter("day IS NOT NULL")
        .groupBy("service_level", "day")
        .agg(*aliased_exprs(opens="sum(opens)", overdues="sum(overdues)"))
    )

    # Each window partition has at most one row per day, so its size is bounded by the date range.
    window = Window.partitionBy("service_level").orderBy("day")
    running_totals = daily_deltas.withColumn("run_day", star.run_day.scalar()).select(
        "service_level",
        "day",
        least(lead("day").over(window) - 1, "run_day").alias("last_day"),
        F.sum("opens").over(window).alias("open_parcels"),
        F.sum("overdues").over(window).alias("overdue_parcels"),
    )
    return running_totals.filter("open_parcels > 0 AND day <= last_day").selectExpr(
        "explode(sequence(day, last_day)) AS snapshot_date",
        "service_level",
        "open_parcels",
        "overdue_parcels",
    )


def current_status(star: StarSchema) -> DataFrame:
    """Return the latest scan by event time and the journey status for each parcel in ``dim_parcel``."""
    steps = star.dim_biz_step.select(
        "biz_step", "disposition", "step_label", "step_sequence", "is_terminal"
    )
    latest_scans = (
        star.scans.join(broadcast_if_small(steps), ["biz_step", "disposition"])
        .groupBy("parcel_id")
        .agg(
            *aliased_exprs(
                latest="max(struct(event_ts, step_sequence, event_id, step_label, location_gln))",
                status="if(bool_or(is_terminal), 'finished', 'in_flight')",
            )
        )
        .select("parcel_id", "latest.*", "status")
    )
    # Join site names before adding unscanned parcels, whose null location key would skew the join.
    enriched_scans = latest_scans.join(
        _site_name_lookup(star.dim_location), "location_gln", "left"
    )
    return star.dim_parcel.join(enriched_scans, "parcel_id", "left").selectExpr(
        "parcel_id",
        "event_id AS last_event_id",
        "event_ts AS last_scan_ts",
        "step_label",
        "location_gln",
        "location_name",
        "coalesce(status, 'not_scanned') AS status",
    )
