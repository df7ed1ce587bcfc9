"""Business rule checks on the star schema. Each check returns its violating rows; an empty result is a pass."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, expr, lit

from waybill.functions.clock import add_duration, utc_date, utc_midnight
from waybill.functions.columns import aliased_exprs
from waybill.models.scorecard import SERVICE_RATES, with_destination_gln
from waybill.models.star import StarSchema
from waybill.session import reliable_checkpoint

QUARANTINE_COUNTS = {
    "rows_landed": "count(*)",
    "rows_quarantined": "count_if(is_quarantined)",
    "quarantine_rate": "count_if(is_quarantined) / count(*)",
}


def find_lost_parcels(journeys: DataFrame, max_inactive_days: int) -> DataFrame:
    """Find open journeys whose last scan is more than ``max_inactive_days`` old.

    Age is measured from the latest scan across all journeys, so a paused feed does not flag every parcel as lost.
    """
    latest_scan_ts = journeys.agg(F.max("last_scan_ts")).scalar()
    is_inactive = (
        add_duration("last_scan_ts", timedelta(days=max_inactive_days)) < latest_scan_ts
    )
    open_journeys = journeys.filter("NOT is_delivered AND NOT is_returned")
    return open_journeys.filter(is_inactive).select(
        "parcel_id", "last_scan_ts", "delivery_attempts"
    )


def scan_count_gaps(journeys: DataFrame, scan_fact: DataFrame) -> DataFrame:
    """Return parcels whose fact and journey scan counts differ. The journey count is null if there is no journey."""
    fact_counts = scan_fact.groupBy("parcel_id").agg(
        *aliased_exprs(fact_scan_count="count(*)")
    )
    journey_counts = journeys.selectExpr(
        "parcel_id", "scan_count AS journey_scan_count"
    )
    return fact_counts.join(journey_counts, "parcel_id", "left").filter(
        "fact_scan_count IS DISTINCT FROM journey_scan_count"
    )


def find_miscounted_journeys(gaps: DataFrame) -> DataFrame:
    """Find journeys that are missing some of their parcel's scans, e.g. because of an unknown step or location."""
    return gaps.filter("journey_scan_count IS NOT NULL")


def find_parcels_without_journey(gaps: DataFrame, dim_parcel: DataFrame) -> DataFrame:
    """Find parcels in ``dim_parcel`` that have scans but no journey."""
    return (
        gaps.filter("journey_scan_count IS NULL")
        .drop("journey_scan_count")
        .join(dim_parcel, "parcel_id", "semi")
    )


def find_out_of_order_journeys(journeys: DataFrame) -> DataFrame:
    """Find journeys with out-of-order milestones, or delivered without the prerequisite milestones."""
    has_prerequisites = (
        "(collected_ts <= delivered_ts AND out_for_delivery_ts <= delivered_ts) IS TRUE"
    )
    return journeys.filter(
        f"hub_departure_ts < hub_arrival_ts OR (is_delivered AND NOT ({has_prerequisites}))"
    ).select(
        "parcel_id",
        "collected_ts",
        "hub_arrival_ts",
        "hub_departure_ts",
        "out_for_delivery_ts",
        "delivered_ts",
    )


def find_identifier_leaks(scan_fact: DataFrame) -> DataFrame:
    """Find unmasked values that expose the tracking number: event IDs that contain it, and unsalted keys."""
    leaks_expr = """stack(2,
        'event_id', if(contains(event_id, parcel_id), event_id, NULL),
        'unsalted_key', if(parcel__fk = md5(parcel_id), parcel__fk, NULL)
    ) AS (leak, offending_value)"""
    return scan_fact.selectExpr("event_id", leaks_expr).filter(
        "offending_value IS NOT NULL"
    )


def union_with_quarantine_flag(
    scan_events: DataFrame, scan_quarantine: DataFrame, column: str
) -> DataFrame:
    """Union one column of both landing tables (batch or streaming) and add an ``is_quarantined`` flag."""
    return scan_events.selectExpr(column, "false AS is_quarantined").union(
        scan_quarantine.selectExpr(column, "true")
    )


def exceeds_quarantine_threshold(max_percent: float) -> Column:
    """Test the threshold on the raw counts in :data:`QUARANTINE_COUNTS`, so a rate exactly at the limit passes."""
    return col("rows_quarantined") * 100 > col("rows_landed") * max_percent


def compute_quarantine_rates(
    scan_events: DataFrame, scan_quarantine: DataFrame, max_percent: float
) -> DataFrame:
    """Return each load's quarantine rate. Only the latest can fail the build, so history cannot dilute its rate."""
    flagged_scans = union_with_quarantine_flag(scan_events, scan_quarantine, "load_id")
    loads = reliable_checkpoint(
        flagged_scans.groupBy("load_id").agg(*aliased_exprs(**QUARANTINE_COUNTS))
    )
    is_breach = exceeds_quarantine_threshold(max_percent)
    is_newest = col("load_id") == loads.agg(F.max("load_id")).scalar()
    return loads.withColumns(
        {
            "is_breach": is_breach,
            "is_newest": is_newest,
            "fails_build": is_breach & is_newest,
        }
    )


def compute_raw_coverage(
    scan_events: DataFrame, scan_fact: DataFrame, history_floor: date
) -> DataFrame:
    """Return one row indicating whether raw scans still exist for every day published in the fact table.

    If they do not, a full refresh would silently truncate history.
    """
    published_through = scan_fact.agg(F.max("event_date")).scalar()
    daily_counts = scan_events.groupBy(
        utc_date("event_time").alias("event_date")
    ).count()
    coverage = daily_counts.filter(
        col("event_date").between(history_floor, published_through)
    ).agg(
        *aliased_exprs(landed_events="coalesce(sum(count), 0)", covered_days="count(*)")
    )
    return coverage.select(
        "*",
        (datediff(published_through, lit(history_floor)) + 1)
        .cast("bigint")
        .alias("expected_days"),
        published_through.alias("published_through"),
    ).withColumn("passed", expr("landed_events > 0 AND covered_days = expected_days"))


def find_unmodelled_scans(
    scan_events: DataFrame, scan_fact: DataFrame, history_floor: date
) -> DataFrame:
    """Find landed scans since ``history_floor`` missing from the fact: late arrivals outside the lookback window."""
    expected_scans = scan_events.filter(
        col("event_time") >= utc_midnight(history_floor)
    ).select(
        "event_id",
        utc_date("event_time").alias("event_date"),
        utc_date("landed_at").alias("landing_date"),
    )
    return expected_scans.join(scan_fact, "event_id", "left_anti")


def find_invalid_scorecard_rows(scorecard: DataFrame) -> DataFrame:
    """Find rows with out-of-range rates or inconsistent counts, a sign that a join duplicated or dropped rows."""
    violation_conditions = [
        *(f"{rate} NOT BETWEEN 0 AND 1" for rate in SERVICE_RATES),
        "greatest(parcels_on_time, parcels_first_attempt) > parcels_delivered",
        "delivery_attempts < parcels_delivered",
    ]
    return scorecard.filter(" OR ".join(violation_conditions))


def find_invalid_scorecard_rows_with_gln(star: StarSchema) -> DataFrame:
    """Return the rows from :func:`find_invalid_scorecard_rows` with their destination GLN and key metrics."""
    return with_destination_gln(
        find_invalid_scorecard_rows(star.service_performance_daily), star.dim_location
    ).select(
        "delivered_date",
        "destination_gln",
        "destination_location_name",
        "service_level",
        "parcels_delivered",
        "parcels_on_time",
        "delivery_attempts",
        "on_time_rate",
    )


# Checks based on the scan count gaps, which the quality gate computes once and shares between them.
GAP_CHECKS: dict[str, Callable[[StarSchema, DataFrame], DataFrame]] = {
    "check_journey_scan_counts": lambda _, gaps: find_miscounted_journeys(gaps),
    "check_scanned_parcels_have_journeys": lambda star, gaps: find_parcels_without_journey(
        gaps, star.dim_parcel
    ),
}


def _make_standalone_check(check: str) -> Callable[[StarSchema], DataFrame]:
    return lambda star: GAP_CHECKS[check](
        star, scan_count_gaps(star.fct_parcel_journey, star.fct_parcel_scan)
    )


BUSINESS_CHECKS: dict[str, Callable[[StarSchema], DataFrame]] = {
    "check_lost_parcels": lambda star: find_lost_parcels(
        star.fct_parcel_journey, star.settings.silence_days
    ),
    **{check: _make_standalone_check(check) for check in GAP_CHECKS},
    "check_milestone_order": lambda star: find_out_of_order_journeys(
        star.fct_parcel_journey
    ),
    "check_id_not_recoverable": lambda star: find_identifier_leaks(
        star.fct_parcel_scan
    ),
    "check_quarantine_rate": lambda star: compute_quarantine_rates(
        star.landing.scan_events,
        star.landing.scan_quarantine,
        star.settings.max_quarantine_percent,
    ).filter("fails_build"),
    "check_raw_coverage": lambda star: compute_raw_coverage(
        star.landing.scan_events, star.fct_parcel_scan, star.settings.history_floor
    ).filter("NOT passed"),
    "check_fact_covers_landed": lambda star: find_unmodelled_scans(
        star.landing.scan_events, star.fct_parcel_scan, star.settings.history_floor
    ),
    "check_scorecard_bounds": lambda star: find_invalid_scorecard_rows(
        star.service_performance_daily
    ),
}
