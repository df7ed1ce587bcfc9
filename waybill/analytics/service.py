"""Service performance reports. Rates are computed from counts at the report's grain, never by averaging rates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, trunc

from waybill.functions.columns import aliased_exprs
from waybill.models.scorecard import (
    SCORECARD_GRAIN,
    SERVICE_COUNTS,
    SERVICE_RATES,
    sum_service_counts,
    with_destination_gln,
)
from waybill.models.star import StarSchema
from waybill.operators.latest import first_per_key
from waybill.operators.percentiles import percentile, build_ranked_histogram
from waybill.operators.salted_join import salted_join
from waybill.operators.sizing import broadcast_if_few_rows, broadcast_if_small
from waybill.session import reliable_checkpoint

LONG_DWELL_HOURS = 8
MIN_DAILY_DELIVERIES = 20

_ON_TIME_COLUMNS = ("parcels_delivered", "parcels_on_time", "on_time_rate")


def _with_rates(counts: DataFrame) -> DataFrame:
    return counts.select("*", *aliased_exprs(**SERVICE_RATES))


def _aggregate_service_metrics(
    journeys: DataFrame, *grain: Column | str, **extra_aggs: str
) -> DataFrame:
    """Return service counts and rates for delivered journeys at the given grain."""
    return _with_rates(
        journeys.filter("is_delivered")
        .groupBy(*grain)
        .agg(*aliased_exprs(**SERVICE_COUNTS, **extra_aggs))
    )


def _delivered_month() -> Column:
    return trunc("delivered_date", "month").alias("delivered_month")


def compute_network_kpis(journeys: DataFrame) -> DataFrame:
    """Return one row with network-wide rates and the exact median hub dwell for delivered journeys."""
    delivered = journeys.filter("is_delivered")
    dwell_histogram = build_ranked_histogram(
        delivered, [], "hub_dwell_hours", *aliased_exprs(**SERVICE_COUNTS), band_width=1
    )
    totals = dwell_histogram.agg(
        *sum_service_counts(),
        percentile("hub_dwell_hours", 0.5).alias("median_hub_dwell_hours"),
    )
    return _with_rates(totals).select(
        "parcels_delivered", *SERVICE_RATES, "median_hub_dwell_hours"
    )


def on_time_rate_by_service(journeys: DataFrame) -> DataFrame:
    """Return the on-time rate per service level; in-flight parcels are excluded from the denominator."""
    return _aggregate_service_metrics(journeys, "service_level").select(
        "service_level", *_ON_TIME_COLUMNS
    )


def daily_on_time_rate(
    scorecard: DataFrame, min_deliveries: int = MIN_DAILY_DELIVERIES
) -> DataFrame:
    """Return the daily network-wide on-time rate, excluding days below ``min_deliveries`` as too small a sample."""
    daily_metrics = _with_rates(
        scorecard.groupBy("delivered_date").agg(*sum_service_counts())
    )
    return daily_metrics.filter(col("parcels_delivered") >= min_deliveries).select(
        "delivered_date", *_ON_TIME_COLUMNS
    )


def on_time_rate_by_dwell(
    journeys: DataFrame, service_level: str = "express"
) -> DataFrame:
    """Compare on-time rates for one service level's parcels with and without a long hub dwell."""
    hub_journeys = journeys.filter(
        (col("service_level") == service_level) & isnotnull("hub_dwell_hours")
    )
    grain = aliased_exprs(long_dwell=f"hub_dwell_hours > {LONG_DWELL_HOURS}")
    return _aggregate_service_metrics(hub_journeys, *grain).select(
        "long_dwell", "parcels_delivered", "on_time_rate"
    )


def quarantine_summary(scan_fact: DataFrame, quarantine: DataFrame) -> DataFrame:
    """Return one row with counts of modelled scans and quarantined records, and the quarantined share."""
    record_flags = scan_fact.selectExpr("true AS is_modelled").union(
        quarantine.selectExpr("false")
    )
    return record_flags.agg(
        *aliased_exprs(
            scans_modelled="count_if(is_modelled)",
            records_quarantined="count_if(NOT is_modelled)",
            quarantined_share="try_divide(count_if(NOT is_modelled), count(*))",
        )
    )


def monthly_rollup(scorecard: DataFrame, dim_location: DataFrame) -> DataFrame:
    """Roll up the scorecard by month at depot, country and network level."""
    rollup_levels_expr = """stack(3,
        'depot', destination_gln, 'country', coalesce(destination_country, 'unknown'), 'network', 'all'
    ) AS (grain, member)"""
    stacked = with_destination_gln(scorecard, dim_location).selectExpr(
        "delivered_date", *SERVICE_COUNTS, rollup_levels_expr
    )
    return _with_rates(
        stacked.groupBy(_delivered_month(), "grain", "member").agg(
            *sum_service_counts()
        )
    )


def monthly_merchant_metrics(journeys: DataFrame, dim_merchant: DataFrame) -> DataFrame:
    """Return monthly service metrics per merchant, with the merchant's current name and tier."""
    monthly_metrics = _aggregate_service_metrics(
        journeys, *aliased_exprs(merchant__sk="merchant__fk"), _delivered_month()
    )
    return monthly_metrics.join(dim_merchant, "merchant__sk").select(
        "merchant_id",
        "delivered_month",
        "merchant_name",
        "merchant_tier",
        "parcels_delivered",
        *SERVICE_RATES,
    )


def lanes(journeys: DataFrame, dim_location: DataFrame) -> DataFrame:
    """Return the on-time rate and average phase durations per origin-destination pair of known sites."""
    phase_aggs = {
        "avg_first_mile_hours": "avg(first_mile_hours)",
        "avg_hub_dwell_hours": "avg(hub_dwell_hours)",
        "avg_last_mile_hours": "avg(last_mile_hours)",
        "avg_transit_hours": "avg(total_transit_hours)",
    }
    lane_metrics = _aggregate_service_metrics(
        journeys, "origin_location__fk", "destination_location__fk", **phase_aggs
    )
    for endpoint in ("origin", "destination"):
        sites = dim_location.selectExpr(
            f"location__sk AS {endpoint}_location__fk",
            f"location_gln AS {endpoint}_gln",
            f"location_name AS {endpoint}_name",
        )
        lane_metrics = lane_metrics.join(
            broadcast_if_small(sites), f"{endpoint}_location__fk"
        )
    return lane_metrics.select(
        "origin_gln",
        "destination_gln",
        "origin_name",
        "destination_name",
        "parcels_delivered",
        "on_time_rate",
        *phase_aggs,
    )


def worst_cells(journeys: DataFrame, dim_location: DataFrame) -> DataFrame:
    """Return each service level's scorecard cell with the most late parcels, breaking ties by earliest date, then GLN."""
    late_counts = (
        journeys.filter("is_delivered AND NOT is_on_time")
        .groupBy(*SCORECARD_GRAIN)
        .agg(*aliased_exprs(late_parcels="count(*)"))
    )
    sort_keys = [-col("late_parcels"), "delivered_date", "destination_gln"]
    return first_per_key(
        with_destination_gln(late_counts, dim_location), ["service_level"], sort_keys
    )


def drill_through_to_scans(
    cells: DataFrame, journeys: DataFrame, scans: DataFrame
) -> DataFrame:
    """Join scorecard cells to their parcels, then to all staged scans for those parcels."""
    cells = reliable_checkpoint(cells)
    parcels = journeys.join(
        broadcast_if_few_rows(cells, cells.count()), list(SCORECARD_GRAIN)
    )
    parcels = reliable_checkpoint(
        parcels.select(*cells.columns, "parcel_id", "is_on_time")
    )
    return salted_join(scans, parcels, "parcel_id", spread_by="event_id")


def scans_behind_worst_cells(star: StarSchema) -> DataFrame:
    """Return the underlying scans for the cells selected by :func:`worst_cells`."""
    delivered = star.fct_parcel_journey.filter("is_delivered")
    journeys = reliable_checkpoint(
        delivered.select(*SCORECARD_GRAIN, "parcel_id", "is_delivered", "is_on_time")
    )
    return drill_through_to_scans(
        worst_cells(journeys, star.dim_location), journeys, star.scans
    ).select(
        "service_level",
        "delivered_date",
        "destination_gln",
        "parcel_id",
        "is_on_time",
        "event_id",
        "event_ts",
        "biz_step",
        "location_gln",
    )
