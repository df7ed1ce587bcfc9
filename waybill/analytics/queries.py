"""Report queries that run directly on a directory of landing tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from waybill.analytics import estimates, operations, report, routes, semantic, service
from waybill.models.star import StarSchema
from waybill.models.warehouse import Warehouse
from waybill.plans.build import build_all
from waybill.sources.folder import Folder
from waybill.sources.lake import Lake
from waybill.sources.table import ParquetTable


def network_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return network-wide service rates and median hub dwell."""
    return service.compute_network_kpis(
        StarSchema.over(spark, data_dir).fct_parcel_journey
    )


def on_time_by_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the on-time delivery rate per service level."""
    return service.on_time_rate_by_service(
        StarSchema.over(spark, data_dir).fct_parcel_journey
    )


def daily_network_on_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the network-wide on-time rate for each day with at least 20 deliveries."""
    return service.daily_on_time_rate(
        StarSchema.over(spark, data_dir).service_performance_daily
    )


def express_dwell_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare on-time rates for express parcels with and without a hub dwell over eight hours."""
    return service.on_time_rate_by_dwell(
        StarSchema.over(spark, data_dir).fct_parcel_journey
    )


def quarantine_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts of modelled scans and quarantined records, and the quarantined share."""
    star = StarSchema.over(spark, data_dir)
    return service.quarantine_summary(star.scans, star.staging_quarantine)


def operator_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a temporary warehouse and return all operator report metrics, formatted and in display order."""
    source = StarSchema.over(spark, data_dir)
    warehouse = Warehouse(Lake.scratch(spark))
    build_all(warehouse, source)
    return report.build_report_lines(
        spark, report.report_as_arrow(warehouse, source.landing)
    )


def explore_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return delivery measures by service level for every day, week, month, quarter and year."""
    measures = [name for name in semantic.MEASURES if name != "journeys"]
    return semantic.explore_timeframes(
        StarSchema.over(spark, data_dir).fct_parcel_journey, ["service_level"], measures
    )


def explore_by_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all measures for express and standard parcels by delivery outcome."""
    return semantic.explore(
        StarSchema.over(spark, data_dir).fct_parcel_journey,
        dimensions=["service_level", "is_delivered", "is_first_attempt_success"],
        measures=list(semantic.MEASURES),
        filters={"service_level": ["express", "standard"]},
    )


def drill_to_scans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drill through from each service level's worst scorecard cell to its underlying scans."""
    return service.scans_behind_worst_cells(StarSchema.over(spark, data_dir))


def scorecard_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the scorecard by month at depot, country and network level."""
    star = StarSchema.over(spark, data_dir)
    return service.monthly_rollup(star.service_performance_daily, star.dim_location)


def merchant_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly service metrics per merchant."""
    star = StarSchema.over(spark, data_dir)
    return service.monthly_merchant_metrics(star.fct_parcel_journey, star.dim_merchant)


def lane_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the on-time rate and average phase durations per origin-destination pair."""
    star = StarSchema.over(spark, data_dir)
    return service.lanes(star.fct_parcel_journey, star.dim_location)


def step_volume_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily scan volume per step."""
    star = StarSchema.over(spark, data_dir)
    return operations.step_volume(star.scans, star.dim_biz_step)


def capture_lag_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact capture lag percentiles per site, which help identify scanners operating offline."""
    star = StarSchema.over(spark, data_dir)
    return operations.capture_lag(star.scans, star.dim_location)


def hub_dwell_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return visit dwell time statistics per hub and day."""
    star = StarSchema.over(spark, data_dir)
    return operations.daily_hub_dwell(
        operations.get_hub_visits(star.scans, star.dim_location)
    )


def open_parcels_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count open and overdue parcels at the end of each day."""
    return operations.daily_backlog(StarSchema.over(spark, data_dir))


def parcel_current_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each parcel's latest scan and journey status."""
    return operations.current_status(StarSchema.over(spark, data_dir))


def network_fastest_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shortest line-haul time between each pair of connected sites, using median leg durations."""
    star = StarSchema.over(spark, data_dir)
    return routes.find_fastest_routes(star.scans, star.dim_location)


def approx_capture_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate capture lag percentiles per event date."""
    return estimates.daily_capture_lag(StarSchema.over(spark, data_dir).scans)


def approx_journey_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p50 and p95 transit time and hub dwell."""
    return estimates.journey_percentiles(
        StarSchema.over(spark, data_dir).fct_parcel_journey
    )


def approx_active_parcels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct parcels per site and period by merging stored daily sketches."""
    sketch_table = ParquetTable(
        Folder.scratch(spark) / "site_day_sketches", cluster_by=("event_date",)
    )
    sketch_table.overwrite(
        estimates.site_day_sketches(StarSchema.over(spark, data_dir).scans)
    )
    return estimates.active_parcels(sketch_table.read())
