"""Data quality checks on a folder of input tables. Violations are written to a scratch lake."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from waybill.functions.columns import aliased_exprs
from waybill.governance.retention import filter_retained
from waybill.ingest.scans import SCAN_CONTRACT, with_scan_columns
from waybill.models.scorecard import build_daily_scorecard
from waybill.models.star import StarSchema
from waybill.models.warehouse import Warehouse
from waybill.operators.frames import labels, union_all
from waybill.operators.sizing import repartition_if_small
from waybill.plans.build import build_all
from waybill.plans.lateness import simulate_routine_runs
from waybill.quality import business_checks, schema_checks, tallies
from waybill.quality.business_checks import BUSINESS_CHECKS
from waybill.quality.freshness import freshness
from waybill.quality.gate import (
    get_audit_folder,
    run_business_checks,
    run_schema_checks,
)
from waybill.quality.lifecycle import count_lifecycle_transitions
from waybill.quality.reconciliation import reconcile_scorecard
from waybill.quality.tallies import TableColumn
from waybill.quality.volume import volume_anomalies
from waybill.session import reliable_checkpoint, run_concurrently
from waybill.settings import DEFAULT_SETTINGS
from waybill.sources.folder import Folder
from waybill.sources.inputs import InputTables
from waybill.sources.lake import Lake
from waybill.sources.table import ParquetTable

FRESHNESS_CHECK_TIMES = (
    datetime(2026, 9, 7, 20, tzinfo=UTC),
    datetime(2026, 9, 8, 6, tzinfo=UTC),
    datetime(2026, 9, 9, 0, tzinfo=UTC),
)
COVERAGE_FORECAST_DAY = date(2026, 10, 15)

_LOAD_METADATA_COLUMNS = ("landed_at", "load_id")
_REQUIRED_PARCEL_COLUMNS = (
    "parcel_id",
    "merchant_id",
    "service_level",
    "promised_delivery_at",
)
_REQUIRED_INPUT_COLUMNS = {
    "scan_events": SCAN_CONTRACT.required,
    "scan_quarantine": ("quarantine_key", "violation"),
    "parcels": _REQUIRED_PARCEL_COLUMNS,
    "locations": ("gln", "name", "location_type"),
    "parcel_feed": _REQUIRED_PARCEL_COLUMNS,
}
_INPUT_KEYS = (
    "parcel_feed.parcel_id",
    "location_feed.gln",
    "scan_events.event_id",
    "scan_quarantine.quarantine_key",
    "parcels.parcel_id",
    "locations.gln",
)
_INPUT_DOMAINS = {
    "scan_events.biz_step": schema_checks.BIZ_STEPS,
    "parcels.service_level": schema_checks.SERVICE_LEVELS,
    "locations.location_type": schema_checks.LOCATION_TYPES,
    "biz_steps.step_category": schema_checks.STEP_CATEGORIES,
    "scan_quarantine.violation": SCAN_CONTRACT.violations,
}


def _resolve_input_columns(
    inputs: InputTables, paths: Iterable[str]
) -> dict[str, TableColumn]:
    parts = {path: path.split(".") for path in paths}
    return {
        path: TableColumn(getattr(inputs, table), column)
        for path, (table, column) in parts.items()
    }


def _write_and_summarise_violations(
    value_counts: DataFrame, check_names: Iterable[str], **metrics: str
) -> DataFrame:
    """Write ``value_counts`` to a scratch table and return one row of aggregated ``metrics`` per check."""
    spark = value_counts.sparkSession
    violations_table = ParquetTable(Folder.scratch(spark) / "offending_values")
    violations_table.overwrite(value_counts)
    all_checks = union_all(
        [violations_table.read(), labels(spark, "check_name", check_names)]
    )
    return all_checks.groupBy("check_name").agg(
        *aliased_exprs(**metrics, passed="count(offending_value) = 0")
    )


def _with_stored_routine_fact(star: StarSchema) -> StarSchema:
    """Write the fact's event IDs and dates after simulated daily runs, and return a star schema that reads them."""
    fact_table = ParquetTable(Folder.scratch(star.spark) / "fct_parcel_scan")
    fact_table.overwrite(
        simulate_routine_runs(star).fct_parcel_scan.select("event_id", "event_date")
    )
    return StarSchema(star.landing, star.settings, fct_parcel_scan=fact_table.read())


def source_freshness(
    spark: SparkSession,
    data_dir: str,
    check_times: Iterable[datetime] = FRESHNESS_CHECK_TIMES,
) -> DataFrame:
    """Return the age and freshness status of the latest accepted scan at each check time."""
    return freshness(
        InputTables(spark, data_dir).scan_events, list(check_times), DEFAULT_SETTINGS
    )


def check_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate business keys in the feeds (before the merge) and the landing tables (after it)."""
    inputs = InputTables(spark, data_dir)
    feed_ids = reliable_checkpoint(
        with_scan_columns(repartition_if_small(inputs.scan_feed), ["event_id"]).select(
            "event_id"
        )
    )
    columns = {
        "scan_feed.event_id": TableColumn(feed_ids, "event_id"),
        **_resolve_input_columns(inputs, _INPUT_KEYS),
    }
    return _write_and_summarise_violations(
        tallies.repeated_values(columns),
        columns,
        values_checked="coalesce(sum(row_count), 0)",
        repeated_keys="count(offending_value)",
        surplus_rows="sum(if(offending_value IS NULL, 0, row_count - 1))",
        worst_key="min_by(offending_value, (-row_count, offending_value)) FILTER (WHERE offending_value IS NOT NULL)",
    )


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls in every column of the landing tables and the parcel feed, including undeclared columns."""
    inputs = InputTables(spark, data_dir)
    return union_all(
        tallies.profile_nulls(
            table,
            spark.read.parquet(inputs.path(table)),
            (*required, *_LOAD_METADATA_COLUMNS),
        )
        for table, required in _REQUIRED_INPUT_COLUMNS.items()
    )


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the values outside each column's accepted set, with their row counts."""
    inputs = InputTables(spark, data_dir)
    tier_path = "dim_merchant.merchant_tier"
    columns = {
        **_resolve_input_columns(inputs, _INPUT_DOMAINS),
        tier_path: TableColumn(StarSchema(inputs).dim_merchant, "merchant_tier"),
    }
    return tallies.unaccepted_values(
        columns, {**_INPUT_DOMAINS, tier_path: schema_checks.MERCHANT_TIERS}
    )


def check_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orphaned rows and keys for each foreign key in the star schema."""
    return _write_and_summarise_violations(
        schema_checks.count_relationship_orphans(StarSchema.over(spark, data_dir)),
        schema_checks.RELATIONSHIPS,
        rows_checked="coalesce(sum(row_count), 0)",
        orphan_rows="sum(if(offending_value IS NULL, 0, row_count))",
        orphan_keys="count(offending_value)",
    )


def check_lifecycle_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each state transition and flag whether the lifecycle allows it."""
    star = StarSchema.over(spark, data_dir)
    return count_lifecycle_transitions(star.scans, star.dim_biz_step)


def check_metric_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile daily delivery counts between the journeys and the scorecard."""
    star = StarSchema.over(spark, data_dir)
    journeys = reliable_checkpoint(star.fct_parcel_journey.filter("is_delivered"))
    return reconcile_scorecard(
        journeys, build_daily_scorecard(journeys, star.dim_location, star.settings.salt)
    )


def check_lost_parcels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find parcels that are neither delivered nor returned and have not been scanned for two weeks."""
    star = StarSchema.over(spark, data_dir)
    required_columns = [
        "parcel_id",
        "last_scan_ts",
        "delivery_attempts",
        "is_delivered",
        "is_returned",
    ]
    journeys = reliable_checkpoint(star.fct_parcel_journey.select(*required_columns))
    return business_checks.find_lost_parcels(journeys, star.settings.silence_days)


def check_journey_scan_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find journeys with fewer scans than the fact table has for their parcel."""
    return BUSINESS_CHECKS["check_journey_scan_counts"](
        StarSchema.over(spark, data_dir)
    )


def check_scanned_parcels_have_journeys(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Find parcels in ``dim_parcel`` that have scans but no journey."""
    return BUSINESS_CHECKS["check_scanned_parcels_have_journeys"](
        StarSchema.over(spark, data_dir)
    )


def check_milestone_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find journeys whose milestones are out of order."""
    return business_checks.find_out_of_order_journeys(
        StarSchema.over(spark, data_dir).fct_parcel_journey
    )


def check_id_not_recoverable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find scans whose tracking number could be recovered from unmasked columns."""
    return business_checks.find_identifier_leaks(
        StarSchema.over(spark, data_dir).fct_parcel_scan
    )


def check_quarantine_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each load's quarantine rate and whether it fails the build."""
    inputs = InputTables(spark, data_dir)
    max_percent = DEFAULT_SETTINGS.max_quarantine_percent
    return business_checks.compute_quarantine_rates(
        inputs.scan_events, inputs.scan_quarantine, max_percent
    )


def check_raw_coverage(
    spark: SparkSession, data_dir: str, forecast_day: date = COVERAGE_FORECAST_DAY
) -> DataFrame:
    """Check whether raw scans cover every published day, both now and after applying retention on ``forecast_day``."""
    star = StarSchema.over(spark, data_dir)
    raw_scans = star.landing.scan_events
    scenarios = {
        "current": raw_scans,
        "after_expiry": filter_retained(raw_scans, forecast_day, star.settings),
    }
    return union_all(
        business_checks.compute_raw_coverage(
            scans, star.fct_parcel_scan, star.settings.history_floor
        ).select(lit(scenario).alias("scenario"), "*")
        for scenario, scans in scenarios.items()
    )


def check_fact_covers_landed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find landed scans that are missing from the fact table after routine daily runs."""
    return BUSINESS_CHECKS["check_fact_covers_landed"](
        _with_stored_routine_fact(StarSchema.over(spark, data_dir))
    )


def check_scorecard_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find scorecard rows with out-of-range rates or inconsistent counts."""
    return business_checks.find_invalid_scorecard_rows_with_gln(
        StarSchema.over(spark, data_dir)
    )


def scan_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each location's daily scan count with its baseline from the previous four weeks."""
    return volume_anomalies(StarSchema.over(spark, data_dir))


def quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a scratch warehouse and report the results of all business checks.

    A full build contains every landed scan by construction, so coverage is checked against the
    fact table produced by routine daily runs.
    """
    source = StarSchema.over(spark, data_dir)
    warehouse = Warehouse(Lake.scratch(spark))
    _, routine_star = run_concurrently(
        spark,
        lambda: build_all(warehouse, source),
        lambda: _with_stored_routine_fact(source),
    )
    stored_star = warehouse.star(source.landing)
    return run_business_checks(
        stored_star, get_audit_folder(warehouse), check_fact_covers_landed=routine_star
    ).report()


def schema_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a scratch warehouse and report all uniqueness, not-null, accepted-values and relationship checks."""
    source = StarSchema.over(spark, data_dir)
    warehouse = Warehouse(Lake.scratch(spark))
    build_all(warehouse, source)
    return run_schema_checks(
        warehouse.star(source.landing), get_audit_folder(warehouse)
    ).report()
