"""End-to-end jobs that process a directory of input tables in a scratch lake and query the stored results."""

from __future__ import annotations

from dataclasses import replace
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from waybill.analytics.service import compute_network_kpis
from waybill.functions.clock import utc_date
from waybill.functions.columns import aliased_exprs
from waybill.ingest.loader import Feeds, load_feeds
from waybill.models.scorecard import with_destination_gln
from waybill.models.staging import stage_scans
from waybill.models.star import StarSchema
from waybill.models.warehouse import STAR_MODELS, Warehouse, get_key_column
from waybill.operators.frames import labels, union_all
from waybill.operators.salted_join import salted_join
from waybill.operators.sizing import broadcast_if_small
from waybill.plans import build, catch_up, lateness, release
from waybill.plans.scheduled_run import run_once
from waybill.session import reliable_checkpoint, run_concurrently
from waybill.settings import Settings
from waybill.sources.folder import Folder
from waybill.sources.inputs import InputTables
from waybill.sources.lake import Lake, LandedTables
from waybill.sources.loads import LoadRange
from waybill.sources.table import ParquetTable

HOURLY_RUN_AT = datetime(2026, 10, 1, tzinfo=UTC)
BACKFILL_START = date(2026, 7, 1)
BACKFILL_END = date(2026, 8, 1)
ROTATED_SALT = "salt-b"
CANDIDATE_SETTINGS = Settings(environment="test", history_floor=date(2026, 7, 1))


def hourly_run(
    spark: SparkSession, data_dir: str, run_at: datetime = HOURLY_RUN_AT
) -> DataFrame:
    """The scorecard that one scheduled run builds, published or not; no rows if the source is stale."""
    inputs = InputTables(spark, data_dir)
    warehouse = Warehouse(Lake.scratch_copy(inputs), run_at)
    if run_once(warehouse, Feeds.of(inputs), inputs.biz_steps).verdict:
        star = warehouse.star()
    else:
        star = StarSchema(
            inputs,
            service_performance_daily=StarSchema(
                inputs
            ).service_performance_daily.limit(0),
        )
    return with_destination_gln(
        star.service_performance_daily, star.dim_location
    ).select(
        "delivered_date",
        "destination_gln",
        "service_level",
        "destination_location_name",
        "parcels_delivered",
        "parcels_on_time",
        "parcels_first_attempt",
        "parcels_with_exception",
        "delivery_attempts",
        "on_time_rate",
        "avg_transit_hours",
    )


def clean_state_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline once on the feeds, starting from an empty lake, and return row counts and network KPIs."""
    inputs = InputTables(spark, data_dir)
    warehouse = Warehouse(Lake.scratch(spark))
    run_once(warehouse, Feeds.of(inputs), inputs.biz_steps, require_fresh=False)
    star = warehouse.star()
    tables = {
        "scans_modelled": star.fct_parcel_scan,
        "records_quarantined": star.staging_quarantine,
        "journeys": star.fct_parcel_journey,
        "scorecard_rows": star.service_performance_daily,
    }
    row_counts = [
        df.agg(count("*")).scalar().alias(name) for name, df in tables.items()
    ]
    return compute_network_kpis(star.fct_parcel_journey).select(*row_counts, "*")


def warehouse_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full build and return each model's row count, distinct key count and key range."""
    warehouse = Warehouse(Lake.scratch(spark))
    build.build_all(warehouse, StarSchema.over(spark, data_dir))

    def read_keys(model: str) -> DataFrame:
        df = warehouse.read(model)
        return df.selectExpr(f"'{model}' AS model", f"{get_key_column(df)} AS key")

    keys = union_all(
        [*map(read_keys, STAR_MODELS), labels(spark, "model", STAR_MODELS)]
    )
    key_counts = keys.groupBy("model", "key").agg(*aliased_exprs(rows="count(key)"))
    return key_counts.groupBy("model").agg(
        *aliased_exprs(
            row_count="sum(rows)",
            distinct_keys="count(key)",
            min_key="min(key)",
            max_key="max(key)",
        )
    )


def scan_fact_routine_run(
    spark: SparkSession, data_dir: str, days_since_last_run: int = 3
) -> DataFrame:
    """Return the scan fact after routine runs resume from a pause, flagging rewritten rows as ``rebuilt``."""
    source = StarSchema.over(spark, data_dir)
    landed_by_last_run = (
        utc_date("landed_at") <= source.run_day.scalar() - days_since_last_run
    )
    previous_source = StarSchema(
        source.landing,
        staging_scans=stage_scans(
            source.landing.scan_events.filter(landed_by_last_run)
        ),
    )
    lake = Lake.scratch(spark)
    Warehouse(lake).write("fct_parcel_scan", previous_source.keyed_scans)

    warehouse = Warehouse(lake)
    build.write_fact_days(warehouse, source, build.lookback_window(source))
    rebuilt = (col("invocation_id") == warehouse.invocation_id).alias("rebuilt")
    return (
        warehouse.table("fct_parcel_scan")
        .read()
        .select("event_id", "event_date", "parcel_id", "event_ts", rebuilt)
    )


def backfill_event_days(
    spark: SparkSession,
    data_dir: str,
    start: date = BACKFILL_START,
    end: date = BACKFILL_END,
) -> DataFrame:
    """Backfill after simulated routine runs and return each journey with its number of added scans."""
    source = StarSchema.over(spark, data_dir)
    lake = Lake.scratch(spark)
    build.build_all(Warehouse(lake), lateness.simulate_routine_runs(source))

    warehouse = Warehouse(lake)
    counts_before = reliable_checkpoint(
        warehouse.read("fct_parcel_journey").selectExpr(
            "parcel_id", "scan_count AS scans_before"
        )
    )
    build.backfill(warehouse, source, start, end)
    return (
        warehouse.read("fct_parcel_journey")
        .join(counts_before, "parcel_id", "left")
        .selectExpr(
            "parcel_id",
            "scan_count",
            "delivery_attempts",
            "delivered_ts",
            "is_on_time",
            "scan_count - coalesce(scans_before, 0) AS scans_added",
        )
    )


def full_refresh_new_salt(
    spark: SparkSession, data_dir: str, salt: str = ROTATED_SALT
) -> DataFrame:
    """Rotate the salt and return the scan fact's keys with location and journey referential integrity flags."""
    inputs = InputTables(spark, data_dir)
    lake = Lake.scratch(spark)
    build.build_all(Warehouse(lake), StarSchema(inputs, lake.settings))

    rotated_settings = replace(lake.settings, salt=salt)
    warehouse = Warehouse(Lake(lake.root, rotated_settings))
    build.full_refresh(
        warehouse, StarSchema(inputs, rotated_settings), allow_shorter_history=True
    )

    star = warehouse.star()
    locations = star.dim_location.selectExpr(
        "location__sk AS location__fk", "true AS has_site"
    )
    journeys = star.fct_parcel_journey.selectExpr("parcel__fk", "true AS has_journey")
    scans_with_location = star.fct_parcel_scan.join(
        broadcast_if_small(locations), "location__fk", "left"
    )
    return salted_join(
        scans_with_location, journeys, "parcel__fk", spread_by="event_id", how="left"
    ).selectExpr(
        "event_id",
        "scan__sk",
        "parcel__fk",
        "date__fk",
        "has_site IS TRUE AS location_found",
        "has_journey IS TRUE AS journey_found",
    )


def late_event_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the event dates that routine runs left incomplete, with the backfill range for each."""
    return lateness.missed_days(StarSchema.over(spark, data_dir))


def lookback_sizing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return missed-scan metrics for each lookback window from 0 to 30 days."""
    return lateness.lookback_options(StarSchema.over(spark, data_dir))


def scan_fact_moved_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the event dates rebuilt after a load, with before, after, moved-in and moved-out scan counts."""
    inputs = InputTables(spark, data_dir)
    lake = Lake.scratch(spark)
    warehouse = Warehouse(lake)
    run_concurrently(
        spark,
        lambda: lake.adopt(inputs, ["scan_events", "scan_quarantine"]),
        lambda: warehouse.write("fct_parcel_scan", StarSchema(inputs).keyed_scans),
    )

    def count_scans_by_day(alias: str) -> DataFrame:
        return (
            warehouse.read("fct_parcel_scan")
            .groupBy("event_date")
            .agg(count("*").alias(alias))
        )

    counts_before = reliable_checkpoint(count_scans_by_day("scans_before"))
    loads = LoadRange.of(load_feeds(lake, Feeds(scans=inputs.scan_feed)).load)
    catch_up.rebuild_touched_days(Warehouse(lake), loads)
    return (
        catch_up.get_daily_scan_changes(lake, loads)
        .join(counts_before, "event_date", "left")
        .join(count_scans_by_day("scans_after"), "event_date", "left")
        .select("event_date", "scans_before", "scans_after", "moved_in", "moved_out")
        .fillna(0)
    )


def scan_fact_schema_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scan fact after a routine run whose schema replaces ``read_point`` with ``capture_lag_hours``."""
    source = StarSchema.over(spark, data_dir)
    table = ParquetTable(Folder.scratch(spark) / "fct_parcel_scan", day="event_date")
    common_columns = ["event_id", "event_date", "parcel_id"]
    table.overwrite(source.fct_parcel_scan.select(*common_columns, "read_point"))

    days = build.lookback_window(source)
    table.replace_days(
        build.filter_to_date_range(source.fct_parcel_scan, days).select(
            *common_columns, "capture_lag_hours"
        ),
        days,
    )
    return table.read()


def journey_changed_key_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the journeys affected by a load and return all journeys, flagging recomputed rows as ``touched``."""
    inputs = InputTables(spark, data_dir)
    lake = Lake.scratch(spark)
    star_before = StarSchema(inputs)
    run_concurrently(
        spark,
        lambda: lake.adopt(inputs, ["scan_events", "scan_quarantine", "parcels"]),
        lambda: Warehouse(lake).write(
            "fct_parcel_journey", star_before.fct_parcel_journey
        ),
    )
    loads = LoadRange.of(
        load_feeds(lake, Feeds(scans=inputs.scan_feed, parcels=inputs.parcel_feed)).load
    )

    warehouse = Warehouse(lake)
    star_after = StarSchema(
        LandedTables(lake),
        dim_location=star_before.dim_location,
        dim_biz_step=star_before.dim_biz_step,
    )
    catch_up.merge_journeys(
        warehouse,
        star_after,
        reliable_checkpoint(catch_up.find_affected_parcels(lake, loads)),
    )
    return (
        warehouse.table("fct_parcel_journey")
        .read()
        .select(
            "journey__sk",
            "parcel_id",
            "service_level",
            "weight_band",
            "promised_delivery_ts",
            "collected_ts",
            "delivered_ts",
            "last_scan_ts",
            "total_transit_hours",
            "delivery_attempts",
            "scan_count",
            "is_on_time",
            (col("invocation_id") == warehouse.invocation_id).alias("touched"),
        )
    )


def warehouse_catch_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply a scan load and a parcel load incrementally to a built warehouse and return the scorecard."""
    inputs = InputTables(spark, data_dir)
    lake = Lake.scratch(spark)
    run_concurrently(
        spark,
        lambda: lake.adopt(inputs),
        lambda: lake.biz_steps.overwrite(inputs.biz_steps),
        lambda: build.build_all(Warehouse(lake), StarSchema(inputs)),
    )
    load_feeds(lake, Feeds(scans=inputs.scan_feed))
    load_feeds(lake, Feeds(parcels=inputs.parcel_feed))

    warehouse = Warehouse(lake)
    catch_up.catch_up(warehouse, warehouse.source())
    return warehouse.read("service_performance_daily")


def release_impact(
    spark: SparkSession, data_dir: str, candidate: Settings = CANDIDATE_SETTINGS
) -> DataFrame:
    """Build a warehouse and return the rows that the candidate settings would add, remove or change."""
    inputs = InputTables(spark, data_dir)
    production = Warehouse(Lake.scratch(spark))
    build.build_all(production, StarSchema(inputs))
    return release.dry_run_release(production, inputs, candidate)
