"""Incremental warehouse updates driven by the changes in pending loads.

A routine build overwrites a fixed lookback window and all journeys. A catch-up instead rebuilds the
event dates, parcels and scorecard weeks affected by pending loads, regardless of age, so no late scan
is missed. The changes are read from storage, so an interrupted catch-up can be rerun.
"""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set

from waybill.functions.clock import utc_date
from waybill.functions.columns import aliased_exprs
from waybill.functions.keys import surrogate_key
from waybill.models.journeys import build_journey_fact, aggregate_milestones
from waybill.models.staging import stage_parcels, stage_scans
from waybill.models.star import StarSchema
from waybill.models.warehouse import (
    DELIVERED_WEEK,
    DIMENSIONS,
    PROMISED_WEEK,
    STAR_MODELS,
    Warehouse,
    partition_expression,
)
from waybill.operators.frames import union_all
from waybill.operators.selective_join import prefilter_by_keys, selective_join
from waybill.plans import build
from waybill.session import reliable_checkpoint, run_concurrently
from waybill.sources.lake import Lake, LandedTables
from waybill.sources.loads import LoadRange

_JOURNEY_REBUILD_MARKER_FILE = "journeys_need_rebuild.json"
_STALE_WEEKS_FILE = "stale_scorecard_weeks.json"


def get_daily_scan_changes(lake: Lake, loads: LoadRange) -> DataFrame:
    """Count the scans moved into and out of each modelled ``event_date`` affected by the loads."""
    new_scans = lake.scan_events.landed_by(loads).select(
        "event_id", utc_date("event_time").alias("new_day")
    )
    superseded_scans = lake.scan_events.superseded_by(loads).select(
        "event_id", utc_date("event_time").alias("old_day")
    )
    unpivoted = new_scans.join(superseded_scans, "event_id", "full").selectExpr(
        "stack(2, new_day, true, old_day, false) AS (event_date, is_new)",
        "new_day != old_day AS has_moved",
    )
    return (
        unpivoted.filter(col("event_date") >= lake.settings.history_floor)
        .groupBy("event_date")
        .agg(
            *aliased_exprs(
                moved_in="count_if(has_moved AND is_new)",
                moved_out="count_if(has_moved AND NOT is_new)",
            )
        )
    )


def rebuild_touched_days(warehouse: Warehouse, loads: LoadRange) -> list[date]:
    """Rewrite the scan fact for event dates where these loads added or superseded a scan.

    Changes are merged into the stored rows instead of rebuilding from raw data, so a late-arriving
    scan can still be added to a date whose other raw scans have expired.
    """
    landing = warehouse.lake.scan_events
    settings = warehouse.lake.settings
    new_scans = landing.landed_by(loads)
    changed_ids = union_all(
        df.select("event_id") for df in (new_scans, landing.superseded_by(loads))
    )
    days = build.list_affected_days(warehouse.lake, loads)
    updates = StarSchema(
        LandedTables(warehouse.lake), settings, staging_scans=stage_scans(new_scans)
    ).keyed_scans
    warehouse.merge("fct_parcel_scan", updates, stale_keys=changed_ids, days=days)
    return days


def find_affected_parcels(lake: Lake, loads: LoadRange) -> DataFrame:
    """Return the distinct IDs of parcels with new or superseded scans, or new or corrected master data."""
    sources = (
        lake.scan_events.landed_by(loads),
        lake.scan_events.superseded_by(loads),
        lake.parcels.changed_by(loads),
    )
    return union_all(df.select("parcel_id") for df in sources).distinct()


def merge_journeys(
    warehouse: Warehouse, source: StarSchema, parcel_ids: DataFrame
) -> None:
    """Recompute and upsert journeys for the checkpointed ``parcel_ids``, using their full history.

    Rows for parcels that no longer have a journey are deleted. The old and new delivery weeks are
    saved before the merge, because a retry could not recover the old weeks afterwards.
    """
    salt = source.settings.salt
    parcel_count = parcel_ids.count()
    scan_history = prefilter_by_keys(
        source.classified_scans, parcel_ids, ["parcel_id"], parcel_count
    )
    matched_parcels = selective_join(
        source.dim_parcel, parcel_ids, ["parcel_id"], "left_semi", parcel_count
    )
    journeys = reliable_checkpoint(
        build_journey_fact(matched_parcels, aggregate_milestones(scan_history), salt)
    )
    stale_keys = parcel_ids.select(
        surrogate_key(salt, "parcel_id").alias("journey__sk")
    )

    stale_journeys = selective_join(
        warehouse.read("fct_parcel_journey"),
        stale_keys,
        ["journey__sk"],
        "left_semi",
        parcel_count,
    )
    week_columns = [
        partition_expression(PROMISED_WEEK),
        partition_expression(DELIVERED_WEEK),
    ]
    weeks = stale_journeys.select(*week_columns).union(journeys.select(*week_columns))
    promised_weeks, delivered_weeks = weeks.agg(
        *map(collect_set, weeks.columns)
    ).first()
    state = warehouse.lake.state
    state.write_json(
        _STALE_WEEKS_FILE,
        sorted({*state.read_json(_STALE_WEEKS_FILE, []), *map(str, delivered_weeks)}),
    )
    warehouse.merge("fct_parcel_journey", journeys, stale_keys, days=promised_weeks)


def _classification_changed(stored: StarSchema, source: StarSchema) -> bool:
    """Detect added or reclassified locations and steps, or removed steps, which can affect any journey."""

    def get_step_categories(star: StarSchema) -> DataFrame:
        return star.dim_biz_step.select("biz_step__sk", "step_category")

    def get_hub_flags(star: StarSchema) -> DataFrame:
        return star.dim_location.selectExpr("location__sk", "cast(is_hub AS string)")

    added_or_changed = (
        get_hub_flags(source)
        .union(get_step_categories(source))
        .subtract(get_hub_flags(stored).union(get_step_categories(stored)))
    )
    return not added_or_changed.union(
        get_step_categories(stored).subtract(get_step_categories(source))
    ).isEmpty()


def catch_up(warehouse: Warehouse, source: StarSchema) -> None:
    """Apply all pending loads to every model. The first run is a full build."""
    if not build.is_built(warehouse):
        build.build_all(warehouse, source)
        return
    build.require_compatible_build(warehouse)
    lake = warehouse.lake
    loads = lake.pending.loads()
    # Write the marker before refreshing the dimensions; a retry could not detect the change afterwards.
    if not set(STAR_MODELS) <= set(
        warehouse.stored_models()
    ) or _classification_changed(warehouse.star(), source):
        lake.state.write_json(_JOURNEY_REBUILD_MARKER_FILE, True)

    needs_full_rebuild = lake.state.read_json(_JOURNEY_REBUILD_MARKER_FILE)
    incremental_source = StarSchema(
        source.landing,
        source.settings,
        staging_parcels=stage_parcels(lake.parcels.changed_by(loads)),
    )
    sources = dict.fromkeys(DIMENSIONS, source) | (
        {} if needs_full_rebuild else {"dim_parcel": incremental_source}
    )
    dimension_tasks = [
        partial(build.refresh_dimension, warehouse, star, model)
        for model, star in sources.items()
    ]
    run_concurrently(
        lake.spark, partial(rebuild_touched_days, warehouse, loads), *dimension_tasks
    )
    if needs_full_rebuild:
        build.write_journeys(warehouse)
        build.write_scorecard(warehouse)
        lake.state.write_json(_JOURNEY_REBUILD_MARKER_FILE, False)
    else:
        merge_journeys(
            warehouse,
            warehouse.star(),
            reliable_checkpoint(find_affected_parcels(lake, loads)),
        )
        build.write_scorecard(
            warehouse,
            list(map(date.fromisoformat, lake.state.read_json(_STALE_WEEKS_FILE))),
        )
    lake.state.write_json(_STALE_WEEKS_FILE, [])
    lake.pending.settle(loads)
