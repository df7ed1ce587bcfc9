"""Warehouse builds: full, incremental (routine), and backfill of an event date range.

Each function takes the target warehouse and a ``source`` star schema computed from the landing tables.
Dimensions and the scan fact are built from the source; journeys and the scorecard are built from the
tables just written. Every step is idempotent, so any build can be rerun after a failure.
"""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Callable, Collection
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from waybill.functions.clock import day_range, utc_date, utc_midnight
from waybill.models.journeys import build_journey_fact
from waybill.models.scorecard import build_daily_scorecard
from waybill.models.star import StarSchema
from waybill.models.warehouse import (
    DIMENSIONS,
    STAGING_VIEWS,
    Warehouse,
    get_key_column,
    build_staging_view,
)
from waybill.quality.business_checks import compute_raw_coverage
from waybill.session import reliable_checkpoint, run_concurrently
from waybill.sources.lake import Lake
from waybill.sources.loads import LoadRange
from waybill.sources.table import SchemaChange, collect_distinct_dates

log = logging.getLogger(__name__)

_BUILD_MARKER_FILE = "complete_build.json"
# These dimensions are sourced from raw data that expires, while the facts that reference them do not.
PERSISTENT_DIMENSIONS = ("dim_location", "dim_merchant", "dim_parcel")


class BuildRefusedError(RuntimeError):
    """The requested build would leave the warehouse inconsistent or shorten its history."""


def _salt_fingerprint(warehouse: Warehouse) -> str:
    return hashlib.sha256(
        f"fingerprint|{warehouse.lake.settings.salt}".encode()
    ).hexdigest()


def is_built(warehouse: Warehouse) -> bool:
    """Return whether the last full build completed."""
    return warehouse.lake.state.read_json(_BUILD_MARKER_FILE) is not None


def require_compatible_build(warehouse: Warehouse) -> None:
    """Raise unless a full build with the current salt exists, since partial builds need matching keys."""
    if warehouse.lake.state.read_json(_BUILD_MARKER_FILE) != _salt_fingerprint(
        warehouse
    ):
        raise BuildRefusedError(
            "no complete build with this salt is stored; run a full refresh first"
        )


def expose_staging(warehouse: Warehouse, source: StarSchema) -> None:
    """Register the staging views as temp views, e.g. ``<environment>_staging_scans``."""
    for view in STAGING_VIEWS:
        view_df = build_staging_view(source, view, warehouse.invocation_id)
        view_df.createOrReplaceTempView(f"{source.settings.environment}_{view}")


def refresh_dimension(warehouse: Warehouse, source: StarSchema, model: str) -> None:
    """Refresh a dimension. Persistent dimensions are upserted to retain rows no longer in the source."""
    dimension_df = getattr(source, model)
    if model in PERSISTENT_DIMENSIONS:
        dimension_df = reliable_checkpoint(dimension_df)
        warehouse.merge(
            model,
            dimension_df,
            stale_keys=dimension_df.select(get_key_column(dimension_df)),
        )
    else:
        warehouse.write(model, dimension_df)


def write_journeys(warehouse: Warehouse) -> None:
    """Rebuild the journey fact from each parcel's full stored history."""
    stored = warehouse.star()
    journeys = build_journey_fact(
        stored.dim_parcel, stored.parcel_milestones, stored.settings.salt
    )
    warehouse.write("fct_parcel_journey", journeys)


def write_scorecard(
    warehouse: Warehouse, weeks: Collection[date] | None = None
) -> None:
    """Rebuild the scorecard from the stored journeys, either in full or for the given week start dates."""
    stored = warehouse.star()
    model = "service_performance_daily"
    scorecard = build_daily_scorecard(
        stored.fct_parcel_journey, stored.dim_location, stored.settings.salt
    )
    if weeks is None:
        warehouse.write(model, scorecard)
    elif weeks:
        # The range predicate is pushed down to skip row groups when reading journeys.
        in_date_range = col("delivered_date").between(
            min(weeks), max(weeks) + timedelta(days=6)
        )
        warehouse.write_days(model, scorecard.filter(in_date_range), weeks)


def _build_with_writers(
    warehouse: Warehouse,
    source: StarSchema,
    write_fact: Callable[[], object],
    write_dimension: Callable[[str], None],
) -> None:
    dimension_tasks = [partial(write_dimension, model) for model in DIMENSIONS]
    run_concurrently(
        source.spark,
        write_fact,
        partial(expose_staging, warehouse, source),
        *dimension_tasks,
    )
    write_journeys(warehouse)
    write_scorecard(warehouse)


def filter_to_date_range(scans: DataFrame, days: Collection[date]) -> DataFrame:
    """Filter scans to the range spanned by ``days``, using the timestamp to allow row group skipping."""
    if not days:
        return scans.limit(0)
    start = utc_midnight(min(days))
    end = utc_midnight(max(days)) + timedelta(days=1, microseconds=-1)
    return scans.filter(col("event_ts").between(start, end))


def write_fact_days(
    warehouse: Warehouse, source: StarSchema, days: Collection[date]
) -> SchemaChange:
    """Overwrite the given event dates in the scan fact. A failed date can be retried independently."""
    schema_change = warehouse.write_days(
        "fct_parcel_scan", filter_to_date_range(source.keyed_scans, days), days
    )
    if schema_change.added or schema_change.removed:
        log.warning(
            "the scan fact gained %s and lost %s",
            list(schema_change.added),
            list(schema_change.removed),
        )
    return schema_change


def lookback_window(source: StarSchema) -> list[date]:
    """Return the run date and the preceding ``lookback_days``, or an empty list if no scans have landed."""
    run_day = source.run_day.first()[0]
    if run_day is None:
        return []
    return day_range(
        run_day - timedelta(days=source.settings.lookback_days),
        run_day + timedelta(days=1),
    )


def list_affected_days(lake: Lake, loads: LoadRange) -> list[date]:
    """List the event dates, from the history floor onward, where these loads added or superseded a scan."""
    new_scans = lake.scan_events.landed_by(loads)
    superseded_scans = lake.scan_events.superseded_by(loads)
    days = (
        new_scans.select("event_time")
        .union(superseded_scans.select("event_time"))
        .select(utc_date("event_time").alias("event_date"))
    )
    return collect_distinct_dates(
        days.filter(col("event_date") >= lake.settings.history_floor), "event_date"
    )


def build_all(warehouse: Warehouse, source: StarSchema) -> None:
    """Overwrite every model. The warehouse is marked as not built until all writes succeed."""
    lake = warehouse.lake
    pending_loads = lake.pending.loads()
    lake.state.write_json(_BUILD_MARKER_FILE, None)
    _build_with_writers(
        warehouse,
        source,
        lambda: warehouse.write("fct_parcel_scan", source.keyed_scans),
        lambda model: warehouse.write(model, getattr(source, model)),
    )
    lake.state.write_json(_BUILD_MARKER_FILE, _salt_fingerprint(warehouse))
    lake.pending.settle(pending_loads)


def full_refresh(
    warehouse: Warehouse, source: StarSchema, allow_shorter_history: bool = False
) -> bool:
    """Rebuild the warehouse from raw data and return whether that data covered every published date.

    Required after a salt change. Dates whose raw scans have expired cannot be rebuilt, so coverage is checked first.
    """
    is_covered = True
    if warehouse.table("fct_parcel_scan").exists():
        published = warehouse.read("fct_parcel_scan")
        coverage = compute_raw_coverage(
            source.landing.scan_events, published, source.settings.history_floor
        ).first()
        is_covered = coverage.passed or coverage.published_through is None
        level = logging.INFO if is_covered else logging.WARNING
        log.log(
            level,
            "raw scans cover %s of %s published days",
            coverage.covered_days,
            coverage.expected_days or 0,
        )
    if not (is_covered or allow_shorter_history):
        raise BuildRefusedError(
            "raw scans do not cover every published day, so a refresh would shorten history"
        )
    build_all(warehouse, source)
    return is_covered


def routine_build(warehouse: Warehouse, source: StarSchema) -> None:
    """Overwrite the scan fact's lookback window and refresh all other models. The first run is a full build.

    A late-arriving scan whose event date is outside the lookback window is not added to the fact. The coverage
    check then fails and reports it, and its load stays pending. Use :func:`backfill` or a catch-up to repair it.
    """
    if not is_built(warehouse):
        build_all(warehouse, source)
        return
    require_compatible_build(warehouse)
    lake = warehouse.lake
    pending_loads = lake.pending.loads()
    retained_from = lake.scan_events.retained_from() or date.min
    days = [day for day in lookback_window(source) if day >= retained_from]
    write_fact = partial(write_fact_days, warehouse, source, days)
    _build_with_writers(
        warehouse, source, write_fact, partial(refresh_dimension, warehouse, source)
    )
    if pending_loads and set(list_affected_days(lake, pending_loads)) <= set(days):
        lake.pending.settle(pending_loads)


def backfill(warehouse: Warehouse, source: StarSchema, start: date, end: date) -> None:
    """Overwrite the scan fact for event dates in ``[start, end)`` and rebuild downstream models.

    A range that overlaps expired raw data is rejected, since its published scans would be lost.
    """
    if start >= end:
        raise BuildRefusedError(f"the range from {start} up to {end} holds no day")
    require_compatible_build(warehouse)
    retained_from = warehouse.lake.scan_events.retained_from()
    if retained_from and max(start, source.settings.history_floor) < retained_from:
        raise BuildRefusedError(
            f"raw scans from before {retained_from} have expired and cannot be rebuilt"
        )
    write_fact_days(warehouse, source, day_range(start, end))
    write_journeys(warehouse)
    write_scorecard(warehouse)
