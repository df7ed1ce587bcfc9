"""Semantic layer for journeys: shared measures that are defined once and can be queried at any grain."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit

from waybill.functions.columns import aliased_exprs
from waybill.models.scorecard import SERVICE_COUNTS, SERVICE_RATES
from waybill.operators.salted_join import salted_join
from waybill.session import reliable_checkpoint

# The delivery date truncated to the start of each period. Weeks start on Monday.
TIMEFRAMES = {
    "date": "delivered_date",
    "week": "trunc(delivered_date, 'week')",
    "month": "trunc(delivered_date, 'month')",
    "quarter": "trunc(delivered_date, 'quarter')",
    "year": "trunc(delivered_date, 'year')",
}
_JOURNEY_COLUMNS = (
    "journey__sk",
    "parcel_id",
    "service_level",
    "delivered_ts",
    "is_delivered",
    "is_on_time",
    "is_first_attempt_success",
    "hub_dwell_hours",
)
DIMENSIONS = {name: name for name in _JOURNEY_COLUMNS} | {
    f"delivered_{name}": sql for name, sql in TIMEFRAMES.items()
}

# Additive aggregates that roll up to any grain. There is one row per journey, so count(*) counts distinct journeys.
_BASE_AGGREGATES = {
    "journeys": "count(*)",
    **SERVICE_COUNTS,
    "dwell_hours": "sum(hub_dwell_hours)",
    "dwells": "count(hub_dwell_hours)",
}
# Measures are derived from the base aggregates after aggregating to the requested grain.
MEASURES = {
    "journeys": "journeys",
    "parcels_delivered": "parcels_delivered",
    "parcels_on_time": "parcels_on_time",
    "parcels_first_attempt": "parcels_first_attempt",
    "on_time_delivery_rate": SERVICE_RATES["on_time_rate"],
    "first_attempt_delivery_rate": SERVICE_RATES["first_attempt_rate"],
    "avg_hub_dwell_hours": "try_divide(dwell_hours, dwells)",
}

Filters = Mapping[str, Collection[object]]


def _lookup_expressions(
    kind: str, names: Iterable[str], catalogue: Mapping[str, str]
) -> dict[str, str]:
    if unknown := [name for name in names if name not in catalogue]:
        raise ValueError(
            f"unknown {kind} {', '.join(unknown)}; choose from {', '.join(catalogue)}"
        )
    return {name: catalogue[name] for name in names}


def _resolve_columns(
    kind: str, names: Sequence[str], catalogue: Mapping[str, str]
) -> list[Column]:
    return aliased_exprs(**_lookup_expressions(kind, names, catalogue))


def filter_journeys(journeys: DataFrame, filters: Filters | None) -> DataFrame:
    """Return journeys that match one of the allowed values in every filtered dimension."""
    for name, sql in _lookup_expressions(
        "dimension", filters or {}, DIMENSIONS
    ).items():
        value_type = journeys.selectExpr(sql).schema[0].dataType
        journeys = journeys.filter(
            expr(sql).isin([lit(value).cast(value_type) for value in filters[name]])
        )
    return journeys


def explore(
    journeys: DataFrame,
    dimensions: Sequence[str],
    measures: Sequence[str],
    filters: Filters | None = None,
) -> DataFrame:
    """Compute the measures grouped by the given dimensions; unknown names raise ``ValueError``."""
    measure_cols = _resolve_columns("measure", measures, MEASURES)
    totals = (
        filter_journeys(journeys, filters)
        .groupBy(*_resolve_columns("dimension", dimensions, DIMENSIONS))
        .agg(*aliased_exprs(**_BASE_AGGREGATES))
    )
    return totals.select(*dimensions, *measure_cols)


def explore_timeframes(
    journeys: DataFrame,
    dimensions: Sequence[str],
    measures: Sequence[str],
    filters: Filters | None = None,
) -> DataFrame:
    """Compute measures as in :func:`explore`, also grouped by every ``timeframe`` and ``period``.

    Journeys are pre-aggregated by day, so only the daily totals are replicated for coarser timeframes.
    """
    measure_cols = _resolve_columns("measure", measures, MEASURES)
    grain = _resolve_columns("dimension", ["delivered_date", *dimensions], DIMENSIONS)
    daily_totals = (
        filter_journeys(journeys, filters)
        .groupBy(*grain)
        .agg(*aliased_exprs(**_BASE_AGGREGATES))
    )
    stack_args = ", ".join(
        f"'{name}', coalesce(string({sql}), 'undelivered')"
        for name, sql in TIMEFRAMES.items()
    )
    return (
        daily_totals.selectExpr(
            "*", f"stack({len(TIMEFRAMES)}, {stack_args}) AS (timeframe, period)"
        )
        .groupBy("timeframe", "period", *dimensions)
        .agg(*aliased_exprs(**{name: f"sum({name})" for name in _BASE_AGGREGATES}))
        .select("timeframe", "period", *dimensions, *measure_cols)
    )


def drill_through(
    journeys: DataFrame, scan_fact: DataFrame, filters: Filters
) -> DataFrame:
    """Return the underlying scans for the journeys that match the filters."""
    parcel_keys = reliable_checkpoint(
        filter_journeys(journeys, filters).select("parcel__fk")
    )
    return salted_join(
        scan_fact, parcel_keys, "parcel__fk", spread_by="scan__sk"
    ).select(*scan_fact.columns)
