"""Approximate metrics from fixed-size sketches, for low-cost monitoring that does not need exact results."""

from __future__ import annotations

from pyspark.sql import DataFrame

from waybill.functions.clock import seconds_between
from waybill.functions.columns import aliased_exprs

# The relative rank error of a percentile is at most 1 / RANK_ACCURACY.
RANK_ACCURACY = 2_000
# 2^13 HyperLogLog registers give distinct counts a standard error of about 1.2%.
SKETCH_PRECISION = 13

_JOURNEY_MEASURES = ("total_transit_hours", "hub_dwell_hours")


def _approx_percentile_exprs(
    value_col: str, percentiles: tuple[int, ...], suffix: str
) -> dict[str, str]:
    """Return one aggregate expression per percentile. All share one sketch, so the results are monotonic."""
    fractions = ", ".join(str(pct / 100) for pct in percentiles)
    percentile_expr = (
        f"percentile_approx({value_col}, array({fractions}), {RANK_ACCURACY})"
    )
    return {
        f"p{pct}_{suffix}": f"{percentile_expr}[{index}]"
        for index, pct in enumerate(percentiles)
    }


def daily_capture_lag(scans: DataFrame) -> DataFrame:
    """Estimate capture lag percentiles per event date; the count and maximum are exact."""
    lags = scans.select(
        "event_date", seconds_between("event_ts", "record_ts").alias("lag")
    )
    return lags.groupBy("event_date").agg(
        *aliased_exprs(
            scans="count(*)",
            max_lag_seconds="max(lag)",
            **_approx_percentile_exprs("lag", (50, 95, 99), "lag_seconds"),
        )
    )


def journey_percentiles(journeys: DataFrame) -> DataFrame:
    """Estimate p50 and p95 transit time and hub dwell per delivery month and service level."""
    unpivoted = (
        journeys.filter("is_delivered")
        .selectExpr(
            "trunc(delivered_date, 'month') AS delivered_month",
            "service_level",
            *_JOURNEY_MEASURES,
        )
        .unpivot(
            ["delivered_month", "service_level"],
            list(_JOURNEY_MEASURES),
            "measure",
            "hours",
        )
        .filter("hours IS NOT NULL")
    )
    return unpivoted.groupBy("delivered_month", "service_level", "measure").agg(
        *aliased_exprs(
            value_count="count(*)",
            **_approx_percentile_exprs("hours", (50, 95), "hours"),
        )
    )


def site_day_sketches(scans: DataFrame) -> DataFrame:
    """Return the scan count and a mergeable HyperLogLog sketch of parcel IDs per site and day."""
    return scans.groupBy("event_date", "location_gln").agg(
        *aliased_exprs(
            scans="count(*)",
            parcels=f"hll_sketch_agg(xxhash64(parcel_id), {SKETCH_PRECISION})",
        )
    )


def active_parcels(sketches: DataFrame) -> DataFrame:
    """Merge :func:`site_day_sketches` by day, week and month, per site and for the network ('all')."""
    periods_expr = """stack(3,
        'date', event_date, 'week', trunc(event_date, 'week'), 'month', trunc(event_date, 'month')
    ) AS (timeframe, period_start)"""
    return (
        sketches.selectExpr("*", periods_expr)
        .selectExpr("*", "explode(array_distinct(array(location_gln, 'all'))) AS site")
        .groupBy("timeframe", "period_start", "site")
        .agg(
            *aliased_exprs(
                scans="sum(scans)",
                active_parcels="hll_sketch_estimate(hll_union_agg(parcels))",
            )
        )
    )
