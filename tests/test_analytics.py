"""Tests for measures, reports, routes and approximate aggregates."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest

from tests.comparison import floyd_warshall, connect, collect_sorted_rows
from tests.made_up import DESTINATION, FakeCarrier, at, with_load_metadata, write_tables
from waybill import plain_sql
from waybill.analytics import queries, report, semantic
from waybill.models.star import StarSchema
from waybill.models.warehouse import Warehouse
from waybill.operators.frames import create_literal_df


@pytest.fixture(scope="module")
def star(spark, tmp_path_factory):
    """Build a star schema with three on-time parcels on one day, a late express parcel the next, and one in transit."""
    carrier = FakeCarrier()
    for parcel_id in ("A", "B", "C"):
        carrier.ship(parcel_id, day=0)
    carrier.ship("late", day=0, steps=7, service_level="express")
    carrier.scan("late", "delivered", DESTINATION, at(2))
    carrier.ship("moving", day=0, steps=5, service_level="economy")
    return StarSchema.over(
        spark, write_tables(tmp_path_factory.mktemp("measured"), **carrier.landed())
    )


def test_rates_are_ratios_of_counts_over_delivered_parcels(star):
    def get_on_time_rates(*dimensions):
        return collect_sorted_rows(
            semantic.explore(
                star.fct_parcel_journey, dimensions, ["on_time_delivery_rate"]
            )
        )

    assert get_on_time_rates("delivered_date") == [
        (None, None),
        (at(1).date(), 1.0),
        (at(2).date(), 0.0),
    ]
    assert get_on_time_rates() == [(0.75,)]


def test_drill_through_returns_scans_of_filtered_journeys(star):
    filters = {"is_on_time": ["false"], "delivered_month": ["2026-06-01"]}
    scans_df = semantic.drill_through(
        star.fct_parcel_journey, star.fct_parcel_scan, filters
    )
    assert collect_sorted_rows(scans_df, "parcel_id") == [("late",)] * 8


@pytest.mark.parametrize(
    "request_",
    [
        (["colour"], ["journeys"], None),
        ([], ["revenue"], None),
        ([], ["journeys"], {"1 = 1 OR service_level": ["x"]}),
    ],
)
def test_rejects_unknown_dimensions_measures_and_filters(star, request_):
    with pytest.raises(ValueError, match="unknown"):
        semantic.explore(star.fct_parcel_journey, *request_)


def test_report_is_ordered_and_formatted(spark, carrier, tmp_path):
    for i in range(20):
        carrier.ship(
            f"P{i}", day=0, steps=7, service_level="express" if i < 16 else "Standard"
        )
        carrier.scan(f"P{i}", "delivered", DESTINATION, at(1, 20 if i < 3 else 10))
    quarantined_rows = [
        with_load_metadata(
            {"quarantine_key": "q", "violation": "missing_event_id"}, at(1)
        )
    ]
    report_df = queries.operator_report(
        spark,
        write_tables(tmp_path, **carrier.landed(), scan_quarantine=quarantined_rows),
    )
    assert sorted(map(tuple, report_df.collect())) == [
        (1, "network_kpis", "all", "parcels_delivered", 20, "20"),
        (2, "network_kpis", "all", "on_time_rate", 0.85, "85.0%"),
        (3, "network_kpis", "all", "first_attempt_rate", 1, "100.0%"),
        (4, "network_kpis", "all", "exception_rate", 0, "0.0%"),
        (5, "network_kpis", "all", "median_hub_dwell_hours", 3, "3.0 h"),
        (6, "on_time_by_service", "Standard", "on_time_rate", 1, "100.0%"),
        (7, "on_time_by_service", "express", "on_time_rate", 13 / 16, "81.2%"),
        (8, "daily_network_on_time", "2026-06-02", "on_time_rate", 0.85, "85.0%"),
        (9, "express_dwell_effect", "false", "parcels_delivered", 16, "16"),
        (10, "express_dwell_effect", "false", "on_time_rate", 13 / 16, "81.2%"),
        (11, "quarantine_share", "all", "scans_modelled", 160, "160"),
        (12, "quarantine_share", "all", "records_quarantined", 1, "1"),
        (13, "quarantine_share", "all", "quarantined_share", 1 / 161, "0.621%"),
    ]


def test_rounds_half_to_even_despite_floating_point_error(spark):
    schema = "a_rate double, b_rate double, a_share double, a_hours double, b_hours double, scans_seen long, n long"
    metrics_df = create_literal_df(
        spark, [(1 / 2000, 1151 / 2000, 1 / 8000, 2.45, None, 12345, 12345)], schema
    )
    assert collect_sorted_rows(report.format_for_display(metrics_df)) == [
        ("0.0%", "57.6%", "0.012%", "2.4 h", None, "12,345", 12345)
    ]


def test_report_keeps_metrics_on_empty_input_and_raises_without_warehouse(
    spark, empty_dir, lake
):
    display_by_metric = dict(
        collect_sorted_rows(
            queries.operator_report(spark, empty_dir), "metric", "display"
        )
    )
    assert (
        len(display_by_metric),
        display_by_metric["parcels_delivered"],
        display_by_metric["on_time_rate"],
    ) == (8, "0", None)
    with pytest.raises(FileNotFoundError, match="no warehouse has been built"):
        report.report_as_arrow(Warehouse(lake))


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir"])
def test_fastest_routes_match_floyd_warshall(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    links = connect(data_dir).sql(plain_sql.build_statement("network_links")).fetchall()
    assert links
    assert collect_sorted_rows(
        queries.network_fastest_routes(spark, data_dir)
    ) == floyd_warshall(links)


def fetch_reference_rows(data_dir, columns, statement_name):
    return (
        connect(data_dir)
        .sql(f"SELECT {columns} FROM ({plain_sql.build_statement(statement_name)})")
        .fetchall()
    )


def assert_rank_within(values, estimate, quantile, tolerance):
    """Assert that the estimate occurs in ``values`` at a rank within tolerance of the target quantile."""
    values = sorted(values)
    min_rank = bisect_left(values, estimate) + 1
    max_rank = bisect_right(values, estimate)
    max_rank_error = tolerance * len(values) + 1
    assert min_rank <= max_rank
    assert (
        min_rank - max_rank_error <= quantile * len(values) <= max_rank + max_rank_error
    )


def test_capture_lag_percentiles_are_within_rank_error_bound(spark, large_sample_dir):
    lags_by_day = defaultdict(list)
    for day, lag in fetch_reference_rows(
        large_sample_dir, "event_date, lag_seconds", "modelled_scans"
    ):
        lags_by_day[day].append(lag)
    for day, scan_count, max_lag, *estimates in queries.approx_capture_lag(
        spark, large_sample_dir
    ).collect():
        values = lags_by_day.pop(day)
        assert (scan_count, max_lag, estimates) == (
            len(values),
            max(values),
            sorted(estimates),
        )
        for estimate, quantile in zip(estimates, (0.5, 0.95, 0.99), strict=True):
            assert_rank_within(values, estimate, quantile, tolerance=0.002)
    assert not lags_by_day


def test_journey_percentiles_are_within_rank_error_bound(spark, large_sample_dir):
    hours_by_group = defaultdict(list)
    for measure in ("total_transit_hours", "hub_dwell_hours"):
        columns = f"delivered_month, service_level, {measure}"
        for month, service, value in fetch_reference_rows(
            large_sample_dir, columns, "deliveries"
        ):
            if value is not None:
                hours_by_group[month, service, measure].append(value)
    for *group_key, count, median, p95 in queries.approx_journey_percentiles(
        spark, large_sample_dir
    ).collect():
        values = hours_by_group.pop(tuple(group_key))
        assert count == len(values)
        assert_rank_within(values, median, 0.5, tolerance=0.005)
        assert_rank_within(values, p95, 0.95, tolerance=0.005)
    assert not hours_by_group


def test_merged_sketches_approximate_distinct_parcel_counts(spark, large_sample_dir):
    columns = "event_date, date_trunc('week', event_date)::DATE, date_trunc('month', event_date)::DATE"
    parcels_by_group = defaultdict(list)
    scan_rows = fetch_reference_rows(
        large_sample_dir, f"{columns}, location_gln, parcel_id", "modelled_scans"
    )
    for *period_starts, location, parcel_id in scan_rows:
        for timeframe, period_start in zip(
            ("date", "week", "month"), period_starts, strict=True
        ):
            parcels_by_group[timeframe, period_start, location].append(parcel_id)
            parcels_by_group[timeframe, period_start, "all"].append(parcel_id)
    is_close = []
    for *group_key, scan_count, estimate in queries.approx_active_parcels(
        spark, large_sample_dir
    ).collect():
        parcel_ids = parcels_by_group.pop(tuple(group_key))
        exact_count = len(set(parcel_ids))
        assert scan_count == len(parcel_ids)
        assert abs(estimate - exact_count) <= max(3, 0.15 * exact_count)
        is_close.append(abs(estimate - exact_count) <= max(2, 0.05 * exact_count))
    assert not parcels_by_group
    assert sum(is_close) >= 0.99 * len(is_close)
