"""Tests that compare queries with their reference SQL on edge-case and empty tables."""

from __future__ import annotations

from importlib import import_module
from inspect import getmembers, isfunction

import pytest

from tests.comparison import assert_same_rows, connect
from waybill import plain_sql

PACKAGES = (
    "ingest",
    "models",
    "plans",
    "quality",
    "governance",
    "analytics",
    "learning",
    "streaming",
)
QUERIES = {
    name: query
    for module in (import_module(f"waybill.{package}.queries") for package in PACKAGES)
    for name, query in getmembers(module, isfunction)
    if query.__module__ == module.__name__ and name in plain_sql.names()
}

# Queries that choose their plan by input size or depend on tie-breaking rules.
EDGE_CASE_QUERIES = (
    "parse_scan_feed",
    "scan_feed_extras",
    "feed_schema_drift",
    "feed_pages",
    "feed_sequence",
    "ingest_scan_events",
    "quarantine_replay",
    "parcel_master_changes",
    "merchant_history",
    "fct_parcel_journey",
    "scan_fact_moved_events",
    "journey_changed_key_merge",
    "late_event_days",
    "check_unique_keys",
    "check_relationships",
    "check_lifecycle_transitions",
    "check_fact_covers_landed",
    "network_kpis",
    "drill_to_scans",
    "capture_lag_by_location",
    "hub_dwell_daily",
    "open_parcels_daily",
    "parcel_current_status",
    "point_in_time_features",
)
# Queries that must return a result or write a table even when the input is empty.
QUERIES_WITH_ROWS_ON_EMPTY_INPUT = (
    "feed_pages",
    "clean_state_run",
    "warehouse_build",
    "lookback_sizing",
    "check_unique_keys",
    "check_raw_coverage",
    "network_kpis",
    "quarantine_share",
    "stream_scorecard",
    "stream_silent_parcels",
)


def assert_matches_reference_sql(spark, name, data_dir):
    result_df = QUERIES[name](spark, data_dir).drop("invocation_id")
    assert_same_rows(
        result_df.toArrow(), connect(data_dir), plain_sql.build_statement(name)
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("name", EDGE_CASE_QUERIES)
def test_large_input_plan_matches_reference_sql_on_edge_case_tables(
    spark, odd_dir, name
):
    assert_matches_reference_sql(spark, name, odd_dir)


@pytest.mark.parametrize("name", QUERIES_WITH_ROWS_ON_EMPTY_INPUT)
def test_query_matches_reference_sql_on_empty_tables(spark, empty_dir, name):
    assert_matches_reference_sql(spark, name, empty_dir)
