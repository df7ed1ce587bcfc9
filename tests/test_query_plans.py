"""Tests for the physical plan properties that the jobs rely on at scale."""

from __future__ import annotations

import re

import pytest

from waybill.analytics import queries as analytics
from waybill.ingest import queries as ingest
from waybill.ingest.scans import parse_scans
from waybill.learning import queries as learning
from waybill.models.star import StarSchema
from waybill.operators.selective_join import selective_join
from waybill.operators.sizing import BROADCAST_ROWS
from waybill.quality import business_checks, gate
from waybill.quality import queries as quality
from waybill.quality.business_checks import scan_count_gaps
from waybill.quality.tallies import TableColumn, count_orphaned_values
from waybill.session import session_defaults
from waybill.sources.folder import Folder
from waybill.sources.inputs import InputTables


@pytest.fixture
def plan_of(spark, capsys):
    """Yield a function that returns a DataFrame's plan, with auto-broadcast off so small test data cannot trigger it."""

    def capture_plan(df):
        capsys.readouterr()
        df.explain("formatted")
        return capsys.readouterr().out

    with session_defaults(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield capture_plan


def test_scorecard_prunes_scan_columns_and_pushes_down_time_filter(
    spark, sample_dir, plan_of
):
    plan = plan_of(StarSchema.over(spark, sample_dir).service_performance_daily)
    pushed_filters, read_schema = re.search(
        r"scan_events.parquet\]\nPushedFilters: (.*)\nReadSchema: (.*)", plan
    ).groups()
    assert "GreaterThanOrEqual(event_time" in pushed_filters
    assert re.findall(r"(\w+):", read_schema) == [
        "parcel_id",
        "event_time",
        "biz_step",
        "disposition",
        "location_gln",
    ]


def test_journeys_shuffle_each_side_once_and_partially_aggregate_scans(
    spark, sample_dir, plan_of
):
    plan = plan_of(StarSchema.over(spark, sample_dir).fct_parcel_journey)
    assert re.findall(r"hashpartitioning\((\w+)", plan) == ["parcel_id", "parcel_id"]
    assert "partial_min" in plan


def test_filtering_parsed_records_does_not_reparse_json(spark, sample_dir, plan_of):
    parsed_df = parse_scans(InputTables(spark, sample_dir).scan_feed)
    assert plan_of(parsed_df.filter("violation IS NULL")).count("from_json") == plan_of(
        parsed_df
    ).count("from_json")


@pytest.mark.parametrize(
    ("picked_rows", "is_broadcast"),
    [(BROADCAST_ROWS, True), (BROADCAST_ROWS + 1, False)],
)
def test_selective_join_broadcasts_only_within_row_threshold(
    spark, sample_dir, plan_of, picked_rows, is_broadcast
):
    inputs = InputTables(spark, sample_dir)
    keys_df = inputs.scan_quarantine.select("event_id")
    plan = plan_of(
        selective_join(
            inputs.scan_events, keys_df, ["event_id"], "left_anti", picked_rows
        )
    )
    assert ("BroadcastHashJoin" in plan) == is_broadcast
    assert plan.count("scan_events.parquet") == 1


def test_quality_gate_shuffles_scans_by_parcel_once(
    spark, odd_dir, plan_of, monkeypatch
):
    plans = []

    def spy_scan_count_gaps(journeys_df, scan_fact_df):
        gaps_df = scan_count_gaps(journeys_df, scan_fact_df)
        plans.append(plan_of(gaps_df))
        return gaps_df

    for module in (gate, business_checks):
        monkeypatch.setattr(module, "scan_count_gaps", spy_scan_count_gaps)
    source = StarSchema.over(spark, odd_dir)
    star = StarSchema(
        source.landing, fct_parcel_journey=source.fct_parcel_journey.checkpoint()
    )
    gate.run_business_checks(star, Folder.scratch(spark))
    assert [plan.count("partial_count") for plan in plans] == [1]


def test_orphan_check_broadcasts_small_dimensions_without_exploding_fact_rows(
    spark, sample_dir, plan_of
):
    star = StarSchema.over(spark, sample_dir)
    foreign_keys = {
        name: TableColumn(star.fct_parcel_scan, f"{name}__fk")
        for name in ("location", "biz_step")
    }
    dimension_keys = {
        name: TableColumn(getattr(star, f"dim_{name}"), f"{name}__sk")
        for name in foreign_keys
    }
    plan = plan_of(count_orphaned_values(foreign_keys, dimension_keys))
    node_details = plan[plan.index("(1) Scan") :]
    assert node_details.count("scan_events.parquet") == 1
    assert (
        node_details.rindex("BroadcastHashJoin")
        < node_details.index("partial_count")
        < node_details.index("Generate")
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    "query",
    [
        ingest.feed_sequence,
        quality.check_lifecycle_transitions,
        quality.scan_volume_anomalies,
        analytics.open_parcels_daily,
        learning.point_in_time_features,
    ],
)
def test_ordering_and_range_queries_avoid_cross_joins_and_python_udfs(
    spark, odd_dir, plan_of, query
):
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|Python", plan_of(query(spark, odd_dir))
    )
