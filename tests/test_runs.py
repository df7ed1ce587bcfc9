"""End-to-end tests for sequences of pipeline runs, incremental builds and backfills on a lake."""

from __future__ import annotations

from dataclasses import replace

import pyarrow.parquet as pq
import pytest

from tests.comparison import list_parquet_files, collect_sorted_rows
from tests.made_up import DESTINATION, HUB, at
from waybill.cli.reading import ANALYSES
from waybill.governance.export import export_files, published_versions
from waybill.governance.retention import expire_raw
from waybill.ingest.loader import load_feeds
from waybill.models.warehouse import AUDIT_COLUMNS, STAR_MODELS, Warehouse
from waybill.plans import build
from waybill.plans.catch_up import catch_up
from waybill.plans.scheduled_run import RUN_RECORD_FILE, read_run_history, run_once
from waybill.quality.business_checks import BUSINESS_CHECKS
from waybill.quality.gate import get_audit_folder
from waybill.sources.lake import Lake
from waybill.sources.table import ParquetTable

FACT_TABLES = ("fct_parcel_scan", "fct_parcel_journey", "service_performance_daily")


def load_and_build(lake, carrier, day, how=build.routine_build):
    warehouse = Warehouse(lake, at(day, 12))
    lake.biz_steps.overwrite(carrier.steps)
    load_feeds(lake, carrier.feeds, warehouse.run_at)
    how(warehouse, warehouse.source())
    return warehouse


def assert_matches_full_build(warehouse, models=FACT_TABLES):
    source = warehouse.source()
    for model in models:
        assert collect_sorted_rows(warehouse.read(model)) == collect_sorted_rows(
            getattr(source, model)
        ), model


def list_partition_files(warehouse, day):
    return list_parquet_files(
        warehouse.table("fct_parcel_scan").day_folder(at(day).date()).path
    )


def test_run_publishes_only_when_quality_checks_pass(lake, carrier):
    carrier.ship_daily(range(3))
    passing_warehouse = Warehouse(lake, at(3, 12))
    outcome = run_once(passing_warehouse, carrier.feeds, carrier.steps)
    assert (
        outcome.failure,
        len(outcome.verdict.failures),
        outcome.published_version,
    ) == (None, 81, 1)
    assert (
        collect_sorted_rows(
            export_files(lake, 1).read(), "parcels_delivered", "on_time_rate"
        )
        == [(1, 1.0)] * 3
    )

    carrier.scan("P1", "arrived", "unlisted site", at(3, 13))
    failing_warehouse = Warehouse(lake, at(3, 14))
    gate_result = run_once(failing_warehouse, carrier.feeds, carrier.steps).verdict
    assert gate_result.failed_checks == [
        "related.landed_location",
        "related.scan_location",
        "check_journey_scan_counts",
    ]
    assert collect_sorted_rows(
        ParquetTable(gate_result.evidence / "check_journey_scan_counts").read()
    ) == [("P1", 9, 8)]
    assert (
        "check_journey_scan_counts"
        in get_audit_folder(failing_warehouse).read_json(RUN_RECORD_FILE)["failure"]
    )
    assert published_versions(lake) == [1]
    history = collect_sorted_rows(
        read_run_history(lake), "invocation_id", "status", "scans_loaded", "version"
    )
    assert set(history) == {
        (passing_warehouse.invocation_id, "published", 24, 1),
        (failing_warehouse.invocation_id, "failed", 1, None),
    }


def test_stale_source_fails_run_before_building_models(lake, carrier):
    carrier.ship("P1", day=0)
    warehouse = Warehouse(lake, at(5))
    assert (
        run_once(warehouse, carrier.feeds, carrier.steps).failure
        == "the source is stale"
    )
    assert warehouse.stored_models() == []
    assert get_audit_folder(warehouse).read_json(RUN_RECORD_FILE)["status"] == "failed"


def test_interrupted_run_is_recorded_and_retry_publishes(lake, carrier, monkeypatch):
    carrier.ship("P1", day=0)
    with pytest.raises(FileNotFoundError, match="step list"):
        run_once(Warehouse(lake, at(1, 11)), carrier.feeds, steps=None)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(build, "write_journeys", lambda _: 1 / 0)
        run_once(Warehouse(lake, at(1, 12)), carrier.feeds, carrier.steps)

    retry_warehouse = Warehouse(lake, at(1, 13))
    assert run_once(retry_warehouse, carrier.feeds, steps=None).published_version == 1
    assert_matches_full_build(retry_warehouse)
    assert [
        status
        for _, status in collect_sorted_rows(read_run_history(lake), "run_at", "status")
    ] == ["failed", "failed", "published"]


def test_stored_models_have_audit_columns_comments_and_clustering(spark, lake, carrier):
    for parcel_id in ("P3", "P1", "P2"):
        carrier.ship(parcel_id, day=0)
    warehouse = load_and_build(lake, carrier, day=1)
    for model in STAR_MODELS:
        assert all(
            column.metadata.get("comment") for column in warehouse.table(model).schema()
        ), model

    scorecard_df = warehouse.table("service_performance_daily").read()
    loaded_at = warehouse.run_at.replace(tzinfo=None)
    expected_audit = (
        loaded_at,
        "@data-eng",
        "dwh:marts:service_performance_daily",
        warehouse.invocation_id,
    )
    assert collect_sorted_rows(scorecard_df, *AUDIT_COLUMNS) == [expected_audit]
    assert set(
        collect_sorted_rows(spark.table("dev_staging_scans"), "invocation_id")
    ) == {(warehouse.invocation_id,)}
    (file,) = list_partition_files(warehouse, 0)
    stored_order = [
        (row["parcel_id"], row["biz_step__fk"])
        for row in pq.read_table(file).to_pylist()
    ]
    assert stored_order == sorted(stored_order)


def test_late_scan_outside_lookback_is_reported_and_fixed_by_backfill(lake, carrier):
    carrier.ship_daily([0, 20])
    initial_warehouse = load_and_build(lake, carrier, day=21)
    files_before = list_partition_files(initial_warehouse, 0)
    late_event_id = carrier.scan("P0", "on van", DESTINATION, at(1, 5), accepted=at(22))
    carrier.scan("P20", "missed", DESTINATION, at(15), accepted=at(22))

    warehouse = load_and_build(lake, carrier, day=22)
    assert collect_sorted_rows(
        BUSINESS_CHECKS["check_fact_covers_landed"](warehouse.star()), "event_id"
    ) == [(late_event_id,)]
    build.backfill(warehouse, warehouse.source(), at(1).date(), at(2).date())
    assert_matches_full_build(warehouse)
    assert ("P0", 9, 2) in collect_sorted_rows(
        warehouse.read("fct_parcel_journey"),
        "parcel_id",
        "scan_count",
        "delivery_attempts",
    )
    assert list_partition_files(warehouse, 0) == files_before


def test_catch_up_matches_full_build_after_failed_attempt(lake, carrier, monkeypatch):
    carrier.ship_daily([0, 14, 28])
    (mislabelled_event_id,) = carrier.ship("mislabelled", day=40, steps=1)
    files_before = list_partition_files(
        load_and_build(lake, carrier, day=41, how=catch_up), 28
    )

    carrier.scan(
        "P0", "delivered", DESTINATION, at(0, 23), event_id=mislabelled_event_id
    )
    carrier.parcel("P14", promised=at(2))
    load_feeds(lake, carrier.feeds, at(42))
    carrier.ship("P42", day=42)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(build, "write_scorecard", lambda *_: 1 / 0)
        load_and_build(lake, carrier, day=43, how=catch_up)

    warehouse = Warehouse(lake)
    catch_up(warehouse, warehouse.source())
    assert_matches_full_build(warehouse)
    rewritten_df = (
        warehouse.table("fct_parcel_journey")
        .read()
        .filter(f"invocation_id = '{warehouse.invocation_id}'")
    )
    assert collect_sorted_rows(rewritten_df, "parcel_id") == [
        ("P0",),
        ("P14",),
        ("P42",),
    ]
    assert list_partition_files(warehouse, 28) == files_before
    assert not lake.pending.loads()


def test_catch_up_rebuilds_all_journeys_when_hub_becomes_depot(lake, carrier):
    carrier.ship("P1", day=0)
    load_and_build(lake, carrier, day=1, how=catch_up)
    carrier.site(gln=HUB, name="Former hub", location_type="depot")
    warehouse = load_and_build(lake, carrier, day=2, how=catch_up)
    assert collect_sorted_rows(
        warehouse.read("fct_parcel_journey"), "hub_dwell_hours"
    ) == [(None,)]


def test_salt_rotation_requires_full_refresh_and_replaces_all_keys(lake, carrier):
    carrier.ship_daily(range(2))
    load_and_build(lake, carrier, day=30)
    rotated_warehouse = Warehouse(
        Lake(lake.root, replace(lake.settings, salt="made up for this test"))
    )
    with pytest.raises(build.BuildRefusedError, match="full refresh"):
        build.routine_build(rotated_warehouse, rotated_warehouse.source())
    assert build.full_refresh(rotated_warehouse, rotated_warehouse.source())
    assert_matches_full_build(rotated_warehouse, STAR_MODELS)


def test_published_history_is_retained_after_raw_data_expires(lake, carrier):
    carrier.ship("P0", day=0)
    load_and_build(lake, carrier, day=1)
    expire_raw(lake, at(100).date())
    carrier.scan("P0", "missed", DESTINATION, at(1, 7), accepted=at(100))

    warehouse = load_and_build(lake, carrier, day=100, how=catch_up)
    assert lake.scan_events.read().count() == 1
    assert collect_sorted_rows(
        warehouse.read("fct_parcel_journey"), "scan_count", "has_exception"
    ) == [(9, True)]
    assert (
        warehouse.read("dim_date").agg({"date_day": "min"}).first()[0] == at(0).date()
    )
    with pytest.raises(build.BuildRefusedError, match="expired"):
        build.backfill(warehouse, warehouse.source(), at(0).date(), at(2).date())
    with pytest.raises(build.BuildRefusedError, match="shorten history"):
        build.full_refresh(warehouse, warehouse.source())


def test_catch_up_includes_late_scan_missed_by_routine_build(lake, carrier):
    carrier.ship_daily([0, 20])
    load_and_build(lake, carrier, day=21)
    carrier.scan("P0", "on van", DESTINATION, at(1, 5), accepted=at(22))
    warehouse = load_and_build(lake, carrier, day=22)
    assert warehouse.read("fct_parcel_scan").count() == 16

    unaffected_partition = (
        warehouse.table("service_performance_daily").day_folder(at(21).date()).path
    )
    files_before = list_parquet_files(unaffected_partition)
    catch_up(warehouse, warehouse.source())
    assert_matches_full_build(warehouse, STAR_MODELS)
    assert list_parquet_files(unaffected_partition) == files_before != set()


def test_raw_expiry_with_empty_master_feeds_leaves_models_and_analyses_unchanged(
    lake, carrier
):
    carrier.ship("P0", day=0)
    carrier.scan("P0", "weighed", "unlisted site", at(1))

    def collect_outputs(warehouse):
        analyses = (
            "step-volume",
            "capture-lag",
            "hub-dwell",
            "parcel-status",
            "lifecycle",
            "backlog",
        )
        output_dfs = [
            *map(warehouse.read, STAR_MODELS),
            *(ANALYSES[name](warehouse.star()) for name in analyses),
        ]
        return [collect_sorted_rows(df) for df in output_dfs]

    outputs_before = collect_outputs(load_and_build(lake, carrier, day=1))
    assert all(outputs_before)
    carrier.parcel_feed.clear()
    carrier.location_feed.clear()
    expire_raw(lake, at(100).date())
    for build_fn in (build.routine_build, catch_up):
        assert (
            collect_outputs(load_and_build(lake, carrier, day=100, how=build_fn))
            == outputs_before
        )
