"""Tests that each data quality check detects the defects it targets and applies its documented threshold."""

from __future__ import annotations

from datetime import timedelta

import pytest
from pyspark.sql.functions import expr

from tests.comparison import collect_sorted_rows
from tests.made_up import HUB, FakeCarrier, at, make_dataframe, write_tables
from waybill.models.star import StarSchema
from waybill.models.warehouse import STAR_MODELS
from waybill.quality import queries
from waybill.quality.business_checks import BUSINESS_CHECKS, compute_quarantine_rates
from waybill.quality.freshness import freshness
from waybill.quality.gate import run_schema_checks
from waybill.settings import DEFAULT_SETTINGS
from waybill.sources.folder import Folder
from waybill.sources.table import ParquetTable


@pytest.fixture(scope="module")
def damaged(spark, tmp_path_factory):
    """Return a factory that overrides model columns in a valid three-parcel star schema."""
    carrier = FakeCarrier()
    carrier.ship_daily(range(3))
    valid_star = StarSchema.over(
        spark, write_tables(tmp_path_factory.mktemp("sound"), **carrier.landed())
    )
    models = {model: getattr(valid_star, model).checkpoint() for model in STAR_MODELS}

    def with_overrides(**overrides):
        modified_models = {
            model: models[model].withColumns(
                {name: expr(sql) for name, sql in columns.items()}
            )
            for model, columns in overrides.items()
        }
        return StarSchema(valid_star.landing, **models | modified_models)

    return with_overrides


@pytest.mark.parametrize(
    ("check", "model", "damage", "failures"),
    [
        ("check_journey_scan_counts", "fct_parcel_journey", {"scan_count": "7"}, 3),
        (
            "check_scanned_parcels_have_journeys",
            "fct_parcel_journey",
            {"parcel_id": "'P1'"},
            2,
        ),
        (
            "check_milestone_order",
            "fct_parcel_journey",
            {"collected_ts": "timestamp(NULL)"},
            3,
        ),
        (
            "check_milestone_order",
            "fct_parcel_journey",
            {"hub_arrival_ts": "delivered_ts"},
            3,
        ),
        (
            "check_milestone_order",
            "fct_parcel_journey",
            {"hub_arrival_ts": "timestamp(NULL)"},
            0,
        ),
        (
            "check_milestone_order",
            "fct_parcel_journey",
            {"collected_ts": "delivered_ts"},
            0,
        ),
        (
            "check_id_not_recoverable",
            "fct_parcel_scan",
            {"parcel__fk": "md5(parcel_id)"},
            24,
        ),
        (
            "check_id_not_recoverable",
            "fct_parcel_scan",
            {"event_id": "'scan of P1'"},
            8,
        ),
        ("check_id_not_recoverable", "fct_parcel_scan", {"parcel_id": "'%'"}, 0),
        ("check_raw_coverage", "fct_parcel_scan", {"event_date": "event_date + 1"}, 1),
        (
            "check_fact_covers_landed",
            "fct_parcel_scan",
            {"event_id": "replace(event_id, 'e00001', 'other')"},
            1,
        ),
        (
            "check_fact_covers_landed",
            "fct_parcel_scan",
            {"event_date": "event_date + 1"},
            0,
        ),
        (
            "check_scorecard_bounds",
            "service_performance_daily",
            {"exception_rate": "-0.1"},
            3,
        ),
        (
            "check_scorecard_bounds",
            "service_performance_daily",
            {"parcels_on_time": "2"},
            3,
        ),
        (
            "check_scorecard_bounds",
            "service_performance_daily",
            {"delivery_attempts": "0"},
            3,
        ),
    ],
)
def test_business_checks_count_invalid_rows(damaged, check, model, damage, failures):
    assert BUSINESS_CHECKS[check](damaged(**{model: damage})).count() == failures


def test_schema_checks_report_failed_rules_and_store_failing_values(spark, damaged):
    star = damaged(
        fct_parcel_journey={
            "journey__sk": "'twin'",
            "is_on_time": "nullif(is_on_time, parcel_id = 'P1')",
        },
        fct_parcel_scan={"date__fk": "if(parcel_id = 'P1', 'no such day', date__fk)"},
        dim_merchant={"merchant_tier": "'Enterprise'"},
    )
    result = run_schema_checks(star, Folder.scratch(spark))
    assert {name: result.failures[name] for name in result.failed_checks} == {
        "unique.fct_parcel_journey.journey__sk": 3,
        "not_null.fct_parcel_journey.is_on_time": 1,
        "accepted.dim_merchant.merchant_tier": 1,
        "related.scan_date": 8,
    }
    assert collect_sorted_rows(ParquetTable(result.evidence / "related").read()) == [
        ("related.scan_date", "no such day", 8)
    ]
    assert set(collect_sorted_rows(result.report(), "may_publish")) == {(False,)}


def test_schema_gate_matches_relationship_report(spark, odd_dir):
    failures = dict(
        collect_sorted_rows(
            queries.schema_gate(spark, odd_dir), "check_name", "failures"
        )
    )
    orphan_counts = collect_sorted_rows(
        queries.check_relationships(spark, odd_dir), "check_name", "orphan_rows"
    )
    assert len(failures) == 72
    assert all(failures[f"related.{name}"] == count for name, count in orphan_counts)
    assert not any(
        count
        for name, count in failures.items()
        if name.startswith(("unique", "not_null"))
    )


def test_parcel_is_lost_only_after_more_than_two_weeks_without_scans(
    spark, carrier, tmp_path
):
    for parcel_id, last_scan in {
        "lost": at(1) - timedelta(microseconds=1),
        "quiet": at(1),
        "moving": at(15),
    }.items():
        carrier.parcel(parcel_id, promised=at(2))
        carrier.scan(parcel_id, "arrived", HUB, last_scan)
    lost_df = queries.check_lost_parcels(
        spark, write_tables(tmp_path, **carrier.landed())
    )
    assert collect_sorted_rows(lost_df, "parcel_id") == [("lost",)]


def test_quarantine_threshold_breach_fails_build_only_for_latest_load(spark):
    def evaluate_loads(loaded, rejected):
        dfs = (
            make_dataframe(
                spark, "scan_events", [{"load_id": load_id} for load_id in load_ids]
            )
            for load_ids in (loaded, rejected)
        )
        return collect_sorted_rows(
            compute_quarantine_rates(*dfs, max_percent=1),
            "load_id",
            "is_breach",
            "fails_build",
        )

    assert evaluate_loads(["L2"] * 99, ["L1", "L2"]) == [
        ("L1", True, False),
        ("L2", False, False),
    ]
    assert evaluate_loads(["L1"] * 999 + ["L2"] * 98, ["L2"]) == [
        ("L1", False, False),
        ("L2", True, True),
    ]


def test_freshness_warns_after_6_hours_and_errors_after_24_hours(spark):
    scans_df = make_dataframe(
        spark,
        "scan_events",
        [{"record_time": at(0), "event_time": at(9), "landed_at": at(9)}],
    )
    status_df = freshness(
        scans_df,
        [at(0, hours) for hours in (-1, 6, 6.001, 24, 24.001)],
        DEFAULT_SETTINGS,
    )
    assert [row.status for row in status_df.orderBy("checked_at").collect()] == [
        "pass",
        "pass",
        "warn",
        "warn",
        "error",
    ]
    assert (
        freshness(scans_df.limit(0), [at(0)], DEFAULT_SETTINGS).first().status
        == "error"
    )
