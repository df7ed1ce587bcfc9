"""Small test cases with hand-computed results, covering each rule's tie-breaking and boundary conditions."""

from __future__ import annotations

import pytest

from tests.comparison import collect_sorted_rows
from tests.made_up import DESTINATION, HUB, ORIGIN, at, write_tables
from waybill.analytics import queries as analytics
from waybill.models import queries as models
from waybill.plans import queries as plans
from waybill.quality import queries as quality

SECOND_IN_HOURS = 1 / 3600


def day(offset):
    return at(offset).date()


def clock(*offsets):
    return at(*offsets).replace(tzinfo=None)


@pytest.fixture
def answer(spark, carrier, tmp_path):
    """Return a function that writes the carrier's landing tables and runs a query against them."""
    return lambda query: query(spark, write_tables(tmp_path, **carrier.landed()))


def test_merchant_history_adds_version_on_each_change_including_reverts(
    carrier, answer
):
    tiers = [
        ("A", 1, "outvoted"),
        ("B", 1, "gold"),
        ("C", 2, "gold"),
        ("D", 3, None),
        ("E", 4, None),
        ("F", 5, "gold"),
    ]
    for parcel_id, promised_day, tier in tiers:
        carrier.parcel(parcel_id, at(promised_day), merchant_tier=tier)
    columns = (
        "version_no",
        "merchant_tier",
        "valid_from",
        "valid_to",
        "is_current",
        "parcel_count",
    )
    assert collect_sorted_rows(answer(models.merchant_history), *columns) == [
        (1, "gold", clock(1), clock(3), False, 3),
        (2, None, clock(3), clock(5), False, 2),
        (3, "gold", clock(5), None, True, 1),
    ]


def test_hub_visit_spans_last_arrival_to_next_departure(carrier, answer):
    movements = {
        "arrives twice": [
            ("arrived", 1),
            ("arrived", 2),
            ("departed", 10 + 0.9 * SECOND_IN_HOURS),
            ("departed", 11),
        ],
        "at one instant": [("departed", 5), ("arrived", 5)],
        "overnight": [("arrived", 23), ("departed", 33)],
        "quick": [("departed", 1), ("arrived", 4), ("departed", 6), ("arrived", 7)],
    }
    for parcel_id, steps in movements.items():
        for step, hour in steps:
            carrier.scan(parcel_id, step, HUB, at(0, hour))
            carrier.scan(parcel_id, step, ORIGIN, at(0, hour))
    assert collect_sorted_rows(answer(analytics.hub_dwell_daily)) == [
        (HUB, day(0), 4, 1, 5.0, 5.0)
    ]


def test_backlog_counts_open_and_overdue_parcels_at_end_of_day(carrier, answer):
    carrier.parcel("delivered at midnight", promised=at(1))
    carrier.scan("delivered at midnight", "collected", ORIGIN, at(0))
    carrier.scan("delivered at midnight", "delivered", DESTINATION, at(2))
    carrier.parcel("lost", promised=at(3, 12))
    carrier.scan("lost", "collected", ORIGIN, at(1))
    carrier.scan("lost", "delivered", "unlisted site", at(3))
    backlog = collect_sorted_rows(
        answer(analytics.open_parcels_daily),
        "snapshot_date",
        "open_parcels",
        "overdue_parcels",
    )
    assert backlog == [(day(0), 1, 0), (day(1), 2, 1), (day(2), 1, 0), (day(3), 1, 1)]


def test_current_status_orders_by_event_time_then_step_then_event_id(carrier, answer):
    for parcel_id in ("tied", "scanned after delivery", "unknown step"):
        carrier.parcel(parcel_id, at(2))
    carrier.scan("tied", "collected", ORIGIN, at(1), event_id="z")
    carrier.scan("tied", "on van", "unlisted site", at(1), event_id="b")
    carrier.scan("tied", "on van", HUB, at(1), accepted=at(9), event_id="a")
    carrier.scan("scanned after delivery", "delivered", DESTINATION, at(1))
    carrier.scan("scanned after delivery", "arrived", HUB, at(2), event_id="c")
    carrier.scan("unknown step", "weighed", HUB, at(1))
    assert collect_sorted_rows(answer(analytics.parcel_current_status)) == [
        (
            "scanned after delivery",
            "c",
            clock(2),
            "arrived",
            HUB,
            "Central hub",
            "finished",
        ),
        ("tied", "b", clock(1), "on van", "unlisted site", None, "in_flight"),
        ("unknown step", None, None, None, None, None, "not_scanned"),
    ]


def test_volume_anomaly_requires_deviation_above_ten_scans_and_half_the_median(
    carrier, answer
):
    monday_counts_by_site = {
        ORIGIN: (0, 0, 0, 50, 11),
        HUB: (1, 29, 31, 40, 15),
        DESTINATION: (11, 11, 11, 11, 0),
    }
    for site, counts in monday_counts_by_site.items():
        for week, count in enumerate(counts):
            for _ in range(count):
                carrier.scan("P1", "arrived", site, at(7 * week), accepted=at(30))
    for _ in range(10):
        carrier.scan("P1", "arrived", ORIGIN, at(29))
    assert collect_sorted_rows(answer(quality.scan_volume_anomalies)) == [
        (ORIGIN, day(28), 11, 0.0, "surge"),
        (ORIGIN, day(29), 10, 0.0, "none"),
        (HUB, day(28), 15, 30.0, "none"),
        (HUB, day(29), 0, 0.0, "none"),
        (DESTINATION, day(28), 0, 11.0, "drop"),
        (DESTINATION, day(29), 0, 0.0, "none"),
    ]


@pytest.fixture
def stragglers(carrier):
    """Add scans ingested 7, 8, 9 and 8 days late, one dated after the last ingestion, and one before the history start."""
    scan_days = [
        ("A", 0, 7),
        ("A", 1, 9),
        ("A", 1, 10),
        ("B", 2, 10),
        ("C", 12, 10),
        ("D", -1, 10),
    ]
    for parcel_id, event_day, ingest_day in scan_days:
        carrier.scan(
            parcel_id, "arrived", HUB, at(event_day, 23), accepted=at(ingest_day)
        )


@pytest.mark.usefixtures("stragglers")
def test_days_missed_by_lookback_are_merged_into_backfill_ranges(answer):
    assert sorted(collect_sorted_rows(answer(plans.late_event_days))) == [
        (day(1), 2, 1, 9, day(1), day(3)),
        (day(2), 1, 1, 8, day(1), day(3)),
        (day(12), 1, 1, -2, day(12), day(13)),
    ]


@pytest.mark.usefixtures("stragglers")
def test_lookback_misses_only_scans_delayed_beyond_its_window(answer):
    lookback_options = sorted(collect_sorted_rows(answer(plans.lookback_sizing)))
    assert len(lookback_options) == 31
    assert lookback_options[6:10] == [
        (6, 4, 2, 3, 0.2),
        (7, 3, 2, 2, 0.4),
        (8, 1, 1, 1, 0.8),
        (9, 0, 0, 0, 1.0),
    ]


def test_transitions_break_timestamp_ties_by_step_order_and_count_repeated_scans(
    carrier, answer
):
    for step, hour in [
        ("collected", 1),
        ("labelled", 1),
        ("collected", 2),
        ("collected", 3),
        ("weighed", 4),
    ]:
        carrier.scan("P1", step, ORIGIN, at(0, hour))
    for step, hour in [("on van", 1), ("returned", 2), ("missed", 2)]:
        carrier.scan("P2", step, "unlisted site", at(0, hour))
    assert collect_sorted_rows(answer(quality.check_lifecycle_transitions)) == [
        ("commissioning", "receiving", 1, 1, True),
        ("holding", "returned", 1, 1, True),
        ("receiving", "receiving", 2, 1, False),
        ("shipping", "holding", 1, 1, True),
        ("start", "commissioning", 1, 1, True),
        ("start", "shipping", 1, 1, False),
    ]


def test_rollup_computes_rates_from_summed_counts_and_labels_null_country_unknown(
    carrier, answer
):
    for parcel_id in "ABC":
        carrier.ship(parcel_id, day=0)
    carrier.ship("late", day=0, steps=7)
    carrier.scan("late", "delivered", DESTINATION, at(30, -SECOND_IN_HOURS))
    carrier.ship("in July", day=29, destination_gln=ORIGIN)
    carrier.ship("to nowhere", day=0, destination_gln="unlisted site")
    columns = (
        "delivered_month",
        "grain",
        "member",
        "parcels_delivered",
        "on_time_rate",
    )
    assert collect_sorted_rows(answer(analytics.scorecard_rollup), *columns) == [
        (day(0), "country", "unknown", 4, 0.75),
        (day(0), "depot", DESTINATION, 4, 0.75),
        (day(0), "network", "all", 4, 0.75),
        (day(30), "country", "XA", 1, 1.0),
        (day(30), "depot", ORIGIN, 1, 1.0),
        (day(30), "network", "all", 1, 1.0),
    ]
