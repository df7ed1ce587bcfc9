"""Tests for rebuilding from the archive and dry-running a release against production."""

from __future__ import annotations

from dataclasses import replace

import pytest

from tests.comparison import list_parquet_files, collect_sorted_rows
from tests.made_up import HUB, at, write_tables
from waybill.governance import archive
from waybill.ingest.loader import Feeds, load_feeds
from waybill.models.star import StarSchema
from waybill.models.warehouse import STAR_MODELS, Warehouse, get_key_column
from waybill.operators.frames import create_literal_df
from waybill.plans.build import BuildRefusedError, build_all
from waybill.plans.queries import CANDIDATE_SETTINGS
from waybill.plans.release import diff_rows, dry_run_release
from waybill.sources.lake import Lake


def test_archive_recovers_from_failure_and_history_keeps_latest_record_per_key(
    lake, carrier, monkeypatch
):
    lake.biz_steps.overwrite(carrier.steps)

    def load(day, **parcel_ids_by_event):
        for event_id, parcel_id in parcel_ids_by_event.items():
            carrier.scan(parcel_id, "arrived", HUB, at(day), event_id=event_id)
        load_feeds(lake, Feeds(scans=carrier.feeds.scans), at(day))

    def read_history():
        return collect_sorted_rows(
            archive.FullHistory(lake).scan_events,
            "event_id",
            "parcel_id",
            "from_archive",
        )

    load(0, a="first", b="first", c="first")
    landed_rows = collect_sorted_rows(lake.scan_events.read())
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(archive, "expire_raw", lambda *_: 1 / 0)
        archive.archive_and_expire(lake, at(100).date())
    assert read_history() == [(event_id, "first", False) for event_id in "abc"]

    for _ in range(2):
        archive.archive_and_expire(lake, at(100).date())
    assert (
        collect_sorted_rows(archive.get_archive_table(lake, lake.scan_events).read())
        == landed_rows
    )
    load(100, b="second", c="second")
    archive.archive_and_expire(lake, at(200).date())
    load(200, c="third")
    assert read_history() == [
        ("a", "first", True),
        ("b", "second", True),
        ("c", "third", False),
    ]


def test_release_dry_run_reports_exact_diff_without_modifying_production(
    spark, lake, carrier, tmp_path
):
    carrier.ship_daily([0, 29, 40])
    source = StarSchema.over(spark, write_tables(tmp_path, **carrier.landed()))
    production = Warehouse(lake)
    build_all(production, source)
    files_before = list_parquet_files(lake.folder.path)

    expected = []
    for model in STAR_MODELS:
        tables = (
            getattr(star, model)
            for star in (source, StarSchema(source.landing, CANDIDATE_SETTINGS))
        )
        old, new = (
            {row[get_key_column(table)]: row.asDict() for row in table.collect()}
            for table in tables
        )
        expected += [
            (model, key, "added" if key in new else "removed", None)
            for key in old.keys() ^ new.keys()
        ]
        for key in old.keys() & new.keys():
            if changed_columns := sorted(
                name for name in old[key] if old[key][name] != new[key][name]
            ):
                expected.append((model, key, "changed", ",".join(changed_columns)))
    assert {change for _, _, change, _ in expected} == {"removed", "changed"}
    assert collect_sorted_rows(
        dry_run_release(production, source.landing, CANDIDATE_SETTINGS)
    ) == sorted(expected, key=repr)

    assert (
        "dim_parcel"
        not in Warehouse(Lake(lake.root, CANDIDATE_SETTINGS)).stored_models()
    )
    assert dry_run_release(
        production, source.landing, replace(lake.settings, environment="test")
    ).isEmpty()
    with pytest.raises(BuildRefusedError):
        dry_run_release(
            production,
            source.landing,
            replace(CANDIDATE_SETTINGS, environment=lake.settings.environment),
        )
    assert list_parquet_files(lake.folder.path) == files_before


def test_diff_rows_compares_exactly_except_for_float_tolerance(spark):
    schema = "a__sk string, text string, number double"
    nan = float("nan")
    old = [
        ("nan", None, nan),
        ("noise", "", 1.0),
        ("both", "a", 1.0),
        ("null", "", None),
        ("gone", None, None),
    ]
    new = [
        ("nan", None, nan),
        ("noise", "", 1 + 1e-10),
        ("both", "A", nan),
        ("null", "", 0.0),
        ("new", None, None),
    ]
    assert collect_sorted_rows(
        diff_rows(
            create_literal_df(spark, old, schema), create_literal_df(spark, new, schema)
        )
    ) == [
        ("both", "changed", "number,text"),
        ("gone", "removed", None),
        ("new", "added", None),
        ("null", "changed", "number"),
    ]
