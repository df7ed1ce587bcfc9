"""Tests for settings, masking, retention, erasure and exports. All salts and recipients are synthetic."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tests.comparison import list_parquet_files, collect_sorted_rows
from tests.made_up import FakeCarrier, at, write_tables
from waybill.governance import export, masking, queries
from waybill.governance.erasure import RecipientDirectory
from waybill.governance.retention import expire_raw
from waybill.models.star import StarSchema
from waybill.models.warehouse import STAR_MODELS, Warehouse, with_promised_week
from waybill.operators.frames import create_literal_df
from waybill.settings import PUBLIC_SALT, Settings, UnsafeSettingsError
from waybill.sources.folder import Folder
from waybill.sources.lake import Lake


@pytest.fixture(scope="module")
def star(spark, tmp_path_factory):
    """Return a star schema with two parcels delivered a month apart and one that has only been labelled."""
    carrier = FakeCarrier()
    carrier.ship_daily([0, 30])
    carrier.ship("waiting", day=30, steps=1)
    return StarSchema.over(
        spark, write_tables(tmp_path_factory.mktemp("governed"), **carrier.landed())
    )


@pytest.mark.parametrize(
    "variables",
    [
        {"WAYBILL_ENV": "prod"},
        {"WAYBILL_ENV": "prod", "WAYBILL_SALT": "made-up"},
        {"WAYBILL_ENV": "prod", "WAYBILL_MASKING_TAG": "tag"},
        {
            "WAYBILL_ENV": "prod",
            "WAYBILL_MASKING_TAG": "tag",
            "WAYBILL_SALT": PUBLIC_SALT,
        },
        {
            "WAYBILL_ENV": "../elsewhere",
            "WAYBILL_MASKING_TAG": "tag",
            "WAYBILL_SALT": "made-up",
        },
        {"WAYBILL_SALT": ""},
    ],
)
def test_lake_rejects_unsafe_settings(spark, tmp_path, variables):
    with pytest.raises(UnsafeSettingsError):
        Lake(Folder(spark, str(tmp_path)), Settings.from_environment(variables))


def test_environments_are_isolated_and_settings_repr_omits_salt(spark, tmp_path):
    variables = {
        "WAYBILL_ENV": "prod",
        "WAYBILL_SALT": "made-up",
        "WAYBILL_MASKING_TAG": "tag",
    }
    lake = Lake(Folder(spark, str(tmp_path)), Settings.from_environment(variables))
    assert lake.folder.path == f"{tmp_path}/prod"
    assert "made-up" not in repr(lake.settings)


def test_thresholds_are_parsed_to_declared_types():
    variables = {"WAYBILL_LOOKBACK_DAYS": "3", "WAYBILL_HISTORY_FLOOR": "2026-06-02"}
    assert Settings.from_environment(variables) == Settings(
        lookback_days=3, history_floor=at(1).date()
    )


def test_stored_tags_determine_columns_masked_for_analysts(lake, star):
    warehouse = Warehouse(lake)
    tagged_df = warehouse.prepared("dim_parcel", star.dim_parcel).withMetadata(
        "weight_kg", {"masking_tag": "other"}
    )
    warehouse.table("dim_parcel").overwrite(tagged_df)
    analyst_df, privileged_df = (
        masking.serve(warehouse, "dim_parcel", audience)
        for audience in masking.AUDIENCES
    )
    assert (
        collect_sorted_rows(analyst_df, "parcel_id", "weight_kg") == [(None, None)] * 3
    )
    assert collect_sorted_rows(analyst_df, "parcel__sk") == collect_sorted_rows(
        privileged_df, "parcel__sk"
    )
    assert collect_sorted_rows(privileged_df) == collect_sorted_rows(star.dim_parcel)


def test_masking_rejects_raw_tables_untagged_models_and_unknown_audiences(lake, star):
    warehouse = Warehouse(lake)
    warehouse.table("dim_parcel").overwrite(with_promised_week(star.dim_parcel))
    for model in ("dim_parcel", "scan_events"):
        with pytest.raises(PermissionError):
            masking.serve(warehouse, model, masking.ANALYST)
    with pytest.raises(ValueError, match="unknown audience"):
        masking.mask_result(star.dim_parcel, "visitor")


def test_catalogue_has_description_and_counts_for_every_stored_column(spark, star):
    catalogue = queries.warehouse_catalogue(spark, star.landing.folder).collect()
    expected = {}
    for model in STAR_MODELS:
        table = getattr(star, model).toArrow()
        expected |= {
            (model, name): (len(table), table[name].null_count)
            for name in table.column_names
        }
    assert {
        (row.model, row.column_name): (row.row_count, row.null_count)
        for row in catalogue
    } == expected
    assert all(
        row.description and bool(row.masking_tag) == (row.column_name == "parcel_id")
        for row in catalogue
    )


def test_expire_raw_soft_deletes_old_partitions_in_existing_lake_and_returns_paths(
    lake, star
):
    lake.adopt(star.landing, ["scan_events"])
    cursor_before = lake.cursor()
    files_before = list_parquet_files(lake.folder.path)
    assert expire_raw(lake, at(91).date()) == [
        lake.scan_events.versions.day_folder(at(0).date()).path
    ]
    expire_raw(lake, at(0).date())
    assert lake.scan_events.read().agg(F.min("landing_date")).first()[0] == at(1).date()
    assert (lake.cursor(), list_parquet_files(lake.folder.path)) == (
        cursor_before,
        files_before,
    )


def test_expire_raw_deletes_only_old_partitions_in_scratch_lake(star):
    lake = Lake.scratch_copy(star.landing, ["scan_events"])
    retained_files = {
        file
        for file in list_parquet_files(lake.folder.path)
        if str(at(0).date()) not in file
    }
    assert expire_raw(lake, at(91).date()) == []
    assert list_parquet_files(lake.folder.path) == retained_files


def test_erased_recipient_is_deleted_from_storage_and_cannot_be_reregistered(
    spark, lake
):
    rows = [
        ("P0", "r1", "Alex Example", at(0).date()),
        ("P30", "r2", "Sam Sample", at(30).date()),
    ]
    recipients_df = create_literal_df(
        spark,
        rows,
        "parcel_id string, recipient_id string, name string, registered_on date",
    )
    directory = RecipientDirectory(lake)
    directory.register(recipients_df)
    request_df = create_literal_df(
        spark, [["r1"], ["r1"], [None], ["unknown"]], "recipient_id string"
    )
    assert [directory.erase(request_df, at(40)) for _ in range(2)] == [1, 0]

    directory.register(recipients_df)
    assert collect_sorted_rows(
        spark.read.parquet(directory.entries.folder.path), "name"
    ) == [("Sam Sample",)]
    assert collect_sorted_rows(directory.erasures.read(), "recipient_id") == [
        ("r1",),
        ("unknown",),
    ]


@pytest.mark.usefixtures("as_if_large")
def test_erasure_handles_skewed_recipient_without_rewriting_other_partitions(
    spark, lake
):
    rows = [(f"P{i}", "returns", at(i % 2).date()) for i in range(300)]
    rows += [
        ("Q0", "r1", at(0).date()),
        ("Q1", None, at(0).date()),
        ("Q9", "r2", at(9).date()),
    ]
    directory = RecipientDirectory(lake)
    directory.register(
        create_literal_df(
            spark, rows, "parcel_id string, recipient_id string, registered_on date"
        )
    )
    other_partition_path = directory.entries.day_folder(at(9).date()).path
    files_before = list_parquet_files(other_partition_path)

    assert (
        directory.erase(
            create_literal_df(spark, [["returns"], ["unknown"]], "recipient_id string"),
            at(40),
        )
        == 300
    )
    assert collect_sorted_rows(directory.entries.read(), "parcel_id") == [
        ("Q0",),
        ("Q1",),
        ("Q9",),
    ]
    assert list_parquet_files(other_partition_path) == files_before


def test_exports_round_trip_and_never_reuse_a_version(lake, star):
    scorecard_df = star.service_performance_daily.withColumn(
        "destination_location_name", lit(' "Süd", depot\n')
    )
    assert export.export_scorecard(lake, scorecard_df) == 1
    v1_files = list_parquet_files(export.export_files(lake, 1).folder.path)
    export.export_files(lake, 2).folder.write_json(
        "_left_by_a_failed_export.json", None
    )
    assert export.export_scorecard(lake, scorecard_df) == 3

    assert export.published_versions(lake) == [1, 3]
    assert list_parquet_files(export.export_files(lake, 1).folder.path) == v1_files
    assert len(export.export_files(lake, 3).days()) == 2
    assert collect_sorted_rows(
        export.export_files(lake, 3).read().drop("delivered_month")
    ) == collect_sorted_rows(scorecard_df)


def test_tracking_numbers_are_never_exported(lake, star):
    with pytest.raises(PermissionError, match="parcel_id"):
        export.export_scorecard(lake, star.fct_parcel_journey)
