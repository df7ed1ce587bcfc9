"""Tests for the data that jobs shuffle and write to storage. All test data is synthetic."""

from __future__ import annotations

import re
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, length

from tests.comparison import list_parquet_files, collect_sorted_rows
from tests.made_up import HUB, at, write_tables
from waybill.governance import archive
from waybill.ingest import scans
from waybill.ingest.contract import latest_records
from waybill.ingest.loader import Feeds, load_feeds
from waybill.ingest.queries import landed_row_lineage
from waybill.models.star import StarSchema
from waybill.models.warehouse import Warehouse
from waybill.operators import sizing
from waybill.plans.release import diff_rows
from waybill.session import session_defaults
from waybill.sources.folder import Folder
from waybill.sources.inputs import InputTables
from waybill.sources.table import ParquetTable

DAYS = [date(2026, 6, day) for day in (1, 2, 3, 4)]


def get_physical_plan(df):
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def get_shuffled_columns(plans):
    """Return the names of the columns shuffled in any of the physical plans."""
    exchange_inputs = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", "\n".join(plans))
    return set(re.findall(r"(\w+)#", " ".join(exchange_inputs)))


@pytest.fixture
def plans(spark, monkeypatch):
    """Capture all write and checkpoint plans, with size thresholds lowered so a few dozen rows count as large."""
    captured_plans = []
    dataframe_cls = type(spark.range(0))
    original_write = DataFrameWriter.parquet
    original_checkpoint = dataframe_cls.checkpoint

    def spy_write(writer, *args, **kwargs):
        captured_plans.append(get_physical_plan(writer._df))
        original_write(writer, *args, **kwargs)

    def spy_checkpoint(df):
        captured_plans.append(get_physical_plan(df))
        return original_checkpoint(df)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_write)
    monkeypatch.setattr(dataframe_cls, "checkpoint", spy_checkpoint)
    for name, limit in {
        "BROADCAST_BYTES": 0,
        "BROADCAST_ROWS": 4,
        "ROWS_PER_FILE": 5,
    }.items():
        monkeypatch.setattr(sizing, name, limit)
    with session_defaults(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield captured_plans


@pytest.fixture(params=["distinct hashes", "equal hashes"])
def any_hash(request, monkeypatch):
    """Run a test with the real hash function, then with a stub that makes all keys of equal length collide."""
    if request.param == "equal hashes":
        monkeypatch.setattr(
            F, "xxhash64", lambda *columns: length(concat(*columns)).cast("long")
        )


@pytest.mark.usefixtures("any_hash")
def test_replacing_many_keys_does_not_shuffle_unchanged_rows(spark, tmp_path, plans):
    def make_df(id_filter, day_offset, value):
        day_expr = f"DATE '{DAYS[0]}' + int((id + {day_offset}) % 4) AS day"
        return (
            spark.range(200, numPartitions=1)
            .filter(id_filter)
            .selectExpr("string(id) AS key", day_expr, f"'{value}' AS value")
        )

    table = ParquetTable(Folder(spark, str(tmp_path)), "day")
    table.overwrite(make_df("id < 40", 0, "old"))
    updates_df = make_df("id < 2 OR id IN (12, 13) OR id >= 190", 1, "new")
    plans.clear()
    table.replace_keys(updates_df, updates_df.select("key"), DAYS)

    assert collect_sorted_rows(table.read()) == collect_sorted_rows(
        updates_df.union(make_df("id < 40 AND id NOT IN (0, 1, 12, 13)", 0, "old"))
    )
    rewrite_plans = [plan for plan in plans if "LeftAnti" in plan]
    assert rewrite_plans and not any("SortMergeJoin" in plan for plan in rewrite_plans)
    assert all(
        plan.rindex(") Exchange") < plan.index(") Scan parquet")
        for plan in rewrite_plans
    )
    assert {
        pq.read_metadata(file).row_group(0).column(0).compression
        for file in list_parquet_files(tmp_path)
    } == {"ZSTD"}


@pytest.mark.usefixtures("plans")
def test_replace_keys_handles_partition_deletes_above_broadcast_limit(spark, tmp_path):
    df = spark.range(40).selectExpr("id", f"DATE '{DAYS[0]}' + int(id DIV 10) AS day")
    table = ParquetTable(Folder(spark, str(tmp_path)), "day")
    table.overwrite(df)
    table.replace_keys(df.filter("id = 12"), df.filter("id < 22").select("id"))
    assert collect_sorted_rows(table.read()) == collect_sorted_rows(
        df.filter("id = 12 OR id >= 22")
    )


def scanned(carrier, count, days):
    """Add `count` scans of one parcel to the feed, spread round-robin over `days` days, and return their event IDs."""
    return [carrier.scan("P1", "arrived", HUB, at(i % days)) for i in range(count)]


@pytest.mark.parametrize(("days", "is_shuffled"), [(2, False), (10, True)])
def test_scans_are_shuffled_on_write_only_if_spread_across_many_partitions(
    lake, carrier, tmp_path, plans, days, is_shuffled
):
    scanned(carrier, 20, days)
    inputs = InputTables(lake.spark, write_tables(tmp_path, **carrier.landed()))
    plans.clear()
    lake.scan_events.adopt(
        inputs.scan_events.withColumn("landed_at", col("event_time"))
    )
    Warehouse(lake).write("fct_parcel_scan", StarSchema(inputs).keyed_scans)

    assert ["event_id" in get_shuffled_columns([plan]) for plan in plans] == [
        is_shuffled
    ] * 2
    assert collect_sorted_rows(
        lake.scan_events.read(), "event_id"
    ) == collect_sorted_rows(inputs.scan_events, "event_id")
    assert collect_sorted_rows(
        Warehouse(lake).read("fct_parcel_scan")
    ) == collect_sorted_rows(StarSchema(inputs).fct_parcel_scan)


def test_lineage_sorts_by_row_key_and_shuffles_only_rejected_payloads(
    spark, carrier, tmp_path, plans, monkeypatch
):
    ids_with_payload = []

    def spy_latest_records(records, order):
        ids_with_payload.append(
            collect_sorted_rows(records.filter("payload IS NOT NULL"), "event_id")
        )
        return latest_records(records, order)

    monkeypatch.setattr(scans, "latest_records", spy_latest_records)
    scanned(carrier, 2, days=1)
    landed_tables = carrier.landed()
    valid_id, rejected_id = (
        carrier.scan("P1", "departed", HUB, at(1), **overrides)
        for overrides in ({}, {"bizStep": None})
    )
    lineage_df = landed_row_lineage(
        spark, write_tables(tmp_path, **landed_tables, scan_feed=carrier.scan_feed)
    )

    assert ids_with_payload == [[(rejected_id,)]] * 2
    assert "hashpartitioning(row_key" in get_physical_plan(lineage_df)
    assert collect_sorted_rows(lineage_df.filter("is_new"), "row_key") == [
        (valid_id,),
        (rejected_id,),
    ]


@pytest.mark.usefixtures("any_hash")
def test_large_load_does_not_shuffle_existing_rows_or_repartition_partitioned_feed(
    lake, carrier, plans
):
    existing_ids = scanned(carrier, 12, days=1)
    load_feeds(lake, Feeds(scans=carrier.feeds.scans), at(0))
    corrected_ids = [
        carrier.scan("P2", "arrived", HUB, at(1), event_id=event_id)
        for event_id in existing_ids[:6]
    ]
    other_ids = existing_ids[6:] + scanned(carrier, 8, days=1)
    feed_df = carrier.feeds.scans.repartition(4).checkpoint()
    plans.clear()
    load_feeds(lake, Feeds(scans=feed_df), at(1))

    assert get_shuffled_columns(plan for plan in plans if "Scan parquet" in plan) == {
        "_hash",
        "event_id",
        "offered",
    }
    assert not any(
        re.search("Arguments: RoundRobinPartitioning", plan) for plan in plans
    )
    expected = [(event_id, "P2") for event_id in corrected_ids] + [
        (event_id, "P1") for event_id in other_ids
    ]
    assert collect_sorted_rows(
        lake.scan_events.read(), "event_id", "parcel_id"
    ) == sorted(expected, key=repr)


@pytest.mark.usefixtures("any_hash")
def test_archiving_does_not_shuffle_and_history_ranks_only_duplicate_keys(
    lake, carrier, plans
):
    lake.biz_steps.overwrite(carrier.steps)
    corrected_id, *other_ids = scanned(carrier, 12, days=1)
    load_feeds(lake, Feeds(scans=carrier.feeds.scans), at(0))
    plans.clear()
    archive.archive_and_expire(lake, at(100).date())
    assert plans and not get_shuffled_columns(plans)

    carrier.scan("P2", "arrived", HUB, at(1), event_id=corrected_id)
    load_feeds(lake, Feeds(scans=carrier.feeds.scans), at(100))
    history = collect_sorted_rows(
        archive.FullHistory(lake).scan_events, "event_id", "from_archive"
    )
    assert history == sorted(
        [(corrected_id, False), *((event_id, True) for event_id in other_ids)], key=repr
    )
    assert [
        "BroadcastHashJoin LeftSemi" in plan for plan in plans if "row_number" in plan
    ] == [True]


def test_diff_rows_compares_columns_only_for_changed_rows_at_microsecond_precision(
    spark, plans
):
    def make_snapshot(id_range, offset_micros):
        timestamp_expr = f"timestamp_micros(if(id = 7, {offset_micros}, 0)) AS seen_ts"
        return spark.range(*id_range).selectExpr(
            "string(id) AS a__sk", timestamp_expr, "repeat('x', int(id)) AS text"
        )

    diff_df = diff_rows(make_snapshot((0, 30), 0), make_snapshot((1, 31), 1))
    assert get_shuffled_columns(plans) == {"a__sk", "old", "new"}
    assert get_physical_plan(diff_df).count("BroadcastHashJoin LeftSemi") == 2
    assert collect_sorted_rows(diff_df) == [
        ("0", "removed", None),
        ("30", "added", None),
        ("7", "changed", "seen_ts"),
    ]


@pytest.mark.parametrize(
    "model", ["dim_parcel", "fct_parcel_scan", "fct_parcel_journey"]
)
def test_derived_and_audit_columns_are_added_after_shuffle(
    lake, carrier, tmp_path, plans, model
):
    carrier.ship("P1", day=0)
    scanned(carrier, 6, days=6)
    source = StarSchema.over(lake.spark, write_tables(tmp_path, **carrier.landed()))
    warehouse = Warehouse(lake)
    plans.clear()
    warehouse.write(
        model,
        source.keyed_scans if model == "fct_parcel_scan" else getattr(source, model),
    )

    post_shuffle_columns = {
        "parcel__sk",
        "journey__sk",
        "location__fk",
        "biz_step__fk",
        "hub_dwell_hours",
        "invocation_id",
    }
    assert "parcel_id" in get_shuffled_columns(
        plans
    ) and not post_shuffle_columns & get_shuffled_columns(plans)
    assert collect_sorted_rows(warehouse.read(model)) == collect_sorted_rows(
        getattr(source, model)
    )
    assert set(collect_sorted_rows(warehouse.table(model).read(), "invocation_id")) == {
        (warehouse.invocation_id,)
    }
