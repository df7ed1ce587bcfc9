"""Test that streaming results match batch results regardless of batch order, restarts and replays."""

from __future__ import annotations

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.comparison import connect, list_parquet_files, collect_sorted_rows
from tests.made_up import HUB, SCHEMAS, arrow, at, write_tables
from waybill import plain_sql
from waybill.models.star import StarSchema
from waybill.operators.frames import create_literal_df
from waybill.sources.inputs import InputTables
from waybill.streaming.journeys import ScorecardStreamJob
from waybill.streaming.runner import StreamRunner, read_parquet_stream, replay_table
from waybill.streaming.scan_fact import ScanFactStreamJob
from waybill.streaming.silence import ParcelInactivityMonitor

NUM_BATCHES = 3


class FailAfterWrite(StreamRunner):
    """Runner that fails each stream after a micro-batch is written but before Spark commits it."""

    def start(self, name, stream, on_batch, output_mode="append"):
        def write_and_fail(batch_df, batch_id):
            on_batch(batch_df, batch_id)
            raise ConnectionError("lost before the commit")

        return super().start(name, stream, write_and_fail, output_mode)


def split_into_random_batches(path):
    table = pq.read_table(path)
    shuffled_indices = random.Random(5).sample(range(len(table)), len(table))
    return [table.take(shuffled_indices[i::NUM_BATCHES]) for i in range(NUM_BATCHES)]


def test_replay_table_streams_all_rows_in_multiple_batches(spark, lake, odd_dir):
    inputs = InputTables(spark, odd_dir)
    batch_sizes = []
    stream = replay_table(inputs, "scan_feed")
    StreamRunner(lake).start(
        "sizes", stream, lambda batch_df, _: batch_sizes.append(batch_df.count())
    ).awaitTermination()
    assert (len(batch_sizes), sum(batch_sizes)) == (3, inputs.scan_feed.count())


def test_correction_moves_scan_and_rewrites_only_affected_partitions(
    spark, lake, carrier, tmp_path
):
    job = ScanFactStreamJob(StreamRunner(lake))
    (tmp_path / "feed").mkdir()

    def run_batch(**day_by_event_id):
        for event_id, day in day_by_event_id.items():
            carrier.scan("P1", "arrived", HUB, at(day), event_id=event_id)
        batch = arrow("scan_feed", carrier.scan_feed[-len(day_by_event_id) :])
        pq.write_table(batch, tmp_path / "feed" / f"{len(carrier.scan_feed)}.parquet")
        job.start(
            read_parquet_stream(spark, str(tmp_path / "feed"), SCHEMAS["scan_feed"], 1)
        ).awaitTermination()

    run_batch(moves=1, leaves_history=2, stays=3)
    unaffected_files = list_parquet_files(job.table.day_folder(at(3).date()).path)
    run_batch(moves=50, leaves_history=-1)
    assert collect_sorted_rows(job.read(), "event_id", "event_date") == [
        ("moves", at(50).date()),
        ("stays", at(3).date()),
    ]
    assert (
        list_parquet_files(job.table.day_folder(at(3).date()).path) == unaffected_files
    )

    first_day_files = list_parquet_files(job.table.day_folder(at(1).date()).path)
    run_batch(moves=60, stays=3)
    assert collect_sorted_rows(job.read(), "event_id", "event_date") == [
        ("moves", at(60).date()),
        ("stays", at(3).date()),
    ]
    assert (
        list_parquet_files(job.table.day_folder(at(1).date()).path) == first_day_files
    )
    assert (
        list_parquet_files(job.table.day_folder(at(3).date()).path) == unaffected_files
    )


def test_small_batch_does_not_read_unrelated_scorecard_partitions(
    spark, lake, carrier, tmp_path
):
    carrier.ship_daily([0, 30, 60, 90])
    job = ScorecardStreamJob(
        StreamRunner(lake, fold_every=1),
        StarSchema.over(spark, write_tables(tmp_path, **carrier.landed())),
    )
    (tmp_path / "scans").mkdir()

    def run_batch(scans):
        pq.write_table(
            arrow("scan_events", scans),
            tmp_path / "scans" / f"{scans[0]['event_id']}.parquet",
        )
        job.start(
            read_parquet_stream(
                spark, str(tmp_path / "scans"), SCHEMAS["scan_events"], 1
            )
        ).awaitTermination()

    run_batch(carrier.scans[:24])
    run_batch(carrier.scans[24:])
    unrelated_files = [
        Path(file)
        for file in list_parquet_files(job.runner.folder.path)
        if "=2026-06-0" in file
    ]
    assert len(unrelated_files) == 2
    original_contents = [file.read_bytes() for file in unrelated_files]
    for file in unrelated_files:
        file.write_bytes(b"corrupted for this test, so that opening it fails")
    carrier.scan("P30", "missed", HUB, at(31))
    run_batch(carrier.scans[-1:])

    for file, content in zip(unrelated_files, original_contents, strict=True):
        file.write_bytes(content)
    assert sorted(
        collect_sorted_rows(job.read(), "parcels_delivered", "parcels_with_exception")
    ) == [(1, 0)] * 3 + [(1, 1)]


def test_inactivity_alert_fires_on_timeout_and_late_scans_resolve_or_retract_it(
    spark, lake, carrier, tmp_path
):
    job = ParcelInactivityMonitor(StreamRunner(lake), carrier.steps)
    (tmp_path / "scans").mkdir()

    def run_batch_and_get_alerts(**day_by_parcel_id):
        for parcel_id, day in day_by_parcel_id.items():
            carrier.scan(parcel_id, "arrived", HUB, at(day))
        batch = arrow("scan_events", carrier.scans[-len(day_by_parcel_id) :])
        pq.write_table(batch, tmp_path / "scans" / f"{len(carrier.scans)}.parquet")
        job.start(
            read_parquet_stream(
                spark, str(tmp_path / "scans"), SCHEMAS["scan_events"], 1
            )
        ).awaitTermination()
        return collect_sorted_rows(
            job.read().selectExpr("parcel_id", "resumed_at IS NOT NULL")
        )

    assert run_batch_and_get_alerts(found=0, disproved=0, on_the_limit=14) == []
    assert run_batch_and_get_alerts(past_the_limit=14.5) == [
        ("disproved", False),
        ("found", False),
    ]
    assert run_batch_and_get_alerts(found=15, disproved=7) == [("found", True)]


def test_live_table_keeps_latest_row_per_key_across_compactions_and_empty_batches(
    spark, lake
):
    table = StreamRunner(lake, fold_every=2).live_table("values", ["key"], "day")

    def make_df(values):
        df = create_literal_df(spark, values.items(), "key int, value int")
        return df.selectExpr("*", "date_from_unix_date(key % 2) AS day")

    expected = {}
    all_keys_df = make_df(dict.fromkeys(range(6)))
    for batch_id, keys in enumerate([[0, 1, 5], [1], [0, 2], [], [3], [2, 3], [], [4]]):
        updates = dict.fromkeys(keys, batch_id)
        table.upsert(make_df(updates), batch_id)
        assert (
            dict(
                collect_sorted_rows(
                    table.before(batch_id, all_keys_df, ["key"]), "key", "value"
                )
            )
            == expected
        )
        expected |= updates
        assert collect_sorted_rows(table.read(), "key", "value") == sorted(
            expected.items()
        )
    assert len(list(Path(table.folder.path, "recent").iterdir())) == 3
