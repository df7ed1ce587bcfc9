"""Tests for incremental loading: merges, quarantine, the cursor, compaction and non-scan sources.

All malformed records and files in this module are synthetic.
"""

from __future__ import annotations

import json
from contextlib import contextmanager

import pytest

from tests.comparison import list_parquet_files, collect_sorted_rows
from tests.made_up import HUB, ORIGIN, SCHEMAS, at, make_dataframe, write_tables
from waybill.ingest import quarantine
from waybill.ingest.contract import LandingCounts
from waybill.ingest.loader import Feeds, land_feeds, load_feeds
from waybill.ingest.masters import get_rejected_table
from waybill.ingest.product_events import land_product_events
from waybill.ingest.queries import landed_row_lineage
from waybill.quality.business_checks import compute_quarantine_rates
from waybill.sources import json_feeds
from waybill.sources.json_feeds import JsonFeeds
from waybill.sources.lake import Lake
from waybill.sources.loads import LoadBatch, LoadRange
from waybill.sources.table import ParquetTable
from waybill.streaming.landing import LandingStreamJob
from waybill.streaming.runner import StreamRunner, read_parquet_stream


def load_scans(lake, carrier, day):
    return load_feeds(lake, Feeds(scans=carrier.feeds.scans), at(day))


def test_reloading_same_feed_writes_nothing(lake, carrier):
    carrier.ship("P1", day=0)
    carrier.serve("made-up broken record")
    assert load_scans(lake, carrier, day=2).landed == {
        "scans": LandingCounts(loaded=8, rejected=1)
    }
    assert lake.cursor() == 9
    assert lake.scan_events.versions.days() == [at(2).date()]

    files_before = list_parquet_files(lake.folder.path)
    assert load_scans(lake, carrier, day=3).records_read == 0
    assert list_parquet_files(lake.folder.path) == files_before
    assert lake.cursor() == 9


def test_upserts_late_and_corrected_scans_and_quarantines_invalid_corrections(
    lake, carrier
):
    carrier.scan("P1", "arrived", HUB, at(70), event_id="corrected")
    carrier.scan("P1", "departed", HUB, at(70), event_id="kept")
    load_scans(lake, carrier, day=70)
    carrier.scan("P2", "arrived", HUB, at(1), event_id="corrected")
    carrier.scan("P2", "departed", HUB, at(1), event_id="kept", bizStep=None)
    carrier.scan(
        "P3", "arrived", HUB, at(0), event_id="late", landed_at="2001-01-01T00:00:00Z"
    )
    load_scans(lake, carrier, day=71)

    assert collect_sorted_rows(
        lake.scan_events.read(), "event_id", "parcel_id", "landing_date"
    ) == [
        ("corrected", "P2", at(71).date()),
        ("kept", "P1", at(70).date()),
        ("late", "P3", at(71).date()),
    ]
    rejected = collect_sorted_rows(
        lake.scan_quarantine.read(), "quarantine_key", "violation", "payload"
    )
    assert rejected == [("kept", "missing_biz_step", carrier.scan_feed[3]["payload"])]


@contextmanager
def failing_append(monkeypatch, broken, after_writing=False):
    """Make appends to the `broken` table fail, before or after the write, and assert that the block raises."""
    original_append = ParquetTable.append

    def append_or_fail(table, df):
        if table != broken or after_writing:
            original_append(table, df)
        if table == broken:
            raise ConnectionError("storage went away")

    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="storage went away"
    ):
        patch.setattr(ParquetTable, "append", append_or_fail)
        yield


def test_interrupted_load_converges_on_retry(lake, carrier, monkeypatch):
    carrier.scan("P1", "arrived", HUB, at(0), event_id="a")
    load_scans(lake, carrier, day=0)
    carrier.scan("P2", "arrived", HUB, at(0), event_id="a")
    carrier.scan("P2", "departed", HUB, at(0), event_id="b")

    with failing_append(monkeypatch, lake.scan_events.versions):
        load_scans(lake, carrier, day=1)
    assert collect_sorted_rows(lake.scan_events.read(), "event_id", "parcel_id") == [
        ("a", "P1")
    ]
    land_feeds(lake, Feeds(scans=carrier.feeds.scans), at(2))
    assert lake.cursor() == 1

    carrier.scan("P3", "arrived", HUB, at(0), event_id="left for the next load")
    assert load_scans(lake, carrier, day=3).landed == {"scans": LandingCounts(0, 0)}
    assert collect_sorted_rows(lake.scan_events.read(), "event_id", "parcel_id") == [
        ("a", "P2"),
        ("b", "P2"),
    ]
    assert lake.cursor() == 3
    assert load_scans(lake, carrier, day=3).landed == {"scans": LandingCounts(1, 0)}


@pytest.mark.parametrize(
    ("part", "after_writing"),
    [("versions", False), ("notes", False), ("versions", True)],
)
def test_interrupted_merge_preserves_rows_that_are_never_resent(
    lake, carrier, monkeypatch, part, after_writing
):
    for parcel_id in ("P1", "P2"):
        carrier.parcel(parcel_id, at(1))
    load_feeds(lake, Feeds(parcels=carrier.feeds.parcels), at(0))
    rows_before = collect_sorted_rows(lake.parcels.read())
    with failing_append(monkeypatch, getattr(lake.parcels, part), after_writing):
        load_feeds(lake, Feeds(parcels=carrier.feeds.parcels), at(1))
    assert collect_sorted_rows(lake.parcels.read()) == rows_before
    lake.compact()
    assert collect_sorted_rows(lake.parcels.read()) == rows_before

    carrier.parcel_feed.pop()
    load_feeds(lake, Feeds(parcels=carrier.feeds.parcels), at(2))
    assert collect_sorted_rows(lake.parcels.read(), "parcel_id", "landing_date") == [
        ("P1", at(2).date()),
        ("P2", at(0).date()),
    ]


@pytest.mark.parametrize("lane", ["batch", "stream"])
@pytest.mark.parametrize("stopped", ["scan_events", "scan_quarantine"])
@pytest.mark.parametrize(
    ("parcels", "broken", "fails"), [(3, 10, True), (20, 1, False)]
)
def test_quarantine_rate_counts_retried_load_as_one(
    spark, lake, carrier, monkeypatch, lane, stopped, parcels, broken, fails
):
    carrier.ship_daily(range(parcels))
    for i in range(broken):
        carrier.serve(f"made-up broken record {i}")
    feed_path = (lake.root / "feed").path
    carrier.feeds.scans.coalesce(1).write.parquet(feed_path)

    def run_load(hour):
        if lane == "batch":
            load_feeds(Lake(lake.root), Feeds(scans=carrier.feeds.scans), at(30, hour))
        else:
            stream_df = read_parquet_stream(spark, feed_path, SCHEMAS["scan_feed"], 1)
            LandingStreamJob(StreamRunner(Lake(lake.root))).start(
                stream_df
            ).awaitTermination()

    with failing_append(monkeypatch, getattr(lake, stopped).versions):
        run_load(hour=1)
    run_load(hour=2)
    rates_df = compute_quarantine_rates(
        lake.scan_events.read(), lake.scan_quarantine.read(), max_percent=1
    )
    assert collect_sorted_rows(
        rates_df, "rows_landed", "rows_quarantined", "fails_build"
    ) == [(8 * parcels + broken, broken, fails)]


def test_reloading_unchanged_master_data_updates_load_id_without_accumulating_versions(
    lake, carrier
):
    for i in range(5):
        carrier.parcel(f"P{i}", at(1))
    loads = [
        load_feeds(lake, Feeds(parcels=carrier.feeds.parcels), at(0, hour)).load
        for hour in (22, 23, 24, 25)
    ]
    assert (
        collect_sorted_rows(lake.parcels.versions.read(), "load_id")
        == [(loads[-1].load_id,)] * 5
    )
    assert lake.parcels.notes.read().isEmpty()
    assert lake.parcels.changed_by(LoadRange.of(loads[-1])).isEmpty()
    assert lake.parcels.changed_by(lake.pending.loads()).count() == 5


def test_load_ids_strictly_increase_and_pending_loads_form_one_range(lake):
    load_ids = [lake.begin_load(at(0, hour)).load_id for hour in (5, 5, 1, 5, 6)]
    assert load_ids == sorted(set(load_ids))
    assert lake.pending.loads() == LoadRange(
        load_ids[0], load_ids[-1], frozenset([at(0).date()])
    )
    assert LoadBatch.after("zzz", at(0)).load_id > "zzz"


def test_lineage_traces_rows_to_loads_across_failure_and_retry(
    spark, carrier, tmp_path
):
    unchanged_id, corrected_id = carrier.ship("P1", day=0, steps=2)
    carrier.parcel("no longer served", at(1))
    landed_tables = carrier.landed()
    carrier.parcel_feed.pop()
    carrier.scan(
        "P1",
        "arrived",
        HUB,
        at(1),
        event_id=corrected_id,
        row_id="forged",
        load_id="forged",
    )
    new_id, invalid_id = (
        carrier.scan("P1", "departed", HUB, at(1), **overrides)
        for overrides in ({}, {"bizStep": None})
    )
    feeds = {"scan_feed": carrier.scan_feed, "parcel_feed": carrier.parcel_feed}
    lineage_df = landed_row_lineage(
        spark, write_tables(tmp_path, **landed_tables, **feeds)
    ).checkpoint()

    non_location_df = lineage_df.filter("table_name != 'locations'")
    assert collect_sorted_rows(
        non_location_df, "row_key", "load_no", "from_this_load", "is_new"
    ) == [
        ("P1", 3, True, False),
        (unchanged_id, 2, False, False),
        (corrected_id, 3, True, False),
        (new_id, 3, True, True),
        (invalid_id, 3, True, True),
        ("no longer served", 1, False, False),
    ]
    assert lineage_df.filter(
        "row_id = 'forged' OR (row_id <=> previous_row_id) = from_this_load"
    ).isEmpty()
    assert (
        lineage_df.select("row_id").dropna().distinct().count()
        == lineage_df.count()
        == 9
    )


def test_master_upsert_replaces_whole_rows_and_compaction_purges_old_versions(
    lake, carrier
):
    carrier.parcel("P1", at(1))
    carrier.parcel("no longer served", at(1))
    lake.parcels.adopt(
        make_dataframe(lake.spark, "parcels", carrier.landed()["parcels"])
    )
    carrier.parcel_feed.pop()
    carrier.parcel("P1", at(1), weight_kg=None)
    carrier.parcel("P1", at(1), weight_kg=5.0, service_level="")
    assert load_feeds(lake, Feeds(parcels=carrier.feeds.parcels), at(1)).landed == {
        "parcels": LandingCounts(1, 1)
    }
    assert collect_sorted_rows(
        get_rejected_table(lake, lake.parcels).read(), "parcel_id", "weight_kg"
    ) == [("P1", 5.0)]

    expected = [("P1", None), ("no longer served", 1.0)]
    assert (
        collect_sorted_rows(lake.parcels.read(), "parcel_id", "weight_kg") == expected
    )
    assert lake.compact() == {"parcels": 1}
    assert (
        collect_sorted_rows(lake.parcels.versions.read(), "parcel_id", "weight_kg")
        == expected
    )
    assert collect_sorted_rows(
        lake.parcels.changed_by(lake.pending.loads()), "parcel_id", "weight_kg"
    ) == [("P1", None)]


def test_replay_recovers_valid_payloads_once_without_advancing_cursor(
    spark, lake, carrier
):
    carrier.scan("P1", "arrived", HUB, at(0), event_id="a", tempC=4)
    recoverable_df = make_dataframe(
        spark, "scan_quarantine", [carrier.scan_feed[0] | {"quarantine_key": "a"}]
    )
    for day, outcome in ((5, "recovered"), (6, "superseded")):
        assert (
            quarantine.replay(lake, recoverable_df, lake.begin_load(at(day)))
            .first()
            .outcome
            == outcome
        )
    assert collect_sorted_rows(lake.scan_events.read(), "extras", "landing_date") == [
        ('{"temp_c":4}', at(5).date())
    ]
    assert lake.cursor() == 0


def test_product_events_are_deduplicated_and_validated_like_scans(spark, lake):
    def make_event(event_id, hour, **overrides):
        defaults = {
            "event_id": event_id,
            "ts": at(0, hour).replace(tzinfo=None),
            "user_id": 1,
            "event_type": "view",
        }
        return defaults | overrides

    def land_events(*events):
        events_df = make_dataframe(spark, "events", events)
        return land_product_events(
            lake,
            events_df.withColumn("ts", events_df.ts.cast("timestamp")),
            lake.begin_load(),
        )

    first_batch = [
        make_event(1, 5, props='{"userId": 9}'),
        make_event(2, 5, props="not json"),
        make_event(3, 5, event_type=""),
    ]
    assert land_events(*first_batch, *first_batch) == LandingCounts(
        loaded=2, rejected=1
    )
    assert land_events(make_event(1, 4), make_event(3, 6)) == LandingCounts(
        loaded=1, rejected=0
    )
    assert collect_sorted_rows(lake.product_events.read(), "event_id", "extras") == [
        ("1", '{"source_user_id":9}'),
        ("2", '{"props":"not json"}'),
        ("3", None),
    ]
    assert collect_sorted_rows(
        lake.product_quarantine.read(), "quarantine_key", "violation"
    ) == [("3", "missing_event_type")]


def test_loads_json_lines_json_arrays_and_api_pages(spark, lake, carrier, tmp_path):
    carrier.ship("P1", day=0)
    carrier.scan("P1", "arrived", HUB, at(0), event_id="unplaced", feedOffset=None)
    carrier.site(gln=ORIGIN, name="Renamed", location_type="depot")
    (tmp_path / "scan_feed.jsonl").write_text(
        "\n\n".join(row["payload"] for row in carrier.scan_feed)
    )
    (tmp_path / "parcel_feed.json").write_text(
        json.dumps(carrier.parcel_feed, indent=2)
    )
    pages_dir = tmp_path / "location_feed.json"
    pages_dir.mkdir()
    for page_no, site in enumerate(carrier.location_feed):
        (pages_dir / f"page-{page_no}").write_text(
            json.dumps({"locations": [site | {"record_no": None}], "page": page_no})
        )
    (pages_dir / "page-cut-off").write_text(
        '{"locations": [{"gln": "1", "name": "a", "location_type": "hub"}, {"gl'
    )

    feeds = Feeds.of(JsonFeeds(spark, str(tmp_path)))
    assert load_feeds(lake, feeds).landed == {
        "scans": LandingCounts(8, 1),
        "parcels": LandingCounts(1, 0),
        "locations": LandingCounts(3, 1),
    }
    assert ("Renamed",) in collect_sorted_rows(lake.locations.read(), "name")
    assert collect_sorted_rows(
        lake.scan_quarantine.read(), "event_id", "violation"
    ) == [("unplaced", "missing_feed_offset")]
    assert load_feeds(lake, Feeds(scans=feeds.scans)).landed == {
        "scans": LandingCounts(0, 0)
    }
    assert lake.cursor() == 8


def test_size_limit_applies_to_json_arrays_but_not_json_lines(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(json_feeds, "MAX_LIST_BYTES", 100)
    records = [{"gln": str(i)} for i in range(50)]
    (tmp_path / "location_feed.json").write_text(json.dumps(records))
    with pytest.raises(ValueError, match="in pages or as JSON Lines"):
        JsonFeeds(spark, str(tmp_path)).location_feed.count()
    (tmp_path / "location_feed.jsonl").write_text("\n".join(map(json.dumps, records)))
    assert JsonFeeds(spark, str(tmp_path)).location_feed.count() == 50
