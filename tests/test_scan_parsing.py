"""Tests for scan record parsing. All payloads are synthetic, and many are deliberately malformed."""

from __future__ import annotations

import json
import random

import pytest

from tests.comparison import collect_sorted_rows
from tests.made_up import HUB, at
from waybill.ingest import feed
from waybill.ingest.scans import SCAN_CONTRACT, land_scans, parse_scans


@pytest.fixture
def good(carrier):
    """Add one valid record to the scan feed and return its payload."""
    carrier.scan(
        "P1",
        "arrived",
        HUB,
        at(0),
        event_id="a",
        readPoint={"id": "urn:test:gate"},
        flags=["x", {"y": 1}],
    )
    return carrier.scan_feed[0]["payload"]


def collect_in_feed_order(df, *columns):
    return [tuple(row) for row in df.orderBy("feed_offset").select(*columns).collect()]


def test_reports_first_contract_violation(carrier):
    cases = [
        ({}, None),
        ({"eventID": "12345", "readPoint": 3}, None),
        ({"bizStep": "no colon", "epcList": ["urn:x:P1", 5]}, None),
        ({"eventID": 12345}, "missing_event_id"),
        ({"eventID": "", "epcList": None}, "missing_event_id"),
        ({"epcList": [], "eventTime": None}, "missing_parcel_id"),
        ({"epcList": '["urn:x:P1"]'}, "missing_parcel_id"),
        ({"epcList": [None, "urn:x:P1"]}, "missing_parcel_id"),
        ({"epcList": {"0": "urn:x:P1"}}, "missing_parcel_id"),
        ({"eventTime": 1_780_000_000}, "missing_event_time"),
        ({"recordTime": "clock not set"}, "missing_record_time"),
        ({"bizStep": "urn:x:"}, "missing_biz_step"),
        ({"disposition": True}, "missing_disposition"),
        ({"bizLocation": "mobile"}, "missing_location_gln"),
        ({"bizLocation": ""}, "missing_location_gln"),
        ({"bizLocation": [{"id": "urn:x:1"}]}, "missing_location_gln"),
        ({"bizLocation": {"ID": "urn:x:1"}}, "missing_location_gln"),
    ]
    for overrides, _ in cases:
        carrier.scan("P1", "arrived", HUB, at(0), **overrides)
    assert collect_in_feed_order(parse_scans(carrier.feeds.scans), "violation") == [
        (violation,) for _, violation in cases
    ]


def test_offset_zero_counts_as_missing(carrier, good):
    carrier.scan_feed[0]["feed_offset"] = 0
    assert collect_sorted_rows(
        parse_scans(carrier.feeds.scans), "event_id", "violation"
    ) == [("a", "missing_feed_offset")]


def test_payload_must_be_single_complete_json_object(carrier, good):
    for payload in (
        good[:-1],
        good + "}",
        good + " x",
        f"{good},{good}",
        f"[{good}]",
        good + ',"more":1',
        "{'a':1}",
    ):
        carrier.serve(payload)
    carrier.serve(f" \n{good}\t")
    event_ids = collect_in_feed_order(parse_scans(carrier.feeds.scans), "event_id")
    assert event_ids == [("a",), *[(None,)] * 7, ("a",)]


def test_parsing_matches_strict_json_parser_on_fuzzed_payloads(carrier, good):
    rng = random.Random(3)
    for _ in range(3000):
        start = rng.randrange(len(good))
        carrier.serve(
            good[:start]
            + rng.choice(["", *'{}[]",:\\1 '])
            + good[start + rng.choice([0, 1, 2, 9, 999]) :]
        )

    def parse_expected_fields(payload):
        try:
            record = json.loads(payload)
        except ValueError:
            return None, None
        read_point = record.get("readPoint") if isinstance(record, dict) else None
        values = isinstance(record, dict) and record.get("eventID"), isinstance(
            read_point, dict
        ) and read_point.get("id")
        event_id, urn = (value if isinstance(value, str) else "" for value in values)
        return event_id or None, urn.split(":")[-1] or None

    expected = [parse_expected_fields(row["payload"]) for row in carrier.scan_feed]
    assert (
        collect_in_feed_order(
            parse_scans(carrier.feeds.scans), "event_id", "read_point"
        )
        == expected
    )


def test_extra_fields_keep_types_and_are_prefixed_on_column_name_collision(carrier):
    unknown_fields = {
        "signatureOK": True,
        "route2Stop": {"a": [1]},
        "note": None,
        "tempC": "4",
    }
    colliding_fields = {"parcelID": "first", "parcel_id": "last", "LANDED_AT": 0}
    carrier.scan("P1", "arrived", HUB, at(0), **unknown_fields, **colliding_fields)
    assert json.loads(
        SCAN_CONTRACT.with_extras(carrier.feeds.scans, "payload").first().extras
    ) == {
        "signature_ok": True,
        "route2_stop": {"a": [1]},
        "note": None,
        "temp_c": "4",
        "source_parcel_id": "last",
        "source_landed_at": 0,
    }


def test_duplicate_json_key_uses_last_value(carrier, good):
    carrier.scan_feed[0]["payload"] = (
        good[:-1] + ', "eventID": "b", "flags": 2, "odd": {"k": 1, "k": 2}}'
    )
    scans_df = carrier.feeds.scans
    assert collect_sorted_rows(parse_scans(scans_df), "event_id", "violation") == [
        ("b", None)
    ]
    assert collect_sorted_rows(feed.extra_fields(scans_df)) == [
        (1, "flags", "2"),
        (1, "odd", '{"k":1,"k":2}'),
    ]
    assert collect_sorted_rows(
        feed.schema_drift(scans_df).filter("json_key = 'flags'"), "json_type", "records"
    ) == [("number", 1)]


def test_rejects_json_injection_into_parsing_envelope(carrier, good):
    carrier.scan_feed.clear()
    for suffix in ('],"closed":true} junk', '],"seal":true} junk', '],"seal":""}'):
        carrier.serve(good + suffix)
    scans_df = carrier.feeds.scans
    parsed_df = SCAN_CONTRACT.with_extras(parse_scans(scans_df), "payload")
    assert (
        collect_sorted_rows(parsed_df, "event_id", "violation", "extras")
        == [(None, "missing_event_id", None)] * 3
    )
    assert feed.schema_drift(scans_df).isEmpty()


def test_extra_fields_preserve_type_and_precision_end_to_end(lake, carrier, good):
    # Maps each key to (raw JSON text, expected JSON type, expected value from extra_fields).
    cases = {
        "quoted": ('"42"', "string", "42"),
        "word": ('"true"', "string", "true"),
        "colons": ('":1:"', "string", ":1:"),
        "escaped": (r'"[a\"b\\]"', "string", '[a"b\\]'),
        "flag": ("false", "boolean", "false"),
        "nothing": ("null", "null", None),
        "twins": ('{"k":1,"k":"2:"}', "object", '{"k":1,"k":"2:"}'),
        "precise": ("0.12345678901234567891", "number", "0.12345678901234567891"),
        "huge": ("1e400", "number", "1e400"),
        "large": ("12345678.5", "number", "12345678.5"),
        "nested": ('[-0.10,1E+2,"",{"":7}]', "array", '[-0.10,1E+2,"",{"":7}]'),
    }
    members = ",".join(f'"{key}":{text}' for key, (text, _, _) in cases.items())
    carrier.scan_feed[0]["payload"] = f"{good[:-1]},{members}}}"
    scans_df = carrier.feeds.scans
    types = dict(
        collect_sorted_rows(feed.schema_drift(scans_df), "json_key", "json_type")
    )
    values = dict(
        collect_sorted_rows(feed.extra_fields(scans_df), "field_name", "field_value")
    )
    assert {key: (types[key], values[key]) for key in cases} == {
        key: expected[1:] for key, expected in cases.items()
    }
    land_scans(lake, scans_df, lake.begin_load())
    assert collect_sorted_rows(lake.scan_events.read(), "extras") == [
        (f'{{"flags":["x",{{"y":1}}],{members}}}',)
    ]


def test_extras_match_strict_json_parser_on_fuzzed_payloads(carrier):
    rng = random.Random(4)
    valid_json = (
        r'{"a": [1.5e3, -0, "x\"1\\"], "b": {"c": 12, "d": null}, "e": "7:", "f": true}'
    )
    for _ in range(3000):
        start = rng.randrange(len(valid_json))
        carrier.serve(
            valid_json[:start]
            + rng.choice(["", *'{}[]",:\\10.-e '])
            + valid_json[start + rng.choice([0, 1, 3]) :]
        )

    def try_parse_json(payload):
        try:
            return json.loads(payload)
        except ValueError:
            return None

    actual = collect_in_feed_order(
        SCAN_CONTRACT.with_extras(carrier.feeds.scans, "payload"), "extras"
    )
    assert [extras and json.loads(extras) for (extras,) in actual] == [
        try_parse_json(row["payload"]) for row in carrier.scan_feed
    ]


def test_pagination_after_cursor_is_stable_with_duplicate_records(carrier):
    for i in range(8):
        carrier.serve(f"record {i}")
    carrier.scan_feed += carrier.scan_feed[3:6]
    scans_df = carrier.feeds.scans
    pages = [
        feed.read_page(scans_df, cursor=1, page_no=i, page_size=3).collect()
        for i in (2, 3, 4)
    ]
    assert [[row.feed_offset for row in page] for page in pages] == [[5, 6, 7], [8], []]
