"""Tests for date and time functions and surrogate keys."""

from __future__ import annotations

from datetime import UTC, date, datetime, timedelta
from hashlib import md5

from pyspark.sql.functions import col

from tests.comparison import collect_sorted_rows
from waybill.functions.clock import (
    day_range,
    iso_instant,
    add_duration,
    seconds_between,
    utc_date,
    utc_hour,
)
from waybill.functions.keys import surrogate_key
from waybill.operators.frames import create_literal_df


def test_iso_instant_parses_only_iso_8601_timestamps(spark):
    base_ts = datetime(2026, 6, 1, 10)
    expected = {
        "2026-06-01T10:00:00Z": base_ts,
        "2026-06-01T10:00:00": base_ts,
        "2026-06-01T10:00": base_ts,
        "2026-06-01T12:00:00+02:00": base_ts,
        "2026-06-01T12:00:00+0200": base_ts,
        "2026-06-01T04:30:00-05:30": base_ts,
        "20260601T100000Z": base_ts,
        "2026-06-01T10:00:00.5": base_ts.replace(microsecond=500_000),
        "2026-06-01T10:00:00.123456789Z": base_ts.replace(microsecond=123_456),
    }
    invalid_inputs = [
        "2026",
        "2026-06-01",
        "10:00:00",
        "2026-02-30T10:00:00Z",
        "2026-06-01T25:00:00Z",
        "now",
        "",
        None,
    ]
    expected |= dict.fromkeys(
        [*invalid_inputs, " 2026-06-01T10:00:00Z", "2026-06-01T10:00:00Z\n"]
    )
    df = create_literal_df(spark, [[text] for text in expected], "text string")
    assert (
        dict(collect_sorted_rows(df.withColumn("instant", iso_instant(col("text")))))
        == expected
    )


def test_date_and_hour_truncate_in_utc_including_before_epoch(spark):
    timestamps = [
        datetime(2026, 6, 1, 0, 10, tzinfo=UTC),
        datetime(1969, 12, 31, 23, 59, 59, 999_999, tzinfo=UTC),
    ]
    df = create_literal_df(spark, [[ts] for ts in timestamps], "ts timestamp")
    assert collect_sorted_rows(df.select(utc_date("ts"), utc_hour("ts"))) == [
        (date(1969, 12, 31), datetime(1969, 12, 31, 23)),
        (date(2026, 6, 1), datetime(2026, 6, 1)),
    ]


def test_seconds_between_truncates_both_timestamps_to_whole_seconds(spark):
    start = datetime(2026, 6, 1, 0, 0, 0, 900_000, tzinfo=UTC)
    df = create_literal_df(
        spark, [[start, start + timedelta(seconds=0.2)]], "a timestamp, b timestamp"
    )
    assert collect_sorted_rows(
        df.select(seconds_between("a", "b"), seconds_between("b", "a"))
    ) == [(1, -1)]


def test_add_duration_ignores_dst_transition(spark):
    df = create_literal_df(
        spark, [[datetime(2026, 10, 25, tzinfo=UTC)]], "ts timestamp"
    )
    assert collect_sorted_rows(df.select(add_duration("ts", timedelta(days=14)))) == [
        (datetime(2026, 11, 8),)
    ]


def test_day_range_excludes_end_date():
    assert day_range(date(2026, 2, 27), date(2026, 3, 1)) == [
        date(2026, 2, 27),
        date(2026, 2, 28),
    ]


def test_surrogate_key_hashes_salt_and_all_columns(spark):
    df = create_literal_df(
        spark, [["É ", None, date(2026, 6, 1)]], "a string, b string, c date"
    )
    expected = md5("it's salt|É |_null_|2026-06-01".encode()).hexdigest()
    assert df.select(surrogate_key("it's salt", "a", "b", "c")).first()[0] == expected
