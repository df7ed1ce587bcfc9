"""Tests for Parquet tables, folders and session helpers."""

from __future__ import annotations

import threading
from dataclasses import replace
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import expr, lit, repeat

from tests.comparison import list_parquet_files, collect_sorted_rows
from waybill.operators.frames import create_literal_df
from waybill.session import CHECKPOINT_DIR, run_concurrently, session_defaults
from waybill.sources.folder import Folder
from waybill.sources.table import SchemaChange, ParquetTable

FIRST, SECOND, THIRD = (date(2026, 6, day) for day in (1, 2, 3))
SCHEMA = "key string, day date, value int"


@pytest.fixture
def table(spark, tmp_path):
    """Return a table with one row in each of three daily partitions."""
    parquet_table = ParquetTable(Folder(spark, str(tmp_path / "table")), day="day")
    parquet_table.overwrite(
        create_literal_df(
            spark, [("a", FIRST, 1), ("b", SECOND, 2), ("c", THIRD, 3)], SCHEMA
        )
    )
    return parquet_table


def test_replace_days_overwrites_or_clears_only_target_partitions(spark, table):
    files_before = list_parquet_files(table.day_folder(THIRD).path)
    df = create_literal_df(
        spark, [("x", FIRST, 9), ("outside the days", THIRD, 9)], SCHEMA
    )
    for _ in range(2):
        table.replace_days(df, [FIRST, SECOND])
        assert collect_sorted_rows(table.read(), "key") == [("c",), ("x",)]
    assert list_parquet_files(table.day_folder(THIRD).path) == files_before


def test_all_partitions_are_read_with_latest_schema(spark, table):
    evolved_df = create_literal_df(
        spark, [("a", FIRST, "new")], "key string, day date, note string"
    )
    assert table.replace_days(evolved_df, [FIRST]) == SchemaChange(
        added=("note",), removed=("value",)
    )
    assert collect_sorted_rows(table.read()) == [
        ("a", FIRST, "new"),
        ("b", SECOND, None),
        ("c", THIRD, None),
    ]


def test_column_type_change_is_rejected_before_writing(table):
    files_before = list_parquet_files(table.folder.path)
    with pytest.raises(ValueError, match="full refresh"):
        table.replace_days(table.read().withColumn("value", lit("text")), [FIRST])
    assert list_parquet_files(table.folder.path) == files_before


def test_failed_overwrite_preserves_existing_partitions(table):
    rows_before = collect_sorted_rows(table.read())
    failing_table = replace(table, generated={"value": expr("int(raise_error(key))")})
    with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
        failing_table.replace_days(table.read(), [FIRST, SECOND])
    assert collect_sorted_rows(table.read()) == rows_before


def test_replace_keys_can_move_row_to_another_partition(spark, table):
    files_before = list_parquet_files(table.day_folder(THIRD).path)
    updates_df = create_literal_df(spark, [("a", SECOND, 9)], SCHEMA)
    table.replace_keys(updates_df, updates_df.select("key"))
    assert collect_sorted_rows(table.read()) == [
        ("a", SECOND, 9),
        ("b", SECOND, 2),
        ("c", THIRD, 3),
    ]
    assert list_parquet_files(table.day_folder(THIRD).path) == files_before


def test_read_days_reads_only_requested_partitions(table):
    assert len(table.read_days([SECOND, date(2030, 1, 1)]).inputFiles()) == 1
    assert collect_sorted_rows(table.read_days([SECOND])) == [("b", SECOND, 2)]
    assert table.read_days([]).isEmpty()


def test_generated_columns_preserve_file_sort_order(spark, tmp_path):
    table = ParquetTable(
        Folder(spark, str(tmp_path)),
        "day",
        ["key"],
        generated={"twice": repeat("key", 2)},
    )
    table.overwrite(
        spark.range(500).selectExpr(
            "md5(string(id)) AS key", "'' AS twice", "current_date() AS day"
        )
    )
    (file,) = list_parquet_files(table.folder.path)
    stored_columns = pq.read_table(file).to_pydict()
    assert stored_columns["key"] == sorted(stored_columns["key"])
    assert stored_columns["twice"] == [key * 2 for key in stored_columns["key"]]


def test_only_folders_created_by_this_process_can_be_removed(spark, table):
    with pytest.raises(PermissionError):
        table.folder.remove()
    scratch = Folder.scratch(spark)
    assert scratch.path.startswith(spark.conf.get(CHECKPOINT_DIR))
    scratch.remove()
    assert table.exists() and not scratch.exists()


def test_write_json_overwrites_entire_file(spark, tmp_path):
    folder = Folder(spark, str(tmp_path / "state"))
    assert folder.read_json("cursor.json", default=0) == 0
    for content in ({"long": "é" * 100}, 7):
        folder.write_json("cursor.json", content)
        assert folder.read_json("cursor.json") == content
    assert folder.names() == ["cursor.json"]


def test_session_defaults_persist_until_last_context_exits_and_keep_existing_conf(
    spark,
):
    conf_key = "spark.sql.files.maxRecordsPerFile"
    first_context, second_context = (
        session_defaults(spark, {conf_key: "5", "spark.sql.session.timeZone": "UTC"})
        for _ in range(2)
    )
    first_context.__enter__()
    with second_context:
        first_context.__exit__(None, None, None)
        assert spark.conf.get(conf_key) == "5"
        assert spark.conf.get("spark.sql.session.timeZone") != "UTC"
    assert spark.conf.get(conf_key, None) is None


def test_run_concurrently_waits_for_all_jobs_before_raising(spark):
    failure_event, results = threading.Event(), []

    def fail():
        failure_event.set()
        raise KeyError("first")

    with pytest.raises(KeyError):
        run_concurrently(
            spark,
            fail,
            lambda: results.append(failure_event.wait() and spark.range(3).count()),
        )
    assert results == [3]
