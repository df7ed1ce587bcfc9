"""Row-level lineage linking each landed row to the load that wrote it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull

from waybill.operators.frames import union_all
from waybill.operators.ordered import with_sequence
from waybill.operators.salted_join import salted_join
from waybill.session import reliable_checkpoint
from waybill.sources.folder import Folder
from waybill.sources.lake import TRACKING_TABLES, Lake
from waybill.sources.loads import LoadBatch
from waybill.sources.table import ParquetTable


def row_ids(lake: Lake) -> DataFrame:
    """Return ``table_name, row_key, row_id, load_id`` for every current row of the tracking tables."""
    return union_all(
        table.read().selectExpr(
            f"'{table.name}' AS table_name",
            f"{table.key} AS row_key",
            "row_id",
            "load_id",
        )
        for table in (getattr(lake, name) for name in TRACKING_TABLES)
    )


def snapshot_row_ids(lake: Lake) -> DataFrame:
    """Return a compressed snapshot of :func:`row_ids` that is unaffected by later loads."""
    snapshot_table = ParquetTable(Folder.scratch(lake.spark) / "row_ids")
    snapshot_table.create(row_ids(lake))
    return snapshot_table.read()


def trace_row_lineage(
    after_df: DataFrame, before_df: DataFrame, load: LoadBatch
) -> DataFrame:
    """Compare post-load :func:`row_ids` with pre-load :func:`snapshot_row_ids`, numbering the loads from 1."""
    loads = with_sequence(
        reliable_checkpoint(after_df.select("load_id").distinct()), ["load_id"]
    )
    numbered_df = salted_join(
        after_df, reliable_checkpoint(loads), "load_id", spread_by="row_id"
    )
    previous_ids = before_df.selectExpr(
        "table_name", "row_key", "row_id AS previous_row_id"
    )
    # Use row_key as the first join key: sorting is fast only when the first column's prefix has high cardinality.
    return numbered_df.join(previous_ids, ["row_key", "table_name"], "left").select(
        "table_name",
        "row_key",
        "row_id",
        "previous_row_id",
        "load_id",
        col("sequence_no").cast("int").alias("load_no"),
        (col("load_id") == load.load_id).alias("from_this_load"),
        isnull("previous_row_id").alias("is_new"),
    )
