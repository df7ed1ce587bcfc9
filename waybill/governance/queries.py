"""Governance jobs over a folder of input tables, each run in a scratch lake."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from waybill.functions.clock import utc_midnight
from waybill.governance import archive
from waybill.governance.catalogue import column_catalogue
from waybill.governance.export import export_scorecard, read_manifests
from waybill.governance.masking import AUDIENCES, serve
from waybill.governance.retention import expire_raw, first_retained_day
from waybill.ingest.loader import Feeds, load_feeds
from waybill.models.staging import stage_scans
from waybill.models.star import StarSchema
from waybill.models.warehouse import Warehouse
from waybill.operators.frames import union_all
from waybill.plans.build import build_all
from waybill.session import reliable_checkpoint, run_concurrently
from waybill.sources.inputs import InputTables
from waybill.sources.lake import Lake
from waybill.sources.landing import LANDING_DATE

RETENTION_DAY = date(2026, 9, 8)
ARCHIVE_DAY = date(2026, 10, 1)

# Models that contain tracking numbers, mapped to their (primary key, parcel key) columns.
_MASKED_MODELS = {
    "dim_parcel": ("parcel__sk", "parcel__sk"),
    "fct_parcel_scan": ("scan__sk", "parcel__fk"),
    "fct_parcel_journey": ("journey__sk", "parcel__fk"),
}


def _count_stored_rows(lake: Lake, count_col: str, *group_cols: str) -> DataFrame:
    """Count the physical rows in each landing table, including those no longer visible to reads."""
    stored_dfs = (
        table.versions.read().withColumn("table_name", lit(table.name))
        for table in lake.landing_tables()
    )
    return (
        union_all(stored_dfs)
        .groupBy("table_name", *group_cols)
        .agg(count("*").alias(count_col))
    )


def masked_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keys and tracking numbers of the three masked models, as served to each audience."""
    star = StarSchema.over(spark, data_dir)
    warehouse = Warehouse(Lake.scratch(spark))
    run_concurrently(
        spark,
        *[
            lambda model=model: warehouse.write(model, getattr(star, model))
            for model in _MASKED_MODELS
        ],
    )
    return union_all(
        serve(warehouse, model, audience).selectExpr(
            f"'{audience}' AS audience",
            f"'{model}' AS table_name",
            f"{row_key} AS row_key",
            f"{parcel_key} AS parcel_key",
            "parcel_id",
        )
        for audience in AUDIENCES
        for model, (row_key, parcel_key) in _MASKED_MODELS.items()
    )


def raw_retention_expiry(
    spark: SparkSession, data_dir: str, as_of: date = RETENTION_DAY
) -> DataFrame:
    """Return physical row counts per landing table and date, before and after retention is applied."""
    lake = Lake.scratch_copy(InputTables(spark, data_dir))
    counts_before = reliable_checkpoint(
        _count_stored_rows(lake, "rows_before", LANDING_DATE)
    )
    expire_raw(lake, as_of)
    return (
        counts_before.join(
            _count_stored_rows(lake, "rows_after", LANDING_DATE),
            ["table_name", LANDING_DATE],
            "left",
        )
        .fillna({"rows_after": 0})
        .withColumn(
            "expired", col(LANDING_DATE) < first_retained_day(as_of, lake.settings)
        )
    )


def raw_archive_rebuild(
    spark: SparkSession, data_dir: str, as_of: date = ARCHIVE_DAY
) -> DataFrame:
    """Return journeys rebuilt after archiving and one more load, showing which inputs came from the archive."""
    inputs = InputTables(spark, data_dir)
    lake = Lake.scratch_copy(inputs)
    lake.biz_steps.overwrite(inputs.biz_steps)
    archive.archive_and_expire(lake, as_of)
    load_feeds(lake, Feeds.of(inputs), utc_midnight(as_of))
    warehouse = Warehouse(lake)
    history = archive.FullHistory(lake)
    archive.rebuild(warehouse, history)

    archived_star = StarSchema(
        history, staging_scans=stage_scans(history.scan_events.filter("from_archive"))
    )
    return (
        warehouse.read("fct_parcel_journey")
        .join(
            archived_star.parcel_milestones.selectExpr(
                "parcel_id", "scan_count AS archived"
            ),
            "parcel_id",
            "left",
        )
        .join(history.parcels.select("parcel_id", "from_archive"), "parcel_id")
        .selectExpr(
            "parcel_id",
            "journey__sk",
            "promised_delivery_ts",
            "delivered_ts",
            "hub_dwell_hours",
            "scan_count",
            "is_on_time",
            "coalesce(archived, 0) AS archived_scans",
            "from_archive AS parcel_from_archive",
        )
    )


def landing_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a load and return physical row counts per landing table, before and after compaction purges superseded rows."""
    inputs = InputTables(spark, data_dir)
    lake = Lake.scratch_copy(inputs)
    load_feeds(lake, Feeds.of(inputs))
    counts_before = reliable_checkpoint(_count_stored_rows(lake, "rows_before"))
    lake.compact()
    counts_after = _count_stored_rows(lake, "rows_after")
    return counts_before.join(counts_after, "table_name").withColumn(
        "rows_purged", col("rows_before") - col("rows_after")
    )


def scorecard_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the scorecard twice and return the manifests."""
    lake = Lake.scratch(spark)
    scorecard = reliable_checkpoint(
        StarSchema.over(spark, data_dir).service_performance_daily
    )
    export_scorecard(lake, scorecard)
    export_scorecard(lake, scorecard)
    return read_manifests(lake)


def warehouse_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the warehouse and return its data dictionary, with row and null counts per column."""
    warehouse = Warehouse(Lake.scratch(spark))
    build_all(warehouse, StarSchema.over(spark, data_dir))
    return column_catalogue(warehouse)
