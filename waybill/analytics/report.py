"""The operator report: small, sorted summary tables for charts or terminal output."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    bround,
    col,
    concat,
    format_number,
    inline,
    lit,
    row_number,
    struct,
)

from waybill.analytics import service
from waybill.models.star import LandingSource, StarSchema
from waybill.models.warehouse import Warehouse
from waybill.operators.frames import union_all
from waybill.plans.build import is_built
from waybill.session import run_concurrently


@dataclass(frozen=True)
class Section:
    """Definition of a report table: its title, query, sort key and headline metrics."""

    title: str
    rows: Callable[[StarSchema], DataFrame]
    key: str | None
    metrics: tuple[str, ...]


SECTIONS = {
    "network_kpis": Section(
        "Network",
        lambda star: service.compute_network_kpis(star.fct_parcel_journey),
        None,
        (
            "parcels_delivered",
            "on_time_rate",
            "first_attempt_rate",
            "exception_rate",
            "median_hub_dwell_hours",
        ),
    ),
    "on_time_by_service": Section(
        "On time by service level",
        lambda star: service.on_time_rate_by_service(star.fct_parcel_journey),
        "service_level",
        ("on_time_rate",),
    ),
    "daily_network_on_time": Section(
        "On time by day",
        lambda star: service.daily_on_time_rate(star.service_performance_daily),
        "delivered_date",
        ("on_time_rate",),
    ),
    "express_dwell_effect": Section(
        "Express parcels by hub dwell",
        lambda star: service.on_time_rate_by_dwell(star.fct_parcel_journey),
        "long_dwell",
        ("parcels_delivered", "on_time_rate"),
    ),
    "quarantine_share": Section(
        "Data quality",
        lambda star: service.quarantine_summary(
            star.fct_parcel_scan, star.staging_quarantine
        ),
        None,
        ("scans_modelled", "records_quarantined", "quarantined_share"),
    ),
}


def report_sections(
    warehouse: Warehouse, landing: LandingSource | None = None
) -> dict[str, DataFrame]:
    """Return a DataFrame for each entry in :data:`SECTIONS`, computed from the warehouse and sorted by its key."""
    if not is_built(warehouse):
        raise FileNotFoundError(
            f"no table to report on: no warehouse has been built in {warehouse.lake.folder.path}"
        )
    star = warehouse.star(landing)
    return {
        name: (
            section.rows(star).orderBy(section.key)
            if section.key
            else section.rows(star)
        )
        for name, section in SECTIONS.items()
    }


def report_as_arrow(
    warehouse: Warehouse, landing: LandingSource | None = None
) -> dict[str, pa.Table]:
    """Collect the report as Arrow tables for notebooks or charts. Each has at most one row per day or service level."""
    sections = report_sections(warehouse, landing)
    tables = run_concurrently(
        warehouse.lake.spark, *[df.toArrow for df in sections.values()]
    )
    return dict(zip(sections, tables, strict=True))


def build_report_lines(
    spark: SparkSession, tables: Mapping[str, pa.Table]
) -> DataFrame:
    """Unpivot a collected report into numbered rows, each with a metric's ``value`` and ``display`` string."""

    def unpivot_section(section_no: int, name: str) -> DataFrame:
        section = SECTIONS[name]
        metric_structs = [
            struct(
                lit(metric_no),
                lit(metric),
                col(metric).cast("double"),
                _format_column(metric).cast("string"),
            )
            for metric_no, metric in enumerate(section.metrics)
        ]
        return spark.createDataFrame(tables[name]).select(
            lit(section_no).alias("section_no"),
            lit(name).alias("section"),
            (col(section.key).cast("string") if section.key else lit("all")).alias(
                "item"
            ),
            inline(array(*metric_structs)).alias(
                "metric_no", "metric", "value", "display"
            ),
        )

    line_no = (
        row_number()
        .over(Window.orderBy("section_no", "item", "metric_no"))
        .alias("line_no")
    )
    report_lines = union_all(
        unpivot_section(*indexed_name) for indexed_name in enumerate(tables)
    )
    return report_lines.select(line_no, "section", "item", "metric", "value", "display")


def format_for_display(df: DataFrame) -> DataFrame:
    """Format rates and shares as percentages, hours to one decimal, and parcel and scan counts with commas."""
    return df.select(*[_format_column(name).alias(name) for name in df.columns])


def _format_column(name: str) -> Column:
    # Round half to even. Cast doubles to decimal first so that floating-point error does not affect ties.
    if name.endswith(("_rate", "_share")):
        percent = bround(
            col(name).cast("decimal(20, 15)") * 100, 1 if name.endswith("_rate") else 3
        )
        return concat(percent.cast("string"), lit("%"))
    if name.endswith("_hours"):
        return concat(
            bround(col(name).cast("decimal(20, 7)"), 1).cast("string"), lit(" h")
        )
    return (
        format_number(name, 0) if name.startswith(("parcels_", "scans_")) else col(name)
    )
