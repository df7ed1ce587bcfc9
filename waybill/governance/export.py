"""Versioned scorecard exports for downstream systems.

Each version is a Parquet dataset partitioned by delivery month. Once its manifest exists, the version
is considered published and is immutable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, trunc

from waybill.functions.columns import aliased_exprs
from waybill.models.documentation import PII_COLUMNS, list_tagged_columns
from waybill.operators.frames import union_all
from waybill.sources.folder import Folder
from waybill.sources.lake import Lake
from waybill.sources.table import ParquetTable

_VERSION_PREFIX = "version_no="


def _export_folder(lake: Lake) -> Folder:
    return lake.folder / "exports" / "service_performance_daily"


def export_files(lake: Lake, version: int) -> ParquetTable:
    """Return the data table for an export version."""
    return ParquetTable(
        _export_folder(lake) / "data" / f"{_VERSION_PREFIX}{version}",
        day="delivered_month",
    )


def export_manifest(lake: Lake, version: int) -> ParquetTable:
    """Return the manifest table holding the control totals for an export version."""
    return ParquetTable(
        _export_folder(lake) / "manifest" / f"{_VERSION_PREFIX}{version}"
    )


def _started_versions(lake: Lake) -> list[int]:
    names = (_export_folder(lake) / "data").names()
    return sorted(
        int(name.removeprefix(_VERSION_PREFIX))
        for name in names
        if name.startswith(_VERSION_PREFIX)
    )


def published_versions(lake: Lake) -> list[int]:
    """List the versions that have a manifest."""
    return [
        version
        for version in _started_versions(lake)
        if export_manifest(lake, version).exists()
    ]


def export_scorecard(lake: Lake, scorecard_df: DataFrame) -> int:
    """Export the scorecard as a new version and return the version number.

    Manifest totals are computed from the written files. An interrupted export uses up its version
    number and never gets a manifest.
    """
    pii_columns = {*list_tagged_columns(scorecard_df), *PII_COLUMNS} & set(
        scorecard_df.columns
    )
    if pii_columns:
        raise PermissionError(
            f"personal data must not be exported: {', '.join(sorted(pii_columns))}"
        )
    version = max(_started_versions(lake), default=0) + 1
    export_table = export_files(lake, version)
    export_table.create(
        scorecard_df.withColumn("delivered_month", trunc("delivered_date", "month"))
    )

    grouped_by_month = export_table.read().groupBy(
        lit(version).alias("version_no"), "delivered_month"
    )
    control_totals = aliased_exprs(
        row_count="count(*)",
        destinations="count(DISTINCT destination_location__fk)",
        parcels_delivered="sum(parcels_delivered)",
        parcels_on_time="sum(parcels_on_time)",
    )
    export_manifest(lake, version).create(grouped_by_month.agg(*control_totals))
    return version


def read_manifests(lake: Lake) -> DataFrame:
    """Return the control totals of all published versions."""
    versions = published_versions(lake)
    if not versions:
        raise FileNotFoundError(
            f"nothing has been published to {_export_folder(lake).path}"
        )
    return union_all(export_manifest(lake, version).read() for version in versions)
