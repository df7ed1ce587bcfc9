"""Archival of expired raw partitions, so a lost warehouse can be rebuilt with its full history."""

from __future__ import annotations

import logging
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql.functions import desc, lit, row_number

from waybill.governance.retention import expire_raw, first_retained_day
from waybill.models.star import StarSchema
from waybill.models.warehouse import Warehouse
from waybill.operators.selective_join import key_hash, prefilter_by_keys, selective_join
from waybill.plans.build import full_refresh
from waybill.quality.business_checks import compute_raw_coverage
from waybill.session import reliable_checkpoint, run_concurrently
from waybill.sources.lake import TRACKING_TABLES, Lake
from waybill.sources.landing import LANDING_DATE, LandingTable
from waybill.sources.table import ParquetTable

log = logging.getLogger(__name__)


def get_archive_table(lake: Lake, table: LandingTable) -> ParquetTable:
    """Return the archive of a landing table, also partitioned by landing date."""
    return ParquetTable(
        lake.folder / "archive" / table.name,
        LANDING_DATE,
        table.cluster_by,
        probes_layout=True,
    )


def archive_and_expire(lake: Lake, as_of: date) -> list[str]:
    """Archive the current rows of partitions past retention, then call :func:`expire_raw`.

    Each partition overwrites its previous archive copy and expires only after all copies are written,
    so retrying an interrupted run neither loses nor duplicates rows.
    """
    retention_cutoff = first_retained_day(as_of, lake.settings)

    def archive_partitions(table: LandingTable) -> None:
        start_date = table.retained_from() or date.min
        if expiring_days := [
            day for day in table.versions.days() if start_date <= day < retention_cutoff
        ]:
            get_archive_table(lake, table).replace_days(
                table.read(expiring_days), expiring_days
            )

    run_concurrently(
        lake.spark,
        *[partial(archive_partitions, table) for table in lake.landing_tables()],
    )
    return expire_raw(lake, as_of)


class FullHistory:
    """A lake's landing tables combined with their archives. ``from_archive`` flags archived rows."""

    def __init__(self, lake: Lake) -> None:
        self.spark = lake.spark
        self.biz_steps = lake.biz_steps.read()
        read_tasks = [
            partial(_read_with_archive, lake, getattr(lake, name))
            for name in TRACKING_TABLES
        ]
        self.scan_events, self.scan_quarantine, self.parcels, self.locations = (
            run_concurrently(lake.spark, *read_tasks)
        )


def _read_with_archive(lake: Lake, table: LandingTable) -> DataFrame:
    """Return the retained row for each key, falling back to its latest archived row.

    Key hashes identify possible duplicates, and only keys are shuffled to deduplicate them.
    """
    retained_df = table.read().withColumn("from_archive", lit(False))
    archive = get_archive_table(lake, table)
    if not archive.exists():
        return retained_df
    archived_df = archive.read().withColumn("from_archive", lit(True))
    versions_df = retained_df.unionByName(archived_df).select(
        "*", key_hash([table.key])
    )
    duplicate_hashes_df = reliable_checkpoint(
        versions_df.groupBy("_hash").count().filter("count > 1").select("_hash")
    )
    candidates_df = prefilter_by_keys(
        versions_df, duplicate_hashes_df, ["_hash"], duplicate_hashes_df.count()
    )
    # A key has at most one row per archived day, so window partition size is bounded by the number of days.
    recency_window = Window.partitionBy(table.key).orderBy(
        "from_archive", desc(LANDING_DATE)
    )
    ranked_df = candidates_df.withColumn("rank", row_number().over(recency_window))
    superseded_df = reliable_checkpoint(
        ranked_df.filter("rank > 1").select(table.key, LANDING_DATE)
    )
    return retained_df.unionByName(
        selective_join(archived_df, superseded_df, superseded_df.columns, "left_anti")
    )


def rebuild(warehouse: Warehouse, history: FullHistory) -> Row:
    """Rebuild every model from archived and retained rows, and return their event date coverage.

    Coverage is logged before the build starts. Days without scans block the build only if it would
    truncate the history of an existing fact table.
    """
    source = StarSchema(history, warehouse.lake.settings)
    coverage = compute_raw_coverage(
        history.scan_events, source.scans, source.settings.history_floor
    ).first()
    level = logging.INFO if coverage.passed else logging.WARNING
    log.log(
        level,
        "archive and raw cover %s of %s event days",
        coverage.covered_days,
        coverage.expected_days or 0,
    )
    full_refresh(warehouse, source)
    return coverage
