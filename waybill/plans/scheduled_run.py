"""End-to-end pipeline run: load, check source freshness, build, validate, and publish if validation passes."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame

from waybill.governance.export import export_scorecard
from waybill.ingest.contract import LandingCounts
from waybill.ingest.loader import Feeds, LoadReport, load_feeds
from waybill.models.star import StarSchema
from waybill.models.warehouse import Warehouse
from waybill.plans.build import routine_build
from waybill.quality.freshness import freshness
from waybill.quality.gate import CheckResults, get_audit_folder, run_all_checks
from waybill.sources.lake import Lake

log = logging.getLogger(__name__)

RUN_RECORD_FILE = "run.json"
_RUN_RECORD_SCHEMA = (
    "invocation_id string, run_at timestamp, status string, scans_loaded bigint, scans_quarantined bigint, "
    "version int, failure string"
)


@dataclass(frozen=True)
class RunOutcome:
    """Result of a pipeline run. ``verdict`` is None if a stale source stopped the run before the build."""

    loaded: LoadReport
    verdict: CheckResults | None = None
    published_version: int | None = None

    @property
    def failure(self) -> str | None:
        """The failure reason, or None if the run published."""
        if self.verdict is None:
            return "the source is stale"
        if not self.verdict.may_publish:
            return f"failed checks: {', '.join(self.verdict.failed_checks)}"
        return None


def get_source_status(lake: Lake, as_of: datetime) -> str:
    """Return the freshness status of the latest accepted scan at ``as_of``: 'pass', 'warn' or 'error'."""
    result = (
        freshness(lake.scan_events.read(), [as_of], lake.settings)
        .select("status", "age_hours")
        .first()
    )
    if result.status != "pass":
        log.warning(
            "freshness is %r: the newest scan was accepted %s hours ago",
            result.status,
            result.age_hours,
        )
    return result.status


def run_once(
    warehouse: Warehouse,
    feeds: Feeds,
    steps: DataFrame | None,
    build_fn: Callable[[Warehouse, StarSchema], None] = routine_build,
    require_fresh: bool = True,
) -> RunOutcome:
    """Run all stages once and write a run record to the lake's audit folder.

    Each stage reads the previous stage's stored output, so an interrupted run can be restarted from
    the beginning. If ``steps`` is None, the existing business steps table is kept. Pass
    ``require_fresh=False`` to load a feed that is known to be stale.
    """

    def write_run_record(status: str, **details: object) -> None:
        run_metadata = {
            "invocation_id": warehouse.invocation_id,
            "run_at": warehouse.run_at.isoformat(),
        }
        get_audit_folder(warehouse).write_json(
            RUN_RECORD_FILE, {**run_metadata, "status": status, **details}
        )

    write_run_record("running")
    try:
        outcome = _run_stages(warehouse, feeds, steps, build_fn, require_fresh)
    except Exception as error:
        write_run_record("failed", failure=repr(error))
        raise
    if outcome.failure:
        log.error(
            "run %s published nothing; %s", warehouse.invocation_id, outcome.failure
        )
    scan_counts = outcome.loaded.landed.get("scans", LandingCounts())
    write_run_record(
        "failed" if outcome.failure else "published",
        scans_loaded=scan_counts.loaded,
        scans_quarantined=scan_counts.rejected,
        version=outcome.published_version,
        failure=outcome.failure,
    )
    return outcome


def read_run_history(lake: Lake) -> DataFrame:
    """Return all run records. A 'running' status long after ``run_at`` means the run was killed."""
    path_glob = f"{(lake.folder / 'audit').path}/*/{RUN_RECORD_FILE}"
    return lake.spark.read.schema(_RUN_RECORD_SCHEMA).json(path_glob, multiLine=True)


def _run_stages(
    warehouse: Warehouse,
    feeds: Feeds,
    steps: DataFrame | None,
    build_fn: Callable[[Warehouse, StarSchema], None],
    require_fresh: bool,
) -> RunOutcome:
    lake = warehouse.lake
    if steps is not None:
        lake.biz_steps.overwrite(steps)
    elif not lake.biz_steps.exists():
        raise FileNotFoundError("the lake has no step list yet, and none was given")
    load_report = load_feeds(lake, feeds, warehouse.run_at)
    if require_fresh and get_source_status(lake, warehouse.run_at) == "error":
        return RunOutcome(load_report)

    build_fn(warehouse, warehouse.source())
    check_results = run_all_checks(warehouse)
    if not check_results.may_publish:
        return RunOutcome(load_report, check_results)
    return RunOutcome(
        load_report,
        check_results,
        export_scorecard(lake, warehouse.read("service_performance_daily")),
    )
