"""Data quality gate: run the checks, write their violations and decide whether the build can be published."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from waybill.models.star import StarSchema
from waybill.models.warehouse import Warehouse
from waybill.operators.frames import create_literal_df, union_all
from waybill.quality.business_checks import BUSINESS_CHECKS, GAP_CHECKS, scan_count_gaps
from waybill.quality.schema_checks import (
    SCHEMA_CHECK_KINDS,
    offending_values,
    list_schema_check_names,
)
from waybill.session import reliable_checkpoint, run_concurrently
from waybill.sources.folder import Folder
from waybill.sources.table import ParquetTable

# Writes the violations of one or more checks and reads them back as ``check_name, row_count``.
CheckTask = Callable[[], DataFrame]


@dataclass(frozen=True)
class CheckResults:
    """Failing row counts per check. The violations are stored in tables under ``evidence``."""

    failures: Mapping[str, int]
    evidence: Folder

    @property
    def failed_checks(self) -> list[str]:
        """The names of the checks with at least one violation."""
        return [name for name, count in self.failures.items() if count]

    @property
    def may_publish(self) -> bool:
        """True only if every check passed."""
        return not self.failed_checks

    def report(self) -> DataFrame:
        """Return one row per check."""
        rows = [
            (name, count, count == 0, self.may_publish)
            for name, count in self.failures.items()
        ]
        schema = (
            "check_name string, failures bigint, passed boolean, may_publish boolean"
        )
        return create_literal_df(self.evidence.spark, rows, schema)


def get_audit_folder(warehouse: Warehouse) -> Folder:
    """Return the folder that holds a run's audit record and violations."""
    return warehouse.lake.folder / "audit" / warehouse.invocation_id


def _write_violations(evidence: Folder, check: str, violations: DataFrame) -> DataFrame:
    violations_table = ParquetTable(evidence / check)
    violations_table.overwrite(violations)
    return violations_table.read().select(
        lit(check).alias("check_name"), lit(1).alias("row_count")
    )


def _check_business_rule(star: StarSchema, evidence: Folder, check: str) -> DataFrame:
    return _write_violations(evidence, check, BUSINESS_CHECKS[check](star))


def _check_scan_counts(star: StarSchema, evidence: Folder) -> DataFrame:
    gaps = reliable_checkpoint(
        scan_count_gaps(star.fct_parcel_journey, star.fct_parcel_scan)
    )
    return union_all(
        _write_violations(evidence, check, check_fn(star, gaps))
        for check, check_fn in GAP_CHECKS.items()
    )


def _check_schema(star: StarSchema, evidence: Folder, kind: str) -> DataFrame:
    violations_table = ParquetTable(evidence / kind)
    violations_table.overwrite(offending_values(star, kind))
    return violations_table.read().select("check_name", "row_count")


def _build_business_check_tasks(
    star: StarSchema, evidence: Folder, **star_overrides: StarSchema
) -> list[CheckTask]:
    star_by_check = {
        check: star_overrides.get(check, star)
        for check in BUSINESS_CHECKS
        if check not in GAP_CHECKS
    }
    tasks = [
        partial(_check_business_rule, check_star, evidence, check)
        for check, check_star in star_by_check.items()
    ]
    return [partial(_check_scan_counts, star, evidence), *tasks]


def _build_schema_check_tasks(star: StarSchema, evidence: Folder) -> list[CheckTask]:
    return [partial(_check_schema, star, evidence, kind) for kind in SCHEMA_CHECK_KINDS]


def _run_check_tasks(
    evidence: Folder, check_names: Iterable[str], tasks: Iterable[CheckTask]
) -> CheckResults:
    """Run the check tasks concurrently, then count all their violations in one job."""
    violation_counts = (
        union_all(run_concurrently(evidence.spark, *tasks))
        .groupBy("check_name")
        .sum("row_count")
    )
    return CheckResults(
        dict.fromkeys(check_names, 0) | dict(violation_counts.collect()), evidence
    )


def run_business_checks(
    star: StarSchema, evidence: Folder, **star_overrides: StarSchema
) -> CheckResults:
    """Run every business check, even if one fails. ``star_overrides`` replaces ``star`` for the named checks."""
    return _run_check_tasks(
        evidence,
        BUSINESS_CHECKS,
        _build_business_check_tasks(star, evidence, **star_overrides),
    )


def run_schema_checks(star: StarSchema, evidence: Folder) -> CheckResults:
    """Run every declared uniqueness, not-null, accepted-values and relationship check."""
    return _run_check_tasks(
        evidence, list_schema_check_names(), _build_schema_check_tasks(star, evidence)
    )


def run_all_checks(warehouse: Warehouse) -> CheckResults:
    """Run all checks on the lake's committed tables, so the result is the same after a retry or restart."""
    star = warehouse.star()
    evidence = get_audit_folder(warehouse)
    tasks = _build_schema_check_tasks(star, evidence) + _build_business_check_tasks(
        star, evidence
    )
    return _run_check_tasks(
        evidence, [*list_schema_check_names(), *BUSINESS_CHECKS], tasks
    )
