"""Source freshness: the time since the source last accepted a scan."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, when

from waybill.functions.clock import exact_hours_between
from waybill.settings import Settings


def freshness_status(age_hours: Column, settings: Settings) -> Column:
    """Classify an age as 'pass', 'warn' or 'error'. A null age (no records received) is an error."""
    return (
        when(age_hours <= settings.stale_warn_hours, "pass")
        .when(age_hours <= settings.stale_error_hours, "warn")
        .otherwise("error")
    )


def freshness(
    scan_events: DataFrame, check_times: Sequence[datetime], settings: Settings
) -> DataFrame:
    """Return the age and freshness status of the latest ``record_time`` at each check time.

    Acceptance time is the only timestamp that reveals a stalled source: device clocks can be wrong,
    and replayed records get a recent landing time.
    """
    latest = scan_events.agg(F.max("record_time").alias("newest_record_time"))
    return (
        latest.select(
            explode(lit(list(check_times))).alias("checked_at"), "newest_record_time"
        )
        .withColumn(
            "age_hours", exact_hours_between("newest_record_time", "checked_at")
        )
        .withColumn("status", freshness_status(col("age_hours"), settings))
    )
