"""Raw data retention based on landing date.

Source timestamps are not used, because replayed historical scans would then expire on arrival.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from waybill.functions.clock import utc_midnight
from waybill.settings import Settings
from waybill.sources.lake import Lake


def first_retained_day(as_of: date, settings: Settings) -> date:
    """Return the earliest landing date within the retention period."""
    return as_of - timedelta(days=settings.retention_days)


def filter_retained(landed_df: DataFrame, as_of: date, settings: Settings) -> DataFrame:
    """Return the landed rows that are within the retention period on ``as_of``."""
    return landed_df.filter(
        col("landed_at") >= utc_midnight(first_retained_day(as_of, settings))
    )


def expire_raw(lake: Lake, as_of: date) -> list[str]:
    """Expire old date partitions in every landing table; models, the cursor and retained partitions are unaffected.

    Expired rows are excluded from all reads immediately. Their folders are deleted only if this run
    created them. Paths from earlier runs are returned for cleanup by a storage lifecycle rule or an operator.
    """
    cutoff_date = first_retained_day(as_of, lake.settings)
    paths_to_delete = []
    for landing_table in lake.landing_tables():
        landing_table.retain_from(cutoff_date)
        for table in (landing_table.versions, landing_table.notes):
            for folder in (
                table.day_folder(day) for day in table.days() if day < cutoff_date
            ):
                if folder.is_scratch:
                    folder.remove()
                else:
                    paths_to_delete.append(folder.path)
    return paths_to_delete
