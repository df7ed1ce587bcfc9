"""Detect anomalies in each location's daily scan volume relative to its recent baseline."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    greatest,
    lag,
    lit,
    sequence,
    sort_array,
    when,
)

from waybill.models.star import StarSchema

BASELINE_WEEKS = 4
# A day is anomalous when its deviation from the baseline exceeds both the absolute and relative thresholds.
MIN_DIFFERENCE = 10
MIN_DIFFERENCE_SHARE = 0.5


def volume_anomalies(star: StarSchema) -> DataFrame:
    """Compare each known location's scan count per completed day with the same-weekday median of prior weeks.

    Days without scans count as zero, since a location that stops reporting is the most important anomaly.
    """
    start_date = star.settings.history_floor
    date_spine = (
        star.dim_location.select(
            "location_gln", (star.run_day.scalar() - 1).alias("last_day")
        )
        .filter(col("last_day") >= start_date)
        .select(
            "location_gln",
            explode(sequence(lit(start_date), "last_day")).alias("event_date"),
        )
    )
    scan_counts = star.scans.groupBy("location_gln", "event_date").agg(
        count("*").alias("scans")
    )
    daily_counts = date_spine.join(
        scan_counts, ["location_gln", "event_date"], "left"
    ).fillna({"scans": 0})

    # Each location has one row per day, so the date range bounds the size of each window partition.
    window = Window.partitionBy("location_gln").orderBy("event_date")
    history = sort_array(
        array(
            *[
                lag("scans", 7 * week).over(window)
                for week in range(1, BASELINE_WEEKS + 1)
            ]
        )
    )
    median_scans = (
        history[(BASELINE_WEEKS - 1) // 2] + history[BASELINE_WEEKS // 2]
    ) / 2
    delta = col("scans") - col("expected_scans")
    tolerance = greatest(
        lit(MIN_DIFFERENCE), col("expected_scans") * MIN_DIFFERENCE_SHARE
    )
    return (
        daily_counts.withColumn("expected_scans", median_scans)
        .filter(col("event_date") >= start_date + timedelta(weeks=BASELINE_WEEKS))
        .withColumn(
            "anomaly",
            when(delta > tolerance, "surge")
            .when(-delta > tolerance, "drop")
            .otherwise("none"),
        )
    )
