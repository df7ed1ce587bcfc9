"""Exact percentiles that, unlike Spark's ``percentile``, never collect a group's values in one task.

Call :func:`build_ranked_histogram`, group the result by the same keys and aggregate it with
:func:`percentile` or :func:`lower_median`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, floor, lit, struct

from waybill.session import reliable_checkpoint


def build_ranked_histogram(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    *extra_aggs: Column,
    band_width: float,
) -> DataFrame:
    """Return one row per group and distinct value, with ``occurrences``, its cumulative sum and its group total.

    Cumulative sums are computed within bands of values, then across bands. Choose ``band_width`` to
    keep both windows small: for whole seconds, one hour gives at most 3,600 values per band and 8,760
    bands per year of value range, regardless of the row count.

    Null values are not ranked. ``extra_aggs`` are additional aggregates to compute in the same pass.
    """
    histogram = df.groupBy(*keys, column).agg(
        count(column).alias("occurrences"), *extra_aggs
    )
    band = struct(
        struct(*keys or [lit(0)]).alias("group"),
        floor(col(column) / band_width).alias("number"),
    )
    banded = reliable_checkpoint(histogram.withColumn("_band", band))

    group_window = Window.partitionBy("_band.group")
    band_counts = banded.groupBy("_band").agg(F.sum("occurrences").alias("in_band"))
    offsets = band_counts.select(
        "_band",
        (
            F.sum("in_band").over(group_window.orderBy("_band.number")) - col("in_band")
        ).alias("_below_band"),
        F.sum("in_band").over(group_window).alias("occurrences_total"),
    )
    running_count = col("_below_band") + F.sum("occurrences").over(
        Window.partitionBy("_band").orderBy(column)
    )
    return banded.join(offsets.hint("shuffle_hash"), "_band").select(
        *histogram.columns,
        running_count.alias("occurrences_running"),
        "occurrences_total",
    )


def _value_at_rank(column: str, rank_expr: str) -> Column:
    return expr(f"min(`{column}`) FILTER (WHERE occurrences_running >= {rank_expr})")


def percentile(column: str, quantile: float) -> Column:
    """Aggregate a ranked histogram to the linearly interpolated percentile; null if there are no values."""
    position = f"{quantile}D * (occurrences_total - 1)"
    lower = _value_at_rank(column, f"floor({position}) + 1")
    upper = _value_at_rank(column, f"ceil({position}) + 1")
    return lower + (upper - lower) * expr(f"max({position} - floor({position}))")


def lower_median(column: str) -> Column:
    """Aggregate a ranked histogram to its median, taking the lower middle value if the count is even."""
    return _value_at_rank(column, "(occurrences_total + 1) DIV 2")
