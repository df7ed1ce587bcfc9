"""Skew-resistant window calculations over groups of any size.

A plain window sends a whole group to one task, and a test label or a large merchant can account for
a third of all rows. These operators range-partition the input by group and sort order into slices of
similar size, run the window within each slice and propagate state across slice boundaries. Results
are identical to those of the plain window.

The operators read their input several times, so callers should checkpoint expensive inputs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_set,
    explode,
    lag,
    lit,
    posexplode,
    sort_array,
    struct,
    try_element_at,
    when,
)

from waybill.operators import sizing
from waybill.operators.frames import with_pushdown_barrier
from waybill.session import reliable_checkpoint

_SLICE_COLUMN = "_slice"


def _slice(
    rows: DataFrame, sort_columns: Sequence[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Assign each row a slice number by range-partitioning on ``sort_columns``.

    Also returns the boundaries: for each slice but the first, the row immediately before it. There are
    fewer than ``MAX_SLICES`` of them, or ``None`` if the input is small enough for one task.
    """
    num_slices, sample = sizing.sample_for_slicing(rows.select(*sort_columns))
    sliced = rows.withColumn(_SLICE_COLUMN, lit(0))
    if num_slices == 1:
        return with_pushdown_barrier(sliced, [_SLICE_COLUMN]), None

    sort_key = struct(*sort_columns)
    sorted_keys = sort_array(collect_set(sort_key))
    boundary_keys = F.filter(
        sorted_keys, lambda _, index: (index + 1) % sizing.SAMPLES_PER_SLICE == 0
    )
    # Checkpoint so that every task and every retry sees the same boundaries.
    boundaries = reliable_checkpoint(
        sample.agg(F.slice(boundary_keys, 1, num_slices - 1).alias("cuts"))
    )

    # Binary search for the number of boundaries that precede each row.
    sliced = sliced.withColumn("_position", sort_key)
    boundary_array = boundaries.scalar()
    for bit in reversed(range((num_slices - 1).bit_length())):
        candidate = col(_SLICE_COLUMN) + 2**bit
        is_past_boundary = try_element_at(boundary_array, candidate) < col("_position")
        sliced = sliced.withColumn(
            _SLICE_COLUMN,
            when(is_past_boundary, candidate).otherwise(col(_SLICE_COLUMN)),
        )
    boundary_rows = boundaries.select(posexplode("cuts")).selectExpr(
        "col.*", f"pos + 1 AS {_SLICE_COLUMN}"
    )
    return (
        with_pushdown_barrier(sliced.drop("_position"), [_SLICE_COLUMN]),
        boundary_rows,
    )


def with_previous_row(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Add ``previous``, a struct of the preceding row in the same group; null for a group's first row.

    ``order`` sorts ascending with nulls first and must uniquely identify rows within a group.
    """
    lag_columns = [
        *order,
        *(name for name in rows.columns if name not in (*keys, *order)),
    ]
    sliced, boundaries = _slice(rows, [*keys, *lag_columns])
    sliced = sliced.withColumn("_is_copy", lit(False))
    if boundaries is not None:
        # Copy each boundary row into the next slice so that lag() works for that slice's first row.
        sliced = sliced.unionByName(boundaries.withColumn("_is_copy", lit(True)))
    slice_window = Window.partitionBy(*keys, _SLICE_COLUMN).orderBy(*order)
    lagged = sliced.withColumn("previous", lag(struct(*lag_columns)).over(slice_window))
    return lagged.filter("NOT _is_copy").drop(_SLICE_COLUMN, "_is_copy")


def with_running_totals(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], amounts: Sequence[str]
) -> DataFrame:
    """Add a cumulative sum ``<amount>_running`` and a group total ``<amount>_total`` for each amount column.

    If ``keys`` is empty, the whole input is one group. Amounts must not be null.
    """
    sliced, boundaries = _slice(rows, [*keys, *order])
    slice_window = Window.partitionBy(_SLICE_COLUMN, *keys)
    running_window = slice_window.orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    running_sums = {name: F.sum(name).over(running_window) for name in amounts}
    totals = {name: F.sum(name).over(slice_window) for name in amounts}

    if boundaries is not None:
        sliced = sliced.withColumn("_piece", struct(_SLICE_COLUMN, *keys))
        sliced = sliced.join(
            broadcast(_sum_across_boundaries(sliced, boundaries, keys, amounts)),
            "_piece",
            "left",
        )
        running_sums = {
            name: running_sums[name] + coalesce(f"_before_{name}", lit(0))
            for name in amounts
        }
        totals = {name: coalesce(f"_whole_{name}", totals[name]) for name in amounts}
    return sliced.select(
        *rows.columns,
        *[running_sums[name].alias(f"{name}_running") for name in amounts],
        *[totals[name].alias(f"{name}_total") for name in amounts],
    )


def _sum_across_boundaries(
    sliced: DataFrame,
    boundaries: DataFrame,
    keys: Sequence[str],
    amounts: Sequence[str],
) -> DataFrame:
    """For each slice of a group that spans a boundary, sum the amounts in preceding slices and in the whole group.

    Only the two (slice, group) segments adjacent to each boundary can qualify, which bounds the result size.
    """
    adjacent = boundaries.withColumn(
        _SLICE_COLUMN, explode(array(col(_SLICE_COLUMN) - 1, col(_SLICE_COLUMN)))
    )
    boundary_segments = broadcast(
        adjacent.select(struct(_SLICE_COLUMN, *keys).alias("_piece"))
    )
    segment_sums = (
        sliced.join(boundary_segments, "_piece", "left_semi")
        .groupBy(_SLICE_COLUMN, *keys)
        .agg(*[F.sum(name).alias(name) for name in amounts])
    )
    group_window = Window.partitionBy(*keys)
    preceding_window = group_window.orderBy(_SLICE_COLUMN).rowsBetween(
        Window.unboundedPreceding, -1
    )
    return segment_sums.select(
        struct(_SLICE_COLUMN, *keys).alias("_piece"),
        *[
            F.sum(name).over(preceding_window).alias(f"_before_{name}")
            for name in amounts
        ],
        *[F.sum(name).over(group_window).alias(f"_whole_{name}") for name in amounts],
    )


def with_sequence(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """Add ``sequence_no``, a gapless 1-based row number by ``order``, and ``sequence_length``, the row count."""
    numbered = with_running_totals(rows.withColumn("_one", lit(1)), [], order, ["_one"])
    return numbered.withColumnsRenamed(
        {"_one_running": "sequence_no", "_one_total": "sequence_length"}
    ).drop("_one")
