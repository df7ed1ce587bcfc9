"""Size-based heuristics for broadcasting, repartitioning and sampling."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, broadcast, spark_partition_id

BROADCAST_BYTES = 8 * 2**20
BROADCAST_ROWS = 250_000
# Below these per-core sizes, an input may have too few files and row groups to use all cores.
SPREAD_BYTES_PER_CORE = 16 * 2**20
SPREAD_ROWS_PER_CORE = 500_000
# Minimum average rows per output file required to write without a shuffle.
ROWS_PER_FILE = 5_000

# Target rows per slice when splitting a skewed group, and the maximum number of slices per input.
PIECE_ROWS = 25_000
MAX_SLICES = 16_384
# Rows sampled per slice. Oversampling makes slice sizes more even.
SAMPLES_PER_SLICE = 8


def estimate_bytes(rows: DataFrame) -> int:
    """Return Spark's size estimate, which is based on file sizes and ignores filter selectivity."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def is_small(rows: DataFrame) -> bool:
    """Return whether a DataFrame's estimated size is small enough to broadcast, without running a job."""
    return estimate_bytes(rows) <= BROADCAST_BYTES


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Add a broadcast hint if the estimated size is small; larger inputs are shuffled as usual."""
    return broadcast(rows) if is_small(rows) else rows


def broadcast_if_few_rows(rows: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint to a narrow DataFrame if ``row_count`` is at most ``BROADCAST_ROWS``."""
    return broadcast(rows) if row_count <= BROADCAST_ROWS else rows


def repartition_if_small(rows: DataFrame) -> DataFrame:
    """Repartition a small input across all cores before expensive per-row work; large inputs have enough splits."""
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(cores)
        if estimate_bytes(rows) <= cores * SPREAD_BYTES_PER_CORE
        else rows
    )


def repartition_if_few_rows(rows: DataFrame, row_count: int) -> DataFrame:
    """Like :func:`repartition_if_small`, but by row count, for inputs that may be a small subset of large files."""
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(cores) if row_count <= cores * SPREAD_ROWS_PER_CORE else rows
    )


def can_write_without_shuffle(rows: DataFrame, partition_column: str) -> bool:
    """Return whether an unshuffled partitioned write gives large enough files. Small inputs are not worth counting."""
    if is_small(rows):
        return False
    files = rows.select(partition_column, spark_partition_id().alias("_task")).groupBy(
        partition_column, "_task"
    )
    return (files.count().agg(avg("count")).first()[0] or 0) >= ROWS_PER_FILE


def sample_for_slicing(rows: DataFrame) -> tuple[int, DataFrame]:
    """Return the number of slices for ``rows`` and a bounded sample for choosing their boundaries.

    The sample only affects how work is distributed, never the results.
    """
    row_count = rows.count()
    num_slices = max(1, min(row_count // PIECE_ROWS, MAX_SLICES))
    sample_size = num_slices * SAMPLES_PER_SLICE
    return num_slices, rows.sample(
        fraction=sample_size / max(row_count, sample_size), seed=0
    )
