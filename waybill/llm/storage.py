"""Read corpus tables and materialize intermediate results so that they survive executor loss."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64

from waybill.session import session_defaults
from waybill.sources.folder import Folder

# Upstream shuffle files are not read again once a result is written, so free their disk space immediately.
_WRITE_DEFAULTS = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the file or directory ``<name>.parquet`` from a folder."""
    return spark.read.parquet(f"{str(folder).rstrip('/')}/{name}.parquet")


def materialize(df: DataFrame, folder: Folder | None = None) -> DataFrame:
    """Write a DataFrame to Parquet, by default under ``spark.checkpoint.dir``, and read it back.

    The folder must not already exist. Unlike a checkpoint, the copy is compressed and supports column pruning.
    """
    spark = df.sparkSession
    path = (folder or Folder.scratch(spark) / "rows").path
    with session_defaults(spark, _WRITE_DEFAULTS):
        df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)


def sample_by_hash(df: DataFrame, column: str, target_rows: int) -> DataFrame:
    """Deterministically sample about ``target_rows`` rows by hashing a column, keeping all if there are fewer.

    Used before a sort and limit, this stops every task from sending its full top-N to a single task.
    """
    return df.filter(pmod(xxhash64(column), lit(max(df.count(), 1))) < target_rows)


def estimate_task_count(
    spark: SparkSession, total_load: int, load_per_task: int
) -> int:
    """Return a task count that uses all cores and assigns at most ``load_per_task`` to each task."""
    return max(spark.sparkContext.defaultParallelism, -(-total_load // load_per_task))
