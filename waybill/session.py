"""Spark session helpers: creation, temporary defaults, shared scratch space and concurrent jobs."""

from __future__ import annotations

import atexit
import tempfile
import threading
from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR = "spark.checkpoint.dir"

# Options for sessions created by this library. Results do not depend on them.
SESSION_OPTIONS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording a Python call site for every column expression triples planning time.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # One run compiles several hundred stages, many of them repeatedly.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

_STORAGE_DEFAULTS = {
    # Spark's default timestamp encoding has no Parquet statistics, which prevents data skipping on time filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Most stored bytes are hexadecimal IDs and keys, which zstd compresses by half and Snappy does not compress.
    "spark.sql.parquet.compression.codec": "zstd",
    "parquet.compression.codec.zstd.level": "1",
}
# In local mode, listing a few hundred date partitions on the driver is faster than launching a listing job.
_LOCAL_STORAGE_DEFAULTS = {
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "1024"
}

# Number of active ``session_defaults`` blocks using each (session, option) pair.
_default_ref_counts: Counter[tuple[SparkSession, str]] = Counter()
_defaults_lock = threading.Lock()


def create_session(app_name: str = "waybill") -> SparkSession:
    """Return the active session or create one; master and resource settings come from ``spark-submit``."""
    active_session = SparkSession.getActiveSession()
    return (
        active_session
        or SparkSession.builder.appName(app_name)
        .config(map=SESSION_OPTIONS)
        .getOrCreate()
    )


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode, with all tasks in a single JVM."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def get_shared_scratch_dir(spark: SparkSession) -> str:
    """Return the directory for checkpoints and scratch tables, accessible from every executor."""
    configured_dir = (
        spark.conf.get(CHECKPOINT_DIR, None) or spark.sparkContext.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if not is_local(spark):
        raise RuntimeError(f"set {CHECKPOINT_DIR} to a folder that all executors share")
    temp_dir = tempfile.TemporaryDirectory(
        prefix="waybill-", ignore_cleanup_errors=True
    )
    atexit.register(temp_dir.cleanup)
    spark.sparkContext.setCheckpointDir(temp_dir.name)
    return spark.sparkContext.getCheckpointDir()


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage so the result survives executor loss."""
    spark = df.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(get_shared_scratch_dir(spark))
    return df.checkpoint()


@contextmanager
def session_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Apply default options within a ``with`` block, without overriding those already set on the session.

    Blocks may overlap across threads; an option is unset when the last block using it exits.
    """
    with _defaults_lock:
        applied_keys = [
            key
            for key in defaults
            if _default_ref_counts[spark, key] or spark.conf.get(key, None) is None
        ]
        for key in applied_keys:
            spark.conf.set(key, defaults[key])
            _default_ref_counts[spark, key] += 1
    try:
        yield
    finally:
        with _defaults_lock:
            for key in applied_keys:
                _default_ref_counts[spark, key] -= 1
                if not _default_ref_counts[spark, key]:
                    del _default_ref_counts[spark, key]
                    spark.conf.unset(key)


def get_storage_defaults(spark: SparkSession) -> dict[str, str]:
    """Return the default options for reading and writing lake tables."""
    return _STORAGE_DEFAULTS | (_LOCAL_STORAGE_DEFAULTS if is_local(spark) else {})


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run independent Spark jobs concurrently and return their results in submission order.

    All jobs finish before the first failure is raised, so a retry never races with an in-flight write.
    """
    with ThreadPoolExecutor(len(jobs) or 1) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]
