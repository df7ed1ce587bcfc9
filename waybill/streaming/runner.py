"""Helpers for reading file streams and running streaming queries that write to a lake."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from waybill.session import (
    reliable_checkpoint,
    is_local,
    session_defaults,
    get_storage_defaults,
)
from waybill.sources.folder import Folder
from waybill.sources.inputs import InputTables
from waybill.sources.lake import Lake
from waybill.sources.table import ParquetTable
from waybill.streaming.live_table import StreamingUpsertTable

REPLAY_BATCHES = 3
REPLAY_ROWS_PER_FILE = 100_000

# State grows with every distinct key, so keep it on disk in RocksDB and upload only the changelog.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def _get_state_store_defaults(spark: SparkSession) -> dict[str, str]:
    """Return state store defaults. Each shuffle partition has its own store, so local mode uses one per core."""
    local_conf = {
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)
    }
    return _STATE_STORE_DEFAULTS | (local_conf if is_local(spark) else {})


def read_parquet_stream(
    spark: SparkSession, path: str, schema: StructType | str, files_per_batch: int
) -> DataFrame:
    """Stream existing and new Parquet files from a directory using an explicit schema."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(path)
    )


def replay_table(
    inputs: InputTables, table_name: str, columns: Sequence[str] = ("*",)
) -> DataFrame:
    """Stream all rows of a stored table in ``REPLAY_BATCHES`` micro-batches.

    Batches consist of whole files, so a table with too few files is first split into a scratch copy.
    """
    spark = inputs.spark
    df = getattr(inputs, table_name).select(*columns)
    path = inputs.path(table_name)
    min_files = 2 * REPLAY_BATCHES
    if len(df.inputFiles()) < min_files:
        path = (Folder.scratch(spark) / table_name).path
        rows_per_file = min(max(df.count() // min_files, 1), REPLAY_ROWS_PER_FILE)
        with session_defaults(spark, get_storage_defaults(spark)):
            df.write.option("maxRecordsPerFile", rows_per_file).parquet(path)
    file_count = len(spark.read.schema(df.schema).parquet(path).inputFiles())
    return read_parquet_stream(
        spark, path, df.schema, math.ceil(file_count / REPLAY_BATCHES)
    )


@dataclass(frozen=True)
class StreamRunner:
    """Starts named streaming queries that checkpoint to a lake, so each resumes where it stopped.

    Attributes:
        lake: Stores the streams' checkpoints and output tables.
        every: Trigger interval, such as ``"1 minute"``. If set, a stream runs until it is stopped.
            Otherwise, it processes the available data and terminates.
        fold_every: Compaction interval, in batches. See :class:`StreamingUpsertTable`.
    """

    lake: Lake
    every: str | None = None
    fold_every: int = 12

    @property
    def folder(self) -> Folder:
        """Root directory of the streaming output tables."""
        return self.lake.folder / "live"

    def snapshot_table(self, name: str) -> ParquetTable:
        """Return a small table that a stream fully overwrites."""
        return ParquetTable(self.folder / name)

    def live_table(
        self, name: str, keys: Sequence[str], partition_column: str
    ) -> StreamingUpsertTable:
        """Return a large table that a stream upserts into by key."""
        return StreamingUpsertTable(
            self.folder / name, keys, partition_column, self.fold_every
        )

    def start(
        self,
        name: str,
        stream: DataFrame,
        on_batch: Callable[[DataFrame, int], None],
        output_mode: str = "append",
    ) -> StreamingQuery:
        """Start a query that calls ``on_batch`` with each micro-batch and its ID.

        Aggregated batches are checkpointed first: evaluating one updates the state, which must happen exactly once.
        """
        spark = self.lake.spark

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            on_batch(
                _rebind_to_session(
                    spark,
                    (
                        batch_df
                        if output_mode == "append"
                        else reliable_checkpoint(batch_df)
                    ),
                ),
                batch_id,
            )

        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        writer = (
            stream.writeStream.outputMode(output_mode)
            .trigger(**trigger)
            .foreachBatch(process_batch)
        )
        with session_defaults(spark, _get_state_store_defaults(spark)):
            return writer.start(
                checkpointLocation=(self.lake.state / "streams" / name).path
            )


def _rebind_to_session(spark: SparkSession, batch_df: DataFrame) -> DataFrame:
    """Rebind a batch to the main session, because the stream's session has adaptive skew handling disabled."""
    view_name = f"batch_{uuid4().hex}"
    batch_df.createGlobalTempView(view_name)
    try:
        return spark.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)
