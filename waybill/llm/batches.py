"""Helpers for running NumPy code on Arrow batches inside Spark tasks, in bounded memory.

A ragged array is represented as a flat array of values and the length of each run (row).
"""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

import waybill
from waybill.sources.folder import Folder

# Target chunk size for text processing, regardless of Spark's batch size. A single text is never split.
CHUNK_BYTES = 2 * 2**20

BatchFunction = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


@cache
def ship_library(context: SparkContext) -> None:
    """Make this library importable in tasks, even on executors where it is not installed."""
    package_dir = Path(waybill.__file__).parent
    if not package_dir.is_dir():
        # The package was imported from an archive that spark-submit already distributes.
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    folder = Folder.scratch(SparkSession.builder.getOrCreate())
    folder.write_bytes("waybill_tasks.zip", buffer.getvalue())
    context.addPyFile((folder / "waybill_tasks.zip").path)


def map_batches(df: DataFrame, func: BatchFunction, schema: str) -> DataFrame:
    """Apply a function from this library to the Arrow batches of each partition."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from func(batches)
        # Python workers are reused and would otherwise retain their peak memory while later jobs need it.
        pa.default_memory_pool().release_unused()
        pa.system_memory_pool().release_unused()

    ship_library(df.sparkSession.sparkContext)
    return df.mapInArrow(process_partition, schema)


def chunk_text_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks whose ``text`` column holds about ``CHUNK_BYTES``."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        for start, count in zip(
            *find_runs(run_starts(sizes) // CHUNK_BYTES), strict=True
        ):
            yield batch.slice(start, count)


def find_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of consecutive equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    starts = np.flatnonzero(is_start)
    return starts, np.diff(starts, append=len(values))


def run_starts(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each run in the flat array."""
    return np.cumsum(lengths, dtype=np.int64) - lengths


def run_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each run, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def run_sums(
    values: np.ndarray, lengths: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """Sum each run; an empty run sums to zero."""
    sums = np.zeros(len(lengths), dtype)
    non_empty = lengths > 0
    sums[non_empty] = np.add.reduceat(
        values, run_starts(lengths)[non_empty], dtype=dtype
    )
    return sums


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the ranges given by ``starts`` and ``lengths``."""
    indices = np.repeat(starts - run_starts(lengths), lengths)
    indices += np.arange(len(indices))
    return indices


def flat_values(
    column: pa.Array, dtype: type | str = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Read a string or binary column as a ragged numeric array, treating nulls as empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, np.diff(offsets) // values.itemsize


def binary_column(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Wrap a ragged array as a zero-copy binary column with one row per run."""
    offsets = pa.array(run_offsets(lengths) * values.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(lengths), [None, offsets, pa.py_buffer(values)]
    )
