"""Find the word shingles shared between documents and compute their document frequencies.

Most shingles occur once and cannot contribute to an overlap. Filtering them out requires the only
corpus-sized shuffle in the similarity join, so shingles are packed into eight bytes each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from waybill.llm.batches import (
    binary_column,
    flat_values,
    map_batches,
    find_runs,
    chunk_text_batches,
)
from waybill.llm.storage import estimate_task_count
from waybill.llm.words import compute_shingle_sets

SHINGLES_PER_SHARD = 1_500_000
# The most common shingles are counted up front so that they can be salted to avoid shard skew.
# This caps their number. It affects only the distribution of work, not the results.
COMMON_SHINGLES = 2**17
# Minimum document frequency within a chunk for a shingle to be reported as potentially common.
_MIN_CHUNK_FREQUENCY = 4
# Frequencies are only used for ordering, so shards cap them here to avoid buffering all rows of a frequent shingle.
MAX_FREQUENCY = 2**17


def summarise_shingle_sets(texts_df: DataFrame, width: int) -> DataFrame:
    """Return each ``doc_id`` with the ``size`` and 128-bit ``digest`` of its shingle set.

    The first row of each chunk also lists the chunk's frequent shingles (``repeated``) and their counts (``repeats``).
    """

    def summarise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_text_batches(batches):
            shingle_sets = compute_shingle_sets(chunk["text"], width)
            shingles = np.sort(np.concatenate(shingle_sets))
            starts, counts = find_runs(shingles)
            is_frequent = counts >= _MIN_CHUNK_FREQUENCY
            list_offsets = pa.array(
                [0] + [is_frequent.sum()] * len(shingle_sets), pa.int32()
            )
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "size": pa.array(map(len, shingle_sets), pa.int64()),
                    "digest": pa.array(
                        map(xxhash.xxh3_128_digest, shingle_sets), pa.binary()
                    ),
                    "repeated": pa.ListArray.from_arrays(
                        list_offsets, shingles[starts[is_frequent]]
                    ),
                    "repeats": pa.ListArray.from_arrays(
                        list_offsets, counts[is_frequent]
                    ),
                }
            )

    schema = "doc_id LONG, size LONG, digest BINARY, repeated ARRAY<LONG>, repeats ARRAY<LONG>"
    return map_batches(texts_df, summarise_partition, schema)


class _CommonShingles:
    """Lookup table of the most common shingles and their counts."""

    _SCREEN_MASK = 2**22 - 1

    def __init__(self, summary_df: DataFrame) -> None:
        chunk_counts_df = summary_df.selectExpr("inline(arrays_zip(repeated, repeats))")
        # A common shingle must exceed 1 / COMMON_SHINGLES of the total count, which bounds how many qualify.
        count_threshold = (
            chunk_counts_df.agg(F.sum("repeats")).first()[0] or 0
        ) // COMMON_SHINGLES
        total_counts_df = chunk_counts_df.groupBy("repeated").agg(
            F.sum("repeats").alias("repeats")
        )
        top_shingles = (
            total_counts_df.filter(col("repeats") > count_threshold)
            .toArrow()
            .sort_by("repeated")
        )
        self._shingles = top_shingles["repeated"].to_numpy()
        self._counts = top_shingles["repeats"].to_numpy()

    def counts(self, shingles: np.ndarray) -> np.ndarray:
        """Return the count of each shingle, or 0 if it is not common."""
        prefilter = np.zeros(self._SCREEN_MASK + 1, bool)
        prefilter[self._shingles & self._SCREEN_MASK] = True
        candidates = np.flatnonzero(prefilter[shingles & self._SCREEN_MASK])
        indices = np.searchsorted(self._shingles[:-1], shingles[candidates])
        counts = np.zeros(len(shingles), np.int64)
        counts[candidates] = np.where(
            self._shingles[indices] == shingles[candidates], self._counts[indices], 0
        )
        return counts


def find_shared_shingles(
    texts_df: DataFrame, summary_df: DataFrame, width: int
) -> DataFrame:
    """Return ``doc_id, shingle, frequency`` for the shingles that occur in multiple documents.

    ``summary_df`` is the materialized result of :func:`summarise_shingle_sets`. Among documents with
    identical sets, only the smallest id is guaranteed to be listed and counted. Materialize the result
    so that each shingle has a single, stable frequency.
    """
    spark = texts_df.sparkSession
    num_shards = estimate_task_count(
        spark, summary_df.agg(F.sum("size")).first()[0] or 0, SHINGLES_PER_SHARD
    )
    common_broadcast = spark.sparkContext.broadcast(_CommonShingles(summary_df))

    def assign_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_text_batches(batches):
            doc_ids, shingle_sets = chunk["doc_id"].to_numpy(), compute_shingle_sets(
                chunk["text"], width
            )
            distinct_rows = sorted(
                {
                    shingle_sets[row].tobytes(): row
                    for row in np.argsort(doc_ids)[::-1]
                }.values()
            )
            shingles = np.concatenate([shingle_sets[row] for row in distinct_rows])
            rows = np.repeat(
                distinct_rows, [len(shingle_sets[row]) for row in distinct_rows]
            )
            # Salt common shingles by row: their counts are already known, so any shard can process them.
            shard_ids = (
                np.where(
                    common_broadcast.value.counts(shingles) > 0,
                    shingles + rows,
                    shingles,
                )
                % num_shards
            )
            order = np.argsort(
                shard_ids.astype(np.min_scalar_type(num_shards)), kind="stable"
            )
            starts, lengths = find_runs(shard_ids[order])
            yield pa.record_batch(
                {
                    "shard": shard_ids[order[starts]].astype(np.int32),
                    "doc_ids": binary_column(doc_ids[rows[order]], lengths),
                    "shingles": binary_column(shingles[order], lengths),
                }
            )

    sharded_df = map_batches(
        texts_df, assign_shards, "shard INT, doc_ids BINARY, shingles BINARY"
    ).repartitionById(num_shards, "shard")
    schema = "doc_id LONG, shingle LONG, frequency LONG"
    return map_batches(
        sharded_df,
        lambda batches: _ShingleCounter(common_broadcast.value).run(batches),
        schema,
    )


class _ShingleCounter:
    """Counts the shingles in one shard, buffering a bounded number of rows per shingle regardless of frequency."""

    def __init__(self, common_shingles: _CommonShingles) -> None:
        self._common = common_shingles
        self._saturated = np.zeros(0, np.int64)
        # Buffered arrays of shape (2, n): document ids in row 0, shingles in row 1.
        self._held = [np.zeros((2, 0), np.int64)]

    def run(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield ``doc_id, shingle, frequency`` for the shingles that are common or occur more than once."""
        rows_since_flush = 0
        for batch in batches:
            self._held.append(
                np.stack(
                    [
                        flat_values(batch[name], np.int64)[0]
                        for name in ("doc_ids", "shingles")
                    ]
                )
            )
            rows_since_flush += self._held[-1].shape[1]
            if rows_since_flush > 2 * SHINGLES_PER_SHARD:
                yield self._release(MAX_FREQUENCY)
                rows_since_flush = 0
        yield self._release(2)

    def _release(self, min_frequency: int) -> pa.RecordBatch:
        buffered = np.concatenate(self._held, axis=1)
        self._held.clear()
        doc_ids, shingles = buffered = buffered.take(np.argsort(buffered[1]), axis=1)
        starts, counts = find_runs(shingles)
        frequencies = self._frequencies(shingles[starts], counts)
        is_frequent = frequencies >= min_frequency
        emit_mask = np.repeat(is_frequent, counts)
        self._held.append(buffered.compress(~emit_mask, axis=1))
        frequency = np.repeat(frequencies[is_frequent], counts[is_frequent])
        return pa.record_batch(
            {
                "doc_id": doc_ids[emit_mask],
                "shingle": shingles[emit_mask],
                "frequency": frequency,
            }
        )

    def _frequencies(self, shingles: np.ndarray, counts: np.ndarray) -> np.ndarray:
        self._saturated = np.union1d(self._saturated, shingles[counts >= MAX_FREQUENCY])
        frequencies = self._common.counts(shingles)
        np.copyto(
            frequencies,
            MAX_FREQUENCY,
            where=(frequencies == 0) & np.isin(shingles, self._saturated),
        )
        np.copyto(frequencies, counts, where=frequencies == 0)
        return frequencies
