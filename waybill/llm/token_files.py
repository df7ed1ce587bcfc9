"""Training token ids, stored as Re-Pair grammars with random access by document or span.

A store is a folder with two Parquet tables:

``shards``
    One row per contiguous range of whole documents, in ascending ``doc_id`` order: the document ids and
    lengths, and the grammar of their tokens (alphabet, rules, expansion lengths and final sequence).
    Each is an array of little-endian integers, split into byte planes so that the zero high bytes
    compress well. ``part`` is the writing task's partition id, ``offset`` the shard's token offset within it.
``parts``
    The number of tokens before each part. It is written last, so a store without it is incomplete.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from waybill.llm.batches import (
    binary_column,
    map_batches,
    run_offsets,
    chunk_text_batches,
)
from waybill.llm.byte_level import text_encoder
from waybill.llm.pair_grammar import Grammar, compress
from waybill.llm.segments import ID
from waybill.llm.storage import materialize
from waybill.operators import sizing
from waybill.operators.ordered import with_running_totals
from waybill.sources.folder import Folder

_SHARD_SCHEMA = """part LONG, offset LONG, n_tokens LONG, first_doc_id LONG, last_doc_id LONG, doc_ids BINARY,
    doc_lengths BINARY, alphabet BINARY, rules BINARY, expansion_lengths BINARY, sequence BINARY"""
# The tokenizers library uses several hundred bytes of memory per segment in a batch.
_SEGMENTS_PER_CALL = 4096


class TokenStore:
    """Stores a corpus's token ids in a folder on shared storage."""

    def __init__(self, folder: Folder) -> None:
        self.folder = folder

    @classmethod
    def write(
        cls, documents_df: DataFrame, folder: Folder, tokenizer: bytes, end_id: int
    ) -> TokenStore:
        """Encode each text using the contents of a ``tokenizer.json``, append ``end_id`` and write the token ids.

        A null or empty text is encoded as just ``end_id``, and a text is never split across shards.
        Rows with duplicate ``doc_id`` values are all stored, ordered by text. Rows with a null ``doc_id``
        cannot be ordered and are dropped. Empty input produces an empty store, and other columns are ignored.
        An existing store is never overwritten.
        """
        sorted_df = (
            documents_df.selectExpr("CAST(doc_id AS LONG)", "text")
            .filter("doc_id IS NOT NULL")
            .repartitionByRange("doc_id")
            .sortWithinPartitions("doc_id", "text")
        )
        shards_df = materialize(
            map_batches(
                sorted_df, partial(_write_shards, tokenizer, end_id), _SHARD_SCHEMA
            ),
            folder / "shards",
        )
        part_sizes_df = materialize(
            shards_df.groupBy("part").agg(F.sum("n_tokens").alias("tokens"))
        )
        running_totals_df = with_running_totals(part_sizes_df, [], ["part"], ["tokens"])
        materialize(
            running_totals_df.selectExpr(
                "part", "tokens_running - tokens AS part_start"
            ),
            folder / "parts",
        )
        return cls(folder)

    def shards(self) -> DataFrame:
        """Return the stored shards, each with its global token offset in ``start``."""
        reader = self.folder.spark.read
        parts_df = reader.schema("part LONG, part_start LONG").parquet(
            (self.folder / "parts").path
        )
        shards_df = reader.schema(_SHARD_SCHEMA).parquet((self.folder / "shards").path)
        return shards_df.join(sizing.broadcast_if_small(parts_df), "part").withColumn(
            "start", expr("part_start + offset")
        )

    def documents(
        self, first_id: int = -(2**63), last_id: int = 2**63 - 1
    ) -> DataFrame:
        """Return ``doc_id, start, n_tokens, ids`` for all documents, or for those in an inclusive id range.

        ``ids`` holds packed little-endian unsigned 32-bit integers. Only the requested documents are decompressed.
        """
        shards_df = self.shards().filter(
            (col("last_doc_id") >= first_id) & (col("first_doc_id") <= last_id)
        )
        schema = "doc_id LONG, start LONG, n_tokens LONG, ids BINARY"
        return map_batches(
            shards_df, partial(_read_documents, first_id, last_id), schema
        )

    def span(self, start: int, stop: int) -> DataFrame:
        """Return the tokens in ``[start, stop)`` as ``start, ids``, with one row per overlapping shard."""
        overlaps = (col("start") < stop) & (col("start") + col("n_tokens") > start)
        return map_batches(
            self.shards().filter(overlaps),
            partial(_read_span, start, stop),
            "start LONG, ids BINARY",
        )


def _to_byte_planes(values: np.ndarray, dtype: str = "<i4") -> bytes:
    return values.astype(dtype).reshape(-1, 1).view(np.uint8).T.tobytes()


def _from_byte_planes(content: bytes, dtype: str = "<i4") -> np.ndarray:
    planes = np.frombuffer(content, np.uint8).reshape(np.dtype(dtype).itemsize, -1)
    return np.stack(planes, axis=1).ravel().view(dtype)


def _write_shards(
    tokenizer: bytes, end_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    offset = 0
    for chunk in chunk_text_batches(batches):
        ids, counts = text_encoder(tokenizer)(chunk["text"])
        ids = np.insert(ids, np.cumsum(counts), end_id)
        grammar, doc_ids = compress(ids), chunk["doc_id"].to_numpy()
        shard = {
            "part": TaskContext.get().partitionId(),
            "offset": offset,
            "n_tokens": len(ids),
            "first_doc_id": doc_ids[0],
            "last_doc_id": doc_ids[-1],
            "doc_ids": _to_byte_planes(doc_ids, "<i8"),
            "doc_lengths": _to_byte_planes(counts + 1),
        }
        yield pa.RecordBatch.from_pylist(
            [
                shard
                | {
                    name: _to_byte_planes(values)
                    for name, values in vars(grammar).items()
                }
            ]
        )
        offset += len(ids)


def _deserialize_shards(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[dict, Grammar]]:
    for batch in batches:
        for row in range(len(batch)):
            (shard,) = batch.slice(row, 1).to_pylist()
            alphabet = _from_byte_planes(shard["alphabet"], ID)
            rules = _from_byte_planes(shard["rules"]).reshape(-1, 2)
            lengths = _from_byte_planes(shard["expansion_lengths"])
            sequence = _from_byte_planes(shard["sequence"])
            yield shard, Grammar(alphabet, rules, lengths, sequence)


def _read_documents(
    first_id: int, last_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for shard, grammar in _deserialize_shards(batches):
        doc_ids = _from_byte_planes(shard["doc_ids"], "<i8")
        offsets = run_offsets(_from_byte_planes(shard["doc_lengths"]))
        start_index = np.searchsorted(doc_ids, first_id)
        end_index = np.searchsorted(doc_ids, last_id, "right")
        counts = np.diff(offsets[start_index : end_index + 1])
        ids = binary_column(
            grammar.expand(offsets[start_index], offsets[end_index]), counts
        )
        starts = shard["start"] + offsets[start_index:end_index]
        yield pa.record_batch(
            {
                "doc_id": doc_ids[start_index:end_index],
                "start": starts,
                "n_tokens": counts,
                "ids": ids,
            }
        )


def _read_span(
    start: int, stop: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for shard, grammar in _deserialize_shards(batches):
        overlap_start = max(start, shard["start"])
        ids = grammar.expand(overlap_start - shard["start"], stop - shard["start"])
        yield pa.RecordBatch.from_pylist(
            [{"start": overlap_start, "ids": ids.tobytes()}]
        )
