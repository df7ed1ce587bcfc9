"""Exact deduplication with an extendible hash index on shared storage, implemented entirely in Spark SQL.

Each text is keyed by its hash. The leading bits of the key select a directory slot, which points to a
bucket. A bucket that would overflow is split on the next bit, and the directory doubles whenever a
local depth would exceed the global depth. Each task owns a contiguous range of buckets. It compares
texts that share a key byte by byte, merges duplicates into one entry and chains the distinct texts,
so a hash collision never produces a false duplicate.

An index folder holds ``index.json``, which records the current generation and its directory, and one
folder of entries per generation. A write becomes visible only once ``index.json`` is replaced.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    floor,
    inline,
    isnotnull,
    max_by,
    octet_length,
    row_number,
    sequence,
    sha2,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    struct,
    to_json,
    when,
    xxhash64,
)

from waybill.llm.expressions import nested_literal, null_to_empty
from waybill.llm.storage import materialize, estimate_task_count
from waybill.operators import sizing
from waybill.operators.frames import union_all
from waybill.operators.salted_join import salted_join
from waybill.sources.folder import Folder

KEY_BITS = 63
# Caps the directory at about a million slots. Buckets at this depth grow past their capacity instead of splitting.
MAX_DEPTH = 20
OWNER_BYTES = 32 * 2**20
# Estimated overhead per entry, excluding its text.
_ENTRY_BYTES = 100
_ENTRY_SCHEMA = """bucket INT, key LONG, text STRING, keep_id LONG, group_size LONG,
    link INT, chain_length LONG, text_sha256 STRING"""


@dataclass(frozen=True)
class BucketDirectory:
    """The local depth of every bucket, in key order. A bucket of depth ``d`` covers ``1 / 2**d`` of the key space."""

    local_depths: Sequence[int] = (0,)

    @property
    def depth(self) -> int:
        """The global depth: the number of key bits used to select a slot."""
        return max(self.local_depths)

    def first_slots(self, depth: int) -> list[int]:
        """Return the first slot of each bucket in a directory of ``depth`` bits, followed by the slot count."""
        return list(
            accumulate(
                (2 ** (depth - local_depth) for local_depth in self.local_depths),
                initial=0,
            )
        )

    def split(self, range_sizes: Sequence[int], capacity: int) -> BucketDirectory:
        """Split buckets until each fits ``capacity`` or has depth ``n``, given the bytes in ``2**n`` equal key ranges.

        Splitting a bucket at the global depth doubles the directory.
        """
        max_depth = len(range_sizes).bit_length() - 1
        prefix_sums = list(accumulate(range_sizes, initial=0))
        directory = self
        while True:
            bounds = directory.first_slots(max_depth)
            depths = []
            for local_depth, start, end in zip(
                directory.local_depths, bounds, bounds[1:], strict=False
            ):
                exceeds_capacity = prefix_sums[end] - prefix_sums[start] > capacity
                depths += (
                    [local_depth + 1] * 2
                    if exceeds_capacity and local_depth < max_depth
                    else [local_depth]
                )
            if len(depths) == len(directory.local_depths):
                return directory
            directory = BucketDirectory(depths)

    def slots(self, spark: SparkSession) -> DataFrame:
        """Return every ``slot`` with the ``bucket`` that it points to."""
        bounds = nested_literal(self.first_slots(self.depth), "ARRAY<LONG>")
        bucket = col("id").cast("int")
        slot = explode(sequence(bounds[bucket], bounds[bucket + 1] - 1))
        return spark.range(len(self.local_depths), numPartitions=1).select(
            bucket.alias("bucket"), slot.alias("slot")
        )


class HashIndex:
    """An index of the distinct texts in a corpus, each with its occurrence count and retained document id.

    ``bucket_bytes`` is the bucket capacity. ``hash_bits`` is the key length and is ignored for an existing
    index; shorter keys make longer collision chains but do not affect results. Concurrent writers are not supported.
    """

    def __init__(
        self, folder: Folder, bucket_bytes: int = 2**20, hash_bits: int = KEY_BITS
    ) -> None:
        state = folder.read_json("index.json", {})
        self.folder = folder
        self.bucket_bytes = bucket_bytes
        self.hash_bits: int = state.get("hash_bits", hash_bits)
        self.directory = BucketDirectory(state.get("local_depths", [0]))
        self._generation: str | None = state.get("generation")

    def entries(self) -> DataFrame:
        """Return one row per distinct text. ``link`` is its position in its key's collision chain."""
        if self._generation is None:
            return self.folder.spark.range(0).select(
                inline(nested_literal([], f"ARRAY<STRUCT<{_ENTRY_SCHEMA}>>"))
            )
        return self.folder.spark.read.parquet((self.folder / self._generation).path)

    def add(self, documents: DataFrame, payload: Column | None = None) -> None:
        """Insert documents, split any overflowing buckets, and commit the result as a new generation.

        ``payload`` is an optional struct of document columns. Each entry stores the payload of its retained row.
        """
        payload_cols = [] if payload is None else [payload.alias("payload")]
        new_records = self._keyed(documents, *payload_cols).selectExpr(
            "*", "doc_id AS keep_id", "1L AS group_size"
        )
        existing_records = self.entries().drop(
            "bucket", "link", "chain_length", "text_sha256"
        )
        records = union_all([existing_records, new_records.drop("doc_id")])
        row_bytes = octet_length("text").cast("long") + _ENTRY_BYTES
        key_sizes = materialize(
            records.groupBy("key").agg(
                F.max(row_bytes).alias("held"), F.sum(row_bytes).alias("sent")
            )
        )
        total_bytes = key_sizes.agg(F.sum("sent")).first()[0] or 0

        directory = self.directory.split(
            self._cell_loads(key_sizes, total_bytes), self.bucket_bytes
        )
        bucket_count = len(directory.local_depths)
        partition_count = min(
            bucket_count,
            estimate_task_count(self.folder.spark, total_bytes, OWNER_BYTES),
        )
        routed = (
            self._with_hot_keys_folded(records, key_sizes, total_bytes)
            .withColumn("slot", _leading_bits(directory.depth))
            .join(broadcast(directory.slots(self.folder.spark)), "slot")
            .withColumn(
                "owner",
                floor(col("bucket").cast("long") * partition_count / bucket_count).cast(
                    "int"
                ),
            )
            .repartitionById(partition_count, "owner")
        )
        generation = f"entries-{uuid4().hex}"
        materialize(_chained(routed), self.folder / generation)
        state = {
            "generation": generation,
            "hash_bits": self.hash_bits,
            "local_depths": directory.local_depths,
        }
        self.folder.write_json("index.json", state)
        self.directory, self._generation = directory, generation

    def verdicts(self, documents: DataFrame) -> DataFrame:
        """Return ``doc_id, keep_id, group_size, kept, text_sha256`` for documents already in the index.

        A chain of length 1 means all texts with that key were found equal on insert, so joining on the
        key is enough. Texts are compared again only for keys with hash collisions.
        """
        keyed = self._keyed(documents)
        entries = self.entries()
        result_cols = ["keep_id", "group_size", "text_sha256"]
        collision_free = entries.filter("chain_length = 1").select("key", *result_cols)
        matches = salted_join(
            keyed.drop("text"), collision_free, "key", "doc_id"
        ).select("doc_id", *result_cols)
        collisions = entries.filter("chain_length > 1")
        if collision_count := collisions.count():
            colliding_docs = keyed.join(
                sizing.broadcast_if_few_rows(collisions.select("key"), collision_count),
                "key",
                "left_semi",
            )
            matches = matches.unionByName(
                colliding_docs.join(collisions, ["key", "text"]).select(
                    "doc_id", *result_cols
                )
            )
        return matches.selectExpr(
            "doc_id",
            "keep_id",
            "group_size",
            "doc_id <=> keep_id AS kept",
            "text_sha256",
        )

    def _keyed(self, documents: DataFrame, *extra_cols: Column) -> DataFrame:
        text = null_to_empty("text")
        key = shiftleft(
            shiftrightunsigned(xxhash64(text), 64 - self.hash_bits),
            KEY_BITS - self.hash_bits,
        )
        return documents.select(
            col("doc_id").cast("long"),
            text.alias("text"),
            key.alias("key"),
            *extra_cols,
        )

    def _cell_loads(self, key_sizes: DataFrame, total_bytes: int) -> list[int]:
        """Sum the stored bytes over key ranges a few times narrower than the expected buckets."""
        depth = min(
            MAX_DEPTH,
            max(
                self.directory.depth,
                (total_bytes // self.bucket_bytes).bit_length() + 2,
            ),
        )
        range_sizes = dict(
            key_sizes.groupBy(_leading_bits(depth)).agg(F.sum("held")).collect()
        )
        return [range_sizes.get(prefix, 0) for prefix in range(2**depth)]

    def _with_hot_keys_folded(
        self, records: DataFrame, key_sizes: DataFrame, total_bytes: int
    ) -> DataFrame:
        """Pre-aggregate heavily duplicated texts on the map side to avoid partition skew."""
        # Each hot key accounts for more than 1 / BROADCAST_ROWS of all bytes, which bounds the broadcast size.
        threshold = max(self.bucket_bytes, total_bytes // sizing.BROADCAST_ROWS)
        hot_keys = broadcast(
            key_sizes.filter(col("sent") - col("held") > threshold).select("key")
        )
        if hot_keys.isEmpty():
            return records
        return records.join(hot_keys, "key", "left_anti").unionByName(
            _aggregate_duplicates(records.join(hot_keys, "key", "left_semi"))
        )


def _leading_bits(count: int) -> Column:
    return shiftright("key", KEY_BITS - count)


def _aggregate_duplicates(records: DataFrame, *group_cols: str) -> DataFrame:
    agg_exprs = [
        F.max("keep_id").alias("keep_id"),
        F.sum("group_size").alias("group_size"),
    ]
    if "payload" in records.columns:
        # Break ties between equal ids on the payload's JSON, which is orderable for any payload type.
        agg_exprs.append(
            max_by("payload", struct("keep_id", to_json("payload"))).alias("payload")
        )
    return records.groupBy(*group_cols, "key", "text").agg(*agg_exprs)


def _chained(routed: DataFrame) -> DataFrame:
    """Deduplicate and chain collisions without another shuffle, leaving each partition sorted by bucket and key."""
    chain_window = Window.partitionBy("owner", "bucket", "key").orderBy("text")
    unbounded_window = chain_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    derived_cols = {
        "link": row_number().over(chain_window),
        "chain_length": F.count("*").over(unbounded_window),
        "text_sha256": sha2("text", 256),
    }
    return (
        _aggregate_duplicates(routed, "owner", "bucket")
        .withColumns(derived_cols)
        .drop("owner")
    )


def find_exact_duplicates(documents: DataFrame) -> DataFrame:
    """Return ``doc_id, keep_id, group_size, kept, text_sha256`` for every row.

    Texts are compared byte by byte, with null treated as empty. The largest ``doc_id`` in each duplicate
    group is kept, and a null id counts as the smallest. Repeated rows count as duplicates of each other
    and get the same result. Empty input gives empty output, and other columns are ignored.
    """
    index = HashIndex(Folder.scratch(documents.sparkSession))
    index.add(documents)
    return index.verdicts(documents)


def drop_exact_duplicates(documents: DataFrame) -> DataFrame:
    """Keep exactly one full row per distinct text: the one that :func:`find_exact_duplicates` marks as kept.

    Ties on text and id go to the row whose JSON sorts last. The other columns are stored in the index
    as a payload and read back from it, which avoids a join or a second shuffle.
    """
    index = HashIndex(Folder.scratch(documents.sparkSession))
    # The entry already stores the text, so the payload only needs a flag to distinguish null from empty.
    index.add(documents, payload=struct("*").withField("text", isnotnull("text")))
    row = col("payload").withField("text", when(col("payload.text"), col("text")))
    return index.entries().select(row.alias("row")).select("row.*")
