"""A merge-on-read table for streaming upserts, with write cost proportional to the changes.

Late scans affect weeks of stored rows in every batch, so rewriting the affected partitions each time
would cost far more than the batch itself. Instead, each batch writes only its changed rows to the
next slot of a ring buffer. A slot's rows are compacted into the main table before the slot is reused.
Reads return the latest version of each key.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from waybill.operators.latest import latest_per_key
from waybill.operators.selective_join import selective_join
from waybill.session import reliable_checkpoint
from waybill.sources.folder import Folder
from waybill.sources.table import ParquetTable, collect_distinct_dates

_BATCH_ID_COLUMN = "batch_id"


@dataclass(frozen=True)
class StreamingUpsertTable:
    """A table with one row per key, written by a single stream that calls :meth:`upsert` in every batch.

    Attributes:
        folder: Root directory of the table.
        keys: Non-null columns that uniquely identify a row.
        day: Date column that partitions the main table. Its value must never change for a key.
        fold_every: Compaction interval, in batches. It must stay the same for the life of the table.
    """

    folder: Folder
    keys: Sequence[str]
    day: str
    fold_every: int

    def upsert(self, updates: DataFrame, batch_id: int) -> None:
        """Write a batch's new and changed rows. A replayed batch overwrites its previous attempt."""
        self._slot_of(batch_id).overwrite(
            updates.withColumn(_BATCH_ID_COLUMN, lit(batch_id).cast("bigint"))
        )
        to_compact = (
            self._recent(without=batch_id) if batch_id % self.fold_every == 0 else None
        )
        if to_compact is not None:
            compacted = reliable_checkpoint(self._newest(to_compact))
            self._main.replace_keys(
                compacted,
                compacted.select(*self.keys),
                collect_distinct_dates(compacted, self.day),
            )

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        recent = self._recent()
        if recent is None:
            raise FileNotFoundError(f"no batch has been written to {self.folder.path}")
        current = self._newest(recent)
        if self._main.exists():
            unchanged = selective_join(
                self._main.read(), recent.select(*self.keys), self.keys, "left_anti"
            )
            current = current.unionByName(unchanged)
        return current.drop(_BATCH_ID_COLUMN)

    def before(
        self, batch_id: int, lookup_df: DataFrame, join_keys: Sequence[str]
    ) -> DataFrame:
        """Return the pre-batch state of the rows that match the checkpointed ``lookup_df`` on ``join_keys``.

        The result is the same across retries of the batch, so deltas can safely be applied to it.
        If ``join_keys`` includes the partition column, non-matching partitions are pruned.
        """
        is_prunable = self.day in join_keys and self._main.exists()
        versions = self.versions_before(
            batch_id,
            collect_distinct_dates(lookup_df, self.day) if is_prunable else None,
        )
        if versions is None:
            return lookup_df.limit(0)
        return self._newest(
            selective_join(
                versions, lookup_df.select(*join_keys), join_keys, "left_semi"
            )
        ).select(*lookup_df.columns)

    def versions_before(
        self, batch_id: int, partition_dates: Collection[date] | None = None
    ) -> DataFrame | None:
        """Return the rows stored before a batch, including superseded versions, or None if it is the first.

        If ``partition_dates`` is given, only those partitions of the main table are read.
        """
        recent = self._recent(without=batch_id)
        if recent is None or not self._main.exists():
            return recent
        return recent.unionByName(
            self._main.read()
            if partition_dates is None
            else self._main.read_days(partition_dates)
        )

    def days(self) -> list[date]:
        """List the partition dates of the compacted main table."""
        return self._main.days()

    @property
    def _main(self) -> ParquetTable:
        return ParquetTable(self.folder / "main", self.day)

    def _slot_of(self, batch_id: int) -> ParquetTable:
        return ParquetTable(
            self.folder / "recent" / str(batch_id % (self.fold_every + 1))
        )

    def _recent(self, without: int | None = None) -> DataFrame | None:
        """Read the ring buffer, excluding the slot of batch ``without``. Return None if there are no slots to read."""
        buffer_folder = self.folder / "recent"
        excluded_slot = None if without is None else self._slot_of(without)
        slots = [
            slot
            for name in buffer_folder.names()
            if (slot := ParquetTable(buffer_folder / name)) != excluded_slot
            and slot.exists()
        ]
        if not slots:
            return None
        return self.folder.spark.read.schema(slots[0].schema()).parquet(
            *[slot.folder.path for slot in slots]
        )

    def _newest(self, versions: DataFrame) -> DataFrame:
        return latest_per_key(versions, self.keys, [_BATCH_ID_COLUMN])
