"""Load batches and persistent tracking of loads that a build has not yet processed."""

from __future__ import annotations

import re
from dataclasses import dataclass
from datetime import UTC, date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import col, lit

from waybill.sources.folder import Folder


@dataclass(frozen=True)
class LoadBatch:
    """An ingestion batch whose ID and landing time are stable across retries."""

    load_id: str
    landed_at: datetime

    @classmethod
    def after(cls, latest_id: str, landed_at: datetime) -> LoadBatch:
        """Create a load whose ID sorts after ``latest_id``, using its landing time or else a sequence suffix."""
        landed_at = landed_at.astimezone(UTC)
        load_id = f"L{landed_at:%Y%m%d%H%M%S%f}"
        if load_id <= latest_id:
            base_id, sequence = re.fullmatch(
                r"(.*?)(?:\+(\d{12}))?", latest_id, re.DOTALL
            ).groups("0")
            load_id = f"{base_id}+{int(sequence) + 1:012}"
        return cls(load_id, landed_at)

    @classmethod
    def from_json(cls, data: dict) -> LoadBatch:
        """Deserialize a load from the output of :meth:`to_json`."""
        return cls(data["load_id"], datetime.fromisoformat(data["landed_at"]))

    def to_json(self) -> dict:
        """Return the load as a JSON-serializable dict."""
        return {"load_id": self.load_id, "landed_at": self.landed_at.isoformat()}


@dataclass(frozen=True)
class LoadRange:
    """An inclusive range of load IDs and their landing dates. An empty range is falsy."""

    first_id: str = ""
    last_id: str = ""
    days: frozenset[date] = frozenset()

    def __bool__(self) -> bool:
        return bool(self.days)

    @classmethod
    def of(cls, load: LoadBatch) -> LoadRange:
        """Return a range containing a single load."""
        return cls().including(load)

    def including(self, load: LoadBatch) -> LoadRange:
        """Return a new range extended to include ``load``."""
        first_id = min(self.first_id or load.load_id, load.load_id)
        return LoadRange(
            first_id,
            max(self.last_id, load.load_id),
            self.days | {load.landed_at.date()},
        )

    def includes(self, load_id_col: str) -> Column:
        """Return a predicate that checks whether ``load_id_col`` falls within this range."""
        return col(load_id_col).between(self.first_id, self.last_id) & lit(bool(self))


@dataclass(frozen=True)
class PendingLoads:
    """Loads awaiting downstream processing, persisted as a single range regardless of their number."""

    folder: Folder
    document: str

    def loads(self) -> LoadRange:
        """Return the range of pending loads."""
        state = self.folder.read_json(self.document)
        if not state:
            return LoadRange()
        return LoadRange(
            state["first_id"],
            state["last_id"],
            frozenset(map(date.fromisoformat, state["days"])),
        )

    def add(self, load: LoadBatch) -> None:
        """Mark a load as pending."""
        pending = self.loads().including(load)
        self.folder.write_json(
            self.document, vars(pending) | {"days": sorted(map(str, pending.days))}
        )

    def settle(self, processed: LoadRange) -> None:
        """Clear the pending loads unless more were added since ``processed`` was read. Reprocessing is idempotent."""
        if processed and processed == self.loads():
            self.folder.write_json(self.document, None)
