"""Storage layout of the data lake.

Under ``<root>/<environment>``::

    raw/         landing tables, partitioned by landing date
    archive/     expired raw partitions, if archived
    seeds/       the business step lookup
    core/        dimensions and facts
    marts/       the scorecard and other aggregates
    live/        tables maintained by streaming jobs
    restricted/  recipient PII
    audit/       run records, data quality results and rejected master records
    exports/     published scorecard versions
    state/       feed cursor, pending loads and stream checkpoints

A lake supports one writer at a time. Only streams that write exclusively to ``live/`` may run concurrently.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, datetime
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.operators.frames import union_all
from waybill.session import run_concurrently
from waybill.settings import DEFAULT_SETTINGS, Settings
from waybill.sources import schemas
from waybill.sources.folder import Folder
from waybill.sources.inputs import InputTables
from waybill.sources.landing import LandingTable
from waybill.sources.loads import LoadBatch, PendingLoads
from waybill.sources.table import ParquetTable

TRACKING_TABLES = ("scan_events", "scan_quarantine", "parcels", "locations")

_CURSOR_FILE = "scan_feed_cursor.json"
_LATEST_LOAD_FILE = "newest_load.json"


def get_max_offset(scan_events_df: DataFrame, scan_quarantine_df: DataFrame) -> int:
    """Return the maximum feed offset across both landing tables, or 0 if there is none."""
    offsets_df = scan_events_df.select("feed_offset").union(
        scan_quarantine_df.select("feed_offset")
    )
    return offsets_df.agg(F.max("feed_offset")).first()[0] or 0


class Lake:
    """Tables and state for one environment. The constructor rejects unsafe settings."""

    def __init__(self, root: Folder, settings: Settings = DEFAULT_SETTINGS) -> None:
        settings.require_safe()
        self.spark = root.spark
        self.root = root
        self.settings = settings
        self.folder = root / settings.environment
        self.state = self.folder / "state"
        self.pending = PendingLoads(self.state, "pending_loads.json")
        self.biz_steps = ParquetTable(self.folder / "seeds" / "biz_steps")

        make_table = partial(LandingTable, self.folder / "raw")
        self.scan_events = make_table(
            "scan_events",
            schemas.SCAN_EVENTS,
            key="event_id",
            version="feed_offset",
            remembered=("parcel_id", "event_time"),
            cluster_by=("event_time",),
        )
        self.scan_quarantine = make_table(
            "scan_quarantine",
            schemas.SCAN_QUARANTINE,
            key="quarantine_key",
            version="feed_offset",
        )
        self.parcels = make_table("parcels", schemas.PARCELS, key="parcel_id")
        self.locations = make_table("locations", schemas.LOCATIONS, key="gln")
        self.product_events = make_table(
            "product_events",
            schemas.PRODUCT_EVENTS,
            key="event_id",
            version="event_time",
        )
        self.product_quarantine = make_table(
            "product_quarantine",
            schemas.PRODUCT_QUARANTINE,
            key="quarantine_key",
            version="event_time",
        )

    @classmethod
    def scratch(
        cls, spark: SparkSession, settings: Settings = DEFAULT_SETTINGS
    ) -> Lake:
        """Create an empty temporary lake under ``spark.checkpoint.dir``."""
        return cls(Folder.scratch(spark), settings)

    @classmethod
    def scratch_copy(
        cls, inputs: InputTables, table_names: Sequence[str] = TRACKING_TABLES
    ) -> Lake:
        """Create a temporary lake initialized with copies of the given landing tables."""
        lake = cls.scratch(inputs.spark)
        lake.adopt(inputs, table_names)
        return lake

    def landing_tables(self) -> list[LandingTable]:
        """List the landing tables that exist in storage."""
        tables = (
            table for table in vars(self).values() if isinstance(table, LandingTable)
        )
        return [table for table in tables if table.versions.exists()]

    def adopt(
        self, inputs: InputTables, table_names: Sequence[str] = TRACKING_TABLES
    ) -> None:
        """Bootstrap the lake from externally loaded landing tables. The feed resumes from their maximum offset."""
        copy_tasks = [
            partial(getattr(self, name).adopt, getattr(inputs, name))
            for name in table_names
        ]
        load_ids_df = union_all(
            getattr(inputs, name).select("load_id") for name in table_names
        )

        def initialize_feed_state() -> None:
            self.state.write_json(
                _LATEST_LOAD_FILE, load_ids_df.agg(F.max("load_id")).first()[0] or ""
            )
            if "scan_events" in table_names or "scan_quarantine" in table_names:
                self.commit_cursor(
                    get_max_offset(inputs.scan_events, inputs.scan_quarantine)
                )

        run_concurrently(self.spark, *copy_tasks, initialize_feed_state)

    def compact(self) -> dict[str, int]:
        """Purge superseded rows from all landing tables and return the number of partitions rewritten per table."""
        tables = self.landing_tables()
        pending_loads = self.pending.loads()
        partition_counts = run_concurrently(
            self.spark, *[partial(table.compact, pending_loads) for table in tables]
        )
        return {
            table.name: count
            for table, count in zip(tables, partition_counts, strict=True)
        }

    def cursor(self) -> int:
        """Return the last committed scan feed offset."""
        return self.state.read_json(_CURSOR_FILE, {"offset": 0})["offset"]

    def commit_cursor(self, offset: int) -> None:
        """Commit ``offset`` and clear the in-progress load. Call only after all rows up to that offset are written."""
        self.state.write_json(_CURSOR_FILE, {"offset": offset})

    def open_load(self) -> tuple[LoadBatch, int] | None:
        """Return the uncommitted scan feed load and its end offset, or None if there is none."""
        cursor_state = self.state.read_json(_CURSOR_FILE, {})
        return (
            (LoadBatch.from_json(cursor_state), cursor_state["through"])
            if "through" in cursor_state
            else None
        )

    def hold_open(self, load: LoadBatch, end_offset: int) -> None:
        """Persist a load and its offset range, from the cursor to ``end_offset``, so a retry can resume it."""
        self.state.write_json(
            _CURSOR_FILE,
            {"offset": self.cursor(), "through": end_offset, **load.to_json()},
        )

    def begin_load(
        self, landed_at: datetime | None = None, resumed: LoadBatch | None = None
    ) -> LoadBatch:
        """Return a new or ``resumed`` load, marking it as pending for the next build before any data is written."""
        load = resumed or LoadBatch.after(
            self.state.read_json(_LATEST_LOAD_FILE, ""), landed_at or datetime.now(UTC)
        )
        if not resumed:
            self.state.write_json(_LATEST_LOAD_FILE, load.load_id)
        self.pending.add(load)
        return load


def _landing_table_property(table_name: str) -> cached_property[DataFrame]:
    return cached_property(lambda self: getattr(self.lake, table_name).read())


class LandedTables:
    """A lake's landing tables and business step lookup, each read as of its first access."""

    scan_events = _landing_table_property("scan_events")
    scan_quarantine = _landing_table_property("scan_quarantine")
    parcels = _landing_table_property("parcels")
    locations = _landing_table_property("locations")
    biz_steps = _landing_table_property("biz_steps")

    def __init__(self, lake: Lake) -> None:
        self.spark = lake.spark
        self.lake = lake
