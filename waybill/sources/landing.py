"""Merge-on-read landing tables: raw rows upserted by key and partitioned by landing date.

Corrections affect almost every partition, so copy-on-write would rewrite the table on each load.
Instead, a merge appends the new rows plus a tombstone (in ``notes``) for each superseded row.
Neither is visible until both are written. Reads filter out tombstoned rows, incremental builds use
tombstones to detect changes, and :meth:`LandingTable.compact` periodically applies them to the data files.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat_ws, lit, md5, struct, when
from pyspark.sql.types import StructType

from waybill.functions.clock import utc_date
from waybill.operators.frames import union_all
from waybill.operators.selective_join import selective_join, sparse_join
from waybill.operators.sizing import broadcast_if_small
from waybill.session import reliable_checkpoint, run_concurrently
from waybill.sources.folder import Folder
from waybill.sources.loads import LoadBatch, LoadRange
from waybill.sources.table import ParquetTable, collect_distinct_dates

LANDING_DATE = "landing_date"

# Each row stores its own ID, the merge that wrote it and the load that last changed its content.
_MERGE_METADATA_SCHEMA = "row_id string, merge_id string, changed_by string"


@dataclass(frozen=True)
class LandingTable:
    """A raw table with one current row per key, each with a unique ``row_id``.

    Attributes:
        layer: Directory containing the table and its tombstones.
        name: Table name.
        schema: Table schema as a DDL string.
        key: Merge key.
        version: Version column; the highest value wins a merge. Tables without one hold master data,
            which is redelivered repeatedly, and use last-write-wins semantics.
        remembered: Columns copied from a superseded row to its tombstone for incremental builds.
        cluster_by: Sort order within each file.
    """

    layer: Folder
    name: str
    schema: str
    key: str
    version: str | None = None
    remembered: Sequence[str] = ()
    cluster_by: Sequence[str] = ()

    @property
    def versions(self) -> ParquetTable:
        """The underlying table of all row versions, including superseded ones."""
        generated_cols = {"row_id": self._row_id()}
        return ParquetTable(
            self.layer / self.name,
            LANDING_DATE,
            self.cluster_by,
            generated_cols,
            probes_layout=True,
        )

    @property
    def notes(self) -> ParquetTable:
        """Tombstones for superseded rows, partitioned by the date they were superseded."""
        return ParquetTable(self.layer / f"{self.name}_superseded", LANDING_DATE)

    def retained_from(self) -> date | None:
        """Return the earliest retained landing date, or None if retention has never been applied."""
        return self._recorded_day("retained_from")

    def retain_from(self, cutoff_date: date) -> None:
        """Exclude landing dates before ``cutoff_date`` from all reads. The cutoff never moves backward."""
        self._record(
            retained_from=max(
                cutoff_date, self.retained_from() or cutoff_date
            ).isoformat()
        )

    def newest_day(self) -> date | None:
        """Return the latest landing date, even if expired, or None if no rows have been loaded."""
        return self._recorded_day("newest_day")

    def read(self, dates: Collection[date] | None = None) -> DataFrame:
        """Return current rows with their ``landing_date``, optionally filtered by date. Empty before the first load."""
        return self._live(dates).drop("merge_id", "changed_by")

    def adopt(self, df: DataFrame) -> None:
        """Bootstrap the table from externally loaded rows, preserving their landing times and load IDs."""
        if self.versions.exists():
            raise FileExistsError(f"{self.name} already holds data")
        self.versions.overwrite(
            self._shaped(df.withColumn("changed_by", col("load_id")), "adopted")
        )
        self._record(newest_day=max(map(str, self.versions.days()), default=None))

    def merge(self, batch_df: DataFrame, load: LoadBatch) -> int:
        """Upsert a checkpointed batch with one row per key and return the number of rows written.

        The merge is marked as uncommitted before any write. Reads and compaction ignore its rows
        and tombstones until it commits, so an interrupted merge has no visible effect.
        """
        upserts_df, upsert_count, tombstones_df = self._contest(batch_df, load)
        if not upsert_count:
            return 0
        merge_id = uuid4().hex
        load_date = load.landed_at.date()
        output_df = upserts_df.withColumns(
            {"landed_at": lit(load.landed_at), "load_id": lit(load.load_id)}
        )
        write_tasks = [partial(self.versions.append, self._shaped(output_df, merge_id))]
        if tombstones_df is not None:
            metadata = {
                "superseded_by": lit(load.load_id),
                "noted_by": lit(merge_id),
                LANDING_DATE: lit(load_date),
            }
            write_tasks.append(
                partial(self.notes.append, tombstones_df.withColumns(metadata))
            )

        uncommitted = self._unfinished()
        prev_date = self._recorded_day("merged_on")
        self._record(unfinished=uncommitted | {merge_id: str(load_date)})
        run_concurrently(self.layer.spark, *write_tasks)
        self._record(
            unfinished=uncommitted,
            merged_on=str(load_date),
            newest_day=str(max(load_date, self.newest_day() or load_date)),
        )

        if not self.version and prev_date and tombstones_df is not None:
            # Compact the previous merge's partition so old master data snapshots don't accumulate.
            self._purge(
                {prev_date},
                note_days={load_date},
                kept_notes=col("stored_on") != prev_date,
            )
        return upsert_count

    def landed_by(self, loads: LoadRange) -> DataFrame:
        """Return the current rows written by the given loads."""
        return self.read(loads.days).filter(loads.includes("load_id"))

    def changed_by(self, loads: LoadRange) -> DataFrame:
        """Return the current rows inserted or updated by the given loads, excluding unchanged redeliveries."""
        return (
            self._live(loads.days)
            .filter(loads.includes("changed_by"))
            .drop("merge_id", "changed_by")
        )

    def superseded_by(self, loads: LoadRange) -> DataFrame:
        """Return the key and ``remembered`` columns of the rows superseded by the given loads."""
        if not self.notes.exists():
            return self._no_rows().select(self.key, *self.remembered)
        tombstones_df = self._unexpired(self._finished_notes(loads.days))
        return tombstones_df.filter(loads.includes("superseded_by")).select(
            self.key, *self.remembered
        )

    def compact(self, pending_loads: LoadRange = LoadRange()) -> int:
        """Purge superseded and uncommitted rows and return the number of partitions rewritten.

        Tombstones from ``pending_loads`` are retained because a build still needs to read them.
        """
        dates = set(map(date.fromisoformat, self._unfinished().values()))
        if self.notes.exists():
            dates.update(collect_distinct_dates(self._finished_notes(), "stored_on"))
        dates &= {
            day for day in self.versions.days() if day >= (self.retained_from() or day)
        }
        tombstone_filter = pending_loads.includes("superseded_by") & lit(
            bool(self.remembered)
        )
        self._purge(dates, self.notes.days(), tombstone_filter)
        # If the first tombstone write was interrupted, its files can't be rewritten and must stay marked uncommitted.
        if self.notes.exists() or not self.notes.days():
            self._record(unfinished={})
        return len(dates)

    def _contest(
        self, batch_df: DataFrame, load: LoadBatch
    ) -> tuple[DataFrame, int, DataFrame | None]:
        """Resolve key conflicts and return the rows to upsert, their count, and tombstones for any superseded rows."""
        batch_count = batch_df.count()
        load_id_col = lit(load.load_id)
        if not batch_count or not self.versions.exists():
            return batch_df.withColumn("changed_by", load_id_col), batch_count, None
        matched_df = self._stored_rivals(batch_df, batch_count)
        outcome_counts = dict(matched_df.groupBy("outcome").count().collect())
        if skipped_count := outcome_counts.pop("stands", 0):
            skipped_keys_df = matched_df.filter("outcome = 'stands'").select(self.key)
            batch_df = selective_join(
                batch_df, skipped_keys_df, [self.key], "left_anti", skipped_count
            )
        if unchanged_count := outcome_counts.get("served again"):
            unchanged_df = matched_df.filter("outcome = 'served again'").select(
                self.key, "changed_by"
            )
            batch_df = selective_join(
                batch_df, unchanged_df, [self.key], "left", unchanged_count
            )
        upserts_df = batch_df.withColumn(
            "changed_by",
            coalesce("changed_by", load_id_col) if unchanged_count else load_id_col,
        )
        tombstones_df = matched_df.filter("outcome != 'stands'").drop(
            "outcome", "changed_by"
        )
        return (
            upserts_df,
            batch_count - skipped_count,
            tombstones_df if outcome_counts else None,
        )

    def _stored_rivals(self, batch_df: DataFrame, batch_count: int) -> DataFrame:
        """Checkpoint and return the current rows whose keys match the batch, with each row's merge ``outcome``."""
        if self.version:
            # Wrap the version in a struct so that null compares as the lowest value.
            comparison_col = struct(self.version)
            outcome = when(col("offered") > comparison_col, "replaced").otherwise(
                "stands"
            )
        else:
            columns = StructType.fromDDL(self.schema).names
            comparison_col = struct(
                *[
                    name
                    for name in columns
                    if name not in (self.key, "landed_at", "load_id")
                ]
            )
            outcome = when(col("offered") == comparison_col, "served again").otherwise(
                "replaced"
            )
        incoming_df = batch_df.select(self.key, comparison_col.alias("offered"))
        matched_dfs = sparse_join(self._live(), incoming_df, [self.key], batch_count)
        stored_on = col(LANDING_DATE).alias("stored_on")
        output_cols = (
            self.key,
            "merge_id",
            "changed_by",
            *self.remembered,
            stored_on,
            outcome.alias("outcome"),
        )
        return union_all(
            reliable_checkpoint(df.select(*output_cols)) for df in matched_dfs
        )

    def _purge(
        self, dates: Collection[date], note_days: Collection[date], kept_notes: Column
    ) -> None:
        """Rewrite partitions with only current rows. Tombstones are pruned last so superseded rows never reappear."""
        if dates:
            self.versions.replace_days(self._live(dates), dates)
        if self.notes.exists():
            self.notes.replace_days(
                self._finished_notes(note_days).filter(kept_notes), note_days
            )

    def _live(self, dates: Collection[date] | None = None) -> DataFrame:
        if not self.versions.exists():
            return self._no_rows()
        df = self._unexpired(
            self.versions.read() if dates is None else self.versions.read_days(dates)
        )
        if uncommitted := self._unfinished():
            df = df.filter(~col("merge_id").isin(*uncommitted))
        if not self.notes.exists():
            return df
        tombstones_df = broadcast_if_small(
            self._finished_notes().select(self.key, "merge_id")
        )
        return df.join(tombstones_df, tombstones_df.columns, "left_anti").select(
            *df.columns
        )

    def _finished_notes(self, dates: Collection[date] | None = None) -> DataFrame:
        tombstones_df = (
            self.notes.read() if dates is None else self.notes.read_days(dates)
        )
        return tombstones_df.filter(~col("noted_by").isin(list(self._unfinished())))

    def _unexpired(self, df: DataFrame) -> DataFrame:
        cutoff_date = self.retained_from()
        return df.filter(col(LANDING_DATE) >= cutoff_date) if cutoff_date else df

    def _row_id(self) -> Column:
        return md5(concat_ws("|", "merge_id", "load_id", self.key))

    def _shaped(self, df: DataFrame, merge_id: str) -> DataFrame:
        with_ids_df = df.withColumn("merge_id", lit(merge_id)).withColumn(
            "row_id", self._row_id()
        )
        conformed_df = with_ids_df.to(
            StructType.fromDDL(f"{self.schema}, {_MERGE_METADATA_SCHEMA}")
        )
        return conformed_df.withColumn(LANDING_DATE, utc_date("landed_at"))

    def _no_rows(self) -> DataFrame:
        schema_ddl = f"{self.schema}, {_MERGE_METADATA_SCHEMA}, {LANDING_DATE} date"
        return (
            self.layer.spark.range(0)
            .selectExpr(f"inline(cast(NULL AS array<struct<{schema_ddl}>>))")
            .limit(0)
        )

    def _state(self) -> dict:
        return self.layer.read_json(f"{self.name}.json", {})

    def _record(self, **updates: object) -> None:
        self.layer.write_json(f"{self.name}.json", self._state() | updates)

    def _recorded_day(self, state_key: str) -> date | None:
        iso_date = self._state().get(state_key)
        return date.fromisoformat(iso_date) if iso_date else None

    def _unfinished(self) -> dict[str, str]:
        """Return a mapping of uncommitted merge IDs to their landing dates."""
        return self._state().get("unfinished", {})
