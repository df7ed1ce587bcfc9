"""Parquet tables, optionally partitioned by a date column."""

from __future__ import annotations

from collections.abc import Collection, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from waybill.operators import sizing
from waybill.operators.selective_join import key_hash, selective_join
from waybill.session import (
    reliable_checkpoint,
    is_local,
    session_defaults,
    get_storage_defaults,
)
from waybill.sources.folder import Folder

_SCHEMA_FILE = "_schema.json"
# Enough shuffle partitions for most dates to get their own, so splitting a skewed date doesn't split others.
_DATE_PARTITIONS = 512
# Tables in local mode are small enough that Spark's default partition sizes would leave most cores idle.
_LOCAL_WRITE_DEFAULTS = {
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4m",
    "spark.sql.files.maxPartitionBytes": "32m",
}
# Use smaller input splits because sorting rows takes several times their compressed size in task memory.
_REWRITE_DEFAULTS = {"spark.sql.files.maxPartitionBytes": "32m"}


@dataclass(frozen=True)
class SchemaChange:
    """Column differences between a table's stored schema and a new schema."""

    added: tuple[str, ...] = ()
    removed: tuple[str, ...] = ()
    retyped: tuple[str, ...] = ()

    @classmethod
    def between(cls, current: StructType, target: StructType) -> SchemaChange:
        """Compare two schemas by column name and type."""
        old, new = (
            {column.name: column.dataType.simpleString() for column in schema}
            for schema in (current, target)
        )
        return cls(
            added=tuple(name for name in new if name not in old),
            removed=tuple(name for name in old if name not in new),
            retyped=tuple(
                name for name in new if name in old and old[name] != new[name]
            ),
        )


def collect_distinct_dates(df: DataFrame, date_col: str) -> list[date]:
    """Return the sorted distinct dates in a column. Dates have low cardinality, so collecting them is safe."""
    return sorted(row[0] for row in df.select(date_col).distinct().collect())


def _union_with_existing(df: DataFrame, existing_df: DataFrame) -> DataFrame:
    return df.unionByName(existing_df, allowMissingColumns=True).select(*df.columns)


@dataclass(frozen=True)
class ParquetTable:
    """A directory of Parquet files with a stored schema that includes column descriptions and tags.

    The schema is written after the data, so a table whose first write was interrupted is treated as nonexistent.

    Attributes:
        folder: Table directory.
        day: Non-null date column to partition by.
        cluster_by: Sort order within each file, which lets filters skip row groups.
        generated: Large columns derived from other columns. They are computed last on write,
            so they are never shuffled and are only sorted if listed in ``cluster_by``.
        probes_layout: Whether to check the row distribution before writing and skip the shuffle if each task
            already has enough rows for each of its dates. Use for inputs that are cheap to read twice.
    """

    folder: Folder
    day: str | None = None
    cluster_by: Sequence[str] = ()
    generated: Mapping[str, Column] = field(default_factory=dict, compare=False)
    probes_layout: bool = False

    def exists(self) -> bool:
        """Return whether at least one write to the table has completed."""
        return (self.folder / _SCHEMA_FILE).exists()

    def schema(self) -> StructType:
        """Return the stored schema."""
        schema_json = self.folder.read_json(_SCHEMA_FILE)
        if schema_json is None:
            raise FileNotFoundError(f"no table has been written to {self.folder.path}")
        return StructType.fromJson(schema_json)

    def read(self) -> DataFrame:
        """Read the table's current contents. Columns missing from older files are read as null."""
        return self._read([self.folder])

    def read_days(self, dates: Collection[date]) -> DataFrame:
        """Read the given date partitions without listing files in other partitions."""
        return self._read([self.day_folder(day) for day in self.days() if day in dates])

    def days(self) -> list[date]:
        """List the dates that have a partition directory."""
        prefix = f"{self.day}="
        return [
            date.fromisoformat(name[len(prefix) :])
            for name in self.folder.names()
            if name.startswith(prefix)
        ]

    def day_folder(self, partition_date: date) -> Folder:
        """Return the partition directory for a date."""
        return self.folder / f"{self.day}={partition_date.isoformat()}"

    def create(self, df: DataFrame) -> None:
        """Create the table, failing if the path already exists."""
        self._write(df, "errorifexists")

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the entire table. ``df`` must not read from this table."""
        self._write(df, "overwrite", partitionOverwriteMode="static")

    def append(self, df: DataFrame) -> None:
        """Append rows without modifying existing data files."""
        self._write(df, "append")

    def replace_days(self, df: DataFrame, dates: Collection[date]) -> SchemaChange:
        """Overwrite only the partitions in ``dates`` with the matching rows of ``df``, in a single job.

        Partitions with no matching rows are emptied. ``df`` may read from this table, because no existing
        file changes before the job commits. The table schema evolves to match ``df``: added columns are
        read as null in other partitions, and removed columns are dropped from all. Type changes are
        rejected because they would make the other partitions unreadable.
        """
        return self._replace_days(df, dates)

    def replace_keys(
        self,
        df: DataFrame,
        stale_keys: DataFrame,
        dates: Collection[date] | None = None,
    ) -> None:
        """Delete rows matching ``stale_keys`` and insert ``df``. Both inputs must be in storage or checkpointed.

        Only affected partitions are rewritten. Pass ``dates``, if known, to skip the scan that finds
        them. Retained rows are not shuffled unless their files have become small. Very large deletes
        are split across several jobs and are not atomic, so the call must be retried if it is
        interrupted.
        """
        if not self.exists():
            self.overwrite(df)
            return
        join_keys = stale_keys.columns
        stale_count = stale_keys.count()
        if dates is None:
            deletes_df = selective_join(
                self.read(), stale_keys, join_keys, "left_semi", stale_count
            )
            dates = collect_distinct_dates(
                df.select(self.day).union(deletes_df.select(self.day)), self.day
            )
        if not dates:
            return
        with session_defaults(self.folder.spark, _REWRITE_DEFAULTS):
            skip_shuffle = sizing.can_write_without_shuffle(
                self.read_days(dates), self.day
            )
            needs_batching = skip_shuffle and stale_count > sizing.BROADCAST_ROWS
            batches = (
                self._day_batches(stale_keys, dates)
                if needs_batching
                else [(dates, stale_keys, stale_count)]
            )
            for batch_dates, deletes_df, key_count in batches:
                retained_df = selective_join(
                    self.read_days(batch_dates),
                    deletes_df,
                    join_keys,
                    "left_anti",
                    key_count,
                )
                if skip_shuffle and key_count <= sizing.BROADCAST_ROWS:
                    self._replace_days(
                        _union_with_existing(df, retained_df.limit(0)),
                        batch_dates,
                        unmoved=retained_df,
                    )
                else:
                    self.replace_days(
                        _union_with_existing(df, retained_df), batch_dates
                    )

    def _day_batches(
        self, stale_keys: DataFrame, dates: Collection[date]
    ) -> Iterator[tuple[list[date], DataFrame, int]]:
        """Yield batches of partition dates, each with its candidate stale keys and their count.

        Each batch's keys fit within the broadcast limit, unless the batch is a single partition.
        """
        hash_col = key_hash(stale_keys.columns)
        existing_df = self.read_days(dates).select(
            hash_col, col(self.day).alias("_day")
        )
        candidates_df = reliable_checkpoint(
            stale_keys.select("*", hash_col)
            .join(existing_df, "_hash")
            .drop("_hash")
            .distinct()
        )
        date_counts = dict(candidates_df.groupBy("_day").count().collect())
        remaining = sorted(set(dates), reverse=True)
        while remaining:
            batch, key_count = [], 0
            while remaining and (
                not batch
                or key_count + date_counts.get(remaining[-1], 0)
                <= sizing.BROADCAST_ROWS
            ):
                batch.append(remaining.pop())
                key_count += date_counts.get(batch[-1], 0)
            yield batch, candidates_df.filter(col("_day").isin(batch)).drop(
                "_day"
            ), key_count

    def _replace_days(
        self, df: DataFrame, dates: Collection[date], unmoved: DataFrame | None = None
    ) -> SchemaChange:
        schema_change = (
            SchemaChange.between(self.schema(), df.schema)
            if self.exists()
            else SchemaChange()
        )
        if schema_change.retyped:
            raise ValueError(
                f"the type of {', '.join(schema_change.retyped)} changed, which needs a full refresh"
            )
        old_files = {
            day: self.day_folder(day).any_entry() for day in self.days() if day in dates
        }
        date_literals = ", ".join(f"DATE '{day.isoformat()}'" for day in dates)
        filtered_df = df.filter(
            f"`{self.day}` IN ({date_literals})" if dates else lit(False)
        )
        self._write(filtered_df, "overwrite", unmoved, partitionOverwriteMode="dynamic")

        # Dynamic partition overwrite skips partitions with no incoming rows, so empty those explicitly.
        for day, old_file in old_files.items():
            if old_file and old_file.exists():
                df.drop(self.day).limit(0).write.mode("overwrite").parquet(
                    self.day_folder(day).path
                )
        return schema_change

    def _read(self, folders: Sequence[Folder]) -> DataFrame:
        spark, schema = self.folder.spark, self.schema()
        reader = spark.read.schema(schema).option("basePath", self.folder.path)
        with session_defaults(spark, get_storage_defaults(spark)):
            return reader.parquet(*[folder.path for folder in folders]).to(schema)

    def _write(
        self, df: DataFrame, mode: str, unmoved: DataFrame | None = None, **options: str
    ) -> None:
        """Write ``df`` together with any ``unmoved`` rows, which bypass the shuffle."""
        spark = df.sparkSession
        schema = df.schema.toNullable()
        defaults = get_storage_defaults(spark)
        partition_cols = [self.day] if self.day else []
        df = df.drop(*self.generated)
        if self.day:
            defaults |= _LOCAL_WRITE_DEFAULTS if is_local(spark) else {}
            with session_defaults(spark, defaults):
                skip_shuffle = self.probes_layout and sizing.can_write_without_shuffle(
                    df, self.day
                )
            # Rebalance for even file sizes: small partitions are coalesced and skewed ones are split across tasks.
            df = (
                df if skip_shuffle else df.hint("rebalance", _DATE_PARTITIONS, self.day)
            )
        if unmoved is not None:
            df = _union_with_existing(df, unmoved)
        deferred_cols = {
            name: self.generated[name]
            for name in schema.names
            if name in self.generated
        }
        if sort_keys := {
            name: deferred_cols.pop(name)
            for name in self.cluster_by
            if name in deferred_cols
        }:
            df = df.withColumns(sort_keys)
        if self.cluster_by:
            df = df.sortWithinPartitions(*partition_cols, *self.cluster_by)
        if deferred_cols:
            df = df.withColumns(deferred_cols)
        with session_defaults(spark, defaults):
            df.to(schema).write.mode(mode).options(**options).partitionBy(
                *partition_cols
            ).parquet(self.folder.path)
        if self.folder.read_json(_SCHEMA_FILE) != schema.jsonValue():
            self.folder.write_json(_SCHEMA_FILE, schema.jsonValue())
