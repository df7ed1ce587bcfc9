"""Data contract enforcement shared by all event sources.

A record missing a required field is quarantined with the reason instead of failing the load.
Undeclared fields are preserved, but can never overwrite a loader-owned column. Both valid and
quarantined records are upserted by key, so redeliveries and retries are idempotent.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    concat,
    isnull,
    lit,
    lower,
    replace,
    transform,
    when,
)

from waybill.functions.columns import is_one_of, aliased_exprs
from waybill.functions.payload import (
    json_object,
    last_value_per_key,
    snake_case,
    parse_tagged_fields,
)
from waybill.operators.latest import latest_per_key
from waybill.session import reliable_checkpoint, run_concurrently
from waybill.sources.landing import LandingTable
from waybill.sources.loads import LoadBatch

FOREIGN_PREFIX = "source_"


@dataclass(frozen=True)
class Contract:
    """Required fields and reserved column names for a source.

    Attributes:
        required: Columns that must be non-null, in validation order.
        mapped_keys: Payload keys that map to declared columns.
        owned_columns: Reserved columns that only the loader sets.
    """

    required: Sequence[str]
    mapped_keys: Sequence[str]
    owned_columns: Sequence[str]

    @property
    def violations(self) -> tuple[str, ...]:
        """The possible quarantine reasons."""
        return tuple(f"missing_{name}" for name in self.required)

    def first_violation(self, **overrides: Column) -> Column:
        """Return the violation for the first null required column. ``overrides`` replace columns by name."""
        null_checks = (isnull(overrides.get(name, name)) for name in self.required)
        return coalesce(*map(when, null_checks, self.violations))

    def landed_name(self, key: Column) -> Column:
        """Convert an unmapped key to snake_case, adding a prefix if it collides with a reserved column."""
        reserved_names = [name.replace("_", "") for name in self.owned_columns]
        is_reserved = is_one_of(lower(replace(key, lit("_"))), reserved_names)
        return when(
            is_reserved, concat(lit(FOREIGN_PREFIX), snake_case(key))
        ).otherwise(snake_case(key))

    def with_unknown_fields(self, df: DataFrame, payload: Column | str) -> DataFrame:
        """Add a payload column's unmapped fields as the parallel arrays ``field_name`` and ``field_value``.

        The values are tagged. If several keys normalize to the same name, the last in the payload is kept.
        """
        values = last_value_per_key(col("_names"), col("_fields.value"))
        return (
            df.withColumn("_fields", parse_tagged_fields(payload, self.mapped_keys))
            .withColumn("_names", transform("_fields.key", self.landed_name))
            .withColumns(
                {"field_name": array_distinct("_names"), "field_value": values}
            )
            .drop("_fields", "_names")
        )

    def with_extras(self, df: DataFrame, payload: Column | str) -> DataFrame:
        """Add the unmapped fields as an ``extras`` JSON object, so new fields need no schema change."""
        extras = json_object(col("field_name"), col("field_value"))
        return (
            self.with_unknown_fields(df, payload)
            .withColumn("extras", extras)
            .drop("field_name", "field_value")
        )


@dataclass(frozen=True)
class LandingCounts:
    """Loaded and rejected record counts for one load into a landing table."""

    loaded: int = 0
    rejected: int = 0


def latest_records(records: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Deduplicate to the latest valid and latest invalid record per key by ``order_by``, in a single shuffle.

    The key is ``event_id``, falling back to the SHA-1 of ``payload``.
    """
    key_cols = aliased_exprs(
        quarantine_key="coalesce(event_id, sha1(coalesce(payload, '')))",
        is_valid="violation IS NULL",
    )
    return latest_per_key(
        records.select("*", *key_cols), ["quarantine_key", "is_valid"], order_by
    )


def land_or_quarantine(
    latest_df: DataFrame,
    landing: LandingTable,
    quarantine: LandingTable,
    load: LoadBatch,
) -> LandingCounts:
    """Upsert valid rows from :func:`latest_records` into ``landing`` and invalid rows into ``quarantine``."""
    latest_df = reliable_checkpoint(latest_df)
    loaded_count, rejected_count = run_concurrently(
        latest_df.sparkSession,
        lambda: landing.merge(latest_df.filter("is_valid"), load),
        lambda: quarantine.merge(latest_df.filter("NOT is_valid"), load),
    )
    return LandingCounts(loaded_count, rejected_count)
