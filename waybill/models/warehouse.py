"""Star schema storage: each model's path, table layout and audit columns."""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass, field, replace
from datetime import UTC, date, datetime
from functools import cached_property
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, trunc

from waybill.functions.clock import utc_date
from waybill.models.dimensions import derived_parcel_columns
from waybill.models.documentation import with_column_metadata
from waybill.models.journeys import (
    MILESTONES,
    classify_fact_scans,
    derived_journey_columns,
)
from waybill.models.scan_fact import NATURAL_KEYS, derived_scan_columns, own_column_keys
from waybill.models.star import LandingSource, StarSchema
from waybill.sources.lake import Lake, LandedTables
from waybill.sources.table import SchemaChange, ParquetTable

AUDIT_COLUMNS = ("loaded_at", "updated_by", "model_path", "invocation_id")
PROMISED_WEEK = "promised_week"
DELIVERED_WEEK = "delivered_week"
REFRESHED_MONTH = "refreshed_month"


@dataclass(frozen=True)
class TableLayout:
    """A stored model's layer, partition column, sort order within files, and keys generated from the salt."""

    layer: str
    day: str | None = None
    cluster_by: tuple[str, ...] = ()
    generated: Callable[[str], Mapping[str, Column]] | None = None
    probes_layout: bool = False


# Parcels and journeys are partitioned by promised delivery week, so a load touches few partitions.
# A location or merchant whose raw rows have expired stays in the partition for the month of its last refresh.
LAYOUTS = {
    "dim_date": TableLayout("core"),
    "dim_location": TableLayout("core", REFRESHED_MONTH),
    "dim_biz_step": TableLayout("core"),
    "dim_merchant": TableLayout("core", REFRESHED_MONTH),
    "merchant_history": TableLayout("core"),
    "dim_parcel": TableLayout("core", PROMISED_WEEK),
    "fct_parcel_scan": TableLayout(
        "core",
        "event_date",
        ("parcel_id", "biz_step__fk"),
        own_column_keys,
        probes_layout=True,
    ),
    "fct_parcel_journey": TableLayout("core", PROMISED_WEEK, ("delivered_date",)),
    "service_performance_daily": TableLayout("marts", DELIVERED_WEEK),
}
# Derived columns that can be deferred to write time for newly built rows, and the columns required to compute them.
_DERIVED_COLUMNS = {
    "dim_parcel": (
        derived_parcel_columns,
        {"parcel_id", "origin_gln", "destination_gln"},
    ),
    "fct_parcel_scan": (derived_scan_columns, {*NATURAL_KEYS, "event_ts", "record_ts"}),
    "fct_parcel_journey": (
        derived_journey_columns,
        {"parcel_id", "delivered_date", *MILESTONES},
    ),
}
DIMENSIONS = ("dim_date", "dim_location", "dim_biz_step", "dim_merchant", "dim_parcel")
STAR_MODELS = (
    *DIMENSIONS,
    "fct_parcel_scan",
    "fct_parcel_journey",
    "service_performance_daily",
)
STAGING_VIEWS = (
    "staging_scans",
    "staging_quarantine",
    "staging_parcels",
    "staging_locations",
)


@dataclass(frozen=True)
class Warehouse:
    """Reads and writes a lake's models for a single run. Audit columns trace every written row to that run."""

    lake: Lake
    run_at: datetime = field(default_factory=lambda: datetime.now(UTC))
    invocation_id: str = field(default_factory=lambda: str(uuid4()))

    def table(self, model: str) -> ParquetTable:
        """Return a model's table."""
        layout = LAYOUTS[model]
        generated_columns = (
            layout.generated(self.lake.settings.salt) if layout.generated else {}
        )
        folder = self.lake.folder / layout.layer / model
        return ParquetTable(
            folder,
            layout.day,
            layout.cluster_by,
            generated_columns,
            layout.probes_layout,
        )

    def read(self, model: str) -> DataFrame:
        """Read a stored model, dropping the storage-only columns."""
        storage_columns = (
            PROMISED_WEEK,
            DELIVERED_WEEK,
            REFRESHED_MONTH,
            *AUDIT_COLUMNS,
        )
        return (
            self.table(model)
            .read()
            .drop(
                *storage_columns, *(NATURAL_KEYS if model == "fct_parcel_scan" else ())
            )
        )

    def stored_models(self) -> list[str]:
        """List the models that have been written."""
        return [model for model in LAYOUTS if self.table(model).exists()]

    def source(self) -> StarSchema:
        """Return the star schema computed from the lake's landing tables, which builds write to storage."""
        return StarSchema(
            LandedTables(self.lake), self.lake.settings, run_day=self._run_day()
        )

    def star(
        self, landing: LandingSource | None = None, **overrides: DataFrame
    ) -> StarSchema:
        """Return the currently stored star schema. ``landing`` defaults to the lake's landing tables."""
        if landing is None:
            landing = LandedTables(self.lake)
            overrides = {"run_day": self._run_day()} | overrides
        return _StoredStarSchema(self, landing, **overrides)

    def _run_day(self) -> DataFrame:
        """Return the run date from lake metadata, which avoids a table scan and does not expire."""
        run_day = lit(self.lake.scan_events.newest_day()).cast("date")
        return self.lake.spark.range(1, numPartitions=1).select(
            run_day.alias("run_day")
        )

    def prepared(self, model: str, rows: DataFrame) -> DataFrame:
        """Prepare rows for writing by adding partition and audit columns, column descriptions and tags."""
        layout = LAYOUTS[model]
        timestamped = rows.withColumn("loaded_at", lit(self.run_at))
        if layout.day in _PARTITION_EXPRESSIONS:
            timestamped = timestamped.withColumn(
                layout.day, partition_expression(layout.day)
            )
        audited = with_audit_columns(
            timestamped,
            layout.layer,
            model,
            self.lake.settings.owner,
            self.invocation_id,
        )
        return with_column_metadata(audited, self.lake.settings.masking_tag)

    def write(self, model: str, rows: DataFrame) -> None:
        """Overwrite a model's entire table."""
        self._table_for(model, rows).overwrite(self.prepared(model, rows))

    def write_days(
        self, model: str, rows: DataFrame, days: Collection[date]
    ) -> SchemaChange:
        """Overwrite the given date partitions of a model and return the schema change."""
        return self._table_for(model, rows).replace_days(
            self.prepared(model, rows), days
        )

    def merge(
        self,
        model: str,
        rows: DataFrame,
        stale_keys: DataFrame,
        days: Collection[date] | None = None,
    ) -> None:
        """Replace the rows matching ``stale_keys`` with ``rows``; see :meth:`ParquetTable.replace_keys`."""
        self.table(model).replace_keys(self.prepared(model, rows), stale_keys, days)

    def _table_for(self, model: str, rows: DataFrame) -> ParquetTable:
        """Return a table that defers derived and audit columns to write time. All rows must come from this run."""
        table = self.table(model)
        settings = self.lake.settings
        deferred_columns = _audit_columns(
            LAYOUTS[model].layer, model, settings.owner, self.invocation_id
        )
        derive_columns, required_columns = _DERIVED_COLUMNS.get(model, (None, set()))
        if derive_columns and required_columns <= set(rows.columns):
            deferred_columns |= derive_columns(settings.salt)
        return replace(
            table,
            generated={
                **table.generated,
                **deferred_columns,
                "loaded_at": lit(self.run_at),
            },
        )


_PARTITION_EXPRESSIONS: dict[str, Callable[[], Column]] = {
    PROMISED_WEEK: lambda: trunc(utc_date("promised_delivery_ts"), "week"),
    DELIVERED_WEEK: lambda: trunc("delivered_date", "week"),
    REFRESHED_MONTH: lambda: trunc(utc_date("loaded_at"), "month"),
}


def partition_expression(name: str) -> Column:
    """Return the expression that derives the named partition column from a model's other columns."""
    return _PARTITION_EXPRESSIONS[name]().alias(name)


def get_key_column(rows: DataFrame) -> str:
    """Return the name of a model's surrogate key column."""
    (key,) = (name for name in rows.columns if name.endswith("__sk"))
    return key


def with_promised_week(journeys: DataFrame) -> DataFrame:
    """Add the ``promised_week`` partition column to journeys."""
    return journeys.select("*", partition_expression(PROMISED_WEEK))


def _audit_columns(
    layer: str, model: str, owner: str, invocation_id: str
) -> dict[str, Column]:
    values = {
        "updated_by": owner,
        "model_path": f"dwh:{layer}:{model}",
        "invocation_id": invocation_id,
    }
    return {name: lit(value) for name, value in values.items()}


def with_audit_columns(
    rows: DataFrame, layer: str, model: str, owner: str, invocation_id: str
) -> DataFrame:
    """Add the audit columns shared by views and tables."""
    return rows.withColumns(_audit_columns(layer, model, owner, invocation_id))


def build_staging_view(
    star: StarSchema, view: str, invocation_id: str | None = None
) -> DataFrame:
    """Return one of :data:`STAGING_VIEWS` with audit columns. Views are not stored, so ``loaded_at`` is omitted."""
    return with_audit_columns(
        getattr(star, view),
        "staging",
        view,
        star.settings.owner,
        invocation_id or str(uuid4()),
    )


def _stored_model_property(model: str) -> cached_property[DataFrame]:
    return cached_property(lambda star: star.warehouse.read(model))


class _StoredStarSchema(StarSchema):
    """A star schema whose tables are read from storage instead of computed."""

    dim_date = _stored_model_property("dim_date")
    dim_location = _stored_model_property("dim_location")
    dim_biz_step = _stored_model_property("dim_biz_step")
    dim_merchant = _stored_model_property("dim_merchant")
    dim_parcel = _stored_model_property("dim_parcel")
    fct_parcel_scan = _stored_model_property("fct_parcel_scan")
    fct_parcel_journey = _stored_model_property("fct_parcel_journey")
    service_performance_daily = _stored_model_property("service_performance_daily")

    def __init__(
        self, warehouse: Warehouse, landing: LandingSource, **overrides: DataFrame
    ) -> None:
        super().__init__(landing, warehouse.lake.settings, **overrides)
        self.warehouse = warehouse

    @cached_property
    def scans(self) -> DataFrame:
        """Scans read from the stored fact table, which retains them after the raw rows expire."""
        fact = self.warehouse.table("fct_parcel_scan").read()
        return fact.select(
            "event_id",
            "parcel_id",
            "event_ts",
            "event_date",
            "record_ts",
            *NATURAL_KEYS,
            "read_point",
        )

    @cached_property
    def classified_scans(self) -> DataFrame:
        """Scans from the stored fact table that match the business step and location dimensions."""
        return classify_fact_scans(
            self.fct_parcel_scan, self.dim_biz_step, self.dim_location
        )
