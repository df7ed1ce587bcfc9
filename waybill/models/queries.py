"""Per-model queries over a directory of input tables. Table models are written to a temporary lake and read back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from waybill.models.star import StarSchema
from waybill.models.warehouse import Warehouse, build_staging_view
from waybill.sources.folder import Folder
from waybill.sources.inputs import InputTables
from waybill.sources.lake import Lake


def _materialize_model(star: StarSchema, model: str) -> DataFrame:
    warehouse = Warehouse(Lake.scratch(star.spark, star.settings))
    warehouse.write(model, getattr(star, model))
    return warehouse.read(model)


def staging_scans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scan staging view with audit columns."""
    return build_staging_view(StarSchema.over(spark, data_dir), "staging_scans")


def staging_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quarantine staging view with audit columns."""
    return build_staging_view(StarSchema.over(spark, data_dir), "staging_quarantine")


def staging_parcels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parcel staging view with audit columns."""
    return build_staging_view(StarSchema.over(spark, data_dir), "staging_parcels")


def staging_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the location staging view with audit columns."""
    return build_staging_view(StarSchema.over(spark, data_dir), "staging_locations")


def dim_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the location dimension of depots and hubs."""
    return _materialize_model(StarSchema.over(spark, data_dir), "dim_location")


def dim_merchant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the merchant dimension with each merchant's current attributes."""
    return _materialize_model(StarSchema.over(spark, data_dir), "dim_merchant")


def merchant_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each merchant's attributes."""
    return _materialize_model(StarSchema.over(spark, data_dir), "merchant_history")


def dim_parcel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parcel dimension, including weight band and promised delivery time."""
    return _materialize_model(StarSchema.over(spark, data_dir), "dim_parcel")


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date dimension, from ``history_floor`` to one year after the latest load."""
    return _materialize_model(StarSchema.over(spark, data_dir), "dim_date")


def fct_parcel_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scan fact: every scan since ``history_floor``, with surrogate and foreign keys."""
    return _materialize_model(StarSchema.over(spark, data_dir), "fct_parcel_scan")


def parcel_milestones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return milestone timestamps and attempt counts for each scanned parcel."""
    return StarSchema.over(spark, data_dir).parcel_milestones


def fct_parcel_journey(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the journey fact: each parcel's milestones, durations and outcome."""
    return _materialize_model(StarSchema.over(spark, data_dir), "fct_parcel_journey")


def service_performance_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the service scorecard by delivery date, destination and service level."""
    return _materialize_model(
        StarSchema.over(spark, data_dir), "service_performance_daily"
    )
