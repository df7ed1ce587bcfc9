"""The model DAG: how each model is derived from the landing tables."""

from __future__ import annotations

from functools import cached_property
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from waybill.functions.clock import utc_date, utc_midnight
from waybill.models import dimensions, journeys, staging
from waybill.models.scan_fact import NATURAL_KEYS, scan_fact
from waybill.models.scorecard import build_daily_scorecard
from waybill.settings import DEFAULT_SETTINGS, Settings
from waybill.sources.inputs import InputTables


class LandingSource(Protocol):
    """The landing tables that the models are built from."""

    spark: SparkSession
    scan_events: DataFrame
    scan_quarantine: DataFrame
    parcels: DataFrame
    locations: DataFrame
    biz_steps: DataFrame


class StarSchema:
    """Exposes each model as a lazy DataFrame, planned on first access.

    Checks and reports take a star schema, so they work the same whether it is computed on the fly or
    read from storage. ``overrides`` replaces models by name; downstream models use the replacements.
    """

    def __init__(
        self,
        landing: LandingSource,
        settings: Settings = DEFAULT_SETTINGS,
        **overrides: DataFrame,
    ) -> None:
        if unknown := [name for name in overrides if not hasattr(StarSchema, name)]:
            raise ValueError(f"unknown models: {', '.join(unknown)}")
        self.spark = landing.spark
        self.landing = landing
        self.settings = settings
        vars(self).update(overrides)

    @classmethod
    def over(cls, spark: SparkSession, data_dir: str) -> StarSchema:
        """Create a star schema from the landing tables in ``data_dir``."""
        return cls(InputTables(spark, data_dir))

    @cached_property
    def staging_scans(self) -> DataFrame:
        """All landed scans, including those before ``history_floor``."""
        return staging.stage_scans(self.landing.scan_events)

    @cached_property
    def staging_quarantine(self) -> DataFrame:
        """All quarantined records."""
        return staging.stage_quarantine(self.landing.scan_quarantine)

    @cached_property
    def staging_parcels(self) -> DataFrame:
        """Parcel master data."""
        return staging.stage_parcels(self.landing.parcels)

    @cached_property
    def staging_locations(self) -> DataFrame:
        """Location master data."""
        return staging.stage_locations(self.landing.locations)

    @cached_property
    def scans(self) -> DataFrame:
        """Staged scans on or after ``history_floor``; only these feed downstream models."""
        return self.staging_scans.filter(
            col("event_ts") >= utc_midnight(self.settings.history_floor)
        )

    @cached_property
    def run_day(self) -> DataFrame:
        """One row with ``run_day``, the latest UTC landing date of any scan; null if there are no scans."""
        return self.landing.scan_events.agg(
            utc_date(F.max("landed_at")).alias("run_day")
        )

    @cached_property
    def dim_date(self) -> DataFrame:
        """One row per calendar day."""
        return dimensions.build_date_dimension(
            self.run_day, self.settings.history_floor, self.settings.salt
        )

    @cached_property
    def dim_location(self) -> DataFrame:
        """One row per location."""
        return dimensions.build_location_dimension(
            self.staging_locations, self.settings.salt
        )

    @cached_property
    def dim_biz_step(self) -> DataFrame:
        """One row per business step and disposition."""
        return dimensions.build_step_dimension(
            self.landing.biz_steps, self.settings.salt
        )

    @cached_property
    def dim_merchant(self) -> DataFrame:
        """One row per merchant."""
        return dimensions.build_merchant_dimension(
            self.staging_parcels, self.settings.salt
        )

    @cached_property
    def merchant_history(self) -> DataFrame:
        """One row per merchant and version of its attributes."""
        return dimensions.build_merchant_history(self.staging_parcels)

    @cached_property
    def dim_parcel(self) -> DataFrame:
        """One row per parcel."""
        return dimensions.build_parcel_dimension(
            self.staging_parcels, self.settings.salt
        )

    @cached_property
    def keyed_scans(self) -> DataFrame:
        """The scan fact as stored, with the step and location natural keys alongside their foreign keys."""
        return scan_fact(self.scans, self.settings.salt)

    @cached_property
    def fct_parcel_scan(self) -> DataFrame:
        """One row per scan on or after ``history_floor``."""
        return self.keyed_scans.drop(*NATURAL_KEYS)

    @cached_property
    def classified_scans(self) -> DataFrame:
        """Scans that match the business step and location dimensions; only these count towards journeys."""
        return journeys.classify_staged_scans(
            self.scans, self.dim_biz_step, self.dim_location
        )

    @cached_property
    def parcel_milestones(self) -> DataFrame:
        """One row per scanned parcel, including parcels missing from ``dim_parcel``."""
        return journeys.aggregate_milestones(self.classified_scans)

    @cached_property
    def fct_parcel_journey(self) -> DataFrame:
        """One row per scanned parcel that exists in ``dim_parcel``."""
        return journeys.build_journey_fact(
            self.dim_parcel, self.parcel_milestones, self.settings.salt
        )

    @cached_property
    def service_performance_daily(self) -> DataFrame:
        """One row per delivery date, destination and service level."""
        return build_daily_scorecard(
            self.fct_parcel_journey, self.dim_location, self.settings.salt
        )
