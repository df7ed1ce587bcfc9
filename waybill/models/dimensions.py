"""The conformed dimensions."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, max_by, struct

from waybill.functions.columns import aliased_exprs
from waybill.functions.keys import surrogate_key
from waybill.operators.latest import latest_per_key
from waybill.operators.ordered import with_previous_row, with_running_totals
from waybill.session import reliable_checkpoint

MERCHANT_ATTRIBUTES = ("merchant_name", "merchant_segment", "merchant_tier")

# Exclusive upper bounds of the weight bands. Any other weight, including null, is classified as heavy.
LIGHT_BELOW_KG = 2
MEDIUM_BELOW_KG = 10


def build_location_dimension(locations: DataFrame, salt: str) -> DataFrame:
    """Return one row per staged location. ``is_hub`` is true only when the type is exactly 'hub'."""
    return locations.select(
        surrogate_key(salt, "location_gln").alias("location__sk"),
        "location_gln",
        "location_name",
        "location_type",
        "city",
        "country",
        *aliased_exprs(is_hub="location_type = 'hub'"),
    )


def build_step_dimension(steps: DataFrame, salt: str) -> DataFrame:
    """Return one row per step and disposition: 'holding' alone could be a failed attempt or a return."""
    return steps.select(
        surrogate_key(salt, "biz_step", "disposition").alias("biz_step__sk"),
        "biz_step",
        "disposition",
        "step_label",
        "step_category",
        "is_terminal",
        "step_sequence",
    )


def build_merchant_dimension(parcels: DataFrame, salt: str) -> DataFrame:
    """Return each merchant's attributes from its parcel with the latest promised delivery time (SCD Type 1)."""
    order_by = ["promised_delivery_ts", "parcel_id"]
    latest = latest_per_key(
        parcels.select("merchant_id", *MERCHANT_ATTRIBUTES, *order_by),
        ["merchant_id"],
        order_by,
    )
    return latest.select(
        surrogate_key(salt, "merchant_id").alias("merchant__sk"),
        "merchant_id",
        *MERCHANT_ATTRIBUTES,
    )


def build_merchant_history(parcels: DataFrame) -> DataFrame:
    """Return every version of each merchant's attributes with its validity period (SCD Type 2).

    The promised delivery time is the effective timestamp; ties are broken by the highest parcel ID.
    """
    snapshots = parcels.groupBy("merchant_id", "promised_delivery_ts").agg(
        max_by(struct(*MERCHANT_ATTRIBUTES), "parcel_id").alias("declared"),
        count("*").alias("parcels"),
    )
    window_args = {"keys": ["merchant_id"], "order": ["promised_delivery_ts"]}
    with_change_flags = with_previous_row(
        reliable_checkpoint(snapshots), **window_args
    ).select(
        *snapshots.columns,
        *aliased_exprs(starts="int(declared IS DISTINCT FROM previous.declared)"),
    )
    versions = (
        with_running_totals(
            reliable_checkpoint(with_change_flags), **window_args, amounts=["starts"]
        )
        .groupBy(
            "merchant_id", *aliased_exprs(version_no="int(starts_running)"), "declared"
        )
        .agg(
            *aliased_exprs(
                valid_from="min(promised_delivery_ts)", parcel_count="sum(parcels)"
            )
        )
    )
    versions = reliable_checkpoint(versions)
    end_times = versions.selectExpr(
        "merchant_id", "version_no - 1 AS version_no", "valid_from AS valid_to"
    )
    return versions.join(end_times, ["merchant_id", "version_no"], "left").selectExpr(
        "merchant_id",
        "version_no",
        "declared.*",
        "valid_from",
        "valid_to",
        "valid_to IS NULL AS is_current",
        "parcel_count",
    )


def derived_parcel_columns(salt: str) -> dict[str, Column]:
    """Return expressions for the keys that can be derived from the parcel dimension's own columns."""
    return {
        "parcel__sk": surrogate_key(salt, "parcel_id"),
        "origin_location__fk": surrogate_key(salt, "origin_gln"),
        "destination_location__fk": surrogate_key(salt, "destination_gln"),
    }


def build_parcel_dimension(parcels: DataFrame, salt: str) -> DataFrame:
    """Return one row per staged parcel. Foreign keys are generated even for null or unknown depots."""
    weight_band = f"""CASE WHEN weight_kg < {LIGHT_BELOW_KG} THEN 'light'
                           WHEN weight_kg < {MEDIUM_BELOW_KG} THEN 'medium' ELSE 'heavy' END"""
    return parcels.withColumns(derived_parcel_columns(salt)).select(
        "parcel__sk",
        surrogate_key(salt, "merchant_id").alias("merchant__fk"),
        "origin_location__fk",
        "destination_location__fk",
        "parcel_id",
        "service_level",
        "weight_kg",
        *aliased_exprs(weight_band=weight_band),
        "origin_gln",
        "destination_gln",
        "promised_delivery_ts",
    )


def build_date_dimension(
    run_day_df: DataFrame, history_start: date, salt: str
) -> DataFrame:
    """Return one row per day from ``history_start`` up to, but excluding, a year after the run day.

    The calendar starts at the configured date rather than at the oldest raw scan, because raw data
    expires while the facts that reference this dimension do not.
    """
    start = f"DATE '{history_start}'"
    end = "add_months(run_day, 12) - 1"
    days = run_day_df.filter(f"{start} <= {end}").selectExpr(
        f"explode(sequence({start}, {end})) AS date_day"
    )
    return days.select(
        surrogate_key(salt, "date_day").alias("date__sk"),
        "date_day",
        *aliased_exprs(
            calendar_year="year(date_day)",
            calendar_quarter="quarter(date_day)",
            calendar_month="month(date_day)",
            calendar_week="weekofyear(date_day)",
            day_of_week="weekday(date_day)",
            is_weekend="weekday(date_day) >= 5",
        ),
    )
