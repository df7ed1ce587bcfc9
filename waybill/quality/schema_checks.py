"""Schema constraints for every build: unique keys, required columns, accepted values and foreign keys."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame

from waybill.ingest.scans import SCAN_CONTRACT
from waybill.models.star import StarSchema
from waybill.quality import tallies
from waybill.quality.tallies import TableColumn

# Accepted values for categorical columns.
BIZ_STEPS = (
    "commissioning",
    "receiving",
    "departing",
    "arriving",
    "shipping",
    "delivering",
    "holding",
)
SERVICE_LEVELS = ("express", "standard", "economy")
LOCATION_TYPES = ("depot", "hub")
STEP_CATEGORIES = ("origin", "linehaul", "delivery", "exception")
MERCHANT_TIERS = ("enterprise", "mid_market", "small_business")

# Columns that must be unique and non-null.
KEYS = {
    "staging_scans": ("event_id",),
    "staging_quarantine": ("quarantine_key",),
    "staging_parcels": ("parcel_id",),
    "staging_locations": ("location_gln",),
    "dim_date": ("date__sk", "date_day"),
    "dim_location": ("location__sk", "location_gln"),
    "dim_biz_step": ("biz_step__sk",),
    "dim_merchant": ("merchant__sk",),
    "dim_parcel": ("parcel__sk",),
    "fct_parcel_scan": ("scan__sk",),
    "fct_parcel_journey": ("journey__sk",),
    "service_performance_daily": ("service_performance__sk",),
}
# Additional columns that must be non-null.
REQUIRED = {
    "staging_scans": (
        "parcel_id",
        "event_ts",
        "record_ts",
        "biz_step",
        "disposition",
        "location_gln",
    ),
    "staging_quarantine": ("violation",),
    "staging_parcels": ("merchant_id", "service_level", "promised_delivery_ts"),
    "staging_locations": ("location_type",),
    "dim_biz_step": ("step_category",),
    "dim_parcel": ("merchant__fk",),
    "fct_parcel_scan": (
        "parcel__fk",
        "location__fk",
        "biz_step__fk",
        "date__fk",
        "event_ts",
        "record_ts",
    ),
    "fct_parcel_journey": (
        "parcel__fk",
        "delivery_attempts",
        "is_on_time",
        "is_first_attempt_success",
    ),
    "service_performance_daily": (
        "destination_location__fk",
        "delivered_date",
        "service_level",
        "parcels_delivered",
    ),
}
DOMAINS = {
    "staging_scans.biz_step": BIZ_STEPS,
    "staging_quarantine.violation": SCAN_CONTRACT.violations,
    "staging_parcels.service_level": SERVICE_LEVELS,
    "staging_locations.location_type": LOCATION_TYPES,
    "dim_biz_step.step_category": STEP_CATEGORIES,
    "dim_merchant.merchant_tier": MERCHANT_TIERS,
    "service_performance_daily.service_level": SERVICE_LEVELS,
}
# (foreign key, parent column) pairs. Every non-null foreign key value must exist in the parent column.
RELATIONSHIPS = {
    "landed_location": ("staging_scans.location_gln", "staging_locations.location_gln"),
    "parcel_merchant": ("dim_parcel.merchant__fk", "dim_merchant.merchant__sk"),
    "parcel_destination": (
        "dim_parcel.destination_location__fk",
        "dim_location.location__sk",
    ),
    "scan_parcel": ("fct_parcel_scan.parcel__fk", "dim_parcel.parcel__sk"),
    "scan_location": ("fct_parcel_scan.location__fk", "dim_location.location__sk"),
    "scan_step": ("fct_parcel_scan.biz_step__fk", "dim_biz_step.biz_step__sk"),
    "scan_date": ("fct_parcel_scan.date__fk", "dim_date.date__sk"),
    "journey_parcel": ("fct_parcel_journey.parcel__fk", "dim_parcel.parcel__sk"),
    "journey_delivered_date": (
        "fct_parcel_journey.delivered_date__fk",
        "dim_date.date__sk",
    ),
    "scorecard_destination": (
        "service_performance_daily.destination_location__fk",
        "dim_location.location__sk",
    ),
}


def _paths(*constraints: Mapping[str, Sequence[str]]) -> list[str]:
    return [
        f"{model}.{name}"
        for constraint in constraints
        for model, names in constraint.items()
        for name in names
    ]


def _resolve_column(star: StarSchema, path: str) -> TableColumn:
    model, column_name = path.split(".")
    return TableColumn(getattr(star, model), column_name)


def count_relationship_orphans(star: StarSchema, prefix: str = "") -> DataFrame:
    """Count orphaned foreign key values for all :data:`RELATIONSHIPS`."""
    children = {
        prefix + name: _resolve_column(star, child)
        for name, (child, _) in RELATIONSHIPS.items()
    }
    parents = {
        prefix + name: _resolve_column(star, parent)
        for name, (_, parent) in RELATIONSHIPS.items()
    }
    return tallies.count_orphaned_values(children, parents)


# Maps each kind of check to the columns or relationships it applies to.
SCHEMA_CHECK_KINDS = {
    "unique": _paths(KEYS),
    "not_null": _paths(KEYS, REQUIRED),
    "accepted": list(DOMAINS),
    "related": list(RELATIONSHIPS),
}


def list_schema_check_names() -> list[str]:
    """Return the names of all declared checks, matching those used by :func:`offending_values`."""
    return [
        f"{kind}.{target}"
        for kind, targets in SCHEMA_CHECK_KINDS.items()
        for target in targets
    ]


def offending_values(star: StarSchema, kind: str) -> DataFrame:
    """Return the violating values and their row counts for all declared checks of the given kind."""
    if kind == "related":
        value_counts = count_relationship_orphans(star, prefix="related.")
    else:
        accepted_values = {
            f"accepted.{path}": values for path, values in DOMAINS.items()
        }
        check_fn = {
            "unique": tallies.repeated_values,
            "not_null": tallies.missing_values,
            "accepted": partial(tallies.unaccepted_values, accepted=accepted_values),
        }[kind]
        value_counts = check_fn(
            {
                f"{kind}.{path}": _resolve_column(star, path)
                for path in SCHEMA_CHECK_KINDS[kind]
            }
        )
    return value_counts.filter("offending_value IS NOT NULL")
