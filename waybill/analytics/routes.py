"""Line-haul routes inferred from observed parcel movements."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from waybill.functions.clock import SECONDS_PER_HOUR, seconds_between
from waybill.functions.columns import aliased_exprs
from waybill.operators.ordered import with_previous_row
from waybill.operators.percentiles import lower_median, build_ranked_histogram
from waybill.operators.shortest_paths import find_cheapest_routes
from waybill.operators.sizing import broadcast_if_small
from waybill.session import reliable_checkpoint

# A link with fewer legs is more likely an artefact of missed scans than a real connection.
MIN_LEGS_PER_LINK = 3


def get_observed_legs(scans: DataFrame, dim_location: DataFrame) -> DataFrame:
    """Return each departure from a known site whose next movement scan is an arrival at another known site."""
    movements = (
        scans.filter("biz_step IN ('departing', 'arriving')")
        .join(
            broadcast_if_small(dim_location.select("location_gln")),
            "location_gln",
            "left_semi",
        )
        .selectExpr(
            "parcel_id",
            "event_ts",
            "event_id",
            "location_gln",
            "biz_step = 'departing' AS departs",
        )
    )
    return (
        with_previous_row(
            reliable_checkpoint(movements), ["parcel_id"], ["event_ts", "event_id"]
        )
        .filter(
            "previous.departs AND NOT departs AND previous.location_gln != location_gln"
        )
        .select(
            *aliased_exprs(origin="previous.location_gln", destination="location_gln"),
            seconds_between("previous.event_ts", "event_ts").alias("seconds"),
        )
    )


def build_median_links(legs: DataFrame) -> DataFrame:
    """Return site pairs with at least ``MIN_LEGS_PER_LINK`` legs, using the lower median duration as ``cost``."""
    link_keys = ["origin", "destination"]
    duration_histogram = build_ranked_histogram(
        legs, link_keys, "seconds", band_width=SECONDS_PER_HOUR
    )
    frequent_links = duration_histogram.filter(
        col("occurrences_total") >= MIN_LEGS_PER_LINK
    )
    return frequent_links.groupBy(*link_keys).agg(lower_median("seconds").alias("cost"))


def find_fastest_routes(scans: DataFrame, dim_location: DataFrame) -> DataFrame:
    """Return all-pairs shortest driving times. These exclude dwell, so they are a lower bound for delivery promises."""
    routes = find_cheapest_routes(
        build_median_links(get_observed_legs(scans, dim_location))
    )
    return routes.toDF("origin_gln", "destination_gln", "route_seconds", "link_count")
