"""Validate observed parcel state transitions against the expected lifecycle."""

from __future__ import annotations

from pyspark.sql import DataFrame

from waybill.functions.columns import aliased_exprs
from waybill.operators.ordered import with_previous_row
from waybill.operators.sizing import broadcast_if_small
from waybill.session import reliable_checkpoint

# Maps each lifecycle state to its valid next states.
ALLOWED_TRANSITIONS = {
    "start": ("commissioning",),
    "commissioning": ("receiving",),
    "receiving": ("departing",),
    "departing": ("arriving",),
    "arriving": ("departing", "shipping"),
    "shipping": ("delivering", "holding", "returned"),
    "holding": ("shipping", "returned"),
}


def count_lifecycle_transitions(scans: DataFrame, dim_biz_step: DataFrame) -> DataFrame:
    """Count each observed state transition, excluding scans with no match in ``dim_biz_step``."""
    steps = dim_biz_step.selectExpr(
        "biz_step",
        "disposition",
        "step_sequence",
        "if(disposition = 'returned', disposition, biz_step) AS state",
    )
    order_by = ["event_ts", "step_sequence", "event_id"]
    states = scans.join(broadcast_if_small(steps), ["biz_step", "disposition"]).select(
        "parcel_id", *order_by, "state"
    )
    is_allowed = " OR ".join(
        f"(from_state = '{state}' AND to_state = '{next_state}')"
        for state, next_states in ALLOWED_TRANSITIONS.items()
        for next_state in next_states
    )
    return (
        with_previous_row(reliable_checkpoint(states), ["parcel_id"], order_by)
        .groupBy(
            *aliased_exprs(
                from_state="coalesce(previous.state, 'start')", to_state="state"
            )
        )
        .agg(
            *aliased_exprs(
                transitions="count(*)", parcel_count="count(DISTINCT parcel_id)"
            )
        )
        .select("*", *aliased_exprs(is_allowed=is_allowed))
    )
