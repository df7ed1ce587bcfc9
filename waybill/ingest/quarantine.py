"""Triage and replay of quarantined scan records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import bitwise_not, col, isnotnull, lit, when

from waybill.functions.clock import utc_date
from waybill.functions.columns import aliased_exprs
from waybill.ingest.scans import SCAN_CONTRACT, parse_scans
from waybill.operators.frames import union_all
from waybill.operators.latest import first_per_key
from waybill.operators.selective_join import selective_join
from waybill.operators.sizing import repartition_if_small
from waybill.session import reliable_checkpoint
from waybill.sources.lake import Lake
from waybill.sources.loads import LoadBatch, LoadRange


def triage(scan_quarantine: DataFrame, scan_events: DataFrame) -> DataFrame:
    """Count rejected records per landing date and violation, and how many a later valid record resolved."""
    rejected_df = scan_quarantine.select(
        utc_date("landed_at").alias("landing_date"),
        "violation",
        "event_id",
        "feed_offset",
    )
    # Use an inner join and a union to avoid skew: an outer join would shuffle all null event_ids to one task.
    resolved_df = (
        selective_join(
            scan_events.selectExpr("event_id", "feed_offset AS landed_offset"),
            rejected_df,
            ["event_id"],
        )
        .filter("landed_offset > feed_offset")
        .selectExpr("landing_date", "violation", "true AS is_repair")
    )
    combined_df = union_all(
        [rejected_df.withColumn("is_repair", lit(False)), resolved_df]
    )
    return combined_df.groupBy("landing_date", "violation").agg(
        *aliased_exprs(
            records="count_if(NOT is_repair)",
            resolved="count_if(is_repair)",
            unresolved="count_if(NOT is_repair) - count_if(is_repair)",
            without_event_id="count_if(NOT is_repair AND coalesce(event_id, '') = '')",
            first_offset="min(feed_offset)",
        )
    )


def replay(lake: Lake, scan_quarantine: DataFrame, load: LoadBatch) -> DataFrame:
    """Revalidate quarantined payloads against the current contract and upsert those that pass.

    Returns each quarantine row's ``outcome``: 'still_invalid', 'recovered', or 'superseded' when a
    stored scan or another payload has the same event at an equal or higher offset. Replay is
    idempotent and does not advance the cursor.
    """
    payloads = repartition_if_small(
        scan_quarantine.select("quarantine_key", "feed_offset", "payload")
    )
    records = reliable_checkpoint(parse_scans(payloads))
    offset_desc = bitwise_not("feed_offset")
    latest_df = first_per_key(
        records.filter("violation IS NULL"),
        ["event_id"],
        [offset_desc, "quarantine_key"],
    )
    latest_df = reliable_checkpoint(SCAN_CONTRACT.with_extras(latest_df, "payload"))
    lake.scan_events.merge(latest_df, load)

    recovered_df = latest_df.join(
        lake.scan_events.landed_by(LoadRange.of(load)), "event_id", "left_semi"
    )
    outcome = (
        when(isnotnull("violation"), "still_invalid")
        .when(col("has_won"), "recovered")
        .otherwise("superseded")
    )
    return records.join(
        recovered_df.selectExpr("quarantine_key", "true AS has_won"),
        "quarantine_key",
        "left",
    ).select(
        "quarantine_key",
        "event_id",
        "event_time",
        "violation",
        outcome.alias("outcome"),
    )
