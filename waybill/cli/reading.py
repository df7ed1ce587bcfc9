"""Read-only commands for querying and reporting on a data lake."""

from __future__ import annotations

from argparse import Namespace
from collections.abc import Callable

from pyspark.sql import DataFrame

from waybill.analytics import estimates, operations, routes, semantic, service
from waybill.analytics.report import SECTIONS, format_for_display, report_sections
from waybill.cli.common import Commands, write_or_show, instant
from waybill.governance import masking
from waybill.governance.catalogue import column_catalogue
from waybill.ingest import feed, quarantine
from waybill.learning.point_in_time import features_after_labelling
from waybill.learning.predictors import PREDICTORS
from waybill.learning.unusual_journeys import fit_and_score
from waybill.models.star import StarSchema
from waybill.models.warehouse import Warehouse
from waybill.plans import lateness
from waybill.plans.scheduled_run import read_run_history
from waybill.quality.lifecycle import count_lifecycle_transitions
from waybill.quality.reconciliation import reconcile_scorecard
from waybill.quality.volume import volume_anomalies
from waybill.sources.folder import Folder
from waybill.sources.inputs import InputTables
from waybill.streaming.lanes import STREAM_JOB_SPECS
from waybill.streaming.runner import StreamRunner

ANALYSES: dict[str, Callable[[StarSchema], DataFrame]] = {
    "scorecard-rollup": lambda star: service.monthly_rollup(
        star.service_performance_daily, star.dim_location
    ),
    "merchants": lambda star: service.monthly_merchant_metrics(
        star.fct_parcel_journey, star.dim_merchant
    ),
    "lanes": lambda star: service.lanes(star.fct_parcel_journey, star.dim_location),
    "worst-cells": service.scans_behind_worst_cells,
    "step-volume": lambda star: operations.step_volume(star.scans, star.dim_biz_step),
    "capture-lag": lambda star: operations.capture_lag(star.scans, star.dim_location),
    "hub-dwell": lambda star: operations.daily_hub_dwell(
        operations.get_hub_visits(star.scans, star.dim_location)
    ),
    "backlog": operations.daily_backlog,
    "parcel-status": operations.current_status,
    "routes": lambda star: routes.find_fastest_routes(star.scans, star.dim_location),
    "daily-capture-lag": lambda star: estimates.daily_capture_lag(star.fct_parcel_scan),
    "journey-percentiles": lambda star: estimates.journey_percentiles(
        star.fct_parcel_journey
    ),
    "active-parcels": lambda star: estimates.active_parcels(
        estimates.site_day_sketches(star.scans)
    ),
    "quarantine": lambda star: quarantine.triage(
        star.landing.scan_quarantine, star.landing.scan_events
    ),
    "late-days": lateness.missed_days,
    "lookback": lateness.lookback_options,
    "lifecycle": lambda star: count_lifecycle_transitions(
        star.scans, star.dim_biz_step
    ),
    "reconciliation": lambda star: reconcile_scorecard(
        star.fct_parcel_journey, star.service_performance_daily
    ),
    "volume-anomalies": volume_anomalies,
    "unusual-journeys": lambda star: fit_and_score(star.fct_parcel_journey),
    "features": features_after_labelling,
}


def _report(warehouse: Warehouse, args: Namespace) -> None:
    """Print the operations report."""
    for name, section_df in report_sections(warehouse).items():
        print(SECTIONS[name].title)
        write_or_show(format_for_display(section_df), args)


def _runs(warehouse: Warehouse, args: Namespace) -> None:
    """List pipeline runs and their outcomes, newest first."""
    write_or_show(
        read_run_history(warehouse.lake).orderBy("run_at", ascending=False), args
    )


def _analyse(warehouse: Warehouse, args: Namespace) -> None:
    """Run a predefined analysis."""
    write_or_show(
        masking.mask_result(ANALYSES[args.analysis](warehouse.star()), args.audience),
        args,
    )


def _explore(warehouse: Warehouse, args: Namespace) -> None:
    """Aggregate semantic layer measures by the selected dimensions."""
    journeys_df = masking.serve(warehouse, "fct_parcel_journey", args.audience)
    result_df = semantic.explore(journeys_df, args.by, args.measures, dict(args.where))
    write_or_show(
        (
            result_df
            if args.out
            else format_for_display(result_df.orderBy(*result_df.columns))
        ),
        args,
    )


def _drill(warehouse: Warehouse, args: Namespace) -> None:
    """Drill through to the scans for journeys that match the filters."""
    journeys_df, scans_df = (
        masking.serve(warehouse, f"fct_parcel_{fact}", args.audience)
        for fact in ("journey", "scan")
    )
    write_or_show(semantic.drill_through(journeys_df, scans_df, dict(args.where)), args)


def _sql(warehouse: Warehouse, args: Namespace) -> None:
    """Run a SQL query over the core and mart models."""
    masking.publish_views(warehouse, args.audience)
    write_or_show(warehouse.lake.spark.sql(args.query), args)


def _describe(warehouse: Warehouse, args: Namespace) -> None:
    """List every stored column with its description, masking tag and null count."""
    write_or_show(column_catalogue(warehouse).orderBy("model", "position"), args)


def _predict(warehouse: Warehouse, args: Namespace) -> None:
    """Generate predictions from a saved model."""
    predictor = PREDICTORS[args.predictor](Folder(warehouse.lake.spark, args.model))
    write_or_show(
        masking.mask_result(
            predictor.predict(warehouse.star(), args.since), args.audience
        ),
        args,
    )


def _live(warehouse: Warehouse, args: Namespace) -> None:
    """Read the output table of a streaming job."""
    job = STREAM_JOB_SPECS[args.lane].job(
        StreamRunner(warehouse.lake), InputTables(warehouse.lake.spark, args.source)
    )
    write_or_show(masking.mask_result(job.read(), args.audience), args)


def _pages(warehouse: Warehouse, args: Namespace) -> None:
    """List the scan feed pages not yet ingested, or the records in one page."""
    feed_df = InputTables(warehouse.lake.spark, args.source).scan_feed
    cursor = warehouse.lake.cursor()
    if args.page is None:
        write_or_show(
            feed.page_index(feed_df, cursor, args.size).orderBy("page_no"), args
        )
    else:
        write_or_show(feed.read_page(feed_df, cursor, args.page, args.size), args)


def _drift(warehouse: Warehouse, args: Namespace) -> None:
    """Report schema drift by listing the scan feed's keys and JSON types, newest first."""
    drift_df = feed.schema_drift(
        InputTables(warehouse.lake.spark, args.source).scan_feed
    )
    write_or_show(drift_df.orderBy("first_offset", ascending=False), args)


def _parse_filter(text: str) -> tuple[str, list[str]]:
    dimension, values = text.split("=", 1)
    if dimension not in semantic.DIMENSIONS:
        raise ValueError(dimension)
    return dimension, values.split(",")


def register(commands: Commands) -> None:
    """Register the read-only commands and their arguments."""
    commands.add(_report)
    commands.add(_runs, yields_table=True)
    commands.add(_describe, yields_table=True)
    commands.add(_drift, reads_source=True, yields_table=True)

    analyse_parser, explore_parser, drill_parser, sql_parser, predict_parser = (
        commands.add(command, yields_table=True)
        for command in (_analyse, _explore, _drill, _sql, _predict)
    )
    live_parser = commands.add(_live, reads_source=True, yields_table=True)
    for audience_parser in (
        analyse_parser,
        explore_parser,
        drill_parser,
        sql_parser,
        predict_parser,
        live_parser,
    ):
        audience_parser.add_argument(
            "--audience", choices=masking.AUDIENCES, default=masking.ANALYST
        )
    for filter_parser in (explore_parser, drill_parser):
        filter_parser.add_argument(
            "--where",
            nargs="*",
            type=_parse_filter,
            default=[],
            metavar="DIMENSION=A,B",
        )

    analyse_parser.add_argument("analysis", choices=ANALYSES)
    explore_parser.add_argument(
        "--by", nargs="*", choices=semantic.DIMENSIONS, default=[]
    )
    explore_parser.add_argument(
        "--measures",
        nargs="+",
        choices=semantic.MEASURES,
        default=list(semantic.MEASURES),
    )
    sql_parser.add_argument("query")
    live_parser.add_argument("lane", choices=STREAM_JOB_SPECS)
    predict_parser.add_argument("predictor", choices=PREDICTORS)
    predict_parser.add_argument("model", help="folder that the model was trained into")
    predict_parser.add_argument(
        "--since",
        type=instant,
        required=True,
        help="predict for journeys from this time on",
    )

    pages_parser = commands.add(_pages, reads_source=True, yields_table=True)
    pages_parser.add_argument("--page", type=int, help="show this page's records")
    pages_parser.add_argument(
        "--size", type=int, default=feed.PAGE_SIZE, help="records per page"
    )
