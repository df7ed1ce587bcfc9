"""Commands that load, build, validate and maintain a data lake."""

from __future__ import annotations

from argparse import Namespace
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame

from waybill.cli.common import Commands, write_or_show, instant
from waybill.governance import archive
from waybill.governance.erasure import RecipientDirectory
from waybill.governance.export import export_scorecard
from waybill.governance.retention import expire_raw
from waybill.ingest import quarantine
from waybill.ingest.loader import Feeds, load_feeds
from waybill.ingest.product_events import land_product_events
from waybill.learning.predictors import PREDICTORS
from waybill.models.warehouse import Warehouse
from waybill.plans import build
from waybill.plans.catch_up import catch_up
from waybill.plans.release import dry_run_release
from waybill.plans.scheduled_run import run_once, get_source_status
from waybill.quality.gate import run_all_checks
from waybill.sources.folder import Folder
from waybill.sources.inputs import InputTables
from waybill.sources.json_feeds import JsonFeeds
from waybill.sources.step_list import read_step_list
from waybill.streaming.lanes import STREAM_JOB_SPECS
from waybill.streaming.runner import StreamRunner

_BUILD_MODES = {"routine": build.routine_build, "catch-up": catch_up}
_FEED_FORMATS = {"parquet": InputTables, "json": JsonFeeds}


def _get_input_tables(warehouse: Warehouse, args: Namespace) -> InputTables:
    return InputTables(warehouse.lake.spark, args.source)


def _get_feeds(warehouse: Warehouse, args: Namespace) -> Feeds:
    return Feeds.of(_FEED_FORMATS[args.format](warehouse.lake.spark, args.source))


def _read_biz_steps(warehouse: Warehouse, args: Namespace) -> DataFrame | None:
    inputs = _get_input_tables(warehouse, args)
    if args.steps:
        return read_step_list(inputs.spark, args.steps)
    return (
        inputs.biz_steps
        if Folder(inputs.spark, inputs.path("biz_steps")).exists()
        else None
    )


def _run(warehouse: Warehouse, args: Namespace) -> str | None:
    """Load feeds, check freshness, build and validate models, and publish if every check passes."""
    feeds = _get_feeds(warehouse, args)
    biz_steps_df = _read_biz_steps(warehouse, args)
    return run_once(
        warehouse,
        feeds,
        biz_steps_df,
        _BUILD_MODES[args.mode],
        require_fresh=not args.allow_stale,
    ).failure


def _adopt(warehouse: Warehouse, args: Namespace) -> None:
    """Bootstrap an empty lake from externally loaded landing tables and business steps."""
    inputs = _get_input_tables(warehouse, args)
    warehouse.lake.adopt(inputs)
    warehouse.lake.biz_steps.overwrite(inputs.biz_steps)


def _seed(warehouse: Warehouse, args: Namespace) -> None:
    """Load the business step reference table from a CSV file."""
    warehouse.lake.biz_steps.overwrite(read_step_list(warehouse.lake.spark, args.steps))


def _load(warehouse: Warehouse, args: Namespace) -> None:
    """Ingest new scans and master data into the landing tables."""
    load_feeds(warehouse.lake, _get_feeds(warehouse, args), warehouse.run_at)


def _load_product_events(warehouse: Warehouse, args: Namespace) -> None:
    """Ingest product and application events."""
    lake = warehouse.lake
    print(
        land_product_events(
            lake,
            _get_input_tables(warehouse, args).product_feed,
            lake.begin_load(warehouse.run_at),
        )
    )


def _freshness(warehouse: Warehouse, _: Namespace) -> str | None:
    """Fail if the source has not accepted a scan in the last day."""
    return (
        "the source is stale"
        if get_source_status(warehouse.lake, warehouse.run_at) == "error"
        else None
    )


def _build(warehouse: Warehouse, args: Namespace) -> None:
    """Bring the models up to date with the landing tables."""
    _BUILD_MODES[args.mode](warehouse, warehouse.source())


def _build_merchant_history(warehouse: Warehouse, _: Namespace) -> None:
    """Rebuild the history table of merchant names, segments and tiers."""
    warehouse.write("merchant_history", warehouse.source().merchant_history)


def _full_refresh(warehouse: Warehouse, args: Namespace) -> None:
    """Rebuild every model from raw data. Required after changing the salt."""
    build.full_refresh(warehouse, warehouse.source(), args.allow_shorter_history)


def _backfill(warehouse: Warehouse, args: Namespace) -> None:
    """Rebuild a range of event dates and all downstream models."""
    build.backfill(warehouse, warehouse.source(), args.start, args.end)


def _check(warehouse: Warehouse, args: Namespace) -> str | None:
    """Run all schema and business checks on the stored tables."""
    result = run_all_checks(warehouse)
    if not result.may_publish:
        return f"failed checks: {', '.join(result.failed_checks)}; see {result.evidence.path}"
    if args.publish:
        print(
            "published version",
            export_scorecard(
                warehouse.lake, warehouse.read("service_performance_daily")
            ),
        )
    return None


def _replay_quarantine(warehouse: Warehouse, args: Namespace) -> None:
    """Re-ingest quarantined records that pass the current data contract."""
    lake = warehouse.lake
    outcomes_df = quarantine.replay(
        lake, lake.scan_quarantine.read(), lake.begin_load(warehouse.run_at)
    )
    write_or_show(outcomes_df.groupBy("outcome").count().orderBy("outcome"), args)


def _compact(warehouse: Warehouse, _: Namespace) -> None:
    """Purge superseded rows from the landing tables."""
    print("days rewritten:", warehouse.lake.compact())


def _expire(warehouse: Warehouse, args: Namespace) -> None:
    """Exclude raw data past its retention period from all reads, and list its folders for deletion."""
    expire_fn = archive.archive_and_expire if args.archive else expire_raw
    for path in expire_fn(warehouse.lake, warehouse.run_at.date()):
        print(path)


def _rebuild_from_archive(warehouse: Warehouse, _: Namespace) -> None:
    """Rebuild every model from both archived and retained raw data."""
    print(archive.rebuild(warehouse, archive.FullHistory(warehouse.lake)))


def _try_release(warehouse: Warehouse, args: Namespace) -> None:
    """Build with a new history start date in another environment and list the rows that would change."""
    candidate_settings = replace(
        warehouse.lake.settings,
        environment=args.environment,
        history_floor=args.history_floor,
    )
    write_or_show(
        dry_run_release(warehouse, warehouse.source().landing, candidate_settings), args
    )


def _register_recipients(warehouse: Warehouse, args: Namespace) -> None:
    """Upsert parcel recipients into the restricted zone of the lake."""
    RecipientDirectory(warehouse.lake).register(
        warehouse.lake.spark.read.parquet(args.recipients)
    )


def _erase(warehouse: Warehouse, args: Namespace) -> None:
    """Erase the recipients listed in a text file, one ID per line."""
    requests_df = warehouse.lake.spark.read.text(args.requests).toDF("recipient_id")
    print(
        "entries erased:",
        RecipientDirectory(warehouse.lake).erase(requests_df, warehouse.run_at),
    )


def _train(warehouse: Warehouse, args: Namespace) -> None:
    """Train and save a model, and log evaluation metrics for journeys since the split time."""
    PREDICTORS[args.predictor](Folder(warehouse.lake.spark, args.model)).train(
        warehouse.star(), args.split
    )


def _stream(warehouse: Warehouse, args: Namespace) -> None:
    """Run a streaming job over files as they arrive in the source tables."""
    runner = StreamRunner(warehouse.lake, args.every)
    inputs = _get_input_tables(warehouse, args)
    job_spec = STREAM_JOB_SPECS[args.lane]
    job_spec.start(runner, inputs, args.files_per_batch).awaitTermination()


def register(commands: Commands) -> None:
    """Register the job commands and their arguments."""
    run_parser = commands.add(_run, reads_source=True)
    load_parser = commands.add(_load, reads_source=True)
    run_parser.add_argument(
        "--steps",
        help="CSV file of the step list (default: the source's table, else the lake's)",
    )
    run_parser.add_argument(
        "--allow-stale",
        action="store_true",
        help="build even if the feed is more than a day old",
    )
    for ingest_parser in (run_parser, load_parser):
        ingest_parser.add_argument(
            "--format",
            choices=_FEED_FORMATS,
            default="parquet",
            help="how the feeds are stored",
        )
    for build_parser in (run_parser, commands.add(_build)):
        build_parser.add_argument("--mode", choices=_BUILD_MODES, default="routine")

    for command in (_adopt, _load_product_events):
        commands.add(command, reads_source=True)
    for command in (
        _freshness,
        _build_merchant_history,
        _replay_quarantine,
        _compact,
        _rebuild_from_archive,
    ):
        commands.add(command)
    commands.add(_expire).add_argument(
        "--archive", action="store_true", help="copy expiring days to the archive first"
    )
    commands.add(_seed).add_argument("steps", help="CSV file of the step list")
    commands.add(_check).add_argument(
        "--publish", action="store_true", help="export the scorecard if all checks pass"
    )
    commands.add(_full_refresh).add_argument(
        "--allow-shorter-history", action="store_true", help="even if raw expired"
    )
    commands.add(_register_recipients).add_argument(
        "recipients", help="Parquet table with one row per parcel"
    )
    commands.add(_erase).add_argument("requests", help="text file of recipient ids")

    backfill_parser = commands.add(_backfill)
    backfill_parser.add_argument(
        "start", type=date.fromisoformat, help="first event day"
    )
    backfill_parser.add_argument(
        "end", type=date.fromisoformat, help="the day after the last"
    )

    release_parser = commands.add(_try_release, yields_table=True)
    release_parser.add_argument(
        "environment",
        help="where the candidate is built; it must hold no warehouse of its own",
    )
    release_parser.add_argument(
        "--history-floor",
        type=date.fromisoformat,
        required=True,
        help="the candidate's first day",
    )

    train_parser = commands.add(_train)
    train_parser.add_argument("predictor", choices=PREDICTORS)
    train_parser.add_argument("model", help="new folder to save the model in")
    train_parser.add_argument(
        "--split",
        type=instant,
        required=True,
        help="learn only from deliveries before this time",
    )

    stream_parser = commands.add(_stream, reads_source=True)
    stream_parser.add_argument("lane", choices=STREAM_JOB_SPECS)
    stream_parser.add_argument(
        "--every",
        help="keep running, with a batch at this interval, such as '1 minute'",
    )
    stream_parser.add_argument("--files-per-batch", type=int, default=1000)
