"""Run the parcel tracking jobs against a lake. A command that finds a failure exits with status 1.

The environment and its secrets come from WAYBILL_ENV, WAYBILL_SALT and WAYBILL_MASKING_TAG.
"""

from __future__ import annotations

import argparse
import logging
import sys
from collections.abc import Sequence
from datetime import UTC, datetime

from waybill.cli import jobs, reading
from waybill.cli.common import Commands, instant
from waybill.models.warehouse import Warehouse
from waybill.plans.build import BuildRefusedError
from waybill.session import create_session
from waybill.settings import Settings, UnsafeSettingsError
from waybill.sources.folder import Folder
from waybill.sources.lake import Lake

# Errors with self-explanatory messages, reported without a stack trace.
_EXPECTED_ERRORS = (
    UnsafeSettingsError,
    BuildRefusedError,
    FileExistsError,
    FileNotFoundError,
    PermissionError,
)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="waybill", description=__doc__)
    parser.add_argument(
        "--lake",
        required=True,
        help="root folder of the lake, on storage that executors share",
    )
    parser.add_argument(
        "--at",
        type=instant,
        default=datetime.now(UTC),
        help="time of the run (default: now)",
    )
    parser.add_argument(
        "--rows", type=int, default=200, help="rows to print of each table"
    )
    commands = Commands(parser)
    jobs.register(commands)
    reading.register(commands)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the process exit code."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("waybill").setLevel(logging.INFO)
    try:
        lake = Lake(Folder(create_session(), args.lake), Settings.from_environment())
        error_message = args.command(Warehouse(lake, args.at), args)
    except _EXPECTED_ERRORS as exc:
        error_message = str(exc)
    if error_message:
        print(f"waybill: {error_message}", file=sys.stderr)
    return 1 if error_message else 0
