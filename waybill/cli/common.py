"""Shared CLI helpers for registering commands and writing their output."""

from __future__ import annotations

from argparse import ArgumentParser, Namespace
from collections.abc import Callable
from datetime import UTC, datetime

from pyspark.sql import DataFrame

from waybill.models.warehouse import Warehouse

# A command returns None on success, or an error message on failure.
Command = Callable[[Warehouse, Namespace], str | None]


class Commands:
    """Registry of subcommands. Each is named after its function and uses the docstring as help text."""

    def __init__(self, parser: ArgumentParser) -> None:
        self._subparsers = parser.add_subparsers(required=True, metavar="command")

    def add(
        self, command: Command, reads_source: bool = False, yields_table: bool = False
    ) -> ArgumentParser:
        """Register a command and return its subparser so the caller can add more arguments."""
        name = command.__name__.strip("_").replace("_", "-")
        parser = self._subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        parser.set_defaults(command=command, out=None)
        if reads_source:
            parser.add_argument("source", help="folder of input tables")
        if yields_table:
            parser.add_argument(
                "--out",
                help="write all rows to this new Parquet folder instead of printing some",
            )
        return parser


def write_or_show(df: DataFrame, args: Namespace) -> None:
    """Write a DataFrame to ``--out`` as Parquet if set; otherwise show the first ``--rows`` rows."""
    if args.out:
        df.write.parquet(args.out)
    else:
        df.show(args.rows, truncate=False)


def instant(text: str) -> datetime:
    """Parse an ISO-8601 timestamp into a UTC datetime, assuming UTC if it has no offset."""
    parsed = datetime.fromisoformat(text)
    return parsed.astimezone(UTC) if parsed.tzinfo else parsed.replace(tzinfo=UTC)
