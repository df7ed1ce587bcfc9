"""Helpers for comparing Spark results with each other, brute-force references and DuckDB queries."""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import product
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

Record = tuple[object, ...]


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Return an in-memory DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection


def records(table: pa.Table) -> list[Record]:
    """Convert an Arrow table to row tuples, casting timestamps to naive UTC to match the reference queries."""
    columns = (
        (
            column.cast(pa.timestamp("us"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in table.columns
    )
    return list(zip(*(column.to_pylist() for column in columns), strict=True))


def _sort_rows(rows: Sequence[Record]) -> list[Record]:
    return sorted(
        rows,
        key=lambda row: [repr(value) for value in row if not isinstance(value, float)],
    )


def _values_equal(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return type(actual) is type(expected) and actual == expected


def assert_same_rows(
    actual: pa.Table, connection: duckdb.DuckDBPyConnection, query: str
) -> None:
    """Assert that ``actual`` has the same column names and rows as the query result, ignoring row order."""
    relation = connection.sql(query)
    assert actual.column_names == list(
        relation.columns
    ), f"{actual.column_names} != {relation.columns}"
    actual_rows = _sort_rows(records(actual))
    expected_rows = _sort_rows(relation.fetchall())
    for got, expected in zip(actual_rows, expected_rows, strict=False):
        assert all(
            map(_values_equal, got, expected)
        ), f"\n     got {got}\nexpected {expected}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, expected {len(expected_rows)}"


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[Record]:
    """Collect the given columns (all by default) as row tuples in a deterministic order."""
    return sorted(records(df.select(*columns or "*").toArrow()), key=repr)


def list_parquet_files(path: str) -> set[str]:
    """Recursively list the Parquet files under ``path``. Each write produces new file names."""
    return {str(file) for file in Path(path).rglob("*.parquet")}


def floyd_warshall(edges: Sequence[tuple[object, object, int]]) -> list[Record]:
    """Compute all-pairs shortest path costs and hop counts using the Floyd-Warshall algorithm."""
    best = {
        (origin, destination): (cost, 1)
        for origin, destination, cost in edges
        if origin != destination
    }
    nodes = {node for pair in best for node in pair}
    for via, origin, destination in product(nodes, repeat=3):
        if (
            origin != destination
            and (origin, via) in best
            and (via, destination) in best
        ):
            candidate = tuple(
                map(sum, zip(best[origin, via], best[via, destination], strict=True))
            )
            best[origin, destination] = min(
                best.get((origin, destination), candidate), candidate
            )
    return sorted(((*pair, *route) for pair, route in best.items()), key=repr)
