"""Reference implementations of each query in plain DuckDB SQL.

The statements are in each package's ``sql`` directory. They are written for clarity rather than
scale, and the tests compare the Spark jobs' results against them. A file can start with:

``-- uses: a, b``
    to read the results of the files ``a.sql`` and ``b.sql`` as tables;
``-- swaps: a=b``
    to substitute ``b`` for ``a`` in all of its dependencies.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path


@cache
def _load_sql_files() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.glob("*/sql/*.sql")
    }


def _parse_header(sql: str, label: str) -> list[str]:
    return [
        item.strip()
        for line in re.findall(rf"^-- {label}: (.*)$", sql, re.MULTILINE)
        for item in line.split(",")
    ]


def names() -> set[str]:
    """Return the names of all statements."""
    return set(_load_sql_files())


def build_statement(name: str) -> str:
    """Return a statement with its dependencies inlined as CTEs. Input tables must exist as views of the same name."""
    substitutions = dict(
        pair.split("=") for pair in _parse_header(_load_sql_files()[name], "swaps")
    )
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = _load_sql_files()[substitutions.get(cte_name, cte_name)]
        for dependency in _parse_header(sql, "uses"):
            add_cte(dependency)
        ctes.setdefault(cte_name, f"{cte_name} AS (\n{sql})")

    add_cte(name)
    return "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM {name}"
