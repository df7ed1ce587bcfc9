"""Helpers for building column expressions."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql.functions import expr, find_in_set, lit, nullif


def aliased_exprs(**expressions: str) -> list[Column]:
    """Convert ``name="SQL expression"`` pairs to aliased columns, preserving order."""
    return [
        expr(f"{expression} AS `{name}`") for name, expression in expressions.items()
    ]


def non_empty(text: Column) -> Column:
    """Replace empty strings with null."""
    return nullif(text, lit(""))


def is_one_of(text: Column, values: Collection[str]) -> Column:
    """Test membership like ``isin``, but faster inside higher-order functions, which do not use codegen."""
    if not values or any("," in value for value in values):
        return text.isin(list(values))
    return find_in_set(text, lit(",".join(values))) > 0
