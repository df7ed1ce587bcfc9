"""Column expressions shared by multiple operators."""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    from_json,
    lit,
    regexp_count,
    transform,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def word_count(text: Column | str) -> Column:
    """Count the words in ``text``, returning 0 for null."""
    return regexp_count(null_to_empty(text), lit(WORD_PATTERN)).cast("long")


def nested_literal(value: list | dict, data_type: str) -> Column:
    """Build a nested literal from a single JSON string, which the optimiser parses once."""
    return from_json(lit(json.dumps(value)), data_type)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Compute ``value`` once and pass it to ``body``. Inside lambdas, Spark would recompute it at each use."""
    return transform(array(value), lambda bound: body(bound))[0]
