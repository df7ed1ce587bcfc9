"""Joins between a large table and the comparatively few rows affected by a load or batch.

The smaller side is broadcast if its row count allows, which avoids shuffling the table; otherwise
Spark chooses the join strategy. It is read more than once, so it should be stored or checkpointed.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, lit, pmod, xxhash64

from waybill.operators import sizing
from waybill.session import reliable_checkpoint

# Scanning a table more times than this costs more than shuffling it once.
_MAX_PASSES = 4


def selective_join(
    table: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: Literal["inner", "left", "left_semi", "left_anti"] = "inner",
    picked_rows: int | None = None,
) -> DataFrame:
    """Join ``table`` to a narrow ``lookup``, broadcast if small. Pass its size as ``picked_rows`` to skip counting."""
    picked_rows = lookup.count() if picked_rows is None else picked_rows
    return table.join(sizing.broadcast_if_few_rows(lookup, picked_rows), list(on), how)


def prefilter_by_keys(
    table: DataFrame, lookup: DataFrame, on: Sequence[str], picked_rows: int
) -> DataFrame:
    """Semi-join ``table`` to ``lookup`` if the lookup can be broadcast; otherwise return ``table`` unfiltered.

    Intended for callers that next aggregate by the key, which reduces skew, and then drop the unmatched keys.
    """
    can_broadcast = picked_rows <= sizing.BROADCAST_ROWS
    return (
        selective_join(table, lookup, on, "left_semi", picked_rows)
        if can_broadcast
        else table
    )


def key_hash(on: Sequence[str]) -> Column:
    """Return ``_hash``, an 8-byte hash to shuffle instead of the join key. Collisions can cause false matches."""
    return xxhash64(*[col(name).cast("string") for name in on]).alias("_hash")


def sparse_join(
    table: DataFrame, lookup: DataFrame, on: Sequence[str], picked_rows: int
) -> list[DataFrame]:
    """Return an inner join in chunks, for a ``lookup`` that may be large but is mostly unmatched.

    A semi-join on key hashes prunes unmatched rows. The rest are broadcast in one or a few chunks, which
    the caller evaluates sequentially. If too many chunks are needed, Spark chooses the join strategy.
    """
    if picked_rows > sizing.BROADCAST_ROWS:
        candidates = lookup.select("*", key_hash(on)).join(
            table.select(key_hash(on)), "_hash", "left_semi"
        )
        lookup = reliable_checkpoint(candidates.drop("_hash"))
        picked_rows = lookup.count()
    num_passes = -(-picked_rows // sizing.BROADCAST_ROWS)
    if not 1 < num_passes <= _MAX_PASSES:
        return [selective_join(table, lookup, on, picked_rows=picked_rows)]
    chunk_id = pmod(key_hash(on), lit(num_passes))
    return [
        table.join(broadcast(lookup.filter(chunk_id == index)), list(on))
        for index in range(num_passes)
    ]
