"""Exact set membership using a Bloom filter cascade, built and probed entirely in Spark SQL.

The first level holds the members. The second holds the first level's false positives (non-members),
the third holds the second's false positives (members), and so on until a level has none. A key is a
member if the first level to reject it is one that holds non-members. The result is exact for every key that
the cascade was built over, at a few bytes per member regardless of the number of non-members.
"""

from __future__ import annotations

import json
import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    explode,
    expr,
    forall,
    getbit,
    lit,
    pmod,
    sequence,
    shiftright,
    to_json,
    xxhash64,
)

from waybill.llm.expressions import nested_literal
from waybill.llm.storage import materialize

# Each level costs a few Spark jobs, so use a false positive rate below the space-optimal 1/2 to get fewer levels.
MAX_ERROR_RATE = 1 / 64


@dataclass(frozen=True)
class BloomLevel:
    """A single Bloom filter, stored as 64-bit words."""

    words: list[int]
    probes: int
    seed: int

    @classmethod
    def of(
        cls, keys: DataFrame, key_count: int, error_rate: float, seed: int
    ) -> BloomLevel:
        """Build a filter from the ``key`` column. Only the filter's words are collected to the driver."""
        probe_count = math.ceil(-math.log2(error_rate))
        word_count = math.ceil(key_count * probe_count / math.log(2) / 64)
        bit = _bit_index(col("key"), seed, col("probe"), word_count)
        words_df = (
            keys.select("key", explode(_probe_indices(probe_count)).alias("probe"))
            .select(
                shiftright(bit, 6).alias("place"), (bit % 64).cast("int").alias("shift")
            )
            .groupBy("place")
            .agg(expr("bit_or(shiftleft(1L, shift))").alias("word"))
            .agg(to_json(collect_list(array("place", "word"))))
        )
        words = dict(json.loads(words_df.first()[0]))
        return cls(
            [words.get(index, 0) for index in range(word_count)], probe_count, seed
        )

    def admits(self, key: Column) -> Column:
        """Return whether all of a key's bits are set. False positives are possible, false negatives are not."""
        words = nested_literal(self.words, "ARRAY<LONG>")

        def is_bit_set(probe: Column) -> Column:
            bit = _bit_index(key, self.seed, probe, len(self.words))
            return getbit(words[shiftright(bit, 6)], (bit % 64).cast("int")) == 1

        return forall(_probe_indices(self.probes), is_bit_set)


def _probe_indices(probe_count: int) -> Column:
    return sequence(lit(1), lit(probe_count))


def _bit_index(key: Column, seed: int, probe: Column, word_count: int) -> Column:
    # Hash the seed first so that keys that collide on one level do not collide on the next.
    return pmod(xxhash64(lit(seed), probe, key), lit(64 * word_count))


@dataclass(frozen=True)
class BloomCascade:
    """A sequence of Bloom filters that alternately hold members and non-members."""

    levels: tuple[BloomLevel, ...]

    @classmethod
    def build(cls, members: DataFrame, universe: DataFrame) -> BloomCascade:
        """Build a cascade that separates the distinct keys of ``members`` from all other keys in ``universe``.

        Both have a ``key`` column; ``universe`` may contain duplicates. Each level is sized for fewer false
        positives than it has keys, so the cascade grows with the members but only logarithmically with the universe.
        """
        levels: list[BloomLevel] = []
        included = members
        included_count = members.count()
        excluded = universe
        excluded_count = universe.count() if included_count else 0
        while included_count:
            error_rate = min(MAX_ERROR_RATE, included_count / max(excluded_count, 1))
            level = BloomLevel.of(
                included, included_count, error_rate, seed=len(levels)
            )
            matches = excluded.filter(level.admits(col("key")))
            false_positives = materialize(
                matches if levels else _distinct_non_members(matches, members)
            )
            levels.append(level)
            excluded = included
            excluded_count = included_count
            included = false_positives
            included_count = false_positives.count()
        return cls(tuple(levels))

    def contains(self, key: Column) -> Column:
        """Return whether a key is a member. The result is exact only for keys in the universe."""
        is_member = lit(False)
        for level in reversed(self.levels):
            is_member = level.admits(key) & ~is_member
        return is_member


def _distinct_non_members(keys: DataFrame, members: DataFrame) -> DataFrame:
    """Return the distinct keys not in ``members``. Map-side aggregation keeps hot keys from causing skew."""
    flagged = keys.selectExpr("key", "false AS is_member").union(
        members.selectExpr("key", "true")
    )
    return (
        flagged.groupBy("key")
        .agg(F.max("is_member").alias("is_member"))
        .filter("NOT is_member")
        .select("key")
    )
