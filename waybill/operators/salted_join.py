"""A many-to-one join that salts hot keys to distribute them across tasks."""

from __future__ import annotations

from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    count,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from waybill.operators import sizing
from waybill.session import reliable_checkpoint


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    spread_by: str,
    how: Literal["inner", "left"] = "inner",
) -> DataFrame:
    """Join ``df`` to ``lookup``, which must be stored or checkpointed and have one narrow row per ``key``.

    A small ``lookup`` is broadcast. Otherwise the rows of each hot key are salted by a hash of
    ``spread_by``, and only that key's lookup row is replicated for each salt. Spark's AQE skew join
    handling is not enough here: it is skipped when the next step groups by the join key.
    """
    if lookup.count() <= sizing.BROADCAST_ROWS:
        return df.join(broadcast(lookup), key, how)

    # A hot key has more than one slice's worth of samples, so there are fewer than MAX_SLICES hot keys.
    _, sample = sizing.sample_for_slicing(df.select(key))
    salts_per_key = sample.groupBy(key).agg(
        ceil(count("*") / sizing.SAMPLES_PER_SLICE).alias("_salts")
    )
    hot_keys = broadcast(reliable_checkpoint(salts_per_key.filter("_salts > 1")))

    salt_count = coalesce("_salts", lit(1))
    salted = df.join(hot_keys, key, "left").withColumn(
        "_salt", pmod(xxhash64(spread_by), salt_count)
    )
    replicated = lookup.join(hot_keys, key, "left").withColumn(
        "_salt", explode(sequence(lit(0), salt_count - 1))
    )
    return (
        salted.drop("_salts")
        .join(replicated.drop("_salts"), [key, "_salt"], how)
        .drop("_salt")
    )
