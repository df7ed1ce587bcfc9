"""Weighted source mixing that samples whole documents to match per-source word budgets.

Each source's target is split into full passes and a remainder. To fill the remainder, documents are counted
by exact length, a bounded knapsack sets a quota per length, and a seeded ordering selects the documents.
A source's task receives only the length histogram: ``n`` words give fewer than ``sqrt(2n) + 1`` distinct lengths.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    least,
    lit,
    map_from_arrays,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    to_json,
    when,
    xxhash64,
)

from waybill.llm.batches import ship_library
from waybill.llm.expressions import word_count
from waybill.llm.storage import materialize
from waybill.llm.subset_sum import fit_budget
from waybill.operators.ordered import with_running_totals, with_sequence
from waybill.operators.salted_join import salted_join

Weights = Mapping[str | None, float] | Sequence[float]


def plan_mix(
    documents: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_repeats: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Return ``doc_id, size, source_size, target, taken, source, copies`` for every row.

    ``weights`` is either a mapping from source to weight, where missing sources get 0, or a sequence
    cycled over the sources in code point order. Null is a separate source and sorts last. The budget,
    ``share`` of the total word count, is allocated by weight. Each target is capped at ``max_repeats``
    times its source's size, and the excess is redistributed among the other sources.

    ``copies`` is the number of times a document is sampled, and ``taken`` is the resulting word count.
    Documents without words are never sampled. Duplicate rows and null ids are treated as ordinary
    documents. The result is deterministic for the same rows and seed. Empty input gives empty output,
    and extra columns are ignored.
    """
    copies = expr("IF(size = 0, 0, passes + INT(is_chosen))")
    sampled_words = (copies * col("size")).alias("taken")
    plan = _build_sampling_plan(documents, weights, share, max_repeats, seed)
    return plan.select(
        "draw.doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        "source",
        copies.alias("copies"),
    )


def mix_documents(
    documents: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_repeats: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Return each row of ``documents``, with all its columns, as many times as :func:`plan_mix` samples it.

    The plan is reduced to one cutoff per source and length: the highest sampling key that gets an extra copy.
    Rows are compared with these cutoffs, so no text is shuffled as long as the cutoffs can be broadcast.
    Rows with the same id, source and length tie on the sampling key, so their copies are split among them.
    """
    plan = _build_sampling_plan(documents, weights, share, max_repeats, seed).filter(
        "size > 0"
    )
    counts = [count_if("is_chosen").alias("chosen"), count("*").alias("tied")]
    cutoff = F.max(when(col("chosen") > 0, struct("draw", "chosen", "tied"))).alias(
        "last"
    )
    cutoffs = materialize(
        plan.groupBy("cell", "passes", "draw")
        .agg(*counts)
        .groupBy("cell", "passes")
        .agg(cutoff)
    )

    keyed = documents.select(
        struct("source", word_count("text").alias("size")).alias("cell"),
        _sampling_key(seed),
        # Include the input partition id in the salt so that even exact duplicates are distributed.
        xxhash64("doc_id", spark_partition_id()).alias("spread"),
        struct("*").alias("row"),
    )
    joined = salted_join(keyed, cutoffs, "cell", "spread")
    needs_tiebreak = expr("(draw = last.draw AND last.chosen < last.tied) IS TRUE")
    mixed = joined.filter(~needs_tiebreak).selectExpr(
        "row", "passes", "(draw <= last.draw) IS TRUE AS is_chosen"
    )
    if not cutoffs.filter("last.chosen < last.tied").isEmpty():
        tied = joined.filter(needs_tiebreak).withColumn(
            "draw", xxhash64(to_json("row"))
        )
        resolved = _with_rank(_materialize_with_row_ids(tied), ["cell"]).selectExpr(
            "row", "passes", "rank <= last.chosen"
        )
        mixed = mixed.union(resolved)
    return mixed.selectExpr(
        "row", "explode(array_repeat(0, INT(passes) + INT(is_chosen)))"
    ).select("row.*")


def _build_sampling_plan(
    documents: DataFrame, weights: Weights, share: float, max_repeats: int, seed: int
) -> DataFrame:
    """Return each row's sampling key ``draw``, its source's full ``passes``, and the extra-copy flag ``is_chosen``."""
    doc_sizes = _materialize_with_row_ids(
        documents.select(
            _sampling_key(seed), "source", word_count("text").alias("size")
        )
    )
    # Wrap join keys in structs to make the joins null-safe.
    histogram = materialize(
        doc_sizes.groupBy(struct("source").alias("origin"), "size").count()
    )
    sources = materialize(
        histogram.groupBy("origin").agg(
            F.sum(col("size") * col("count")).alias("source_size")
        )
    )
    targets = materialize(
        _with_targets(materialize(_with_weights(sources, weights)), share, max_repeats)
    )
    quotas = materialize(
        _compute_quotas(salted_join(histogram, targets, "origin", "size"), seed)
    )
    ranked = _with_rank(doc_sizes, ["source", "size"]).withColumn(
        "cell", struct("source", "size")
    )
    return salted_join(ranked, quotas, "cell", "serial").withColumn(
        "is_chosen", col("rank") <= col("quota")
    )


def _sampling_key(seed: int) -> Column:
    return struct(xxhash64(lit(seed), "doc_id").alias("hash"), "doc_id").alias("draw")


def _materialize_with_row_ids(df: DataFrame) -> DataFrame:
    """Materialize ``df`` with a unique row id, ``serial``, so that any number of duplicates can be split into ranges."""
    return materialize(df.withColumn("serial", monotonically_increasing_id()))


def _with_rank(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``rank``, the 1-based row number within each group, ordered by ``draw``."""
    totals = with_running_totals(
        df.withColumn("one", lit(1)), keys, ["draw", "serial"], ["one"]
    )
    return totals.select(*df.columns, col("one_running").alias("rank"))


def _with_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    if (
        min(weights.values() if isinstance(weights, Mapping) else weights, default=-1)
        < 0
    ):
        raise ValueError("give at least one weight, and no negative one")
    source = col("origin.source")
    if isinstance(weights, Mapping):
        names = [name for name in weights if name is not None]
        weight_map = map_from_arrays(
            lit(names).cast("ARRAY<STRING>"),
            lit([float(weights[name]) for name in names]),
        )
        weight = when(source.isNull(), float(weights.get(None, 0))).otherwise(
            weight_map[source]
        )
        return sources.withColumn("weight", coalesce(weight, lit(0.0)))
    numbered = with_sequence(
        sources.withColumn("is_null", source.isNull()), ["is_null", "origin"]
    )
    weight = lit([float(weight) for weight in weights])[
        (col("sequence_no") - 1) % len(weights)
    ]
    return numbered.select(*sources.columns, weight.alias("weight"))


def _with_targets(sources: DataFrame, share: float, max_repeats: int) -> DataFrame:
    """Allocate the budget by water-filling: find the level at which the targets ``min(cap, weight * level)`` sum to it.

    Sources reach their caps in order of ``cap / weight``. Each source gives a candidate level by assuming that only
    the preceding sources are capped. Every candidate is a lower bound, and the first uncapped source's is exact.
    """
    budget = share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    sources = sources.withColumn("cap", max_repeats * col("source_size"))
    weighted = sources.filter("weight > 0").withColumn("full_at", expr("cap / weight"))
    totals = with_running_totals(weighted, [], ["full_at", "origin"], ["cap", "weight"])
    uncapped_weight = expr("greatest(weight_total - weight_running, 0) + weight")
    level = (
        totals.agg(
            F.max((budget - expr("cap_running - cap")) / uncapped_weight)
        ).first()[0]
        or 0.0
    )
    return sources.select(
        "origin", "source_size", least("cap", col("weight") * level).alias("target")
    )


def _compute_quotas(histogram: DataFrame, seed: int) -> DataFrame:
    """Return, per source and length, the full ``passes`` and the ``quota`` of documents that get an extra copy."""

    def compute_source_quotas(group: pa.Table) -> pa.Table:
        group = group.sort_by("size")
        sizes = group["size"].to_numpy()
        counts = group["count"].to_numpy()
        passes, remainder = divmod(
            round(group["target"][0].as_py()), max(group["source_size"][0].as_py(), 1)
        )
        rng = np.random.default_rng(group["seed"][0].as_py() % 2**64)
        quota = np.zeros_like(counts)
        quota[sizes > 0] = fit_budget(
            sizes[sizes > 0], counts[sizes > 0], remainder, rng
        )
        passthrough_columns = {
            name: group[name] for name in ("cell", "source_size", "target")
        }
        return pa.table(
            passthrough_columns
            | {"passes": np.full(len(quota), passes), "quota": quota}
        )

    ship_library(histogram.sparkSession.sparkContext)
    seeded = histogram.withColumns(
        {"seed": xxhash64(lit(seed), "origin"), "cell": struct("origin.source", "size")}
    )
    schema = "cell STRUCT<source STRING, size LONG>, source_size LONG, target DOUBLE, passes LONG, quota LONG"
    return seeded.groupBy("origin").applyInArrow(compute_source_quotas, schema)
