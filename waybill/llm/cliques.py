"""Find cliques of near-duplicates by comparing each shingle set with the centre of its candidate group.

The centre of a group (``crowd``) holds the shingles present in more than half of its sets. Any two sets close
enough to the centre are guaranteed to match, whichever shingles differ. These sets form a clique, so each
set's link count within it can be computed by subtraction instead of pairwise comparison.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, struct

from waybill.llm.skip_join import JaccardThreshold
from waybill.llm.storage import materialize
from waybill.operators.salted_join import salted_join
from waybill.operators.selective_join import selective_join


def find_cliques(
    shingle_sets: DataFrame, groups: DataFrame, threshold: JaccardThreshold
) -> DataFrame:
    """Return ``doc_id, clique, links`` for the sets guaranteed to match every other set in their clique.

    ``shingle_sets`` has ``doc_id, size, copies, shingles``; ``groups`` assigns some of them one ``crowd`` each. Both
    must be materialized. ``clique`` is the clique's smallest id, and ``links`` sums ``copies`` over its other sets.
    """
    exploded = selective_join(shingle_sets, groups, ["doc_id"]).withColumn(
        "shingle", explode("shingles")
    )
    shingle_counts = materialize(
        exploded.groupBy("crowd", "shingle")
        .agg(count("*").alias("votes"))
        .filter("votes > 1")
    )
    group_sizes = materialize(groups.groupBy("crowd").agg(count("*").alias("voters")))
    majority_shingles = salted_join(
        shingle_counts, group_sizes, "crowd", "shingle"
    ).filter("2 * votes > voters")
    # A centre is less than twice its group's mean set size, which bounds each window partition.
    centre_size = count("*").over(Window.partitionBy("crowd")).alias("centre_size")
    join_key = struct("crowd", "shingle").alias("entry")
    centres = materialize(majority_shingles.select(join_key, centre_size))

    doc_cols = ["doc_id", "size", "copies", "crowd"]
    overlaps = (
        salted_join(exploded.select(*doc_cols, join_key), centres, "entry", "doc_id")
        .groupBy(*doc_cols, "centre_size")
        .count()
    )
    close_sets = materialize(
        overlaps.filter(
            threshold.is_close(col("size"), col("centre_size"), col("count"))
        )
    )
    totals = materialize(
        close_sets.groupBy("crowd").agg(
            F.min("doc_id").alias("clique"), F.sum("copies").alias("total")
        )
    )
    members = salted_join(close_sets, totals, "crowd", "doc_id")
    return members.selectExpr("doc_id", "clique", "total - copies AS links").filter(
        "links > 0"
    )
