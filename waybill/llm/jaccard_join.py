"""An exact Jaccard self-join on word shingles that returns connected components and link counts instead of pairs.

1. Deduplicate documents with identical shingle sets, keeping one representative.
2. Filter out shingles that occur only once, then prune sets with too few left to meet the threshold.
   Sets of equal size that differ only in those shingles (e.g. filled-in templates) have the same profile:
   their overlap with any other set is identical, so only one representative is joined.
3. Apply prefix filtering: two linked sets must share a shingle in their prefixes (their rarest shingles).
   Each prefix shingle is owned by a leader, the smallest id that has it, and each set is replicated once
   per leader. Near-duplicates are therefore compared under a few leaders rather than once per shingle.
4. For hot leaders, :mod:`waybill.llm.cliques` derives the links among near-duplicates in linear time
   from their distance to the group's centre.
5. Join the remaining pairs under each leader with :mod:`waybill.llm.skip_join`. Large groups are
   partitioned into blocks, with one tile per pair of blocks, so no task holds a whole group.
6. Each tile emits one row per linked set, with its link count and one edge of a spanning forest.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    floor,
    greatest,
    isnotnull,
    least,
    lit,
    max_by,
    posexplode,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from waybill.llm.cliques import find_cliques
from waybill.llm.components import connected_components
from waybill.llm.shared_shingles import find_shared_shingles, summarise_shingle_sets
from waybill.llm.skip_join import JaccardThreshold, Tile
from waybill.llm.storage import materialize, estimate_task_count
from waybill.operators import sizing
from waybill.operators.salted_join import salted_join
from waybill.operators.selective_join import selective_join

# Upper bounds on the average number of sets and shingles per block.
BLOCK_SETS = 1024
BLOCK_SHINGLES = 2**19


def similarity_classes(
    documents: DataFrame, width: int = 5, percent: int = 80
) -> DataFrame:
    """Return ``doc_id, n_shingles, component_id, n_links`` for every document.

    Each document is represented by its set of ``width``-word shingles, with ASCII letters lower-cased; a
    shorter text is a single shingle. Two documents are linked when their Jaccard similarity is at least
    ``percent`` percent. ``component_id`` is the smallest id in the connected component, and ``n_links``
    counts direct neighbours, including exact duplicates. Shingles are compared by 64-bit hash.

    Null texts and texts without words have an empty set and no links. Rows are deduplicated by
    ``doc_id``, keeping the lexicographically greatest text, and rows with a null id are dropped.
    Empty input gives empty output, and other columns are ignored.
    """
    if width < 1 or not 0 < percent <= 100:
        raise ValueError("width must be positive and percent between 1 and 100")
    texts = documents.selectExpr("CAST(doc_id AS LONG)", "text").filter(
        "doc_id IS NOT NULL"
    )
    texts = sizing.repartition_if_small(texts)
    summary = materialize(summarise_shingle_sets(texts, width))
    if not summary.groupBy("doc_id").count().filter("count > 1").isEmpty():
        texts = materialize(texts.groupBy("doc_id").agg(F.max("text").alias("text")))
        summary = materialize(summarise_shingle_sets(texts, width))

    equal_sets = summary.filter("size > 0").groupBy("digest", "size")
    distinct_sets = materialize(
        equal_sets.agg(F.min("doc_id").alias("doc_id"), count("*").alias("copies"))
    )
    sets = materialize(
        _get_candidate_sets(
            materialize(find_shared_shingles(texts, summary, width)),
            distinct_sets,
            JaccardThreshold(percent),
        )
    )
    components = (
        distinct_sets.join(
            _find_linked_sets(sets, JaccardThreshold(percent)), "doc_id", "left"
        )
        .selectExpr(
            "digest",
            "coalesce(component, doc_id) AS component",
            "coalesce(links, 0) + copies - 1 AS links",
        )
        .filter("links > 0")
    )
    members = summary.select("doc_id", "size", "digest")
    return salted_join(
        members, materialize(components), "digest", "doc_id", "left"
    ).selectExpr(
        "doc_id",
        "size AS n_shingles",
        "coalesce(component, doc_id) AS component_id",
        "coalesce(links, 0) AS n_links",
    )


def drop_near_duplicates(
    documents: DataFrame, width: int = 5, percent: int = 80
) -> DataFrame:
    """Keep rows whose ``doc_id`` is null or the smallest in its component, preserving all columns."""
    duplicate_ids = materialize(
        similarity_classes(documents, width, percent)
        .filter("doc_id != component_id")
        .select("doc_id")
    )
    duplicate_ids = sizing.broadcast_if_few_rows(duplicate_ids, duplicate_ids.count())
    return documents.join(
        duplicate_ids, documents["doc_id"] == duplicate_ids["doc_id"], "left_anti"
    )


def _get_candidate_sets(
    shared_shingles: DataFrame, distinct_sets: DataFrame, threshold: JaccardThreshold
) -> DataFrame:
    """Return the sets that have a shared shingle in their prefix, with all their shared shingles, rarest first."""
    first_shared_position = col("size") - col("count")
    shared_counts = (
        shared_shingles.groupBy("doc_id").count().join(distinct_sets, "doc_id")
    )
    candidates = materialize(
        shared_counts.filter(
            threshold.can_probe(col("size"), first_shared_position)
        ).select("doc_id", "size", "copies")
    )
    sorted_shingles = sort_array(collect_list(struct("frequency", "shingle")))
    candidate_shingles = shared_shingles.join(
        sizing.broadcast_if_few_rows(candidates, candidates.count()), "doc_id"
    )
    return candidate_shingles.groupBy("doc_id", "size", "copies").agg(
        sorted_shingles["shingle"].alias("shingles")
    )


def _find_linked_sets(sets: DataFrame, threshold: JaccardThreshold) -> DataFrame:
    """Return ``doc_id, component, links`` for sets linked to at least one other set."""
    profile = struct(
        "size",
        *[xxhash64(lit(half), "shingles").alias(half) for half in ("high", "low")],
    )
    set_profiles = materialize(
        sets.select(
            "doc_id",
            "copies",
            profile.alias("profile"),
            F.size("shingles").alias("shared"),
        )
    )
    profile_groups = set_profiles.groupBy("profile", "shared").agg(
        F.min("doc_id").alias("doc_id"), F.sum("copies").alias("copies")
    )
    profile_groups = materialize(profile_groups)
    representatives = materialize(
        selective_join(
            sets.drop("copies"), profile_groups.select("doc_id", "copies"), ["doc_id"]
        )
    )
    edges = materialize(_links(representatives, threshold))

    # The intersection of two sets with the same profile is exactly their shared shingles.
    has_internal_links = threshold.can_be_found(
        col("profile.size"), col("profile.size") - col("shared")
    )
    profile_links = (
        profile_groups.join(
            connected_components(edges.select("doc_id", "root")).toDF(
                "doc_id", "component"
            ),
            "doc_id",
            "left",
        )
        .join(
            edges.groupBy("doc_id").agg(F.sum("links").alias("links")), "doc_id", "left"
        )
        .select(
            "profile",
            coalesce("component", "doc_id").alias("component"),
            coalesce("links", lit(0)).alias("outside"),
            when(has_internal_links, col("copies")).alias("inside"),
        )
    )
    sets_with_links = salted_join(
        set_profiles, materialize(profile_links), "profile", "doc_id"
    )
    link_count = col("outside") + coalesce(col("inside") - col("copies"), lit(0))
    return sets_with_links.select(
        "doc_id", "component", link_count.alias("links")
    ).filter("links > 0")


def _links(sets: DataFrame, threshold: JaccardThreshold) -> DataFrame:
    """Return ``doc_id, root, links`` for each clique or tile in which a set has links."""
    members = materialize(_explode_by_leader(sets, threshold))
    hot_assignments = materialize(_assign_hot_leaders(members))
    if hot_assignments.isEmpty():
        return _join_tiles(
            _assign_tiles(sets, members.withColumn("clique", lit(None).cast("long"))),
            threshold,
        )
    cliques = materialize(find_cliques(sets, hot_assignments, threshold))
    tiles = _assign_tiles(
        sets, selective_join(members, cliques.drop("links"), ["doc_id"], "left")
    )
    return _join_tiles(tiles, threshold).unionByName(
        cliques.withColumnRenamed("clique", "root")
    )


def _explode_by_leader(sets: DataFrame, threshold: JaccardThreshold) -> DataFrame:
    """Return ``doc_id, size`` per set and ``leader``, with the prefix shingles ``owned`` by that leader."""
    size, position = col("size"), col("position")
    prefix_length = F.size("shingles") - floor(size * threshold.percent / 100) + 1
    prefixes = (
        sets.withColumn("unshared", size - F.size("shingles"))
        .select(
            "doc_id",
            "size",
            "unshared",
            posexplode(F.slice("shingles", 1, prefix_length.cast("int"))),
        )
        .selectExpr("doc_id", "size", "unshared + pos AS position", "col AS shingle")
        .filter(threshold.can_probe(size, position))
    )
    can_match = (count("*") > 1) & bool_or(threshold.can_be_found(size, position))
    shingle_leaders = prefixes.groupBy("shingle").agg(
        F.min("doc_id").alias("leader"), can_match.alias("is_useful")
    )
    prefixes_with_leader = salted_join(
        prefixes,
        materialize(shingle_leaders.filter("is_useful").drop("is_useful")),
        "shingle",
        "doc_id",
    )
    return prefixes_with_leader.groupBy("doc_id", "size", "leader").agg(
        collect_list("shingle").alias("owned")
    )


def _blocks(set_count: Column, shingle_count: Column) -> Column:
    return least(
        ceil(greatest(set_count / BLOCK_SETS, shingle_count / BLOCK_SHINGLES)),
        set_count,
    )


def _assign_hot_leaders(members: DataFrame) -> DataFrame:
    """Return ``doc_id, crowd``, mapping each set to its largest hot leader (one that spans multiple blocks)."""
    leaders = members.groupBy("leader").agg(
        count("*").alias("sets"), F.sum("size").alias("load")
    )
    hot_leaders = materialize(leaders.filter(_blocks(col("sets"), col("load")) > 1))
    candidates = salted_join(
        members.select("doc_id", "leader"), hot_leaders, "leader", "doc_id"
    )
    return candidates.groupBy("doc_id").agg(
        max_by("leader", struct("sets", "leader")).alias("crowd")
    )


def _assign_tiles(sets: DataFrame, members: DataFrame) -> DataFrame:
    """Replicate each set to its tiles, along with the prefix shingles that each tile owns.

    A leader's largest clique is its ``core``. Core blocks are numbered after the non-core (``loose``)
    blocks and are paired only with those.
    """
    clique_stats = members.groupBy("leader", "clique").agg(
        count("*").alias("sets"), F.sum("size").alias("load")
    )
    core = F.max(when(isnotnull("clique"), struct("sets", "load", "clique"))).alias(
        "core"
    )
    core_sets, core_load = (zeroifnull(col("core")[name]) for name in ("sets", "load"))
    leaders = materialize(
        clique_stats.groupBy("leader")
        .agg(core, F.sum("sets").alias("sets"), F.sum("load").alias("load"))
        .withColumn("loose", _blocks(col("sets") - core_sets, col("load") - core_load))
        .withColumn("blocks", col("loose") + _blocks(core_sets, core_load))
        .withColumn(
            "sent", col("blocks") * (col("load") - core_load) + col("loose") * core_load
        )
        .filter("loose > 0")
        .selectExpr("leader", "core.clique AS core", "loose", "blocks", "sent")
    )
    shuffled_shingle_count = leaders.agg(F.sum("sent")).first()[0] or 0
    return (
        salted_join(members.drop("size"), leaders.drop("sent"), "leader", "doc_id")
        .join(sets, "doc_id")
        .withColumn("draw", xxhash64("doc_id"))
        .withColumn(
            "block",
            expr(
                "IF(clique = core, loose + pmod(draw, blocks - loose), pmod(draw, loose))"
            ),
        )
        .withColumn(
            "other", explode(expr("sequence(0, IF(clique = core, loose, blocks) - 1)"))
        )
        .withColumn("clique", coalesce("clique", "doc_id"))
        .withColumn(
            "tile", expr("least(block, other) * blocks + greatest(block, other)")
        )
        # Single-block tiles compare all pairs; two-block tiles compare only cross-block pairs.
        .withColumn("side", expr("IF(block = other, doc_id, block)"))
        .select(
            "leader",
            "tile",
            "doc_id",
            "size",
            "copies",
            "side",
            "clique",
            "owned",
            "shingles",
        )
        .repartition(
            estimate_task_count(
                sets.sparkSession, shuffled_shingle_count, 4 * BLOCK_SHINGLES
            ),
            "leader",
            "tile",
        )
    )


def _join_tiles(tiles: DataFrame, threshold: JaccardThreshold) -> DataFrame:
    """Return ``doc_id, root, links`` per tile, where ``root`` is the smallest id in the tile-local component.

    Links within a clique are excluded because they have already been counted.
    """

    def join_tile(sets: pa.Table) -> pa.Table:
        sets = sets.sort_by([("size", "ascending"), ("doc_id", "ascending")])
        doc_ids, sizes, copies, sides = (
            sets[name].to_numpy() for name in ("doc_id", "size", "copies", "side")
        )
        cliques = sets["clique"].to_numpy()
        shingles = sets["shingles"].combine_chunks()
        encoded = shingles.flatten().dictionary_encode()
        is_owned = np.array(
            pc.is_in(encoded.dictionary, sets["owned"].combine_chunks().flatten())
        )
        lengths = shingles.value_lengths().to_numpy()
        tokens = encoded.indices.to_numpy()

        link_counts = np.zeros_like(copies)
        roots = doc_ids.copy()
        for member, neighbours in Tile(
            sizes, lengths, tokens, is_owned, sides, threshold
        ).links():
            neighbours = neighbours[cliques[neighbours] != cliques[member]]
            link_counts[member] += copies[neighbours].sum()
            link_counts[neighbours] += copies[member]
            roots_to_merge = roots[np.append(neighbours, member)]
            if roots_to_merge.min() < roots_to_merge.max():
                roots[np.isin(roots, roots_to_merge)] = roots_to_merge.min()
        return pa.table(
            {
                "doc_id": doc_ids[link_counts > 0],
                "root": roots[link_counts > 0],
                "links": link_counts[link_counts > 0],
            }
        )

    return tiles.groupBy("leader", "tile").applyInArrow(
        join_tile, "doc_id LONG, root LONG, links LONG"
    )
