"""Tests for the Jaccard similarity join and its helpers, checked against brute-force pairwise comparison."""

from __future__ import annotations

import re
from itertools import combinations
from random import Random
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparison import assert_same_rows, connect, collect_sorted_rows
from tests.llm.made_up_texts import EDGE_CASE_TEXTS, make_corpus, generate_prose
from waybill.llm import jaccard_join, queries, shared_shingles
from waybill.llm.components import connected_components
from waybill.llm.jaccard_join import drop_near_duplicates, similarity_classes
from waybill.llm.skip_join import BlockIndex, JaccardThreshold, Tile
from waybill.operators.frames import create_literal_df


def find_similar_pairs(sets, percent):
    pairs = combinations(enumerate(sets), 2)
    return [
        (i, j)
        for (i, a), (j, b) in pairs
        if a and 100 * len(a & b) >= percent * len(a | b)
    ]


def reference_connected_components(num_nodes, edges):
    labels = list(range(num_nodes))
    while unmerged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def reference_similarity_classes(texts, width, percent):
    tokenized = [
        re.findall(rb"[^ \t-\r]+", (text or "").encode().lower()) for text in texts
    ]
    sets = [
        {tuple(words[i : i + width]) for i in range(max(len(words) - width, 0) + 1)}
        - {()}
        for words in tokenized
    ]
    pairs = find_similar_pairs(sets, percent)
    labels = reference_connected_components(len(sets), pairs)
    degrees = np.bincount(np.ravel(pairs), minlength=len(sets))
    return sorted(
        (
            (i, len(shingles), labels[i], int(degrees[i]))
            for i, shingles in enumerate(sets)
        ),
        key=repr,
    )


def apply_random_edits(rng, text, num_edits):
    words = text.split()
    for _ in range(num_edits):
        position = rng.randrange(len(words))
        words[position : position + rng.randint(0, 2)] = [f"new{rng.randrange(6)}"]
    return " ".join(words)


def test_query_matches_reference_sql(spark, sample_dir):
    actual = queries.jaccard_join(spark, sample_dir).toArrow()
    assert_same_rows(
        actual, connect(sample_dir), queries.get_reference_sql("jaccard_join")
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(("width", "percent"), [(5, 80), (2, 55)])
def test_tiled_join_finds_each_pair_exactly_once(spark, monkeypatch, width, percent):
    monkeypatch.setattr(jaccard_join, "BLOCK_SETS", 16)
    monkeypatch.setattr(shared_shingles, "COMMON_SHINGLES", 150)
    rng = Random(3)
    template = generate_prose(rng, 90)
    passage = generate_prose(rng, 40)
    long_text = generate_prose(rng, 20_000)
    edit_chain = [generate_prose(rng, 70)]
    for _ in range(25):
        edit_chain.append(apply_random_edits(rng, edit_chain[-1], 1))
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *edit_chain,
        *[template, template.upper()] * 10,
        *(apply_random_edits(rng, template, rng.randint(1, 3)) for _ in range(70)),
        *(f"{generate_prose(rng, rng.randint(1, 15))} {passage}" for _ in range(40)),
        *(long_text, apply_random_edits(rng, long_text, 100)),
        *(
            "1 2 3 4 5 6 7",
            "1 2 3 4 5 6 7 8",
            "1 2 3 4 5 6 7 8 9",
            "1 2 3 4",
            "1 2 3 4 5",
            "É",
            "é",
        ),
    ]
    rng.shuffle(texts)
    assert collect_sorted_rows(
        similarity_classes(make_corpus(spark, texts), width, percent)
    ) == reference_similarity_classes(texts, width, percent)


def test_frequent_shingle_missing_from_common_list_streams_with_bounded_buffering(
    monkeypatch,
):
    monkeypatch.setattr(shared_shingles, "SHINGLES_PER_SHARD", 10)
    monkeypatch.setattr(shared_shingles, "MAX_FREQUENCY", 8)
    frequent = -7
    common = 5
    seen_twice = 1
    seen_once = 2
    entries = np.array(
        [
            (0, seen_twice),
            (0, seen_once),
            (0, common),
            *((i, frequent) for i in range(1000)),
            (1, seen_twice),
        ]
    )
    actual, backlog_sizes = [], []

    def generate_batches():
        for start in range(0, len(entries), 5):
            backlog_sizes.append(start - len(actual))
            doc_ids, shingles = entries[start : start + 5].T
            yield pa.record_batch(
                {"doc_ids": [doc_ids.tobytes()], "shingles": [shingles.tobytes()]}
            )

    common_shingles = SimpleNamespace(
        counts=lambda shingles: np.where(shingles == common, 3, 0)
    )
    for batch in shared_shingles._ShingleCounter(common_shingles).run(
        generate_batches()
    ):
        actual += [tuple(row.values()) for row in batch.to_pylist()]
    expected = [
        (0, seen_twice, 2),
        (1, seen_twice, 2),
        (0, common, 3),
        *((i, frequent, 8) for i in range(1000)),
    ]
    assert sorted(actual) == sorted(expected) and max(backlog_sizes) < 30


def test_empty_blocks_add_no_pairs(spark, monkeypatch):
    # With as many blocks as sets, hashing leaves some blocks empty and assigns several sets to others.
    monkeypatch.setattr(jaccard_join, "BLOCK_SETS", 1)
    words = [f"word{number}" for number in range(160)]
    texts = [" ".join(words[start : start + 100]) for start in range(0, 60, 2)]
    assert collect_sorted_rows(
        similarity_classes(make_corpus(spark, texts))
    ) == reference_similarity_classes(texts, 5, 80)


def test_templated_documents_are_collapsed_before_join(spark, monkeypatch):
    set_counts = []
    original_links = jaccard_join._links
    monkeypatch.setattr(
        jaccard_join,
        "_links",
        lambda df, threshold: set_counts.append(df.count())
        or original_links(df, threshold),
    )
    template = generate_prose(Random(18), 60)
    # The first three documents match all the others, but their similarity to each other is below the threshold.
    texts = [
        f"{template} {' '.join(f'{letter}{number}' for letter in 'abcdefghij')}"
        for number in range(3)
    ]
    texts += [*(f"{template} serial{number}" for number in range(200)), template]
    assert collect_sorted_rows(
        similarity_classes(make_corpus(spark, texts))
    ) == reference_similarity_classes(texts, 5, 80)
    assert set_counts == [3]


def test_join_cost_is_linear_in_near_duplicate_cluster_size(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "BLOCK_SETS", 8)
    tiles_per_set = []
    original_join_tiles = jaccard_join._join_tiles

    def spy_join_tiles(tiles_df, threshold):
        tiles_per_set.extend(
            row["count"]
            for row in tiles_df.groupBy("leader", "doc_id").count().collect()
        )
        return original_join_tiles(tiles_df, threshold)

    monkeypatch.setattr(jaccard_join, "_join_tiles", spy_join_tiles)
    rng = Random(21)
    base_text = generate_prose(rng, 200)
    texts = [
        *(apply_random_edits(rng, base_text, 1) for _ in range(600)),
        *(apply_random_edits(rng, base_text, 4) for _ in range(5)),
    ]
    assert collect_sorted_rows(
        similarity_classes(make_corpus(spark, texts))
    ) == reference_similarity_classes(texts, 5, 80)
    # Joining every pair of blocks would replicate each set to dozens of its leader's tiles.
    assert 0 < sum(tiles_per_set) < 3 * len(tiles_per_set)


@pytest.mark.parametrize("percent", [30, 55, 80, 100])
def test_sets_close_to_same_centre_meet_pairwise_threshold(percent):
    changes = [(removed, added) for removed in range(20) for added in range(50)]
    is_close = JaccardThreshold(percent).is_close
    changes = [
        (removed, added)
        for removed, added in changes
        if is_close(40 - removed + added, 40, 40 - removed)
    ]
    # Worst case: the two sets remove and add different tokens.
    left_sets = [set(range(removed, 40 + added)) for removed, added in changes]
    right_sets = [set(range(-added, 40 - removed)) for removed, added in changes]
    assert left_sets and all(
        100 * len(a & b) >= percent * len(a | b) for a in left_sets for b in right_sets
    )


def test_preserves_rows_and_treats_duplicate_ids_as_one_document(spark):
    docs = make_corpus(
        spark,
        ["a b", "A  b", "A  b", "a b", "0", "a\tb", None, None],
        ids=[1, 2, 2, None, 3, 3, 4, 5],
    )
    assert collect_sorted_rows(drop_near_duplicates(docs)) == collect_sorted_rows(
        docs.filter("doc_id IS NULL OR doc_id IN (1, 4, 5)")
    )


def test_empty_input_returns_no_rows(spark):
    assert collect_sorted_rows(similarity_classes(make_corpus(spark, []))) == []


@settings(deadline=None, database=None, derandomize=True, max_examples=200)
@given(
    st.lists(st.sets(st.integers(0, 11), min_size=1), min_size=2, max_size=14),
    st.sampled_from([30, 60, 80, 100]),
)
def test_token_partitioned_tiles_find_each_pair_exactly_once(sets, percent):
    sets.sort(key=len)
    sizes = np.array([len(token_set) for token_set in sets])
    _, tokens = np.unique(
        np.concatenate([sorted(token_set) for token_set in sets]), return_inverse=True
    )
    actual = []
    for partition_id in range(3):
        in_partition = np.arange(tokens.max() + 1) % 3 == partition_id
        tile = Tile(
            sizes,
            sizes,
            tokens,
            in_partition,
            np.arange(len(sets)),
            JaccardThreshold(percent),
        )
        actual += [
            (match_id, set_id)
            for set_id, match_ids in tile.links()
            for match_id in match_ids
        ]
    assert sorted(actual) == find_similar_pairs(sets, percent)


def test_probe_applies_length_and_position_filters():
    sizes = np.array([79, 80, 80, 100, 100, 100, 101])
    positions = np.array([0, 0, 1, 12, 11, 0, 0])
    index = BlockIndex(np.zeros(7, int), sizes, positions, members=np.arange(7))
    assert index.probe(np.array([0]), np.array([0]), 100, JaccardThreshold(80))[
        0
    ].tolist() == [1, 5, 4]
    assert index.probe(np.array([0]), np.array([20]), 100, JaccardThreshold(80))[
        0
    ].tolist() == [1]


def test_connected_components_handles_path_star_and_self_loop(spark):
    path = Random(4).sample(range(60), 60)
    edges = [
        *zip(path, path[1:], strict=False),
        *((99, leaf) for leaf in range(70, 99)),
        (65, 65),
    ]
    expected = [
        (node, label)
        for node, label in enumerate(reference_connected_components(100, edges))
        if label < node
    ]
    assert (
        sorted(
            collect_sorted_rows(
                connected_components(
                    create_literal_df(spark, edges * 2, "a long, b long")
                )
            )
        )
        == expected
    )
