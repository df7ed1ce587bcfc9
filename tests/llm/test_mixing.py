"""Tests for source mixing: per-source targets, the subset-sum solver and document sampling."""

from __future__ import annotations

from collections import Counter
from itertools import product
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.comparison import collect_sorted_rows
from tests.llm.made_up_texts import get_physical_plan, with_conflicting_columns
from waybill.llm import queries
from waybill.llm.mixing import mix_documents, plan_mix
from waybill.llm.storage import materialize
from waybill.llm.subset_sum import find_closest_sum, fit_budget
from waybill.operators.frames import create_literal_df


def make_sized_documents(spark, rows):
    """Build a documents DataFrame from ``(doc_id, source, word_count)`` tuples."""
    doc_rows = [
        (doc_id, source, None if size is None else "\tword\u00a0s " * size)
        for doc_id, source, size in rows
    ]
    return with_conflicting_columns(
        create_literal_df(spark, doc_rows, "doc_id long, source string, text string")
    )


def collect_source_totals(plan_df):
    totals_df = plan_df.groupBy("source", "source_size", "target").agg(F.sum("taken"))
    return {source: metrics for source, *metrics in totals_df.collect()}


def reference_source_targets(sizes):
    sorted_sources = sorted(sizes, key=lambda name: (name is None, name))
    weights, targets = {name: 1 + i % 3 for i, name in enumerate(sorted_sources)}, {}
    while True:
        words_per_weight = (sum(sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        capped = {
            name: 3 * sizes[name]
            for name in weights
            if weights[name] * words_per_weight > 3 * sizes[name]
        }
        if not capped:
            return targets | {
                name: weight * words_per_weight for name, weight in weights.items()
            }
        weights, targets = {
            name: weights[name] for name in weights.keys() - capped.keys()
        }, targets | capped


@settings(deadline=None, database=None, derandomize=True, max_examples=300)
@given(
    st.dictionaries(st.integers(1, 40), st.integers(0, 6), min_size=1, max_size=4),
    st.integers(0, 300),
)
def test_find_closest_sum_matches_brute_force(counts_by_length, budget):
    lengths = np.array(list(counts_by_length))
    counts = np.array(list(counts_by_length.values()))
    selected = find_closest_sum(lengths, counts, budget, np.random.default_rng(0))
    sums = np.array(list(product(*[range(count + 1) for count in counts]))) @ lengths
    assert (selected >= 0).all() and (selected <= counts).all()
    assert selected @ lengths == min(
        sums, key=lambda total: (abs(total - budget), total)
    )


@pytest.mark.parametrize("documents_per_length", [1, 10**9])
def test_large_budget_is_met_exactly_without_length_bias(documents_per_length):
    lengths = np.arange(1, 3001)
    counts = np.full(3000, documents_per_length)
    budget = int(lengths @ counts * 0.37) + 1
    selected = fit_budget(lengths, counts, budget, np.random.default_rng(0))
    assert selected @ lengths == budget and (selected <= counts).all()
    assert selected.reshape(3, -1).mean(axis=1) / documents_per_length == pytest.approx(
        0.37, abs=0.05
    )


def test_query_meets_source_targets_within_tolerance(spark, sample_dir):
    totals = collect_source_totals(queries.source_mix(spark, sample_dir))
    targets = reference_source_targets(
        {source: size for source, (size, _, _) in totals.items()}
    )
    for source, (_, target, sampled_words) in totals.items():
        assert target == pytest.approx(targets[source])
        assert sampled_words == pytest.approx(target, rel=1e-3)


@pytest.mark.usefixtures("as_if_large")
def test_plan_applies_cascading_caps_and_is_independent_of_row_order(spark):
    rng = Random(5)
    sources = {
        "hot": [7] * 300 + [1] * 9,
        "B": [10],
        "a": [None, 0],
        "é": [95],
        "\U0001f4e6": [9] * 9,
        "\uffff": [3],
    }
    sources[None] = [rng.randint(1, 30) for _ in range(60)]
    rows = [(source, size) for source, sizes in sources.items() for size in sizes]
    rows = [(doc_id, *row) for doc_id, row in enumerate(rows)]
    plan_df = materialize(plan_mix(make_sized_documents(spark, rows), (1, 2, 3)))

    targets = reference_source_targets(
        {source: sum(filter(None, sizes)) for source, sizes in sources.items()}
    )
    assert {
        source: (target, sampled_words)
        for source, (_, target, sampled_words) in collect_source_totals(plan_df).items()
    } == {
        source: (pytest.approx(target), round(target))
        for source, target in targets.items()
    }
    assert plan_df.filter(
        "copies BETWEEN 0 AND 3 AND taken = copies * size"
    ).count() == len(rows)
    assert collect_sorted_rows(
        plan_mix(make_sized_documents(spark, rng.sample(rows, len(rows))), (1, 2, 3))
    ) == collect_sorted_rows(plan_df)


def test_mix_upsamples_full_rows_including_duplicates_and_null_ids(spark):
    docs = make_sized_documents(
        spark,
        [
            (1, "a", 10),
            (1, "a", 10),
            (None, None, 10),
            (2, "unweighted", 50_000),
            (3, "a", None),
        ],
    )
    mixed_df = mix_documents(docs, {"a": 5, None: 2}, share=70 / 50_030, seed=7)
    assert mixed_df.columns == docs.columns
    assert Counter(collect_sorted_rows(mixed_df, "doc_id", "copies")) == {
        (1, "extra"): 5,
        (None, "extra"): 2,
    }


def count_planned_copies(docs):
    plan_df = plan_mix(docs, (1, 2, 3)).select("doc_id", "source", "size", "copies")
    return Counter(row[:3] for row in plan_df.collect() for _ in range(row.copies))


def count_actual_copies(mixed_df):
    return Counter(
        (row.doc_id, row.source, row.text.count("word")) for row in mixed_df.collect()
    )


def test_mix_matches_plan_without_shuffling_text(spark):
    rng = Random(6)
    rows = [
        (doc_id, rng.choice(["a", "a", "b", None]), rng.randrange(9))
        for doc_id in range(300)
    ]
    docs = materialize(make_sized_documents(spark, rows))
    mixed_df = mix_documents(docs, (1, 2, 3))
    assert "Exchange hashpartitioning" not in get_physical_plan(mixed_df)
    assert count_actual_copies(mixed_df) == count_planned_copies(docs)


@pytest.mark.usefixtures("as_if_large")
def test_sampling_cutoff_can_split_duplicate_rows_and_null_ids(spark):
    rows = (
        [(None, "a", 3)] * 150
        + [(1, "b", 2)] * 150
        + [(doc_id, None, doc_id % 7) for doc_id in range(2, 90)]
    )
    docs = materialize(make_sized_documents(spark, rows))
    actual = count_actual_copies(mix_documents(docs, (1, 2, 3)))
    assert actual == count_planned_copies(docs)
    assert 0 < actual[None, "a", 3] < 150 < actual[1, "b", 2] < 300


def test_empty_input_returns_empty_plan(spark):
    assert (
        collect_sorted_rows(plan_mix(make_sized_documents(spark, []), (1, 2, 3))) == []
    )
