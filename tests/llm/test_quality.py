"""Tests for text statistics, boosted trees and the quality classifier's held-out accuracy."""

from __future__ import annotations

from random import Random
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, when

from tests.comparison import collect_sorted_rows
from tests.llm.made_up_texts import EDGE_CASE_TEXTS, make_corpus, generate_prose
from waybill.llm import queries
from waybill.llm.boosted_trees import fit_forest
from waybill.llm.quality import drop_low_quality, fit_quality_model, score_quality
from waybill.llm.storage import read_table
from waybill.llm.text_statistics import compute_text_statistics
from waybill.operators.frames import create_literal_df


def labelled(spark, rows):
    return create_literal_df(spark, rows, "doc_id long, quality int")


def test_statistics_match_manual_counts_and_are_independent_of_batch():
    texts = [*EDGE_CASE_TEXTS, "Go on\n\n go ON.\nGo on"]
    batch_stats = compute_text_statistics(pa.array(texts))
    expected = {
        "words": 6,
        "lines": 3,
        "upper_case_share": 4 / 20,
        "top_word_share": 3 / 6,
        "longest_word_bytes": 3,
    }
    expected |= {
        "repeated_line_share": 1 / 3,
        "finished_line_share": 1 / 3,
        "repeated_word_pair_share": 1 / 6,
    }
    assert {name: batch_stats[name][-1] for name in expected} == pytest.approx(expected)
    for i, text in enumerate(texts):
        single_stats = compute_text_statistics(pa.array([text], pa.string()))
        assert {
            name: values[i] for name, values in batch_stats.items()
        } == pytest.approx({name: values[0] for name, values in single_stats.items()})


def test_boosted_trees_learn_feature_interaction_and_match_naive_traversal():
    rows = np.random.default_rng(0).normal(size=(3000, 4)).astype(np.float32)
    labels = ((rows[:, 0] > 0.3) ^ (rows[:, 2] > -0.2)).astype(int)
    forest = fit_forest(rows[:2000], labels[:2000])
    assert ((forest.probabilities(rows[2000:]) >= 0.5) == labels[2000:]).mean() > 0.97

    def predict_by_traversal(row):
        margin = forest.prior
        for features, thresholds, leaves in zip(
            forest.features, forest.thresholds, forest.leaves, strict=True
        ):
            node = 0
            while node < len(features):
                node = 2 * node + (2 if row[features[node]] > thresholds[node] else 1)
            margin += leaves[node - len(features)]
        return 1 / (1 + np.exp(-margin))

    assert forest.probabilities(rows[:30]) == pytest.approx(
        [predict_by_traversal(row) for row in rows[:30]]
    )


def test_predicts_held_out_labels_without_label_leakage(spark, sample_dir, tmp_path):
    documents, labels = (
        read_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    scores = collect_sorted_rows(queries.quality_scores(spark, sample_dir))
    true_labels = dict(collect_sorted_rows(labels, "doc_id", "quality"))
    assert all(
        held_out == (crc32(str(doc_id).encode()) % 3 == 1)
        for doc_id, held_out, _, _ in scores
    )
    for label in (0, 1):
        predictions = [
            prediction
            for doc_id, held_out, _, prediction in scores
            if held_out and true_labels.get(doc_id) == label
        ]
        assert predictions.count(label) >= 0.9 * len(predictions) > 0

    flipped_label = when(queries.is_held_out(), 1 - col("quality")).otherwise(
        col("quality")
    )
    labels.withColumn("quality", flipped_label).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    documents.select("doc_id", "text").repartition(3).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert collect_sorted_rows(queries.quality_scores(spark, str(tmp_path))) == scores


def test_drops_low_quality_rows_preserves_columns_and_scores_edge_cases(spark):
    rng = Random(12)
    # Make the odd-numbered documents low quality by appending symbols to their words.
    texts = [
        generate_prose(rng, 60).replace(" ", "$$$ " if doc_id % 2 else " ")
        for doc_id in range(60)
    ]
    documents = make_corpus(spark, texts * 2, ids=[*range(60)] * 2)
    labels = labelled(
        spark,
        [
            *((doc_id, 1 - doc_id % 2) for doc_id in range(40)),
            (0, 1),
            (41, None),
            (None, 0),
        ],
    )
    model = fit_quality_model(documents, labels, max_training_rows=36)
    assert collect_sorted_rows(
        drop_low_quality(documents, model)
    ) == collect_sorted_rows(documents.filter("doc_id % 2 = 0"))

    scores = dict(
        collect_sorted_rows(
            score_quality(
                make_corpus(spark, [*EDGE_CASE_TEXTS, generate_prose(rng, 400_000)]),
                model,
            ),
            "doc_id",
            "score",
        )
    )
    assert len(scores) == len(EDGE_CASE_TEXTS) + 1 and all(
        0 <= score <= 1 for score in scores.values()
    )
    assert scores[0] == scores[1]


def test_model_fitted_on_empty_input_rejects_nothing(spark):
    empty_df = make_corpus(spark, [])
    model = fit_quality_model(empty_df, labelled(spark, []))
    assert collect_sorted_rows(
        score_quality(make_corpus(spark, ["a"], ids=[None]), model)
    ) == [(None, 0.5, 1)]
    assert collect_sorted_rows(score_quality(empty_df, model)) == []
