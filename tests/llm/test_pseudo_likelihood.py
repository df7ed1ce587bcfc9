"""Tests for the window network's numerical correctness and its generalization to unseen texts."""

from __future__ import annotations

import tracemalloc
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tests.comparison import collect_sorted_rows
from tests.llm.made_up_texts import EDGE_CASE_TEXTS, make_corpus, generate_prose
from waybill.llm import queries, window_network
from waybill.llm.pseudo_likelihood import (
    TrainingConfig,
    fit_masked_model,
    score_documents,
)
from waybill.llm.storage import read_table
from waybill.llm.window_network import NetworkShape, WindowNetwork


@pytest.fixture
def network():
    return WindowNetwork(
        np.array([900, 50, 40, 9, 5, 2, 1, 1, 0]),
        NetworkShape(embedding=3, hidden=4, classes=4),
    )


@pytest.fixture
def weights(network):
    return np.random.default_rng(0).normal(0, 0.5, len(network.initial_weights(0)))


def generate_phrases(rng, count):
    """Return synthetic two-word phrases in which each word determines the other."""
    return " ".join(f"left{i} right{i}" for i in rng.choices(range(12), k=count))


@pytest.fixture(scope="module")
def model(spark):
    rng = Random(13)
    documents = make_corpus(
        spark,
        [*(generate_phrases(rng, 40) for _ in range(600)), "rare rarer odd", None],
    )
    return fit_masked_model(
        documents, TrainingConfig(min_vocabulary_size=24, words_per_step=128)
    )


def test_probabilities_sum_to_one_over_the_vocabulary(network, weights):
    neighbours = np.tile([network.blank, 3, 0, 8], (9, 1))
    assert np.exp(
        network.log_probabilities(weights, neighbours, np.arange(9))
    ).sum() == pytest.approx(1)


def test_gradient_matches_finite_differences(network, weights):
    tokens = np.random.default_rng(1).integers(0, 9, 30)
    neighbours = network.neighbours(tokens, np.array([11, 0, 19]))

    def loss(params):
        return -network.log_probabilities(params, neighbours, tokens).sum()

    numerical_gradient = [
        (loss(weights + step) - loss(weights - step)) / 2e-5
        for step in 1e-5 * np.eye(len(weights))
    ]
    assert network.gradient(weights, neighbours, tokens) == pytest.approx(
        numerical_gradient, abs=1e-6
    )


@pytest.mark.parametrize("top_levels", [0, 3])
def test_shared_tree_nodes_match_per_node_lookup(monkeypatch, top_levels):
    network = WindowNetwork(50_000 // np.arange(1, 901), NetworkShape(classes=5))
    rng = np.random.default_rng(2)
    base_weights = rng.normal(0, 0.2, len(network.initial_weights(0)))
    tokens = rng.integers(0, 900, 3000)
    direction = rng.normal(0, 1e-6, len(base_weights))
    neighbours = network.neighbours(tokens, np.array([3000]))

    def score_after_step():
        weights = base_weights.copy()
        network.step(weights, network.initial_squares(), neighbours, tokens, 0.1)
        return network.log_probabilities(weights, neighbours, tokens)

    score_minus, score_plus = (
        network.log_probabilities(
            base_weights + sign * direction, neighbours, tokens
        ).sum()
        for sign in (-1, 1)
    )
    assert network.gradient(
        base_weights, neighbours, tokens
    ) @ direction == pytest.approx((score_minus - score_plus) / 2, rel=1e-5)
    default_scores = score_after_step()
    monkeypatch.setattr(window_network, "_TOP_LEVELS", top_levels)
    assert default_scores == pytest.approx(score_after_step())


def test_training_step_does_not_copy_node_vectors_per_token():
    network = WindowNetwork(10**7 // np.arange(1, 200_001), NetworkShape())
    rng = np.random.default_rng(3)
    weights = network.initial_weights(0)
    accumulators = network.initial_squares()
    tokens = rng.choice(rng.integers(0, 200_000, 500), 8192)
    neighbours = network.neighbours(tokens, np.array([8192]))
    tracemalloc.start()
    try:
        network.step(weights, accumulators, neighbours, tokens, 0.1)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    # Each token's tree path has about 12 internal nodes, each with a 128-byte vector.
    assert peak_bytes < len(tokens) * 12 * 128


@pytest.mark.parametrize(
    ("vocabulary", "words"), [(1, 5), (33, 129), (3000, 1), (3000, 1024), (3000, 2100)]
)
def test_batched_scores_and_gradients_match_per_token_results(vocabulary, words):
    shape = NetworkShape(embedding=2, hidden=4, classes=24)
    rng = np.random.default_rng(4)
    network = WindowNetwork(10**7 // np.arange(1, vocabulary + 1) ** 2, shape)
    base_weights = rng.normal(0, 0.5, len(network.initial_weights(0)))
    tokens = (vocabulary * rng.random(words) ** 4).astype(int)
    neighbours = network.neighbours(tokens, np.array([words]))
    examples = list(zip(neighbours[:, None], tokens[:, None], strict=True))
    scores = np.concatenate(
        [network.log_probabilities(base_weights, *example) for example in examples]
    )
    assert network.log_probabilities(base_weights, neighbours, tokens) == pytest.approx(
        scores
    )

    # With squared-gradient accumulators this large, the Adagrad update reduces to the raw gradient.
    updated_weights = base_weights.copy()
    accumulators = [1e16 * acc for acc in network.initial_squares()]
    network.step(updated_weights, accumulators, neighbours, tokens, 1e8)
    assert base_weights - updated_weights == pytest.approx(
        sum(network.gradient(base_weights, *example) for example in examples),
        rel=1e-5,
        abs=1e-9,
    )


def test_large_logits_do_not_overflow(network, weights):
    neighbours = np.tile([network.blank, 3, 0, 8], (9, 1))
    scores = network.log_probabilities(
        (300 * weights).astype(np.float32), neighbours, np.arange(9)
    )
    assert np.isfinite(scores).all() and np.exp(scores).sum() == pytest.approx(1)


def test_context_is_bidirectional_and_excludes_target_and_other_texts(network):
    padding_id = network.blank
    assert network.neighbours(np.array([1, 2, 3, 4]), np.array([3, 0, 1])).tolist() == [
        [padding_id, padding_id, 2, 3],
        [padding_id, 1, 3, padding_id],
        [1, 2, padding_id, padding_id],
        [padding_id] * 4,
    ]


def test_vocabulary_counts_sum_to_corpus_word_count(model):
    assert model.vocabulary.counts.sum() == 600 * 80 + 3


def test_untrained_network_predicts_smoothed_unigram_distribution(network):
    probabilities = np.exp(
        network.log_probabilities(
            network.initial_weights(0), np.zeros((9, 4), int), np.arange(9)
        )
    )
    assert probabilities == pytest.approx(
        np.array([901, 51, 41, 10, 6, 3, 2, 2, 1]) / 1017, rel=1e-5
    )


def test_vocabulary_grows_with_corpus_and_preserves_rare_word_counts(spark):
    common_text = " ".join(f"w{i}" for i in range(9000))
    fitted_model = fit_masked_model(
        make_corpus(spark, [*[common_text] * 20, "aaa " * 12 + "bbb " * 3 + "ccc"])
    )
    scored_df = score_documents(
        make_corpus(spark, ["aaa", "bbb", "ccc"], ids=[None, 1, 1]), fitted_model
    )
    probabilities = np.exp(
        sorted(
            log_likelihood
            for (log_likelihood,) in collect_sorted_rows(scored_df, "log_likelihood")
        )
    )
    assert probabilities / probabilities[0] == pytest.approx([1, 3, 12], rel=1e-4)
    assert (
        len(set(fitted_model.vocabulary.encode(pa.array([common_text])).tokens)) == 9000
    )

    unseen_words = ["?" * length for length in range(1, 33)]
    _, log_likelihoods = fitted_model.score(
        pa.array([*common_text.split(), "aaa", "bbb", "ccc", *unseen_words])
    )
    assert np.exp(log_likelihoods).sum() == pytest.approx(1, abs=1e-4)


def test_distinguishes_rare_context_words_of_equal_length(spark):
    # Each synthetic rare word occurs fewer than min_count times and determines the next word.
    matching, swapped = (
        [f"r{i:02} side{(i + shift) % 2}" for i in range(40)] for shift in (0, 1)
    )
    rng = Random(16)
    documents = make_corpus(
        spark, [" ".join(rng.choices(matching, k=40)) for _ in range(600)]
    )
    fitted_model = fit_masked_model(
        documents,
        TrainingConfig(min_count=1000, min_vocabulary_size=2, words_per_step=128),
    )
    assert len(fitted_model.vocabulary.word_hashes) == 2
    _, log_likelihoods = fitted_model.score(pa.array(matching + swapped))
    assert (log_likelihoods[:40] - log_likelihoods[40:]).mean() > 0.1


def test_training_is_independent_of_partitioning_and_row_order(spark, tmp_path):
    rng = Random(18)
    texts = [generate_prose(rng, 60) for _ in range(150)]
    documents = make_corpus(
        spark, [*texts, *texts[:30], None], ids=[*range(170), *[None] * 11]
    )
    documents.coalesce(1).write.parquet(str(tmp_path / "one.parquet"))
    documents.repartition(9).sortWithinPartitions("text").write.parquet(
        str(tmp_path / "many.parquet")
    )
    config = TrainingConfig(min_vocabulary_size=24, words_per_step=128)
    single_file_model, multi_file_model = (
        fit_masked_model(read_table(spark, tmp_path, name), config)
        for name in ("one", "many")
    )
    assert np.array_equal(single_file_model.weights, multi_file_model.weights)
    assert not np.array_equal(
        single_file_model.weights,
        single_file_model.network.initial_weights(config.seed),
    )


def test_predicts_unseen_texts_from_bidirectional_context(model):
    rng = Random(14)
    text = generate_phrases(rng, 200)
    word_counts, log_likelihoods = model.score(
        pa.array([text, " ".join(rng.sample(text.split(), 400))])
    )
    ordered_perplexity, shuffled_perplexity = np.exp(-log_likelihoods / word_counts)
    # With one-sided context, every second word would have 12 equally likely values, giving a perplexity of 3.46.
    assert ordered_perplexity < 2 and shuffled_perplexity > 24


def test_edge_case_and_duplicate_texts_are_scored_independently(spark, model):
    texts = [
        *EDGE_CASE_TEXTS,
        "left1 RIGHT1",
        "left1 RIGHT1",
        generate_prose(Random(15), 100_000),
    ]
    scored_rows = sorted(
        collect_sorted_rows(score_documents(make_corpus(spark, texts), model))
    )
    assert scored_rows[:4] == [(doc_id, 0, 0.0, None) for doc_id in range(4)]
    for doc_id, word_count, log_likelihood, perplexity in scored_rows[4:]:
        (expected_word_count,), (expected_log_likelihood,) = model.score(
            pa.array([texts[doc_id]])
        )
        assert (word_count, log_likelihood) == (
            expected_word_count,
            pytest.approx(expected_log_likelihood, rel=1e-4),
        )
        assert perplexity == pytest.approx(np.exp(-log_likelihood / word_count))


def test_model_fitted_on_empty_corpus_can_score(spark):
    untrained_model = fit_masked_model(make_corpus(spark, []))
    assert (
        collect_sorted_rows(score_documents(make_corpus(spark, []), untrained_model))
        == []
    )
    assert -np.inf < untrained_model.score(pa.array(["word"]))[1][0] < 0


def test_query_assigns_higher_perplexity_to_low_quality_documents(spark, sample_dir):
    scored_df = queries.pseudo_likelihoods(spark, sample_dir).join(
        read_table(spark, sample_dir, "labels"), "doc_id"
    )
    medians = scored_df.toPandas().groupby("quality").perplexity.median()
    assert medians[0] > 1.5 * medians[1]
