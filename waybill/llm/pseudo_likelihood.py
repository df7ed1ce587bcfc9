"""Pseudo-likelihood document scoring with a masked language model trained on the whole corpus.

Each word is masked in turn and predicted from its left and right context. A document's score is the sum of
these conditional log-probabilities. The network predicts tokens, and a rare word gets a share of its token's
probability proportional to its count. Rare-word counts stay in a DataFrame that is joined, never fully collected.

Training uses rounds of parameter averaging. In each round, texts are hash-partitioned into shards. Every shard
starts from the broadcast weights and runs gradient descent over its texts in a deterministic order, and Spark
averages the results. The rounds of an epoch use disjoint subsets of increasing size: the early rounds
synchronise the shards, and together the rounds cover every word once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    exp,
    explode,
    expr,
    lit,
    log,
    monotonically_increasing_id,
    pmod,
    try_divide,
    xxhash64,
)

from waybill.llm.batches import (
    CHUNK_BYTES,
    flat_values,
    map_batches,
    run_offsets,
    run_sums,
    chunk_text_batches,
)
from waybill.llm.storage import materialize
from waybill.llm.window_network import NetworkShape, WindowNetwork, aligned_copy
from waybill.llm.word_vocabulary import Vocabulary, count_words
from waybill.operators import sizing
from waybill.session import session_defaults

# Weights are averaged in slices of this size, combining at most FAN_IN task results or partial averages at a time.
_WEIGHTS_PER_SLICE = 2**16
FAN_IN = 256
_SLICE_SCHEMA = "slice LONG, origin LONG, words LONG, weights BINARY"
# Stream each shard in small batches, since its task must also hold the weights in memory.
_SHARD_DEFAULTS = {"spark.sql.execution.arrow.maxBytesPerBatch": str(2 * CHUNK_BYTES)}


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. ``round_shares`` sets the relative number of texts in each round of an epoch.

    Every word that occurs at least ``min_count`` times gets a token, with no cap on vocabulary size. In a
    small corpus, rarer words are added until the vocabulary reaches ``min_vocabulary_size``. Each round
    uses enough shards for about ``words_per_shard`` words each, and at least ``min_shards``.
    """

    min_count: int = 20
    min_vocabulary_size: int = 8192
    shape: NetworkShape = NetworkShape()
    epochs: int = 1
    round_shares: tuple[int, ...] = (1, 4, 11)
    min_shards: int = 6
    words_per_shard: int = 2**24
    words_per_step: int = 8192
    learning_rate: float = 0.1
    seed: int = 0


@dataclass(frozen=True)
class MaskedModel:
    """A masked language model: a vocabulary, a trained network, and a ``word, count`` table of rare words.

    A rare word missing from the table was seen at most once, and its count defaults to one.
    """

    vocabulary: Vocabulary
    network: WindowNetwork
    weights: np.ndarray
    # None in the copy broadcast to executors.
    rare_counts: DataFrame | None

    def score(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's word count and total log-probability. This triggers a Spark job."""
        lengths, scores, rare_words = self.score_as_seen_once(texts)
        hashes, inverse = np.unique(
            rare_words.flatten().to_numpy(), return_inverse=True
        )
        counts = np.ones(len(hashes))
        if len(hashes):
            lookup_keys = self.rare_counts.sparkSession.createDataFrame(
                pa.table({"word": hashes})
            )
            matched = self.rare_counts.join(lookup_keys, "word", "left_semi").toArrow()
            counts[np.searchsorted(hashes, matched["word"].to_numpy())] = matched[
                "count"
            ].to_numpy()
        return lengths, scores + run_sums(
            np.log(counts)[inverse], rare_words.value_lengths().to_numpy(), np.float64
        )

    def score_as_seen_once(
        self, texts: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, pa.Array]:
        """Return each text's word count, score and rare-word hashes, assuming every rare word has a count of one."""
        tokens, embeddings, hashes, lengths = self.vocabulary.encode(texts)
        contexts = self.network.neighbours(embeddings, lengths)
        is_rare = embeddings != tokens
        log_probs = np.zeros(len(tokens))
        # Add one to each rare-word token's count to reserve probability mass for an unseen word.
        log_probs[is_rare] = -np.log1p(self.vocabulary.counts[tokens[is_rare]])
        log_probs += self.network.log_probabilities(self.weights, contexts, tokens)
        rare_words = pa.ListArray.from_arrays(
            pa.array(run_offsets(run_sums(is_rare, lengths)), pa.int32()),
            hashes[is_rare],
        )
        return lengths, run_sums(log_probs, lengths, np.float64), rare_words


def fit_masked_model(
    documents: DataFrame, config: TrainingConfig = TrainingConfig()
) -> MaskedModel:
    """Build a vocabulary and train a masked language model on all texts, including duplicate rows.

    The same ``doc_id, text`` rows give the same model regardless of row order, file layout and core
    count. A corpus without words gives an untrained, uniform model.
    """
    word_counts = count_words(_repartition_for_cores(documents.select("text")))
    vocabulary = Vocabulary.of(
        word_counts, config.min_count, config.min_vocabulary_size
    )
    network = WindowNetwork(
        vocabulary.counts, config.shape, vocabulary.variant_tokens()
    )
    rare_counts = word_counts.filter(
        col("count").between(2, config.min_count - 1)
    ).select("word", "count")
    model = MaskedModel(
        vocabulary, network, network.initial_weights(config.seed), rare_counts
    )
    bounds = list(accumulate(config.round_shares, initial=0))
    rounds = [
        (epoch, *bucket_range)
        for epoch in range(config.epochs)
        for bucket_range in pairwise(bounds)
    ]
    for round_number, (epoch, start, end) in enumerate(rounds, start=1):
        bucket = pmod(xxhash64(lit(config.seed + epoch), "text"), lit(bounds[-1]))
        round_config = replace(
            config, learning_rate=config.learning_rate / round_number**0.5
        )
        expected_words = int(vocabulary.counts.sum()) * (end - start) // bounds[-1]
        num_shards = max(
            config.min_shards, -(-expected_words // config.words_per_shard)
        )
        model = _train_round(
            model,
            documents.filter(bucket.isin(*range(start, end))),
            num_shards,
            round_config,
        )
    return model


def score_documents(documents: DataFrame, model: MaskedModel) -> DataFrame:
    """Return ``doc_id, n_tokens, log_likelihood, perplexity`` for every row.

    ``perplexity`` is the exponential of the negative mean log-probability, so lower means closer to the
    training corpus. A text that is null or has no words gets a log-likelihood of 0 and a null perplexity.
    Identical texts get the same score, null and duplicate ids pass through, empty input gives empty
    output, and extra columns are ignored.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(
        replace(model, rare_counts=None)
    )

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_text_batches(batches):
            lengths, scores, rare_words = broadcast_model.value.score_as_seen_once(
                chunk["text"]
            )
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "n_tokens": lengths,
                    "as_seen_once": scores,
                    "rare": rare_words,
                }
            )

    texts = _repartition_for_cores(documents.selectExpr("CAST(doc_id AS LONG)", "text"))
    base_scores = map_batches(
        texts,
        score_batches,
        "doc_id LONG, n_tokens LONG, as_seen_once DOUBLE, rare ARRAY<LONG>",
    )
    # doc_id may be null or duplicated, so add a surrogate key and materialize to keep it stable across both reads.
    base_scores = materialize(
        base_scores.withColumn("row", monotonically_increasing_id())
    )
    broadcast_model.destroy()
    rare_counts = base_scores.select("row", explode("rare").alias("word")).join(
        model.rare_counts, "word"
    )
    corrections = rare_counts.groupBy("row").agg(F.sum(log("count")).alias("gain"))
    log_likelihood = (col("as_seen_once") + coalesce("gain", lit(0.0))).alias(
        "log_likelihood"
    )
    scored = base_scores.join(corrections, "row", "left").select(
        "doc_id", "n_tokens", log_likelihood
    )
    return scored.withColumn(
        "perplexity", exp(-try_divide("log_likelihood", "n_tokens"))
    )


def _repartition_for_cores(texts: DataFrame) -> DataFrame:
    """Repartition a small input if it has fewer files than cores. Use only where partitioning cannot affect results."""
    has_enough_files = (
        len(texts.inputFiles()) >= texts.sparkSession.sparkContext.defaultParallelism
    )
    return texts if has_enough_files else sizing.repartition_if_small(texts)


def _shard_documents(documents: DataFrame, num_shards: int) -> DataFrame:
    """Return the texts with shard n in partition n, sorted deterministically. Hashing ids spreads duplicate texts."""
    hashed = documents.select(
        xxhash64(col("doc_id").cast("long"), "text").alias("draw"), "text"
    )
    partitioned = hashed.repartitionById(
        num_shards, pmod("draw", lit(num_shards)).cast("int")
    )
    return partitioned.sortWithinPartitions("draw", "text").select("text")


def _train_round(
    model: MaskedModel, documents: DataFrame, num_shards: int, config: TrainingConfig
) -> MaskedModel:
    texts = _shard_documents(documents, num_shards)
    broadcast_model = texts.sparkSession.sparkContext.broadcast(
        replace(model, rare_counts=None)
    )

    def train_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId()
        weights, num_words = _run_adagrad(
            broadcast_model.value,
            batches,
            config,
            np.random.default_rng([config.seed, shard]),
        )
        if num_words:
            # Shuffle only the deltas: weights that this task never updated become zeros, which compress well.
            weights -= broadcast_model.value.weights
            for start in range(0, len(weights), _WEIGHTS_PER_SLICE):
                delta_bytes = weights[start : start + _WEIGHTS_PER_SLICE].tobytes()
                yield pa.record_batch(
                    {
                        "slice": [start],
                        "origin": [shard],
                        "words": [num_words],
                        "weights": [delta_bytes],
                    }
                )

    slices = map_batches(texts, train_shard, _SLICE_SCHEMA)
    # Tree aggregation with up to three levels, enough for sixteen million tasks.
    for origin in (
        *(f"origin DIV {FAN_IN}" for level in (1, 2) if num_shards > FAN_IN**level),
        "0L",
    ):
        grouped = slices.withColumn("origin", expr(origin)).groupBy("slice", "origin")
        slices = grouped.applyInArrow(_average_weights, _SLICE_SCHEMA)
    with session_defaults(texts.sparkSession, _SHARD_DEFAULTS):
        averaged = materialize(slices.select("slice", "weights"))
    broadcast_model.destroy()
    weights = model.weights.copy()
    for start, delta in averaged.toLocalIterator():
        weights[start : start + _WEIGHTS_PER_SLICE] += np.frombuffer(delta, np.float32)
    return replace(model, weights=weights)


def _run_adagrad(
    model: MaskedModel,
    batches: Iterator[pa.RecordBatch],
    config: TrainingConfig,
    rng: np.random.Generator,
) -> tuple[np.ndarray, int]:
    """Run Adagrad over all words in the batches and return the updated weights and the word count."""
    weights = aligned_copy(model.weights)
    num_words = 0
    squared_grads = model.network.initial_squares()
    for chunk in chunk_text_batches(batches):
        tokens, embeddings, _, lengths = model.vocabulary.encode(chunk["text"])
        contexts = model.network.neighbours(embeddings, lengths)
        order = rng.permutation(len(tokens))
        for start in range(0, len(tokens), config.words_per_step):
            indices = order[start : start + config.words_per_step]
            model.network.step(
                weights,
                squared_grads,
                contexts.take(indices, axis=0),
                tokens[indices],
                config.learning_rate,
            )
        num_words += len(tokens)
    return weights, num_words


def _average_weights(slices: pa.Table) -> pa.Table:
    """Average the deltas for one weight slice, weighted by word count, in a deterministic order."""
    slices = slices.sort_by("weights")
    word_counts = slices["words"].to_numpy()
    deltas = flat_values(slices["weights"].combine_chunks(), np.float32)[0].reshape(
        len(word_counts), -1
    )
    mean = np.average(deltas, axis=0, weights=word_counts).astype(np.float32)
    keys = {name: slices[name][:1] for name in ("slice", "origin")}
    return pa.table(keys | {"words": [word_counts.sum()], "weights": [mean.tobytes()]})
