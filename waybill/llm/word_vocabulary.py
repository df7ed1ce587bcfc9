"""Corpus word counts and a vocabulary whose size scales with the corpus.

A common word has its own token and embedding. Rare words of the same length share a token, whose probability
is split among them in proportion to their counts. As context, a rare word uses a hashed embedding.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from waybill.llm.batches import map_batches, run_starts, chunk_text_batches
from waybill.llm.storage import materialize
from waybill.llm.words import split_words

# Rare words share one token per byte length; longer words are capped at this length.
_MAX_WORD_LENGTH = 32
# Minimum number of hashed embeddings for the rare words of each length.
_MIN_VARIANTS = 256
# Number of chunks whose counts are pre-aggregated in the Python worker.
_CHUNKS_PER_COUNT = 8


class EncodedTexts(NamedTuple):
    """The token ID, embedding ID and hash of every word, flattened across texts, and each text's word count."""

    tokens: np.ndarray
    embeddings: np.ndarray
    hashes: np.ndarray
    per_text: np.ndarray


@dataclass(frozen=True)
class Vocabulary:
    """Token IDs ordered by descending frequency: one per common word, and one per rare-word length."""

    word_hashes: np.ndarray
    word_tokens: np.ndarray
    length_tokens: np.ndarray
    counts: np.ndarray
    # Number of hashed embeddings per rare-word length. Their IDs follow the tokens and the padding token.
    length_variants: np.ndarray

    @classmethod
    def of(cls, word_counts: DataFrame, min_count: int, min_size: int) -> Vocabulary:
        """Build a vocabulary of words seen at least ``min_count`` times, or the top ``min_size`` if too few qualify."""
        common_words = word_counts.filter(col("count") >= min_count).toArrow()
        if len(common_words) < min_size:
            common_words = (
                word_counts.orderBy(desc("count"), "word").limit(min_size).toArrow()
            )
        hashes, lengths, counts = (
            column.to_numpy() for column in common_words.sort_by("word").columns
        )

        rare_counts = np.zeros(_MAX_WORD_LENGTH + 1, np.int64)
        for length, count in (
            word_counts.groupBy("length").agg(F.sum("count")).collect()
        ):
            rare_counts[length] = count - counts[lengths == length].sum()
        all_counts = np.concatenate([counts, rare_counts])
        order = np.argsort(-all_counts, kind="stable")
        tokens = np.argsort(order).astype(np.int32)
        # Give each hashed embedding about as many training examples as the least frequent common word.
        variant_counts = np.maximum(rare_counts // min_count, _MIN_VARIANTS)
        return cls(
            hashes,
            tokens[: len(hashes)],
            tokens[len(hashes) :],
            all_counts[order],
            variant_counts,
        )

    def variant_tokens(self) -> np.ndarray:
        """Return the token that each hashed embedding belongs to."""
        return np.repeat(self.length_tokens, self.length_variants)

    def encode(self, texts: pa.Array) -> EncodedTexts:
        """Encode every word in the texts. The embedding ID differs from the token ID only for rare words."""
        words = split_words(texts)
        hashes = words.distinct_hashes().view(np.int64)
        lengths = _lengths(words.distinct)
        tokens = self.length_tokens[lengths]
        variant_offsets = len(self.counts) + 1 + run_starts(self.length_variants)
        embedding_ids = (
            variant_offsets[lengths] + hashes % self.length_variants[lengths]
        ).astype(np.int32)
        if len(self.word_hashes):
            # Search in ascending order for better cache locality.
            order = np.argsort(hashes)
            vocab_indices = np.empty(len(hashes), np.intp)
            vocab_indices[order] = np.searchsorted(self.word_hashes[:-1], hashes[order])
            is_common = self.word_hashes[vocab_indices] == hashes
            tokens[is_common] = embedding_ids[is_common] = self.word_tokens[
                vocab_indices[is_common]
            ]
        return EncodedTexts(
            *(column.take(words.places) for column in (tokens, embedding_ids, hashes)),
            words.per_text,
        )


def count_words(texts: DataFrame) -> DataFrame:
    """Materialize and return ``word, length, count`` for every distinct word in the texts; ``word`` is its hash."""
    partial_counts = map_batches(
        texts, _count_words, "word LONG, length INT, count LONG"
    )
    return materialize(
        partial_counts.groupBy("word", "length").agg(F.sum("count").alias("count"))
    )


def _lengths(words: pa.Array) -> np.ndarray:
    return np.minimum(pc.binary_length(words).to_numpy(), _MAX_WORD_LENGTH)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def count_chunk_words(chunk: pa.RecordBatch) -> pa.Table:
        words = split_words(chunk["text"])
        counts = np.bincount(words.places, minlength=len(words.distinct))
        hashes = words.distinct_hashes().view(np.int64)
        return pa.table(
            {"word": hashes, "length": _lengths(words.distinct), "count": counts}
        ).filter(counts > 0)

    chunk_counts = map(count_chunk_words, chunk_text_batches(batches))
    while tables := list(islice(chunk_counts, _CHUNKS_PER_COUNT)):
        totals = (
            pa.concat_tables(tables)
            .group_by(["word", "length"], use_threads=False)
            .aggregate([("count", "sum")])
        )
        yield from totals.rename_columns({"count_sum": "count"}).to_batches()
