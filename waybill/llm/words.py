"""Word tokenization and shingling for chunks of texts, using 64-bit hashes."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from waybill.llm.batches import run_starts, run_sums

# The odd number nearest to 2**64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Words(NamedTuple):
    """Dictionary-encoded words in text order; ``places`` holds each word's index into ``distinct``."""

    distinct: pa.Array
    places: np.ndarray
    per_text: np.ndarray

    def distinct_hashes(self) -> np.ndarray:
        """Return the hash of each distinct word."""
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, self.distinct.to_numpy(zero_copy_only=False)),
            np.uint64,
        )


def split_words(texts: pa.Array) -> Words:
    """Lowercase ASCII letters and split texts on ASCII whitespace. A null text has no words."""
    token_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("")))
    tokens = token_lists.flatten().cast(pa.binary())
    # Leading or trailing whitespace produces an empty token.
    is_word = pc.binary_length(tokens).to_numpy() > 0
    encoded = tokens.dictionary_encode()
    words_per_text = run_sums(is_word, token_lists.value_lengths().to_numpy())
    return Words(
        encoded.dictionary, encoded.indices.to_numpy()[is_word], words_per_text
    )


def compute_shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return each text's distinct word shingles as sorted hashes; a text under ``shingle_size`` is one shingle."""
    words = split_words(texts)
    hashes = words.distinct_hashes()[words.places]
    window_hashes = _window_hashes(hashes, shingle_size)
    shingle_sets = []
    for start, word_count in zip(
        run_starts(words.per_text).tolist(), words.per_text.tolist(), strict=True
    ):
        if word_count > shingle_size:
            shingles = np.sort(
                window_hashes[start : start + word_count - shingle_size + 1]
            )
            shingle_sets.append(
                shingles[np.append(True, shingles[1:] != shingles[:-1])]
            )
        else:
            shingle_sets.append(
                _window_hashes(hashes[start : start + word_count], max(word_count, 1))
            )
    return shingle_sets


def _window_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    num_windows = max(len(hashes) - window_size + 1, 0)
    combined = np.zeros(num_windows, np.uint64)
    for offset in range(window_size):
        combined += hashes[offset : offset + num_windows]
        combined *= _HASH_MULTIPLIER
        combined ^= combined >> np.uint64(32)
    return combined.view(np.int64)
