"""Cached tokenisation whose cost scales with the number of distinct words in a corpus.

A tokenizer never merges certain adjacent bytes, such as a letter and the following space. Splitting a
text at those boundaries gives segments that can be encoded independently, and most are cache hits.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from waybill.llm.batches import binary_column, flat_values, run_offsets, run_sums

# Token id dtype: little-endian unsigned 32-bit integer.
ID = "<u4"
# Returns the concatenated token ids of the input strings and the token count of each. Nulls have no tokens.
Encoder = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]

# Python memory overhead per cache entry, excluding the segment's bytes and token ids.
_ENTRY_BYTES = 130


def read_vocabulary_file(name: str, folder: str | None = None) -> bytes:
    """Read a tokenizer file from ``folder`` (default ``$TOKENIZER_DIR``). Executors do not need a local copy."""
    return (Path(folder or os.environ["TOKENIZER_DIR"]) / name).read_bytes()


def build_byte_pair_table(strings: Iterable[str]) -> np.ndarray:
    """Return a 256 by 256 boolean table marking the adjacent byte pairs that occur in ``strings``."""
    seen = np.zeros((256, 256), bool)
    content, lengths = flat_values(pa.array(strings, pa.string()))
    string_indices = np.repeat(np.arange(len(lengths)), lengths)
    is_same_string = string_indices[1:] == string_indices[:-1]
    seen[content[:-1][is_same_string], content[1:][is_same_string]] = True
    return seen


def cuts_between(table: np.ndarray, content: np.ndarray) -> np.ndarray:
    """Return a mask of the offsets from 0 to ``len(content)`` where the 256 by 256 byte pair table allows a split."""
    is_boundary = np.ones(len(content) + 1, bool)
    is_boundary[1:-1] = table.ravel().take(
        content[:-1].astype(np.uint16) << 8 | content[1:]
    )
    return is_boundary


class SegmentEncoder:
    """Encodes texts segment by segment and caches the results.

    ``find_boundaries`` marks the offsets where a byte array may be split. ``encode_uncached`` encodes
    each cache miss independently. The cache is limited to approximately ``max_cache_bytes``.
    """

    def __init__(
        self,
        find_boundaries: Callable[[np.ndarray], np.ndarray],
        encode_uncached: Encoder,
        max_cache_bytes: int,
    ) -> None:
        self._find_cuts = find_boundaries
        self._encode_new = encode_uncached
        self._known: dict[bytes, bytes] = {}
        self._spare_bytes = max_cache_bytes

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        content, sizes = flat_values(texts)
        is_boundary = self._find_cuts(content)
        text_offsets = run_offsets(sizes)
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)

        segments = binary_column(content, np.diff(boundaries)).dictionary_encode()
        ids, counts = flat_values(
            self._look_up(segments.dictionary).take(segments.indices), ID
        )
        return ids, run_sums(counts, np.diff(np.searchsorted(boundaries, text_offsets)))

    def _look_up(self, distinct_segments: pa.Array) -> pa.Array:
        segments = distinct_segments.to_numpy(zero_copy_only=False)
        cached = pa.array(list(map(self._known.get, segments)), pa.binary())
        if not cached.null_count:
            return cached
        is_miss = cached.is_null()
        misses = distinct_segments.filter(is_miss)
        ids, counts = self._encode_new(misses.cast(pa.string()))
        encoded = binary_column(ids.astype(ID), counts)
        # Frequent segments appear early, so a full cache stops accepting entries instead of evicting.
        if self._spare_bytes > 0:
            self._known.update(
                zip(
                    segments[np.array(is_miss)],
                    encoded.to_numpy(zero_copy_only=False),
                    strict=True,
                )
            )
            self._spare_bytes -= (
                _ENTRY_BYTES * len(misses) + misses.nbytes + encoded.nbytes
            )
        return pc.replace_with_mask(cached, is_miss, encoded)
