"""Task-local set similarity join with index-level and answer-level skipping.

Based on Wang et al., "Leveraging Set Relations in Exact Set Similarity Join" (2017):

* Each inverted list is split into blocks by set size, sorted by the token's position in the set. A block
  scan stops at the first entry whose position is too late to reach the required overlap.
* A set that is similar to an already processed set reuses that set's overlaps, adjusting them for
  the few tokens in which the two differ.

All sets use the same global token order, rarest first. Tokens unique to one set sort first and are not
stored; they only contribute to sizes and positions.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from waybill.llm.batches import concat_ranges, run_offsets, run_sums, find_runs

_UNKNOWN = -1


@dataclass(frozen=True)
class JaccardThreshold:
    """Minimum Jaccard similarity as a percentage. The predicates accept scalars, arrays and Spark columns."""

    percent: int

    def can_probe(self, size, position):
        """Return whether a token can be the first shared with a set of equal or smaller size (probing prefix)."""
        return 100 * (size - position) >= self.percent * size

    def can_be_found(self, size, position):
        """Return whether a token can be the first shared with a set of equal or larger size (indexing prefix)."""
        return (100 + self.percent) * (size - position) >= 2 * self.percent * size

    def is_close(self, size, centre_size, overlap):
        """Return whether a set is close enough to a centre to match every other set that passes this check.

        In the worst case, each set's missing tokens shrink the pair's intersection and its extra tokens
        grow their union. Each set may therefore use half of the slack allowed by the threshold.
        """
        num_missing = centre_size - overlap
        num_extra = size - overlap
        return (
            2 * (100 * num_missing + self.percent * num_extra)
            <= (100 - self.percent) * centre_size
        )

    def needed_overlap(self, size: int, other_sizes: np.ndarray) -> np.ndarray:
        """Return the minimum overlap for sets of these sizes to meet the threshold."""
        return -(-self.percent * (size + other_sizes) // (100 + self.percent))


class BlockIndex:
    """Inverted index whose lists are split into blocks by set size, each sorted by token position."""

    def __init__(
        self,
        tokens: np.ndarray,
        sizes: np.ndarray,
        positions: np.ndarray,
        members: np.ndarray,
    ) -> None:
        order = np.lexsort((positions, sizes, tokens))
        keys = tokens[order].astype(np.int64) << 32 | sizes[order]
        self._block_starts, block_lengths = find_runs(keys)
        self._block_keys, self._block_sizes = (
            keys[self._block_starts],
            sizes[order][self._block_starts],
        )
        self._entry_keys = (
            np.repeat(np.arange(len(block_lengths)), block_lengths) << 32
            | positions[order]
        )
        self._members = members[order]

    def probe(
        self,
        tokens: np.ndarray,
        positions: np.ndarray,
        size: int,
        threshold: JaccardThreshold,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the candidate sets no larger than ``size`` and the position of the probe token that matched each."""
        keys = tokens.astype(np.int64) << 32
        first_blocks = np.searchsorted(
            self._block_keys, keys | -(-threshold.percent * size // 100)
        )
        block_counts = (
            np.searchsorted(self._block_keys, keys | size, "right") - first_blocks
        )
        blocks = concat_ranges(first_blocks, block_counts)
        positions = np.repeat(positions, block_counts)

        min_overlaps = threshold.needed_overlap(size, self._block_sizes[blocks])
        max_positions = np.where(
            size - positions >= min_overlaps,
            self._block_sizes[blocks] - min_overlaps,
            -1,
        )
        starts = self._block_starts[blocks]
        lengths = (
            np.searchsorted(self._entry_keys, (blocks << 32) + max_positions, "right")
            - starts
        )
        return self._members[concat_ranges(starts, lengths)], np.repeat(
            positions, lengths
        )


class Tile:
    """One task's partition of the join: sets in ascending size order and the pairs it owns among them.

    ``tokens`` holds the concatenated sets as small integers, with ``lengths[i]`` entries for set ``i``.
    The tile owns a pair if its first common token is marked in ``is_owned`` and its sets have different
    ``sides`` values, so each pair is handled by exactly one tile.
    """

    def __init__(
        self,
        sizes: np.ndarray,
        lengths: np.ndarray,
        tokens: np.ndarray,
        is_owned: np.ndarray,
        sides: np.ndarray,
        threshold: JaccardThreshold,
    ) -> None:
        self._sizes = sizes
        self._lengths = lengths
        self._offsets = run_offsets(lengths)
        self._tokens = tokens
        self._is_owned = is_owned
        self._threshold = threshold
        self._sides = sides
        self._is_marked = np.zeros(len(is_owned), bool)

        set_ids = np.repeat(np.arange(len(sizes), dtype=np.int32), lengths)
        self._holders = set_ids[np.argsort(tokens)]
        self._holder_counts = np.bincount(tokens)
        self._holder_offsets = run_offsets(self._holder_counts)

        owned_indices = np.flatnonzero(is_owned[tokens])
        set_ids = set_ids[owned_indices]
        positions = sizes[set_ids] - (self._offsets[set_ids + 1] - owned_indices)
        in_prefix = threshold.can_be_found(sizes[set_ids], positions)
        self._index = BlockIndex(
            tokens[owned_indices[in_prefix]],
            sizes[set_ids[in_prefix]],
            positions[in_prefix],
            set_ids[in_prefix],
        )

    def links(self) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each set id with the ids of the earlier sets that it matches."""
        is_processed = np.zeros(len(self._sizes), bool)
        for pivot_id in reversed(range(1, len(self._sizes))):
            if is_processed[pivot_id]:
                continue
            overlap_cache = np.full(len(self._sizes), _UNKNOWN)
            candidate_ids, is_owned_pair = self._candidates(pivot_id)
            is_similar = self._reaches(
                pivot_id,
                candidate_ids,
                self._overlaps(pivot_id, candidate_ids, overlap_cache),
            )
            yield pivot_id, candidate_ids[is_similar & is_owned_pair]

            for similar_id in candidate_ids[is_similar & ~is_processed[candidate_ids]]:
                is_processed[similar_id] = True
                other_ids, is_owned_pair = self._candidates(similar_id)
                if len(other_ids := other_ids[is_owned_pair]):
                    added = self._holding_only(similar_id, pivot_id)
                    removed = self._holding_only(pivot_id, similar_id)
                    overlaps = (
                        self._overlaps(pivot_id, other_ids, overlap_cache)
                        + (added - removed)[other_ids]
                    )
                    yield similar_id, other_ids[
                        self._reaches(similar_id, other_ids, overlaps)
                    ]

    def _set(self, set_id: int) -> np.ndarray:
        return self._tokens[self._offsets[set_id] : self._offsets[set_id + 1]]

    def _reaches(
        self, set_id: int, other_ids: np.ndarray, overlaps: np.ndarray
    ) -> np.ndarray:
        return overlaps >= self._threshold.needed_overlap(
            self._sizes[set_id], self._sizes[other_ids]
        )

    def _candidates(self, set_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the earlier sets that the index cannot prune, and whether this tile owns each pair."""
        size = self._sizes[set_id]
        tokens = self._set(set_id)
        positions = np.arange(size - len(tokens), size)
        in_prefix = self._threshold.can_probe(size, positions)
        tokens = tokens[in_prefix]
        positions = positions[in_prefix]
        is_owned = self._is_owned[tokens]
        is_unowned = ~self._is_owned[tokens]

        first_owned, first_unowned = np.full((2, len(self._sizes)), size)
        np.minimum.at(
            first_owned,
            *self._index.probe(
                tokens[is_owned], positions[is_owned], size, self._threshold
            ),
        )
        match_positions = np.repeat(
            positions[is_unowned], self._holder_counts[tokens[is_unowned]]
        )
        np.minimum.at(
            first_unowned, self._holders_of(tokens[is_unowned]), match_positions
        )
        candidate_ids = np.flatnonzero(first_owned[:set_id] < size)
        return candidate_ids, (
            first_owned[candidate_ids] < first_unowned[candidate_ids]
        ) & (self._sides[candidate_ids] != self._sides[set_id])

    def _holders_of(self, tokens: np.ndarray) -> np.ndarray:
        return self._holders[
            concat_ranges(self._holder_offsets[tokens], self._holder_counts[tokens])
        ]

    def _is_in(self, set_id: int, tokens: np.ndarray) -> np.ndarray:
        self._is_marked[self._set(set_id)] = True
        is_present = self._is_marked[tokens]
        self._is_marked[self._set(set_id)] = False
        return is_present

    def _overlaps(
        self, pivot_id: int, other_ids: np.ndarray, overlap_cache: np.ndarray
    ) -> np.ndarray:
        """Return the pivot's overlap with each set, computing and caching any missing from ``overlap_cache``."""
        if len(uncached_ids := other_ids[overlap_cache[other_ids] == _UNKNOWN]):
            other_tokens = self._tokens[
                concat_ranges(self._offsets[uncached_ids], self._lengths[uncached_ids])
            ]
            overlap_cache[uncached_ids] = run_sums(
                self._is_in(pivot_id, other_tokens), self._lengths[uncached_ids]
            )
        return overlap_cache[other_ids]

    def _holding_only(self, set_id: int, other_id: int) -> np.ndarray:
        """Return every set's overlap with the tokens that are in set ``set_id`` but not in set ``other_id``."""
        tokens = self._set(set_id)
        return np.bincount(
            self._holders_of(tokens[~self._is_in(other_id, tokens)]),
            minlength=len(self._sizes),
        )
