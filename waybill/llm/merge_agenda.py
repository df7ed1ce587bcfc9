"""Byte-pair encoding (BPE) using a priority queue of adjacent symbol pairs.

A segment starts as single characters. Its queue, or agenda, holds each adjacent pair that forms a vocabulary
piece, ordered by the piece's score and then from left to right. Each step merges the top pair, removes the
pairs that the merge invalidates and adds the ones it creates, until the queue is empty.

Nearly all segments are short and are merged in vectorised batches, with one queue per matrix row.
Each long segment uses its own heap to avoid quadratic cost.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from waybill.llm.batches import flat_values, concat_ranges, run_starts, run_sums

# Length buckets, in characters. Each segment is padded to the smallest width that fits it.
_MATRIX_WIDTHS = (8, 12, 16, 32)
# A merged symbol is stored at the position of its first character; this sentinel marks its other positions.
_MERGED_AWAY = -2
_NO_PIECE = -1


class MergeVocabulary:
    """A BPE vocabulary built from a piece-to-id mapping, the score of each id, and the ids of the 256 bytes."""

    def __init__(
        self, ids: Mapping[str, int], scores: Sequence[float], byte_ids: Sequence[int]
    ) -> None:
        self._byte_ids = np.array(byte_ids)
        code_point_ids = {
            ord(piece): id_ for piece, id_ in ids.items() if len(piece) == 1
        }
        self._character_ids = np.full(max(code_point_ids) + 2, _NO_PIECE, np.int32)
        self._character_ids[list(code_point_ids)] = list(code_point_ids.values())
        # _NO_PIECE (-1) indexes the trailing -inf score.
        self._scores = np.array([*scores, -np.inf], np.float32)
        self._merges = {
            (ids[piece[:split]], ids[piece[split:]]): id_
            for piece, id_ in ids.items()
            for split in range(1, len(piece))
            if piece[:split] in ids and piece[split:] in ids
        }
        pairs = sorted(self._merges)
        self._pair_keys = np.array(
            [*((left << 32) + right for left, right in pairs), 2**62]
        )
        self._pair_pieces = np.array(
            [*(self._merges[pair] for pair in pairs), _NO_PIECE], np.int32
        )

    def encode(self, segments: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the token count per segment. Unknown characters fall back to bytes."""
        content = flat_values(segments)[0]
        lengths = pc.utf8_length(segments).to_numpy()
        code_points = np.frombuffer(
            content.tobytes().decode().encode("utf-32-le"), "<u4"
        )
        symbols = self._character_ids.take(code_points, mode="clip")
        starts = run_starts(lengths)

        buckets = np.searchsorted(_MATRIX_WIDTHS, lengths)
        for bucket, width in enumerate(_MATRIX_WIDTHS):
            in_bucket = buckets == bucket
            positions = concat_ranges(starts[in_bucket], lengths[in_bucket])
            symbols[positions] = self._merge_side_by_side(
                symbols[positions], lengths[in_bucket], width
            )
        for index in np.flatnonzero(buckets == len(_MATRIX_WIDTHS)):
            positions = slice(starts[index], starts[index] + lengths[index])
            symbols[positions] = self._merge_by_heap(symbols[positions].tolist())

        is_unknown = symbols == _NO_PIECE
        byte_starts = np.flatnonzero((content & 0xC0) != 0x80)
        id_counts = np.where(
            is_unknown,
            np.diff(byte_starts, append=len(content)),
            symbols != _MERGED_AWAY,
        )
        ids = np.repeat(symbols, id_counts)
        ids[ids == _NO_PIECE] = self._byte_ids[
            content[concat_ranges(byte_starts[is_unknown], id_counts[is_unknown])]
        ]
        return ids, run_sums(id_counts, lengths)

    def _piece_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = (left.astype(np.int64) << 32) + right
        indices = np.searchsorted(self._pair_keys, keys)
        return np.where(
            self._pair_keys[indices] == keys, self._pair_pieces[indices], _NO_PIECE
        )

    def _merge_side_by_side(
        self, char_ids: np.ndarray, lengths: np.ndarray, max_length: int
    ) -> np.ndarray:
        # Pad both ends of each row so that every symbol has two neighbours.
        width = max_length + 2
        rows = np.arange(len(lengths))
        positions = concat_ranges(rows * width + 1, lengths)
        symbols, pieces = np.full((2, len(rows) * width), _NO_PIECE, np.int32)
        symbols[positions] = char_ids
        prev_pos = np.arange(-1, len(symbols) - 1)
        next_pos = np.arange(1, len(symbols) + 1)
        pair_scores = np.full(len(symbols), -np.inf, np.float32)

        def update_candidates(left: np.ndarray) -> None:
            pieces[left] = self._piece_of(symbols[left], symbols[next_pos[left]])
            pair_scores[left] = self._scores[pieces[left]]

        update_candidates(positions)
        while len(rows):
            best = rows * width + pair_scores.reshape(-1, width)[rows].argmax(axis=1)
            has_pair = pieces[best] != _NO_PIECE
            rows, left = rows[has_pair], best[has_pair]
            right = next_pos[left]
            symbols[left], symbols[right], pair_scores[right] = (
                pieces[left],
                _MERGED_AWAY,
                -np.inf,
            )
            next_pos[left] = next_pos[right]
            prev_pos[next_pos[left]] = left
            update_candidates(prev_pos[left])
            update_candidates(left)
        return symbols[positions]

    def _merge_by_heap(self, char_ids: list[int]) -> list[int]:
        symbols = [_NO_PIECE, *char_ids, _NO_PIECE]
        prev_pos = list(range(-1, len(symbols) - 1))
        next_pos = list(range(1, len(symbols) + 1))
        heap: list[tuple[float, int, int]] = []

        def get_merged_piece(left: int) -> int | None:
            return self._merges.get((symbols[left], symbols[next_pos[left]]))

        def push_candidate(left: int) -> None:
            if (piece := get_merged_piece(left)) is not None:
                heappush(heap, (-self._scores.item(piece), left, piece))

        for position in range(1, len(char_ids)):
            push_candidate(position)
        while heap:
            _, left, piece = heappop(heap)
            # Lazy deletion: skip entries invalidated by an earlier merge.
            if get_merged_piece(left) == piece:
                right = next_pos[left]
                symbols[left], symbols[right], next_pos[left] = (
                    piece,
                    _MERGED_AWAY,
                    next_pos[right],
                )
                prev_pos[next_pos[left]] = left
                push_candidate(prev_pos[left])
                push_candidate(left)
        return symbols[1:-1]
