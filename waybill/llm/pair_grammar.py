"""Re-Pair grammar compression of token id sequences, with random access to any range.

Frequent pairs of adjacent symbols are repeatedly replaced by new symbols until no pair is frequent
enough to offset the cost of its rule. To allow vectorisation, each round replaces many pairs at once.
Where two pairs overlap, the more frequent one takes priority, as in the sequential algorithm.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from waybill.llm.batches import concat_ranges, run_offsets, find_runs

# Storing a rule costs two symbols and a length, and each replacement saves one symbol.
MIN_PAIR_COUNT = 4


@dataclass(frozen=True)
class Grammar:
    """A Re-Pair grammar. Symbol ``s`` expands to ``alphabet[s]`` if terminal, else to ``rules[s - len(alphabet)]``."""

    alphabet: np.ndarray
    rules: np.ndarray
    expansion_lengths: np.ndarray
    sequence: np.ndarray

    def expand(self, start: int = 0, stop: int | None = None) -> np.ndarray:
        """Decompress the ids in ``[start, stop)``, without expanding symbols outside that range."""
        num_terminals = len(self.alphabet)
        lengths = np.concatenate(
            [np.ones(num_terminals, np.int32), self.expansion_lengths]
        )
        offsets = run_offsets(lengths.take(self.sequence))
        stop = offsets[-1] if stop is None else min(stop, offsets[-1])
        if start >= stop:
            return self.alphabet[:0]
        first = np.searchsorted(offsets, start, "right") - 1
        end = np.searchsorted(offsets, stop)

        # Write each symbol at the start of its expansion. Its left child overwrites it and its right child follows.
        expanded = np.zeros(offsets[end] - offsets[first], np.int32)
        positions = offsets[first:end] - offsets[first]
        symbols = self.sequence[first:end]
        left_children, right_children = np.ascontiguousarray(self.rules.T)
        while len(positions):
            expanded[positions] = symbols
            nonterminals = np.flatnonzero(symbols >= num_terminals)
            positions = positions.take(nonterminals)
            rule_ids = symbols.take(nonterminals) - num_terminals
            left = left_children.take(rule_ids)
            positions = np.concatenate([positions, positions + lengths.take(left)])
            symbols = np.concatenate([left, right_children.take(rule_ids)])
        return self.alphabet.take(
            expanded[start - offsets[first] : stop - offsets[first]]
        )


def compress(ids: np.ndarray) -> Grammar:
    """Return a grammar that expands to ``ids``, which come from a tokenizer's vocabulary."""
    is_used = np.bincount(ids) > 0
    alphabet = np.flatnonzero(is_used).astype(np.uint32)
    sequence = (np.cumsum(is_used, dtype=np.int32) - 1).take(ids)
    lengths = np.ones(len(alphabet), np.int32)
    rules = [np.zeros((0, 2), np.int32)]
    # An infrequent pair can never become frequent, so only the remaining candidates are recounted.
    is_candidate = np.ones(len(sequence), bool)

    while len(candidates := np.flatnonzero(is_candidate[:-1])):
        positions, counts = _find_frequent_pairs(sequence, candidates, len(lengths))
        selected, use_counts = _drop_overlaps(positions, counts, len(sequence))
        if not len(selected):
            break
        first_positions = selected.take(run_offsets(use_counts)[:-1])
        rules.append(
            np.stack(
                [sequence.take(first_positions), sequence.take(first_positions + 1)],
                axis=1,
            )
        )
        sequence[selected] = np.repeat(
            np.arange(len(lengths), len(lengths) + len(use_counts), dtype=np.int32),
            use_counts,
        )
        lengths = np.concatenate(
            [lengths, lengths.take(rules[-1]).sum(axis=1, dtype=np.int32)]
        )

        is_candidate, is_new = np.zeros((2, len(sequence)), bool)
        is_candidate[positions] = is_new[selected] = True
        retained = np.flatnonzero(np.append(True, ~is_new[:-1]))
        sequence = sequence.take(retained)
        is_candidate = is_candidate.take(retained)
        is_candidate[:-1] |= is_new.take(retained[1:])
    return Grammar(alphabet, np.concatenate(rules), lengths[len(alphabet) :], sequence)


def _find_frequent_pairs(
    sequence: np.ndarray, candidates: np.ndarray, num_symbols: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions, grouped by pair, and counts of pairs that occur at least ``MIN_PAIR_COUNT`` times."""
    pairs = sequence.take(candidates).astype(np.int64) * num_symbols + sequence[
        1:
    ].take(candidates)
    position_bits = len(sequence).bit_length()
    if (num_symbols**2).bit_length() + position_bits < 64:
        # Packing the position into the low bits and sorting is several times faster than argsort.
        pairs <<= position_bits
        pairs |= candidates
        pairs.sort()
        positions = pairs & (2**position_bits - 1)
        pairs = pairs >> position_bits
    else:
        order = np.argsort(pairs, kind="stable")
        positions = candidates.take(order)
        pairs = pairs.take(order)
    starts, counts = find_runs(pairs)
    frequent = np.flatnonzero(counts >= MIN_PAIR_COUNT)
    return positions.take(
        concat_ranges(starts.take(frequent), counts.take(frequent))
    ), counts.take(frequent)


def _drop_overlaps(
    positions: np.ndarray, counts: np.ndarray, sequence_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the non-overlapping positions to replace this round, grouped by pair, and the count per replaced pair."""
    rank = np.empty(len(counts), np.int32)
    rank[np.argsort(counts, kind="stable")] = np.arange(1, len(counts) + 1)
    # All pairs in a run of one symbol have equal rank, so the low bit breaks ties at alternating positions.
    priority = np.zeros(sequence_length + 1, np.int32)
    priority[1:][positions] = np.repeat(2 * rank, counts)
    priority[1::2] += 1
    is_local_max = (
        (priority[1:-1] > priority[:-2]) & (priority[1:-1] > priority[2:])
    ).take(positions)

    use_counts = np.diff(
        np.searchsorted(selected := np.flatnonzero(is_local_max), run_offsets(counts))
    )
    is_frequent = use_counts >= MIN_PAIR_COUNT
    return (
        positions.take(selected[np.repeat(is_frequent, use_counts)]),
        use_counts[is_frequent],
    )
