"""Select how many documents of each length are needed to meet a word budget."""

from __future__ import annotations

import numpy as np

# Lower bounds on the knapsack table size: in words, and as a multiple of the longest document.
_TABLE_WORDS = 2**16
_TABLE_DOCUMENTS = 4


def fit_budget(
    lengths: np.ndarray, counts: np.ndarray, budget: int, rng: np.random.Generator
) -> np.ndarray:
    """Return how many of the ``counts[i]`` documents of each positive length to select for ``budget`` words.

    Most of the budget is allocated proportionally, which preserves the length distribution. A knapsack
    solver then fits the remainder as closely as the remaining documents allow. Small budgets are
    handled entirely by the knapsack solver.
    """
    max_length = int(lengths.max(initial=0))
    bulk_budget = budget - max(_TABLE_WORDS, _TABLE_DOCUMENTS * max_length)
    selected = (
        _allocate_proportionally(lengths, counts, bulk_budget, rng)
        if bulk_budget > 0
        else np.zeros_like(counts)
    )
    return selected + find_closest_sum(
        lengths, counts - selected, budget - int(lengths @ selected), rng
    )


def _allocate_proportionally(
    lengths: np.ndarray, counts: np.ndarray, budget: int, rng: np.random.Generator
) -> np.ndarray:
    """Round each length's quota down, then round up a sample weighted by fractional part, within ``budget``."""
    fractions, integer_parts = np.modf(
        counts * min(1.0, budget / int(lengths @ counts))
    )
    selected = integer_parts.astype(np.int64)
    candidates = np.flatnonzero(fractions)
    # Pareto sampling: each length is rounded up with a probability close to its fractional part.
    draws = rng.random(len(candidates))
    fractions = fractions[candidates]
    order = candidates[np.argsort(draws * (1 - fractions) / ((1 - draws) * fractions))]
    selected[order[np.cumsum(lengths[order]) <= budget - lengths @ selected]] += 1
    return selected


def find_closest_sum(
    lengths: np.ndarray, counts: np.ndarray, budget: int, rng: np.random.Generator
) -> np.ndarray:
    """Return the counts whose total length is closest to ``budget`` (bounded knapsack). Ties go to the lower sum."""
    selected = np.zeros_like(counts)
    if budget <= 0:
        return selected
    capacity = budget + min(budget, int(lengths.max(initial=0)))
    items = _binary_split_counts(np.minimum(counts, capacity // lengths), rng)

    # For backtracking, record the item that first made each sum reachable.
    is_reachable = np.zeros(capacity + 1, bool)
    last_item = np.zeros(capacity + 1, np.int32)
    is_reachable[0] = True
    for item_index, (length_index, quantity) in enumerate(items):
        weight = quantity * lengths[length_index]
        new_sums = (
            np.flatnonzero(is_reachable[:-weight] & ~is_reachable[weight:]) + weight
        )
        is_reachable[new_sums], last_item[new_sums] = True, item_index
        if is_reachable[budget]:
            break

    sums = np.flatnonzero(is_reachable)
    total = sums[np.abs(sums - budget).argmin()]
    while total:
        length_index, quantity = items[last_item[total]]
        selected[length_index] += quantity
        total -= quantity * lengths[length_index]
    return selected


def _binary_split_counts(
    counts: np.ndarray, rng: np.random.Generator
) -> list[tuple[int, int]]:
    """Split each count into 1, 2, 4, ... and a remainder, whose subsets sum to any smaller count, then shuffle."""
    items = []
    for length_index, count in enumerate(counts.tolist()):
        quantity = 1
        while count > 0:
            items.append((length_index, min(quantity, count)))
            count, quantity = count - quantity, 2 * quantity
    return [items[index] for index in rng.permutation(len(items))]
