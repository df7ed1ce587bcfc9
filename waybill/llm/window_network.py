"""A small NumPy network that predicts a masked token from its left and right context.

The context embeddings are concatenated and passed through one tanh layer. The output is a hierarchical
softmax: a softmax selects a token class, and a path through a binary tree selects the token within it.
Frequent tokens have small classes, so an exact, normalised probability needs only a few dozen outputs
regardless of vocabulary size, and a training step updates only the embeddings and tree nodes its words use.

Words are sorted by tree path and split into small tiles. The words in a tile share most of their nodes, so
each node is looked up once per tile, and one matrix multiplication scores all of them.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from math import e, log2
from typing import NamedTuple

import numpy as np

from waybill.llm.batches import concat_ranges, run_offsets, run_starts, find_runs

# These sizes only tune how the computation is batched, not what it computes. Paths are built for a span of words
# at a time and then processed block by block, so that intermediate results stay in the CPU cache.
_WORDS_PER_SPAN = 8192
_WORDS_PER_SCORED_BLOCK = 4096
_WORDS_PER_BLOCK = 1024
_WORDS_PER_PRODUCT = 128
_CELLS_PER_TILE = 2048
_ROWS_PER_UPDATE = 2048
_CACHE_LINE_BYTES = 64
# Number of tree levels whose nodes are shared within a tile; deeper nodes are looked up per word.
_TOP_LEVELS = 24

_BITS_PER_NAT = log2(e)
# Two to this power, its inverse and their ratio are all within the range of float32.
_SAFE_BITS = 60


@dataclass(frozen=True)
class NetworkShape:
    """Network dimensions. ``reach`` is the number of context tokens on each side."""

    reach: int = 2
    embedding: int = 16
    hidden: int = 32
    classes: int = 48


class _Layers(NamedTuple):
    embeddings: np.ndarray
    mixing: np.ndarray
    mixing_bias: np.ndarray
    class_vectors: np.ndarray
    class_bias: np.ndarray
    fork_vectors: np.ndarray
    fork_bias: np.ndarray


class _Block(NamedTuple):
    """Tree paths for a block of words, in tiles of ``tile`` words. ``forks`` has one row of node slots per tile.

    ``slots`` and ``signs`` have shape (levels, words). ``slots`` holds the slot of each node on the path, and
    ``signs`` is 1 for a left branch, -1 for a right branch and 0 past the end of the path. ``private`` lists
    the slots whose node appears in no other slot.
    """

    words: slice
    tile: int
    forks: np.ndarray
    slots: np.ndarray
    signs: np.ndarray
    private: np.ndarray
    repeated: np.ndarray


class WindowNetwork:
    """The network architecture for a vocabulary whose token IDs are ordered by descending frequency.

    The weights are one flat vector, so that they can be transferred and averaged as a whole. An extra token,
    ``blank``, pads both ends of a text. Its embedding is followed by the variant embeddings, which distinguish
    context words that share a token; ``variant_tokens`` maps each variant to its token.
    """

    def __init__(
        self,
        token_counts: np.ndarray,
        shape: NetworkShape,
        variant_tokens: Sequence[int] = (),
    ) -> None:
        self.shape, self.blank = shape, len(token_counts)
        self._counts = token_counts + 1.0
        self._variant_tokens = np.asarray(variant_tokens, np.int32)
        sqrt_freq = np.sqrt(self._counts)
        starts, sizes = find_runs(
            (
                (np.cumsum(sqrt_freq) - sqrt_freq) * shape.classes / sqrt_freq.sum()
            ).astype(int)
        )
        self._class_bounds = np.append(starts, self.blank)
        self._class_of = np.repeat(np.arange(len(sizes), dtype=np.uint16), sizes)
        # Each class is a binary heap: node 1 is the root, node n has children 2n and 2n + 1, and tokens are leaves.
        leaves = np.arange(self.blank) + np.repeat(sizes - starts, sizes)
        self._depths = (np.frexp(leaves)[1] - 1).astype(np.int8)
        self._levels = int(self._depths.max())
        # A path is a token's heap index, shifted so that each level's branch has the same bit position in all paths.
        self._paths = (leaves << (self._levels - self._depths)).astype(np.int32)
        self._ranks = np.argsort(np.lexsort((self._paths, self._class_of))).astype(
            np.int32
        )
        self._layer_shapes = [
            (self.blank + 1 + len(variant_tokens), shape.embedding),
            (shape.hidden, 2 * shape.reach * shape.embedding),
            (shape.hidden,),
            (len(sizes), shape.hidden),
            (len(sizes),),
            (self.blank, shape.hidden),
            (self.blank,),
        ]
        self._layer_ends = np.cumsum(
            [np.prod(layer_shape) for layer_shape in self._layer_shapes]
        )

    def initial_weights(self, seed: int) -> np.ndarray:
        """Return initial weights that predict the corpus unigram distribution regardless of context."""
        rng = np.random.default_rng(seed)
        weights = np.zeros(self._layer_ends[-1], np.float32)
        layers = self._layers(weights)
        token_embeddings, variant_embeddings = np.split(
            layers.embeddings, [self.blank + 1]
        )
        token_embeddings[:] = rng.normal(0, 0.3, token_embeddings.shape)
        # Initialise variants near their token. Without noise, the gradients would be too small to break symmetry.
        rng.standard_normal(dtype=np.float32, out=variant_embeddings)
        variant_embeddings *= 0.1
        variant_embeddings += token_embeddings[self._variant_tokens]
        layers.mixing[:] = rng.normal(
            0, layers.mixing.shape[1] ** -0.5, layers.mixing.shape
        )
        class_counts = np.add.reduceat(self._counts, self._class_bounds[:-1])
        layers.class_bias[:] = np.log(class_counts / class_counts.sum())
        child_counts = np.zeros((self.blank, 2))
        for level in range(self._levels):
            tokens = np.flatnonzero(self._depths > level)
            nodes, sides = np.divmod(
                self._paths[tokens] >> (self._levels - level - 1), 2
            )
            np.add.at(
                child_counts,
                (self._class_bounds[self._class_of[tokens]] + nodes, sides),
                self._counts[tokens],
            )
        is_internal = child_counts[:, 0] > 0
        layers.fork_bias[is_internal] = np.log(
            child_counts[is_internal, 1] / child_counts[is_internal, 0]
        )
        return weights

    def neighbours(self, tokens: np.ndarray, text_lengths: np.ndarray) -> np.ndarray:
        """Return each token's context window within its own text, excluding the token itself."""
        radius = self.shape.reach
        positions = np.arange(len(tokens)) + radius * np.repeat(
            np.arange(1, len(text_lengths) + 1), text_lengths
        )
        padded = np.full(
            len(tokens) + radius * (len(text_lengths) + 1), self.blank, np.int32
        )
        padded[positions] = tokens
        return np.stack(
            [
                padded.take(positions + offset)
                for offset in range(-radius, radius + 1)
                if offset
            ],
            axis=1,
        )

    def log_probabilities(
        self, weights: np.ndarray, contexts: np.ndarray, tokens: np.ndarray
    ) -> np.ndarray:
        """Return the natural logarithm of each token's probability given its context."""
        layers = self._layers(weights)
        order = self._by_path(tokens)
        log_probs = np.empty(len(tokens))
        for start in range(0, len(tokens), _WORDS_PER_SPAN):
            span = order[start : start + _WORDS_PER_SPAN]
            log_probs[span] = self._sorted_log_probabilities(
                layers, contexts.take(span, axis=0), tokens[span]
            )
        return log_probs

    def gradient(
        self, weights: np.ndarray, contexts: np.ndarray, tokens: np.ndarray
    ) -> np.ndarray:
        """Return the gradient of the tokens' summed negative log-probabilities."""
        gradient = np.zeros_like(weights)
        for layer_index, rows, row_grads in self._slopes(
            self._layers(weights), contexts, tokens
        ):
            self._layers(gradient)[layer_index][rows] = row_grads
        return gradient

    def initial_squares(self) -> list[np.ndarray]:
        """Return Adagrad's initial squared-gradient accumulators, one for each row of each layer."""
        return [
            np.ones(layer_shape[0], np.float32) for layer_shape in self._layer_shapes
        ]

    def step(
        self,
        weights: np.ndarray,
        accumulators: list[np.ndarray],
        contexts: np.ndarray,
        tokens: np.ndarray,
        lr: float,
    ) -> None:
        """Take one step of row-wise Adagrad, updating ``weights`` and ``accumulators`` in place."""
        layers = self._layers(weights)
        for layer_index, rows, row_grads in self._slopes(layers, contexts, tokens):
            _apply_adagrad_update(
                layers[layer_index], accumulators[layer_index], rows, row_grads, lr
            )

    def _sorted_log_probabilities(
        self, layers: _Layers, contexts: np.ndarray, tokens: np.ndarray
    ) -> np.ndarray:
        dense = _DenseLayers(layers)
        classes = self._class_of[tokens].astype(np.intp)
        log_probs = np.empty(len(tokens))
        for block in self._blocks(tokens, _WORDS_PER_SCORED_BLOCK):
            _, _, hidden_t, exp_logits = dense.forward(contexts[block.words])
            class_probs = exp_logits.take(
                _class_cells(classes[block.words])
            ) / exp_logits.sum(axis=0)
            _, _, wrong_branch_logits = _compute_node_logits(layers, block, hidden_t)
            wrong_branch_logits *= block.signs
            # Each factor is at most 2, so the product cannot overflow and a path needs only one logarithm.
            factors = 1 + np.exp2(
                -_BITS_PER_NAT * np.abs(wrong_branch_logits)
            ) * np.abs(block.signs)
            log_probs[block.words] = np.log(
                np.maximum(class_probs, np.finfo(np.float32).tiny)
            )
            log_probs[block.words] -= np.log(factors.prod(axis=0)) + np.maximum(
                wrong_branch_logits, 0
            ).sum(axis=0)
        return log_probs

    def _slopes(
        self, layers: _Layers, contexts: np.ndarray, tokens: np.ndarray
    ) -> Iterator[tuple]:
        """Yield the sparse gradient as disjoint (layer index, row indices, row gradients) tuples.

        Yielded rows are not read again, so the caller may update them while they are still in the CPU cache.
        """
        if not (num_tokens := len(tokens)):
            return
        order = self._by_path(tokens)
        tokens = tokens[order]
        contexts = contexts.take(order, axis=0).astype(np.intp)
        dense = _DenseLayers(layers)
        classes = self._class_of[tokens].astype(np.intp)
        grad_inputs = np.empty(
            (len(tokens), layers.mixing.shape[1]), layers.mixing.dtype
        )
        dense_grads = []
        unique_bias_grads = []
        shared_grads = []
        for block in self._blocks(tokens, _WORDS_PER_BLOCK):
            inputs, hidden, hidden_t, grad_logits = dense.forward(contexts[block.words])
            ones = np.ones(len(hidden), hidden.dtype)
            padding = slice(num_tokens - block.words.start, None)
            grad_logits *= 1 / grad_logits.sum(axis=0)
            grad_logits.ravel()[_class_cells(classes[block.words])] -= 1
            grad_logits[:, padding] = 0
            grad_hidden = (
                _as_row_blocks(grad_logits.T) @ layers.class_vectors
            ).reshape(hidden.shape)
            class_layer_grads = (
                _transposed_matmul(grad_logits.T, hidden),
                grad_logits @ ones,
            )

            grad_vectors, grad_bias = _compute_node_gradients(
                layers, block, padding, hidden, hidden_t, grad_hidden
            )
            nodes = block.forks.take(block.private)
            yield 5, nodes, grad_vectors.take(block.private, axis=0)
            unique_bias_grads.append((nodes, grad_bias.take(block.private)))
            shared_grads.append(
                [
                    x.take(block.repeated, axis=0)
                    for x in (block.forks.ravel(), grad_vectors, grad_bias)
                ]
            )

            hidden *= hidden
            grad_hidden *= np.subtract(1, hidden, out=hidden)
            dense_grads.append(
                (
                    _transposed_matmul(grad_hidden, inputs),
                    ones @ grad_hidden,
                    *class_layer_grads,
                )
            )
            np.matmul(
                _as_row_blocks(grad_hidden),
                layers.mixing,
                out=_as_row_blocks(grad_inputs[block.words]),
            )

        for layer_index, block_grads in enumerate(
            zip(*dense_grads, strict=True), start=1
        ):
            yield layer_index, np.arange(len(layers[layer_index])), sum(block_grads)
        yield 6, *map(np.concatenate, zip(*unique_bias_grads, strict=True))
        nodes, grad_vectors, grad_bias = map(
            np.concatenate, zip(*shared_grads, strict=True)
        )
        nodes, positions, repeats = _find_unique_rows(nodes, self.blank)
        yield 5, nodes, _sum_by_row(grad_vectors, positions, repeats)
        yield 6, nodes, _sum_by_row(grad_bias[:, None], positions, repeats).ravel()
        embedding_ids, positions, repeats = _find_unique_rows(
            contexts.ravel(), len(layers.embeddings)
        )
        yield 0, embedding_ids, _sum_by_row(
            grad_inputs.reshape(-1, self.shape.embedding), positions, repeats
        )

    def _layers(self, weights: np.ndarray) -> _Layers:
        return _Layers(
            *map(
                np.reshape, np.split(weights, self._layer_ends[:-1]), self._layer_shapes
            )
        )

    def _by_path(self, tokens: np.ndarray) -> np.ndarray:
        """Return indices sorted by class and path, padded with the last index to fill the final matmul batch."""
        order = (
            np.sort(
                self._ranks.take(tokens).astype(np.int64) << 32 | np.arange(len(tokens))
            )
            & 0xFFFFFFFF
        )
        return np.concatenate(
            [order, order[-1:].repeat(-len(order) % _WORDS_PER_PRODUCT)]
        )

    def _blocks(self, tokens: np.ndarray, size: int) -> Iterator[_Block]:
        """Split sorted tokens into blocks. Consecutive words in a tile share one slot for each common node."""
        paths = self._paths.take(tokens)
        depths = self._depths.take(tokens)
        class_starts = self._class_bounds.take(self._class_of.take(tokens))
        shared_depths = np.zeros_like(depths)
        # Two paths in the same class share their nodes down to the highest bit in which they differ.
        shared_depths[1:] = (self._levels + 1 - np.frexp(paths[1:] ^ paths[:-1])[1]) * (
            class_starts[1:] == class_starts[:-1]
        )
        slot_counts = np.maximum(
            depths - np.minimum(shared_depths, _TOP_LEVELS), 0
        ).astype(np.intp)

        # Use smaller tiles when a block's words share fewer nodes; otherwise most of each matmul would be wasted.
        starts = np.arange(0, len(tokens), size)
        lengths = np.minimum(len(tokens) - starts, size)
        target_tile_sizes = np.sqrt(
            _CELLS_PER_TILE * lengths / (np.add.reduceat(slot_counts, starts) + 1)
        )
        tile_sizes = np.minimum(
            2 ** np.log2(target_tile_sizes).astype(int), _WORDS_PER_PRODUCT
        )
        tile_counts = lengths // tile_sizes
        words_per_tile = tile_sizes.repeat(tile_counts)
        tile_starts = run_starts(words_per_tile)
        slot_counts[tile_starts] = depths[tile_starts]

        # Each tile's first slot is reserved as padding for levels past the end of a path. Index 0 is not a node.
        slots_per_tile = np.add.reduceat(slot_counts, tile_starts)
        widths = np.maximum.reduceat(slots_per_tile, run_starts(tile_counts)) + 1
        bounds = run_offsets(widths * tile_counts)
        used_slots = concat_ranges(
            run_starts(widths.repeat(tile_counts)) + 1, slots_per_tile
        )
        slot_words = np.arange(len(tokens)).repeat(slot_counts)
        slot_levels = concat_ranges(depths - slot_counts, slot_counts)
        nodes = np.zeros(bounds[-1], np.intp)
        nodes[used_slots] = class_starts.take(slot_words) + (
            paths.take(slot_words) >> (self._levels - slot_levels)
        )

        # Forward-fill each level, so that a word without its own slot reuses the previous word's.
        levels = np.arange(depths.max(), dtype=np.int8)[:, None]
        slots = np.zeros((len(levels), len(tokens)), np.int32)
        flat_indices = slot_levels * len(tokens) + slot_words
        slots.ravel()[flat_indices] = used_slots
        np.maximum.accumulate(slots, axis=1, out=slots)
        repeats = np.flatnonzero(slot_levels < shared_depths.take(slot_words))
        is_repeated = np.zeros(len(nodes), bool)
        is_repeated[used_slots[repeats]] = is_repeated[
            slots.take(flat_indices[repeats] - 1)
        ] = True
        is_unique = (nodes > 0) & ~is_repeated
        is_on_path = levels < depths
        slots -= bounds[:-1].astype(np.int32).repeat(lengths)
        slots *= is_on_path
        is_right_branch = (
            paths & (1 << (self._levels - 1 - levels.astype(np.int32)))
        ) != 0
        signs = is_on_path.view(np.int8) - 2 * is_right_branch.view(np.int8)

        layout = np.stack(
            [
                starts,
                tile_sizes,
                widths,
                bounds[:-1],
                bounds[1:],
                np.maximum.reduceat(depths, starts),
            ]
        )
        for start, tile_size, width, slot_start, slot_end, depth in layout.T.tolist():
            word_slice = slice(start, start + size)
            path_arrays = slots[:depth, word_slice].astype(np.intp), signs[
                :depth, word_slice
            ].astype(np.float32)
            slot_groups = (
                is_unique[slot_start:slot_end].nonzero()[0],
                is_repeated[slot_start:slot_end].nonzero()[0],
            )
            yield _Block(
                word_slice,
                tile_size,
                nodes[slot_start:slot_end].reshape(-1, width),
                *path_arrays,
                *slot_groups,
            )


def aligned_copy(weights: np.ndarray) -> np.ndarray:
    """Return a cache-line-aligned copy of the weights, so that a row lookup touches as few lines as possible."""
    buffer = np.empty(weights.nbytes + _CACHE_LINE_BYTES, np.uint8)
    aligned = buffer[-buffer.ctypes.data % _CACHE_LINE_BYTES :][: weights.nbytes].view(
        weights.dtype
    )
    aligned[:] = weights
    return aligned


class _DenseLayers:
    """The layers applied to every word, stored in the memory layouts that are fastest for NumPy."""

    def __init__(self, layers: _Layers) -> None:
        self._embeddings = layers.embeddings
        self._mixing = layers.mixing.T.copy()
        self._mixing_bias = layers.mixing_bias[None].repeat(_WORDS_PER_PRODUCT, axis=0)
        self._classes = _BITS_PER_NAT * np.column_stack(
            [layers.class_vectors, layers.class_bias]
        )
        # Hidden activations lie between -1 and 1, which bounds the logits.
        self._may_overflow = np.abs(self._classes).sum(axis=1).max() > _SAFE_BITS

    def forward(
        self, contexts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return inputs and activations (one row per word), then activations and exp(class logits) (one column)."""
        inputs = self._embeddings.take(contexts.ravel(), axis=0).reshape(
            len(contexts), -1
        )
        hidden = _as_row_blocks(inputs) @ self._mixing
        hidden += self._mixing_bias
        hidden = np.tanh(hidden, out=hidden).reshape(len(inputs), -1)
        logits, hidden_t = (
            np.empty((num_rows, len(inputs)), inputs.dtype)
            for num_rows in self._classes.shape
        )
        hidden_t[:-1], hidden_t[-1] = hidden.T, 1
        np.matmul(
            self._classes, _as_column_blocks(hidden_t), out=_as_column_blocks(logits)
        )
        if self._may_overflow:
            logits -= logits.max(axis=0)
        return inputs, hidden, hidden_t[:-1], np.exp2(logits, out=logits)


def _class_cells(classes: np.ndarray) -> np.ndarray:
    return classes * len(classes) + np.arange(len(classes))


def _compute_node_logits(
    layers: _Layers, block: _Block, hidden_t: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each slot's node vector and, per level and word, the flat matmul index and the right-branch logit."""
    vectors = layers.fork_vectors.take(block.forks, axis=0)
    flat_indices = block.slots * block.tile
    flat_indices += np.arange(hidden_t.shape[1]) & (block.tile - 1)
    logits = (vectors @ _as_column_blocks(hidden_t, block.tile)).ravel()[flat_indices]
    logits += layers.fork_bias[block.forks.ravel()][block.slots]
    return vectors, flat_indices, logits


def _compute_node_gradients(
    layers: _Layers,
    block: _Block,
    padding: slice,
    hidden: np.ndarray,
    hidden_t: np.ndarray,
    grad_hidden: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the node vector and bias gradients for each slot, and accumulate into ``grad_hidden`` in place."""
    vectors, flat_indices, logits = _compute_node_logits(layers, block, hidden_t)
    grad_logits = (np.tanh(logits * 0.5) + block.signs) * 0.5
    grad_logits[:, padding] = 0
    errors = np.zeros((*block.forks.shape, block.tile), hidden.dtype)
    errors.ravel()[flat_indices.ravel()] = grad_logits.ravel()
    errors[0, 0] = 0
    grad_hidden += (errors.swapaxes(1, 2) @ vectors).reshape(hidden.shape)
    grad_vectors = np.matmul(errors, _as_row_blocks(hidden, block.tile), out=vectors)
    return grad_vectors.reshape(-1, hidden.shape[1]), errors.reshape(
        -1, block.tile
    ) @ np.ones(block.tile, hidden.dtype)


def _as_row_blocks(rows: np.ndarray, height: int = _WORDS_PER_PRODUCT) -> np.ndarray:
    """View a matrix as a stack of row blocks, which can be multiplied without being copied first."""
    return rows.reshape(-1, height, rows.shape[1])


def _as_column_blocks(
    columns: np.ndarray, width: int = _WORDS_PER_PRODUCT
) -> np.ndarray:
    """View a matrix as a stack of column blocks."""
    return columns.reshape(len(columns), -1, width).swapaxes(0, 1)


def _transposed_matmul(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return ``left.T @ right``."""
    return (_as_column_blocks(left.T) @ _as_row_blocks(right)).sum(axis=0)


def _find_unique_rows(
    rows: np.ndarray, num_rows: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Deduplicate row indices in ``[0, num_rows)`` without sorting.

    Returns the unique rows, the input positions (one occurrence of each row first, then the duplicates),
    and each duplicate's index into the unique rows.
    """
    rows, positions = rows.astype(np.intp, copy=False), np.arange(
        len(rows), dtype=np.min_scalar_type(len(rows))
    )
    lookup = np.empty(num_rows, positions.dtype)
    lookup[rows] = positions
    is_selected = lookup.take(rows) == positions
    selected = np.flatnonzero(is_selected)
    duplicates = np.flatnonzero(~is_selected)
    unique_rows = rows.take(selected)
    lookup[unique_rows] = positions[: len(unique_rows)]
    return (
        unique_rows,
        np.concatenate([selected, duplicates]),
        lookup.take(rows.take(duplicates)).astype(np.intp),
    )


def _sum_by_row(
    values: np.ndarray, positions: np.ndarray, repeats: np.ndarray
) -> np.ndarray:
    """Sum the values for each unique row, given the ``positions`` and ``repeats`` from ``_find_unique_rows``."""
    selected = positions[: len(positions) - len(repeats)]
    duplicates = positions[len(positions) - len(repeats) :]
    # View pairs of adjacent values as complex numbers to halve the number of scatter-adds.
    packed = (
        values
        if values.shape[1] % 2
        else values.view(np.result_type(values, np.complex64))
    )
    sums = packed.take(selected, axis=0)
    width = packed.shape[1]
    offsets = (
        np.arange(width)[None]
        .repeat(min(len(repeats), _ROWS_PER_UPDATE), axis=0)
        .ravel()
    )
    for start in range(0, len(repeats), _ROWS_PER_UPDATE):
        batch = slice(start, start + _ROWS_PER_UPDATE)
        flat_indices = (repeats[batch] * width).repeat(width)
        flat_indices += offsets[: len(flat_indices)]
        np.add.at(
            sums.ravel(), flat_indices, packed.take(duplicates[batch], axis=0).ravel()
        )
    return sums.view(values.dtype)


def _apply_adagrad_update(
    layer: np.ndarray,
    accumulator: np.ndarray,
    rows: np.ndarray,
    grads: np.ndarray,
    lr: float,
) -> None:
    """Apply Adagrad in place to distinct rows of a layer, in batches small enough to stay in the CPU cache."""
    if layer.ndim == 1:
        accumulator[rows] = updated = accumulator.take(rows) + grads * grads
        layer[rows] -= grads * (lr / np.sqrt(updated))
        return
    # View each row as a single element, so that it is copied in one operation.
    packed_rows = layer.view(np.dtype((np.void, layer[0].nbytes))).ravel()
    for start in range(0, len(rows), _ROWS_PER_UPDATE):
        batch = rows[start : start + _ROWS_PER_UPDATE]
        grad = grads[start : start + _ROWS_PER_UPDATE]
        accumulator[batch] = updated = (
            accumulator.take(batch) + np.einsum("ij,ij->i", grad, grad) / layer.shape[1]
        )
        grad *= (-lr / np.sqrt(updated)).repeat(layer.shape[1]).reshape(grad.shape)
        grad += layer.take(batch, axis=0)
        packed_rows[batch] = grad.view(packed_rows.dtype).ravel()
