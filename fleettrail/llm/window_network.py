"""A small neural network that predicts a word from the context words on both sides of it.

The context embeddings are concatenated and fed through one hidden layer. The output is an exact
two-level hierarchical softmax (word class, then word within class), far cheaper than a flat softmax.
Word ids are ordered by frequency and class sizes grow with the id, so common words are in small classes.
"""

import itertools
import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from fleettrail.llm.arrays import lengths_to_offsets, parent_indices, run_offsets

_EMBEDDING, _HIDDEN = 16, 32
# Class c starts at this multiple of c * c, which roughly minimizes the logit count under Zipf's law.
_CLASS_GROWTH = 3
# Approximate number of weights updated at a time, while their gradients are in the CPU cache.
_BLOCK_SIZE = 1 << 15
# Few enough rows for BLAS to multiply them directly, without first packing them into a copy.
_TILE_ROWS = 256
# Logits up to this magnitude have exponentials well within the float32 range.
_MAX_SAFE_LOGIT = 50
# SIMD instructions are fastest on rows whose start and end are aligned to this many bytes.
_CACHE_LINE_BYTES = 64


class _Layers(NamedTuple):
    """Views of the weights. All but the embedding have a column per output and the bias in the last row."""

    embedding: np.ndarray
    hidden: np.ndarray
    classes: np.ndarray
    words: list[np.ndarray]


class WindowNetwork:
    """Stores all parameters in the flat `weights` vector, so tasks can exchange them as one array."""

    def __init__(self, counts: np.ndarray, inputs: int, neighbours: int, seed: int):
        """Initialize to the unigram model of `counts`, for contexts of `neighbours` ids below `inputs`."""
        num_classes = math.isqrt((len(counts) - 1) // _CLASS_GROWTH) + 1
        self.starts = np.minimum(
            _CLASS_GROWTH * np.arange(num_classes + 1) ** 2, len(counts)
        )
        self.sizes = np.diff(self.starts)
        self.class_of = parent_indices(self.sizes).astype(np.uint16)
        self._shapes = [(inputs, _EMBEDDING), (neighbours * _EMBEDDING + 1, _HIDDEN)]
        self._shapes += [
            (_HIDDEN + 1, size) for size in (num_classes, *self.sizes.tolist())
        ]
        offsets = lengths_to_offsets([math.prod(shape) for shape in self._shapes])
        self._offsets = offsets.tolist()
        class_offsets = offsets[-num_classes - 1 :]
        self.blocks = [
            (slice(start, end), slice(class_offsets[start], class_offsets[end]))
            for start, end in itertools.pairwise(
                run_offsets(class_offsets[:-1] // _BLOCK_SIZE).tolist()
            )
        ]
        self.block_size = max(
            weight_slice.stop - weight_slice.start for _, weight_slice in self.blocks
        )
        self.weights = np.zeros(offsets[-1], np.float32)
        layers = self.layers(self.weights)
        rng = np.random.default_rng(seed)
        layers.embedding[:] = rng.normal(0, 0.1, layers.embedding.shape)
        hidden = layers.hidden[:-1]
        hidden[:] = rng.normal(0, len(hidden) ** -0.5, hidden.shape)
        class_totals = np.bincount(self.class_of, counts)
        layers.classes[-1] = np.log(class_totals / class_totals.sum())
        for layer, word_counts in zip(
            layers.words, np.split(counts, self.starts[1:-1])
        ):
            layer[-1] = np.log(word_counts / word_counts.sum())

    def log_probs(self, contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Return the log-probability of each word given its row of `contexts`.

        Runs the full forward pass on small batches of one class, so they stay in the CPU cache.
        """
        layers = self.layers(self.weights)
        result = np.empty(len(words))
        dtype = self.weights.dtype
        layers = layers._replace(
            hidden=_allocate_aligned(layers.hidden.shape, dtype, layers.hidden)
        )
        (order, class_offsets), (class_layer, class_mask) = self.by_class(
            words
        ), _pad_layer(layers.classes)
        buffers = [
            _allocate_aligned((2 * _TILE_ROWS, n), dtype, 1)
            for n in (_HIDDEN, _HIDDEN + 1, len(class_mask))
        ]
        for class_id, (layer, start, end) in enumerate(
            zip(layers.words, class_offsets, class_offsets[1:])
        ):
            word_mask = np.ones_like(layer[0])
            for offset in range(start, end, 2 * _TILE_ROWS):
                rows = order[offset : min(offset + 2 * _TILE_ROWS, end)]
                hidden, inputs, logits = (buffer[: len(rows)] for buffer in buffers)
                embeddings = layers.embedding.take(contexts.take(rows, axis=0), axis=0)
                inputs[:, :-1] = _hidden_activations(
                    layers, embeddings.reshape(len(rows), -1), hidden
                )
                class_log_probs = _log_softmax(
                    _tiled_matmul(inputs, class_layer, logits), class_mask, class_id
                )
                targets = words[rows] - self.starts[class_id]
                word_log_probs = _log_softmax(
                    _tiled_matmul(inputs, layer), word_mask, targets
                )
                result[rows] = np.add(
                    class_log_probs, word_log_probs, dtype=result.dtype
                )
        return result

    def gradient(self, contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Return the gradient of the total negative log-likelihood of `words`."""
        gradient = np.zeros_like(self.weights)
        batch = _Batch(self, len(words))
        for weight_slice, grads in batch.layer_slopes(contexts, words):
            gradient[weight_slice] = grads
        context_ids, grads = batch.embedding_slopes()
        self.layers(gradient).embedding[context_ids] = grads
        return gradient

    def layers(self, vector: np.ndarray) -> _Layers:
        """Split a vector with the same layout as `weights` into per-layer views."""
        layout = zip(itertools.pairwise(self._offsets), self._shapes)
        views = [vector[start:end].reshape(shape) for (start, end), shape in layout]
        return _Layers(*views[:3], views[3:])

    def by_class(self, words: np.ndarray) -> tuple[np.ndarray, list[int]]:
        """Return the indices that sort `words` by class, and the class offsets in that order."""
        classes = self.class_of[words]
        counts = np.bincount(classes, minlength=len(self.sizes))
        return classes.argsort(kind="stable"), lengths_to_offsets(counts).tolist()


class AdaGrad:
    """Updates a network in place, slice by slice, without materializing the full gradient."""

    def __init__(self, network: WindowNetwork, rate: float):
        shape = network.weights.shape
        dtype = network.weights.dtype
        network.weights = _allocate_aligned(shape, dtype, network.weights)
        self._network = network
        self._rate = rate
        self._squares = _allocate_aligned(shape, dtype, 1)
        self._embedding = network.layers(network.weights).embedding
        self._embedding_squares = network.layers(self._squares).embedding
        self._batch = None
        self._spare = np.empty(0, dtype)

    def step(self, contexts: np.ndarray, words: np.ndarray) -> None:
        """Run one gradient descent step on this batch."""
        if self._batch is None or self._batch.size != len(words):
            self._batch = _Batch(self._network, len(words))
        for weight_slice, grads in self._batch.layer_slopes(contexts, words):
            self._descend(
                self._network.weights[weight_slice], self._squares[weight_slice], grads
            )
        context_ids, grads = self._batch.embedding_slopes()
        weights = self._embedding.take(context_ids, axis=0)
        sum_squares = self._embedding_squares.take(context_ids, axis=0)
        self._descend(weights.ravel(), sum_squares.ravel(), grads.ravel())
        _put_rows(self._embedding, context_ids, weights)
        _put_rows(self._embedding_squares, context_ids, sum_squares)

    def _descend(
        self, weights: np.ndarray, sum_squares: np.ndarray, grads: np.ndarray
    ) -> None:
        if len(self._spare) < len(grads):
            self._spare = _allocate_aligned(grads.shape, grads.dtype)
        sum_squares += (scratch := np.square(grads, self._spare[: len(grads)]))
        grads *= self._rate
        grads /= np.sqrt(sum_squares, scratch)
        weights -= grads


class _Batch:
    """Forward and backward pass for `size` words, using buffers that are reused across batches.

    Rows are sorted by class. Most classes have only a few rows, so everything except the matrix
    multiplications is vectorized over a block of classes in one flat array.
    """

    def __init__(self, network: WindowNetwork, size: int):
        layers = network.layers(network.weights)
        dtype = network.weights.dtype
        self._network = network
        self._layers = layers
        self.size = size
        self._classes, self._real = _pad_layer(layers.classes)
        self._to_hidden = _allocate_aligned((len(self._real), _HIDDEN), dtype)
        self._to_joined = _allocate_aligned(layers.hidden[:-1].T.shape, dtype)
        self._joined = _allocate_aligned((size, len(layers.hidden) - 1), dtype)
        self._inputs = _allocate_aligned((size, _HIDDEN + 1), dtype, 1)
        self._at_hidden = _allocate_aligned((size, _HIDDEN), dtype)
        # The class layer is processed after the word blocks, so it can reuse their buffer.
        num_logits = size * len(self._real)
        buffer = _allocate_aligned(
            (max(num_logits + size * _HIDDEN, network.block_size),), dtype
        )
        self._errors = buffer[:num_logits].reshape(size, -1)
        self._spare = buffer[num_logits : num_logits + size * _HIDDEN].reshape(size, -1)
        self._blocks = []
        for class_slice, weight_slice in network.blocks:
            views, offset = [], 0
            for layer in layers.words[class_slice]:
                grads = buffer[offset : offset + layer.size].reshape(layer.shape)
                views.append((layer, layer.shape[1], layer[:-1].T, grads))
                offset += layer.size
            self._blocks.append(
                (
                    class_slice.start,
                    class_slice.stop,
                    views,
                    (weight_slice, buffer[:offset]),
                )
            )

    def layer_slopes(
        self, contexts: np.ndarray, words: np.ndarray
    ) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield weight slices with their gradients, which are only valid until the next iteration.

        Weights are not read after their slice is yielded, so the caller may update them immediately.
        """
        network, layers = self._network, self._layers
        order, class_offsets = network.by_class(words)
        words, self._neighbours = words[order], contexts.take(
            order, axis=0
        ).ravel().astype(np.intp)
        classes = network.class_of[words].astype(np.intp)
        layers.embedding.take(
            self._neighbours, 0, self._joined.reshape(-1, _EMBEDDING), "clip"
        )
        self._inputs[:, :-1] = _hidden_activations(
            layers, self._joined, self._at_hidden
        )
        targets = words - network.starts[classes]
        yield from self._word_slopes(class_offsets, network.sizes[classes], targets)
        grads = self._shared_slopes(classes)
        yield slice(layers.embedding.size, layers.embedding.size + len(grads)), grads

    def embedding_slopes(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct context ids and their embedding gradients. Call after `layer_slopes`."""
        context_ids = self._neighbours
        dtype = self._joined.dtype
        is_present = np.zeros(len(self._layers.embedding), bool)
        is_present[context_ids] = True
        unique_ids = np.flatnonzero(is_present)
        inverse = np.empty(len(is_present), np.intp)
        inverse[unique_ids] = np.arange(len(unique_ids))
        inverse = inverse[context_ids]
        context_grads = _tiled_matmul(self._at_hidden, self._to_joined, self._joined)
        # View as complex numbers to accumulate two gradient values per addition.
        pairs = context_grads.view(np.result_type(dtype, 1j)).reshape(
            len(context_ids), -1
        )
        grads = np.zeros((len(unique_ids), _EMBEDDING), dtype)
        for totals, values in zip(grads.view(pairs.dtype).T, pairs.T):
            np.add.at(totals, inverse, values)
        return unique_ids, grads

    def _word_slopes(
        self, class_offsets: list[int], class_sizes: np.ndarray, targets: np.ndarray
    ) -> Iterator[tuple[slice, np.ndarray]]:
        """Run each block's forward and backward pass together, so its weights are loaded only once."""
        inputs = self._inputs
        hidden_grads = self._at_hidden
        row_offsets = lengths_to_offsets(class_sizes)
        logit_offsets = row_offsets.take(class_offsets).tolist()
        # Reverse the order, since the previous batch's last blocks are still in the CPU cache.
        self._blocks.reverse()
        for start_class, end_class, views, slice_and_grads in self._blocks:
            rows = slice(start := class_offsets[start_class], class_offsets[end_class])
            if start == rows.stop:
                continue
            logits = np.empty(
                logit_offsets[end_class] - logit_offsets[start_class], inputs.dtype
            )
            offset = 0
            backward_args = []
            for (layer, size, weights_t, grads), end in zip(
                views, class_offsets[start_class + 1 : end_class + 1]
            ):
                class_inputs = inputs[start:end]
                next_offset = offset + (end - start) * size
                errors = class_inputs.dot(
                    layer, logits[offset:next_offset].reshape(-1, size)
                )
                backward_args.append(
                    (class_inputs.T, errors, weights_t, grads, hidden_grads[start:end])
                )
                start, offset = end, next_offset
            row_starts = row_offsets[rows] - logit_offsets[start_class]
            _exponentiate(
                logits, row_starts, target_indices := row_starts + targets[rows]
            )
            logits /= np.add.reduceat(logits, row_starts).repeat(class_sizes[rows])
            logits[target_indices] -= 1
            for class_inputs, errors, weights_t, grads, input_grads in backward_args:
                errors.dot(weights_t, input_grads)
                class_inputs.dot(errors, grads)
            yield slice_and_grads

    def _shared_slopes(self, classes: np.ndarray) -> np.ndarray:
        """Return the gradients of the hidden and class layers. Call after `_word_slopes`."""
        layer = self._layers.classes
        errors = self._errors
        scratch = self._spare
        hidden_grads = self._at_hidden
        num_classes = layer.shape[1]
        self._classes[:, :num_classes], self._classes[:, num_classes:] = (
            layer,
            layer[:, -1:],
        )
        self._to_hidden[:num_classes], self._to_joined[:] = (
            layer[:-1].T,
            self._layers.hidden[:-1].T,
        )
        logits = _tiled_matmul(self._inputs, self._classes, errors).ravel()
        row_starts = np.arange(0, errors.size, errors.shape[1])
        _exponentiate(logits, row_starts, target_indices := row_starts + classes)
        errors *= 1 / errors.dot(self._real)[:, None]
        logits[target_indices] -= 1
        class_grads = _tiled_transpose_matmul(self._inputs, errors)[:, :num_classes]
        hidden_grads += _tiled_matmul(errors, self._to_hidden, scratch)
        scratch[:] = self._inputs[:, :-1]
        hidden_grads *= np.subtract(1, np.square(scratch, out=scratch), out=scratch)
        bias_grads = np.ones(self.size, scratch.dtype) @ hidden_grads
        return np.concatenate(
            [
                _tiled_transpose_matmul(self._joined, hidden_grads),
                bias_grads,
                class_grads,
            ],
            None,
        )


def _hidden_activations(
    layers: _Layers, embeddings: np.ndarray, out: np.ndarray
) -> np.ndarray:
    hidden = _tiled_matmul(embeddings, layers.hidden[:-1], out)
    hidden += layers.hidden[-1]
    return np.tanh(hidden, out=hidden)


def _log_softmax(
    logits: np.ndarray, mask: np.ndarray, targets: np.ndarray | int
) -> np.ndarray:
    """Return each row's target log-probability over the columns in `mask`. Overwrites `logits`."""
    row_starts = np.arange(0, logits.size, logits.shape[1])
    return _exponentiate(logits.ravel(), row_starts, row_starts + targets) - np.log(
        logits.dot(mask)
    )


def _exponentiate(
    logits: np.ndarray, row_starts: np.ndarray, target_indices: np.ndarray
) -> np.ndarray:
    """Exponentiate `logits` in place, shifting rows if needed for stability; return the target logits."""
    target_logits = logits[target_indices]
    # On small arrays, indexing by argmax/argmin is several times faster than max/min.
    if (
        logits[logits.argmax()] > _MAX_SAFE_LOGIT
        or target_logits[target_logits.argmin()] < -_MAX_SAFE_LOGIT
    ):
        logits -= np.maximum.reduceat(logits, row_starts).repeat(
            np.diff(row_starts, append=len(logits))
        )
        target_logits = logits[target_indices]
    np.exp(logits, out=logits)
    return target_logits


def _allocate_aligned(
    shape: tuple[int, ...], dtype: np.dtype, values: np.ndarray | int = 0
) -> np.ndarray:
    """Allocate a cache-line-aligned array filled with `values`."""
    num_bytes = math.prod(shape) * dtype.itemsize
    buffer = np.empty(num_bytes + _CACHE_LINE_BYTES, np.uint8)
    array = (
        buffer[-buffer.ctypes.data % _CACHE_LINE_BYTES :][:num_bytes]
        .view(dtype)
        .reshape(shape)
    )
    array[:] = values
    return array


def _pad_layer(layer: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pad `layer` to whole cache lines by repeating its last column; also return a mask, 0 for padding."""
    num_columns, dtype = layer.shape[1], layer.dtype
    columns = np.arange(
        num_columns + -num_columns % (_CACHE_LINE_BYTES // dtype.itemsize)
    )
    padded = layer.take(columns, axis=1, mode="clip")
    return _allocate_aligned(padded.shape, dtype, padded), (
        columns < num_columns
    ).astype(dtype)


def _split_into_tiles(rows: np.ndarray) -> np.ndarray:
    return rows.reshape(
        -1, len(rows) if len(rows) % _TILE_ROWS else _TILE_ROWS, rows.shape[1]
    )


def _tiled_matmul(
    rows: np.ndarray, matrix: np.ndarray, out: np.ndarray | None = None
) -> np.ndarray:
    """Compute `rows @ matrix` tile by tile."""
    tiles = np.matmul(
        _split_into_tiles(rows), matrix, None if out is None else _split_into_tiles(out)
    )
    return tiles.reshape(len(rows), -1)


def _tiled_transpose_matmul(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute `left.T @ right` tile by tile."""
    return (_split_into_tiles(left).mT @ _split_into_tiles(right)).sum(axis=0)


def _put_rows(matrix: np.ndarray, indices: np.ndarray, rows: np.ndarray) -> None:
    """Assign `matrix[indices] = rows`, copying each row as a single item for speed."""
    row_dtype = f"V{matrix.strides[0]}"
    matrix.view(row_dtype).put(indices, rows.view(row_dtype))
