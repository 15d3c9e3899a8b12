"""A small byte-level convolutional text classifier implemented in NumPy.

Each text is split into overlapping chunks. A chunk passes through a byte embedding, a 1D
convolution, global max pooling and a hidden layer to produce a logit. The text's probability is
the sigmoid of its mean chunk logit.
"""

from collections.abc import Iterable
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from fleetlog.llm import arrays

CHUNK_SIZE = 200
_WIDTH = 8
_EMBEDDING = 4
_FILTERS = 32
_HIDDEN = 32
# Chunks overlap by the filter width, so every window is fully contained in some chunk.
_STRIDE = CHUNK_SIZE - _WIDTH
# End-of-text padding symbol.
_END_SYMBOL = 256
_CHUNKS_PER_BATCH = 128


def chunk_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the symbols of all chunks and per-text chunk offsets. An empty text gets one chunk."""
    data, offsets = arrays.flatten(texts)
    symbols = np.insert(
        data.astype(np.int16), np.repeat(offsets[1:], CHUNK_SIZE), _END_SYMBOL
    )
    # Align the last chunk with the end of the text to minimize padding.
    last_start = np.maximum(np.diff(offsets) - CHUNK_SIZE + 1, 0)
    counts = -(-last_start // _STRIDE) + 1
    text_idx, chunk_idx = arrays.enumerate_runs(counts)
    starts = (
        offsets[text_idx]
        + text_idx * CHUNK_SIZE
        + np.minimum(chunk_idx * _STRIDE, last_start[text_idx])
    )
    return sliding_window_view(symbols, CHUNK_SIZE)[starts], arrays.lengths_to_offsets(
        counts
    )


class ByteNetwork(NamedTuple):
    """The weights of the network."""

    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def untrained(cls, seed: int = 0) -> "ByteNetwork":
        """Initialize random weights with a zeroed output layer, so every prediction is 0.5."""
        rng = np.random.default_rng(seed)

        def init_weights(*shape: int, fan_in: int) -> np.ndarray:
            return rng.normal(0, fan_in**-0.5, shape).astype(np.float32)

        return cls(
            init_weights(_END_SYMBOL + 1, _EMBEDDING, fan_in=1),
            init_weights(_FILTERS, _WIDTH * _EMBEDDING, fan_in=_WIDTH * _EMBEDDING),
            # Centre the pooled values: a chunk's standard normal activations peak at about 2.5.
            np.full(_FILTERS, -2.5, np.float32),
            init_weights(_FILTERS, _HIDDEN, fan_in=_FILTERS // 2),
            *(np.zeros(size, np.float32) for size in (_HIDDEN, _HIDDEN, 1)),
        )

    @classmethod
    def from_flat(cls, values: np.ndarray) -> "ByteNetwork":
        """Build a network whose weights are views into ``values``, using the layout of ``flat``."""
        template = cls.untrained()
        parts = np.split(values, np.cumsum([weights.size for weights in template])[:-1])
        return cls(
            *(
                part.reshape(param.shape)
                for part, param in zip(parts, template, strict=True)
            )
        )

    def flat(self) -> np.ndarray:
        """Flatten all weights into a single vector."""
        return np.concatenate([weights.ravel() for weights in self])

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Predict the probability of label 1 for each full text."""
        chunks, offsets = chunk_texts(texts)
        batches = np.array_split(chunks, len(chunks) // _CHUNKS_PER_BATCH + 1)
        _, logits = self._head(
            np.concatenate([self._pooled(batch) for batch in batches])
        )
        return _sigmoid(
            np.add.reduceat(logits, offsets[:-1], dtype=float) / np.diff(offsets)
        )

    def gradients(self, texts: pa.Array, labels: np.ndarray) -> "ByteNetwork":
        """Compute gradients of the mean per-text cross-entropy, backpropagating through all chunks."""
        chunks, offsets = chunk_texts(texts)
        batches = np.array_split(chunks, len(chunks) // _CHUNKS_PER_BATCH + 1)
        max_positions = np.concatenate(
            [self._strongest_places(batch) for batch in batches], axis=1
        )
        windows = sliding_window_view(chunks, _WIDTH, axis=1)[
            np.arange(len(chunks)), max_positions
        ]
        inputs = self.embedding.take(windows, axis=0).reshape(_FILTERS, len(chunks), -1)
        pooled = (inputs @ self.filters[:, :, None])[:, :, 0].T + self.filter_bias
        hidden, logits = self._head(pooled)

        counts = np.diff(offsets)
        errors = _sigmoid(np.add.reduceat(logits, offsets[:-1]) / counts) - labels
        grad_logits = np.repeat(errors / counts / len(counts), counts).astype(
            logits.dtype
        )
        grad_hidden = np.outer(grad_logits, self.output) * (hidden > 0)
        grad_pooled = self.hidden @ grad_hidden.T
        grad_input = (grad_pooled[:, :, None] * self.filters[:, None, :]).reshape(
            -1, _EMBEDDING
        )
        return ByteNetwork(
            np.stack(
                [
                    np.bincount(windows.ravel(), grad, _END_SYMBOL + 1)
                    for grad in grad_input.T
                ],
                axis=1,
            ),
            (grad_pooled[:, None, :] @ inputs)[:, 0],
            grad_pooled.sum(axis=1),
            pooled.T @ grad_hidden,
            grad_hidden.sum(axis=0),
            grad_logits @ hidden,
            grad_logits.sum(keepdims=True),
        )

    def _responses(self, chunks: np.ndarray):
        """Yield stride-8 filter activations for each of the eight start offsets.

        These windows are contiguous and disjoint, so the convolution is a zero-copy matrix product.
        The last window extends into the next chunk, so callers must drop it.
        """
        symbols = np.append(chunks, np.full(_WIDTH, _END_SYMBOL, chunks.dtype))
        embedded = self.embedding.take(symbols, axis=0)
        for start in range(_WIDTH):
            windows = embedded[start : start + chunks.size].reshape(
                -1, _WIDTH * _EMBEDDING
            )
            yield (self.filters @ windows.T).reshape(_FILTERS, len(chunks), -1)

    def _strongest_places(self, chunks: np.ndarray) -> np.ndarray:
        activations = list(self._responses(chunks))
        window = reduce(np.maximum, activations)[:, :, :-1].argmax(axis=2)
        flat_idx = (
            np.arange(window.size).reshape(window.shape) * (CHUNK_SIZE // _WIDTH)
            + window
        )
        return window * _WIDTH + np.argmax(
            [values.take(flat_idx) for values in activations], axis=0
        )

    def _pooled(self, chunks: np.ndarray) -> np.ndarray:
        activations = self._responses(chunks)
        running_max = next(activations)
        for values in activations:
            np.maximum(running_max, values, out=running_max)
        return np.ascontiguousarray(running_max.T[:-1]).max(axis=0) + self.filter_bias

    def _head(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        # Use einsum because BLAS rounding would vary with the batch size.
        hidden = np.maximum(
            np.einsum("cf,fh->ch", pooled, self.hidden) + self.hidden_bias, 0
        )
        return hidden, (hidden * self.output).sum(axis=1) + self.output_bias


def init_training_state() -> np.ndarray:
    """Return the initial state as three rows: flat weights and Adam's first and second moments."""
    weights = ByteNetwork.untrained().flat()
    return np.stack([weights, np.zeros_like(weights), np.zeros_like(weights)])


def train(
    state: np.ndarray,
    batches: Iterable[tuple[pa.Array, np.ndarray]],
    steps: np.ndarray,
    total_steps: int,
) -> np.ndarray:
    """Run one Adam step per ``(texts, labels)`` batch and return the updated state.

    ``steps`` holds each batch's global step. The learning rate decays over ``total_steps``.
    """
    weights, first_moment, second_moment = state = state.copy()
    network = ByteNetwork.from_flat(weights)
    for step, batch in zip(steps, batches, strict=True):
        step_size = (
            0.02
            * (1 - (step - 1) / total_steps)
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        gradient = network.gradients(*batch).flat()
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.01 * (gradient**2 - second_moment)
        weights -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    return state


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
