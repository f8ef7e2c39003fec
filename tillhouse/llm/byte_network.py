"""A small byte-level convolutional network for text classification, implemented in NumPy.

Each text is split into overlapping chunks. Filter activations are max-pooled per chunk and passed
to a hidden layer, which is averaged over all chunks to produce one probability per text.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

CHUNK, STRIDE = 256, 224
FILTER_WIDTH, FILTERS, HIDDEN = 4, 32, 16
# Token id used to right-pad texts shorter than one chunk.
PADDING_ID = 256

_POSITIONS = CHUNK - FILTER_WIDTH + 1
# Number of chunks convolved at once, small enough to keep the activations in the CPU cache.
_BLOCK_SIZE = 16
_TEXTS_PER_STEP, _CHUNKS_PER_TEXT = 32, 3
_LEARNING_RATE, _WEIGHT_DECAY = 0.01, 0.05


class ByteNetwork(NamedTuple):
    """Model weights. ``filters[i, b]`` holds each filter's weight for byte b at kernel offset i."""

    filters: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def probabilities(self, chunks: np.ndarray, chunk_counts: np.ndarray) -> np.ndarray:
        """Predict one probability per text from the output of ``split_into_chunks``."""
        logits = np.concatenate(
            [
                self._layer(self._responses(chunks[i : i + _BLOCK_SIZE]).max(axis=0))
                @ self.output
                for i in range(0, len(chunks), _BLOCK_SIZE)
            ]
        )
        mean_logits = (
            np.add.reduceat(logits, np.cumsum(chunk_counts) - chunk_counts)
            / chunk_counts
        )
        return _sigmoid(mean_logits + self.output_bias)

    def gradient(self, chunks: np.ndarray, labels: np.ndarray) -> ByteNetwork:
        """Compute the mean cross-entropy gradient. All texts must have the same chunk count."""
        activations = self._responses(chunks)
        pooled = activations.max(axis=0)
        max_positions = activations.argmax(axis=0)
        hidden = self._layer(pooled)
        logits = (hidden @ self.output).reshape(len(labels), -1).mean(
            axis=1
        ) + self.output_bias
        d_logits = np.repeat(
            _sigmoid(logits) - labels, len(chunks) // len(labels)
        ) / len(chunks)
        d_hidden = np.outer(d_logits, self.output) * (1 - hidden**2)
        d_pooled = d_hidden @ self.hidden.T
        d_filters = np.zeros(self.filters.shape)
        for offset in range(FILTER_WIDTH):
            byte_ids = np.take_along_axis(chunks, max_positions + offset, axis=1)
            np.add.at(d_filters[offset], (byte_ids, np.arange(FILTERS)), d_pooled)
        return ByteNetwork(
            d_filters,
            pooled.T @ d_hidden,
            d_hidden.sum(axis=0),
            d_logits @ hidden,
            d_logits.sum(),
        )

    def _responses(self, chunks: np.ndarray) -> np.ndarray:
        """Convolve to shape (position, chunk, filter). Bytes are one-hot, so this is a lookup."""
        byte_ids = np.ascontiguousarray(chunks.T, np.intp)
        activations = self.filters[0].take(byte_ids[:_POSITIONS], axis=0)
        for offset in range(1, FILTER_WIDTH):
            activations += self.filters[offset].take(
                byte_ids[offset : offset + _POSITIONS], axis=0
            )
        return activations

    def _layer(self, pooled: np.ndarray) -> np.ndarray:
        return np.tanh(pooled @ self.hidden + self.hidden_bias)


def split_into_chunks(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the chunks of the texts delimited by ``offsets``, and the chunk count per text.

    The last chunk is aligned to the end of its text. Every text, even an empty one, gets a chunk.
    """
    lengths = np.diff(offsets)
    last_starts = np.maximum(lengths - CHUNK, 0)
    chunk_counts = -(-last_starts // STRIDE) + 1
    text_idx = np.repeat(np.arange(len(chunk_counts)), chunk_counts)
    chunk_idx = (
        np.arange(len(text_idx)) - (np.cumsum(chunk_counts) - chunk_counts)[text_idx]
    )
    starts = offsets[text_idx] + np.minimum(chunk_idx * STRIDE, last_starts[text_idx])
    windows = np.lib.stride_tricks.sliding_window_view(np.pad(data, (0, CHUNK)), CHUNK)
    chunks = windows[starts].astype(np.uint16)
    chunks[np.arange(CHUNK) >= lengths[text_idx, None]] = PADDING_ID
    return chunks, chunk_counts


def fit(
    examples: list[np.ndarray], labels: np.ndarray, steps: int, seed: int
) -> ByteNetwork:
    """Train the network with Adam on chunked examples. With no examples, it always predicts 0.5."""
    rng = np.random.default_rng(seed)
    network = ByteNetwork(
        rng.normal(0, 0.05, (FILTER_WIDTH, PADDING_ID + 1, FILTERS)).astype(np.float32),
        rng.normal(0, FILTERS**-0.5, (FILTERS, HIDDEN)),
        np.zeros(HIDDEN),
        np.zeros(HIDDEN),
        np.zeros(1),
    )
    first_moments = [np.zeros(weights.shape) for weights in network]
    second_moments = [np.zeros(weights.shape) for weights in network]
    for step in range(1, steps + 1 if examples else 0):
        batch_indices = rng.integers(len(examples), size=_TEXTS_PER_STEP)
        sampled_chunks = [
            rng.choice(examples[i], _CHUNKS_PER_TEXT) for i in batch_indices
        ]
        gradients = network.gradient(
            np.concatenate(sampled_chunks), labels[batch_indices]
        )
        learning_rate = _LEARNING_RATE * (1 - (step - 1) / steps)
        for weights, grad, m, v in zip(
            network, gradients, first_moments, second_moments
        ):
            m += 0.1 * (grad - m)
            v += 0.01 * (grad**2 - v)
            update = m / (1 - 0.9**step) / (np.sqrt(v / (1 - 0.99**step)) + 1e-6)
            weights -= learning_rate * (update + _WEIGHT_DECAY * weights)
    return network


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2
