"""A small byte-level convolutional network for text classification, implemented in NumPy.

Each text is split into overlapping chunks so that every ``_KERNEL_WIDTH``-byte window fits within one chunk.
Each filter is max-pooled per chunk. The max, min and mean across chunks capture whether a pattern occurs
anywhere, everywhere and in how much of the text. These features and the text length feed one hidden layer.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from ontime.llm.batches import Ragged, ragged_ranges

_STRIDE = 256
_KERNEL_WIDTH = 8
_EMBEDDING_DIM = 4
_NUM_FILTERS = 32
_HIDDEN_DIM = 16
_PAD_ID = 256
_CHUNKS_PER_MATMUL = 512
_TYPICAL_LENGTH = 512

_BATCH_SIZE = 32
_LEARNING_RATE = 0.02
_WEIGHT_DECAY = 0.02
_MOMENTUM, _SCALE_MOMENTUM = 0.9, 0.99


class Network(NamedTuple):
    """The network weights, or their gradients, which have the same shapes."""

    embedding: np.ndarray
    filters: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def untrained(cls, rng: np.random.Generator) -> "Network":
        """Initialise random weights with a zero output layer, so every prediction starts at 0.5."""
        input_dim = _KERNEL_WIDTH * _EMBEDDING_DIM
        feature_dim = 3 * _NUM_FILTERS + 1
        weights = (
            rng.normal(0, 0.3, (_PAD_ID + 1, _EMBEDDING_DIM)),
            rng.normal(0, input_dim**-0.5, (input_dim, _NUM_FILTERS)),
            rng.normal(0, feature_dim**-0.5, (feature_dim, _HIDDEN_DIM)),
            np.zeros(_HIDDEN_DIM),
            np.zeros(_HIDDEN_DIM),
            np.zeros(1),
        )
        return cls(*(param.astype(np.float32) for param in weights))

    def probabilities(self, texts: Ragged) -> np.ndarray:
        """Return the probability of label 1 for each byte-encoded text."""
        chunks = _chunk_texts(texts)
        blocks = np.split(
            chunks.values,
            range(_CHUNKS_PER_MATMUL, len(chunks.values), _CHUNKS_PER_MATMUL),
        )
        pooled = Ragged(
            np.concatenate([self._peaks(block) for block in blocks]), chunks.offsets
        )
        return self._decide(_pool_features(pooled, texts.lengths))[1]

    def gradient(self, texts: Ragged, labels: np.ndarray) -> "Network":
        """Compute the gradient of the mean cross-entropy loss."""
        chunks = _chunk_texts(texts)
        argmax = np.zeros((len(chunks.values), _NUM_FILTERS), np.int32)
        pooled = Ragged(self._peaks(chunks.values, argmax), chunks.offsets)
        features = _pool_features(pooled, texts.lengths)
        hidden, probabilities = self._decide(features)

        grad_output = (probabilities - labels) / len(labels)
        grad_hidden = np.outer(grad_output, self.output) * (1 - hidden**2)
        grad_features = grad_hidden @ self.hidden.T
        text_idx = np.repeat(np.arange(len(labels)), chunks.lengths)
        *grad_extrema, grad_mean = np.hsplit(grad_features[text_idx, :-1], 3)
        grad_pooled = grad_mean / chunks.lengths[text_idx, None]
        for grad_extremum, extremum in zip(
            grad_extrema, np.hsplit(features[text_idx, :-1], 3)
        ):
            is_extremum = pooled.values == extremum
            grad_pooled += (
                grad_extremum
                * is_extremum
                / np.add.reduceat(is_extremum, chunks.offsets[:-1])[text_idx]
            )

        windows = sliding_window_view(chunks.values, _KERNEL_WIDTH, axis=1)[
            np.arange(len(text_idx))[:, None], argmax
        ]
        inputs = self.embedding.take(windows, axis=0).reshape(
            len(text_idx), _NUM_FILTERS, -1
        )
        filters_by_dim = self.filters.reshape(
            _KERNEL_WIDTH, _EMBEDDING_DIM, _NUM_FILTERS
        ).transpose(1, 2, 0)
        grad_inputs = [
            (grad_pooled[:, :, None] * weights).ravel() for weights in filters_by_dim
        ]
        return Network(
            embedding=np.transpose(
                [
                    np.bincount(windows.ravel(), grad, _PAD_ID + 1)
                    for grad in grad_inputs
                ]
            ),
            filters=np.einsum("cfi,cf->if", inputs, grad_pooled),
            hidden=features.T @ grad_hidden,
            hidden_bias=grad_hidden.sum(axis=0),
            output=hidden.T @ grad_output,
            output_bias=grad_output.sum(keepdims=True),
        )

    def _peaks(
        self, chunks: np.ndarray, argmax_out: np.ndarray | None = None
    ) -> np.ndarray:
        """Max-pool each filter over each chunk, writing the argmax positions to ``argmax_out`` if given."""
        embedded = self.embedding.take(chunks, axis=0).reshape(len(chunks), -1)
        pooled = np.full((len(chunks), _NUM_FILTERS), -np.inf, self.filters.dtype)
        for pos in range(_STRIDE):
            activations = (
                embedded[
                    :, pos * _EMBEDDING_DIM : (pos + _KERNEL_WIDTH) * _EMBEDDING_DIM
                ]
                @ self.filters
            )
            if argmax_out is not None:
                np.copyto(argmax_out, pos, where=activations > pooled)
            np.maximum(pooled, activations, out=pooled)
        return pooled

    def _decide(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hidden = np.tanh(features @ self.hidden + self.hidden_bias)
        return hidden, 1 / (1 + np.exp(-(hidden @ self.output + self.output_bias)))


def train_network(
    texts: Sequence[bytes], labels: np.ndarray, steps: int, seed: int
) -> Network:
    """Train with Adam on class-balanced batches. ``labels`` must contain both classes."""
    rng = np.random.default_rng(seed)
    network = Network.untrained(rng)
    indices_by_label = [np.flatnonzero(labels == label) for label in (0, 1)]
    means, mean_sqs = ([np.zeros_like(param) for param in network] for _ in range(2))
    for step in range(1, steps + 1):
        batch_idx = np.concatenate(
            [rng.choice(indices, _BATCH_SIZE // 2) for indices in indices_by_label]
        )
        samples = [texts[idx] for idx in batch_idx]
        batch = Ragged.of_lengths(
            np.frombuffer(b"".join(samples), np.uint8),
            np.array(list(map(len, samples))),
        )
        learning_rate = _LEARNING_RATE * (steps + 1 - step) / steps
        for weights, grad, mean, mean_sq in zip(
            network, network.gradient(batch, labels[batch_idx]), means, mean_sqs
        ):
            mean += (1 - _MOMENTUM) * (grad - mean)
            mean_sq += (1 - _SCALE_MOMENTUM) * (grad**2 - mean_sq)
            update = (
                mean
                / (1 - _MOMENTUM**step)
                / (np.sqrt(mean_sq / (1 - _SCALE_MOMENTUM**step)) + 1e-8)
            )
            weights -= learning_rate * (update + _WEIGHT_DECAY * weights)
    return network


def _chunk_texts(texts: Ragged) -> Ragged:
    """Split each text into one or more padded, fixed-size chunks, shifting the last one back to fill it."""
    chunk_counts = np.maximum(-(-texts.lengths // _STRIDE), 1)
    padded_lengths = np.maximum(texts.lengths, _STRIDE) + _KERNEL_WIDTH - 1
    padded = Ragged.of_lengths(
        np.full(padded_lengths.sum(), _PAD_ID, np.uint16), padded_lengths
    )
    for padded_start, start, end in zip(
        padded.offsets, texts.offsets, texts.offsets[1:]
    ):
        padded.values[padded_start : padded_start + end - start] = texts.values[
            start:end
        ]
    starts = ragged_ranges(padded.offsets[:-1], chunk_counts, _STRIDE)
    chunk_size = _STRIDE + _KERNEL_WIDTH - 1
    clamped_starts = np.minimum(
        starts.values, np.repeat(padded.offsets[1:] - chunk_size, chunk_counts)
    )
    return Ragged(
        sliding_window_view(padded.values, chunk_size)[clamped_starts], starts.offsets
    )


def _pool_features(pooled: Ragged, lengths: np.ndarray) -> np.ndarray:
    *extrema, total = (
        op.reduceat(pooled.values, pooled.offsets[:-1])
        for op in (np.maximum, np.minimum, np.add)
    )
    return np.column_stack(
        [
            *extrema,
            total / pooled.lengths[:, None],
            np.log((lengths + 1) / _TYPICAL_LENGTH),
        ]
    )
