"""A byte-level convolutional text classifier implemented in NumPy.

Each text is split into chunks with 50% overlap. Learned filters are convolved over the bytes and
max-pooled per chunk. Pooling discards pattern frequency, so each chunk also has a repetition
feature (``echo``): how many filters have the same maximum in both halves. A hidden layer encodes
each chunk, and mean and max pooling over those encodings yield one probability per text.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from panelrank.llm.batches import flatten_strings, offsets_of
from panelrank.llm.learning import Adam, Weights, sigmoid

# This byte never occurs in valid UTF-8.
_PADDING = 0xFF
# Sized so that a batch's filter activations fit in the CPU cache.
_HALF_CHUNKS_PER_BATCH = 32


@dataclass(frozen=True)
class NetworkSettings:
    """Network hyperparameters. Training runs ``steps`` batches of ``batch_texts`` texts."""

    filters: int = 32
    filter_bytes: int = 4
    chunk_bytes: int = 128
    hidden: int = 32
    steps: int = 300
    batch_texts: int = 24
    learning_rate: float = 0.02
    seed: int = 42


class ByteNetwork:
    """Binary classifier that predicts the probability of label 1 (0.5 before training)."""

    def __init__(self, settings: NetworkSettings = NetworkSettings()) -> None:
        rng = np.random.default_rng(settings.seed)
        n_filters = settings.filters
        hidden_size = settings.hidden
        weights = {
            "filters": rng.normal(0, 0.1, (settings.filter_bytes, 256, n_filters)),
            "hidden": rng.normal(0, n_filters**-0.5, (n_filters, hidden_size)),
            "echo": rng.normal(0, 1, hidden_size),
            "hidden_bias": np.zeros(hidden_size),
            "output": np.zeros(2 * hidden_size),
            "output_bias": np.zeros(1),
        }
        self.settings = settings
        self.weights = {
            name: values.astype(np.float32) for name, values in weights.items()
        }

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return one probability per text, without truncating the input."""
        return sigmoid(
            _ForwardPass(self, texts, learning=False).logits.astype(np.float64)
        )

    def gradients(self, texts: pa.Array, labels: np.ndarray) -> Weights:
        """Compute the gradients of the mean cross-entropy loss."""
        forward = _ForwardPass(self, texts, learning=True)
        return forward.backward((sigmoid(forward.logits) - labels) / len(labels))

    def fit(self, texts: pa.Array, labels: np.ndarray) -> None:
        """Train on labelled texts, decaying the learning rate linearly to zero.

        Texts in rare length buckets, such as those of only a few words, are oversampled so that
        the network learns to handle them even from a small training set.
        """
        _, length_buckets = np.frexp(np.diff(flatten_strings(texts)[1]))
        sample_weights = np.bincount(length_buckets)[length_buckets] ** -0.5
        batch_size = min(self.settings.batch_texts, len(labels))
        settings = self.settings
        optimiser = Adam(self.weights)
        rng = np.random.default_rng(settings.seed)
        for step in range(settings.steps if len(labels) else 0):
            batch = rng.choice(
                len(labels),
                batch_size,
                replace=False,
                p=sample_weights / sample_weights.sum(),
            )
            gradients = self.gradients(
                texts.take(batch), labels[batch].astype(np.float32)
            )
            optimiser.step(
                gradients, settings.learning_rate * (1 - step / settings.steps)
            )


class _ForwardPass:
    """Forward-pass activations for a batch of texts.

    Adjacent chunks share a half, so convolution and pooling run once per half, and each chunk
    takes the maximum of its two. Each text is padded to a whole number of halves, at least two.
    """

    def __init__(self, network: ByteNetwork, texts: pa.Array, learning: bool) -> None:
        self.weights = weights = network.weights
        half_size = network.settings.chunk_bytes // 2
        kernel_size = network.settings.filter_bytes
        data, offsets = flatten_strings(texts)
        n_halves = np.maximum(-(-(np.diff(offsets) + kernel_size - 1) // half_size), 2)
        bounds = offsets_of(n_halves)
        padded = np.full(bounds[-1] * half_size + kernel_size - 1, _PADDING, np.uint8)
        for dest, start, stop in zip(
            bounds * half_size + kernel_size - 1, offsets, offsets[1:]
        ):
            padded[dest : dest + stop - start] = data[start:stop]
        self.halves = sliding_window_view(padded, half_size + kernel_size - 1)[
            ::half_size
        ]
        self.peaks, self.peak_positions = self._pool(half_size, learning)

        self.first_halves = np.delete(np.arange(bounds[-1]), bounds[1:] - 1)
        self.n_chunks = n_halves - 1
        first = self.peaks[self.first_halves]
        second = self.peaks[self.first_halves + 1]
        self.pooled = np.maximum(first, second)
        self.echo = (first == second).sum(axis=1, dtype=first.dtype) / first.shape[
            1
        ] ** 0.5
        repetition = np.outer(self.echo, weights["echo"])
        self.hidden = np.tanh(
            self.pooled @ weights["hidden"] + repetition + weights["hidden_bias"]
        )
        self.starts = offsets_of(self.n_chunks)[:-1]
        mean = np.add.reduceat(self.hidden, self.starts) / self.n_chunks[:, None]
        self.maximum = np.maximum.reduceat(self.hidden, self.starts)
        self.summary = np.hstack([mean, self.maximum])
        self.logits = self.summary @ weights["output"] + weights["output_bias"]

    def _pool(self, half_size: int, learning: bool) -> tuple[np.ndarray, np.ndarray]:
        """Max-pool each filter per half chunk and, if ``learning``, record the argmax."""
        filters = self.weights["filters"]
        peaks = np.empty((len(self.halves), filters.shape[2]), filters.dtype)
        positions = np.zeros(peaks.shape, np.min_scalar_type(half_size))
        indices = np.arange(half_size, dtype=positions.dtype)[:, None, None]
        for start in range(0, len(peaks), _HALF_CHUNKS_PER_BATCH):
            batch = slice(start, start + _HALF_CHUNKS_PER_BATCH)
            columns = self.halves[batch].T.astype(np.intp, order="C")
            activations = filters[0].take(columns[:half_size], axis=0)
            for shift in range(1, len(filters)):
                activations += filters[shift].take(
                    columns[shift : shift + half_size], axis=0
                )
            peaks[batch] = activations.max(axis=0)
            if learning:
                positions[batch] = ((activations == peaks[batch]) * indices).max(axis=0)
        return peaks, positions

    def backward(self, d_logits: np.ndarray) -> Weights:
        """Backpropagate the logit gradients and return the weight gradients."""
        weights = self.weights
        text_idx = np.repeat(np.arange(len(d_logits)), self.n_chunks)
        d_mean, d_max = np.hsplit(np.outer(d_logits, weights["output"]), 2)
        is_max = self.hidden == self.maximum[text_idx]
        d_max = d_max / np.add.reduceat(is_max, self.starts)
        d_hidden = (d_mean / self.n_chunks[:, None])[text_idx] + d_max[
            text_idx
        ] * is_max
        d_hidden = (d_hidden * (1 - self.hidden**2)).astype(self.hidden.dtype)
        d_pooled = d_hidden @ weights["hidden"].T

        d_first_half = d_pooled * (self.pooled == self.peaks[self.first_halves])
        d_peaks = np.zeros(self.peaks.shape)
        d_peaks[self.first_halves] = d_first_half
        d_peaks[self.first_halves + 1] += d_pooled - d_first_half
        kernel_size, n_bytes, n_filters = weights["filters"].shape
        d_filters = []
        for shift in range(kernel_size):
            peak_bytes = np.take_along_axis(
                self.halves[:, shift:], self.peak_positions, axis=1
            )
            flat_idx = peak_bytes.astype(np.intp) * n_filters + np.arange(n_filters)
            d_filters.append(
                np.bincount(flat_idx.ravel(), d_peaks.ravel(), n_bytes * n_filters)
            )
        return {
            "filters": np.array(d_filters, self.peaks.dtype).reshape(
                kernel_size, n_bytes, n_filters
            ),
            "hidden": self.pooled.T @ d_hidden,
            "echo": self.echo @ d_hidden,
            "hidden_bias": d_hidden.sum(axis=0),
            "output": d_logits @ self.summary,
            "output_bias": d_logits.sum(keepdims=True),
        }
