"""Shared numerical helpers and optimizers for the small NumPy models."""

import numpy as np

Weights = dict[str, np.ndarray]

# Logits within this bound keep a float32 softmax from overflowing or underflowing to 0.
_MAX_LOGIT = 40


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def exponentiate(logits: np.ndarray) -> np.ndarray:
    """Compute softmax numerators in place. Clipping is cheaper than subtracting the row maximum."""
    return np.exp(logits.clip(-_MAX_LOGIT, _MAX_LOGIT, out=logits), out=logits)


def row_sums(values: np.ndarray) -> np.ndarray:
    """Sum along a short last axis using a matrix product, which is much faster than ``sum``."""
    ones = np.ones(values.shape[-1], values.dtype)
    return (values.reshape(-1, len(ones)) @ ones).reshape(values.shape[:-1])


def adagrad_step(
    table: np.ndarray,
    accumulators: np.ndarray,
    rows: np.ndarray,
    gradients: np.ndarray,
    lr: float,
) -> None:
    """Apply AdaGrad in place to distinct ``rows``, with one accumulator per vector along axis 1."""
    sums = (
        accumulators[rows]
        + np.einsum("ij...,ij...->i...", gradients, gradients) / table.shape[1]
    )
    accumulators[rows] = sums
    table[rows] = table.take(rows, axis=0) - gradients * (lr / np.sqrt(sums))[:, None]


class Adam:
    """Adam optimizer (Kingma and Ba, 2015). Updates the weights in place."""

    def __init__(self, weights: Weights) -> None:
        self._weights = weights
        self._moments: dict[str, tuple[np.ndarray, np.ndarray]] = {}
        self._steps = 0

    def step(self, gradients: Weights, lr: float) -> None:
        """Apply one optimization step to the weights named in ``gradients``."""
        self._steps += 1
        lr *= (1 - 0.99**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        for name, gradient in gradients.items():
            mean, mean_sq = self._moments.get(name, (0.0, 0.0))
            mean = 0.9 * mean + 0.1 * gradient
            mean_sq = 0.99 * mean_sq + 0.01 * gradient**2
            self._moments[name] = mean, mean_sq
            self._weights[name] -= lr * mean / (np.sqrt(mean_sq) + 1e-8)
