"""A causal self-attention language model over subword ids, in NumPy.

Texts are split into blocks. Each block is scored in a sliding window that includes the previous
block, so windows overlap by half and every token is scored once with at least a block of context.
Masked attention runs on batches of windows. With a single head, the key and value projections can
be folded into the query and output weights, so the embeddings serve as both keys and values. The
attention output passes through a residual connection and a ReLU, and a hierarchical softmax
produces the next-token distribution.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from panelrank.llm.batches import offsets_of
from panelrank.llm.learning import Adam, Weights, adagrad_step, exponentiate, row_sums
from panelrank.llm.softmax_tree import PathDecisions, SoftmaxTree

# Training shuffles runs of this many consecutive blocks. Each run needs one extra context block.
_RUN_BLOCKS = 31


@dataclass(frozen=True)
class AttentionSettings:
    """Hyperparameters: embedding ``width``, tokens per ``block`` and tree ``branching`` factor."""

    width: int = 16
    block: int = 8
    branching: int = 32
    batch_blocks: int = 1024
    learning_rate: float = 0.005
    embedding_rate: float = 0.25
    tree_rate: float = 0.2
    seed: int = 42


class Blocks(NamedTuple):
    """Tokenized texts with one block per row. The first row is context only.

    ``inputs`` holds the ``targets`` shifted right by one token. The last block of each text is
    padded, and ``is_token`` is false at padding positions.
    """

    inputs: np.ndarray
    targets: np.ndarray
    is_token: np.ndarray
    opens_text: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray, lengths: np.ndarray, block_size: int) -> "Blocks":
        """Build blocks from EOS-terminated texts. EOS also serves as each text's start token."""
        padding = -lengths % block_size
        run_lengths = np.append(block_size, np.column_stack([lengths, padding]))
        is_token = np.repeat(np.arange(len(run_lengths)) % 2 == 1, run_lengths).reshape(
            -1, block_size
        )
        targets = np.zeros(is_token.shape, ids.dtype)
        targets[is_token] = ids

        is_text_start = np.zeros(len(is_token), bool)
        is_text_start[1 + offsets_of(lengths + padding)[:-1] // block_size] = True
        inputs = np.roll(targets, 1)
        inputs[is_text_start, 0] = ids[-1]
        return cls(inputs, targets, is_token, is_text_start)

    def batches(self, batch_size: int) -> Iterator["Blocks"]:
        """Yield consecutive batches of ``batch_size`` blocks, each with a leading context row."""
        for start in range(0, len(self.inputs) - 1, batch_size):
            yield Blocks(*[array[start : start + batch_size + 1] for array in self])

    def shuffled(self, batch_size: int, rng: np.random.Generator) -> Iterator["Blocks"]:
        """Yield shuffled batches of about ``batch_size`` rows, covering each token once."""
        run_starts = rng.permutation(np.arange(0, len(self.inputs) - 1, _RUN_BLOCKS))
        n_runs = max(batch_size // (_RUN_BLOCKS + 1), 1)
        for start in range(0, len(run_starts), n_runs):
            rows = (
                run_starts[start : start + n_runs, None] + np.arange(_RUN_BLOCKS + 1)
            ).ravel()
            batch = Blocks(*[array.take(rows, axis=0, mode="clip") for array in self])
            batch.is_token[:: _RUN_BLOCKS + 1] = batch.is_token[
                rows >= len(self.inputs)
            ] = False
            yield batch


@dataclass(frozen=True)
class Network:
    """Model weights, including the AdaGrad accumulators, and the matching softmax tree."""

    weights: Weights
    tree: SoftmaxTree
    settings: AttentionSettings

    @classmethod
    def untrained(cls, counts: np.ndarray, settings: AttentionSettings) -> "Network":
        """Initialise random weights that approximate the unigram distribution of ``counts``."""
        rng = np.random.default_rng(settings.seed)
        width = settings.width
        tree = SoftmaxTree.of(counts, settings.branching)
        branches = rng.normal(0, 0.02, (len(tree.shares), width, settings.branching))
        branches[:, -1] = np.log(tree.shares + 1e-9)
        weights = {
            "embeddings": rng.normal(0, 0.3, (len(counts), width)),
            "embedding_squares": np.full(len(counts), 0.01),
            "query": rng.normal(0, 0.3 / width, (width, width)),
            "distance_bias": np.zeros(2 * settings.block),
            "output": rng.normal(0, width**-0.5, (width, width)),
            "branches": branches,
            "branch_squares": np.full(tree.shares.shape, 0.1),
        }
        return cls(
            {name: w.astype(np.float32) for name, w in weights.items()}, tree, settings
        )

    def log_probabilities(self, blocks: Blocks) -> np.ndarray:
        """Return each token's natural log-probability given the preceding tokens in its window."""
        passes = (
            ForwardPass(self, batch)
            for batch in blocks.batches(self.settings.batch_blocks)
        )
        return np.concatenate(
            [forward.choices.log_probabilities() for forward in passes]
        )

    def trained(self, blocks: Blocks, epochs: int = 1) -> "Network":
        """Return a copy trained on ``blocks``, with one optimiser step per batch.

        Dense weights use Adam. Embeddings and branches use sparse AdaGrad updates, which touch
        only the rows used by the batch.
        """
        weights = {name: w.copy() for name, w in self.weights.items()}
        settings = self.settings
        network = Network(weights, self.tree, settings)
        optimiser = Adam(weights)
        embeddings = weights["embeddings"], weights["embedding_squares"]
        branches = weights["branches"], weights["branch_squares"]
        rng = np.random.default_rng(settings.seed)
        for _ in range(epochs):
            for batch in blocks.shuffled(settings.batch_blocks, rng):
                gradients = ForwardPass(network, batch).backward()
                optimiser.step(gradients.dense, settings.learning_rate)
                adagrad_step(
                    *embeddings, gradients.ids, gradients.by_id, settings.embedding_rate
                )
                adagrad_step(
                    *branches, gradients.nodes, gradients.by_node, settings.tree_rate
                )
        return network


class Gradients(NamedTuple):
    """Negative log-likelihood gradients for dense weights and the embeddings and nodes used."""

    dense: Weights
    ids: np.ndarray
    by_id: np.ndarray
    nodes: np.ndarray
    by_node: np.ndarray


class ForwardPass:
    """Activations for one batch, indexed by window, position in the block, and key or feature."""

    def __init__(self, network: Network, blocks: Blocks) -> None:
        weights = network.weights
        block_size = network.settings.block
        width = network.settings.width
        self._weights = weights
        self._inputs = blocks.inputs.ravel()
        embedded = weights["embeddings"].take(self._inputs, axis=0)
        self._own = embedded[block_size:]
        self._windows = sliding_window_view(embedded, (2 * block_size, width))[
            ::block_size, 0
        ]
        # Small matrix products are several times faster if no operand has to be transposed.
        self._keys = sliding_window_view(embedded.T.copy(), (width, 2 * block_size))[
            0, ::block_size
        ]
        self._queries = (self._own @ weights["query"]).reshape(-1, block_size, width)

        self._distances = np.arange(block_size, 2 * block_size)[:, None] - np.arange(
            2 * block_size
        )
        causal_mask = np.exp(weights["distance_bias"])[self._distances] * (
            self._distances >= 0
        )
        self._attention = exponentiate(self._queries @ self._keys)
        self._attention *= causal_mask
        self._attention[blocks.opens_text[1:], :, :block_size] = 0
        self._attention *= 1 / row_sums(self._attention)[..., None]
        self._attended = (self._attention @ self._windows).reshape(-1, width)

        hidden = self._attended @ weights["output"]
        hidden += self._own
        self._is_active = hidden > 0
        hidden *= self._is_active
        # Fix the last hidden unit at 1 so the last weight of each branch acts as its bias.
        hidden[:, -1], self._is_active[:, -1] = 1, False
        self._places = np.flatnonzero(blocks.is_token[1:])
        states = hidden.take(self._places, axis=0)
        targets = blocks.targets[1:].take(self._places)
        self.choices = PathDecisions(network.tree, weights["branches"], states, targets)

    def backward(self) -> Gradients:
        """Compute the gradients of the loss summed over the batch's tokens."""
        weights, (_, block_size, width) = self._weights, self._queries.shape
        grad_state, grad_node = self.choices.backward()
        grad_input = np.zeros((len(self._inputs), width), grad_state.dtype)
        grad_residual = grad_input[block_size:]
        grad_residual[self._places] = grad_state
        grad_residual *= self._is_active
        dense = {"output": self._attended.T @ grad_residual}

        grad_attended = grad_residual @ weights["output"].T.copy()
        expected_grad = np.einsum("ij,ij->i", grad_attended, self._attended).reshape(
            -1, block_size, 1
        )
        grad_attended = grad_attended.reshape(-1, block_size, width)
        grad_score = grad_attended @ self._keys
        grad_score -= expected_grad
        grad_score *= self._attention
        grad_query = (grad_score @ self._windows).reshape(-1, width)
        mask = self._distances >= 0
        dense["distance_bias"] = np.bincount(
            self._distances[mask], grad_score.sum(axis=0)[mask]
        )
        dense["query"] = self._own.T @ grad_query

        grad_residual += grad_query @ weights["query"].T.copy()
        grad_window = grad_score.mT @ self._queries
        grad_window += self._attention.mT @ grad_attended
        grad_block = grad_input.reshape(-1, block_size, width)
        grad_block[:-1] += grad_window[:, :block_size]
        grad_block[1:] += grad_window[:, block_size:]
        return Gradients(
            dense, *_sum_by_id(self._inputs, grad_input), self.choices.nodes, grad_node
        )


def _sum_by_id(ids: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(ids, kind="stable")
    ids = ids.take(order)
    group_starts = np.append(0, np.flatnonzero(ids[1:] != ids[:-1]) + 1)
    return ids[group_starts], np.add.reduceat(rows.take(order, axis=0), group_starts)
