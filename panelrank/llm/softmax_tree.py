"""Hierarchical softmax over a large vocabulary (Morin and Bengio, 2005).

A token's probability is the product of the branch probabilities on the path from the root to its
leaf. Each branch of each node has its own weights, so a context can favour any individual token,
and the probabilities of all tokens sum to one. With a Huffman tree, a token needs about two
softmaxes over a few dozen branches, compared with fifty thousand logits for a flat softmax.
"""

import heapq
from itertools import pairwise, starmap
from typing import NamedTuple

import numpy as np

from panelrank.llm.batches import offsets_of
from panelrank.llm.learning import exponentiate, row_sums


class SoftmaxTree(NamedTuple):
    """Leaf-to-root paths, stored as ``nodes`` and ``branches`` indexed by level and token id.

    ``shares`` holds each branch's fraction of its node's frequency, indexed by node and branch.
    """

    nodes: np.ndarray
    branches: np.ndarray
    depths: np.ndarray
    shares: np.ndarray

    @classmethod
    def of(cls, counts: np.ndarray, arity: int) -> "SoftmaxTree":
        """Build a Huffman tree from token counts, with additive smoothing for unseen tokens."""
        vocab_size = len(counts)
        n_padding = -(vocab_size - 1) % (arity - 1)
        frequencies = np.append(counts + 1 / vocab_size, np.zeros(n_padding))
        heap = sorted(zip(frequencies.tolist(), range(len(frequencies))))
        children, branch_probs = [], []
        while len(heap) > 1:
            child_freqs, child_ids = zip(*[heapq.heappop(heap) for _ in range(arity)])
            heapq.heappush(heap, (sum(child_freqs), len(frequencies) + len(children)))
            children.append(child_ids)
            branch_probs.append(np.array(child_freqs) / sum(child_freqs))

        parents, branch_ids = np.divmod(np.argsort(np.ravel(children)), arity)
        current = np.arange(vocab_size)
        depths = np.zeros(vocab_size, np.uint8)
        nodes = []
        branches = []
        while (is_below_root := current < len(parents)).any():
            depths += is_below_root
            nodes.append(parents.take(current, mode="clip"))
            branches.append(branch_ids.take(current, mode="clip"))
            current = np.where(is_below_root, len(frequencies) + nodes[-1], current)
        dtype = np.min_scalar_type(max(len(children), arity))
        return cls(
            np.array(nodes, dtype),
            np.array(branches, dtype),
            depths,
            np.array(branch_probs),
        )


class PathDecisions:
    """Branch decisions along the paths to ``targets``, given a batch of ``hidden`` states.

    Decisions are sorted by node so that each node needs only one matrix multiplication.
    ``weights`` is indexed by node, hidden unit and branch.
    """

    def __init__(
        self,
        tree: SoftmaxTree,
        weights: np.ndarray,
        hidden: np.ndarray,
        targets: np.ndarray,
    ) -> None:
        targets = targets.astype(np.intp)
        depths = tree.depths.take(targets)
        self._levels = [np.flatnonzero(depths > level) for level in range(depths.max())]
        path_indexes = [
            targets.take(rows) + n * len(tree.depths)
            for n, rows in enumerate(self._levels)
        ]
        path_indexes = np.concatenate(path_indexes)
        nodes = tree.nodes.take(path_indexes)
        branches = tree.branches.take(path_indexes)
        self._order = np.argsort(nodes, kind="stable")
        self._rows = np.concatenate(self._levels).take(self._order)
        node_counts = np.bincount(nodes)
        self.nodes = np.flatnonzero(node_counts)
        self._spans = list(
            starmap(slice, pairwise(offsets_of(node_counts[self.nodes]).tolist()))
        )

        self._weights, self._states = weights[self.nodes], hidden.take(
            self._rows, axis=0
        )
        logits = np.empty((len(nodes), weights.shape[2]), hidden.dtype)
        for span, node_weights in zip(self._spans, self._weights):
            self._states[span].dot(node_weights, logits[span])
        self._odds = exponentiate(logits)
        self._totals = row_sums(self._odds)
        self._taken = np.arange(len(nodes)) * weights.shape[2] + branches.take(
            self._order
        )

    def log_probabilities(self) -> np.ndarray:
        """Return the natural log of each target's probability."""
        return np.bincount(
            self._rows, np.log(self._odds.take(self._taken) / self._totals)
        )

    def backward(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the loss gradients w.r.t. the hidden states and the weights of :attr:`nodes`.

        This overwrites the probability buffer, so :meth:`log_probabilities` is invalid afterwards.
        """
        grad_logits = self._odds
        grad_logits *= (1 / self._totals)[:, None]
        grad_logits.ravel()[self._taken] -= 1
        grad_states = np.empty_like(self._states)
        grad_weights = np.empty(
            (len(self.nodes), *self._weights.shape[1:]), grad_logits.dtype
        )
        for span, weights_t, grad_node in zip(
            self._spans, self._weights.mT.copy(), grad_weights
        ):
            grad_node_logits = grad_logits[span]
            grad_node_logits.dot(weights_t, grad_states[span])
            self._states[span].T.dot(grad_node_logits, grad_node)

        inverse_order = np.empty_like(self._order)
        inverse_order[self._order] = np.arange(len(inverse_order))
        leaf_level, *upper_levels = np.split(
            inverse_order, np.cumsum([len(rows) for rows in self._levels])[:-1]
        )
        grad_hidden = grad_states.take(leaf_level, axis=0)
        for rows, indexes in zip(self._levels[1:], upper_levels):
            grad_hidden[rows] = grad_hidden.take(rows, axis=0) + grad_states.take(
                indexes, axis=0
            )
        return grad_hidden, grad_weights
