"""Bounded min-heaps stored in a single array, with vectorised updates.

Each entry is a pair of integers compared lexicographically: ``2 * score + has_id`` and the bitwise
complement of the document id. Higher scores therefore rank first, with ties broken by smaller id
and null ids last. An empty slot is all zeros and ranks below any document.
"""

import numpy as np
import pyarrow as pa


class ItemHeaps:
    """Tracks each item's top ``k`` documents in a min-heap of ``16 * k`` bytes.

    ``floors`` holds the minimum score, always positive, that can still enter each item's heap.
    """

    def __init__(self, n_items: int, k: int) -> None:
        self._heaps = np.zeros((n_items, k, 2), np.int64)
        self.floors = np.ones(n_items, np.int64)

    def offer(self, items: np.ndarray, doc_ids: pa.Array, scores: np.ndarray) -> None:
        """Push each item's best remaining candidate until none qualifies for the top ``k``.

        Takes at most ``k`` iterations, regardless of how many duplicate documents tie.
        """
        has_id = doc_ids.is_valid().to_numpy(zero_copy_only=False)
        entries = np.stack(
            [2 * scores + has_id, ~doc_ids.fill_null(0).to_numpy()], axis=1
        )
        pending = np.flatnonzero(
            (scores > 0) & _is_worse(self._heaps[items, 0], entries)
        )
        pending = pending[np.lexsort((*entries[pending].T[::-1], items[pending]))[::-1]]
        while len(pending):
            is_best = np.diff(items[pending], prepend=-1) != 0
            best = pending[is_best]
            pending = pending[~is_best]
            self._replace_tops(items[best], entries[best])
            self.floors[items[best]] = np.maximum(
                self._heaps[items[best], 0, 0] // 2, 1
            )
            pending = pending[
                _is_worse(self._heaps[items[pending], 0], entries[pending])
            ]

    def contents(self) -> tuple[np.ndarray, pa.Array, np.ndarray]:
        """Return the item, document id and score of every entry, in no particular order."""
        items, slots = np.nonzero(self._heaps[..., 0])
        encoded_scores, inverted_ids = self._heaps[items, slots].T
        return (
            items,
            pa.array(~inverted_ids, mask=encoded_scores % 2 == 0),
            encoded_scores // 2,
        )

    def _replace_tops(self, items: np.ndarray, entries: np.ndarray) -> None:
        """Replace the root of each item's heap and sift it down. ``items`` must be distinct."""
        heaps = self._heaps
        last = self._heaps.shape[1] - 1
        pos = np.zeros(len(items), np.intp)
        while len(items):
            left = np.minimum(2 * pos + 1, last)
            right = np.minimum(2 * pos + 2, last)
            child = np.where(
                _is_worse(heaps[items, right], heaps[items, left]), right, left
            )
            should_sift = (2 * pos < last) & _is_worse(heaps[items, child], entries)
            heaps[items, pos] = np.where(
                should_sift[:, None], heaps[items, child], entries
            )
            items = items[should_sift]
            entries = entries[should_sift]
            pos = child[should_sift]


def _is_worse(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    is_less = left < right
    return np.where(left[:, 0] == right[:, 0], is_less[:, 1], is_less[:, 0])
