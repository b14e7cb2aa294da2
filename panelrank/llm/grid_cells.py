"""Exact nearest-neighbour search over a codebook, with candidates cached per grid cell.

Space is partitioned into hypercube cells. For any point in a cell, the distance to its nearest
entry is bounded by the smallest of the entries' maximum distances to the cell. An entry whose
minimum distance exceeds this bound is *dominated*: it cannot be nearest, or tied for nearest, to
any point in the cell. The remaining candidates are cached by cell hash, and points in the cell are
compared only with them.
"""

import math

import numpy as np

from panelrank.llm.batches import offsets_of, splitmix64

CACHED_CELLS = 1 << 15

_COMPONENTS_PER_BATCH = 1 << 14


class CellCache:
    """Finds the nearest entries to integer points, counting cells examined and distances computed.

    The cache is direct-mapped: each cell hashes to one slot and evicts its previous contents, so
    memory is fixed. Cells are stored with their candidates, so collisions only affect performance.
    """

    def __init__(self, entries: np.ndarray, slots: int = CACHED_CELLS) -> None:
        self.entries = entries
        self.side = _choose_cell_size(entries)
        self.cells_examined = self.distances_taken = 0
        self._multipliers = (
            splitmix64(np.arange(1, entries.shape[1] + 1, dtype=np.uint64)) | 1
        )
        self._cells = np.zeros((slots, entries.shape[1]), np.int32)
        self._candidates = np.zeros((slots, math.ceil(len(entries) / 8)), np.uint8)
        self._is_taken = np.zeros(slots, bool)

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each point's nearest entry index (lowest on ties) and squared distance."""
        n_batches = math.ceil(points.size / _COMPONENTS_PER_BATCH)
        results = map(
            self._nearest, np.array_split(points, min(n_batches, len(points)))
        )
        indices, distances = map(np.concatenate, zip(*results))
        return indices, distances

    def _nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        candidates = self._candidates_in(points // self.side)
        point_idx, entry_idx = np.divmod(np.flatnonzero(candidates), len(self.entries))
        diffs = points.take(point_idx, axis=0) - self.entries.take(entry_idx, axis=0)
        distances = np.einsum("ij,ij->i", diffs, diffs)
        self.distances_taken += len(distances)

        starts = offsets_of(np.bincount(point_idx))[:-1]
        min_distances = np.minimum.reduceat(distances, starts)
        tied_idx = np.where(
            distances == min_distances[point_idx], entry_idx, len(self.entries)
        )
        return np.minimum.reduceat(tied_idx, starts), min_distances

    def _candidates_in(self, cells: np.ndarray) -> np.ndarray:
        """Return a boolean mask of candidate entries for each cell."""
        slots = splitmix64(cells.view(np.uint64) @ self._multipliers) % len(
            self._is_taken
        )
        packed = self._candidates[slots]
        misses = np.flatnonzero(
            ~self._is_taken[slots] | (self._cells[slots] != cells).any(axis=1)
        )
        if len(misses):
            cell_keys = cells[misses].view(f"V{cells[0].nbytes}").ravel()
            _, unique_idx, inverse = np.unique(
                cell_keys, return_index=True, return_inverse=True
            )
            packed[misses] = np.packbits(
                self._undominated(cells[misses[unique_idx]]), axis=1
            )[inverse]
            target_slots, first_idx = np.unique(slots[misses], return_index=True)
            self._cells[target_slots] = cells[misses[first_idx]]
            self._candidates[target_slots], self._is_taken[target_slots] = (
                packed[misses[first_idx]],
                True,
            )
        return np.unpackbits(packed, axis=1, count=len(self.entries)).view(bool)

    def _undominated(self, cells: np.ndarray) -> np.ndarray:
        """Return a boolean mask of non-dominated entries for each cell.

        Both distance bounds are sums over the axes, and each axis has few distinct cell positions.
        """
        self.cells_examined += len(cells)
        max_axis_dist = int(np.abs(cells).max() + 1) * self.side + int(
            np.abs(self.entries).max()
        )
        dtype = np.min_scalar_type(cells.shape[1] * max_axis_dist**2)
        bounds = np.zeros((len(cells), 2, len(self.entries)), dtype)
        for cell_coords, entry_coords in zip(cells.T, self.entries.T):
            positions, inverse = np.unique(cell_coords, return_inverse=True)
            to_low_face = positions[:, None] * self.side - entry_coords
            past_high_face = -to_low_face - (self.side - 1)
            min_dist = np.maximum(np.maximum(to_low_face, past_high_face), 0)
            max_dist = -np.minimum(to_low_face, past_high_face)
            squared_dists = np.square(np.stack([min_dist, max_dist], axis=1)).astype(
                dtype
            )
            bounds += squared_dists.take(inverse, axis=0)
        return bounds[:, 0] <= bounds[:, 1].min(axis=1, keepdims=True)


def _choose_cell_size(entries: np.ndarray) -> int:
    """Size cells so the diagonal is a third of the entries' median nearest-neighbour distance.

    Larger cells get more cache hits but prune fewer entries. Cell size does not affect results.
    """
    distinct = np.unique(entries, axis=0).astype(float)
    if len(distinct) == 1:
        return int(np.abs(entries).max()) + 1
    squared_norms = np.square(distinct).sum(axis=1)
    squared_dists = squared_norms[:, None] + squared_norms - 2 * distinct @ distinct.T
    np.fill_diagonal(squared_dists, np.inf)
    return max(
        1,
        math.isqrt(
            int(max(np.median(squared_dists.min(axis=1)), 0)) // entries.shape[1]
        )
        // 3,
    )
