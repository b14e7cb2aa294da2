"""Executor-side LSH forest operations: hashing, prefix counts over ranges, and exact scoring."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from panelrank.llm.batches import splitmix64

# A key is an LSH signature salted with id hash bits, to spread equal signatures across ranges.
HASH_BITS = 48
KEY_BITS = 63

_IGNORED_BITS = np.array(
    [2 ** (KEY_BITS - length) - 1 for length in range(HASH_BITS + 1)]
)
_SCORES_PER_BATCH = 1 << 20


def to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert equal-length lists to a matrix with one row per list."""
    return pc.list_flatten(lists).to_numpy().reshape(len(lists), -1)


@dataclass(frozen=True)
class Hyperplanes:
    """Random-hyperplane LSH with one key per tree. Vectors at a small angle share long prefixes."""

    trees: int
    length: int
    seed: int

    def keys_of(
        self, ids: np.ndarray, vectors: np.ndarray, target_norm: float
    ) -> np.ndarray:
        """Compute keys per row and tree, adding a coordinate that raises norms to ``target_norm``.

        When indexed rows have equal norms, the smallest angle gives the maximum inner product.
        Queries are not augmented and have 0 in that coordinate.
        """
        vectors = vectors.astype(np.float64)
        extra_coord = np.sqrt(
            np.maximum(target_norm**2 - np.square(vectors).sum(axis=1), 0)
        )
        sign_bits = np.column_stack([vectors, extra_coord]) @ self._normals > 0
        signatures = np.packbits(
            sign_bits.reshape(len(ids), self.trees, HASH_BITS), axis=2
        )
        signatures = np.pad(signatures, [(0, 0), (0, 0), (0, 8 - HASH_BITS // 8)]).view(
            ">u8"
        )[..., 0]
        return (
            (signatures | splitmix64(ids.view(np.uint64))[:, None] >> HASH_BITS) >> 1
        ).view(np.int64)

    @cached_property
    def _normals(self) -> np.ndarray:
        shape = (self.length + 1, self.trees * HASH_BITS)
        return np.random.default_rng(self.seed).standard_normal(shape)


def count_prefix_matches(
    keys: np.ndarray,
    queries: np.ndarray,
    range_idx: int,
    boundaries: np.ndarray,
    row_offsets: np.ndarray,
) -> np.ndarray:
    """Return a lower bound on prefix matches in one tree, per query and prefix length.

    Counts matches in the sorted ``keys`` of the queries' range, ``range_idx``, plus the rows of all
    ranges the prefix fully covers, derived from the tree's ``boundaries`` and ``row_offsets``.
    """
    low = queries[:, None] & ~_IGNORED_BITS
    high = queries[:, None] | _IGNORED_BITS
    start = np.minimum(np.searchsorted(boundaries, low, "right") + 1, range_idx)
    stop = np.maximum(np.searchsorted(boundaries, high, "right"), range_idx + 1)
    local_counts = np.searchsorted(keys, high, "right") - np.searchsorted(
        keys, low, "left"
    )
    return local_counts + row_offsets[stop] - row_offsets[start] - len(keys)


class Vectors(NamedTuple):
    """Vector ids and their double-precision embeddings."""

    ids: np.ndarray
    matrix: np.ndarray

    @classmethod
    def of(cls, rows: pa.Table | pa.RecordBatch) -> "Vectors":
        """Build from the ``vec_id`` and ``embedding`` columns of a non-empty table or batch."""
        return cls(
            rows["vec_id"].to_numpy(), to_matrix(rows["embedding"]).astype(np.float64)
        )

    def at(self, indices: np.ndarray | slice) -> "Vectors":
        """Select the rows at ``indices``."""
        return Vectors(self.ids[indices], self.matrix[indices])


def top_k_matches(
    queries: Vectors, rows: Vectors, k: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield batches of query indices, row indices and scores for the top ``k`` non-self matches.

    The summation order of a matrix product depends on its shape, so it only selects candidates.
    Final scores use a consistent summation order, so duplicates tie and scores match across trees.
    """
    tolerance = (
        4 * rows.matrix.shape[1] * np.finfo(float).eps * np.abs(rows.matrix).max()
    )
    batch_size = max(_SCORES_PER_BATCH // len(rows.ids), 1)
    kth = min(k + 1, len(rows.ids))
    for start in range(0, len(queries.ids), batch_size):
        batch = queries.at(slice(start, start + batch_size))
        approx_scores = batch.matrix @ rows.matrix.T
        thresholds = np.partition(approx_scores, -kth)[:, -kth] - tolerance * np.abs(
            batch.matrix
        ).sum(axis=1)
        query_idx, row_idx = np.nonzero(approx_scores >= thresholds[:, None])
        is_not_self = batch.ids[query_idx] != rows.ids[row_idx]
        query_idx, row_idx = query_idx[is_not_self], row_idx[is_not_self]

        n_chunks = 1 + len(row_idx) * rows.matrix.shape[1] // _SCORES_PER_BATCH
        chunks = np.array_split(np.arange(len(row_idx)), n_chunks)
        scores = np.concatenate(
            [
                (batch.matrix[query_idx[chunk]] * rows.matrix[row_idx[chunk]]).sum(
                    axis=1
                )
                for chunk in chunks
            ]
        )
        order = np.lexsort((rows.ids[row_idx], -scores, query_idx))
        order = order[np.arange(len(order)) - np.searchsorted(query_idx, query_idx) < k]
        yield start + query_idx[order], row_idx[order], scores[order]
