"""Shingling, MinHash signatures and a single-task similarity join over a bounded number of sets."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate

import numpy as np
import pyarrow as pa

from panelrank.llm.batches import (
    hash_strings,
    offsets_of,
    ranges,
    splitmix64,
    split_words,
)

_SHINGLES_PER_BATCH = 1 << 14


@dataclass(frozen=True)
class MinHashSettings:
    """Similarity threshold and search settings for near-duplicate detection.

    Two documents are near-duplicates if their sets of ``shingle_words``-word shingles have a Jaccard
    similarity of at least ``min_percent``. The false negative rate is at most ``miss_probability``
    at that threshold and far lower above it. Each task compares at most two blocks of about
    ``block_shingles`` shingles.
    """

    shingle_words: int = 5
    min_percent: int = 75
    coordinates: int = 64
    miss_probability: float = 1e-6
    block_shingles: int = 1_000_000
    seed: int = 42

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or not 0 < self.min_percent <= 100
            or self.min_matches < 1
        ):
            raise ValueError(f"no signature of this length can find such pairs: {self}")

    @cached_property
    def min_matches(self) -> int:
        """The most matching coordinates that can be required within ``miss_probability``."""
        n, p = self.coordinates, self.min_percent / 100
        binomial_pmf = (math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n))
        return sum(cdf <= self.miss_probability for cdf in accumulate(binomial_pmf))

    @cached_property
    def multipliers(self) -> np.ndarray:
        """One odd multiplier per coordinate, each defining a permutation of the 32-bit integers."""
        rng = np.random.default_rng(self.seed)
        return rng.integers(2**32, size=(self.coordinates, 1), dtype=np.uint32) | 1


def build_shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes.

    A non-empty text with fewer than ``size`` words produces a single shingle.
    """
    words, n_words = split_words(texts)
    distinct = words.dictionary_encode()
    hashes = hash_strings(distinct.dictionary)[distinct.indices.to_numpy()]

    # Zero-pad each text so that shingles do not cross document boundaries.
    starts = offsets_of(n_words + size - 1)
    padded = np.zeros(starts[-1] + size, np.uint64)
    padded[ranges(starts[:-1], n_words)] = hashes
    shingles = np.zeros(starts[-1], np.uint64)
    for shift in range(size):
        shingles = splitmix64(shingles + padded[shift : shift + len(shingles)])

    n_shingles = np.maximum(n_words - size + 1, np.minimum(n_words, 1))
    sorted_shingles = (
        np.sort(shingles[start : start + n]) for start, n in zip(starts, n_shingles)
    )
    return [
        np.concatenate([row[:1], row[1:][row[1:] != row[:-1]]])
        for row in sorted_shingles
    ]


def compute_signatures(
    sets: Sequence[np.ndarray], settings: MinHashSettings
) -> np.ndarray:
    """Compute a MinHash signature per set. Each value encodes a coordinate and its minimum shingle.

    Shingles are ranked by a permutation of their low 32 bits but identified by all 64, so unrelated
    documents do not collide even among billions. The signature of an empty set is meaningless.
    """

    def select_min_shingles(shingles: np.ndarray) -> np.ndarray:
        if len(shingles) > _SHINGLES_PER_BATCH:
            shingles = np.concatenate(
                [select_min_shingles(half) for half in np.array_split(shingles, 2)]
            )
        return shingles[
            (settings.multipliers * shingles.astype(np.uint32)).argmin(axis=1)
        ]

    signatures = np.zeros((len(sets), settings.coordinates), np.uint64)
    for row, shingles in zip(signatures, sets):
        if len(shingles):
            row[:] = select_min_shingles(shingles)
    return (signatures + np.arange(settings.coordinates, dtype=np.uint64)).view(
        np.int64
    )


def cluster_sets(
    sets: Sequence[np.ndarray], n_linked: int, settings: MinHashSettings
) -> np.ndarray:
    """Label the connected components of non-empty sets; the first ``n_linked`` already form one.

    Each set outside the first component searches for matches outside its own. Duplicates merged
    into the first component are skipped, so a component of any size is found in linear time.
    """
    index = _InvertedIndex(compute_signatures(sets, settings))
    exact_sets = _ExactSets(sets)
    labels = np.arange(len(sets))
    labels[:n_linked] = 0
    visited = np.zeros(len(sets), bool)
    for row in range(len(sets)):
        if row and labels[row] == labels[0]:
            continue
        visited[row] = True
        eligible = ~visited & (labels != labels[row])
        if eligible.any():
            candidates = index.colliding(row, eligible, settings.min_matches)
            matches = exact_sets.similar(row, candidates, settings.min_percent)
            labels[np.isin(labels, labels[matches])] = labels[row]
    return labels


class _InvertedIndex:
    """Maps each signature value to a posting list of the rows that contain it."""

    def __init__(self, signatures: np.ndarray) -> None:
        self._postings = signatures
        order = np.argsort(signatures, axis=None)
        sorted_values = signatures.take(order)
        self._rows = order // signatures.shape[1]
        self._starts = np.searchsorted(sorted_values, signatures, "left")
        self._lengths = (
            np.searchsorted(sorted_values, signatures, "right") - self._starts
        )

    def colliding(self, row: int, eligible: np.ndarray, min_matches: int) -> np.ndarray:
        """Return the eligible rows that share at least ``min_matches`` signature values with ``row``.

        Uses prefix filtering: the longest ``min_matches - 1`` posting lists cannot reach the
        threshold alone, so only the shorter lists are merged. The long ones are probed per candidate.
        """
        by_length = np.argsort(self._lengths[row])
        prefix, suffix = np.split(by_length, [len(by_length) - min_matches + 1])
        merged = self._rows[
            ranges(self._starts[row, prefix], self._lengths[row, prefix])
        ]
        counts = np.bincount(merged, minlength=len(eligible))
        candidates = np.flatnonzero(counts * eligible)
        suffix_matches = (
            self._postings[candidates][:, suffix] == self._postings[row, suffix]
        )
        return candidates[
            counts[candidates] + suffix_matches.sum(axis=1) >= min_matches
        ]


class _ExactSets:
    """Full shingle sets, mapped to dense ids for one-to-many comparison through a lookup table."""

    def __init__(self, sets: Sequence[np.ndarray]) -> None:
        self._sizes = np.array([len(shingles) for shingles in sets])
        distinct, dense_ids = np.unique(np.concatenate(sets), return_inverse=True)
        self._sets = np.split(dense_ids, offsets_of(self._sizes)[1:-1])
        self._marks = np.zeros(len(distinct), np.int32)

    def similar(self, row: int, candidates: np.ndarray, min_percent: int) -> np.ndarray:
        """Return the candidates whose Jaccard similarity to ``row`` is at least ``min_percent``."""
        if len(candidates) == 0:
            return candidates
        self._marks[self._sets[row]] = 1
        is_shared = self._marks.take(
            np.concatenate([self._sets[other] for other in candidates])
        )
        self._marks[self._sets[row]] = 0
        intersection_sizes = np.add.reduceat(
            is_shared, offsets_of(self._sizes[candidates])[:-1]
        )
        union_sizes = self._sizes[row] + self._sizes[candidates] - intersection_sizes
        return candidates[100 * intersection_sizes >= min_percent * union_sizes]
