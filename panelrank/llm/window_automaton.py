"""An Aho-Corasick automaton over all word windows (n-grams) of a set of texts, in flat arrays.

The alphabet is word ids. Windows overlap, so a plain trie would need about ten states per word.
Instead, a state is identified by its *start*, the offset at which its word sequence first occurs in
the texts, and its *depth*. The default transition is then the next word in the texts, and only
branching transitions, at most one per start, are stored in a table. A state's failure link drops
its first word, and the remaining suffix occurs at the next offset. The structure takes about 50
bytes per word and is read in place, so processes on a host share one memory-mapped file.
"""

import math
from typing import NamedTuple

import numpy as np

from panelrank.llm.batches import offsets_of, ranges, splitmix64
from panelrank.llm.terms import ABSENT, KeyTable

# Sentinel placed before, between and after the texts. It never matches a scanned word.
_END = -2
# A scan is vectorized by splitting the input into lanes of this many words.
_LANE_WORDS = 64
# The dtypes of the automaton's arrays, in field order.
_DTYPES = ("i8", "u8", "i4", "i4", "i4", "u8", "i4", "i4", "i4", "u2", "i8", "i4", "i8")


class Matches(NamedTuple):
    """The exclusive end offset, word count and window index of each match."""

    stops: np.ndarray
    sizes: np.ndarray
    windows: np.ndarray


class WindowAutomaton(NamedTuple):
    """Matches every window of a set of items. An item shorter than the window size is one window."""

    # Minimum and maximum window size, in words.
    size_range: np.ndarray
    # A KeyTable of word hashes, whose indices are the word ids, and each word's first offset.
    word_keys: np.ndarray
    word_firsts: np.ndarray
    word_starts: np.ndarray
    # Concatenated word ids of all items.
    words: np.ndarray
    # A KeyTable of branching transitions, and the start of each target state.
    branch_keys: np.ndarray
    branch_firsts: np.ndarray
    branch_starts: np.ndarray
    # For each start, an earlier start with the longest common prefix, and that prefix's length.
    earlier: np.ndarray
    shared: np.ndarray
    # Sorted accepting states (complete windows), and the ids of the items containing each.
    accepting: np.ndarray
    owner_offsets: np.ndarray
    owners: np.ndarray

    @classmethod
    def compile(
        cls,
        hashes: np.ndarray,
        lengths: np.ndarray,
        item_ids: np.ma.MaskedArray,
        window_size: int,
    ) -> "WindowAutomaton":
        """Build the trie breadth-first from the items' word hashes, lengths and ids."""
        vocabulary, first_indices, ids = np.unique(
            hashes, return_index=True, return_inverse=True
        )
        words = np.insert(ids.astype(np.int32), offsets_of(lengths), _END)
        starts = np.flatnonzero(words != _END)
        item_starts = offsets_of(lengths + 1)[:-1] + 1
        word_starts = starts[first_indices]
        sizes = np.minimum(lengths, window_size)
        earlier_starts = np.arange(len(words), dtype=np.int32)
        prefix_lengths = np.zeros(len(words), np.uint16)

        state_starts = word_starts[ids]
        empty = np.empty(0, np.int64)
        branches = [(empty, empty)]
        windows = [(empty, empty)]
        for depth in range(1, sizes.max(initial=0) + 1):
            if depth > 1:
                can_extend = words[starts + depth - 1] != _END
                starts = starts[can_extend]
                state_starts = state_starts[can_extend]
                keys = _transition_keys(
                    state_starts, depth - 1, words[starts + depth - 1], window_size
                )
                keys, key_indices, inverse = np.unique(
                    keys, return_index=True, return_inverse=True
                )
                is_branch = starts[key_indices] != state_starts[key_indices]
                branches.append((keys[is_branch], starts[key_indices[is_branch]]))
                state_starts = starts[key_indices][inverse]
            is_repeat = state_starts != starts
            earlier_starts[starts[is_repeat]], prefix_lengths[starts[is_repeat]] = (
                state_starts[is_repeat],
                depth,
            )

            items = np.flatnonzero(sizes == depth)
            counts = lengths[items] - depth + 1
            window_starts = state_starts[
                np.searchsorted(starts, ranges(item_starts[items], counts))
            ]
            windows.append(
                (_states(window_starts, depth, window_size), np.repeat(items, counts))
            )

        keys, targets = map(np.concatenate, zip(*branches))
        keys = splitmix64(keys.view(np.uint64))
        return cls(
            np.array([sizes[sizes > 0].min(initial=window_size), window_size]),
            *KeyTable.of(vocabulary),
            word_starts,
            words,
            *KeyTable.of(np.sort(keys)),
            np.append(targets[np.argsort(keys)], 0),
            earlier_starts,
            prefix_lengths,
            *_index_items_by_state(*map(np.concatenate, zip(*windows)), item_ids),
        )

    def to_bytes(self) -> bytes:
        """Serialize as a header of array lengths, then each array padded to an 8-byte boundary."""
        parts = [np.array([len(array) for array in self], np.int64).data]
        for array, dtype in zip(self, _DTYPES, strict=True):
            parts.append(np.ascontiguousarray(array, dtype).data)
            parts.append(bytes(-parts[-1].nbytes % 8))
        return b"".join(parts)

    @classmethod
    def open(cls, path: str) -> "WindowAutomaton":
        """Memory-map a file containing the output of :meth:`to_bytes`."""
        buffer = np.memmap(path, mode="r")
        arrays = []
        offset = 8 * len(_DTYPES)
        for length, dtype in zip(
            np.frombuffer(buffer, np.int64, len(_DTYPES)).tolist(), _DTYPES
        ):
            arrays.append(np.frombuffer(buffer, dtype, length, offset))
            offset += 8 * math.ceil(arrays[-1].nbytes / 8)
        return cls(*arrays)

    def scan(self, hashes: np.ndarray, lengths: np.ndarray) -> Matches:
        """Find all matching windows in a batch of texts, given their word hashes and word counts."""
        min_size, window_size = self.size_range.tolist()
        ids = KeyTable(self.word_keys, self.word_firsts).places(hashes)
        starts, depths = self._run(np.insert(ids, offsets_of(lengths)[:-1], ABSENT))

        positions = np.flatnonzero(depths >= min_size)
        starts = starts[positions]
        depths = depths[positions]
        stops = positions + 1 - np.searchsorted(offsets_of(lengths + 1), positions)
        matches = [Matches(positions[:0], positions[:0], positions[:0])]
        while len(stops):
            states = _states(starts, depths, window_size)
            indices = np.searchsorted(self.accepting, states)
            is_match = self.accepting.take(indices, mode="clip") == states
            matches.append(
                Matches(stops[is_match], depths[is_match], indices[is_match])
            )
            # A short item may also end here, as a suffix of a longer match.
            above_min = depths > min_size
            stops, (starts, depths) = stops[above_min], self._fail(
                starts[above_min], depths[above_min]
            )
        return Matches(*map(np.concatenate, zip(*matches)))

    def owners_of(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids of the items containing each window, and the item count per window."""
        offsets = self.owner_offsets[windows]
        counts = self.owner_offsets[windows + 1] - offsets
        return self.owners[ranges(offsets, counts)], counts

    def _run(self, ids: np.ndarray) -> np.ndarray:
        """Return the state (start and depth) after each word.

        Depth never exceeds the window size, so a lane that starts a window early is in the
        correct state by the time it reaches its own words.
        """
        overlap = int(self.size_range[1]) - 1
        padded = np.pad(ids, (overlap, -len(ids) % _LANE_WORDS), constant_values=ABSENT)
        n_lanes = math.ceil(len(ids) / _LANE_WORDS)
        states = [np.zeros((2, n_lanes), np.int64)]
        for step in range(overlap + _LANE_WORDS):
            states.append(
                self._next(*states[-1], padded[step::_LANE_WORDS][:n_lanes].copy())
            )
        return np.stack(states[-_LANE_WORDS:], axis=2).reshape(2, -1)[:, : len(ids)]

    def _next(
        self, starts: np.ndarray, depths: np.ndarray, ids: np.ndarray
    ) -> np.ndarray:
        """Advance each lane by one word, following failure links until a transition exists.

        The root has a transition for every word in the vocabulary.
        """
        window_size = self.size_range[1]
        branches = KeyTable(self.branch_keys, self.branch_firsts)
        next_states = np.zeros((2, len(ids)), np.int64)
        lanes = np.flatnonzero(ids != ABSENT)
        next_states[0, lanes], next_states[1, lanes] = self.word_starts[ids[lanes]], 1
        lanes = lanes[depths[lanes] > 0]
        starts, depths = starts[lanes], depths[lanes]
        while len(lanes):
            keys = _transition_keys(starts, depths, ids[lanes], window_size)
            targets = self.branch_starts[
                branches.places(splitmix64(keys.view(np.uint64)))
            ]
            use_default = (depths < window_size) & (
                self.words[starts + depths] == ids[lanes]
            )
            targets[use_default] = starts[use_default]
            matched = targets > 0
            next_states[0, lanes[matched]], next_states[1, lanes[matched]] = (
                targets[matched],
                depths[matched] + 1,
            )
            can_retry = ~matched & (depths > 1)
            lanes, (starts, depths) = lanes[can_retry], self._fail(
                starts[can_retry], depths[can_retry]
            )
        return next_states

    def _fail(
        self, starts: np.ndarray, depths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        starts, depths = starts + 1, depths - 1
        while (is_repeat := self.shared[starts] >= depths).any():
            starts[is_repeat] = self.earlier[starts[is_repeat]]
        return starts, depths


def _states(
    starts: np.ndarray, depths: np.ndarray | int, window_size: int
) -> np.ndarray:
    return starts * (window_size + 1) + depths


def _transition_keys(
    starts: np.ndarray, depths: np.ndarray | int, ids: np.ndarray, window_size: int
) -> np.ndarray:
    return _states(starts, depths, window_size) << 28 | ids


def _index_items_by_state(
    states: np.ndarray, items: np.ndarray, item_ids: np.ma.MaskedArray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    accepting = np.unique(states)
    order = np.argsort(states)
    order = order[~np.ma.getmaskarray(item_ids)[items[order]]]
    offsets = np.append(np.searchsorted(states[order], accepting), len(order))
    return accepting, offsets, item_ids.data[items[order]]
