"""A minimal acyclic transducer from words to id sequences, stored as one flat array.

Each id is emitted on the earliest arc that determines it. States with identical arcs and outputs
are then merged, so words share suffixes as well as prefixes (Mihov and Maurel,
"Direct Construction of Minimal Acyclic Subsequential Transducers", 2001).
"""

from collections.abc import Mapping, Sequence
from itertools import groupby
from os.path import commonprefix

import numpy as np
import pyarrow as pa

from panelrank.llm.batches import (
    flatten_strings,
    to_list_array,
    offsets_of,
    merge_adjacent_lists,
)

# An arc label is either a byte or the end-of-word marker.
_END = 256
_NUM_LABELS = 257
_ACCEPTING = 0

_Ids = tuple[int, ...]


class Transducer:
    """A word-to-ids lookup, read in place so processes on a host can share one memory-mapped file.

    Array layout: start state, arc count, sorted arc keys (encoding state and label), target
    states, output offsets, and outputs.
    """

    def __init__(self, array: np.ndarray) -> None:
        self.array = array
        self._start, n_arcs = array[:2].tolist()
        sections = np.split(array[2:], [n_arcs, 2 * n_arcs, 3 * n_arcs + 1])
        self._keys, self._targets, offsets, outputs = sections
        self._outputs = to_list_array(outputs, offsets)

    @classmethod
    def open(cls, path: str) -> "Transducer":
        """Memory-map a file containing the raw bytes of :attr:`array`."""
        return cls(np.asarray(np.memmap(path, np.int32, "r")))

    @classmethod
    def compile(cls, lexicon: Mapping[bytes, Sequence[int]]) -> "Transducer":
        """Build the minimal transducer that maps exactly the words in ``lexicon`` to their ids."""
        state_ids: dict[tuple, int] = {(): _ACCEPTING}

        def build_state(words: list[bytes], depth: int) -> tuple[int, _Ids]:
            """Return the state after the words' shared ``depth`` bytes and their common id prefix."""
            arcs = []
            for byte, group in groupby(words, lambda word: word[depth : depth + 1]):
                if byte:
                    arcs.append((byte[0], *build_state(list(group), depth + 1)))
                else:
                    arcs.append((_END, _ACCEPTING, tuple(lexicon[next(group)])))
            prefix = commonprefix([ids for _, _, ids in arcs]) if depth else ()
            state = tuple(
                (label, target, ids[len(prefix) :]) for label, target, ids in arcs
            )
            return state_ids.setdefault(state, len(state_ids)), prefix

        start, _ = build_state(sorted(lexicon), 0)
        keys, targets, offsets, outputs = [], [], [0], []
        for state, state_id in state_ids.items():
            for label, target, ids in sorted(state):
                keys.append(state_id * _NUM_LABELS + label)
                targets.append(target)
                outputs.extend(ids)
                offsets.append(len(outputs))
        return cls(
            np.array([start, len(keys), *keys, *targets, *offsets, *outputs], np.int32)
        )

    @property
    def n_states(self) -> int:
        """The number of states."""
        return self._start + 1

    def look_up(self, words: pa.Array) -> tuple[np.ndarray, pa.ListArray]:
        """Look up a batch of words. Return a mask of those found, and the ids of those words only."""
        data, offsets = flatten_strings(words)
        labels = np.insert(data.astype(np.int32), offsets[1:], _END)
        lengths = np.diff(offsets) + 1
        label_offsets = offsets_of(lengths)

        path = np.full(len(labels), -1)
        positions = label_offsets[:-1]
        states = np.full(len(words), self._start, np.int32)
        while len(positions) and len(self._keys):
            keys = states * _NUM_LABELS + labels[positions]
            arcs = np.searchsorted(self._keys, keys).clip(max=len(self._keys) - 1)
            has_arc = self._keys[arcs] == keys
            path[positions[has_arc]] = arcs[has_arc]
            is_active = has_arc & (labels[positions] != _END)
            positions = positions[is_active] + 1
            states = self._targets[arcs[is_active]]

        in_lexicon = path[label_offsets[1:] - 1] >= 0
        outputs = self._outputs.take(path[np.repeat(in_lexicon, lengths)])
        return in_lexicon, merge_adjacent_lists(
            outputs, offsets_of(lengths[in_lexicon])
        )
