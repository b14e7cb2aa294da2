"""Split text into passages for deduplication, with their digests and original offsets."""

import re
import unicodedata
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from xxhash import xxh3_128_digest

from panelrank.llm.batches import (
    CharacterTable,
    to_code_points,
    offsets_of,
    find_true_runs,
    splitmix64,
)

LINE = r"\n"
PARAGRAPH = r"\n(?:[^\S\n]*\n)+"

Span = tuple[int, int]


@dataclass(frozen=True)
class PassageSettings:
    """Configuration for duplicate passage detection.

    A unit ends with a match of ``separator``. Units shorter than ``min_words`` words may repeat by
    chance or convention, so they are not removed on their own. A duplicate passage of at least
    ``window_words`` words is removed regardless of unit boundaries; ``None`` compares whole units
    only.
    """

    separator: str = LINE
    min_words: int = 20
    window_words: int | None = 50

    def __post_init__(self) -> None:
        if self.min_words < 1 or (
            self.window_words is not None and self.window_words < 2
        ):
            raise ValueError(
                f"a unit needs one word at least, and a window two: {self}"
            )


def _normalise_character(character: str) -> int:
    return (
        ord(character.lower()[0]) if unicodedata.category(character)[0] in "LMN" else 0
    )


_NORMALISATION_TABLE = CharacterTable(_normalise_character)


class Passages:
    """A text represented as word hashes. Words are lowercased runs of letters, marks and numbers."""

    def __init__(self, text: str, settings: PassageSettings) -> None:
        self._settings = settings
        code_points = _NORMALISATION_TABLE(to_code_points(text))
        self._starts, self._stops = find_true_runs(code_points != 0)
        char_indices = np.flatnonzero(code_points)
        lengths = self._stops - self._starts
        packed_chars = (
            char_indices - np.repeat(self._starts, lengths)
        ) << 21 | code_points[char_indices]
        self._words = np.add.reduceat(
            splitmix64(packed_chars.view(np.uint64)), offsets_of(lengths)[:-1]
        )

        separators = [match.span() for match in re.finditer(settings.separator, text)]
        self._bounds = [0, *(stop for _, stop in separators), len(text)]
        self._content_ends = np.array([*(start for start, _ in separators), len(text)])
        self._first_words = np.searchsorted(self._starts, self._bounds)

    def units(self) -> list[tuple[int, int, bytes | None, list[int]]]:
        """Return the span, digest (``None`` if too short) and anchors of each unit with words."""
        ngram_hashes, min_hashes = self._anchors()
        # The anchor changes when a smaller hash enters the window or the current anchor leaves it.
        anchor_changed = np.ones(len(min_hashes), bool)
        anchor_changed[1:] = (min_hashes[1:] != min_hashes[:-1]) | (
            ngram_hashes[: len(min_hashes)] == min_hashes
        )[:-1]
        ngram_indices = np.flatnonzero(anchor_changed)[:, None] + np.arange(
            len(ngram_hashes) - len(min_hashes) + 1
        )
        anchor_indices = ngram_indices[:, 0] + ngram_hashes[ngram_indices].argmin(
            axis=1
        )
        anchors = ngram_hashes[anchor_indices].tolist()
        anchor_offsets = np.searchsorted(anchor_indices, self._first_words)

        units = []
        for i in np.flatnonzero(np.diff(self._first_words)).tolist():
            words = self._words[self._first_words[i] : self._first_words[i + 1]]
            digest = (
                xxh3_128_digest(words)
                if len(words) >= self._settings.min_words
                else None
            )
            unit_anchors = anchors[anchor_offsets[i] : anchor_offsets[i + 1]]
            units.append((self._bounds[i], self._bounds[i + 1], digest, unit_anchors))
        return units

    def windows(self, anchors: list[int]) -> tuple[np.ndarray, ...]:
        """Find the windows whose anchor is in ``anchors``, regardless of unit boundaries.

        Returns each window's starting word index, the two parts of its 96-bit digest, and whether
        it duplicates an earlier window in the result.
        """
        window_size, (_, window_anchors) = self._settings.window_words, self._anchors()
        window_starts = np.flatnonzero(np.isin(window_anchors, anchors)).astype(
            np.int32
        )

        digests = _sliding_reduce(_combine_hashes, self._words, window_size)[
            window_starts
        ].view(np.int64)
        is_duplicate = np.ones(len(window_starts), bool)
        is_duplicate[np.unique(digests, return_index=True)[1]] = False
        return (
            window_starts,
            digests,
            window_anchors[window_starts].astype(np.int32),
            is_duplicate,
        )

    def spans_of(self, window_starts: list[int]) -> list[Span]:
        """Return the windows' text spans, with trailing punctuation and spaces in the same unit."""
        coverage_deltas = np.zeros(len(self._words) + 1, int)
        coverage_deltas[window_starts] += 1
        coverage_deltas[np.add(window_starts, self._settings.window_words)] -= 1
        run_starts, run_stops = find_true_runs(coverage_deltas.cumsum() > 0)
        last_units = np.searchsorted(self._first_words, run_stops - 1, "right") - 1
        next_starts = np.append(self._starts, self._bounds[-1])[run_stops]
        stops = np.minimum(next_starts, self._content_ends[last_units])
        return list(zip(self._starts[run_starts].tolist(), stops.tolist()))

    def _anchors(self) -> tuple[np.ndarray, np.ndarray]:
        """Return all half-window n-gram hashes, and each window's minimum hash (its *anchor*).

        Equal windows have equal anchors, and adjacent windows usually share an anchor (Schleimer,
        Wilkerson and Aiken, "Winnowing", 2003).
        """
        window_size = self._settings.window_words
        if window_size is None or len(self._words) < window_size:
            return np.empty(0, np.int64), np.empty(0, np.int64)
        ngram_hashes = _sliding_reduce(
            _combine_hashes, self._words, window_size // 2 + 1
        ).view(np.int64)
        return ngram_hashes, _sliding_reduce(
            np.minimum, ngram_hashes, window_size - window_size // 2
        )


def _combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return splitmix64(3 * left + right)


def _sliding_reduce(
    combine: Callable, values: np.ndarray, window_size: int
) -> np.ndarray:
    """Reduce each sliding window of ``window_size`` values, doubling the width at each step."""
    width = 1
    while width < window_size:
        step = min(width, window_size - width)
        values = combine(values[:-step], values[step:])
        width = width + step
    return values


def remove_spans(text: str, spans: list[Span]) -> tuple[str, list[Span]]:
    """Return the text without ``spans``, and the spans sorted and merged if they touch or overlap."""
    segments, merged_spans, cursor = [], [], 0
    for start, stop in sorted(spans):
        if merged_spans and start <= cursor:
            start = merged_spans.pop()[0]
        else:
            segments.append(text[cursor:start])
        cursor = max(cursor, stop)
        merged_spans.append((start, cursor))
    return "".join(segments) + text[cursor:], merged_spans
