"""Pre-tokenization for byte-level BPE: split texts into the words within which merges apply.

A word is a run of letters, of numbers or of other symbols, with an optional leading space; an
English contraction; a run of whitespace; or a special token. Boundaries are computed from character
classes for a whole batch at once, which is many times faster than matching a regex word by word.
"""

import re
from collections.abc import Iterable
from itertools import pairwise

import numpy as np
import pyarrow as pa
from tokenizers.pre_tokenizers import ByteLevel

from panelrank.llm.batches import (
    CharacterTable,
    flatten_strings,
    to_code_points,
    to_binary_array,
)

# Suffixes that can follow the apostrophe in a contraction.
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
# One representative of each non-whitespace character class: letters, numbers and other symbols.
_CLASS_MEMBERS = "a1!"
_WHITE_SPACE = len(_CLASS_MEMBERS)


class WordSplitter:
    """Byte-level BPE pre-tokenizer. Each of ``special_tokens`` is kept as a single word."""

    def __init__(self, special_tokens: Iterable[str] = ()) -> None:
        self._special_tokens = sorted(special_tokens, key=len, reverse=True)
        self._classes = CharacterTable(_character_class)

    def split(self, texts: pa.Array) -> tuple[pa.BinaryArray, np.ndarray]:
        """Return a flat array of all words in order, and each text's offsets into that array."""
        data, byte_offsets = flatten_strings(texts)
        batch_text = str(data, "utf-8")
        char_to_byte = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
        text_starts = np.searchsorted(char_to_byte, byte_offsets)
        special_spans = self._special_spans(batch_text, text_starts)

        hard_boundaries = np.zeros(len(batch_text) + 1, bool)
        hard_boundaries[text_starts] = True
        hard_boundaries[[offset for span in special_spans for offset in span]] = True
        boundaries = self._cuts(to_code_points(batch_text), hard_boundaries)
        for start, stop in special_spans:
            boundaries[start + 1 : stop] = False

        word_starts = np.flatnonzero(boundaries)
        words = to_binary_array(data, char_to_byte[word_starts])
        return words, np.searchsorted(word_starts, text_starts)

    def _special_spans(
        self, batch_text: str, text_starts: np.ndarray
    ) -> list[tuple[int, int]]:
        token_patterns = [
            re.escape(token) for token in self._special_tokens if token in batch_text
        ]
        if not token_patterns:
            return []
        pattern = re.compile("|".join(token_patterns))
        text_spans = pairwise(text_starts.tolist())
        return [
            match.span()
            for span in text_spans
            for match in pattern.finditer(batch_text, *span)
        ]

    def _cuts(self, code_points: np.ndarray, hard_boundaries: np.ndarray) -> np.ndarray:
        """Return a boolean mask of word boundaries. No rule applies across ``hard_boundaries``."""
        classes = self._classes(code_points)
        boundaries = hard_boundaries.copy()
        boundaries[1:-1] |= classes[1:] != classes[:-1]

        # Split off the last character of a whitespace run. If it is a space, attach it to the
        # next word.
        is_whitespace = classes == _WHITE_SPACE
        run_ends = np.flatnonzero(
            is_whitespace[:-1] & ~is_whitespace[1:] & ~hard_boundaries[1:-1]
        )
        boundaries[run_ends] = True
        boundaries[run_ends[code_points[run_ends] == ord(" ")] + 1] = False

        apostrophes = np.flatnonzero((code_points == ord("'")) & boundaries[:-1])
        for suffix in _CONTRACTIONS:
            matches = apostrophes
            for offset, letter in enumerate(suffix, 1):
                matches = matches[~hard_boundaries[matches + offset]]
                matches = matches[code_points[matches + offset] == ord(letter)]
            boundaries[matches + 1] = False
            boundaries[matches + 1 + len(suffix)] = True
        return boundaries


def _character_class(character: str) -> int:
    """Classify a character using ``tokenizers``, whose Unicode version may differ from Python's."""
    pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
    class_matches = [
        len(pre_tokenize(member + character)) == 1 for member in _CLASS_MEMBERS
    ]
    return class_matches.index(True) if any(class_matches) else _WHITE_SPACE
