"""Term tokenisation and a flat lookup table for term hashes.

A term is a run of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Terms are
compared by a 64-bit hash.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from panelrank.llm.batches import (
    Columns,
    annotate,
    flatten_strings,
    hash_strings,
    to_list_array,
    offsets_of,
    find_true_runs,
    split_words,
    to_binary_array,
)
from panelrank.llm.corpus import TEXT

ABSENT = -1

_SPACE = ord(" ")
_DELIMITER_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else _SPACE for byte in range(256)
)


def term_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all terms in order, and the term count of each text."""
    data, offsets = flatten_strings(texts)
    terms, counts = split_words(
        to_binary_array(_replace_delimiters(data.tobytes()), offsets)
    )
    return hash_strings(terms), counts


def with_terms(df: DataFrame) -> DataFrame:
    """Add ``terms``, the hashes of each text's terms in order."""

    def hash_batch(batch: pa.RecordBatch) -> Columns:
        hashes, lengths = term_hashes(batch[TEXT])
        return [to_list_array(hashes.view(np.int64), offsets_of(lengths))]

    return annotate(df, hash_batch, "terms array<long>")


def term_bounds(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end code point offsets of each term in a UTF-8 text."""
    data = _replace_delimiters(text)
    return find_true_runs(data[data & 0xC0 != 0x80] != _SPACE)


def _replace_delimiters(text: bytes) -> np.ndarray:
    return np.frombuffer(text.translate(_DELIMITER_TABLE), np.uint8)


class KeyTable(NamedTuple):
    """A hash table of sorted, uniformly distributed 64-bit keys, bucketed by their leading bits.

    ``firsts`` holds each bucket's start offset in ``keys``. Both are flat arrays, so the table can
    be broadcast or memory-mapped without conversion.
    """

    keys: np.ndarray
    firsts: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray) -> "KeyTable":
        """Build a table from keys that are already sorted and distinct."""
        bits = max(len(keys).bit_length(), 1)
        bucket_offsets = np.searchsorted(
            keys, np.arange(1 << bits, dtype=np.uint64) << 64 - bits
        )
        return cls(np.append(keys, ~np.uint64(0)), bucket_offsets.astype(np.int32))

    @property
    def size(self) -> int:
        """The number of keys, excluding the sentinel that terminates probing."""
        return len(self.keys) - 1

    def places(self, query_keys: np.ndarray) -> np.ndarray:
        """Return the index of each query key in the sorted keys, or ``ABSENT`` if not found."""
        buckets = query_keys >> 65 - len(self.firsts).bit_length()
        slots = self.firsts.take(buckets.view(np.int64)).astype(np.intp)
        pending = np.flatnonzero(self.keys.take(slots) < query_keys)
        while len(pending):
            slots[pending] += 1
            pending = pending[self.keys.take(slots[pending]) < query_keys[pending]]
        return np.where(
            (self.keys.take(slots) == query_keys) & (slots < self.size), slots, ABSENT
        )
