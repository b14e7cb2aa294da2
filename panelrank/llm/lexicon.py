"""Tokenize texts into subword ids within a task, using a bounded cache of frequent words."""

from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from panelrank.llm.batches import (
    hash_strings,
    list_lengths,
    to_list_array,
    offsets_of,
    ranges,
    merge_adjacent_lists,
    split_words,
)
from panelrank.llm.pretokens import WordSplitter
from panelrank.llm.terms import ABSENT, KeyTable
from panelrank.llm.vocabulary import Vocabulary


@dataclass(frozen=True)
class SubwordEncoder:
    """Encodes each word, prefixed with a space, as byte-level subwords."""

    vocabulary: Vocabulary
    splitter: WordSplitter = field(default_factory=WordSplitter)

    @property
    def end_id(self) -> int:
        """The end-of-text token id, which is the first id after the vocabulary."""
        return self.vocabulary.size

    def ids_of(self, words: pa.Array) -> pa.ListArray:
        """Return the subword ids of each word."""
        prefixed = pc.binary_join_element_wise(b" ", words.cast(pa.binary()), b"")
        pretokens, offsets = self.splitter.split(prefixed)
        return merge_adjacent_lists(self.vocabulary.merge(pretokens), offsets)


class TokenizedTexts(NamedTuple):
    """Per-text ``subwords`` and ``n_words``, and per-word hashes and counts (0 if not cached)."""

    subwords: pa.ListArray
    n_words: np.ndarray
    hashes: np.ndarray
    counts: np.ndarray


class Lexicon:
    """Cache of word counts and subword ids. Cache misses are encoded on demand to the same ids."""

    def __init__(self, encoder: SubwordEncoder, entries: pa.Table) -> None:
        """Build the cache from ``entries`` with columns ``word`` (a hash), ``count`` and ``ids``."""
        entries = entries.take(np.argsort(entries["word"].to_numpy().view(np.uint64)))
        encodings = entries["ids"].combine_chunks()
        self._speller = encoder
        self._words = KeyTable.of(entries["word"].to_numpy().view(np.uint64))
        self._counts = np.append(entries["count"].to_numpy(), 0)
        self._offsets = encodings.offsets.to_numpy()
        self._ids = (
            encodings.flatten().to_numpy().astype(np.min_scalar_type(encoder.end_id))
        )

    def read(self, texts: pa.Array) -> TokenizedTexts:
        """Split each text on ASCII whitespace, lowercase A-Z, encode it and append the end token."""
        words, n_words = split_words(texts)
        hashes = hash_strings(words)
        indices = self._words.places(hashes)
        misses = np.flatnonzero(indices == ABSENT)
        distinct = words.take(misses).dictionary_encode()
        encoded_misses = self._speller.ids_of(distinct.dictionary).take(
            distinct.indices
        )

        starts = self._offsets.take(indices)
        lengths = self._offsets.take(indices + 1) - starts
        lengths[misses] = list_lengths(encoded_misses)
        starts[misses] = len(self._ids) + offsets_of(lengths[misses])[:-1]
        extra_ids = np.append(encoded_misses.flatten().to_numpy(), self._speller.end_id)
        id_buffer = np.append(self._ids, extra_ids.astype(self._ids.dtype))

        ends = offsets_of(n_words)[1:]
        starts = np.insert(starts, ends, len(id_buffer) - 1)
        lengths = np.insert(lengths, ends, 1)
        text_offsets = offsets_of(lengths)[offsets_of(n_words + 1)]
        subwords = to_list_array(id_buffer.take(ranges(starts, lengths)), text_offsets)
        return TokenizedTexts(subwords, n_words, hashes, self._counts.take(indices))
