"""A byte-level BPE vocabulary that encodes words as token ids and decodes ids to text."""

import heapq
import json
import os
from functools import cached_property
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa

from panelrank.llm.batches import (
    flatten_strings,
    list_lengths,
    to_list_array,
    offsets_of,
    to_binary_array,
)

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
SHORT_WORD_BYTES = 64

_NO_MERGE = 2**30


def read_tokenizer(path: str | None = None) -> str:
    """Read a ``tokenizers`` file as text. Defaults to the 50k vocabulary in ``$TOKENIZER_DIR``."""
    if path is None:
        if "TOKENIZER_DIR" not in os.environ:
            raise ValueError("give the path of a tokenizer file, or set TOKENIZER_DIR")
        path = os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    return Path(path).read_text(encoding="utf-8")


class Vocabulary:
    """Tokens and ranked merges parsed from a plain byte-level BPE ``tokenizers`` file."""

    def __init__(self, description: str) -> None:
        config = json.loads(description)
        _require_plain_byte_level(config)
        vocab = config["model"]["vocab"]
        alphabet = _byte_alphabet()
        to_bytes = {ord(character): byte for byte, character in enumerate(alphabet)}

        self.special_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        id_to_bytes = {
            i: token.translate(to_bytes).encode("latin-1") for token, i in vocab.items()
        }
        id_to_bytes |= {i: token.encode() for token, i in self.special_ids.items()}
        self.size = max(id_to_bytes) + 1
        self.tokens = pa.array(
            [id_to_bytes.get(i, b"") for i in range(self.size)], pa.binary()
        )

        merges = [
            m.split(" ") if isinstance(m, str) else m for m in config["model"]["merges"]
        ]
        self._byte_ids = np.array([vocab[character] for character in alphabet])
        self._pairs = pd.Index(
            [vocab[left] * self.size + vocab[right] for left, right in merges]
        )
        self._merged = np.array([vocab[left + right] for left, right in merges])

    def merge(self, words: pa.Array) -> pa.ListArray:
        """Encode non-empty words by repeatedly merging the lowest-ranked pair, leftmost first.

        Short words are vectorized, with one merge per word per iteration. Long words would need
        too many iterations, so each is merged separately using a heap.
        """
        data, offsets = flatten_strings(words)
        lengths = np.diff(offsets)
        is_short = lengths <= SHORT_WORD_BYTES
        word_indices = [np.flatnonzero(~is_short)]
        long_ids = [
            self._merge_long(data[offsets[i] : offsets[i + 1]]) for i in word_indices[0]
        ]
        results = [pa.array(long_ids, pa.list_(pa.int32()))]

        ids = self._byte_ids[data[np.repeat(is_short, lengths)]]
        pending = np.flatnonzero(is_short)
        lengths = lengths[is_short]
        ranks = self._ranks(ids, np.arange(len(ids)))
        while len(pending):
            offsets = offsets_of(lengths)
            ranks[offsets[1:] - 1] = _NO_MERGE
            best = np.minimum.reduceat(ranks << 32 | np.arange(len(ids)), offsets[:-1])
            can_merge = best >> 32 != _NO_MERGE
            positions = best[can_merge] & 0xFFFFFFFF
            ids[positions] = self._merged[ranks[positions]]

            keep_mask = np.repeat(can_merge, lengths)
            word_indices.append(pending[~can_merge])
            results.append(
                to_list_array(
                    ids[~keep_mask].astype(np.int32), offsets_of(lengths[~can_merge])
                )
            )
            keep_mask[positions + 1] = False
            positions -= offsets[:-1][can_merge]
            ids, ranks = ids[keep_mask], ranks[keep_mask]
            pending = pending[can_merge]
            lengths = lengths[can_merge] - 1

            positions += offsets_of(lengths)[:-1]
            changed = np.concatenate([positions - 1, positions])
            ranks[changed] = self._ranks(ids, changed)
        return pa.concat_arrays(results).take(np.argsort(np.concatenate(word_indices)))

    def decode(self, ids: pa.ListArray) -> list[str]:
        """Decode each id list, skipping unknown ids and replacing invalid UTF-8 with U+FFFD."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        valid_ids = pa.array(flat_ids, mask=(flat_ids < 0) | (flat_ids >= self.size))
        data, offsets = flatten_strings(self.tokens.take(valid_ids).fill_null(b""))
        texts = to_binary_array(data, offsets[offsets_of(list_lengths(ids))])
        return [text.decode(errors="replace") for text in texts.to_pylist()]

    def _ranks(self, ids: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return the merge ranks of the token pairs starting at ``positions``."""
        ranks = self._pairs.get_indexer(
            ids[positions] * self.size + ids.take(positions + 1, mode="clip")
        )
        return np.where(ranks < 0, _NO_MERGE, ranks)

    @cached_property
    def _rank_of_pair(self) -> dict[tuple[int, int], int]:
        return {
            divmod(pair, self.size): rank
            for rank, pair in enumerate(self._pairs.tolist())
        }

    def _merge_long(self, word: np.ndarray) -> list[int]:
        ids = [None, *self._byte_ids[word].tolist(), None]
        prev_pos = list(range(-1, len(ids)))
        next_pos = list(range(1, len(ids)))
        heap: list[tuple[int, int]] = []

        def get_rank(left: int) -> int | None:
            return self._rank_of_pair.get((ids[left], ids[next_pos[left]]))

        def push_candidate(left: int) -> None:
            if (rank := get_rank(left)) is not None:
                heapq.heappush(heap, (rank, left))

        for left in range(1, len(word)):
            push_candidate(left)
        while heap:
            rank, left = heapq.heappop(heap)
            if get_rank(left) == rank:
                right = next_pos[left]
                ids[left], ids[right] = int(self._merged[rank]), None
                next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
                push_candidate(prev_pos[left])
                push_candidate(left)
        return [token for token in ids if token is not None]


def _byte_alphabet() -> list[str]:
    """Return the file's character for each byte: Latin-1 if visible, otherwise U+0100 onwards."""
    invisible = [
        byte
        for byte in range(256)
        if byte <= 0x20 or 0x7F <= byte <= 0xA0 or byte == 0xAD
    ]
    return [
        chr(0x100 + invisible.index(byte) if byte in invisible else byte)
        for byte in range(256)
    ]


def _require_plain_byte_level(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    model_options = (
        "dropout",
        "ignore_merges",
        "continuing_subword_prefix",
        "end_of_word_suffix",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    if (
        (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or config["normalizer"]
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(model.get(option) for option in model_options)
        or any(
            token[option]
            for token in config["added_tokens"]
            for option in token_options
        )
    ):
        raise ValueError(
            "only byte-level BPE without normalisation or other options is supported"
        )
