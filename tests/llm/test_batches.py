"""Tests for batched string hashing."""

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from panelrank.llm.batches import hash_strings


def hashed(strings: list[bytes]) -> list[int]:
    return hash_strings(pa.array([b"sliced off", *strings], pa.binary())[1:]).tolist()


@settings(deadline=None)
@given(st.lists(st.binary(max_size=24)))
def test_hash_is_independent_of_adjacent_strings(strings):
    assert hashed(strings) == [hashed([string])[0] for string in strings]


def test_hash_depends_on_length_and_every_byte():
    zeros = [bytes(length) for length in range(40)]
    one_bit_set = [
        bytes(before) + b"\x80" + bytes(after)
        for before in range(20)
        for after in range(20)
    ]
    assert len(set(hashed(zeros + one_bit_set))) == len(zeros + one_bit_set)
