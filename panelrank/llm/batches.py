"""Helpers for processing text with NumPy and Arrow in Spark tasks, in chunks of a few megabytes."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, struct
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType
from xxhash import xxh3_64_intdigest

from panelrank.llm.corpus import (
    TEXT,
    unique_column_name,
    repartition_small_input,
    sanitized_text,
)

CHUNK_BYTES = 2 << 20

_NUM_CODE_POINTS = 0x110000
_UNKNOWN = -1
_BYTE_PREFIX_MASKS = np.array([256**n_bytes - 1 for n_bytes in range(9)], np.uint64)
_GOLDEN_RATIO = 0x9E3779B97F4A7C15

Columns = Sequence[pa.Array | np.ndarray | list]
T = TypeVar("T")


def annotate(
    docs: DataFrame,
    compute: Callable[[pa.RecordBatch], Columns],
    schema: str,
    extra_cols: Sequence[str] = (),
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``compute`` to each chunk of rows.

    A chunk contains a non-null ``text`` column and ``extra_cols``. Only these are sent to Python.
    """
    output_schema = StructType.fromDDL(schema)
    fields = list(to_arrow_type(output_schema))

    @arrow_udf(output_schema)
    def annotations(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for chunk in split_batches(map(pa.RecordBatch.from_struct_array, batches)):
            columns = zip(compute(chunk), fields, strict=True)
            arrays = [pa.array(values, field.type) for values, field in columns]
            yield pa.StructArray.from_arrays(arrays, fields=fields)

    # Mark the UDF nondeterministic, or a filter on an output column makes Spark evaluate it twice.
    result = annotations.asNondeterministic()(struct(sanitized_text(), *extra_cols))
    temp_col = unique_column_name(docs, "found")
    df = (
        repartition_small_input(docs)
        .withColumn(temp_col, result)
        .drop(*output_schema.names)
    )
    return df.select("*", f"{temp_col}.*").drop(temp_col)


def broadcast(spark: SparkSession, value: T) -> Broadcast[T]:
    """Broadcast a value of bounded size to the executors, including its class definitions."""
    return spark.sparkContext.broadcast(_PickleByValue(value))


class _PickleByValue:
    """Forces cloudpickle; Spark's default broadcast pickling references this package by name."""

    def __init__(self, value: object) -> None:
        self._value = value

    def __reduce__(self) -> tuple:
        return cloudpickle.loads, (cloudpickle.dumps(self._value),)


def split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into chunks of up to roughly ``CHUNK_BYTES`` of text.

    Memory use then depends on that limit or the longest text, rather than on Spark's batch size.
    """
    for batch in batches:
        chunk_ids = (
            offsets_of(pc.binary_length(batch[TEXT]).to_numpy())[:-1] // CHUNK_BYTES
        )
        chunk_starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist()
        for start, stop in pairwise([*chunk_starts, len(batch)]):
            yield batch[start:stop]


def offsets_of(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = offsets_of(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive stop indices of each run of true values."""
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return boundaries[::2], boundaries[1::2]


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to unsigned 64-bit integers."""
    values = (values ^ values >> 30) * 0xBF58476D1CE4E5B9
    values = (values ^ values >> 27) * 0x94D049BB133111EB
    return values ^ values >> 31


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build a list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def list_lengths(lists: pa.ListArray) -> np.ndarray:
    """Return the length of each list."""
    return np.diff(lists.offsets.to_numpy())


def merge_adjacent_lists(lists: pa.ListArray, offsets: np.ndarray) -> pa.ListArray:
    """Concatenate adjacent lists, where group ``i`` is ``lists[offsets[i]:offsets[i + 1]]``."""
    return to_list_array(lists.flatten(), offsets_of(list_lengths(lists))[offsets])


def flatten_strings(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the strings as one flat byte array, along with their offsets."""
    offsets = offsets_of(pc.binary_length(strings).to_numpy())
    if offsets[-1] == 0:
        return np.empty(0, np.uint8), offsets
    strings = strings.cast(pa.binary())
    _, offsets_buffer, data_buffer = strings.buffers()
    start = np.frombuffer(offsets_buffer, np.int32, 1, 4 * strings.offset)[0]
    return np.frombuffer(data_buffer, np.uint8, offsets[-1], start), offsets


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build a binary array from bytes and offsets; the inverse of :func:`flatten_strings`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Lowercase A-Z and split on ASCII whitespace. Return all words and the count per text."""
    trimmed = pc.ascii_trim_whitespace(pc.ascii_lower(texts.cast(pa.string())))
    words = pc.ascii_split_whitespace(pc.if_else(pc.equal(trimmed, ""), None, trimmed))
    return words.flatten(), list_lengths(words)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash of each string.

    Nearly all words fit in 16 bytes. These are read as one or two integers and hashed with
    vectorized operations, which is many times faster than one call per string.
    """
    data, offsets = flatten_strings(strings)
    lengths = np.diff(offsets)
    padded = np.append(data, np.zeros(8, np.uint8))
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=1)

    heads = uint64_view[offsets[:-1]] & _BYTE_PREFIX_MASKS.take(lengths, mode="clip")
    hashes = splitmix64(heads + lengths.view(np.uint64) * _GOLDEN_RATIO)
    tail_idx = np.flatnonzero(lengths > 8)
    tails = uint64_view[offsets[tail_idx] + 8] & _BYTE_PREFIX_MASKS.take(
        lengths[tail_idx] - 8, mode="clip"
    )
    hashes[tail_idx] = splitmix64(hashes[tail_idx] + tails)

    long_idx = tail_idx[lengths[tail_idx] > 16]
    long_strings = strings.take(long_idx).cast(pa.binary()).to_pylist()
    hashes[long_idx] = np.fromiter(map(xxh3_64_intdigest, long_strings), np.uint64)
    return hashes


def to_code_points(text: str) -> np.ndarray:
    """Convert a string to an array of Unicode code points."""
    return np.frombuffer(text.encode("utf-32-le"), np.int32)


class CharacterTable:
    """A lookup table that memoizes a function from characters to non-negative integers."""

    def __init__(self, function: Callable[[str], int]) -> None:
        self._function = function
        self._values = np.full(_NUM_CODE_POINTS, _UNKNOWN, np.int32)

    def __reduce__(self) -> tuple:
        return CharacterTable, (self._function,)

    def __call__(self, code_points: np.ndarray) -> np.ndarray:
        values = self._values.take(code_points)
        uncached = np.unique(code_points[values == _UNKNOWN])
        if len(uncached) == 0:
            return values
        self._values[uncached] = [
            self._function(chr(code_point)) for code_point in uncached
        ]
        return self._values.take(code_points)
