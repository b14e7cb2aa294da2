"""Store blocks as raw array files in a directory mounted on every executor.

Spark resends a cached block to the Python worker for every job, which takes longer than building
its histograms. Instead, Spark caches only a block's file paths, and tasks memory-map the files.
Files are immutable once written, so task retries and speculative execution are safe.
"""

import os
import sys
import uuid
from collections.abc import Iterable, Iterator
from itertools import islice

import numpy as np
from pyspark import cloudpickle

from panelrank.models.blocks import Block

# Ship this module with task closures so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# An array's path, dtype and shape.
_ArrayFile = tuple[str, str, tuple[int, ...]]

# TCP delays a task's input by 40 ms unless it fills a few segments.
_PADDING_BYTES = 1 << 18
# The same delay affects the end of a result that spans more than one segment.
_PROMPT_BYTES = 30_000


def written(blocks: Iterable[Block], folder: str) -> Iterator:
    """Write blocks to ``folder``, skipping file-backed arrays, and yield the records to cache."""
    os.makedirs(folder, exist_ok=True)
    yield bytes(_PADDING_BYTES)
    for *arrays, sums in blocks:
        yield [
            None if a is None else _write_array(np.asarray(a), folder) for a in arrays
        ], sums


def mapped(cached: Iterable) -> Iterator[Block]:
    """Memory-map the blocks saved by :func:`written`. Their arrays are read-only."""
    for files, sums in islice(cached, 1, None):
        yield *[file and _memmap_array(*file) for file in files], sums


def handed_over(sums: np.ndarray, folder: str) -> np.ndarray | _ArrayFile:
    """Return a task's sums inline if the array is small, or spill it to a file in ``folder``."""
    return sums if sums.nbytes <= _PROMPT_BYTES else _write_array(sums, folder)


def received(result: np.ndarray | _ArrayFile) -> np.ndarray:
    """Return the sums from a :func:`handed_over` result, reading them from disk if spilled."""
    if isinstance(result, np.ndarray):
        return result
    path, dtype, shape = result
    return np.fromfile(path, dtype).reshape(shape)


def _write_array(array: np.ndarray, folder: str) -> _ArrayFile:
    if isinstance(array.base, np.memmap):
        path = array.base.filename
    else:
        array.tofile(path := f"{folder}/{uuid.uuid4().hex}")
    return path, array.dtype.str, array.shape


def _memmap_array(path: str, dtype: str, shape: tuple[int, ...]) -> np.ndarray:
    return np.asarray(np.memmap(path, dtype, "r", shape=shape))
