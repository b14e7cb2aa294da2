"""Executor-side aggregations for quantile computation: range histograms and value counts.

A *range* groups the doubles that share the same sign, exponent and leading mantissa bits.
"""

import math
import sys
from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

RANGE_SCHEMA = "feature int, coarse bigint, low double, high double, size bigint"
VALUE_SCHEMA = "feature int, coarse bigint, value double, copies bigint"

# 512 ranges per power of two.
_RANGE_BITS = 21
# Number of Arrow arrays that a task buffers at a time, across all columns.
_MAX_BUFFERED_ARRAYS = 512


def compute_range_ids(values: np.ndarray | Sequence[float]) -> np.ndarray:
    """Return the range ID of each value. 0.0 and -0.0 map to the same ID."""
    return (np.add(values, 0.0).view(np.uint64) >> np.uint64(64 - _RANGE_BITS)).view(
        np.int64
    )


def range_counts(
    batches: Iterable[pa.RecordBatch], n_features: int
) -> Iterator[pa.RecordBatch]:
    """Yield the partial min, max and count per range. A range may appear more than once."""
    for feature, values in _iter_feature_values(batches, range(n_features)):
        values.sort()
        range_ids = compute_range_ids(values)
        starts = np.flatnonzero(np.diff(range_ids, prepend=-1))
        sizes = np.diff(starts, append=len(values))
        bounds = {"low": values[starts], "high": values[starts + sizes - 1]}
        yield _build_record_batch(feature, range_ids[starts], **bounds, size=sizes)


def values_in(
    batches: Iterable[pa.RecordBatch], ranges: Mapping[int, Sequence[int]]
) -> Iterator[pa.RecordBatch]:
    """Yield value counts within the given ranges. Expects one column per feature in ``ranges``."""
    range_mask = np.zeros(1 << _RANGE_BITS, bool)
    for feature, values in _iter_feature_values(batches, list(ranges)):
        range_mask[ranges[feature]] = True
        distinct, counts = np.unique(
            values[range_mask.take(compute_range_ids(values))], return_counts=True
        )
        range_mask[ranges[feature]] = False
        yield _build_record_batch(
            feature, compute_range_ids(distinct), value=distinct, copies=counts
        )


def _iter_feature_values(
    batches: Iterable[pa.RecordBatch], features: Sequence[int]
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each feature's values in bounded chunks, dropping nulls and normalizing -0.0 to 0.0."""
    for chunk in batched(
        batches, math.ceil(_MAX_BUFFERED_ARRAYS / max(len(features), 1))
    ):
        for feature, column in zip(features, pa.Table.from_batches(chunk).columns):
            values = column.to_numpy()
            yield feature, values[~np.isnan(values)] + 0.0


def _build_record_batch(
    feature: int, coarse: np.ndarray, **columns: np.ndarray
) -> pa.RecordBatch:
    features = np.full(len(coarse), feature, np.int32)
    return pa.RecordBatch.from_pydict(
        {"feature": features, "coarse": coarse, **columns}
    )
