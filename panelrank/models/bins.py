"""Quantile binning of features for tree models, with an extra bin for missing values.

MLlib trees do not support missing values. A dedicated bin keeps them distinct from every number,
so that a halted, new or unlisted security does not look like an average one.

MLlib derives split candidates for a numeric input from a sample of the rows, but uses all declared
values of a nominal input. So only bins that are virtually certain to be sampled share a numeric
*slot* of the feature vector. Each binary flag, and each boundary of a rare bin (missing or not),
gets its own nominal slot. This makes split candidates independent of sampling at any dataset size.
"""

import math
import threading
from bisect import bisect_right
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml.feature import Bucketizer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit

from panelrank.functions.numeric import finite_or_null
from panelrank.models.quantiles import Bucket, compute_quantiles

VECTOR = "_features"

# MLlib's ``maxBins``. MLlib samples ``maxBins ** 2`` rows to find split candidates.
LEARNER_BINS = 320
# A bin with this fraction of the rows averages 30 sampled rows and is missed once in 10 ** 13 fits.
_SURE_SHARE = 30 / LEARNER_BINS**2


class Slot(NamedTuple):
    """An element of the feature vector, whose value increments at each bin index in ``starts``.

    A slot with one boundary is nominal (0 or 1). Other slots start at 1, because MLlib only
    estimates whether zeros are present. ``median_bin`` is the bin of the feature's median row.
    """

    feature: str
    starts: list[int]
    median_bin: int

    @property
    def is_nominal(self) -> bool:
        """Whether the slot is declared as a binary nominal attribute."""
        return len(self.starts) == 1

    def value_in(self, bin_index: int) -> float:
        """Return the slot's value for rows in the given bin."""
        return float(bisect_right(self.starts, bin_index) + (not self.is_nominal))


@dataclass(frozen=True)
class FeatureBins:
    """The bin edges of each feature, in feature order, and the corresponding vector slots."""

    edges: dict[str, list[float]]
    slots: list[Slot]

    @classmethod
    def of(cls, df: DataFrame, features: Sequence[str], max_bins: int) -> "FeatureBins":
        """Fit at most ``max_bins`` bins per feature on all rows, including the missing-value bin.

        Edges are midpoints between adjacent values: either all of them or those at exact quantiles.
        """
        n_rows, edges, slots = df.count(), {}, []
        buckets = compute_quantiles(
            df, list(map(feature_value, features)), max_bins - 1
        )
        for feature_index, name in enumerate(features):
            feature_buckets = [
                bucket for bucket in buckets if bucket.feature == feature_index
            ]
            n_values = feature_buckets[0].total if feature_buckets else 0
            counts_below = dict(sorted(map(_adjacent_edge, feature_buckets))) or {
                0.0: 0
            }
            edges[name] = list(counts_below)
            slots += _build_slots(name, [0, *counts_below.values(), n_values], n_rows)
        return cls(edges, slots)

    def with_vector(self, df: DataFrame, extra_sizes: Sequence[int] = ()) -> DataFrame:
        """Add a vector column of slot values, with ML attribute metadata marking nominal slots.

        ``extra_sizes`` lists the cardinalities of additional nominal slots, which are set to 0.
        """
        self._require_features(df)
        nan = lit(math.nan)
        feature_exprs = [coalesce(feature_value(name), nan) for name in self.edges]
        input_cols = {f"_number_{i}": expr for i, expr in enumerate(feature_exprs)}
        bin_cols = [f"_bin_{i}" for i in range(len(feature_exprs))]
        bucketizer = Bucketizer(
            splitsArray=[
                [-math.inf, *edges, math.inf] for edges in self.edges.values()
            ],
            inputCols=list(input_cols),
            outputCols=bin_cols,
            handleInvalid="keep",
        )
        values_sql = ", ".join(
            [*map(self._value, self.slots), *["0D"] * len(extra_sizes)]
        )
        vector = array_to_vector(F.expr(f"CAST(array({values_sql}) AS array<double>)"))
        binned_df = bucketizer.transform(df.drop(VECTOR).withColumns(input_cols))
        vector_with_metadata = vector.alias(
            VECTOR, metadata=self._attributes(extra_sizes)
        )
        return binned_df.select("*", vector_with_metadata).drop(*input_cols, *bin_cols)

    def with_values(self, df: DataFrame) -> DataFrame:
        """Add a vector column of raw feature values, encoding missing values as infinity."""
        self._require_features(df)
        value_exprs = []
        for name, edges in self.edges.items():
            raw_sql = value_sql = _as_double(name)
            if 0.0 in edges:
                # Binning puts -0.0 below an edge at 0.0, but comparisons treat the two as equal.
                value_sql = f"IF({raw_sql} = 0 AND pow({raw_sql}, -1) < 0, -4.9E-324D, {raw_sql})"
            value_exprs.append(
                f"IF(abs({raw_sql}) < double('inf'), {value_sql}, double('inf'))"
            )
        return df.withColumn(
            VECTOR, array_to_vector(F.expr(f"array({', '.join(value_exprs)})"))
        )

    def threshold(self, slot: int, level: int) -> tuple[int, float]:
        """Map a slot and level to a :meth:`with_values` index and an inclusive upper threshold."""
        feature, starts, _ = self.slots[slot]
        edge = [*self.edges[feature], math.inf][starts[level] - 1]
        return list(self.edges).index(feature), math.nextafter(edge, -math.inf)

    def _require_features(self, df: DataFrame) -> None:
        missing = [feature for feature in self.edges if feature not in df.columns]
        if missing:
            raise ValueError(
                f"the rows lack features of the model: {', '.join(missing)}"
            )

    def _value(self, slot: Slot) -> str:
        literals = [
            f"{slot.value_in(i)}D" for i in range(len(self.edges[slot.feature]) + 2)
        ]
        return f"array({', '.join(literals)})[int(_bin_{list(self.edges).index(slot.feature)})]"

    def _attributes(self, extra_sizes: Sequence[int]) -> dict:
        """Build the column metadata that tells MLlib whether each slot is numeric or nominal."""
        sizes = [2 if slot.is_nominal else None for slot in self.slots] + list(
            extra_sizes
        )
        slots_by_type = {
            "numeric": [{"idx": i} for i, size in enumerate(sizes) if not size],
            "nominal": [
                {"idx": i, "num_vals": size} for i, size in enumerate(sizes) if size
            ],
        }
        attributes = {
            attr_type: slots for attr_type, slots in slots_by_type.items() if slots
        }
        return {"ml_attr": {"attrs": attributes, "num_attrs": len(sizes)}}


class SharedBins:
    """A thread-safe cache of bins, so that fits with the same input compute them only once."""

    def __init__(self) -> None:
        self._found: list[tuple[DataFrame, tuple, FeatureBins]] = []
        self._finding = threading.Lock()

    def of(self, df: DataFrame, features: Sequence[str], max_bins: int) -> FeatureBins:
        """Return the cached bins, calling :meth:`FeatureBins.of` on a cache miss."""
        params = tuple(features), max_bins
        with self._finding:
            for cached_df, cached_params, bins in self._found:
                if cached_params == params and cached_df.sameSemantics(df):
                    return bins
            bins = FeatureBins.of(df, features, max_bins)
            self._found.append((df, params, bins))
            return bins


def feature_value(name: str) -> Column:
    """Cast a numeric column to a finite double or NULL, escaping special characters in its name."""
    return finite_or_null(_as_double(name))


def _as_double(name: str) -> str:
    return f"double(`{name.replace('`', '``')}`)"


def _adjacent_edge(value: Bucket) -> tuple[float, int]:
    """Return the edge above a value (below it for the maximum) and the row count below that edge."""
    neighbour = value.below if value.above is None else value.above
    edge = 0.0 if neighbour is None else value.low / 2 + neighbour / 2
    return edge, value.earlier + value.size * (value.low < edge)


def _build_slots(
    feature: str, counts_below: Sequence[int], n_rows: int
) -> Iterator[Slot]:
    """Yield slots for all boundaries between non-empty bins, given the row count below each bin."""
    median_bin = bisect_right(counts_below, (n_rows - 1) // 2) - 1
    frequent_starts = []
    rare_starts = []
    level_offset = 0
    for start, n_below in enumerate(counts_below[1:], 1):
        if not counts_below[start - 1] < n_below < n_rows:
            continue
        if n_below == counts_below[-1]:
            # Values above the training range must not be treated as missing.
            start = len(counts_below) - 1
        if min(n_below - level_offset, n_rows - n_below) >= _SURE_SHARE * n_rows:
            frequent_starts.append(start)
            level_offset = n_below
        else:
            rare_starts.append([start])
    for starts in filter(None, [frequent_starts, *rare_starts]):
        yield Slot(feature, starts, median_bin)
