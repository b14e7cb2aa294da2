"""Exact quantiles for multiple columns using iterative histogram refinement.

The first pass counts values in narrow log-scale buckets. Cumulative counts identify the few buckets
that contain a quantile, and a second pass materializes their values. Later passes read only those
values and subdivide the buckets until each holds one distinct value, so the input is scanned twice
regardless of its size. Only counts are shuffled, and the result is independent of partitioning.
"""

from collections import Counter, defaultdict
from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, expr, lag, lead

from panelrank.models import tallies
from panelrank.session import create_local_dataframe
from panelrank.storage import intermediate_scope, materialize

# Child buckets per refinement. A bucket with at most this many rows is split by distinct value.
HISTOGRAM_BUCKETS = 4096

_BUCKET_SCHEMA = """span int, coarse bigint, feature int, low double, high double, earlier bigint,
    size bigint, total bigint, below double, above double"""


class Bucket(NamedTuple):
    """A histogram bucket of ``size`` values in ``[low, high]`` for feature index ``feature``.

    ``earlier`` counts how many of the feature's ``total`` values are less than ``low``. ``below``
    and ``above`` are the nearest values outside the bucket, or ``None`` if there are none.
    """

    feature: int
    low: float
    high: float
    earlier: int
    size: int
    total: int
    below: float | None
    above: float | None


def compute_quantiles(
    df: DataFrame,
    features: Sequence[Column],
    n_bins: int,
    n_buckets: int = HISTOGRAM_BUCKETS,
) -> list[Bucket]:
    """Return each feature's values at ranks ``ceil(k * total / n_bins)`` for ``0 < k < n_bins``.

    If a feature has at most ``n_bins`` distinct values, all are returned. The result is sorted,
    with one bucket (``low == high``) per value. Features must be finite doubles; nulls are ignored.
    """
    with intermediate_scope(df.sparkSession):
        return _refined(df, features, n_bins, n_buckets)


def _refined(
    df: DataFrame, features: Sequence[Column], n_bins: int, n_buckets: int
) -> list[Bucket]:
    features_df = df.select(
        *[feature.alias(f"_{i}") for i, feature in enumerate(features)]
    )
    resolved: list[tuple[Bucket, bool]] = []
    bucket_counts: Counter[int] = Counter()
    histogram = _build_coarse_histogram(features_df)
    values_df = None
    while True:
        rows = _filter_candidate_buckets(histogram, n_bins).collect()
        for feature, _, n_children in {
            (row.feature, row.span, row.n_parts) for row in rows
        }:
            bucket_counts[feature] += n_children
        buckets = resolved + [
            (Bucket(*row[: len(Bucket._fields)]), row.has_quantile) for row in rows
        ]
        buckets = [
            (b, has_quantile)
            for b, has_quantile in buckets
            if has_quantile or bucket_counts[b.feature] <= n_bins
        ]
        resolved = [(b, has_quantile) for b, has_quantile in buckets if b.low == b.high]
        unresolved = [b for b, _ in buckets if b.low < b.high]
        if not unresolved:
            return sorted(b for b, _ in resolved)
        bucket_counts.subtract(b.feature for b in unresolved)
        if values_df is None:
            values_df = materialize(_select_bucket_values(features_df, unresolved))
        histogram = _refine_histogram(values_df, unresolved, n_buckets)


def _select_bucket_values(
    features_df: DataFrame, buckets: Sequence[Bucket]
) -> DataFrame:
    """Select values in buckets that each cover a full range, reading only the required columns."""
    ranges = defaultdict(list)
    for bucket, range_id in zip(buckets, _get_range_ids(buckets)):
        ranges[bucket.feature].append(range_id)
    pruned_df = features_df.select(*[f"_{feature}" for feature in ranges])
    return pruned_df.mapInArrow(
        partial(tallies.values_in, ranges=ranges), tallies.VALUE_SCHEMA
    )


def _get_range_ids(buckets: Sequence[Bucket]) -> list[int]:
    return tallies.compute_range_ids([b.low for b in buckets]).tolist()


def _build_coarse_histogram(features_df: DataFrame) -> DataFrame:
    """Build the initial histogram, with one parent bucket covering all values of each feature."""
    count = partial(tallies.range_counts, n_features=len(features_df.columns))
    ranges = features_df.mapInArrow(count, tallies.RANGE_SCHEMA).withColumnRenamed(
        "feature", "span"
    )
    counts_df = ranges.groupBy("span", "coarse").agg(
        expr("min(low) AS low"), expr("max(high) AS high"), expr("sum(size) AS size")
    )
    return counts_df.selectExpr(
        "*",
        "span AS feature",
        "0L AS earlier",
        "sum(size) OVER (PARTITION BY span) AS total",
        "double(NULL) AS below",
        "double(NULL) AS above",
    )


def _refine_histogram(
    values_df: DataFrame, buckets: Sequence[Bucket], n_buckets: int
) -> DataFrame:
    """Subdivide each bucket. Its min and max fall in different children, guaranteeing progress."""
    rows = [
        (i, range_id, *b)
        for i, (b, range_id) in enumerate(zip(buckets, _get_range_ids(buckets)))
    ]
    parents_df = create_local_dataframe(values_df.sparkSession, rows, _BUCKET_SCHEMA)
    bounds_df = parents_df.select("span", "feature", "low", "high", "size", "coarse")
    joined_df = values_df.join(broadcast(bounds_df), ["feature", "coarse"])
    child_key = expr(
        f"IF(size <= {n_buckets}, value, floor((value - low) / (high - low) * {n_buckets}))"
    )
    grouped = joined_df.filter("value BETWEEN low AND high").groupBy("span", child_key)
    counts_df = grouped.agg(
        expr("min(value) AS low"),
        expr("max(value) AS high"),
        expr("sum(copies) AS size"),
    )
    return counts_df.join(broadcast(parents_df.drop("low", "high", "size")), "span")


def _filter_candidate_buckets(histogram: DataFrame, n_bins: int) -> DataFrame:
    """Keep buckets that contain a quantile or whose parent has at most ``n_bins`` children."""
    parent_window = Window.partitionBy("span")
    ordered_window = parent_window.orderBy("low")
    window_cols = {
        "earlier": col("earlier") + F.sum("size").over(ordered_window) - col("size"),
        "below": coalesce(lag("high").over(ordered_window), "below"),
        "above": coalesce(lead("low").over(ordered_window), "above"),
        "n_parts": F.count("*").over(parent_window),
    }
    last_quantile = f"least((earlier + size) * {n_bins} DIV total, {n_bins - 1})"
    return (
        histogram.withColumns(window_cols)
        .withColumn(
            "has_quantile", expr(f"{last_quantile} > earlier * {n_bins} DIV total")
        )
        .filter(f"has_quantile OR n_parts <= {n_bins}")
        .select(*Bucket._fields, "span", "n_parts", "has_quantile")
    )
