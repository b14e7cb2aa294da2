"""Split bars into training and validation sets by date, by security or at random."""

import datetime
from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import cume_dist, expr

from panelrank.columns import CODE, DATE, KEY, LABEL, SPLIT
from panelrank.operators.bars import complete, collect_distinct_dates
from panelrank.operators.groups import top_n_per_group

HOLDOUT_DAYS = 60
COHORT_SIZE = 1000
SEED = 42

_HASH_BUCKET_BITS = 8


class Fold(NamedTuple):
    """A range of validation dates; all earlier dates are training data."""

    number: int
    start: datetime.date
    end: datetime.date


def with_holdout_split(
    labelled_df: DataFrame,
    holdout_days: int = HOLDOUT_DAYS,
    dates: Sequence[datetime.date] | None = None,
) -> DataFrame:
    """Add ``split_name``: holdout for the last ``holdout_days`` distinct dates, otherwise train.

    Pass the sorted distinct ``dates`` to avoid an extra scan to collect them.
    """
    if dates is None:
        dates = collect_distinct_dates(labelled_df)
    if not 1 <= holdout_days < len(dates):
        raise ValueError(
            f"the holdout needs at least 1 date and fewer than the {len(dates)} labelled dates, "
            f"not {holdout_days}"
        )
    split_col = expr(f"IF({DATE} >= DATE '{dates[-holdout_days]}', 'holdout', 'train')")
    return labelled_df.withColumn(SPLIT, split_col)


def split_train_holdout(
    labelled_df: DataFrame, holdout_days: int = HOLDOUT_DAYS
) -> tuple[DataFrame, DataFrame]:
    """Return the train and holdout sets assigned by :func:`with_holdout_split`."""
    split_df = with_holdout_split(labelled_df, holdout_days)
    train, holdout = (
        split_df.filter(f"{SPLIT} = '{name}'") for name in ("train", "holdout")
    )
    return train.drop(SPLIT), holdout.drop(SPLIT)


def walk_forward_folds(
    dates: Sequence[datetime.date], fold_days: int = HOLDOUT_DAYS
) -> list[Fold]:
    """Split sorted dates into full folds, newest first, each preceded by ``fold_days`` or more."""
    starts = range(len(dates) - fold_days, fold_days - 1, -fold_days)
    return [
        Fold(n, dates[start], dates[start + fold_days - 1])
        for n, start in enumerate(starts, 1)
    ]


def split_by_hash(
    bars: DataFrame, fraction: float, seed: int = SEED
) -> tuple[DataFrame, DataFrame]:
    """Randomly sample about ``fraction`` of the bars and return ``(remainder, sample)``.

    Sampling hashes the seed and the key, so it is independent of row order and partitioning.
    """
    is_sampled = (
        f"{_sampling_hash_sql(seed, 'aside')} < {int((fraction - 0.5) * 2**64)}"
    )
    return bars.filter(f"NOT {is_sampled}"), bars.filter(is_sampled)


def downsample_rows(
    bars: DataFrame, max_rows: int | None, seed: int = SEED
) -> DataFrame:
    """Sample exactly ``max_rows`` bars uniformly without replacement. ``None`` or 0 keeps all.

    The bars with the lowest hashes are selected. A histogram of the hashes identifies the buckets
    that are fully included, so only the boundary bucket needs sorting.
    """
    if not max_rows:
        return bars
    if max_rows < 0:
        raise ValueError(f"the row cap cannot be negative: {max_rows}")
    hash_sql = _sampling_hash_sql(seed, "cap")
    bucket_sql = f"shiftright({hash_sql}, {64 - _HASH_BUCKET_BITS})"
    histogram = sorted(bars.groupBy(expr(bucket_sql)).count().collect())
    for (boundary, count), total in zip(
        histogram, accumulate(count for _, count in histogram)
    ):
        if total > max_rows:
            candidates = bars.filter(f"{bucket_sql} = {boundary}")
            order_by = [expr(hash_sql), *KEY]
            boundary_sample = top_n_per_group(
                candidates, [], order_by, max_rows - (total - count), "_position"
            )
            return bars.filter(f"{bucket_sql} < {boundary}").unionByName(
                boundary_sample.drop("_position")
            )
    return bars


def compute_label_ranges(bars: DataFrame) -> DataFrame:
    """Compute the count and label range of each security's complete bars."""
    return (
        complete(bars)
        .groupBy(CODE)
        .agg(
            expr("count(*) AS n_bars"),
            expr(f"max({LABEL}) - min({LABEL}) AS target_range"),
        )
    )


def select_narrowest_cohort(ranges: DataFrame, size: int = COHORT_SIZE) -> DataFrame:
    """Return the ``size`` codes with the narrowest label range, capped at half of all securities.

    This is computed as the first half of the top ``2 * size``. The final limit drops no rows; it
    gives Spark an upper bound on the cohort size, which enables broadcast joins.
    """
    return (
        top_n_per_group(ranges, [], ["target_range", CODE], 2 * size, "_position")
        .withColumn("_share", cume_dist().over(Window.orderBy("_position")))
        .filter("_share <= 0.5")
        .select(CODE)
        .limit(size)
    )


def with_cohort(df: DataFrame, train_cohort: DataFrame) -> DataFrame:
    """Add ``cohort``: train for the securities in ``train_cohort``, valid for all others."""
    members = train_cohort.selectExpr(CODE, "'train' AS cohort")
    return df.join(members, CODE, "left").fillna({"cohort": "valid"})


def _sampling_hash_sql(seed: int, salt: str) -> str:
    """Build SQL for a per-bar hash that is uniform over all bigints and independent across salts."""
    return f"xxhash64({seed}L, '{salt}', {DATE}, {CODE})"
