"""Tests for holdout splits, walk-forward folds, sampling and cohort selection."""

import math
from collections import Counter

import pytest

from panelrank.columns import CODE
from panelrank.operators.bars import collect_distinct_dates
from panelrank.operators.splits import (
    downsample_rows,
    select_narrowest_cohort,
    split_by_hash,
    split_train_holdout,
    walk_forward_folds,
)
from panelrank.queries.training import holdout_split, sample_training_rows
from tests.building import collect_column, make_cross_section, day, history


@pytest.fixture
def panel(spark):
    return spark.range(20_000).selectExpr(
        f"date_add(DATE '{day(0)}', int(id % 100)) AS trade_date",
        "id DIV 100 AS securities_code",
    )


def test_holdout_contains_latest_dates(spark):
    train, holdout = split_train_holdout(history(spark, x=[0.0] * 5), 2)
    assert collect_distinct_dates(train) == [day(0), day(1), day(2)]
    assert collect_distinct_dates(holdout) == [day(3), day(4)]


@pytest.mark.parametrize("holdout_days", [-1, 0, 5, 6])
def test_split_rejects_empty_train_or_holdout(spark, holdout_days):
    with pytest.raises(ValueError, match="holdout"):
        split_train_holdout(history(spark, x=[0.0] * 5), holdout_days)


@pytest.mark.parametrize(
    ("n_dates", "blocks"),
    [(5, []), (6, [(3, 5)]), (8, [(5, 7)]), (10, [(7, 9), (4, 6)])],
)
def test_folds_have_full_validation_windows_and_enough_history(n_dates, blocks):
    folds = walk_forward_folds([day(n) for n in range(n_dates)], 3)
    assert folds == [
        (n, day(start), day(end)) for n, (start, end) in enumerate(blocks, 1)
    ]


@pytest.mark.parametrize(
    ("cap", "size"),
    [
        (None, 20_000),
        (0, 20_000),
        (1, 1),
        (7_777, 7_777),
        (20_000, 20_000),
        (20_001, 20_000),
    ],
)
def test_downsampling_returns_exact_row_count(panel, cap, size):
    sample = downsample_rows(panel, cap).collect()
    assert len(sample) == len(set(sample)) == size


def test_sample_depends_on_seed_but_not_partitioning(panel):
    sample = set(downsample_rows(panel, 500).collect())
    assert set(downsample_rows(panel.repartition(3), 500).collect()) == sample
    assert len(set(downsample_rows(panel, 500, seed=1).collect()) & sample) < 50


def test_hash_split_is_disjoint_and_complete(panel):
    train, holdout = (set(split_df.collect()) for split_df in split_by_hash(panel, 0.1))
    assert len(train | holdout) == len(train) + len(holdout) == 20_000
    assert 1_800 < len(holdout) < 2_200


def test_training_rows_are_sampled_uniformly(spark, small_market):
    split_rows = holdout_split(spark, small_market).collect()
    train = {row[:3] for row in split_rows if row.split_name == "train"}
    sampled_rows = sample_training_rows(spark, small_market).collect()
    assert sorted(row[1:] for row in sampled_rows if row.row_cap == 300_000) == sorted(
        train
    )
    sample = {row[1:] for row in sampled_rows if row.row_cap == 1_000}
    assert len(sample) == 1_000 and sample <= train
    for key_func in (lambda bar: bar[0], lambda bar: bar[0].month, lambda bar: bar[1]):
        observed = Counter(map(key_func, sample))
        expected = {
            key: 1_000 * n / len(train)
            for key, n in Counter(map(key_func, train)).items()
        }
        chi_square = sum(
            (observed[key] - count) ** 2 / count for key, count in expected.items()
        )
        assert abs(chi_square - len(expected)) < 3 * math.sqrt(2 * len(expected))


@pytest.mark.parametrize(("size", "codes"), [(1, [2]), (2, [2, 3]), (1_000, [2, 3])])
def test_cohort_selects_narrowest_ranges_capped_at_half_of_securities(
    spark, size, codes
):
    ranges = make_cross_section(spark, target_range=[0.3, 0.1, 0.2, 0.2, 0.4])
    assert collect_column(select_narrowest_cohort(ranges, size), CODE, CODE) == codes
