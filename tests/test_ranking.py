"""Tests for daily ranking, ranking validation and portfolio construction."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from pytest import approx

from panelrank.columns import KEY, RANK
from panelrank.functions.statistics import pearson, rmse
from panelrank.operators.portfolio import (
    daily_spreads,
    select_portfolio_legs,
    summarise_spreads,
)
from panelrank.operators.ranking import (
    neutralise,
    rank_by_blend,
    rank_by_score,
    rank_by_score_and_arrival,
)
from panelrank.operators.validation import (
    InvalidRankingError,
    compute_ranking_checks,
    require_valid,
)
from panelrank.plans.backtests import summarise_by_month
from panelrank.session import create_local_dataframe
from tests.building import INF, NAN, collect_column, make_cross_section, history

FEW_EXAMPLES = settings(max_examples=8, deadline=None, database=None, derandomize=True)


def compute_spreads(df, order_by="row_seq", **options) -> list:
    legs = select_portfolio_legs(df, order_by, **options)
    return collect_column(daily_spreads(legs), "spread_return", "trade_date")


def test_ties_are_broken_by_code_or_arrival_order(either_spark):
    scores = make_cross_section(either_spark, codes=[3, 1, 2], score=[0.5, 0.5, 0.9])
    assert collect_column(rank_by_score(scores), "securities_code", RANK) == [2, 1, 3]
    assert collect_column(
        rank_by_score_and_arrival(scores), "securities_code", RANK
    ) == [2, 3, 1]


def test_non_finite_scores_rank_last(either_spark):
    scores = make_cross_section(either_spark, score=[NAN, INF, None, -INF, -5.0])
    assert collect_column(rank_by_score(scores), RANK) == [1, 2, 3, 4, 0]


@FEW_EXAMPLES
@given(st.lists(st.none() | st.floats(), min_size=1, max_size=30), st.integers(1, 5))
def test_ranks_form_a_permutation_independent_of_partitioning(
    spark, scores, n_partitions
):
    df = make_cross_section(spark, score=scores)
    ranks = collect_column(rank_by_score(df), RANK)
    assert sorted(ranks) == list(range(len(scores)))
    assert collect_column(rank_by_score(df.repartition(n_partitions)), RANK) == ranks


def test_neutralise_replaces_cohort_scores_with_overall_median(either_spark):
    scores = make_cross_section(either_spark, score=[1.0, 2.0, 4.0, 9.0, None, None])
    cohort = create_local_dataframe(
        either_spark, [(1,), (4,), (5,), (77,)], "securities_code bigint"
    )
    assert collect_column(neutralise(scores, cohort), "neutral_score") == [
        3,
        2,
        4,
        3,
        3,
        None,
    ]


def test_floating_point_rounding_breaks_blend_ties(spark):
    ranks = make_cross_section(
        spark, model_rank=[9.0, 2.0, None], rule_rank=[0.0, 13.0, None]
    )
    assert collect_column(rank_by_blend(ranks), "securities_code", RANK) == [2, 1, 3]


@pytest.mark.parametrize(
    ("ranks", "is_unique", "is_zero_based"),
    [
        ([2, 0, 1], True, True),
        ([0, 0, 2], False, False),
        ([1, 2, 3], True, False),
        ([0, 1, 3], True, False),
        ([0, None, None], True, False),
        ([], True, True),
    ],
)
def test_ranking_checks(spark, ranks, is_unique, is_zero_based):
    checks = compute_ranking_checks(
        make_cross_section(spark, rank_no=ranks).select(*KEY, RANK)
    )
    actual = checks.select(
        "n_rows", "rank_unique_per_date", "rank_zero_based_per_date"
    ).first()
    assert actual == (len(ranks), is_unique, is_zero_based)
    if is_zero_based:
        require_valid(checks)
    else:
        with pytest.raises(
            InvalidRankingError, match="'rank_zero_based_per_date': False"
        ):
            require_valid(checks)


@pytest.mark.parametrize("columns", [(RANK, *KEY), (*KEY, RANK, "row_seq"), KEY])
def test_ranking_schema_requires_exactly_three_columns_in_order(spark, columns):
    with pytest.raises(InvalidRankingError, match="columns"):
        compute_ranking_checks(make_cross_section(spark, rank_no=[0]).select(*columns))


def test_middle_row_is_excluded_from_both_legs(spark):
    df = make_cross_section(spark, target_return=[0.04, 0.01, None, -0.01, -0.03])
    assert compute_spreads(df) == approx([0.106667], abs=1e-6)
    assert compute_spreads(df, size=1) == approx([0.07])
    assert compute_spreads(df, weight_ratio=1) == approx([0.09])


def test_spreads_for_small_cross_sections(spark):
    labels = [[0.02, -0.01], [0.02], [0.02, None]]
    first, second, third = (
        make_cross_section(spark, on=n, target_return=y) for n, y in enumerate(labels)
    )
    assert compute_spreads(first.union(second).union(third)) == approx([0.03, None])


@pytest.mark.parametrize("size", [200, 600])
def test_leg_size_is_capped_for_large_cross_sections(either_spark, size):
    labels = [((n * 37) % 101) / 1000 for n in range(1_500)]
    weights = [2 - position / (size - 1) for position in range(size)]
    expected = (
        sum(w * (labels[n] - labels[-1 - n]) for n, w in enumerate(weights)) / 1.5
    )
    df = make_cross_section(either_spark, target_return=labels)
    assert compute_spreads(df, size=size) == approx([expected])


@FEW_EXAMPLES
@given(st.lists(st.floats(-1, 1), min_size=2, max_size=30))
def test_reversing_ranking_negates_spread(spark, labels):
    df = make_cross_section(spark, target_return=labels)
    assert compute_spreads(df, "-row_seq", size=5) == approx(
        [-compute_spreads(df, size=5)[0]]
    )


@pytest.mark.parametrize(
    ("series", "sharpe"),
    [([0.08, 0.03, None], 2.2), ([0.1] * 23, None), ([0.5], None), ([], None)],
)
def test_sharpe_ratio(spark, series, sharpe):
    assert summarise_spreads(
        history(spark, spread_return=series)
    ).first().sharpe == approx(sharpe)


def test_monthly_summary_of_empty_series_includes_overall_period(spark):
    summary = summarise_by_month(history(spark, spread_return=[]))
    assert summary.collect() == [("all", 0, None, None, None)]


def test_rmse_and_correlation_ignore_pairs_with_nulls(spark):
    df = history(spark, y=[1.0, 2.0, 3.0, 9.0, None], p=[1.0, 3.0, 2.0, None, 9.0])
    metrics = df.withColumn("flat", lit(0.1)).agg(
        rmse("y", "p"), pearson("y", "p"), pearson("y", "flat")
    )
    assert list(metrics.first()) == approx([0.816497, 0.5, None], abs=1e-6)
