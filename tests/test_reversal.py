"""Tests for the reversal rule, using hand-computed cases and a day-by-day Python reference."""

import random
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql.functions import col, lit
from pytest import approx

from panelrank.operators.ranking import rank_by_rule
from panelrank.operators.reversal import (
    _with_lookback_bars,
    select_lowest_scoring_quotes,
    prune_rule_history,
    with_restated_rule_score,
    with_rule_score,
)
from panelrank.plans.ensemble import with_served_rule_score
from panelrank.session import create_local_dataframe
from panelrank.sources.market import KEY_SCHEMA
from tests.building import collect_column, day, history

SCHEMA = f"{KEY_SCHEMA}, close_price double, adjustment_factor double, expected_dividend double"
N_DAYS = 25


@pytest.fixture(scope="module")
def histories() -> dict[int, list[tuple]]:
    """Generate (close, factor) series with nulls, unusual splits and prices that round to 0."""
    rng = random.Random(3)
    closes = (None, 0.0, 0.02, 0.07, 0.45, 1.5, 33.0, 250.25, 1001.0, -4.0)
    factors = (
        *[1.0] * 25,
        None,
        None,
        0.0,
        0.001,
        0.1,
        1 / 3,
        1 / 1.1,
        0.5,
        3.0,
        100.0,
        -1.0,
    )
    return {
        code: [(rng.choice(closes), rng.choice(factors)) for _ in range(N_DAYS)]
        for code in range(300)
    }


def expected_last_return(bars: list[tuple]) -> float:
    """Restate prices as of the last bar and compute its return from the previous nonzero price."""
    cum_factor, prices = 1.0, []
    for close, factor in reversed(bars):
        cum_factor *= 1.0 if factor is None else factor
        unrounded = Decimal(
            0 if close is None or factor is None else repr(close * cum_factor)
        )
        prices.append(float(unrounded.scaleb(1).to_integral(ROUND_HALF_UP).scaleb(-1)))
    previous_price = next(filter(None, prices[1:]), None)
    return prices[0] / previous_price - 1 if prices[0] and previous_price else 0.0


def histories_to_dataframe(spark, histories):
    rows = [
        (day(n), c, *bar, None)
        for c, bars in histories.items()
        for n, bar in enumerate(bars)
    ]
    return create_local_dataframe(spark, rows, SCHEMA)


def assert_point_in_time_returns(scored_df, histories, first_day=0):
    actual = {
        (r.securities_code, r.trade_date): r.return_1day for r in scored_df.collect()
    }
    assert actual == {
        (code, day(n)): expected_last_return(bars[: n + 1])
        for code, bars in histories.items()
        for n in range(first_day, N_DAYS)
    }


def test_later_stock_split_changes_only_restated_return(spark):
    bars = history(
        spark,
        close_price=[101.0, 102.0, 104.0],
        adjustment_factor=[1.0, 1.0, 0.25],
        expected_dividend=[None] * 3,
    )
    assert collect_column(with_rule_score(bars), "return_1day")[1] == 102 / 101 - 1
    assert (
        collect_column(with_restated_rule_score(bars), "return_1day")[1]
        == 25.5 / 25.3 - 1
    )


def test_point_in_time_returns_match_daily_recomputation(spark, histories):
    assert_point_in_time_returns(
        with_rule_score(histories_to_dataframe(spark, histories)), histories
    )


@pytest.mark.parametrize("first_day", [5, 18])
def test_pruning_history_preserves_later_returns(spark, histories, first_day):
    bars = histories_to_dataframe(spark, histories)
    is_past = col("trade_date") < day(first_day)
    scored_df = with_served_rule_score(
        bars.filter(~is_past), prune_rule_history(bars.filter(is_past))
    )
    assert_point_in_time_returns(scored_df, histories, first_day)


def test_rising_price_history_is_pruned_to_one_bar(spark):
    bars = history(
        spark, close_price=[1.0, 2.0, 2.0, 3.0, None], adjustment_factor=[1.0] * 5
    )
    assert collect_column(prune_rule_history(bars), "trade_date") == [day(3)]


def test_lookback_array_is_populated_only_for_bars_that_need_it(spark):
    factors = [1.0] * 2_999 + [0.5]
    bars = history(spark, close_price=[0.08] * 3_000, adjustment_factor=factors)
    lookback_df = _with_lookback_bars(bars, "adjustment_factor", lit(True)).filter(
        "size(_older) > 0"
    )
    assert collect_column(lookback_df, "trade_date") == [day(2_999)]


def test_dividend_payers_rank_last(spark):
    quotes = [(95.0, None), (102.0, 0.0), (90.0, 5.0), (100.0, -1.0)]
    rows = [(day(0), code, 100.0, 1.0, None) for code in range(4)]
    rows += [
        (day(1), code, close, 1.0, dividend)
        for code, (close, dividend) in enumerate(quotes)
    ]
    ranked_df = rank_by_rule(
        with_rule_score(create_local_dataframe(spark, rows, SCHEMA))
    )
    assert collect_column(ranked_df, "dividend_indicator")[4:] == [0, 0, 1, -1]
    assert collect_column(ranked_df, "rule_score")[4:] == approx(
        [-0.05, 0.02, 99.9, -100]
    )
    assert collect_column(ranked_df, "rule_rank")[4:] == [1, 2, 3, 0]


def test_each_quote_is_scored_with_its_own_adjustment_factor(either_spark):
    past_bars = [
        (day(n), 1, close, 1.0, None) for n, close in enumerate([4000.0, 20.0, 10.0])
    ]
    quotes = [(10.0, 1.0, 1), (100.0, 0.001, 2), (100.0, 0.001, 2), (100.0, 0.001, 3)]
    feed = create_local_dataframe(
        either_spark,
        [
            (day(3), 1, close, factor, None, seq, day(3))
            for close, factor, seq in quotes
        ],
        f"{SCHEMA}, row_seq bigint, delivery_date date",
    )
    (lowest,) = select_lowest_scoring_quotes(
        create_local_dataframe(either_spark, past_bars, SCHEMA), feed
    ).collect()
    assert (lowest.row_seq, lowest.n_quotes, lowest.rule_score) == (2, 3, 0.1 / 4.0 - 1)
