"""Tests for split adjustment and features against hand-computed values."""

import pytest
from pytest import approx

from panelrank.operators import long_horizon, short_horizon
from panelrank.operators.adjustment import (
    with_adjusted_close,
    with_filled_close,
    with_rounded_adjusted_close,
)
from panelrank.operators.bars import deduplicate_by_arrival
from panelrank.operators.securities import (
    build_security_dimension,
    with_security_features,
)
from panelrank.session import create_local_dataframe
from panelrank.sources.market import PRICES, SCHEMAS, STOCK_LIST, MarketTables
from tests.building import NAN, collect_column, make_cross_section, day, history
from tests.comparing import assert_same_rows


@pytest.fixture
def splitting(spark):
    first_df = history(
        spark,
        close_price=[1001.0, 1003.0, None, 252.0, 255.0],
        adjustment_factor=[1.0, 0.25, 1.0, None, 1.0],
    )
    second_df = history(
        spark, 2, close_price=[100.0, 110.0, 121.0], adjustment_factor=[1.0, 0.0, 1.0]
    )
    return first_df.union(second_df)


def collect_by_security(df, column):
    return collect_column(df, column, "securities_code", "trade_date")


def test_null_and_zero_factors_are_treated_as_no_split(splitting):
    bars = short_horizon.with_short_returns(with_adjusted_close(splitting))
    assert collect_by_security(bars, "adjusted_close") == [
        250.25,
        250.75,
        None,
        252,
        255,
        100,
        110,
        121,
    ]
    expected = [None, 0.001998, None, None, 0.011905, None, 0.1, 0.1]
    assert collect_by_security(bars, "ret_1") == approx(expected, abs=1e-6)


def test_rounded_close_uses_raw_adjustment_factors(splitting):
    bars = with_rounded_adjusted_close(splitting)
    assert collect_by_security(bars, "adjusted_close") == [
        250.3,
        250.8,
        250.8,
        250.8,
        255,
        None,
        None,
        121,
    ]
    assert (
        collect_by_security(bars, "is_filled")
        == [False, False, True, True] + [False] * 4
    )


def test_rounding_uses_decimal_representation(spark):
    closes = [0.04999999999999999, 0.05, 0.44999999999999996, 0.45, -0.25, 1.15]
    bars = history(spark, close_price=closes, adjustment_factor=[1.0] * 6)
    rounded = collect_column(with_rounded_adjusted_close(bars), "adjusted_close")
    assert rounded == [None, 0.1, 0.4, 0.5, -0.3, 1.2]


def test_close_is_forward_filled_but_not_backfilled(spark):
    bars = with_filled_close(history(spark, close_price=[None, 5.0, 0.0, None, 6.0]))
    assert collect_column(bars, "filled_close") == [None, 5, 5, 5, 6]
    assert collect_column(bars, "source_date") == [None, day(1), day(1), day(1), day(4)]


def test_return_statistics_exclude_current_bar(spark):
    bars = short_horizon.with_return_statistics(
        history(spark, ret_1=[None, 0.1, -0.1, 0.3, 0.0])
    )
    assert collect_column(bars, "ret_mean_5") == approx([None, None, None, 0, 0.1])
    assert collect_column(bars, "ret_std_5") == approx(
        [None, None, None, 0.141421, 0.2], abs=1e-6
    )


def test_constant_returns_have_zero_stddev(spark):
    bars = short_horizon.with_return_statistics(history(spark, ret_1=[0.1] * 25))
    assert collect_column(bars, "ret_std_20") == [None] * 10 + [0.0] * 15


@pytest.mark.parametrize(("usual", "ratio"), [(10.0, 3.0), (0.0, None)])
def test_volume_ratio_requires_five_prior_volumes(spark, usual, ratio):
    bars = short_horizon.with_volume_ratio(history(spark, volume=[usual] * 5 + [30.0]))
    assert collect_column(bars, "volume_ratio_20") == [None] * 5 + [ratio]


def test_bar_features(spark):
    bars = history(
        spark,
        open_price=[10.0, 0.0, None, 8.0],
        high_price=[12.0] * 4,
        low_price=[7.0] * 4,
        close_price=[10.0, 10.0, 10.0, 0.0],
        expected_dividend=[None, 0.0, 5.0, -1.0],
    ).selectExpr("*", "expected_dividend > 0 AS supervision_flag")
    features_df = short_horizon.with_bar_features(bars)
    assert collect_column(features_df, "high_low_spread") == [0.5, 0.5, 0.5, None]
    assert collect_column(features_df, "close_open_return") == [0, None, None, -1]
    assert collect_column(features_df, "dividend_flag") == [0, 1, 1, 1]
    assert collect_column(features_df, "expected_dividend") == [0, 0, 5, -1]
    assert collect_column(features_df, "supervision_flag") == [0, 0, 1, 0]
    assert collect_column(features_df, "day_of_week") == [0, 1, 2, 3]


def test_long_features_include_current_bar_and_require_full_window(spark):
    bars = (
        history(spark, close_price=[100.0, 110.0, 99.0])
        .transform(long_horizon.with_long_returns, month=2)
        .transform(long_horizon.with_log_volatility, month=2)
        .transform(long_horizon.with_moving_average_gap, month=2)
    )
    assert collect_column(bars, "return_1month") == approx([None, None, -0.01])
    assert collect_column(bars, "volatility_1month") == approx(
        [None, None, 0.141896], abs=1e-6
    )
    assert collect_column(bars, "ma_gap_1month") == approx(
        [None, 1.047619, 0.947368], abs=1e-6
    )
    assert collect_column(bars, "ma_gap_2month") == [None] * 3


def test_volatility_is_zero_after_price_jump_leaves_window(spark):
    bars = long_horizon.with_log_volatility(
        history(spark, close_price=[1e-9] + [297.3] * 62)
    )
    *_, with_jump, without_jump, last = collect_column(bars, "volatility_3month")
    assert with_jump > 1 and without_jump == last == 0


def test_long_returns_optionally_forward_fill_null_closes(spark):
    bars = history(spark, close_price=[None, 10.0, None, 12.0])
    unfilled_df = long_horizon.with_long_returns(bars, month=1)
    filled_df = long_horizon.with_long_returns(bars, month=1, fill_gaps=True)
    assert collect_column(unfilled_df, "return_1month") == [None] * 4
    assert collect_column(filled_df, "return_1month") == approx([None, None, 0, 0.2])


@pytest.mark.parametrize("block_rows", [60, 97])
def test_adjacent_row_features_span_block_boundaries(
    wide_spark, rough_market, block_rows
):
    bars = deduplicate_by_arrival(
        MarketTables(wide_spark, rough_market).read(PRICES)
    ).filter("close_price > 0")
    bars = bars.selectExpr("*", "month(trade_date) AS part")
    blockwise_df = long_horizon.with_adjacent_row_features(bars, ["part"], block_rows)
    expected_df = long_horizon.with_long_features(
        bars, "PARTITION BY part ORDER BY row_seq"
    )
    assert_same_rows(blockwise_df, expected_df)


def test_unlisted_securities_keep_bars_with_null_attributes(spark):
    stock_list_rows = [
        (1, "A", "X", " 050 ", "-", "３", 0.0, NAN, None),
        (2, "B", "X", "1e2", "3.0", "", -1.0, None, True),
    ]
    dimension_df = build_security_dimension(
        create_local_dataframe(spark, stock_list_rows, SCHEMAS[STOCK_LIST])
    )
    bars = with_security_features(make_cross_section(spark, x=[0.0] * 3), dimension_df)
    assert [row[4:] for row in sorted(bars.collect())] == [
        (50.0, None, None, 0.0, None, 0, True),
        (100.0, 3.0, None, None, None, 1, True),
        (None, None, None, None, None, None, False),
    ]
