"""Tests for building price bars from raw input rows."""

import pytest

from panelrank.operators.bars import (
    merge_bars_by_security,
    complete,
    collect_distinct_dates,
    deduplicate_by_arrival,
    labelled,
    collect_labelled_dates,
    filter_by_dates,
    trim_history,
    get_served_bars,
    zero_non_finite,
)
from panelrank.session import create_local_dataframe
from panelrank.sources.market import KEY_SCHEMA, PRICES, MarketTables
from tests.building import INF, NAN, collect_column, day, history
from tests.comparing import assert_same_rows

SCHEMA = f"{KEY_SCHEMA}, row_seq bigint, close_price double"


def test_deduplication_keeps_first_row_even_if_its_values_are_invalid(spark):
    rows = [
        (day(0), 1, 9, 10.0),
        (day(0), 1, 4, NAN),
        (day(1), 1, 5, -INF),
        (day(2), 1, 6, 3.0),
    ]
    bars = deduplicate_by_arrival(create_local_dataframe(spark, rows, SCHEMA))
    assert collect_column(bars, "close_price") == [None, None, 3.0]


def test_first_source_takes_precedence_regardless_of_row_seq(either_spark):
    feed = create_local_dataframe(
        either_spark, [(day(0), 1, 90, 10.0), (day(1), 1, 91, None)], SCHEMA
    )
    supplement = create_local_dataframe(
        either_spark, [(day(n), 1, n, 11.0) for n in range(3)], SCHEMA
    )
    assert collect_column(merge_bars_by_security(feed, supplement), "close_price") == [
        10.0,
        None,
        11.0,
    ]


@pytest.mark.parametrize("hot_rows", [1, 300, 10**6])
def test_merged_bars_are_independent_of_hot_key_threshold(
    wide_spark, rough_market, hot_rows
):
    prices = MarketTables(wide_spark, rough_market).read(PRICES)
    expected = deduplicate_by_arrival(prices)
    assert_same_rows(
        merge_bars_by_security(prices, hot_rows=hot_rows).select(expected.columns),
        expected,
    )


def test_late_rows_are_not_served_even_with_lower_row_seq(spark):
    rows = [
        (day(0), 1, 1, 10.0, day(1)),
        (day(0), 1, 2, 11.0, day(0)),
        (day(0), 2, 3, 1.0, day(2)),
    ]
    feed = create_local_dataframe(spark, rows, f"{SCHEMA}, delivery_date date")
    assert collect_column(get_served_bars(feed), "close_price") == [11.0]


def test_complete_bars_require_only_prices_volume_and_label(spark):
    bars = history(
        spark,
        open_price=[1.0, None, 1.0, 1.0],
        high_price=[1.0] * 4,
        low_price=[1.0] * 4,
        close_price=[0.0] * 4,
        volume=[0.0, 1.0, None, 1.0],
        target_return=[0.0, 0.1, 0.1, None],
        adjustment_factor=[None] * 4,
    )
    assert collect_distinct_dates(complete(bars)) == [day(0)]
    assert collect_distinct_dates(labelled(bars)) == [day(0), day(1), day(2)]


def test_replaces_null_and_non_finite_values_with_zero(spark):
    bars = zero_non_finite(history(spark, x=[NAN, INF, -INF, None, -2.0]), ["x"])
    assert collect_column(bars, "x") == [0, 0, 0, 0, -2]


@pytest.mark.parametrize("days", [[], [1], [0, 2]])
def test_filters_rows_by_date(spark, days):
    dates = [day(n) for n in days]
    assert (
        collect_distinct_dates(
            filter_by_dates(history(spark, x=[1.0, 2.0, 3.0]), dates)
        )
        == dates
    )


def test_labelled_dates_ignore_labels_on_duplicate_rows(spark):
    rows = [
        (day(0), 1, 1, 0.1),
        (day(1), 1, 2, None),
        (day(1), 1, 3, 0.1),
        (day(2), 1, 4, NAN),
        (day(2), 2, 5, 0.0),
        (day(3), 1, 6, INF),
    ]
    prices = create_local_dataframe(
        spark, rows, f"{KEY_SCHEMA}, row_seq bigint, target_return double"
    )
    assert collect_labelled_dates(prices) == [day(0), day(2)]


def test_trim_history_extends_lookback_only_where_required(wide_spark):
    days_by_code = {1: range(12), 2: [0, 1, 9, 9, 9, 11], 3: range(12), 4: [0, 1]}
    rows = [
        (day(n), code, 0, 1.0)
        for code, offsets in days_by_code.items()
        for n in offsets
    ]
    lookbacks = create_local_dataframe(
        wide_spark, [(1, 2), (2, 2), (3, 99)], "securities_code bigint, n_bars int"
    )
    trimmed = trim_history(
        create_local_dataframe(wide_spark, rows, SCHEMA),
        day(10),
        lookbacks,
        usual_need=2,
    )
    assert sorted(trimmed.collect()) == sorted(
        r for r in rows if r[1] in (2, 3) or r[0] >= day(6)
    )
