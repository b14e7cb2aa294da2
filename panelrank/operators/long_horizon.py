"""One-, two- and three-month features of the unadjusted close, used by the serving model.

By default, features are computed over each security's history. Pass a SQL window specification as
``sequence`` to compute them over any other bounded sequence of bars.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, try_divide

from panelrank.columns import CLOSE, KEY, SEQ, TRADE_VALUES
from panelrank.functions.numeric import simple_return
from panelrank.operators.adjustment import forward_fill
from panelrank.operators.bars import (
    DATE_DESC_WINDOW,
    DATE_ASC_WINDOW,
    nullify_non_finite,
    zero_non_finite,
)
from panelrank.operators.groups import number_rows
from panelrank.operators.rolling import RollingSpec, with_rolling

MONTHS = (1, 2, 3)
BARS_PER_MONTH = 20
LONG_LOOKBACK = max(MONTHS) * BARS_PER_MONTH

LONG_RETURNS = tuple(f"return_{months}month" for months in MONTHS)
VOLATILITIES = tuple(f"volatility_{months}month" for months in MONTHS)
MOVING_AVERAGE_GAPS = tuple(f"ma_gap_{months}month" for months in MONTHS)
LONG_FEATURES = (*LONG_RETURNS, *VOLATILITIES, *MOVING_AVERAGE_GAPS)
SERVING_FEATURES = (*TRADE_VALUES, *LONG_FEATURES)

_MOVING_AVERAGES = tuple(f"_average_{months}month" for months in MONTHS)


def with_long_returns(
    bars: DataFrame,
    sequence: str = DATE_ASC_WINDOW,
    month: int = BARS_PER_MONTH,
    fill_gaps: bool = False,
) -> DataFrame:
    """Add ``return_*``. If ``fill_gaps`` is set, missing closes are forward-filled first."""
    close = forward_fill(CLOSE, sequence) if fill_gaps else col(CLOSE)
    return_exprs = _return_columns("_close", sequence, month)
    with_returns = (
        bars.withColumn("_close", close).withColumns(return_exprs).drop("_close")
    )
    return nullify_non_finite(with_returns, return_exprs)


def with_log_volatility(
    bars: DataFrame, sequence: str = DATE_ASC_WINDOW, month: int = BARS_PER_MONTH
) -> DataFrame:
    """Add ``volatility_*``, the sample standard deviation of log returns over a full window."""
    log_returns = bars.withColumn("_change", _log_return(sequence))
    return with_rolling(log_returns, _volatility_specs(month), sequence).drop("_change")


def with_moving_average_gap(
    bars: DataFrame, sequence: str = DATE_ASC_WINDOW, month: int = BARS_PER_MONTH
) -> DataFrame:
    """Add ``ma_gap_*``, the ratio of the close to its moving average over a full window."""
    with_gaps = _with_moving_average_gaps(
        with_rolling(bars, _moving_average_specs(month), sequence)
    )
    return nullify_non_finite(with_gaps, MOVING_AVERAGE_GAPS)


def with_long_features(bars: DataFrame, sequence: str = DATE_ASC_WINDOW) -> DataFrame:
    """Add all nine features using shared window passes, filling undefined values with 0."""
    bars_per_month = BARS_PER_MONTH
    return (
        bars.withColumns(
            _return_columns(CLOSE, sequence, bars_per_month)
            | {"_change": _log_return(sequence)}
        )
        .transform(
            with_rolling,
            _volatility_specs(bars_per_month) | _moving_average_specs(bars_per_month),
            sequence,
        )
        .transform(_with_moving_average_gaps)
        .drop("_change")
        .transform(zero_non_finite, LONG_FEATURES)
    )


def with_adjacent_row_features(
    bars: DataFrame, by: Sequence[str] = (), block_size: int = 4096
) -> DataFrame:
    """Add the nine features in source row order, without partitioning by security.

    Adjacent rows usually belong to different securities, so use this only for models trained that
    way. Windows run over the whole table, or each group of ``by``, in ``row_seq`` order. Rows are
    split into overlapping blocks, each prefixed with a copy of its lookback rows, so that blocks
    can be computed independently.
    """
    if block_size < LONG_LOOKBACK:
        raise ValueError(f"a block needs at least {LONG_LOOKBACK} rows")
    primary_block = f"_position DIV {block_size}"
    last_block = f"(_position + {LONG_LOOKBACK}) DIV {block_size}"
    blocks = number_rows(bars, by, [SEQ], "_position").withColumn(
        "_block", expr(f"explode(sequence({primary_block}, {last_block}))")
    )
    block_window = f"PARTITION BY {', '.join([*by, '_block'])} ORDER BY _position"
    with_features = with_long_features(blocks, block_window)
    return with_features.filter(f"_block = {primary_block}").drop("_position", "_block")


def recent_closes(bars: DataFrame) -> DataFrame:
    """Keep each security's last ``LONG_LOOKBACK`` closes, which later bars' features depend on."""
    numbered = bars.selectExpr(
        *KEY, CLOSE, f"row_number() OVER ({DATE_DESC_WINDOW}) AS _age"
    )
    return numbered.filter(f"_age <= {LONG_LOOKBACK}").drop("_age")


def _return_columns(close_col: str, sequence: str, month: int) -> dict[str, Column]:
    return {
        name: simple_return(
            close_col, f"lag({close_col}, {months * month}) OVER ({sequence})"
        )
        for name, months in zip(LONG_RETURNS, MONTHS)
    }


def _log_return(sequence: str) -> Column:
    return expr(f"ln({CLOSE}) - ln(lag({CLOSE}) OVER ({sequence}))")


def _volatility_specs(month: int) -> dict[str, RollingSpec]:
    window_sizes = (months * month for months in MONTHS)
    return {
        name: RollingSpec("std", "_change", size, size)
        for name, size in zip(VOLATILITIES, window_sizes)
    }


def _moving_average_specs(month: int) -> dict[str, RollingSpec]:
    window_sizes = (months * month for months in MONTHS)
    return {
        name: RollingSpec("mean", CLOSE, size, size)
        for name, size in zip(_MOVING_AVERAGES, window_sizes)
    }


def _with_moving_average_gaps(bars: DataFrame) -> DataFrame:
    gap_exprs = {
        name: try_divide(CLOSE, avg_col)
        for name, avg_col in zip(MOVING_AVERAGE_GAPS, _MOVING_AVERAGES)
    }
    return bars.withColumns(gap_exprs).drop(*_MOVING_AVERAGES)
