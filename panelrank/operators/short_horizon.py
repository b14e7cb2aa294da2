"""Short-horizon features from a security's current bar and its last month of bars.

Windows count bars, not calendar days. Like the split adjustment, they are ordered by descending
date, so the pipeline shares one shuffle and one sort. Earlier bars are thus the *following* rows.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, try_divide

from panelrank.columns import DATE, DIVIDEND
from panelrank.functions.numeric import finite_or_null, simple_return
from panelrank.operators.bars import DATE_DESC_WINDOW, nullify_non_finite
from panelrank.operators.rolling import RollingSpec, with_rolling

RETURN_SPANS = (1, 2, 5, 10, 20)
# Maps each window length in bars to the minimum number of non-null daily returns.
STATISTIC_SPANS = {5: 2, 10: 5, 20: 10}
VOLUME_SPAN = 20
VOLUME_MIN_VALUES = 5
# Number of earlier bars the features depend on. A window's oldest return needs one extra close.
SHORT_LOOKBACK = max(*RETURN_SPANS, max(STATISTIC_SPANS) + 1, VOLUME_SPAN)


def with_short_returns(
    bars: DataFrame, spans: Sequence[int] = RETURN_SPANS
) -> DataFrame:
    """Add ``ret_k``, the return of ``adjusted_close`` over k bars. Gaps are not filled."""
    return_cols = {
        f"ret_{span}": simple_return(
            "adjusted_close", f"lead(adjusted_close, {span}) OVER ({DATE_DESC_WINDOW})"
        )
        for span in spans
    }
    return nullify_non_finite(bars.withColumns(return_cols), return_cols)


def with_return_statistics(
    bars: DataFrame, spans: Mapping[int, int] = STATISTIC_SPANS
) -> DataFrame:
    """Add ``ret_mean_k`` and ``ret_std_k`` (sample stddev) of ``ret_1`` over the previous k bars."""
    return _with_lagged_statistics(bars, _return_statistic_specs(spans))


def with_volume_ratio(
    bars: DataFrame, span: int = VOLUME_SPAN, min_values: int = VOLUME_MIN_VALUES
) -> DataFrame:
    """Add ``volume_mean_k`` over the previous k bars and ``volume_ratio_k`` (volume / mean)."""
    with_mean = _with_lagged_statistics(bars, _volume_mean_spec(span, min_values))
    return with_mean.withColumns(_volume_ratio_column(span))


def with_recent_statistics(bars: DataFrame) -> DataFrame:
    """Add the default return statistics and volume ratio using shared window passes."""
    specs = _return_statistic_specs(STATISTIC_SPANS) | _volume_mean_spec(
        VOLUME_SPAN, VOLUME_MIN_VALUES
    )
    return _with_lagged_statistics(bars, specs).withColumns(
        _volume_ratio_column(VOLUME_SPAN)
    )


def with_bar_features(bars: DataFrame) -> DataFrame:
    """Add the single-bar features, and fill NULLs in the dividend and the supervision flag.

    ``dividend_flag`` marks any announced dividend, even a zero one. Monday is day 0.
    """
    return bars.withColumns(
        {
            "high_low_spread": finite_or_null(
                "try_divide(high_price - low_price, close_price)"
            ),
            "close_open_return": finite_or_null(
                "try_divide(close_price - open_price, open_price)"
            ),
            "dividend_flag": expr(f"tinyint({DIVIDEND} IS NOT NULL)"),
            DIVIDEND: expr(f"coalesce({DIVIDEND}, 0D)"),
            "supervision_flag": expr("tinyint(supervision_flag IS TRUE)"),
            "day_of_week": expr(f"tinyint(weekday({DATE}))"),
            "month_no": expr(f"tinyint(month({DATE}))"),
        }
    )


def _return_statistic_specs(spans: Mapping[int, int]) -> dict[str, RollingSpec]:
    return {
        f"ret_{statistic}_{span}": RollingSpec(statistic, "ret_1", span, min_values)
        for statistic in ("mean", "std")
        for span, min_values in spans.items()
    }


def _volume_mean_spec(span: int, min_values: int) -> dict[str, RollingSpec]:
    return {f"volume_mean_{span}": RollingSpec("mean", "volume", span, min_values)}


def _volume_ratio_column(span: int) -> dict[str, Column]:
    return {f"volume_ratio_{span}": try_divide("volume", f"volume_mean_{span}")}


def _with_lagged_statistics(
    bars: DataFrame, specs: Mapping[str, RollingSpec]
) -> DataFrame:
    return nullify_non_finite(
        with_rolling(bars, specs, DATE_DESC_WINDOW, following=True), specs
    )
