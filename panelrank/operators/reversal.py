"""The reversal rule: favour the lowest daily returns and penalise upcoming dividends.

The score is the one-day return of the rounded, split-adjusted close plus a dividend penalty; lower
is better. Rounding makes that return depend on which splits are known, so there are two variants:
*restated*, using all splits, and *point-in-time*, using only those known on each date.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    expr,
    isnotnull,
    isnull,
    min_by,
    product,
    struct,
    try_divide,
    when,
)

from panelrank.columns import CLOSE, CODE, DATE, DIVIDEND, FACTOR, KEY, SEQ
from panelrank.functions.numeric import finite_or_zero, round_price, simple_return
from panelrank.operators.adjustment import with_rounded_adjusted_close
from panelrank.operators.bars import (
    DATE_DESC_WINDOW,
    DATE_ASC_WINDOW,
    IS_ON_TIME,
    nullify_non_finite,
    union_all,
)
from panelrank.operators.groups import lookup

DIVIDEND_PENALTY = 100.0
RULE_INPUTS = (CLOSE, FACTOR, DIVIDEND)
RULE_FEATURES = ("return_1day", "dividend_indicator", "rule_score")

_LOOKBACK_COLUMNS = ("_previous", "_older")
# Just above the lowest price that does not round to 0, as float products are order-dependent.
_MIN_SAFE_PRICE = 0.0501
_HAS_PRICE = f"({CLOSE} != 0 AND {FACTOR} IS NOT NULL)"


def with_restated_rule_score(
    bars: DataFrame, penalty: float = DIVIDEND_PENALTY
) -> DataFrame:
    """Add rule features using prices adjusted for all splits in ``bars``, including later ones."""
    daily_return = simple_return(
        "adjusted_close", f"lag(adjusted_close) OVER ({DATE_ASC_WINDOW})"
    )
    return _with_score(with_rounded_adjusted_close(bars), daily_return, penalty)


def with_rule_score(bars: DataFrame, penalty: float = DIVIDEND_PENALTY) -> DataFrame:
    """Add point-in-time rule features, which are unaffected by later bars."""
    with_lookback = _with_lookback_bars(bars, FACTOR, isnotnull(_own_price()))
    return _with_score(with_lookback, _point_in_time_return(), penalty).drop(
        *_LOOKBACK_COLUMNS
    )


def select_lowest_scoring_quotes(
    history: DataFrame, feed: DataFrame, penalty: float = DIVIDEND_PENALTY
) -> DataFrame:
    """Select the feed's on-time quote with the lowest rule score per date and security.

    Each quote is scored as if it were that day's bar, using the first quote for earlier days.
    Ties are broken by arrival order. ``n_quotes`` counts the quotes per key, excluding replays.
    """
    on_time = feed.filter(IS_ON_TIME).select(*KEY, SEQ, *RULE_INPUTS)
    quotes = nullify_non_finite(on_time).distinct()
    served_bars = quotes.groupBy(*KEY).agg(
        *[min_by(name, SEQ).alias(name) for name in (CLOSE, FACTOR)],
        expr(f"min(nullif(abs({FACTOR}), 0)) AS _least_factor"),
        expr("true AS _served"),
    )
    min_factor = f"coalesce(_least_factor, {FACTOR})"
    with_lookback = _with_lookback_bars(
        union_all([history, served_bars]), min_factor, col("_served")
    )
    candidates = lookup(
        quotes,
        with_lookback.filter("_served").select(*KEY, *_LOOKBACK_COLUMNS),
        KEY,
        SEQ,
    )
    return (
        _with_score(candidates, _point_in_time_return(), penalty)
        .groupBy(*KEY)
        .agg(
            expr(f"min(struct(rule_score, {SEQ})) AS lowest"),
            expr("count(*) AS n_quotes"),
        )
        .select(*KEY, f"lowest.{SEQ}", "n_quotes", "lowest.rule_score")
    )


def prune_rule_history(bars: DataFrame) -> DataFrame:
    """Prune history to the bars that can still affect the score of a later bar.

    Usually only the latest price is needed, but a future split may round it to 0, forcing a
    fallback to an older one. This therefore keeps the splits and, between splits, each close that
    is higher than all later ones. Bars at or before a zero factor can never have a valid price again.
    """
    from_current_window = f"OVER ({DATE_DESC_WINDOW} ROWS UNBOUNDED PRECEDING)"
    after_current_window = (
        f"OVER ({DATE_DESC_WINDOW} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    return (
        bars.selectExpr(
            *KEY,
            CLOSE,
            FACTOR,
            f"count_if({FACTOR} != 1) {from_current_window} AS _splits",
            f"count_if({FACTOR} = 0) {from_current_window} AS _zeros",
        )
        .filter("_zeros = 0")
        .withColumn(
            "_level", expr(f"IF({_HAS_PRICE}, struct(_splits, abs({CLOSE})), NULL)")
        )
        .withColumn("_later_level", expr(f"max(_level) {after_current_window}"))
        .filter(f"{FACTOR} != 1 OR coalesce(_level > _later_level, _level IS NOT NULL)")
        .select(*KEY, CLOSE, FACTOR)
    )


def _with_score(bars: DataFrame, daily_return: Column, penalty: float) -> DataFrame:
    dividend_indicator = expr(f"IF({DIVIDEND} > 0, 1D, coalesce({DIVIDEND}, 0D))")
    return (
        bars.withColumn("return_1day", daily_return)
        .withColumn("return_1day", finite_or_zero("return_1day"))
        .withColumn("dividend_indicator", dividend_indicator)
        .withColumn(
            "rule_score", expr(f"return_1day + {penalty}D * dividend_indicator")
        )
    )


def _with_lookback_bars(
    bars: DataFrame, min_factor: str, is_scored: Column
) -> DataFrame:
    """Add the ``_previous`` bar and an ``_older`` array of fallback bars.

    Only scored bars whose previous bar has no valid price need a fallback; all others get an empty
    array. The backward search stops at the first price that does not round to 0. A close is *safe*
    if it rounds to a nonzero price even after all of the security's price-reducing splits. No search
    goes past a safe close, so the array needs only splits and prices directly before an unsafe bar.
    """
    min_adjustment = product(expr(f"least(nullif(abs({min_factor}), 0), 1D)"))
    is_safe = f"({_HAS_PRICE} AND abs({CLOSE}) * _shrink >= {_MIN_SAFE_PRICE}D) IS TRUE"
    is_needed = f"{FACTOR} != 1 OR ({_HAS_PRICE} AND NOT lead({is_safe}) OVER ({DATE_ASC_WINDOW}))"
    bar_struct = f"named_struct('date', {DATE}, 'close', {CLOSE}, 'factor', {FACTOR})"
    previous_bar = f"lag({bar_struct}) OVER ({DATE_ASC_WINDOW})"
    needs_fallback = when(is_scored & isnull(_previous_price(min_factor)), 1).otherwise(
        0
    )

    # Bars that need a fallback sort last, so both collected arrays are empty for all other bars.
    window_prefix = (
        f"PARTITION BY {CODE} ORDER BY _searches RANGE BETWEEN UNBOUNDED PRECEDING AND"
    )
    other_bars = f"collect_list(IF(_needed, {bar_struct}, NULL)) OVER ({window_prefix} 1 PRECEDING)"
    peer_bars = f"collect_list(IF(_needed AND _searches = 1, {bar_struct}, NULL)) OVER ({window_prefix} CURRENT ROW)"
    older_bars = "sort_array(filter(_older, bar -> bar.date < _previous.date))"
    return (
        bars.withColumn("_shrink", min_adjustment.over(Window.partitionBy(CODE)))
        .selectExpr("*", f"{is_needed} AS _needed", f"{previous_bar} AS _previous")
        .withColumn("_searches", needs_fallback)
        .withColumn("_older", expr(f"concat({other_bars}, {peer_bars})"))
        .withColumn("_older", expr(older_bars))
        .drop("_shrink", "_needed", "_searches")
    )


def _own_price() -> Column:
    return round_price(expr(f"{FACTOR} * {CLOSE}"))


def _previous_price(factor: str) -> Column:
    return round_price(expr(f"{factor} * _previous.factor * _previous.close"))


def _point_in_time_return() -> Column:
    """Compute the return since the last valid price, with both prices adjusted as of this bar."""

    def lookback_step(acc: Column, bar: Column) -> Column:
        cumulative_factor = acc["product"] * bar["factor"]
        return struct(
            coalesce(cumulative_factor, acc["product"]).alias("product"),
            coalesce(acc["price"], round_price(cumulative_factor * bar["close"])).alias(
                "price"
            ),
        )

    initial_state = expr(f"named_struct('product', {FACTOR}, 'price', double(NULL))")
    last_valid_price = coalesce(
        _previous_price(FACTOR),
        aggregate(
            expr("reverse(array_append(_older, _previous))"),
            initial_state,
            lookback_step,
        )["price"],
    )
    return try_divide(_own_price(), last_valid_price) - 1
