"""DuckDB reference queries for :mod:`panelrank.queries.features`."""

from panelrank.queries.loading_sql import SCORING_PRICES
from panelrank.queries.shared_sql import (
    BARS,
    SECURITY_WINDOW,
    SECURITY_DIMENSION,
    IS_COMPLETE,
    KEY,
    SERVED_BARS,
    first_delivered_sql,
    merge_sources_sql,
)

_MONTHS = {"1month": 20, "2month": 40, "3month": 60}
_RETURNS = "ret_1, ret_2, ret_5, ret_10, ret_20"
_STATISTICS = "ret_mean_5, ret_mean_10, ret_mean_20, ret_std_5, ret_std_10, ret_std_20"
_ATTRIBUTES = """sector33_code, sector17_code, size_code, market_cap_log, issued_shares_log,
    universe0"""
FEATURE_LIST = f"""securities_code, open_price, high_price, low_price, close_price, volume,
    adjusted_close, expected_dividend, supervision_flag, {_RETURNS}, {_STATISTICS},
    volume_ratio_20, high_low_spread, close_open_return, dividend_flag, day_of_week, month_no,
    {_ATTRIBUTES}"""
_CUMULATIVE_WINDOW = f"OVER ({SECURITY_WINDOW} ROWS UNBOUNDED PRECEDING)"


def _ordered_product(factors: str) -> str:
    """Build SQL for a left-to-right list product, as the aggregate does not guarantee order."""
    return f"list_reduce(list_prepend(1e0, {factors}), lambda a, b: a * b)"


def _reverse_cumulative_product(condition: str) -> str:
    return _ordered_product(f"""list(adjustment_factor) FILTER ({condition})
        OVER ({SECURITY_WINDOW} DESC ROWS UNBOUNDED PRECEDING)""")


def _round_price(price: str) -> str:
    return f"nullif(round(({price})::VARCHAR::DECIMAL(38, 20), 1)::DOUBLE, 0)"


def _lagged_aggregate(
    aggregate: str, column: str, window_size: int, min_periods: int
) -> str:
    over = (
        f"OVER ({SECURITY_WINDOW} ROWS BETWEEN {window_size} PRECEDING AND 1 PRECEDING)"
    )
    return f"CASE WHEN count({column}) {over} >= {min_periods} THEN {aggregate}({column}) {over} END"


def _with_features(bars: str) -> str:
    returns = ", ".join(
        f"adjusted_close / nullif(lag(adjusted_close, {k}) OVER ({SECURITY_WINDOW}), 0) - 1 AS ret_{k}"
        for k in (1, 2, 5, 10, 20)
    )
    statistics = ", ".join(
        f"{_lagged_aggregate(aggregate, 'ret_1', k, k // 2)} AS ret_{name}_{k}"
        for name, aggregate in (("mean", "avg"), ("std", "stddev_samp"))
        for k in (5, 10, 20)
    )
    return f"""
    WITH factors AS (
        SELECT *, {_reverse_cumulative_product("adjustment_factor NOT IN (0, 1)")} AS cumulative_factor
        FROM ({bars})),
    adjusted AS (SELECT *, close_price * cumulative_factor AS adjusted_close FROM factors),
    returned AS (
        SELECT *, {returns}, {_lagged_aggregate("avg", "volume", 20, 5)} AS volume_mean_20
        FROM adjusted)
    SELECT b.* REPLACE (coalesce(b.expected_dividend, 0) AS expected_dividend,
                        coalesce(b.supervision_flag, false)::TINYINT AS supervision_flag),
           {statistics},
           volume / nullif(volume_mean_20, 0) AS volume_ratio_20,
           (high_price - low_price) / nullif(close_price, 0) AS high_low_spread,
           (close_price - open_price) / nullif(open_price, 0) AS close_open_return,
           (b.expected_dividend NOT NULL)::TINYINT AS dividend_flag,
           (isodow(trade_date) - 1)::TINYINT AS day_of_week, month(trade_date)::TINYINT AS month_no,
           sector33_code, sector17_code, size_code, universe0, universe0 NOT NULL AS is_listed,
           CASE WHEN market_cap > -1 THEN ln(1 + market_cap) END AS market_cap_log,
           CASE WHEN issued_shares > -1 THEN ln(1 + issued_shares) END AS issued_shares_log
    FROM returned b LEFT JOIN ({SECURITY_DIMENSION}) USING (securities_code)"""


def with_rounded_closes(bars: str) -> str:
    """Build SQL that adds a rounded, forward-filled adjusted close to each bar."""
    return f"""
    WITH factors AS (
        SELECT *, CASE WHEN adjustment_factor NOT NULL
                       THEN {_reverse_cumulative_product("adjustment_factor != 1")}
                  END AS cumulative_factor
        FROM ({bars})),
    priced AS (SELECT *, {_round_price("cumulative_factor * close_price")} AS own_price FROM factors)
    SELECT *, last_value(own_price IGNORE NULLS) {_CUMULATIVE_WINDOW} AS adjusted_close FROM priced"""


def with_long_features(
    bars: str, window_spec: str = SECURITY_WINDOW, undefined: str = "NULL"
) -> str:
    """Build SQL that adds the nine long-horizon features, computed over ``window_spec``."""
    features = {}
    for horizon, k in _MONTHS.items():
        over = f"OVER ({window_spec} ROWS {k - 1} PRECEDING)"
        lagged_close = f"lag(close_price, {k}) OVER ({window_spec})"
        features |= {
            f"return_{horizon}": f"close_price / nullif({lagged_close}, 0) - 1",
            f"volatility_{horizon}": f"""CASE WHEN count(change) {over} = {k}
                THEN stddev_samp(change) {over} END""",
            f"ma_gap_{horizon}": f"""CASE WHEN count(close_price) {over} = {k}
                THEN close_price / nullif(avg(close_price) {over}, 0) END""",
        }
    columns = ", ".join(
        f"coalesce({sql}, {undefined}) AS {name}" for name, sql in features.items()
    )
    return f"""
    WITH logs AS (
        SELECT *, CASE WHEN close_price > 0 THEN ln(close_price) END AS log_close FROM ({bars})),
    changes AS (SELECT *, log_close - lag(log_close) OVER ({window_spec}) AS change FROM logs)
    SELECT *, {columns} FROM changes"""


def _with_rule_score(returns: str) -> str:
    return f"""
    SELECT *, CASE WHEN expected_dividend > 0 THEN 1 ELSE coalesce(expected_dividend, 0) END
                  AS dividend_indicator,
           return_1day + 100 * dividend_indicator AS rule_score
    FROM ({returns})"""


def with_point_in_time_rule_scores(quotes: str, history: str) -> str:
    """Build SQL that adds point-in-time rule scores, readjusting all prior bars for each quote."""
    factors = "[s.factor FOR s IN q.splits IF s.day >= h.trade_date]"
    product = _ordered_product(f"list_prepend(q.adjustment_factor, {factors})")
    return _with_rule_score(f"""
    WITH history AS MATERIALIZED ({history}),
    quotes AS MATERIALIZED (
        SELECT q.*, row_number() OVER () AS quote_id, coalesce((
            SELECT list({{day: h.trade_date, factor: h.adjustment_factor}}
                        ORDER BY h.trade_date DESC)
            FROM history h
            WHERE h.securities_code = q.securities_code AND h.trade_date < q.trade_date
              AND h.adjustment_factor != 1), []) AS splits
        FROM ({quotes}) q),
    earlier AS (
        SELECT quote_id, h.trade_date, {_round_price(f"{product} * h.close_price")} AS price
        FROM quotes q JOIN history h
          ON h.securities_code = q.securities_code AND h.trade_date < q.trade_date
        WHERE h.adjustment_factor NOT NULL),
    previous AS (
        SELECT quote_id, arg_max(price, trade_date) AS price
        FROM earlier WHERE price NOT NULL GROUP BY quote_id)
    SELECT quotes.*,
           coalesce({_round_price("adjustment_factor * close_price")} / price - 1, 0) AS return_1day
    FROM quotes LEFT JOIN previous USING (quote_id)""")


def with_split(query: str) -> str:
    """Build SQL that selects labelled rows and assigns each to the training or holdout set."""
    return f"""
    SELECT *, CASE WHEN dense_rank() OVER (ORDER BY trade_date DESC) <= 60
                   THEN 'holdout' ELSE 'train' END AS split_name
    FROM ({query}) WHERE target_return NOT NULL"""


def _monthly_column_list(*prefixes: str) -> str:
    return ", ".join(
        f"{prefix}_{horizon}" for prefix in prefixes for horizon in _MONTHS
    )


LONG_FEATURE_LIST = _monthly_column_list("return", "volatility", "ma_gap")
RULE_FEATURE_LIST = "return_1day, dividend_indicator, rule_score"
_FEATURES = _with_features(BARS)
_LONG = with_long_features(BARS)
_COMPLETE_BARS = f"SELECT * FROM ({BARS}) WHERE {IS_COMPLETE}"

ADJUSTED_CLOSE = (
    f"SELECT {KEY}, close_price, cumulative_factor, adjusted_close FROM ({_FEATURES})"
)

ROUNDED_ADJUSTED_CLOSE = f"""
SELECT {KEY}, cumulative_factor, adjusted_close,
       own_price IS NULL AND adjusted_close NOT NULL AS is_filled
FROM ({with_rounded_closes(BARS)})"""

FILLED_CLOSE = f"""
WITH bars AS ({BARS})
SELECT b.trade_date, b.securities_code, p.close_price AS filled_close, p.trade_date AS source_date
FROM bars b ASOF LEFT JOIN (FROM bars WHERE close_price != 0) p
  ON b.securities_code = p.securities_code AND b.trade_date >= p.trade_date"""

SHORT_RETURNS = f"SELECT {KEY}, {_RETURNS} FROM ({_FEATURES})"
RETURN_STATISTICS = f"SELECT {KEY}, {_STATISTICS} FROM ({_FEATURES})"
VOLUME_RATIO = (
    f"SELECT {KEY}, volume, volume_mean_20, volume_ratio_20 FROM ({_FEATURES})"
)

BAR_FEATURES = f"""
SELECT {KEY}, high_low_spread, close_open_return, expected_dividend, dividend_flag,
       supervision_flag, day_of_week, month_no
FROM ({_FEATURES})"""

SECURITY_FEATURES = f"SELECT {KEY}, {_ATTRIBUTES}, is_listed FROM ({_FEATURES})"
FEATURE_TABLE = f"SELECT trade_date, {FEATURE_LIST}, target_return FROM ({_FEATURES})"

REFRESHED_FEATURE_TABLE = f"""
SELECT trade_date, {FEATURE_LIST}, target_return
FROM ({_with_features(merge_sources_sql(first_delivered_sql("supplemental_prices"), BARS))})"""

FEATURE_MATRIX = f"""
SELECT {KEY}, [{FEATURE_LIST}]::DOUBLE[] AS features,
       (32 - list_count(features))::INTEGER AS n_missing, target_return, split_name
FROM ({with_split(FEATURE_TABLE)})"""

SCORING_FEATURES = f"""
SELECT trade_date, {FEATURE_LIST} FROM ({_with_features(merge_sources_sql(BARS, SCORING_PRICES))})
WHERE trade_date IN (SELECT trade_date FROM rank_template)"""

LONG_RETURNS = f"SELECT {KEY}, {_monthly_column_list('return')} FROM ({_LONG})"
LOG_VOLATILITY = f"SELECT {KEY}, {_monthly_column_list('volatility')} FROM ({_LONG})"
MOVING_AVERAGE_GAP = f"SELECT {KEY}, {_monthly_column_list('ma_gap')} FROM ({_LONG})"

_FILLED_BARS = f"""
SELECT {KEY}, last_value(close_price IGNORE NULLS) {_CUMULATIVE_WINDOW} AS close_price FROM ({BARS})"""
FILLED_LONG_RETURNS = f"SELECT {KEY}, {_monthly_column_list('return')} FROM ({with_long_features(_FILLED_BARS)})"

SERVING_FEATURE_TABLE = f"""
SELECT {KEY}, open_price, high_price, low_price, close_price, volume, {LONG_FEATURE_LIST},
       target_return
FROM ({with_long_features(_COMPLETE_BARS, undefined="0")})"""

FILE_ORDER_FEATURES = f"""
SELECT {KEY}, row_seq, {LONG_FEATURE_LIST}
FROM ({with_long_features(_COMPLETE_BARS, "ORDER BY row_seq", "0")})"""

WITHIN_DAY_FEATURES = f"""
SELECT {KEY}, row_seq, {LONG_FEATURE_LIST}
FROM ({with_long_features(SERVED_BARS, "PARTITION BY trade_date ORDER BY row_seq", "0")})"""

_RESTATED_RETURNS = f"""
SELECT *, coalesce(adjusted_close / lag(adjusted_close) OVER ({SECURITY_WINDOW}) - 1, 0) AS return_1day
FROM ({with_rounded_closes(BARS)})"""
RESTATED_RULE_FEATURES = f"""
SELECT {KEY}, {RULE_FEATURE_LIST} FROM ({_with_rule_score(_RESTATED_RETURNS)})"""

POINT_IN_TIME_RULE_FEATURES = f"""
SELECT {KEY}, {RULE_FEATURE_LIST} FROM ({with_point_in_time_rule_scores(BARS, BARS)})"""
