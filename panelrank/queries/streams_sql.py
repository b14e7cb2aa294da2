"""DuckDB reference queries for the output of :mod:`panelrank.queries.streams` after the last day.

The two ranking streams produce the same output as their batch equivalents in ``rankings_sql``.
"""

from panelrank.queries.backtests_sql import SUBMITTED_SPREADS
from panelrank.queries.features_sql import (
    LONG_FEATURE_LIST,
    with_long_features,
    with_rounded_closes,
)
from panelrank.queries.loading_sql import VALUE_COLUMNS, select_history_since
from panelrank.queries.rankings_sql import SERVED_HISTORY
from panelrank.queries.shared_sql import KEY, SERVED_BARS

INGESTED_BARS = f"SELECT {KEY}, row_seq, {VALUE_COLUMNS} FROM ({SERVED_BARS})"

DELIVERY_COUNTS = """
SELECT delivery_date, count(*) AS n_rows,
       count(DISTINCT securities_code) FILTER (trade_date = delivery_date) AS n_served,
       count(DISTINCT row_seq) FILTER (trade_date = delivery_date) - n_served AS n_repeated,
       count(DISTINCT row_seq) FILTER (trade_date != delivery_date) AS n_late,
       count(*) - count(DISTINCT row_seq) AS n_replayed,
       (max(delivery_date - trade_date) FILTER (trade_date != delivery_date))::INTEGER
           AS max_days_late
FROM price_feed GROUP BY delivery_date"""

_ALL_BARS = f"FROM ({select_history_since('0001-01-01')}) UNION ALL BY NAME FROM ({SERVED_BARS})"
SERVED_LONG_FEATURES = f"""
SELECT {KEY}, {LONG_FEATURE_LIST} FROM ({with_long_features(_ALL_BARS, undefined="0")})
WHERE delivery_date NOT NULL"""

ADJUSTED_HISTORY = f"""
SELECT {KEY}, close_price, cumulative_factor, adjusted_close
FROM ({with_rounded_closes(SERVED_HISTORY)})"""

RUNNING_SHARPE = f"""
SELECT submission_id, trade_date, spread_return, count(spread_return) OVER w AS n_days,
       CASE WHEN min(spread_return) OVER w < max(spread_return) OVER w
            THEN avg(spread_return) OVER w / stddev_pop(spread_return) OVER w END AS running_sharpe
FROM ({SUBMITTED_SPREADS})
WINDOW w AS (PARTITION BY submission_id ORDER BY trade_date)"""
