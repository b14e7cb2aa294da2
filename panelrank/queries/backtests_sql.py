"""DuckDB reference queries for :mod:`panelrank.queries.backtests`."""

from panelrank.queries.audits_sql import SUBMISSION_CHECKS
from panelrank.queries.features_sql import FEATURE_TABLE, POINT_IN_TIME_RULE_FEATURES
from panelrank.queries.rankings_sql import BLENDED_MODEL_RANKS
from panelrank.queries.shared_sql import (
    BARS,
    SECURITY_DIMENSION,
    KEY,
    MODEL_SCORES,
    SHARPE,
    SUMMARY,
    position,
)

_LABELS = f"SELECT {KEY}, target_return FROM ({BARS}) WHERE target_return NOT NULL"


def _join_labels(rows: str) -> str:
    return f"SELECT * FROM ({rows}) JOIN ({_LABELS}) USING ({KEY})"


def _select_legs(
    rows: str, order: str, partition_cols: str, size: str = "200", ratio: str = "2"
) -> str:
    return f"""
    WITH ordered AS (
        SELECT *, {position(f"{order} NULLS LAST, securities_code", partition_cols)} AS place,
               count(*) OVER (PARTITION BY {partition_cols}) AS n_securities
        FROM ({rows})),
    sided AS (
        SELECT *, least({size}, n_securities // 2)::INTEGER AS leg_size,
               least(place, n_securities - 1 - place)::INTEGER AS leg_pos,
               CASE WHEN place < leg_size THEN 'long' ELSE 'short' END AS side
        FROM ordered),
    weighted AS (
        SELECT *, CASE WHEN leg_size = 1 THEN {ratio}
                       ELSE {ratio} - ({ratio} - 1) * leg_pos / (leg_size - 1) END AS weight
        FROM sided WHERE leg_pos < leg_size)
    SELECT *, avg(weight) OVER (PARTITION BY {partition_cols}, side) AS mean_weight FROM weighted"""


def _compute_spreads(
    rows: str, order: str, partition_cols: str = "trade_date", **settings: str
) -> str:
    return f"""
    SELECT {partition_cols}, n_securities, leg_size,
           sum(IF(side = 'long', 1, -1) * weight * target_return / mean_weight) AS spread_return
    FROM ({_select_legs(rows, order, partition_cols, **settings)}) GROUP BY ALL"""


def _summarise_spreads(rows: str, order: str, group_cols: str, **settings: str) -> str:
    spreads_sql = _compute_spreads(rows, order, f"{group_cols}, trade_date", **settings)
    return f"SELECT {group_cols}, {SUMMARY} FROM ({spreads_sql}) GROUP BY ALL"


_LABELLED_FEATURES = f"FROM ({FEATURE_TABLE}) WHERE target_return NOT NULL"
_FORECASTS = _join_labels(MODEL_SCORES)

REVERSAL_SPREADS = _compute_spreads(_LABELLED_FEATURES, "ret_1")

RULE_SUMMARY = f"""
WITH spreads AS MATERIALIZED ({_compute_spreads(_join_labels(POINT_IN_TIME_RULE_FEATURES), "rule_score")})
SELECT strftime(trade_date, '%Y-%m') AS period_name, {SUMMARY} FROM spreads GROUP BY ALL
UNION ALL SELECT 'all', {SUMMARY} FROM spreads"""

_SIGNALS = (
    "ret_1,ret_2,ret_5,ret_10,ret_20,volume_ratio_20,high_low_spread,close_open_return"
)
_SIGNAL_VALUES = f"""
SELECT {KEY}, target_return, feature, value FROM ({_LABELLED_FEATURES})
UNPIVOT INCLUDE NULLS (value FOR feature IN ({_SIGNALS}))"""
SIGNAL_SUMMARY = f"""
SELECT feature, coalesce(n_days, 0) AS n_days, mean_spread, sharpe
FROM (SELECT unnest(split('{_SIGNALS}', ',')) AS feature)
LEFT JOIN ({_summarise_spreads(_SIGNAL_VALUES, "value DESC", "feature")}) USING (feature)"""

MODEL_SPREADS = _compute_spreads(_FORECASTS, "score DESC", "model_name, trade_date")

FIT_METRICS = f"""
SELECT model_name, count(score) AS n_pairs, sqrt(avg((score - target_return) ** 2)) AS rmse,
       CASE WHEN min(score) < max(score) AND min(target_return) < max(target_return)
            THEN corr(score, target_return) END AS pearson,
       min(trade_date) AS first_date, max(trade_date) AS last_date
FROM (SELECT DISTINCT model_name FROM backtest_scores)
LEFT JOIN (FROM ({_FORECASTS}) WHERE score NOT NULL) USING (model_name)
GROUP BY model_name"""

METRICS_REPORT = f"""
SELECT model_name, any_value(sharpe) AS validation_sharpe,
       sqrt(avg((score - target_return) ** 2)) AS validation_rmse,
       min(trade_date)::VARCHAR AS validation_start, max(trade_date)::VARCHAR AS validation_end,
       count(*) AS n_rows, count(DISTINCT trade_date) AS n_dates,
       count(DISTINCT securities_code) AS n_securities, 0::BIGINT AS rank_nulls,
       true AS rank_unique_per_date, true AS rank_zero_based_per_date
FROM ({_FORECASTS})
LEFT JOIN ({_summarise_spreads(_FORECASTS, "score DESC", "model_name")}) USING (model_name)
GROUP BY model_name"""

_SIZE_GRID = f"""
SELECT *, unnest([1, 2, 3]) AS weight_ratio
FROM (SELECT *, unnest([5, 50, 200]) AS portfolio_size FROM ({_FORECASTS}))"""
SIZE_SWEEP = _summarise_spreads(
    _SIZE_GRID,
    "score DESC",
    "model_name, portfolio_size, weight_ratio",
    size="portfolio_size",
    ratio="weight_ratio",
)

_WEIGHT_GRID = f"""
SELECT *, unnest([0, 35, 50, 65, 100]) AS model_weight_pct
FROM ({_join_labels(BLENDED_MODEL_RANKS)})"""
WEIGHT_SWEEP = _summarise_spreads(
    _WEIGHT_GRID,
    "model_weight_pct / 100 * model_rank + (100 - model_weight_pct) / 100 * rule_rank",
    "model_name, model_weight_pct",
)

_RAW_SUBMITTED_LEGS = _select_legs(
    "FROM submissions WHERE given_rank NOT NULL",
    "given_rank",
    "submission_id, trade_date",
)
SUBMITTED_LEGS = f"""
SELECT submission_id, trade_date, side, leg_pos, securities_code, given_rank, weight
FROM ({_RAW_SUBMITTED_LEGS})"""

_POSITIONS = f"""
SELECT *, weight * target_return / mean_weight AS earned
FROM ({_RAW_SUBMITTED_LEGS}) LEFT JOIN ({_LABELS}) USING ({KEY})"""
SUBMITTED_SPREADS = f"""
WITH legs AS (
    SELECT submission_id, trade_date, leg_size, side,
           CASE WHEN count(earned) = count(*) THEN sum(earned) END AS leg_return
    FROM ({_POSITIONS}) GROUP BY ALL)
SELECT submission_id, trade_date, leg_size, max(leg_return) FILTER (side = 'long') AS long_return,
       max(leg_return) FILTER (side = 'short') AS short_return,
       long_return - short_return AS spread_return
FROM legs GROUP BY submission_id, trade_date, leg_size"""

LEADERBOARD = f"""
WITH scored AS (
    SELECT submission_id, count(spread_return) AS n_days, avg(spread_return) AS mean_spread,
           stddev_pop(spread_return) AS std_spread, {SHARPE} AS sharpe
    FROM ({SUBMISSION_CHECKS}) LEFT JOIN ({SUBMITTED_SPREADS}) USING (submission_id)
    WHERE rank_unique_per_date AND rank_zero_based_per_date GROUP BY submission_id)
SELECT *, row_number() OVER (ORDER BY sharpe DESC NULLS LAST, submission_id)::INTEGER AS place
FROM scored"""

SECTOR_CONTRIBUTIONS = f"""
SELECT submission_id, coalesce(d.sector17_code, -1) AS sector17_code,
       count(*) FILTER (side = 'long') AS n_long, count(*) FILTER (side = 'short') AS n_short,
       sum(IF(side = 'long', earned, -earned)) AS contribution
FROM ({_POSITIONS})
SEMI JOIN (FROM ({SUBMITTED_SPREADS}) WHERE spread_return NOT NULL)
    USING (submission_id, trade_date)
LEFT JOIN ({SECURITY_DIMENSION}) d USING (securities_code)
GROUP BY ALL"""
