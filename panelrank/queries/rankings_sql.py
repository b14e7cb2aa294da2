"""DuckDB reference queries for :mod:`panelrank.queries.rankings`."""

from panelrank.queries.features_sql import (
    RULE_FEATURE_LIST,
    POINT_IN_TIME_RULE_FEATURES,
    with_point_in_time_rule_scores,
)
from panelrank.queries.loading_sql import SEED_HISTORY
from panelrank.queries.shared_sql import (
    BARS,
    KEY,
    LIVE_SCORES,
    MODEL_SCORES,
    SERVED_BARS,
    first_delivered_sql,
    position,
)
from panelrank.queries.training_sql import RANGE_COHORTS

_ORDER_BY_SCORE = "score DESC NULLS LAST, securities_code"
_ORDER_BY_RULE = "rule_score NULLS LAST, securities_code"
_BLEND = "0.65e0 * model_rank + 0.35e0 * rule_rank"
_ORDER_BY_BLEND = f"{_BLEND} NULLS LAST, securities_code"
_MODEL_DATE_KEY = "model_name, trade_date"

SERVED_HISTORY = f"FROM ({SEED_HISTORY}) UNION ALL BY NAME FROM ({SERVED_BARS})"


def _neutralised_ranks_sql(scores: str) -> str:
    return f"""
    WITH scores AS ({scores}),
    days AS (
        SELECT trade_date, list(score ORDER BY score) FILTER (score NOT NULL) AS s
        FROM scores GROUP BY trade_date),
    medians AS (
        SELECT trade_date, (s[(len(s) + 1) // 2] + s[len(s) // 2 + 1]) / 2 AS day_median FROM days),
    replaced AS (
        SELECT *, coalesce(cohort = 'train', false) AS in_cohort,
               CASE WHEN in_cohort THEN day_median ELSE score END AS neutral_score
        FROM scores JOIN medians USING (trade_date)
        LEFT JOIN ({RANGE_COHORTS}) USING (securities_code))
    SELECT {KEY}, score, day_median, in_cohort, neutral_score,
           {position("neutral_score DESC NULLS LAST, row_seq")} AS rank_no
    FROM replaced"""


RANKS_BY_SCORE = (
    f"SELECT {KEY}, score, {position(_ORDER_BY_SCORE)} AS rank_no FROM ({LIVE_SCORES})"
)

RANKS_BY_SCORE_AND_ROW_ORDER = f"""
SELECT {KEY}, row_seq, score, {position("score DESC NULLS LAST, row_seq")} AS rank_no
FROM ({LIVE_SCORES})"""

NEUTRALISED_RANKS = _neutralised_ranks_sql(LIVE_SCORES)

RULE_RANKS = f"""
SELECT {KEY}, {RULE_FEATURE_LIST}, {position(_ORDER_BY_RULE)} AS rule_rank
FROM ({with_point_in_time_rule_scores(SERVED_BARS, SERVED_HISTORY)})"""

_QUOTES = first_delivered_sql("price_feed", "delivery_date = trade_date", key="row_seq")
LOWEST_QUOTE_RANKS = f"""
WITH lowest AS (
    SELECT {KEY}, row_seq, count(*) OVER (PARTITION BY {KEY}) AS n_quotes, rule_score
    FROM ({with_point_in_time_rule_scores(_QUOTES, SERVED_HISTORY)})
    QUALIFY {position("rule_score, row_seq", KEY)} = 0)
SELECT *, {position(_ORDER_BY_RULE)} AS rule_rank FROM lowest"""

BLENDED_MODEL_RANKS = f"""
WITH ranks AS (
    SELECT model_name, {KEY},
           {position("score DESC NULLS LAST, row_seq", _MODEL_DATE_KEY)} AS model_rank,
           CASE WHEN rule_score NOT NULL THEN {position(_ORDER_BY_RULE, _MODEL_DATE_KEY)} END AS rule_rank
    FROM ({MODEL_SCORES}) LEFT JOIN ({POINT_IN_TIME_RULE_FEATURES}) USING ({KEY}))
SELECT *, {_BLEND} AS blend_score, {position(_ORDER_BY_BLEND, _MODEL_DATE_KEY)} AS rank_no FROM ranks"""

_SERVED_SCORES = f"""
SELECT {KEY}, b.row_seq, score FROM ({SERVED_BARS}) b LEFT JOIN ({LIVE_SCORES}) USING ({KEY})"""
ENSEMBLE_RANKS = f"""
WITH requested AS (
    SELECT DISTINCT {KEY} FROM rank_template
    WHERE trade_date IN (SELECT trade_date FROM ({SERVED_BARS}))),
ranks AS (
    SELECT {KEY}, rank_no AS model_rank, rule_rank
    FROM requested
    LEFT JOIN ({_neutralised_ranks_sql(_SERVED_SCORES)}) USING ({KEY})
    LEFT JOIN ({RULE_RANKS}) USING ({KEY}))
SELECT *, {position(_ORDER_BY_BLEND)} AS rank_no FROM ranks"""

TEMPLATE_RANKS = f"""
SELECT row_seq, {KEY}, rank_no FROM rank_template LEFT JOIN ({RANKS_BY_SCORE}) USING ({KEY})"""

UNPRICED_DATES = f"""
WITH priced AS (
    SELECT {KEY}, true AS found FROM price_feed
    UNION SELECT {KEY}, true FROM supplemental_prices
    UNION SELECT {KEY}, true FROM stock_prices),
dates AS (
    SELECT trade_date, count(*) AS n_requested, count(*) FILTER (found IS NULL) AS n_missing,
           min(row_seq) FILTER (found IS NULL) AS first_row_seq
    FROM rank_template LEFT JOIN priced USING ({KEY}) GROUP BY trade_date)
SELECT *, row_number() OVER (ORDER BY first_row_seq) <= 10 AS is_named
FROM dates WHERE n_missing > 0"""

RANKING_FILE_LINES = f"""
SELECT row_number() OVER (ORDER BY first_seq) AS line_no,
       strftime(s.trade_date, '%Y-%m-%d') AS trade_date, securities_code,
       {position(_ORDER_BY_SCORE, "s.trade_date")} AS rank_no
FROM ({LIVE_SCORES}) s
JOIN (SELECT {KEY}, min(row_seq) AS first_seq FROM rank_template GROUP BY ALL) USING ({KEY})"""

RULE_HISTORY_LINES = f"""
WITH ranks AS (
    SELECT row_seq, {KEY}, {position(_ORDER_BY_RULE)} AS rank_no
    FROM ({POINT_IN_TIME_RULE_FEATURES}) JOIN ({BARS}) USING ({KEY})),
lines AS (SELECT *, length(concat_ws(',', {KEY}, rank_no)) + 1 AS n_bytes FROM ranks)
SELECT row_number() OVER (ORDER BY row_seq) AS line_no,
       (length('Date,SecuritiesCode,Rank') + 1 + sum(n_bytes) OVER (ORDER BY row_seq)
           - n_bytes)::BIGINT AS byte_offset,
       strftime(trade_date, '%Y-%m-%d') AS trade_date, securities_code, rank_no
FROM lines"""
