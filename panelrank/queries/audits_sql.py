"""DuckDB reference queries for the non-approximate jobs in :mod:`panelrank.queries.audits`."""

from panelrank.queries import features_sql
from panelrank.queries.loading_sql import (
    FILE_HEADERS,
    KNOWN_HEADERS,
    PARSED_LINES,
    VALUE_COLUMNS,
)
from panelrank.queries.shared_sql import (
    BARS,
    KEY,
    first_delivered_sql,
    nullify_non_finite_sql,
)

PRICE_FILE_AUDIT = f"""
SELECT file_id, file_name,
       coalesce(array_to_string([h FOR h IN {KNOWN_HEADERS} IF h NOT IN header], ','), '')
           AS missing_columns,
       len([h FOR h IN header IF h NOT IN {KNOWN_HEADERS}])::INTEGER AS n_extra_columns,
       count(*) FILTER (accepted) AS n_accepted, count(*) FILTER (NOT accepted) AS n_rejected,
       min(trade_date) FILTER (accepted) AS first_date,
       max(trade_date) FILTER (accepted) AS last_date
FROM (SELECT file_id, file_name, header FROM ({FILE_HEADERS}))
LEFT JOIN ({PARSED_LINES}) USING (file_id)
GROUP BY file_id, file_name, header"""

TRADING_CALENDAR = f"""
SELECT trade_date, (row_number() OVER (ORDER BY trade_date) - 1)::INTEGER AS day_no, n_rows,
       count(*) AS n_securities, count(close_price) AS n_priced, count(target_return) AS n_labelled
FROM ({BARS}) JOIN (SELECT trade_date, count(*) AS n_rows FROM stock_prices GROUP BY ALL)
    USING (trade_date)
GROUP BY trade_date, n_rows"""

DUPLICATE_KEYS = f"""
SELECT {KEY}, count(*) AS n_rows, count(DISTINCT ({VALUE_COLUMNS}, target_return)) AS n_versions,
       min(row_seq) AS kept_row_seq, first(close_price ORDER BY row_seq) AS kept_close,
       min(close_price) AS min_close, max(close_price) AS max_close
FROM ({nullify_non_finite_sql("stock_prices")}) GROUP BY {KEY} HAVING count(*) > 1"""

OVERLAPPING_KEYS = f"""
WITH sources AS (
    SELECT *, 'history' AS source FROM ({BARS})
    UNION ALL BY NAME SELECT *, 'supplement' AS source FROM ({first_delivered_sql("supplemental_prices")})
    UNION ALL BY NAME SELECT *, 'feed' AS source FROM ({first_delivered_sql("price_feed")}))
SELECT {KEY}, bool_or(source = 'history') AS in_history,
       bool_or(source = 'supplement') AS in_supplement, bool_or(source = 'feed') AS in_feed,
       count(DISTINCT [close_price]) > 1 AS close_differs,
       count(DISTINCT [adjustment_factor]) > 1 AS factor_differs
FROM sources GROUP BY {KEY} HAVING count(*) > 1"""

SECURITY_COVERAGE = f"""
WITH histories AS (
    SELECT securities_code, count(*) AS n_bars, min(trade_date) AS first_date,
           max(trade_date) AS last_date, count(*) FILTER (close_price IS NULL) AS n_null_closes,
           count(*) FILTER (adjustment_factor NOT IN (0, 1)) AS n_splits
    FROM ({BARS}) GROUP BY securities_code),
codes AS (SELECT securities_code FROM stock_list UNION SELECT securities_code FROM stock_prices)
SELECT c.securities_code,
       c.securities_code IN (SELECT securities_code FROM stock_list) AS is_listed,
       (SELECT count(*) FROM stock_prices p WHERE p.securities_code = c.securities_code) AS n_rows,
       coalesce(h.n_bars, 0) AS n_bars, first_date, last_date,
       (SELECT count(DISTINCT trade_date) FROM stock_prices
        WHERE trade_date BETWEEN first_date AND last_date) - coalesce(h.n_bars, 0)
           AS n_missed_dates,
       coalesce(n_null_closes, 0) AS n_null_closes, coalesce(n_splits, 0) AS n_splits
FROM codes c LEFT JOIN histories h USING (securities_code)"""

ADJUSTMENT_MISMATCHES = f"""
WITH compared AS (
    SELECT securities_code, a.adjusted_close AS plain, b.adjusted_close AS rounded,
           abs(c.return_1day - d.return_1day) AS gap
    FROM ({features_sql.ADJUSTED_CLOSE}) a
    JOIN ({features_sql.ROUNDED_ADJUSTED_CLOSE}) b USING ({KEY})
    JOIN ({features_sql.RESTATED_RULE_FEATURES}) c USING ({KEY})
    JOIN ({features_sql.POINT_IN_TIME_RULE_FEATURES}) d USING ({KEY}))
SELECT securities_code, count(*) AS n_bars,
       count(*) FILTER ((plain IS NULL) != (rounded IS NULL)) AS n_one_null,
       count(*) FILTER (abs(plain - rounded) > 0.06e0) AS n_apart,
       count(*) FILTER (gap > 1e-9) AS n_restated,
       coalesce(max(gap) FILTER (gap > 1e-9), 0) AS max_return_gap
FROM compared GROUP BY securities_code"""

SUBMISSION_CHECKS = """
WITH dates AS (
    SELECT submission_id, trade_date, count(given_rank) = count(DISTINCT given_rank) AS is_unique,
           list(given_rank::BIGINT ORDER BY given_rank) IS NOT DISTINCT FROM range(count(*))
               AS is_good
    FROM submissions GROUP BY ALL)
SELECT submission_id, count(*) AS n_rows, count(DISTINCT trade_date) AS n_dates,
       count(DISTINCT securities_code) AS n_securities, count(*) - count(given_rank) AS rank_nulls,
       bool_and(is_unique) AS rank_unique_per_date, bool_and(is_good) AS rank_zero_based_per_date,
       count(DISTINCT trade_date) FILTER (NOT is_good) AS n_bad_dates,
       min(trade_date) FILTER (NOT is_good) AS first_bad_date
FROM submissions JOIN dates USING (submission_id, trade_date) GROUP BY submission_id"""

_FEATURE_NAMES = [name.strip() for name in features_sql.FEATURE_LIST.split(",")]
FEATURE_PROFILE = f"""
SELECT feature, count(value) AS n_values, count(target_return) - count(value) AS n_nulls,
       min(value) AS min_value, max(value) AS max_value, avg(value) AS mean_value,
       CASE WHEN min(value) < max(value) AND isfinite(corr(value, target_return))
            THEN corr(value, target_return) END AS label_pearson
FROM (SELECT unnest({_FEATURE_NAMES}) AS feature)
LEFT JOIN (SELECT target_return, unnest({_FEATURE_NAMES}) AS feature, unnest(features) AS value
           FROM ({features_sql.FEATURE_MATRIX})) USING (feature)
GROUP BY feature"""
