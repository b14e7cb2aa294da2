"""DuckDB equivalents of the :mod:`panelrank.queries.training` queries that need no model."""

from panelrank.queries.features_sql import with_split
from panelrank.queries.shared_sql import BARS, IS_COMPLETE, KEY

HOLDOUT_SPLIT = f"SELECT {KEY}, target_return, split_name FROM ({with_split(BARS)})"

RANGE_COHORTS = f"""
WITH ranges AS (
    SELECT securities_code, count(*) AS n_bars,
           max(target_return) - min(target_return) AS target_range
    FROM ({BARS}) WHERE {IS_COMPLETE} GROUP BY securities_code)
SELECT *, CASE WHEN row_number() OVER (ORDER BY target_range, securities_code)
                    <= least(1000, count(*) OVER () // 2)
               THEN 'train' ELSE 'valid' END AS cohort
FROM ranges"""
