"""Shared DuckDB SQL fragments for the reference queries that compute expected results.

They favour a direct translation of each definition over performance.
"""

KEY = "trade_date, securities_code"
SECURITY_WINDOW = "PARTITION BY securities_code ORDER BY trade_date"
IS_COMPLETE = "open_price + high_price + low_price + close_price + volume + target_return NOT NULL"
SHARPE = """CASE WHEN min(spread_return) < max(spread_return)
    THEN avg(spread_return) / stddev_pop(spread_return) END"""
SUMMARY = f"count(spread_return) AS n_days, avg(spread_return) AS mean_spread, {SHARPE} AS sharpe"

_BAR_DOUBLE_COLUMNS = (
    "open_price",
    "high_price",
    "low_price",
    "close_price",
    "adjustment_factor",
    "expected_dividend",
)
_DOUBLE_COLUMNS_BY_TABLE = {
    "stock_prices": (*_BAR_DOUBLE_COLUMNS, "target_return"),
    "supplemental_prices": (*_BAR_DOUBLE_COLUMNS, "target_return"),
    "price_feed": _BAR_DOUBLE_COLUMNS,
    "live_scores": ("score",),
    "backtest_scores": ("score",),
    "stock_list": ("market_cap", "issued_shares"),
}


def nullify_non_finite_sql(table: str) -> str:
    """Build SQL that selects from ``table``, replacing non-finite values with NULL."""
    replacements = ", ".join(
        f"CASE WHEN isfinite({c}) THEN {c} END AS {c}"
        for c in _DOUBLE_COLUMNS_BY_TABLE[table]
    )
    return f"SELECT * REPLACE ({replacements}) FROM {table}"


def deduplicate_sql(query: str, order_by: str, key: str = KEY) -> str:
    """Build SQL that keeps the first row per key, ordered by ``order_by``."""
    return f"""SELECT * FROM ({query})
    QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY {order_by}) = 1"""


def first_delivered_sql(table: str, condition: str = "true", key: str = KEY) -> str:
    """Build SQL that filters ``table`` and keeps the first row per key in arrival order."""
    return deduplicate_sql(
        f"{nullify_non_finite_sql(table)} WHERE {condition}", "row_seq", key
    )


def merge_sources_sql(*sources: str) -> str:
    """Build SQL that merges sources into one bar per key; sources listed first take precedence."""
    union_sql = " UNION ALL BY NAME ".join(
        f"SELECT *, {priority} AS priority FROM ({query})"
        for priority, query in enumerate(sources)
    )
    return (
        f"SELECT * EXCLUDE (priority) FROM ({deduplicate_sql(union_sql, 'priority')})"
    )


def position(order_by: str, partition_by: str = "trade_date") -> str:
    """Build SQL for the zero-based row number within each partition."""
    return f"(row_number() OVER (PARTITION BY {partition_by} ORDER BY {order_by}) - 1)::INTEGER"


def parse_decimal_sql(text: str) -> str:
    """Build SQL that parses ASCII decimal text as DOUBLE, or NULL if invalid or non-finite."""
    pattern = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
    return f"""CASE WHEN regexp_full_match({text}, '{pattern}')
        AND isfinite(try_cast({text} AS DOUBLE)) THEN try_cast({text} AS DOUBLE) END"""


BARS = first_delivered_sql("stock_prices")
SERVED_BARS = first_delivered_sql("price_feed", "delivery_date = trade_date")
LIVE_SCORES = first_delivered_sql("live_scores")
MODEL_SCORES = first_delivered_sql("backtest_scores", key=f"model_name, {KEY}")

SECURITY_DIMENSION = f"""
SELECT securities_code,
       {parse_decimal_sql("trim(sector33_code, ' ')")} AS sector33_code,
       {parse_decimal_sql("trim(sector17_code, ' ')")} AS sector17_code,
       {parse_decimal_sql("trim(size_code, ' ')")} AS size_code,
       market_cap, issued_shares, coalesce(universe0, false)::TINYINT AS universe0
FROM ({nullify_non_finite_sql("stock_list")})"""
