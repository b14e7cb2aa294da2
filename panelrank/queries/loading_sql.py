"""DuckDB reference queries for :mod:`panelrank.queries.loading`."""

from panelrank.queries.shared_sql import (
    KEY,
    first_delivered_sql,
    parse_decimal_sql,
    merge_sources_sql,
)

VALUE_COLUMNS = """open_price, high_price, low_price, close_price, volume, adjustment_factor,
    expected_dividend, supervision_flag"""

KNOWN_HEADERS = """['RowId', 'Date', 'SecuritiesCode', 'Open', 'High', 'Low', 'Close', 'Volume',
    'AdjustmentFactor', 'ExpectedDividend', 'SupervisionFlag', 'Target']"""


def _fields(line: str) -> str:
    field_pattern = '("([^"]|"")*"|[^",]*)'
    return f"""CASE WHEN regexp_full_match({line}, '{field_pattern}(,{field_pattern})*') THEN [
        CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END
        FOR f IN regexp_extract_all({line} || ',', '{field_pattern},', 1)] END"""


def _select_bars_with_source(table: str, condition: str = "true") -> str:
    return f"SELECT *, '{table}' AS source_name FROM ({first_delivered_sql(table, condition)})"


def select_history_since(cutoff: str) -> str:
    """Build SQL that selects bars on or after ``cutoff`` and before the first feed delivery."""
    condition = f"""trade_date >= DATE '{cutoff}'
        AND coalesce(trade_date < (SELECT min(delivery_date) FROM price_feed), true)"""
    merged_bars = merge_sources_sql(
        first_delivered_sql("supplemental_prices", condition),
        first_delivered_sql("stock_prices", condition),
    )
    return f"SELECT {KEY}, close_price, adjustment_factor, expected_dividend FROM ({merged_bars})"


FILE_HEADERS = rf"""
SELECT *, coalesce({_fields("nullif(regexp_replace(lines[1], '^' || chr(65279), ''), '')")}, [])
    AS header
FROM (SELECT file_id, file_name, regexp_split_to_array(csv_text, '\r?\n') AS lines
      FROM price_files)"""

PARSED_LINES = rf"""
WITH lines AS (
    SELECT file_id, header, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
    FROM ({FILE_HEADERS})),
split AS (SELECT *, {_fields("line")} AS fields FROM lines WHERE line_no > 1 AND line != ''),
bound AS (
    SELECT *, [CASE WHEN f NOT IN ('', 'NA', 'NaN', 'inf', '-inf') THEN f END FOR f IN
               [trim(fields[list_position(header, known)], ' ') FOR known IN {KNOWN_HEADERS}]] AS v
    FROM split),
typed AS (
    SELECT file_id, line_no, len(fields) = len(header) AS fits, list_count(v) AS n_given,
           v[1] AS row_id,
           CASE WHEN regexp_full_match(v[2], '\d\d\d\d-\d\d-\d\d') AND v[2] NOT LIKE '0000%'
                THEN try_cast(v[2] AS DATE) END AS trade_date,
           CASE WHEN regexp_full_match(v[3], '[+-]?\d+')
                THEN try_cast(v[3] AS BIGINT) END AS securities_code,
           {parse_decimal_sql("v[4]")} AS open_price, {parse_decimal_sql("v[5]")} AS high_price,
           {parse_decimal_sql("v[6]")} AS low_price, {parse_decimal_sql("v[7]")} AS close_price,
           CASE WHEN regexp_full_match(v[8], '[+-]?\d+(\.0)?')
                THEN try_cast(v[8] AS BIGINT) END AS volume,
           {parse_decimal_sql("v[9]")} AS adjustment_factor,
           {parse_decimal_sql("v[10]")} AS expected_dividend,
           CASE lower(v[11]) WHEN 'true' THEN true WHEN 'false' THEN false END AS supervision_flag,
           {parse_decimal_sql("v[12]")} AS target_return
    FROM bound)
SELECT * EXCLUDE (fits, n_given),
       coalesce(fits, false) AND trade_date NOT NULL AND securities_code NOT NULL
       AND n_given = 2 + list_count([
           length(row_id), open_price, high_price, low_price, close_price, volume,
           adjustment_factor, expected_dividend, supervision_flag::INTEGER, target_return])
       AS accepted
FROM typed"""

ACCEPTED_LINES = f"SELECT * EXCLUDE (accepted) FROM ({PARSED_LINES}) WHERE accepted"

_IS_REQUESTED_DATE = "trade_date IN (SELECT trade_date FROM rank_template)"
SCORING_PRICES = f"""
SELECT {KEY}, {VALUE_COLUMNS}, source_name
FROM ({merge_sources_sql(_select_bars_with_source("price_feed", _IS_REQUESTED_DATE), _select_bars_with_source("supplemental_prices", _IS_REQUESTED_DATE))})"""

PRICE_HISTORY = f"""
WITH stored AS ({merge_sources_sql(_select_bars_with_source("supplemental_prices"), _select_bars_with_source("stock_prices"))}),
feed AS (
    SELECT f.*, stored.target_return FROM ({_select_bars_with_source("price_feed")}) f LEFT JOIN stored USING ({KEY}))
SELECT {KEY}, {VALUE_COLUMNS}, target_return, source_name FROM ({merge_sources_sql("FROM feed", "FROM stored")})"""

SEED_HISTORY = select_history_since("2022-07-01")
