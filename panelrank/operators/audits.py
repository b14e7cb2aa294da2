"""Data quality reports showing where the price sources violate the assumptions of other jobs."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, row_number

from panelrank.columns import (
    BAR_VALUES,
    CLOSE,
    CODE,
    DATE,
    DELIVERY,
    FACTOR,
    KEY,
    LABEL,
    SEQ,
)
from panelrank.operators.adjustment import with_adjusted_close
from panelrank.operators.bars import IS_ON_TIME, nullify_non_finite, union_all
from panelrank.operators.reversal import with_restated_rule_score, with_rule_score

# Differences within these tolerances are treated as rounding error.
PRICE_TOLERANCE = 0.06
RETURN_TOLERANCE = 1e-9


def build_trading_calendar(prices: DataFrame) -> DataFrame:
    """Return each date with a zero-based index and its row, bar, close and label counts."""
    daily_counts = (
        _deduplicate_with_counts(prices)
        .groupBy(DATE)
        .agg(
            F.expr("sum(n_rows) AS n_rows"),
            F.expr("count(*) AS n_securities"),
            F.expr(f"count({CLOSE}) AS n_priced"),
            F.expr(f"count({LABEL}) AS n_labelled"),
        )
    )
    return _with_day_number(daily_counts).select(
        DATE, "day_no", *daily_counts.columns[1:]
    )


def find_duplicate_keys(prices: DataFrame) -> DataFrame:
    """Return duplicate keys. ``n_versions`` is 1 for exact duplicates and higher for conflicts."""
    return (
        nullify_non_finite(prices)
        .groupBy(*KEY, *BAR_VALUES, LABEL)
        .agg(F.expr("count(*) AS copies"), F.expr(f"min({SEQ}) AS {SEQ}"))
        .groupBy(*KEY)
        .agg(
            F.expr("sum(copies) AS n_rows"),
            F.expr("count(*) AS n_versions"),
            F.expr(f"min({SEQ}) AS kept_row_seq"),
            F.expr(f"min_by({CLOSE}, {SEQ}) AS kept_close"),
            F.expr(f"min({CLOSE}) AS min_close"),
            F.expr(f"max({CLOSE}) AS max_close"),
        )
        .filter("n_rows > 1")
    )


def overlapping_keys(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Return keys found in multiple sources, with ``in_<source>`` and value mismatch flags."""
    combined_df = union_all(
        prices.selectExpr(*KEY, CLOSE, FACTOR, f"{SEQ} AS {name}_seq")
        for name, prices in sources.items()
    )

    def build_mismatch_sql(expr: str) -> str:
        # Wrap each value in an array to distinguish a NULL value from a key missing in that source.
        source_values = ", ".join(
            f"IF(count({name}_seq) > 0, array(min_by({expr}, {name}_seq)), array())"
            for name in sources
        )
        return f"size(array_distinct(concat({source_values}))) > 1"

    return (
        nullify_non_finite(combined_df)
        .groupBy(*KEY)
        .agg(
            *[F.expr(f"count({name}_seq) > 0 AS in_{name}") for name in sources],
            F.expr(f"{build_mismatch_sql(f'{CLOSE} + 0D')} AS close_differs"),
            F.expr(f"{build_mismatch_sql(f'{FACTOR} + 0D')} AS factor_differs"),
        )
        .filter(" + ".join(f"int(in_{name})" for name in sources) + " > 1")
    )


def compute_security_coverage(prices: DataFrame, stock_list: DataFrame) -> DataFrame:
    """Report price history completeness for each security in the prices or the stock list."""
    calendar = _with_day_number(prices.select(DATE).distinct())
    coverage_df = (
        _deduplicate_with_counts(prices)
        .join(broadcast(calendar), DATE)
        .groupBy(CODE)
        .agg(
            F.expr("sum(n_rows) AS n_rows"),
            F.expr("count(*) AS n_bars"),
            F.expr(f"min({DATE}) AS first_date"),
            F.expr(f"max({DATE}) AS last_date"),
            F.expr("max(day_no) - min(day_no) + 1 - count(*) AS n_missed_dates"),
            F.expr(f"count_if({CLOSE} IS NULL) AS n_null_closes"),
            F.expr(f"count_if({FACTOR} != 0 AND {FACTOR} != 1) AS n_splits"),
        )
    )
    listed_df = stock_list.selectExpr(CODE, "true AS is_listed")
    return listed_df.join(coverage_df, CODE, "full").fillna(False).fillna(0)


def find_adjustment_mismatches(bars: DataFrame) -> DataFrame:
    """Compare the two adjusted closes, and restated vs. point-in-time returns, per security."""
    comparison_df = (
        with_adjusted_close(bars)
        .withColumnRenamed("adjusted_close", "plain_close")
        .transform(with_restated_rule_score)
        .withColumnRenamed("return_1day", "restated_return")
        .transform(with_rule_score)
        .withColumn("gap", F.expr("abs(restated_return - return_1day)"))
    )
    return comparison_df.groupBy(CODE).agg(
        F.expr("count(*) AS n_bars"),
        F.expr("count_if(isnull(plain_close) != isnull(adjusted_close)) AS n_one_null"),
        F.expr(
            f"count_if(abs(plain_close - adjusted_close) > {PRICE_TOLERANCE}D) AS n_apart"
        ),
        F.expr(f"count_if(gap > {RETURN_TOLERANCE}D) AS n_restated"),
        F.expr(f"max(IF(gap > {RETURN_TOLERANCE}D, gap, 0D)) AS max_return_gap"),
    )


def count_delivery_rows(feed: DataFrame) -> DataFrame:
    """Count the served, superseded, late and replayed rows in each delivery."""
    return (
        feed.groupBy(DELIVERY, *KEY, SEQ)
        .agg(F.expr("count(*) AS copies"))
        .groupBy(DELIVERY, *KEY)
        .agg(F.expr("sum(copies) AS copies"), F.expr("count(*) AS quotes"))
        .groupBy(DELIVERY)
        .agg(
            F.expr("sum(copies) AS n_rows"),
            F.expr(f"count_if({IS_ON_TIME}) AS n_served"),
            F.expr(f"sum(IF({IS_ON_TIME}, quotes - 1, 0)) AS n_repeated"),
            F.expr(f"sum(IF({IS_ON_TIME}, 0, quotes)) AS n_late"),
            F.expr("sum(copies - quotes) AS n_replayed"),
            F.expr(f"max(nullif(datediff({DELIVERY}, {DATE}), 0)) AS max_days_late"),
        )
    )


def _deduplicate_with_counts(prices: DataFrame) -> DataFrame:
    """Deduplicate by key, keeping the first row and adding the original row count as ``n_rows``."""
    first_values = [
        F.expr(f"min_by({name}, {SEQ}) AS {name}") for name in (CLOSE, FACTOR, LABEL)
    ]
    return nullify_non_finite(
        prices.groupBy(*KEY).agg(F.expr("count(*) AS n_rows"), *first_values)
    )


def _with_day_number(dates_df: DataFrame) -> DataFrame:
    """Add a zero-based ``day_no``. With one row per date, the unpartitioned window stays small."""
    return dates_df.withColumn("day_no", row_number().over(Window.orderBy(DATE)) - 1)
