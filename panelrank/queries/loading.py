"""Queries that ingest and merge price sources."""

import datetime

from pyspark.sql import DataFrame, SparkSession

from panelrank.columns import SEQ
from panelrank.operators.bars import collect_distinct_dates
from panelrank.plans.history import (
    HISTORY_CUTOFF,
    PriceHistory,
    get_history_before_feed,
    ingest_files,
    get_scoring_prices,
)
from panelrank.sources.market import (
    FEED,
    PRICE_FILES,
    PRICES,
    SUPPLEMENT,
    TEMPLATE,
    MarketTables,
)
from panelrank.storage import resolve_output_folder, write_table


def ingest_price_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    with_label: bool = True,
) -> DataFrame:
    """Load archived price files of any layout into one typed table, quarantining invalid lines."""
    files = MarketTables(spark, data_dir).read(PRICE_FILES)
    return ingest_files(
        files,
        resolve_output_folder(spark, output_dir, "ingest_price_files"),
        with_label,
    )


def merge_scoring_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one unlabelled bar per key for the template dates.

    The feed takes precedence over the supplemental prices.
    """
    market = MarketTables(spark, data_dir)
    return get_scoring_prices(
        market, collect_distinct_dates(market.read(TEMPLATE))
    ).drop(SEQ)


def upsert_price_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert training, supplemental and feed prices in that order and return the stored history."""
    market = MarketTables(spark, data_dir)
    history = PriceHistory(
        spark, resolve_output_folder(spark, output_dir, "upsert_price_history")
    )
    for table in (PRICES, SUPPLEMENT, FEED):
        history.merge(market.read(table), table)
    return history.read()


def seed_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: datetime.date = HISTORY_CUTOFF,
) -> DataFrame:
    """Store closes, adjustment factors and dividends from ``cutoff`` up to the first served date."""
    history = get_history_before_feed(MarketTables(spark, data_dir), cutoff)
    return write_table(
        history,
        resolve_output_folder(spark, output_dir, "seed_history"),
        "seed_history",
    )
