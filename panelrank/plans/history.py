"""Jobs that ingest price sources and merge them into price histories."""

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, expr, get, lit

from panelrank.columns import BAR_VALUES, DATE, DELIVERY, KEY, LABEL, SEQ
from panelrank.operators.bars import (
    DATE_DESC_WINDOW,
    merge_bars_by_security,
    collect_distinct_dates,
    deduplicate_by_arrival,
    filter_by_dates,
)
from panelrank.operators.reversal import RULE_INPUTS
from panelrank.operators.securities import build_security_dimension
from panelrank.operators.template import with_repeat_flag
from panelrank.sources.bar_table import BarTable
from panelrank.sources.csv_files import (
    read_price_csv,
    read_stock_list_csv,
    read_template_csv,
)
from panelrank.sources.layouts import PRICE_LAYOUT, UNLABELLED_PRICE_LAYOUT
from panelrank.sources.market import (
    BAR_SCHEMA,
    FEED,
    PRICES,
    STOCK_LIST,
    SUPPLEMENT,
    TEMPLATE,
    MarketTables,
)
from panelrank.sources.price_files import split_into_lines, parse_lines
from panelrank.storage import write_table

# Daily serving excludes prices before this date.
HISTORY_CUTOFF = datetime.date(2022, 7, 1)


def import_csv(market: MarketTables, table: str, path: str) -> None:
    """Load CSV files in the exchange's format as a new input table of ``market``.

    Test price files have no delivery date, so it is set to each row's trade date.
    """
    if table in (PRICES, SUPPLEMENT):
        df = read_price_csv(market.spark, path)
    elif table == FEED:
        df = read_price_csv(market.spark, path, with_label=False)
        df = df.withColumn(DELIVERY, col(DATE))
    elif table == STOCK_LIST:
        df = read_stock_list_csv(market.spark, path)
    elif table == TEMPLATE:
        df = read_template_csv(market.spark, path)
    else:
        raise ValueError(f"{table} has no CSV format")
    df.write.parquet(market.path(table))


def load_security_dimension(spark: SparkSession, path: str, folder: str) -> DataFrame:
    """Read the security list CSV and write it as the typed ``securities`` dimension table."""
    return write_table(
        build_security_dimension(read_stock_list_csv(spark, path)), folder, "securities"
    )


def load_template(spark: SparkSession, path: str) -> DataFrame:
    """Read the template CSV, adding a zero-based ``template_pos`` and a duplicate flag."""
    return with_repeat_flag(read_template_csv(spark, path)).withColumnRenamed(
        SEQ, "template_pos"
    )


def ingest_files(files: DataFrame, folder: str, with_label: bool = True) -> DataFrame:
    """Parse archived price files into ``prices`` and ``rejected_lines``, and return ``prices``."""
    layout = PRICE_LAYOUT if with_label else UNLABELLED_PRICE_LAYOUT
    lines = parse_lines(split_into_lines(files), layout).persist()
    try:
        prices = write_table(
            lines.filter("reason IS NULL").drop("line", "reason"), folder, "prices"
        )
        rejected = lines.filter("reason IS NOT NULL").select(
            "file_id", "line_no", "reason", "line"
        )
        write_table(rejected, folder, "rejected_lines")
        return prices
    finally:
        lines.unpersist()


def get_scoring_prices(
    market: MarketTables, dates: Sequence[datetime.date]
) -> DataFrame:
    """Return unlabelled bars for the scoring dates. The feed overrides the optional supplement."""
    tables = [FEED, SUPPLEMENT] if market.has(SUPPLEMENT) else [FEED]
    sources = [
        filter_by_dates(market.read(table), dates).selectExpr(
            *KEY, SEQ, *BAR_VALUES, f"{i} AS _source"
        )
        for i, table in enumerate(tables)
    ]
    source_name = get(lit(tables), "_source").alias("source_name")
    return merge_bars_by_security(*sources).select(*KEY, SEQ, *BAR_VALUES, source_name)


def get_history_before_feed(
    market: MarketTables,
    cutoff: datetime.date | None = HISTORY_CUTOFF,
    value_cols: Sequence[str] = RULE_INPUTS,
) -> DataFrame:
    """Return the serving history before the first feed delivery; see :func:`get_history_before`."""
    first_delivery_date = market.read(FEED).agg(F.min(DELIVERY)).first()[0]
    return get_history_before(market, first_delivery_date, cutoff, value_cols)


def get_history_before(
    market: MarketTables,
    end_date: datetime.date | None,
    cutoff: datetime.date | None = HISTORY_CUTOFF,
    value_cols: Sequence[str] = RULE_INPUTS,
) -> DataFrame:
    """Return bar keys and ``value_cols`` from ``cutoff`` (inclusive) to ``end_date`` (exclusive).

    ``None`` disables either bound. The supplement is required and overrides the training prices.
    """
    date_filter = f"""{DATE} >= DATE '{cutoff or datetime.date.min}'
        AND {DATE} < DATE '{end_date or datetime.date.max}'"""
    sources = [market.read(table).filter(date_filter) for table in (SUPPLEMENT, PRICES)]
    return merge_bars_by_security(*sources, sequence=DATE_DESC_WINDOW).select(
        *KEY, *value_cols
    )


def get_day_after_training(market: MarketTables) -> datetime.date:
    """Return the day after the latest training date, or ``date.min`` if there are no prices."""
    return (
        market.read(PRICES).agg(date_add(F.max(DATE), 1)).first()[0]
        or datetime.date.min
    )


class PriceHistory:
    """A persistent table of bars, updated by upserting each new source."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        schema = f"{BAR_SCHEMA}, {LABEL} double, source_name string"
        self._table = BarTable(spark, f"{folder}/price_history", schema)

    def read(self) -> DataFrame:
        """Return the current bars, each with the name of the source that last wrote it."""
        return self._table.read()

    def merge(self, prices: DataFrame, source_name: str) -> None:
        """Deduplicate and upsert ``prices``, preserving stored labels if it has no label column."""
        bars = deduplicate_by_arrival(prices)
        if LABEL not in bars.columns:
            bars = self._with_stored_labels(bars, collect_distinct_dates(prices))
        source_col = lit(source_name).alias("source_name")
        self._table.upsert(bars.select(*KEY, *BAR_VALUES, LABEL, source_col))

    def _with_stored_labels(
        self, bars: DataFrame, dates: Sequence[datetime.date]
    ) -> DataFrame:
        if not self._table.exists():
            return bars.withColumn(LABEL, expr("double(NULL)"))
        return bars.join(
            filter_by_dates(self.read(), dates).select(*KEY, LABEL), [*KEY], "left"
        )
