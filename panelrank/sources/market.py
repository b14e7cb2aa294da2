"""Input tables, each stored as a ``<name>.parquet`` file or directory in a single folder.

``row_seq`` is a row's position in its source and is the only defined row ordering. The combination
of date and code is not guaranteed to be unique in any table.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from panelrank.storage import exists

PRICES = "stock_prices"
SUPPLEMENT = "supplemental_prices"
FEED = "price_feed"
PRICE_FILES = "price_files"
STOCK_LIST = "stock_list"
TEMPLATE = "rank_template"
LIVE_SCORES = "live_scores"
BACKTEST_SCORES = "backtest_scores"
SUBMISSIONS = "submissions"

KEY_SCHEMA = "trade_date date, securities_code bigint"
VALUE_SCHEMA = """open_price double, high_price double, low_price double, close_price double,
    volume bigint, adjustment_factor double, expected_dividend double, supervision_flag boolean"""
BAR_SCHEMA = f"{KEY_SCHEMA}, {VALUE_SCHEMA}"

SCHEMAS = {
    PRICES: f"row_seq bigint, row_id string, {BAR_SCHEMA}, target_return double",
    SUPPLEMENT: f"row_seq bigint, row_id string, {BAR_SCHEMA}, target_return double",
    FEED: f"row_seq bigint, delivery_date date, row_id string, {BAR_SCHEMA}",
    PRICE_FILES: "file_id bigint, file_name string, csv_text string",
    STOCK_LIST: """securities_code bigint, security_name string, market_section string,
        sector33_code string, sector17_code string, size_code string, market_cap double,
        issued_shares double, universe0 boolean""",
    TEMPLATE: f"row_seq bigint, {KEY_SCHEMA}",
    LIVE_SCORES: f"row_seq bigint, {KEY_SCHEMA}, score double",
    BACKTEST_SCORES: f"row_seq bigint, model_name string, {KEY_SCHEMA}, score double",
    SUBMISSIONS: f"submission_id bigint, {KEY_SCHEMA}, given_rank int",
}


@dataclass(frozen=True)
class MarketTables:
    """Reader for the input tables in a folder."""

    spark: SparkSession
    folder: str

    def path(self, table: str) -> str:
        """Return the table's Parquet path."""
        return f"{self.folder}/{table}.parquet"

    def has(self, table: str) -> bool:
        """Return whether the table exists. Use this to check for optional inputs."""
        return exists(self.spark, self.path(table))

    def require(self, *tables: str) -> None:
        """Raise ``FileNotFoundError`` if any of the tables are missing, listing each missing path."""
        missing_paths = [self.path(table) for table in tables if not self.has(table)]
        if missing_paths:
            raise FileNotFoundError(
                f"required input not found: {', '.join(missing_paths)}"
            )

    def read(self, table: str) -> DataFrame:
        """Read the table's raw rows, including duplicates."""
        self.require(table)
        return self.spark.read.schema(SCHEMAS[table]).parquet(self.path(table))
