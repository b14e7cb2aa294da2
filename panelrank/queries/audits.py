"""Data quality checks and profiling for input tables and features."""

from pyspark.sql import DataFrame, SparkSession

from panelrank.columns import MODEL, SPLIT, SUBMISSION
from panelrank.operators import audits, profiles
from panelrank.operators.bars import DATE_DESC_WINDOW, deduplicate_by_arrival
from panelrank.operators.validation import (
    approximate_profile,
    compute_ranking_checks,
    require_valid,
)
from panelrank.plans.backtests import GIVEN_RANK
from panelrank.plans.features import FEATURES, labelled_features, build_split_features
from panelrank.queries.features import load_history_bars
from panelrank.sources.market import (
    BACKTEST_SCORES,
    FEED,
    PRICE_FILES,
    PRICES,
    STOCK_LIST,
    SUBMISSIONS,
    SUPPLEMENT,
    MarketTables,
)
from panelrank.sources.price_files import audit_files


def price_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing columns and accepted and rejected line counts for each price file."""
    return audit_files(MarketTables(spark, data_dir).read(PRICE_FILES))


def trading_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trading days in the price history and the size of each day's cross-section."""
    return audits.build_trading_calendar(MarketTables(spark, data_dir).read(PRICES))


def price_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate (date, security) keys in the prices and report whether their rows conflict."""
    return audits.find_duplicate_keys(MarketTables(spark, data_dir).read(PRICES))


def source_overlap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keys present in multiple price sources and flag mismatched values."""
    market = MarketTables(spark, data_dir)
    tables = {"history": PRICES, "supplement": SUPPLEMENT, "feed": FEED}
    return audits.overlapping_keys(
        {name: market.read(table) for name, table in tables.items()}
    )


def security_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each security's history completeness and whether it is in the security list."""
    market = MarketTables(spark, data_dir)
    return audits.compute_security_coverage(
        market.read(PRICES), market.read(STOCK_LIST)
    )


def adjustment_disagreements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the two adjusted closes, and restated versus point-in-time returns, per security."""
    return audits.find_adjustment_mismatches(
        load_history_bars(spark, data_dir, DATE_DESC_WINDOW)
    )


def validate_submissions(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Validate and profile every submitted ranking. With ``strict``, raise if any is invalid."""
    checks = compute_ranking_checks(
        MarketTables(spark, data_dir).read(SUBMISSIONS), GIVEN_RANK, [SUBMISSION]
    )
    if strict:
        require_valid(checks)
    return checks


def approx_ranking_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile submitted rankings cheaply using approximate distinct counts."""
    return approximate_profile(
        MarketTables(spark, data_dir).read(SUBMISSIONS), GIVEN_RANK, [SUBMISSION]
    )


def feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the null count, range, mean and label correlation for each of the 32 features."""
    return profiles.profile_features(
        labelled_features(MarketTables(spark, data_dir)), FEATURES
    )


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of the 32 features in the training and holdout sets to detect drift."""
    features_df = build_split_features(MarketTables(spark, data_dir))
    return profiles.approximate_quantiles(features_df, FEATURES, [SPLIT])


def approx_daily_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate daily median score for each external model."""
    scores = deduplicate_by_arrival(
        MarketTables(spark, data_dir).read(BACKTEST_SCORES), [MODEL]
    )
    return profiles.approximate_daily_median(scores, by=[MODEL])
