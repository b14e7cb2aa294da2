"""Backtests for rules, signals, external models and submitted rankings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from panelrank.columns import CODE, DATE, KEY, LABEL, MODEL, RANK, SCORE, SUBMISSION
from panelrank.functions.statistics import pearson, rmse
from panelrank.operators.bars import (
    DATE_DESC_WINDOW,
    collect_distinct_dates,
    deduplicate_by_arrival,
    labelled,
    filter_by_dates,
    with_labels,
)
from panelrank.operators.portfolio import summarise_spreads
from panelrank.operators.ranking import BlendWeights, rank_by_score
from panelrank.operators.reversal import with_rule_score
from panelrank.operators.securities import build_security_dimension
from panelrank.operators.validation import CHECKS, IS_VALID, compute_ranking_checks
from panelrank.plans import backtests
from panelrank.plans.ensemble import compute_historical_ranks
from panelrank.plans.features import with_price_features
from panelrank.queries.features import load_history_bars
from panelrank.sources.market import (
    BACKTEST_SCORES,
    PRICES,
    STOCK_LIST,
    SUBMISSIONS,
    MarketTables,
)
from panelrank.sources.reports import write_metrics
from panelrank.storage import materialize, resolve_output_folder, write_table

SIGNALS = (
    "ret_1",
    "ret_2",
    "ret_5",
    "ret_10",
    "ret_20",
    "volume_ratio_20",
    "high_low_spread",
    "close_open_return",
)
PORTFOLIO_SIZES = (5, 50, 200)
WEIGHT_RATIOS = (1, 2, 3)
BLENDS = (
    BlendWeights(0.0, 1.0),
    BlendWeights(0.35, 0.65),
    BlendWeights(0.5, 0.5),
    BlendWeights(0.65, 0.35),
    BlendWeights(1.0, 0.0),
)


def reversal_backtest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backtest one-day reversal (long losers, short winners); save spreads and Sharpe ratio."""
    bars = labelled(
        with_price_features(load_history_bars(spark, data_dir, DATE_DESC_WINDOW))
    )
    folder = resolve_output_folder(spark, output_dir, "reversal_backtest")
    spreads = write_table(backtests.backtest(bars, "ret_1"), folder, "daily_spreads")
    write_metrics(summarise_spreads(spreads), folder)
    return spreads


def rule_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the reversal rule with its dividend penalty by month, without look-ahead bias."""
    bars = labelled(with_rule_score(load_history_bars(spark, data_dir)))
    return backtests.summarise_by_month(
        backtests.compute_daily_spreads(bars, "rule_score")
    ).drop("std_spread")


def feature_signal_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each return, volume and range feature as a standalone ranking signal."""
    bars = labelled(
        with_price_features(load_history_bars(spark, data_dir, DATE_DESC_WINDOW))
    )
    return backtests.backtest_signals(bars, SIGNALS).drop("std_spread")


def score_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily long-short spread for each external model."""
    return backtests.backtest(
        labelled(_load_external_forecasts(spark, data_dir)), f"-{SCORE}", [MODEL]
    )


def fit_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RMSE and pooled correlation between forecasts and labels for each external model."""
    non_null_filter = f"FILTER (WHERE {SCORE} IS NOT NULL AND {LABEL} IS NOT NULL)"
    return (
        _load_external_forecasts(spark, data_dir)
        .groupBy(MODEL)
        .agg(
            expr(f"count(*) {non_null_filter} AS n_pairs"),
            rmse(LABEL, SCORE).alias("rmse"),
            pearson(LABEL, SCORE).alias("pearson"),
            expr(f"min({DATE}) {non_null_filter} AS first_date"),
            expr(f"max({DATE}) {non_null_filter} AS last_date"),
        )
    )


def run_metrics_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each external model's metrics and ranking checks as JSON, and read them back."""
    forecasts = labelled(_load_external_forecasts(spark, data_dir))
    ranked = materialize(rank_by_score(forecasts, by=[MODEL]))
    checks = compute_ranking_checks(
        ranked.select(MODEL, *KEY, RANK), by=[MODEL]
    ).select(MODEL, *CHECKS)
    metrics = backtests.compute_forecast_metrics(ranked, SCORE, [MODEL]).drop(
        "validation_rows"
    )
    folder = resolve_output_folder(spark, output_dir, "run_metrics_report")
    return write_metrics(metrics.join(checks, MODEL), folder)


def portfolio_size_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each external model's Sharpe ratio by portfolio size and max-to-min weight ratio."""
    forecasts = labelled(_load_external_forecasts(spark, data_dir))
    sweep = backtests.sweep_portfolio_sizes(
        forecasts, f"-{SCORE}", [MODEL], PORTFOLIO_SIZES, WEIGHT_RATIOS
    )
    return sweep.drop("std_spread")


def blend_weight_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare Sharpe ratios for each external model, the reversal rule and three blends of both."""
    market = MarketTables(spark, data_dir)
    ranks = labelled(
        compute_historical_ranks(market.read(BACKTEST_SCORES), market.read(PRICES))
    )
    return backtests.sweep_blend_weights(ranks, [MODEL], BLENDS).drop("std_spread")


def portfolio_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weighted long and short positions for each submission."""
    legs = backtests.select_submission_legs(
        MarketTables(spark, data_dir).read(SUBMISSIONS)
    )
    return legs.select(
        SUBMISSION, DATE, "side", "leg_pos", CODE, backtests.GIVEN_RANK, "weight"
    )


def daily_spread_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each submission's daily spread return (long the top 200, short the bottom 200)."""
    market = MarketTables(spark, data_dir)
    return backtests.compute_submission_spreads(
        market.read(SUBMISSIONS), market.read(PRICES)
    )


def submission_leaderboard(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Valid submissions by Sharpe ratio. The others are listed in ``rejected_submissions``."""
    submissions = MarketTables(spark, data_dir).read(SUBMISSIONS)
    checks = materialize(
        compute_ranking_checks(submissions, backtests.GIVEN_RANK, [SUBMISSION])
    )
    folder = resolve_output_folder(spark, output_dir, "submission_leaderboard")
    write_table(checks.filter(f"NOT {IS_VALID}"), folder, "rejected_submissions")
    return backtests.build_leaderboard(daily_spread_returns(spark, data_dir), checks)


def sector_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each submission's total spread return by sector."""
    market = MarketTables(spark, data_dir)
    security_dim = build_security_dimension(market.read(STOCK_LIST))
    return backtests.compute_sector_contributions(
        market.read(SUBMISSIONS), market.read(PRICES), security_dim
    )


def _load_external_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load external forecasts, deduplicated by model, date and security, with available labels."""
    market = MarketTables(spark, data_dir)
    scores = market.read(BACKTEST_SCORES)
    prices = filter_by_dates(market.read(PRICES), collect_distinct_dates(scores))
    return with_labels(
        deduplicate_by_arrival(scores, [MODEL]).select(MODEL, *KEY, SCORE), prices
    )
