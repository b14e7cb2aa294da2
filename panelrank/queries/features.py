"""Price history feature queries, covering individual feature groups and full feature tables."""

from pyspark.sql import DataFrame, SparkSession

from panelrank.columns import CLOSE, DATE, DIVIDEND, KEY, SEQ
from panelrank.operators import (
    adjustment,
    long_horizon,
    reversal,
    securities,
    short_horizon,
)
from panelrank.operators.bars import (
    DATE_DESC_WINDOW,
    DATE_ASC_WINDOW,
    merge_bars_by_security,
    complete,
    deduplicate_by_arrival,
    get_served_bars,
)
from panelrank.plans.batch_scoring import requested_features
from panelrank.plans.features import (
    FeatureStore,
    export_feature_matrix,
    build_serving_features,
    build_split_features,
)
from panelrank.sources.market import FEED, PRICES, STOCK_LIST, SUPPLEMENT, MarketTables
from panelrank.sources.reports import write_feature_names
from panelrank.storage import resolve_output_folder, write_table


def load_history_bars(
    spark: SparkSession, data_dir: str, window_spec: str = DATE_ASC_WINDOW
) -> DataFrame:
    """Load the training price bars, partitioned and sorted to match ``window_spec``."""
    return merge_bars_by_security(
        MarketTables(spark, data_dir).read(PRICES), sequence=window_spec
    )


def adjusted_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Back-adjust each close for later splits so that prices are comparable over time."""
    bars = adjustment.with_adjusted_close(
        load_history_bars(spark, data_dir, DATE_DESC_WINDOW)
    )
    return bars.select(*KEY, CLOSE, "cumulative_factor", "adjusted_close")


def adjusted_close_rounded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the adjusted closes used by the reversal rule, rounded to 0.1 and forward-filled."""
    bars = adjustment.with_rounded_adjusted_close(
        load_history_bars(spark, data_dir, DATE_DESC_WINDOW)
    )
    return bars.select(*KEY, "cumulative_factor", "adjusted_close", "is_filled")


def forward_fill_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill each security's last valid close and record its source date."""
    bars = adjustment.with_filled_close(load_history_bars(spark, data_dir))
    return bars.select(*KEY, "filled_close", "source_date")


def short_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute split-adjusted returns over 1, 2, 5, 10 and 20 bars."""
    closes = adjusted_close(spark, data_dir).select(*KEY, "adjusted_close")
    return short_horizon.with_short_returns(closes).drop("adjusted_close")


def lagged_return_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily return mean and standard deviation over the previous 5, 10 and 20 bars."""
    returns = short_returns(spark, data_dir).select(*KEY, "ret_1")
    return short_horizon.with_return_statistics(returns).drop("ret_1")


def volume_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ratio of daily volume to the security's mean over the previous 20 bars."""
    bars = load_history_bars(spark, data_dir, DATE_DESC_WINDOW)
    return short_horizon.with_volume_ratio(bars.select(*KEY, "volume"))


def bar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute single-bar features: price range, intraday return, flags and calendar fields."""
    bars = deduplicate_by_arrival(MarketTables(spark, data_dir).read(PRICES))
    return short_horizon.with_bar_features(bars).select(
        *KEY,
        "high_low_spread",
        "close_open_return",
        DIVIDEND,
        "dividend_flag",
        "supervision_flag",
        "day_of_week",
        "month_no",
    )


def enrich_securities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join sector, size and universe attributes to each bar, retaining unlisted securities."""
    dimension = securities.build_security_dimension(
        MarketTables(spark, data_dir).read(STOCK_LIST)
    )
    return securities.with_security_features(
        load_history_bars(spark, data_dir).select(*KEY), dimension
    )


def feature_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build and store the batch model's 32 features for every bar."""
    market = MarketTables(spark, data_dir)
    store = FeatureStore(
        spark, resolve_output_folder(spark, output_dir, "feature_table")
    )
    store.build(market.read(PRICES), market.read(STOCK_LIST))
    return store.read()


def incremental_feature_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the feature table, then refresh it incrementally with the supplemental prices."""
    market = MarketTables(spark, data_dir)
    store = FeatureStore(
        spark, resolve_output_folder(spark, output_dir, "incremental_feature_refresh")
    )
    store.build(market.read(PRICES), market.read(STOCK_LIST))
    store.refresh(market.read(SUPPLEMENT), market.read(STOCK_LIST))
    return store.read()


def feature_matrix(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export labelled bars as feature arrays, split into a training and a holdout set."""
    folder = resolve_output_folder(spark, output_dir, "feature_matrix")
    return export_feature_matrix(
        build_split_features(MarketTables(spark, data_dir)), folder
    )


def scoring_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the batch model's 32 features for the dates to be ranked."""
    folder = resolve_output_folder(spark, output_dir, "scoring_features")
    return requested_features(MarketTables(spark, data_dir), folder)


def long_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute one-, two- and three-month returns from the unadjusted close."""
    bars = long_horizon.with_long_returns(load_history_bars(spark, data_dir))
    return bars.select(*KEY, *long_horizon.LONG_RETURNS)


def long_returns_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute long-horizon returns from forward-filled closes, for thinly traded securities."""
    bars = long_horizon.with_long_returns(
        load_history_bars(spark, data_dir), fill_gaps=True
    )
    return bars.select(*KEY, *long_horizon.LONG_RETURNS)


def log_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the one-, two- and three-month volatility of log returns."""
    bars = long_horizon.with_log_volatility(load_history_bars(spark, data_dir))
    return bars.select(*KEY, *long_horizon.VOLATILITIES)


def moving_average_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ratio of each close to its one-, two- and three-month moving averages."""
    bars = long_horizon.with_moving_average_gap(load_history_bars(spark, data_dir))
    return bars.select(*KEY, *long_horizon.MOVING_AVERAGE_GAPS)


def long_horizon_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build and store the serving model's 14 features for every complete bar."""
    folder = resolve_output_folder(spark, output_dir, "long_horizon_features")
    features = write_table(
        build_serving_features(MarketTables(spark, data_dir).read(PRICES)),
        folder,
        "features",
    )
    write_feature_names(spark, folder, long_horizon.SERVING_FEATURES)
    return features


def long_features_file_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the nine long-horizon features across all complete training bars in file order."""
    bars = complete(deduplicate_by_arrival(MarketTables(spark, data_dir).read(PRICES)))
    return long_horizon.with_adjacent_row_features(bars.select(*KEY, SEQ, CLOSE)).drop(
        CLOSE
    )


def long_features_within_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the nine long-horizon features in row order per served date, without history."""
    bars = get_served_bars(MarketTables(spark, data_dir).read(FEED)).select(
        *KEY, SEQ, CLOSE
    )
    return long_horizon.with_adjacent_row_features(bars, [DATE]).drop(CLOSE)


def rule_features_restated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the reversal rule's inputs and score from history adjusted for all known splits."""
    bars = reversal.with_restated_rule_score(
        load_history_bars(spark, data_dir, DATE_DESC_WINDOW)
    )
    return bars.select(*KEY, *reversal.RULE_FEATURES)


def rule_features_as_known(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the reversal rule's inputs and score from point-in-time data."""
    bars = reversal.with_rule_score(load_history_bars(spark, data_dir))
    return bars.select(*KEY, *reversal.RULE_FEATURES)
