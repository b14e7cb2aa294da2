"""Build the feature tables: 32 features for the batch model and 14 for the serving model."""

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    explode,
    expr,
    lit,
    struct,
    when,
)

from panelrank.columns import (
    BAR_VALUES,
    CODE,
    DATE,
    DIVIDEND,
    FACTOR,
    KEY,
    LABEL,
    SPLIT,
)
from panelrank.functions.numeric import clean_factor
from panelrank.operators.adjustment import with_adjusted_close
from panelrank.operators.bars import (
    DATE_DESC_WINDOW,
    merge_bars_by_security,
    complete,
    deduplicate_by_arrival,
    labelled,
    collect_labelled_dates,
    trim_history,
    union_all,
)
from panelrank.operators.long_horizon import (
    SERVING_FEATURES,
    with_adjacent_row_features,
    with_long_features,
)
from panelrank.operators.securities import (
    build_security_dimension,
    with_security_features,
)
from panelrank.operators.short_horizon import (
    SHORT_LOOKBACK,
    with_bar_features,
    with_recent_statistics,
    with_short_returns,
)
from panelrank.operators.splits import HOLDOUT_DAYS, with_holdout_split
from panelrank.sources.bar_table import BarTable
from panelrank.sources.market import PRICES, STOCK_LIST, MarketTables
from panelrank.sources.reports import write_feature_names
from panelrank.storage import claim_output_path, materialize

# The batch model's features in order, with their types. Codes and sectors are treated as numeric.
_FEATURE_TYPES = {
    "securities_code": "bigint",
    "open_price": "double",
    "high_price": "double",
    "low_price": "double",
    "close_price": "double",
    "volume": "bigint",
    "adjusted_close": "double",
    "expected_dividend": "double",
    "supervision_flag": "tinyint",
    "ret_1": "double",
    "ret_2": "double",
    "ret_5": "double",
    "ret_10": "double",
    "ret_20": "double",
    "ret_mean_5": "double",
    "ret_mean_10": "double",
    "ret_mean_20": "double",
    "ret_std_5": "double",
    "ret_std_10": "double",
    "ret_std_20": "double",
    "volume_ratio_20": "double",
    "high_low_spread": "double",
    "close_open_return": "double",
    "dividend_flag": "tinyint",
    "day_of_week": "tinyint",
    "month_no": "tinyint",
    "sector33_code": "double",
    "sector17_code": "double",
    "size_code": "double",
    "market_cap_log": "double",
    "issued_shares_log": "double",
    "universe0": "tinyint",
}
FEATURES = tuple(_FEATURE_TYPES)


def with_price_features(bars: DataFrame) -> DataFrame:
    """Add the batch features that depend only on price data."""
    return (
        bars.transform(with_adjusted_close)
        .transform(with_short_returns)
        .transform(with_recent_statistics)
        .transform(with_bar_features)
    )


def with_features(bars: DataFrame, stock_list: DataFrame) -> DataFrame:
    """Add all 32 batch features."""
    return with_security_features(
        with_price_features(bars), build_security_dimension(stock_list)
    )


def labelled_features(market: MarketTables) -> DataFrame:
    """Return the batch features and label for every labelled bar in the price history."""
    bars = merge_bars_by_security(market.read(PRICES), sequence=DATE_DESC_WINDOW)
    return labelled(with_features(bars, market.read(STOCK_LIST))).select(
        DATE, *FEATURES, LABEL
    )


def build_split_features(
    market: MarketTables, holdout_days: int = HOLDOUT_DAYS
) -> DataFrame:
    """Return :func:`labelled_features` with each row marked as train or holdout."""
    dates = collect_labelled_dates(market.read(PRICES))
    return with_holdout_split(labelled_features(market), holdout_days, dates)


def materialize_training_table(market: MarketTables) -> DataFrame:
    """Materialize :func:`labelled_features` for jobs that read it repeatedly."""
    return materialize(labelled_features(market))


def compute_features_since(
    start_date: datetime.date, sources: Sequence[DataFrame], stock_list: DataFrame
) -> DataFrame:
    """Merge the price sources and compute the 32 batch features from ``start_date`` onward.

    Stock splits only adjust earlier bars and windows look back a month, so older bars are skipped.
    """
    codes = union_all(df.filter(col(DATE) >= start_date).select(CODE) for df in sources)
    lookbacks = codes.distinct().withColumn("n_bars", lit(SHORT_LOOKBACK))
    trimmed_sources = [
        trim_history(df, start_date, lookbacks, SHORT_LOOKBACK) for df in sources
    ]
    bars = merge_bars_by_security(*trimmed_sources, sequence=DATE_DESC_WINDOW)
    return _recompute_affected_features(
        bars.withColumn("_affected", col(DATE) >= start_date), stock_list
    )


def get_lookback_bars(bars: DataFrame) -> DataFrame:
    """Return each security's latest bars, enough to compute the batch features of a later bar."""
    row_number = expr(f"row_number() OVER ({DATE_DESC_WINDOW})")
    return (
        bars.withColumn("_age", row_number)
        .filter(col("_age") <= SHORT_LOOKBACK)
        .drop("_age")
    )


def compute_point_in_time_features(
    served: DataFrame, history: DataFrame, stock_list: DataFrame
) -> DataFrame:
    """Compute the 32 batch features for each served bar using only data known as of its date.

    A stock split must not leak into earlier features, so each security's served bars are segmented
    at its splits (``_era``). Each segment is computed separately, with a copy of its lookback bars
    and no later ones. Windows partition by code, so the code temporarily includes the segment ID.
    """
    bars = union_all([served.selectExpr(*KEY, *BAR_VALUES, "true AS _served"), history])
    split_marker = when(col("_served") & (clean_factor(FACTOR) != 1), 1)
    date_window = Window.partitionBy(CODE).orderBy(DATE)
    dependent_segments = collect_set(when(col("_served"), col("_era")))
    segmented_bars = (
        bars.withColumn("_era", count(split_marker).over(date_window))
        .withColumn(
            "_readers",
            dependent_segments.over(date_window.rowsBetween(0, SHORT_LOOKBACK)),
        )
        .withColumn("_reader", explode("_readers"))
        .withColumn(CODE, struct(CODE, "_reader"))
    )
    features_df = with_price_features(segmented_bars).filter(
        "_served AND _reader = _era"
    )
    features_df = features_df.withColumn(CODE, col(CODE)[CODE])
    return with_security_features(
        features_df, build_security_dimension(stock_list)
    ).select(DATE, *FEATURES)


def build_serving_features(prices: DataFrame, adjacent_rows: bool = False) -> DataFrame:
    """Build the serving model's dense training table, dropping incomplete bars before windowing.

    Windows are partitioned by security, or follow source row order if ``adjacent_rows`` is set.
    """
    if adjacent_rows:
        features_df = with_adjacent_row_features(
            complete(deduplicate_by_arrival(prices))
        )
    else:
        features_df = with_long_features(complete(merge_bars_by_security(prices)))
    return features_df.select(*KEY, *SERVING_FEATURES, LABEL)


def export_feature_matrix(features_df: DataFrame, folder: str) -> DataFrame:
    """Write :func:`build_split_features` rows as arrays, partitioned by split, and read them back."""
    matrix = features_df.selectExpr(
        *KEY,
        f"array({', '.join(f'double({name})' for name in FEATURES)}) AS features",
        f"{' + '.join(f'int({name} IS NULL)' for name in FEATURES)} AS n_missing",
        LABEL,
        SPLIT,
    )
    path = claim_output_path(features_df.sparkSession, folder, "matrix")
    matrix.write.parquet(path, mode="overwrite", partitionBy=SPLIT)
    write_feature_names(features_df.sparkSession, folder, FEATURES)
    return features_df.sparkSession.read.schema(matrix.schema).parquet(path)


class FeatureStore:
    """A persisted table of batch features, refreshed incrementally from new prices.

    Each row also stores its bar's adjustment factor, so the bars can be reconstructed from the
    table and a refresh does not need the original prices.
    """

    _COLUMNS = {DATE: "date", **_FEATURE_TYPES, LABEL: "double", FACTOR: "double"}

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = folder
        schema = ", ".join(f"{name} {dtype}" for name, dtype in self._COLUMNS.items())
        self._table = BarTable(spark, f"{folder}/features", schema)

    def read(self) -> DataFrame:
        """Return one row per bar with its date, 32 features and label."""
        return self._table.read().drop(FACTOR)

    def build(self, prices: DataFrame, stock_list: DataFrame) -> None:
        """Compute the table from scratch and write its feature names."""
        features_df = with_features(
            merge_bars_by_security(prices, sequence=DATE_DESC_WINDOW), stock_list
        )
        self._table.replace(features_df.select(*self._COLUMNS))
        write_feature_names(self._spark, self._folder, FEATURES)

    def refresh(self, prices: DataFrame, stock_list: DataFrame) -> None:
        """Merge in the bars from ``prices`` and upsert all affected feature rows.

        For most securities these are the rows from the first new bar onward, which need only a
        month of lookback. A new or changed stock split restates the security's full history.
        """
        start_date = prices.agg(F.min(DATE)).first()[0]
        if start_date is None:
            return
        new_bars = deduplicate_by_arrival(prices).select(*KEY, *BAR_VALUES, LABEL)
        stored_bars = self._bars()
        has_split = f"bool_or({FACTOR} != 0 AND {FACTOR} != 1)"
        lookbacks = (
            new_bars.unionByName(stored_bars.filter(col(DATE) >= start_date))
            .groupBy(CODE)
            .agg(expr(f"IF({has_split}, double('inf'), {SHORT_LOOKBACK}) AS n_bars"))
        )
        merged_bars = _upsert_bars(
            trim_history(stored_bars, start_date, lookbacks, SHORT_LOOKBACK), new_bars
        )
        self._table.upsert(
            _recompute_affected_features(merged_bars, stock_list).select(*self._COLUMNS)
        )

    def _bars(self) -> DataFrame:
        restored_cols = {
            DIVIDEND: expr(f"IF(dividend_flag = 1, {DIVIDEND}, NULL)"),
            "supervision_flag": expr("supervision_flag = 1"),
        }
        return (
            self._table.read()
            .withColumns(restored_cols)
            .select(*KEY, *BAR_VALUES, LABEL)
        )


def _upsert_bars(stored_bars: DataFrame, new_bars: DataFrame) -> DataFrame:
    """Upsert new bars into stored bars, flagging rows whose features change as ``_affected``."""
    value_cols = [name for name in new_bars.columns if name not in KEY]
    stored_factor = "coalesce(max(IF(_new, NULL, _factor)), 1)"
    unbounded_window = f"OVER ({DATE_DESC_WINDOW} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"
    first_new_date = f"min(IF(_new, {DATE}, NULL)) {unbounded_window}"
    return (
        union_all(
            [
                stored_bars.selectExpr("*", "false AS _new"),
                new_bars.selectExpr("*", "true AS _new"),
            ]
        )
        .repartition(CODE)
        .withColumn("_factor", clean_factor(FACTOR))
        .groupBy(*KEY)
        .agg(
            *[expr(f"max_by({name}, _new) AS {name}") for name in value_cols],
            expr("max(_new) AS _new"),
            expr(f"max_by(_factor, _new) != {stored_factor} AS _new_split"),
        )
        .withColumn(
            "_affected",
            expr(f"max(_new_split) {unbounded_window} OR {DATE} >= {first_new_date}"),
        )
    )


def _recompute_affected_features(bars: DataFrame, stock_list: DataFrame) -> DataFrame:
    """Recompute features for each security's trailing ``_affected`` bars with minimal lookback."""
    is_required = f"lag(_affected, {SHORT_LOOKBACK}, true) OVER ({DATE_DESC_WINDOW})"
    required_bars = bars.withColumn("_needed", expr(is_required)).filter("_needed")
    return (
        with_features(required_bars, stock_list)
        .filter("_affected")
        .drop("_needed", "_affected")
    )
