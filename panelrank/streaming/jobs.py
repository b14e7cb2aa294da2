"""Daily jobs that incrementally update prices, features, delivery counts and live scores."""

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col

from panelrank.columns import CLOSE, CODE, DATE, DELIVERY, FACTOR, KEY, SUBMISSION
from panelrank.operators.adjustment import with_rounded_adjusted_close
from panelrank.operators.audits import count_delivery_rows
from panelrank.operators.bars import collect_distinct_dates, union_all
from panelrank.operators.groups import deduplicate_by_key
from panelrank.operators.long_horizon import LONG_FEATURES, recent_closes
from panelrank.operators.portfolio import MOMENTS_SCHEMA, with_running_sharpe
from panelrank.plans.backtests import compute_submission_spreads
from panelrank.plans.ensemble import with_served_long_features
from panelrank.sources.bar_table import BarTable
from panelrank.sources.market import KEY_SCHEMA, VALUE_SCHEMA
from panelrank.storage import materialize
from panelrank.streaming.daily import Batch, DailyJob, FeedJob, ServedBatch
from panelrank.streaming.state import CarriedState

CLOSES_SCHEMA = f"{KEY_SCHEMA}, {CLOSE} double"


class FeedIngest(FeedJob):
    """Appends each day's served bars to a table."""

    schema = f"{KEY_SCHEMA}, row_seq bigint, {VALUE_SCHEMA}"

    def serve(self, batch: ServedBatch) -> None:
        self.publish(batch.bars)


class DeliveryAudit(DailyJob):
    """Counts the served, duplicate, late and replayed rows in each delivery."""

    schema = """delivery_date date, n_rows bigint, n_served bigint, n_repeated bigint,
        n_late bigint, n_replayed bigint, max_days_late int"""
    partition_column = DELIVERY

    def process(self, batch: Batch) -> Sequence[datetime.date]:
        rows = batch.rows.filter(batch.is_open(DELIVERY))
        self.publish(count_delivery_rows(rows))
        return collect_distinct_dates(rows, DELIVERY)


class LongFeatures(FeedJob):
    """Publishes nine long-horizon features per served bar, from each security's last 60 closes."""

    schema = ", ".join([KEY_SCHEMA, *[f"{name} double" for name in LONG_FEATURES]])

    def __init__(self, spark: SparkSession, folder: str, history: DataFrame) -> None:
        super().__init__(spark, folder)
        self.closes = self.carry("recent_closes", CLOSES_SCHEMA, recent_closes)
        self.closes.seed(history)

    def serve(self, batch: ServedBatch) -> None:
        self.publish(
            with_served_long_features(batch.bars, self.closes.stored_before(batch.id))
        )


class AdjustedHistory(FeedJob):
    """Maintains a split-adjusted price history, restating a security's past prices when it splits.

    Prices are always recomputed from the stored raw closes and factors, so a replayed batch
    cannot apply a split twice, and rounding errors do not accumulate.
    """

    schema = f"{CLOSES_SCHEMA}, cumulative_factor double, adjusted_close double, {FACTOR} double"

    def __init__(self, spark: SparkSession, folder: str, history: DataFrame) -> None:
        super().__init__(spark, folder)
        self._table = BarTable(spark, f"{folder}/published", self.schema)
        if not self._table.exists():
            self._table.replace(_adjust_closes(history))
        latest_schema = f"{KEY_SCHEMA}, adjusted_close double"
        self._latest = CarriedState(
            spark, f"{folder}/latest_prices", latest_schema, _get_latest_prices
        )
        self._latest.seed(self._table.read())

    def published(self) -> DataFrame:
        return self._table.read().drop(FACTOR)

    def process(self, batch: Batch) -> Sequence[datetime.date]:
        served_dates = super().process(batch)
        if not served_dates:
            self._latest.pass_on(batch.id)
        return served_dates

    def serve(self, batch: ServedBatch) -> None:
        split_codes = batch.bars.filter(f"{FACTOR} != 1").select(CODE)
        prior_bars = self._table.read(split_codes).filter(col(DATE) < batch.dates[0])
        restated_bars = _adjust_closes(
            union_all([prior_bars, batch.bars.join(split_codes, CODE, "left_semi")])
        )
        latest_prices = self._latest.before(batch.id).selectExpr(
            CODE, "adjusted_close AS _latest"
        )
        appended_bars = (
            _adjust_closes(batch.bars.join(split_codes, CODE, "left_anti"))
            .join(latest_prices, CODE, "left")
            .withColumn("adjusted_close", coalesce("adjusted_close", "_latest"))
            .drop("_latest")
        )
        self._latest.advance(
            self._table.upsert(restated_bars.unionByName(appended_bars)), batch.id
        )


class RunningSharpe(DailyJob):
    """Updates each submission's running Sharpe ratio daily. State is one row per submission."""

    _KEY = f"{SUBMISSION} bigint, {DATE} date"
    schema = f"{_KEY}, spread_return double, n_days bigint, running_sharpe double"
    arrival_column = DATE

    def __init__(self, spark: SparkSession, folder: str, prices: DataFrame) -> None:
        super().__init__(spark, folder)
        self._prices = prices
        state_schema = f"{self._KEY}, {MOMENTS_SCHEMA}"
        self.moments = CarriedState(
            spark, f"{folder}/moments", state_schema, _get_latest_moments
        )

    def process(self, batch: Batch) -> Sequence[datetime.date]:
        ranks = batch.rows.filter(batch.is_open(DATE))
        spreads = compute_submission_spreads(ranks, self._prices).select(
            SUBMISSION, DATE, "spread_return"
        )
        prior_moments = self.moments.before(batch.id)
        scores = materialize(with_running_sharpe(spreads, [SUBMISSION], prior_moments))
        self.moments.advance(scores, batch.id)
        self.publish(scores)
        return collect_distinct_dates(ranks)


def _adjust_closes(bars: DataFrame) -> DataFrame:
    return with_rounded_adjusted_close(bars.select(*KEY, CLOSE, FACTOR)).drop(
        "is_filled"
    )


def _get_latest_prices(bars: DataFrame) -> DataFrame:
    return deduplicate_by_key(
        bars.select(*KEY, "adjusted_close"), [CODE], f"-unix_date({DATE})"
    )


def _get_latest_moments(scores: DataFrame) -> DataFrame:
    return deduplicate_by_key(scores, [SUBMISSION], f"-unix_date({DATE})")
