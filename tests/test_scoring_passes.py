"""Tests for the number of inference passes and the lookback size of large-market scoring jobs."""

import pytest
from pyspark.sql.functions import expr, udf

from panelrank.columns import CLOSE, CODE, PREDICTION, RANK, SEQ, TRADE_VALUES
from panelrank.operators.long_horizon import LONG_FEATURES, LONG_LOOKBACK
from panelrank.plans import ensemble
from panelrank.queries import training
from panelrank.sources.market import PRICES, STOCK_LIST, SUPPLEMENT
from tests.building import collect_column, day, history, make_numbered_bars, write_input


class CountingModel:
    """Stub model that returns an input expression as its prediction and counts scored rows."""

    def __init__(self, spark, source_expr: str = CODE) -> None:
        self.passed = spark.sparkContext.accumulator(0)
        self._source = source_expr

    def predict(self, df):
        counter = self.passed
        count_udf = udf(
            lambda x: counter.add(1) or float(x), "double"
        ).asNondeterministic()
        return df.withColumn(PREDICTION, count_udf(expr(self._source)))


@pytest.fixture(scope="module")
def bars(wide_spark):
    value_exprs = [f"100 + sin(id) AS {name}" for name in TRADE_VALUES]
    return make_numbered_bars(wide_spark, 150, f"id AS {SEQ}", *value_exprs).coalesce(1)


def test_each_supplemental_bar_is_scored_once(wide_spark, folder, monkeypatch):
    for offset, table in enumerate((PRICES, SUPPLEMENT)):
        rows = [
            {SEQ: code, "trade_date": day(offset), CODE: code, CLOSE: 9.0}
            for code in range(3)
        ]
        write_input(folder, table, rows)
    write_input(folder, STOCK_LIST, [{CODE: 0}])
    model = CountingModel(wide_spark)
    monkeypatch.setattr(training, "final_model", lambda *_: model)
    assert collect_column(training.saved_model_scoring(wide_spark, folder), RANK) == [
        2,
        1,
        0,
    ]
    assert model.passed.value == 3


def test_replay_matches_full_history_features_using_only_lookback_window(
    spark, monkeypatch
):
    def long_features_spy(input_df):
        row_counts.append(input_df.count())
        return with_long_features(input_df)

    values = dict.fromkeys(TRADE_VALUES, [100.0 + n * n % 17 for n in range(200)])
    df = history(
        spark, **values, adjustment_factor=[1.0] * 200, expected_dividend=[None] * 200
    )
    history_df = df.filter(df.trade_date < day(198))
    scoring_df = df.filter(df.trade_date >= day(198))
    scoring_df = scoring_df.selectExpr("*", f"0L AS {SEQ}", "0D AS target_return")
    model = CountingModel(spark, f"hash({', '.join(LONG_FEATURES)})")
    expected = collect_column(
        model.predict(ensemble.with_served_long_features(scoring_df, history_df)),
        PREDICTION,
    )

    row_counts = []
    with_long_features = ensemble.with_long_features
    monkeypatch.setattr(ensemble, "with_long_features", long_features_spy)
    replayed_df = ensemble.replay_daily_ranking(
        scoring_df, history_df, day(0), model, spark.range(0).toDF(CODE)
    )
    assert collect_column(replayed_df, PREDICTION) == expected and row_counts == [
        LONG_LOOKBACK + 2
    ]
