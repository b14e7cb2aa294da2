"""Tests for walk-forward hyperparameter tuning on synthetic bars, checked against NumPy."""

import math

import numpy as np
import pytest
from pyspark.ml import Estimator, Pipeline
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import SQLTransformer
from pytest import approx

from panelrank.columns import DATE, LABEL
from panelrank.models.presets import Preset
from panelrank.models.stages import BoostedRegressor
from panelrank.models.tuning import SpreadSharpeEvaluator, walk_forward_search
from panelrank.operators.bars import collect_distinct_dates
from tests.building import day, make_numbered_bars


@pytest.fixture(scope="module")
def bars(spark):
    return make_numbered_bars(
        spark, 1_000, "sin(id * id) AS x", f"x + cos(7 * id) / 2 AS {LABEL}"
    )


def prediction_sql(expression: str) -> str:
    return f"SELECT *, {expression} AS prediction FROM __THIS__"


def reference_sharpe(
    pdf, pred_col: str, label_col: str, size: int, weight_ratio: float
) -> float:
    weights = np.linspace(weight_ratio, 1, size)
    spreads = []
    for _, group in pdf.dropna(subset=label_col).groupby(DATE):
        returns = group.sort_values(
            [pred_col, "securities_code"], ascending=[False, True]
        )[label_col]
        long_short_returns = returns.to_numpy()[:size] - returns.to_numpy()[::-1][:size]
        spreads.append(weights @ long_short_returns / weights.mean())
    return np.mean(spreads) / np.std(spreads)


def test_reloaded_evaluator_computes_sharpe_with_ties_and_missing_values(bars, folder):
    df = bars.selectExpr(
        "*",
        "IF(securities_code = 3, NULL, round(x, 1)) AS `my.forecast`",
        f"IF(securities_code = 5, double('nan'), 3 * {LABEL} + x * x) AS gain",
    )
    params = {"portfolioSize": 4, "weightRatio": 3}
    SpreadSharpeEvaluator(labelCol="gain", predictionCol="my.forecast", **params).save(
        f"{folder}/evaluator"
    )
    evaluator = SpreadSharpeEvaluator.load(f"{folder}/evaluator")
    expected = reference_sharpe(df.toPandas(), "my.forecast", "gain", 4, 3)
    assert evaluator.evaluate(df) == approx(expected)
    assert math.isnan(evaluator.evaluate(df.where(df[DATE] == day(0))))
    assert math.isnan(evaluator.evaluate(df.limit(0)))


def test_search_selects_best_mean_sharpe_and_breaks_ties_by_candidate_order(bars):
    stage = SQLTransformer()
    candidates = [
        {stage.statement: prediction_sql(signal)} for signal in ("-x", "x", "2 * x")
    ]
    evaluator = SpreadSharpeEvaluator(portfolioSize=1)
    search = walk_forward_search(
        bars, Pipeline(stages=[stage]), candidates, evaluator, days=15
    )
    assert search.chosen is candidates[1]
    assert search.model.transform(bars).where("prediction != x").isEmpty()

    pdf = bars.toPandas()
    trials = search.trials.collect()
    assert len(trials) == 6 and {
        row.candidate_no for row in trials if row.is_chosen
    } == {2}
    for trial in trials:
        validation_pdf = pdf[pdf[DATE].between(trial.valid_start, trial.valid_end)]
        sign = -1 if trial.candidate_no == 1 else 1
        assert trial.metric == approx(
            sign * reference_sharpe(validation_pdf, "x", LABEL, 1, 2)
        )


def test_gap_prevents_label_leakage_from_validation_window(bars):
    train_dates = []

    class RecordingEstimator(Estimator):
        def _fit(self, dataset):
            train_dates.append(collect_distinct_dates(dataset))
            return SQLTransformer(statement=prediction_sql("x"))

    search = walk_forward_search(
        bars, RecordingEstimator(), [{}], SpreadSharpeEvaluator(), days=15, gap=2
    )
    dates = collect_distinct_dates(bars)
    assert sorted(train_dates) == [dates[:18], dates[:33], dates]
    periods = search.trials.select("train_end", "valid_start", "valid_end").collect()
    assert [list(map(dates.index, period)) for period in periods] == [
        [32, 35, 49],
        [17, 20, 34],
    ]


def test_search_minimises_error_and_never_selects_nan_metric(bars):
    stage = SQLTransformer()
    evaluator = RegressionEvaluator(labelCol=LABEL)
    candidates = [
        {stage.statement: prediction_sql(signal)}
        for signal in ("double('nan')", "-x", "x")
    ]
    search = walk_forward_search(
        bars, Pipeline(stages=[stage]), candidates, evaluator, days=25
    )
    assert search.chosen is candidates[2]
    assert [row.metric is None for row in search.trials.collect()] == [
        True,
        False,
        False,
    ]
    with pytest.raises(ValueError, match="no candidate"):
        walk_forward_search(
            bars, Pipeline(stages=[stage]), candidates[:1], evaluator, days=25
        )


def test_search_prefers_deeper_trees_to_stumps_for_feature_interactions(spark, folder):
    feature_exprs = "sin(id * id) AS x", "cos(id * id * 3) AS y"
    bars = make_numbered_bars(
        spark, 1_000, *feature_exprs, f"double(x > 0 AND y > 0) AS {LABEL}"
    )
    preset = Preset("tuned", 1, 1.0, 2)
    regressor = BoostedRegressor(preset, inputCols=["x", "y"], progressDir=folder)
    candidates = [{regressor.maxLeaves: leaves} for leaves in (2, 4)]
    evaluator = SpreadSharpeEvaluator(portfolioSize=5)
    search = walk_forward_search(bars, regressor, candidates, evaluator, days=25)
    assert search.model.model.preset.max_leaves == 4
    assert search.trials.where("is_chosen").first().settings == "maxLeaves=4"


@pytest.mark.parametrize(
    ("days", "gap", "fault"), [(26, 2, "needs 52 dates"), (5, 5, "shorter")]
)
def test_search_rejects_folds_with_insufficient_training_data(bars, days, gap, fault):
    with pytest.raises(ValueError, match=fault):
        walk_forward_search(
            bars, Pipeline(stages=[]), [{}], SpreadSharpeEvaluator(), days, gap
        )
