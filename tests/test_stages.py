"""Tests for the regressor and ranker as MLlib pipeline stages."""

import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import SQLTransformer
from pyspark.ml.tuning import ParamGridBuilder, TrainValidationSplit

from panelrank.columns import KEY, LABEL, PREDICTION
from panelrank.models.boosting import boost
from panelrank.models.presets import FALLBACK, Preset
from panelrank.models.stages import (
    BoostedRegressionModel,
    BoostedRegressor,
    DailyRanker,
)
from panelrank.operators.ranking import rank_by_score
from tests.building import make_numbered_bars
from tests.comparing import assert_same_rows

PRESET = Preset("staged", 3, 0.5, 4, patience=1)


@pytest.fixture(scope="module")
def bars(spark):
    return make_numbered_bars(
        spark,
        1_000,
        "IF(id % 11 = 0, NULL, sin(id)) AS x",
        "CASE id WHEN 1 THEN NULL WHEN 2 THEN double('nan') ELSE 2 * coalesce(x, 3) END AS gain",
        "nullif(id % 50 >= 40, false) AS is_late",
    )


def test_reloaded_pipeline_matches_standalone_model_ranking(bars, folder):
    doubler = SQLTransformer(statement="SELECT *, 2 * x AS twice FROM __THIS__")
    regressor = BoostedRegressor(
        PRESET,
        inputCols=["twice"],
        labelCol="gain",
        predictionCol="forecast",
        validationIndicatorCol="is_late",
    )
    fitted = Pipeline(
        stages=[doubler, regressor, DailyRanker(inputCol="forecast")]
    ).fit(bars)
    fitted.save(f"{folder}/pipeline")
    loaded = PipelineModel.load(f"{folder}/pipeline")

    features_df = doubler.transform(bars)
    labelled_df = features_df.withColumnRenamed("gain", LABEL).dropna(subset=LABEL)
    model = boost(
        labelled_df.filter("is_late IS NULL"),
        ["twice"],
        PRESET,
        labelled_df.filter("is_late"),
    ).model
    bars = bars.drop("gain")
    features_df = features_df.drop("gain")
    expected = rank_by_score(
        model.predict(features_df, "forecast"), "forecast"
    ).toArrow()
    assert_same_rows(fitted.transform(bars), expected)
    assert_same_rows(loaded.transform(bars), expected)
    assert (
        loaded.stages[1].model.preset == PRESET
        and loaded.stages[1].uid == regressor.uid
    )

    BoostedRegressionModel(model).save(f"{folder}/wrapped")
    wrapped = BoostedRegressionModel.load(f"{folder}/wrapped")
    assert_same_rows(wrapped.transform(features_df), model.predict(features_df))


def test_saved_estimator_preserves_preset_and_params(spark, folder):
    regressor = BoostedRegressor(FALLBACK, inputCols=["x"], maxLeaves=8)
    Pipeline(stages=[regressor]).save(f"{folder}/pipeline")
    (loaded,) = Pipeline.load(f"{folder}/pipeline").getStages()
    assert loaded.extractParamMap() == regressor.extractParamMap()
    assert (loaded.getMaxIter(), loaded.getOrDefault("maxLeaves")) == (
        FALLBACK.round_limit,
        8,
    )


def test_input_columns_accept_any_name_except_label(bars, folder):
    input_cols = ["52-week high", "price.to.book", "`beta`"]
    aliased_df = bars.withColumns(dict.fromkeys(input_cols, bars.x))
    regressor = BoostedRegressor(
        PRESET, inputCols=["x"], labelCol="gain", patience=0, maxIter=1
    )
    expected = regressor.fit(bars).transform(bars).select(*KEY, PREDICTION).toArrow()
    model = regressor.fit(
        aliased_df, {regressor.inputCols: input_cols, regressor.progressDir: folder}
    )
    assert_same_rows(model.transform(aliased_df).select(*KEY, PREDICTION), expected)
    with pytest.raises(ValueError, match="rename that input"):
        regressor.fit(
            bars.withColumnRenamed("x", LABEL), {regressor.inputCols: [LABEL]}
        )


def test_train_validation_split_selects_best_learning_rate(bars):
    regressor = BoostedRegressor(
        PRESET, inputCols=["x"], labelCol="gain", patience=0, maxIter=1
    )
    tuner = TrainValidationSplit(
        estimator=regressor,
        estimatorParamMaps=ParamGridBuilder()
        .addGrid(regressor.stepSize, [0.01, 0.9])
        .build(),
        evaluator=RegressionEvaluator(labelCol="gain"),
        parallelism=2,
    )
    assert (
        tuner.fit(bars.dropna(subset="gain")).bestModel.model.preset.learning_rate
        == 0.9
    )
