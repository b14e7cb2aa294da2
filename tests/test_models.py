"""Tests for boosting, early stopping and model persistence on a known synthetic signal."""

import math
from collections import Counter
from dataclasses import replace
from pathlib import Path

import numpy as np
import pytest
from pyspark import SparkContext
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql.functions import avg, col, expr, lit
from pytest import approx

from panelrank.columns import LABEL, PREDICTION
from panelrank.functions.statistics import pearson, rmse
from panelrank.models import boosting, presets
from panelrank.models.bins import VECTOR, FeatureBins
from panelrank.models.boosting import boost
from panelrank.models.curves import early_stop
from panelrank.models.ensembles import merge_ensembles
from panelrank.models.model import FINAL, VALIDATION, BoostedModel
from panelrank.models.rounds import TreeGrower
from panelrank.operators.splits import split_train_holdout
from panelrank.storage import materialize
from tests.building import (
    INF,
    NAN,
    list_checkpoints,
    collect_column,
    day,
    history,
    make_numbered_bars,
)

FEATURES = ("noise", "signal", "empty")
PRESET = presets.Preset("planted", 60, 0.2, 16, patience=6)


@pytest.fixture(scope="module")
def sides(spark):
    """Return train and holdout sets with label = 1 - signal / 2 + noise. Some signals are NULL."""
    bars = spark.range(3_000).selectExpr(
        f"date_add(DATE '{day(0)}', int(id % 50)) AS trade_date",
        "id DIV 50 AS securities_code",
        "randn(100) AS noise",
        "IF(id % 17 = 0, NULL, randn(200)) AS signal",
        "double(NULL) AS empty",
        f"1 - 0.5 * coalesce(signal, 0) + 0.3 * randn(300) AS {LABEL}",
    )
    return split_train_holdout(materialize(bars), 15)


@pytest.fixture(scope="module")
def fit(sides):
    return boost(sides[0], FEATURES, PRESET, sides[1], trace_training=True)


@pytest.fixture(scope="module")
def correlation_fit(sides):
    preset = replace(PRESET, metric="pearson", round_limit=8)
    return boost(sides[0], FEATURES, preset, sides[1], trace_training=True)


@pytest.fixture
def stretches(monkeypatch) -> list[tuple[range, int]]:
    """Record the requested rounds and the number of trees grown for each batch of rounds."""
    batches, original_grow = [], TreeGrower.grow

    def spy_grow(grower, df, rounds):
        ensemble = original_grow(grower, df, rounds)
        batches.append((rounds, ensemble.getNumTrees))
        return ensemble

    monkeypatch.setattr(TreeGrower, "grow", spy_grow)
    return batches


def compute_metrics(model, bars) -> tuple[float, float]:
    scored_df = model.predict(bars)
    return tuple(
        scored_df.agg(rmse(LABEL, PREDICTION), pearson(LABEL, PREDICTION)).first()
    )


def truncate_model(spark, model, n_rounds):
    ensemble = merge_ensembles(
        spark, [model.ensemble], model.preset.tree_weight, slice(n_rounds)
    )
    return replace(model, ensemble=ensemble)


def predictions(model, bars) -> list[float]:
    return collect_column(model.predict(bars), PREDICTION)


@pytest.mark.parametrize(
    ("preset", "n_rows"),
    [
        (presets.PRIMARY, 200),
        (presets.PRIMARY, 160_000),
        (presets.PRIMARY_FINAL, 200),
        (presets.FALLBACK, 200),
        (presets.COHORT, 200),
        (presets.SHALLOW, 200),
    ],
    ids=lambda value: getattr(value, "name", value),
)
def test_each_round_shrinks_residual_by_learning_rate(spark, preset, n_rows):
    bars = make_numbered_bars(
        spark, n_rows, "double(id % 2) AS side", f"2D * (id % 2) - 1 AS {LABEL}"
    )
    fit = boost(
        bars,
        ["side"],
        replace(preset, round_limit=4, patience=None, set_aside_share=None),
    )
    expected = 1 - (1 - preset.learning_rate) ** 4
    test_df = history(spark, side=[0.0, 1.0])
    assert predictions(fit.model, test_df) == approx([-expected, expected], rel=1e-10)


def test_each_tree_matches_decision_tree_fit_on_all_residuals(sides, monkeypatch):
    monkeypatch.setattr(boosting, "_ROUNDS_AT_ONCE", 2)
    preset = replace(PRESET, round_limit=5, patience=None, min_leaf_rows=1)
    model = boost(sides[0], FEATURES, preset).model
    label_mean = sides[0].agg(avg(LABEL)).first()[0]
    assert model.base == approx(label_mean, rel=1e-6)
    model = replace(model, base=label_mean)

    df = model.bins.with_vector(sides[0]).withColumn(PREDICTION, lit(label_mean))
    estimator = DecisionTreeRegressor(
        featuresCol=VECTOR, predictionCol="step", maxDepth=4
    )
    for _ in range(5):
        tree = estimator.fit(df.withColumn("label", col(LABEL) - col(PREDICTION)))
        df = tree.transform(df).withColumn(
            PREDICTION, expr(f"{PREDICTION} + 0.2D * step")
        )
        df = df.drop("step")
    assert predictions(model, sides[0]) == approx(
        collect_column(df, PREDICTION), rel=1e-10
    )


def test_learns_label_that_depends_only_on_rare_nulls(spark):
    exprs = "IF(id % 100 = 0, NULL, 5D) AS x", f"double(id % 100 = 0) AS {LABEL}"
    model = boost(
        make_numbered_bars(spark, 3_000, *exprs), ["x"], presets.Preset("gap", 1, 1, 4)
    ).model
    assert predictions(model, history(spark, x=[5.0, 1e300, None])) == approx(
        [0, 0, 1], abs=1e-9
    )


@pytest.mark.parametrize("seed", [1, 2, 42])
def test_learns_rare_nulls_flags_and_outliers_in_large_dataset(spark, seed):
    bars = make_numbered_bars(
        spark,
        500_000,
        "IF(id % 20000 = 1, NULL, 5D) AS constant",
        "IF(id % 20000 = 2, NULL, double(id % 1009)) AS varying",
        "double(id % 20000 = 3) AS flag",
        "CASE id % 20000 WHEN 4 THEN 0.5D WHEN 5 THEN 2D ELSE 1D END AS factor",
        f"IF(id % 20000 < 6, double(id % 20000), 0D) AS {LABEL}",
    )
    features = ["constant", "varying", "flag", "factor"]
    model = boost(bars, features, presets.Preset("rare", 1, 1, 32, seed=seed)).model
    assert compute_metrics(model, bars)[0] < 1e-9
    ml_attrs = model.bins.with_vector(bars).schema[VECTOR].metadata["ml_attr"]["attrs"]
    assert (len(ml_attrs["numeric"]), len(ml_attrs["nominal"])) == (1, 5)


@pytest.mark.parametrize("place", [-1.0, 9.0], ids=["lowest", "highest"])
def test_single_outlier_at_feature_min_or_max_does_not_get_own_leaf(
    spark, place, stretches
):
    exprs = f"IF(id = 0, {place}D, id % 5) AS x", f"IF(id = 0, 100D, 0D) AS {LABEL}"
    model = boost(
        make_numbered_bars(spark, 3_000, *exprs), ["x"], presets.Preset("one", 2, 1, 4)
    ).model
    assert predictions(model, history(spark, x=[place]))[0] < 1
    assert stretches == [(range(2), 2)]


def test_primer_rows_do_not_count_toward_leaf_size_or_change_trees(
    spark, stretches, monkeypatch
):
    """The outlier has its own bin at each feature's median, where the primer rows also fall."""
    bars = make_numbered_bars(
        spark,
        121,
        "IF(id = 120, 4.5D, id % 10) AS x",
        "IF(id = 120, 5.5D, id DIV 10) AS y",
        f"IF(id = 120, 100D, sin(id)) AS {LABEL}",
    )
    preset = presets.Preset("middle", 4, 0.3, 8, feature_share=0.7)
    model = boost(bars, ["x", "y"], preset).model
    assert any(
        n_trees < len(requested_rounds) for requested_rounds, n_trees in stretches
    )
    vectors = [row[VECTOR] for row in model.bins.with_vector(bars).collect()]
    for tree in model.ensemble.trees:
        leaf_sizes = Counter(map(tree.predictLeaf, vectors))
        assert (
            len(leaf_sizes) == tree.numNodes // 2 + 1
            and min(leaf_sizes.values()) >= preset.min_leaf_rows
        )

    monkeypatch.setattr(TreeGrower, "_sound_trees", lambda *_: 0)
    model_without_primers = boost(bars, ["x", "y"], preset).model
    assert predictions(model, bars) == approx(
        predictions(model_without_primers, bars), abs=1e-6
    )


def test_rounds_per_batch_does_not_change_predictions(sides, monkeypatch):
    preset = replace(PRESET, patience=None, round_limit=4, feature_share=0.5)
    expected = predictions(boost(sides[0], FEATURES, preset).model, sides[1])
    monkeypatch.setattr(boosting, "_ROUNDS_AT_ONCE", 2)
    model = boost(sides[0], FEATURES, preset).model
    assert predictions(model, sides[1]) == approx(expected, abs=1e-6)


def test_refitting_tree_mid_batch_does_not_change_predictions(sides, monkeypatch):
    preset = replace(PRESET, patience=None, round_limit=4, feature_share=0.7)
    expected = predictions(boost(sides[0], FEATURES, preset).model, sides[1])
    monkeypatch.setattr(TreeGrower, "_sound_trees", lambda *_: 1)
    model = boost(sides[0], FEATURES, preset).model
    assert predictions(model, sides[1]) == approx(expected, abs=1e-6)


def test_resumed_fit_matches_uninterrupted_fit(sides, folder, stretches, monkeypatch):
    preset = replace(PRESET, round_limit=5, feature_share=0.7)
    monkeypatch.setattr(boosting, "_ROUNDS_AT_ONCE", 2)
    original_grow = TreeGrower.grow

    def fit_with_checkpoints(train_df=sides[0]):
        stretches.clear()
        return boost(train_df, FEATURES, preset, sides[1], folder=folder)

    def inject_failure_at(round_no: int):
        def failing_grow(grower, df, rounds):
            if rounds.start >= round_no:
                raise RuntimeError(f"stopped at round {rounds.start}")
            return original_grow(grower, df, rounds)

        monkeypatch.setattr(TreeGrower, "grow", failing_grow)

    inject_failure_at(4)
    with pytest.raises(RuntimeError, match="at round 4"):
        fit_with_checkpoints()
    # Simulate a partially written checkpoint for the third batch.
    (checkpoint_dir,) = Path(folder).glob("fit_progress/*")
    (checkpoint_dir / "2.json").write_text('{"trees": "tr')

    inject_failure_at(0)
    with pytest.raises(RuntimeError, match="at round 0"):
        fit_with_checkpoints(
            sides[0].withColumn("securities_code", expr("securities_code + 1"))
        )

    inject_failure_at(5)
    resumed = fit_with_checkpoints()
    assert stretches == [(range(4, 5), 1)]
    uninterrupted = fit_with_checkpoints()
    assert len(stretches) == 3 and resumed.valid_curve == approx(
        uninterrupted.valid_curve, rel=1e-12
    )
    assert predictions(resumed.model, sides[1]) == predictions(
        uninterrupted.model, sides[1]
    )


def test_fit_keeps_one_checkpoint_and_cleans_up_on_failure(spark, sides, monkeypatch):
    baseline = list_checkpoints(spark)
    checkpoint_counts = []
    original_grow = TreeGrower.grow

    def failing_grow(grower, df, rounds):
        checkpoint_counts.append(len(list_checkpoints(spark) - baseline))
        if rounds.start == 2:
            raise RuntimeError("stopped")
        return original_grow(grower, df, rounds)

    monkeypatch.setattr(boosting, "_ROUNDS_AT_ONCE", 1)
    monkeypatch.setattr(TreeGrower, "grow", failing_grow)
    with pytest.raises(RuntimeError, match="stopped"):
        boost(sides[0], FEATURES, replace(PRESET, patience=None))
    assert checkpoint_counts == [1, 1, 1] and list_checkpoints(spark) <= baseline


def test_duplicate_rows_do_not_cancel_out_in_digest(spark):
    dfs = [
        make_numbered_bars(spark, 9, f"{x} AS x", f"0D AS {LABEL}")
        for x in ("id", "8 - id")
    ]
    first_digest, second_digest = (
        boosting._digest(bars.union(bars), ["x"]) for bars in dfs
    )
    assert first_digest != second_digest


def test_constant_features_predict_label_mean(spark):
    bars = make_numbered_bars(spark, 100, "7D AS x", f"double(id) AS {LABEL}")
    model = boost(bars, ["x"], presets.Preset("flat", 2, 0.5, 4)).model
    assert predictions(model, history(spark, x=[7.0, None])) == approx([49.5, 49.5])


def test_flag_set_in_single_row_gets_bin_edge(spark):
    flags = [f"flag_{n}" for n in range(5)]
    exprs = [f"double(id = {n}) AS {name}" for n, name in enumerate(flags)]
    bars = make_numbered_bars(spark, 200_000, *exprs, f"double(id < 5) AS {LABEL}")
    model = boost(bars, flags, presets.Preset("flags", 1, 1, 4)).model
    assert model.bins.edges == dict.fromkeys(flags, [0.5])


def test_bin_edges_match_exact_quantiles(either_spark):
    df = either_spark.range(1_000).selectExpr(
        "id AS even",
        "least(id, 300) AS topped",
        "id % 3 AS few",
        "7 AS flat",
        "NULL AS gap",
    )
    assert FeatureBins.of(df, df.columns, 5).edges == {
        "even": [249.5, 499.5, 749.5],
        "topped": [249.5, 299.5],
        "few": [0.5, 1.5],
        "flat": [0.0],
        "gap": [0.0],
    }


def test_prediction_plan_has_no_python_udfs(sides, fit, capsys):
    fit.model.predict(sides[1]).explain()
    assert "Python" not in capsys.readouterr().out


def test_learns_synthetic_signal(spark, sides, fit):
    error, correlation = compute_metrics(fit.model, sides[1])
    assert error < 0.33 and correlation > 0.8
    importance_df = fit.model.importance(spark)
    assert collect_column(importance_df, "feature", "place") == [
        "signal",
        "noise",
        "empty",
    ]
    assert collect_column(importance_df, "importance", "place")[-1] == 0


def test_early_stopping_respects_patience_and_keeps_best_round(fit):
    errors = fit.valid_curve
    assert fit.best_round == errors.index(min(errors)) + 1
    assert len(fit.train_curve) == len(errors) == fit.best_round + PRESET.patience < 60


@pytest.mark.parametrize("rounds", [1, 5, None])
def test_learning_curves_match_truncated_model_metrics(
    spark, sides, fit, correlation_fit, rounds
):
    for metric_index, fit_result in enumerate([fit, correlation_fit]):
        truncated = truncate_model(spark, fit_result.model, rounds)
        for bars, curve in zip(sides, (fit_result.train_curve, fit_result.valid_curve)):
            assert curve[truncated.rounds - 1] == approx(
                compute_metrics(truncated, bars)[metric_index], rel=1e-9
            )


def test_trees_are_independent_of_partitioning_parallelism_and_validation_set(
    sides, monkeypatch
):
    preset = replace(PRESET, patience=None, round_limit=3, feature_share=0.5)
    expected = predictions(boost(sides[0], FEATURES, preset, sides[1]).model, sides[1])
    monkeypatch.setattr(SparkContext, "defaultParallelism", 1000)
    repartitioned_model = boost(sides[0].repartition(7), FEATURES, preset).model
    assert predictions(repartitioned_model, sides[1]) == expected
    reseeded_model = boost(sides[0], FEATURES, replace(preset, seed=1)).model
    assert predictions(reseeded_model, sides[1]) != expected


def test_preset_with_internal_validation_split_ignores_holdout(sides):
    preset = replace(PRESET, set_aside_share=0.1, round_limit=3)
    corrupted_holdout_df = sides[1].withColumn(LABEL, lit(99.0))
    fit = boost(sides[0], FEATURES, preset, corrupted_holdout_df)
    assert 0.85 < fit.train_rows / sides[0].count() < 0.95
    assert fit.valid_curve[-1] < 1


def test_constant_labels_have_null_correlation_and_keep_first_round(spark, sides):
    train_df, valid_df = (bars.withColumn(LABEL, lit(0.1)) for bars in sides)
    fit = boost(
        train_df, FEATURES, replace(PRESET, metric="pearson", patience=2), valid_df
    )
    assert fit.valid_curve == [None] * 3 and fit.best_round == 1
    assert np.isfinite(
        collect_column(fit.model.importance(spark), "importance", "place")
    ).all()


def test_early_stopping_triggers_on_empty_validation_set(sides):
    fit = boost(sides[0], FEATURES, replace(PRESET, patience=2), sides[1].limit(0))
    assert fit.best_round == 1 and len(fit.valid_curve) == 3


def test_rejects_missing_validation_set_or_empty_training_set(sides):
    with pytest.raises(ValueError, match="needs validation rows"):
        boost(sides[0], FEATURES, PRESET)
    with pytest.raises(ValueError, match="no rows"):
        boost(sides[0].limit(0), FEATURES, PRESET, sides[1])


def test_saved_model_round_trips_and_rejects_mismatched_metadata(
    spark, sides, fit, folder
):
    fit.model.save(spark, folder, VALIDATION)
    loaded_model = BoostedModel.load(spark, folder, FEATURES, VALIDATION, PRESET)
    assert predictions(loaded_model, sides[1]) == predictions(fit.model, sides[1])
    with pytest.raises(ValueError, match="features"):
        BoostedModel.load(spark, folder, FEATURES[::-1], VALIDATION)
    with pytest.raises(ValueError, match="purpose"):
        BoostedModel.load(spark, folder, FEATURES, FINAL)
    with pytest.raises(ValueError, match="preset"):
        BoostedModel.load(spark, folder, FEATURES, VALIDATION, PRESET.limited_to(5))


def test_missing_feature_values_give_finite_predictions(spark, fit):
    missing_values = [None, NAN, INF]
    bars = history(
        spark, noise=missing_values, signal=missing_values, empty=missing_values
    )
    assert collect_column(fit.model.predict(bars), PREDICTION) == approx(
        [1, 1, 1], abs=0.2
    )
    with pytest.raises(ValueError, match="signal"):
        fit.model.predict(bars.drop("signal"))


@pytest.mark.parametrize(
    ("losses", "stop"),
    [
        ([3, 2, 1], (3, None)),
        ([3, 2, 2, 2, 1], (2, 4)),
        ([3, 4, 2, 5], (3, None)),
        ([math.inf] * 4, (1, 3)),
    ],
)
def test_patience_resets_only_on_strictly_lower_loss(losses, stop):
    assert early_stop(losses, patience=2) == stop


@pytest.mark.parametrize("preset", [presets.PRIMARY, presets.FALLBACK, presets.COHORT])
def test_max_depth_is_largest_within_leaf_limit(preset):
    assert 2**preset.max_depth <= preset.max_leaves < 2 ** (preset.max_depth + 1)
