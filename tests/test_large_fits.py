"""Tests comparing fits on packed rows (used for large tables) with fits on MLlib vectors."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.feature import Bucketizer
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pytest import approx

from panelrank.columns import LABEL, PREDICTION
from panelrank.models import blocks, boosting, packed
from panelrank.models.bins import FeatureBins
from panelrank.models.boosting import boost
from panelrank.models.histograms import HistogramGrower
from panelrank.models.model import FINAL, BoostedModel
from panelrank.models.presets import Preset
from panelrank.models.stages import BoostedRegressor
from panelrank.models.tuning import SpreadSharpeEvaluator, walk_forward_search
from panelrank.plans import training
from panelrank.storage import materialize
from tests.building import (
    INF,
    NAN,
    list_checkpoints,
    collect_column,
    history,
    make_numbered_bars,
)

FEATURES = ("wave", "gappy", "flag", "steps", "noise", "empty")
PRESET = Preset("packed", 4, 0.3, 8, patience=3, feature_share=0.6)


@pytest.fixture(scope="module")
def sides(spark):
    bars = make_numbered_bars(
        spark,
        4_000,
        "sin(id) AS wave",
        "IF(id % 13 = 0, NULL, cos(id * id)) AS gappy",
        "int(id % 7 = 0) AS flag",
        "id % 11 AS steps",
        "sin(id * id) AS noise",
        "double(NULL) AS empty",
        f"wave * coalesce(gappy, 2) + wave - 2 * flag + steps / 9 + cos(id * id * id) AS {LABEL}",
    )
    bars = materialize(bars.coalesce(2))
    return bars.filter("securities_code < 55"), bars.filter("securities_code >= 55")


@pytest.fixture
def binned(monkeypatch) -> list:
    """Record each DataFrame passed to FeatureBins.of during the test."""
    input_dfs, compute_bins = [], FeatureBins.of

    def spy_compute_bins(df, *args):
        input_dfs.append(df)
        return compute_bins(df, *args)

    monkeypatch.setattr(FeatureBins, "of", spy_compute_bins)
    return input_dfs


def predictions(model, bars) -> list[float]:
    return collect_column(model.predict(bars), PREDICTION)


def test_large_validation_set_computes_correlation_without_per_row_tree_traversal(
    sides, monkeypatch
):
    valid_df, train_df = sides
    preset = replace(PRESET, metric="pearson")
    monkeypatch.setattr(boosting, "_ROUNDS_AT_ONCE", 2)
    expected = boost(train_df, FEATURES, preset, valid_df)
    monkeypatch.setattr(boosting, "_PACKED_ROWS", 2_000)
    monkeypatch.delattr(GBTRegressionModel, "evaluateEachIteration")
    fit = boost(train_df, FEATURES, preset, valid_df)
    assert fit.valid_curve == approx(expected.valid_curve, rel=1e-9)
    assert fit.best_round == expected.best_round


def test_packed_binning_matches_bucketizer(spark):
    values = [-1e300, -1.0, -0.0, 0.0, 1.0, 2.5, 1e300, NAN]
    edges = [-1.0, 0.0, 2.5]
    bucketizer = Bucketizer(splits=[-INF, *edges, INF], inputCol="x", outputCol="bin")
    expected = collect_column(
        bucketizer.setHandleInvalid("keep").transform(history(spark, x=values)), "bin"
    )
    assert blocks.bin_numbers(np.array(values), edges).tolist() == expected


def test_histogram_fit_matches_mllib_fit(spark, sides, folder, monkeypatch):
    train_df, valid_df = sides
    expected = boost(train_df, FEATURES, PRESET, valid_df, trace_training=True)
    monkeypatch.setattr(boosting, "_PACKED_ROWS", 1)
    monkeypatch.setattr(boosting, "_ROUNDS_AT_ONCE", 3)
    monkeypatch.setattr(GBTRegressor, "fit", None)
    fit = boost(train_df, FEATURES, PRESET, valid_df, trace_training=True)
    assert fit.train_curve == approx(expected.train_curve, rel=1e-6)
    assert fit.valid_curve == approx(expected.valid_curve, rel=1e-6)

    fit.model.save(spark, folder, FINAL)
    model = BoostedModel.load(spark, folder, FEATURES, FINAL)
    assert predictions(model, valid_df) == approx(
        predictions(expected.model, valid_df), abs=1e-6
    )
    importances = [
        collect_column(m.importance(spark), "importance", "feature")
        for m in (model, expected.model)
    ]
    assert importances[0] == approx(importances[1], abs=1e-6)
    assert model.most_leaves == expected.model.most_leaves


def test_packed_fit_keeps_one_checkpoint_and_resumes_after_repartition(
    spark, sides, folder, monkeypatch
):
    def get_checkpoints_and_cached_rdds() -> set:
        return list_checkpoints(spark) | set(
            spark.sparkContext._jsc.getPersistentRDDs()
        )

    def failing_grow(grower, packed_rows, rounds):
        if rounds.start:
            persisted_counts.append(len(get_checkpoints_and_cached_rdds() - baseline))
            raise RuntimeError("stopped")
        return original_grow(grower, packed_rows, rounds)

    train_df, valid_df = sides
    baseline = get_checkpoints_and_cached_rdds()
    persisted_counts = []
    original_grow = HistogramGrower.grow
    preset = replace(PRESET, patience=None)
    monkeypatch.setattr(boosting, "_PACKED_ROWS", 1)
    uninterrupted = boost(train_df, FEATURES, preset, trace_training=True)

    monkeypatch.setattr(boosting, "_ROUNDS_AT_ONCE", 2)
    monkeypatch.setattr(packed, "_UPDATES_PER_CHECKPOINT", 1)
    monkeypatch.setattr(HistogramGrower, "grow", failing_grow)
    with pytest.raises(RuntimeError, match="stopped"):
        boost(train_df, FEATURES, preset, trace_training=True, folder=folder)
    # Expect two entries: one checkpoint and the cached copy of the same blocks.
    assert persisted_counts == [2] and get_checkpoints_and_cached_rdds() <= baseline

    monkeypatch.setattr(HistogramGrower, "grow", original_grow)
    monkeypatch.setattr(packed, "_FEWEST_ROWS_PER_TASK", 700)
    resumed = boost(
        train_df.repartition(3), FEATURES, preset, trace_training=True, folder=folder
    )
    assert predictions(resumed.model, valid_df) == predictions(
        uninterrupted.model, valid_df
    )
    assert resumed.train_curve == approx(uninterrupted.train_curve, rel=1e-12)


def test_fits_differing_only_by_seed_share_bins(sides, binned):
    base_preset = Preset("one", 1, 1, 2)
    presets = [
        base_preset,
        replace(base_preset, seed=1),
        replace(base_preset, max_bins=4),
    ]
    fits = training.fit_presets(sides[0], ["wave"], presets)
    assert [len(fit.model.bins.edges["wave"]) for fit in fits] == [30, 30, 2]
    assert len(binned) == 2


def test_search_computes_bins_once_per_fold_and_once_for_full_dataset(sides, binned):
    regressor = BoostedRegressor(Preset("one", 1, 1, 2), inputCols=["wave"])
    param_maps = [{regressor.maxLeaves: max_leaves} for max_leaves in (2, 4)]
    search = walk_forward_search(
        sides[0], regressor, param_maps, SpreadSharpeEvaluator(), days=25
    )
    assert search.trials.count() == 2 and len(binned) == 2


def test_row_capped_fit_does_not_rescan_full_table(sides, binned):
    training.validate_on_holdout(sides[0], Preset("one", 1, 1, 2), 10, 500, ["wave"])
    (sample_df,) = binned
    assert sample_df.count() == 500 and set(sample_df.inputFiles()).isdisjoint(
        sides[0].inputFiles()
    )
