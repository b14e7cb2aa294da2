"""Tests for fits that run many boosting rounds on small datasets."""

from pyspark.ml.regression import GBTRegressor
from pytest import approx

from panelrank.columns import LABEL
from panelrank.models import boosting
from panelrank.models.bins import SharedBins
from panelrank.models.presets import Preset
from tests.building import make_numbered_bars


def test_long_fit_switches_to_histograms_without_changing_learning_curves(
    spark, monkeypatch
):
    def compute_learning_curves() -> list[float]:
        fit = boosting.boost(
            train_df, ["x"], preset, valid_df, trace_training=True, shared_bins=bins
        )
        return fit.train_curve + fit.valid_curve

    def spy_fit(estimator, df):
        fit_calls.append(estimator)
        return original_fit(estimator, df)

    bars = make_numbered_bars(
        spark, 1_000, "sin(id) AS x", f"x + cos(id * id) AS {LABEL}"
    ).coalesce(1)
    train_df = bars.filter("securities_code < 12")
    valid_df = bars.filter("securities_code >= 12")
    preset = Preset("long", 4, 0.1, 4, patience=4, metric="pearson")
    bins = SharedBins()
    expected = compute_learning_curves()
    fit_calls = []
    original_fit = GBTRegressor.fit
    monkeypatch.setattr(boosting, "_ROUNDS_AT_ONCE", 2)
    monkeypatch.setattr(boosting, "_PACKED_ROUNDS", 2)
    monkeypatch.setattr(GBTRegressor, "fit", spy_fit)
    assert (
        compute_learning_curves() == approx(expected, rel=1e-6) and len(fit_calls) == 1
    )
