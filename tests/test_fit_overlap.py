"""Tests for the steps of a fit that run concurrently."""

import threading

import pytest

from panelrank.columns import LABEL
from panelrank.models import boosting
from panelrank.models.bins import FeatureBins
from panelrank.models.journal import CheckpointStore
from panelrank.models.presets import Preset
from panelrank.models.rounds import TreeGrower
from tests.building import make_numbered_bars

WAIT_SECONDS = 20


@pytest.fixture(scope="module")
def bars(spark):
    return make_numbered_bars(
        spark, 200, "id % 5 AS x", f"x + cos(id) AS {LABEL}"
    ).coalesce(1)


def test_checkpoint_write_overlaps_next_batch_and_survives_its_failure(
    bars, folder, monkeypatch
):
    def failing_grow(grower, df, rounds):
        start_rounds.append(rounds.start)
        if start_rounds == [0, 1]:
            has_failed.set()
            raise RuntimeError("stopped")
        return original_grow(grower, df, rounds)

    def record_after_failure(*args):
        assert has_failed.wait(WAIT_SECONDS)
        original_record(*args)

    start_rounds = []
    has_failed = threading.Event()
    original_grow = TreeGrower.grow
    original_record = CheckpointStore.record
    preset = Preset("two", 2, 0.5, 2)
    monkeypatch.setattr(boosting, "_ROUNDS_AT_ONCE", 1)
    monkeypatch.setattr(TreeGrower, "grow", failing_grow)
    monkeypatch.setattr(CheckpointStore, "record", record_after_failure)
    with pytest.raises(RuntimeError, match="stopped"):
        boosting.boost(bars, ["x"], preset, folder=folder)
    assert boosting.boost(bars, ["x"], preset, folder=folder).best_round == 2
    assert start_rounds == [0, 1, 1]


def test_digest_and_bins_are_computed_concurrently(bars, folder, monkeypatch):
    def with_barrier(func):
        def wrapper(*args):
            barrier.wait()
            return func(*args)

        return wrapper

    barrier = threading.Barrier(2, timeout=WAIT_SECONDS)
    monkeypatch.setattr(FeatureBins, "of", with_barrier(FeatureBins.of))
    monkeypatch.setattr(boosting, "_digest", with_barrier(boosting._digest))
    fit = boosting.boost(bars, ["x"], Preset("one", 1, 0.5, 2), folder=folder)
    assert fit.model.bins.edges == {"x": [0.5, 1.5, 2.5, 3.5]}
