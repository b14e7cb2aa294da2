"""Tests for the number of Spark jobs and persisted RDDs that a large fit uses."""

import threading
from dataclasses import replace

import pytest

from panelrank.columns import LABEL
from panelrank.models import boosting, histograms, packed
from panelrank.models.bins import SharedBins
from panelrank.models.ensembles import parse_trees
from panelrank.models.presets import Preset
from tests.building import make_numbered_bars

PRESET = Preset("slow", 5, 0.005, 16)


@pytest.fixture(scope="module")
def trees_of(spark):
    exprs = (
        "sin(id) AS x",
        "cos(id * id) AS y",
        f"x * y + x + sin(id * id * id) AS {LABEL}",
    )
    bars = make_numbered_bars(spark, 3_000, *exprs).coalesce(1)
    bins = SharedBins()

    def fit_trees(preset: Preset) -> list:
        fit = boosting.boost(bars, ["x", "y"], preset, shared_bins=bins)
        return parse_trees(fit.model.ensemble)

    return fit_trees


@pytest.fixture(autouse=True)
def jobs(monkeypatch) -> list[int]:
    """Force every fit to use packed rows and record the ID of the RDD each job reads."""
    rdd_ids = []
    original_total = packed.PackedRows.total

    def spy_total(packed_rows, measure):
        rdd_ids.append(packed_rows._blocks.id())
        return original_total(packed_rows, measure)

    monkeypatch.setattr(boosting, "_PACKED_ROWS", 1)
    monkeypatch.setattr(packed.PackedRows, "total", spy_total)
    return rdd_ids


def test_similar_trees_share_jobs_and_rdds_without_changing_results(
    trees_of, jobs, monkeypatch
):
    trees = trees_of(PRESET)
    n_levels = PRESET.round_limit * PRESET.max_depth
    assert len(jobs) <= 0.6 * n_levels and len(set(jobs)) == 2

    jobs.clear()
    monkeypatch.setattr(histograms, "_GUESSES_AT_ONCE", 0)
    monkeypatch.setattr(packed, "_LEAVES_PER_UPDATE", 1)
    assert trees_of(PRESET) == trees and len(jobs) == n_levels


def test_slot_sampling_and_jobs_run_on_separate_threads(trees_of, monkeypatch):
    sampling_threads = set()
    original_slot_draws = histograms.HistogramGrower._slot_draws
    job_threads = set()
    original_total = packed.PackedRows.total

    def spy_slot_draws(*args):
        for slots in original_slot_draws(*args):
            sampling_threads.add(threading.current_thread())
            yield slots

    def spy_total(*args):
        job_threads.add(threading.current_thread())
        return original_total(*args)

    monkeypatch.setattr(histograms.HistogramGrower, "_slot_draws", spy_slot_draws)
    monkeypatch.setattr(packed.PackedRows, "total", spy_total)
    trees_of(replace(PRESET, round_limit=2, feature_share=0.5))
    assert sampling_threads and job_threads and sampling_threads.isdisjoint(job_threads)
