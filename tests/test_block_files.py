"""Tests for model fitting with packed rows stored as block files in the shared folder."""

import pickle
from pathlib import Path

import numpy as np
import pytest
from pyspark import RDD

from panelrank.columns import LABEL
from panelrank.models import boosting, packed
from panelrank.models.bins import SharedBins
from panelrank.models.ensembles import parse_trees
from panelrank.models.presets import Preset
from panelrank.storage import get_shared_folder
from tests.building import make_numbered_bars

PRESET = Preset("stumps", 6, 0.3, 2, metric="pearson")


def list_block_folders(spark) -> list[Path]:
    return list(Path(get_shared_folder(spark)).glob("panelrank/blocks-*/*"))


@pytest.fixture(scope="module")
def fitted(spark):
    """Provide a function that fits a model and returns its trees and training curve.

    Its optional callback receives the packed rows after every aggregation job.
    """
    bars = make_numbered_bars(
        spark, 1_000, "sin(id) AS x", f"x + cos(id * id) AS {LABEL}"
    ).coalesce(1)
    bins = SharedBins()
    original_total = packed.PackedRows.total

    def fit(after_job=lambda rows: None) -> tuple:
        def total_spy(rows, aggregate_fn):
            sums = original_total(rows, aggregate_fn)
            after_job(rows)
            return sums

        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(boosting, "_PACKED_ROWS", 1)
            patch.setattr(packed, "_LEAVES_PER_UPDATE", 1)
            patch.setattr(packed, "_UPDATES_PER_CHECKPOINT", 3)
            patch.setattr(packed.PackedRows, "total", total_spy)
            result = boosting.boost(
                bars, ["x"], PRESET, trace_training=True, shared_bins=bins
            )
        return parse_trees(result.model.ensemble), result.train_curve

    return fit


@pytest.fixture(scope="module")
def without_files(fitted):
    def make_unmounted_folders(*args):
        folders = original_task_folders(*args)
        folders.is_mounted = False
        return folders

    original_task_folders = packed.TaskFolders
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(packed, "TaskFolders", make_unmounted_folders)
        return fitted()


def test_block_files_yield_same_model_and_are_bounded_and_cleaned_up(
    spark, fitted, without_files
):
    folder_counts = []
    assert (
        fitted(lambda rows: folder_counts.append(len(list_block_folders(spark))))
        == without_files
    )
    assert max(folder_counts) == 3 and not list_block_folders(spark)


def test_fit_recovers_from_cache_eviction(spark, fitted, without_files):
    assert fitted(lambda rows: rows._blocks._jrdd.unpersist(True)) == without_files
    assert not list_block_folders(spark)


def test_large_aggregates_are_returned_intact_with_small_task_results(
    spark, fitted, monkeypatch
):
    def collect_spy(rdd):
        results = original_collect(rdd)
        result_sizes.extend(len(pickle.dumps(result)) for result in results)
        return results

    sums = np.arange(60_000).reshape(3, -1) + 1j
    totals = []
    result_sizes = []
    original_collect = RDD.collect
    original_total = packed.PackedRows.total
    monkeypatch.setattr(RDD, "collect", collect_spy)
    fitted(
        lambda rows: totals.append(
            original_total(rows, lambda blocks: len(list(blocks)) * sums)
        )
    )
    assert totals and all(np.array_equal(actual, sums) for actual in totals)
    assert max(result_sizes) < 30_000 and not list_block_folders(spark)
