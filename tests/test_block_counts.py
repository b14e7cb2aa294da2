"""Tests for the per-task aggregations over packed blocks."""

import tracemalloc
from itertools import product

import numpy as np
import pytest

from panelrank.models import blocks


def test_nodes_at_same_depth_share_one_row_lookup_and_get_exact_histograms(monkeypatch):
    def members_spy(planes, layout, layer):
        nodes_per_call.append(len(layer))
        return original_members(planes, layout, layer)

    rng = np.random.default_rng(1)
    max_bins = [31, 31, 1, 6, 31]
    n_rows = 1_003
    bins = [rng.integers(0, max_bin + 1, n_rows) for max_bin in max_bins]
    residuals = rng.integers(-99, 99, n_rows).astype(float)
    layout = blocks.build_layout(max_bins)
    chunk = blocks.packed(bins, n_rows, layout), residuals.tobytes()
    splits = (0, 9), (0, 20), (1, 15), (2, 0), (3, 2)
    nodes = list(
        map(
            frozenset, product(*[[(*split, False), (*split, True)] for split in splits])
        )
    )
    regions = [frozenset(), *nodes, frozenset({(4, 3, True)})]

    nodes_per_call = []
    original_members = blocks._members
    monkeypatch.setattr(blocks, "_members", members_spy)
    monkeypatch.setattr(blocks, "_spare_libraries_from_collection", lambda: None)
    sums = blocks.histograms(
        blocks.assembled([chunk], layout, False), layout, regions, 1.0
    )

    expected = np.zeros_like(sums)
    for i, row in product(range(len(regions)), range(n_rows)):
        if all(
            (bins[feature][row] > threshold) == above
            for feature, threshold, above in regions[i]
        ):
            for feature, bin_ids in enumerate(bins):
                expected[i, feature, bin_ids[row]] += residuals[row] + 1j
    assert np.array_equal(sums, expected) and nodes_per_call == [32, 1]


@pytest.mark.parametrize("sign", [1, -1])
def test_histograms_are_exact_when_packed_sum_and_count_would_overflow(
    sign, monkeypatch
):
    rng = np.random.default_rng(2)
    n_rows = 100_001
    layout = blocks.build_layout([1, 31])
    bins = [rng.integers(0, max_bin + 1, n_rows) for max_bin in (1, 31)]
    residuals = sign * rng.integers(0, 2**35, n_rows).astype(float)
    residuals[7] = sign * 2.0**50
    assert len(list(blocks._overflow_safe_ranges(residuals, range(n_rows)))) > 4

    monkeypatch.setattr(blocks, "_spare_libraries_from_collection", lambda: None)
    chunk = blocks.packed(bins, n_rows, layout), residuals.tobytes()
    regions = {frozenset(): bins[0] >= 0, frozenset({(1, 3, True)}): bins[1] > 3}
    sums = blocks.histograms(
        blocks.assembled([chunk], layout, False), layout, list(regions), 1.0
    )
    for (i, mask), (feature, bin_ids) in product(
        enumerate(regions.values()), enumerate(bins)
    ):
        assert np.array_equal(
            sums[i, feature].real, np.bincount(bin_ids[mask], residuals[mask], 32)
        )
        assert np.array_equal(
            sums[i, feature].imag, np.bincount(bin_ids[mask], minlength=32)
        )


def test_bit_planes_alone_assign_rows_to_correct_side_of_every_split():
    max_bins, n_rows = [31, 1, 6, 300], 1_003
    bins = [np.arange(n_rows) % (max_bin + 1) for max_bin in max_bins]
    layout = blocks.build_layout(max_bins)
    chunk = blocks.packed(bins, n_rows, layout), np.arange(float(n_rows)).tobytes()
    ((_, planes, row_ids, *_),) = blocks.assembled([chunk], layout, False)
    for feature, max_bin in enumerate(max_bins):
        for threshold in range(max_bin + 1):
            regions = [
                frozenset({(feature, threshold, above)}) for above in (False, True)
            ]
            rows, region_ids = blocks._members(planes, layout, regions)
            assert np.array_equal(rows, np.arange(n_rows))
            assert np.array_equal(
                region_ids, bins[feature][row_ids.astype(int)] > threshold
            )


def test_scores_trees_of_any_shape_with_single_copy_of_residuals():
    rng = np.random.default_rng(3)
    n_rows = 400_003
    layout = blocks.build_layout([31])
    bins = rng.integers(0, 32, n_rows)
    label = bins + rng.random(n_rows)
    deep_splits = {2**depth: (0, 20 - depth) for depth in range(9)}
    deep_leaves = {
        2 * node + 1: float(threshold) for node, (_, threshold) in deep_splits.items()
    } | {2**9: -1.0}
    trees = [
        ({}, {1: 0.5}),
        ({1: (0, 7)}, {2: -2.0, 3: 3.0}),
        (deep_splits, deep_leaves),
    ]
    tree_preds = [
        0.5,
        np.where(bins > 7, 3, -2),
        np.where(bins > 12, np.minimum(bins - 1, 20), -1),
    ]
    chunk = blocks.packed([bins], n_rows, layout), label.tobytes()
    (block,) = blocks.assembled([chunk], layout, True)

    tracemalloc.start()
    *_, sums = blocks.with_trees(block, layout, trees, 0)
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()

    pred = np.zeros(n_rows)
    for actual, tree_pred in zip(sums, tree_preds, strict=True):
        pred += tree_pred
        expected = [
            n_rows,
            label.sum(),
            label @ label,
            pred.sum(),
            pred @ pred,
            pred @ label,
        ]
        assert actual == pytest.approx(expected, rel=1e-10)
    assert peak_bytes < 2.5 * label.nbytes
