"""Histogram-based gradient boosting for large training sets.

For each tree level, one Spark job aggregates the residuals by node, slot and bin. Only the smaller
of two siblings is aggregated; the other's histogram is derived by subtraction from the parent. The
job also speculatively computes histograms for likely descendants, so a level whose histograms are
all available needs no job. Residuals are summed in fixed point, so results are independent of row
order and the number of tasks.

Split candidates, gains and per-node feature sampling match ``GBTRegressor``. The resulting trees
match too, apart from rounding and tie-breaking between splits, and are converted to MLlib models
for scoring and persistence.
"""

import json
import math
from collections.abc import Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from functools import partial
from itertools import batched, chain, islice, repeat

import numpy as np
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import SparkSession

from panelrank.models import blocks
from panelrank.models.blocks import Region
from panelrank.models.ensembles import Node, build_ensemble, merge_ensembles
from panelrank.models.lookahead import SplitCandidate, SplitPredictor
from panelrank.models.packed import PackedRows
from panelrank.models.rounds import TreeGrowthParams

_ROOT_REGION: Region = frozenset()
_MAX_NODES_PER_BATCH = 64
_GUESSES_AT_ONCE = 32
_SPECULATIVE_ROOTS = 4
# Fixed-point sums are exact below 2 ** 53. The mean squared residual never increases.
_MAX_FIXED_POINT_UNITS = 2.0**51


@dataclass(frozen=True)
class HistogramGrower(TreeGrowthParams):
    """Grows the trees of one model. ``error_bound`` is the row count times the initial RMSE."""

    error_bound: float
    _lookahead: SplitPredictor = field(
        default_factory=SplitPredictor, init=False, compare=False
    )

    def grow(self, rows: PackedRows, rounds: range) -> GBTRegressionModel:
        """Grow one tree per round, updating the residuals in ``rows`` after each tree."""
        weight = self.preset.tree_weight
        trees = []
        root_hist = None
        for slot_samples in self._draws_by_round(rows.spark, rounds):
            root_slots = next(slot_samples)
            if root_hist is not None:
                self._expect_root(root_hist, root_slots)
            nodes, root_hist = self._tree(rows, chain([root_slots], slot_samples))
            leaf_values = {
                n: weight * node.mean for n, node in nodes.items() if node.split is None
            }
            rows.add([(_get_node_splits(nodes), leaf_values)])
            trees.append(nodes)
        return merge_ensembles(
            rows.spark, [build_ensemble(rows.spark, trees, self.bins.slots)], weight
        )

    @property
    def _unit(self) -> float:
        return 2.0 ** math.frexp(self.error_bound)[1] / _MAX_FIXED_POINT_UNITS

    def _tree(
        self, rows: PackedRows, slot_samples: Iterator[list[int]]
    ) -> tuple[dict[int, Node], np.ndarray]:
        """Grow one tree and return its nodes and the estimated root histogram of the next round."""
        hists = self._counted(
            rows, [_ROOT_REGION], [_ROOT_REGION], self.preset.max_depth - 1
        )
        nodes = {1: self._leaf(hists[_ROOT_REGION][0].sum())}
        regions, frontier = {1: _ROOT_REGION}, [1]
        for levels_left in reversed(range(self.preset.max_depth)):
            child_regions = {}
            for node_id, slots in zip(frontier, slot_samples):
                region = regions[node_id]
                hist = hists[region]
                if best_split := self._best_split(hist, slots):
                    slot, split_bin, gain = best_split
                    nodes[node_id] = nodes[node_id]._replace(
                        split=(slot, split_bin), gain=gain
                    )
                    nodes[2 * node_id] = self._leaf(hist[slot, : split_bin + 1].sum())
                    nodes[2 * node_id + 1] = self._leaf(
                        hist[slot, split_bin + 1 :].sum()
                    )
                    if levels_left:
                        self._lookahead.record(
                            region,
                            split := _build_split_candidate(hist, slot, split_bin),
                        )
                        child_regions[node_id] = split.sides(region)
                        for is_right in (False, True):
                            regions[2 * node_id + is_right] = region | {
                                (slot, split_bin, is_right)
                            }
            frontier = [
                child
                for node_id in child_regions
                for child in self._children(nodes, node_id)
            ][::-1]
            if missing := [
                smaller for smaller, _ in child_regions.values() if smaller not in hists
            ]:
                hists |= self._counted(
                    rows, missing, [regions[n] for n in frontier], levels_left - 1
                )
            for node_id, (smaller, larger) in child_regions.items():
                hists[larger] = hists[regions[node_id]] - hists[smaller]
        return nodes, self._root_after(
            nodes, {n: hists[region] for n, region in regions.items()}
        )

    def _root_after(
        self, nodes: dict[int, Node], hists: dict[int, np.ndarray]
    ) -> np.ndarray:
        """Estimate the root histogram after applying a tree, from the available node histograms."""
        prediction_sums = np.zeros(hists[1].shape)
        for node_id in (node_id for node_id in hists if 2 * node_id not in hists):
            means = np.full(prediction_sums.shape, nodes[node_id].mean)
            if nodes[node_id].split:
                slot, split_bin = nodes[node_id].split
                means[slot, : split_bin + 1] = nodes[2 * node_id].mean
                means[slot, split_bin + 1 :] = nodes[2 * node_id + 1].mean
            prediction_sums += means * hists[node_id].imag
        return hists[1] - prediction_sums * self.preset.tree_weight / self._unit

    def _expect_root(self, hist: np.ndarray, slots: list[int]) -> None:
        gains = self._gains(hist, slots)
        top_indices = [
            i
            for i in np.argsort(-gains, axis=None)[:_SPECULATIVE_ROOTS].tolist()
            if gains.flat[i]
        ]
        positions = (divmod(i, gains.shape[1]) for i in top_indices)
        self._lookahead.expect(
            _ROOT_REGION,
            [
                _build_split_candidate(hist, slots[i], split_bin)
                for i, split_bin in positions
            ],
        )

    def _children(self, nodes: dict[int, Node], node_id: int) -> list[int]:
        """Return child IDs in sampling order, left then right. MLlib orders categories by mean."""
        children = [2 * node_id, 2 * node_id + 1]
        if self.bins.slots[nodes[node_id].split[0]].is_nominal:
            children.sort(key=lambda child: nodes[child].mean)
        return children

    def _counted(
        self,
        rows: PackedRows,
        required: Sequence[Region],
        frontier: Sequence[Region],
        depth: int,
    ) -> dict[Region, np.ndarray]:
        """Compute required histograms, plus likely ones up to ``depth`` below the frontier."""
        spare_capacity = min(_GUESSES_AT_ONCE, -len(required) % _MAX_NODES_PER_BATCH)
        speculative = islice(
            self._lookahead.below(frontier, depth, rows.costs), spare_capacity
        )
        compute_hists = partial(blocks.histograms, layout=rows.layout, unit=self._unit)
        return {
            region: hist
            for batch in batched(
                dict.fromkeys([*required, *speculative]), _MAX_NODES_PER_BATCH
            )
            for region, hist in zip(
                batch, rows.total(partial(compute_hists, regions=batch))
            )
        }

    def _leaf(self, total: complex) -> Node:
        return Node(int(total.imag), float(self._mean_gradient(total)))

    def _mean_gradient(self, sums: np.ndarray) -> np.ndarray:
        return 2 * self._unit * sums.real / np.maximum(sums.imag, 1)

    def _gains(self, hist: np.ndarray, slots: list[int]) -> np.ndarray:
        """Return the variance reduction per sampled slot and bin, or 0 if a child is too small."""
        left = hist[slots].cumsum(axis=1)
        total = left[:, -1:]
        right = total - left
        mean_diff = self._mean_gradient(left) - self._mean_gradient(right)
        gains = left.imag * right.imag * (mean_diff / total.imag) ** 2
        gains[np.minimum(left.imag, right.imag) < self.preset.min_leaf_rows] = 0
        return gains

    def _best_split(
        self, hist: np.ndarray, slots: list[int]
    ) -> tuple[int, int, float] | None:
        """Return the slot, bin and gain of the valid split that reduces variance most, if any."""
        gains = self._gains(hist, slots)
        gain = float(gains.max(initial=0))
        if gain == 0 or gain < self.min_gain:
            return None
        slot_index, split_bin = np.unravel_index(gains.argmax(), gains.shape)
        return slots[slot_index], int(split_bin), gain

    def _draws_by_round(
        self, spark: SparkSession, rounds: range
    ) -> Iterator[Iterator[list[int]]]:
        """Yield slot samples per round, prefetched during the previous tree to hide JVM latency."""

        def prefetch_samples(round_no: int) -> Iterator[list[int]]:
            samples = self._slot_draws(spark, round_no)
            return chain(
                list(
                    islice(samples, min(self.preset.max_leaves, _MAX_NODES_PER_BATCH))
                ),
                samples,
            )

        with ThreadPoolExecutor(1) as pool:
            next_future = pool.submit(prefetch_samples, rounds.start)
            for round_no in rounds:
                future, next_future = next_future, pool.submit(
                    prefetch_samples, round_no + 1
                )
                yield future.result()

    def _slot_draws(self, spark: SparkSession, round_no: int) -> Iterator[list[int]]:
        """Yield the sampled slots for each node, using MLlib's sampler and the round's seed."""
        n_slots = len(self.bins.slots)
        n_total = n_slots + self.n_marks
        n_sampled = math.ceil(self.preset.feature_share * n_total)
        if n_sampled == n_total:
            yield from repeat(list(range(n_slots)))
        jvm_class = partial(getattr, spark._jvm)
        reservoir_sample = jvm_class(
            "org.apache.spark.util.random.SamplingUtils"
        ).reservoirSampleAndCount
        to_string = jvm_class("java.util.Arrays").toString
        int_tag = jvm_class("scala.reflect.ClassTag").Int()
        indices = jvm_class("scala.collection.immutable.Range$Exclusive")(0, n_total, 1)
        rng = jvm_class("java.util.Random")(self.seed_of(round_no))
        while True:
            sampled = reservoir_sample(
                indices.iterator(), n_sampled, rng.nextLong(), int_tag
            )._1()
            yield [slot for slot in json.loads(to_string(sampled)) if slot < n_slots]


def _build_split_candidate(
    hist: np.ndarray, slot: int, split_bin: int
) -> SplitCandidate:
    counts = hist[slot].imag
    n_left = int(counts[: split_bin + 1].sum())
    n_right = int(counts[split_bin + 1 :].sum())
    return SplitCandidate(slot, split_bin, n_right < n_left, min(n_left, n_right))


def _get_node_splits(nodes: dict[int, Node]) -> blocks.Splits:
    return {node_id: node.split for node_id, node in nodes.items() if node.split}
