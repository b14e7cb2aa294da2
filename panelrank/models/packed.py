"""Binned training rows for large fits, cached as bit-packed blocks on the executors.

With MLlib vectors, a row takes eight bytes per slot and every tree is traversed row by row, several
times for a correlation. Packed rows take about one byte per feature, and a single pass both
evaluates a batch of trees and updates the residuals. Only aggregates are sent to the driver.

If shared storage is mounted, blocks are stored there using :mod:`panelrank.models.block_files`.
"""

import math
import operator
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import Column, DataFrame

from panelrank.models import block_files, blocks
from panelrank.models.bins import FeatureBins, feature_value
from panelrank.models.curves import Curve, score_from_sums
from panelrank.models.ensembles import parse_trees
from panelrank.models.lookahead import CostModel
from panelrank.models.presets import Metric
from panelrank.storage import RollingCheckpoint, TaskFolders

_FEWEST_ROWS_PER_TASK = 100_000
_MAX_ROWS_PER_TASK = 4_000_000
# Above this many tasks, partial sums are merged on the executors first.
_FAN_IN = 64
_UPDATES_PER_CHECKPOINT = 20
# Below this total leaf count, reapplying pending trees in each job is cheaper than re-caching rows.
_LEAVES_PER_UPDATE = 40
# Job startup overhead, as the number of packed words a task could count in the same time.
_START_WORDS = 8_000_000
# Cost of counting one row, in row reads and in region membership tests respectively.
_READS_PER_COUNT, _TESTS_PER_COUNT = 6, 64


class PackedRows:
    """Approximately ``n_rows`` binned bars with their current residuals against ``label``.

    Each update applies one large tree or a few small ones and replaces the cached blocks. Blocks
    are checkpointed periodically to limit recomputation after an executor is lost.
    """

    def __init__(
        self,
        bars: DataFrame,
        n_rows: int,
        bins: FeatureBins,
        label: Column,
        traced: Metric | None,
    ) -> None:
        self.spark = bars.sparkSession
        self.layout = blocks.build_layout(len(slot.starts) for slot in bins.slots)
        cores = self.spark.sparkContext.defaultParallelism
        n_waves = math.ceil(n_rows / (cores * _MAX_ROWS_PER_TASK))
        self._n_tasks = min(cores * n_waves, math.ceil(n_rows / _FEWEST_ROWS_PER_TASK))
        startup_cost = _START_WORDS / (
            1 + max((word for word, *_ in self.layout), default=0)
        )
        self._folders = TaskFolders(self.spark, "blocks")
        transferred_rows = 0 if self._folders.is_mounted else n_rows
        job_cost = self._n_tasks * startup_cost + transferred_rows / _READS_PER_COUNT
        self.costs = CostModel(job_cost, n_rows / _TESTS_PER_COUNT)
        packed_df = _pack_batches(bars, bins, label, self.layout).repartition(
            self._n_tasks
        )
        assemble = partial(
            blocks.assembled, layout=self.layout, keep_labels=traced == "pearson"
        )
        self._shuffled = packed_df.rdd
        self._replaced: list[RDD] = []
        self._pending: list[blocks.Tree] = []
        self._checkpoint = RollingCheckpoint()
        self._traced = traced
        self._n_updates = self._checkpointed_update = self._n_trees = (
            self._stretch_start
        ) = 0
        self._blocks = self._stored(self._shuffled.mapPartitions(assemble))

    def after(self, ensembles: Sequence[GBTRegressionModel]) -> "PackedRows":
        """Update the residuals, given all ensembles fitted so far."""
        new_trees, n_trees = [], 0
        for ensemble in ensembles:
            if n_trees >= self._n_trees:
                new_trees += parse_trees(ensemble)
            n_trees += ensemble.getNumTrees
        self.add(new_trees)
        self._update()
        self._stretch_start = n_trees
        return self

    def add(self, trees: Sequence[blocks.Tree]) -> None:
        """Subtract the predictions of additional trees from the residuals."""
        self._pending += trees
        self._n_trees += len(trees)
        if (
            sum(len(leaf_values) for _, leaf_values in self._pending)
            >= _LEAVES_PER_UPDATE
        ):
            self._update()

    def total(
        self, aggregate: Callable[[Iterable[blocks.Block]], np.ndarray]
    ) -> np.ndarray:
        """Apply ``aggregate`` to each partition's blocks and sum the results."""
        partials = self._current().mapPartitions(
            lambda part: [np.asarray(aggregate(part))]
        )
        if self._n_tasks > _FAN_IN:
            total = partials.treeReduce(operator.add)
        elif self._folders.is_mounted:
            send = partial(
                block_files.handed_over, folder=self._folders.new(self._n_updates)
            )
            total = sum(map(block_files.received, partials.map(send).collect()))
        else:
            total = sum(partials.collect())
        while self._replaced:
            self._replaced.pop().unpersist()
        # Folder 0 holds the packed words and labels; the checkpoint is used to recover lost blocks.
        self._folders.keep_only({0, self._checkpointed_update, self._n_updates})
        return total

    def trace(self, trees: GBTRegressionModel) -> Curve:
        """Return the metric after each tree of the next batch, or ``[]`` if none is tracked."""
        if self._traced is None:
            return []
        if self._n_trees == self._stretch_start:
            self.add(parse_trees(trees))
        self._update()
        sums_by_tree = self.total(lambda part: sum(np.array(sums) for *_, sums in part))
        return [score_from_sums(sums, self._traced) for sums in sums_by_tree.tolist()]

    def close(self) -> None:
        """Unpersist the blocks and clean up shuffle, checkpoint and block files."""
        for cached in (*self._replaced, self._blocks):
            cached.unpersist()
        self._shuffled.cleanShuffleDependencies()
        self._checkpoint.close()
        self._folders.close()

    def _stored(self, blocks_rdd: RDD) -> RDD:
        if self._folders.is_mounted:
            folder = self._folders.new(self._n_updates)
            records = blocks_rdd.mapPartitions(
                partial(block_files.written, folder=folder)
            )
        else:
            records = blocks_rdd.flatMap(blocks.records)
        return records.persist(StorageLevel.MEMORY_AND_DISK_DESER)

    def _current(self) -> RDD:
        """Return the cached blocks with any pending trees applied."""
        if self._folders.is_mounted:
            cached = self._blocks.mapPartitions(block_files.mapped)
        else:
            cached = self._blocks.mapPartitions(
                partial(blocks.from_records, layout=self.layout)
            )
        if not self._pending:
            return cached
        trees = tuple(self._pending)
        n_applied = self._n_trees - len(trees) - self._stretch_start
        update = partial(
            blocks.with_trees, layout=self.layout, trees=trees, kept_sums=n_applied
        )
        return cached.map(update)

    def _update(self) -> None:
        if not self._pending:
            return
        self._replaced.append(self._blocks)
        self._n_updates += 1
        self._blocks = self._stored(self._current())
        self._pending = []
        if self._n_updates % _UPDATES_PER_CHECKPOINT == 0:
            self._checkpoint.take_rdd(self.spark, self._blocks)
            self._checkpointed_update = self._n_updates
            self._shuffled.cleanShuffleDependencies()


def _pack_batches(
    bars: DataFrame, bins: FeatureBins, label: Column, layout: blocks.Layout
) -> DataFrame:
    """Return one row per Arrow batch of bars, containing its bit-packed features and its labels."""
    features = list(bins.edges)
    edges = list(bins.edges.values())
    levels_by_bin = []
    for slot in bins.slots:
        bin_ids = np.arange(len(bins.edges[slot.feature]) + 2)
        levels_by_bin.append(
            (features.index(slot.feature), np.digitize(bin_ids, slot.starts))
        )

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            *values, labels = (
                column.to_numpy(zero_copy_only=False) for column in batch.columns
            )
            binned = list(map(blocks.bin_numbers, values, edges))
            levels = (lookup.take(binned[feature]) for feature, lookup in levels_by_bin)
            words = blocks.packed(levels, len(labels), layout)
            yield pa.record_batch([[words], [labels.tobytes()]], ["words", "labels"])

    columns = [*map(feature_value, features), label.cast("double")]
    input_df = bars.select(*[column.alias(f"_{i}") for i, column in enumerate(columns)])
    return input_df.mapInArrow(pack, "words binary, labels binary")
