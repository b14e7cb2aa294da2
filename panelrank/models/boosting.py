"""Squared-error gradient boosting with early stopping, on MLlib's distributed tree learner.

Each round adds one tree, fitted to the residuals of all previous rounds on the full training set.
``GBTRegressor`` does not support patience, a configurable metric or resuming, so training runs in
segments of several rounds. Each segment is checkpointed, and the validation curve determines
whether training continues.

Large validation sets are scored in the compact blocks of :mod:`panelrank.models.packed`.
Large training sets use the same format, and :mod:`panelrank.models.histograms` grows their trees.
It also takes over for small training sets once a fit has run for a large number of rounds.
"""

import logging
import math
from collections.abc import Callable, Sequence
from contextlib import ExitStack, closing
from dataclasses import dataclass
from functools import cache, partial

from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    expr,
    lit,
    var_pop,
    xxhash64,
)

from panelrank.columns import KEY, LABEL
from panelrank.models.bins import FeatureBins, SharedBins, feature_value
from panelrank.models.curves import (
    Curve,
    EarlyStopResult,
    early_stop,
    losses,
    scores_by_tree,
)
from panelrank.models.ensembles import TREE_SUM, merge_ensembles
from panelrank.models.histograms import HistogramGrower
from panelrank.models.journal import CheckpointStore, Checkpoint
from panelrank.models.model import BoostedModel
from panelrank.models.packed import PackedRows
from panelrank.models.presets import Metric, Preset
from panelrank.models.rounds import IS_TRAINING_ROW, TreeGrower, init_training_rows
from panelrank.operators.splits import split_by_hash
from panelrank.session import run_concurrently
from panelrank.storage import RollingCheckpoint

log = logging.getLogger(__name__)

_ROUNDS_AT_ONCE = 100
# Starting a segment costs as much as several rounds, so shorter segments would save no time.
_MIN_ROUNDS_PER_SEGMENT = 20
_MAX_ROWS_PER_TASK = 500_000
# Packing is only worth the round trip to the Python workers above this row count.
_PACKED_ROWS = 200_000
# It also pays off beyond this many rounds, since MLlib runs a job for every level of every tree.
_PACKED_ROUNDS = 600


@dataclass(frozen=True)
class FitResult:
    """The model at its best round, with training and holdout row counts and learning curves.

    Each curve holds the preset's metric for every round up to the one at which boosting stopped.
    """

    model: BoostedModel
    train_rows: int
    aside_rows: int
    train_curve: Curve
    valid_curve: Curve

    @property
    def best_round(self) -> int:
        """The number of rounds retained in the model."""
        return self.model.rounds


def boost(
    train: DataFrame,
    features: Sequence[str],
    preset: Preset,
    valid: DataFrame | None = None,
    trace_training: bool = False,
    folder: str | None = None,
    shared_bins: SharedBins | None = None,
) -> FitResult:
    """Fit a model to labelled bars. Validation rows are only used to select the best round.

    The result is independent of input order, partitioning and the number of cores.
    ``trace_training`` also records the training curve. If ``folder`` is given, progress is
    checkpointed there: repeating an interrupted call, in this or any later application, resumes
    from the last segment and produces the same model.
    """
    spark, holdout_rows = train.sparkSession, 0
    if preset.set_aside_share:
        train, valid = split_by_hash(train, preset.set_aside_share, preset.seed)
        holdout_rows = valid.count()
    if preset.patience and valid is None:
        raise ValueError(
            f"the preset {preset.name} stops early and needs validation rows"
        )
    train_rows, mean, variance = train.agg(
        count("*"), avg(LABEL), var_pop(LABEL)
    ).first()
    if train_rows == 0:
        raise ValueError(f"there are no rows to train the {preset.name} model on")

    # Round away floating-point differences caused by summation order.
    base, variance = float(f"{mean:.7g}"), float(f"{variance:.2g}")
    # Hash the inputs concurrently, since the later binning passes leave most cores idle.
    digest_tasks = [
        partial(_digest, df, features)
        for df in (train, valid)
        if folder and df is not None
    ]
    find_bins = partial(
        (shared_bins or SharedBins()).of, train, features, preset.max_bins
    )
    bins, *digests = run_concurrently(spark, find_bins, *digest_tasks)
    label = col(LABEL) - base
    train_metric = preset.metric if trace_training else None
    exit_stack = ExitStack()

    @cache
    def get_learner(is_packed: bool) -> _Learner:
        if is_packed:
            initial_rmse = math.hypot(math.sqrt(variance), 1e-6 * base)
            grower = HistogramGrower(bins, preset, variance, train_rows * initial_rmse)
            training = PackedRows(train, train_rows, bins, label, train_metric)
        else:
            grower = TreeGrower(bins, preset, variance)
            training = _BinnedDataset(
                grower.primed(_repartition_by_key(train, train_rows), label),
                train_metric,
            )
        return grower, exit_stack.enter_context(closing(training))

    def select_learner(round_no: int) -> _Learner:
        should_pack = train_rows > _PACKED_ROWS or round_no >= _PACKED_ROUNDS
        return get_learner(should_pack and bool(bins.slots))

    checkpoint_store = None
    if folder:
        checkpoint_store = CheckpointStore(
            spark, folder, (preset, base, bins, trace_training, digests)
        )
    with exit_stack, closing(
        _build_validation_set(valid, bins, label, preset.metric)
    ) as validation:
        segments = _train_segments(
            spark, preset, select_learner, validation, checkpoint_store
        )

    best_round, last_round = _check_early_stop(segments, preset)
    ensemble = merge_ensembles(
        spark, [s.trees for s in segments], preset.tree_weight, slice(best_round)
    )
    return FitResult(
        BoostedModel(preset, bins, base, ensemble),
        train_rows,
        holdout_rows,
        [score for segment in segments for score in segment.train_curve][:last_round],
        [score for segment in segments for score in segment.valid_curve][:last_round],
    )


class _BinnedDataset:
    """An optional DataFrame of binned rows with their ``label`` and current residual (``error``).

    Rows are checkpointed once per segment, so losing an executor costs at most that segment.
    Each checkpoint replaces the previous one, so storage does not grow with the length of the fit.
    """

    def __init__(self, rows: DataFrame | None, traced: Metric | None) -> None:
        self._rows = rows
        self._traced = traced
        self._n_stretches = 0
        self._checkpoint = RollingCheckpoint()

    def after(self, segments: Sequence[GBTRegressionModel]) -> DataFrame | None:
        """Return the rows with residuals updated for all segments trained so far."""
        if self._rows is None:
            return None
        residual = expr(f"IF({IS_TRAINING_ROW}, error - {TREE_SUM}, error)")
        for trees in segments[self._n_stretches :]:
            self._rows = (
                trees.transform(self._rows).withColumn("error", residual).drop(TREE_SUM)
            )
        self._rows, self._n_stretches = self._checkpoint.take(self._rows), len(segments)
        return self._rows

    def trace(self, trees: GBTRegressionModel) -> Curve:
        """Return the score after each additional tree, or an empty curve if no metric is set."""
        if self._traced is None:
            return []
        return scores_by_tree(self._rows.filter(IS_TRAINING_ROW), trees, self._traced)

    def close(self) -> None:
        """Delete the checkpointed rows."""
        self._checkpoint.close()


# A tree grower paired with the training data in the format it expects.
_Learner = tuple[TreeGrower, _BinnedDataset] | tuple[HistogramGrower, PackedRows]


def _build_validation_set(
    valid: DataFrame | None, bins: FeatureBins, label: Column, metric: Metric
) -> _BinnedDataset | PackedRows:
    if valid is None:
        return _BinnedDataset(None, None)
    binned_df = init_training_rows(bins.with_vector(valid), label)
    if (n_rows := valid.count()) > _PACKED_ROWS:
        return PackedRows(valid, n_rows, bins, label, metric)
    return _BinnedDataset(binned_df, metric)


def _train_segments(
    spark: SparkSession,
    preset: Preset,
    learner_from: Callable[[int], _Learner],
    validation: _BinnedDataset | PackedRows,
    journal: CheckpointStore | None,
) -> list[Checkpoint]:
    """Load any checkpointed segments, train the remaining ones and return them all in order.

    Each segment is saved while the next one trains, even if that training fails.
    """
    segments = journal.stretches() if journal else []
    pending_saves = []
    while rounds := _next_rounds(segments, preset):
        grown = [segment.trees for segment in segments]
        trees, *_ = run_concurrently(
            spark,
            partial(_grow_trees, learner_from, grown, rounds),
            partial(validation.after, grown),
            *pending_saves,
        )
        _, training = learner_from(rounds.start)
        eval_tasks = [
            partial(dataset.trace, trees) for dataset in (training, validation)
        ]
        segments.append(Checkpoint(trees, *run_concurrently(spark, *eval_tasks)))
        if journal:
            pending_saves = [partial(journal.record, len(grown), segments[-1])]
        log.info("%s: %d rounds", preset.name, rounds.start + trees.getNumTrees)
    if journal:
        run_concurrently(spark, *pending_saves)
        journal.close()
    return segments


def _grow_trees(
    learner_from: Callable[[int], _Learner],
    grown: Sequence[GBTRegressionModel],
    rounds: range,
) -> GBTRegressionModel:
    grower, training = learner_from(rounds.start)
    return grower.grow(training.after(grown), rounds)


def _check_early_stop(
    segments: Sequence[Checkpoint], preset: Preset
) -> EarlyStopResult:
    if not preset.patience:
        return EarlyStopResult(preset.round_limit, None)
    curve = [score for segment in segments for score in segment.valid_curve]
    return early_stop(losses(curve, preset.metric), preset.patience)


def _next_rounds(segments: Sequence[Checkpoint], preset: Preset) -> range:
    """Return the zero-based rounds of the next segment, or an empty range if training is done.

    A segment runs little past the first round at which early stopping could trigger. If a segment
    ends early, the next is at most twice as long, which bounds the fraction of discarded trees.
    """
    lengths = [segment.trees.getNumTrees for segment in segments]
    n_completed, (best_round, last_round) = sum(lengths), _check_early_stop(
        segments, preset
    )
    if last_round:
        return range(0)
    n_needed = max(
        best_round + (preset.patience or 0) - n_completed, _MIN_ROUNDS_PER_SEGMENT
    )
    length = min(
        n_needed, _ROUNDS_AT_ONCE, *[2 * prev_length for prev_length in lengths[-1:]]
    )
    return range(n_completed, min(n_completed + length, preset.round_limit))


def _digest(bars: DataFrame, features: Sequence[str]) -> int:
    """Return an order-independent checksum of keys, features and labels, counting duplicates."""
    values = [coalesce(feature_value(name), lit(math.nan)) for name in features]
    hashes = xxhash64(*KEY, *values, LABEL).cast("decimal(38)")
    return int(bars.agg(F.sum(hashes)).first()[0] or 0)


def _repartition_by_key(train: DataFrame, n_rows: int) -> DataFrame:
    """Repartition and sort by key, with a partition count that depends only on the row count.

    Row order affects floating-point sums and therefore tie-breaking between splits. Each task sends
    histograms for every node, so the partition count grows sublinearly until partitions are full.
    """
    n_partitions = math.ceil(max(math.cbrt(n_rows / 1000), n_rows / _MAX_ROWS_PER_TASK))
    return train.repartition(n_partitions, *KEY).sortWithinPartitions(*KEY)
