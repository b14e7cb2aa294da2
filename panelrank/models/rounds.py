"""Warm-start boosting: add rounds to an existing model using ``GBTRegressor``.

Fitting each tree separately works, but repeats the data preparation and is several times slower.
A multi-tree fit, however, gives its first tree full weight and applies the learning rate only to
later trees. To neutralize the first tree, we append synthetic *sentinel* rows with very large
labels, flagged in extra marker slots of the feature vector. The first tree splits off one group of
sentinels per level and leaves all training rows in a single leaf. Their mean residual is 0, because
the model starts from the mean label. From then on the sentinels have zero residual and negligible
weight, and the first tree is dropped.

MLlib still counts sentinels towards the minimum leaf size. They are placed at the median of every
feature, where leaves are rarely undersized, and the training rows in their leaf are counted after
the fit. The first tree that needed sentinels to reach the minimum is refitted without them and ends
the batch. Every retained tree therefore matches the one that a separate fit would produce.
"""

import math
import random
from dataclasses import dataclass
from itertools import count

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_repeat, col, concat, lit, posexplode

from panelrank.models.bins import LEARNER_BINS, VECTOR, FeatureBins
from panelrank.models.ensembles import TREE_SUM, merge_ensembles
from panelrank.models.presets import Preset

IS_TRAINING_ROW = "weight = 1"

# Gains below this fraction of the label variance are treated as floating-point noise.
_GAIN_TOLERANCE = 1e-12


def init_training_rows(binned_df: DataFrame, label: Column) -> DataFrame:
    """Return the feature vector, ``label``, initial ``error`` and ``weight`` of each binned bar."""
    return binned_df.select(VECTOR, label, label, lit(1.0)).toDF(
        VECTOR, "label", "error", "weight"
    )


@dataclass(frozen=True)
class TreeGrowthParams:
    """Tree growth parameters for one model. ``label_variance`` scales the gain tolerance."""

    bins: FeatureBins
    preset: Preset
    label_variance: float

    @property
    def min_gain(self) -> float:
        """Minimum variance reduction per split, measured on the gradient (twice the residual)."""
        return 4 * max(self.preset.min_gain, _GAIN_TOLERANCE * self.label_variance)

    @property
    def n_marks(self) -> int:
        """Number of marker slots needed for every node's feature subset to include at least one."""
        n_slots = len(self.bins.slots)
        fraction = self.preset.feature_share
        return next(
            n for n in count(1) if math.ceil(fraction * (n_slots + n)) > n_slots
        )

    def seed_of(self, round_no: int) -> int:
        """Return the feature subsampling seed for a boosting round."""
        return random.Random(self.preset.seed).getrandbits(61) + round_no


class TreeGrower(TreeGrowthParams):
    """Grows the trees of one model with MLlib's ``GBTRegressor``."""

    def primed(self, bars: DataFrame, label: Column) -> DataFrame:
        """Build training rows with :func:`init_training_rows` and append the sentinel rows.

        Sentinel residuals and weights are powers of two, so a tree fits them without rounding.
        """
        depth = self.preset.max_depth
        binned_df = self.bins.with_vector(bars, [depth + 1] * self.n_marks)
        level = (col("id") % depth + 1).cast("double")
        features = concat(lit(self._median_slots), array_repeat(level, self.n_marks))
        sentinel_df = bars.sparkSession.range(
            0, depth * self.preset.min_leaf_rows, 1, 1
        ).select(
            array_to_vector(features),
            lit(0.0),
            -F.pow(2.0, 100 + 8 * level),
            lit(2.0**-100),
        )
        return init_training_rows(binned_df, label).union(sentinel_df)

    def grow(self, df: DataFrame, rounds: range) -> GBTRegressionModel:
        """Fit trees for at least the first of ``rounds``, and almost always for all of them.

        ``df`` comes from :meth:`primed`, with the residuals of all earlier rounds in ``error``. It
        should be checkpointed, because every task at every tree level deserializes its lineage.
        """
        spark = df.sparkSession
        weight = self.preset.tree_weight
        train_df = df.filter(IS_TRAINING_ROW)
        model = self._learner(range(rounds.start - 1, rounds.stop)).fit(df)
        trees = merge_ensembles(spark, [model], weight, slice(1, None))
        n_valid = self._sound_trees(trees, train_df)
        if n_valid == len(rounds):
            return trees

        retained = (
            [merge_ensembles(spark, [trees], weight, slice(n_valid))] if n_valid else []
        )
        gradient = 2 * col("error")
        if retained:
            train_df = retained[0].transform(train_df)
            gradient -= 2 * col(TREE_SUM)
        refit = self._learner(rounds[n_valid : n_valid + 1]).fit(
            train_df.withColumn("error", gradient)
        )
        return merge_ensembles(spark, [*retained, refit], weight)

    @property
    def _median_slots(self) -> list[float]:
        return [slot.value_in(slot.median_bin) for slot in self.bins.slots]

    def _learner(self, rounds: range) -> GBTRegressor:
        """Build the regressor for ``rounds``.

        MLlib increments its seed per tree, so a round samples the same slots in any batch.
        """
        preset = self.preset
        return GBTRegressor(
            featuresCol=VECTOR,
            labelCol="error",
            weightCol="weight",
            maxIter=len(rounds),
            stepSize=preset.tree_weight,
            maxDepth=preset.max_depth,
            maxBins=max(LEARNER_BINS, preset.max_bins + 1),
            minInstancesPerNode=preset.min_leaf_rows,
            minInfoGain=self.min_gain,
            featureSubsetStrategy=(
                "all" if preset.feature_share == 1 else str(preset.feature_share)
            ),
            seed=self.seed_of(rounds.start),
        )

    def _sound_trees(self, trees: GBTRegressionModel, train_df: DataFrame) -> int:
        """Count the leading trees that put all sentinels in one leaf with enough training rows."""
        median_leaves, *leaves_by_level = (
            trees.predictLeaf(
                Vectors.dense(self._median_slots + [level] * self.n_marks)
            ).toArray()
            for level in range(self.preset.max_depth + 1)
        )
        leaves_df = trees.transform(
            train_df, {trees.leafCol: "_leaves", trees.predictionCol: ""}
        )
        leaf_sizes = dict(
            leaves_df.select(
                posexplode(vector_to_array("_leaves")).alias("tree", "leaf")
            )
            .filter(
                f"leaf = array({', '.join(f'{leaf}D' for leaf in median_leaves)})[tree]"
            )
            .groupBy("tree")
            .count()
            .collect()
        )
        for tree, leaf in enumerate(median_leaves):
            is_undersized = leaf_sizes.get(tree, 0) < self.preset.min_leaf_rows
            if is_undersized or any(leaves[tree] != leaf for leaves in leaves_by_level):
                return tree
        return len(median_leaves)
