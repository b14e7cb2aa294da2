"""A fitted model: scoring, feature importances and persistence."""

import json
import uuid
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import cached_property
from typing import Literal, NamedTuple

from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from panelrank.columns import PREDICTION
from panelrank.models.bins import VECTOR, FeatureBins, Slot
from panelrank.models.ensembles import TREE_SUM, to_unbinned_model
from panelrank.models.presets import Preset
from panelrank.session import create_local_dataframe
from panelrank.sizes import fits_broadcast_threshold
from panelrank.storage import claim_output_path, exists, read_text, write_text

MODEL_FILE = "model.json"

_SAVED_MARKER = "_MODEL_SAVED"


class ModelPurpose(NamedTuple):
    """A saved model's role, and whether its features were computed over adjacent rows."""

    role: Literal["validation", "final", "serving", "stage"]
    adjacent_rows: bool = False


VALIDATION = ModelPurpose("validation")
FINAL = ModelPurpose("final")


@dataclass(frozen=True)
class BoostedModel:
    """Predicts ``base`` plus the output of an MLlib ensemble on the binned features, in the JVM.

    The model's size depends only on its preset, not on the amount of training data.
    """

    preset: Preset
    bins: FeatureBins
    base: float
    ensemble: GBTRegressionModel

    @property
    def name(self) -> str:
        """The name of the preset."""
        return self.preset.name

    @property
    def features(self) -> tuple[str, ...]:
        """The feature names in order."""
        return tuple(self.bins.edges)

    @property
    def rounds(self) -> int:
        """The number of trees."""
        return self.ensemble.getNumTrees

    @property
    def most_leaves(self) -> int:
        """The number of leaves in the largest tree."""
        return max(tree.numNodes for tree in self.ensemble.trees) // 2 + 1

    def predict(self, df: DataFrame, output_col: str = PREDICTION) -> DataFrame:
        """Add a finite prediction to every row, including rows with missing features.

        Large inputs skip binning and use equivalent trees with the bin edges as thresholds.
        """
        if fits_broadcast_threshold(df) or not self.bins.slots:
            scored_df = self.ensemble.transform(self.bins.with_vector(df))
        else:
            scored_df = self._ensemble_on_values.transform(self.bins.with_values(df))
        return scored_df.withColumn(output_col, col(TREE_SUM) + self.base).drop(
            VECTOR, TREE_SUM
        )

    @cached_property
    def _ensemble_on_values(self) -> GBTRegressionModel:
        return to_unbinned_model(
            SparkSession.active(), self.ensemble, self.bins, self.preset.tree_weight
        )

    def importance(self, spark: SparkSession) -> DataFrame:
        """Return each feature's share of split gain and rank (``place``), breaking ties by name."""
        gains = dict.fromkeys(self.features, 0.0)
        for slot, gain in zip(
            self.bins.slots, self.ensemble.featureImportances.toArray().tolist()
        ):
            gains[slot.feature] += gain
        ranked_features = sorted(gains, key=lambda name: (-gains[name], name))
        return create_local_dataframe(
            spark,
            [(name, gains[name], rank) for rank, name in enumerate(ranked_features, 1)],
            "feature string, importance double, place int",
        )

    def save(self, spark: SparkSession, folder: str, purpose: ModelPurpose) -> None:
        """Save the model to ``folder``, with its purpose, settings, features and bins."""
        metadata_path = claim_output_path(spark, folder, MODEL_FILE)
        trees_dir = f"model_trees/{uuid.uuid4().hex}"
        self.ensemble.save(f"{folder}/{trees_dir}")
        metadata = {
            "purpose": purpose._asdict(),
            "preset": asdict(self.preset),
            "bin_edges": self.bins.edges,
            "gaps": "in a bin of their own, after the last",
            "slots": [slot._asdict() for slot in self.bins.slots],
            "base": self.base,
            "trees": trees_dir,
        }
        write_text(spark, metadata_path, json.dumps(metadata))
        write_text(spark, f"{folder}/{_SAVED_MARKER}", "")

    @staticmethod
    def is_saved(spark: SparkSession, folder: str) -> bool:
        """Return whether ``folder`` contains a completely written model."""
        return exists(spark, f"{folder}/{_SAVED_MARKER}")

    @classmethod
    def load(
        cls,
        spark: SparkSession,
        folder: str,
        features: Sequence[str],
        purpose: ModelPurpose,
        preset: Preset | None = None,
    ) -> "BoostedModel":
        """Load a saved model, raising if its features, purpose or preset (if given) differ."""
        metadata = json.loads(read_text(spark, f"{folder}/{MODEL_FILE}"))
        saved = (
            tuple(metadata["bin_edges"]),
            ModelPurpose(**metadata["purpose"]),
            Preset(**metadata["preset"]),
        )
        requested = {
            "features": tuple(features),
            "purpose": purpose,
            "preset": preset or saved[-1],
        }
        for actual, (field, expected) in zip(saved, requested.items()):
            if actual != expected:
                raise ValueError(
                    f"the model in {folder} has the {field} {actual}, not {expected}"
                )
        ensemble = GBTRegressionModel.load(f"{folder}/{metadata['trees']}")
        bins = FeatureBins(
            metadata["bin_edges"], [Slot(**slot) for slot in metadata["slots"]]
        )
        return cls(saved[-1], bins, metadata["base"], ensemble)
