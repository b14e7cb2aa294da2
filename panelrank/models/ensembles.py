"""Helpers to slice, merge, parse and build MLlib tree ensembles, for which PySpark has no API."""

import json
import math
import re
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import SparkSession

from panelrank.models.bins import VECTOR, FeatureBins, Slot
from panelrank.models.blocks import Tree
from panelrank.session import create_local_dataframe, run_concurrently
from panelrank.storage import new_folder_path, resolve_hadoop_path, write_text

TREE_SUM = "_tree_sum"

_NODE_PATTERN = re.compile(
    r"If \(feature (\d+) (?:<= (\S+)|in \{(\S+)\})\)|Predict: (\S+)"
)
_NODES_SCHEMA = """treeID int, nodeData struct<id: int, prediction: double, impurity: double,
    impurityStats: array<double>, rawCount: bigint, gain: double, leftChild: int, rightChild: int,
    split: struct<featureIndex: int, leftCategoriesOrThreshold: array<double>,
    numCategories: int>>"""
_TREES_SCHEMA = "treeID int, metadata string, weights double"

# Maps a slot and a bin index to a split in MLlib's persistence format.
_SplitRule = Callable[[int, int], tuple[int, list[float], int]]


class Node(NamedTuple):
    """A tree node with its row count and mean label. ``split`` is a (slot, bin index) pair."""

    n_rows: int
    mean: float
    split: tuple[int, int] | None = None
    gain: float = -1.0


def merge_ensembles(
    spark: SparkSession,
    ensembles: Iterable[GBTRegressionModel],
    weight: float,
    tree_slice: slice = slice(None),
) -> GBTRegressionModel:
    """Concatenate ensembles, keeping the trees in ``tree_slice``, each weighted by ``weight``."""
    trees = [tree for ensemble in ensembles for tree in ensemble._java_obj.trees()][
        tree_slice
    ]
    mllib = spark._jvm.org.apache.spark.ml.regression
    java_trees = spark.sparkContext._gateway.new_array(
        mllib.DecisionTreeRegressionModel, len(trees)
    )
    java_weights = spark.sparkContext._gateway.new_array(spark._jvm.double, len(trees))
    for index, tree in enumerate(trees):
        java_trees[index], java_weights[index] = tree, float(weight)
    ensemble = mllib.GBTRegressionModel("boosted", java_trees, java_weights)
    return GBTRegressionModel(
        ensemble.setFeaturesCol(VECTOR).setPredictionCol(TREE_SUM)
    )


def parse_trees(ensemble: GBTRegressionModel) -> list[Tree]:
    """Parse each tree's splits and weighted leaf values from the depth-first debug string."""
    parsed_nodes = (
        match.groups() for match in _NODE_PATTERN.finditer(ensemble.toDebugString)
    )
    trees = []
    for weight in ensemble.treeWeights:
        splits, leaf_values, stack = {}, {}, [1]
        while stack:
            node_id, (slot, threshold, category, prediction) = stack.pop(), next(
                parsed_nodes
            )
            if prediction:
                leaf_values[node_id] = weight * float(prediction)
                continue
            splits[node_id] = int(slot), (
                math.floor(float(threshold)) - 1 if threshold else 0
            )
            children = [2 * node_id, 2 * node_id + 1]
            stack += children if category == "1.0" else reversed(children)
        trees.append((splits, leaf_values))
    return trees


def build_ensemble(
    spark: SparkSession, trees: Sequence[Mapping[int, Node]], slots: Sequence[Slot]
) -> GBTRegressionModel:
    """Build an MLlib ensemble from ``trees`` that scores binned feature vectors."""

    def encode_split(slot: int, bin_index: int) -> tuple[int, list[float], int]:
        return (
            (slot, [0.0], 2)
            if slots[slot].is_nominal
            else (slot, [bin_index + 1.5], -1)
        )

    return _load_gbt_model(spark, trees, encode_split, len(slots))


def to_unbinned_model(
    spark: SparkSession, ensemble: GBTRegressionModel, bins: FeatureBins, weight: float
) -> GBTRegressionModel:
    """Convert an ensemble to score unbinned features by using bin edges as split thresholds."""

    def encode_split(slot: int, bin_index: int) -> tuple[int, list[float], int]:
        feature_index, threshold = bins.threshold(slot, bin_index)
        return feature_index, [threshold], -1

    trees = [
        {node_id: Node(1, 0.0, split) for node_id, split in splits.items()}
        | {node_id: Node(1, mean) for node_id, mean in leaves.items()}
        for splits, leaves in parse_trees(merge_ensembles(spark, [ensemble], 1.0))
    ]
    return merge_ensembles(
        spark, [_load_gbt_model(spark, trees, encode_split, len(bins.edges))], weight
    )


def _load_gbt_model(
    spark: SparkSession,
    trees: Sequence[Mapping[int, Node]],
    encode_split: _SplitRule,
    n_features: int,
) -> GBTRegressionModel:
    """Write the trees to a temporary folder in MLlib's format and load them as an ensemble."""

    def build_metadata(model_type: str, **fields: int) -> str:
        params = {"paramMap": {"impurity": "variance"}, "defaultParamMap": {}}
        provenance = {"timestamp": 0, "sparkVersion": spark.version, "uid": "boosted"}
        class_info = {
            "class": f"org.apache.spark.ml.regression.{model_type}RegressionModel"
        }
        return json.dumps(class_info | provenance | params | fields)

    def write_parquet(rows: list[tuple], schema: str, path: str) -> None:
        create_local_dataframe(spark, rows, schema).coalesce(1).write.parquet(path)

    node_rows = [
        (i, node)
        for i, tree in enumerate(trees)
        for node in _serialize_nodes(tree, encode_split)
    ]
    tree_rows = [(i, build_metadata("DecisionTree"), 1.0) for i in range(len(trees))]
    model_metadata = build_metadata("GBT", numFeatures=n_features, numTrees=len(trees))
    folder = new_folder_path(spark, "trees")
    try:
        run_concurrently(
            spark,
            partial(write_parquet, node_rows, _NODES_SCHEMA, f"{folder}/data"),
            partial(write_parquet, tree_rows, _TREES_SCHEMA, f"{folder}/treesMetadata"),
        )
        write_text(spark, f"{folder}/metadata/part-00000", model_metadata)
        return GBTRegressionModel.load(folder)
    finally:
        file_system, path = resolve_hadoop_path(spark, folder)
        file_system.delete(path, True)


def _serialize_nodes(
    tree: Mapping[int, Node], encode_split: _SplitRule
) -> Iterator[tuple]:
    """Yield node rows, parents first. Impurity is NaN: scoring and importances do not need it."""
    indices = {node_id: index for index, node_id in enumerate(sorted(tree))}
    for node_id, index in indices.items():
        n_rows, mean, split, gain = tree[node_id]
        children, encoded_split = (-1, -1), (-1, [], -1)
        if split:
            children = (indices[2 * node_id], indices[2 * node_id + 1])
            encoded_split = encode_split(*split)
        impurity_stats = [float(n_rows), n_rows * mean, math.nan]
        yield index, mean, math.nan, impurity_stats, n_rows, gain, *children, encoded_split
