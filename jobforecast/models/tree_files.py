"""Convert trained trees to MLlib's model file format so that MLlib can score and save them."""

import json
from collections.abc import Sequence

import numpy as np
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.sql import SparkSession

from jobforecast.models.tallied_trees import FeatureBins, Node, gini_impurity
from jobforecast.sources.folders import OwnedFolder, new_folder_path
from jobforecast.sources.tables import create_local_dataframe

_TREES_SCHEMA = "treeID int, metadata string, weights double"
_NODES_SCHEMA = """treeID int, nodeData struct<id int, prediction double, impurity double,
    impurityStats array<double>, rawCount long, gain double, leftChild int, rightChild int,
    split struct<featureIndex int, leftCategoriesOrThreshold array<double>, numCategories int>>"""


def to_mllib_forest(
    spark: SparkSession,
    classifier: RandomForestClassifier,
    roots: Sequence[Node],
    bins: Sequence[FeatureBins],
) -> RandomForestClassificationModel:
    """Build an MLlib model from the given trees, using the columns and params of ``classifier``."""

    def build_metadata(model_type: str, params: dict, **shape: int) -> str:
        class_info = {
            "class": f"org.apache.spark.ml.classification.{model_type}ClassificationModel"
        }
        provenance = {
            "uid": classifier.uid,
            "timestamp": 0,
            "sparkVersion": spark.version,
        }
        return json.dumps(
            class_info
            | provenance
            | shape
            | {"paramMap": params, "defaultParamMap": {}}
        )

    params = {
        param.name: value for param, value in classifier.extractParamMap().items()
    }
    shape = {
        "numFeatures": len(bins),
        "numClasses": len(roots[0].weights),
        "numTrees": len(roots),
    }
    metadata_rows = [(build_metadata("RandomForest", params, **shape),)]
    tree_rows = [
        (tree_id, build_metadata("DecisionTree", {}), 1.0)
        for tree_id in range(len(roots))
    ]
    node_rows = [
        (tree_id, node)
        for tree_id, root in enumerate(roots)
        for node in _records(root, bins)
    ]
    temp_dir = OwnedFolder(spark, path := new_folder_path(spark, "trees"))
    try:
        create_local_dataframe(spark, metadata_rows, "value string").write.text(
            f"{path}/metadata"
        )
        create_local_dataframe(spark, tree_rows, _TREES_SCHEMA).coalesce(
            1
        ).write.parquet(f"{path}/treesMetadata")
        create_local_dataframe(spark, node_rows, _NODES_SCHEMA).write.parquet(
            f"{path}/data"
        )
        return RandomForestClassificationModel.read().session(spark).load(path)
    finally:
        temp_dir.remove()


def _records(node: Node, bins: Sequence[FeatureBins], node_id: int = 0) -> list[dict]:
    """Flatten a subtree into MLlib node records in pre-order, with IDs starting at ``node_id``."""
    descendants, child_ids = [], [-1, -1]
    for i, child in enumerate(node.children):
        child_ids[i] = node_id + 1 + len(descendants)
        descendants += _records(child, bins, child_ids[i])
    record = {
        "id": node_id,
        "prediction": float(node.weights.argmax()),
        "impurity": float(gini_impurity(node.weights)),
        "impurityStats": node.weights,
        "rawCount": int(node.weights.sum()),
        "gain": node.gain if node.children else -1.0,
        "leftChild": child_ids[0],
        "rightChild": child_ids[1],
        "split": _serialize_split(node, bins[node.feature]),
    }
    return [record, *descendants]


def _serialize_split(node: Node, bins: FeatureBins) -> dict:
    if not node.children:
        feature = -1
        split_values = np.empty(0)
        num_categories = -1
    elif bins.borders is None:
        feature = node.feature
        split_values = np.flatnonzero(node.goes_left)
        num_categories = bins.size
    else:
        feature = node.feature
        split_values = bins.borders[[node.goes_left.sum() - 1]]
        num_categories = -1
    return {
        "featureIndex": feature,
        "leftCategoriesOrThreshold": split_values.astype(float),
        "numCategories": num_categories,
    }
