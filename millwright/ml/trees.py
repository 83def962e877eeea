"""Decision tree training on binned features, and conversion to a Spark ML model."""

import json
import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import SparkSession

from millwright.sources.literals import create_small_df
from millwright.sources.scratch import create_scratch_folder, scratch_scope

# Impurity gains below this are floating-point noise.
_MIN_GAIN = 1e-14
_NODE_SCHEMA = """treeID int, nodeData struct<
    id: int, prediction: double, impurity: double, impurityStats: array<double>, rawCount: bigint,
    gain: double, leftChild: int, rightChild: int,
    split: struct<featureIndex: int, leftCategoriesOrThreshold: array<double>, numCategories: int>
>"""


class Tree(NamedTuple):
    """A decision tree stored as node arrays in level order, with per-label row ``counts``.

    A row goes to node ``left``, or to ``left + 1`` if its bin for ``feature`` exceeds ``cut``. A
    leaf points to itself. Leaves marked ``open`` can still be split on one of the features in
    their ``candidates``.
    """

    feature: np.ndarray
    cut: np.ndarray
    left: np.ndarray
    counts: np.ndarray
    open: np.ndarray
    candidates: np.ndarray

    @classmethod
    def leaves(
        cls,
        first_id: int,
        counts: np.ndarray,
        bin_edges: Sequence[np.ndarray],
        seed: int,
    ) -> "Tree":
        """Create leaves numbered from ``first_id``, each sampling sqrt(num_features) candidates."""
        num_leaves = len(counts)
        num_features = len(bin_edges)
        random_keys = np.random.default_rng([seed, first_id]).random(
            (num_leaves, num_features)
        )
        return cls(
            feature=np.zeros(num_leaves, np.intp),
            cut=np.full(
                num_leaves, get_max_bin_count(bin_edges) - 1, get_bin_dtype(bin_edges)
            ),
            left=np.arange(first_id, first_id + num_leaves),
            counts=counts,
            open=counts.all(axis=1),
            candidates=random_keys.argsort(axis=1)[
                :, : math.isqrt(num_features)
            ].astype(np.uint8),
        )

    def split(
        self,
        histogram: np.ndarray,
        class_weights: np.ndarray,
        bin_edges: Sequence[np.ndarray],
        seed: int,
    ) -> "Tree":
        """Split each open leaf at the cut that most reduces weighted Gini impurity, if any does.

        ``histogram`` holds row counts indexed by open leaf, candidate feature, bin and label.
        """
        open_nodes = np.flatnonzero(self.open)
        left_counts = histogram.cumsum(axis=2).reshape(len(open_nodes), -1, 2)
        right_counts = left_counts[:, -1:] - left_counts
        gains = _impurity_gain(
            left_counts * class_weights, right_counts * class_weights
        )
        splittable = np.flatnonzero(gains.max(axis=1) > _MIN_GAIN)
        parents = open_nodes[splittable]
        best_splits = gains[splittable].argmax(axis=1)
        tree = Tree(*map(np.copy, self))
        tree.counts[open_nodes], tree.open[open_nodes] = left_counts[:, -1], False
        candidate, tree.cut[parents] = np.divmod(best_splits, histogram.shape[2])
        tree.feature[parents] = self.candidates[parents, candidate]
        tree.left[parents] = len(self.left) + 2 * np.arange(len(parents))
        child_counts = np.hstack(
            [
                left_counts[splittable, best_splits],
                right_counts[splittable, best_splits],
            ]
        ).reshape(-1, 2)
        children = Tree.leaves(len(self.left), child_counts, bin_edges, seed)
        return Tree(*map(np.concatenate, zip(tree, children, strict=True)))


def get_max_bin_count(bin_edges: Sequence[np.ndarray]) -> int:
    """Return the largest bin count of any feature, given each feature's interior bin edges."""
    return max(map(len, bin_edges)) + 1


def get_bin_dtype(bin_edges: Sequence[np.ndarray]) -> np.dtype:
    """Return the smallest dtype that can hold any bin index."""
    return np.min_scalar_type(get_max_bin_count(bin_edges) - 1)


def build_node_table(
    trees: Sequence[Tree], class_weights: np.ndarray, bin_edges: Sequence[np.ndarray]
) -> pa.Table:
    """Build a table of the nodes of all trees in Spark ML's persistence format."""
    return pa.Table.from_pylist(
        [
            {"treeID": tree_id, "nodeData": node}
            for tree_id, tree in enumerate(trees)
            for node in _build_node_records(tree, class_weights, bin_edges)
        ]
    )


def to_spark_model(
    spark: SparkSession, nodes: pa.Table, num_features: int
) -> RandomForestClassificationModel:
    """Convert ``build_node_table`` output to a Spark ML forest by writing and loading model files."""

    def build_metadata(model_type: str, **params: int) -> str:
        metadata = {
            "class": f"org.apache.spark.ml.classification.{model_type}ClassificationModel"
        }
        metadata |= {"uid": model_type, "timestamp": 0, "sparkVersion": spark.version}
        metadata |= {"paramMap": {"impurity": "gini", **params}, "defaultParamMap": {}}
        return json.dumps(
            {**metadata, "numFeatures": num_features, "numClasses": 2, **params}
        )

    num_trees = len(nodes["treeID"].unique())
    tree_metadata = [
        (tree_id, build_metadata("DecisionTree"), 1.0) for tree_id in range(num_trees)
    ]
    with scratch_scope():
        folder = create_scratch_folder(spark)
        folder.write_file(
            "metadata", build_metadata("RandomForest", numTrees=num_trees).encode()
        )
        tree_metadata_df = create_small_df(
            spark, tree_metadata, "treeID int, metadata string, weights double"
        )
        tree_metadata_df.write.parquet(folder / "treesMetadata")
        spark.createDataFrame(nodes, _NODE_SCHEMA).write.parquet(folder / "data")
        return RandomForestClassificationModel.load(folder.path)


def _build_node_records(
    tree: Tree, class_weights: np.ndarray, bin_edges: Sequence[np.ndarray]
) -> list[dict]:
    """Return the nodes in preorder. As in Spark ML, sibling leaves with equal predictions are merged."""
    weighted_counts = tree.counts * class_weights
    impurities = _gini_impurity(weighted_counts).tolist()
    stats = weighted_counts.tolist()
    gains = _impurity_gain(
        weighted_counts[tree.left], weighted_counts.take(tree.left + 1, 0, mode="clip")
    ).tolist()
    left_children = tree.left.tolist()
    raw_counts = tree.counts.sum(axis=1).tolist()

    def build_subtree(node: int, preorder_id: int) -> list[dict]:
        split = {
            "featureIndex": -1,
            "leftCategoriesOrThreshold": [],
            "numCategories": -1,
        }
        record = {
            "id": preorder_id,
            "prediction": float(stats[node][1] > stats[node][0]),
            "impurity": impurities[node],
            "impurityStats": stats[node],
            "rawCount": raw_counts[node],
            "gain": -1.0,
            "leftChild": -1,
            "rightChild": -1,
            "split": split,
        }
        if left_children[node] == node:
            return [record]
        left = build_subtree(left_children[node], preorder_id + 1)
        right = build_subtree(left_children[node] + 1, preorder_id + 1 + len(left))
        if (
            len(left) == len(right) == 1
            and left[0]["prediction"] == right[0]["prediction"]
        ):
            return [record]
        feature = int(tree.feature[node])
        threshold = float(bin_edges[feature][tree.cut[node]])
        split.update(featureIndex=feature, leftCategoriesOrThreshold=[threshold])
        record.update(
            gain=gains[node], leftChild=left[0]["id"], rightChild=right[0]["id"]
        )
        return [record, *left, *right]

    return build_subtree(0, 0)


def _total_weight(weighted_counts: np.ndarray) -> np.ndarray:
    # Much faster than calling sum() over an axis of length 2.
    return weighted_counts[..., 0] + weighted_counts[..., 1]


def _gini_impurity(weighted_counts: np.ndarray) -> np.ndarray:
    total = _total_weight(weighted_counts)
    return (
        2
        * (weighted_counts[..., 0] * weighted_counts[..., 1])
        / np.where(total, total, 1) ** 2
    )


def _impurity_gain(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    total = _total_weight(left + right)
    child_impurity = _gini_impurity(left) * _total_weight(left) + _gini_impurity(
        right
    ) * _total_weight(right)
    return _gini_impurity(left + right) - child_impurity / np.where(total, total, 1)
