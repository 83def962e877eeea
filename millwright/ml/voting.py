"""Vectorized batch scoring for random forests.

Spark ML passes each row through all trees, which for a large forest causes a CPU cache miss at
nearly every node. Here each tree scores a whole batch of rows. The arithmetic and its order match
Spark ML, so the probabilities are bit-for-bit identical.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from millwright.ml.routing import LeafRouter, Splits, take_unchecked
from millwright.ml.trees import get_max_bin_count, get_bin_dtype


@dataclass(frozen=True, eq=False)
class Voters:
    """A forest prepared for batch scoring.

    The ``trees`` split on bins whose ``edges`` are the forest's thresholds, and ``votes`` holds
    each node's class probabilities.
    """

    edges: Sequence[np.ndarray]
    trees: Sequence[Splits]
    votes: Sequence[np.ndarray]

    @classmethod
    def of(cls, nodes: pa.Table, num_features: int) -> "Voters":
        """Build a scorer from a forest's node table in Spark ML's persistence format."""
        flat_nodes = nodes.flatten().flatten()
        flat_nodes = flat_nodes.rename_columns(
            [name.rpartition(".")[2] for name in flat_nodes.column_names]
        )
        flat_nodes = flat_nodes.sort_by([("treeID", "ascending"), ("id", "ascending")])
        tree_ids, left, right, feature = (
            flat_nodes[name].to_numpy().astype(np.intp)
            for name in ("treeID", "leftChild", "rightChild", "featureIndex")
        )
        internal_nodes = np.flatnonzero(left >= 0)
        thresholds = pc.list_flatten(
            flat_nodes["leftCategoriesOrThreshold"].take(internal_nodes)
        ).to_numpy()
        feature_masks = [
            feature[internal_nodes] == index for index in range(num_features)
        ]
        bin_edges = [
            np.unique(thresholds[mask]).astype(float) for mask in feature_masks
        ]
        cut = np.full(len(flat_nodes), get_max_bin_count(bin_edges) - 1)
        for feature_edges, mask in zip(bin_edges, feature_masks, strict=True):
            cut[internal_nodes[mask]] = np.searchsorted(feature_edges, thresholds[mask])
        weighted_counts = (
            pc.list_flatten(flat_nodes["impurityStats"]).to_numpy().reshape(-1, 2)
        )
        totals = weighted_counts.sum(axis=1, keepdims=True)
        class_probs = weighted_counts / np.where(totals, totals, 1)
        _, roots, sizes = np.unique(tree_ids, return_index=True, return_counts=True)
        trees, votes = [], []
        for root, size in zip(roots, sizes, strict=True):
            # Renumber the nodes so that siblings are adjacent.
            parents = root + np.flatnonzero(left[root : root + size] >= 0)
            order = root + np.append(
                0, np.column_stack([left[parents], right[parents]])
            )
            reindexed_left = np.where(
                left[order] >= 0, np.argsort(order)[left[order]], np.arange(size)
            )
            trees.append(Splits.of(feature[order].clip(0), cut[order], reindexed_left))
            votes.append(class_probs[order])
        return cls(bin_edges, trees, votes)

    def probability(self, feature_cols: Sequence[str]) -> Column:
        """Return the trees' mean probability of label 1. Null and NaN exceed every threshold."""
        router = LeafRouter(self.trees)

        def score_batch(*columns: pa.Array) -> pa.Array:
            values = (column.to_numpy(zero_copy_only=False) for column in columns)
            bins = np.array(
                list(map(np.searchsorted, self.edges, values)),
                get_bin_dtype(self.edges),
            )
            vote_sums = np.zeros((bins.shape[1], 2))
            for leaves, votes in zip(router.leaves(bins), self.votes, strict=True):
                vote_sums += take_unchecked(votes, leaves, axis=0)
            return pa.array(vote_sums[:, 1] / vote_sums.sum(axis=1))

        return F.arrow_udf(score_batch, "double")(*feature_cols)
