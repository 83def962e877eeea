"""Histogram-based random forest training for datasets too large for Spark ML to cache.

Spark ML stores a bootstrap count and a node id per row and tree, over a kilobyte per row. Here each
row is cached as its binned features and a hash, from which every tree recomputes its count. Each
tree level is one aggregation: tasks build histograms by leaf, bin and label, which are then summed
per tree. The counts are integers, so the forest does not depend on row order or partitioning.

Most rows fall in a few large leaves and are skipped using histogram subtraction: the histogram of
such a leaf is exactly its parent's minus its smaller sibling's.
"""

import math
import pickle
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millwright.ml.routing import LeafFilter, Splits, take_unchecked
from millwright.ml.split import compute_balanced_weights, map_label_to_value
from millwright.ml.trees import Tree, get_max_bin_count, get_bin_dtype, build_node_table
from millwright.schema import LABEL
from millwright.settings import MAX_TASK_EXAMPLES
from millwright.shipping import ship_package
from millwright.sources.scratch import freeing_shuffles

Batches = Iterator[pa.RecordBatch]
BinEdges = Sequence[np.ndarray]
Chunks = Sequence[tuple[np.ndarray, np.ndarray]]

_BLOCK_SCHEMA = "label int, bins binary, hashes binary"
# Small enough that a chunk's intermediate arrays fit in the CPU cache.
_CHUNK_ROWS = 120_000
# Maximum number of histogram counters for a group of trees processed in one pass.
_MAX_GROUP_COUNTERS = 2**23
# Counters a tree caches for its largest leaves, for use at the next level. Does not affect results.
_CARRIED_COUNTERS = 2**15
# Lookup table from 16 random bits to a row's bootstrap count, distributed as Poisson with mean 1.
_POISSON_WEIGHTS = np.searchsorted(
    np.cumsum([2**16 / math.e / math.factorial(k) for k in range(12)]),
    np.arange(2**16) + 0.5,
).astype(np.uint8)


@dataclass(frozen=True)
class BinnedExamples:
    """Binned training rows packed in ``blocks``, with their bin ``edges`` and class ``weights``."""

    blocks: DataFrame
    edges: BinEdges
    weights: np.ndarray

    @classmethod
    def of(
        cls,
        df: DataFrame,
        features: Sequence[str],
        label_counts: Mapping[int, int],
        max_bins: int,
    ) -> "BinnedExamples":
        """Bin ``df``, a subset of a ``Deck``, given its row count per label in ``label_counts``.

        As in Spark ML, the edges are weighted quantiles of a sample sized according to ``max_bins``.
        """
        spark = df.sparkSession
        ship_package(spark)
        class_weights = np.array(
            [compute_balanced_weights(label_counts)[label] for label in (0, 1)]
        )
        hashed_df = df.select(F.xxhash64("draw", LABEL).alias("hash"), LABEL, *features)
        sample_size = max(max_bins**2, 10_000)
        stride = map_label_to_value(
            {
                label: max(1, count // sample_size)
                for label, count in label_counts.items()
            }
        )
        weight_col = (
            stride * map_label_to_value(compute_balanced_weights(label_counts))
        ).alias("weight")
        sample = (
            hashed_df.filter(F.col("hash") % stride == 0)
            .select(weight_col, *features)
            .toArrow()
        )
        sample_weights, *columns = (column.to_numpy() for column in sample.columns)
        edges = [
            _quantile_edges(values, sample_weights, max_bins) for values in columns
        ]
        num_cores = spark.sparkContext.defaultParallelism
        num_partitions = num_cores * math.ceil(
            sum(label_counts.values()) / MAX_TASK_EXAMPLES.of(spark) / num_cores
        )
        blocks_df = hashed_df.mapInArrow(
            partial(_pack_blocks, edges), _BLOCK_SCHEMA
        ).repartition(num_partitions)
        return cls(blocks_df, edges, class_weights)

    def grow(self, size: int, max_depth: int, seed: int) -> pa.Table:
        """Train ``size`` trees, each on its own bootstrap sample, and return their node table."""
        seeds = (
            np.random.default_rng(seed % 2**64).integers(
                2**64, size=size, dtype=np.uint64
            )
            | 1
        )
        trees = [
            Tree.leaves(0, np.ones((1, 2), np.int64), self.edges, tree_seed)
            for tree_seed in seeds
        ]
        width = get_max_bin_count(self.edges)
        parent_histograms = [{} for _ in trees]
        for _ in range(max(max_depth, 1)):
            levels = {
                tree_idx: _Level.of(
                    tree, list(parent_histograms[tree_idx]), len(self.edges), width
                )
                for tree_idx, tree in enumerate(trees)
                if tree.open.any()
            }
            with freeing_shuffles(self.blocks.sparkSession):
                for tree_idx, payload in self._split(
                    trees, seeds, levels, parent_histograms
                ).collect():
                    trees[tree_idx], parent_histograms[tree_idx] = pickle.loads(payload)
        if max_depth == 0:
            trees = [tree._replace(left=np.zeros_like(tree.left)) for tree in trees]
        return build_node_table(trees, self.weights, self.edges)

    def _split(
        self,
        trees: Sequence[Tree],
        seeds: np.ndarray,
        levels: Mapping[int, "_Level"],
        parent_histograms: Sequence[Mapping[int, bytes]],
    ) -> DataFrame:
        """Split the open leaves of each unfinished tree, returning one row per tree.

        ``number`` is the tree index; ``grown`` is the pickled tree and its new parent histograms.
        """
        edges = self.edges
        class_weights = self.weights
        width = get_max_bin_count(self.edges)
        histogram_fn = (
            _compute_histograms
            if any(level.splits.depth for level in levels.values())
            else _compute_root_histograms
        )

        def compute_partial_histograms(batches: Batches) -> Batches:
            for label, chunks in _unpack_blocks(edges, batches):
                for group in _group_trees(levels, width):
                    histograms = histogram_fn(
                        [levels[i] for i in group], seeds[group], chunks, width
                    )
                    for tree_idx, histogram in zip(group, histograms, strict=True):
                        row = {
                            "number": [tree_idx],
                            "label": [label],
                            "tally": [_compress_counts(histogram)],
                        }
                        yield pa.record_batch(row)

        def split_tree(batches: Batches) -> Batches:
            totals = [np.int64(0), np.int64(0)]
            for batch in batches:
                tree_idx = batch["number"][0].as_py()
                for row in batch.to_pylist():
                    totals[row["label"]] += _decompress_counts(row["tally"])
            tree, level = trees[tree_idx], levels[tree_idx]
            histogram, largest_histograms = level.complete(
                tree, totals, parent_histograms[tree_idx], width
            )
            new_tree = tree.split(histogram, class_weights, edges, seeds[tree_idx])
            next_parents = {
                node: counts
                for node, counts in largest_histograms.items()
                if new_tree.left[node] != node
            }
            yield pa.record_batch(
                {
                    "number": [tree_idx],
                    "grown": [pickle.dumps((new_tree, next_parents))],
                }
            )

        histograms_df = self.blocks.mapInArrow(
            compute_partial_histograms, "number long, label long, tally binary"
        )
        # Histograms compress well, so Spark would otherwise coalesce them into very few partitions.
        repartitioned_df = histograms_df.repartition(
            histograms_df.sparkSession.sparkContext.defaultParallelism, "number"
        )
        return repartitioned_df.groupBy("number").applyInArrow(
            split_tree, "number long, grown binary"
        )


class _Level(NamedTuple):
    """Specifies the histograms needed to split a tree's open leaves.

    Each node in ``parents`` has a ``smaller`` child and a ``larger`` child, whose histogram is
    derived by subtraction. The remaining leaves, ``counted``, are aggregated directly over the
    features selected by the ``wanted`` mask. The ``largest`` leaves are the next level's parents.
    """

    splits: Splits
    parents: np.ndarray
    smaller: np.ndarray
    larger: np.ndarray
    largest: np.ndarray
    counted: np.ndarray
    wanted: np.ndarray

    @classmethod
    def of(
        cls, tree: Tree, cached_nodes: Sequence[int], num_features: int, width: int
    ) -> "_Level":
        """Plan a tree's deepest level. ``cached_nodes`` have histograms for all features."""
        parents = np.array(cached_nodes, np.intp)
        node_sizes = tree.counts.sum(axis=1)
        left = tree.left[parents]
        leaves = np.flatnonzero(tree.open)
        right_is_larger = node_sizes[left + 1] > node_sizes[left]
        smaller = left + ~right_is_larger
        larger = left + right_is_larger
        largest = leaves[
            np.argsort(-node_sizes[leaves])[
                : _CARRIED_COUNTERS // (2 * num_features * width)
            ]
        ]
        feature_mask = np.zeros((num_features, len(node_sizes)), bool)
        feature_mask[tree.candidates[leaves].T, leaves] = True
        feature_mask[:, np.append(smaller, largest)] = True
        feature_mask[:, larger] = False
        counted = np.flatnonzero(feature_mask.any(axis=0))
        splits = Splits.of(tree.feature, tree.cut, tree.left)
        return cls(
            splits, parents, smaller, larger, largest, counted, feature_mask[:, counted]
        )

    def complete(
        self,
        tree: Tree,
        totals: Sequence[np.ndarray],
        parent_histograms: Mapping[int, bytes],
        width: int,
    ) -> tuple[np.ndarray, dict[int, bytes]]:
        """Complete the level's histograms from the per-label ``totals`` by subtraction.

        Returns the histogram used to choose splits, and the compressed all-feature histograms of
        the ``largest`` leaves.
        """
        first_node = np.append(self.counted, self.larger).min()
        leaves = np.flatnonzero(tree.open)
        counts = np.zeros(
            (len(tree.left) - first_node, len(self.wanted), width, 2), np.int64
        )
        feature_indices, leaf_indices = np.nonzero(self.wanted)
        for label, total in enumerate(totals):
            counts[
                self.counted[leaf_indices] - first_node, feature_indices, :, label
            ] = total
        for parent, smaller, larger in zip(
            self.parents, self.smaller, self.larger, strict=True
        ):
            counts[larger - first_node] = (
                _decompress_counts(parent_histograms[parent])
                - counts[smaller - first_node]
            )
        histogram = counts[leaves[:, None] - first_node, tree.candidates[leaves]]
        return histogram, {
            leaf: _compress_counts(counts[leaf - first_node])
            for leaf in self.largest.tolist()
        }


def _compress_counts(counts: np.ndarray) -> bytes:
    """Downcast and compress counts for transfer. With fine bins, most are small or zero."""
    downcast = counts.astype(np.min_scalar_type(-1 - counts.max(initial=0)))
    compressed = pa.compress(downcast.tobytes(), "zstd", asbytes=True)
    return pickle.dumps(
        (compressed, downcast.nbytes, downcast.dtype.str, downcast.shape)
    )


def _decompress_counts(payload: bytes) -> np.ndarray:
    compressed, nbytes, dtype, shape = pickle.loads(payload)
    return np.frombuffer(pa.decompress(compressed, nbytes, "zstd"), dtype).reshape(
        shape
    )


def _quantile_edges(
    values: np.ndarray, weights: np.ndarray, max_bins: int
) -> np.ndarray:
    """Return midpoints of adjacent values that form up to ``max_bins`` bins of similar weight."""
    distinct = np.unique(values)
    indices = np.arange(len(distinct) - 1)
    if len(distinct) > max_bins:
        order = np.lexsort((weights, values))
        cum_weights = np.cumsum(weights[order])
        quantiles = values[
            order[
                np.searchsorted(
                    cum_weights, cum_weights[-1] * np.arange(1, max_bins) / max_bins
                )
            ]
        ]
        indices = np.unique(np.searchsorted(distinct, quantiles).clip(max=indices[-1]))
    return (distinct[indices] + distinct[indices + 1]) / 2


def _pack_blocks(edges: BinEdges, batches: Batches) -> Batches:
    for batch in batches:
        hashes, labels, *columns = (column.to_numpy() for column in batch.columns)
        bins = np.column_stack(list(map(np.searchsorted, edges, columns))).astype(
            get_bin_dtype(edges)
        )
        yield pa.record_batch(
            {
                "label": pa.array([0, 1], pa.int32()),
                "bins": [bins[labels == label].tobytes() for label in (0, 1)],
                "hashes": [hashes[labels == label].tobytes() for label in (0, 1)],
            }
        )


def _unpack_blocks(edges: BinEdges, batches: Batches) -> Iterator[tuple[int, Chunks]]:
    """Yield each label present in a partition, with its rows as chunks of (bins, hashes)."""
    bins = (bytearray(), bytearray())
    hashes = (bytearray(), bytearray())
    for block in (block for batch in batches for block in batch.to_pylist()):
        bins[block["label"]].extend(block["bins"])
        hashes[block["label"]].extend(block["hashes"])
    for label in (0, 1):
        bin_matrix = np.frombuffer(bins[label], get_bin_dtype(edges)).reshape(
            -1, len(edges)
        )
        row_hashes = np.frombuffer(hashes[label], np.uint64)
        chunks = [
            slice(start, start + _CHUNK_ROWS)
            for start in range(0, len(row_hashes), _CHUNK_ROWS)
        ]
        if chunks:
            yield label, [
                (bin_matrix[chunk].T.copy(), row_hashes[chunk]) for chunk in chunks
            ]


def _group_trees(levels: Mapping[int, _Level], width: int) -> list[list[int]]:
    """Split the tree indices into groups whose histograms fit in a task's memory together."""
    counters_per_tree = width * max(
        (level.wanted.size for level in levels.values()), default=1
    )
    tree_indices = list(levels)
    group_size = max(1, _MAX_GROUP_COUNTERS // counters_per_tree)
    return [
        tree_indices[start : start + group_size]
        for start in range(0, len(tree_indices), group_size)
    ]


def _compute_histograms(
    levels: Sequence[_Level], seeds: np.ndarray, chunks: Chunks, width: int
) -> Iterator[np.ndarray]:
    """Count each tree's bootstrap sample by bin, for every required (feature, leaf) pair."""
    leaf_filter = LeafFilter(
        [level.splits for level in levels], [level.larger for level in levels]
    )
    histograms, leaf_offsets = [], []
    for level in levels:
        # Rows in finalized leaves go to an extra trailing slot, which is discarded.
        num_features, num_leaves = level.wanted.shape
        histograms.append(np.zeros((num_features, num_leaves + 1, width), np.int32))
        leaf_offsets.append(np.full(len(level.splits.left), num_leaves * width))
        leaf_offsets[-1][level.counted] = np.arange(num_leaves) * width
    for bins, hashes in chunks:
        for tree_idx, rows in enumerate(leaf_filter.other_rows(bins)):
            bootstrap_counts = _copies(take_unchecked(hashes, rows), seeds[tree_idx])
            in_bag = np.flatnonzero(bootstrap_counts > 0)
            rows = take_unchecked(rows, in_bag)
            bootstrap_counts = take_unchecked(bootstrap_counts, in_bag).astype(np.int32)
            offsets = take_unchecked(
                leaf_offsets[tree_idx], levels[tree_idx].splits.leaves(bins, rows)
            )
            for counts, feature_bins in zip(histograms[tree_idx], bins, strict=True):
                np.add.at(
                    counts.ravel(),
                    offsets + take_unchecked(feature_bins, rows),
                    bootstrap_counts,
                )
    return (
        histogram[:, :-1][level.wanted]
        for level, histogram in zip(levels, histograms, strict=True)
    )


def _compute_root_histograms(
    levels: Sequence[_Level], seeds: np.ndarray, chunks: Chunks, width: int
) -> Iterator[np.ndarray]:
    """Specialize ``_compute_histograms`` for unsplit trees, which all share each bin's rows."""
    histogram = np.zeros((len(levels[0].wanted), width, len(levels)), np.int32)
    for bins, hashes in chunks:
        bootstrap_counts = np.array([_copies(hashes, seed) for seed in seeds]).T.copy()
        for counts, feature_bins in zip(histogram, bins, strict=True):
            rows_by_bin = np.split(
                np.argsort(feature_bins, kind="stable"),
                np.bincount(feature_bins).cumsum()[:-1],
            )
            for bin_idx, rows in enumerate(rows_by_bin):
                counts[bin_idx] += take_unchecked(bootstrap_counts, rows, axis=0).sum(
                    axis=0, dtype=np.int32
                )
    return (
        histogram[level.wanted[:, 0], :, tree_idx]
        for tree_idx, level in enumerate(levels)
    )


def _copies(hashes: np.ndarray, seed: np.uint64) -> np.ndarray:
    """Return each row's count in the bootstrap sample of the tree with the given ``seed``."""
    return take_unchecked(_POISSON_WEIGHTS, (hashes * seed >> 48).view(np.int64))
