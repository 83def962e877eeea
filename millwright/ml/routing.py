"""Batch traversal of decision trees. A batch is a matrix of bin indices, shaped (features, rows)."""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

# Deeper trees have too many possible paths to enumerate in a lookup table.
_MAX_PATH_LENGTH = 14


class Splits(NamedTuple):
    """The split conditions of a decision tree, as arrays indexed by node.

    A row goes to node ``left``, or to ``left + 1`` if its bin for ``feature`` exceeds ``cut``. A
    leaf points to itself, and no bin exceeds its cut. ``depth`` is the maximum leaf depth.
    """

    feature: np.ndarray
    cut: np.ndarray
    left: np.ndarray
    depth: int

    @classmethod
    def of(cls, feature: np.ndarray, cut: np.ndarray, left: np.ndarray) -> "Splits":
        """Build the splits of a tree rooted at node 0, computing its depth."""
        depth, nodes = 0, np.zeros(1, np.intp)
        while len(children := left[nodes[left[nodes] != nodes]]):
            depth = depth + 1
            nodes = np.append(children, children + 1)
        return cls(feature, cut, left, depth)

    def leaves(self, bins: np.ndarray, row_indices: np.ndarray) -> np.ndarray:
        """Return the leaf reached by each row of the batch selected by ``row_indices``."""
        # Adding a bin above the cut carries into the high bits, which selects the right child.
        bits = int(self.cut.max()).bit_length()
        transitions = (self.left + 1 << bits) - 1 - self.cut
        offsets = self.feature * bins.shape[1]
        nodes = np.zeros(len(row_indices), np.intp)
        for _ in range(self.depth):
            flat_indices = take_unchecked(offsets, nodes)
            flat_indices += row_indices
            nodes = take_unchecked(transitions, nodes)
            nodes += take_unchecked(bins, flat_indices)
            nodes >>= bits
        return nodes


class LeafRouter:
    """Routes every row of a batch to its leaf in each of many trees, using packed bitmasks.

    Each distinct split condition is evaluated once for all trees, as one bit per row. A row's
    left/right decisions in a tree form a binary path code, which indexes a leaf lookup table.
    """

    def __init__(self, trees: Sequence[Splits]):
        self._questions: dict[tuple[int, int], int] = {}
        self._trees = trees
        self._routes = [
            self._route(tree) if tree.depth <= _MAX_PATH_LENGTH else None
            for tree in trees
        ]

    def leaves(self, bins: np.ndarray) -> Iterator[np.ndarray]:
        """Yield, for each tree, the leaf reached by each row of the batch."""
        num_rows = bins.shape[1]
        above_cut = np.empty((len(self._questions), -(-num_rows // 8)), np.uint8)
        for (feature, cut), condition_id in self._questions.items():
            above_cut[condition_id] = np.packbits(bins[feature] > cut)
        for tree, route in zip(self._trees, self._routes, strict=True):
            if route is None:
                yield tree.leaves(bins, np.arange(num_rows))
                continue
            levels, leaf_lookup = route
            masks = np.full((1, above_cut.shape[1]), 255, np.uint8)
            path_codes = np.zeros(num_rows, np.uint16)
            for positions, condition_ids in levels:
                parent_masks = take_unchecked(masks, positions, axis=0)
                masks = np.empty((2 * len(positions), above_cut.shape[1]), np.uint8)
                right = np.bitwise_and(
                    parent_masks,
                    take_unchecked(above_cut, condition_ids, axis=0),
                    out=masks[len(positions) :],
                )
                np.bitwise_xor(parent_masks, right, out=masks[: len(positions)])
                path_codes += path_codes
                path_codes += np.unpackbits(np.bitwise_or.reduce(right), count=num_rows)
            yield take_unchecked(leaf_lookup, path_codes)

    def _route(
        self, tree: Splits
    ) -> tuple[list[tuple[np.ndarray, np.ndarray]], np.ndarray]:
        """Return each level's internal node positions and condition IDs, and the leaf lookup table."""
        levels = []
        nodes = np.zeros(1, np.intp)
        leaf_lookup = np.zeros(1, np.intp)
        for _ in range(tree.depth):
            positions = np.flatnonzero(tree.left[nodes] != nodes)
            internal_nodes = nodes[positions]
            next_nodes = tree.left[leaf_lookup]
            conditions = zip(
                tree.feature[internal_nodes].tolist(),
                tree.cut[internal_nodes].tolist(),
                strict=True,
            )
            condition_ids = [
                self._questions.setdefault(key, len(self._questions))
                for key in conditions
            ]
            levels.append((positions, np.array(condition_ids)))
            nodes = np.append(tree.left[internal_nodes], tree.left[internal_nodes] + 1)
            leaf_lookup = np.column_stack(
                [next_nodes, next_nodes + (next_nodes != leaf_lookup)]
            ).ravel()
        return levels, leaf_lookup


class LeafFilter:
    """Filters out the rows that reach a few excluded leaves of each tree.

    The paths to those leaves share a small set of split conditions across trees. Each condition is
    evaluated once as a packed bitmask, so rows are filtered eight at a time. Trees are traversed
    depth first, which needs only one bitmask per depth, so the masks stay in the CPU cache.
    """

    def __init__(self, trees: Sequence[Splits], excluded_leaves: Sequence[np.ndarray]):
        self._questions: dict[tuple[int, int], int] = {}
        self._walks = list(map(self._walk, trees, excluded_leaves))
        self._depth = max((tree.depth for tree in trees), default=0)

    def other_rows(self, bins: np.ndarray) -> Iterator[np.ndarray]:
        """Yield, for each tree, the indices of the rows that reach none of its excluded leaves."""
        num_rows, branch_masks = bins.shape[1], []
        for feature, cut in self._questions:
            left_mask = np.packbits(bins[feature] <= cut)
            branch_masks += left_mask, ~left_mask
        remaining, *depth_masks = np.full(
            (self._depth + 2, -(-num_rows // 8)), 255, np.uint8
        )
        for traversal in self._walks:
            remaining.fill(255)
            for depth, mask_index, is_excluded in traversal:
                np.bitwise_and(
                    depth_masks[depth], branch_masks[mask_index], depth_masks[depth + 1]
                )
                if is_excluded:
                    remaining ^= depth_masks[depth + 1]
            yield np.flatnonzero(np.unpackbits(remaining, count=num_rows).view(bool))

    def _walk(
        self, tree: Splits, excluded_leaves: np.ndarray
    ) -> list[tuple[int, int, bool]]:
        """Return the steps to ``excluded_leaves`` as (parent depth, mask index, is excluded leaf)."""
        left = tree.left.tolist()
        excluded = set(excluded_leaves.tolist())

        def traverse(node: int, depth: int) -> Iterator[tuple[int, int, bool]]:
            for side in (0, 1) if left[node] != node else ():
                child = left[node] + side
                if (
                    child_steps := list(traverse(child, depth + 1))
                ) or child in excluded:
                    condition = int(tree.feature[node]), int(tree.cut[node])
                    condition_id = self._questions.setdefault(
                        condition, len(self._questions)
                    )
                    yield from [
                        (depth, 2 * condition_id + side, child in excluded),
                        *child_steps,
                    ]

        return list(traverse(0, 0))


def take_unchecked(
    values: np.ndarray, indices: np.ndarray, axis: int | None = None
) -> np.ndarray:
    """Return the values at ``indices`` without bounds checking. The indices must be valid."""
    return values.take(indices, axis, mode="wrap")
