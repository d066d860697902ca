"""Vectorised decision tree traversal within a task, advancing each batch of rows one level at a time."""

from collections import deque
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np

from riskloom.runtime import register_module_by_value

register_module_by_value(__name__)

# Number of (row, tree) pairs traversed at once; more would not fit in the CPU cache.
_TRAVERSAL_BATCH_SIZE = 65_536
# Rows sampled from a batch to find hot (frequently visited) nodes. Affects traversal speed only, not results.
_SAMPLE_ROWS = 512
_TREE_BATCH_SIZE = 8
_ROW_BATCH_SIZE = 16_384


class Trees(NamedTuple):
    """Trees stored as node-indexed arrays, with the mapping from a row's compact inputs to features.

    An input is a scaled numeric value, or a categorical column's level index with NaN for missing. A
    leaf has feature -1 and both its children point to itself. When a tree is split into pieces, ``owned``
    ensures that only the piece owning a node counts the contribution of the step into it.
    """

    feature_input: np.ndarray
    feature_slot: np.ndarray
    feature_if_missing: np.ndarray
    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    children: np.ndarray
    value: np.ndarray
    owned: np.ndarray


def encode(trees: Trees, inputs: np.ndarray) -> np.ndarray:
    """Expand compact inputs into a matrix of shape (features, rows). Numeric features have slot 0."""
    columns = np.ascontiguousarray(inputs.T)
    missing_indices = [np.flatnonzero(np.isnan(column)) for column in columns]
    matrix = np.empty((len(trees.feature_input), len(inputs)))
    for feature, (input_index, slot) in enumerate(
        zip(trees.feature_input, trees.feature_slot, strict=True)
    ):
        matrix[feature] = columns[input_index] == slot if slot else columns[input_index]
        matrix[feature, missing_indices[input_index]] = trees.feature_if_missing[
            feature
        ]
    return matrix


def _traverse_trees(
    trees: Trees, matrix: np.ndarray, on_step: Callable[..., None] | None = None
) -> Iterator[np.ndarray]:
    """Yield each row's leaf, tree by tree. ``on_step`` receives the flat matrix indices read, parents and children."""
    rows = matrix.shape[1]
    trees_per_batch = max(1, _TRAVERSAL_BATCH_SIZE // max(rows, 1))
    for start in range(0, len(trees.roots), trees_per_batch):
        roots = trees.roots[start : start + trees_per_batch]
        leaves = _walk(
            trees,
            matrix,
            np.repeat(roots, rows),
            np.tile(np.arange(rows), len(roots)),
            on_step,
        )
        yield from leaves.reshape(len(roots), rows)


def _walk(
    trees: Trees,
    matrix: np.ndarray,
    node: np.ndarray,
    row: np.ndarray,
    on_step: Callable[..., None] | None = None,
) -> np.ndarray:
    """Return the leaf that each ``row`` reaches from its starting ``node``."""
    flat_matrix = matrix.ravel()
    children = trees.children.ravel()
    leaves = node
    output_indices = np.arange(len(node))
    while len(node):
        feature = trees.feature.take(node)
        # Finished traversals stay at their leaf until there are enough to justify compacting the arrays.
        if np.count_nonzero(feature < 0) > len(node) / 3:
            leaves[output_indices] = node
            active = np.flatnonzero(feature >= 0)
            output_indices = output_indices.take(active)
            row = row.take(active)
            node = node.take(active)
            feature = feature.take(active)
        flat_indices = feature * matrix.shape[1] + row
        child = children.take(
            node + node + (flat_matrix.take(flat_indices) > trees.threshold.take(node))
        )
        if on_step:
            on_step(flat_indices, node, child)
        node = child
    return leaves


class _Crowns(NamedTuple):
    """The hot nodes of a batch of trees and their children, laid out in level order over ``size`` positions.

    ``levels`` holds each level's hot node positions and split ids. ``exits`` holds each tree's exit positions and nodes.
    """

    size: int
    levels: list[tuple[np.ndarray, np.ndarray]]
    exits: list[tuple[np.ndarray, np.ndarray]]

    @classmethod
    def of(cls, trees: Trees, roots: np.ndarray, split_ids: np.ndarray) -> "_Crowns":
        """Build the layout for ``roots``. ``split_ids`` holds each hot node's split id, and -1 for other nodes."""
        nodes, tree_indices, levels, offset = [roots], [np.arange(len(roots))], [], 0
        while len(hot_indices := np.flatnonzero(split_ids[nodes[-1]] >= 0)):
            levels.append((offset + hot_indices, split_ids[nodes[-1][hot_indices]]))
            offset += len(nodes[-1])
            nodes.append(trees.children[nodes[-1][hot_indices]].T.ravel())
            tree_indices.append(np.tile(tree_indices[-1][hot_indices], 2))
        nodes, tree_indices = np.concatenate(nodes), np.concatenate(tree_indices)
        exits = (
            np.flatnonzero((tree_indices == tree) & (split_ids[nodes] < 0))
            for tree in range(len(roots))
        )
        return cls(
            len(nodes), levels, [(positions, nodes[positions]) for positions in exits]
        )

    def cross(self, right_bitsets: np.ndarray, rows: int) -> np.ndarray:
        """Return the exit node for each tree and row. ``right_bitsets`` marks the rows that go right at each split."""
        node_bitsets = np.empty((self.size, right_bitsets.shape[1]), np.uint64)
        end = len(self.exits)
        node_bitsets[:end] = 2**64 - 1
        for positions, split_ids in self.levels:
            left, right = node_bitsets[end : (end := end + 2 * len(positions))].reshape(
                2, len(positions), -1
            )
            parents = node_bitsets.take(positions, axis=0)
            np.bitwise_and(parents, right_bitsets.take(split_ids, axis=0), out=right)
            np.bitwise_xor(parents, right, out=left)
        return np.array(
            [
                nodes.take(_bitset_indices(node_bitsets.take(positions, axis=0), rows))
                for positions, nodes in self.exits
            ]
        )


def _bitset_indices(bitsets: np.ndarray, rows: int) -> np.ndarray:
    """Return the index of the single bitset containing each row, computed bit by bit. Overwrites ``bitsets``."""
    indices = np.zeros(rows, np.min_scalar_type(len(bitsets) - 1))
    for bit in reversed(range((len(bitsets) - 1).bit_length())):
        bitsets, upper = bitsets[: 1 << bit], bitsets[1 << bit :]
        bitsets[: len(upper)] |= upper
        indices += indices
        indices += np.unpackbits(np.bitwise_or.reduce(upper).view(np.uint8), count=rows)
    return indices


class LeafFinder:
    """Finds the leaves that rows reach, across many batches.

    Most traversal steps hit a few hot nodes. These are evaluated with bitsets, 64 rows at a time, and the rest normally.
    """

    def __init__(self, trees: Trees):
        self.trees = trees
        self._tests = []
        self._crowns = []

    def sums(self, matrix: np.ndarray) -> np.ndarray:
        """Return the sum of each row's leaf values across all trees."""
        return np.concatenate(
            [
                sum(map(self.trees.value.take, self._leaves(batch)))
                for batch in _split_batches(matrix)
            ]
        )

    def count_arrivals(self, matrix: np.ndarray, leaf_counts: np.ndarray) -> None:
        """Increment ``leaf_counts`` in place by the number of rows that end at each node."""
        for leaves in (
            leaves for batch in _split_batches(matrix) for leaves in self._leaves(batch)
        ):
            np.add.at(leaf_counts, leaves, 1)

    def _leaves(self, matrix: np.ndarray) -> Iterator[np.ndarray]:
        trees, rows = self.trees, matrix.shape[1]
        if rows < 4 * _SAMPLE_ROWS:
            yield from _traverse_trees(trees, matrix)
            return
        if not self._crowns:
            self._scout(np.ascontiguousarray(matrix[:, :: rows // _SAMPLE_ROWS]))
        right_bitsets = np.zeros((len(self._tests), -(-rows // 64)), np.uint64)
        is_internal = trees.feature >= 0
        for bits, (feature, threshold) in zip(
            right_bitsets.view(np.uint8), self._tests
        ):
            bits[: -(-rows // 8)] = np.packbits(matrix[feature] > threshold)
        for hot_subtrees in self._crowns:
            nodes = hot_subtrees.cross(right_bitsets, rows)
            active = np.flatnonzero(is_internal.take(nodes))
            nodes.put(
                active,
                _walk(
                    trees, matrix, nodes.take(active), active - active // rows * rows
                ),
            )
            yield from nodes

    def _scout(self, matrix: np.ndarray) -> None:
        trees = self.trees
        leaf_counts = np.bincount(
            np.ravel(list(_traverse_trees(trees, matrix))).astype(int),
            minlength=len(trees.feature),
        )
        hot_nodes = np.flatnonzero(
            (subtree_sums(trees, leaf_counts) > 1) & (trees.feature >= 0)
        )
        threshold_ids = np.unique(trees.threshold[hot_nodes], return_inverse=True)[1]
        _, first_indices, hot_split_ids = np.unique(
            threshold_ids * len(matrix) + trees.feature[hot_nodes],
            return_index=True,
            return_inverse=True,
        )
        self._tests = list(
            zip(
                trees.feature[hot_nodes[first_indices]].tolist(),
                trees.threshold[hot_nodes[first_indices]].tolist(),
            )
        )
        split_ids = np.full(len(trees.feature), -1)
        split_ids[hot_nodes] = hot_split_ids
        starts = range(0, len(trees.roots), _TREE_BATCH_SIZE)
        self._crowns = [
            _Crowns.of(trees, trees.roots[start : start + _TREE_BATCH_SIZE], split_ids)
            for start in starts
        ]


def _split_batches(matrix: np.ndarray) -> Iterator[np.ndarray]:
    return map(
        np.ascontiguousarray,
        np.array_split(matrix, matrix.shape[1] // _ROW_BATCH_SIZE + 1, axis=1),
    )


def path_contributions(
    trees: Trees, matrix: np.ndarray, prior_contributions: np.ndarray
) -> np.ndarray:
    """Return, for each row and feature, the total change in node value across splits on that feature.

    The result is NaN for features not used on any of the row's decision paths. If non-empty,
    ``prior_contributions`` holds the contributions accumulated from other trees.
    """
    # Finished traversals use feature -1, so allocate a dummy last feature to absorb their updates.
    shape = (len(matrix) + 1, matrix.shape[1])
    contributions = np.zeros(shape)
    is_used = np.zeros(shape, dtype=bool)
    if prior_contributions.size:
        contributions[:-1], is_used[:-1] = np.nan_to_num(
            prior_contributions.T
        ), ~np.isnan(prior_contributions.T)

    def add_contributions(
        flat_indices: np.ndarray, parents: np.ndarray, children: np.ndarray
    ) -> None:
        deltas = (
            trees.value.take(children) - trees.value.take(parents)
        ) * trees.owned.take(children)
        # Broadcast arrays carry a copy of their dtype, and the ``add.at`` fast path needs NumPy's own dtype instance.
        np.add.at(
            contributions.ravel(), flat_indices, deltas.astype(contributions.dtype)
        )
        is_used.ravel()[flat_indices] = True

    deque(_traverse_trees(trees, matrix, add_contributions), maxlen=0)
    return np.ascontiguousarray(np.where(is_used, contributions, np.nan)[:-1].T)


def subtree_sums(trees: Trees, leaf_values: np.ndarray) -> np.ndarray:
    """Sum ``leaf_values`` over the leaves below each node that is reachable from a root."""
    levels, nodes = [], trees.roots
    while len(internal_nodes := nodes[trees.feature[nodes] >= 0]):
        levels.append(internal_nodes)
        nodes = trees.children[internal_nodes].ravel()
    sums = leaf_values.copy()
    for internal_nodes in reversed(levels):
        sums[internal_nodes] = sums[trees.children[internal_nodes]].sum(axis=1)
    return sums
