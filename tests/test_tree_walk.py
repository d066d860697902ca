import pickle
from types import SimpleNamespace

import numpy as np
import pytest

from riskloom.models import tree_walk
from riskloom.models.tree_walk import LeafFinder, Trees

NUM_FEATURES = 12


@pytest.fixture(scope="module")
def trees():
    """Build perfect binary trees of depths 0 to 11 with random split conditions."""
    rng, roots, children = np.random.default_rng(1), [], []
    for depth in range(12):
        roots.append(root := len(children))
        children += [
            (root + 2 * node + 1, root + 2 * node + 2) for node in range(2**depth - 1)
        ]
        children += [
            (leaf, leaf) for leaf in range(len(children), len(children) + 2**depth)
        ]
    node_count, children = len(children), np.array(children)
    feature = np.where(
        children[:, 0] == np.arange(node_count),
        -1,
        rng.integers(NUM_FEATURES, size=node_count),
    )
    inputs = (
        np.arange(NUM_FEATURES),
        np.zeros(NUM_FEATURES, int),
        np.zeros(NUM_FEATURES),
    )
    threshold = rng.integers(3, 7, node_count).astype(float)
    return Trees(
        *inputs,
        np.array(roots),
        feature,
        threshold,
        children,
        rng.random(node_count),
        np.ones(node_count, bool),
    )


def reference_leaf_nodes(trees, matrix):
    nodes = np.repeat(trees.roots[:, None], matrix.shape[1], axis=1)
    row_indices = np.arange(matrix.shape[1])
    while (trees.feature[nodes] >= 0).any():
        nodes = trees.children[
            nodes,
            (matrix[trees.feature[nodes], row_indices] > trees.threshold[nodes]).astype(
                int
            ),
        ]
    return nodes


def test_leaf_finder_matches_reference_when_batch_distribution_changes(trees):
    finder = LeafFinder(trees)
    rng = np.random.default_rng(2)
    for row_count, upper_bound in [
        (0, 10),
        (3_001, 6),
        (20_003, 10),
        (7, 10),
        (4_096, 30),
    ]:
        matrix = rng.integers(upper_bound, size=(NUM_FEATURES, row_count)).astype(float)
        matrix[0, ::5] = np.nan
        leaves = reference_leaf_nodes(trees, matrix)
        leaf_counts = np.zeros(len(trees.value), int)
        finder.count_arrivals(matrix, leaf_counts)
        np.testing.assert_array_equal(finder.sums(matrix), sum(trees.value[leaves]))
        np.testing.assert_array_equal(
            leaf_counts, np.bincount(leaves.ravel(), minlength=len(leaf_counts))
        )


def test_large_batch_rarely_uses_per_row_traversal(trees, monkeypatch):
    finder = LeafFinder(trees)
    matrix = (
        np.random.default_rng(3).integers(10, size=(NUM_FEATURES, 10_000)).astype(float)
    )
    traversal_counts = []
    original_walk = tree_walk._walk
    monkeypatch.setattr(
        tree_walk,
        "_walk",
        lambda *args: traversal_counts.append(len(args[2])) or original_walk(*args),
    )
    finder.sums(matrix)
    assert sum(traversal_counts) < 0.2 * len(trees.roots) * matrix.shape[1]


def test_single_leaf_forest_returns_leaf_value_for_every_row(trees):
    single_leaf_forest = trees._replace(roots=trees.roots[:1])
    assert set(
        LeafFinder(single_leaf_forest).sums(np.zeros((NUM_FEATURES, 5_000)))
    ) == {trees.value[0]}


def test_path_contributions_of_broadcast_trees_accumulate_without_casting(
    trees, monkeypatch
):
    matrix = (
        np.random.default_rng(4).integers(10, size=(NUM_FEATURES, 50)).astype(float)
    )
    dtype_matches = []

    def add_at_spy(sums, indices, values):
        dtype_matches.append(values.dtype is sums.dtype)
        np.add.at(sums, indices, values)

    monkeypatch.setattr(
        tree_walk,
        "np",
        SimpleNamespace(**vars(np) | {"add": SimpleNamespace(at=add_at_spy)}),
    )
    contributions = tree_walk.path_contributions(
        pickle.loads(pickle.dumps(trees, protocol=5)), matrix, np.empty(0)
    )
    expected_totals = (
        trees.value[reference_leaf_nodes(trees, matrix)].sum(axis=0)
        - trees.value[trees.roots].sum()
    )
    assert np.nansum(contributions, axis=1) == pytest.approx(expected_totals) and set(
        dtype_matches
    ) == {True}
