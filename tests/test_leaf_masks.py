import numpy as np
import pytest

from riskloom.models.leaf_masks import LeafMasks
from riskloom.models.trees import Trees


def make_random_trees(rng, leaf_counts):
    """Build randomly shaped trees with the given leaf counts and repeated split thresholds."""
    roots, children = [], []
    for leaf_count in leaf_counts:
        roots.append(len(children))
        leaves = [len(children)]
        children.append(leaves * 2)
        while len(leaves) < leaf_count:
            child_ids = [len(children), len(children) + 1]
            children[leaves.pop(rng.integers(len(leaves)))] = child_ids
            children += [[node, node] for node in child_ids]
            leaves += child_ids
    num_nodes = len(children)
    feature = rng.integers(0, 4, num_nodes)
    threshold = rng.integers(-3, 4, num_nodes).astype(float)
    return Trees(
        np.array(roots),
        np.array(children),
        feature,
        threshold,
        np.ones(num_nodes),
        rng.normal(size=num_nodes),
    )


@pytest.mark.parametrize("sizes", [[1], [8, 1, 5], [9, 2], [32, 17], [64, 3, 33]])
def test_mask_lookup_matches_tree_traversal(sizes):
    rng = np.random.default_rng(0)
    trees = make_random_trees(rng, sizes)
    matrix = rng.choice([*range(-4, 5), 0.5, np.nan, np.inf, -np.inf], (500, 5))
    np.testing.assert_array_equal(
        list(LeafMasks.of(trees).leaf_values(matrix)), list(trees.leaf_values(matrix))
    )


def test_masks_are_not_built_for_large_trees_or_shared_child_nodes():
    rng = np.random.default_rng(0)
    shared_child_tree = make_random_trees(rng, [2])
    shared_child_tree.children[0] = 1
    assert (
        LeafMasks.of(shared_child_tree) is None
        and LeafMasks.of(make_random_trees(rng, [4, 65])) is None
    )
