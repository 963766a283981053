from dataclasses import replace

import numpy as np
import pytest

from riskloom.models.trees import Trees


def make_skewed_tree(depth):
    """Build a right-skewed tree where split n (node 2n) sends values <= n to a leaf and the rest to its right child."""
    nodes = np.arange(2 * depth + 1)
    children = np.where(
        ((nodes % 2 == 0) & (nodes < 2 * depth))[:, None],
        nodes[:, None] + [1, 2],
        nodes[:, None],
    )
    return Trees(
        np.array([0]),
        children,
        np.ones_like(nodes),
        nodes / 2,
        np.ones(len(nodes)),
        nodes.astype(float),
    )


@pytest.mark.parametrize("depth", [0, 1, 2, 3, 4, 5, 16])
def test_traversal_reaches_correct_leaf_and_routes_missing_values_left(depth):
    values = [*range(18), np.nan, -np.inf, np.inf]
    (actual,) = make_skewed_tree(depth).leaf_values(
        np.column_stack([np.zeros(len(values)), values])
    )
    assert actual.tolist() == [
        next((2 * n + 1 for n in range(depth) if not value > n), 2 * depth)
        for value in values
    ]


def test_traversal_uses_few_ufunc_calls_per_level():
    ufunc_calls = []

    class UfuncCountingArray(np.ndarray):
        def __array_ufunc__(self, ufunc, method, *inputs, out=None, **kwargs):
            ufunc_calls.append(ufunc)
            return np.asarray(
                getattr(ufunc, method)(*map(np.asarray, inputs), **kwargs)
            ).view(UfuncCountingArray)

    tree = make_skewed_tree(16)
    (actual,) = replace(
        tree, children=tree.children.view(UfuncCountingArray)
    ).leaf_values(np.full((5, 2), 99.0))
    assert actual.tolist() == [32.0] * 5
    assert len(ufunc_calls) < 3 * 16
