import numpy as np
import pytest

from riskloom.operators.cells import brute_force_neighbors


@pytest.mark.parametrize("size", [1, 4, 128, 700])
@pytest.mark.parametrize("outlier", [0.0, 1e9])
def test_bucket_search_returns_exact_neighbors_and_breaks_ties_by_lowest_id(
    size, outlier
):
    rng = np.random.default_rng(size)
    ids = rng.permutation(size)
    points = rng.integers(0, 3, (size, 6)) / 10
    points[0] += outlier
    actual = brute_force_neighbors(ids, points, 6)
    squared_distances = ((points[:, None] - points) ** 2).sum(axis=2)
    nearest = np.lexsort(
        [np.broadcast_to(ids, squared_distances.shape), squared_distances]
    )[:, :6]
    np.testing.assert_array_equal(actual.ids[:, :size], ids[nearest])
    np.testing.assert_array_equal(
        actual.squared[:, :size], np.take_along_axis(squared_distances, nearest, axis=1)
    )
    assert np.isinf(actual.squared[:, size:]).all()
