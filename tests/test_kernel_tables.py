from itertools import permutations
from unittest.mock import Mock

import numpy as np
import pytest

from riskloom.explain import kernel_shap


@pytest.mark.parametrize(
    ("table_cells", "computed"), [(2**22, 3 * 4), (100, 4 + 2 * 200), (1, 3 * 200)]
)
def test_shap_values_reuse_lookup_tables_and_match_permutation_average(
    monkeypatch, table_cells, computed
):
    rng = np.random.default_rng(1)
    matrix = rng.integers(0, 4, (200, 3)) / 2
    centres = rng.normal(size=(3, 7))
    weights = rng.normal(size=7)
    background_factors = rng.random((3, 7))
    expected = np.zeros(matrix.shape)
    for order in permutations(range(3)):
        factors = np.tile(background_factors, (200, 1, 1))
        for feature in order:
            before = factors.prod(axis=1) @ weights
            factors[:, feature] = np.exp(
                -0.3 * (matrix[:, [feature]] - centres[feature]) ** 2
            )
            expected[:, feature] += (factors.prod(axis=1) @ weights - before) / 6
    monkeypatch.setattr(kernel_shap, "_TABLE_CELLS", table_cells)
    monkeypatch.setattr(
        kernel_shap, "_factors", factors_spy := Mock(wraps=kernel_shap._factors)
    )
    actual = kernel_shap._compute_shap_values(
        matrix, centres, 0.3, weights, background_factors
    )
    np.testing.assert_allclose(actual, expected, atol=1e-13)
    assert sum(len(call.args[0]) for call in factors_spy.call_args_list) == computed
