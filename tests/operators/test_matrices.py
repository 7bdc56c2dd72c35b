"""Compare the iterative SVD with NumPy's dense SVD."""

import numpy as np
import pyarrow as pa
import pytest

from quotelake.operators.matrices import right_singular_vectors


def compute_singular_vectors(spark, matrix):
    row_indices, column_indices = np.indices(matrix.shape).reshape(2, -1)
    entries = pa.table(
        {"row": row_indices, "column": column_indices, "cell": matrix.ravel()}
    )
    return right_singular_vectors(
        spark.createDataFrame(entries), "row", "column", "cell", 3
    )


@pytest.mark.parametrize("shape", [(80, 5000), (400, 150), (1, 4200)])
def test_svd_matches_numpy_on_random_matrices_of_any_width(spark, shape):
    matrix = np.random.default_rng(3).normal(size=shape)
    actual = compute_singular_vectors(spark, matrix)
    _, values, vectors = np.linalg.svd(matrix, full_matrices=False)
    assert actual.values == pytest.approx([*values, 0, 0][:3], rel=1e-10)
    assert np.abs(np.diag(vectors[:3] @ actual.vectors.T)) == pytest.approx(1)
    assert actual.sum_of_squares == pytest.approx(np.square(matrix).sum())


@pytest.mark.parametrize("scale", [0.0, 2.0])
def test_finds_repeated_singular_values(spark, scale):
    assert compute_singular_vectors(spark, scale * np.eye(50)).values == pytest.approx(
        [scale] * 3
    )
