"""Exact integer matrix multiplication using Strassen's algorithm (1969)."""

import numpy as np

LEAF_SIZE = 16


def multiply(
    left: np.ndarray, right: np.ndarray, leaf_size: int = LEAF_SIZE
) -> np.ndarray:
    """Compute ``left @ right`` for int64 matrices with seven half-size products instead of eight.

    Odd dimensions are zero-padded, and recursion stops when any dimension is at most ``leaf_size``.
    Intermediate sums may overflow, but every result entry that fits in 64 bits is still exact.
    """
    (n_rows, n_inner), n_cols = left.shape, right.shape[1]
    if min(n_rows, n_inner, n_cols) <= leaf_size:
        return np.einsum("ik,kj->ij", left, right)

    a11, a12, a21, a22 = _split_quadrants(left)
    b11, b12, b21, b22 = _split_quadrants(right)
    product = np.empty((2 * len(a11), 2 * b11.shape[1]), np.int64)
    c11, c12, c21, c22 = _split_quadrants(product)

    c11[:] = c22[:] = multiply(a11 + a22, b11 + b22, leaf_size)
    c21[:] = multiply(a21 + a22, b11, leaf_size)
    c22 -= c21
    c12[:] = multiply(a11, b12 - b22, leaf_size)
    c22 += c12
    subproduct = multiply(a22, b21 - b11, leaf_size)
    c11 += subproduct
    c21 += subproduct
    subproduct = multiply(a11 + a12, b22, leaf_size)
    c11 -= subproduct
    c12 += subproduct
    c22 += multiply(a21 - a11, b11 + b12, leaf_size)
    c11 += multiply(a12 - a22, b21 + b22, leaf_size)
    return product[:n_rows, :n_cols]


def _split_quadrants(matrix: np.ndarray) -> list[np.ndarray]:
    """Return four quadrant views in row-major order, using a padded copy if a dimension is odd."""
    if any(dim % 2 for dim in matrix.shape):
        matrix = np.pad(matrix, [(0, dim % 2) for dim in matrix.shape])
    mid_row, mid_col = (dim // 2 for dim in matrix.shape)
    upper, lower = matrix[:mid_row], matrix[mid_row:]
    return [
        upper[:, :mid_col],
        upper[:, mid_col:],
        lower[:, :mid_col],
        lower[:, mid_col:],
    ]
