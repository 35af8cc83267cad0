"""Tests for sparse matrix multiplication within a single task."""

import tracemalloc

import numpy as np

from tagloom.plans import matrices


def test_multiply_does_not_copy_column_major_matrix_per_chunk(monkeypatch):
    copy_flags = []

    class SpyArray(np.ndarray):
        def take(self, *args, **kwargs):
            copy_flags.append(not self.flags.c_contiguous)
            return np.asarray(self).take(*args, **kwargs)

    monkeypatch.setattr(matrices, "_GATHER_CELLS", 64)
    rng = np.random.default_rng(3)
    left = rng.random((40, 30)) * (rng.random((40, 30)) < 0.3)
    right = np.asfortranarray(rng.random((30, 6)))
    sparse = matrices.sparse_matrix(*np.nonzero(left), left[left != 0], len(left))
    assert np.allclose(
        matrices.multiply(sparse, right.view(SpyArray), np.float64), left @ right
    )
    assert not any(copy_flags)


def test_transpose_peak_memory_stays_close_to_input_size():
    rng = np.random.default_rng(5)
    matrix = rng.random((1_000, 600), np.float32) * (
        rng.random((1_000, 600)) < np.linspace(0, 1, 600)
    )
    coo_arrays = (*np.nonzero(matrix), matrix[matrix != 0])
    right = rng.random((1_000, 3))
    assert np.allclose(
        matrices.multiply(matrices.transposed_matrix(*coo_arrays, 600), right),
        matrix.T @ right,
    )
    tracemalloc.start()
    try:
        matrices.transposed_matrix(*coo_arrays, 600)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 1.5 * sum(array.nbytes for array in coo_arrays)
