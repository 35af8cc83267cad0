"""Task-local conversions between Arrow list columns and NumPy matrices."""

from __future__ import annotations

from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Number of elements gathered per multiplication batch, small enough to fit in the CPU cache.
_GATHER_CELLS = 2**17


def to_matrix(list_array: pa.Array, width: int) -> np.ndarray:
    """Convert a column of numeric lists of length `width` to a matrix."""
    return (
        list_array.flatten()
        .to_numpy(zero_copy_only=False)
        .reshape(len(list_array), width)
    )


def to_lists(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to a list column with one list per row."""
    n_rows, width = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(n_rows + 1, dtype=np.int32) * width, matrix.ravel()
    )


def to_coo(
    indices: pa.Array, values: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Convert parallel index and value list columns to sparse COO format: (rows, columns, values)."""
    return (
        pc.list_parent_indices(indices).to_numpy(),
        indices.flatten().to_numpy(),
        values.flatten().to_numpy(),
    )


def sparse_matrix(
    rows: np.ndarray, columns: np.ndarray, values: np.ndarray, n_rows: int
) -> SimpleNamespace:
    """Build a sparse matrix for `multiply` from COO entries sorted by row.

    Rows of similar length are padded to the same length, which turns a sparse product into batched BLAS calls.
    """
    return _pad_row_groups(
        np.bincount(rows, minlength=n_rows), _downcast_indices(columns), values
    )


def transposed_matrix(
    rows: np.ndarray, columns: np.ndarray, values: np.ndarray, n_columns: int
) -> SimpleNamespace:
    """Build the transpose of a COO matrix in the layout that `multiply` expects."""
    row_lengths = np.bincount(columns, minlength=n_columns)
    order = np.argsort(_downcast_indices(columns), kind="stable")
    rows = _downcast_indices(rows)[order]
    values = values[order]
    del order
    return _pad_row_groups(row_lengths, rows, values)


def _downcast_indices(indices: np.ndarray) -> np.ndarray:
    return indices.astype(np.min_scalar_type(indices.max(initial=0)))


def _pad_row_groups(
    row_lengths: np.ndarray, columns: np.ndarray, values: np.ndarray
) -> SimpleNamespace:
    row_offsets = np.cumsum(row_lengths) - row_lengths
    # Round lengths up to three significant bits, so padding adds at most 25%.
    steps = 1 << np.maximum(np.frexp(row_lengths)[1] - 3, 0)
    padded_widths = -(-row_lengths // steps) * steps
    groups = []
    for width in np.unique(padded_widths[padded_widths > 0]):
        row_indices = np.flatnonzero(padded_widths == width)
        valid_mask = np.arange(width) < row_lengths[row_indices, None]
        entry_indices = row_offsets[row_indices, None] + np.arange(width) * valid_mask
        groups.append(
            (row_indices, columns[entry_indices], values[entry_indices] * valid_mask)
        )
    return SimpleNamespace(n_rows=len(row_lengths), groups=groups)


def multiply(
    sparse: SimpleNamespace, dense: np.ndarray, dtype: type = np.float32
) -> np.ndarray:
    """Multiply a `sparse_matrix` by a dense matrix. Each row's result is independent of the other rows."""
    return multiply_into(
        np.zeros((sparse.n_rows, dense.shape[1]), dtype), sparse, dense
    )


def multiply_into(
    out: np.ndarray, sparse: SimpleNamespace, dense: np.ndarray
) -> np.ndarray:
    """Write the sparse-dense product into the first rows of the zero-initialised matrix `out` and return it."""
    # Convert to row-major once; otherwise `take` would copy a column-major matrix for every batch.
    dense = np.ascontiguousarray(dense)
    for row_indices, columns, values in sparse.groups:
        batch_size = max(1, _GATHER_CELLS // max(1, columns.shape[1] * dense.shape[1]))
        for start in range(0, len(row_indices), batch_size):
            batch = slice(start, start + batch_size)
            out[row_indices[batch]] = np.matmul(
                values[batch, None], dense.take(columns[batch], axis=0)
            )[:, 0]
    return out
