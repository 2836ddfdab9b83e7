"""Conversions between Arrow batches and NumPy matrices for linear algebra on executors."""

import numpy as np
import pyarrow as pa


def columns_to_matrix(batch: pa.RecordBatch) -> np.ndarray:
    """Convert a record batch to a float64 matrix, mapping nulls to NaN."""
    return np.array(
        [column.to_numpy(zero_copy_only=False) for column in batch.columns],
        dtype=np.float64,
    ).T


def lists_to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty Arrow array of equal-length lists to a matrix."""
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    return (
        lists.flatten()
        .to_numpy(zero_copy_only=False)
        .reshape(len(lists), len(lists[0]))
    )


def matrix_to_lists(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    n_rows, n_cols = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(n_rows + 1, dtype=np.int32) * n_cols, matrix.ravel()
    )
