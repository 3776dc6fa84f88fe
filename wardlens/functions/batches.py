"""Executor-side conversions between Arrow list columns and NumPy model inputs and outputs."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa


def to_matrix(column: pa.Array) -> np.ndarray:
    """Convert a column of same-shape, possibly nested lists to an ndarray with rows on axis 0."""
    shape = [len(column)]
    while pa.types.is_list(column.type):
        shape.append(len(column[0]))
        column = column.flatten()
    return column.to_numpy(zero_copy_only=False).reshape(shape)


def to_vectors(
    results: Sequence[tuple[np.ndarray, np.ndarray]], n_rows: int, dtype: type
) -> pa.ListArray:
    """Build a column of flat vectors from ``(row_indices, values)`` pairs. Other rows are null."""
    width = results[0][1][0].size if results else 0
    matrix = np.empty((n_rows, width), dtype)
    is_missing = np.ones(n_rows, bool)
    for row_indices, values in results:
        matrix[row_indices], is_missing[row_indices] = (
            values.reshape(len(row_indices), width),
            False,
        )
    offsets = np.cumsum([0, *~is_missing * width], dtype=np.int32)
    return pa.ListArray.from_arrays(
        offsets, matrix[~is_missing].ravel(), mask=pa.array(is_missing)
    )
