"""Helpers for converting between Spark array columns (as Arrow lists) and NumPy matrices."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def to_matrix(list_array: pa.Array) -> np.ndarray:
    """Convert a column of equal-length lists to a matrix with one row per list and NaN for null."""
    values = pc.list_flatten(list_array).to_numpy(zero_copy_only=False)
    return values.reshape(len(list_array), len(values) // max(len(list_array), 1))


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def take_unchecked(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Return ``values[indices]`` without the cost of bounds checks. Indices must be in range."""
    return values.take(indices, axis=0, mode="wrap")
