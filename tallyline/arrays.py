"""Vectorized conversions between Arrow list columns and NumPy arrays."""

import numpy as np
import pyarrow as pa


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Split a flat array into lists of the given lengths."""
    return pa.ListArray.from_arrays(
        np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32), values
    )


def from_tensor(tensor: np.ndarray) -> pa.Array:
    """Convert a tensor to an Arrow array, mapping the first axis to rows and the remaining axes to nested lists."""
    column = pa.array(tensor.ravel())
    for size in reversed(tensor.shape[1:]):
        column = to_list_array(column, np.full(len(column) // size, size))
    return column


def to_matrix(list_array: pa.Array, width: int) -> np.ndarray:
    return list_array.flatten().to_numpy().reshape(len(list_array), width)


def list_lengths(list_array: pa.Array) -> np.ndarray:
    return list_array.value_lengths().to_numpy()
