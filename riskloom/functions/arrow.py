"""Conversions between Arrow list columns and NumPy matrices, for use inside tasks."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from riskloom.runtime import register_module_by_value

register_module_by_value(__name__)


def lists_to_matrix(list_array: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert equal-length lists of doubles to a matrix with one row per list. Null elements become NaN."""
    values = pc.list_flatten(list_array).to_numpy(zero_copy_only=False)
    return values.reshape(len(list_array), len(values) // max(len(list_array), 1))


def to_list_array(values: pa.Array | np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Split ``values`` into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32), values
    )
