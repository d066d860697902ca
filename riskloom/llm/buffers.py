"""NumPy arrays as the binary values of Arrow batches or as broadcasts, and back."""

import pickle
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, SparkContext

from riskloom.runtime import register_module_by_value

register_module_by_value(__name__)


def pack_binary(values: np.ndarray, edges: np.ndarray) -> pa.Array:
    """One binary value for each stretch of ``values`` between two ``edges``."""
    buffers = [
        None,
        pa.py_buffer(edges * values.itemsize),
        pa.py_buffer(values.view(np.uint8)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(edges) - 1, buffers).cast(
        pa.binary()
    )


def concat_binary(values: pa.Array) -> pa.Buffer:
    """Binary values end to end, without a copy."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    edges = np.frombuffer(offsets, np.int64)
    return data[edges[values.offset] : edges[values.offset + len(values)]]


def compress_ints(numbers: np.ndarray) -> list[bytes]:
    """All first bytes of ``numbers``, all second bytes and so on, which compress far better apart."""
    return [
        pa.compress(plane.copy(), "zstd", asbytes=True)
        for plane in numbers.reshape(-1, 1).view(np.uint8).T
    ]


def decompress_ints(planes: pa.ListScalar, count: int) -> np.ndarray:
    """The ``count`` signed whole numbers that were ``compressed``."""
    columns = [
        np.frombuffer(pa.decompress(plane.as_buffer(), count, "zstd"), np.uint8)
        for plane in planes
    ]
    return np.stack(columns, axis=1).view(f"i{len(columns)}").ravel()


def rebatch_arrays(parts: Iterable[np.ndarray], size: int) -> Iterator[np.ndarray]:
    """Join arrays along their last axis until it is at least ``size`` long. The rest follows, unless it is empty."""
    held, length = [], 0
    for part in parts:
        held.append(part)
        length += part.shape[-1]
        if length >= size:
            yield np.concatenate(held, axis=-1)
            held, length = [], 0
    if length:
        yield np.concatenate(held, axis=-1)


class _CallOnUnpickle:
    """Unpickles as the result of a call."""

    def __init__(self, function: Callable, *arguments: object) -> None:
        self.call = function, arguments

    def __reduce__(self) -> tuple:
        return self.call


def broadcast_compressed(context: SparkContext, value: object) -> Broadcast:
    """Broadcast ``value`` so that the copy on each executor's disk is compressed. Tasks see it as usual."""
    pickled = pickle.dumps(value)
    restored = _CallOnUnpickle(
        pa.decompress, pa.compress(pickled, "zstd", asbytes=True), len(pickled), "zstd"
    )
    return context.broadcast(_CallOnUnpickle(pickle.loads, restored))
