"""Compute 64-bit hashes of the words and word shingles in Arrow text batches."""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from riskloom.runtime import register_module_by_value

register_module_by_value(__name__)

_SHORT_WORD_BYTES = 32
# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN = 0x9E3779B97F4A7C15
_FIRST_MIX = 0xBF58476D1CE4E5B9
_SECOND_MIX = 0x94D049BB133111EB


class Hashes(NamedTuple):
    """A ragged array: the concatenated hashes of several texts, and the number of hashes per text."""

    values: np.ndarray
    lengths: np.ndarray

    @property
    def offsets(self) -> np.ndarray:
        return np.concatenate([[0], np.cumsum(self.lengths)])

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each hash belongs to."""
        return np.repeat(np.arange(len(self.lengths)), self.lengths)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(_FIRST_MIX)
    values = (values ^ (values >> 27)) * np.uint64(_SECOND_MIX)
    return values ^ (values >> 31)


def chain(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine two hash arrays element-wise. The result depends on the argument order."""
    return first * np.uint64(_GOLDEN) + second


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    return np.flatnonzero(
        np.concatenate([[len(values) > 0], values[1:] != values[:-1]])
    )


def text_slices(texts: pa.Array, target_bytes: int = 2**19) -> Iterator[slice]:
    """Split a batch into slices of whole texts, about ``target_bytes`` per slice, so that arrays fit the CPU cache."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + 1
    starts = run_starts((np.cumsum(sizes) - sizes) // target_bytes).tolist()
    return (slice(start, end) for start, end in pairwise([*starts, len(texts)]))


def word_hashes(texts: pa.Array) -> Hashes:
    """Lowercase ASCII letters, split each text on ASCII whitespace, and hash the words. A null text has no words."""
    encoded = pc.ascii_lower(texts).fill_null("").cast(pa.large_binary()).to_pylist()
    data = np.frombuffer(b" ".join([*encoded, b" " * 8]), np.uint8)
    boundaries = np.flatnonzero(np.diff((data == 32) | (data - 9 < 5), prepend=True))
    starts = boundaries[::2]
    sizes = boundaries[1::2] - boundaries[::2]

    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    hashes = sizes.astype(np.uint64) * np.uint64(_GOLDEN)
    pending = np.arange(len(starts))
    for offset in range(0, _SHORT_WORD_BYTES, 8):
        remaining = sizes[pending] - offset
        word_bytes = uint64_view[starts[pending] + offset] << (
            8 * np.maximum(8 - remaining, 0)
        ).astype(np.uint64)
        hashes[pending] = mix64(hashes[pending] ^ word_bytes)
        pending = pending[remaining > 8]
    for index in pending:
        hashes[index] = xxhash.xxh3_64_intdigest(
            data[starts[index] : starts[index] + sizes[index]]
        )

    text_ends = np.cumsum([len(text) + 1 for text in encoded])
    return Hashes(hashes, np.diff(np.searchsorted(starts, text_ends), prepend=0))


def shingle_counts(texts: pa.Array, width: int) -> tuple[Hashes, np.ndarray]:
    """Return each text's distinct ``width``-word shingles, sorted by hash, and their counts within that text.

    A text shorter than ``width`` words has a single shingle of all its words. A text without words has none.
    """
    words = word_hashes(texts)
    # Zero-pad each text to complete short shingles and to keep windows from crossing into the next text.
    padded = np.insert(words.values, np.repeat(words.offsets[1:], width), 0)
    windows = padded[: len(padded) - width + 1]
    for step in range(1, width):
        windows = chain(windows, padded[step : step + len(windows)])
    windows = mix64(windows)

    starts = words.offsets[:-1] + width * np.arange(len(texts))
    lengths = np.maximum(words.lengths - width + 1, words.lengths > 0)
    sorted_hashes = [
        np.sort(windows[start : start + length])
        for start, length in zip(starts.tolist(), lengths.tolist())
    ]
    shingles = Hashes(np.concatenate(sorted_hashes), lengths)

    is_boundary = np.zeros(len(shingles.values) + 1, bool)
    is_boundary[run_starts(shingles.values)] = is_boundary[shingles.offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return Hashes(
        shingles.values[boundaries[:-1]],
        np.diff(np.searchsorted(boundaries, shingles.offsets)),
    ), np.diff(boundaries)
