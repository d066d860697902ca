import os

import numpy as np
import pyarrow as pa
import pytest

from riskloom.llm.buffers import (
    broadcast_compressed,
    compress_ints,
    decompress_ints,
    rebatch_arrays,
    concat_binary,
    pack_binary,
)


@pytest.mark.parametrize("kind", [np.int32, np.int64])
def test_int_compression_round_trips(kind):
    values = np.array([0, -1, 255, 256, np.iinfo(kind).min, np.iinfo(kind).max], kind)
    assert (
        decompress_ints(pa.array([compress_ints(values)])[0], len(values)).tolist()
        == values.tolist()
    )


def test_concat_binary_respects_slice_offsets():
    packed = pack_binary(np.arange(10, dtype=np.int32), np.array([0, 2, 2, 7, 10]))
    assert np.frombuffer(concat_binary(packed[1:3]), np.int32).tolist() == [
        2,
        3,
        4,
        5,
        6,
    ]
    assert len(concat_binary(packed[1:2])) == 0


def test_rebatch_arrays_keeps_final_partial_batch():
    arrays = np.split(np.arange(7), [2, 2, 5])
    assert [batch.tolist() for batch in rebatch_arrays(arrays, 3)] == [
        [0, 1, 2, 3, 4],
        [5, 6],
    ]


def test_broadcast_is_compressed_on_disk_and_decompressed_in_tasks(spark):
    counts = np.ones(100_000, np.int64)
    broadcast = broadcast_compressed(spark.sparkContext, counts)
    assert os.path.getsize(broadcast._path) < counts.nbytes / 100
    assert spark.sparkContext.parallelize([0], 1).map(
        lambda _: int(broadcast.value.sum())
    ).collect() == [100_000]
