"""Document shingle sets, and a cheap count of the shingles exclusive to each set."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.arrow import to_list_array
from riskloom.llm.words import Hashes, run_starts, shingle_counts, text_slices
from riskloom.runtime import register_module_by_value, get_shuffle_partitions

register_module_by_value(__name__)

_POSTINGS_PER_BUCKET = 2**21
# Each posting is packed into one 64-bit sort key: 20 hash bits for the bucket, a 32-bit hash, and the text index.
_MARK_BITS, _TEXT_BITS = 32, 12
_BUCKET_BITS = 64 - _MARK_BITS - _TEXT_BITS
# Sentinel for a shingle found in multiple sets. It reuses the key of the empty set, which has no postings.
_MULTIPLE_SETS = 0


def shingle_set(text: str, width: int, with_shingles: bool = False) -> Column:
    """Return a struct of ``set_key`` (a hash of the text's shingle set), ``n_shingles`` and optionally ``shingles``."""

    def build_shingle_structs(texts: pa.Array) -> pa.Array:
        sets, keys = _sets_and_keys(texts, width)
        fields = {"set_key": keys, "n_shingles": sets.lengths}
        if with_shingles:
            fields["shingles"] = to_list_array(sets.values.view(np.int64), sets.lengths)
        return pa.record_batch(fields).to_struct_array()

    return F.arrow_udf(
        build_shingle_structs,
        "set_key long, n_shingles long" + ", shingles array<long>" * with_shingles,
    )(text)


def count_exclusive_shingles(
    docs: DataFrame, width: int, num_postings: int
) -> DataFrame:
    """Return ``n_lone`` per ``set_key``: a lower bound on the number of its shingles found in no other set.

    Shingles are shuffled as 32-bit hashes, packed by bucket; hash collisions can only lower the count.
    ``num_postings``, the total shingle count over all documents, determines the number of buckets. Each
    batch of texts emits a shingle only once, regardless of its frequency.
    """
    num_partitions = get_shuffle_partitions(docs.sparkSession)
    num_buckets = num_partitions * max(
        math.ceil(num_postings / (num_partitions * _POSTINGS_PER_BUCKET)), 1
    )

    def emit_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 2**_TEXT_BITS):
                yield _build_postings(
                    *_sets_and_keys(batch["text"].slice(start, 2**_TEXT_BITS), width),
                    num_buckets
                )

    def count_exclusive(bucket: pa.Table) -> pa.Table:
        hashes, keys = _deduplicate_postings(
            *_sort_by_hash(
                _flatten_column(bucket, "marks"), _flatten_column(bucket, "keys")
            )
        )
        keys, counts = np.unique(
            keys[keys != _MULTIPLE_SETS].view(np.uint64), return_counts=True
        )
        return pa.table(
            _pack_buckets(
                keys >> (64 - _BUCKET_BITS),
                num_buckets,
                keys=keys.view(np.int64),
                counts=counts,
            )
        )

    def sum_counts(bucket: pa.Table) -> pa.Table:
        counts = pa.table(
            {
                "set_key": _flatten_column(bucket, "keys"),
                "n": _flatten_column(bucket, "counts"),
            }
        )
        totals = counts.group_by("set_key", use_threads=False).aggregate([("n", "sum")])
        return totals.rename_columns({"n_sum": "n_lone"})

    postings = docs.select("text").mapInArrow(
        emit_postings, "bucket int, marks array<int>, keys array<long>"
    )
    # Assign buckets round-robin: hash partitioning so few buckets would give some tasks several and others none.
    partitioned = postings.repartitionById(num_partitions, "bucket")
    partial_counts = partitioned.groupBy("bucket").applyInArrow(
        count_exclusive, "bucket int, keys array<long>, counts array<long>"
    )
    return partial_counts.groupBy("bucket").applyInArrow(
        sum_counts, "set_key long, n_lone long"
    )


def _sets_and_keys(texts: pa.Array, width: int) -> tuple[Hashes, np.ndarray]:
    chunks = [
        shingle_counts(texts[text_slice], width)[0] for text_slice in text_slices(texts)
    ]
    sets = Hashes(*map(np.concatenate, zip(*chunks)))
    prefix_sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(sets.values)])
    return sets, np.diff(prefix_sums[sets.offsets]).view(np.int64)


def _build_postings(sets: Hashes, keys: np.ndarray, num_buckets: int) -> pa.RecordBatch:
    sorted_postings = np.sort(sets.values << _TEXT_BITS | sets.owners.view(np.uint64))
    shingles, set_keys = _deduplicate_postings(
        sorted_postings >> _TEXT_BITS, keys[sorted_postings & (2**_TEXT_BITS - 1)]
    )
    return _pack_buckets(
        shingles >> _MARK_BITS,
        num_buckets,
        marks=shingles.astype(np.int32),
        keys=set_keys,
    )


def _sort_by_hash(
    hashes: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    sorted_postings = np.sort(hashes.astype(np.int64) << 32 | np.arange(len(hashes)))
    return (sorted_postings >> 32).astype(np.int32), keys[
        sorted_postings.astype(np.uint32)
    ]


def _deduplicate_postings(
    values: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Deduplicate sorted values, returning each with its set key, or ``_MULTIPLE_SETS`` if several sets contain it."""
    starts = run_starts(values)
    set_keys = keys[starts]
    key_changes = np.flatnonzero((values[1:] == values[:-1]) & (keys[1:] != keys[:-1]))
    set_keys[np.searchsorted(starts, key_changes, "right") - 1] = _MULTIPLE_SETS
    return values[starts], set_keys


def _pack_buckets(
    leading_bits: np.ndarray, num_buckets: int, **columns: np.ndarray
) -> pa.RecordBatch:
    """Pack entries into one row of list columns per bucket. Entries must be sorted by ``leading_bits``."""
    bucket_ids = ((leading_bits.astype(np.int64) * num_buckets) >> _BUCKET_BITS).astype(
        np.int32
    )
    starts = run_starts(bucket_ids)
    lengths = np.diff(starts, append=len(bucket_ids))
    return pa.record_batch(
        {"bucket": bucket_ids[starts]}
        | {name: to_list_array(columns[name], lengths) for name in columns}
    )


def _flatten_column(table: pa.Table, name: str) -> np.ndarray:
    return np.concatenate([chunk.flatten().to_numpy() for chunk in table[name].chunks])
