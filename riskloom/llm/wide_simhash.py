"""Near-duplicate detection for documents of typical length, using 512-bit SimHash fingerprints.

Shingle sets with Jaccard similarity 0.75 differ in about 17% of their fingerprint bits. With 64 bits, that is too
close to what unrelated texts reach by chance. With 512, the distance is 88 +/- 9, versus 256 +/- 11 if unrelated.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.arrow import to_list_array, lists_to_matrix
from riskloom.functions.expressions import array_literal
from riskloom.llm.classes import group_duplicates, with_classes
from riskloom.llm.frames import ROW, passthrough_struct, checkpoint_with_stats
from riskloom.llm.simhash import BITS, majority_bits
from riskloom.llm.words import Hashes, mix64, shingle_counts, text_slices
from riskloom.operators.components import min_component_labels
from riskloom.runtime import (
    BROADCAST_BYTES_KEY,
    get_int_setting,
    register_module_by_value,
)

register_module_by_value(__name__)

LANES = 8
WIDE_BITS = LANES * BITS
RADIUS = 120

_ROW_BYTES = 128
_PAIR_BATCH_SIZE = 2**16
_TRIPLES_AT_ONCE, _OTHERS_AT_ONCE = 256, 1024
# Lanes used by the prefilter. Unrelated fingerprints differ in 160 +/- 9 of these bits, already beyond the radius.
_SCREENED_LANES = 5


def wide_simhash(text: str | Column, width: int = 5) -> Column:
    """Compute the 512-bit fingerprint of a whole text as eight longs. Like ``simhash``, but shingles are unweighted."""

    def compute_lanes(texts: pa.Array) -> np.ndarray:
        values, lengths = shingle_counts(texts, width)[0]
        return np.column_stack(
            [
                majority_bits(Hashes(mix64(values + lane), lengths))
                for lane in range(LANES)
            ]
        )

    def fingerprints(texts: pa.Array) -> pa.Array:
        lanes = np.concatenate(
            [compute_lanes(texts[text_slice]) for text_slice in text_slices(texts)]
        )
        return to_list_array(lanes.ravel(), np.full(len(texts), LANES))

    return F.arrow_udf(fingerprints, "array<long>")(text)


def near_copy_classes(
    docs: DataFrame, radius: int = RADIUS, tile_size: int = 8192
) -> DataFrame:
    """Cluster rows by linking all those whose ``wide_fingerprint`` differs in at most ``radius`` bits.

    Adds ``class_id`` and ``n_near``, and handles nulls, duplicates, other columns and empty input, as
    ``hamming_classes`` does. The default radius captures all but about 1 in 10,000 pairs at similarity 0.75,
    half at 0.6 and almost none below 0.45. Exact block tables prune nothing at such a large radius, so all
    pairs of distinct fingerprints are compared, in tasks of bounded size that process ``tile_size``
    fingerprints at a time. The cost is quadratic in the number of distinct fingerprints.
    """
    if not 0 <= radius < WIDE_BITS / 2:
        raise ValueError("The radius must be less than half the bits")
    lanes = F.coalesce("wide_fingerprint", array_literal([0] * LANES, "long"))
    passthrough = passthrough_struct(docs, ["class_id", "n_near"])
    keyed_docs = checkpoint_with_stats(
        docs.select(
            passthrough, "doc_id", lanes.alias("lanes"), F.xxhash64(lanes).alias("key")
        )
    ).frame
    groups = group_duplicates(keyed_docs, "key", F.first("lanes").alias("lanes"))

    # One task per pair of shards: a few tasks per core, or as many as needed to bound task size.
    spark = docs.sparkSession
    num_distinct = groups.count()
    num_shards = min(
        math.ceil(num_distinct / tile_size),
        math.isqrt(8 * spark.sparkContext.defaultParallelism),
    )
    num_shards = max(
        num_shards,
        math.ceil(
            num_distinct
            / max(get_int_setting(spark, BROADCAST_BYTES_KEY) // _ROW_BYTES, tile_size)
        ),
        1,
    )
    links = (
        groups.select(
            "key",
            "copies",
            "lanes",
            F.pmod("key", F.lit(num_shards)).cast("int").alias("own"),
        )
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(num_shards - 1))))
        .withColumn(
            "pair",
            F.expr(
                "int(greatest(own, other) * (greatest(own, other) + 1) div 2 + least(own, other))"
            ),
        )
        .repartitionById(math.comb(num_shards + 1, 2), "pair")
        .groupBy("pair")
        .applyInArrow(
            lambda shard_pair: _link_parts(shard_pair, radius, tile_size),
            "key long, linked_key long, links long",
        )
    )
    clustered = with_classes(
        keyed_docs.drop("lanes"),
        "key",
        groups.drop("lanes"),
        checkpoint_with_stats(links).frame,
    )
    return clustered.selectExpr(f"{ROW}.*", "class_id", "n_links AS n_near")


def _link_parts(shard_pair: pa.Table, radius: int, tile_size: int) -> pa.Table:
    """Compare a pair of shards, returning each matched fingerprint's neighbor row count and component representative."""
    shard_pair = shard_pair.sort_by([("own", "ascending"), ("key", "ascending")])
    keys, copies, row_shard, paired_shard = (
        shard_pair[name].to_numpy() for name in ("key", "copies", "own", "other")
    )
    lanes = lists_to_matrix(shard_pair["lanes"]).view(np.uint64)
    num_left = int((row_shard <= paired_shard).sum())

    link_counts = np.zeros(len(keys), np.int64)
    labels = np.arange(len(keys))
    for start in range(0, num_left, tile_size):
        queries = range(start, min(start + tile_size, num_left))
        target_start = start if row_shard[0] == paired_shard[0] else num_left
        for pairs in _candidate_pairs(lanes, queries, target_start, radius):
            distances = sum(
                np.bitwise_count(lane[pairs[0]] ^ lane[pairs[1]]).astype(np.uint16)
                for lane in lanes.T
            )
            pairs = pairs[:, distances <= radius]
            if pairs.size:
                np.add.at(link_counts, pairs.ravel(), copies[pairs[::-1]].ravel())
                labels = min_component_labels(labels[pairs], len(keys))[labels]
    return pa.table(
        {"key": keys, "linked_key": keys[labels], "links": link_counts}
    ).filter(link_counts > 0)


def _candidate_pairs(
    lanes: np.ndarray, queries: range, target_start: int, radius: int
) -> Iterator[np.ndarray]:
    """Pair each row in ``queries`` with later rows from ``target_start`` onward, prefiltering on the leading bits.

    One matrix product counts the matching bits of three rows at once, packed one per byte. The counts are offset
    so that a byte's high bit is set if enough bits match. A count that does not fit its byte also sets that bit.
    """
    num_prefilter_bits = _SCREENED_LANES * BITS
    byte_weights = np.int32([1, 2**8, 2**16])

    def unpack_bits(rows: np.ndarray) -> np.ndarray:
        return np.unpackbits(rows.view(np.uint8), axis=1, count=num_prefilter_bits)

    padded_indices = np.minimum(
        queries.start + np.arange(3 * math.ceil(len(queries) / 3)), queries[-1]
    )
    packed_bits = (
        unpack_bits(lanes[padded_indices]).reshape(-1, 3, num_prefilter_bits)
        * byte_weights[:, None]
    ).sum(axis=1)
    signs = (2 * packed_bits - byte_weights.sum()).astype(np.float32)
    # With a prefilter radius below 64, a count could underflow far enough to clear its high bit again.
    offsets = (
        (128 + max(radius, 64)) * byte_weights.sum() - packed_bits.sum(axis=1)
    ).astype(np.int32)[:, None]
    buffer, num_buffered = [], 0
    for col_start in range(target_start, len(lanes), _OTHERS_AT_ONCE):
        target_bits = unpack_bits(
            lanes[col_start : col_start + _OTHERS_AT_ONCE]
        ).astype(np.float32)
        for triple_start in range(
            0,
            min(len(signs), (col_start + len(target_bits) - queries.start) // 3 + 1),
            _TRIPLES_AT_ONCE,
        ):
            counts = (
                signs[triple_start : triple_start + _TRIPLES_AT_ONCE] @ target_bits.T
            ).astype(np.int32)
            counts += offsets[triple_start : triple_start + _TRIPLES_AT_ONCE]
            counts &= 0x808080
            # At a radius of 128 or more, passing counts no longer fit in half a byte's range, so keep every pair.
            triple, column = np.divmod(
                np.flatnonzero(counts >= (1 if radius < 128 else 0)), len(target_bits)
            )
            query_indices = (
                queries.start + 3 * (triple_start + triple[:, None]) + range(3)
            )
            pairs = np.array([query_indices.ravel(), np.repeat(col_start + column, 3)])
            buffer.append(pairs[:, pairs[0] < np.minimum(pairs[1], queries.stop)])
            if (num_buffered := num_buffered + buffer[-1].shape[1]) >= _PAIR_BATCH_SIZE:
                yield np.hstack(buffer)
                buffer, num_buffered = [], 0
    if num_buffered:
        yield np.hstack(buffer)
