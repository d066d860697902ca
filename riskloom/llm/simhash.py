"""SimHash fingerprints, and a search for all pairs of fingerprints within a Hamming radius.

The search uses permuted block tables (Manku, Jain and Das Sarma, "Detecting near-duplicates for
web crawling", 2007): fingerprints that differ in r bits differ in at most r of their blocks.
"""

from collections.abc import Iterator
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.expressions import array_literal, evaluate_once
from riskloom.llm.classes import group_duplicates, with_classes
from riskloom.llm.frames import (
    ROW,
    passthrough_struct,
    skew_join,
    checkpoint_with_stats,
)
from riskloom.llm.words import Hashes, shingle_counts, text_slices
from riskloom.operators.components import min_component_labels
from riskloom.runtime import register_module_by_value

register_module_by_value(__name__)

BITS = 64


def simhash(text: str | Column, width: int = 5) -> Column:
    """Compute the 64-bit fingerprint of a whole text, using its ``width``-word shingles as terms.

    A term that occurs n times has weight 1 + floor(log2 n), and a tied bit is 0. ASCII letters are
    lowercased, a text shorter than ``width`` words is one term, and a null or blank text hashes to 0.
    """

    def fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate(
                [
                    _compute_fingerprints(texts[text_slice], width)
                    for text_slice in text_slices(texts)
                ]
            )
        )

    return F.arrow_udf(fingerprints, "long")(text)


def hamming_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of bits on which two fingerprints agree: about 0.5 for unrelated texts."""
    return 1 - F.bit_count(left.bitwiseXOR(right)) / BITS


def hamming_classes(
    docs: DataFrame, radius: int = 3, num_blocks: int = 6, tile_size: int = 256
) -> DataFrame:
    """Cluster rows by linking those whose ``fingerprint`` differs in at most ``radius`` bits.

    Adds ``class_id``, the smallest ``doc_id`` in the connected component, and ``n_near``, the number of
    other rows within the radius. Duplicate rows are linked to each other, as are all empty texts; a null
    fingerprint counts as an empty text. A row with a null id is linked but never supplies the class id.
    Other columns are preserved unless they share an output's name. Empty input gives an empty result.
    """
    key = F.coalesce(F.col("fingerprint"), F.lit(0)).cast("long").alias("key")
    keyed_docs = checkpoint_with_stats(
        docs.select(passthrough_struct(docs, ["class_id", "n_near"]), "doc_id", key)
    ).frame
    groups = group_duplicates(keyed_docs, "key")
    neighbors = hamming_neighbors(
        groups.select("key", "copies"), "key", radius, num_blocks, tile_size
    )
    links = checkpoint_with_stats(
        neighbors.mapInArrow(
            _aggregate_neighbors, "key long, linked_key long, links long"
        )
    ).frame
    return with_classes(keyed_docs, "key", groups, links).selectExpr(
        f"{ROW}.*", "class_id", "n_links AS n_near"
    )


def hamming_neighbors(
    distinct_df: DataFrame,
    key: str,
    radius: int = 3,
    num_blocks: int = 6,
    tile_size: int = 256,
) -> DataFrame:
    """Return each pair within the radius once, as a ``row`` and lists of ``partners``.

    The fingerprints in column ``key`` must be distinct. A bucket of more than ``tile_size`` fingerprints
    is split into tiles, and each pair of tiles is compared separately, bounding task size without missing a pair.
    """
    masks = array_literal(table_masks(radius, num_blocks), "long")
    entries = distinct_df.select(
        F.struct("*").alias("row"), F.explode(masks).alias("mask")
    )
    entries = entries.withColumn(
        "bucket", F.xxhash64("mask", F.col("row")[key].bitwiseAND(F.col("mask")))
    )
    candidate_buckets = checkpoint_with_stats(
        entries.groupBy("bucket").count().filter("count > 1")
    )

    num_tiles = F.ceil(F.col("count") / tile_size)
    row_tile = F.col("own")
    low_tile = F.least("own", "other")
    high_tile = F.greatest("own", "other")
    tile_pairs = (
        skew_join(entries, candidate_buckets, "bucket", "count")
        .withColumn("own", F.pmod(F.xxhash64(F.col("row")[key]), num_tiles))
        .withColumn("other", F.explode(F.sequence(F.lit(0), num_tiles - 1)))
        .groupBy("bucket", "mask", low_tile.alias("low"), high_tile.alias("high"))
        .agg(
            F.collect_list(F.when(row_tile == low_tile, F.col("row"))).alias("firsts"),
            F.collect_list(F.when(row_tile == high_tile, F.col("row"))).alias(
                "seconds"
            ),
        )
    )

    def is_neighbor(candidate: Column) -> Column:
        differing_bits = F.col("row")[key].bitwiseXOR(candidate[key])
        first_matching_mask = F.get(
            F.filter(masks, lambda mask: mask.bitwiseAND(differing_bits) == 0), 0
        )
        in_order = (F.col("low") < F.col("high")) | (F.col("row")[key] < candidate[key])
        return (
            (F.bit_count(differing_bits) <= radius)
            & in_order
            & (first_matching_mask == F.col("mask"))
        )

    neighbors = evaluate_once(F.filter("seconds", is_neighbor).alias("partners"))
    return (
        tile_pairs.withColumn("row", F.explode("firsts"))
        .select("row", neighbors)
        .filter("size(partners) > 0")
    )


def table_masks(radius: int, num_blocks: int) -> list[int]:
    """Return a signed bitmask for each permuted table, selecting the blocks that its permutation puts first."""
    if not 0 <= radius < num_blocks <= BITS:
        raise ValueError(
            f"There must be more blocks than the radius, and at most {BITS}"
        )
    boundaries = [BITS * block // num_blocks for block in range(num_blocks + 1)]
    block_masks = [2**end - 2**start for start, end in pairwise(boundaries)]
    return (
        np.array(
            list(map(sum, combinations(block_masks, num_blocks - radius))), np.uint64
        )
        .view(np.int64)
        .tolist()
    )


def _aggregate_neighbors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Aggregate each batch of neighbor lists into one row per fingerprint to avoid storing or shuffling pairs."""
    for batch in batches:
        sides = [
            batch["row"].take(batch["partners"].value_parent_indices()),
            batch["partners"].flatten(),
        ]
        keys, endpoints = np.unique(
            np.concatenate([side.field("key") for side in sides]), return_inverse=True
        )
        link_counts = np.zeros(len(keys), np.int64)
        np.add.at(
            link_counts,
            endpoints,
            np.concatenate([side.field("copies") for side in reversed(sides)]),
        )
        labels = min_component_labels(endpoints.reshape(2, -1), len(keys))
        yield pa.record_batch(
            {"key": keys, "linked_key": keys[labels], "links": link_counts}
        )


def _compute_fingerprints(texts: pa.Array, width: int) -> np.ndarray:
    terms, counts = shingle_counts(texts, width)
    return majority_bits(terms, np.frexp(counts)[1].astype(float))


def majority_bits(terms: Hashes, weights: np.ndarray | None = None) -> np.ndarray:
    """Return the weighted bitwise majority of each text's term hashes.

    Weights are summed by byte value first, so that a term costs eight additions instead of 64.
    """
    bin_offsets = 256 * terms.owners
    signs = (
        2.0
        * np.unpackbits(
            np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
        )
        - 1
    )
    votes = [
        np.bincount(bin_offsets + byte, weights, 256 * len(terms.lengths)).reshape(
            -1, 256
        )
        @ signs
        for byte in terms.values.astype("<u8").view(np.uint8).reshape(-1, 8).T
    ]
    return (
        np.packbits(np.hstack(votes) > 0, axis=1, bitorder="little").view("<i8").ravel()
    )
