import random

import numpy as np
import pyarrow as pa
import pytest

from riskloom.llm.simhash import hamming_classes, simhash, table_masks
from riskloom.llm.words import shingle_counts
from riskloom.runtime import create_small_dataframe
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    apply_random_edits,
    generate_text,
    reference_connected_components,
    with_conflicting_columns,
)
from tests.support import column, collect_records


def compute_fingerprints(spark, texts):
    return column(
        make_documents(spark, texts).withColumn("fingerprint", simhash("text")),
        "fingerprint",
        "doc_id",
    )


def hamming_distance(a, b):
    return ((a ^ b) % 2**64).bit_count()


def test_fingerprint_bits_match_sign_of_weighted_sums(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(1, 300),
        generate_text(2, 9) * 12,
        "a b c d e " * 5 + generate_text(3, 4),
    ]
    for text, fingerprint in zip(texts, compute_fingerprints(spark, texts)):
        terms, counts = shingle_counts(pa.array([text], pa.string()), 5)
        weighted_terms = [
            (term, count.bit_length())
            for term, count in zip(terms.values.tolist(), counts.tolist())
        ]
        bit_sums = [
            sum(
                weight if term >> bit & 1 else -weight
                for term, weight in weighted_terms
            )
            for bit in range(64)
        ]
        assert fingerprint % 2**64 == sum(
            1 << bit for bit in range(64) if bit_sums[bit] > 0
        )


def test_fingerprints_reflect_full_text_similarity(spark):
    prefix = generate_text(1, 2_000)
    body = generate_text(2, 100_000)
    full_text = f"{prefix} {body}"
    texts = [
        full_text,
        full_text.upper(),
        apply_random_edits(full_text, 1, 20),
        f"{prefix} {generate_text(3, 100_000)}",
    ]
    original, uppercased, edited, shared_prefix = compute_fingerprints(spark, texts)
    assert (
        original == uppercased
        and hamming_distance(original, edited) <= 3
        and hamming_distance(original, shared_prefix) > 20
    )


@pytest.mark.parametrize(
    ("radius", "blocks", "tile_size"), [(3, 6, 256), (3, 4, 10), (5, 7, 30), (0, 1, 5)]
)
def test_block_tables_find_all_pairs_within_radius(spark, radius, blocks, tile_size):
    rng = random.Random(radius)
    centres = [rng.getrandbits(64) for _ in range(20)] + [0] * 10
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(64), rng.randrange(5)))
        for _ in range(400)
    )
    fingerprints = (
        np.array([rng.choice(centres) ^ mask for mask in flip_masks], np.uint64)
        .view(np.int64)
        .tolist()
    )
    neighbours = [
        [
            j
            for j, b in enumerate(fingerprints)
            if i != j and hamming_distance(a, b) <= radius
        ]
        for i, a in enumerate(fingerprints)
    ]

    df = create_small_dataframe(
        spark, enumerate(fingerprints), "doc_id long, fingerprint long"
    )
    actual = collect_records(hamming_classes(df, radius, blocks, tile_size), "doc_id")
    assert [(row["class_id"], row["n_near"]) for row in actual] == list(
        zip(reference_connected_components(neighbours), map(len, neighbours))
    )


def test_handles_nulls_duplicates_conflicting_columns_and_empty_input(spark):
    df = create_small_dataframe(
        spark,
        [(None, -1), (4, -2), (4, -2), (7, None), (8, 0)],
        "doc_id long, fingerprint long",
    )
    actual = collect_records(
        hamming_classes(with_conflicting_columns(df, "class_id", "key", "copies")),
        "doc_id",
    )
    assert [(row["class_id"], row["n_near"]) for row in actual] == [
        (4, 2),
        (4, 2),
        (7, 1),
        (7, 1),
        (4, 2),
    ]
    assert {
        row[name] for row in actual for name in ("key", "copies", "_row", "a.b")
    } == {"mine"}
    assert hamming_classes(df.limit(0)).count() == 0


def test_block_count_must_exceed_radius():
    with pytest.raises(ValueError, match="more blocks"):
        table_masks(4, 4)
