import numpy as np
import pytest

from riskloom.llm.jaccard_join import jaccard_join
from riskloom.llm.wide_simhash import RADIUS, near_copy_classes, wide_simhash
from riskloom.runtime import create_small_dataframe
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    apply_random_edits,
    generate_text,
    reference_connected_components,
    with_conflicting_columns,
)
from tests.support import collect_records


def make_fingerprinted_documents(spark, texts, ids=None):
    return make_documents(spark, texts, ids).withColumn(
        "wide_fingerprint", wide_simhash("text")
    )


def test_typical_length_near_duplicates_match_exact_jaccard_join(spark):
    # Synthetic near-duplicates, edited to have a Jaccard similarity just above 0.75.
    texts = [
        text
        for seed in range(150)
        for text in (
            generate_text(seed, 300),
            apply_random_edits(generate_text(seed, 300), seed, 8),
        )
    ]
    expected = collect_records(jaccard_join(make_documents(spark, texts)), "doc_id")
    assert all(row["n_links"] == 1 for row in expected)
    actual = collect_records(
        near_copy_classes(make_fingerprinted_documents(spark, texts), tile_size=16),
        "doc_id",
    )
    assert [(row["class_id"], row["n_near"]) for row in actual] == [
        (row["component_id"], 1) for row in expected
    ]


@pytest.mark.parametrize("tile_size", [8192, 25])
def test_counts_each_pair_within_radius_once(spark, tile_size):
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            apply_random_edits(generate_text(seed % 2, 300), seed % 90, 3)
            for seed in range(100)
        ),
    ]
    actual = collect_records(
        near_copy_classes(
            make_fingerprinted_documents(spark, texts), tile_size=tile_size
        ),
        "doc_id",
    )
    fingerprints = np.array([row["wide_fingerprint"] for row in actual]).view(np.uint64)
    adjacency = (
        np.bitwise_count(fingerprints[:, None] ^ fingerprints).sum(axis=2) <= RADIUS
    ) & ~np.eye(len(texts), dtype=bool)
    neighbours = [np.flatnonzero(row).tolist() for row in adjacency]
    assert [(row["class_id"], row["n_near"]) for row in actual] == list(
        zip(reference_connected_components(neighbours), map(len, neighbours))
    )


def test_block_tables_avoid_double_counting_and_meet_recall_bound(spark):
    texts = [apply_random_edits(generate_text(1, 300), seed, 3) for seed in range(80)]
    actual = collect_records(
        near_copy_classes(make_fingerprinted_documents(spark, texts), tile_size=8)
    )
    assert {row["class_id"] for row in actual} == {0} and max(
        row["n_near"] for row in actual
    ) == 79
    assert sum(row["n_near"] for row in actual) == 80 * 79


@pytest.mark.parametrize("tile_size", [8192, 200])
def test_finds_all_pairs_at_radius_boundary(spark, tile_size):
    rng, count = np.random.default_rng(1), 1_500
    bits = rng.integers(2, size=(count, 512), dtype=np.uint8)
    perturbed_bits = bits.copy()
    for i, bit_vector in enumerate(perturbed_bits):
        bit_vector[
            rng.choice(512 if i % 2 else 320, RADIUS + (i % 3 == 0), replace=False)
        ] ^= 1
    fingerprints = (
        np.packbits(np.vstack([bits, perturbed_bits, 1 - bits]), axis=1)
        .view(np.int64)
        .tolist()
    )
    df = create_small_dataframe(
        spark, enumerate(fingerprints), "doc_id long, wide_fingerprint array<long>"
    )
    actual = [
        row["n_near"]
        for row in collect_records(near_copy_classes(df, tile_size=tile_size), "doc_id")
    ]
    assert actual == [int(i % 3 != 0) for i in range(count)] * 2 + [0] * count


def test_handles_nulls_duplicates_conflicting_columns_and_empty_input(spark):
    df = make_fingerprinted_documents(
        spark, ["a b", "a b", "A b", None, ""], [None, 4, 4, 7, 8]
    )
    actual = collect_records(
        near_copy_classes(with_conflicting_columns(df, "class_id", "key", "lanes")),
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
        row[name] for row in actual for name in ("key", "lanes", "_row", "a.b")
    } == {"mine"}
    assert near_copy_classes(df.limit(0)).count() == 0
