from collections import Counter

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from riskloom.llm import queries, queries_sql
from riskloom.llm.divide_skip import InvertedIndex
from riskloom.llm.jaccard_join import drop_near_duplicates, jaccard_join
from riskloom.llm.words import shingle_counts, word_hashes
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    apply_random_edits,
    split_lowercase_words,
    generate_text,
    get_shingles,
    reference_connected_components,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, column, collect_records


def make_near_duplicate_corpus():
    """Build borderline near-duplicates (a third), exact duplicates, a similarity chain, shared passages and edge cases."""
    base_text = generate_text(1, 120)
    shared_passage = generate_text(2, 60)
    long_text = generate_text(3, 60_000)
    chain_words = generate_text(4, 400).split()
    return [
        *(apply_random_edits(base_text, seed, seed % 5) for seed in range(90)),
        *(" ".join(chain_words[start : start + 100]) for start in range(0, 300, 12)),
        *(
            f"{shared_passage} {generate_text(seed, seed % 30)}"
            for seed in range(100, 160)
        ),
        *(generate_text(seed % 40 + 200, 50) for seed in range(60)),
        *EDGE_CASE_TEXTS * 2,
        long_text,
        apply_random_edits(long_text, 5, 500),
        long_text[: len(long_text) // 2],
    ]


def brute_force_jaccard_join(texts, width=5, percent=75):
    shingle_sets = [set(get_shingles(text, width)) for text in texts]

    def is_similar(a, b):
        return 100 * len(a & b) >= percent * (len(a) + len(b) - len(a & b)) > 0

    return shingle_sets, [
        [j for j, b in enumerate(shingle_sets) if i != j and is_similar(a, b)]
        for i, a in enumerate(shingle_sets)
    ]


@settings(deadline=None)
@given(
    st.lists(
        st.none()
        | st.text("aAbé😀\x00 \n\x0b\x1f", max_size=70)
        | st.text("ab", min_size=7),
        min_size=1,
    )
)
def test_word_and_shingle_hashes_do_not_collide(texts):
    text_array = pa.array(texts, pa.string())
    words = [word for text in texts for word in split_lowercase_words(text)]
    hashes = word_hashes(text_array).values.tolist()
    assert (
        len(set(zip(words, hashes, strict=True))) == len(set(words)) == len(set(hashes))
    )
    shingle_sets, counts = shingle_counts(text_array, 3)
    counts_by_text = [
        sorted(text_counts)
        for text_counts in np.split(counts, shingle_sets.offsets[1:-1])
    ]
    assert counts_by_text == [
        sorted(Counter(get_shingles(text, 3)).values()) for text in texts
    ]


@pytest.mark.parametrize("density", [0.05, 0.5, 0.95])
def test_divide_skip_matches_brute_force(density):
    rng = np.random.default_rng(1)
    membership = rng.random((70, 300)) < density * rng.uniform(0.7, 1.2, 300)
    index = InvertedIndex(np.nonzero(membership)[1], membership.sum(axis=1))
    for query in range(70):
        overlaps = (membership & membership[query]).sum(axis=1)
        for threshold in {
            1,
            int(np.median(overlaps)) + 1,
            overlaps.max(),
            overlaps.max() + 1,
        }:
            expected = [
                set_id
                for set_id in range(query // 2, 70)
                if overlaps[set_id] >= threshold
            ]
            matches, counts = index.search(
                np.append(np.flatnonzero(membership[query]), 999), threshold, query // 2
            )
            assert (matches.tolist(), counts.tolist()) == (
                expected,
                overlaps[expected].tolist(),
            )


@pytest.mark.parametrize(
    ("width", "percent", "block_size", "tight"),
    [(5, 75, 512, 0), (5, 75, 7, 1), (2, 40, 20, 0)],
)
def test_components_and_degrees_match_brute_force(
    spark, request, width, percent, block_size, tight
):
    if tight:
        request.getfixturevalue("tight_limits")
    texts = make_near_duplicate_corpus()
    shingle_sets, neighbours = brute_force_jaccard_join(texts, width, percent)
    actual = collect_records(
        jaccard_join(make_documents(spark, texts), width, percent, block_size), "doc_id"
    )
    expected = zip(
        range(len(texts)),
        map(len, shingle_sets),
        reference_connected_components(neighbours),
        map(len, neighbours),
    )
    assert [tuple(row.values()) for row in actual] == list(expected)


def test_threshold_is_inclusive_and_null_or_duplicate_ids_are_preserved(spark):
    seven_words, eight_words, nine_words = (
        " ".join("abcdefghi"[:length]) for length in (7, 8, 9)
    )
    docs = make_documents(
        spark,
        [
            seven_words,
            eight_words,
            eight_words,
            "other",
            "other",
            None,
            nine_words.upper(),
        ],
        [5, 6, 6, 6, None, None, None],
    )
    result_df = jaccard_join(with_conflicting_columns(docs, "component_id", "set_key"))
    assert Counter(
        tuple(row.values()) for row in collect_records(result_df)
    ) == Counter(
        [
            (5, 3, 5, 2),
            (6, 4, 5, 3),
            (6, 4, 5, 3),
            (6, 1, 6, 1),
            (None, 1, 6, 1),
            (None, 0, None, 0),
            (None, 5, 5, 2),
        ]
    )


@pytest.mark.parametrize("block_size", [512, 7])
def test_deduplication_keeps_one_document_per_component(spark, block_size):
    texts = make_near_duplicate_corpus()
    docs = with_conflicting_columns(
        make_documents(spark, texts), "text_key", "component"
    )
    deduplicated_df = drop_near_duplicates(
        docs.union(docs.filter("doc_id % 2 = 0")), block_size=block_size
    )
    assert deduplicated_df.columns == docs.columns
    assert column(deduplicated_df, "doc_id", "doc_id") == sorted(
        set(reference_connected_components(brute_force_jaccard_join(texts)[1]))
    )


def test_empty_input_returns_empty_result(spark):
    assert jaccard_join(make_documents(spark, [])).count() == 0


def test_query_matches_reference_sql(spark, medium_tables):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{medium_tables}/documents.parquet'"
        )
        expected = pa.table(connection.sql(queries_sql.NEAR_DUPLICATE_COMPONENTS))
    assert_same_rows(queries.near_duplicate_components(spark, medium_tables), expected)
