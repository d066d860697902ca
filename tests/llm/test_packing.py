import os
import random
import zlib
from collections import Counter
from itertools import accumulate, groupby

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from riskloom.llm import queries
from riskloom.llm.packing import assemble_sequences, pack_documents
from riskloom.llm.packing_plan import best_fit, linear_groups, plan_sequences
from riskloom.llm.tokens import DEFAULT_TOKENIZER, encode, load_encoders
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_records


def tokenizer_path(name=DEFAULT_TOKENIZER):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def reference_token_ids(texts, name=DEFAULT_TOKENIZER):
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [encoding.ids for encoding in encodings]


def validate_and_count_planned_sequences(plan, histogram, capacity):
    """Assert that the plan places every piece without exceeding capacity, and return its sequence count."""
    placed_counts = Counter()
    for run in plan:
        assert run.count > 0 and 0 < sum(run.lengths) <= capacity
        for length in run.lengths:
            placed_counts[length] += run.count
    assert placed_counts == Counter(histogram)
    return sum(run.count for run in plan)


def validate_and_count_packed_sequences(pieces, capacity):
    """Assert that each sequence's pieces are contiguous and within capacity, and return the sequence count."""
    sorted_pieces = sorted(pieces, key=lambda row: (row["sequence_id"], row["offset"]))
    for expected_id, (sequence_id, group) in enumerate(
        groupby(sorted_pieces, lambda row: row["sequence_id"])
    ):
        rows = list(group)
        *offsets, end = accumulate((row["length"] for row in rows), initial=0)
        assert (sequence_id, [row["offset"] for row in rows]) == (
            expected_id,
            offsets,
        ) and end <= capacity
    return sorted_pieces[-1]["sequence_id"] + 1


@pytest.mark.parametrize("name", [DEFAULT_TOKENIZER, "word_bpe_49k.json"])
def test_token_ids_match_reference_tokenizer(name):
    rng = random.Random(1)
    fragments = [
        *"ab '\n\t\x0b\x1c\x85\xa0\u2003\u200b1٣é字😀",
        "  ",
        "'s",
        "'LL",
        "the",
        "<|endoftext|>",
    ]
    texts = ["".join(rng.choices(fragments, k=40)) for _ in range(500)]
    texts += [
        f"a{chr(code)}'s 1{chr(code)}"
        for code in range(0, 0x32000, 29)
        if not 0xD800 <= code < 0xE000
    ]
    texts += ["", "a<|endoftext|>b", "ab" * 20_000, " " * 50_000 + "a"]
    for batch in (texts, [None, ""], ["", "\xa0 ", "b", ""]):
        actual = encode(
            pa.array(batch, pa.string()), *load_encoders(tokenizer_path(name))
        )
        assert [ids.tolist() for ids in actual] == reference_token_ids(batch, name)


def test_linear_groups_have_equal_cardinality_and_round_lengths_up():
    groups = linear_groups({9: 1, 8: 3, 7: 1, 5: 6, 4: 1}, 4)
    assert {size: list(queue) for size, queue in groups.items()} == {
        9: [(9, 1), (8, 2)],
        8: [(8, 1), (7, 1), (5, 1)],
        5: [(5, 5), (4, 1)],
    }


@settings(deadline=None)
@given(
    st.dictionaries(st.integers(1, 60), st.integers(1, 30) | st.integers(1, 10**10)),
    st.integers(1, 40),
)
def test_plan_places_all_pieces_for_any_histogram(histogram, groups):
    lower_bound = sum(length * count for length, count in histogram.items()) / 60
    assert validate_and_count_planned_sequences(
        plan_sequences(histogram, 60, groups, 1 / 8), histogram, 60
    ) >= lower_bound * (1 - 1e-12)


def test_configuration_plan_finds_optimum_missed_by_best_fit():
    histogram = {51: 600, 27: 600, 26: 600, 23: 1_200}
    assert (
        validate_and_count_planned_sequences(
            best_fit([], histogram, 100), histogram, 100
        )
        == 1_100
    )
    assert (
        validate_and_count_planned_sequences(
            plan_sequences(histogram, 100, 5, 1 / 8), histogram, 100
        )
        == 900
    )


def test_plan_for_billions_of_pieces_is_compact_with_low_padding():
    lengths = (
        np.random.default_rng(1).lognormal(6.3, 1, 200_000).astype(int) % 2_048 + 1
    )
    histogram = {
        length: count * 50_001 for length, count in Counter(lengths.tolist()).items()
    }
    plan = plan_sequences(histogram, 2_048, 256, 1 / 16)
    assert len(plan) < 3 * 2_048
    assert (
        validate_and_count_planned_sequences(plan, histogram, 2_048)
        < 1.006 * 50_001 * lengths.sum() / 2_048
    )


def test_packed_sequences_preserve_all_document_tokens(spark, either_limits):
    texts = [
        *EDGE_CASE_TEXTS,
        " a" * 63,
        " a" * 64,
        " a" * 127,
        generate_text(1, 5_000),
    ]
    texts += [generate_text(i % 90, i % 30) for i in range(300)]
    packed_df = pack_documents(
        make_documents(spark, texts), capacity=64, with_ids=True, groups=16
    )
    pieces = collect_records(packed_df, "doc_id", "piece")
    sequences = [
        row["ids"]
        for row in collect_records(assemble_sequences(packed_df), "sequence_id")
    ]
    assert validate_and_count_packed_sequences(pieces, 64) == len(sequences)

    for expected_ids, (_, group) in zip(
        reference_token_ids(texts),
        groupby(pieces, lambda row: row["doc_id"]),
        strict=True,
    ):
        actual_ids = []
        for i, row in enumerate(group):
            piece_tokens = sequences[row["sequence_id"]][row["offset"] :][
                : row["length"]
            ]
            assert (row["piece"], row["start"]) == (i, len(actual_ids)) and (
                i == 0 or len(piece_tokens) == 64
            )
            assert piece_tokens and row["ids_crc32"] == zlib.crc32(
                np.array(piece_tokens, "<u4")
            )
            actual_ids += piece_tokens
        assert actual_ids == [*expected_ids, 0]


def test_handles_duplicates_null_ids_conflicting_columns_and_empty_input(spark):
    docs_df = with_conflicting_columns(
        make_documents(spark, ["a b", "a b", None], [1, 1, None]),
        "length",
        "offset",
        "rank",
    )
    pieces = collect_records(pack_documents(docs_df), "offset")
    assert [(row["doc_id"], row["offset"]) for row in pieces] == [
        (1, 0),
        (1, 3),
        (None, 6),
    ]
    assert pack_documents(docs_df.limit(0)).count() == 0


def test_packed_pieces_query_has_under_one_percent_padding(spark, medium_tables):
    pieces = collect_records(queries.packed_pieces(spark, medium_tables))
    assert (
        validate_and_count_packed_sequences(pieces, 2_048)
        < 1.01 * sum(row["length"] for row in pieces) / 2_048
    )
