import random
import zlib
from collections import Counter
from itertools import groupby

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from riskloom.llm import queries, sharding
from riskloom.llm.sharding import assign_shards, write_shards
from riskloom.runtime import create_small_dataframe
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_records


def collect_sharded_rows(spark, rows, num_shards, partitions=3, **options):
    df = with_conflicting_columns(
        create_small_dataframe(spark, rows, "key long, tie long, size long"),
        "shard",
        "place",
        "range",
    )
    sharded_df = assign_shards(
        df.repartition(partitions),
        num_shards,
        F.col("size"),
        F.col("key"),
        F.col("tie"),
        **options,
    )
    return collect_records(sharded_df, "shard", "slot")


def validate_and_get_shard_sizes(sharded_rows):
    """Assert that each shard's slots are contiguous from zero, and return the shard sizes."""
    sizes = []
    for _, shard in groupby(sharded_rows, lambda row: row["shard"]):
        rows = list(shard)
        assert [row["slot"] for row in rows] == list(range(len(rows)))
        sizes.append(sum(row["size"] or 1 for row in rows))
    return sizes


def make_skewed_rows():
    """Generate skewed rows: one third share a hot key and another third are duplicates of a single row."""
    rng = random.Random(2)
    rows = [
        (rng.randrange(2_000), tiebreaker, int(rng.lognormvariate(4, 1)) + 1)
        for tiebreaker in range(4_000)
    ]
    return (
        rows
        + [(7, tiebreaker, 100) for tiebreaker in range(4_000, 8_000)]
        + [(1_500, -1, 100)] * 4_000
    )


def test_shards_are_balanced_key_ranges_regardless_of_skew_and_partitioning(spark):
    rows = make_skewed_rows()
    actual = collect_sharded_rows(spark, rows, 10, ranges_per_shard=32)
    assert [(row["key"], row["tie"], row["size"]) for row in actual] == sorted(rows)
    assert validate_and_get_shard_sizes(actual) == pytest.approx(
        [sum(row[2] for row in rows) / 10] * 10, rel=4 / 32
    )
    shards_per_key = Counter(
        key for key, _ in {(row["key"], row["shard"]) for row in actual}
    )
    assert {key for key, num_shards in shards_per_key.items() if num_shards > 1} == {
        7,
        1_500,
    }
    assert (
        collect_sharded_rows(spark, rows[::-1], 10, partitions=5, ranges_per_shard=32)
        == actual
    )


def test_splits_oversized_ranges_caused_by_undersampling(spark, monkeypatch):
    monkeypatch.setattr(sharding, "_SAMPLES_PER_RANGE", 0.7)
    actual = collect_sharded_rows(
        spark, [(key, 0, 10) for key in range(5_000)], 5, ranges_per_shard=16
    )
    assert validate_and_get_shard_sizes(actual) == pytest.approx(
        [10_000] * 5, rel=4 / 16
    )


def test_handles_nulls_oversized_row_conflicting_columns_and_empty_input(spark):
    actual = collect_sharded_rows(
        spark, [(None, None, None), (None, None, None), (1, None, 10**12), (2, 1, 0)], 4
    )
    assignments = [(row["key"], row["shard"], row["slot"]) for row in actual]
    assert assignments[:2] == [(None, actual[0]["shard"], slot) for slot in (0, 1)]
    assert sum(validate_and_get_shard_sizes(actual)) == 10**12 + 3 and {
        row["place"] for row in actual
    } == {"mine"}
    assert collect_sharded_rows(spark, [], 4) == []


def test_writes_one_file_per_shard_in_slot_order(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(0, 2_000),
        *(generate_text(seed, 100) for seed in range(200)),
    ]
    write_shards(make_documents(spark, texts), f"{tmp_path}/shards", 4)
    parts = [
        pq.read_table(path, partitioning=None)
        for path in tmp_path.glob("shards/shard=*/*.parquet")
    ]
    assert len(parts) == 4 and all(
        part["slot"].to_pylist() == list(range(len(part))) for part in parts
    )
    assert Counter(
        text for part in parts for text in part["text"].to_pylist()
    ) == Counter(texts)


def test_document_shards_query_produces_forty_balanced_shards(spark, medium_tables):
    rows = pq.read_table(f"{medium_tables}/documents.parquet").to_pylist()
    texts = {row["doc_id"]: row["text"].encode() for row in rows}
    actual = collect_records(
        queries.document_shards(spark, medium_tables), "shard", "slot"
    )
    assert {row["doc_id"]: (row["size"], row["text_crc32"]) for row in actual} == {
        doc_id: (len(text) + 16, zlib.crc32(text)) for doc_id, text in texts.items()
    }
    sizes = validate_and_get_shard_sizes(actual)
    assert sizes == pytest.approx(
        [sum(sizes) / 40] * 40, abs=max(row["size"] for row in actual)
    )
