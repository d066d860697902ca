"""An exact Jaccard self-join of documents on their word shingles, using T-occurrence search.

1. Deduplicate identical shingle sets so that each is searched once.
2. Prune sets with too many exclusive shingles to reach the minimum overlap.
3. Partition the remaining sets into bounded-size blocks that tend to co-locate similar sets.
4. Apply prefix filtering: two sets can only match if their prefixes (their rarest shingles) overlap,
   so each set is routed as a query only to blocks that share one of its prefix shingles.
5. Run each block's queries in a task with DivideSkip. The task returns each set's match count and
   enough edges to build the connected components, without materializing all matching pairs.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm.classes import group_duplicates, with_classes
from riskloom.llm.divide_skip import InvertedIndex
from riskloom.llm.frames import (
    ROW,
    passthrough_struct,
    skew_join,
    filter_by_keys,
    checkpoint_with_stats,
)
from riskloom.llm.shingle_sets import count_exclusive_shingles, shingle_set
from riskloom.runtime import (
    CheckpointedFrame,
    register_module_by_value,
    get_shuffle_partitions,
)

register_module_by_value(__name__)

# Each set counts as ceil(shingles / _SHINGLES_PER_PLACE) slots toward the block size.
_SHINGLES_PER_PLACE = 1024


def jaccard_join(
    docs: DataFrame, width: int = 5, percent: int = 75, block_size: int = 512
) -> DataFrame:
    """Match documents whose ``width``-word shingle sets have a Jaccard similarity of at least ``percent`` %.

    Returns one row per input row: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in its
    connected component) and ``n_links`` (the number of other rows it matches). Shingles and sets are
    identified by 64-bit hashes. ``block_size`` controls task size and does not affect the result.

    ASCII letters are lowercased. A text shorter than ``width`` words is one shingle; a null or blank text
    has none and matches nothing. Texts are never truncated. Duplicate rows match each other, and rows
    that share an id are compared by their own texts. Rows with a null id match normally, but null is never
    chosen as the smallest id. Other columns are ignored, and empty input returns an empty result.
    """
    return _find_components(docs, width, percent, block_size).select(
        "doc_id", "n_shingles", "component_id", "n_links"
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, percent: int = 75, block_size: int = 512
) -> DataFrame:
    """Keep the row with the smallest id in each ``jaccard_join`` component, preserving all columns.

    Ties, such as duplicate rows, are broken by a hash of the text and then of the whole row. Texts
    without words are never near-duplicates, so they are only deduplicated on id and text together.
    """
    components_df = _find_components(docs, width, percent, block_size)
    sort_key = F.struct(
        F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_key", "count"
    )
    empty_text_key = F.when(F.col("n_shingles") == 0, F.struct("doc_id", "text_key"))
    key_counts_df = components_df.groupBy(
        "component", empty_text_key.alias("alone"), "doc_id", "text_key"
    ).count()
    canonical_df = checkpoint_with_stats(
        key_counts_df.groupBy("component", "alone")
        .agg(F.min(sort_key).alias("first"))
        .select("first.*")
    ).frame

    keyed_df = docs.select(
        passthrough_struct(docs), "doc_id", F.xxhash64("text").alias("text_key")
    )
    unique_keys, tied_keys = (
        checkpoint_with_stats(
            canonical_df.filter(condition).select("doc_id", "text_key")
        )
        for condition in ("count = 1", "count > 1")
    )
    deduplicated_df = filter_by_keys(keyed_df, unique_keys).select(ROW)
    if tied_keys.rows:
        first_row = F.min_by(ROW, F.xxhash64(F.col(ROW).cast("string"))).alias(ROW)
        deduplicated_df = deduplicated_df.union(
            filter_by_keys(keyed_df, tied_keys)
            .groupBy("doc_id", "text_key")
            .agg(first_row)
            .select(ROW)
        )
    return deduplicated_df.select(f"{ROW}.*")


def _find_components(
    docs: DataFrame, width: int, percent: int, block_size: int
) -> DataFrame:
    if width < 1 or not 0 < percent <= 100:
        raise ValueError("width must be positive and percent from 1 to 100")
    shingled_df = docs.select(
        "doc_id",
        F.xxhash64("text").alias("text_key"),
        shingle_set("text", width).alias("set"),
    )
    keyed_df = checkpoint_with_stats(
        shingled_df.select("doc_id", "text_key", "set.*")
    ).frame
    sets_df = group_duplicates(
        keyed_df, "set_key", F.max("n_shingles").alias("n_shingles")
    )

    candidates_df = _with_shared_shingles(
        _filter_candidates(docs, sets_df.filter("n_shingles > 0"), width, percent),
        sets_df,
        percent,
    )
    edges_df = checkpoint_with_stats(
        _search_blocks(_assign_blocks(candidates_df, block_size), percent, block_size)
    ).frame
    has_words = F.col("n_shingles") > 0
    return with_classes(keyed_df, "set_key", sets_df, edges_df).withColumns(
        {
            "component_id": F.when(has_words, F.col("class_id")).otherwise(
                F.col("doc_id")
            ),
            "n_links": F.when(has_words, F.col("n_links")).otherwise(0),
        }
    )


def _filter_candidates(
    docs: DataFrame, sets_df: DataFrame, width: int, percent: int
) -> DataFrame:
    """Return the ``shingles`` of each set that shares enough with the rest of the corpus to reach the threshold."""
    num_postings = (
        sets_df.agg(F.sum(F.col("n_shingles") * F.col("copies"))).first()[0] or 0
    )
    counts_df = sets_df.join(
        count_exclusive_shingles(docs, width, num_postings), "set_key", "left"
    )
    candidates_df = counts_df.filter(
        f"100 * (n_shingles - coalesce(n_lone, 0)) >= {percent} * n_shingles"
    )
    texts_df = filter_by_keys(
        docs.select("doc_id", "text"),
        checkpoint_with_stats(candidates_df.select("doc_id")),
    )
    shingled_df = texts_df.select(
        shingle_set("text", width, with_shingles=True).alias("set")
    ).select("set.*")
    return checkpoint_with_stats(shingled_df.dropDuplicates(["set_key"])).frame


def _with_shared_shingles(
    candidates_df: DataFrame, sets_df: DataFrame, percent: int
) -> DataFrame:
    """Return each set's shared ``shingles``, sorted by ascending posting list length.

    ``n_short`` is the prefix length: a match must contain a prefix shingle to reach the minimum overlap.
    """
    postings_df = candidates_df.select(
        "set_key", F.explode("shingles").alias("shingle")
    )
    posting_lengths = checkpoint_with_stats(
        postings_df.groupBy("shingle")
        .agg(F.count("*").alias("length"))
        .filter("length > 1")
    )
    sorted_shingles = F.sort_array(F.collect_list(F.struct("length", "shingle")))[
        "shingle"
    ]
    shared_df = (
        skew_join(postings_df, posting_lengths, "shingle", "length")
        .groupBy("set_key")
        .agg(sorted_shingles.alias("shingles"))
    )
    prefix_length = F.expr(
        f"int(size(shingles) - ({percent} * n_shingles + 99) div 100 + 1)"
    )
    return checkpoint_with_stats(
        shared_df.join(sets_df.drop("doc_id"), "set_key")
        .withColumn("n_short", prefix_length)
        .filter("n_short > 0")
    ).frame


def _assign_blocks(sets_df: DataFrame, block_size: int) -> DataFrame:
    """Assign each set a ``block`` by the minimum hash of its frequent shingles, which near-duplicates usually share."""
    anchored_df = sets_df.withColumn(
        "anchor", F.expr("array_min(slice(shingles, n_short, size(shingles)))")
    )
    with_parts_df = skew_join(
        anchored_df,
        _find_oversized_keys(anchored_df, "anchor", block_size),
        "anchor",
        "parts",
        "left",
    )
    return with_parts_df.select(
        *sets_df.columns, F.xxhash64("anchor", _salt("anchor")).alias("block")
    )


def _find_oversized_keys(
    sets_df: DataFrame, key: str, block_size: int
) -> CheckpointedFrame:
    """Return the keys whose sets exceed ``block_size``, with the number of salt buckets (``parts``) each needs."""
    num_slots = F.sum(F.ceil(F.size("shingles") / _SHINGLES_PER_PLACE))
    return checkpoint_with_stats(
        sets_df.groupBy(key)
        .agg(F.ceil(num_slots / block_size).alias("parts"))
        .filter("parts > 1")
    )


def _salt(key: str) -> Column:
    return F.pmod(F.xxhash64("set_key", key), F.coalesce("parts", F.lit(1)))


def _search_blocks(members_df: DataFrame, percent: int, block_size: int) -> DataFrame:
    """Query each block with its own members and with the sets routed from lower-numbered blocks."""
    prefixes_df = members_df.selectExpr(
        "set_key", "block", "explode(slice(shingles, 1, n_short)) AS shingle"
    )
    block_index_df = prefixes_df.groupBy("shingle").agg(
        F.collect_set("block").alias("blocks"), F.count("*").alias("uses")
    )
    routes_df = (
        skew_join(
            prefixes_df,
            checkpoint_with_stats(block_index_df.filter("size(blocks) > 1")),
            "shingle",
            "uses",
        )
        .selectExpr(
            "set_key", "sort_array(filter(blocks, other -> other > block)) AS later"
        )
        .groupBy("set_key")
        .agg(F.array_distinct(F.flatten(F.collect_set("later"))).alias("later"))
    )
    queries_df = checkpoint_with_stats(
        members_df.join(routes_df, "set_key")
        .withColumn("block", F.explode("later"))
        .drop("later")
    ).frame

    # Mitigate skew by replicating blocks with many queries and salting the queries across the replicas.
    skewed_blocks = _find_oversized_keys(queries_df, "block", block_size)
    build_df, probe_df = (
        skew_join(df, skewed_blocks, "block", "parts", "left")
        for df in (members_df, queries_df)
    )
    build_df = build_df.selectExpr(
        "*",
        "true AS is_member",
        "explode(sequence(0L, coalesce(parts, 1) - 1)) AS part",
    )
    probe_df = probe_df.withColumns({"is_member": F.lit(False), "part": _salt("block")})
    return (
        build_df.unionByName(probe_df)
        .select(
            "block", "part", "is_member", "set_key", "n_shingles", "copies", "shingles"
        )
        .repartition(get_shuffle_partitions(members_df.sparkSession), "block", "part")
        .groupBy("block", "part")
        .applyInArrow(
            lambda sets: _search_block(sets, percent),
            "set_key long, linked_key long, links long",
        )
    )


def _search_block(sets: pa.Table, percent: int) -> pa.Table:
    """Return the matching document count and a component representative for each set matched in this block."""
    sets = sets.sort_by([("is_member", "descending")])
    keys, sizes, copies = (
        sets[name].to_numpy() for name in ("set_key", "n_shingles", "copies")
    )
    shingle_lists = sets["shingles"].combine_chunks()
    num_members = int(sets["is_member"].to_numpy().sum())
    shingles = shingle_lists.values.to_numpy()
    offsets = shingle_lists.offsets.to_numpy()
    index = InvertedIndex(
        shingles[offsets[0] : offsets[num_members]], np.diff(offsets[: num_members + 1])
    )

    link_counts = np.zeros(len(keys), np.int64)
    roots = np.arange(len(keys))
    min_member_size = sizes[:num_members].min()
    for query in range(0 if sets["part"][0].as_py() == 0 else num_members, len(keys)):
        min_size = max(min_member_size, -(-percent * sizes[query] // 100))
        min_overlap = int(-(-percent * (sizes[query] + min_size) // (100 + percent)))
        query_shingles = shingles[offsets[query] : offsets[query + 1]]
        matches, overlaps = index.search(
            query_shingles, min_overlap, first=query + 1 if query < num_members else 0
        )
        matches = matches[
            100 * overlaps >= percent * (sizes[query] + sizes[matches] - overlaps)
        ]
        if len(matches):
            link_counts[query] += copies[matches].sum()
            link_counts[matches] += copies[query]
            roots_to_merge = roots[np.append(matches, query)]
            roots[np.isin(roots, roots_to_merge)] = roots_to_merge[
                np.argmin(keys[roots_to_merge])
            ]
    return pa.table(
        {"set_key": keys, "linked_key": keys[roots], "links": link_counts}
    ).filter(link_counts > 0)
