"""Range-partition a table into shards of nearly equal size using sampled splitters.

Fine-grained range boundaries are taken from the quantiles of a size-weighted sample. Actual range
sizes are then computed, oversized ranges are resampled and split, and consecutive ranges are merged
into shards. Only Spark SQL expressions are used, and the splitter tables scale with the shard count
rather than the row count.
"""

from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.numbers import uniform_fraction
from riskloom.llm.frames import (
    ROW,
    passthrough_struct,
    filter_by_keys,
    checkpoint_with_stats,
    text_or_empty,
    with_range_index,
)
from riskloom.operators.ordered import OrderedGroups, running_row_number
from riskloom.runtime import SEED, CheckpointedFrame

RECORD_OVERHEAD_BYTES = 16

_SAMPLES_PER_RANGE = 8
# Maximum sizes of an unsplit key and of a final range, as multiples of the target range size.
_LARGEST_WHOLE_KEY, _FULLEST_RANGE = 2, 4


def record_size(text: str = "text") -> Column:
    return F.octet_length(text_or_empty(text)).cast("long") + RECORD_OVERHEAD_BYTES


def content_key(text: str = "text") -> Column:
    """Return a content hash that orders a corpus pseudo-randomly and keeps identical texts adjacent."""
    return F.xxhash64(text_or_empty(text))


def assign_shards(
    rows: DataFrame,
    num_shards: int,
    size: Column,
    key: Column,
    tiebreaker: Column,
    ranges_per_shard: int = 64,
    seed: int = SEED,
) -> DataFrame:
    """Assign each row a ``shard`` and a ``slot`` within it, ordered by ``key`` and ``tiebreaker``.

    Both columns are zero-based, and slots are contiguous. A shard's size differs from the mean by at
    most ``4 / ranges_per_shard`` of the mean plus the size of the largest row. Rows with the same key
    stay together unless their total size exceeds about two ranges; they are then split by
    ``tiebreaker`` and, if necessary (e.g. for duplicate rows), by row number. The result is
    independent of input partitioning.

    Null keys and tiebreakers sort first, and a size that is null or below 1 is treated as 1. Rows are
    never split, so very large rows, or fewer rows than shards, leave some shards empty. Input columns
    are preserved unless their names collide with an output column. Empty input yields an empty result.
    """
    if num_shards < 1 or ranges_per_shard < 1:
        raise ValueError("shards and ranges_per_shard must be positive")
    sort_key = F.struct(
        key.alias("key"),
        tiebreaker.alias("tie"),
        F.lit(None).cast("long").alias("copy"),
    )
    weight = F.greatest(size.cast("long"), F.lit(1))
    keyed_df = checkpoint_with_stats(
        rows.select(
            passthrough_struct(rows, ["shard", "slot"]),
            sort_key.alias("place"),
            weight.alias("size"),
        )
    ).frame
    sizes_df = _sizes_by_sort_key(keyed_df)
    total_size = sizes_df.agg(F.sum("size")).first()[0] or 1
    target_range_size = total_size / (num_shards * ranges_per_shard)
    size_excluding_largest = F.col("size") - F.col("most")
    hot_keys = checkpoint_with_stats(
        sizes_df.filter(size_excluding_largest > target_range_size).select("place")
    )
    if hot_keys.rows:
        keyed_df = _salt_hot_keys(keyed_df, hot_keys)
        sizes_df = _sizes_by_sort_key(keyed_df)

    splitters_df = sizes_df.select("place").limit(0)
    to_split_df = sizes_df.withColumn("range", F.lit(0))
    for depth in count():
        splitters_checkpoint = checkpoint_with_stats(
            splitters_df.union(
                _sample_splitters(to_split_df, target_range_size, depth, seed)
            )
        )
        splitters_df = splitters_checkpoint.frame
        boundaries = checkpoint_with_stats(
            splitters_df.agg(F.sort_array(F.collect_list("place")).alias("cuts"))
        ).frame.scalar()
        indexed_sizes_df = with_range_index(
            sizes_df, "place", boundaries, splitters_checkpoint.rows
        )
        range_stats_df = _aggregate_sizes(indexed_sizes_df, "range")
        oversized_ranges = checkpoint_with_stats(
            range_stats_df.filter(
                size_excluding_largest > _FULLEST_RANGE * target_range_size
            )
        )
        if not oversized_ranges.rows:
            break
        to_split_df = indexed_sizes_df.join(
            oversized_ranges.for_join(), "range", "semi"
        )

    range_midpoint = F.sum("size").over(Window.orderBy("range")) - F.col("size") / 2
    first_slot = F.sum("n").over(Window.partitionBy("shard").orderBy("range")) - F.col(
        "n"
    )
    sharded_ranges_df = range_stats_df.withColumn(
        "shard",
        F.least(
            F.floor(range_midpoint * num_shards / total_size), F.lit(num_shards - 1)
        ).cast("int"),
    )
    layout = checkpoint_with_stats(
        sharded_ranges_df.select("range", "shard", first_slot.alias("first_slot"))
    )
    slot = (
        F.col("first_slot")
        + F.row_number().over(Window.partitionBy("range").orderBy("place", "size"))
        - 1
    )
    assigned_df = with_range_index(
        keyed_df, "place", boundaries, splitters_checkpoint.rows
    ).join(layout.for_join(), "range")
    return assigned_df.select(f"{ROW}.*", "shard", slot.alias("slot"))


def write_shards(docs: DataFrame, path: str, num_shards: int) -> None:
    """Shuffle a corpus by content hash and write it to a new path.

    Each ``shard=`` partition directory contains one Parquet file, sorted by slot.
    """
    assigned_df = assign_shards(
        docs, num_shards, record_size(), content_key(), F.col("doc_id")
    )
    assigned_df.repartitionById(num_shards, "shard").sortWithinPartitions(
        "shard", "slot"
    ).write.parquet(path, partitionBy="shard")


def _sizes_by_sort_key(keyed_df: DataFrame) -> DataFrame:
    return _aggregate_sizes(
        keyed_df.selectExpr("place", "size", "size AS most", "1L AS n"), "place"
    )


def _aggregate_sizes(sizes_df: DataFrame, by: str) -> DataFrame:
    """Compute the total ``size``, maximum row size (``most``) and row count (``n``) of each group."""
    return checkpoint_with_stats(
        sizes_df.groupBy(by).agg(
            *map(F.expr, ["sum(size) AS size", "max(most) AS most", "sum(n) AS n"])
        )
    ).frame


def _salt_hot_keys(keyed_df: DataFrame, crowded: CheckpointedFrame) -> DataFrame:
    """Salt the hot sort keys in ``crowded`` with a row number so that a splitter can fall between their rows."""
    hot_rows_df = filter_by_keys(keyed_df, crowded).withColumn(
        "serial", F.monotonically_increasing_id()
    )
    numbered_df = OrderedGroups(
        hot_rows_df, ["place"], ["size", "serial"]
    ).with_columns(copy=running_row_number())
    salted_df = numbered_df.select(
        ROW, F.col("place").withField("copy", F.col("copy")).alias("place"), "size"
    )
    return checkpoint_with_stats(
        filter_by_keys(keyed_df, crowded, "anti").unionByName(salted_df)
    ).frame


def _sample_splitters(
    rows: DataFrame, target_range_size: float, depth: int, seed: int
) -> DataFrame:
    """Sample sort keys that split each ``range`` into subranges of roughly ``target_range_size``."""
    sample_interval = target_range_size / _SAMPLES_PER_RANGE
    sampled_df = rows.filter(
        uniform_fraction("place", f"splitters {depth}", seed) * sample_interval
        < F.col("size")
    )
    weighted_sample_df = sampled_df.select(
        "range",
        "place",
        F.greatest(F.col("size"), F.lit(int(sample_interval))).alias("size"),
    )
    range_window = Window.partitionBy("range").orderBy("place")
    subrange_index = F.floor(
        (F.sum("size").over(range_window) - F.col("size") / 2) / target_range_size
    )
    key_size = F.sum("size").over(Window.partitionBy("range", "place.key"))
    flagged_df = weighted_sample_df.withColumn("stretch", subrange_index).withColumns(
        {
            "opens": F.col("stretch") > F.lag("stretch").over(range_window),
            "key_size": key_size,
        }
    )
    # A splitter with null ``tie`` and ``copy`` fields sorts before all rows with the same key.
    should_split_key = F.col("key_size") > _LARGEST_WHOLE_KEY * target_range_size
    tiebreaker_fields = [
        F.when(should_split_key, F.col("place")[name]).alias(name)
        for name in ("tie", "copy")
    ]
    return flagged_df.filter("opens").select(
        F.struct("place.key", *tiebreaker_fields).alias("place")
    )
