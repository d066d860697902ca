"""DataFrame utilities shared by the corpus operators."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.expressions import evaluate_once
from riskloom.runtime import (
    SLICE_ROWS_KEY,
    CheckpointedFrame,
    get_int_setting,
    get_shuffle_partitions,
    store,
)

ROW = "_row"

_MAX_HOT_KEYS = 4096
_LOW_FOOTPRINT_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(8 * 2**20),
}


@contextmanager
def _override_conf(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


def low_footprint_conf(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily use small Arrow batches and eager shuffle file cleanup for text processing."""
    return _override_conf(spark, _LOW_FOOTPRINT_CONF)


def checkpoint_with_stats(rows: DataFrame) -> CheckpointedFrame:
    """Checkpoint ``rows`` and collect size statistics under ``low_footprint_conf``."""
    with low_footprint_conf(rows.sparkSession):
        return store(rows)


def checkpoint_by_key(rows: DataFrame, key: str, partitions: int) -> DataFrame:
    """Repartition ``rows`` by ``key`` and checkpoint, so ``union_by_key`` does not need to shuffle them again."""
    # Checkpointing an adaptive (AQE) plan loses its output partitioning.
    with _override_conf(rows.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        return checkpoint_with_stats(rows.repartition(partitions, key)).frame


def union_by_key(
    rows: DataFrame, partitioned_df: DataFrame, key: str, partitions: int
) -> DataFrame:
    """Union and repartition by ``key``. Spark skips the second shuffle if ``partitioned_df`` is co-partitioned."""
    return (
        rows.repartition(partitions, key)
        .union(partitioned_df)
        .repartition(partitions, key)
    )


def skew_join(
    rows: DataFrame,
    lookup: CheckpointedFrame,
    key: str,
    freq_col: str,
    how: str = "inner",
) -> DataFrame:
    """Run a skew-aware inner or left join to a lookup table with unique keys and their frequencies in ``freq_col``.

    Hot keys exceed a fixed share of the total frequency, so their number is bounded. They are broadcast to
    avoid shuffling their rows; the remaining keys are too rare to skew a shuffle partition. ``rows`` may be
    scanned twice and should be cheap to read.
    """
    spark = rows.sparkSession
    max_hot_keys = max(
        min(_MAX_HOT_KEYS, get_int_setting(spark, SLICE_ROWS_KEY)),
        2 * get_shuffle_partitions(spark),
    )
    if lookup.rows <= max_hot_keys:
        return rows.join(lookup.for_join(), key, how)
    sort_merge_df = lookup.frame.hint("merge")
    hot_keys = store(
        lookup.frame.filter(
            F.col(freq_col)
            > lookup.frame.agg(F.sum(freq_col)).first()[0] / max_hot_keys
        )
    )
    if not hot_keys.rows:
        return rows.join(sort_merge_df, key, how)
    return rows.join(hot_keys.for_join(), key).unionByName(
        rows.join(hot_keys.for_join(), key, "anti").join(sort_merge_df, key, how)
    )


def filter_by_keys(
    rows: DataFrame, keys: CheckpointedFrame, how: str = "semi"
) -> DataFrame:
    """Filter ``rows`` with a null-safe semi join on all columns of ``keys``. Use 'anti' for the unmatched rows."""
    key_cols = keys.frame.columns
    keys_df = keys.for_join().toDF(*(f"_wanted_{name}" for name in key_cols))
    return rows.join(
        keys_df,
        [F.col(name).eqNullSafe(F.col(f"_wanted_{name}")) for name in key_cols],
        how,
    )


def passthrough_struct(rows: DataFrame, exclude: Sequence[str] = ()) -> Column:
    """Pack the input columns into the ``ROW`` struct to avoid name collisions with an operator's own columns.

    Columns whose lowercased names are in ``exclude`` are omitted so that outputs can replace them.
    """
    passthrough_cols = [name for name in rows.columns if name.lower() not in exclude]
    return F.struct(
        *(F.col("`" + name.replace("`", "``") + "`") for name in passthrough_cols)
    ).alias(ROW)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if it is used in a lambda or branch."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def text_or_empty(name: str = "text") -> Column:
    return F.coalesce(F.col(name), F.lit(""))


def split_words(text: Column) -> Column:
    """Split text on ASCII whitespace, dropping empty tokens."""
    return F.array_remove(F.split(text, r"\s+"), "")


def with_range_index(
    rows: DataFrame, place: str, boundaries: Column, count: int
) -> DataFrame:
    """Add ``range``: how many of the ``count`` sorted ``boundaries`` are <= column ``place``, using binary search."""
    indexed_df = rows.withColumn("range", F.lit(0))
    index = F.col("range")
    for bit in reversed(range(count.bit_length())):
        probe = index + (1 << bit)
        indexed_df = indexed_df.withColumn(
            "range",
            F.when(F.get(boundaries, probe - 1) <= F.col(place), probe).otherwise(
                index
            ),
        )
    return indexed_df.select(*rows.columns, evaluate_once(index))
