"""As-of joins, which Spark lacks, and an equi-join that handles key skew."""

from collections.abc import Callable, Sequence
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.expressions import array_literal
from riskloom.operators.ordered import OrderedGroups, last_before
from riskloom.runtime import (
    SAMPLES_PER_SLICE,
    SEED,
    SLICE_ROWS_KEY,
    CheckpointedFrame,
    collect_bounded,
    as_dataframe,
    get_int_setting,
    store,
)

ROWS_PER_BUCKET = 32
MAX_BUCKETS = 8192


def lookup_join(
    left: DataFrame | CheckpointedFrame,
    right: DataFrame | CheckpointedFrame,
    join_keys: Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Perform a left or inner equi-join that handles key skew in ``left``.

    A checkpointed ``right`` is broadcast if it is small enough. Otherwise hot keys are salted across
    several tasks, and the matching right rows are replicated for each salt. The hot key table has
    at most about one row per shuffle partition.
    """
    join_keys = list(join_keys)
    if isinstance(right, CheckpointedFrame) and right.fits_broadcast:
        return as_dataframe(left).join(right.for_join(), join_keys, how)
    left, right = store(left), as_dataframe(right)
    hot_keys_df = _find_hot_keys(left, join_keys)
    if hot_keys_df is None:
        return left.frame.join(right, join_keys, how)

    def add_salt_count(df: DataFrame) -> DataFrame:
        return (
            df.withColumn("_key", F.struct(*join_keys))
            .join(hot_keys_df, "_key", "left")
            .fillna({"_salts": 1})
            .drop("_key")
        )

    salted_df = add_salt_count(left.frame).withColumn(
        "_salt", F.expr("monotonically_increasing_id() % _salts")
    )
    replicated_df = add_salt_count(right).withColumn(
        "_salt", F.expr("explode(sequence(0, _salts - 1))")
    )
    return (
        salted_df.drop("_salts")
        .join(replicated_df.drop("_salts"), [*join_keys, "_salt"], how)
        .drop("_salt")
    )


def _find_hot_keys(
    table: CheckpointedFrame, join_keys: Sequence[str]
) -> DataFrame | None:
    if table.rows <= table.slice_rows:
        return None
    grouped_sample = table.slice_sample().groupBy(F.struct(*join_keys).alias("_key"))
    hot_keys = store(
        grouped_sample.agg(
            F.ceil(F.count("*") / SAMPLES_PER_SLICE).alias("_salts")
        ).filter("_salts > 1")
    )
    return F.broadcast(hot_keys.frame) if hot_keys.rows else None


def split_by_group_size(
    table: CheckpointedFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Split rows into groups that fit in one task's memory and oversized groups (``None`` if there are none)."""
    max_rows = get_int_setting(table.frame.sparkSession, SLICE_ROWS_KEY)
    if table.rows > max_rows:
        sample_df = table.frame.sample(
            fraction=min(1.0, SAMPLES_PER_SLICE / max_rows), seed=SEED
        )
        counts_df = sample_df.groupBy(*keys).count()
        large_groups = store(
            counts_df.filter(F.col("count") > min(SAMPLES_PER_SLICE, max_rows)).select(
                *keys
            )
        )
        if large_groups.rows:
            return tuple(
                table.frame.join(large_groups.for_join(), list(keys), how)
                for how in ("anti", "semi")
            )
    return table.frame, None


def asof_join(
    left: DataFrame,
    right: DataFrame,
    left_on: str,
    right_on: str,
    by: Sequence[str] = (),
    strict: bool = False,
) -> DataFrame:
    """Join each left row to the right row with the greatest ``right_on`` at or below its ``left_on``.

    Both sides may be large. The ``by`` columns must also be equal, and ``strict`` excludes exact
    matches on the as-of key. Ties resolve to the greatest right row, compared column by column.
    Null keys never match, and unmatched left rows get nulls.
    """
    right_columns = [column for column in right.columns if column not in by]
    right_events_df = right.dropna(subset=[*by, right_on]).select(
        *by,
        F.col(right_on).alias("_at"),
        F.lit(strict).alias("_turn"),
        F.struct(*right_columns).alias("_offer"),
    )
    left_events_df = left.select(
        *by,
        F.col(left_on).alias("_at"),
        F.lit(not strict).alias("_turn"),
        F.struct(*left.columns).alias("_request"),
    )
    events_df = right_events_df.unionByName(
        left_events_df, allowMissingColumns=True
    ).withColumn("_id", F.monotonically_increasing_id())
    matched_df = OrderedGroups(
        events_df, by, ["_at", "_turn", "_offer", "_id"]
    ).with_columns(_match=last_before(F.col("_offer")))
    return matched_df.filter(F.col("_request").isNotNull()).select(
        "_request.*", "_match.*"
    )


class Buckets(NamedTuple):
    """A monotonically non-decreasing mapping from keys to bucket IDs 0 through ``last``."""

    of: Callable[[Column], Column]
    last: int


class FloorLookup:
    """A lookup table for as-of joins on ``key`` that avoid shuffling the other side.

    Each row covers the interval from its key up to the next key. The intervals are exploded into the
    buckets they overlap and broadcast, so a lookup is a hash probe over a few rows. Without ``buckets``,
    bucket boundaries are sampled from the keys. A table too large to broadcast falls back to
    ``asof_join``, or to a shuffle by bucket for streaming input, with the same result.
    """

    def __init__(self, lookup_df: DataFrame, key: str, buckets: Buckets | None = None):
        self._key, self._columns = key, lookup_df.columns
        order = [key, *(column for column in lookup_df.columns if column != key)]
        self._ordered = OrderedGroups(
            lookup_df.filter(F.col(key).isNotNull()), [], order, descending=True
        )
        self.is_broadcast = self._ordered.stored.fits_broadcast
        self._buckets = buckets or _sampled_buckets(self._ordered.stored, key)

    def join(self, df: DataFrame, key: str) -> DataFrame:
        """Left join each row of ``df`` to the lookup row whose interval contains its ``key``."""
        if not self.is_broadcast and not df.isStreaming:
            return asof_join(
                df, self._ordered.stored.frame.select(*self._columns), key, self._key
            )
        join_condition = F.expr(
            f"_wanted = _bucket AND `{self._key}` <= `{key}` AND (`{key}` < _until OR _until IS NULL)"
        )
        joined_df = df.withColumn("_wanted", self._buckets.of(F.col(key))).join(
            self._spans, join_condition, "left"
        )
        return joined_df.drop("_wanted", "_bucket", "_until")

    @cached_property
    def _spans(self) -> DataFrame:
        start, end = F.col(self._key), F.col("_until")
        intervals_df = self._ordered.with_columns(_until=last_before(start)).filter(
            ~end.eqNullSafe(start)
        )
        last_bucket = F.when(end.isNull(), self._buckets.last).otherwise(
            self._buckets.of(end)
        )
        bucketed_df = intervals_df.withColumn(
            "_bucket", F.explode(F.sequence(self._buckets.of(start), last_bucket))
        )
        return bucketed_df.hint("broadcast" if self.is_broadcast else "merge")


def _sampled_buckets(table: CheckpointedFrame, key: str) -> Buckets:
    """Build roughly equal-sized buckets for integer or string keys, assigned by binary search over sampled bounds."""
    fraction = min(1 / ROWS_PER_BUCKET, MAX_BUCKETS / max(table.rows, 1))
    sample_df = table.frame.sample(fraction=fraction, seed=SEED).select(key)
    sampled_keys = sorted(
        {
            row[key]
            for row in collect_bounded(sample_df, 2 * MAX_BUCKETS, "bucket bounds")
        }
    )
    bounds = array_literal(sampled_keys, sample_df.schema[key].dataType.simpleString())
    strides = array_literal(
        (1 << bit for bit in reversed(range(len(sampled_keys).bit_length()))), "int"
    )

    def find_bucket(value: Column) -> Column:
        def advance(index: Column, stride: Column) -> Column:
            return F.when(
                F.try_element_at(bounds, index + stride) <= value, index + stride
            ).otherwise(index)

        return F.aggregate(strides, F.lit(0), advance)

    return Buckets(find_bucket, len(sampled_keys))
