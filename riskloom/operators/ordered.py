"""Skew-tolerant running aggregates over ordered groups of any size.

A standard window processes each group in one task, which becomes a straggler when an account or
device holds a large share of the rows. ``OrderedGroups`` range-partitions such groups into slices at
sampled boundaries, runs the window per slice, and merges in the other slices' contributions from a
small table of slice totals. Sampling only affects the boundaries; results are always exact.
"""

from collections.abc import Callable, Sequence
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from riskloom.functions.expressions import evaluate_once
from riskloom.runtime import SAMPLES_PER_SLICE, CheckpointedFrame, store

SLICE_COLUMN = "_slice"
_GLOBAL_GROUP_KEY = "_whole_table"


class RunningAggregate(NamedTuple):
    """An aggregate of ``value`` from a group's first row to offset ``end`` relative to the current row."""

    value: Column
    end: int
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]


def running_sum(value: Column) -> RunningAggregate:
    """Define a cumulative sum up to and including the current row."""
    return RunningAggregate(value, Window.currentRow, F.sum, _null_safe_add)


def group_sum(value: Column) -> RunningAggregate:
    """Define a sum over the current row's entire group."""
    return RunningAggregate(value, Window.unboundedFollowing, F.sum, _null_safe_add)


def running_row_number() -> RunningAggregate:
    """Define a 1-based row number within each group."""
    return running_sum(F.lit(1))


def max_before(value: Column) -> RunningAggregate:
    """Define an aggregate that returns the maximum value in the preceding rows."""
    return RunningAggregate(value, -1, F.max, F.greatest)


def last_before(value: Column) -> RunningAggregate:
    """Define an aggregate that returns the last non-null value in the preceding rows."""
    return RunningAggregate(value, -1, _last_non_null, F.coalesce)


def _last_non_null(value: Column) -> Column:
    return F.last(value, ignorenulls=True)


def _null_safe_add(own: Column, others: Column) -> Column:
    return F.coalesce(own + others, own, others)


class OrderedGroups:
    """Groups ``rows`` by ``keys`` and sorts each group by ``order``, treating null as the smallest value.

    Without keys the whole table is one group. Rows that tie in ``order`` stay in one slice, so ``order``
    should end with a unique tiebreaker column. The input is checkpointed as ``stored``.
    """

    def __init__(
        self,
        rows: DataFrame | CheckpointedFrame,
        keys: Sequence[str],
        order: Sequence[str | Column],
        descending: bool = False,
    ):
        self.stored = store(
            rows if keys else rows.withColumn(_GLOBAL_GROUP_KEY, F.lit(0))
        )
        self._keys = list(keys) or [_GLOBAL_GROUP_KEY]
        self._order = [
            F.col(column) if isinstance(column, str) else column for column in order
        ]
        self._direction, self._last_by = (
            (F.desc, F.min_by) if descending else (F.asc, F.max_by)
        )

    def with_columns(self, **aggregates: RunningAggregate) -> DataFrame:
        """Return the rows with a column added for each running aggregate."""
        if self._cuts is None:
            return self.stored.frame.withColumns(
                self._within(self._keys, aggregates)
            ).drop(_GLOBAL_GROUP_KEY)

        partial_df = self.slices().withColumns(
            self._within([*self._keys, SLICE_COLUMN], aggregates)
        )
        other_slices_df = F.broadcast(self._other_slices(aggregates))
        joined_df = partial_df.withColumn("_group", F.struct(*self._keys)).join(
            other_slices_df, ["_group", SLICE_COLUMN], "left"
        )
        combined_columns = [
            agg.combine(F.col(name), F.col(f"_other_{name}")).alias(name)
            for name, agg in aggregates.items()
        ]
        return joined_df.select(*self.stored.frame.columns, *combined_columns).drop(
            _GLOBAL_GROUP_KEY
        )

    def slices(self, with_uncut: bool = True) -> DataFrame:
        """Add ``SLICE_COLUMN`` to split groups. With ``with_uncut``, also include unsplit groups with a null slice."""
        df = (
            self.stored.frame.withColumns(
                {"_digest": F.xxhash64(*self._keys), "_place": self._place()}
            )
            .join(F.broadcast(self._cuts), "_digest", "left" if with_uncut else "inner")
            .withColumn(SLICE_COLUMN, F.expr("if(_cuts IS NULL, NULL, 0)"))
        )
        # Binary search over the slice boundaries, unrolled to stay within whole-stage codegen.
        max_boundaries = 2 * self.stored.rows // self.stored.slice_rows
        for bit in reversed(range(max_boundaries.bit_length())):
            candidate = f"{SLICE_COLUMN} + {1 << bit}"
            df = df.withColumn(
                SLICE_COLUMN,
                F.expr(
                    f"if(get(_cuts, {candidate} - 1) < _place, {candidate}, {SLICE_COLUMN})"
                ),
            )
        # Block predicate pushdown: a condition on the slice would triple in size with each search step.
        return df.select(*self.stored.frame.columns, evaluate_once(F.col(SLICE_COLUMN)))

    def _within(
        self, keys: Sequence[str], aggregates: dict[str, RunningAggregate]
    ) -> dict[str, Column]:
        window = Window.partitionBy(*keys).orderBy(*map(self._direction, self._order))
        return {
            name: _aggregate_over_window(agg, agg.value, window)
            for name, agg in aggregates.items()
        }

    def _place(self) -> Column:
        return F.struct(
            *(column.alias(f"_{index}") for index, column in enumerate(self._order))
        )

    @cached_property
    def _cuts(self) -> DataFrame | None:
        """Slice boundaries for each oversized group, about two per shuffle partition in total.

        Groups whose key hashes collide share boundaries, which does not affect correctness.
        """
        if self.stored.rows <= self.stored.slice_rows:
            return None
        sample_df = self.stored.slice_sample().select(
            F.xxhash64(*self._keys).alias("_digest"), self._place().alias("_at")
        )
        boundaries = store(
            sample_df.withColumn(
                "_number",
                F.row_number().over(Window.partitionBy("_digest").orderBy("_at")),
            )
            .filter(F.col("_number") % SAMPLES_PER_SLICE == 0)
            .groupBy("_digest")
            .agg(F.sort_array(F.collect_list("_at")).alias("_cuts"))
        )
        return boundaries.frame if boundaries.rows else None

    def _other_slices(self, aggregates: dict[str, RunningAggregate]) -> DataFrame:
        """Return one row per slice of a split group, with the contribution of the group's other slices."""
        totals_df = (
            self.slices(with_uncut=False)
            .groupBy(*self._keys, SLICE_COLUMN)
            .agg(
                *(
                    self._slice_total(agg).alias(name)
                    for name, agg in aggregates.items()
                )
            )
            .withColumn("_group", F.struct(*self._keys))
        )
        window = Window.partitionBy("_group").orderBy(self._direction(SLICE_COLUMN))
        preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
        reverse_window = Window.partitionBy("_group").orderBy(
            self._direction(-F.col(SLICE_COLUMN))
        )
        contributions = []
        for name, agg in aggregates.items():
            contribution = agg.aggregate(F.col(name)).over(preceding_window)
            if agg.end == Window.unboundedFollowing:
                contribution = agg.combine(
                    contribution,
                    _aggregate_over_window(
                        agg._replace(end=-1), F.col(name), reverse_window
                    ),
                )
            contributions.append(contribution.alias(f"_other_{name}"))
        return totals_df.select("_group", SLICE_COLUMN, *contributions)

    def _slice_total(self, agg: RunningAggregate) -> Column:
        """Aggregate an entire slice without relying on input row order."""
        if agg.aggregate is _last_non_null:
            return self._last_by(
                agg.value, F.when(agg.value.isNotNull(), self._place())
            )
        return agg.aggregate(agg.value)


def _aggregate_over_window(
    agg: RunningAggregate, value: Column, window: WindowSpec
) -> Column:
    return agg.aggregate(value).over(
        window.rowsBetween(Window.unboundedPreceding, agg.end)
    )


def add_row_numbers(
    rows: DataFrame, order: Sequence[str | Column], output_column: str
) -> DataFrame:
    """Add consecutive 1-based row numbers in ascending ``order``."""
    return OrderedGroups(rows, [], order).with_columns(
        **{output_column: running_row_number()}
    )


def get_top_n(
    rows: DataFrame, order: Sequence[str | Column], n: int, output_column: str = "rank"
) -> DataFrame:
    """Return the first ``n`` rows in ascending ``order``, with a 1-based rank."""
    entry = F.struct(
        F.struct(*order).alias("place"), F.struct(*rows.columns).alias("row")
    )
    top_n_df = (
        rows.orderBy(*order)
        .limit(n)
        .agg(F.sort_array(F.collect_list(entry)).alias("entries"))
    )
    return top_n_df.select(F.posexplode("entries")).select(
        (F.col("pos") + 1).alias(output_column), "col.row.*"
    )
