"""Exact quantiles without loading a whole group's values into memory.

Spark's ``percentile`` and ``median`` keep all distinct values of a group in the memory of one
task. Use ``OrderStatistics`` for a few very large groups, such as classes, and
``compute_group_medians`` for high-cardinality, skewed keys, such as users.
"""

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from riskloom.operators.ordered import OrderedGroups, group_sum, running_sum
from riskloom.runtime import CheckpointedFrame, collect_bounded, create_small_dataframe

CELLS_PER_DOUBLING = 32
SUBCELLS = 4096
MAX_CELLS = 2_000_000

GroupKey = tuple


class _Cell(NamedTuple):
    group: GroupKey
    band: int
    low: float
    high: float
    rows: int


class OrderStatistics:
    """Finds the values at given ranks by histogram refinement instead of sorting.

    The first pass builds a log-scale histogram per group. Each further pass splits only the cells
    that contain a requested rank, until each has one distinct value. Only counts are shuffled.
    This takes two passes over ``rows`` for small tables and never more than six, so the input
    should be cheap to scan. Nulls are ignored, and the values must not contain NaN.
    """

    def __init__(self, rows: DataFrame, keys: Sequence[str], value: Column):
        self._keys = list(keys)
        band = f"coalesce(bigint(signum(_value)) * ceil((log2(abs(double(_value))) + 1075) * {CELLS_PER_DOUBLING}), 0)"
        self._values = (
            rows.select(*keys, value.alias("_value"))
            .filter("_value IS NOT NULL")
            .withColumn("_band", F.expr(band))
        )
        self._cells: dict[GroupKey, list[_Cell]] = defaultdict(list)
        for record in self._count(self._values, [*keys, "_band"]):
            group = tuple(record[key] for key in keys)
            self._cells[group].append(
                _Cell(
                    group,
                    record["_band"],
                    record["_min"],
                    record["_max"],
                    record["_count"],
                )
            )
        self.sizes = {
            group: sum(cell.rows for cell in cells)
            for group, cells in self._cells.items()
        }

    def at(self, ranks: Mapping[GroupKey, Sequence[int]]) -> dict[GroupKey, list]:
        """Return each group's values at the given zero-based ranks."""
        located = {
            (group, rank): _find_cell_by_rank(self._cells[group], rank)
            for group in ranks
            for rank in ranks[group]
        }
        while unresolved := {
            cell for cell, _ in located.values() if cell.low < cell.high
        }:
            subcells = self._split(list(unresolved))
            located = {
                key: _find_cell_by_rank(subcells.get(cell, [cell]), rank)
                for key, (cell, rank) in located.items()
            }
        return {
            group: [located[group, rank][0].low for rank in ranks[group]]
            for group in ranks
        }

    def quantiles(self, probabilities: Sequence[float]) -> dict[GroupKey, list[float]]:
        """Return each group's quantiles, interpolated linearly between the two nearest values."""
        ranks = {
            group: [p * (size - 1) for p in probabilities]
            for group, size in self.sizes.items()
        }
        bounds = self.at(
            {
                g: [
                    round_fn(rank)
                    for rank in ranks[g]
                    for round_fn in (math.floor, math.ceil)
                ]
                for g in ranks
            }
        )
        return {
            group: [
                lower if lower == upper else lower * (1 - rank % 1) + upper * (rank % 1)
                for rank, lower, upper in zip(
                    ranks[group], values[::2], values[1::2], strict=True
                )
            ]
            for group, values in bounds.items()
        }

    def _split(self, cells: list[_Cell]) -> dict[_Cell, list[_Cell]]:
        input_schema = self._values.schema
        value_type = input_schema["_value"].dataType
        schema = StructType(
            [
                StructField(f"_of_{key}", input_schema[key].dataType)
                for key in [*self._keys, "_band"]
            ]
        )
        schema = (
            schema.add("_low", value_type)
            .add("_high", value_type)
            .add("_rows", "long")
            .add("_cell", "integer")
        )
        records = [
            (*cell.group, cell.band, cell.low, cell.high, cell.rows, i)
            for i, cell in enumerate(cells)
        ]
        cells_df = F.broadcast(
            create_small_dataframe(self._values.sparkSession, records, schema)
        )
        join_condition = " AND ".join(
            f"`{key}` <=> `_of_{key}`" for key in [*self._keys, "_band"]
        )
        # Pre-filter by band: few values match, and the filter is much cheaper than the join lookup.
        candidates = self._values.filter(
            f"_band IN ({', '.join(f'{band}L' for band in {cell.band for cell in cells})})"
        )
        matched = candidates.join(
            cells_df, F.expr(f"{join_condition} AND _value BETWEEN _low AND _high")
        )
        subcell_key = F.expr(
            f"if(_rows <= {SUBCELLS}, _value, floor((_value - _low) / (_high - _low) * {SUBCELLS}))"
        )

        subcells = defaultdict(list)
        for record in self._count(matched, ["_cell", subcell_key.alias("_part")]):
            cell = cells[record["_cell"]]
            subcells[cell].append(
                cell._replace(
                    low=record["_min"], high=record["_max"], rows=record["_count"]
                )
            )
        return subcells

    @staticmethod
    def _count(values: DataFrame, cell_keys: Sequence[str | Column]) -> list[dict]:
        """Collect the minimum, maximum and row count of each cell, sorted by minimum."""
        counts = values.groupBy(*cell_keys).agg(
            F.min("_value").alias("_min"),
            F.max("_value").alias("_max"),
            F.count("*").alias("_count"),
        )
        return sorted(
            collect_bounded(counts, MAX_CELLS, "histogram cells"),
            key=lambda record: record["_min"],
        )


def _find_cell_by_rank(cells: Sequence[_Cell], rank: int) -> tuple[_Cell, int]:
    """Return the cell that contains ``rank``, and the rank within that cell."""
    for cell in cells:
        if rank < cell.rows:
            return cell, rank
        rank -= cell.rows
    raise IndexError("The rank lies beyond the group's values")


def compute_group_medians(
    rows: DataFrame | CheckpointedFrame,
    keys: Sequence[str],
    value: str,
    id_col: str,
    output_col: str,
) -> DataFrame:
    """Compute the exact median of ``value`` for each group with non-null values. ``id_col`` must be unique."""
    non_null_flag = F.when(F.col(value).isNotNull(), 1)
    ranked = OrderedGroups(rows, keys, [value, id_col]).with_columns(
        _rank=running_sum(non_null_flag), _size=group_sum(non_null_flag)
    )
    middle_rows = ranked.filter(
        f"`{value}` IS NOT NULL AND 2 * _rank BETWEEN _size AND _size + 2"
    )
    return middle_rows.groupBy(*keys).agg(F.avg(value).alias(output_col))
