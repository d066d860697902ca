"""Random samples, splits and folds of exact sizes.

A hash of the ID column defines a random row order. The hash cutoffs between splits are computed
from histograms, and each row is assigned by comparing its hash with them. This avoids sorting or
shuffling the rows, and the result is independent of input order and partitioning.

The ID column must contain unique integers. The input is scanned several times, so checkpoint it
first if it is expensive to compute.
"""

from collections.abc import Callable, Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.numbers import shuffle_key
from riskloom.operators.quantiles import GroupKey, OrderStatistics
from riskloom.runtime import SEED, store

NUM_FOLDS = 5
TEST_PERCENT = 20

GroupSizes = Mapping[GroupKey, int]


def sample_fixed_size(
    rows: DataFrame, size: int, id_col: str = "row_id", seed: int = SEED
) -> DataFrame:
    """Sample exactly ``size`` rows without replacement, or return all rows if there are fewer."""
    hash_key = shuffle_key(id_col, "sample", seed)
    return rows.filter(
        _assign_split_index(
            rows, [], hash_key, lambda sizes: {group: [size] for group in sizes}
        )
        == 0
    )


def stratified_downsample(
    rows: DataFrame,
    size: int,
    label: str = "class",
    id_col: str = "row_id",
    seed: int = SEED,
) -> DataFrame:
    """Sample exactly ``size`` rows, preserving class proportions, or return all rows if there are fewer."""

    def get_sample_sizes(sizes: GroupSizes) -> dict[GroupKey, list[int]]:
        return {
            group: [quota]
            for group, quota in allocate_proportional_quotas(sizes, size).items()
        }

    return rows.filter(
        _assign_split_index(
            rows, [label], shuffle_key(id_col, "downsample", seed), get_sample_sizes
        )
        == 0
    )


def stratified_split(
    rows: DataFrame,
    test_percent: int = TEST_PERCENT,
    label: str = "class",
    id_col: str = "row_id",
    seed: int = SEED,
) -> DataFrame:
    """Add a ``split`` column: 'test' for the given percentage of rows, rounded up, and 'train' for the rest."""

    def get_train_sizes(sizes: GroupSizes) -> dict[GroupKey, list[int]]:
        train_count = sum(sizes.values()) * (100 - test_percent) // 100
        return {
            group: [quota]
            for group, quota in allocate_proportional_quotas(sizes, train_count).items()
        }

    split_index = _assign_split_index(
        rows, [label], shuffle_key(id_col, "split", seed), get_train_sizes
    )
    return rows.withColumn("split", F.when(split_index == 0, "train").otherwise("test"))


def assign_stratified_folds(
    rows: DataFrame,
    num_folds: int = NUM_FOLDS,
    label: str = "class",
    id_col: str = "row_id",
    seed: int = SEED,
) -> DataFrame:
    """Add a random, one-based ``fold`` column. Fold sizes match a round-robin assignment, class by class."""

    def get_fold_sizes(sizes: GroupSizes) -> dict[GroupKey, list[int]]:
        fold_sizes, offset = {}, 0
        for group in sorted(sizes, key=_nulls_last_sort_key):
            fold_sizes[group] = [
                len(range((fold - offset) % num_folds, sizes[group], num_folds))
                for fold in range(num_folds)
            ]
            offset += sizes[group]
        return fold_sizes

    return rows.withColumn(
        "fold",
        _assign_split_index(
            rows, [label], shuffle_key(id_col, "folds", seed), get_fold_sizes
        )
        + 1,
    )


def sample_with_required(
    rows: DataFrame,
    required: DataFrame,
    size: int,
    by: Sequence[str] = (),
    id_col: str = "row_id",
    seed: int = SEED,
) -> DataFrame:
    """Return all rows listed in ``required``, plus a random sample to fill each group up to ``size`` rows."""
    required_ids = store(
        required.select(id_col).distinct().withColumn("required", F.lit(True))
    )
    flagged = rows.join(required_ids.for_join(), id_col, "left").fillna(
        {"required": False}
    )

    def get_sample_sizes(sizes: GroupSizes) -> dict[GroupKey, list[int]]:
        return {
            group: [
                count if group[-1] else max(size - sizes.get((*group[:-1], True), 0), 0)
            ]
            for group, count in sizes.items()
        }

    return flagged.filter(
        _assign_split_index(
            flagged,
            [*by, "required"],
            shuffle_key(id_col, "fill", seed),
            get_sample_sizes,
        )
        == 0
    )


def allocate_proportional_quotas(
    sizes: GroupSizes, sample_size: int
) -> dict[GroupKey, int]:
    """Allocate ``sample_size`` across groups in proportion to ``sizes``, using the largest remainder method."""
    total = sum(sizes.values())
    quotas = {group: sample_size * size // total for group, size in sizes.items()}
    by_remainder = sorted(
        sizes,
        key=lambda group: (
            -(sample_size * sizes[group] % total),
            _nulls_last_sort_key(group),
        ),
    )
    for group in by_remainder[: sample_size - sum(quotas.values())]:
        quotas[group] += 1
    return quotas


def _nulls_last_sort_key(group: GroupKey) -> list:
    return [(value is None, value) for value in group]


def _assign_split_index(
    rows: DataFrame,
    strata: Sequence[str],
    hash_key: Column,
    get_split_sizes: Callable[[GroupSizes], Mapping[GroupKey, Sequence[int]]],
) -> Column:
    """Return each row's zero-based split index. ``get_split_sizes`` sizes each stratum's leading splits."""
    order_stats = OrderStatistics(rows, strata, hash_key)
    boundary_ranks = {
        group: [
            rank for rank in accumulate(split_sizes) if rank < order_stats.sizes[group]
        ]
        for group, split_sizes in get_split_sizes(order_stats.sizes).items()
    }
    split_index = F.when(F.lit(False), 0)
    for group, cutoffs in order_stats.at(boundary_ranks).items():
        in_group = F.lit(True)
        for name, value in zip(strata, group, strict=True):
            in_group &= F.col(name).eqNullSafe(value)
        for index, cutoff in reversed(list(enumerate(cutoffs, start=1))):
            split_index = split_index.when(in_group & (hash_key >= cutoff), index)
    return split_index.otherwise(0)
