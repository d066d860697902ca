"""Convert processed tables into weighted feature vectors for MLlib training."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.datasets import Dataset
from riskloom.functions.expressions import evaluate_once
from riskloom.models.encoder import Encoder
from riskloom.models.feature_table import learn_features
from riskloom.operators.cleaning import drop_incomplete
from riskloom.operators.profiling import class_sizes
from riskloom.runtime import checkpoint, run_concurrently

MAX_PARTITION_ROWS = 2_000_000

# Saves MLlib a pass to count the classes.
_BINARY_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": 2}}


def training_set(
    rows: DataFrame, dataset: Dataset, keep_columns: Sequence[str] = ()
) -> DataFrame:
    """Return the labelled rows with no missing inputs. Empty strings count as missing."""
    required_columns = [*dataset.inputs, "class"]
    return drop_incomplete(rows, required_columns).select(
        "row_id", *required_columns, *keep_columns
    )


def with_all_columns(
    dataset: Dataset, rows: DataFrame, label: str = "class"
) -> tuple[Dataset, DataFrame]:
    """Use every column except ``row_id`` and the label as a numeric input, returning the dataset and cast rows.

    A missing label raises immediately, and a non-numeric value raises on evaluation. Both errors name the column.
    """
    if label not in rows.columns:
        raise ValueError(f"The table lacks the label column {label}")

    def cast_to_double(name: str) -> Column:
        value = F.col(f"`{name}`")
        cast_error = F.raise_error(
            F.concat(F.lit(f"The column {name} is not numeric: "), value.cast("string"))
        )
        return F.coalesce(
            value.try_cast("double"), F.when(value.isNotNull(), cast_error)
        )

    inputs = tuple(name for name in rows.columns if name not in ("row_id", label))
    numeric_columns = [cast_to_double(name).alias(name) for name in inputs]
    # Block predicate pushdown: a filter on all these expressions would double the optimizer's work per column.
    typed_df = rows.select(
        "row_id",
        evaluate_once(
            *numeric_columns, cast_to_double(label).cast("int").alias("class")
        ),
    )
    return replace(dataset, numeric=inputs, categorical=()), typed_df


def balancing_weight(class_counts: Mapping[int, int]) -> Column:
    """Return row weights that give every class the same total weight and sum to the row count."""
    weight = F.when(F.lit(False), 0.0)
    for label, count in class_counts.items():
        weight = weight.when(
            F.col("class") == label,
            sum(class_counts.values()) / (len(class_counts) * count),
        )
    return weight


def with_balancing_weights(rows: DataFrame) -> DataFrame:
    """Add a class-balancing ``weight`` column. Counting the classes takes one pass over ``rows``."""
    return rows.withColumn("weight", balancing_weight(class_sizes(rows)))


@dataclass(frozen=True)
class TrainingData:
    """Checkpointed rows of ``label``, ``weight`` and ``features``, and the encoder that produced them."""

    encoder: Encoder
    vectors: DataFrame
    class_rows: Mapping[int, int]

    @property
    def rows(self) -> int:
        return sum(self.class_rows.values())


def prepare_training(
    rows: DataFrame, dataset: Dataset, medians: bool = True
) -> TrainingData:
    """Fit the encoding and class weights on checkpointed training rows, and apply them."""
    features, class_counts = run_concurrently(
        rows.sparkSession,
        [
            partial(
                learn_features, rows, dataset.numeric, dataset.categorical, medians
            ),
            partial(class_sizes, rows),
        ],
    )
    return encode_for_training(rows, features.encoder().rounded(), class_counts)


def encode_for_training(
    rows: DataFrame,
    encoder: Encoder,
    class_counts: Mapping[int, int],
    balanced: bool = True,
) -> TrainingData:
    """Encode ``rows`` as weighted feature vectors.

    MLlib's bootstrap sampling depends on partitioning and row order, so both are derived from the data
    alone. Sorting similar rows together also keeps tree statistics in the CPU cache.
    """
    sorted_df = rows.repartition(
        partitions_for(sum(class_counts.values())), "row_id"
    ).sortWithinPartitions(*encoder.categorical, "row_id")
    weighted_df = sorted_df.select(
        "*",
        F.col("class").cast("double").alias("label", metadata=_BINARY_LABEL_METADATA),
        (balancing_weight(class_counts) if balanced else F.lit(1.0)).alias("weight"),
    )
    return TrainingData(
        encoder,
        checkpoint(encoder.vectorize(weighted_df, ["label", "weight"])),
        class_counts,
    )


def partitions_for(rows: int) -> int:
    """Return the number of partitions to use for training.

    Each partition sends model-sized statistics in every iteration, so the partition count grows with the
    square root of the row count until partitions reach ``MAX_PARTITION_ROWS``.
    """
    return max(2, math.isqrt(rows // 5_000), math.ceil(rows / MAX_PARTITION_ROWS))
