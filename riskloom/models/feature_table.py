"""Fit a feature encoding: standardised numeric features first, then one-hot encoded categorical features."""

import math
from collections.abc import Sequence
from dataclasses import replace
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.expressions import array_literal
from riskloom.models.encoder import Encoder
from riskloom.models.features import (
    CATEGORICAL,
    NUMERIC,
    Feature,
    collect_features,
    features_to_df,
    categorical_value,
    number_in,
    read_features,
    require_inputs,
    scaled_array,
    write_features,
)
from riskloom.operators.joins import lookup_join
from riskloom.operators.ordered import OrderedGroups, running_row_number
from riskloom.operators.quantiles import OrderStatistics
from riskloom.runtime import collect_bounded, run_concurrently, store


class FeatureTable:
    """A fitted feature encoding. Categorical ``levels`` stay in a DataFrame, so their cardinality is unbounded."""

    def __init__(
        self, spark: SparkSession, numeric: Sequence[Feature], levels: DataFrame | None
    ):
        self._spark = spark
        self._numeric = list(numeric)
        self._levels = levels

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "FeatureTable":
        features_df = read_features(spark, path)
        numeric, levels = (
            features_df.filter(F.col("kind") == kind) for kind in (NUMERIC, CATEGORICAL)
        )
        return cls(spark, collect_features(numeric), levels)

    def save(self, path: str) -> None:
        write_features(self._rows(), path)

    def encoder(self) -> Encoder:
        """Collect the features into the in-memory ``Encoder`` that models require."""
        return Encoder(
            self._numeric
            + ([] if self._levels is None else collect_features(self._levels))
        )

    def describe(self) -> DataFrame:
        """Return the fitted statistics for each feature."""
        return self._rows().selectExpr(
            "int(feature_id) AS feature_index",
            "feature",
            "median",
            f"if(kind = '{NUMERIC}', center, NULL) AS center",
            f"if(kind = '{NUMERIC}', spread, NULL) AS spread",
            "level_rows",
            f"if(kind = '{NUMERIC}', NULL, if_missing = 1) AS is_mode",
        )

    def impute(self, rows: DataFrame) -> DataFrame:
        """Fill missing inputs with the training medians and modes, and count them in ``filled``."""
        require_inputs(rows, self._numeric + self._modes)
        inputs = {
            feat.input_column: (F.expr(number_in(feat.input_column)), feat.median)
            for feat in self._numeric
        }
        inputs |= {
            mode.input_column: (
                categorical_value(rows, mode.input_column),
                mode.category,
            )
            for mode in self._modes
        }
        imputed = {
            column: F.coalesce(value, F.lit(fill_value))
            for column, (value, fill_value) in inputs.items()
        }
        return rows.withColumns(
            imputed
            | {
                "filled": sum(
                    value.isNull().cast("int") for value, _ in inputs.values()
                )
            }
        )

    def encode(
        self, rows: DataFrame, keep_columns: Sequence[str] = ("row_id",)
    ) -> DataFrame:
        """Return feature vectors in long format: every numeric feature, plus the non-zero one-hot features."""
        require_inputs(rows, self._numeric + self._modes)
        names = array_literal((feature.feature for feature in self._numeric), "string")
        numeric_df = rows.select(
            *keep_columns,
            F.posexplode(scaled_array(self._numeric)).alias("feature_index", "value"),
        )
        numeric_df = numeric_df.select(
            *keep_columns,
            "feature_index",
            F.get(names, "feature_index").alias("feature"),
            "value",
        )
        if not self._modes:
            return numeric_df

        join_keys = ["input_column", "category"]
        unpivoted_df = self.impute(rows).unpivot(
            list(keep_columns), [mode.input_column for mode in self._modes], *join_keys
        )
        level_lookup = store(
            self._levels.selectExpr(
                *join_keys, "int(feature_id) AS feature_index", "feature", "1D AS value"
            )
        )
        return numeric_df.unionByName(
            lookup_join(unpivoted_df, level_lookup, join_keys, "inner").drop(*join_keys)
        )

    @cached_property
    def _modes(self) -> list[Feature]:
        """The most frequent level of each categorical column."""
        return (
            []
            if self._levels is None
            else collect_features(self._levels.filter("if_missing = 1"))
        )

    def _rows(self) -> DataFrame:
        numeric_df = features_to_df(self._spark, self._numeric)
        return (
            numeric_df if self._levels is None else numeric_df.unionByName(self._levels)
        )


def learn_features(
    rows: DataFrame,
    numeric: Sequence[str],
    categorical: Sequence[str],
    medians: bool = True,
) -> FeatureTable:
    """Fit an encoding on the training rows, scanning them several times.

    Missing values are imputed with the exact median in numeric columns and the mode in categorical ones.
    Numeric columns are scaled by their population standard deviation, or by 1 if they are constant. When
    inputs are known to be complete, ``medians=False`` saves two passes and imputes with the mean.
    """
    inputs_sql = ", ".join(map(number_in, numeric))
    numbers = rows.selectExpr(
        f"posexplode(cast(array({inputs_sql}) AS array<double>)) AS (place, value)"
    )
    moments, column_medians, levels = run_concurrently(
        rows.sparkSession,
        [
            partial(_compute_moments, numbers, len(numeric)),
            lambda: _compute_medians(numbers) if medians else {},
            lambda: (
                _level_features(rows, categorical, len(numeric))
                if categorical
                else None
            ),
        ],
    )
    numeric_features = [
        _numeric_feature(i, name, moments.get(i), column_medians.get(i))
        for i, name in enumerate(numeric)
    ]
    return FeatureTable(rows.sparkSession, numeric_features, levels)


def _compute_moments(numbers: DataFrame, columns: int) -> dict[int, dict]:
    moments = numbers.groupBy("place").agg(
        F.expr("avg(int(value IS NULL)) AS gap_share"),
        F.avg("value").alias("mean"),
        F.var_pop("value").alias("variance"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    )
    return {
        record["place"]: record
        for record in collect_bounded(moments, columns, "columns")
    }


def _compute_medians(numbers: DataFrame) -> dict[int, float]:
    quantiles = OrderStatistics(numbers, ["place"], F.col("value")).quantiles([0.5])
    return {column_index: median for (column_index,), (median,) in quantiles.items()}


def _numeric_feature(
    feature_id: int, column: str, stats: dict | None, median: float | None
) -> Feature:
    """Build a numeric feature, deriving its post-imputation scaling from the moments of the non-null values."""
    if stats is None or stats["mean"] is None:
        raise ValueError(f"The training rows have no value for {column}")
    feature = Feature(
        feature_id, f"{NUMERIC}__{column}", NUMERIC, column, median=median
    )
    if stats["low"] == stats["high"]:
        return replace(feature, center=stats["low"])
    null_rate = stats["gap_share"]
    shift = 0.0 if median is None else median - stats["mean"]
    center = stats["mean"] + null_rate * shift
    spread = (
        math.sqrt((1 - null_rate) * (stats["variance"] + null_rate * shift * shift))
        or 1.0
    )
    return replace(
        feature,
        center=center,
        spread=spread,
        if_missing=(1 - null_rate) * shift / spread,
    )


def _level_features(
    rows: DataFrame, columns: Sequence[str], first_id: int
) -> DataFrame:
    """Build one feature per level, ordered by column and then code point. Ties for the mode go to the first level."""
    unpivoted_df = rows.select(
        F.posexplode(
            F.array(*(categorical_value(rows, column) for column in columns))
        ).alias("place", "level")
    )
    counts = OrderedGroups(
        unpivoted_df.dropna().groupBy("place", "level").count(), [], ["place", "level"]
    )
    modes = counts.stored.frame.groupBy("place").agg(
        F.expr("min_by(level, struct(-count, level)) AS mode")
    )
    return (
        counts.with_columns(number=running_row_number())
        .join(F.broadcast(modes), "place")
        .withColumn("input_column", F.get(array_literal(columns, "string"), "place"))
        .selectExpr(
            f"number + {first_id - 1} AS feature_id",
            f"concat('{CATEGORICAL}__', input_column, '_', level) AS feature",
            f"'{CATEGORICAL}' AS kind",
            "input_column",
            "level AS category",
            "0D AS center",
            "1D AS spread",
            "double(level = mode) AS if_missing",
            "double(NULL) AS median",
            "count AS level_rows",
            "0D AS coefficient",
        )
    )
