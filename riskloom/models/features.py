"""Model features and their storage schema."""

from collections.abc import Iterable, Sequence
from dataclasses import astuple, dataclass, fields

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from riskloom.functions.expressions import sql_double
from riskloom.runtime import collect_bounded, create_small_dataframe
from riskloom.sources import files
from riskloom.sources.tables import write_table

NUMERIC = "numeric"
CATEGORICAL = "categorical"
INTERCEPT = "intercept"

# A model holds all its features in memory. A ``FeatureTable`` has no such limit.
MAX_FEATURES = 100_000

FEATURE_SCHEMA = (
    "feature_id bigint, feature string, kind string, input_column string, category string, "
    "center double, spread double, if_missing double, median double, level_rows bigint, coefficient double"
)


@dataclass(frozen=True)
class Feature:
    """A numeric feature, ``(input - center) / spread``, or a one-hot indicator for ``category``.

    ``if_missing`` is its value when the input is null, NaN or an empty string. ``median`` and
    ``level_rows`` are training set statistics, and ``coefficient`` is set in a logistic model.
    """

    feature_id: int
    feature: str
    kind: str
    input_column: str = ""
    category: str = ""
    center: float = 0.0
    spread: float = 1.0
    if_missing: float = 0.0
    median: float | None = None
    level_rows: int | None = None
    coefficient: float = 0.0


def collect_features(features_df: DataFrame) -> list[Feature]:
    """Collect a feature table to the driver, in feature vector order."""
    columns = [
        field.name for field in fields(Feature) if field.name in features_df.columns
    ]
    features = [
        Feature(**record)
        for record in collect_bounded(
            features_df.select(*columns), MAX_FEATURES, "model features"
        )
    ]
    return sorted(features, key=lambda feature: feature.feature_id)


def features_to_df(spark: SparkSession, features: Iterable[Feature]) -> DataFrame:
    return create_small_dataframe(
        spark, map(astuple, features), FEATURE_SCHEMA
    ).coalesce(1)


def write_features(rows: DataFrame, path: str) -> None:
    write_table(rows, path, "features")


def read_features(spark: SparkSession, path: str) -> DataFrame:
    files.require_committed(spark, [f"{path}/features"])
    return spark.read.schema(FEATURE_SCHEMA).parquet(f"{path}/features")


def require_inputs(rows: DataFrame, features: Iterable[Feature]) -> None:
    if missing_columns := sorted(
        {feature.input_column for feature in features} - set(rows.columns)
    ):
        raise ValueError(
            f"The model reads columns that the table lacks: {', '.join(missing_columns)}"
        )


def number_in(column: str) -> str:
    """Return SQL that casts an input column to double, yielding null for missing or invalid values."""
    return f"nanvl(try_cast(`{column}` AS double), NULL)"


def categorical_value(rows: DataFrame, column: str) -> Column:
    """Cast a categorical input to string, yielding null for missing values."""
    value_sql = (
        number_in(column)
        if isinstance(rows.schema[column].dataType, DoubleType)
        else f"`{column}`"
    )
    return F.expr(f"nullif(string({value_sql}), '')")


def scaled(feature: Feature) -> str:
    """Return SQL for the standardised value of a numeric feature, falling back to ``if_missing``."""
    center, spread, fill_value = map(
        sql_double, (feature.center, feature.spread, feature.if_missing)
    )
    return f"coalesce(({number_in(feature.input_column)} - {center}) / {spread}, {fill_value})"


def scaled_array(features: Sequence[Feature]) -> Column:
    return F.expr(f"cast(array({', '.join(map(scaled, features))}) AS array<double>)")
