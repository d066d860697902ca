"""Helpers to locate and read input tables, and to write Parquet and JSON tables."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from riskloom.runtime import create_small_dataframe
from riskloom.sources import files
from riskloom.sources.csv_tables import read_external_csv, with_file_position
from riskloom.sources.schemas import INPUT_TABLES

_ROW_GROUP_THRESHOLD = 16
_MIN_REPARTITION_BYTES = 2**20


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the input table ``<folder>/<name>.parquet`` with its declared schema."""
    return _read_parquet(spark, f"{folder}/{name}.parquet", INPUT_TABLES[name])


def repartition_if_unsplittable(
    df: DataFrame, partition_key: str = "row_id"
) -> DataFrame:
    """Repartition a Parquet table with few row groups across all cores before expensive per-row work.

    Each row group is read by a single task, which would otherwise limit parallelism. Tables that
    are very small or already have enough row groups are not shuffled.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    min_row_groups = min(parallelism // 2, _ROW_GROUP_THRESHOLD)
    footers = files.read_parquet_footers(df, min_row_groups)
    if (
        sum(footer.row_groups for footer in footers) < min_row_groups
        and sum(footer.bytes for footer in footers) > _MIN_REPARTITION_BYTES
    ):
        return df.repartition(parallelism, partition_key)
    return df


def read_raw_inputs(
    spark: SparkSession,
    folder: str,
    table_names: Sequence[str],
    file_names: Mapping[str, str] | None = None,
    multi_line: bool = False,
) -> list[DataFrame]:
    """Locate the input tables with ``find_raw_inputs`` and read each with ``read_raw``."""
    paths = find_raw_inputs(spark, folder, table_names, file_names)
    return [read_raw(spark, path, name, multi_line) for name, path in paths.items()]


def find_raw_inputs(
    spark: SparkSession,
    folder: str,
    table_names: Sequence[str],
    file_names: Mapping[str, str] | None = None,
) -> dict[str, str]:
    """Resolve each table to ``<name>.parquet`` or ``<name>.csv``, unless overridden in ``file_names``.

    Raises ``FileNotFoundError`` listing all missing inputs.
    """
    paths = {}
    for name in table_names:
        candidates = (
            [file_names[name]]
            if name in (file_names or {})
            else [f"{name}.parquet", f"{name}.csv"]
        )
        paths[name] = next(
            (
                f"{folder}/{file}"
                for file in candidates
                if files.exists(spark, f"{folder}/{file}")
            ),
            None,
        )
    if missing := [name for name, path in paths.items() if path is None]:
        raise FileNotFoundError(f"{folder} lacks the raw inputs {', '.join(missing)}")
    return paths


def read_raw(
    spark: SparkSession, path: str, name: str, multi_line: bool = False
) -> DataFrame:
    """Read a raw input with its declared columns first, then any extras. Generate ``row_id`` if a CSV lacks it."""
    schema = INPUT_TABLES[name]
    if path.endswith(".parquet"):
        extra_fields = [
            field
            for field in spark.read.parquet(path).schema
            if field.name.lower() not in schema.names
        ]
        return _read_parquet(spark, path, StructType([*schema, *extra_fields]))
    df = read_external_csv(spark, path, schema, ["row_id"], multi_line)
    return (
        with_file_position(df, "row_id")
        if "row_id" in schema.names and "row_id" not in df.columns
        else df
    )


def read_partitions(
    spark: SparkSession, schema: StructType, base_path: str, paths: Sequence[str]
) -> DataFrame:
    """Read the given partitions of a Parquet table, returning an empty DataFrame if ``paths`` is empty."""
    if not paths:
        return create_small_dataframe(spark, [], schema).limit(0)
    return (
        spark.read.schema(schema)
        .option("basePath", base_path)
        .parquet(*paths)
        .select(*schema.names)
    )


def _read_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read Parquet with an explicit schema, failing on missing columns that Spark would otherwise fill with nulls."""
    df = spark.read.schema(schema).parquet(path)
    for footer in files.read_parquet_footers(df, 1):
        if missing := [
            name
            for name in schema.names
            if name not in footer.columns and f"/{name}=" not in footer.path
        ]:
            raise ValueError(f"{path} lacks the columns {', '.join(missing)}")
    return df


def write_table(
    rows: DataFrame, folder: str, name: str, compression: str | None = None
) -> DataFrame:
    """Overwrite the Parquet table ``<folder>/<name>`` with ``rows`` and return the written table."""
    path = f"{folder}/{name}"
    rows.write.parquet(path, mode="overwrite", compression=compression)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_json_table(rows: DataFrame, folder: str, name: str) -> DataFrame:
    """Like ``write_table``, but write JSON Lines and preserve null fields."""
    path = f"{folder}/{name}"
    rows.write.json(path, mode="overwrite", ignoreNullFields=False)
    return rows.sparkSession.read.json(path, schema=rows.schema, mode="FAILFAST")
