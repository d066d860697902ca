"""Path inspection and JSON document I/O for any Hadoop-compatible file system."""

import json
from collections.abc import Iterable
from contextlib import closing
from itertools import islice
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

COMMIT_MARKER = "_SUCCESS"


def _resolve(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def list_partition_values(spark: SparkSession, path: str, column: str) -> list[str]:
    """Return the values of the ``<column>=<value>`` partitions under ``path``, or an empty list if it is missing."""
    fs, hadoop_path = _resolve(spark, path)
    names = (
        [status.getPath().getName() for status in fs.listStatus(hadoop_path)]
        if fs.exists(hadoop_path)
        else []
    )
    return [
        name.removeprefix(f"{column}=")
        for name in names
        if name.startswith(f"{column}=")
    ]


class ParquetFooter(NamedTuple):
    path: str
    columns: list[str]
    row_groups: int
    bytes: int


def read_parquet_footers(df: DataFrame, max_files: int) -> list[ParquetFooter]:
    """Read the footers of up to ``max_files`` files of a Parquet table without running a Spark job."""
    jvm = df.sparkSession._jvm
    hadoop_conf = df.sparkSession._jsc.hadoopConfiguration()
    parquet = jvm.org.apache.parquet.hadoop
    footers = []
    for path in islice(df._jdf.inputFiles(), max_files):
        input_file = parquet.util.HadoopInputFile.fromPath(
            jvm.org.apache.hadoop.fs.Path(unquote(path)), hadoop_conf
        )
        with closing(parquet.ParquetFileReader.open(input_file)) as reader:
            fields = reader.getFileMetaData().getSchema().getFields()
            columns = [field.getName().lower() for field in fields]
            footers.append(
                ParquetFooter(
                    path, columns, len(reader.getRowGroups()), input_file.getLength()
                )
            )
    return footers


def is_committed(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` contains the commit marker of a completed Spark write."""
    return exists(spark, f"{path}/{COMMIT_MARKER}")


def require_committed(spark: SparkSession, paths: Iterable[str]) -> None:
    """Raise ``FileNotFoundError`` if any tables are missing or partially written, listing all of them."""
    errors = [
        f"{path} ({'half-written' if exists(spark, path) else 'missing'})"
        for path in paths
        if not is_committed(spark, path)
    ]
    if errors:
        raise FileNotFoundError("Cannot read " + ", ".join(errors))


def write_json_document(spark: SparkSession, path: str, content: dict) -> None:
    """Write a small report as a single indented JSON file, preserving nulls."""
    fs, hadoop_path = _resolve(spark, path)
    with closing(fs.create(hadoop_path, True)) as stream:
        stream.write(
            bytearray(json.dumps(content, indent=2, ensure_ascii=False) + "\n", "utf-8")
        )


def read_json_document(spark: SparkSession, path: str) -> dict | None:
    """Read a file written by ``write_json_document``, returning None if it is missing or truncated."""
    fs, hadoop_path = _resolve(spark, path)
    if not fs.exists(hadoop_path):
        return None
    with closing(fs.open(hadoop_path)) as stream:
        content = stream.readAllBytes()
    try:
        return json.loads(content)
    except ValueError:
        return None
