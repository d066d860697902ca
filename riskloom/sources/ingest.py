"""Ingestion of raw CSV files that may have inconsistent headers and malformed records."""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from riskloom.functions.csv_fields import (
    is_bigint,
    is_decimal,
    null_words_to_null,
    parse_field,
    raw_fields,
    split_fields,
    unquote,
)
from riskloom.functions.expressions import evaluate_once
from riskloom.operators.joins import lookup_join
from riskloom.runtime import (
    CheckpointedFrame,
    checkpoint,
    collect_bounded,
    run_concurrently,
    store,
)
from riskloom.sources import files
from riskloom.sources.csv_tables import number_by_split
from riskloom.sources.schemas import SHOP_PURCHASES, drop_fields
from riskloom.sources.tables import write_table

PURCHASE_RECORD_SCHEMA = drop_fields(SHOP_PURCHASES, "row_id")
MAX_COLUMNS = 10_000
# Column metadata key that holds an extra column's original CSV header name.
HEADER = "header"


def ingest_csv_folder(
    spark: SparkSession,
    folder: str,
    output_dir: str,
    schema: StructType = PURCHASE_RECORD_SCHEMA,
) -> DataFrame:
    """Ingest the CSV files in ``folder`` into ``<output_dir>/accepted`` and quarantine invalid lines.

    Columns are matched by each file's header; unknown columns are ignored and missing columns are null.
    Rejected lines are written to ``<output_dir>/quarantine`` with their file name and reason: ``bad_shape``
    for malformed quoting or a wrong field count, ``bad_number`` for a value invalid for its column type.
    Returns one row per record with its file name and status; all other columns are null for rejected records.
    """
    records_df = checkpoint(
        _cast_records(
            _get_data_records(*_read_lines(spark, folder), schema.names), schema
        )
    )
    accepted_df = records_df.filter("status = 'ok'").select("file_name", *schema.names)
    rejected_df = _get_rejected_records(records_df)
    accepted_df, rejected_df = run_concurrently(
        spark,
        [
            lambda: write_table(accepted_df, output_dir, "accepted"),
            lambda: write_table(rejected_df, output_dir, "quarantine"),
        ],
    )
    return accepted_df.selectExpr(
        "file_name", "'ok' AS status", *schema.names
    ).unionByName(
        rejected_df.selectExpr("file_name", "reason AS status"),
        allowMissingColumns=True,
    )


def numbered_records(
    spark: SparkSession,
    folder: str,
    schema: StructType = PURCHASE_RECORD_SCHEMA,
    reserved: Sequence[str] = (),
) -> tuple[DataFrame, DataFrame]:
    """Return the accepted and rejected records, validated as in ``ingest_csv_folder``.

    Accepted records include a ``row_id`` and any extra columns. IDs start at 1 and are ordered by file name
    and position in the file, regardless of listing order or input splits. Extra columns are those not in
    ``schema`` or ``reserved``; they remain strings and are null for files that lack them.
    """
    lines_df, headers = _read_lines(spark, folder)
    extra_columns = _map_extra_columns(headers, ["row_id", *schema.names, *reserved])
    extended_schema = StructType(
        [
            *schema,
            *(StructField(f"_{i}", StringType()) for i in range(len(extra_columns))),
        ]
    )
    records_df = checkpoint(
        _cast_records(
            _get_data_records(lines_df, headers, [*schema.names, *extra_columns]),
            extended_schema,
            ["_split", "place"],
        )
    )
    position_in_split = (
        F.row_number()
        .over(Window.partitionBy("_split").orderBy("place"))
        .alias("_place")
    )
    accepted_df = checkpoint(
        records_df.filter("status = 'ok'").select(
            "_split", position_in_split, *extended_schema.names
        )
    )
    extra_exprs = [
        F.col(f"_{i}").alias(name, metadata={HEADER: header})
        for i, (header, name) in enumerate(extra_columns.items())
    ]
    return number_by_split(accepted_df, "row_id").select(
        "row_id", *schema.names, *extra_exprs
    ), _get_rejected_records(records_df)


def infer_column_types(lines_df: DataFrame) -> DataFrame:
    """Infer each file's column types from all of its records.

    ``lines_df`` has file_name, line_no (1-based) and line_text. Malformed lines and repeated headers are
    ignored. A column is bigint only if no value is missing or has a fractional part, which reveals
    schema drift when an exporter starts writing IDs or addresses as decimals.
    """
    headers = store(
        lines_df.filter("line_no = 1").select(
            "file_name",
            F.col("line_text").alias("header"),
            split_fields(F.col("line_text")).alias("names"),
        )
    )
    data_lines_df = lines_df.filter("line_no > 1 AND line_text != ''").select(
        "file_name", "line_text"
    )
    records_df = lookup_join(data_lines_df, headers, ["file_name"], "inner").filter(
        "line_text != header"
    )
    fields_df = records_df.withColumn("fields", raw_fields(F.col("line_text"))).select(
        "file_name",
        F.posexplode(
            F.expr("if(array_size(fields) = array_size(names), fields, NULL)")
        ),
    )
    fields_df = fields_df.withColumn("col", unquote(F.col("col")))
    value = null_words_to_null(F.col("col"))
    column_stats_df = fields_df.groupBy("file_name", "pos").agg(
        F.count("*").alias("records"),
        F.count_if(value.isNull()).alias("missing"),
        F.every(value.isNull() | is_decimal(value)).alias("numeric"),
        F.every(is_bigint(F.col("col"))).alias("whole"),
    )
    columns_df = headers.frame.select("file_name", F.posexplode("names"))
    return columns_df.join(column_stats_df, ["file_name", "pos"], "left").selectExpr(
        "file_name",
        "pos + 1 AS column_position",
        "col AS column_name",
        "CASE WHEN numeric AND whole THEN 'bigint' WHEN numeric THEN 'double' ELSE 'string' END AS inferred_type",
        "coalesce(records, 0) AS records",
        "coalesce(missing, 0) AS missing",
    )


def _read_lines(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, CheckpointedFrame]:
    """Return all lines, along with each file's header position and column ``names``.

    Large files are split across tasks. A file may also consist of several parts, each with its own
    header, in ``file_name=<name>/part=<number>`` partition directories.
    """
    if not files.exists(spark, folder):
        raise FileNotFoundError(f"The folder of raw CSV files does not exist: {folder}")
    text_df = spark.read.text(folder)
    file_name_sql = "_metadata.file_name"
    if "file_name" in text_df.columns:
        text_df = spark.read.schema("value string, file_name string").text(folder)
        file_name_sql = "file_name"
    part_sql = "part" if "part" in text_df.columns else "0 AS part"
    split_sql = f"{file_name_sql}, {part_sql}, unhex(md5(_metadata.file_path)) AS file, _metadata.file_block_start AS start"
    lines_df = checkpoint(
        text_df.selectExpr(
            f"struct({split_sql}) AS _split",
            "monotonically_increasing_id() AS place",
            "value AS line_text",
        )
    ).select("*", "_split.file_name", "_split.file")
    headers_df = (
        lines_df.filter("_split.start = 0")
        .groupBy("file")
        .agg(F.min(F.struct("place", "line_text")).alias("line"))
    )
    column_names = split_fields(F.col("line.line_text")).alias("names")
    return lines_df, store(
        headers_df.select("file", F.col("line.place").alias("header"), column_names)
    )


def _get_data_records(
    lines_df: DataFrame, headers: CheckpointedFrame, columns: Sequence[str]
) -> DataFrame:
    """Return the non-empty data lines, with their header's field count and the indices of ``columns`` in it."""
    column_indices = F.array(
        *(F.array_position("names", column).cast("int") - 1 for column in columns)
    )
    layouts = store(
        headers.frame.select(
            "file",
            "header",
            F.expr("array_size(names) width"),
            column_indices.alias("places"),
        )
    )
    return lookup_join(
        lines_df.filter("line_text != ''"), layouts, ["file"], "inner"
    ).filter("place != header")


def _map_extra_columns(
    headers: CheckpointedFrame, known_columns: Sequence[str]
) -> dict[str, str]:
    """Map unknown headers to column names, replacing dots and backticks and avoiding case-insensitive collisions."""
    distinct_headers = collect_bounded(
        headers.frame.selectExpr("explode(names) AS name").distinct(),
        MAX_COLUMNS,
        "columns",
    )
    column_mapping = {}
    used_names = {"", *(name.lower() for name in known_columns)}
    for header in sorted(
        {record["name"] for record in distinct_headers} - set(known_columns)
    ):
        name = re.sub("[.`]", "_", header)
        while name.lower() in used_names:
            name += "_"
        column_mapping[header] = name
        used_names.add(name.lower())
    return column_mapping


def _get_rejected_records(records_df: DataFrame) -> DataFrame:
    return records_df.filter("status != 'ok'").selectExpr(
        "file_name", "line_text", "status AS reason"
    )


def _cast_records(
    records_df: DataFrame, schema: StructType, passthrough_columns: Sequence[str] = ()
) -> DataFrame:
    """Parse each record into the types in ``schema`` and add its validation status."""
    passthrough_columns = ["file_name", "line_text", *passthrough_columns]
    tokenized_df = records_df.select(
        *passthrough_columns,
        "width",
        "places",
        raw_fields(F.col("line_text")).alias("fields"),
    )
    field_exprs = [
        unquote(F.expr(f"get(fields, places[{index}])")).alias(name)
        for index, name in enumerate(schema.names)
    ]
    fields_df = tokenized_df.select(
        *passthrough_columns,
        F.expr("array_size(fields) = width AS well_formed"),
        evaluate_once(*field_exprs),
    )
    fields_df = fields_df.withColumns(
        {name: null_words_to_null(F.col(name)) for name in schema.names}
    )
    parsed_values = {
        field.name: parse_field(F.col(field.name), field.dataType) for field in schema
    }
    parse_failures = F.array(
        *(
            F.col(name).isNotNull() & value.isNull()
            for name, value in parsed_values.items()
        )
    )
    parse_status = F.when(
        F.array_contains(parse_failures, True), "bad_number"
    ).otherwise("ok")
    status = F.when(F.col("well_formed"), parse_status).otherwise("bad_shape")
    return fields_df.withColumns({"status": status, **parsed_values}).drop(
        "well_formed"
    )
