"""Cleaning and data quality checks for raw purchases."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    FloatType,
    StringType,
    StructType,
    TimestampType,
)

from riskloom.functions.ip import is_ipv4
from riskloom.functions.text import normalize_label
from riskloom.functions.times import (
    hours_between,
    parse_utc_time,
    utc_day,
    utc_hour,
    weekday_name,
)
from riskloom.operators.joins import lookup_join
from riskloom.runtime import store
from riskloom.sources.schemas import drop_fields

TIME_COLUMNS = ("signup_time", "purchase_time")
LABEL_COLUMNS = ("source", "browser", "sex")


def clean_purchases(raw_df: DataFrame) -> DataFrame:
    """Parse timestamps, deduplicate purchases, normalize strings and add time features.

    Deduplication runs after timestamp parsing but before string normalization: the same instant in
    another time zone is a duplicate, while a source with different casing is not. Extra columns pass through.
    """
    return derive_features(deduplicate_rows(parse_purchases(raw_df)))


def parse_purchases(raw_df: DataFrame) -> DataFrame:
    """Parse timestamp strings and replace NaN with null. Unparseable timestamps become null."""
    string_columns = [
        name
        for name in TIME_COLUMNS
        if isinstance(raw_df.schema[name].dataType, StringType)
    ]
    return raw_df.withColumns(
        _nan_to_null_exprs(raw_df)
        | {name: parse_utc_time(F.col(name)) for name in string_columns}
    )


def derive_features(purchases_df: DataFrame) -> DataFrame:
    """Normalize the string columns of parsed purchases and add time features."""
    purchase_time = F.col("purchase_time")
    purchase_day = utc_day(purchase_time)
    return purchases_df.withColumns(
        {
            **{name: normalize_label(F.col(name)) for name in LABEL_COLUMNS},
            "device_id": F.lower("device_id"),
            "time_since_signup_hours": hours_between(
                F.col("signup_time"), purchase_time
            ),
            "hour_of_day": utc_hour(purchase_time),
            "day_of_week": weekday_name(purchase_day),
            "purchase_day": purchase_day,
        }
    )


def replace_nan_with_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every floating-point column."""
    return df.withColumns(_nan_to_null_exprs(df))


def _nan_to_null_exprs(df: DataFrame) -> dict[str, Column]:
    float_columns = [
        field.name
        for field in df.schema
        if isinstance(field.dataType, DoubleType | FloatType)
    ]
    return {name: F.expr(f"nanvl(`{name}`, NULL)") for name in float_columns}


def deduplicate_rows(df: DataFrame, id_column: str = "row_id") -> DataFrame:
    """Deduplicate rows that differ only in ``id_column``, keeping the smallest ID."""
    dedup_columns = [f"`{name}`" for name in df.columns if name != id_column]
    return (
        df.groupBy(*dedup_columns)
        .agg(F.min(id_column).alias(id_column))
        .select(*(f"`{name}`" for name in df.columns))
    )


def drop_incomplete(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a null, NaN or empty string in any of ``columns`` (default: all)."""
    columns = list(columns or df.columns)
    non_empty_filters = [
        f"`{name}` != ''"
        for name in columns
        if isinstance(df.schema[name].dataType, StringType)
    ]
    return df.dropna(subset=columns).filter(" AND ".join(non_empty_filters) or "true")


def find_duplicate_groups(df: DataFrame, label_column: str = "class") -> DataFrame:
    """Return one row per group of two or more rows that differ only in ``row_id``."""
    groups_df = df.groupBy(*(name for name in df.columns if name != "row_id")).agg(
        F.min("row_id").alias("first_row_id"),
        F.max("row_id").alias("last_row_id"),
        F.count("*").alias("copies"),
    )
    return groups_df.filter("copies > 1").select(
        "first_row_id", "last_row_id", "copies", label_column
    )


def fingerprint(parsed_schema: StructType) -> Column:
    """Build a SHA-256 hash that rows of this schema share if and only if ``deduplicate_rows`` would merge them."""
    field_exprs = []
    for field in drop_fields(parsed_schema, "row_id"):
        value = f"`{field.name}`"
        if isinstance(field.dataType, TimestampType):
            value = f"unix_micros({value})"
        elif isinstance(field.dataType, DoubleType):
            value = f"if({value} = 0, 0D, {value})"
        elif isinstance(field.dataType, StringType):
            value = f"concat(octet_length({value}), ':', {value})"
        field_exprs.append(f"coalesce(string({value}), '')")
    return F.expr(f"unhex(sha2(concat_ws(',', {', '.join(field_exprs)}), 256))")


def quality_findings(raw_df: DataFrame) -> DataFrame:
    """Report raw purchases that cleaning would drop, partly null out or pass through with a defect.

    Returns one row per purchase and finding, with the raw columns, the invalid string if there is
    one, and for duplicates the ``row_id`` of the retained row.
    """
    parsed_df = parse_purchases(raw_df.withColumn("raw", F.struct(*raw_df.columns)))
    checks = {
        "unreadable_signup_time": F.expr(
            "raw.signup_time IS NOT NULL AND signup_time IS NULL"
        ),
        "unreadable_purchase_time": F.expr(
            "raw.purchase_time IS NOT NULL AND purchase_time IS NULL"
        ),
        "purchase_before_signup": F.expr("purchase_time < signup_time"),
        "unreadable_address": ~is_ipv4(F.col("ip_address")),
        "missing_user": F.isnull("user_id"),
        "missing_label": F.isnull("class"),
    }
    failed_checks = F.concat_ws(
        ",", *(F.when(failed, finding) for finding, failed in checks.items())
    )
    row_hash = fingerprint(parsed_df.drop("raw").schema)
    checked = store(
        parsed_df.select(
            "raw.*", failed_checks.alias("_defects"), row_hash.alias("_content")
        )
    )
    duplicate_groups_df = (
        checked.frame.groupBy("_content")
        .agg(F.min("row_id").alias("_original"), F.count("*").alias("_copies"))
        .filter("_copies > 1")
    )
    findings_df = lookup_join(checked, duplicate_groups_df, ["_content"]).selectExpr(
        "*",
        "explode(split(concat_ws(',', _defects, if(row_id > _original, 'repeat', NULL)), ',')) AS finding",
    )
    return findings_df.filter("finding != ''").select(
        *raw_df.columns,
        "finding",
        F.expr(
            "CASE finding WHEN 'unreadable_signup_time' THEN signup_time "
            "WHEN 'unreadable_purchase_time' THEN purchase_time "
            "WHEN 'unreadable_address' THEN ip_address END AS bad_text"
        ),
        F.expr("if(finding = 'repeat', _original, NULL) AS kept_row_id"),
    )
