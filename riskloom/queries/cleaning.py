"""Cleaning and data quality queries for the raw inputs."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.datasets import CARDS, PURCHASES
from riskloom.operators.cleaning import (
    replace_nan_with_null,
    parse_purchases,
    quality_findings,
    find_duplicate_groups,
)
from riskloom.operators.profiling import count_missing_values
from riskloom.operators.stacking import union_with_label
from riskloom.plans.preparation import RAW_INPUTS
from riskloom.queries import inputs
from riskloom.runtime import get_output_path
from riskloom.sources.ingest import infer_column_types
from riskloom.sources.tables import read_table, repartition_if_unsplittable, write_table


def clean_purchases(spark: SparkSession, folder: str) -> DataFrame:
    """Return deduplicated purchases with parsed timestamps, normalised text and time features."""
    return inputs.load_cleaned_purchases(spark, folder)


def repeated_row_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Find groups of duplicate rows. Cleaning deduplicates purchases but not card payments."""
    normalised = {
        PURCHASES.name: parse_purchases(inputs.load_purchases(spark, folder)),
        CARDS.name: replace_nan_with_null(inputs.load_card_payments(spark, folder)),
    }
    return union_with_label(
        {name: find_duplicate_groups(rows) for name, rows in normalised.items()},
        "dataset",
    )


def missing_value_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Report the shape and per-column missing values of the three raw inputs."""
    profiles = {
        name: count_missing_values(read_table(spark, folder, name).drop("row_id"))
        for name in RAW_INPUTS
    }
    return union_with_label(profiles, "table_name")


def purchase_quality_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Return all data quality issues in the raw purchases, and write the full flagged rows for review."""
    findings = quality_findings(inputs.load_purchases(spark, folder))
    review_table = write_table(
        findings, get_output_path(spark, "purchase_quality_findings"), "review"
    )
    return review_table.select("row_id", "finding", "bad_text", "kept_row_id")


def infer_csv_column_types(spark: SparkSession, folder: str) -> DataFrame:
    """Infer the column types of each raw file, to help detect schema drift in the exports."""
    return infer_column_types(
        repartition_if_unsplittable(
            read_table(spark, folder, "purchase_csv_lines"), "line_id"
        )
    )
