"""Data profiling queries: fraud rates by segment and per-class distributions."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.datasets import CARDS, PURCHASES
from riskloom.operators import profiling
from riskloom.operators.stacking import union_with_label
from riskloom.queries import inputs
from riskloom.runtime import get_output_path
from riskloom.sources.tables import write_table

SEGMENT_DIMENSIONS = (
    "country",
    "source",
    "browser",
    "sex",
    "day_of_week",
    "hour_of_day",
    "purchase_day",
)
PERCENTILES = (1, 25, 50, 75, 99)

_SIGNUP_DELAY_COLUMN = "time_since_signup_hours"


def class_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the class distribution of both datasets."""
    dfs_by_dataset = {
        PURCHASES.name: inputs.load_cleaned_purchases(spark, folder),
        CARDS.name: inputs.load_card_payments(spark, folder),
    }
    return union_with_label(
        {
            name: profiling.compute_class_balance(df)
            for name, df in dfs_by_dataset.items()
        },
        "dataset",
    )


def top_fraud_countries(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten countries with the highest fraud rate."""
    return profiling.get_top_fraud_groups(
        inputs.load_enriched_purchases(spark, folder), "country"
    )


def fraud_rate_by_segment(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the fraud rate by country, source, browser, sex, day of week, hour and date."""
    return profiling.compute_fraud_rate_by_segment(
        inputs.load_enriched_purchases(spark, folder), SEGMENT_DIMENSIONS
    )


def signup_delay_median(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the exact median time from signup to purchase for each class."""
    return profiling.compute_median_by_class(
        inputs.load_cleaned_purchases(spark, folder), _SIGNUP_DELAY_COLUMN
    ).withColumnRenamed("median", "median_hours")


def signup_delay_density(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a kernel density estimate of the time from signup to purchase for each class."""
    return profiling.estimate_density_by_class(
        inputs.load_cleaned_purchases(spark, folder), _SIGNUP_DELAY_COLUMN
    ).withColumnRenamed(_SIGNUP_DELAY_COLUMN, "hours")


def card_amount_box_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Return per-class box plot statistics for card payment amounts, and write the outliers to a table."""
    stats_df, outliers_df = profiling.compute_box_plot_stats(
        inputs.load_card_payments(spark, folder), "amount"
    )
    write_table(
        outliers_df, get_output_path(spark, "card_amount_box_stats"), "outliers"
    )
    return stats_df


def approx_class_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate per-class percentiles of the signup delay, purchase value and card amount."""
    measure_columns = [_SIGNUP_DELAY_COLUMN, "purchase_value"]
    purchase_quantiles_df = profiling.estimate_class_quantiles(
        inputs.load_cleaned_purchases(spark, folder), measure_columns, PERCENTILES
    )
    return purchase_quantiles_df.union(
        profiling.estimate_class_quantiles(
            inputs.load_card_payments(spark, folder), ["amount"], PERCENTILES
        )
    )


def approx_distinct_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct user, device and IP address counts per country, by month and overall."""
    return profiling.estimate_distinct_by_country(
        inputs.load_enriched_purchases(spark, folder)
    )
