"""Loaders for the input tables and saved models shared across queries."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.datasets import DATASETS, PURCHASES, Dataset
from riskloom.models.encoder import Encoder
from riskloom.models.features import Feature, collect_features
from riskloom.models.forest import Forest
from riskloom.operators.cleaning import clean_purchases
from riskloom.operators.geolocation import enrich_purchases
from riskloom.operators.metrics import usable_scores
from riskloom.operators.stacking import union_with_label
from riskloom.runtime import map_concurrently
from riskloom.sources.tables import read_table, repartition_if_unsplittable


def load_purchases(spark: SparkSession, folder: str) -> DataFrame:
    return repartition_if_unsplittable(read_table(spark, folder, "shop_purchases"))


def load_cleaned_purchases(spark: SparkSession, folder: str) -> DataFrame:
    return clean_purchases(load_purchases(spark, folder))


def load_enriched_purchases(spark: SparkSession, folder: str) -> DataFrame:
    return enrich_purchases(
        load_purchases(spark, folder), read_table(spark, folder, "ip_ranges")
    )


def load_card_payments(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "card_payments")


def load_scores(spark: SparkSession, folder: str) -> DataFrame:
    return usable_scores(read_table(spark, folder, "score_log"))


def load_dataset(spark: SparkSession, folder: str, dataset: Dataset) -> DataFrame:
    """Load the enriched purchases or all card payments, depending on ``dataset``."""
    return (
        load_enriched_purchases(spark, folder)
        if dataset == PURCHASES
        else repartition_if_unsplittable(load_card_payments(spark, folder))
    )


def analyse_per_dataset(
    spark: SparkSession, analyse: Callable[[Dataset], DataFrame]
) -> DataFrame:
    """Run ``analyse`` on both datasets concurrently and union the results, adding a ``dataset`` column."""
    results = map_concurrently(spark, analyse, DATASETS)
    return union_with_label(
        {
            dataset.name: result
            for dataset, result in zip(DATASETS, results, strict=True)
        },
        "dataset",
    )


def load_saved_features(
    spark: SparkSession, folder: str, dataset: Dataset
) -> list[Feature]:
    return collect_features(
        read_table(spark, folder, "model_features").filter(
            F.col("dataset") == dataset.name
        )
    )


def load_saved_forest(spark: SparkSession, folder: str, dataset: Dataset) -> Forest:
    nodes_df = read_table(spark, folder, "forest_nodes").filter(
        F.col("dataset") == dataset.name
    )
    return Forest(Encoder(load_saved_features(spark, folder, dataset)), nodes_df)
