"""Assign documents to equivalence classes using edges between groups of exact duplicates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm.frames import skew_join, checkpoint_with_stats
from riskloom.operators.components import connected_components


def group_duplicates(df: DataFrame, key: str, *aggs: Column) -> DataFrame:
    """Checkpoint one row per ``key``, with its smallest ``doc_id`` and its row count as ``copies``."""
    return checkpoint_with_stats(
        df.groupBy(key).agg(
            F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"), *aggs
        )
    ).frame


def with_classes(
    df: DataFrame, key: str, groups_df: DataFrame, edges_df: DataFrame
) -> DataFrame:
    """Add each row's connected ``component``, its smallest ID as ``class_id``, and the row's degree as ``n_links``.

    ``edges_df`` holds edges from ``key`` to ``linked_key``. For each key, its ``links`` column sums to the
    number of linked rows with a different key. A row's exact duplicates also count towards its degree.
    """
    components_df = connected_components(
        edges_df.select(F.col(key).alias("a"), F.col("linked_key").alias("b"))
    )
    labelled_df = checkpoint_with_stats(
        groups_df.join(components_df.withColumnRenamed("node", key), key, "left")
        .join(edges_df.groupBy(key).agg(F.sum("links").alias("links")), key, "left")
        .withColumn("component", F.coalesce("component", key))
    ).frame
    stats_df = labelled_df.groupBy("component").agg(
        F.min("doc_id").alias("first_id"), F.count("*").alias("members")
    )
    classes_df = skew_join(
        labelled_df,
        checkpoint_with_stats(stats_df.filter("members > 1")),
        "component",
        "members",
        "left",
    ).selectExpr(
        key,
        "copies",
        "component",
        "nvl(first_id, doc_id) AS class_id",
        "nvl(links, 0) + copies - 1 AS n_links",
    )
    return skew_join(df, checkpoint_with_stats(classes_df), key, "copies").drop(
        "copies"
    )
