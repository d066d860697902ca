"""Fraud signals for purchases and accounts, derived from shared devices."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.times import hours_between
from riskloom.operators.components import connected_components
from riskloom.operators.geolocation import UNKNOWN
from riskloom.operators.joins import asof_join, lookup_join
from riskloom.runtime import checkpoint, store


def last_fraud_on_device(purchases_df: DataFrame) -> DataFrame:
    """Join each cleaned purchase to the latest strictly earlier fraud on the same device."""
    purchases_df = checkpoint(
        purchases_df.select("row_id", "user_id", "device_id", "purchase_time", "class")
    )
    frauds_df = purchases_df.filter("class = 1").selectExpr(
        "device_id",
        "purchase_time AS fraud_time",
        "row_id AS fraud_row_id",
        "user_id AS fraud_user_id",
    )
    matched_df = asof_join(
        purchases_df.select("row_id", "device_id", "purchase_time"),
        frauds_df,
        left_on="purchase_time",
        right_on="fraud_time",
        by=["device_id"],
        strict=True,
    )
    hours = hours_between(F.col("fraud_time"), F.col("purchase_time"))
    return matched_df.select(
        "row_id", "fraud_row_id", "fraud_user_id", hours.alias("hours_since_fraud")
    )


def shared_devices(enriched_df: DataFrame) -> DataFrame:
    """Aggregate activity and fraud rate for each device used by two or more accounts."""
    device_stats_df = (
        enriched_df.filter("device_id IS NOT NULL")
        .groupBy("device_id")
        .agg(
            F.count_distinct("user_id").alias("users"),
            F.count("*").alias("purchases"),
            F.count_distinct(
                F.when(F.col("country") != UNKNOWN, F.col("country"))
            ).alias("countries"),
            F.min("purchase_time").alias("first_purchase"),
            F.max("purchase_time").alias("last_purchase"),
            F.avg("time_since_signup_hours").alias("avg_time_since_signup_hours"),
            F.avg("class").alias("fraud_rate"),
        )
    )
    return device_stats_df.filter("users >= 2")


def account_rings(purchases_df: DataFrame) -> DataFrame:
    """Assign each user to a ring: a connected component of accounts linked by shared devices.

    A device's users are linked to its smallest user ID rather than pairwise, so a heavily shared device
    such as a kiosk adds only one edge per user. ``ring_id`` is the smallest user ID in the ring.
    """
    device_usage = store(
        purchases_df.filter("user_id IS NOT NULL")
        .groupBy("user_id", F.expr("nullif(device_id, '') AS device_id"))
        .agg(F.count("*").alias("purchases"), F.expr("count_if(class = 1) AS frauds"))
    )
    shared_devices_df = (
        device_usage.frame.groupBy("device_id")
        .agg(F.min("user_id").alias("a"), F.count("*").alias("users"))
        .filter("users > 1")
    )
    edges_df = lookup_join(
        device_usage, shared_devices_df, ["device_id"], "inner"
    ).selectExpr("a", "user_id AS b")
    components_df = connected_components(edges_df).withColumnRenamed("node", "user_id")

    users_df = device_usage.frame.groupBy("user_id").agg(
        F.sum("purchases").alias("purchases"), F.sum("frauds").alias("frauds")
    )
    members = store(
        users_df.join(components_df, "user_id", "left").withColumn(
            "component", F.coalesce("component", "user_id")
        )
    )
    rings_df = members.frame.groupBy("component").agg(
        F.min("user_id").alias("ring_id"),
        F.count("*").alias("ring_users"),
        F.sum("purchases").alias("ring_purchases"),
        F.sum("frauds").alias("ring_frauds"),
    )
    return lookup_join(members, rings_df, ["component"]).select(
        "user_id", *rings_df.columns[1:]
    )
