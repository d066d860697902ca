"""User and device behaviour queries."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators import devices, users
from riskloom.queries import inputs


def user_features(spark: SparkSession, folder: str) -> DataFrame:
    """Compute 17 behavioural features for each user."""
    return users.user_features(inputs.load_cleaned_purchases(spark, folder))


def purchase_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the time since the same user's previous purchase."""
    return users.purchase_gaps(inputs.load_cleaned_purchases(spark, folder))


def velocity_in_address_order(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each user's 24-hour velocity in IP address order, matching a sequential read of the sorted export."""
    return users.velocity_in_order(
        inputs.load_enriched_purchases(spark, folder), ["ip_int", "row_id"]
    )


def purchases_with_user_features(spark: SparkSession, folder: str) -> DataFrame:
    """Join each purchase with its user's aggregate features."""
    return users.with_user_features(inputs.load_cleaned_purchases(spark, folder))


def user_history_features(spark: SparkSession, folder: str) -> DataFrame:
    """Compute point-in-time user features from activity before each purchase, to avoid data leakage."""
    return users.history_features(inputs.load_cleaned_purchases(spark, folder))


def last_fraud_on_device(spark: SparkSession, folder: str) -> DataFrame:
    """Find the most recent prior fraud on the same device for each purchase."""
    return devices.last_fraud_on_device(inputs.load_cleaned_purchases(spark, folder))


def shared_device_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return the activity and fraud rate of devices shared by multiple accounts."""
    return devices.shared_devices(inputs.load_enriched_purchases(spark, folder))


def account_rings(spark: SparkSession, folder: str) -> DataFrame:
    """Find account rings: connected components of accounts linked by shared devices."""
    return devices.account_rings(inputs.load_cleaned_purchases(spark, folder))
