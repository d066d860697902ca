"""Training set and feature encoding queries."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.datasets import CARDS, PURCHASES
from riskloom.models.feature_table import FeatureTable, learn_features
from riskloom.models.training import training_set, with_balancing_weights
from riskloom.operators import indicators
from riskloom.operators.smote import PURCHASE_TEXTS
from riskloom.queries import inputs
from riskloom.runtime import checkpoint, get_output_path


def purchase_training_set(spark: SparkSession, folder: str) -> DataFrame:
    """Return complete, labelled purchases with their nine input columns and balanced class weights."""
    return with_balancing_weights(
        checkpoint(
            training_set(inputs.load_enriched_purchases(spark, folder), PURCHASES)
        )
    )


def card_training_set(spark: SparkSession, folder: str) -> DataFrame:
    """Return complete, labelled card payments with their 30 input columns and balanced class weights."""
    return with_balancing_weights(
        training_set(inputs.load_card_payments(spark, folder), CARDS)
    )


def dummy_encode(spark: SparkSession, folder: str) -> DataFrame:
    """Encode the source, device and browser of each purchase as sparse dummy variables."""
    return indicators.dummy_encode(
        inputs.load_cleaned_purchases(spark, folder), PURCHASE_TEXTS
    )


def fit_purchase_encoder(spark: SparkSession, folder: str) -> DataFrame:
    """Fit and save the purchase encoder, and return its feature metadata in vector order."""
    _, features = _load_purchases_and_fit_features(spark, folder)
    path = get_output_path(spark, "fit_purchase_encoder")
    features.save(path)
    return FeatureTable.load(spark, path).describe()


def impute_purchase_features(spark: SparkSession, folder: str) -> DataFrame:
    """Impute missing purchase inputs with the training set medians and modes."""
    purchases_df, features = _load_purchases_and_fit_features(spark, folder)
    return features.impute(purchases_df).drop("class")


def encode_purchases(spark: SparkSession, folder: str) -> DataFrame:
    """Encode purchases in long format: standardised numeric features, then active one-hot features."""
    purchases_df, features = _load_purchases_and_fit_features(spark, folder)
    return features.encode(purchases_df)


def encode_cards(spark: SparkSession, folder: str) -> DataFrame:
    """Impute and standardise the 30 inputs of each card payment using training set statistics."""
    payments_df = inputs.load_dataset(spark, folder, CARDS)
    return learn_features(
        training_set(payments_df, CARDS), CARDS.numeric, CARDS.categorical
    ).encode(payments_df)


def _load_purchases_and_fit_features(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, FeatureTable]:
    purchases_df = checkpoint(
        inputs.load_enriched_purchases(spark, folder).select(
            "row_id", *PURCHASES.inputs, "class"
        )
    )
    return purchases_df, learn_features(
        training_set(purchases_df, PURCHASES), PURCHASES.numeric, PURCHASES.categorical
    )
