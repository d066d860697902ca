import numpy as np
import pytest
from pyspark.ml.functions import vector_to_array

from riskloom.models.feature_table import FeatureTable, learn_features
from riskloom.models.features import MAX_FEATURES
from riskloom.runtime import create_small_dataframe
from tests.support import column, collect_records

SCHEMA = "row_id int, price double, constant int, shop string"
TRAIN_ROWS = [
    (1, 1.0, 7, "b"),
    (2, 2.0, 7, "b"),
    (3, 3.0, 7, "Z's"),
    (4, 10.0, 7, "Z's"),
]
UNSEEN_ROWS = [(5, None, 8, "b"), (6, float("nan"), None, ""), (7, 4.0, 7, "unseen")]


@pytest.fixture(scope="module")
def learned(spark):
    return learn_features(
        create_small_dataframe(spark, TRAIN_ROWS, SCHEMA),
        ["price", "constant"],
        ["shop"],
    )


def test_statistics_are_exact_and_mode_ties_resolve_to_first_category(spark, learned):
    assert [
        tuple(row.values())
        for row in collect_records(learned.describe(), "feature_index")
    ] == [
        (0, "numeric__price", 2.5, 4.0, pytest.approx(12.5**0.5), None, None),
        (1, "numeric__constant", 7.0, 7.0, 1.0, None, None),
        (2, "categorical__shop_Z's", None, None, None, 2, True),
        (3, "categorical__shop_b", None, None, None, 2, False),
    ]


def test_imputes_missing_values_from_training_statistics(spark, learned):
    assert [
        tuple(row.values())
        for row in collect_records(
            learned.impute(create_small_dataframe(spark, UNSEEN_ROWS, SCHEMA)), "row_id"
        )
    ] == [
        (5, 2.5, 8.0, "b", 1),
        (6, 2.5, 7.0, "Z's", 3),
        (7, 4.0, 7.0, "unseen", 0),
    ]


def test_vectors_match_long_format_and_unseen_categories_encode_as_zeros(
    spark, learned
):
    df = create_small_dataframe(spark, UNSEEN_ROWS, SCHEMA)
    scaled_median = -1.5 / 12.5**0.5
    expected = [[scaled_median, 1, 0, 1], [scaled_median, 0, 1, 0], [0, 0, 0, 0]]
    vectors_df = (
        learned.encoder()
        .vectorize(df, ["row_id"])
        .withColumn("features", vector_to_array("features"))
    )
    np.testing.assert_allclose(column(vectors_df, "features"), expected)

    dense_matrix = np.zeros((3, 4))
    for entry in collect_records(learned.encode(df)):
        dense_matrix[entry["row_id"] - 5, entry["feature_index"]] = entry["value"]
    np.testing.assert_allclose(dense_matrix, expected)


def test_imputes_missing_training_values_before_scaling(spark):
    (price,) = (
        learn_features(
            create_small_dataframe(spark, TRAIN_ROWS + UNSEEN_ROWS[:2], SCHEMA),
            ["price"],
            [],
        )
        .encoder()
        .features
    )
    imputed_prices = [1, 2, 3, 10, 2.5, 2.5]
    assert (price.center, price.spread) == pytest.approx(
        (np.mean(imputed_prices), np.std(imputed_prices))
    )


def test_encodes_without_numeric_features(spark):
    df = create_small_dataframe(spark, TRAIN_ROWS, SCHEMA)
    assert column(learn_features(df, [], ["shop"]).encode(df), "feature_index") == [
        1,
        1,
        0,
        0,
    ]


def test_encoder_save_load_round_trip(spark, learned, tmp_path):
    learned.save(str(tmp_path))
    assert (
        FeatureTable.load(spark, str(tmp_path)).encoder().features
        == learned.encoder().features
    )


def test_encodes_vocabulary_exceeding_model_feature_limit(spark, tight_limits):
    df = spark.range(2 * MAX_FEATURES).selectExpr(
        "id AS row_id", "string(if(id % 3 = 0, 0, id + 1e6)) AS shop"
    )
    feature_table = learn_features(df, [], ["shop"])
    correctly_encoded_df = feature_table.encode(df).filter(
        "feature_index = if(row_id % 3 = 0, 0, row_id - row_id div 3)"
    )
    assert correctly_encoded_df.count() == 2 * MAX_FEATURES
    with pytest.raises(ValueError, match="model features"):
        feature_table.encoder()


def test_errors_name_missing_or_empty_input_columns(spark, learned):
    with pytest.raises(ValueError, match="constant, shop"):
        learned.encode(
            create_small_dataframe(spark, UNSEEN_ROWS, SCHEMA).select("row_id", "price")
        )
    with pytest.raises(ValueError, match="no value for price"):
        learn_features(
            create_small_dataframe(spark, UNSEEN_ROWS[:2], SCHEMA), ["price"], []
        )
