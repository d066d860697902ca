import math

import numpy as np
import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from riskloom.datasets import Dataset, ForestParams
from riskloom.models import forest as forests
from riskloom.models import training
from riskloom.models.forest import Forest, fit_forest
from riskloom.models.training import prepare_training
from riskloom.runtime import BROADCAST_BYTES_KEY, SEED, checkpoint
from tests.support import column, fail, settings

PARAMS = ForestParams(n_estimators=12, max_depth=None, min_samples_leaf=2)
SHOPS = Dataset("shops", ("x", "noise"), ("shop",), PARAMS)


def make_shop_rows(spark, start, end):
    """Generate rows labelled as fraud when x > 85 outside shop 2, plus every 97th row as label noise."""
    df = spark.range(start, end).selectExpr(
        "id AS row_id",
        "pmod(hash(id), 100) AS x",
        "hash(id, 1) / 7 AS noise",
        "string(pmod(hash(id, 2), 4)) AS shop",
    )
    return checkpoint(
        df.withColumn("class", F.expr("int(x > 85 AND shop != '2' OR row_id % 97 = 0)"))
    )


@pytest.fixture(scope="module")
def data(spark):
    return prepare_training(make_shop_rows(spark, 0, 1_500), SHOPS)


@pytest.fixture(scope="module")
def forest(data):
    return fit_forest(data, PARAMS)


@pytest.fixture(scope="module")
def unseen(spark):
    return make_shop_rows(spark, 1_500, 2_000)


def test_scores_and_feature_importances_match_mllib(data, forest, unseen):
    vectors = data.vectors.withColumn(
        "weight", F.rint(F.col("weight") / forests.WEIGHT_STEP) * forests.WEIGHT_STEP
    )
    mllib_model = RandomForestClassifier(
        numTrees=12,
        maxDepth=30,
        minInstancesPerNode=2,
        weightCol="weight",
        maxBins=forests.MAX_BINS,
        seed=SEED,
    ).fit(vectors)
    expected = mllib_model.transform(data.encoder.vectorize(unseen, ["row_id"]))
    expected = expected.select(
        "row_id", vector_to_array("probability")[1].alias("probability")
    )
    np.testing.assert_allclose(
        column(forest.score(unseen), "probability"), column(expected, "probability")
    )
    np.testing.assert_allclose(
        forest.gini_importance(), mllib_model.featureImportances.toArray()
    )


def test_training_is_independent_of_partitioning_and_row_order(
    spark, unseen, monkeypatch
):
    monkeypatch.setattr(training, "MAX_PARTITION_ROWS", 300)
    df = make_shop_rows(spark, 0, 1_500)
    shuffled_df = checkpoint(df.repartition(3).sortWithinPartitions("noise"))
    prepared = [prepare_training(input_df, SHOPS) for input_df in (df, shuffled_df)]
    first, second = (
        column(fit_forest(data, PARAMS).score(unseen), "probability")
        for data in prepared
    )
    assert first == second and prepared[0].vectors.rdd.getNumPartitions() == 5


def test_forest_splits_on_every_rare_category_in_large_table(spark):
    df = spark.range(60_000).selectExpr(
        "id AS row_id",
        "id % 2 AS x",
        "if(id < 36, string(id % 12), 'usual') AS shop",
        "int(id < 36) AS class",
    )
    dataset = Dataset("shops", ("x",), ("shop",), ForestParams(100, 3, 1))
    model = fit_forest(prepare_training(checkpoint(df), dataset), dataset.forest)
    importance = {
        feature.category: score
        for feature, score in zip(model.encoder.features, model.gini_importance())
    }
    assert all(importance[str(category)] > 0 for category in range(12))


def test_batched_training_produces_distinct_trees(data, monkeypatch):
    monkeypatch.setattr(forests, "TREES_PER_FIT", 2)
    model = fit_forest(data, ForestParams(7, 3, 1))
    roots = model.nodes.filter("is_root").select("legit_weight", "fraud_weight")
    assert model.tree_count == roots.distinct().count() == 7


def test_save_and_load_preserve_params_and_scores(spark, forest, unseen, tmp_path):
    with pytest.raises(FileNotFoundError, match="features.*nodes"):
        Forest.load(spark, str(tmp_path))
    forest.save(spark, str(tmp_path))
    loaded = Forest.load(spark, str(tmp_path))
    assert loaded.params == PARAMS
    assert column(loaded.score(unseen), "probability") == column(
        forest.score(unseen), "probability"
    )


def test_load_rejects_partially_saved_forest(spark, forest, tmp_path, monkeypatch):
    forest.save(spark, str(tmp_path))
    monkeypatch.setattr(forests, "write_table", fail)
    with pytest.raises(OSError, match="stopped"):
        forest.save(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError, match=rf"{tmp_path} \(half-saved\)"):
        Forest.load(spark, str(tmp_path))
