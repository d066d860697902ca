import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from riskloom.operators.quantiles import OrderStatistics, compute_group_medians
from riskloom.runtime import create_small_dataframe
from tests.support import collect_records


def test_quantiles_are_exact_across_distributions(spark):
    rng = np.random.default_rng(3)
    samples = {
        "single": np.array([4.0]),
        "around zero": np.append(rng.normal(size=5_000), [0.0, -0.0]),
        "crowded": np.append(1e9 + rng.normal(size=30_000) * 1e-3, 1e9 + 1e6),
        "mostly tied": np.where(
            rng.random(20_000) < 0.7, 9.99, rng.random(20_000) * 20
        ),
        None: 10 ** rng.uniform(-300, 300, 1_001),
    }
    names = [name for name, values in samples.items() for _ in values]
    df = spark.createDataFrame(
        pa.table({"name": names, "value": np.concatenate(list(samples.values()))})
    )
    probabilities = [0, 0.25, 0.5, 0.99, 1]
    actual = OrderStatistics(df, ["name"], F.col("value")).quantiles(probabilities)
    for name, values in samples.items():
        assert actual[name,] == pytest.approx(
            np.quantile(values, probabilities), rel=1e-15
        )


def test_order_statistics_are_exact_for_integers_beyond_double_precision(spark):
    order_stats = OrderStatistics(spark.range(10_000), [], F.col("id") + 2**62)
    assert order_stats.sizes == {(): 10_000}
    assert order_stats.at({(): [0, 4_321, 9_999]}) == {
        (): [2**62, 2**62 + 4_321, 2**62 + 9_999]
    }


def test_quantiles_omit_groups_with_only_nulls(spark):
    df = create_small_dataframe(spark, [(1, None)], "class int, value double")
    assert OrderStatistics(df, ["class"], F.col("value")).quantiles([0.5]) == {}


def test_group_medians_ignore_nulls_and_interpolate_even_counts(spark, either_limits):
    groups = {
        1: [1.0, 2.0, 3.0, 10.0],
        2: [None, 5.0, None],
        3: [None],
        4: [float(n % 50) for n in range(401)],
    }
    pairs = [(key, value) for key, values in groups.items() for value in values]
    df = create_small_dataframe(
        spark,
        [(i, *pair) for i, pair in enumerate(pairs)],
        "row_id int, key int, value double",
    )
    medians = collect_records(
        compute_group_medians(df, ["key"], "value", "row_id", "median")
    )
    assert {row["key"]: row["median"] for row in medians} == {1: 2.5, 2: 5.0, 4: 24.0}
