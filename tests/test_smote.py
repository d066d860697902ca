from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from riskloom.queries import sampling as queries
from riskloom.queries.cleaning_sql import CLEAN_PURCHASES
from riskloom.runtime import OUTPUT_ROOT_KEY
from tests.support import column, run_sql, settings

NUMBERS = ["x", "y"]
TEXTS = ["channel", "device", "agent"]


@pytest.fixture(scope="module")
def crowd():
    """Generate rows close enough numerically that one-hot features determine the nearest neighbours.

    Includes rare and null categories. A third of the rows have identical feature values.
    """
    rng = np.random.default_rng(7)

    def sample_categories(cardinality):
        codes = rng.integers(-cardinality // 8 - 1, cardinality, 1_500)
        return [
            None if code < 0 else f"{code:03}"
            for code in np.where(np.arange(1_500) % 3, codes, 1)
        ]

    columns = {
        name: np.where(np.arange(1_500) % 3, rng.random(1_500).round(2) * 3, 1.0)
        for name in NUMBERS
    }
    columns |= {
        "channel": sample_categories(4),
        "device": sample_categories(150),
        "agent": sample_categories(30),
    }
    return pa.table(
        {
            "row_id": rng.permutation(1_500),
            "class": np.int32(np.arange(1_500) < 600),
            **columns,
        }
    )


def get_minority_vectors(table, numeric_cols, categorical_cols):
    """Return dense vectors by row ID and one-hot column names for fraud rows with no missing numeric values."""
    pdf = table.to_pandas()
    indicators = [
        (name, category)
        for name in categorical_cols
        for category in sorted(pdf[name].dropna().unique())[1:]
    ]
    frauds = pdf[pdf["class"] == 1].dropna(subset=numeric_cols)
    indicators = [
        (name, category)
        for name, category in indicators
        if category in set(frauds[name])
    ]
    vectors = np.column_stack(
        [
            frauds[numeric_cols],
            *(frauds[name] == category for name, category in indicators),
        ]
    ).astype(float)
    return dict(zip(frauds["row_id"], vectors)), [
        f"{name}_{category}" for name, category in indicators
    ]


def validate_and_get_neighbour_precision(neighbours, vectors):
    """Validate neighbour ranks and distances, and return precision against a brute-force k-NN search."""
    matrix, hits = np.array(list(vectors.values())), 0
    assert [(row["row_id"], row["rank"]) for row in neighbours] == list(
        product(sorted(vectors), range(1, 6))
    )
    for start in range(0, len(neighbours), 5):
        rows, query_id = neighbours[start : start + 5], neighbours[start]["row_id"]
        assert len({query_id, *(row["neighbour_row_id"] for row in rows)}) == 6
        distances = [
            np.linalg.norm(vectors[row["neighbour_row_id"]] - vectors[query_id])
            for row in rows
        ]
        assert [row["distance"] for row in rows] == pytest.approx(sorted(distances))
        hits += np.isclose(
            distances, np.sort(np.linalg.norm(matrix - vectors[query_id], axis=1))[1:6]
        ).sum()
    return hits / len(neighbours)


def test_oversampling_purchases_balances_classes(spark, small_tables, tmp_path):
    purchases = run_sql(CLEAN_PURCHASES, small_tables).select(
        ["class", "time_since_signup_hours", "purchase_value"]
    )
    labels = purchases.drop_null()["class"].to_pylist()
    with settings(spark, {OUTPUT_ROOT_KEY: str(tmp_path)}):
        assert queries.smote_oversample(spark, small_tables).count() == labels.count(
            0
        ) - labels.count(1)
    assert spark.read.parquet(
        f"{tmp_path}/smote_oversample/balanced"
    ).count() == 2 * labels.count(0)
    assert column(
        spark.read.parquet(f"{tmp_path}/smote_oversample/class_shares"),
        "share",
        "class",
    ) == [0.5, 0.5]
