from riskloom.models.encoder import Encoder
from riskloom.models.features import Feature
from riskloom.runtime import create_small_dataframe
from tests.support import get_physical_plan


def test_vectorize_assembles_features_without_udf(spark):
    features = [
        Feature(0, "x", "numeric", "x", center=1.0, spread=2.0, if_missing=0.25),
        Feature(1, "shop_a", "categorical", "shop", "a"),
        Feature(2, "shop_b", "categorical", "shop", "b", if_missing=1.0),
    ]
    df = create_small_dataframe(
        spark,
        [(1, 5.0, "a"), (2, None, None), (3, 1.0, "new")],
        "row_id long, x double, shop string",
    )
    df = df.coalesce(1).withMetadata("row_id", {"note": "kept"})
    for feature_count in (3, 1):
        vectors = Encoder(features[:feature_count]).vectorize(df, ["row_id"])
        actual = [row.features.toArray().tolist() for row in vectors.collect()]
        assert actual == [
            vector[:feature_count] for vector in ([2, 1, 0], [0.25, 0, 1], [0, 0, 0])
        ]
        assert "UDF(" not in get_physical_plan(vectors) and vectors.schema[
            "row_id"
        ].metadata == {"note": "kept"}
