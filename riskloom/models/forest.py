"""Random forests: distributed training, persistence as a node table, and batch scoring."""

import threading
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass
from functools import cache, cached_property, partial
from itertools import batched

import pyarrow as pa
from pyspark import Broadcast
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.datasets import ForestParams
from riskloom.functions.arrow import lists_to_matrix
from riskloom.models.encoder import Encoder
from riskloom.models.features import (
    collect_features,
    features_to_df,
    read_features,
    write_features,
)
from riskloom.models.forest_parts import ForestParts, sum_partial_results
from riskloom.models.training import TrainingData, partitions_for
from riskloom.models.tree_growth import Shape, grow_forests
from riskloom.models.tree_splits import MAX_FORESTS
from riskloom.models.tree_walk import LeafFinder, Trees, encode
from riskloom.operators.metrics import DECISION_THRESHOLD
from riskloom.runtime import (
    CONCURRENT_JOBS_KEY,
    SEED,
    collect_bounded,
    map_concurrently,
    run_concurrently,
    new_scratch_path,
    get_int_setting,
)
from riskloom.sources import files
from riskloom.sources.schemas import FOREST_NODES, drop_fields
from riskloom.sources.tables import write_table

# The maximum tree depth that MLlib supports.
MAX_DEPTH = 30
# Candidate thresholds per numeric feature. The default of 32 is too coarse for the signup delay.
MAX_BINS = 64
# Row limit for training with MLlib, which builds all nodes in one JVM, a few thousand per pass over the data.
MLLIB_ROWS = 2**17
# MLlib's memory use per row grows with the number of trees, so forests are trained in batches of this size.
TREES_PER_FIT = 100
# Weights are rounded to multiples of this so that sums are exact and summation order cannot affect split selection.
WEIGHT_STEP = 2.0**-20

NODE_TABLE = drop_fields(FOREST_NODES, "dataset", "depth").add("is_root", "boolean")
_IS_INNER = "feature_id IS NOT NULL AND threshold IS NOT NULL AND left_id IS NOT NULL AND right_id IS NOT NULL"

# Read schema for MLlib's saved trees, limited to the required columns.
_MLLIB_NODES = """first_tree int, treeID int, nodeData struct<
    id: int, impurityStats: array<double>, leftChild: int, rightChild: int,
    split: struct<featureIndex: int, leftCategoriesOrThreshold: array<double>, numCategories: int>>"""


class Forest:
    """A random forest model, consisting of an encoder and a table of tree nodes.

    A row goes left if its value for the split feature is at most the threshold. A node that lacks
    a feature, threshold or child is a leaf, and predicts its weighted fraud rate.
    """

    def __init__(
        self, encoder: Encoder, nodes: DataFrame, params: ForestParams | None = None
    ):
        if "is_root" not in nodes.columns:
            nodes = nodes.withColumn("is_root", F.col("depth") == 0)
        self.encoder = encoder
        self.nodes = nodes.select(*NODE_TABLE.names)
        self.params = params
        self.origin: Mapping = {}

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Forest":
        files.require_committed(spark, [f"{path}/features", f"{path}/nodes"])
        manifest = files.read_json_document(spark, f"{path}/manifest.json")
        if not manifest:
            raise FileNotFoundError(f"Cannot read the forest {path} (half-saved)")
        params = files.read_json_document(spark, f"{path}/params.json")
        nodes = spark.read.schema(NODE_TABLE).parquet(f"{path}/nodes")
        encoder = Encoder(collect_features(read_features(spark, path)))
        forest = cls(encoder, nodes, ForestParams(**params) if params else None)
        forest.origin = manifest["origin"]
        return forest

    def save(
        self, spark: SparkSession, path: str, origin: Mapping | None = None
    ) -> None:
        """Save the forest with its training lineage, ``origin``. It cannot be loaded until all writes complete."""
        files.write_json_document(spark, f"{path}/manifest.json", {})
        files.write_json_document(
            spark, f"{path}/params.json", asdict(self.params) if self.params else {}
        )
        features = features_to_df(spark, self.encoder.features)
        run_concurrently(
            spark,
            [
                partial(write_features, features, path),
                partial(write_table, self.nodes, path, "nodes"),
            ],
        )
        files.write_json_document(
            spark, f"{path}/manifest.json", {"origin": dict(origin or self.origin)}
        )

    def score(self, rows: DataFrame) -> DataFrame:
        """Add ``probability``, averaged over the trees, and ``prediction``, which is 1 if it exceeds 0.5.

        Rows are not shuffled unless the forest exceeds the broadcast limit.
        """
        partial_sums = [
            _leaf_sum(self.parts.shared(part_index))
            for part_index in range(len(self.parts))
        ]
        scored = sum_partial_results(
            rows.withColumn("_inputs", self.encoder.compact(rows)),
            partial_sums,
            lambda a, b: a + b,
            "_sum",
        )
        scored = scored.withColumn("probability", F.col("_sum") / self.tree_count).drop(
            "_inputs", "_sum"
        )
        return scored.withColumn(
            "prediction", F.expr(f"int(round(probability, 9) > {DECISION_THRESHOLD}D)")
        )

    def tested_features(self) -> list[int]:
        """Return the vector indices of the features used in at least one split."""
        features = self.encoder.features
        records = collect_bounded(
            self.nodes.filter(_IS_INNER).select("feature_id").distinct(),
            len(features),
            "features",
        )
        split_feature_ids = {record["feature_id"] for record in records}
        return [
            index
            for index, feature in enumerate(features)
            if feature.feature_id in split_feature_ids
        ]

    def gini_importance(self) -> list[float]:
        """Return each feature's mean decrease in impurity, normalised per tree, in feature vector order."""
        impurity = "2 * legit_weight * fraud_weight / (legit_weight + fraud_weight)"
        internal_nodes = self.nodes.filter(_IS_INNER)
        parent_impurity = internal_nodes.selectExpr(
            "tree_id", "feature_id", f"{impurity} AS gain"
        )
        child_impurity = internal_nodes.selectExpr(
            "tree_id", "feature_id", "explode(array(left_id, right_id)) AS node_id"
        ).join(self.nodes.selectExpr("node_id", f"-{impurity} AS gain"), "node_id")
        gains = (
            parent_impurity.unionByName(child_impurity.drop("node_id"))
            .groupBy("tree_id", "feature_id")
            .agg(F.sum("gain").alias("gain"))
            .withColumn("total", F.sum("gain").over(Window.partitionBy("tree_id")))
        )
        importance_df = (
            gains.filter("total > 0")
            .groupBy("feature_id")
            .agg(F.expr("sum(gain / total) AS share"))
        )
        records = collect_bounded(importance_df, len(self.encoder.features), "features")
        importance_sums = {record["feature_id"]: record["share"] for record in records}
        num_trees_with_gain = max(round(sum(importance_sums.values())), 1)
        return [
            importance_sums.get(feature.feature_id, 0.0) / num_trees_with_gain
            for feature in self.encoder.features
        ]

    @property
    def tree_count(self) -> int:
        return self.parts.tree_count

    @cached_property
    def parts(self) -> ForestParts:
        nodes_with_values = self.nodes.withColumns(
            {
                "feature_id": F.expr(f"if({_IS_INNER}, feature_id, NULL)"),
                "value": F.expr(
                    "coalesce(try_divide(fraud_weight, legit_weight + fraud_weight), 0)"
                ),
            }
        )
        return ForestParts(
            self.encoder, nodes_with_values.drop("legit_weight", "fraud_weight")
        )


def _leaf_sum(broadcast_trees: Broadcast) -> Column:
    @F.arrow_udf("double")
    def leaf_sum(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        finder = LeafFinder(Trees(*broadcast_trees.value))
        for inputs in batches:
            yield pa.array(finder.sums(encode(finder.trees, lists_to_matrix(inputs))))

    # Mark as nondeterministic, or a filter on the score would duplicate the UDF call and traverse the trees twice.
    return leaf_sum.asNondeterministic()("_inputs")


class _JavaModelHandle(RandomForestClassificationModel):
    """A model that skips PySpark's eager creation of a Python wrapper per tree, which can take longer
    than training. The wrappers are not needed because the trees are read from the saved model.
    """

    trees = None


class _Estimator(RandomForestClassifier):
    def _create_model(self, java_model) -> _JavaModelHandle:
        return _JavaModelHandle(java_model)


@dataclass(frozen=True)
class ForestLearner:
    """Fits a forest with the given parameters. Cross-validation fits all forests for a fold together."""

    params: ForestParams

    def __call__(self, data: TrainingData) -> Forest:
        return fit_forest(data, self.params)


def fit_forest(data: TrainingData, params: ForestParams, seed: int = SEED) -> Forest:
    """Fit a forest on bootstrap samples, using Gini impurity and sqrt(n_features) candidate features per split."""
    return fit_forests(data, [params], seed)[0]


def fit_forests(
    data: TrainingData, candidates: Sequence[ForestParams], seed: int = SEED
) -> list[Forest]:
    """Fit one forest per candidate, as in ``fit_forest``. On large datasets, shared nodes are computed once."""
    if data.rows <= MLLIB_ROWS:
        return map_concurrently(
            data.vectors.sparkSession,
            partial(_fit_with_mllib, data, seed=seed),
            candidates,
        )
    shapes = (
        Shape(params.n_estimators, _depth(params), params.min_samples_leaf)
        for params in candidates
    )
    node_tables = [
        nodes
        for batch in batched(shapes, MAX_FORESTS)
        for nodes in grow_forests(data, batch, MAX_BINS, seed)
    ]
    return [
        Forest(data.encoder, nodes, params)
        for nodes, params in zip(node_tables, candidates, strict=True)
    ]


def _depth(params: ForestParams) -> int:
    return MAX_DEPTH if params.max_depth is None else params.max_depth


def _fit_with_mllib(data: TrainingData, params: ForestParams, seed: int) -> Forest:
    spark = data.vectors.sparkSession
    depth = _depth(params)
    scratch_dir = new_scratch_path(spark, "trees")
    # Run fits concurrently only when a single fit would underutilise the cluster.
    concurrency = 4 * spark.sparkContext.defaultParallelism // partitions_for(data.rows)
    semaphore = _get_fit_semaphore(
        min(max(concurrency, 1), get_int_setting(spark, CONCURRENT_JOBS_KEY))
    )

    vectors = data.vectors.withColumn(
        "weight", F.rint(F.col("weight") / WEIGHT_STEP) * WEIGHT_STEP
    )

    def fit_tree_batch(first_tree: int) -> None:
        estimator = _Estimator(
            numTrees=min(TREES_PER_FIT, params.n_estimators - first_tree),
            maxDepth=depth,
            minInstancesPerNode=params.min_samples_leaf,
            featureSubsetStrategy="sqrt",
            weightCol="weight",
            maxBins=MAX_BINS,
            cacheNodeIds=True,
            seed=seed + 1_000_003 * first_tree,
        )
        with semaphore:
            estimator.fit(vectors).save(f"{scratch_dir}/first_tree={first_tree}")

    batch_starts = range(0, params.n_estimators, TREES_PER_FIT)
    map_concurrently(spark, fit_tree_batch, batch_starts)
    paths = [
        f"{scratch_dir}/first_tree={first_tree}/data" for first_tree in batch_starts
    ]
    saved = (
        spark.read.schema(_MLLIB_NODES).option("basePath", scratch_dir).parquet(*paths)
    )
    return Forest(data.encoder, _as_node_table(saved), params)


@cache
def _get_fit_semaphore(count: int) -> threading.BoundedSemaphore:
    """Return a semaphore that limits concurrent fits across all threads, e.g. during cross-validation."""
    return threading.BoundedSemaphore(count)


def _as_node_table(saved: DataFrame) -> DataFrame:
    """Convert MLlib's saved trees to a node table, replacing a one-hot split's left categories with a 0.5 threshold."""
    nodes = saved.selectExpr(
        "bigint(first_tree + treeID) AS tree_id", "nodeData.*", "nodeData.split.*"
    )
    swap_condition = (
        "numCategories > 0 AND array_contains(leftCategoriesOrThreshold, 1)"
    )
    split_exprs = {
        "feature_id": "bigint(featureIndex)",
        "threshold": "if(numCategories > 0, 0.5D, get(leftCategoriesOrThreshold, 0))",
        "left_id": f"shiftleft(tree_id, 32) + if({swap_condition}, rightChild, leftChild)",
        "right_id": f"shiftleft(tree_id, 32) + if({swap_condition}, leftChild, rightChild)",
    }
    return nodes.selectExpr(
        "shiftleft(tree_id, 32) + id AS node_id",
        "tree_id",
        "id = 0 AS is_root",
        *(
            f"if(leftChild < 0, NULL, {expr}) AS {name}"
            for name, expr in split_exprs.items()
        ),
        "impurityStats[0] AS legit_weight",
        "impurityStats[1] AS fraud_weight",
    )
