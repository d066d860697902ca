"""Connected components of a graph with bigint nodes."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.numbers import shuffle_key
from riskloom.operators.joins import lookup_join
from riskloom.runtime import (
    SLICE_ROWS_KEY,
    get_int_setting,
    register_module_by_value,
    store,
)

register_module_by_value(__name__)


def connected_components(edges_df: DataFrame, level: int = 0) -> DataFrame:
    """Label the nodes of ``edges_df`` (a, b) so that connected nodes share a ``component``.

    Nodes with only self-loops are excluded. Each level contracts every node into its lowest-ranked
    neighbor and relabels the edges, which shrinks the graph by a constant factor regardless of path
    length (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020). Once
    the remaining edge count fits in one slice, a single task labels the rest of the graph.
    """
    edges = store(
        edges_df.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )
    if edges.rows <= get_int_setting(edges_df.sparkSession, SLICE_ROWS_KEY):
        return edges.frame.coalesce(1).mapInArrow(
            _label_small_graph, "node bigint, component bigint"
        )

    # Ranking by ID first contracts stars centered on their smallest node in one step; long paths need random ranks.
    rank = (
        shuffle_key("neighbour", "components", level) if level else F.col("neighbour")
    )
    neighbors_df = edges.frame.selectExpr(
        "stack(4, a, a, a, b, b, a, b, b) AS (node, neighbour)"
    )
    leaders = store(
        neighbors_df.groupBy("node").agg(F.min_by("neighbour", rank).alias("leader"))
    )

    contracted = edges
    for endpoint in ("a", "b"):
        contracted = lookup_join(
            contracted,
            leaders.frame.withColumnRenamed("node", endpoint),
            [endpoint],
            "inner",
        )
        contracted = contracted.drop(endpoint).withColumnRenamed("leader", endpoint)
    components_df = connected_components(contracted, level + 1).withColumnRenamed(
        "node", "leader"
    )
    labels_df = lookup_join(leaders, components_df, ["leader"]).selectExpr(
        "node", "coalesce(component, leader) AS component"
    )
    return store(labels_df).frame


def min_component_labels(edge_index: np.ndarray, num_nodes: int) -> np.ndarray:
    """Return the smallest node in each node's component, given a (2, num_edges) array of zero-based endpoints."""
    roots = np.arange(num_nodes)
    while (roots[edge_index[0]] != roots[edge_index[1]]).any():
        endpoint_roots = roots[edge_index]
        np.minimum.at(roots, endpoint_roots.max(axis=0), endpoint_roots.min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def _label_small_graph(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Label each node with the smallest node ID in its component."""
    edge_arrays = [
        np.stack([batch["a"].to_numpy(), batch["b"].to_numpy()]) for batch in batches
    ]
    if not edge_arrays:
        return
    nodes, edge_index = np.unique(np.hstack(edge_arrays), return_inverse=True)
    yield pa.record_batch(
        {
            "node": nodes,
            "component": nodes[
                min_component_labels(edge_index.reshape(2, -1), len(nodes))
            ],
        }
    )
