"""Partition a forest of any size into broadcastable parts, and sum their partial results for each row."""

from collections.abc import Callable, Sequence
from functools import cache, lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.models.encoder import Encoder
from riskloom.models.features import NUMERIC
from riskloom.models.tree_walk import Trees
from riskloom.operators.ordered import OrderedGroups, running_row_number
from riskloom.operators.stacking import union_with_label
from riskloom.runtime import (
    BROADCAST_BYTES_KEY,
    checkpoint,
    collect_bounded,
    get_int_setting,
    store,
)

MAX_PIECES = 100_000
_NODE_BYTES = 40


class ForestPart(NamedTuple):
    """A subset of trees and their node ids. The last node has no id: it is a 0-valued sentinel leaf for pruned branches."""

    trees: Trees
    node_ids: np.ndarray


class ForestParts:
    """Broadcast-sized parts of a node table that has a ``value`` column and a null ``feature_id`` for leaves.

    A tree that exceeds the broadcast limit is split into pieces. Each piece owns a subset of the nodes and
    replicates their ancestors, so it can be traversed from the root, and the pieces' results sum to the tree's.
    Only one part's arrays are in memory at a time.
    """

    def __init__(self, encoder: Encoder, nodes: DataFrame):
        self._encoder = encoder
        self._nodes = nodes.selectExpr("*", "0L AS piece", "true AS owned")
        max_nodes = max(
            get_int_setting(nodes.sparkSession, BROADCAST_BYTES_KEY) // _NODE_BYTES, 1
        )
        sizes = self._piece_sizes()
        if not sizes:
            raise ValueError("The forest has no trees")
        self.tree_count = len(sizes)
        self.has_cut_trees = max(sizes.values()) > max_nodes

        is_oversized = F.col("tree_id").isin(
            [tree_id for (tree_id, _), size in sizes.items() if size > max_nodes]
        )
        unsplit_nodes = self._nodes.filter(~is_oversized)
        nodes_per_piece = max_nodes
        while max(sizes.values()) > max_nodes and (
            nodes_per_piece := nodes_per_piece // 2
        ):
            self._nodes = checkpoint(
                unsplit_nodes.unionByName(
                    _split_trees(nodes.filter(is_oversized), nodes_per_piece)
                )
            )
            sizes = self._piece_sizes()

        self._pieces: list[list[tuple[int, int]]] = []
        remaining_capacity = 0
        for piece, size in sorted(sizes.items()):
            if size > remaining_capacity:
                self._pieces.append([])
                remaining_capacity = max_nodes
            self._pieces[-1].append(piece)
            remaining_capacity -= size
        self.arrays = lru_cache(maxsize=1)(self.load)
        self.shared = cache(
            lambda part_index: self.broadcast(self.arrays(part_index).trees)
        )

    def __len__(self) -> int:
        return len(self._pieces)

    def broadcast(self, trees: Trees) -> Broadcast:
        return self._nodes.sparkSession.sparkContext.broadcast(tuple(trees))

    def load(self, part_index: int, node_values: DataFrame | None = None) -> ForestPart:
        """Collect one part to the driver, optionally overriding the ``value`` of each ``node_id``."""
        first, last = (
            f"struct({tree_id}L, {piece}L)"
            for tree_id, piece in (self._pieces[part_index][i] for i in (0, -1))
        )
        nodes = self._nodes.filter(
            f"struct(tree_id AS col1, piece AS col2) BETWEEN {first} AND {last}"
        )
        nodes = (
            nodes
            if node_values is None
            else nodes.drop("value").join(node_values, "node_id")
        )
        table = nodes.toArrow().sort_by(
            [("piece", "ascending"), ("node_id", "ascending")]
        )

        def find_indices(values, value_set) -> np.ndarray:
            return (
                pc.index_in(values, pa.array(value_set, pa.int64()))
                .fill_null(-1)
                .to_numpy()
                .astype(np.int64)
            )

        def build_node_keys(column: str) -> np.ndarray | pa.Array:
            if not self.has_cut_trees:
                return table[column].combine_chunks()
            return table["piece"].to_numpy() * (len(table) + 1) + find_indices(
                table[column], node_ids
            )

        encoder = self._encoder
        features = self._encoder.features
        node_ids = table["node_id"].to_numpy()
        input_indices = {
            key: index
            for index, key in enumerate([*encoder.numeric, *encoder.categorical])
        }
        slots = {column: encoder.slots(column) for column in encoder.categorical}
        split_features = np.append(
            find_indices(
                table["feature_id"], [feature.feature_id for feature in features]
            ),
            -1,
        )
        node_keys = np.asarray(build_node_keys("node_id"))
        child_indices = [
            np.append(find_indices(build_node_keys(side), node_keys), -1)
            for side in ("left_id", "right_id")
        ]
        children = np.column_stack(child_indices) % len(split_features)
        children[split_features < 0] = np.flatnonzero(split_features < 0)[:, None]
        trees = Trees(
            feature_input=np.array(
                [
                    input_indices[f if f.kind == NUMERIC else f.input_column]
                    for f in features
                ]
            ),
            feature_slot=np.array(
                [
                    0 if f.kind == NUMERIC else slots[f.input_column][f.category]
                    for f in features
                ]
            ),
            feature_if_missing=np.array([feature.if_missing for feature in features]),
            roots=np.flatnonzero(table["is_root"].to_numpy()),
            feature=split_features,
            threshold=np.append(table["threshold"].to_numpy(), np.nan),
            children=children,
            value=np.append(table["value"].to_numpy(), 0),
            owned=np.append(table["owned"].to_numpy(), False),
        )
        return ForestPart(trees, node_ids)

    def _piece_sizes(self) -> dict[tuple[int, int], int]:
        sizes = collect_bounded(
            self._nodes.groupBy("tree_id", "piece").count(), MAX_PIECES, "trees"
        )
        return {(row["tree_id"], row["piece"]): row["count"] for row in sizes}


def sum_partial_results(
    rows: DataFrame,
    partials: Sequence[Column],
    add: Callable[[Column, Column], Column],
    output_column: str,
) -> DataFrame:
    """Add ``output_column`` as the sum of ``partials``, each of which depends on ``_inputs`` and one broadcast.

    Each task computes one partial result for one input partition, so it only ever holds one broadcast.
    """
    if len(partials) == 1:
        return rows.withColumn(output_column, partials[0])
    indexed_df = checkpoint(rows.withColumn("_serial", F.monotonically_increasing_id()))
    inputs_df = checkpoint(indexed_df.select("_serial", "_inputs"))
    partials_df = union_with_label(
        {
            i: inputs_df.select("_serial", expr.alias("share"))
            for i, expr in enumerate(partials)
        },
        "part",
    )
    grouped_df = partials_df.groupBy("_serial").agg(
        F.expr("sort_array(collect_list(struct(part, share))).share AS shares")
    )
    total = F.aggregate(F.slice("shares", 2, len(partials)), F.col("shares")[0], add)
    return indexed_df.join(
        checkpoint(grouped_df.select("_serial", total.alias(output_column))), "_serial"
    ).drop("_serial")


def _split_trees(nodes: DataFrame, nodes_per_piece: int) -> DataFrame:
    """Split trees into pieces owning up to ``nodes_per_piece`` nodes, then add their ancestors level by level."""
    numbered_nodes = OrderedGroups(nodes, ["tree_id"], ["node_id"]).with_columns(
        place=running_row_number()
    )
    assigned_nodes = checkpoint(
        numbered_nodes.withColumn("home", F.expr(f"(place - 1) div {nodes_per_piece}"))
    )
    edges = assigned_nodes.filter("feature_id IS NOT NULL").selectExpr(
        "node_id AS parent", "home", "explode(array(left_id, right_id)) AS node_id"
    )
    piece_nodes = frontier = assigned_nodes.selectExpr("node_id", "home AS piece")
    while True:
        cross_piece_edges = frontier.join(edges, "node_id").filter("home != piece")
        ancestors = store(
            cross_piece_edges.selectExpr("parent AS node_id", "piece").distinct()
        )
        if not ancestors.rows:
            break
        piece_nodes = piece_nodes.union(ancestors.frame)
        frontier = ancestors.frame
    return assigned_nodes.join(piece_nodes.distinct(), "node_id").selectExpr(
        *nodes.columns, "piece", "home = piece AS owned"
    )
