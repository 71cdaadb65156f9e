"""Distributed connected components, computed without collecting all edges on one machine."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesloom.operators.joins import join_materialised
from salesloom.sources.storage import materialize

EDGE_SCHEMA = "node long, parent long"


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root `node` to its `root`, the smallest node in its component.

    Every edge must point from a `node` to a smaller `parent`. Two steps alternate until every
    component is a star: each task contracts its local edges, then pointer jumping redirects each
    edge to its grandparent. Pointer jumping halves all paths, so the number of iterations is
    logarithmic in the longest path length.
    """
    while True:
        by_node = edges.repartition("node").sortWithinPartitions("node")
        stars = materialize(by_node.mapInArrow(_contract_sorted, EDGE_SCHEMA), "stars")
        unconverged = materialize(_find_unconverged_nodes(stars), "unsettled")
        if unconverged.isEmpty():
            return stars.selectExpr("node", "parent AS root").distinct()
        with_grandparents = join_materialised(stars, unconverged, ["parent"], "left")
        edges = with_grandparents.selectExpr(
            "node", "coalesce(grandparent, parent) AS parent"
        )


def to_star_edges(left: np.ndarray, right: np.ndarray) -> pa.RecordBatch:
    """Reduce node pairs to one edge from each non-root node to its root, sorted by node."""
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    left, right = endpoints[: len(left)], endpoints[len(left) :]
    root = np.arange(len(nodes))
    while len(left):
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparent := root[root], root):
            root = grandparent
        roots_differ = root[left] != root[right]
        left = root[left[roots_differ]]
        right = root[right[roots_differ]]
    has_parent = root != np.arange(len(nodes))
    return pa.record_batch(
        {"node": nodes[has_parent], "parent": nodes[root[has_parent]]}
    )


def _contract_sorted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contract each batch of node-sorted edges into stars.

    The last edge is carried over because its node may have more edges in the next batch.
    """
    carryover = []
    for batch in batches:
        edges = pa.Table.from_batches([*carryover, batch])
        stars = to_star_edges(
            edges["node"].to_numpy(), edges["parent"].to_numpy()
        ).cast(batch.schema)
        carryover = [stars[-1:]]
        yield stars[:-1]
    yield from carryover


def _find_unconverged_nodes(stars: DataFrame) -> DataFrame:
    """Return nodes with multiple parents, or both a parent and a child, with their min parent."""
    endpoints = stars.selectExpr(
        "stack(2, node, parent, parent, bigint(null)) AS (id, above)"
    )
    nodes = endpoints.groupBy(F.col("id").alias("parent")).agg(
        F.min("above").alias("grandparent"),
        F.expr(
            "min(above) < max(above) OR count(above) BETWEEN 1 AND count(*) - 1"
        ).alias("open"),
    )
    return nodes.filter("open").drop("open")
