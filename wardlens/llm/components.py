"""Distributed connected components for graphs that do not fit on a single machine.

Each iteration rewrites a task's edges as stars rooted at their smallest nodes, then applies pointer
jumping to link every node to its grandparent (based on Kiveris et al. 2014). Both steps preserve
connectivity, and neither collects all children of a node into one partition.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr

from wardlens.llm.arrays import rebatch_by_key
from wardlens.llm.documents import Columns, map_batches, store
from wardlens.operators.scaling import join_lookup

EDGE_SCHEMA = "node long, parent long"


def to_star_edges(src: np.ndarray, dst: np.ndarray) -> Columns:
    """Rewrite edges so that each ``node`` points directly to the smallest node in its component."""
    nodes, endpoints = np.unique(np.stack([src, dst]), return_inverse=True)
    root = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(root, grandparent := root[root]):
            root = grandparent
        endpoints = root[endpoints]
    has_parent = root != np.arange(len(nodes))
    return {"node": nodes[has_parent], "parent": nodes[root[has_parent]]}


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each non-root ``node`` with the smallest node in its component as ``parent``.

    ``edges`` has the same two columns, and ``parent`` must be the smaller endpoint of each edge.
    """

    def build_local_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in rebatch_by_key(batches, "node"):
            yield to_star_edges(batch["node"].to_numpy(), batch["parent"].to_numpy())

    while True:
        edges_by_node = (
            edges.distinct().repartition("node").sortWithinPartitions("node")
        )
        edges = store(map_batches(edges_by_node, build_local_stars, EDGE_SCHEMA))
        if _is_star_forest(edges):
            return edges
        min_parents = edges.groupBy(col("node").alias("key")).agg(
            F.min("parent").alias("above")
        )
        edges = join_lookup(
            edges,
            min_parents.withColumnRenamed("key", "parent"),
            "parent",
            "left",
            ["node"],
        ).select("node", coalesce("above", "parent").alias("parent"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether no node has multiple parents, or both a parent and a child."""
    roles = edges.selectExpr("stack(2, node, 1, parent, 0) AS (id, is_child)")
    node_flags = roles.groupBy("id").agg(
        expr("max(is_child) = 1 AND count(*) > 1 AS tangled")
    )
    return node_flags.filter("tangled").count() == 0
