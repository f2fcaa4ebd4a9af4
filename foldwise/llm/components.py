"""Connected components for distributed edge DataFrames and for in-memory edge arrays within a task."""

import numpy as np
from pyspark.sql import DataFrame

from foldwise.runtime import aggregate, checkpoint, delete_checkpoint


def connected_components(node_pairs: DataFrame) -> DataFrame:
    """Given edges between ``a`` and ``b``, return each ``node`` with its ``root``, the smallest node in its component.

    Root nodes are omitted. In each iteration, a node takes its smallest neighbour as its parent. The edge to the parent
    is redirected to the grandparent, and every other edge to the parents of its endpoints (Liu and Tarjan, 2019). The
    edge count never grows, paths halve in each iteration, and adjacency lists are never collected. Both sides of each
    join come directly from a shuffle, so adaptive query execution can split the skewed partitions of high-degree nodes.
    """
    stale_checkpoints = ()
    while True:
        edges = checkpoint(
            node_pairs.filter("a != b")
            .selectExpr("greatest(a, b) AS high", "least(a, b) AS low")
            .distinct()
        )
        for df in stale_checkpoints:
            delete_checkpoint(df)
        endpoints = edges.selectExpr(
            "stack(2, high, low, low, NULL) AS (node, smaller)"
        )
        nodes = aggregate(
            endpoints, ["node"], "min(smaller) AS parent", "count(*) AS degree"
        )
        children = checkpoint(nodes.filter("parent IS NOT NULL"))
        if not children.filter("degree > 1").count():
            return children.selectExpr("node", "parent AS root")
        node_pairs = (
            edges.join(
                children.selectExpr("node AS high", "parent AS above_high"), "high"
            )
            .join(
                children.selectExpr("node AS low", "parent AS above_low"), "low", "left"
            )
            .selectExpr(
                "IF(low = above_high, high, above_high) AS a",
                "coalesce(above_low, low) AS b",
            )
        )
        stale_checkpoints = edges, children


def union_components(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return each node's updated root after merging the components of every pair ``a[i]``, ``b[i]``."""
    roots = roots.copy()
    while (disconnected := roots[a] != roots[b]).any():
        a = roots[a[disconnected]]
        b = roots[b[disconnected]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots
