"""Local (single-task) and distributed connected components."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txrisk.llm.frames import save

EDGES_SCHEMA = "node long, root long"


def contract_to_stars(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Contract each component to a star, with one edge from every other node to its minimum."""
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    src, dst = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while (is_unmerged := src != dst).any():
        src, dst = src[is_unmerged], dst[is_unmerged]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
        src, dst = roots[src], roots[dst]
    is_leaf = roots != np.arange(len(nodes))
    return nodes[is_leaf], nodes[roots[is_leaf]]


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the minimum node in its component.

    ``edges`` must follow ``EDGES_SCHEMA`` and point from larger to smaller nodes. Large-star and
    small-star steps alternate until every component is a star (Kiveris et al., "Connected
    Components in MapReduce and Beyond", 2014). This converges in few iterations even for long
    chains, and the edge count never grows. The neighbours of a high-degree node are never
    collected: their minimum is aggregated and joined back to the edges.
    """
    edges = save(edges.distinct())
    while True:
        symmetric = edges.selectExpr(
            "stack(2, node, root, root, node) AS (centre, neighbour)"
        )
        node_stats = save(
            symmetric.groupBy("centre").agg(
                F.least(F.min("neighbour"), F.col("centre")).alias("least"),
                F.count("*").alias("degree"),
            )
        )
        if node_stats.filter("least < centre AND degree > 1").isEmpty():
            return edges
        large_star = edges.join(node_stats, F.col("root") == F.col("centre"))
        large_star = save(large_star.selectExpr("node", "least AS root"))
        min_roots = save(large_star.groupBy("node").agg(F.min("root").alias("least")))
        small_star = large_star.join(min_roots, "node").selectExpr(
            "if(root = least, node, root) AS node", "least AS root"
        )
        edges = save(small_star.distinct())
