"""Connected components, computed locally with NumPy or distributed over an edge DataFrame."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillshift.llm.toolkit.skew import join_salted
from tillshift.sources.scratch import materialize, release


def merge_roots(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Merge the edges (`src[i]`, `dst[i]`) into `roots` and return the smallest node in each node's component."""
    while (unmerged := roots[src] != roots[dst]).any():
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
        roots = roots.copy()
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(roots[roots], roots):
            roots = roots[roots]
    return roots


def connected_components(raw_edges: DataFrame) -> DataFrame:
    """Label each `node` in the edges (`node`, `target`) with `root`, the smallest node in its component.

    Self-loops are ignored. Each iteration hooks every node to its smallest neighbour, reattaches its other edges
    to that neighbour and halves the tree depth, until every component is a star. The edge count never grows, a
    path graph converges in O(log n) iterations, and each iteration is materialized to shared storage.
    """
    edges = materialize(_canonicalize_edges(raw_edges, F.col("node"), F.col("target")))
    while True:
        nodes = materialize(_parents_and_degrees(edges))
        not_converged = (F.col("outgoing") > 1) | (
            (F.col("outgoing") == 1) & (F.col("size") > 0)
        )
        if nodes.filter(not_converged).isEmpty():
            release(edges)
            return nodes.select("node", F.col("parent").alias("root"))
        next_edges = materialize(_hook_to_parents(edges, nodes))
        release(edges, nodes)
        edges = next_edges


def _canonicalize_edges(edges: DataFrame, src: Column, dst: Column) -> DataFrame:
    """Direct each edge from its larger endpoint to its smaller one, dropping self-loops and duplicates."""
    endpoints = F.greatest(src, dst).alias("node"), F.least(src, dst).alias("target")
    return edges.filter(src != dst).select(*endpoints).distinct()


def _parents_and_degrees(edges: DataFrame) -> DataFrame:
    """Return each node's `parent` (itself if no neighbour is smaller), out-degree and in-degree (`size`)."""
    endpoints = edges.unionByName(
        edges.select(F.col("target").alias("node")), allowMissingColumns=True
    )
    return endpoints.groupBy("node").agg(
        F.coalesce(F.min("target"), F.col("node")).alias("parent"),
        F.count("target").alias("outgoing"),
        F.count_if(F.col("target").isNull()).alias("size"),
    )


def _hook_to_parents(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    sources = nodes.filter(F.col("outgoing") > 0).select(
        "node", "parent", F.col("outgoing").alias("size")
    )
    targets = nodes.filter(F.col("size") > 0).selectExpr(
        "node AS target", "parent AS target_parent", "size"
    )
    edges = join_salted(edges, sources, ["node"], "target").drop("size")
    edges = join_salted(edges, targets, ["target"], "node")
    new_src = F.when(F.col("target") == F.col("parent"), F.col("node")).otherwise(
        F.col("parent")
    )
    return _canonicalize_edges(edges, new_src, F.col("target_parent"))
