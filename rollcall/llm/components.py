"""Local and distributed connected components."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.llm.frames import store
from rollcall.operators.skew import join_lookup


def find_local_components(n_nodes: int, edges: np.ndarray) -> np.ndarray:
    """Label each node with the minimum node ID in its component. Node IDs start at 0."""
    roots = np.arange(n_nodes)
    while (unmerged := edges[0] != edges[1]).any():
        edges = edges[:, unmerged]
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while ((next_roots := roots[roots]) != roots).any():
            roots = next_roots
        edges = roots[edges]
    return roots


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Rewrite edges until each ``root`` is the minimum node ID in its component.

    Input edges point from a ``node`` to a smaller ``root``. The algorithm alternates large-star and
    small-star steps (Kiveris et al., 2014), which never increase the edge count and converge in few
    rounds even on long chains. Neighbours of high-degree nodes are only aggregated or joined.
    """
    edges = store(edges.filter(F.col("node") != F.col("root")).distinct())
    while not _has_converged(edges):
        # Large-star: link each root's children to that root's own minimum root.
        min_roots = _min_root_per_node(edges).withColumnRenamed("node", "root")
        with_min_root = join_lookup(edges, min_roots, ["root"], "left")
        edges = store(
            with_min_root.select("node", F.coalesce("least", "root").alias("root"))
        )
        # Small-star: link each node and its other roots to its minimum root.
        source = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
            F.col("root")
        )
        joined = join_lookup(edges, _min_root_per_node(edges), ["node"])
        edges = store(
            joined.select(source.alias("node"), F.col("least").alias("root")).distinct()
        )
    return edges


def _min_root_per_node(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("least"))


def _has_converged(edges: DataFrame) -> bool:
    """Check whether every non-root node has exactly one edge."""
    ends = edges.select(F.posexplode(F.array("root", "node")).alias("is_node", "end"))
    degrees = ends.groupBy("end").agg(
        F.max("is_node").alias("has_root"), F.count("*").alias("n")
    )
    return degrees.filter("has_root = 1 AND n > 1").count() == 0
