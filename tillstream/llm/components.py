"""Local and distributed connected components for graphs with 64-bit node IDs."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.llm.tables import materialize
from tillstream.operators.joins import salted_join, salt_count_by_frequency


def compute_spanning_edges(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a spanning forest with one edge from each non-root node to the smallest node in its component."""
    nodes, node_indices = np.unique(np.concatenate([left, right]), return_inverse=True)
    src, dst = np.split(node_indices, 2)
    root = np.arange(len(nodes))
    while len(src):
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(root, root[root]):
            root = root[root]
        roots_differ = root[src] != root[dst]
        src = root[src[roots_differ]]
        dst = root[dst[roots_differ]]
    has_parent = root != np.arange(len(nodes))
    return nodes[has_parent], nodes[root[has_parent]]


def find_component_roots(input_edges: DataFrame) -> DataFrame:
    """Given edges (``node``, ``other``), map each ``node`` to its ``root``, the smallest node in its component.

    Root nodes are omitted. Large-star and small-star steps alternate until every component is a star
    (Kiveris et al., "Connected Components in MapReduce and Beyond", 2014). The edge count never increases.
    """
    endpoints = F.col("node"), F.col("other")
    edges = input_edges.filter(endpoints[0] != endpoints[1]).select(
        F.greatest(*endpoints).alias("node"), F.least(*endpoints).alias("parent")
    )
    while True:
        edges = materialize(edges.distinct())
        degrees = (
            edges.select(F.posexplode(F.array("node", "parent")).alias("end", "centre"))
            .groupBy("centre")
            .agg(
                F.count("*").alias("degree"),
                F.bool_or(F.col("end") == 0).alias("has_parent"),
            )
        )
        if not degrees.filter(F.col("has_parent") & (F.col("degree") > 1)).count():
            return edges.withColumnRenamed("parent", "root")
        salt_count = salt_count_by_frequency(degrees, ["centre"], "degree")
        grandparent = F.coalesce("least", "parent").alias("parent")
        large_star_edges = _with_min_parent(edges, "parent", salt_count).select(
            "node", grandparent
        )
        edges = _with_min_parent(large_star_edges, "node", salt_count).select(
            F.when(F.col("parent") == F.col("least"), F.col("node"))
            .otherwise(F.col("parent"))
            .alias("node"),
            F.col("least").alias("parent"),
        )


def _with_min_parent(
    edges: DataFrame, endpoint_col: str, salt_count: Column
) -> DataFrame:
    """Add ``least``: the smallest parent of the node in ``endpoint_col``, or null if it has no parent."""
    min_parents = edges.groupBy(F.col("node").alias("centre")).agg(
        F.min("parent").alias("least")
    )
    return salted_join(
        edges.withColumn("centre", F.col(endpoint_col)),
        min_parents,
        ["centre"],
        F.xxhash64("node", "parent"),
        salt_count,
    )
