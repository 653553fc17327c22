"""Distributed connected components for arbitrary graphs.

Each task first runs union-find on every batch of edges it reads. Components that span batches are
then merged by alternating large-star and small-star passes (Kiveris et al., "Connected Components
in MapReduce and Beyond", 2014). The number of passes is logarithmic in the longest path length.
"""

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, when

from tillroll.operators.skew import aggregate_by_key
from tillroll.storage.workspace import materialize


def component_roots(edges: DataFrame) -> DataFrame:
    """Map each non-root `node` to `root`, the smallest node in its connected component.

    Args:
        edges: Undirected edges, as two endpoint columns of the same type.
    """
    endpoints = edges.columns
    stars = edges.select(
        greatest(*endpoints).alias("node"), least(*endpoints).alias("root")
    )
    stars = materialize(_merge_within_batches(stars))
    while not _has_converged(stars):
        stars = materialize(
            _merge_within_batches(_small_star(materialize(_large_star(stars))))
        )
    return stars.distinct()


def _has_converged(stars: DataFrame) -> bool:
    """Check that every node has exactly one root and no root points to another node."""
    assignments = stars.union(stars.select("root", "root"))
    conflicts = assignments.groupBy("node").agg(
        (F.min("root") != F.max("root")).alias("disputed")
    )
    return conflicts.filter("disputed").isEmpty()


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    min_roots = aggregate_by_key(edges, ["node"], F.min("root").alias("lowest"))
    joined_df = edges.join(min_roots.withColumnRenamed("node", "root"), "root", "left")
    return joined_df.select("node", coalesce("lowest", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_roots = aggregate_by_key(edges, ["node"], F.min("root").alias("lowest"))
    child = when(col("root") == col("lowest"), col("node")).otherwise(col("root"))
    joined_df = edges.join(min_roots, "node")
    return joined_df.select(child.alias("node"), col("lowest").alias("root")).distinct()


def _merge_within_batches(edges: DataFrame) -> DataFrame:
    """Use union-find to reduce each Arrow batch of edges to stars with the same connectivity."""

    def merge_edges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parents = {}

        def find_root(node):
            while (parent := parents.get(node, node)) != node:
                parents[node] = parents.get(parent, parent)
                node = parents[node]
            return node

        for batch in batches:
            parents.clear()
            for edge in zip(*batch.to_pydict().values()):
                min_root, max_root = sorted(map(find_root, edge))
                if min_root != max_root:
                    parents[max_root] = min_root
            nodes = list(parents)
            yield pa.record_batch(
                [nodes, list(map(find_root, nodes))], schema=batch.schema
            )

    return edges.mapInArrow(merge_edges, edges.schema)
