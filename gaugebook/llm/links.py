"""Cluster near duplicates by running connected components on the edges found within each task.

Instead of emitting every matching pair, a task merges its pairs locally and emits one edge per row, to
the first row of its local component. The output is therefore linear in the size of a duplicate cluster.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, nullif, struct, xxhash64

from gaugebook.operators.components import connected_components

NODE_TYPE = "struct<id: bigint, content: bigint>"

_NULL_ID_SENTINEL = 2**63 - 1


def build_node(row_id: Column | str, content: Column | str) -> Column:
    """Build a row's graph node key. Nodes sort by id, nulls last; a content hash disambiguates duplicate ids."""
    non_null_id = coalesce(row_id, lit(_NULL_ID_SENTINEL)).cast("bigint")
    return struct(non_null_id.alias("id"), xxhash64(content).alias("content"))


def get_row_id(node: Column) -> Column:
    """Extract the row id from a node, mapping the sentinel back to null."""
    return nullif(node["id"], lit(_NULL_ID_SENTINEL))


def with_component_roots(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``root``, the minimum node of each connected component, given edges between ``node`` and ``local_root``."""
    roots = connected_components(
        edges.select(col("node").alias("a"), col("local_root").alias("b"))
    )
    return nodes.join(roots, "node", "left").withColumn(
        "root", coalesce("root", "node")
    )


def merge_groups(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge pairs with vectorised union-find, updating ``roots`` in place to each component's minimum index."""
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents
