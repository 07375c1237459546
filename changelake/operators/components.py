"""Distributed connected components for graphs too large for a single task."""

import itertools
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr

from changelake.operators.skew import join_dimension
from changelake.session import configured
from changelake.workspace import materialize

# Pickle the task function by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def build_edges_by_shared_value(
    df: DataFrame, node_col: str, value_cols: list[str]
) -> DataFrame:
    """Build edges (``a``, ``b``) connecting all nodes with the same values in ``value_cols``.

    Each node is linked to the smallest node in its group, so a value shared by n nodes produces n - 1 edges.
    """
    roots = (
        df.groupBy(*value_cols)
        .agg(F.min(node_col).alias("a"), F.max(node_col).alias("_last"))
        .filter("a != _last")
    )
    return (
        join_dimension(df, roots, value_cols, "inner")
        .selectExpr("a", f"{node_col} AS b")
        .filter("a != b")
        .distinct()
    )


def connected_components(edges: DataFrame, scratch_dir: str) -> DataFrame:
    """Label each ``node`` of the bigint edges (``a``, ``b``) with ``component``, its smallest reachable node.

    In each pass, every task contracts its partition of the edges to one root per local component. A node
    that appears in several partitions links their roots, and these links are the edges of the next pass.
    Each edge is partitioned by one of its endpoints, chosen with a new hash each pass, so even a path graph
    shrinks by a third per pass. Rebalancing spreads the edges of a high-degree node over many tasks. Each
    pass is materialized under ``scratch_dir``, so losing an executor costs at most one pass.
    """
    pass_labels = []
    with configured(edges.sparkSession, {"spark.sql.adaptive.enabled": "true"}):
        for pass_index in itertools.count():
            partition_key = expr(
                f"IF(xxhash64(a, {pass_index}) < xxhash64(b, {pass_index}), a, b)"
            )
            local_components = (
                edges.withColumn("owner", partition_key)
                .hint("rebalance", "owner")
                .select("a", "b")
                .mapInArrow(_contract_edges, "node bigint, root bigint")
                .withColumn("component", F.min("root").over(Window.partitionBy("node")))
            )
            local_components = materialize(
                local_components, f"{scratch_dir}/pass-{pass_index}"
            )
            pass_labels.append(local_components.select("node", "component").distinct())
            root_edges = local_components.filter("root != component").selectExpr(
                "root AS a", "component AS b"
            )
            if root_edges.isEmpty():
                break
            edges = root_edges.distinct()

    labels = pass_labels.pop()
    while pass_labels:
        label_mapping = labels.selectExpr("node AS component", "component AS merged")
        labels = pass_labels.pop().join(label_mapping, "component", "left")
        labels = labels.select(
            "node", coalesce("merged", "component").alias("component")
        )
    return labels


def find_min_reachable_nodes(edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the nodes of a (2, n) edge array and the smallest node reachable from each."""
    nodes, node_indices = np.unique(edges, return_inverse=True)
    a, b = node_indices.reshape(2, -1)
    root = np.arange(len(nodes))
    while len(a):
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(root[root], root):
            root = root[root]
        roots_differ = root[a] != root[b]
        a = root[a[roots_differ]]
        b = root[b[roots_differ]]
    return nodes, nodes[root]


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Map each node in a partition to the smallest node reachable through that partition's edges."""
    edge_arrays = [
        np.stack([column.to_numpy() for column in batch.columns]) for batch in batches
    ]
    if edge_arrays:
        nodes, roots = find_min_reachable_nodes(np.concatenate(edge_arrays, axis=1))
        yield pa.record_batch({"node": nodes, "root": roots})
