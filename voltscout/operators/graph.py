"""Connected components by recursive graph contraction."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from voltscout.functions.sql import named_columns
from voltscout.operators.groups import ROWS_PER_TASK, skew_safe_join
from voltscout.workspace import checkpoint

# Larger partitions contract better, so once all cores are busy a partition may grow to this multiple of its target size.
_MAX_STRETCH = 20


def connected_components(
    edges_df: DataFrame, edges_per_task: int = ROWS_PER_TASK
) -> DataFrame:
    """Label each ``node`` of the edges (``src``, ``dst``, both bigint) with the smallest node ID in its ``component``.

    Edges are range-partitioned, about ``edges_per_task`` per partition, and each partition is contracted locally.
    Only nodes that appear in multiple partitions produce boundary edges, and that much smaller graph is
    solved recursively. A path within one partition is contracted in a single round, regardless of its length.
    """
    edges_df = edges_df.selectExpr(
        "greatest(src, dst) AS src", "least(src, dst) AS dst"
    )
    estimated_tasks = edges_df.count() / edges_per_task
    num_cores = edges_df.sparkSession.sparkContext.defaultParallelism
    num_partitions = math.ceil(
        max(min(estimated_tasks, num_cores), estimated_tasks / _MAX_STRETCH)
    )
    schema = "node bigint, component bigint"
    if num_partitions <= 1:
        return checkpoint(edges_df.repartition(1).mapInArrow(_contract_edges, schema))

    local_labels_df = edges_df.repartitionByRange(
        num_partitions, "src", "dst"
    ).mapInArrow(_contract_edges, schema)
    # A node has at most one label per partition, which bounds the size of the collected set.
    labels_df = checkpoint(
        local_labels_df.groupBy("node").agg(
            *named_columns(component="min(component)", all="collect_set(component)")
        )
    )
    boundary_edges_df = (
        labels_df.selectExpr("explode(all) AS src", "component AS dst")
        .filter("src <> dst")
        .distinct()
    )
    return relabel(
        labels_df.drop("all"),
        "component",
        connected_components(checkpoint(boundary_edges_df), edges_per_task),
    )


def relabel(df: DataFrame, column: str, components_df: DataFrame) -> DataFrame:
    """Replace the node IDs in ``column`` with their component IDs; isolated nodes keep their own ID."""
    labelled_df = skew_safe_join(
        df.selectExpr(f"{column} AS node", "struct(*) AS row"),
        components_df,
        ["node"],
        "left",
    )
    return labelled_df.selectExpr(
        *(
            f"coalesce(component, node) AS {name}" if name == column else f"row.{name}"
            for name in df.columns
        )
    )


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Run vectorized union-find, linking each edge's larger root to the smaller until its endpoints share a root."""
    edge_arrays = [
        np.stack([column.to_numpy() for column in batch.columns]) for batch in batches
    ]
    if not edge_arrays:
        return
    nodes, endpoints = np.unique(
        np.concatenate(edge_arrays, axis=1), return_inverse=True
    )
    endpoints = endpoints.reshape(2, -1)
    parent = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    yield pa.record_batch({"node": nodes, "component": nodes[parent]})
