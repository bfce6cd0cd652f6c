"""Connected components by union-find, with a bounded number of edges per task."""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count

from tillhouse.llm.steps import settle
from tillhouse.operators.components import connected_components

LINKS_PER_TASK = 1_000_000


def find_roots(num_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the smallest node connected to each of the nodes 0 to `num_nodes - 1` by the edges (`src`, `dst`).

    Unions are vectorized: every edge attaches its larger root to the smaller, followed by full path compression.
    """
    parent = np.arange(num_nodes)
    while len(src):
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        roots_differ = parent[src] != parent[dst]
        src = parent[src[roots_differ]]
        dst = parent[dst[roots_differ]]
    return parent


def compute_component_roots(
    edges: DataFrame, links_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Return each `node` with its `root`, the smallest id in its component, given materialized edges (`a`, `b`).

    Each task runs union-find on its own partition. Trees that share a node across tasks form a much smaller
    graph of roots, which is contracted with joins. No task needs to hold an entire component.
    """
    num_partitions = max(math.ceil(edges.count() / links_per_task), 1)
    forests = edges.coalesce(num_partitions).mapInArrow(
        partial(_build_partition_forests, links_per_task), "node long, root long"
    )
    forests = settle(forests, "forests")
    min_roots = settle(
        forests.groupBy("node").agg(
            F.min("root").alias("root"), count("*").alias("trees")
        ),
        "roots",
    )
    shared_nodes = min_roots.filter("trees > 1").select("node", col("root").alias("b"))
    if shared_nodes.isEmpty():
        return min_roots.drop("trees")
    root_edges = (
        forests.join(shared_nodes, "node")
        .select(col("root").alias("a"), "b")
        .distinct()
    )
    components = connected_components(root_edges)
    component_min_ids = components.groupBy("component").agg(
        F.min("node").alias("smallest")
    )
    root_mapping = components.join(component_min_ids, "component").select(
        col("node").alias("root"), "smallest"
    )
    return min_roots.join(root_mapping, "root", "left").select(
        "node", coalesce("smallest", "root").alias("root")
    )


def _build_partition_forests(
    limit: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        for start in range(0, len(batch), limit):
            buffer.append(batch.slice(start, limit))
            if sum(map(len, buffer)) >= limit:
                yield _build_forest(pa.Table.from_batches(buffer))
                buffer = []
    if buffer:
        yield _build_forest(pa.Table.from_batches(buffer))


def _build_forest(edges: pa.Table) -> pa.RecordBatch:
    nodes, endpoints = np.unique(
        np.concatenate([edges["a"].to_numpy(), edges["b"].to_numpy()]),
        return_inverse=True,
    )
    roots = find_roots(len(nodes), endpoints[: len(edges)], endpoints[len(edges) :])
    return pa.record_batch({"node": nodes, "root": nodes[roots]})
