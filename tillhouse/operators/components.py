"""Connected components by randomised contraction.

Based on Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020). Each
iteration labels every node with the lowest-hash node among itself and its neighbours, then rewrites
the edges to connect those labels. The graph shrinks by a constant fraction per iteration, so a
chain of n nodes takes about log n iterations, whereas label propagation would take n.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    when,
    xxhash64,
)

from tillhouse.sources.scratch import materialize, workspace


def connected_components(edges: DataFrame) -> DataFrame:
    """Return `node` and `component` for every node in the edge list (`a`, `b`), ignoring self-loops.

    `component` is the id of a representative node, shared by all nodes in the component.
    """
    with workspace(edges.sparkSession) as run_outside_workspace:
        edges = materialize(edges.select("a", "b").filter("a <> b"), "edges")
        label_stack = []
        for seed in count():
            label_stack.append(materialize(_compute_labels(edges, seed), "labels"))
            edges = materialize(_contract_edges(edges, label_stack[-1]), "edges")
            if edges.isEmpty():
                break
        labels = label_stack.pop()
        while label_stack:
            labels = _relabel(label_stack.pop(), "component", labels)
        return run_outside_workspace(
            materialize, labels.select("node", "component"), "components"
        )


def _compute_labels(edges: DataFrame, seed: int) -> DataFrame:
    min_hash_node = when(
        xxhash64(lit(seed), "a") < xxhash64(lit(seed), "b"), col("a")
    ).otherwise(col("b"))
    candidates = edges.select(
        explode(array("a", "b")).alias("node"), min_hash_node.alias("candidate")
    )
    sort_key = struct(xxhash64(lit(seed), "candidate"), "candidate")
    return candidates.groupBy("node").agg(
        F.min(sort_key)["candidate"].alias("component")
    )


def _contract_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    relabeled_edges = _relabel(_relabel(edges, "a", labels), "b", labels).filter(
        "a <> b"
    )
    return relabeled_edges.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    ).distinct()


def _relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace the nodes in `column` with their labels. Nodes without a label are left unchanged."""
    label_mapping = labels.select(
        col("node").alias(column), col("component").alias("_label")
    )
    return (
        df.join(label_mapping, column, "left")
        .withColumn(column, coalesce("_label", column))
        .drop("_label")
    )
