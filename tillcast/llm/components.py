"""Distributed connected components using iterative graph contraction."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    explode,
    size,
    sort_array,
    xxhash64,
)

from tillcast.llm.corpus import stage
from tillcast.llm.skew import salted_join


def label_components(
    nodes: DataFrame, edges: DataFrame, task_links: int = 500_000
) -> DataFrame:
    """Add `component`, the minimum reachable label, to `nodes` (`node` long, `label`).

    Each task runs union-find on `task_links` of the `edges` (`a`, `b`) at a time, using the minimum
    node as each local cluster's root. Clusters that share a node form the next iteration's edges,
    so the graph only shrinks, and a high-degree node adds one shuffle row per task regardless of
    its degree. Nodes are ordered by a bijective hash, which makes the number of iterations
    logarithmic in the length of a chain.
    """
    edges = edges.select(xxhash64("a").alias("a"), xxhash64("b").alias("b"))
    root_mappings = []
    while num_edges := edges.count():
        coalesced = edges.coalesce(-(-num_edges // task_links))
        local_roots = coalesced.mapInArrow(
            partial(_local_clusters, task_links), "at long, root long"
        )
        root_sets = stage(
            local_roots.groupBy("at").agg(sort_array(collect_set("root")).alias("all"))
        )
        minimum = col("all")[0]
        other_roots = F.slice("all", 2, size("all"))
        root_mappings.append(root_sets.select("at", minimum.alias("root")))
        edges = root_sets.select(minimum.alias("a"), explode(other_roots).alias("b"))
    if not root_mappings:
        return nodes.withColumn("component", col("label"))

    roots = root_mappings.pop()
    for mapping in reversed(root_mappings):
        resolved = salted_join(
            mapping, roots.toDF("root", "final"), ["root"], ["at"], "left"
        )
        roots = stage(resolved.select("at", coalesce("final", "root").alias("root")))
    node_roots = stage(
        nodes.select("node", "label").join(roots, xxhash64("node") == col("at"))
    )
    minimum = node_roots.groupBy("root").agg(F.min("label").alias("component"))
    labelled = salted_join(node_roots, minimum, ["root"], ["node"]).select(
        "node", "component"
    )
    component = coalesce("component", "label")
    return nodes.join(labelled, "node", "left").withColumn("component", component)


def union_clusters(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Union the clusters at indices `a` and `b` in place. Each root is its cluster's min index."""
    while (disjoint := roots[a] != roots[b]).any():
        a, b = roots[a[disjoint]], roots[b[disjoint]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots[:] = grandparents


def _local_clusters(
    limit: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def find_roots(edges: np.ndarray) -> pa.RecordBatch:
        nodes, node_indices = np.unique(edges.ravel(), return_inverse=True)
        roots = np.arange(len(nodes))
        union_clusters(roots, node_indices[0::2], node_indices[1::2])
        return pa.record_batch({"at": nodes, "root": nodes[roots]})

    edge_buffer = np.empty((0, 2), np.int64)
    for batch in batches:
        edge_buffer = np.concatenate(
            [edge_buffer, np.column_stack([batch["a"], batch["b"]])]
        )
        while len(edge_buffer) >= limit:
            yield find_roots(edge_buffer[:limit])
            edge_buffer = edge_buffer[limit:]
    yield find_roots(edge_buffer)
