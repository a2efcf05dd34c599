"""Connected components for duplicate graphs, which are mostly stars and small cliques."""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from feedhouse.llm.arrays import splitmix64
from feedhouse.llm.corpus import Store
from feedhouse.llm.tasks import map_tasks


def with_components(
    nodes: DataFrame, edges: DataFrame, store: Store, links_per_task: int = 1_000_000
) -> DataFrame:
    """Add a ``component`` column to ``nodes``, given materialized ``edges`` between ``node`` ids.

    Each task finds the components in its partition of the edges and contracts each to a random
    root. A node that appears in several partitions connects its roots, forming the next, smaller
    graph. A large star is therefore never collected into one task, and a chain converges in a
    logarithmic number of iterations.
    """
    levels = []
    edges = edges.toDF("left", "right").filter(col("left") != col("right"))
    while edge_count := edges.count():
        partitioned = edges.repartition(math.ceil(edge_count / links_per_task))
        roots = store(
            map_tasks(
                partitioned,
                partial(_contract_components, len(levels)),
                "node long, root long",
            )
        )
        levels.append(
            store(roots.groupBy("node").agg(F.min("root").alias("component")))
        )
        unmerged = roots.join(levels[-1], "node").filter("root != component")
        edges = store(
            unmerged.select("root", "component").distinct().toDF("left", "right")
        )

    labels = None
    for level in reversed([nodes.withColumn("component", col("node")), *levels]):
        labels = level if labels is None else _relabel(level, labels)
    return labels


def connected_component_labels(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Label each node in ``range(num_nodes)`` with the smallest node id in its component."""
    parent = np.arange(num_nodes)
    while len(left):
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        unmerged = parent[left] != parent[right]
        left = parent[left[unmerged]]
        right = parent[right[unmerged]]
    return parent


def _contract_components(
    seed: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple]:
    if not (partition := list(batches)):
        return
    endpoints = np.concatenate(
        [batch[side].to_numpy() for side in ("left", "right") for batch in partition]
    )
    ranks = splitmix64(splitmix64(endpoints.view(np.uint64)) + np.uint64(seed))
    _, first_indices, local_ids = np.unique(
        ranks, return_index=True, return_inverse=True
    )
    nodes = endpoints[first_indices]
    yield nodes, nodes[connected_component_labels(len(nodes), *np.split(local_ids, 2))]


def _relabel(labels: DataFrame, next_labels: DataFrame) -> DataFrame:
    mapping = next_labels.select("node", "component").toDF("component", "merged")
    joined = labels.join(mapping, "component", "left")
    return joined.withColumn("component", coalesce("merged", "component")).drop(
        "merged"
    )
