"""Connected components by randomised contraction.

Implements Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE
2020). The algorithm needs only aggregations and equi-joins, and the graph shrinks at every step.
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
    xxhash64,
)

from feedhouse.sources.scratch import materialize, scratch_tables
from feedhouse.sources.tally import WriteMetrics


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Label each node of an undirected edge list (``node``, ``neighbour``) with its ``component``.

    The label is one of the component's nodes. Nodes with no edge to another node are omitted.

    Each step merges every node into the member of its neighbourhood with the lowest hash, salted
    by the step number. This removes a constant fraction of the nodes on average, so even a long
    chain contracts in a logarithmic number of steps. The loop ends when no edges remain.
    """
    with scratch_tables(edges_df.sparkSession) as checkpoint:
        leader_dfs = []
        edges_df = checkpoint(_normalize_edges(edges_df))
        for step in count():
            leader_dfs.append(checkpoint(_choose_leaders(edges_df, step)))
            metrics = WriteMetrics(F.count("*"))
            edges_df = checkpoint(
                metrics.watch(
                    _normalize_edges(_relabel_edges(edges_df, leader_dfs[-1]))
                )
            )
            if metrics.figures() == [0]:
                break

        # Resolve labels in reverse step order to keep most of these joins small.
        labels_df = leader_dfs.pop()
        for leaders_df in reversed(leader_dfs):
            resolved_df = labels_df.toDF("leader", "_final")
            labels_df = leaders_df.join(resolved_df, "leader", "left").select(
                "node", coalesce("_final", "leader").alias("leader")
            )
        return materialize(labels_df.withColumnRenamed("leader", "component"))


def _normalize_edges(edges_df: DataFrame) -> DataFrame:
    endpoints = ("node", "neighbour")
    return (
        edges_df.filter(col("node") != col("neighbour"))
        .select(
            least(*endpoints).alias("node"), greatest(*endpoints).alias("neighbour")
        )
        .distinct()
    )


def _choose_leaders(edges_df: DataFrame, step: int) -> DataFrame:
    candidates = [
        struct(
            xxhash64(lit(step), endpoint).alias("rank"), col(endpoint).alias("leader")
        )
        for endpoint in ("node", "neighbour")
    ]
    return (
        edges_df.select(
            least(*candidates).alias("best"), explode(array("node", "neighbour"))
        )
        .groupBy(col("col").alias("node"))
        .agg(F.min("best")["leader"].alias("leader"))
    )


def _relabel_edges(edges_df: DataFrame, leaders_df: DataFrame) -> DataFrame:
    for endpoint in ("node", "neighbour"):
        edges_df = edges_df.join(leaders_df.toDF(endpoint, "_leader"), endpoint).drop(
            endpoint
        )
        edges_df = edges_df.withColumnRenamed("_leader", endpoint)
    return edges_df
