"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020).

Each iteration relabels every node with the lowest-hash node among itself and its neighbours. This
merges a constant fraction of the nodes regardless of graph shape, so n nodes need O(log n)
iterations, and the edge count never grows. Every iteration is checkpointed.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabstack.operators.lookup import LookupTable
from tabstack.workspace import checkpoint_eagerly

_EDGES_PER_PARTITION = 20_000


def connected_components(edges: DataFrame) -> LookupTable:
    """Map each ``node`` in the edge list (``a``, ``b``) to its ``component``.

    A component is identified by one of its nodes. Nodes with no edge to another node are omitted.
    """
    edges = checkpoint_eagerly(_normalize_edges(edges))
    label_maps = []
    while n_edges := edges.count():
        n_partitions = math.ceil(n_edges / _EDGES_PER_PARTITION)
        edges = edges.coalesce(n_partitions)
        labels = LookupTable.of(
            _propagate_labels(edges, len(label_maps)).coalesce(n_partitions), ["node"]
        )
        label_maps.append(labels)
        for endpoint in ("a", "b"):
            edges = labels.attach(edges.withColumnRenamed(endpoint, "node"))
            edges = edges.drop("node").withColumnRenamed("component", endpoint)
        edges = checkpoint_eagerly(_normalize_edges(edges).coalesce(n_partitions))

    if not label_maps:
        return LookupTable.of_stored(edges.toDF("node", "component"), ["node"])
    components = label_maps.pop()
    for labels in reversed(label_maps):
        resolved = components.attach(labels.table.toDF("start", "node"))
        resolved = resolved.select("start", F.coalesce("component", "node"))
        components = LookupTable.of(resolved.toDF("node", "component"), ["node"])
    return components


def _normalize_edges(edges: DataFrame) -> DataFrame:
    ordered = edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return ordered.where(F.col("a") != F.col("b")).distinct()


def _propagate_labels(edges: DataFrame, iteration: int) -> DataFrame:
    def hash_node(node: str) -> Column:
        return F.xxhash64(F.lit(iteration), node)

    min_node = F.when(hash_node("a") < hash_node("b"), F.col("a")).otherwise(F.col("b"))
    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"), min_node.alias("offer")
    )
    return candidates.groupBy("node").agg(
        F.min_by("offer", hash_node("offer")).alias("component")
    )
