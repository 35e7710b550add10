"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

In each pass, every node merges into the node with the lowest hash among itself and its neighbours.
The graph shrinks by a constant factor on average, so a chain of any length takes a logarithmic
number of passes and the total work stays linear in the number of edges. Once the graph fits in one
task it is labelled there, which avoids a long tail of passes over very little data (Łącki,
Mirrokni and Włodarczyk, 2018).
"""

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.lookup import lookup_join
from tillhouse.storage.scratch import materialize

# This many edges take 8 MB.
MAX_SINGLE_TASK_EDGES = 500_000


def connected_components(
    edges: DataFrame, max_task_edges: int = MAX_SINGLE_TASK_EDGES
) -> DataFrame:
    """Label the components of an undirected edge list with integer columns ``a`` and ``b``.

    Returns ``node`` and ``component``, a representative node of its component. Nodes with only
    self-loops are excluded. The graph is contracted until at most ``max_task_edges`` edges remain.
    """
    merge_history = []
    for seed in count():
        canonical_edges = edges.filter("a != b").selectExpr(
            "least(a, b) AS a", "greatest(a, b) AS b"
        )
        edges = materialize(canonical_edges.distinct())
        if edges.count() <= max_task_edges:
            break
        merge_history.append(_assign_merge_targets(edges, seed))
        edges = _contract_edges(edges, merge_history[-1])

    labels = materialize(_label_in_single_task(edges))
    for merge_targets in reversed(merge_history):
        joined = lookup_join(
            merge_targets, labels.toDF("component", "final"), ["component"], "left"
        )
        labels = joined.select(
            "node", F.coalesce("final", "component").alias("component")
        )
    return labels


def _label_in_single_task(edges: DataFrame) -> DataFrame:
    """Label a graph of bounded size using union-find with path compression."""

    def label_components(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not (
            endpoints := [
                np.stack([batch["a"], batch["b"]], axis=1) for batch in batches
            ]
        ):
            return
        nodes, endpoints = np.unique(np.concatenate(endpoints), return_inverse=True)
        endpoints = endpoints.reshape(-1, 2)
        parent = np.arange(len(nodes))
        while len(endpoints := endpoints[endpoints[:, 0] != endpoints[:, 1]]):
            np.minimum.at(parent, endpoints.max(axis=1), endpoints.min(axis=1))
            while (parent != parent[parent]).any():
                parent = parent[parent]
            endpoints = parent[endpoints]
        yield pa.record_batch({"node": nodes, "component": nodes[parent]})

    bigint_edges = edges.selectExpr("bigint(a) AS a", "bigint(b) AS b")
    return bigint_edges.coalesce(1).mapInArrow(
        label_components, "node long, component long"
    )


def _assign_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    """Map each ``node`` to the ``component`` it merges into in this pass."""

    def hash_node(node: str) -> Column:
        return F.xxhash64(F.lit(seed), node)

    min_endpoint = F.when(hash_node("a") < hash_node("b"), F.col("a")).otherwise(
        F.col("b")
    )
    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"), min_endpoint.alias("offer")
    )
    return candidates.groupBy("node").agg(
        F.min_by("offer", hash_node("offer")).alias("component")
    )


def _contract_edges(edges: DataFrame, merge_targets: DataFrame) -> DataFrame:
    """Replace each edge endpoint with the component it merges into."""
    contracted = edges
    for endpoint in ("a", "b"):
        joined = lookup_join(
            contracted,
            merge_targets.toDF(endpoint, "component"),
            [endpoint],
            skewed_like=edges,
        )
        contracted = joined.drop(endpoint).withColumnRenamed("component", endpoint)
    return contracted
