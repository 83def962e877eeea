"""Connected components by local contraction (Lacki, Mirrokni and Wlodarczyk, 2018)."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millwright.llm.columns import Batches, map_batches
from millwright.operators.skew import shuffle_lookup_join
from millwright.settings import IntSetting
from millwright.sources.scratch import materialize

EDGE_SCHEMA = "source long, target long"
# The graph is contracted until it has at most this many edges, then labelled in a single task.
MAX_TASK_EDGES = IntSetting("spark.millwright.llm.maxTaskEdges", 1_000_000)


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` that has an edge and its ``component``, identified by a member node.

    Each iteration merges every node into its leader: the node with the lowest hash among itself and
    its neighbours. This removes a constant fraction of the nodes regardless of topology, so long
    chains need few iterations. Leaders are chosen by a partially aggregated minimum, so the
    neighbours of a high-degree node are never collected in one task.
    """
    max_edges = MAX_TASK_EDGES.of(edges.sparkSession)
    edges = materialize(edges.select("source", "target"))
    leader_mappings = []
    while edges.count() > max_edges:
        leader_mappings.append(
            materialize(_choose_leaders(edges, seed=len(leader_mappings)))
        )
        edges = materialize(_contract_edges(edges, leader_mappings[-1]))
    labels = materialize(
        map_batches(edges.coalesce(1), _label_partition, "node long, component long")
    )
    for leaders in reversed(leader_mappings):
        joined = shuffle_lookup_join(
            leaders, labels.withColumnRenamed("node", "leader"), ["leader"]
        )
        component = F.coalesce("component", "leader").alias("component")
        labels = materialize(joined.select("node", component))
    return labels


def label_components(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Label the connected components of an in-memory graph.

    Returns the lowest node id in each node's component and the edge indices of a spanning forest.
    """
    labels = np.arange(num_nodes)
    active_edges = np.arange(len(left))
    in_forest = np.zeros(len(left), bool)
    while len(
        active_edges := active_edges[
            labels[left[active_edges]] != labels[right[active_edges]]
        ]
    ):
        endpoint_labels = labels[left[active_edges]], labels[right[active_edges]]
        low = np.minimum(*endpoint_labels)
        high = np.maximum(*endpoint_labels)
        np.minimum.at(labels, high, low)
        is_merged = labels[high] == low
        in_forest[
            active_edges[is_merged][np.unique(high[is_merged], return_index=True)[1]]
        ] = True
        while ((parents := labels[labels]) != labels).any():
            labels = parents
    return labels, np.flatnonzero(in_forest)


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    ranked_endpoints = [
        F.struct(
            F.xxhash64(F.lit(seed), endpoint).alias("rank"),
            F.col(endpoint).alias("end"),
        )
        for endpoint in edges.columns
    ]
    candidates = edges.select(
        F.explode(F.array(*edges.columns)).alias("node"),
        F.least(*ranked_endpoints).alias("offer"),
    )
    return candidates.groupBy("node").agg(F.min("offer")["end"].alias("leader"))


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    for endpoint in ("source", "target"):
        edges = shuffle_lookup_join(
            edges, leaders.toDF(endpoint, f"new_{endpoint}"), [endpoint], "inner"
        )
    endpoints = "new_source", "new_target"
    canonical_edges = edges.select(
        F.least(*endpoints).alias("source"), F.greatest(*endpoints).alias("target")
    )
    return canonical_edges.filter(F.col("source") != F.col("target")).distinct()


def _label_partition(batches: Batches) -> Batches:
    edge_arrays = [
        np.column_stack([batch["source"], batch["target"]]) for batch in batches
    ]
    if edge_arrays:
        nodes, endpoints = np.unique(
            np.concatenate(edge_arrays).ravel(), return_inverse=True
        )
        labels = label_components(len(nodes), endpoints[::2], endpoints[1::2])[0]
        yield pa.record_batch({"node": nodes, "component": nodes[labels]})
