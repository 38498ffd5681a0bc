"""Connected components by randomized contraction (Bögeholz, Brand and Todor, ICDE 2020).

Each node is labelled with the lowest-hash node among itself and its neighbours. Nodes that share
a label are merged, which shrinks every component by a constant factor on average. The number of
iterations is therefore logarithmic even for long chains, and each processes less data than the
last. Once the remaining edges fit in one shard, they are resolved in a single step.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from askhouse.graph.edges import (
    Labelling,
    symmetrize_edges,
    compose_labellings,
    contract_edges,
)
from askhouse.operators.joins import salted_join
from askhouse.settings import ROWS_PER_SHARD
from askhouse.storage.scratch import (
    materialize,
    materialize_and_count,
    materialize_and_measure,
    release,
)


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the ``component`` (smallest member ID) and its ``size`` per non-isolated ``node``."""
    steps = []
    edges, num_edges = materialize_and_count(_simplify_edges(edges))
    while num_edges > ROWS_PER_SHARD.get(edges.sparkSession):
        steps.append(_label_by_min_neighbour(edges, seed=len(steps)))
        contracted, num_edges = materialize_and_count(
            _simplify_edges(contract_edges(edges, steps[-1]))
        )
        release(edges)
        edges = contracted
    local_components = materialize(_find_local_components(edges))
    release(edges)
    if not steps:
        return local_components

    labels, num_nodes = materialize_and_count(
        compose_labellings(
            [
                *steps,
                Labelling(
                    local_components.select("node", F.col("component").alias("label")),
                    0,
                ),
            ]
        )
    )
    release(local_components, *(step.labels for step in steps))
    components = labels.groupBy("label").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    assignments = salted_join(labels, components, "label", "node", max_rows=num_nodes)
    return assignments.select("node", "component", "size")


def find_component_labels(
    src: np.ndarray, dst: np.ndarray, num_nodes: int
) -> np.ndarray:
    """Label nodes 0 to ``num_nodes - 1`` of an in-memory graph with the smallest reachable ID."""
    labels = np.arange(num_nodes)
    while len(src):
        np.minimum.at(labels, np.maximum(src, dst), np.minimum(src, dst))
        while (labels[labels] != labels).any():
            labels = labels[labels]
        labels_differ = labels[src] != labels[dst]
        src = labels[src[labels_differ]]
        dst = labels[dst[labels_differ]]
    return labels


def _find_local_components(edges: DataFrame) -> DataFrame:
    def label_components(shard: pa.Table) -> pa.Table:
        nodes, endpoint_indices = np.unique(
            np.r_[shard["src"], shard["dst"]], return_inverse=True
        )
        labels = find_component_labels(*np.split(endpoint_indices, 2), len(nodes))
        sizes = np.bincount(labels)[labels]
        return pa.table({"node": nodes, "component": nodes[labels], "size": sizes})

    endpoints = edges.select(F.col("src").cast("long"), F.col("dst").cast("long"))
    return (
        endpoints.coalesce(1)
        .groupBy()
        .applyInArrow(label_components, "node long, component long, size long")
    )


def _label_by_min_neighbour(edges: DataFrame, seed: int) -> Labelling:
    src_hash, dst_hash = (F.xxhash64(end, F.lit(seed)) for end in ("src", "dst"))
    candidate = F.when(dst_hash < src_hash, F.col("dst")).otherwise(F.col("src"))
    labels = (
        symmetrize_edges(edges)
        .groupBy(F.col("src").alias("node"))
        .agg(
            F.min_by(candidate, F.least(src_hash, dst_hash)).alias("label"),
            F.count("*").alias("degree"),
        )
    )
    labels, max_degree = materialize_and_measure(labels, F.max("degree"))
    return Labelling(labels, max_degree)


def _simplify_edges(edges: DataFrame) -> DataFrame:
    """Deduplicate undirected edges and drop self-loops."""
    endpoints = F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias(
        "dst"
    )
    return edges.filter("src != dst").select(*endpoints).distinct()
