"""Community detection by parallel greedy modularity maximization.

Each community selects the neighbour with the highest modularity gain and merges into it, provided
that neighbour has the greater strength (weighted degree) and keeps its own label. The graph is
then contracted, and this repeats until no merge improves modularity. Where merge proposals form a
chain, a hash reseeded on each iteration decides which communities keep their labels, so about a
third of any chain merges at once.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from askhouse.graph.edges import (
    Labelling,
    symmetrize_edges,
    compose_labellings,
    contract_edges,
)
from askhouse.operators.joins import salted_join
from askhouse.storage.scratch import (
    materialize,
    materialize_and_count,
    materialize_and_measure,
    release,
)


def find_communities(edges: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``strength`` and ``community`` (the smallest member ID).

    ``edges`` must contain each undirected edge once, with a positive ``weight``.
    """
    totals = F.array(F.count(F.lit(1)), F.sum("weight"))
    arcs, (max_degree, total_strength) = materialize_and_measure(
        symmetrize_edges(edges), totals
    )
    steps = []
    while True:
        metrics = F.array(
            F.count("node"), F.count("wish"), F.coalesce(F.max("degree"), F.lit(0))
        )
        proposals = _propose_merges(arcs, max_degree, total_strength)
        proposals, (num_nodes, num_proposals, max_degree) = materialize_and_measure(
            proposals, metrics
        )
        steps.append(
            Labelling(
                materialize(_resolve_merges(proposals, max_degree, len(steps))),
                max_degree,
            )
        )
        release(proposals)
        if not num_proposals:
            break
        contracted = contract_edges(arcs, steps[-1]).groupBy("src", "dst")
        contracted = materialize(contracted.agg(F.sum("weight").alias("weight")))
        release(arcs)
        # A merged node can be adjacent to every other node, so the node count bounds its degree.
        arcs, max_degree = contracted, num_nodes

    labels, num_nodes = materialize_and_count(compose_labellings(steps[:-1] or steps))
    release(arcs, *(step.labels for step in steps))
    community_ids = labels.groupBy("label").agg(F.min("node").alias("community"))
    return salted_join(labels, community_ids, "label", "node", max_rows=num_nodes).drop(
        "label"
    )


def _propose_merges(
    arcs: DataFrame, max_degree: int, total_strength: float
) -> DataFrame:
    """Return each node's strength and merge target (``wish``): its best neighbour, if stronger."""
    strengths = arcs.groupBy("src").agg(F.sum("weight").alias("strength"))
    pairs = salted_join(
        arcs, strengths.toDF("dst", "dst_strength"), "dst", "src", max_rows=max_degree
    )
    pairs = salted_join(pairs, strengths, "src", "dst", max_rows=max_degree)
    expected_weight = (
        F.col("strength").cast("double") * F.col("dst_strength") / F.lit(total_strength)
    )
    gain = F.col("weight") - expected_weight

    # Both endpoints rank an edge identically, so the globally best edge always yields a merge.
    # Breaking ties by hash lets a chain of equal-gain edges merge at many points in parallel.
    edge_key = F.sort_array(F.array("src", "dst"))
    is_stronger = (F.col("dst_strength") > F.col("strength")) | (
        (F.col("dst_strength") == F.col("strength")) & (F.col("dst") < F.col("src"))
    )
    candidate = F.struct(
        gain,
        F.xxhash64(edge_key),
        edge_key,
        F.when(is_stronger, F.col("dst")).alias("wish"),
    )
    best_candidate = F.max(
        F.when((gain > 0) & (F.col("src") != F.col("dst")), candidate)
    )
    return pairs.groupBy(F.col("src").alias("node"), "strength").agg(
        best_candidate["wish"].alias("wish"), F.count("*").alias("degree")
    )


def _resolve_merges(proposals: DataFrame, max_degree: int, seed: int) -> DataFrame:
    """Label each node with its merge target if that target keeps its label, else with its own ID.

    A node is guaranteed to keep its label if it has no target, or if its target also proposes a
    merge and has a lower hash priority.
    """

    def flag_targets(df: DataFrame, condition: Column, flag_col: str) -> DataFrame:
        targets = df.filter(condition).select(
            F.col("node").alias("wish"), F.lit(True).alias(flag_col)
        )
        return salted_join(df, targets, "wish", "node", "left", max_degree + 1).fillna(
            {flag_col: False}
        )

    node_priority, target_priority = (
        F.xxhash64(column, F.lit(seed)) for column in ("node", "wish")
    )
    has_no_target = F.col("wish") == F.col("node")
    keeps_label = has_no_target | (
        F.col("in_chain") & (node_priority > target_priority)
    )
    nodes = proposals.withColumn("wish", F.coalesce("wish", "node"))
    nodes = flag_targets(
        flag_targets(nodes, ~has_no_target, "in_chain"), keeps_label, "is_welcome"
    )
    label = F.when(F.col("is_welcome") & ~keeps_label, F.col("wish")).otherwise(
        F.col("node")
    )
    return nodes.select("node", "strength", label.alias("label"))
