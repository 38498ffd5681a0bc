"""PageRank and HITS."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from askhouse.graph.edges import placed_by, reverse_edges
from askhouse.operators.joins import salted_join
from askhouse.storage.scratch import (
    materialize_and_count,
    materialize_and_measure,
    release,
)

# HITS is linear, so scores only need normalizing often enough to stay within a double's range.
_HITS_ITERATIONS_PER_WRITE = 2


@contextmanager
def _score_propagator(
    edges: DataFrame, num_edges: int
) -> Iterator[Callable[..., DataFrame]]:
    """Yield a function that sums ``weight`` times the ``score`` of each ``src``, per ``dst``."""
    with placed_by(edges, "src", num_edges) as (partitioned_edges, hot_keys):

        def propagate(scores: DataFrame, base_score: float = 0.0) -> DataFrame:
            src_scores = hot_keys.replicate(scores.withColumnRenamed("node", "src"))
            contribution = F.col("weight") * (
                F.coalesce("score", F.lit(0.0)) + base_score
            )
            joined = partitioned_edges.join(src_scores, hot_keys.join_columns, "left")
            return joined.groupBy(F.col("dst").alias("node")).agg(
                F.sum(contribution).alias("score")
            )

        yield propagate


def page_rank(
    edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute ``in_degree`` and PageRank ``rank`` for each ``node`` in the edge list.

    Duplicate edges count once and self-loops are ignored. A node's rank is the sum of its incoming
    contributions plus a uniform share of the teleportation and dangling-node mass. Ranks sum to 1.
    """
    edges = edges.filter("src != dst").select("src", "dst").distinct()
    edges, num_edges = materialize_and_count(edges)
    endpoints = edges.select(F.posexplode(F.array("src", "dst")).alias("end", "node"))
    degrees = endpoints.groupBy("node").agg(
        F.count_if(F.col("end") == 0).alias("out_degree"),
        F.count_if(F.col("end") == 1).alias("in_degree"),
    )
    nodes, num_nodes = materialize_and_count(degrees)
    src_degrees = nodes.withColumnRenamed("node", "src")
    weighted = salted_join(edges, src_degrees, "src", "dst", max_rows=num_edges)
    weighted = weighted.select(
        "src", "dst", (damping / F.col("out_degree")).alias("weight")
    )

    scores = nodes.select("node", F.lit(0.0).alias("score")).limit(0)
    base_rank = 1 / max(num_nodes, 1)
    with _score_propagator(weighted, num_edges) as propagate:
        for iteration in range(iterations if num_edges else 0):
            previous_scores = scores
            scores, total = materialize_and_measure(
                propagate(scores, base_rank), F.sum("score")
            )
            base_rank = (1 - total) / num_nodes
            if iteration:
                release(previous_scores)
    rank = F.coalesce("score", F.lit(0.0)) + base_rank
    return nodes.join(scores, "node", "left").select(
        "node", "in_degree", rank.alias("rank")
    )


def hits(edges: DataFrame, iterations: int = 10) -> DataFrame:
    """Compute HITS ``authority`` and ``hub`` scores per ``node``, given positive edge ``weight``.

    Good hubs link to good authorities. Hub scores start at 1, and each score column sums to 1.
    """
    if iterations < 1:
        raise ValueError("HITS needs at least one iteration")
    edges, num_edges = materialize_and_count(edges)
    empty_scores = edges.select(
        F.col("src").alias("node"), F.lit(0.0).alias("score")
    ).limit(0)
    with (
        _score_propagator(edges, num_edges) as propagate_forward,
        _score_propagator(reverse_edges(edges), num_edges) as propagate_backward,
    ):
        authorities, checkpoints = propagate_forward(empty_scores, base_score=1.0), []
        for iteration in range(1, iterations):
            if iteration % _HITS_ITERATIONS_PER_WRITE == 0:
                authorities = _materialize_and_normalize(authorities, checkpoints)
            authorities = propagate_forward(propagate_backward(authorities))
        authorities = _materialize_and_normalize(authorities, checkpoints)
        hubs = _materialize_and_normalize(propagate_backward(authorities), [])
    scores = authorities.toDF("node", "authority").join(
        hubs.toDF("node", "hub"), "node", "full"
    )
    return scores.fillna(0.0, ["authority", "hub"])


def _materialize_and_normalize(
    scores: DataFrame, checkpoints: list[DataFrame]
) -> DataFrame:
    """Materialize the scores, release and replace ``checkpoints``, and normalize to sum to 1."""
    scores, total = materialize_and_measure(scores, F.sum("score"))
    release(*checkpoints)
    checkpoints[:] = [scores]
    return scores.withColumn("score", F.col("score") / F.lit(total))
