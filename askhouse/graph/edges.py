"""Utilities for transforming edge lists."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from askhouse.operators.joins import salted_join
from askhouse.operators.skew import HotKeys
from askhouse.settings import shuffle_partitions

_MIN_EDGES_PER_PARTITION = 25_000


class Labelling(NamedTuple):
    """One contraction step, mapping each ``node`` to a ``label``: its own ID or a neighbour's."""

    labels: DataFrame
    # Maximum node degree. When it is low, joins can skip hot key detection.
    max_degree: int


@contextmanager
def placed_by(
    edges: DataFrame, end: str, num_edges: int
) -> Iterator[tuple[DataFrame, HotKeys]]:
    """Yield materialized edges salted, partitioned and sorted by ``end``, along with its hot keys.

    The edges are cached in this layout, so each iteration shuffles only the other side of the
    join. Lost cache partitions are recomputed from the materialized edges.
    """
    other_end = "dst" if end == "src" else "src"
    hot_keys = HotKeys.find(edges, end, other_end, num_edges)
    target_partitions = num_edges // _MIN_EDGES_PER_PARTITION + 1
    num_partitions = min(target_partitions, shuffle_partitions(edges.sparkSession))
    partitioned_edges = hot_keys.scatter(edges, other_end).repartition(
        num_partitions, *hot_keys.join_columns
    )
    partitioned_edges = partitioned_edges.sortWithinPartitions(
        *hot_keys.join_columns
    ).persist()
    try:
        yield partitioned_edges, hot_keys
    finally:
        partitioned_edges.unpersist()


def reverse_edges(edges: DataFrame) -> DataFrame:
    return edges.withColumns({"src": F.col("dst"), "dst": F.col("src")})


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return each edge in both directions, scanning the input only once."""
    both_directions = F.array(
        F.struct("src", "dst"),
        F.struct(F.col("dst").alias("src"), F.col("src").alias("dst")),
    )
    return edges.select(F.inline(both_directions), *edges.drop("src", "dst").columns)


def relabel(
    df: DataFrame, node_col: str, labels: DataFrame, row_id: str, max_rows: int
) -> DataFrame:
    """Replace each node in ``node_col`` with its ``label``, leaving unlabelled nodes unchanged."""
    lookup = labels.select(
        F.col("node").alias(node_col), F.col("label").alias("_label")
    )
    joined = salted_join(df, lookup, node_col, row_id, "left", max_rows)
    return joined.withColumn(node_col, F.coalesce("_label", node_col)).select(
        *df.columns
    )


def contract_edges(edges: DataFrame, step: Labelling) -> DataFrame:
    """Replace both endpoints with their labels, keeping any resulting self-loops and duplicates."""
    # Assign edge IDs for salting first: after relabelling, a hub's neighbours can share a label.
    edges = edges.withColumn("_edge", F.xxhash64("src", "dst"))
    for end in ("src", "dst"):
        edges = relabel(edges, end, step.labels, "_edge", step.max_degree)
    return edges.drop("_edge")


def compose_labellings(steps: Sequence[Labelling]) -> DataFrame:
    """Return the first step's rows with each node's final label.

    Composing in reverse order limits each join to the size of its step.
    """
    labels = steps[-1].labels
    for step in reversed(steps[:-1]):
        labels = relabel(step.labels, "label", labels, "node", step.max_degree + 1)
    return labels
