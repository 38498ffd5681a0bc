"""Directed graph traversal: chain roots and shortest paths to the nearest goal node."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from askhouse.graph.edges import placed_by
from askhouse.operators.joins import salted_join, union_all
from askhouse.storage.scratch import (
    materialize,
    materialize_and_count,
    materialize_and_measure,
    materialize_in_scope,
    release,
)

_MAX_ROUTE_PARTS = 8


def find_chain_roots(pointers: DataFrame, length_col: str | None = None) -> DataFrame:
    """Add the ``root`` each ``src`` reaches by following ``dst``, and the distance in ``hops``.

    Each node must have at most one pointer, whose length is ``length_col`` or one hop by default.
    Both output columns are null if the chain leads into a cycle.

    Pointer jumping doubles the distance covered on each iteration, so a chain of length n takes
    about log2(n) iterations. Resolved nodes are not materialized again.
    """
    hops = F.col(length_col) if length_col else F.lit(1)
    initial_state = {
        "root": F.col("dst"),
        "hops": hops.cast("long"),
        "done": F.lit(False),
    }
    active, num_active = materialize_and_count(pointers.withColumns(initial_state))
    resolved = []
    while num_active:
        successors = union_all([active, *resolved]).select(
            F.col("src").alias("root"), F.struct("root", "hops", "done").alias("onward")
        )
        updated = salted_join(
            active, successors, "root", "src", "left", num_active
        ).select(
            *pointers.columns,
            F.coalesce("onward.root", "root").alias("root"),
            (F.col("hops") + F.coalesce("onward.hops", F.lit(0))).alias("hops"),
            F.coalesce("onward.done", F.lit(True)).alias("done"),
        )
        updated, num_resolved = materialize_and_measure(updated, F.count_if("done"))
        # The active node nearest a root always resolves, so no progress means only cycles remain.
        if not num_resolved:
            break
        resolved.append(updated.filter("done"))
        active = updated.filter("NOT done")
        num_active = num_active - num_resolved
    cyclic = active.withColumns(
        {name: F.when(F.col("done"), F.col(name)) for name in initial_state}
    )
    return union_all([cyclic, *resolved]).drop("done")


def find_nearest_targets(
    edges: DataFrame, goals: DataFrame, shortcut_after: int = 10
) -> DataFrame:
    """Return the nearest ``goal`` and its distance in ``hops`` for each ``node`` that reaches one.

    ``goals`` is a single column of distinct nodes, which are excluded from the output. Ties go to
    the smallest goal ID. The search runs backwards from all goals at once and usually converges
    in a few iterations. After ``shortcut_after`` iterations, and whenever the count doubles, dead
    ends are pruned and chains are compressed to avoid traversing long ones node by node.

    Each iteration shuffles and materializes only the routes it finds; edges are not reshuffled.
    """
    edges, num_edges = materialize_and_count(
        _select_shortest_edges(edges.withColumn("length", F.lit(1)))
    )
    goals = materialize(goals.toDF("node"))
    reachable_goals = goals.join(
        edges.select(F.col("dst").alias("node")).distinct(), "node", "left_semi"
    )
    routes = _Routes()
    routes.add(
        reachable_goals.withColumns(
            {"hops": F.lit(0).cast("long"), "goal": F.col("node")}
        )
    )

    max_iterations = shortcut_after
    total_iterations = 0
    while not _relax_routes(routes, edges, num_edges, max_iterations):
        total_iterations += max_iterations
        shortcuts = materialize_in_scope(_build_shortcuts, edges, num_edges, goals)
        release(edges)
        edges = shortcuts
        num_edges = shortcuts.count()
        max_iterations = max(1, total_iterations)
    return routes.best().join(goals, "node", "left_anti")


class _Routes:
    """Discovered routes, stored in a few materialized parts. Each node's shortest route is used."""

    def __init__(self) -> None:
        self._sizes: dict[DataFrame, int] = {}

    def best(self) -> DataFrame:
        return _select_shortest_routes(union_all(self._sizes))

    def add(self, routes: DataFrame) -> tuple[DataFrame, int]:
        """Materialize the routes as a new part, compacting smaller parts if there are too many."""
        new_part, size = materialize_and_count(routes)
        if len(self._sizes) == _MAX_ROUTE_PARTS:
            small_parts = sorted(self._sizes, key=self._sizes.get)[:-2]
            merged, merged_size = materialize_and_count(
                _select_shortest_routes(union_all(small_parts))
            )
            release(*small_parts)
            self._sizes = {
                part: n for part, n in self._sizes.items() if part not in small_parts
            }
            self._sizes[merged] = merged_size
        self._sizes[new_part] = size
        return new_part, size

    def improvements(self, candidates: DataFrame) -> DataFrame:
        """Return candidates that improve on their node's best route. Input must be materialized."""
        existing = union_all(self._sizes).join(candidates, "node", "left_semi")
        return _select_shortest_routes(candidates.unionByName(existing)).join(
            existing, candidates.columns, "left_anti"
        )


def _relax_routes(
    routes: _Routes, edges: DataFrame, num_edges: int, max_iterations: int
) -> bool:
    """Extend routes backwards by up to ``max_iterations`` edges; return whether they converged."""
    frontier = routes.best()
    with placed_by(edges, "dst", num_edges) as (partitioned_edges, hot_keys):
        for _ in range(max_iterations):
            dst_routes = hot_keys.replicate(frontier.withColumnRenamed("node", "dst"))
            candidates = partitioned_edges.join(
                dst_routes, hot_keys.join_columns
            ).select(
                F.col("src").alias("node"),
                (F.col("hops") + F.col("length")).alias("hops"),
                "goal",
            )
            candidates = materialize(_select_shortest_routes(candidates))
            frontier, num_improved = routes.add(routes.improvements(candidates))
            release(candidates)
            if not num_improved:
                return True
    return False


def _select_shortest_routes(routes: DataFrame) -> DataFrame:
    shortest = F.min(F.struct("hops", "goal")).alias("route")
    return routes.groupBy("node").agg(shortest).select("node", "route.*")


def _select_shortest_edges(edges: DataFrame) -> DataFrame:
    """Keep the shortest edge for each ``(src, dst)`` pair and drop self-loops."""
    return (
        edges.filter("src != dst")
        .groupBy("src", "dst")
        .agg(F.min("length").alias("length"))
    )


def _build_shortcuts(edges: DataFrame, num_edges: int, goals: DataFrame) -> DataFrame:
    """Prune dead ends and compress chains while preserving every node's nearest goal.

    A shortest route never backtracks or continues past a goal. An edge with no successor is thus
    needed only if it ends at a goal, and an edge with a single successor can be extended along it.
    """
    edges = salted_join(
        edges, goals.select("node").toDF("src"), "src", "dst", "left_anti", num_edges
    )
    goal_lookup = goals.select("node", "node").toDF("dst", "goal")
    flagged_edges = salted_join(
        _with_successors(edges, num_edges), goal_lookup, "dst", "src", "left", num_edges
    )
    retained_edges = flagged_edges.filter("num_ways > 0 OR goal IS NOT NULL")
    edges, num_edges = materialize_and_count(_select_shortest_edges(retained_edges))

    transitions = materialize(_with_successors(edges, num_edges))
    edge_key = F.array("src", "dst")
    pointers = transitions.filter("num_ways = 1").select(
        edge_key, F.array("dst", "way_on"), "length"
    )
    chains = find_chain_roots(pointers.toDF("src", "dst", "length"), "length").drop(
        "length"
    )
    terminal_edges = transitions.filter("num_ways != 1").select("src", "dst", "length")
    terminal_lengths = terminal_edges.select(edge_key.alias("root"), "length")
    shortcuts = salted_join(
        chains, terminal_lengths, "root", "src", max_rows=num_edges
    ).select(F.col("src")[0], F.col("root")[1], F.col("hops") + F.col("length"))
    return _select_shortest_edges(terminal_edges.union(shortcuts))


def _with_successors(edges: DataFrame, num_edges: int) -> DataFrame:
    """Count non-backtracking successors (``num_ways``, capped at 2) and pick one (``way_on``)."""
    outgoing = edges.groupBy("src").agg(
        F.array(F.min("dst"), F.max("dst")), F.count("*")
    )
    joined = salted_join(
        edges, outgoing.toDF("dst", "exits", "degree"), "dst", "src", "left", num_edges
    )
    successors = F.array_except("exits", F.array("src"))
    num_successors = (
        F.when(F.isnull("degree"), 0)
        .when(F.col("degree") > 2, 2)
        .otherwise(F.size(successors))
    )
    return joined.select(
        *edges.columns,
        num_successors.alias("num_ways"),
        F.get(successors, 0).alias("way_on"),
    )
