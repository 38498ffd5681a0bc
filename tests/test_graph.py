from collections import Counter, defaultdict
from itertools import combinations, pairwise
from random import Random

import numpy as np
import pytest

from askhouse.graph.centrality import hits, page_rank
from askhouse.graph.communities import find_communities
from askhouse.graph.components import connected_components
from askhouse.graph.edges import Labelling, contract_edges
from askhouse.graph.paths import find_chain_roots, find_nearest_targets
from askhouse.graph.queries import tag_communities
from askhouse.settings import ROWS_PER_SHARD, session_options
from askhouse.storage.scratch import materialize
from tests.support import (
    query_archive,
    assert_rows_equal,
    make_df,
    rows_on_disk,
    collect_tuples,
)

EDGES_SCHEMA = "src long, dst long"


def random_edges(seed, num_nodes, num_edges):
    rng = Random(seed)
    return [
        (rng.randrange(num_nodes), rng.randrange(num_nodes)) for _ in range(num_edges)
    ]


def test_contract_edges_avoids_partition_skew_on_star_graph(spark):
    star_df = spark.range(1, 100_001).selectExpr("id AS src", "0L AS dst")
    labelling = Labelling(
        spark.range(100_001).selectExpr("id AS node", "id % 1 AS label"), 100_000
    )
    options = {
        "spark.sql.adaptive.enabled": False,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    with session_options(spark, {**options, ROWS_PER_SHARD.key: 2000}):
        partition_ids_df = contract_edges(materialize(star_df), labelling).selectExpr(
            "spark_partition_id() AS task"
        )
        assert (
            max(
                size
                for _, size in collect_tuples(partition_ids_df.groupBy("task").count())
            )
            < 30_000
        )


@pytest.mark.parametrize("shard_rows", [60, 1000])
def test_connected_components_of_long_chain_star_and_cycle(spark, shard_rows):
    chain = list(pairwise(range(500)))
    star = [(leaf, 1050) for leaf in range(1000, 1050)]
    other_edges = [(-1, -2), (-2, -3), (-3, -1), (-2, -1), (7000, 7000), (7001, None)]
    with session_options(spark, {ROWS_PER_SHARD.key: shard_rows}):
        components_df = connected_components(
            make_df(spark, EDGES_SCHEMA, chain + star + other_edges)
        )
    assert_rows_equal(
        components_df,
        [
            (node, nodes[0], len(nodes))
            for nodes in (range(500), range(1000, 1051), range(-3, 0))
            for node in nodes
        ],
    )


def test_find_chain_roots_resolves_chains_and_returns_null_for_cycles(spark):
    chain = list(pairwise(range(130)))
    cyclic_edges = [(200, 201), (201, 202), (202, 200), (203, 200), (204, 204)]
    assert_rows_equal(
        find_chain_roots(make_df(spark, EDGES_SCHEMA, chain + cyclic_edges)),
        [(*edge, 129, 129 - edge[0]) for edge in chain]
        + [(*e, None, None) for e in cyclic_edges],
    )


def bfs_shortest_paths(edges, targets):
    shortest = {target: (0, target) for target in targets}
    while candidates := [
        (src, shortest[dst])
        for src, dst in edges
        if dst in shortest and src not in shortest
    ]:
        for node, (hops, target) in sorted(candidates):
            shortest.setdefault(node, (hops + 1, target))
    return [(node, *path) for node, path in shortest.items() if node not in targets]


@pytest.mark.parametrize("shortcut_after", [0, 2, 100])
def test_find_nearest_targets_matches_bfs(spark, shortcut_after):
    edges = random_edges(1, 60, 110)
    targets = [3, 7, 11, 99]
    result_df = find_nearest_targets(
        make_df(spark, EDGES_SCHEMA, edges),
        make_df(spark, "id long", zip(targets)),
        shortcut_after,
    )
    assert_rows_equal(result_df, bfs_shortest_paths(edges, targets))


def test_find_nearest_targets_through_high_degree_nodes(spark, as_if_large):
    edges = [(node, 50) for node in range(30)] + [(50, 51), (51, 52), (52, 53)]
    edges += [(53, node) for node in range(60, 90)]
    targets_df = make_df(spark, "id long", [(70,), (80,)])
    result_df = find_nearest_targets(
        make_df(spark, EDGES_SCHEMA, edges), targets_df, shortcut_after=0
    )
    assert_rows_equal(result_df, bfs_shortest_paths(edges, [70, 80]))


def test_find_nearest_targets_shortcuts_long_chains_with_dead_ends(
    spark, scratch_folders
):
    undirected = [*pairwise(range(301)), *((node, -node) for node in range(1, 300, 2))]
    directed = [*pairwise([*range(1000, 1300), 150])]
    dead_ends = [
        edge
        for node in range(1000, 1300)
        for edge in pairwise([node, -node, node + 1000])
    ]
    edges = undirected + [edge[::-1] for edge in undirected] + directed + dead_ends
    result_df = find_nearest_targets(
        make_df(spark, EDGES_SCHEMA, edges),
        make_df(spark, "id long", [(0,), (300,)]),
        1,
    )
    assert_rows_equal(result_df, bfs_shortest_paths(edges, [0, 300]))
    assert len(scratch_folders) < 60


def test_find_nearest_targets_stores_each_path_once_across_iterations(
    spark, scratch_folders
):
    edges = list(pairwise(range(12, -1, -1)))
    targets = [0, *range(100, 400)]
    result_df = find_nearest_targets(
        make_df(spark, EDGES_SCHEMA, edges),
        make_df(spark, "id long", zip(targets)),
        100,
    )
    assert_rows_equal(result_df, bfs_shortest_paths(edges, targets))
    remaining_folders = [folder for folder in scratch_folders if folder.exists()]
    assert len(remaining_folders) <= 10
    assert sum(map(rows_on_disk, remaining_folders)) == len(edges) + len(targets) + 13


def test_page_rank_matches_power_iteration(spark, any_size, scratch_folders):
    edges = random_edges(2, 12, 25) + [(0, node) for node in range(12)]
    adjacency = np.zeros((12, 12))
    for src, dst in edges:
        adjacency[src, dst] = src != dst
    out_degree = adjacency.sum(axis=1, keepdims=True)
    transition_matrix = np.where(
        out_degree > 0, adjacency / np.maximum(out_degree, 1), 1 / 12
    )
    ranks = np.full(12, 1 / 12)
    for _ in range(4):
        ranks = 0.15 / 12 + 0.85 * ranks @ transition_matrix
    actual = sorted(
        collect_tuples(page_rank(make_df(spark, EDGES_SCHEMA, edges), iterations=4))
    )
    np.testing.assert_allclose(
        actual, np.column_stack([range(12), adjacency.sum(axis=0), ranks])
    )
    assert sum(folder.exists() for folder in scratch_folders) == 3


def test_hits_matches_power_iteration(spark):
    weights = Counter(random_edges(3, 10, 40) + [(0, node) for node in range(10)])
    adjacency, hubs = np.zeros((10, 10)), np.ones(10)
    for edge, weight in weights.items():
        adjacency[edge] = weight
    for _ in range(3):
        authorities = hubs @ adjacency / (hubs @ adjacency).sum()
        hubs = adjacency @ authorities / (adjacency @ authorities).sum()
    edges_df = make_df(
        spark,
        f"{EDGES_SCHEMA}, weight long",
        [(*edge, n) for edge, n in weights.items()],
    )
    actual = sorted(collect_tuples(hits(edges_df, iterations=3)))
    np.testing.assert_allclose(actual, np.column_stack([range(10), authorities, hubs]))


def test_find_communities_recovers_planted_cliques(spark, any_size):
    cliques = [range(0, 5), range(10, 14), range(20, 22)]
    edges = [(*pair, 5) for clique in cliques for pair in combinations(clique, 2)] + [
        (4, 10, 1)
    ]
    assert_rows_equal(
        find_communities(make_df(spark, f"{EDGES_SCHEMA}, weight long", edges)),
        [
            (node, 5 * (len(clique) - 1) + (node in (4, 10)), clique[0])
            for clique in cliques
            for node in clique
        ],
    )


def test_find_communities_converges_quickly_on_path_with_increasing_weights(
    spark, scratch_folders
):
    path_df = spark.range(1000).selectExpr(
        "id AS src", "id + 1 AS dst", "1000 + id AS weight"
    )
    community_sizes = Counter(
        label for *_, label in collect_tuples(find_communities(path_df))
    )
    assert community_sizes.total() == 1001 and 15 < len(community_sizes) < 60
    assert len(scratch_folders) < 3 * 2 * np.log2(1000)
    assert sum(folder.exists() for folder in scratch_folders) == 1


def test_tag_communities_have_high_modularity(spark, site):
    edges = query_archive(
        site,
        """SELECT a.tag, b.tag, count(*) FROM tagged a JOIN tagged b USING (id)
           WHERE a.tag < b.tag GROUP BY ALL HAVING count(*) >= 3""",
    )
    rows = collect_tuples(tag_communities(spark, site))
    community_by_tag = {tag: label for tag, _, label in rows}
    weighted_degree = Counter()
    members = defaultdict(list)
    for a, b, weight in edges:
        weighted_degree.update({a: weight, b: weight})
    for tag, label in community_by_tag.items():
        members[label].append(tag)
    assert sorted(row[:2] for row in rows) == sorted(weighted_degree.items())
    assert all(label == min(tags, key=str.encode) for label, tags in members.items())

    total_weight = sum(weight for *_, weight in edges)
    internal_weight = sum(
        weight for a, b, weight in edges if community_by_tag[a] == community_by_tag[b]
    )
    expected_fraction = sum(
        (sum(map(weighted_degree.get, tags)) / (2 * total_weight)) ** 2
        for tags in members.values()
    )
    assert internal_weight / total_weight - expected_fraction >= 0.7
