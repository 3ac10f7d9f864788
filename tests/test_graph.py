"""Test graph algorithms against brute-force references, using low task limits to exercise every distributed step."""

import random
from collections import defaultdict
from itertools import pairwise

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast

from tallyhouse.operators.first_come import find_losing_claimants
from tallyhouse.operators.graph import search
from tallyhouse.operators.graph.components import connected_components
from tallyhouse.operators.graph.cycles import strongly_connected_components
from tallyhouse.operators.graph.rank import page_rank
from tallyhouse.operators.graph.search import nearest_start
from tallyhouse.risk import queries
from tallyhouse.sources.tables import literal_table
from tallyhouse.sources.workspace import Workspace
from tallyhouse.sql_twins import build_equivalent_sql, with_dependencies
from tests.support import run_duckdb_query, rows


def make_edge_case_graph():
    """Build a random graph with a hub, a chain ending in a cycle, separate small cycles, a self-loop and a huge ID."""
    rng = random.Random(2)
    core = {(rng.randint(1, 30), rng.randint(1, 30)) for _ in range(45)} | {
        (1, node) for node in range(2, 20)
    }
    chain = {(5, 100), *pairwise(range(100, 114)), (113, 110)}
    cycles = {
        (base + step, base + (step + 1) % 3)
        for base in range(200, 230, 10)
        for step in range(3)
    }
    return sorted(core | chain | cycles | {(300, 300), (2**62, 0), (201, 211)})


def table(spark, edges):
    return literal_table(spark, edges, "src bigint, dst bigint")


def reference_shortest_paths(edges, starts):
    adjacency = defaultdict(list)
    for src, dst in edges:
        adjacency[src].append(dst)
    paths, frontier = {}, [(0, start, start) for start in starts]
    while frontier:
        unvisited = [
            (hops, origin, node)
            for hops, origin, node in sorted(set(frontier))
            if node not in paths
        ]
        for hops, origin, node in unvisited:
            paths.setdefault(node, (hops, origin))
        frontier = [
            (hops + 1, origin, dst)
            for hops, origin, node in unvisited
            for dst in adjacency[node]
        ]
    return paths


def reference_strong_components(edges):
    reversed_edges = [(dst, src) for src, dst in edges]
    remaining = {node for edge in edges for node in edge}
    components = set()
    while remaining:
        starts = [min(remaining)]
        component = frozenset(
            reference_shortest_paths(edges, starts).keys()
            & reference_shortest_paths(reversed_edges, starts).keys()
        )
        components.add(component)
        remaining -= component
    return components


def ranks(weighted_edges, steps):
    nodes = {node for edge in weighted_edges for node in edge[:2]}
    out_weights = defaultdict(int)
    for src, _, weight in weighted_edges:
        out_weights[src] += weight
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(steps):
        contributions = dict.fromkeys(
            nodes, sum(scores[node] for node in nodes - out_weights.keys()) / len(nodes)
        )
        for src, dst, weight in weighted_edges:
            contributions[dst] += scores[src] * weight / out_weights[src]
        scores = {
            node: 0.15 / len(nodes) + 0.85 * contributions[node] for node in nodes
        }
    return scores


def group_by_label(labels_df):
    groups = defaultdict(list)
    for node, label in rows(labels_df):
        groups[label].append(node)
    assert all(len(nodes) == len(set(nodes)) for nodes in groups.values())
    return set(map(frozenset, groups.values()))


def test_connected_components_with_long_chain(spark):
    edges = make_edge_case_graph() + list(pairwise(range(1000, 1400)))
    labels_df = connected_components(
        table(spark, edges), Workspace(spark), edges_per_task=120
    )
    assert group_by_label(labels_df) == reference_strong_components(
        edges + [(dst, src) for src, dst in edges]
    )


@pytest.mark.parametrize("edges_per_task", [8, 10_000])
def test_search_finds_shortest_paths_and_breaks_ties_by_lowest_start(
    spark, edges_per_task
):
    edges = make_edge_case_graph()
    starts = [1, 7, 200]
    starts_df = literal_table(spark, [(start,) for start in starts], "node bigint")
    paths_df = nearest_start(
        table(spark, edges), starts_df, Workspace(spark), edges_per_task
    )
    assert rows(paths_df) == sorted(
        (node, *path) for node, path in reference_shortest_paths(edges, starts).items()
    )


def test_search_matches_reference_when_unaffected_paths_skip_shuffle(
    spark, monkeypatch
):
    monkeypatch.setattr(search, "MAX_SHUFFLED_WAYS", 0)
    monkeypatch.setattr(search, "MAX_BROADCAST_ROWS", 10)
    edges = make_edge_case_graph()
    starts = [1, 7, 200]
    paths_df = nearest_start(
        table(spark, edges),
        literal_table(spark, zip(starts), "node bigint"),
        Workspace(spark),
    )
    assert rows(paths_df) == sorted(
        (node, *path) for node, path in reference_shortest_paths(edges, starts).items()
    )


def test_search_traverses_long_chain(spark):
    paths_df = nearest_start(
        table(spark, pairwise(range(5000))),
        spark.range(1).toDF("node"),
        Workspace(spark),
    )
    assert rows(paths_df) == [(node, node, 0) for node in range(5000)]


def test_bidirectional_chain_over_task_limit_converges_in_logarithmic_passes(
    spark, saved_tables
):
    edges = [*pairwise(range(3000)), *pairwise(reversed(range(3000))), (20, 2000)]
    paths_df = nearest_start(
        table(spark, edges),
        spark.range(1).toDF("node"),
        Workspace(spark),
        edges_per_task=1500,
    )
    assert rows(paths_df) == sorted(
        (node, *path) for node, path in reference_shortest_paths(edges, [0]).items()
    )
    assert len(saved_tables) < 200


def test_cycle_over_task_limit_converges_in_logarithmic_passes(spark, saved_tables):
    edges_df = table(spark, pairwise([*range(2000), 0]))
    assert group_by_label(
        strongly_connected_components(edges_df, Workspace(spark), edges_per_task=1000)
    ) == {frozenset(range(2000))}
    assert len(saved_tables) < 200


def test_search_with_shuffle_joins_and_split_hub_node(spark, as_if_large):
    edges = [*((0, node) for node in range(1, 60)), *pairwise(range(59, 65))]
    paths_df = nearest_start(
        table(spark, edges), spark.range(1).toDF("node"), Workspace(spark)
    )
    assert rows(paths_df) == sorted(
        (node, *path) for node, path in reference_shortest_paths(edges, [0]).items()
    )


def test_long_chain_of_key_conflicts_resolves_in_constant_passes(spark, saved_tables):
    # Each of 1,000 claimants shares 50 keys with the next.
    claims_df = spark.range(1000).selectExpr(
        "id AS claimant", "explode(sequence(50 * id, 50 * id + 99)) AS key"
    )
    assert rows(find_losing_claimants(claims_df, Workspace(spark))) == [
        (claimant,) for claimant in range(1, 1000, 2)
    ]
    assert len(saved_tables) == 3


def test_strongly_connected_components_when_subgraphs_exceed_task_limit(spark):
    edges = make_edge_case_graph()
    components = group_by_label(
        strongly_connected_components(
            table(spark, edges), Workspace(spark), edges_per_task=12
        )
    )
    assert {nodes for nodes in components if len(nodes) > 1} == {
        nodes for nodes in reference_strong_components(edges) if len(nodes) > 1
    }


def test_page_rank_with_shuffled_scores_and_split_hub_node(spark):
    edges = [(src, dst, 1 + (src + dst) % 3) for src, dst in make_edge_case_graph()]
    edges_df = literal_table(spark, edges, "src bigint, dst bigint, weight bigint")
    scores_df = page_rank(
        edges_df, Workspace(spark), steps=3, edges_per_slice=4, max_broadcast_scores=0
    )
    assert dict(rows(scores_df)) == pytest.approx(ranks(edges, 3), rel=1e-9)


@pytest.mark.parametrize("steps", [2, 3])
def test_page_rank_broadcast_limit_is_cumulative_across_iterations(
    spark, monkeypatch, steps
):
    edges = [(node, node * node % 10, 1 + node % 3) for node in range(10)]
    broadcast_row_counts = []
    original_broadcast = broadcast

    def broadcast_spy(df):
        broadcast_row_counts.append(df.count() if "score" in df.columns else 0)
        return original_broadcast(df)

    monkeypatch.setattr(F, "broadcast", broadcast_spy)
    edges_df = literal_table(spark, edges, "src bigint, dst bigint, weight bigint")
    scores_df = page_rank(edges_df, Workspace(spark), steps, max_broadcast_scores=20)
    assert dict(rows(scores_df)) == pytest.approx(ranks(edges, steps), rel=1e-9)
    assert sum(broadcast_row_counts) <= 20


@pytest.fixture(scope="module")
def payments(data_dir):
    return run_duckdb_query(data_dir, build_equivalent_sql("payment_edges")).fetchall()


def test_payment_rank(spark, data_dir, payments):
    assert dict(rows(queries.payment_rank(spark, data_dir))) == pytest.approx(
        ranks(payments, 20), rel=1e-9
    )


def test_payment_rings(spark, data_dir, payments):
    expected = []
    for ring in reference_strong_components([edge[:2] for edge in payments]):
        internal_tx_count = sum(
            count for src, dst, count in payments if src in ring and dst in ring
        )
        expected += [
            (user, min(ring), len(ring), internal_tx_count)
            for user in ring
            if len(ring) > 1
        ]
    assert rows(queries.payment_rings(spark, data_dir)) == sorted(expected)


def test_blacklist_exposure(spark, data_dir, payments):
    sql = """-- uses: rule_settings
        SELECT unnest(blacklist) FROM rule_settings WHERE rule_type = 'sender_blacklist'"""
    blacklisted_ids = {
        int(entry)
        for (entry,) in run_duckdb_query(data_dir, with_dependencies(sql)).fetchall()
    }
    edges = [edge[:2] for edge in payments]
    expected = reference_shortest_paths(
        edges, blacklisted_ids & {user for edge in edges for user in edge}
    )
    assert rows(queries.blacklist_exposure(spark, data_dir)) == sorted(
        (user, *path) for user, path in expected.items()
    )
