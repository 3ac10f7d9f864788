"""Weakly connected components (edge direction is ignored)."""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tallyhouse.operators.graph import kernels
from tallyhouse.operators.skew import salted_join
from tallyhouse.sources.workspace import Workspace

# Approximate upper bound on the number of edges a task holds in memory.
EDGES_PER_TASK = 1_000_000
# Below this edge count, the overhead of extra tasks outweighs the added parallelism.
_MIN_EDGES_PER_TASK = 20_000
# (join key, salt column) pairs. Salting by the opposite endpoint spreads out the edges of high-degree nodes.
_EDGE_DIRECTIONS = (("src", "dst"), ("dst", "src"))


def compute_task_count(
    spark: SparkSession, edge_count: int, edges_per_task: int = EDGES_PER_TASK
) -> int:
    """Return a task count that respects ``edges_per_task`` and uses as many cores as the edge count justifies."""
    useful_parallelism = min(
        spark.sparkContext.defaultParallelism, edge_count // _MIN_EDGES_PER_TASK
    )
    return max(math.ceil(edge_count / edges_per_task), useful_parallelism, 1)


def connected_components(
    edges: DataFrame, work: Workspace, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return ``node, label`` for every node. Two nodes share a label if and only if they are connected.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020). Each node gets a pseudorandom rank and is merged into
    the lowest-ranked node it is connected to within any partition. The graph shrinks by a constant factor per
    iteration, so even a long chain needs only a logarithmic number of iterations. Edges are partitioned by both
    endpoints, which spreads high-degree nodes across all tasks, and each task computes its local components.
    """
    return _contract(edges, edges.count(), work, edges_per_task)


def _contract(
    edges: DataFrame, edge_count: int, work: Workspace, edges_per_task: int
) -> DataFrame:
    label_mappings = []
    while edge_count or not label_mappings:
        task_count = compute_task_count(edges.sparkSession, edge_count, edges_per_task)
        rank_exprs = (
            f"xxhash64({endpoint}, {len(label_mappings)}) AS {endpoint}_lot"
            for endpoint in ("src", "dst")
        )
        partitioned_edges = (
            edges.repartition(task_count, "src", "dst")
            if task_count > 1
            else edges.repartition(1)
        )
        partitioned_edges = partitioned_edges.selectExpr("src", "dst", *rank_exprs)
        candidates = partitioned_edges.mapInArrow(
            kernels.elect_leaders, "node bigint, leader bigint, lot bigint"
        )
        label_mappings.append(
            work.save(
                candidates.groupBy("node").agg(expr("min_by(leader, lot) AS label"))
            )
        )
        if task_count == 1:
            break
        endpoint_exprs = (
            "least(src_label, dst_label) AS src",
            "greatest(src_label, dst_label) AS dst",
        )
        contracted = (
            label_endpoints(edges, label_mappings[-1])
            .selectExpr(*endpoint_exprs)
            .filter("src != dst")
        )
        edges, edge_count = work.save_counted(contracted.distinct())

    labels = label_mappings.pop()
    for earlier_labels in reversed(label_mappings):
        later_labels = labels.selectExpr("node AS label", "label AS later")
        joined = salted_join(
            earlier_labels, later_labels, "label", spread_by="node", how="left"
        )
        labels = work.save(joined.selectExpr("node", "coalesce(later, label) AS label"))
    return labels


def label_endpoints(
    edges: DataFrame, labels: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join node labels onto the edges as ``src_label`` and ``dst_label``."""
    node_count = labels.count()
    for endpoint, salt_col in _EDGE_DIRECTIONS:
        endpoint_labels = labels.selectExpr(
            f"node AS {endpoint}", f"label AS {endpoint}_label"
        )
        edges = salted_join(edges, endpoint_labels, endpoint, salt_col, how, node_count)
    return edges


def filter_edges_by_nodes(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return ``src, dst`` for the edges with both endpoints in ``nodes``."""
    node_count = nodes.count()
    for endpoint, salt_col in _EDGE_DIRECTIONS:
        edges = salted_join(
            edges,
            nodes.selectExpr(f"node AS {endpoint}"),
            endpoint,
            salt_col,
            "left_semi",
            node_count,
        )
    return edges.select("src", "dst")


def summarize_components(labels: DataFrame) -> DataFrame:
    """Return ``label, first_node, size`` for each component."""
    return labels.groupBy("label").agg(
        expr("min(node) AS first_node"), expr("count(*) AS size")
    )


@dataclass(frozen=True)
class ComponentSplit:
    """A graph's edges, split by component size.

    ``packed`` holds the components that fit in a single task, each assigned to one ``pack`` value. ``large`` holds the
    remaining edges with their ``component`` label, or is None if there are none.
    """

    packed: DataFrame
    large: DataFrame | None


def split_by_component_size(
    edges: DataFrame, work: Workspace, edges_per_task: int
) -> ComponentSplit:
    """Separate the components that fit in a single task from those that need distributed processing."""
    edges, edge_count = work.save_counted(edges.select("src", "dst"))
    components = _contract(edges, edge_count, work, edges_per_task).selectExpr(
        "node AS src", "label AS component"
    )
    edges = salted_join(edges, components, "src", spread_by="dst")
    bucket_expr = f"pmod(hash(component), {4 * compute_task_count(edges.sparkSession, edge_count, edges_per_task)}) AS pack"
    # If the whole graph fits in one task, so does every component.
    if edge_count <= edges_per_task:
        return ComponentSplit(edges.selectExpr("src", "dst", bucket_expr), None)

    edges = work.save(edges)
    oversized, oversized_count = work.save_counted(
        edges.groupBy("component").count().filter(f"count > {edges_per_task}")
    )
    if not oversized_count:
        return ComponentSplit(edges.selectExpr("src", "dst", bucket_expr), None)
    small_edges, large_edges = (
        salted_join(edges, oversized, "component", "src, dst", how)
        for how in ("left_anti", "left_semi")
    )
    return ComponentSplit(
        small_edges.selectExpr("src", "dst", bucket_expr), work.save(large_edges)
    )
