"""Strongly connected components: maximal sets of mutually reachable nodes."""

from functools import partial, reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from tallyhouse.operators.graph import kernels
from tallyhouse.operators.graph.components import (
    EDGES_PER_TASK,
    label_endpoints,
    split_by_component_size,
    filter_edges_by_nodes,
)
from tallyhouse.operators.graph.search import nearest_start
from tallyhouse.session import run_in_parallel
from tallyhouse.sources.workspace import Workspace

_DOWNSTREAM, _UPSTREAM = 1, 2
_BOTH_DIRECTIONS = _DOWNSTREAM + _UPSTREAM


def strongly_connected_components(
    edges: DataFrame, work: Workspace, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return ``node, label``, where nodes share a label if and only if they are mutually reachable.

    Nodes that are not on a cycle may be omitted.

    Uses the forward-backward algorithm (Fleischer, Hendrickson and Pinar, 2000). The component of a high-degree pivot
    is the intersection of its forward and backward reachable sets, and no other component crosses the boundary of
    either set. Removing the boundary edges splits the graph into subgraphs. Those that fit in a single task are solved
    locally, and the rest get new pivots in the next iteration.
    """
    active_edges = edges.filter("src != dst").selectExpr(
        "src", "dst", "0L AS component"
    )
    label_dfs = []
    for iteration in count():
        candidates = work.save(_find_cycle_candidates(active_edges))
        active_edges = work.save(filter_edges_by_nodes(active_edges, candidates))
        pivot_expr = expr(
            f"max_by(node, (degree, xxhash64(node, {iteration}))) AS node"
        )
        pivots = candidates.groupBy("component").agg(pivot_expr)

        reachability = work.save(
            _label_by_pivot_reachability(pivots, active_edges, work, edges_per_task)
        )
        label_dfs.append(
            reachability.filter(f"label = {_BOTH_DIRECTIONS}").selectExpr(
                "node", "pivot AS label"
            )
        )
        remaining = label_endpoints(active_edges, reachability, "left").filter(
            f"src_label <=> dst_label AND NOT src_label <=> {_BOTH_DIRECTIONS}"
        )
        split = split_by_component_size(remaining, work, edges_per_task)
        label_dfs.append(
            split.packed.groupBy("pack").applyInArrow(
                kernels.label_cycles, "node bigint, label bigint"
            )
        )
        if (active_edges := split.large) is None:
            return work.save(reduce(DataFrame.union, label_dfs))


def _find_cycle_candidates(edges: DataFrame) -> DataFrame:
    """Return the nodes with both incoming and outgoing edges, since only these can be on a cycle.

    ``degree`` is the minimum of the in-degree and out-degree.
    """
    endpoints = edges.selectExpr(
        "component", "posexplode(array(src, dst)) AS (is_dst, node)"
    )
    degree_expr = expr("least(sum(is_dst), sum(1 - is_dst)) AS degree")
    return endpoints.groupBy("component", "node").agg(degree_expr).filter("degree > 0")


def _label_by_pivot_reachability(
    pivots: DataFrame, edges: DataFrame, work: Workspace, edges_per_task: int
) -> DataFrame:
    """Label the nodes that are reachable from a pivot, or can reach one, as downstream, upstream or both."""
    edges_by_direction = {
        _DOWNSTREAM: edges,
        _UPSTREAM: edges.selectExpr("dst AS src", "src AS dst"),
    }
    searches = (
        partial(nearest_start, edges_df, pivots, work, edges_per_task)
        for edges_df in edges_by_direction.values()
    )
    results = run_in_parallel(edges.sparkSession, *searches)
    tagged = reduce(
        DataFrame.union,
        (
            nodes.withColumn("way", lit(direction))
            for direction, nodes in zip(edges_by_direction, results)
        ),
    )
    return tagged.groupBy("node").agg(
        expr("sum(way) AS label"), expr("min(origin) AS pivot")
    )
