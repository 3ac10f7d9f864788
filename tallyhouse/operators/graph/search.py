"""Multi-source shortest paths."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, struct

from tallyhouse.operators.graph import kernels
from tallyhouse.operators.graph.components import (
    EDGES_PER_TASK,
    split_by_component_size,
    filter_edges_by_nodes,
)
from tallyhouse.operators.skew import MAX_BROADCAST_ROWS, salted_join
from tallyhouse.sources.workspace import Workspace

# Split the remaining graph once the frontier shrinks to this fraction of its peak size, or after this many steps.
_SPARSE_FRONTIER_RATIO = 0.1
_STEPS_BEFORE_REVIEW = 8
# Up to this many known paths, shuffling them at every step is cheaper than an extra pass to prefilter them.
MAX_SHUFFLED_WAYS = 1_000_000


def nearest_start(
    edges: DataFrame,
    starts: DataFrame,
    work: Workspace,
    edges_per_task: int = EDGES_PER_TASK,
) -> DataFrame:
    """Return ``node, hops, origin`` for every node reachable from ``starts``.

    ``origin`` is the nearest start node, with ties broken by lowest id, and ``hops`` is the distance from it.

    Each step joins the frontier with the edges. The dense core of a payment network needs few steps, but chains would
    need one per edge. Once the frontier becomes sparse, the unvisited subgraph is therefore split into components.
    Those that fit in a single task are solved locally. In the rest, chains are traversed by pointer jumping.
    """
    search = _SearchState(starts, work)
    result_dfs = []
    max_steps = _STEPS_BEFORE_REVIEW
    while search.size:
        peak_size = search.size
        for _ in range(max_steps):
            search.advance(edges)
            if (
                search.size
                <= (peak_size := max(peak_size, search.size)) * _SPARSE_FRONTIER_RATIO
            ):
                break
        if not search.size:
            break
        remaining_edges = salted_join(
            edges, search.settled("dst"), "dst", "src", "left_anti"
        )
        split = split_by_component_size(remaining_edges, work, edges_per_task)
        grouped_edges = search.join_frontier(split.packed, "left").groupBy("pack")
        result_dfs.append(
            grouped_edges.applyInArrow(
                kernels.finish_search, "node bigint, hops bigint, origin bigint"
            )
        )
        if split.large is None:
            break
        edges = split.large.select("src", "dst")
        max_steps = 2 * max_steps
        search.cross_chains(edges)
    return _select_shortest_paths(reduce(DataFrame.union, result_dfs, search.found))


class _SearchState:
    """Tracks the paths ``found`` so far and the frontier: nodes whose best path is not yet propagated to successors."""

    def __init__(self, starts: DataFrame, work: Workspace):
        self._work = work
        self.found = self._set_frontier(
            starts.selectExpr("node", "0L AS hops", "node AS origin").distinct()
        )
        self._found_count = self.size

    def settled(self, name: str) -> DataFrame:
        """Return the nodes whose shortest path is final, in a column called ``name``."""
        return self.found.filter(col("hops") <= self._fewest_hops).select(
            col("node").alias(name)
        )

    def join_frontier(self, edges: DataFrame, how: str = "inner") -> DataFrame:
        return salted_join(
            edges,
            self._frontier.withColumnRenamed("node", "src"),
            "src",
            "dst",
            how,
            self.size,
        )

    def advance(self, edges: DataFrame, length: int = 1) -> None:
        """Relax the frontier's outgoing edges, each ``length`` hops long. Improved nodes form the new frontier."""
        candidate_paths = self.join_frontier(edges).selectExpr(
            "dst AS node", f"hops + {length} AS hops", "origin"
        )
        known_paths = self.found
        if self._found_count > MAX_SHUFFLED_WAYS:
            # Later steps reach few nodes, so only the known paths to those nodes need to be shuffled.
            candidate_paths, candidate_count = self._work.save_counted(
                _select_shortest_paths(candidate_paths)
            )
            if candidate_count <= MAX_BROADCAST_ROWS:
                known_paths = known_paths.join(
                    broadcast(candidate_paths.select("node")), "node", "left_semi"
                )
        paths = known_paths.selectExpr("*", "0 AS is_new").union(
            candidate_paths.selectExpr("*", "1")
        )
        self.found = self.found.union(
            self._set_frontier(
                _select_shortest_paths(paths).filter("is_new = 1").drop("is_new")
            )
        )
        self._found_count += self.size

    def cross_chains(self, edges: DataFrame) -> None:
        """Traverse nodes with at most two neighbours by pointer jumping, with jump lengths of 1, 2, 4 and so on.

        Each such node has at most two jumps of a given length, one per direction, so jumps never outnumber the edges.
        """
        neighbour_pairs = edges.selectExpr(
            "inline(array(struct(src AS node, dst AS other), struct(dst AS node, src AS other)))"
        )
        chain_nodes = self._work.save(
            neighbour_pairs.distinct()
            .groupBy("node")
            .count()
            .filter("count <= 2")
            .select("node")
        )
        jumps = filter_edges_by_nodes(edges, chain_nodes)
        length = 1
        while True:
            jumps = self._work.save(jumps.filter("src != dst").distinct())
            previous_frontier = self._frontier
            self.advance(jumps, length)
            has_advanced = self.size > 0
            self._set_frontier(
                _select_shortest_paths(previous_frontier.union(self._frontier))
            )
            if not has_advanced:
                break
            next_jumps = jumps.selectExpr("src AS dst", "dst AS beyond")
            jumps = jumps.join(next_jumps, "dst").selectExpr("src", "beyond AS dst")
            length = 2 * length
        self.found = self._work.save(_select_shortest_paths(self.found))

    def _set_frontier(self, paths: DataFrame) -> DataFrame:
        self._frontier, metrics = self._work.save_measured(
            paths, size=count("*"), fewest_hops=F.min("hops")
        )
        self.size, self._fewest_hops = metrics["size"], metrics["fewest_hops"]
        return self._frontier


def _select_shortest_paths(paths: DataFrame) -> DataFrame:
    """Return the minimum path for each node, comparing the remaining columns in order."""
    return (
        paths.groupBy("node")
        .agg(F.min(struct(*paths.columns[1:])).alias("way"))
        .select("node", "way.*")
    )
