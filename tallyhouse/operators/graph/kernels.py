"""In-memory graph kernels that run within a single task on a partition of bounded size."""

import heapq
import sys
from collections import defaultdict
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def elect_leaders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Map each node to its ``leader``, the node with the lowest rank (``lot``) in its partition-local component."""
    if not (batches := list(batches)):
        return
    edges = pa.Table.from_batches(batches)
    endpoints, ranks = (
        np.concatenate([edges[f"{col}{suffix}"].to_numpy() for col in ("src", "dst")])
        for suffix in ("", "_lot")
    )
    nodes, first_indices, endpoints = np.unique(
        endpoints, return_index=True, return_inverse=True
    )
    rank_order = np.argsort(ranks[first_indices], kind="stable")
    nodes = nodes[rank_order]
    ranks = ranks[first_indices][rank_order]
    leader_indices = compute_component_labels(
        len(nodes), *np.argsort(rank_order)[endpoints].reshape(2, -1)
    )
    yield pa.record_batch(
        {"node": nodes, "leader": nodes[leader_indices], "lot": ranks[leader_indices]}
    )


def compute_component_labels(
    node_count: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the lowest node index in each node's component. ``left`` and ``right`` hold zero-based edge endpoints."""
    parent = np.arange(node_count)
    while (is_unmerged := left != right).any():
        left = left[is_unmerged]
        right = right[is_unmerged]
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while (parent[parent] != parent).any():
            parent = parent[parent]
        left, right = parent[left], parent[right]
    return parent


def finish_search(edges: pa.Table) -> pa.Table:
    """Run a partial breadth-first search to completion. Edges leaving the frontier carry ``hops`` and ``origin``."""
    adjacency, queue = defaultdict(list), []
    for src, dst, hops, origin in zip(
        *(edges[name].to_pylist() for name in ("src", "dst", "hops", "origin"))
    ):
        if hops is None:
            adjacency[src].append(dst)
        else:
            queue.append((hops + 1, origin, dst))
    heapq.heapify(queue)
    hops_by_node, origin_by_node = {}, {}
    while queue:
        hops, origin, node = heapq.heappop(queue)
        if node not in hops_by_node:
            hops_by_node[node], origin_by_node[node] = hops, origin
            for successor in adjacency[node]:
                heapq.heappush(queue, (hops + 1, origin, successor))
    return _table(
        node=hops_by_node, hops=hops_by_node.values(), origin=origin_by_node.values()
    )


def label_cycles(edges: pa.Table) -> pa.Table:
    """Assign one ``label`` per strongly connected component, using an iterative version of Kosaraju's algorithm."""
    adjacency = defaultdict(list)
    reverse_adjacency = defaultdict(list)
    for src, dst in zip(edges["src"].to_pylist(), edges["dst"].to_pylist()):
        adjacency[src].append(dst)
        reverse_adjacency[dst].append(src)

    postorder, visited = [], set()
    path = [(None, iter(list(adjacency)))]
    while path:
        node, successors = path[-1]
        successor = next(
            (candidate for candidate in successors if candidate not in visited), None
        )
        if successor is None:
            postorder.append(path.pop()[0])
        else:
            visited.add(successor)
            path.append((successor, iter(adjacency[successor])))

    labels = {}
    for root in reversed(postorder[:-1]):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in labels:
                labels[node] = root
                stack.extend(reverse_adjacency[node])
    return _table(node=labels, label=labels.values())


def settle_claims(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the claimants that request an already acquired key. Expects ``claimant, key`` rows sorted by claimant."""
    claims = (
        claim
        for batch in batches
        for claim in zip(batch["claimant"].to_pylist(), batch["key"].to_pylist())
    )
    acquired_keys, losers = set(), []
    for claimant, group in groupby(claims, itemgetter(0)):
        if acquired_keys.isdisjoint(keys := [key for _, key in group]):
            acquired_keys.update(keys)
        else:
            losers.append(claimant)
    yield from _table(claimant=losers).to_batches()


def _table(**columns) -> pa.Table:
    return pa.table(
        {name: pa.array(list(values), pa.int64()) for name, values in columns.items()}
    )
