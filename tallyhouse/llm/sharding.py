"""Partition documents into size-balanced shards that co-locate linked documents, using only built-in Spark operations.

Implements balanced label propagation (Ugander and Backstrom, 2013). Only aggregates are collected to the driver, the
largest having one row per pair of shards.
"""

import logging
from collections import Counter, defaultdict
from collections.abc import Mapping, Sequence
from itertools import accumulate, count, pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    coalesce,
    col,
    expr,
    floor,
    from_json,
    get,
    greatest,
    lit,
    log2,
    octet_length,
    struct,
    when,
    xxhash64,
)

from tallyhouse.llm.prefix_sums import assign_hash_bucket, with_lots, with_prefix_sum
from tallyhouse.llm.rows import packed, unpack_rows
from tallyhouse.operators.skew import lazy_salted_join, with_group_totals
from tallyhouse.sources.tables import literal_table
from tallyhouse.sources.workspace import Workspace

logger = logging.getLogger(__name__)

# Total size moved, keyed by (source shard, target shard).
Flows = Mapping[tuple[int, int], int]

# Virtual node in the flow network. Its edge capacities are the net size that each shard may lose or gain.
_SLACK = -1
# Number of attempts per step to compute quotas at full size. Each later attempt halves them.
_FULL_TRIES = 4


class _ShardLoadLimits(NamedTuple):
    """Bounds on a shard's load. Quotas reserve a ``margin`` because documents may not fill them exactly."""

    lowest: int
    highest: int
    margin: int


def stored_size(text: Column) -> Column:
    """Return the UTF-8 byte length of a text, plus one byte for its separator."""
    return coalesce(octet_length(text), lit(0)).cast("bigint") + 1


def link_documents_by_key(docs: DataFrame, key: Column) -> DataFrame:
    """Return ``src, dst`` links from each document to the lowest id with the same key, ignoring null keys and ids."""
    doc_keys = docs.select(col("doc_id").alias("src"), key.alias("key")).dropna()
    return (
        with_group_totals(doc_keys, ["key"], "src", dst="min(src)")
        .filter("src != dst")
        .select("src", "dst")
    )


def assign_shards(
    docs: DataFrame,
    links: DataFrame,
    shard_count: int,
    *,
    size: Column | None = None,
    slack: float = 0.01,
    seeding_steps: int = 8,
    tolerance: float = 0.001,
    max_steps: int | None = None,
) -> DataFrame:
    """Assign documents to balanced shards, keeping the edge cut of ``links`` (``src, dst``) small.

    Adds the columns ``size``, ``shard`` and ``slot``, the row's zero-based position within its shard.

    Unconstrained label propagation runs for up to ``seeding_steps`` steps. Linked documents are then ordered by label
    and split into equal-sized shards. In each later step, documents with more neighbours in another shard than in their
    own become candidates to move. Each pair of shards gets a quota, with capacity freed by reverse or cyclic moves, and
    accepts the highest-gain moves first. Every step reduces the edge cut, until the relative improvement is at most
    ``tolerance``. A warning is logged if ``max_steps`` is reached before convergence. Finally, unlinked documents are
    distributed to even out the shard loads.

    Every shard is within ``slack`` of the mean size, plus or minus one document, so oversized groups are split.
    ``size`` defaults to :func:`stored_size` of ``text``.

    Edge cases: null text has size 1. Rows with a null id have no links, and rows that share a linked id move together,
    but every row gets its own slot. On tied neighbour counts, a document prefers its current shard, then the highest
    shard id. Duplicate links, dangling links and self-loops have no effect. Other columns are preserved unless an
    output column has the same name. Empty input produces empty output.
    """
    if shard_count < 1 or slack < 0:
        raise ValueError("shard_count must be positive and slack must not be negative")
    work = Workspace(docs.sparkSession)
    size = (
        stored_size(col("text"))
        if size is None
        else greatest(size.cast("bigint"), lit(1))
    )
    rows = packed(docs, node=col("doc_id").cast("bigint"), size=size)
    rows = with_lots(rows, xxhash64("node", "size"), work)
    row_count, total_size = rows.selectExpr(
        "count(*)", "coalesce(sum(size), 0)"
    ).first()

    arcs = work.save(_build_salted_edges(links))
    nodes = work.save(
        _assign_initial_shards(rows, arcs, shard_count, seeding_steps, row_count, work)
    )
    loads = _compute_shard_loads(nodes, shard_count)
    # If at most half of the shards are full, unlinked documents bring the rest within the slack. If more are full,
    # each remaining shard receives over twice its share of the unlinked documents.
    mean_load = total_size / shard_count
    fill_allowance = 2 * (total_size - sum(loads)) / shard_count
    limits = _ShardLoadLimits(
        int((1 - slack) * mean_load - fill_allowance),
        int((1 + slack) * mean_load),
        margin=int(slack * mean_load / 4),
    )
    for step in count(1) if max_steps is None else range(1, max_steps + 1):
        move_queue, edge_cut = _queue(nodes, arcs, row_count, work)
        moves, loads, cut_reduction = (
            _select_moves_within_quotas(move_queue, loads, limits)
            if move_queue
            else (None, loads, 0)
        )
        if cut_reduction:
            nodes_with_targets = nodes.join(
                moves.select("node", "target"), "node", "left"
            )
            nodes = work.save(
                nodes_with_targets.selectExpr(
                    "node", "size", "slices", "coalesce(target, shard) AS shard"
                )
            )
        if cut_reduction <= tolerance * edge_cut:
            logger.info(
                "The shards settled in step %d, with at most %d links cut",
                step,
                edge_cut - cut_reduction,
            )
            break
    else:
        logger.warning("The shards had not settled after %d steps", max_steps)

    joined = work.save(
        lazy_salted_join(rows, nodes.select("node", "shard"), "node", "lot", "left")
    )
    # All unlinked rows are in a single group, so use several buckets per task to avoid skew.
    buckets = [
        assign_hash_bucket(
            col("lot"),
            row_count,
            8 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        )
    ]
    unlinked = with_prefix_sum(
        joined.filter("shard IS NULL"), col("size"), lit(0), buckets, ["lot"]
    )
    assigned_unlinked = unlinked.withColumn(
        "shard", _find_shard_by_offset(_compute_fill_amounts(loads, total_size))
    ).drop("before")
    sharded = work.save(
        joined.filter("shard IS NOT NULL").unionByName(assigned_unlinked)
    )
    buckets = [assign_hash_bucket(col("lot"), row_count)]
    rows_with_slots = with_prefix_sum(
        sharded, lit(1), col("shard"), buckets, ["lot"]
    ).withColumnRenamed("before", "slot")
    return unpack_rows(rows_with_slots, "size", "shard", "slot")


def pair_quotas(
    requested_flows: Flows, loads: Sequence[int], lowest: int, highest: int
) -> Flows:
    """Grant as much of each requested flow as possible without pushing any load outside, or further outside, the limits.

    Flow around a cycle leaves all loads unchanged, so cycles are granted, shortest first, until none remain. Cycles
    through the slack node are granted last.
    """
    residual_graph = defaultdict(dict)
    quotas = Counter()
    outflow_capacity = {
        (_SLACK, shard): load - lowest
        for shard, load in enumerate(loads)
        if load > lowest
    }
    inflow_capacity = {
        (shard, _SLACK): highest - load
        for shard, load in enumerate(loads)
        if load < highest
    }
    for edges in (requested_flows, outflow_capacity | inflow_capacity):
        for (source, target), capacity in sorted(edges.items()):
            residual_graph[source][target] = capacity
        for source, target in sorted(requested_flows):
            while target in residual_graph[source] and (
                return_path := _find_shortest_path(residual_graph, target, source)
            ):
                cycle = list(pairwise([source, *return_path]))
                capacity = min(residual_graph[start][end] for start, end in cycle)
                for start, end in cycle:
                    quotas[start, end] += capacity
                    residual_graph[start][end] -= capacity
                    if not residual_graph[start][end]:
                        del residual_graph[start][end]
    return {pair: quotas[pair] for pair in requested_flows if quotas[pair]}


def _find_shortest_path(
    graph: Mapping[int, Mapping[int, int]], start: int, goal: int
) -> list[int] | None:
    paths, visited = [[start]], {start}
    for path in paths:
        if goal in graph[path[-1]]:
            return [*path, goal]
        paths += [[*path, node] for node in graph[path[-1]] if node not in visited]
        visited.update(graph[path[-1]])
    return None


def _build_salted_edges(links: DataFrame) -> DataFrame:
    """Emit each link in both directions, salted by ``slice`` to spread a high-degree node's edges across tasks."""
    salt_count = int(links.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    edges = links.selectExpr("bigint(src) AS src", "bigint(dst) AS dst").filter(
        "src != dst"
    )
    bidirectional_expr = "inline(array(struct(src AS node, dst AS neighbour), struct(dst AS node, src AS neighbour)))"
    return (
        edges.selectExpr(bidirectional_expr)
        .distinct()
        .selectExpr("*", f"int(pmod(xxhash64(neighbour), {salt_count})) AS slice")
    )


def _assign_initial_shards(
    rows: DataFrame,
    arcs: DataFrame,
    shard_count: int,
    seeding_steps: int,
    row_count: int,
    work: Workspace,
) -> DataFrame:
    """Order linked documents by label and split them into equal-sized shards, returning ``node, size, slices, shard``.

    A node's initial label is the lowest id among itself and its neighbours. Each step replaces it with the most
    frequent label in that neighbourhood, breaking ties by the lowest label.
    """
    neighbour_aggs = expr("least(node, min(neighbour)) AS label"), expr(
        "collect_set(slice) AS slices"
    )
    nodes = (
        rows.groupBy("node")
        .agg(F.sum("size").alias("size"))
        .join(arcs.groupBy("node").agg(*neighbour_aggs), "node")
    )
    nodes, size_metrics = work.save_measured(nodes, total=F.sum("size"))
    for _ in range(seeding_steps):
        messages = _send_to_neighbours(nodes, arcs, "label").unionByName(
            nodes.select("node", "label")
        )
        label_counts = messages.groupBy("node", "label").count()
        top_labels = label_counts.groupBy("node").agg(
            expr("min(struct(-count, label)).label AS label")
        )
        relabelled = nodes.withColumnRenamed("label", "earlier").join(
            top_labels, "node"
        )
        nodes, change_metrics = work.save_measured(
            relabelled, count=expr("count_if(label != earlier)")
        )
        nodes = nodes.drop("earlier")
        if not change_metrics["count"]:
            break
    # One label may cover most of the nodes, so add a second level of buckets to avoid skew.
    buckets = [
        assign_hash_bucket(xxhash64("label"), row_count),
        struct("label", assign_hash_bucket(xxhash64("node"), row_count)),
    ]
    nodes_with_offsets = with_prefix_sum(nodes, col("size"), lit(0), buckets, ["node"])
    capacities = [(size_metrics["total"] or 0) / shard_count] * shard_count
    return nodes_with_offsets.select(
        "node", "size", "slices", _find_shard_by_offset(capacities).alias("shard")
    )


def _queue(
    nodes: DataFrame, arcs: DataFrame, row_count: int, work: Workspace
) -> tuple[DataFrame | None, int]:
    """Return the queue of candidate moves (None if there are none) and the current edge cut.

    The ``before`` column is the cumulative size of earlier moves with the same source and target shard.
    """
    neighbour_counts = (
        _send_to_neighbours(nodes, arcs, "shard AS target")
        .groupBy("node", "target")
        .count()
    )
    agg_exprs = (
        "max(if(target != shard, struct(count, target), NULL)) AS best",
        "sum(if(target = shard, count, 0)) AS at_home",
        "sum(if(target != shard, count, 0)) AS abroad",
    )
    candidates = (
        neighbour_counts.join(nodes, "node")
        .groupBy(nodes.columns)
        .agg(*map(expr, agg_exprs))
        .filter("abroad > 0")
    )
    candidates = candidates.selectExpr(
        *nodes.columns, "abroad", "best.target", "best.count - at_home AS gain"
    )
    candidates, metrics = work.save_measured(
        candidates, best_gain=F.max("gain"), cut_ends=F.sum("abroad")
    )
    candidates = candidates.filter("gain > 0")
    edge_cut = (metrics["cut_ends"] or 0) // 2
    if (metrics["best_gain"] or 0) <= 0:
        return None, edge_cut

    # When two neighbours target different shards, move only the one with the higher gain, or they might just swap.
    priority_expr = "struct(gain, xxhash64(node) AS lot)"
    messages = _send_to_neighbours(
        candidates, arcs, "target AS rival_target", f"{priority_expr} AS claim"
    )
    neighbour_moves = messages.groupBy(
        col("node").alias("contested"), "rival_target"
    ).agg(F.max("claim").alias("rival_claim"))
    has_lower_priority = expr(
        f"node = contested AND target != rival_target AND {priority_expr} < rival_claim"
    )
    eligible_moves = work.save(
        candidates.join(neighbour_moves, has_lower_priority, "left_anti").select(
            "node", "size", "shard", "target", "gain"
        )
    )
    gain_buckets = [
        -floor(log2("gain")),
        assign_hash_bucket(xxhash64("node"), row_count),
    ]
    return (
        work.save(
            with_prefix_sum(
                eligible_moves,
                col("size"),
                struct("shard", "target"),
                gain_buckets,
                ["node"],
            )
        ),
        edge_cut,
    )


def _select_moves_within_quotas(
    move_queue: DataFrame, loads: Sequence[int], limits: _ShardLoadLimits
) -> tuple[DataFrame | None, Sequence[int], int]:
    """Return the moves that fit the quotas, the resulting shard loads and a lower bound on the edge cut reduction.

    Documents are indivisible, so they rarely fill a quota exactly. If the resulting imbalance violates a shard's load
    limits, the quotas are recomputed from the accepted moves.
    """
    moves, (lowest, highest, margin) = move_queue, limits
    for attempt in count():
        totals = moves.groupBy("shard", "target").sum("size", "gain").collect()
        flows, new_loads = {
            (shard, target): size for shard, target, size, _ in totals
        }, list(loads)
        for (shard, target), size in flows.items():
            new_loads[shard] -= size
            new_loads[target] += size
        if all(
            min(lowest, old) <= new <= max(highest, old)
            for old, new in zip(loads, new_loads)
        ):
            return moves, new_loads, sum(gain for *_, gain in totals)
        requested_flows = (
            flows
            if attempt < _FULL_TRIES
            else {pair: size // 2 for pair, size in flows.items() if size > 1}
        )
        if not (
            granted_flows := pair_quotas(
                requested_flows, loads, lowest + margin, highest - margin
            )
        ):
            return None, loads, 0
        quotas = [(*pair, size) for pair, size in granted_flows.items()]
        quotas = broadcast(
            literal_table(
                move_queue.sparkSession, quotas, "shard int, target int, quota bigint"
            )
        )
        moves = move_queue.join(quotas, ["shard", "target"]).filter(
            "before + size <= quota"
        )


def _send_to_neighbours(nodes: DataFrame, arcs: DataFrame, *message: str) -> DataFrame:
    """Send each node's message along its outgoing edges. In the result, ``node`` is the receiver."""
    messages = nodes.selectExpr("node", "explode(slices) AS slice", *message).join(
        arcs, ["node", "slice"]
    )
    return messages.drop("node", "slice").withColumnRenamed("neighbour", "node")


def _compute_shard_loads(nodes: DataFrame, shard_count: int) -> list[int]:
    loads = dict(nodes.groupBy("shard").sum("size").collect())
    return [loads.get(shard, 0) for shard in range(shard_count)]


def _compute_fill_amounts(loads: Sequence[int], total: int) -> list[float]:
    """Return the size to add to each shard so the loads sum to ``total``, filling the least loaded shards first."""
    unassigned_size = total - sum(loads)
    target_load = min(
        (unassigned_size + load) / n
        for n, load in enumerate(accumulate(sorted(loads)), start=1)
    )
    return [max(target_load - load, 0.0) for load in loads]


def _find_shard_by_offset(capacities: Sequence[float]) -> Column:
    """Binary search the cumulative ``capacities`` for the shard whose offset range contains each row's midpoint."""
    start_offsets = from_json(
        lit(str([*accumulate(capacities[:-1], initial=0.0)])), "array<double>"
    )
    midpoint = col("before") + col("size") / 2
    strides = array(
        *(lit(2**power) for power in reversed(range(len(capacities).bit_length())))
    )

    def advance(shard: Column, stride: Column) -> Column:
        return when(
            get(start_offsets, shard + stride) <= midpoint, shard + stride
        ).otherwise(shard)

    return aggregate(strides, lit(0), advance)
