"""PageRank (Page, Brin, Motwani and Winograd, 1999) on weighted edges."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from tallyhouse.operators.graph.components import compute_task_count
from tallyhouse.operators.skew import salted_join
from tallyhouse.sources.workspace import Workspace

# Above this out-degree, a node's edges are salted into slices and its score is replicated to each slice.
EDGES_PER_SLICE = 100_000
# Maximum number of scores broadcast across all iterations, since each one passes through the driver. This also bounds
# the in-degree of every node, so edges can be partitioned by destination and iterations need no shuffle. Above the
# limit, edges are partitioned by source and the scores are shuffled instead.
MAX_BROADCAST_SCORES = 1_000_000


def page_rank(
    edges: DataFrame,
    work: Workspace,
    steps: int = 20,
    damping: float = 0.85,
    *,
    edges_per_slice: int = EDGES_PER_SLICE,
    max_broadcast_scores: int = MAX_BROADCAST_SCORES,
) -> DataFrame:
    """Return ``node, score`` after a fixed number of iterations, starting from uniform scores. The scores sum to 1.

    Each node distributes its score in proportion to the ``weight`` of its outgoing edges, or uniformly across all nodes
    if it has none. The edges are partitioned once and cached; only scores are shuffled or broadcast afterwards.
    """
    endpoints = edges.selectExpr(
        "inline(array(struct(src AS node, weight), struct(dst AS node, NULL AS weight)))"
    )
    node_aggs = expr("sum(weight) AS total"), expr(
        f"int(count(weight) div {edges_per_slice}) + 1 AS slices"
    )
    nodes, node_count = work.save_counted(endpoints.groupBy("node").agg(*node_aggs))
    if not node_count:
        return nodes.selectExpr("node", "0D AS score")

    normalized_edges = salted_join(
        edges,
        nodes.withColumnRenamed("node", "src"),
        "src",
        "dst",
        table_rows=node_count,
    ).selectExpr(
        "src AS node",
        "pmod(hash(dst), slices) AS slice",
        "dst",
        "weight / total AS share",
        "0 AS dst_slices",
    )
    # Zero-weight self-loops keep nodes without incoming edges in the result and propagate each node's slice count.
    links = normalized_edges.union(
        nodes.selectExpr("node", "0", "node", "0D", "slices")
    )
    use_broadcast = node_count * steps <= max_broadcast_scores
    task_count = compute_task_count(edges.sparkSession, edges.count())
    links = (
        links.repartition(task_count, "dst")
        if use_broadcast
        else links.repartition(task_count, "node", "slice")
    ).persist()
    score_aggs = expr(f"{damping!r}D * sum(score * share) AS passed"), expr(
        "max(dst_slices) AS slices"
    )
    scores = nodes.selectExpr("node", f"{1 / node_count!r}D AS score", "slices")
    try:
        for _ in range(steps):
            if use_broadcast:
                scored_links = links.join(broadcast(scores), "node")
            else:
                replicated_scores = scores.selectExpr(
                    "*", "explode(sequence(0, slices - 1)) AS slice"
                )
                scored_links = links.join(
                    replicated_scores.hint("shuffle_hash"), ["node", "slice"]
                )
            contributions, metrics = work.save_measured(
                scored_links.groupBy("dst").agg(*score_aggs), total=expr("sum(passed)")
            )
            # Redistribute the remaining mass (teleportation and dangling nodes) uniformly.
            base_score = (1 - metrics["total"]) / node_count
            scores = contributions.selectExpr(
                "dst AS node", f"{base_score!r}D + passed AS score", "slices"
            )
    finally:
        links.unpersist()
    return scores.drop("slices")
