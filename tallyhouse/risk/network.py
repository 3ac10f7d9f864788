"""Graph analysis of completed payments: connected components, rings, PageRank and blacklist exposure."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tallyhouse.operators.graph.components import (
    connected_components,
    summarize_components,
    label_endpoints,
)
from tallyhouse.operators.graph.cycles import strongly_connected_components
from tallyhouse.operators.graph.rank import page_rank
from tallyhouse.operators.graph.search import nearest_start
from tallyhouse.operators.rules import is_listed
from tallyhouse.operators.skew import salted_join
from tallyhouse.sources.workspace import Workspace


class PaymentNetwork:
    """Directed graph of completed payments, with one edge per sender-receiver pair weighted by payment count."""

    def __init__(self, transactions: DataFrame):
        pairs = transactions.filter("tx_status = 'completed'").selectExpr(
            "sender_id AS src", "receiver_id AS dst"
        )
        self._work = Workspace(transactions.sparkSession)
        self._edges = self._work.save(
            pairs.groupBy("src", "dst").agg(expr("count(*) AS weight"))
        )

    def components(self) -> DataFrame:
        """Return each user's weakly connected component, identified by its lowest user id."""
        labels = connected_components(self._edges, self._work)
        return salted_join(
            labels,
            self._work.save(summarize_components(labels)),
            "label",
            spread_by="node",
        ).selectExpr(
            "node AS user_id", "first_node AS component_id", "size AS component_size"
        )

    def rings(self) -> DataFrame:
        """Return the members of each ring: a strongly connected component of two or more users."""
        labels = strongly_connected_components(self._edges, self._work)
        internal_edges = label_endpoints(self._edges, labels).filter(
            "src_label = dst_label"
        )
        payment_counts = internal_edges.groupBy(expr("src_label AS label")).agg(
            expr("sum(weight) AS ring_payments")
        )
        rings = self._work.save(
            summarize_components(labels)
            .filter("size > 1")
            .join(payment_counts, "label")
        )
        return salted_join(labels, rings, "label", spread_by="node").selectExpr(
            "node AS user_id",
            "first_node AS ring_id",
            "size AS ring_size",
            "ring_payments",
        )

    def rank(self, num_iterations: int = 20) -> DataFrame:
        """Return each user's PageRank score. The scores sum to 1."""
        return page_rank(self._edges, self._work, num_iterations).withColumnRenamed(
            "node", "user_id"
        )

    def exposure(self, blacklisted_ids: Collection[int]) -> DataFrame:
        """Return each reachable user's nearest blacklisted user and the hop count from it. Ties go to the lowest id."""
        start_nodes = self._edges.selectExpr("explode(array(src, dst)) AS node").filter(
            is_listed("node", blacklisted_ids)
        )
        return nearest_start(self._edges, start_nodes, self._work).selectExpr(
            "node AS user_id", "int(hops) AS hops", "origin AS nearest_listed_id"
        )
