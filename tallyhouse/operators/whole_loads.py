"""Validation of all-or-nothing loads.

A load is accepted if it has no errors and shares no transaction id with an earlier *accepted* load.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from tallyhouse.operators.first_come import find_losing_claimants
from tallyhouse.operators.integrity import STORED, filter_candidates
from tallyhouse.operators.prefilter import IdBatch
from tallyhouse.sources.workspace import Workspace


def find_failing_loads(
    screened_batch: IdBatch, conflicting_ids_df: DataFrame, work: Workspace
) -> DataFrame:
    """Return the ``load_no`` of each load to reject. A batch has few enough loads to broadcast the result."""
    conflicts_df = (
        filter_candidates(screened_batch)
        .select("transaction_id", "load_no")
        .join(conflicting_ids_df, "transaction_id")
        .groupBy("transaction_id", "load_no")
        .agg(expr(f"count(*) > 1 OR min(owner) = {STORED} AS is_flaw"))
    )
    rejected_df = screened_batch.rows.filter("refusal IS NOT NULL").select("load_no")
    invalid_loads_df = work.save(
        rejected_df.union(conflicts_df.filter("is_flaw").select("load_no")).distinct()
    )
    claims_df = conflicts_df.join(broadcast(invalid_loads_df), "load_no", "left_anti")
    losing_loads_df = find_losing_claimants(
        claims_df.selectExpr("load_no AS claimant", "transaction_id AS key"), work
    )
    return broadcast(invalid_loads_df.union(losing_loads_df))
