"""Reprocesses rejected records, since a user who was unknown at load time may now exist."""

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from tallyhouse.domain import RAW_COLUMNS, LoadMode
from tallyhouse.operators.ranking import SortedTable
from tallyhouse.operators.rejections import is_expired
from tallyhouse.operators.rules import (
    BUILT_IN_TYPES,
    RuleType,
    load_rules,
    count_violations,
)
from tallyhouse.operators.validation import validate
from tallyhouse.plans.intake import BatchIngestion
from tallyhouse.sources.batches import BatchRequest, PlannedLoad
from tallyhouse.sources.ledger import ERRORS
from tallyhouse.sources.store import Store
from tallyhouse.sources.workspace import Workspace


def replay_errors(
    store: Store, rule_types: Mapping[str, RuleType] = BUILT_IN_TYPES
) -> DataFrame:
    """Replay the error log's unexpired records, oldest first, as one new audited load.

    Records that now pass are stored and violations are logged. The error log is not modified, so a second replay finds
    the recovered ids already stored, accepts nothing and logs no duplicate violations. An earlier unfinished replay is
    closed as rejected, since this one covers its records. Returns each ``error_id`` with its ``outcome``, its typed
    ``transaction_id`` and ``amount`` if it is valid, and its number of ``violations``.
    """
    work = Workspace(store.spark)
    rules = load_rules(store["validation_rules"], rule_types)
    errors = SortedTable(
        store[ERRORS].filter(~is_expired()).select("error_id", *RAW_COLUMNS),
        ["error_id"],
        work,
    )
    for batch in store.ledger.open_batches():
        if batch.mode == LoadMode.REPLAY:
            store.ledger.give_up(batch)
    load = PlannedLoad(ERRORS, errors.measured["row_count"])
    request = BatchRequest(
        "replay", f"replay-{uuid.uuid4().hex}", LoadMode.REPLAY, None, [load]
    )
    ingestion = BatchIngestion(
        store,
        request,
        validate(errors.numbered("position").selectExpr("*", "1L AS load_no")),
        rules,
        work,
    )
    ingestion.commit()
    is_valid = col("is_valid")
    return ingestion.outcomes.select(
        "error_id",
        "outcome",
        *(
            when(is_valid, col(column)).alias(column)
            for column in ("transaction_id", "amount")
        ),
        when(is_valid, count_violations(rules)).otherwise(0).alias("violations"),
    )
