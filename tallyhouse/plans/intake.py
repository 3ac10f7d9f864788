"""Ingests batches of records into the ledger, whether they come from files, a stream or the error log."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tallyhouse.domain import (
    FILE_POSITION,
    MESSAGE_POSITION,
    RAW_COLUMNS,
    TRANSACTION_COLUMNS,
    LoadMode,
    LoadStatus,
    Outcome,
)
from tallyhouse.operators import integrity
from tallyhouse.operators.origins import count_by_origin
from tallyhouse.operators.rules import Rule, apply_rules
from tallyhouse.operators.whole_loads import find_failing_loads
from tallyhouse.session import run_in_parallel
from tallyhouse.sources.batches import BatchRequest, BatchAttempt
from tallyhouse.sources.ledger import ERRORS, LOADS, TRANSACTIONS, VIOLATIONS
from tallyhouse.sources.store import Store
from tallyhouse.sources.workspace import Workspace

logger = logging.getLogger(__name__)


class BatchIngestion:
    """Opens a batch, splits its records into transactions, errors and violations, and audits its loads.

    ``validated`` holds the records with their 1-based ``load_no`` and ``position`` in the batch. They are parsed and
    checked once; each later step reads only the columns it needs. Ids are derived from positions, so rewriting the
    same batch produces the same rows.
    """

    def __init__(
        self,
        store: Store,
        request: BatchRequest,
        validated: DataFrame,
        rules: Sequence[Rule],
        work: Workspace,
    ):
        self._ledger = store.ledger
        self._rules = rules
        self._work = work
        self._is_one_load = len(request.loads) == 1
        self._origin = [
            column
            for column in (*FILE_POSITION, *MESSAGE_POSITION)
            if column in validated.columns
        ]
        if request.mode == LoadMode.ALL_OR_NOTHING:
            # This mode logs only invalid records, so the raw text of valid ones need not be saved.
            validated = validated.withColumns(
                {
                    column: expr(f"if(is_valid, NULL, {column})")
                    for column in RAW_COLUMNS
                }
            )
        self._batch, self._screened = run_in_parallel(
            store.spark,
            # Each record needs one id as a transaction or an error, and one for each rule that it might violate.
            lambda: store.ledger.open(request, ids_per_record=max(len(rules), 1)),
            lambda: integrity.screen_records(validated, store["app_users"], work),
        )
        # Record-level outcomes from the latest write, regardless of whether the whole load was rejected.
        self.outcomes: DataFrame | None = None

    def commit(self) -> str:
        """Write and commit the batch, retrying on conflict. Returns the ledger piece that holds its rows."""
        while not self._ledger.close(attempt := self.write()):
            logger.info(
                "Another loader stored ids of batch %s first; writing it again",
                self._batch.key,
            )
        return attempt.piece

    def write(self) -> BatchAttempt:
        """Write the batch's rows. They are not visible to readers until the attempt is committed."""
        ledger = self._ledger
        attempt = ledger.draft(self._batch)
        accepted, rejected, to_check = self._sort_records(
            integrity.prefilter_stored_ids(self._screened, ledger, self._work)
        )
        row_counts = run_in_parallel(
            ledger.spark,
            lambda: ledger.write(attempt, TRANSACTIONS, self._transactions(accepted)),
            # These two outputs have few rows, so rebalance them to avoid writing a small file per task.
            lambda: ledger.write(
                attempt, ERRORS, self._errors(rejected).hint("rebalance")
            ),
            lambda: ledger.write(
                attempt, VIOLATIONS, self._violations(to_check).hint("rebalance")
            ),
        )
        ledger.write(attempt, LOADS, self._audit(attempt, row_counts).coalesce(1))
        return attempt

    def _sort_records(
        self, stored_ids: DataFrame
    ) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Return the records to store, to log as errors, and to check against the rules."""
        screened = self._screened
        duplicate_ids = integrity.find_duplicate_ids(screened, stored_ids, self._work)
        self.outcomes = records = integrity.with_outcome(screened, duplicate_ids)
        if self._batch.mode == LoadMode.ALL_OR_NOTHING:
            accepted = screened.rows.join(
                find_failing_loads(screened, duplicate_ids, self._work),
                "load_no",
                "left_anti",
            )
            return (
                accepted,
                screened.rows.filter("NOT is_valid").withColumnRenamed(
                    "refusal", "outcome"
                ),
                accepted,
            )
        is_accepted = f"outcome = '{Outcome.ACCEPTED}'"
        # Replayed records are already in the error log.
        is_new_error = (
            "false" if self._batch.mode == LoadMode.REPLAY else f"NOT {is_accepted}"
        )
        return (
            records.filter(is_accepted),
            records.filter(is_new_error),
            screened.rows.filter("is_valid"),
        )

    def _ids(self, id_column: str, offset_sql: str = "position") -> tuple[str, str]:
        return (
            f"{self._batch.row_id_base}L + {offset_sql} AS {id_column}",
            f"{self._batch.load_id_base}L + load_no AS load_id",
        )

    def _transactions(self, accepted: DataFrame) -> DataFrame:
        return accepted.selectExpr(
            *self._ids("tx_id"), *TRANSACTION_COLUMNS, *self._origin
        )

    def _errors(self, rejected: DataFrame) -> DataFrame:
        stream_columns = (
            ["-1L AS line_number", "payload"]
            if self._batch.mode == LoadMode.STREAM
            else []
        )
        errors = rejected.withColumns(
            {"error_text": integrity.error_text(), "error_type": integrity.error_type()}
        )
        return errors.selectExpr(
            *self._ids("error_id"),
            *RAW_COLUMNS,
            "error_text",
            "error_type",
            "current_timestamp() AS created_at",
            "outcome",
            *self._origin,
            *stream_columns,
        )

    def _violations(self, records: DataFrame) -> DataFrame:
        violations = apply_rules(records, self._rules)
        lineage_columns = self._origin
        if self._batch.mode == LoadMode.REPLAY:
            # Every replay reprocesses the same rejected records, so exclude violations that are already logged.
            logged = self._ledger.added(VIOLATIONS).filter("error_id IS NOT NULL")
            violations = violations.join(logged, ["error_id", "rule_type"], "left_anti")
            lineage_columns = ["error_id"]
        return violations.selectExpr(
            *self._ids("flag_id", f"(position - 1) * {len(self._rules)} + rule_no + 1"),
            "transaction_id",
            "violation_reason",
            "violation_severity",
            "current_timestamp() AS created_at",
            "rule_type",
            *lineage_columns,
        )

    def _audit(self, attempt: BatchAttempt, row_counts: Sequence[int]) -> DataFrame:
        """Build the final audit records, with counts taken from the rows actually written."""
        counters = {"approved": TRANSACTIONS, "errors": ERRORS, "flags": VIOLATIONS}
        loads = self._ledger.opened_loads(self._batch)
        if self._is_one_load:
            loads = loads.selectExpr(
                "*",
                *(f"{count}L AS {name}" for name, count in zip(counters, row_counts)),
            )
        else:
            written = {
                name: self._ledger.read_pieces(table, [attempt.piece])
                for name, table in counters.items()
            }
            loads = loads.join(
                count_by_origin(written, "load_id"), "load_id", "left"
            ).fillna(0, list(counters))
        is_rejected = (
            "approved < total_rows"
            if self._batch.mode == LoadMode.ALL_OR_NOTHING
            else "false"
        )
        return loads.selectExpr(
            "load_id",
            "source_system_id",
            "file_name",
            "load_mode",
            "start_time",
            "current_timestamp() AS end_time",
            f"""CASE WHEN {is_rejected} THEN '{LoadStatus.REJECTED}'
                     WHEN approved < total_rows THEN '{LoadStatus.WITH_ERRORS}'
                     ELSE '{LoadStatus.CLEAN}' END AS process_status""",
            "total_rows",
            "approved AS approved_rows",
            f"if({is_rejected} AND errors > 0, errors, total_rows - approved) AS rejected_rows",
            f"if({is_rejected}, -1, flags) AS suspicious_cases",
            "cast(current_timestamp() - start_time AS decimal(10,2)) AS duration_seconds",
            "file_path",
            "file_version",
        )
