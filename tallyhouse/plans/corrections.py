"""Applies status corrections to the ledger and its downstream layers, and deduplicates corrected file records."""

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import desc, expr, row_number

from tallyhouse.domain import FILE_POSITION, TRANSACTION_COLUMNS
from tallyhouse.operators import incremental
from tallyhouse.operators.prefilter import IdBatch
from tallyhouse.plans.mart import FACT_TABLE, build_status_key_sql
from tallyhouse.session import run_in_parallel
from tallyhouse.sources.ledger import ARCHIVE, TRANSACTIONS, FileRewrite
from tallyhouse.sources.pieces import filter_to_files, count_rows_by_file
from tallyhouse.sources.store import MART, WAREHOUSE, Store
from tallyhouse.sources.workspace import Workspace


def correct_statuses(store: Store, corrections_df: DataFrame) -> dict[str, int]:
    """Apply corrections (one ``transaction_id, new_status`` row per id) and return updated row counts by table.

    Loaders never update stored rows and refreshes never reprocess them, so this is how a pending payment gets its
    final status. Transactions missing from a layer are not inserted, and fact rows keep their other keys. Only files
    containing a corrected row are rewritten. The ledger is updated last, so corrections derived from it are derived
    again after an interruption.
    """

    def update_layer(layer: str, table_name: str, column: str, value_sql: str) -> int:
        if not (table := store.table(layer, table_name)).exists:
            return 0
        target_df = table.read()
        matched_df = batch.candidates_in(target_df).join(batch.rows, "transaction_id")
        return incremental.upsert(
            table,
            matched_df.withColumn(column, expr(value_sql)).select(target_df.columns),
        )

    def plan_ledger_rewrite(table: str) -> tuple[FileRewrite, int]:
        ledger_df = store.ledger.located(table)
        counts = count_rows_by_file(
            batch.candidates_in(ledger_df).join(
                batch.rows, "transaction_id", "left_semi"
            )
        )
        df = filter_to_files(ledger_df, counts).join(
            batch.rows, "transaction_id", "left"
        )
        df = df.selectExpr(
            "* EXCEPT (tx_status, new_status)",
            "coalesce(new_status, tx_status) AS tx_status",
        )
        return FileRewrite(list(counts), df), sum(counts.values())

    with Workspace(store.spark) as work:
        batch = IdBatch.saved(
            corrections_df.select("transaction_id", "new_status"), work
        )
        warehouse_count, mart_count, *ledger_results = run_in_parallel(
            store.spark,
            partial(update_layer, WAREHOUSE, "transactions", "status", "new_status"),
            partial(
                update_layer,
                MART,
                FACT_TABLE,
                "transaction_status_key",
                build_status_key_sql("new_status"),
            ),
            *(partial(plan_ledger_rewrite, table) for table in (TRANSACTIONS, ARCHIVE)),
        )
        plans = dict(zip((TRANSACTIONS, ARCHIVE), ledger_results))
        store.ledger.rewrite(
            {table: rewrite for table, (rewrite, count) in plans.items() if count}
        )
    return {table: count for table, (_, count) in plans.items()} | {
        "transactions": warehouse_count,
        FACT_TABLE: mart_count,
    }


def get_latest_corrections(validated_df: DataFrame) -> DataFrame:
    """Return the last valid file record for each id, as a transaction with null ``tx_id`` and ``load_id``."""
    # Spark also applies the one-row-per-id limit before the shuffle, so heavily duplicated ids do not cause skew.
    latest_first = Window.partitionBy("transaction_id").orderBy(
        *map(desc, FILE_POSITION)
    )
    return (
        validated_df.filter("is_valid")
        .withColumn("age", row_number().over(latest_first))
        .filter("age = 1")
        .selectExpr(
            *TRANSACTION_COLUMNS, "bigint(NULL) AS tx_id", "bigint(NULL) AS load_id"
        )
    )
