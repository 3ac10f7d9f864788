"""Archives closed months of live transactions to a month-partitioned table, and restores them."""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, date_format, lit

from tallyhouse.sources.ledger import ARCHIVE, TRANSACTIONS, Ledger, FileRewrite
from tallyhouse.sources.pieces import DATA_FILE, filter_to_files, count_rows_by_file


def archive_months(
    ledger: Ledger, first_live_month: date, archive_dir: object | None = None
) -> dict[str, int]:
    """Archive live transactions before ``first_live_month`` and return row counts by month (e.g. 202501).

    The archive is stored in ``archive_dir``, or inside the ledger by default. Each row keeps its columns and gains an
    ``archive_run`` number. Both tables are updated atomically, so an interrupted run moves nothing. Only live files
    containing rows to archive are read in full. Late-arriving records for a closed month are archived by the next run.

    Archived transactions still count as stored: their ids cannot be reused, and reports and refreshes include them.
    """
    run_no = ledger.begin_archiving(archive_dir)
    live_df = ledger.located(TRANSACTIONS)
    is_closed = col("tx_time") < datetime(
        first_live_month.year, first_live_month.month, 1, tzinfo=UTC
    )
    month = date_format("tx_time", "yyyyMM").alias("month")
    closed_months = (
        live_df.filter(is_closed)
        .groupBy(month)
        .agg(F.count("*"), collect_set(DATA_FILE))
        .collect()
    )
    if files := {file for _, _, month_files in closed_months for file in month_files}:
        df = filter_to_files(live_df, files)
        moved_df = (
            df.filter(is_closed)
            .select("*", month, lit(run_no).alias("archive_run"))
            .hint("rebalance", "month")
        )
        retained_df = df.filter(~is_closed.eqNullSafe(True))
        ledger.rewrite(
            {
                TRANSACTIONS: FileRewrite(files, retained_df),
                ARCHIVE: FileRewrite((), moved_df),
            }
        )
    return {month_key: count for month_key, count, _ in sorted(closed_months)}


def restore_month(ledger: Ledger, month: date) -> int:
    """Restore an archived month to the live table, e.g. for an investigation, and return the number of rows moved.

    Only that month's partitions are read, with no shuffle and no rewrite of other files in either table. Both tables
    are updated atomically, so each id remains stored exactly once and an interrupted run moves nothing. This is a
    no-op if the month is not archived. The next archive run that covers the month archives it again.
    """
    month_df = ledger.located(ARCHIVE).filter(
        col("month") == f"{month.year:04}{month.month:02}"
    )
    if counts_by_file := count_rows_by_file(month_df):
        restored_df = month_df.drop(DATA_FILE)
        ledger.rewrite(
            {
                ARCHIVE: FileRewrite(list(counts_by_file)),
                TRANSACTIONS: FileRewrite((), restored_df),
            }
        )
    return sum(counts_by_file.values())


def read_live_transactions(ledger: Ledger) -> DataFrame:
    """Read the live transactions without scanning the archive."""
    return ledger.located(TRANSACTIONS).drop(DATA_FILE)


def read_archived_transactions(ledger: Ledger, month: str | None = None) -> DataFrame:
    """Read the archive, including ``month`` and ``archive_run``. Passing ``month`` prunes all other partitions."""
    archive_df = ledger.added(ARCHIVE)
    return archive_df if month is None else archive_df.filter(col("month") == month)
