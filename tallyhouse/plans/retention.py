"""Redact the raw values of old rejected records, which are unvalidated, unbounded in size and may contain PII."""

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, concat, isnull, lit, when

from tallyhouse.domain import RAW_COLUMNS
from tallyhouse.functions.dates import to_utc
from tallyhouse.operators.rejections import EXPIRED_PREFIX, is_expired, with_causes
from tallyhouse.operators.skew import salted_join
from tallyhouse.sources.dead_letters import count_dead_letters_by_file
from tallyhouse.sources.janitor import DEFAULT_GRACE
from tallyhouse.sources.ledger import ERRORS, LOADS, FileRewrite
from tallyhouse.sources.pieces import filter_to_files, count_rows_by_file
from tallyhouse.sources.store import Store
from tallyhouse.sources.workspace import Workspace

DEFAULT_RETENTION = timedelta(days=90)


@dataclass(frozen=True)
class ExpiryResult:
    """``dead_letters`` counts dead letters past retention per file. They were already sent, so are only reported."""

    expired_records: int
    dead_letters: dict[str, int]


def expire_rejected_records(
    store: Store,
    as_of: datetime,
    retention: timedelta = DEFAULT_RETENTION,
    grace: timedelta = DEFAULT_GRACE,
) -> ExpiryResult:
    """Null out the raw fields and payload of each record rejected more than ``retention`` before ``as_of``.

    Rows are kept so that load counters still reconcile. The error text quotes raw values, so it is replaced with the
    cause names, which leaves the rejection cause report unchanged. Replays skip expired records. A record with no
    timestamp falls back to its load's start time, and is left intact if that is also unknown.

    Only files with records to expire are rewritten, in one atomic commit, so the job is safe to retry after a failure.
    Replaced files written by this run are deleted after the ``grace`` period; ``Store.unused_paths`` lists the rest.
    The store's underlying source tables keep their raw values on disk, although they are no longer read.
    """
    if retention < timedelta(0):
        raise ValueError("The retention period cannot be negative")
    cutoff = to_utc(as_of) - retention
    errors_with_paths = store.ledger.located(ERRORS)
    is_before_cutoff = col("created_at") < cutoff
    with Workspace(store.spark) as workspace:
        old_loads = (
            store[LOADS]
            .filter(col("start_time") < cutoff)
            .selectExpr("load_id", "true AS has_old_load")
        )
        old_loads, load_count = workspace.save_counted(old_loads.distinct())

        def flag_for_expiry(errors: DataFrame) -> DataFrame:
            joined = salted_join(
                errors, old_loads, "load_id", "error_id", "left", load_count
            )
            return joined.withColumn(
                "is_due", coalesce(is_before_cutoff, "has_old_load") & ~is_expired()
            )

        # Errors are logged chronologically, so predicate pushdown skips Parquet files within the retention period.
        counts_by_file = count_rows_by_file(
            flag_for_expiry(
                errors_with_paths.filter(is_before_cutoff | isnull("created_at"))
            ).filter("is_due")
        )
        if counts_by_file:
            store.ledger.rewrite(
                {
                    ERRORS: FileRewrite(
                        list(counts_by_file),
                        _redact_raw_fields(
                            flag_for_expiry(
                                filter_to_files(errors_with_paths, counts_by_file)
                            )
                        ),
                    )
                }
            )
    store.janitor.sweep(grace)
    return ExpiryResult(
        sum(counts_by_file.values()),
        count_dead_letters_by_file(store, col("sent_at") < cutoff),
    )


def _redact_raw_fields(errors: DataFrame) -> DataFrame:
    replacements = {
        column: lit(None)
        for column in (*RAW_COLUMNS, "payload")
        if column in errors.columns
    }
    replacements["error_text"] = concat(lit(EXPIRED_PREFIX), "causes")
    redacted_columns = {
        column: when(col("is_due"), value).otherwise(col(column))
        for column, value in replacements.items()
    }
    return with_causes(errors).withColumns(redacted_columns)
