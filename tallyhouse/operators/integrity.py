"""Integrity constraints of the stored table: maximum id length, known senders and receivers, and unique ids.

Constraints are checked in that order, and a rejected record does not reserve its id. Records that reach the uniqueness
check are called *candidates*. Each has a unique ``position``, starting at 1.
"""

from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, expr

from tallyhouse.domain import MAX_ID_LENGTH, ErrorType, Outcome
from tallyhouse.functions.membership import is_in_sql
from tallyhouse.operators.origins import count_by_origin
from tallyhouse.operators.parties import KnownUsers
from tallyhouse.operators.prefilter import MAX_RANGES, IdBatch
from tallyhouse.operators.skew import lazy_salted_join
from tallyhouse.operators.validation import describe_faults
from tallyhouse.session import run_in_parallel
from tallyhouse.sources.ledger import TRANSACTIONS, Ledger
from tallyhouse.sources.stored_ids import (
    ID_STEM,
    IDS_PER_PAGE,
    build_page_filter,
    session_for_bucket_joins,
)
from tallyhouse.sources.workspace import Workspace

# Sentinel position for stored transactions, which sorts before every incoming record.
STORED = 0


def screen_records(validated: DataFrame, users: DataFrame, work: Workspace) -> IdBatch:
    """Materialize the records and add ``refusal``: the outcome of the row-level checks, or null for candidates."""
    known_users = KnownUsers(users.select("user_id"))
    if known_users.are_few:
        batch = IdBatch.saved(known_users.mark_strangers(validated), work)
        flagged = batch.rows
    else:
        # The non-broadcast path scans the records twice, so materialize them first.
        batch = IdBatch.saved(validated, work)
        flagged = known_users.mark_strangers(batch.rows, work)
    rejection_expr = f"""
        CASE WHEN NOT is_valid THEN '{Outcome.SCHEMA_ERROR}'
             WHEN length(transaction_id) > {MAX_ID_LENGTH} THEN '{Outcome.ID_TOO_LONG}'
             WHEN sender_unknown THEN '{Outcome.UNKNOWN_SENDER}'
             WHEN receiver_unknown THEN '{Outcome.UNKNOWN_RECEIVER}' END AS refusal"""
    return replace(
        batch,
        rows=flagged.selectExpr(
            "* EXCEPT (sender_unknown, receiver_unknown)", rejection_expr
        ),
    )


def filter_candidates(batch: IdBatch) -> DataFrame:
    return batch.rows.filter("refusal IS NULL")


def prefilter_stored_ids(batch: IdBatch, ledger: Ledger, work: Workspace) -> DataFrame:
    """Prune the ledger's ids to a superset of those that also appear in the batch.

    For a small batch, only the pages matching its id stems are read from the bucketed id table, whether its ids are
    increasing or scattered. A batch too large for a Bloom filter is joined to that table instead, unless it is larger
    than the table. In both cases, the number of stored ids shuffled is at most the batch size.
    """
    if batch.saturates_filter:
        ledger.update_id_table()
    unbucketed, bucketed, bucketed_count, num_buckets = ledger.stored_ids()
    if bucketed is None:
        return unbucketed
    if batch.saturates_filter and batch.count <= bucketed_count:
        bucketed = work.save(find_existing_ids(batch, ledger))
    elif batch.stems is not None:
        bucketed = bucketed.filter(is_in_sql("id_stem", batch.stems))
        # With fewer stems, each gets its own range predicate. With more, almost no pages would be skipped.
        if MAX_RANGES < len(batch.stems) < bucketed_count / IDS_PER_PAGE:
            bucketed = bucketed.filter(build_page_filter(batch.rows, num_buckets))
    return unbucketed.union(bucketed.select("transaction_id"))


def find_existing_ids(batch: IdBatch, ledger: Ledger) -> DataFrame:
    """Return the ids in the bucketed table that appear in the batch. Only the batch's distinct ids are shuffled."""
    stored = ledger.stored_ids(session_for_bucket_joins(ledger.spark))
    batch_ids = (
        batch.rows.select("transaction_id")
        .distinct()
        .withColumn("id_stem", expr(ID_STEM))
    )
    batch_ids = batch_ids.repartition(stored.buckets, "id_stem").hint("merge")
    return stored.bucketed.filter(batch.in_ranges()).join(
        batch_ids, ["id_stem", "transaction_id"], "left_semi"
    )


def count_stored_overlap(
    records: DataFrame, group_cols: Sequence[str], ledger: Ledger, work: Workspace
) -> DataFrame:
    """Count the records in each group, and how many of them have an id that is already stored.

    Intended for backfills of any size: it updates the id table and then uses a bucketed join.
    """
    id_counts = records.groupBy(*group_cols, "transaction_id").count()
    batch, _ = run_in_parallel(
        ledger.spark, partial(IdBatch.saved, id_counts, work), ledger.update_id_table
    )
    existing_ids = work.save(
        find_existing_ids(batch, ledger)
        .selectExpr("transaction_id", "true AS is_stored")
        .distinct()
    )
    flagged = lazy_salted_join(
        batch.rows, existing_ids, "transaction_id", ", ".join(group_cols), "left"
    )
    agg_exprs = (
        "sum(count) AS records",
        "sum(if(is_stored, count, 0)) AS already_stored",
    )
    return flagged.groupBy(*group_cols).agg(*map(expr, agg_exprs))


def audit_ids(ledger: Ledger) -> DataFrame:
    """Return ``transaction_id, stored_rows, finding`` for each id where the loaders' duplicate check is unreliable.

    An ``unguarded`` id is stored but would be accepted again, a ``stale`` id is not stored but would be rejected, and a
    ``repeated`` id is stored more than once. The jobs never cause these, but changing a store's underlying source
    tables does. Rebuilding the id table fixes the first two. Run this only while no loader is writing.
    """
    unbucketed, bucketed, *_ = ledger.stored_ids()
    known_ids = (
        unbucketed
        if bucketed is None
        else unbucketed.union(bucketed.select("transaction_id"))
    )
    counts = count_by_origin(
        {"stored_rows": ledger.read(TRANSACTIONS), "entries": known_ids},
        "transaction_id",
    )
    finding_expr = """
        CASE WHEN entries = 0 THEN 'unguarded'
             WHEN stored_rows = 0 THEN 'stale'
             WHEN stored_rows > 1 THEN 'repeated' END AS finding"""
    return counts.selectExpr("transaction_id", "stored_rows", finding_expr).filter(
        "finding IS NOT NULL"
    )


def find_duplicate_ids(batch: IdBatch, stored: DataFrame, work: Workspace) -> DataFrame:
    """Return the ids duplicated across candidates and stored rows, with their earliest position as ``owner``.

    Only ids and positions are shuffled, duplicates are combined map-side, and most of the stored table is filtered out
    before the shuffle. The result is usually small, so it can be joined back without shuffling the records.
    """
    stored_ids = batch.candidates_in(stored).selectExpr(
        "transaction_id", f"{STORED}L AS position"
    )
    occurrences = (
        filter_candidates(batch).select("transaction_id", "position").union(stored_ids)
    )
    id_stats = occurrences.groupBy("transaction_id").agg(
        expr("min(position) AS owner"), expr("count(*) AS claims")
    )
    return work.save(id_stats.filter("claims > 1").drop("claims"))


def with_outcome(batch: IdBatch, duplicate_ids: DataFrame) -> DataFrame:
    """Add the final ``outcome`` to each record. Only the first candidate for each new id is accepted."""
    outcome_expr = f"""
        CASE WHEN refusal IS NOT NULL THEN refusal
             WHEN owner = {STORED} THEN '{Outcome.ALREADY_STORED}'
             WHEN owner != position THEN '{Outcome.DUPLICATE}'
             ELSE '{Outcome.ACCEPTED}' END AS outcome"""
    return batch.rows.join(duplicate_ids, "transaction_id", "left").selectExpr(
        "* EXCEPT (refusal, owner)", outcome_expr
    )


def check_integrity(
    validated: DataFrame, users: DataFrame, stored: DataFrame, work: Workspace
) -> DataFrame:
    """Add ``outcome`` to validated records as if they were inserted sequentially in ``position`` order."""
    batch = screen_records(validated, users, work)
    return with_outcome(batch, find_duplicate_ids(batch, stored, work))


def error_type() -> Column:
    """Return a column that classifies a rejected record as a schema or integrity error."""
    return expr(
        f"if(outcome = '{Outcome.SCHEMA_ERROR}', '{ErrorType.SCHEMA}', '{ErrorType.INTEGRITY}')"
    )


def error_text() -> Column:
    """Return a column with the human-readable error message for a rejected record."""
    violation_message_expr = f"""
        CASE outcome
            WHEN '{Outcome.ID_TOO_LONG}' THEN 'The transaction id has over {MAX_ID_LENGTH} characters.'
            WHEN '{Outcome.UNKNOWN_SENDER}' THEN 'Sender ' || sender_id || ' is not a user.'
            WHEN '{Outcome.UNKNOWN_RECEIVER}' THEN 'Receiver ' || receiver_id || ' is not a user.'
            WHEN '{Outcome.ALREADY_STORED}' THEN 'Transaction ' || transaction_id || ' is already stored.'
            WHEN '{Outcome.DUPLICATE}' THEN 'Transaction ' || transaction_id || ' repeats an earlier record.' END"""
    return coalesce(expr(violation_message_expr), describe_faults())
