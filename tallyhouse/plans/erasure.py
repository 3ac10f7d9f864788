"""Removes one user's personal data from every table of a store while preserving all counts and sums."""

from dataclasses import dataclass
from datetime import timedelta
from decimal import Decimal
from functools import partial, reduce
from operator import or_
from urllib.parse import unquote

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from tallyhouse.domain import ROLES, UNKNOWN_KEY
from tallyhouse.functions.money import total
from tallyhouse.operators.row_changes import RowChange, change_ledger, change_table
from tallyhouse.plans.mart import FACT_TABLE
from tallyhouse.session import run_in_parallel
from tallyhouse.sources.dead_letters import count_dead_letters_by_file
from tallyhouse.sources.ledger import (
    ARCHIVE,
    ERRORS,
    LEDGER_SCHEMAS,
    TRANSACTIONS,
    VIOLATIONS,
)
from tallyhouse.sources.store import LIVE, MART, MASTER_DATA, WAREHOUSE, Store
from tallyhouse.sources.tables import Tables

ERASED_TEXT = "erased"
_BLACKLIST_REASON_TEMPLATE = "Sender {} is blacklisted"

# Count and total amount of the stored transactions, keyed by currency.
Totals = dict[str, tuple[int, Decimal]]


@dataclass(frozen=True)
class ErasureResult:
    """Summary of a user erasure.

    ``leftovers`` lists paths that may still contain the user's data. This run did not write them, so they must be
    removed manually. ``dead_letters`` counts the dead letters that reference the user, per file. They have already
    been sent, so they are only reported.
    """

    changed_rows: dict[str, int]
    totals_before: Totals
    totals_after: Totals
    leftovers: list[str]
    dead_letters: dict[str, int]


def erase_user(
    store: Store, user_id: int, grace_period: timedelta = timedelta(0)
) -> ErasureResult:
    """Erase a user, known or not, from master data, ledger, archive, live totals, warehouse and mart.

    The user's own rows are deleted. Sender and receiver references are replaced with a unique negative id (-2 or
    lower), or with the unknown member in the fact table. Rejected records that reference the user have that field,
    their error text and their payload redacted. Transaction ids are preserved, so they cannot be reused. Only files
    with affected rows are rewritten. Superseded files that this run wrote are deleted after ``grace_period``.

    The mapping from user to replacement id is not stored. The ledger is updated atomically, and rerunning an
    interrupted erasure recovers the id from it. Messages outside the tables, in dead letters or a loader's backlog,
    are not modified.
    """
    if user_id < 0:
        raise ValueError("Negative ids stand for unknown and erased users")
    ledger = store.ledger
    totals_before = _totals(store)
    # Delete from master data first, so that the loaders stop accepting the user's records.
    if (
        not (users := store.table(MASTER_DATA, "app_users")).exists
        and "app_users" in store
    ):
        users.replace(store["app_users"])
    changed_rows = {
        "app_users": change_table(users, _build_user_delete("user_id", user_id))
    }

    recovered_id = _find_interrupted_erasure_id(store, user_id)
    erasure_number = 0 if recovered_id else ledger.erasure_count + 1
    new_id = recovered_id or UNKNOWN_KEY - erasure_number
    party_id_change = _build_id_replacement(
        [f"{role}_id" for role in ROLES], user_id, new_id
    )
    ledger_changes = {
        TRANSACTIONS: party_id_change,
        ARCHIVE: party_id_change,
        ERRORS: _build_rejected_record_redaction(
            user_id, has_payload="payload" in store[ERRORS].columns
        ),
        VIOLATIONS: _build_id_replacement(
            ["violation_reason"],
            _BLACKLIST_REASON_TEMPLATE.format(user_id),
            _BLACKLIST_REASON_TEMPLATE.format(new_id),
        ),
    }
    changed_rows |= change_ledger(ledger, ledger_changes, erasure=erasure_number)

    derived_changes = {
        (MASTER_DATA, "app_users_rejected"): _build_user_delete("user_id", user_id),
        (LIVE, "net_flow"): _build_id_replacement(["user_id"], user_id, new_id),
        (WAREHOUSE, "users"): _build_user_delete("user_id", user_id),
        (MART, FACT_TABLE): _build_id_replacement(
            [f"{role}_key" for role in ROLES], user_id, UNKNOWN_KEY
        ),
    }
    # Two tables are updated last: the warehouse transactions, which a rerun needs to recover the new id, and dim_user,
    # so that no fact references a missing user.
    for changes in (
        derived_changes,
        {
            (MART, "dim_user"): _build_user_delete("user_key", user_id),
            (WAREHOUSE, "transactions"): party_id_change,
        },
    ):
        jobs = (
            partial(change_table, store.table(*table), change)
            for table, change in changes.items()
        )
        changed_rows |= {
            name: count
            for (_, name), count in zip(changes, run_in_parallel(store.spark, *jobs))
        }

    store.janitor.sweep(grace_period)
    history_files = [
        (table, file)
        for table in LEDGER_SCHEMAS
        for file in ledger.replaced_history(table)
    ]
    if (
        "app_users" in store.history
        and not store.history["app_users"].filter(f"user_id = {user_id}").isEmpty()
    ):
        history_files.append(("app_users", ""))
    leftovers = [
        *map(str, store.unused_paths()),
        *(_format_history_path(store, *file) for file in history_files),
    ]
    dead_letter_counts = count_dead_letters_by_file(
        store, _build_rejected_record_redaction(user_id, has_payload=True).where
    )
    return ErasureResult(
        changed_rows, totals_before, _totals(store), leftovers, dead_letter_counts
    )


def _build_user_delete(column: str, user_id: int) -> RowChange:
    return RowChange(col(column) == user_id)


def _build_id_replacement(columns: list[str], old: object, new: object) -> RowChange:
    values = {
        column: when(col(column) == old, new).otherwise(col(column))
        for column in columns
    }
    return RowChange(reduce(or_, (col(column) == old for column in columns)), values)


def _build_rejected_record_redaction(user_id: int, has_payload: bool) -> RowChange:
    """Build the redaction of rejected records that reference the user.

    A raw party id matches if its first run of digits equals the user id, as in ``007``, ``u7`` or ``7.5`` for user 7.
    """
    pattern = rf"\A[^0-9]*+0*{user_id}(?![0-9])"
    user_matches = {
        f"raw_{role}_id": col(f"raw_{role}_id").rlike(pattern) for role in ROLES
    }
    values = {
        column: when(is_match, None).otherwise(col(column))
        for column, is_match in user_matches.items()
    }
    values |= {"error_text": lit(ERASED_TEXT)} | (
        {"payload": lit(None)} if has_payload else {}
    )
    return RowChange(
        reduce(
            or_,
            user_matches.values(),
            _payload_mentions_user(user_id) if has_payload else lit(False),
        ),
        values,
    )


def _payload_mentions_user(user_id: int) -> Column:
    """Match the user id in the payload text, since truncated or nested messages have no raw fields."""
    return col("payload").rlike(
        rf"""({"|".join(ROLES)})_id[\\"'\s]*+:[^0-9,}}]*+0*{user_id}(?![0-9])"""
    )


def _find_interrupted_erasure_id(store: Store, user_id: int) -> int | None:
    """Return the negative id, if any, that the ledger already uses for a warehouse transaction of the user."""
    if not (table := store.table(WAREHOUSE, "transactions")).exists:
        return None
    user_transactions = table.read().filter(
        f"sender_id = {user_id} OR receiver_id = {user_id}"
    )
    if not (sample := user_transactions.select("transaction_id", "sender_id").first()):
        return None
    party_column = "sender_id" if sample.sender_id == user_id else "receiver_id"
    ledger_rows = store[TRANSACTIONS].filter(
        col("transaction_id") == sample.transaction_id
    )
    return (
        ledger_rows.filter(col(party_column) < UNKNOWN_KEY)
        .agg(F.max(party_column))
        .first()[0]
    )


def _totals(store: Store) -> Totals:
    per_currency = (
        store[TRANSACTIONS].groupBy("currency").agg(F.count("*"), total("amount"))
    )
    return {
        currency: (count, amount) for currency, count, amount in per_currency.collect()
    }


def _format_history_path(store: Store, table: str, subpath: str) -> str:
    if isinstance(store.history, Tables):
        return f"{store.history.path(table)}{unquote(subpath)}"
    return f"{table}{subpath} in the source that the store builds on"
