"""Test that retention redacts expired rejected records without changing the counts derived from them."""

from datetime import UTC, datetime, timedelta

import pyarrow.parquet as pq
import pytest

from tallyhouse.domain import RAW_COLUMNS
from tallyhouse.plans.error_replay import replay_errors
from tallyhouse.plans.file_load import load_files
from tallyhouse.plans.retention import (
    DEFAULT_RETENTION,
    ExpiryResult,
    expire_rejected_records,
)
from tallyhouse.reports.audit import load_reconciliation, rejection_causes
from tallyhouse.sources.ledger import ERRORS, LOADS, TRANSACTIONS, VIOLATIONS, Ledger
from tallyhouse.sources.store import Store
from tallyhouse.sources.tables import SCHEMAS
from tallyhouse.sources.topics import Inbox
from tallyhouse.streaming.loader import StreamLoader
from tests.support import (
    NOW,
    data_file_sizes,
    fail_once,
    load,
    new_store,
    record,
    rows,
    values,
    write_csv_files,
    write_table,
)
from tests.test_streaming import message, payload

CUTOFF = NOW - DEFAULT_RETENTION
JUST_BEFORE_CUTOFF = CUTOFF - timedelta(microseconds=1)


def make_error_row(
    error_id,
    rejected_at,
    load_id=1,
    amount="7",
    status="failed",
    kind="integrity_error",
    text="Refused",
):
    return (
        error_id,
        load_id,
        2,
        f"tx{error_id}",
        "1",
        "2",
        amount,
        "USD",
        "2025-03-07",
        status,
        text,
        kind,
        rejected_at,
    )


@pytest.mark.parametrize("is_large", [False, True])
def test_expiry_uses_record_timestamp_with_fallback_to_load_timestamp(
    spark, tmp_path, monkeypatch, request, is_large
):
    if is_large:
        request.getfixturevalue("as_if_large")
    expiry_text_by_row = {
        make_error_row(
            1, JUST_BEFORE_CUTOFF, load_id=2, amount="-1", status=None
        ): "expired: amount,status",
        make_error_row(2, None): "expired: integrity_error",
        make_error_row(3, JUST_BEFORE_CUTOFF, load_id=None, kind=None): "expired: N/A",
        make_error_row(
            4, JUST_BEFORE_CUTOFF, text="expired: card"
        ): "expired: integrity_error",
    }
    retained_rows = [
        make_error_row(5, CUTOFF),
        make_error_row(6, None, load_id=2),
        make_error_row(7, None, load_id=None),
        make_error_row(8, None, load_id=9),
    ]
    loads = [load(1, at=JUST_BEFORE_CUTOFF), load(2, at=CUTOFF)]
    store = new_store(
        spark,
        tmp_path,
        transaction_errors=[*expiry_text_by_row, *retained_rows],
        loading_processes=loads,
    )
    fail_once(monkeypatch, Ledger, "_write_pieces", after=True)
    with pytest.raises(OSError):
        expire_rejected_records(store, NOW)
    assert [expire_rejected_records(store, NOW) for _ in range(2)] == [
        ExpiryResult(4, {}),
        ExpiryResult(0, {}),
    ]

    redacted_rows = [
        (*row[:3], *[None] * len(RAW_COLUMNS), text, *row[-2:])
        for row, text in expiry_text_by_row.items()
    ]
    assert [row[:13] for row in rows(store[ERRORS])] == redacted_rows + retained_rows
    assert values(replay_errors(store), "error_id") == [5, 6, 7, 8]


def test_expiry_preserves_load_counts_and_rejection_causes(spark, data_dir):
    def collect_audit_reports():
        reconciliation_df = load_reconciliation(
            store[LOADS], store[TRANSACTIONS], store[ERRORS], store[VIOLATIONS]
        )
        return rows(reconciliation_df), rows(
            rejection_causes(store[ERRORS], store[LOADS], store["source_systems"])
        )

    store = Store.trial(spark, data_dir)
    reports_before = collect_audit_reports()
    assert all(
        expire_rejected_records(store, NOW, timedelta(days=days)).expired_records
        for days in (90, 30)
    )
    assert collect_audit_reports() == reports_before


def test_expiry_rewrites_only_affected_files_and_reports_dead_letters(spark, tmp_path):
    store = new_store(spark, tmp_path)
    messages = [message(0, 0, 0, payload(1, sender=4711))]
    write_table(tmp_path / "inbox" / "a.parquet", messages, SCHEMAS["topic_messages"])
    StreamLoader(store).run(Inbox(str(tmp_path / "inbox")), flush_size=9)
    between_loads = datetime.now(UTC)
    old_files = data_file_sizes(tmp_path / "ledger" / ERRORS)
    load_files(store, write_csv_files(tmp_path / "in", {"a": [record(2, sender=815)]}))
    new_files = data_file_sizes(tmp_path / "ledger" / ERRORS).keys() - old_files.keys()

    assert expire_rejected_records(store, between_loads) == ExpiryResult(0, {})
    result = expire_rejected_records(
        store, between_loads + DEFAULT_RETENTION, grace=timedelta(0)
    )
    assert (result.expired_records, list(result.dead_letters.values())) == (1, [1])
    assert new_files < data_file_sizes(tmp_path).keys()
    assert rows(store[ERRORS], "raw_sender_id", "payload", "msg_offset") == [
        (None, None, 0),
        ("815", None, None),
    ]
    parquet_rows = [
        row
        for file in data_file_sizes(tmp_path)
        for row in pq.ParquetFile(file).read().to_pylist()
    ]
    assert not any(
        row.get("raw_sender_id") == "4711" or row.get("payload") for row in parquet_rows
    )


def test_expiry_handles_empty_store_and_rejects_negative_retention(spark, tmp_path):
    assert expire_rejected_records(Store(spark, tmp_path), NOW) == ExpiryResult(0, {})
    with pytest.raises(ValueError):
        expire_rejected_records(Store(spark, tmp_path), NOW, timedelta(days=-1))
