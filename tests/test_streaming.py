"""Tests for the stream loader, restart recovery and streaming aggregates. The corrupt payloads are synthetic."""

import json
import math
import os
import threading
from dataclasses import replace
from datetime import datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.errors import StreamingQueryException

from tallyhouse.sources.ledger import ERRORS, LOADS, TRANSACTIONS, VIOLATIONS, Ledger
from tallyhouse.sources.store import LIVE, Store
from tallyhouse.sources.tables import SCHEMAS, literal_table
from tallyhouse.sources.topics import Inbox
from tallyhouse.streaming import live_totals
from tallyhouse.streaming.alerts import ErrorBurstMonitor
from tallyhouse.streaming.flushes import Flush
from tallyhouse.streaming.live_totals import StreamingAggregate
from tallyhouse.streaming.loader import StreamLoader, dead_letter_outbox
from tallyhouse.streaming.reconciliation import reconcile
from tests.support import (
    NOW,
    data_file_sizes,
    fail_once,
    new_store,
    rows,
    transfer,
    values,
    write_table,
)


def payload(number, sender=1, amount=10, at="2025-03-15T10:30:00Z"):
    parties = {"sender_id": sender, "receiver_id": 2}
    details = {
        "amount": amount,
        "currency": "USD",
        "timestamp": at,
        "status": "completed",
    }
    return json.dumps({"transaction_id": f"tx{number}", **parties, **details})


def message(elapsed_seconds, partition, offset, body):
    return "pay", partition, offset, NOW + timedelta(seconds=elapsed_seconds), body


@pytest.mark.parametrize(
    ("owner", "method", "after"),
    [
        (Ledger, "close", False),
        (Ledger, "close", True),
        (StreamingAggregate, "add", True),
    ],
    ids=["rows written", "load closed", "results passed on"],
)
def test_restart_completes_failed_flush_exactly_once(
    spark, tmp_path, monkeypatch, owner, method, after
):
    def run_loader():
        store = Store(spark, tmp_path)
        totals = live_totals.hourly_volume(store)
        StreamLoader(store, listeners=[totals.add]).start(
            Inbox(str(tmp_path / "in")), flush_size=3
        ).awaitTermination()

    store = new_store(spark, tmp_path)
    first_batch = [
        message(2, 0, 5, payload(1, amount=99)),
        message(1, 1, 9, payload(1)),
        message(0, 0, 4, payload(2, 99)),
    ]
    write_table(
        tmp_path / "in" / "first.parquet", first_batch, SCHEMAS["topic_messages"]
    )
    run_loader()
    second_batch = [
        message(3, 0, 6, payload(1)),
        message(4, 0, 7, payload(2, 3, at="1999-01-01")),
        message(4, 1, 10, None),
    ]
    write_table(
        tmp_path / "in" / "second.parquet", second_batch, SCHEMAS["topic_messages"]
    )
    fail_once(monkeypatch, owner, method, after=after)
    with pytest.raises(StreamingQueryException, match="staged by the test"):
        run_loader()
    for _ in ("restart", "restart with nothing new"):
        run_loader()

    assert rows(store[TRANSACTIONS], "transaction_id", "msg_offset", "load_id") == [
        ("tx1", 9, 1),
        ("tx2", 7, 2),
    ]
    assert rows(store[ERRORS], "msg_offset", "line_number", "outcome") == [
        (4, -1, "unknown_sender"),
        (5, -1, "duplicate"),
        (6, -1, "already_stored"),
        (10, -1, "schema_error"),
    ]
    assert rows(store[VIOLATIONS], "transaction_id", "load_id") == [("tx2", 2)]
    audit_columns = (
        "file_name",
        "source_system_id",
        "total_rows",
        "approved_rows",
        "rejected_rows",
        "suspicious_cases",
    )
    assert rows(store[LOADS], *audit_columns) == [
        ("pay-0-5", 2, 3, 1, 2, 0),
        ("pay-1-10", 2, 3, 1, 2, 1),
    ]
    dead_letters = [
        json.loads(body) for body in values(dead_letter_outbox(store).read(), "payload")
    ]
    assert sorted(dead_letter["original_offset"] for dead_letter in dead_letters) == [
        4,
        5,
        6,
        10,
    ]
    assert rows(live_totals.hourly_volume(store).read(), "hour_start", "tx_count") == [
        (datetime(1999, 1, 1), 1),
        (datetime(2025, 3, 15, 10), 1),
    ]


def test_loader_flushes_on_interval_and_does_not_audit_empty_flushes(spark, tmp_path):
    store = new_store(spark, tmp_path, validation_rules=[])
    write_table(tmp_path / "in" / "empty.parquet", [], SCHEMAS["topic_messages"])
    query = StreamLoader(store).start(
        Inbox(str(tmp_path / "in")), 1, flush_interval=timedelta(milliseconds=100)
    )
    try:
        query.processAllAvailable()
        write_table(
            tmp_path / "next.parquet",
            [message(0, 0, 0, payload(1, sender=3))],
            SCHEMAS["topic_messages"],
        )
        (tmp_path / "next.parquet").rename(tmp_path / "in" / "next.parquet")
        query.processAllAvailable()
    finally:
        query.stop()
    assert rows(store[LOADS], "process_status", "suspicious_cases") == [
        ("completed_no_errors", 0)
    ]


def fill_inbox(folder, messages, per_file):
    for start in range(0, len(messages), per_file):
        path = folder / f"{start}.parquet"
        write_table(
            path,
            reversed(messages[start : start + per_file]),
            SCHEMAS["topic_messages"],
        )
        os.utime(path, (1_700_000_000 + start,) * 2)
    return Inbox(str(folder), max_bytes=1)


# Offsets 2, 7 and 11 contain malformed JSON. The other messages repeat transaction IDs from offset 5 onward.
BACKLOG = [
    message(offset, 0, offset, "{" if offset in (2, 7, 11) else payload(offset % 5))
    for offset in range(12)
]
FLUSHES_OF_THREE = [
    ("pay-0-3", 4, 3),
    ("pay-0-6", 3, 0),
    ("pay-0-10", 4, 0),
    ("pay-0-11", 1, 0),
]


def audited_flushes(store):
    return [
        row[1:]
        for row in rows(
            store[LOADS], "load_id", "file_name", "total_rows", "approved_rows"
        )
    ]


@pytest.mark.parametrize("per_file", [12, 5])
def test_flush_size_counts_valid_messages_regardless_of_file_boundaries(
    spark, tmp_path, monkeypatch, per_file
):
    def spy_on_update(ledger):
        thread_names.append(threading.current_thread().name)
        original_update(ledger)

    thread_names = []
    original_update = Ledger.update_id_table
    monkeypatch.setattr(Ledger, "update_id_table", spy_on_update)
    store = new_store(spark, tmp_path, staged_transactions=[transfer(4)])
    StreamLoader(store, flushes_per_upkeep=2).run(
        fill_inbox(tmp_path / "in", BACKLOG, per_file), flush_size=3
    )

    assert audited_flushes(store) == FLUSHES_OF_THREE
    assert values(store.ledger.added(TRANSACTIONS), "msg_offset") == [0, 1, 3]
    assert values(store[ERRORS], "msg_offset") == [2, *range(4, 12)]
    assert len(
        list((tmp_path / "checkpoints" / "loader" / "commits").glob("[0-9]"))
    ) == math.ceil(12 / per_file)
    assert (store.ledger.recent_batch_sizes(), len(store[ERRORS].inputFiles())) == (
        [],
        2,
    )
    assert thread_names == ["upkeep_0"] * 3 and not data_file_sizes(
        tmp_path / "backlogs"
    )


@pytest.mark.parametrize(
    "failing_flush", [1, 3], ids=["within a micro-batch", "at the end of the input"]
)
def test_interrupted_backlog_drain_resumes_with_same_flush_boundaries(
    spark, tmp_path, failing_flush
):
    def failing_listener(accepted_df, flush):
        flush_numbers.append(flush.number)
        if flush_numbers == list(range(failing_flush + 1)):
            raise OSError("Failure staged by the test")

    store = new_store(spark, tmp_path, staged_transactions=[transfer(4)])
    flush_numbers = []
    inbox = fill_inbox(tmp_path / "in", BACKLOG, per_file=9)
    with pytest.raises((StreamingQueryException, OSError), match="staged by the test"):
        StreamLoader(store, listeners=[failing_listener]).run(inbox, flush_size=3)
    StreamLoader(Store(spark, tmp_path), listeners=[failing_listener]).run(
        inbox, flush_size=3
    )
    assert audited_flushes(store) == FLUSHES_OF_THREE and flush_numbers == sorted(
        [0, 1, 2, 3, failing_flush]
    )
    assert dead_letter_outbox(store).read().count() == store[ERRORS].count() == 9


def test_reconcile_detects_drift_in_both_live_and_stored_totals(spark, tmp_path):
    def make_df(*transfers):
        return literal_table(spark, transfers, SCHEMAS[TRANSACTIONS])

    totals = live_totals.hourly_volume(new_store(spark, tmp_path))
    common_row = transfer(1)
    live_only_row = transfer(2, at="2025-03-01 11:59", status="failed")
    totals.add(make_df(common_row, live_only_row), Flush("stream", 0))
    assert not reconcile([totals], make_df(common_row, live_only_row)).has_drift
    report = reconcile(
        [totals],
        make_df(
            common_row,
            transfer(3, amount=5, status="pending"),
            transfer(4, currency="EUR"),
        ),
    )
    assert report.verdict_counts == {
        "match": 1,
        "mismatch": 2,
        "live_only": 3,
        "stored_only": 3,
    }
    assert rows(
        report.rows.filter("measure != 'tx_count' AND currency = 'USD'").drop(
            "currency"
        )
    ) == [
        ("completed_count", "2025-03-01T10", 1, 1, 0, "match"),
        ("completed_count", "2025-03-01T11", 0, None, 0, "live_only"),
        ("total_amount", "2025-03-01T10", 10, 15, -5, "mismatch"),
        ("total_amount", "2025-03-01T11", 10, None, 10, "live_only"),
    ]


def test_compaction_preserves_live_totals(spark, tmp_path):
    store = new_store(spark, tmp_path)
    totals = replace(live_totals.net_flow(store), max_parts=2)
    assert rows(totals.read()) == []
    for number, (sender, receiver, day) in enumerate([(1, 2, 5), (2, 1, 9), (1, 3, 1)]):
        accepted_rows = [
            transfer(number, sender, receiver, 10**number, at=f"2025-03-0{day}")
        ]
        totals.add(
            literal_table(spark, accepted_rows, SCHEMAS[TRANSACTIONS]),
            Flush("stream", number),
        )
    assert store.table(LIVE, "net_flow").piece_count == 1
    assert rows(totals.read()) == [
        (1, "USD", Decimal(101), Decimal(10), Decimal(-91), datetime(2025, 3, 9)),
        (2, "USD", Decimal(10), Decimal(1), Decimal(-9), datetime(2025, 3, 9)),
        (3, "USD", Decimal(0), Decimal(100), Decimal(100), datetime(2025, 3, 1)),
    ]


def test_error_burst_monitor_counts_late_events_and_deduplicates_across_restart(
    spark, tmp_path, monkeypatch
):
    def make_event(elapsed_microseconds, level="ERROR"):
        return (
            NOW + timedelta(microseconds=elapsed_microseconds),
            level,
            "boom",
            None,
            None,
            None,
            None,
            None,
        )

    def run_monitor(name, events):
        write_table(tmp_path / "in" / f"{name}.parquet", events, SCHEMAS["app_logs"])
        monitor.start(
            Inbox(str(tmp_path / "in"), schema=SCHEMAS["app_logs"]).read_stream(
                spark, 1
            )
        ).awaitTermination()

    monitor = ErrorBurstMonitor(new_store(spark, tmp_path))
    fail_once(monkeypatch, StreamingAggregate, "add", after=True)
    with pytest.raises(StreamingQueryException):
        run_monitor(
            "first",
            [
                make_event(2),
                make_event(2),
                make_event(3),
                make_event(4, "error"),
                make_event(10**12),
            ],
        )
    run_monitor(
        "second",
        [make_event(3), make_event(1, "CRITICAL"), make_event(-1), (None,) * 8],
    )
    assert not (tmp_path / "checkpoints" / "log_errors" / "state").exists()
    assert rows(monitor.bursts(min_errors=2)) == [
        ("N/A", NOW, 4, 3, NOW + timedelta(microseconds=1))
    ]
