"""Tests for archiving and restoring closed months, and erasing a user from live and archived data."""

from datetime import date, timedelta
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from tallyhouse.plans.archive import (
    archive_months,
    read_archived_transactions,
    read_live_transactions,
    restore_month,
)
from tallyhouse.plans.erasure import erase_user
from tallyhouse.plans.file_load import load_files
from tallyhouse.plans.mart import FACT_TABLE, read_stored_mart
from tallyhouse.plans.refresh import RefreshStrategy, build_mart, build_warehouse
from tallyhouse.plans.warehouse import read_stored_warehouse
from tallyhouse.sources.ledger import ERRORS, TRANSACTIONS, VIOLATIONS, Ledger
from tallyhouse.sources.store import Store
from tallyhouse.sources.tables import SCHEMAS
from tallyhouse.sources.topics import Inbox
from tallyhouse.streaming.live_totals import hourly_volume, net_flow
from tallyhouse.streaming.loader import StreamLoader
from tallyhouse.streaming.reconciliation import reconcile_store
from tests.support import (
    NOW,
    data_file_sizes,
    fail_once,
    load,
    new_store,
    record,
    rows,
    rows_scanned,
    transfer,
    values,
    with_mart,
    write_csv_files,
    write_table,
)
from tests.test_streaming import message, payload

MARCH = date(2025, 3, 1)
BOUNDARY_TIMESTAMPS = (
    "1970-01-01",
    "2025-01-31 23:59:59.999999",
    "2025-02-28 23:59:59.999999",
    "2025-03-01",
    "2031-01-01",
)


def make_error_row(error_id, sender, receiver):
    return (
        error_id,
        1,
        2,
        "tx9",
        sender,
        receiver,
        "7",
        "USD",
        "2025-03-07",
        "failed",
        "Refused",
        "schema_error",
        NOW,
    )


def test_archived_ids_are_deduplicated_and_late_records_are_archived_by_month(
    spark, tmp_path, monkeypatch
):
    transfers = [
        transfer(90 - index, at=timestamp)
        for index, timestamp in enumerate(BOUNDARY_TIMESTAMPS)
    ]
    store = new_store(spark, tmp_path / "store", staged_transactions=transfers)
    archive_dir = tmp_path / "cold"
    ledger = store.ledger
    fail_once(monkeypatch, Ledger, "_write_pieces", after=True)
    with pytest.raises(OSError):
        archive_months(ledger, MARCH, archive_dir)
    assert (
        read_archived_transactions(ledger).isEmpty()
        and read_live_transactions(ledger).count() == 5
    )
    assert archive_months(ledger, MARCH, archive_dir) == {
        "197001": 1,
        "202501": 1,
        "202502": 1,
    }
    assert [row[:9] for row in rows(store[TRANSACTIONS])] == sorted(transfers)

    late_record = record(1).replace("2025-03-15", "2025-01-15")
    load_files(
        store,
        write_csv_files(tmp_path / "in", {"a": [late_record, record(2), record(90)]}),
    )
    messages = [
        message(0, 0, offset, payload(number, at="2025-01-02"))
        for offset, number in enumerate([89, 3])
    ]
    write_table(tmp_path / "inbox" / "a.parquet", messages, SCHEMAS["topic_messages"])
    StreamLoader(store).run(Inbox(str(tmp_path / "inbox")), flush_size=9)
    assert [
        archive_months(Store(spark, store.root).ledger, MARCH) for _ in range(2)
    ] == [{"202501": 2}, {}]
    load_files(store, write_csv_files(tmp_path / "again", {"b": [record(3)]}))

    assert values(store[ERRORS], "raw_transaction_id") == ["tx3", "tx89", "tx90"]
    assert values(read_live_transactions(ledger), "transaction_id") == [
        "tx2",
        "tx86",
        "tx87",
    ]
    january = read_archived_transactions(ledger, "202501")
    assert rows(january, "tx_id", "transaction_id", "archive_run") == [
        (89, "tx89", 2),
        (91, "tx1", 3),
        (98, "tx3", 3),
    ]
    assert rows_scanned(january) == rows_scanned(read_live_transactions(ledger)) == 3
    assert all(str(archive_dir) in file for file in january.inputFiles())
    assert build_warehouse(store, RefreshStrategy.FULL).taken_rows == 8
    with pytest.raises(ValueError, match="The archive is in"):
        archive_months(ledger, MARCH, tmp_path / "elsewhere")


@pytest.mark.parametrize("has_id_table", [False, True])
def test_restore_month_preserves_rows_ids_and_other_partitions(
    spark, tmp_path, monkeypatch, has_id_table
):
    store = new_store(
        spark,
        tmp_path,
        staged_transactions=[
            transfer(90 - n, at=ts) for n, ts in enumerate(BOUNDARY_TIMESTAMPS)
        ],
    )
    ledger, january = store.ledger, date(2025, 1, 1)
    if has_id_table:
        ledger.update_id_table()
    archive_months(ledger, MARCH)
    load_files(
        store,
        write_csv_files(
            tmp_path / "in", {"a": [record(1).replace("2025-03-15", "2025-01-15")]}
        ),
    )
    archive_months(ledger, MARCH)
    ledger.janitor.sweep(timedelta(0))
    rows_before = rows(store[TRANSACTIONS])
    files_before = data_file_sizes(tmp_path)

    fail_once(monkeypatch, Ledger, "_write_pieces", after=True)
    with pytest.raises(OSError):
        restore_month(ledger, january)
    assert [
        restore_month(ledger, month) for month in (january, january, date(2020, 5, 1))
    ] == [2, 0, 0]
    assert rows(store[TRANSACTIONS]) == rows_before
    assert values(read_live_transactions(ledger), "transaction_id") == [
        "tx1",
        "tx86",
        "tx87",
        "tx89",
    ]
    ledger.janitor.sweep(timedelta(0))
    assert {
        file.parent.name
        for file in files_before.keys() - data_file_sizes(tmp_path).keys()
    } == {"month=202501"}
    assert values(read_archived_transactions(ledger), "month") == ["197001", "202502"]

    load_files(
        store, write_csv_files(tmp_path / "again", {"b": [record(1), record(89)]})
    )
    assert values(store[ERRORS], "outcome") == ["already_stored"] * 2
    assert (
        archive_months(ledger, MARCH) == {"202501": 2}
        and rows(store[TRANSACTIONS]) == rows_before
    )


def test_interrupted_erasure_resumes_with_same_pseudonym_and_survives_refresh(
    spark, tmp_path, monkeypatch
):
    def get_parties_by_layer():
        dfs = store[TRANSACTIONS], read_stored_warehouse(store)["transactions"]
        fact_rows = rows(
            read_stored_mart(store)[FACT_TABLE],
            "transaction_id",
            "sender_key",
            "receiver_key",
        )
        return [
            *(rows(df, "transaction_id", "sender_id", "receiver_id") for df in dfs),
            fact_rows,
        ]

    raw_parties = [("007", "17"), ("70", "u7"), ("7.5", None), ("1 7", ""), (None, "0")]
    tables = {
        TRANSACTIONS: [
            transfer(1, 7, 2, at=BOUNDARY_TIMESTAMPS[1]),
            transfer(2, 3, 7, amount=5),
            transfer(3, 1, 2, currency="EUR"),
        ],
        ERRORS: [
            make_error_row(error_id, *raw_ids)
            for error_id, raw_ids in enumerate(raw_parties)
        ],
        VIOLATIONS: [
            (n, 1, "tx1", f"Sender {n} is blacklisted", "critical", NOW)
            for n in (7, 77)
        ],
    }
    store = with_mart(new_store(spark, tmp_path, **tables))
    archive_months(store.ledger, MARCH)
    fail_once(monkeypatch, Ledger, "rewrite", after=True)
    with pytest.raises(OSError):
        erase_user(store, 7)
    erasure = erase_user(store, 7)

    assert {table: count for table, count in erasure.changed_rows.items() if count} == {
        "users": 1,
        "transactions": 2,
        "dim_user": 1,
        FACT_TABLE: 2,
    }
    assert (
        erasure.totals_before
        == erasure.totals_after
        == {"USD": (2, Decimal(15)), "EUR": (1, Decimal(10))}
    )
    assert sorted(erasure.leftovers) == sorted(
        f"{tmp_path}/{table}.parquet" for table in [*tables, "app_users"]
    )
    on_disk = [
        row
        for file in data_file_sizes(tmp_path)
        for row in pq.ParquetFile(file).read().to_pylist()
    ]
    assert not any(
        "First7" in row.values() or 7 in (row.get("sender_id"), row.get("sender_key"))
        for row in on_disk
    )
    assert [
        row[1:]
        for row in rows(
            store[ERRORS], "error_id", "raw_sender_id", "raw_receiver_id", "error_text"
        )
    ] == [
        (None, "17", "erased"),
        ("70", None, "erased"),
        (None, None, "erased"),
        ("1 7", "", "Refused"),
        (None, "0", "Refused"),
    ]
    assert values(store[VIOLATIONS], "violation_reason") == [
        "Sender -2 is blacklisted",
        "Sender 77 is blacklisted",
    ]

    erase_user(store, 3)
    pseudonymized = [("tx1", -2, 2), ("tx2", -3, -2), ("tx3", 1, 2)]
    unknown_key_facts = [("tx1", -1, 2), ("tx2", -1, -1), ("tx3", 1, 2)]
    files_before = data_file_sizes(tmp_path)
    assert (
        not any(erase_user(store, 7).changed_rows.values())
        and data_file_sizes(tmp_path) == files_before
    )
    assert get_parties_by_layer() == [pseudonymized, pseudonymized, unknown_key_facts]
    build_warehouse(store, RefreshStrategy.FULL)
    build_mart(store, read_stored_warehouse(store), NOW, RefreshStrategy.FULL)
    assert get_parties_by_layer() == [
        pseudonymized,
        pseudonymized,
        unknown_key_facts,
    ] and 7 not in values(read_stored_mart(store)["dim_user"], "user_key")
    load_files(
        store, write_csv_files(tmp_path / "in", {"a": [record(1), record(4, sender=7)]})
    )
    assert values(store[ERRORS].dropna(subset="outcome"), "outcome") == [
        "already_stored",
        "unknown_sender",
    ]


def test_erasure_covers_rejected_messages_and_live_totals(spark, tmp_path):
    store = new_store(spark, tmp_path)
    messages = [message(0, 0, offset, payload(1, sender=7)) for offset in range(2)]
    write_table(tmp_path / "in" / "a.parquet", messages, SCHEMAS["topic_messages"])
    listeners = [hourly_volume(store).add, net_flow(store).add]
    StreamLoader(store, listeners=listeners).run(
        Inbox(str(tmp_path / "in")), flush_size=9
    )
    erase_user(store, 7)
    assert rows(store[ERRORS], "raw_sender_id", "payload") == [(None, None)]
    assert values(net_flow(store).read(), "user_id") == [-2, 2]
    assert reconcile_store(store).verdict_counts == {
        "match": 9,
        "mismatch": 0,
        "live_only": 0,
        "stored_only": 0,
    }


def test_erasure_finds_user_in_malformed_messages_and_lists_dead_letters(
    spark, tmp_path
):
    # Deliberately malformed payloads that reference user 7, then two similar ones that do not.
    user_payloads = [
        '{"sender_id": 7, "amou',
        '[{"receiver_id":"007"}]',
        '"{\\"sender_id\\": 7}"',
        "{'sender_id' : 'u7'}",
    ]
    other_payloads = [
        '{"sender_id": 70, "amount": 7, "cur',
        '{"sender_id": null, "amount": 7}',
    ]
    messages = [
        message(0, 0, offset, text)
        for offset, text in enumerate([*user_payloads, *other_payloads, None])
    ]
    store = new_store(spark, tmp_path / "a store")
    write_table(tmp_path / "in" / "a.parquet", messages, SCHEMAS["topic_messages"])
    StreamLoader(store).run(Inbox(str(tmp_path / "in")), flush_size=9)
    erasure = erase_user(store, 7)
    assert [text for _, text in rows(store[ERRORS], "msg_offset", "payload")] == [
        None
    ] * 4 + other_payloads + [None]
    assert erasure.changed_rows[ERRORS] == sum(erasure.dead_letters.values()) == 4
    assert all(
        file.startswith(f"file:{tmp_path}/a store/dead_letters/")
        for file in erasure.dead_letters
    )
