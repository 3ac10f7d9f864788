"""End-to-end tests for file loads: outcomes, audit records, restarts and concurrent loaders."""

import gzip
import os
import random
from decimal import Decimal

import pytest

from tallyhouse.domain import LoadMode
from tallyhouse.plans.error_replay import replay_errors
from tallyhouse.plans.file_load import load_files, open_batches
from tallyhouse.plans.master_data import load_master_data
from tallyhouse.reports.audit import load_reconciliation
from tallyhouse.sources import feeds
from tallyhouse.sources.ledger import ERRORS, LOADS, TRANSACTIONS, VIOLATIONS, Ledger
from tallyhouse.sources.store import Store
from tallyhouse.sources.tables import SCHEMAS, literal_table
from tests.support import (
    HEADER,
    USERS,
    fail_once,
    new_store,
    record,
    rows,
    transfer,
    values,
    write_csv_files,
    write_table,
)

COUNTER_COLUMNS = (
    "file_name",
    "total_rows",
    "approved_rows",
    "rejected_rows",
    "suspicious_cases",
    "process_status",
)

MIXED_RECORDS = [
    "tx1,1,2,10000.00,USD,2024-01-05T10:00:00+00:00,completed",
    "tx2,3,1,10000.01,USD,2024-01-06T01:00:00+08:00,pending",
    "tx3,4,4,5.00,EUR,2024-01-06T10:00:00+00:00,completed",
    "tx4,99,1,20000.00,PHP,2024-01-06T11:00:00+00:00,completed",
    "tx4,2,1,7.50,USD,2024-01-06T12:00:00+00:00,failed",
    "tx1,5,6,1.00,GBP,2024-01-07T10:00:00+00:00,completed",
    "tx5,1,2,1.234,usd,2024-01-07T11:00:00+00:00,completed",
]


def test_default_mode_stores_valid_records_and_logs_errors(
    spark, tmp_path, as_if_large
):
    store = new_store(spark, tmp_path, staged_transactions=[transfer(70, load_id=40)])
    later_records = [
        record(2),
        record(70),
        record(10**49),
        "tx8,1,77,1,USD,2024-01-07,failed",
    ]
    input_dir = write_csv_files(
        tmp_path / "in",
        {"A.csv": MIXED_RECORDS, "a.csv": later_records, "header.csv": []},
    )
    (input_dir / "zero.csv").touch()

    assert rows(load_files(store, input_dir), *COUNTER_COLUMNS) == [
        ("A.csv", 7, 3, 4, 3, "completed_errors_detected"),
        ("a.csv", 4, 0, 4, 0, "completed_errors_detected"),
        ("header.csv", 0, 0, 0, 0, "completed_no_errors"),
        ("zero.csv", 0, 0, 0, 0, "completed_no_errors"),
    ]
    assert rows(
        store[TRANSACTIONS], "tx_id", "transaction_id", "load_id", "line_number"
    ) == [
        (70, "tx70", 40, None),
        (71, "tx1", 41, 2),
        (72, "tx2", 41, 3),
        (75, "tx4", 41, 6),
    ]
    assert rows(store[ERRORS], "load_id", "line_number", "error_type", "outcome") == [
        (41, 4, "schema_error", "schema_error"),
        (41, 5, "integrity_error", "unknown_sender"),
        (41, 7, "integrity_error", "duplicate"),
        (41, 8, "schema_error", "schema_error"),
        (42, 2, "integrity_error", "duplicate"),
        (42, 3, "integrity_error", "already_stored"),
        (42, 4, "integrity_error", "id_too_long"),
        (42, 5, "integrity_error", "unknown_receiver"),
    ]
    assert values(store[VIOLATIONS], "transaction_id") == ["tx2", "tx2", "tx4"]
    assert len(set(values(store[VIOLATIONS], "flag_id"))) == 3
    assert set(
        values(store[LOADS], "end_time > start_time AND duration_seconds > 0")
    ) == {True}
    reconciliation = load_reconciliation(
        *(store[table] for table in (LOADS, TRANSACTIONS, ERRORS, VIOLATIONS))
    )
    assert values(reconciliation.filter("load_id > 40"), "verdict") == ["ok"] * 4


def test_file_load_is_idempotent_and_forced_reload_approves_no_rows(spark, tmp_path):
    store = new_store(spark, tmp_path)
    input_dir = write_csv_files(tmp_path / "in", {"a.csv": [record(1), record(2)]})
    assert values(load_files(store, input_dir), "approved_rows") == [2]
    assert rows(
        load_files(store, input_dir), "file_name", "file_action", "load_id"
    ) == [("a.csv", "skipped", None)]
    assert rows(
        load_files(store, input_dir / "a.csv", reload=True), "load_id", "approved_rows"
    ) == [(2, 0)]


def test_already_loaded_file_is_not_reopened(spark, tmp_path):
    store = new_store(spark, tmp_path)
    input_dir = write_csv_files(tmp_path / "in", {})
    loaded_file = input_dir / "it's 1+${n} [5%].csv.gz"
    loaded_file.write_bytes(gzip.compress(f"{HEADER}\n{record(1)}".encode()))
    assert rows(load_files(store, input_dir), "file_name", "approved_rows") == [
        (loaded_file.name, 1)
    ]
    # Corrupt the file so that reading it would fail, but preserve its size and modification time.
    original_stat = loaded_file.stat()
    loaded_file.write_bytes(b"x" * original_stat.st_size)
    os.utime(loaded_file, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))
    report = load_files(store, write_csv_files(input_dir, {"new.csv": [record(2)]}))
    assert rows(report, "file_name", "file_action") == [
        (loaded_file.name, "skipped"),
        ("new.csv", "loaded"),
    ]


def test_corrected_files_and_same_name_files_create_new_loads(spark, tmp_path):
    def run_load(path, source_system_id=1):
        report = load_files(
            store, path, "all_or_nothing", source_system_id=source_system_id
        )
        return rows(report, "load_id", "file_name", "source_system_id", "approved_rows")

    store = new_store(spark, tmp_path)
    day1_dir = write_csv_files(tmp_path / "day1", {"a.csv": [record(1, amount=0)]})
    assert run_load(day1_dir) == [(1, "a.csv", 1, 0)]
    assert run_load(day1_dir) == [(None, "a.csv", 1, None)]
    assert run_load(write_csv_files(day1_dir, {"a.csv": [record(1)]})) == [
        (2, "a.csv", 1, 1)
    ]
    for day, numbers in (("day2", [2, 3]), ("day3", [3])):
        write_csv_files(tmp_path / day, {"a.csv": map(record, numbers)})
    assert run_load(tmp_path / "day*", 3) == [
        (None, "a.csv", 3, None),
        (3, "a.csv", 3, 2),
        (4, "a.csv", 3, 0),
    ]
    assert rows(store[ERRORS], "load_id", "file_name") == [(1, "a.csv")]


@pytest.mark.parametrize("kind", ["folder", "archive"])
def test_files_are_listed_in_pages_and_loaded_in_batches(
    spark, tmp_path, monkeypatch, kind
):
    monkeypatch.setattr(feeds, "FILES_PER_PAGE", 2)
    contents = {
        f"{number}.csv": [record(number), record(number + 1)] for number in range(5)
    }
    path = write_csv_files(tmp_path / "in", contents)
    if kind == "archive":
        lines = [
            (name, *line)
            for name, records in contents.items()
            for line in enumerate([HEADER, *records])
        ]
        write_table(path := tmp_path / "lines.parquet", lines, SCHEMAS["csv_lines"])
    report = load_files(new_store(spark, tmp_path), path, files_per_batch=3)
    assert rows(report, "load_id", "file_name", "approved_rows") == list(
        zip(range(1, 6), contents, [2, 1, 1, 1, 1])
    )
    assert len(set(values(report, "start_time"))) == 2


def test_duplicate_user_rows_do_not_duplicate_transactions(spark, tmp_path):
    store = new_store(spark, tmp_path, app_users=USERS + USERS)
    report = load_files(store, write_csv_files(tmp_path / "in", {"a": [record(1)]}))
    assert rows(report, *COUNTER_COLUMNS) == [("a", 1, 1, 0, 0, "completed_no_errors")]


def test_all_or_nothing_outcomes(spark, tmp_path):
    store = new_store(spark, tmp_path, staged_transactions=[transfer(70)])
    files = {
        "1 invalid": MIXED_RECORDS,
        "2 unknown party": [MIXED_RECORDS[0], MIXED_RECORDS[1], MIXED_RECORDS[3]],
        "3 repeats itself": [MIXED_RECORDS[0], MIXED_RECORDS[0]],
        "4 stored id": [MIXED_RECORDS[0], record(70)],
        "5 clean": [MIXED_RECORDS[0], MIXED_RECORDS[1], MIXED_RECORDS[4]],
        "6 overlaps a stored file": [record(4), record(6)],
        "7 overlaps a rejected file": [record(6)],
        "8 empty": [],
    }
    rejected = "rejected_errors_detected"
    completed = "completed_no_errors"
    report = load_files(
        store, write_csv_files(tmp_path / "in", files), "all_or_nothing"
    )
    assert [row[1:] for row in rows(report, *COUNTER_COLUMNS)] == [
        (7, 0, 2, -1, rejected),
        (3, 0, 3, -1, rejected),
        (2, 0, 2, -1, rejected),
        (2, 0, 2, -1, rejected),
        (3, 3, 0, 2, completed),
        (2, 0, 2, -1, rejected),
        (1, 1, 0, 0, completed),
        (0, 0, 0, 0, completed),
    ]
    assert values(store.ledger.added(TRANSACTIONS), "transaction_id") == [
        "tx1",
        "tx2",
        "tx4",
        "tx6",
    ]
    assert rows(store[ERRORS], "file_name", "line_number") == [
        ("1 invalid", 4),
        ("1 invalid", 8),
    ]
    assert values(store[VIOLATIONS], "transaction_id") == ["tx2", "tx2"]


def test_all_or_nothing_matches_sequential_load_of_overlapping_files(spark, tmp_path):
    rng = random.Random(11)
    conflict_chain = [[number, number + 1] for number in range(15)]
    contents = conflict_chain + [rng.sample(range(100, 140), 3) for _ in range(25)]
    loaded_ids, expected = set(), []
    for index, ids in enumerate(contents):
        if loaded_ids.isdisjoint(ids):
            loaded_ids.update(ids)
            expected.append(f"{index:02}")
    input_dir = write_csv_files(
        tmp_path / "in",
        {f"{index:02}": map(record, ids) for index, ids in enumerate(contents)},
    )
    report = load_files(new_store(spark, tmp_path), input_dir, LoadMode.ALL_OR_NOTHING)
    assert values(report.filter("approved_rows > 0"), "file_name") == expected


def test_uncommitted_rows_are_not_visible_and_restart_reuses_load_ids(spark, tmp_path):
    store = new_store(spark, tmp_path)
    input_dir = write_csv_files(
        tmp_path / "in", {"a": [record(1)], "b": [record(1), record(2, sender=3)]}
    )
    batches = open_batches(store, input_dir, files_per_batch=1)
    next(batches).commit()
    next(batches).write()
    batches.close()

    restarted = Store(spark, tmp_path)
    assert rows(restarted[LOADS], "load_id", "process_status") == [
        (1, "completed_no_errors"),
        (2, "in_progress"),
    ]
    assert [
        restarted[table].count() for table in (TRANSACTIONS, ERRORS, VIOLATIONS)
    ] == [1, 0, 0]
    load_files(restarted, input_dir)
    assert rows(restarted[LOADS], "load_id", "file_name", "approved_rows") == [
        (1, "a", 1),
        (2, "b", 1),
    ]
    assert [
        restarted[table].count() for table in (TRANSACTIONS, ERRORS, VIOLATIONS)
    ] == [2, 1, 1]


def test_restart_completes_open_batch_before_new_files(spark, tmp_path):
    store = new_store(spark, tmp_path)
    input_dir = write_csv_files(tmp_path / "in", {"b": [record(1)]})
    for uncommitted_batch in open_batches(store, input_dir):
        uncommitted_batch.write()
    report = load_files(store, write_csv_files(input_dir, {"a": [record(2)]}))
    assert rows(report, "load_id", "file_name", "file_action") == [
        (1, "b", "loaded"),
        (2, "a", "loaded"),
    ]
    assert values(store[LOADS], "process_status") == ["completed_no_errors"] * 2


def test_open_batch_is_aborted_when_its_file_changes(spark, tmp_path):
    store = new_store(spark, tmp_path)
    input_dir = write_csv_files(tmp_path / "in", {"a": [record(1)]})
    for uncommitted_batch in open_batches(store, input_dir):
        uncommitted_batch.write()
    load_files(store, write_csv_files(input_dir, {"a": [record(1), record(2)]}))
    assert rows(store[LOADS], "load_id", *COUNTER_COLUMNS) == [
        (1, "a", 1, 0, 1, -1, "rejected_errors_detected"),
        (2, "a", 2, 2, 0, 0, "completed_no_errors"),
    ]


def test_restart_with_more_rules_reuses_load_id_and_assigns_unique_flag_ids(
    spark, tmp_path
):
    input_dir = write_csv_files(
        tmp_path / "in", {"a": [record(1, sender=3, amount=20000)]}
    )
    for uncommitted_batch in open_batches(
        new_store(spark, tmp_path, validation_rules=[]), input_dir
    ):
        uncommitted_batch.write()
    store = new_store(spark, tmp_path)
    load_files(store, write_csv_files(tmp_path / "other", {"b": [record(2, sender=3)]}))
    load_files(store, input_dir)
    assert values(store[VIOLATIONS], "load_id") == [1, 1, 2]
    assert len(set(values(store[VIOLATIONS], "flag_id"))) == 3


def test_first_committer_wins_when_concurrent_loads_share_transaction_id(
    spark, tmp_path
):
    store = new_store(spark, tmp_path)
    slow_dir = write_csv_files(
        tmp_path / "slow", {"slow": [record(1, amount=1), record(2, amount=1)]}
    )
    batches = open_batches(store, slow_dir)
    slow_batch = next(batches)
    draft = slow_batch.write()
    load_files(
        Store(spark, tmp_path),
        write_csv_files(tmp_path / "fast", {"fast": [record(2, amount=2)]}),
    )

    assert not store.ledger.close(draft)
    slow_batch.commit()
    expected = [("tx1", Decimal(1), 1), ("tx2", Decimal(2), 2)]
    assert rows(store[TRANSACTIONS], "transaction_id", "amount", "load_id") == expected
    assert rows(store[ERRORS], "file_name", "outcome") == [("slow", "already_stored")]
    unused = [str(path).split("/")[-2:] for path in store.unused_paths()]
    assert {
        name for folder, name in unused if folder not in ("_manifest", "plans")
    } == {draft.piece}


def test_replay_recovers_records_of_late_arriving_users(spark, tmp_path):
    store = new_store(spark, tmp_path, app_users=USERS[:2])
    load_files(
        store,
        write_csv_files(
            tmp_path / "in",
            {"a": [record(1, sender=3), record(1, sender=4), record(2, "x")]},
        ),
    )
    error_log = rows(store[ERRORS])
    load_master_data(
        store, {"app_users": literal_table(spark, USERS, SCHEMAS["app_users"])}
    )

    assert rows(replay_errors(store)) == [
        (1, "accepted", "tx1", Decimal(10), 1),
        (2, "duplicate", "tx1", Decimal(10), 0),
        (3, "schema_error", None, None, 0),
    ]
    violations = rows(store[VIOLATIONS])
    assert values(replay_errors(store), "outcome") == [
        "already_stored",
        "already_stored",
        "schema_error",
    ]
    assert rows(store[VIOLATIONS]) == violations
    assert rows(store[TRANSACTIONS], "sender_id", "load_id") == [(3, 2)]
    assert rows(store[LOADS], "load_id", "approved_rows", "rejected_rows") == [
        (1, 0, 3),
        (2, 1, 2),
        (3, 0, 3),
    ]
    assert rows(store[ERRORS]) == error_log


def test_replay_aborts_previous_unfinished_replay(spark, tmp_path, monkeypatch):
    store = new_store(spark, tmp_path)
    fail_once(monkeypatch, Ledger, "draft", after=False)
    with pytest.raises(OSError):
        replay_errors(store)
    replay_errors(store)
    statuses = rows(store[LOADS], "load_id", "process_status")
    assert statuses == [(1, "rejected_errors_detected"), (2, "completed_no_errors")]


def test_unknown_mode_is_rejected(spark, tmp_path):
    with pytest.raises(ValueError, match="loading mode"):
        load_files(
            new_store(spark, tmp_path), tmp_path / "csv_lines.parquet", "stream_loading"
        )
