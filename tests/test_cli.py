"""End-to-end tests for the command-line interface."""

import json

import pytest
from pyspark.sql import DataFrameReader

from tallyhouse.cli import main
from tallyhouse.sources.tables import SCHEMAS
from tests.support import (
    NOW,
    USERS,
    load,
    new_store,
    record,
    rows,
    transfer,
    write_csv_files,
    write_table,
)

MESSAGE = (
    '{"transaction_id": "tx3", "sender_id": 2, "receiver_id": 1, "amount": 4, "currency": "USD", '
    '"timestamp": "2025-03-15", "status": "pending"}'
)


def test_end_to_end_from_empty_store_to_report(spark, tmp_path, capsys):
    def run_cli(*args):
        assert main([*map(str, args), "--store", str(tmp_path / "store")]) == 0
        return capsys.readouterr().out

    write_table(tmp_path / "master" / "app_users.parquet", USERS, SCHEMAS["app_users"])
    write_table(
        tmp_path / "inbox" / "a.parquet",
        [("pay", 0, 0, NOW, MESSAGE)],
        SCHEMAS["topic_messages"],
    )

    assert "currencies: 5 rows stored" in run_cli("init")
    assert "app_users: 10 rows stored" in run_cli(
        "load-master-data", tmp_path / "master"
    )
    input_dir = write_csv_files(
        tmp_path / "in", {"a.csv": [record(1), record(2, sender=0)]}
    )
    assert "Sender 0 should be" in run_cli(
        "query", "load_error_log", "--files", input_dir
    )
    assert "completed_errors_detected" in run_cli("load-files", input_dir)
    run_cli("load-stream", "--inbox", tmp_path / "inbox", "--live-totals")
    assert "test_mart: done" in run_cli("refresh", "--as-of", "2025-03-16")

    run_cli(
        "query",
        "net_flow_30d",
        "--as-of",
        "2025-03-16",
        "--currencies",
        "USD",
        "--output",
        tmp_path / "flow",
    )
    assert rows(spark.read.parquet(str(tmp_path / "flow")), "user_key", "net_flow") == [
        (1, -6),
        (2, 6),
    ]
    assert "|4.00 " in run_cli(
        "sql", "SELECT net_flow FROM live_net_flow WHERE user_id = 1"
    )
    run_cli("export-csv", tmp_path / "csv")
    run_cli("publish", "--outbox", tmp_path / "outbox")
    assert spark.read.csv(str(tmp_path / "csv"), header=True).count() == 2
    assert spark.read.text(str(tmp_path / "outbox")).count() == 2


def test_alert_and_watch_logs_commands(spark, tmp_path, capsys):
    store_path = str(new_store(spark, tmp_path / "store").root)
    blacklisted_message = MESSAGE.replace('"sender_id": 2', '"sender_id": 3')
    write_table(
        tmp_path / "inbox" / "a.parquet",
        [("pay", 0, 0, NOW, blacklisted_message)],
        SCHEMAS["topic_messages"],
    )
    for _ in range(2):
        main(
            [
                "alert",
                str(tmp_path / "alerts"),
                "--inbox",
                str(tmp_path / "inbox"),
                "--store",
                store_path,
            ]
        )
    assert rows(spark.read.parquet(str(tmp_path / "alerts")), "violation_reason") == [
        ("Sender 3 is blacklisted",)
    ]

    # Synthetic log events.
    events = (
        {
            "@timestamp": f"2025-03-15T12:00:0{n}+00:00",
            "level": "ERROR",
            "app_name": "till",
        }
        for n in range(5)
    )
    (tmp_path / "logs").mkdir()
    (tmp_path / "logs" / "a.json").write_text("\n".join(map(json.dumps, events)))
    main(["watch-logs", str(tmp_path / "logs"), "--store", store_path])
    assert "|till    |2025-03-15 12:00:00|5 " in capsys.readouterr().out


def test_load_audit_records_source_system(spark, tmp_path, capsys):
    store = new_store(spark, tmp_path)
    input_dir = write_csv_files(tmp_path / "in", {"a.csv": [record(1)]})
    write_table(
        tmp_path / "inbox" / "a.parquet",
        [("pay", 0, 0, NOW, MESSAGE)],
        SCHEMAS["topic_messages"],
    )
    for _ in range(2):
        main(
            [
                "load-files",
                str(input_dir),
                "--store",
                str(tmp_path),
                "--source-system-id",
                "3",
            ]
        )
    main(
        [
            "load-stream",
            "--inbox",
            str(tmp_path / "inbox"),
            "--store",
            str(tmp_path),
            "--source-system-id",
            "4",
        ]
    )
    main(["compact", "--store", str(tmp_path)])
    output = capsys.readouterr().out
    assert (
        "|skipped " in output
        and "loading_processes: 2 rows in 2 files, now 2 in 1" in output
    )
    assert rows(store["loading_processes"], "source_system_id", "file_name") == [
        (3, "a.csv"),
        (4, "pay-0-0"),
    ]


def test_chart_is_sorted_and_paginated(spark, tmp_path):
    new_store(
        spark,
        tmp_path,
        staged_transactions=[transfer(n, sender=n, amount=10 - n) for n in range(1, 6)],
    )
    options = [
        "--chart",
        "sender_daily_totals",
        "--ascending",
        "--page-size",
        "2",
        "--page-no",
        "2",
    ]
    main(
        [
            "query",
            "chart_table_pages",
            *options,
            "--store",
            str(tmp_path),
            "--output",
            str(tmp_path / "page"),
        ]
    )
    page_rows = rows(
        spark.read.parquet(str(tmp_path / "page")),
        "place",
        "total_amount",
        "total_rows",
    )
    assert page_rows == [(3, 7, 5), (4, 8, 5)]


def test_late_arriving_users_are_resolved_and_crashed_loads_rolled_back(
    spark, tmp_path, capsys
):
    def run_cli(*args):
        main([*map(str, args), "--store", str(tmp_path)])
        return capsys.readouterr().out

    tables = {
        "staged_transactions": [transfer(1, sender=3)],
        "loading_processes": [load(1, "in_progress")],
    }
    new_store(
        spark, tmp_path, app_users=USERS[:2], late_users=[(1, *USERS[2])], **tables
    )
    run_cli("refresh")
    assert "accepted" in run_cli(
        "append-master-data", "app_users", tmp_path / "late_users.parquet"
    )
    run_cli("refresh", "--layers", "dwh", "--strategy", "append")
    assert "1 keys resolved, 0 still unknown" in run_cli("rekey")
    assert "|1      |1           |0 " in run_cli("roll-back")


def test_archive_erase_and_reconcile_commands(spark, tmp_path, capsys):
    def run_cli(*args):
        assert main([*args, "--store", str(tmp_path)]) == 0
        return capsys.readouterr().out

    new_store(
        spark,
        tmp_path,
        staged_transactions=[transfer(1, at="2025-02-28"), transfer(2, sender=3)],
    )
    assert run_cli("archive", "2025-03") == "202502: 1 rows moved\n"
    erase_output = run_cli("erase-user", "1")
    assert (
        "archive: 1 rows changed" in erase_output
        and "USD: 2 transactions of 20.00, now 2 of 20.00" in erase_output
    )
    assert (
        f"to remove: {tmp_path}/ledger/archive/piece=" in erase_output
        and "/archive/piece=" in run_cli("unused")
    )
    assert "mismatch: 0" in run_cli("reconcile") and "bytes_on_disk" in run_cli(
        "disk-usage"
    )
    assert run_cli("restore-month", "2025-02") == "1 rows moved\n"
    run_cli(
        "load-files",
        str(write_csv_files(tmp_path / "in", {"a.csv": [record(2, sender=3)]})),
    )
    assert (
        run_cli("expire-errors") + run_cli("expire-errors", "--keep-days", "0")
        == "0 records expired\n1 records expired\n"
    )


def test_refresh_reads_from_jdbc_source(spark, tmp_path, monkeypatch, capsys):
    def fake_jdbc(reader, url, table, properties, **partitioning):
        return source[table] if partitioning else spark.sql("SELECT 1, 9")

    source = new_store(spark, tmp_path / "source", staged_transactions=[transfer(1)])
    monkeypatch.setattr(DataFrameReader, "jdbc", fake_jdbc)
    relations = {
        table: {"name": table}
        for table in ("staged_transactions", "app_users", "currencies")
    }
    (tmp_path / "database.json").write_text(
        json.dumps({"url": "jdbc:none", "relations": relations})
    )
    assert (
        main(
            [
                "refresh",
                "--store",
                str(tmp_path),
                "--database",
                str(tmp_path / "database.json"),
            ]
        )
        == 0
    )
    assert "dm: 1 rows taken" in capsys.readouterr().out


def test_failed_data_test_returns_nonzero_exit_code(spark, tmp_path):
    store = new_store(spark, tmp_path, staged_transactions=[transfer(1, amount=0)])
    assert main(["refresh", "--store", str(store.root)]) == 1


def test_list_shows_query_descriptions(capsys):
    assert main(["list"]) == 0
    assert "top_days: The days with the five highest" in capsys.readouterr().out


def test_unsupported_query_option_is_rejected(spark, data_dir):
    with pytest.raises(SystemExit, match="does not take: selection"):
        main(["query", "cpu_rate", "--store", data_dir, "--currencies", "USD"])
