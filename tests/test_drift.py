"""Tests for detecting and repairing row-level drift of the warehouse and mart from their sources."""

import random
from collections import Counter
from datetime import date

import pytest

from tallyhouse.cli import main
from tallyhouse.plans.mart import FACT_TABLE, derive_mart
from tallyhouse.plans.refresh import (
    RefreshStrategy,
    build_mart,
    build_warehouse,
    detect_layer_drift,
)
from tallyhouse.plans.warehouse import derive_warehouse, read_stored_warehouse
from tallyhouse.sources.store import MART
from tests.support import NOW, load, new_store, rows, transfer, with_mart

SCHEMA = "transaction_id string, day date, sign int, digest int"


def reference_drift(expected, actual):
    missing, extra = (
        {row[0] for row in Counter(a) - Counter(b)}
        for a, b in ((expected, actual), (actual, expected))
    )
    keys_by_drift_type = {
        "missing": missing - extra,
        "surplus": extra - missing,
        "changed": missing & extra,
    }
    return {
        (key, drift_type)
        for drift_type, keys in keys_by_drift_type.items()
        for key in keys
    }


def test_sync_propagates_late_updated_and_deleted_rows_to_both_layers(spark, tmp_path):
    source_v1 = [
        transfer(1),
        transfer(2),
        transfer(3),
        transfer(4, at="2025-03-09 10:00"),
    ]
    with_mart(
        new_store(
            spark, tmp_path, staged_transactions=source_v1, loading_processes=[load(1)]
        )
    )
    source_v2 = [
        transfer(1),
        transfer(2, at="2025-02-01 10:00"),
        transfer(5, at="2025-01-01 10:00"),
    ]
    store = new_store(
        spark, tmp_path, staged_transactions=source_v2, loading_processes=[load(1)]
    )
    expected = [
        ("tx2", "changed"),
        ("tx3", "surplus"),
        ("tx4", "surplus"),
        ("tx5", "missing"),
    ]
    assert (
        main(
            [
                "check-drift",
                "--store",
                str(tmp_path),
                "--output",
                str(tmp_path / "report"),
            ]
        )
        == 1
    )
    assert rows(spark.read.parquet(str(tmp_path / "report"))) == [
        ("dwh", *row) for row in expected
    ]

    assert build_warehouse(store, RefreshStrategy.SYNC).taken_rows == 2
    assert rows(detect_layer_drift(store)) == [("dm", *row) for row in expected]
    build_mart(store, read_stored_warehouse(store), NOW, RefreshStrategy.SYNC)
    assert rows(store.table(MART, FACT_TABLE).read()) == rows(
        derive_mart(derive_warehouse(store), NOW)[FACT_TABLE]
    )
    assert main(["check-drift", "--store", str(tmp_path)]) == 0

    # Deleting the latest row moved the watermark back, and deleted rows are not counted as late arrivals.
    source_v3 = [*source_v2, transfer(6, at="2025-03-05 10:00", load_id=2)]
    store = new_store(
        spark,
        tmp_path,
        staged_transactions=source_v3,
        loading_processes=[load(1), load(2)],
    )
    increment = build_warehouse(store)
    assert (increment.taken_rows, increment.skipped_late_rows) == (1, 0)
