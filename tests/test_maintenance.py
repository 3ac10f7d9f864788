"""Test recovery from interruptions during compaction, failed-load rollback, status correction and fact rekeying."""

import pytest

from tallyhouse.plans.archive import archive_months
from tallyhouse.plans.corrections import correct_statuses
from tallyhouse.plans.file_load import load_files, open_batches
from tallyhouse.plans.mart import FACT_TABLE, derive_mart, read_stored_mart
from tallyhouse.plans.warehouse import read_stored_warehouse
from tallyhouse.sources.ledger import ARCHIVE, TRANSACTIONS, Ledger
from tallyhouse.sources.tables import literal_table
from tests.support import (
    NOW,
    fail_once,
    load,
    new_store,
    record,
    rows,
    transfer,
    values,
    with_mart,
    write_csv_files,
    write_table,
)


def test_status_correction_propagates_to_all_layers_containing_transaction(
    spark, tmp_path, monkeypatch
):
    days = "2025-02-01", "2025-03-01", "2025-03-20"
    transfers = [
        transfer(tx_id, at=day, status="pending")
        for tx_id, day in enumerate(days, start=1)
    ]
    store = with_mart(new_store(spark, tmp_path, staged_transactions=transfers))
    archive_months(store.ledger, NOW.date())
    load_files(store, write_csv_files(tmp_path / "in", {"a": [record(4)]}))
    new_statuses = {
        "tx1": "completed",
        "tx3": "failed",
        "tx4": "failed",
        "tx9": "failed",
    }
    corrections_df = literal_table(
        spark, new_statuses.items(), "transaction_id string, new_status string"
    )
    fail_once(monkeypatch, Ledger, "rewrite", after=False)
    with pytest.raises(OSError):
        correct_statuses(store, corrections_df)

    assert correct_statuses(store, corrections_df) == {
        TRANSACTIONS: 2,
        ARCHIVE: 1,
        "transactions": 2,
        FACT_TABLE: 2,
    }
    warehouse_rows = rows(
        read_stored_warehouse(store)["transactions"], "tx_id", "status"
    )
    assert warehouse_rows == [(1, "completed"), (2, "pending"), (3, "failed")]
    assert rows(store[TRANSACTIONS], "tx_id", "tx_status") == [
        *warehouse_rows,
        (4, "failed"),
    ]
    assert rows(read_stored_mart(store)[FACT_TABLE]) == rows(
        derive_mart(read_stored_warehouse(store), NOW)[FACT_TABLE]
    )
