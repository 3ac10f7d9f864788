"""Tests that the cost of the duplicate ID check scales with batch size, not history size."""

import re

import pytest

from tallyhouse.cli import main
from tallyhouse.operators import integrity, prefilter
from tallyhouse.operators.prefilter import IdBatch
from tallyhouse.plans.file_load import load_files
from tallyhouse.sources import stored_ids
from tallyhouse.sources.ledger import ERRORS, LOADS, TRANSACTIONS
from tallyhouse.sources.paths import SharedPath
from tallyhouse.sources.store import Store
from tallyhouse.sources.tables import SCHEMAS, literal_table
from tallyhouse.sources.topics import Inbox
from tallyhouse.sources.workspace import Workspace
from tallyhouse.streaming.loader import StreamLoader
from tests.support import (
    RULES,
    USERS,
    bytes_read,
    generate_transfers,
    new_store,
    record,
    rows,
    rows_scanned,
    transfer,
    values,
    write_csv_files,
    write_table,
)
from tests.test_query_plans import explain_plan
from tests.test_streaming import message, payload


def store_with_history(spark, folder, row_count, number="id"):
    generate_transfers(spark, row_count, 4, number).write.parquet(
        str(folder / f"{TRANSACTIONS}.parquet")
    )
    for name, table_rows in (("app_users", USERS), ("validation_rules", RULES)):
        write_table(folder / f"{name}.parquet", table_rows, SCHEMAS[name])
    return Store(spark, folder)


def make_id_batch(spark, ids):
    return IdBatch.saved(
        literal_table(spark, zip(ids), "transaction_id string"), Workspace(spark)
    )


def test_read_cost_for_sequential_ids_does_not_scale_with_history(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(stored_ids, "IDS_PER_BUCKET", 150_000)
    read_bytes, scanned_rows = [], []
    for count in (99_500, 995_000):
        # The new IDs grow by one digit mid-batch, and three existing IDs are resent as duplicates.
        store, numbers = store_with_history(spark, tmp_path / f"{count}", count), [
            *range(count, count + 9_997)
        ]
        numbers += [7, count // 2, count - 1]
        messages = (
            message(0, 0, offset, payload(number))
            for offset, number in enumerate(numbers)
        )
        write_table(
            tmp_path / f"in {count}" / "a.parquet", messages, SCHEMAS["topic_messages"]
        )
        store.ledger.update_id_table()
        batch = make_id_batch(spark, (f"tx{number}" for number in numbers))
        scanned_rows.append(
            rows_scanned(
                integrity.prefilter_stored_ids(batch, store.ledger, None).filter(
                    batch.in_ranges()
                )
            )
        )
        read_bytes.append(
            bytes_read(
                spark,
                lambda: StreamLoader(store).run(
                    Inbox(str(tmp_path / f"in {count}")), 10_000
                ),
            )
        )
        assert rows(store[LOADS], "total_rows", "approved_rows") == [(10_000, 9_997)]
        assert values(store[ERRORS], "outcome") == ["already_stored"] * 3
    assert read_bytes[1] < 1.5 * read_bytes[0] and scanned_rows[1] < 200_000


def test_random_id_lookup_scans_at_most_one_page_per_id(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(stored_ids, "IDS_PER_BUCKET", 100_000)
    for count in (70_000, 700_000):
        store = store_with_history(
            spark, tmp_path / f"{count}", count, number="abs(xxhash64(id))"
        )
        store.ledger.update_id_table()
        numbers = values(spark.range(count - 3, count + 47), "abs(xxhash64(id))")
        batch = make_id_batch(spark, (f"tx{number}" for number in numbers))
        assert (
            rows_scanned(integrity.prefilter_stored_ids(batch, store.ledger, None))
            <= 50 * stored_ids.IDS_PER_PAGE
        )

    messages = (
        message(0, 0, offset, payload(number)) for offset, number in enumerate(numbers)
    )
    write_table(tmp_path / "in" / "a.parquet", messages, SCHEMAS["topic_messages"])
    StreamLoader(store).run(Inbox(str(tmp_path / "in")), 50)
    assert rows(store[LOADS], "total_rows", "approved_rows") == [(50, 47)]
    assert values(store[ERRORS], "outcome") == ["already_stored"] * 3


def test_page_filter_matches_edge_case_ids_and_ids_in_legacy_files(spark, tmp_path):
    edge_case_ids = [
        "",
        "tx",
        "é",
        "it's ${a}\\b",
        "tx" + "9" * 5000,
        *(f"tx{number**4}" for number in range(600)),
    ]
    ids_df = literal_table(
        spark, zip([*edge_case_ids, "tx-unclaimed"]), "transaction_id string"
    )
    stored_ids.write_ids(ids_df, SharedPath(spark, tmp_path / "new"), buckets=3)
    legacy_schema = "id_stem string, transaction_id string"
    write_table(
        tmp_path / "old" / "part-0_00001.c000.parquet",
        [("tx-o", "tx-older")],
        legacy_schema,
    )

    lookup_df = literal_table(
        spark, zip([*edge_case_ids, "tx-older", None]), "transaction_id string"
    )
    stored_df = stored_ids.read_ids(spark, str(tmp_path), ["old", "new"], buckets=3)
    assert set(
        values(
            stored_df.filter(stored_ids.build_page_filter(lookup_df, 3)),
            "transaction_id",
        )
    ) == {*edge_case_ids, "tx-older"}


@pytest.mark.parametrize(
    "ids", [[], [None], ["tx1"], ["it's ${a}", "tx10000", "tx10005", "tx990000", None]]
)
def test_range_filter_matches_batch_ids_and_excludes_unrelated_id(spark, ids):
    df = literal_table(spark, zip([*ids, "tx500000"]), "transaction_id string")
    assert set(
        values(df.filter(make_id_batch(spark, ids).in_ranges()), "transaction_id")
    ) == set(ids) - {None}


def test_ranges_cover_all_ids_when_merged_to_max_ranges(spark):
    ids = [
        *(f"tx{number**5}" for number in range(300)),
        "tx007",
        "tx-manual-1",
        "",
        "é",
        "tx" + "9" * 5000,
        None,
    ]
    batch = make_id_batch(spark, ids)
    assert batch.rows.filter(batch.in_ranges()).count() == len(ids) - 1
    assert len(prefilter._merge_ranges(batch.stems.values())) == prefilter.MAX_RANGES


def test_batch_too_large_for_bloom_filter_uses_bucketed_join(
    spark, tmp_path, monkeypatch
):
    for limit in ("MAX_HASHES", "MAX_WORDS", "MAX_STEMS"):
        monkeypatch.setattr(prefilter, limit, 0)
    monkeypatch.setattr(stored_ids, "IDS_PER_BUCKET", 10_000)
    store = store_with_history(spark, tmp_path / "it's a store", 60_000)
    records_by_file = {
        "a": map(record, [5, 59_999, 70_000, 70_000]),
        "b": map(record, [33_333, 70_000, 70_001]),
    }
    assert values(
        load_files(
            store, write_csv_files(tmp_path / "in", records_by_file), files_per_batch=1
        ),
        "approved_rows",
    ) == [1, 1]

    existing_df = integrity.find_existing_ids(
        make_id_batch(spark, ["tx5", "tx5", "tx70000", "tx80000"]), store.ledger
    )
    history_side, batch_side = re.split(r"\n +\+- Sort ", explain_plan(existing_df))
    assert "SortMergeJoin" in history_side and "Bucketed: true" in history_side
    assert "Exchange" not in history_side and "Exchange" in batch_side
    assert values(existing_df, "transaction_id") == ["tx5", "tx70000"]
    assert not [
        table
        for table in spark.catalog.listTables()
        if table.name.startswith("tallyhouse_ids")
    ]


def test_id_audit_detects_source_changes_and_rebuild_restores_deduplication(
    spark, tmp_path
):
    def run_audit():
        return rows(integrity.audit_ids(Store(spark, tmp_path).ledger))

    store = new_store(spark, tmp_path, staged_transactions=map(transfer, [1, 2]))
    assert run_audit() == []
    store.ledger.update_id_table()
    load_files(store, write_csv_files(tmp_path / "in", {"a": [record(3)]}))
    assert main(["check-ids", "--store", str(tmp_path)]) == 0

    store = new_store(spark, tmp_path, staged_transactions=map(transfer, [1, 3, 4]))
    assert run_audit() == [
        ("tx2", 0, "stale"),
        ("tx3", 2, "repeated"),
        ("tx4", 1, "unguarded"),
    ]
    assert main(["check-ids", "--rebuild", "--store", str(tmp_path)]) == 1
    load_files(
        store, write_csv_files(tmp_path / "again", {"b": [record(2), record(4)]})
    )
    assert (values(store[ERRORS], "raw_transaction_id"), run_audit()) == (
        ["tx4"],
        [("tx3", 2, "repeated")],
    )
