"""Tests for master data, dimensions, incremental builds, data quality checks and the refresh pipeline."""

import random
from datetime import date, datetime

import pytest

from tallyhouse.functions.people import AGE_BANDS, age_bucket, age_in_years
from tallyhouse.operators import quality
from tallyhouse.plans.backfill import run_mart_backfill
from tallyhouse.plans.checks import MART_CHECKS, WAREHOUSE_CHECKS
from tallyhouse.plans.file_load import load_files, open_batches
from tallyhouse.plans.mart import FACT_TABLE, derive_mart
from tallyhouse.plans.master_data import (
    MasterLoadResult,
    append_master_rows,
    load_master_data,
)
from tallyhouse.plans.refresh import (
    RefreshStrategy,
    build_mart,
    build_warehouse,
    refresh,
)
from tallyhouse.plans.warehouse import (
    calendar,
    derive_warehouse,
    to_warehouse_transactions,
)
from tallyhouse.sources.store import MART, MASTER_DATA, WAREHOUSE
from tallyhouse.sources.tables import SCHEMAS, literal_table
from tallyhouse.sources.workspace import Workspace
from tests.support import (
    CURRENCIES,
    NOW,
    USERS,
    load,
    new_store,
    record,
    rows,
    make_rule,
    transfer,
    values,
    write_csv_files,
)

LATER = datetime(2025, 3, 16)


def source(spark, transfers):
    return to_warehouse_transactions(
        literal_table(spark, transfers, SCHEMAS["staged_transactions"])
    )


def test_master_rows_violating_constraints_are_quarantined(spark, tmp_path):
    birth_date = date(2000, 1, 1)
    users = [
        (1, "🍵" * 50, "", birth_date, "M"),
        (2, "a" * 51, "b", birth_date, "f"),
        (3, None, "b", birth_date, "F"),
    ]
    json_params = [
        '{"a": 1, "a": 2}',
        "[]",
        "12",
        "{} x",
        "",
        "{'a': 1}",
        "1, 2",
        "NaN",
        '"open\t',
    ]
    rules = [
        make_rule(rule_id, f"type{rule_id}", params)
        for rule_id, params in enumerate(json_params)
    ]
    store = new_store(
        spark,
        tmp_path,
        app_users=users,
        validation_rules=[*rules, make_rule(9, "loud", "{}", "HIGH")],
    )
    for _ in range(2):
        assert MasterLoadResult("app_users", 1, 2) in load_master_data(
            store, store.history
        )
    assert values(store["app_users"], "user_id") == [1]
    assert values(store["validation_rules"], "rule_id") == [0, 1, 2]
    rejected_df = store.table(MASTER_DATA, "app_users_rejected").read()
    assert rows(rejected_df, "user_id", "broken_columns") == [
        (2, "first_name,sex"),
        (3, "first_name"),
    ]


def test_duplicate_primary_keys_are_rejected_and_duplicate_codes_logged(
    spark, tmp_path, caplog
):
    users = [USERS[0], USERS[0], (1, "Zoe", *USERS[0][2:]), USERS[1]]
    currencies = [*CURRENCIES, (9, "USD", "Again")]
    store = new_store(spark, tmp_path, app_users=users, currencies=currencies)
    assert load_master_data(store, store.history)[:2] == [
        MasterLoadResult("app_users", 2, 2),
        MasterLoadResult("currencies", 5, 0),
    ]
    assert rows(store["app_users"]) == USERS[:2]
    rejected_df = store.table(MASTER_DATA, "app_users_rejected").read()
    assert rows(rejected_df, "first_name", "broken_columns") == [
        ("First1", "user_id"),
        ("Zoe", "user_id"),
    ]
    assert "1 rows of currencies repeat the currency_code" in caplog.text


def test_rejected_master_row_does_not_reserve_its_id_or_code(spark, tmp_path):
    outcome_by_row = {
        (7, "JPYY", "Too long"): "invalid",
        (3, "JPY", "Stored id"): "duplicate_id",
        (7, "USD", "Stored code"): "duplicate_code",
        (7, "JPY", "Yen"): "accepted",
        (8, "JPY", "Code just taken"): "duplicate_code",
        (7, "CHF", "Id just taken"): "duplicate_id",
        (8, "CHF", "Franc"): "accepted",
        (8, "JPY", "Both taken by now"): "duplicate_id",
        (9, "jpy", "Yen"): "accepted",
        (10, None, "No code"): "invalid",
    }
    store = new_store(spark, tmp_path)
    incoming_df = literal_table(
        spark,
        [(n, *row) for n, row in enumerate(outcome_by_row)],
        SCHEMAS["late_currencies"],
    )
    outcomes_df = append_master_rows(store, "currencies", incoming_df)
    assert rows(outcomes_df, "delivery_id", "outcome") == list(
        enumerate(outcome_by_row.values())
    )
    assert "accepted" not in values(
        append_master_rows(store, "currencies", incoming_df), "outcome"
    )
    assert rows(store["currencies"]) == [
        *CURRENCIES,
        *(row for row in outcome_by_row if outcome_by_row[row] == "accepted"),
    ]


def test_duplicate_transaction_status_is_rejected(spark, tmp_path):
    schema = "delivery_id int, transaction_status_id int, transaction_status string"
    incoming_df = literal_table(spark, [(1, 4, "failed"), (2, 4, "refunded")], schema)
    outcomes_df = append_master_rows(
        new_store(spark, tmp_path), "transaction_statuses", incoming_df
    )
    assert rows(outcomes_df, "delivery_id", "outcome") == [
        (1, "duplicate_code"),
        (2, "accepted"),
    ]


def test_only_year_number_uses_iso_week_year(spark):
    calendar_df = calendar(spark, date(2024, 12, 29), date(2024, 12, 30))
    expected = [(2024, "2024-Q4-Dec", 1), (2025, "2024-Q4-Dec", 0)]
    assert (
        rows(calendar_df, "year_number", "year_quarter_month", "is_weekend") == expected
    )


@pytest.mark.parametrize(
    ("today", "age"),
    [("2023-02-28", 22), ("2023-03-01", 23), ("1999-03-01", 0), ("1998-01-01", -2)],
)
def test_age_in_years_handles_leap_day_birth_date(spark, today, age):
    birth_date_df = literal_table(spark, [(date(2000, 2, 29),)], "born date")
    assert (
        birth_date_df.select(
            age_in_years("born", datetime.fromisoformat(today))
        ).first()[0]
        == age
    )


def test_age_bucket_boundaries(spark):
    ages_df = literal_table(
        spark, [(age,) for age in (None, -1, 0, 17, 18, 64, 65, 69, 70)], "age int"
    )
    assert rows(
        ages_df.select("age", *(age_bucket("age", scheme) for scheme in AGE_BANDS))
    ) == [
        (None, "N/A", "N/A", "N/A"),
        (-1, "N/A", "<18", "Children"),
        (0, "0-9", "<18", "Children"),
        (17, "10-19", "<18", "Children"),
        (18, "10-19", "18-24", "Young Adults"),
        (64, "60-69", "55-64", "Pre-Retirement"),
        (65, "60-69", "65+", "Retirement / Seniors"),
        (69, "60-69", "65+", "Retirement / Seniors"),
        (70, "70+", "65+", "Retirement / Seniors"),
    ]


def test_unresolved_keys_point_to_unknown_members(spark, tmp_path):
    transfers = [
        transfer(1),
        transfer(2, 98, 99, currency="usd", at="2031-01-01", status="lost"),
    ]
    tables_with_duplicates = {
        "currencies": [*CURRENCIES, (9, "USD", "Again")],
        "app_users": USERS + USERS,
    }
    store = new_store(
        spark, tmp_path, staged_transactions=transfers, **tables_with_duplicates
    )
    assert rows(
        derive_mart(derive_warehouse(store), NOW)[FACT_TABLE].drop(
            "amount", "transaction_datetime"
        )
    ) == [
        ("tx1", date(2025, 3, 1), 1, 2, 3, 1),
        ("tx2", date(1900, 1, 1), -1, -1, -1, -1),
    ]


def test_existing_facts_keep_keys_and_future_date_advances_high_watermark(
    spark, tmp_path
):
    store = new_store(spark, tmp_path, app_users=USERS[:2])
    transfers = [transfer(1, sender=3), transfer(2, at="2031-01-01")]
    build_mart(
        store,
        derive_warehouse(store).replacing(transactions=source(spark, transfers)),
        NOW,
    )
    transfers += [transfer(3, sender=3, at="2032-01-01"), transfer(4, at="2026-01-01")]
    users_df = literal_table(spark, USERS, SCHEMAS["app_users"])
    build_mart(
        store,
        derive_warehouse(store).replacing(
            transactions=source(spark, transfers), users=users_df
        ),
        NOW,
    )
    assert rows(
        store.table(MART, FACT_TABLE).read(), "transaction_id", "sender_key"
    ) == [("tx1", -1), ("tx2", 1), ("tx3", 3)]


def test_load_cursor_handles_out_of_order_commits(spark, tmp_path):
    store = new_store(spark, tmp_path)
    for slow_batch in open_batches(
        store, write_csv_files(tmp_path / "slow", {"a": [record(1)]})
    ):
        load_files(store, write_csv_files(tmp_path / "fast", {"b": [record(2)]}))
        build_warehouse(store)
        slow_batch.commit()
    assert build_warehouse(store).skipped_late_rows == 1
    assert store.table(WAREHOUSE, "transactions").notes == {"load_cursor": [3, 2]}


def test_each_backfill_run_resolves_keys_against_its_currency_snapshot(spark, tmp_path):
    transfers = [
        transfer(1, load_id=1),
        transfer(2, at="2025-03-02", load_id=2),
        transfer(3, load_id=None),
    ]
    store = new_store(
        spark,
        tmp_path,
        staged_transactions=transfers,
        loading_processes=[load(1), load(2, at=LATER)],
    )
    list(
        run_mart_backfill(
            store, [LATER], NOW, [store["currencies"].limit(0), store["currencies"]]
        )
    )
    facts_df = store.table(MART, FACT_TABLE).read()
    assert rows(facts_df, "transaction_id", "currency_key", "run_no") == [
        ("tx1", -1, 1),
        ("tx2", 3, 2),
    ]


def test_quality_checks_detect_violations_and_only_not_null_flags_nulls(spark):
    child_rows = [
        (1, "it's", 1),
        (1, "x", 7),
        (1, "x", 7),
        (2, "y", -1),
        (None, None, None),
        (None, None, None),
    ]
    tables = {
        "child": literal_table(spark, child_rows, "id int, code string, parent_id int"),
        "parent": literal_table(spark, [(1,), (1,), (None,)], "id int"),
    }
    checks = [
        *quality.not_null("child", "id"),
        *quality.unique("child", "id"),
        *quality.accepted_values("child", "code", ["it's"]),
        *quality.relationships("child", "parent_id", "parent", "id"),
        *quality.expression_is_true("child", "parent_id", "parent_id > 0"),
    ]
    expected_counts = {
        "not_null": 2,
        "unique": 1,
        "accepted_values": 2,
        "relationships": 3,
        "expression_is_true": 1,
    }
    assert (
        dict(rows(quality.count_failures(tables, checks), "check_name", "failures"))
        == expected_counts
    )
    failing_row_counts_df = (
        quality.find_failing_rows(tables, checks, Workspace(spark))
        .groupBy("check_name")
        .count()
    )
    assert dict(rows(failing_row_counts_df)) == {
        **expected_counts,
        "unique": 3,
        "accepted_values": 3,
    }


def test_quality_suites_have_expected_check_counts():
    assert (len(set(WAREHOUSE_CHECKS)), len(set(MART_CHECKS))) == (57, 62)


def test_failed_warehouse_check_leaves_published_mart_unchanged(spark, tmp_path):
    store = new_store(spark, tmp_path, staged_transactions=[transfer(1), transfer(2)])
    assert set(refresh(store, NOW).steps.values()) == {"done"}
    published_rows = rows(store.table(MART, FACT_TABLE).read())
    assert refresh(store, NOW, layers=[MART]).increments[MART].taken_rows == 0

    store = new_store(
        spark, tmp_path, staged_transactions=[transfer(1), transfer(2, amount=-10)]
    )
    report = refresh(store, NOW, strategy=RefreshStrategy.FULL)
    assert list(report.steps.values()) == ["done", "failed", "skipped", "skipped"]
    assert report.failed_checks == [("transactions", "amount", "expression_is_true", 1)]
    assert (
        refresh(store, NOW, [MART], RefreshStrategy.FULL).steps["build_mart"]
        == "skipped"
    )
    assert values(store.table(WAREHOUSE, "transactions").read(), "amount") == [-10, 10]
    assert rows(store.table(MART, FACT_TABLE).read()) == published_rows
