"""Test report options and edge cases not covered by the sample data."""

from datetime import UTC, date, datetime, timedelta, timezone
from decimal import Decimal

import pytest

from tallyhouse.functions.dates import DateRange
from tallyhouse.operators.counters import compute_counter_rates
from tallyhouse.plans.file_load import load_files
from tallyhouse.plans.mart import open_mart
from tallyhouse.plans.warehouse import open_warehouse
from tallyhouse.reports import datasets, logs, queries, users
from tallyhouse.reports.filters import ReportFilter
from tallyhouse.sources.tables import SCHEMAS, literal_table
from tests.support import (
    NOW,
    new_store,
    record,
    rows,
    transfer,
    values,
    write_csv_files,
)


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory):
    transfers = [
        transfer(1, 1, 2, 100, at="2025-02-13 23:59:59"),
        transfer(2, 1, 2, 30, at="2025-02-14 00:00"),
        transfer(3, 2, 1, 30, status="failed"),
        transfer(4, 3, 1, 5, "EUR"),
        transfer(5, 98, 99, 7, "usd"),
    ]
    return new_store(
        spark, tmp_path_factory.mktemp("reports"), staged_transactions=transfers
    )


def test_date_range_boundaries():
    assert DateRange.trailing_days(NOW).first == date(2025, 2, 14)
    assert DateRange.trailing_days(datetime(2025, 3, 15, tzinfo=UTC)).first == date(
        2025, 2, 13
    )
    assert DateRange.last_month(datetime(2024, 3, 31)) == DateRange(
        date(2024, 2, 29), date(2024, 3, 30)
    )
    assert DateRange.last_month(datetime(2025, 1, 1)) == DateRange(
        date(2024, 12, 1), date(2024, 12, 31)
    )
    assert DateRange.yesterday(
        datetime(2025, 3, 15, 1, tzinfo=timezone(timedelta(hours=8)))
    ).first == date(2025, 3, 13)


@pytest.mark.parametrize(
    ("selection", "kept"),
    [
        (ReportFilter(), [1, 2, 3, 4, 5]),
        (ReportFilter(dates=[date(2025, 2, 13), date(2025, 2, 14)]), [1, 2]),
        (
            ReportFilter(
                senders=["First1 Last1", "First3 Last3"], receivers=["First1 Last1"]
            ),
            [4],
        ),
        (ReportFilter(statuses=["completed"], currencies=["USD"]), [1, 2]),
        (ReportFilter(min_amount=7, max_amount=Decimal(30)), [2, 3, 5]),
    ],
)
def test_report_filter_selects_same_transactions_in_warehouse_and_mart(
    store, selection, kept
):
    expected = [f"tx{tx_id}" for tx_id in kept]
    assert (
        values(
            selection.on_warehouse(open_warehouse(store))["transactions"],
            "transaction_id",
        )
        == expected
    )
    assert (
        values(
            selection.on_mart(open_mart(store, NOW))["fact_transaction"],
            "transaction_id",
        )
        == expected
    )


def test_report_filter_matches_unknown_dimension_members(spark, store):
    unknown_filter = ReportFilter(senders=["N/A N/A"], currencies=["N/A"])
    assert rows(queries.sender_currency_counts(spark, store.root, unknown_filter)) == [
        ("N/A N/A", "N/A", 1)
    ]


def test_net_flow_keeps_zero_totals_and_optionally_includes_one_sided_users(store):
    mart = open_mart(store, NOW)
    columns = ("user_key", "currency_code", "net_flow")
    two_sided_rows = [(-1, "N/A", 0), (1, "USD", 0), (2, "USD", 0)]
    assert rows(users.net_flow(mart, NOW), *columns) == two_sided_rows
    all_flows_df = users.net_flow(mart, NOW, include_one_sided=True)
    assert rows(all_flows_df, *columns) == sorted(
        [*two_sided_rows, (1, "EUR", 5), (3, "EUR", -5)]
    )


def test_fix_receiver_stage_uses_receiver_age_bucket(spark, tmp_path):
    mart = open_mart(
        new_store(spark, tmp_path, staged_transactions=[transfer(1, sender=99)]), NOW
    )
    assert values(datasets.client_view(mart), "receiver_age_bucket_stage") == [None]
    fixed_df = datasets.client_view(mart, fix_receiver_stage=True)
    assert values(fixed_df, "receiver_age_bucket_stage") == [
        "Mid Career / Young Families (35-44)"
    ]


def test_kpis_return_null_for_single_day_average_and_empty_period_ratio(spark, store):
    single_day_filter = ReportFilter(dates=[date(2025, 3, 1)])
    future_as_of = datetime(2027, 1, 1)
    volumes_df = queries.volume_kpis(spark, store.root, single_day_filter, future_as_of)
    assert rows(volumes_df, "period", "tx_count", "avg_per_day") == [
        ("all", 3, None),
        ("last_month", 0, None),
    ]
    assert rows(
        queries.completion_kpis(spark, store.root, single_day_filter, future_as_of)
    ) == [(Decimal("66.67"), None)]


def test_user_drilldown_filters_to_selected_sender(spark, store):
    drilldown_df = queries.user_drilldown(spark, store.root, "First3 Last3").filter(
        "selection = 'selected'"
    )
    assert rows(drilldown_df) == [("selected", date(2025, 3, 1), "First3 Last3", 1, 0)]


def test_audit_reports_reflect_files_loaded_into_store(spark, tmp_path):
    files = write_csv_files(
        tmp_path / "in", {"a.csv": [record(1, sender=3), record(2, amount=0)]}
    )
    load_files(new_store(spark, tmp_path, source_systems=[(1, "Files", NOW)]), files)
    assert rows(
        queries.load_details(spark, tmp_path), "source_system_name", "approved_rows"
    ) == [("Files", 1)]
    assert rows(
        queries.error_details(spark, tmp_path), "line_number", "raw_amount"
    ) == [("3", "0")]
    assert values(
        queries.suspicious_details(spark, tmp_path), "violation_severity"
    ) == ["critical"]
    assert rows(queries.rejection_causes(spark, tmp_path)) == [
        ("Files", "amount", 1, 1)
    ]
    assert values(queries.load_health_daily(spark, tmp_path), "rejection_rate") == [0.5]


def test_channel_reconciliation_includes_duplicate_stored_ids(spark, tmp_path):
    new_store(
        spark,
        tmp_path,
        staged_transactions=[
            transfer(1),
            (9, *transfer(1, amount=11)[1:]),
            transfer(2),
        ],
    )
    assert rows(queries.channel_reconciliation(spark, tmp_path)) == [
        ("tx1", 0, 0, 2, 2, "conflict")
    ]


def test_counter_rates_handle_resets_duplicates_and_invalid_samples(spark):
    readings = [
        (0, 5.0),
        (10, 10.0),
        (30, 40.0),
        (30, 40.0),
        (40, float("nan")),
        (45, None),
        (60, 20.0),
        (90, 50.0),
    ]
    samples = [
        (NOW + timedelta(seconds=second), "m", "job", "one", None, None, value)
        for second, value in readings
    ]
    rates_df = compute_counter_rates(
        literal_table(spark, samples, SCHEMAS["counter_samples"]), timedelta(minutes=2)
    )
    assert rows(rates_df, "minute(eval_time)", "rate") == [(1, 55 / 60), (2, 80 / 80)]


def test_histogram_fills_empty_buckets_across_decades(spark):
    timestamps = [(datetime(1969, 12, 31, 23),), (NOW,), (NOW,)]
    counts = rows(
        logs.events_over_time(
            literal_table(spark, timestamps, "logged_at timestamp"), timedelta(days=1)
        )
    )
    assert len(counts) == (NOW.date() - date(1969, 12, 31)).days + 1
    assert [row for row in counts if row[1]] == [
        (datetime(1969, 12, 31), 1),
        (datetime(2025, 3, 15), 2),
    ]
