"""Query tests on small literal datasets, with hand-computed results covering ties, nulls and boundary values."""

from datetime import date, timedelta
from decimal import Decimal

import pytest

from tallyhouse.catalog import named_queries
from tallyhouse.reports.audit import find_restore_mismatches
from tallyhouse.reports.brokers import TOPIC_METRICS
from tallyhouse.sources.ledger import ERRORS, LEDGER_SCHEMAS
from tallyhouse.sources.tables import SCHEMAS, literal_table
from tests.support import (
    CURRENCIES,
    HEADER,
    NOW,
    USERS,
    flag,
    load,
    new_store,
    rows,
    make_rule,
    transfer,
)
from tests.test_streaming import message, payload

MARCH_1 = date(2025, 3, 1)
MARCH_2 = date(2025, 3, 2)
ONE, TWO = "First1 Last1", "First2 Last2"
SAME_NAME_USER = (11, *USERS[0][1:])


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a named query against the given transfers and other tables."""

    def run_query(name, transfers=(), options=None, **tables):
        new_store(spark, tmp_path, staged_transactions=transfers, **tables)
        return rows(named_queries()[name](spark, tmp_path, **(options or {})))

    return run_query


def make_log_event(level="INFO", app="till", text="", second=0):
    """Build a synthetic log event row."""
    return NOW + timedelta(seconds=second), level, text, app, None, None, None, None


def make_counter_samples(metric, values, broker="b1", topic=None, gc=None, job="kafka"):
    """Build counter samples ten seconds apart in the minute before noon, which yield rates from 12:00 to 12:04."""
    timestamps = (NOW - timedelta(seconds=50 - 10 * i) for i in range(len(values)))
    return [
        (ts, metric, job, broker, topic, gc, value)
        for ts, value in zip(timestamps, values)
    ]


def expected_minute_rows(label, *values):
    return [(label, NOW + timedelta(minutes=minute), *values) for minute in range(5)]


def test_payback_flags_require_90_percent_returned_on_same_day_in_same_currency(run):
    payments = [transfer(sender, sender, 10, 100) for sender in range(1, 6)]
    repayments = [
        transfer(11, 10, 1, 90),
        transfer(12, 10, 2, "89.99"),
        transfer(13, 10, 3, 100, at="2025-03-02 00:00"),
        transfer(14, 10, 4, 100, "EUR"),
        transfer(15, 10, 5, 100, status="pending"),
    ]
    assert run("payback_flags", payments + repayments) == [
        (1, 10, "USD", MARCH_1, 2, 100, 90)
    ]


def test_threshold_backtest_flags_only_amounts_above_threshold(run):
    transfers = [
        transfer(1, amount=2500),
        transfer(2, amount="2500.01"),
        transfer(3, amount=20_000),
    ]
    assert run(
        "threshold_backtest", [*transfers, transfer(4, sender=3, amount=10_000)]
    ) == [
        ("USD", 2500, 3, 2, 0.75),
        ("USD", 5000, 2, 2, 0.5),
        ("USD", 10_000, 1, 1, 0.25),
        ("USD", 20_000, 0, 0, 0),
        ("USD", 40_000, 0, 0, 0),
    ]


def test_partition_health_counts_offset_gaps_and_messages_over_an_hour_late(run):
    times = {1: "11:00:00", 2: "10:59:59.999999", 5: "12:00:00", 6: "12:00:00.000001"}
    messages = [
        message(0, 0, offset, payload(offset, at=f"2025-03-15T{time}Z"))
        for offset, time in times.items()
    ]
    assert run(
        "topic_partition_health", topic_messages=[*messages, message(9, 1, 70, None)]
    ) == [
        ("pay", 0, 4, 2, 0, 1, 1, NOW),
        ("pay", 1, 1, 0, 1, 0, 0, NOW + timedelta(seconds=9)),
    ]


def test_restore_check_reports_rows_rejected_by_loader(run):
    transfers = [
        transfer(1),
        transfer(2, sender=99),
        transfer(3, currency="JPY", amount=0),
        transfer(4, 2, 2),
    ]
    assert run("export_restore_check", transfers) == [
        ("tx2", "unknown_sender", ""),
        ("tx3", "schema_error", "amount,currency"),
        ("tx4", "schema_error", "same_party"),
    ]


def test_restore_check_detects_changed_and_missing_rows(spark):
    original = literal_table(
        spark, map(transfer, (1, 2, 3)), SCHEMAS["staged_transactions"]
    )
    restored = literal_table(
        spark,
        [transfer(1, load_id=7), transfer(2, amount=11)],
        SCHEMAS["staged_transactions"],
    )
    mismatches = find_restore_mismatches(
        original, restored, literal_table(spark, [], LEDGER_SCHEMAS[ERRORS])
    )
    assert rows(mismatches) == [("tx2", "changed", ""), ("tx3", "vanished", "")]


def test_violations_count_duplicates_group_by_name_and_require_known_transfer_and_sender(
    run,
):
    transfers = [
        transfer(1),
        transfer(2, sender=11, at="2025-03-01 23:59:59"),
        transfer(3, sender=99),
    ]
    transfers.append(transfer(4, at="2025-03-02 00:00"))
    flags = [
        flag(1, 1),
        flag(2, 1, load_id=8),
        flag(3, 2, severity="low"),
        flag(4, 3),
        flag(5, 4),
        flag(6, 77),
    ]
    tables = {"suspicious_transactions": flags, "app_users": [*USERS, SAME_NAME_USER]}
    expected = [
        (MARCH_1, ONE, "high"),
        (MARCH_1, ONE, "high"),
        (MARCH_1, ONE, "low"),
        (MARCH_2, ONE, "high"),
    ]
    assert run("view_violations", transfers, **tables) == expected
    assert run("violations_per_day", transfers, **tables) == [
        (MARCH_1, ONE, 3),
        (MARCH_2, ONE, 1),
    ]
    assert run("suspicious_by_load", transfers, **tables) == [("1", 5), ("8", 1)]


def test_net_position_is_running_total_of_completed_transfers_per_currency(run):
    transfers = [
        transfer(1, 1, 2, 10),
        transfer(2, 2, 1, 4),
        transfer(3, 2, 1, 7, at="2025-03-02 00:00"),
    ]
    transfers += [transfer(4, 1, 2, 500, status="failed"), transfer(5, 1, 99, 1, "EUR")]
    assert run("daily_net_position", transfers) == [
        (1, "EUR", MARCH_1, 1, 0, -1),
        (1, "USD", MARCH_1, 10, 4, -6),
        (1, "USD", MARCH_2, 0, 7, 1),
        (2, "USD", MARCH_1, 4, 10, 6),
        (2, "USD", MARCH_2, 7, 0, -1),
        (99, "EUR", MARCH_1, 0, 1, 1),
    ]


def test_heavy_hitters_require_at_least_one_in_500_transfers(run):
    senders = [1, 1, 2, *[3] * 997]
    transfers = [
        transfer(tx_id, sender, 1000 + tx_id) for tx_id, sender in enumerate(senders)
    ]
    assert run("approx_heavy_parties", transfers) == [
        ("sender", 1, 2),
        ("sender", 3, 997),
    ]


def test_filter_options_are_distinct_and_in_code_point_order(run):
    transfers = [
        transfer(1, currency="usd"),
        transfer(2, 11, 99, at="2025-03-02"),
        transfer(3, 2, 99, status="failed"),
    ]
    assert run("filter_options", transfers, app_users=[*USERS, SAME_NAME_USER]) == [
        ("currency", "USD", 1),
        ("currency", "usd", 2),
        ("date", "2025-03-01", 1),
        ("date", "2025-03-02", 2),
        ("receiver", TWO, 1),
        ("sender", ONE, 1),
        ("sender", TWO, 2),
        ("status", "completed", 1),
        ("status", "failed", 2),
    ]


def test_age_groups_change_on_the_birthday(run):
    users = [
        (1, "A", "B", date(2000, 3, 15), "F"),
        (2, "C", "D", date(2000, 3, 16), "M"),
    ]
    transfers = [
        transfer(1, 1),
        transfer(2, 2),
        transfer(3, 2, currency="JPY"),
        transfer(4, 99, currency="HKD"),
    ]
    assert run("currency_by_age_group", transfers, app_users=users) == [
        ("decade", None, 1, None, None, None, None, None),
        ("decade", "20-29", None, None, 2, None, None, 1),
        ("life_stage", None, 1, None, None, None, None, None),
        ("life_stage", "Early Career (25-34)", None, None, 1, None, None, None),
        ("life_stage", "Young Adults (18-24)", None, None, 1, None, None, 1),
    ]


def test_dashboard_panels_are_consistent_and_include_zero_totals(run):
    transfers = [
        transfer(1, currency="PHP", at="2025-02-14 23:59:59"),
        transfer(2, currency="HKD", at="2025-02-15"),
    ]
    assert run(
        "transactions_dashboard_refresh", [*transfers, transfer(3, at="2025-03-14")]
    ) == [
        ("currency", "HKD", 1),
        ("currency", "PHP", 1),
        ("day", "2025-02-14", 1),
        ("day", "2025-02-15", 1),
        ("day_status", "2025-02-14 completed", 1),
        ("day_status", "2025-02-15 completed", 1),
        ("status", "completed", 2),
        ("top_days", "2025-02-14", 1),
        ("top_days", "2025-02-15", 1),
        ("total", "all", 2),
        ("total", "last_month", 1),
        ("total", "yesterday", 0),
        ("weekday", "Friday", 1),
        ("weekday", "Saturday", 1),
    ]


def test_count_queries_break_ties_by_name(run):
    transfers = [
        transfer(1),
        transfer(2, at="2025-03-02"),
        transfer(3, 99, currency="usd", at="1999-01-01"),
    ]
    assert run("transactions_by_weekday", transfers) == [
        ("N/A", 1, 1),
        ("Saturday", 1, 2),
        ("Sunday", 1, 3),
    ]
    assert run("sender_currency_counts", transfers) == [
        (ONE, "USD", 2),
        ("N/A N/A", "N/A", 1),
    ]
    loads = [load(1), load(2), load(3, "in_progress")]
    assert run("loads_by_status", loading_processes=loads) == [
        ("completed_no_errors", 2, 3),
        ("in_progress", 1, 3),
    ]


def test_log_levels_outside_top_five_are_grouped_as_other_even_when_tied(run):
    events = [make_log_event(level) for level in ["Other", "Other", *"abcdEF", None]]
    assert run("log_level_share", app_logs=events) == [
        (1, "Other", 2, 0.25),
        (2, "E", 1, 0.125),
        (3, "F", 1, 0.125),
        (4, "a", 1, 0.125),
        (5, "b", 1, 0.125),
        (6, "Other", 2, 0.25),
    ]


def test_null_level_events_count_only_toward_application_rank(run):
    events = [
        *(make_log_event(level, "a") for level in "VWXYY"),
        *[make_log_event(None, "z")] * 5,
        make_log_event("V", None),
    ]
    assert run(
        "log_application_levels",
        app_logs=[*events, *(make_log_event("V", app) for app in "bcdefz")],
    ) == [
        (1, 1, "z", "V", 1),
        (2, 1, "a", "Y", 2),
        (2, 2, "a", "V", 1),
        (2, 3, "a", "W", 1),
        (2, 4, "a", "Other", 1),
        (3, 1, "b", "V", 1),
        (4, 1, "c", "V", 1),
        (5, 1, "d", "V", 1),
        (6, 1, "Other", "V", 2),
    ]


def test_message_total_uses_latest_valid_sample_per_broker(run):
    def make_sample(second, broker, value, topic="pay", job="kafka"):
        return (
            NOW + timedelta(seconds=second),
            TOPIC_METRICS["messages_in"],
            job,
            broker,
            topic,
            None,
            value,
        )

    samples = [
        make_sample(0, "a", 90.0),
        make_sample(1, "a", 4.0),
        make_sample(2, "a", None),
        *[make_sample(0, "b", 3.0)] * 2,
    ]
    samples += [
        make_sample(5, "a", 1.0, ""),
        make_sample(5, "a", 1.0, None),
        make_sample(5, "c", 1.0, job="sandbox"),
    ]
    assert run("latest_message_total", counter_samples=samples) == [
        ("pay", 7, 2, NOW + timedelta(seconds=1))
    ]


def test_single_page_request_matches_same_page_of_full_result(run):
    transfers = [
        transfer(1, 2),
        transfer(2, 1),
        transfer(3, currency="EUR"),
        transfer(4, at="2025-03-02", amount=11),
    ]
    options = {"chart": "sender_daily_totals", "page_size": 3}
    pages = run("chart_table_pages", transfers, options)
    assert [row[1:] for row in pages] == [
        (1, 1, 4, MARCH_2, ONE, "USD", Decimal(11), 1),
        (2, 1, 4, MARCH_1, ONE, "EUR", Decimal(10), 1),
        (3, 1, 4, MARCH_1, ONE, "USD", Decimal(10), 1),
        (4, 2, 4, MARCH_1, TWO, "USD", Decimal(10), 1),
    ]
    assert run("chart_table_pages", transfers, {**options, "page_no": 2}) == pages[3:]


def test_log_events_map_to_loads_by_tag_or_first_transaction_id(run):
    events = [
        *[make_log_event("ERROR", text="[load_id=07] tx1 failed")] * 2,
        make_log_event("ERROR", text="a_tx1, not tx2", second=1),
        make_log_event("CRITICAL", text="tx1", second=1),
        make_log_event("error", text=" [load_id=7] tx1x xtx2 tx1", second=2),
        *(
            make_log_event(None, text=text)
            for text in ("tx01 tx1", "tx2", "TX1", f"[load_id={'1' * 19}]")
        ),
    ]
    tables = {"app_logs": events, "loading_processes": [load(1)]}
    assert run(
        "load_log_trace", [transfer(1), transfer(2, load_id=None)], **tables
    ) == [
        (-1, None, 4, 0, NOW, NOW, None),
        (
            1,
            "completed_no_errors",
            3,
            2,
            NOW + timedelta(seconds=1),
            NOW + timedelta(seconds=2),
            "tx1",
        ),
        (7, None, 1, 1, NOW, NOW, "[load_id=07] tx1 failed"),
    ]


def test_retention_cohorts_include_inactive_weeks_and_returning_senders(run):
    payments = [
        (1, "2025-02-23 23:59:59"),
        (2, "2025-02-17"),
        (1, "2025-03-03"),
        (1, "2025-03-04"),
    ]
    payments.append((3, "2025-03-15 12:00"))
    out_of_range = [(3, "2022-12-31 23:59:59"), (4, "2025-03-15 12:00:01")]
    transfers = [
        transfer(tx_id, sender, at=ts)
        for tx_id, (sender, ts) in enumerate(payments + out_of_range)
    ]
    assert run(
        "sender_retention_cohorts", [*transfers, transfer(9, 3, status="pending")]
    ) == [
        (date(2025, 2, 17), 0, 2, 2, 2, 1.0),
        (date(2025, 2, 17), 1, 2, 0, 0, 0.0),
        (date(2025, 2, 17), 2, 2, 1, 2, 0.5),
        (date(2025, 2, 17), 3, 2, 0, 0, 0.0),
        (date(2025, 3, 10), 0, 1, 1, 1, 1.0),
    ]


def test_currency_summary_groups_unknown_currencies_into_one_row(run):
    transfers = [
        transfer(1, amount="0.10"),
        transfer(2, amount="0.20", status="failed"),
        transfer(3, currency="EUR"),
    ]
    transfers += [
        transfer(4, amount=1, currency="usd"),
        transfer(5, amount=2, currency="JPY"),
    ]
    expected = [
        ("EUR", 1, 10, 0.2),
        ("N/A", 2, 3, 0.4),
        ("USD", 2, Decimal("0.3"), 0.4),
    ]
    assert run("currency_summary", transfers) == expected


def test_daily_count_is_null_for_status_without_transactions(run):
    transfers = [
        transfer(1),
        transfer(2, at="2025-03-01 23:59:59"),
        transfer(3, status="failed"),
    ]
    transfers += [
        transfer(4, at="2025-03-02", status="Pending"),
        transfer(5, at="2031-01-01", status="pending"),
    ]
    assert run("status_over_time", transfers) == [
        (date(1900, 1, 1), None, 1, None, None),
        (MARCH_1, 2, None, 1, None),
        (MARCH_2, None, None, None, 1),
    ]


def test_weeks_start_on_monday_and_may_span_two_months(run):
    days = "2025-02-28", "2025-03-02", "2025-03-02 23:59:59", "2025-03-03"
    assert run(
        "transactions_over_time",
        [transfer(tx_id, at=day) for tx_id, day in enumerate(days)],
    ) == [
        ("day", date(2025, 2, 28), 1),
        ("day", MARCH_2, 2),
        ("day", date(2025, 3, 3), 1),
        ("month", date(2025, 2, 1), 1),
        ("month", MARCH_1, 3),
        ("week", date(2025, 2, 24), 3),
        ("week", date(2025, 3, 3), 1),
    ]


def test_net_flow_is_computed_per_user_before_grouping_by_name(run):
    transfers = [
        transfer(1, 1, 2, 10),
        transfer(2, 2, 1, 4),
        transfer(3, 11, 2, 1),
        transfer(4, 2, 11, 3),
    ]
    # Users 1 and 11 share a name. In EUR, user 1 only sends and user 11 only receives.
    transfers += [transfer(5, 1, 2, 7, "EUR"), transfer(6, 2, 11, 7, "EUR")]
    transfers += [transfer(7, 1, 2, 5, "JPY"), transfer(8, 2, 1, 8, "usd")]
    assert run(
        "net_flow_by_currency", transfers, app_users=[*USERS, SAME_NAME_USER]
    ) == [
        (ONE, None, None, -4, None, None, 3),
        (TWO, None, None, 4, 0, None, -3),
    ]


def test_master_data_listing_leaves_inapplicable_columns_null(run):
    tables = {
        "app_users": USERS[:1],
        "currencies": CURRENCIES[1:2],
        "source_systems": [(2, "Stream", NOW)],
    }
    nulls = (None,) * 8
    assert run(
        "master_data_listing",
        validation_rules=[make_rule(4, "round_amount", "{}", "low", False)],
        **tables,
    ) == [
        ("currencies", "2", "PHP", "Peso", *nulls[:7]),
        ("rules", "4", "round_amount", None, None, None, "{}", "low", False, NOW, NOW),
        ("source_systems", "2", "Stream", *nulls[:6], NOW, None),
        ("statuses", "1", "completed", *nulls),
        ("statuses", "2", "pending", *nulls),
        ("statuses", "3", "failed", *nulls),
        ("users", "1", "First1", "Last1", date(1990, 1, 1), "F", *nulls[:5]),
    ]


def test_gc_time_rate_sums_collectors_per_broker_across_counter_reset(run):
    metric = "jvm_gc_collection_seconds_sum"
    samples = make_counter_samples(
        metric, [10, 13, 2], gc="young"
    ) + make_counter_samples(metric, [5, None, 15], gc="old")
    samples += (
        make_counter_samples(metric, [7, 7], "idle")
        + make_counter_samples(metric, [1], "once")
        + make_counter_samples(metric, [0, 9], job="sandbox")
    )
    assert run("gc_time_rate", counter_samples=samples) == expected_minute_rows(
        "b1", 0.75
    ) + expected_minute_rows("idle", 0)


def test_throughput_is_summed_and_messages_per_minute_averaged_across_brokers(run):
    messages_in, bytes_in = (
        f"kafka_server_brokertopicmetrics_{name}_total"
        for name in ("messagesin", "bytesin")
    )
    samples = make_counter_samples(
        messages_in, [0, 10], topic="pay"
    ) * 2 + make_counter_samples(messages_in, [100, 130], "b2", "pay")
    samples += make_counter_samples(
        messages_in, [5], "b3", "pay"
    ) + make_counter_samples(messages_in, [0, 99], topic="")
    samples += make_counter_samples(bytes_in, [0, 500], topic="pay")
    assert run("topic_throughput", counter_samples=samples) == expected_minute_rows(
        "pay", 4, 50, None
    )
    assert run("messages_per_minute", counter_samples=samples) == expected_minute_rows(
        "pay", 2, 120
    )


def test_status_update_must_match_pending_payment_except_for_timestamp_and_status(run):
    def make_update(tx_id, status, amount="12.5"):
        return f"tx{tx_id},1,2,{amount},USD,2025-03-16,{status}"

    ages = (
        timedelta(days=2),
        timedelta(days=2, microseconds=-1),
        timedelta(days=-3),
        timedelta(0),
    )
    transfers = [
        transfer(n, amount="12.50", at=NOW - age, status="pending")
        for n, age in enumerate(ages, start=1)
    ]
    records = [
        make_update(1, "failed"),
        make_update(1, "failed"),
        make_update(2, "failed"),
        make_update(9, "failed"),
    ]
    records += [
        make_update(3, "pending"),
        make_update(3, "failed", amount=12),
        make_update("03", "failed"),
        make_update(3, "failed,x"),
    ]
    tables = {
        "csv_lines": [("a.csv", *line) for line in enumerate([HEADER, *records])],
        "topic_messages": [message(0, 0, 0, payload(2, amount=12.5))],
        ERRORS: [
            (
                1,
                1,
                2,
                *make_update(4, "completed").split(","),
                "Stored already",
                "integrity_error",
                NOW,
            )
        ],
    }
    result = run(
        "pending_payment_followup", [*transfers, transfer(9, amount="12.50")], **tables
    )
    assert [(row[0], *row[4:]) for row in result] == [
        (1, 2, 2, "failed"),
        (2, 1, 2, "conflict"),
        (3, 0, 0, "open"),
        (4, 0, 1, "completed"),
    ]


@pytest.mark.parametrize(
    "name", ["stream_backlog_drain", "stored_id_overlap", "ledger_archive"]
)
def test_job_without_input_or_history_returns_no_rows(run, name):
    assert run(name) == []
