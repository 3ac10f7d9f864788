"""Test validation rules and screening of historical transactions."""

import random
from datetime import timedelta
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, lit

from tallyhouse.operators.rules import BUILT_IN_TYPES, apply_rules, load_rules
from tallyhouse.risk.rule_types import EXTENDED_TYPES
from tallyhouse.risk.screening import (
    rescreen_transactions,
    find_split_payments,
    flag_high_velocity,
)
from tallyhouse.sources.tables import SCHEMAS, literal_table
from tests.support import NOW, RULES, rows, make_rule, transfer, values

AMOUNTS = ["0.03", "5000", "5000.01", "10000", "10000.01"]


def stored(spark, transfers):
    return literal_table(spark, transfers, SCHEMAS["staged_transactions"])


def build_rules(spark, rule_rows, types=EXTENDED_TYPES, **options):
    return load_rules(
        literal_table(spark, rule_rows, SCHEMAS["validation_rules"]), types, **options
    )


def flags(spark, rule_rows, **options):
    transfers = [
        transfer(tx_id, sender=tx_id, receiver=9, amount=amount)
        for tx_id, amount in enumerate(AMOUNTS, 1)
    ]
    return apply_rules(
        stored(spark, transfers), build_rules(spark, rule_rows, **options)
    )


@pytest.mark.parametrize(
    ("rule_type", "params", "flagged"),
    [
        ("amount_threshold", '{"threshold": 10000}', [5]),
        (
            "amount_threshold",
            '{"threshold": 9999.999999999999999999999999999999999999999}',
            [4, 5],
        ),
        ("amount_threshold", '{"threshold": 1e400}', []),
        ("amount_threshold", '{"threshold": -1}', [1, 2, 3, 4, 5]),
        ("amount_threshold", "{}", [3, 4, 5]),
        ("amount_threshold", '{"threshold": "1"}', [3, 4, 5]),
        (
            "sender_blacklist",
            '{"blacklist": [2, 2, "3", 4.0, 1.5, true, null, 1e30]}',
            [2, 4],
        ),
        ("sender_blacklist", '{"blacklist": 2}', []),
        ("receiver_blacklist", '{"blacklist": [9]}', [1, 2, 3, 4, 5]),
        ("round_amount", '{"multiple": 2500}', [2, 4]),
        ("round_amount", '{"multiple": 0.015}', [1, 3]),
        ("round_amount", '{"multiple": 0}', []),
        ("round_amount", '{"multiple": -5}', []),
    ],
)
def test_rule_parameters(spark, rule_type, params, flagged):
    assert values(flags(spark, [make_rule(1, rule_type, params)]), "tx_id") == flagged


def test_violation_reason_preserves_threshold_literal(spark):
    rule_rows = [make_rule(1, "amount_threshold", '{"threshold": 1.0E4}'), RULES[1]]
    assert rows(flags(spark, rule_rows), "violation_reason", "violation_severity") == [
        ("Amount 10000.01 exceeds threshold 1.0E4", "high"),
        ("Sender 3 is blacklisted", "critical"),
    ]


def test_inactive_rules_apply_unless_only_active_is_set(spark):
    inactive_rules = [
        make_rule(1, "sender_blacklist", '{"blacklist": [1]}', active=False)
    ]
    assert flags(spark, inactive_rules).count() == 1
    assert flags(spark, inactive_rules, only_active=True).count() == 0


def test_unknown_rule_types_are_skipped_unless_registered(spark, caplog):
    rule_rows = [make_rule(7, "tiny", '{"below": 1}')]
    assert flags(spark, rule_rows).count() == 0
    assert "unknown type 'tiny'" in caplog.text
    types = {
        **BUILT_IN_TYPES,
        "tiny": lambda params: (
            col("amount") < params.number("below"),
            lit("Too small"),
        ),
    }
    assert rows(flags(spark, rule_rows, types=types), "tx_id", "violation_reason") == [
        (1, "Too small")
    ]


def test_rescreening_classifies_violations_as_new_confirmed_or_cleared(spark):
    transfers = [transfer(1, amount=20000), transfer(2, sender=3), transfer(3)]
    violations = [
        ("tx2", "Sender 3"),
        ("tx2", "Sender 3"),
        ("tx3", "Amount 10"),
        ("tx3", "amount"),
        ("tx9", "Amount 1"),
    ]
    violations_df = literal_table(
        spark, violations, "transaction_id string, violation_reason string"
    )
    assert rows(
        rescreen_transactions(
            stored(spark, transfers), build_rules(spark, RULES), violations_df
        )
    ) == [
        ("tx1", "amount_threshold", "new", 0, "high"),
        ("tx2", "sender_blacklist", "confirmed", 2, "critical"),
        ("tx3", "amount_threshold", "cleared", 1, None),
    ]


def test_split_payments_require_daily_total_above_threshold(spark):
    payments = [
        (1, 100, 1),
        (1, "0.01", 1),
        (1, 101, 1),
        (3, 50, 1),
        (3, 50, 1),
        (4, 60, 1),
        (4, 60, 2),
    ]
    transfers = [
        transfer(tx_id, sender, 2, amount, at=f"2025-03-0{day}")
        for tx_id, (sender, amount, day) in enumerate(payments)
    ]
    split_payments_df = find_split_payments(stored(spark, transfers), Decimal(100))
    assert rows(split_payments_df, "sender_id", "tx_count", "total_amount") == [
        (1, 2, Decimal("100.01"))
    ]


def test_velocity_matches_brute_force_when_sender_spans_many_partitions(
    spark, as_if_large
):
    rng, hour = random.Random(3), timedelta(hours=1)
    payments = [
        (
            max(rng.randint(-2, 3), 1),
            rng.randint(1, 99),
            rng.choice("Aa"),
            rng.randint(-30, 30) * hour / 4,
        )
        for _ in range(300)
    ]
    epoch = NOW.replace(1970, 1, 1, 0)
    transfers = [
        transfer(tx_id, sender, 9, amount, currency, epoch + offset)
        for tx_id, (sender, amount, currency, offset) in enumerate(payments)
    ]
    expected = []
    for tx_id, (sender, _, currency, offset) in enumerate(payments):
        window_rows = [
            row
            for row in payments
            if row[0] == sender and offset - hour < row[3] <= offset
        ]
        if len(window_rows) >= 5:
            expected.append(
                (
                    f"tx{tx_id}",
                    len(window_rows),
                    sum(row[1] for row in window_rows if row[2] == currency),
                )
            )
    flagged_df = flag_high_velocity(stored(spark, transfers))
    assert rows(
        flagged_df, "transaction_id", "recent_count", "recent_amount"
    ) == sorted(expected)
