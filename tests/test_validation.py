"""Tests for field parsing and record validation. The malformed values are synthetic."""

import random
from datetime import datetime
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql.functions import col, lit

from tallyhouse.domain import RAW_COLUMNS, RECORD_FIELDS
from tallyhouse.functions import fields
from tallyhouse.operators.validation import describe_faults, validate
from tallyhouse.sources.tables import literal_table

VALID_RECORD = dict(
    zip(
        RECORD_FIELDS,
        ["tx100", "1", "2", "123.45", "USD", "2025-01-05T10:00:00+00:00", "pending"],
    )
)


def parsed(spark, parser, raw_values):
    df = literal_table(
        spark, [(text,) for text in raw_values], "text string"
    ).repartition(1)
    return dict(df.select("text", parser(col("text"))).collect())


def validate_record(spark, has_surplus=False, **overrides):
    schema = ", ".join(f"{column} string" for column in RAW_COLUMNS)
    df = literal_table(spark, [list({**VALID_RECORD, **overrides}.values())], schema)
    return (
        validate(df.withColumn("has_surplus", lit(has_surplus)))
        .withColumn("text", describe_faults())
        .first()
    )


@pytest.mark.parametrize(
    ("parser", "valid", "invalid"),
    [
        (
            fields.parse_transaction_id,
            {"tx1": "tx1", "tx007": "tx007", "tx" + "9" * 80: "tx" + "9" * 80},
            ["100", "txABC", "TX123", "tx", "tx1\n", " tx1", "tx１２"],
        ),
        (
            fields.parse_party,
            {
                "1": 1,
                " 12 ": 12,
                "+7": 7,
                "12.000": 12,
                "0" * 30 + "5": 5,
                "9223372036854775807": 2**63 - 1,
            },
            [
                "0",
                "0.0",
                "-1",
                "1.5",
                "1.",
                "1e2",
                "\t1",
                "1\n",
                "+ 1",
                "９",
                "9223372036854775808",
                "9" * 30,
            ],
        ),
        (
            fields.parse_amount,
            {
                "123.45": Decimal("123.45"),
                "1234567890123456.12": Decimal("1234567890123456.12"),
                "9999999999999999.990": Decimal("9999999999999999.99"),
                "1.23" + "0" * 60: Decimal("1.23"),
                " +2.75e2 ": Decimal(275),
                "1E-2": Decimal("0.01"),
                ".5": Decimal("0.5"),
            },
            [
                "0",
                "0.00",
                "-10.00",
                "1.234",
                "1e16",
                "12345678901234567.12",
                "1." + "0" * 40 + "1",
                "0.00" + "9" * 30,
            ]
            + [
                "1e-999999999",
                "1e999999999",
                "NaN",
                "Infinity",
                "1,000",
                "$5",
                ".",
                "e5",
                "1\n",
                "1d",
            ],
        ),
        (
            fields.parse_currency,
            {"HKD": "HKD"},
            ["ABC", "usd", "EURO", "Hong Kong Dollar", " PHP"],
        ),
        (fields.parse_status, {"failed": "failed"}, ["Pending", "completed "]),
        (
            fields.parse_timestamp,
            {
                "2025-03-15": datetime(2025, 3, 15),
                "2024-02-29 23:59": datetime(2024, 2, 29, 23, 59),
                "2025-03-15T10:00Z": datetime(2025, 3, 15, 10),
                "2025-03-15T01:00+08:00": datetime(2025, 3, 14, 17),
                "2025-03-15T10:00:00-23:30": datetime(2025, 3, 16, 9, 30),
                "2025-03-15T10:00:00.1234569Z": datetime(2025, 3, 15, 10, 0, 0, 123456),
                "2999-01-01T00:00:00.5-00:30": datetime(2999, 1, 1, 0, 30, 0, 500000),
                "0": datetime(1970, 1, 1),
                "20000000000": datetime(2603, 10, 11, 11, 33, 20),
                "20000000001": datetime(1970, 8, 20, 11, 33, 20, 1000),
            },
            [
                "2025-02-29",
                "2025-02-30T10:00:00Z",
                "2025-13-01",
                "0000-01-01",
                "2025-03",
                "2025-3-5",
                "12:30:00",
            ]
            + [
                "2025-03-15T24:00",
                "2025-03-15T10:00:60",
                "2025-03-15Z",
                "2025-03-15T10",
                "2025-03-15T10:00+0800",
            ]
            + [
                " 2025-03-15",
                "2025-03-15\n",
                "yesterday",
                "-5",
                "1742040207.0",
                "1" * 14,
            ],
        ),
    ],
    ids=["id", "party", "amount", "currency", "status", "timestamp"],
)
def test_parsers_convert_valid_input_and_return_null_for_invalid_input(
    spark, parser, valid, invalid
):
    expected = {**valid, **dict.fromkeys([*invalid, "", None])}
    assert parsed(spark, parser, expected) == expected


def test_parse_amount_matches_exact_arithmetic(spark):
    rng = random.Random(1)

    def generate_digits(max_length):
        return "".join(rng.choices("000019", k=rng.randint(1, max_length)))

    exponents = ["", "e3", "E-4", "e+15"]
    raw_amounts = {
        f"{generate_digits(18)}.{generate_digits(rng.choice([3, 25]))}{rng.choice(exponents)}"
        for _ in range(3000)
    }
    is_valid = {
        text: 0 < Fraction(text) < 10**16 and (Fraction(text) * 100).denominator == 1
        for text in raw_amounts
    }
    assert 300 < sum(is_valid.values()) < 2700
    expected = {text: Decimal(text) if is_valid[text] else None for text in raw_amounts}
    assert parsed(spark, fields.parse_amount, raw_amounts) == expected


def test_valid_record_is_parsed_into_typed_columns(spark):
    row = validate_record(spark)
    assert (row.is_valid, row.faults, row.sender_id, row.amount) == (
        True,
        "",
        1,
        Decimal("123.45"),
    )


def test_all_validation_errors_are_reported_in_column_order(spark):
    row = validate_record(
        spark, has_surplus=True, status="done", currency="usd", sender_id=None
    )
    assert (row.is_valid, row.faults, row.transaction_id) == (
        False,
        "sender_id,currency,status,surplus",
        "tx100",
    )
    assert row.text.splitlines() == [
        "Field sender_id is required.",
        "Currency usd is not supported.",
        "Invalid Transaction Status: done",
        "The record has more fields than the header.",
    ]


def test_same_party_error_is_reported_only_for_otherwise_valid_records(spark):
    row = validate_record(spark, receiver_id=" 1.0")
    assert (row.faults, row.text) == (
        "same_party",
        "Sender and Receiver cannot be the same User.",
    )
    assert validate_record(spark, receiver_id="1", amount="0").faults == "amount"
