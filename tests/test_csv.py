"""Tests for reading and writing CSV files. The malformed files are synthetic."""

import csv
import gzip
import io
import random

import pytest

from tallyhouse.domain import RAW_COLUMNS, TRANSACTION_COLUMNS
from tallyhouse.plans.file_load import parse_and_validate_lines
from tallyhouse.sources import csv_lines
from tallyhouse.sources.csv_files import parse_records, write_csv
from tallyhouse.sources.csv_lines import read_lines
from tallyhouse.sources.tables import SCHEMAS, literal_table
from tests.support import HEADER, record, rows, settings, transfer, values


def test_fields_are_mapped_by_per_file_header(spark):
    lines = [
        ("a", -7, ""),
        ("a", -3, '"amount",memo,transaction_id,amount'),
        ("a", 0, '1,"x,""y""",tx1, 2 '),
        ("a", 5, ""),
        ("a", 6, '1,c:\\,"two\nlines",""'),
        ("a", 2**40, "1"),
        ("a", 2**41, '1,2,"""",4,'),
        ("b", 1, "Transaction_ID,status"),
        ("b", 2, "tx9,failed"),
        ("only a header", 1, HEADER),
    ]
    records = parse_records(
        literal_table(spark, lines, SCHEMAS["csv_lines"]), lines_per_block=2
    )
    columns = (
        "file_name",
        "line_number",
        "raw_transaction_id",
        "raw_amount",
        "raw_status",
        "has_surplus",
    )
    assert rows(records, *columns) == [
        ("a", 2, "tx1", " 2 ", None, False),
        ("a", 3, "two\nlines", None, None, False),
        ("a", 4, None, None, None, False),
        ("a", 5, '"', "4", None, True),
        ("b", 2, None, None, "failed", False),
    ]


def test_long_quoted_field_is_not_truncated(spark):
    lines = [("a", 1, "status,amount"), ("a", 2, '"' + 'x"",' * 50_000 + '",5')]
    records = parse_records(literal_table(spark, lines, SCHEMAS["csv_lines"]))
    assert rows(records, "raw_status", "raw_amount") == [('x",' * 50_000, "5")]


def test_parsing_across_input_splits_matches_csv_module(spark, tmp_path, as_if_large):
    rng = random.Random(7)
    field_samples = [
        "",
        "plain",
        '5" disk',
        '"a,b"',
        '"x\ny"',
        '"\n\n"',
        '"say ""hi""\r\n"',
        '""',
        '"é,\n""\n,"',
    ]
    field_samples.append('"' + "z\n" * 300 + '"')
    expected = []
    for name, line_ending in (("unix +1%.csv", "\n"), ("windows.csv", "\r\n")):
        lines = [
            (
                ",".join(rng.choices(field_samples, [9] * 9 + [1], k=7))
                if rng.random() < 0.9
                else ""
            )
            for _ in range(120)
        ]
        text = line_ending.join([HEADER, *lines])
        (tmp_path / name).write_bytes(text.encode("utf-8-sig"))
        records = list(filter(None, csv.reader(io.StringIO(text, newline=""))))[1:]
        expected += [
            (name, number, *(field or None for field in row))
            for number, row in enumerate(records, start=2)
        ]

    with settings(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
        lines = read_lines(spark, tmp_path)
    assert (
        rows(parse_records(lines), "file_name", "line_number", *RAW_COLUMNS) == expected
    )


def test_unterminated_quote_does_not_consume_later_records(spark, tmp_path):
    (tmp_path / "a.csv.gz").write_bytes(
        gzip.compress("\n".join([HEADER, '"' + record(1), record(2)]).encode())
    )
    assert rows(
        parse_and_validate_lines(read_lines(spark, tmp_path)), "line_number", "is_valid"
    ) == [(2, False), (3, True)]


@pytest.mark.parametrize("inner_lines", [9_990, 10_010])
def test_lines_inside_quoted_field_are_not_parsed_as_records(
    spark, tmp_path, inner_lines
):
    memo = "\n".join(map(record, range(10, 10 + inner_lines)))
    (tmp_path / "a.csv").write_text(
        f'{HEADER},memo\n{record(1)},"{memo}"\n{record(2)},\n'
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "100k"}):
        lines = read_lines(spark, tmp_path)
    records = rows(
        parse_and_validate_lines(lines), "line_number", "transaction_id", "is_valid"
    )
    assert records == [(2, "tx1", True), (3, "tx2", True)]


def test_oversized_record_error_reports_file_and_line(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(csv_lines, "MAX_RECORD_BYTES", 100)
    (tmp_path / "a.csv").write_text(
        f'{HEADER}\n\n"short\n"\n"{record(1)}\n{record(2)}\n{record(3)}"\n'
    )
    with pytest.raises(csv_lines.RecordTooLargeError, match="line 5 of a.csv"):
        read_lines(spark, tmp_path)


def test_single_line_records_are_numbered_across_splits_without_shuffling_text(
    spark, tmp_path
):
    lines = [
        "",
        "\r",
        HEADER,
        *(record(number) + "\n\r\n"[: number % 3] for number in range(2, 200)),
    ]
    for folder in ("north", "south"):
        (tmp_path / folder).mkdir()
        (tmp_path / folder / "a.csv").write_bytes("\n".join(lines).encode())
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "700",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    ):
        records = parse_records(read_lines(spark, tmp_path / "*"))
        plan = records._jdf.queryExecution().executedPlan().toString()
    expected = [
        (f"{folder}/a.csv", number, f"tx{number}")
        for folder in ("north", "south")
        for number in range(2, 200)
    ]
    assert rows(records, "file_name", "line_number", "raw_transaction_id") == expected
    assert "SortMergeJoin" not in plan and "row_number" not in plan


@pytest.mark.parametrize("lines_per_block", [3, 1000])
def test_multiline_record_numbering_is_not_recomputed_on_read(
    spark, tmp_path, monkeypatch, lines_per_block
):
    monkeypatch.setattr(csv_lines, "LINES_PER_BLOCK", lines_per_block)
    well_formed = [
        f'tx{number},"a{"\n" * (number % 9)}b"' + "\n" * (number % 2)
        for number in range(2, 30)
    ]
    unterminated = [
        'tx30,"a',
        "",
        "tx31,b",
        "\r",
        *(f"tx{number},c" for number in range(32, 40)),
    ]
    (tmp_path / "a.csv").write_bytes(
        "\n".join(["", "transaction_id,memo", *well_formed, *unterminated]).encode()
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "150"}):
        lines = read_lines(spark, tmp_path)
    expected = [(number, f"tx{number}") for number in range(2, 40)]
    assert rows(parse_records(lines), "line_number", "raw_transaction_id") == expected
    assert (
        "hashpartitioning" not in lines._jdf.queryExecution().executedPlan().toString()
    )


def test_export_uses_minimal_quoting_and_round_trips(spark, tmp_path):
    transfers = [
        transfer(1, amount="1234567890123456.10", at="2025-01-05 10:00:00.000001"),
        transfer(2, currency=" a\\ ", status='x,"y"'),
        transfer(3, currency="", status="two\nlines"),
        transfer(4, currency="#", status="a\rb"),
    ]
    transactions = literal_table(spark, transfers, SCHEMAS["staged_transactions"])
    write_csv(transactions, tmp_path / "out")
    lines = read_lines(spark, tmp_path / "out")
    assert values(lines.filter("line_text LIKE 'tx%'"), "line_text") == [
        "tx1,1,2,1234567890123456.10,USD,2025-01-05T10:00:00.000001+00:00,completed",
        'tx2,1,2,10.00, a\\ ,2025-03-01T10:00:00.000000+00:00,"x,""y"""',
        'tx3,1,2,10.00,,2025-03-01T10:00:00.000000+00:00,"two\nlines"',
        'tx4,1,2,10.00,#,2025-03-01T10:00:00.000000+00:00,"a\rb"',
    ]
    assert rows(
        parse_and_validate_lines(lines).filter("is_valid"), *TRANSACTION_COLUMNS
    ) == [transfers[0][1:-1]]
